"""Exact similarity search for the sets left unresolved by comparison with posting list leaders.

The sets are partitioned into blocks of bounded size. Two blocks form a tile if they share a posting
list and could yield an edge that is not already implied. Each tile is evaluated with one small
matrix multiplication and returns a spanning forest instead of all matching pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    size,
    xxhash64,
)

from larder.functions.draws import random_uniform
from larder.llm.support.joins import join_lookup, join_salted
from larder.llm.support.staging import StageFn

# Each set counts as at least this many shingles, which bounds a block's rows as well as its bytes.
_MIN_WEIGHT = 512
_COLUMNS_PER_MATMUL = 2_048
# Each row represents a whole block, so a join key becomes skewed at a much lower row count.
_BLOCKS_PER_SLICE = 256


def link_unresolved_members(
    members: DataFrame,
    shingle_sets: DataFrame,
    percent: int,
    block_sets: int,
    store: StageFn,
) -> DataFrame:
    """Return edges (`node`, `other`) connecting all matching `members` that share a posting list.

    `members` contains each `node`, its posting `lists`, a `home` shared with similar nodes, and an
    `anchor` it is known to be connected to. `shingle_sets` contains the `shingles` of each `node`.
    """
    members = store(
        join_lookup(shingle_sets, members.select("node"), "node").join(members, "node")
    )
    candidates = store(_with_max_match_size(members, percent, store))
    block_members = store(_with_blocks(candidates, block_sets, store))
    tile_blocks = store(_tiles(block_members, store)).select(
        "first",
        "second",
        explode(array_distinct(array("first", "second"))).alias("block"),
    )
    block_shingles = block_members.select("node", "block").join(
        members.select("node", "shingles"), "node"
    )
    return (
        join_salted(
            tile_blocks, block_shingles, "block", rows_per_slice=_BLOCKS_PER_SLICE
        )
        .groupBy("first", "second")
        .applyInArrow(lambda tile: _link_tile(tile, percent), "node long, other long")
    )


def _with_max_match_size(members: DataFrame, percent: int, store: StageFn) -> DataFrame:
    """Add `reach`, the largest set size a node could newly match, and drop nodes that cannot match.

    A new edge connects different anchors, so only shingles that occur under multiple anchors can
    contribute. This prunes texts that only share a template, even if each has its own duplicates.
    """
    postings = members.select("node", "anchor", explode("shingles").alias("shingle"))
    shingle_flags = postings.groupBy("shingle").agg(
        expr("min(anchor) < max(anchor) AS is_shared")
    )
    shared_shingles = store(shingle_flags.filter("is_shared").select("shingle"))
    shared_counts = (
        join_salted(postings.drop("anchor"), shared_shingles, "shingle")
        .groupBy("node")
        .count()
    )
    member_sizes = members.withColumn("size", size("shingles").cast("long")).drop(
        "shingles"
    )
    return (
        member_sizes.join(shared_counts, "node")
        .filter(f"100 * count >= {percent} * size")
        .withColumn("reach", expr(f"count * {100 + percent} DIV {percent} - size"))
    )


def _with_blocks(members: DataFrame, block_sets: int, store: StageFn) -> DataFrame:
    """Assign each node a `block` so that the size filter prunes as many block pairs as possible.

    Nodes connected to their `home` are ordered by `size`, and the rest by `reach`. Block boundaries
    come from a histogram, so no task has to sort all the nodes of one `home`.
    """
    is_connected = col("anchor") == col("home")
    group_key = xxhash64("home", is_connected)
    sort_key = expr("if(anchor = home, size, reach)")
    binned = members.withColumns(
        {"line": group_key, "place": sort_key, "cell": xxhash64(group_key, sort_key)}
    )
    num_blocks = F.sum(greatest("size", lit(_MIN_WEIGHT))) / _MIN_WEIGHT / block_sets
    histogram = binned.groupBy("line", "place", "cell").agg(num_blocks.alias("width"))
    start = F.sum("width").over(Window.partitionBy("line").orderBy("place")) - col(
        "width"
    )
    bin_ranges = store(histogram.select("cell", "width", start.alias("start")))
    position = col("start") + col("width") * expr(random_uniform("node", "blocks", 0))
    block_id = xxhash64("line", floor(position))
    return join_lookup(binned, bin_ranges, "cell").withColumn("block", block_id)


def _tiles(block_members: DataFrame, store: StageFn) -> DataFrame:
    """Return the candidate block pairs (`first`, `second`) that must be compared."""
    postings = block_members.withColumn("value", explode("lists")).groupBy(
        "value", "block"
    )
    stats_sql = """struct(
        block,
        min(size) AS size,
        max(reach) AS reach,
        if(min(anchor) = max(anchor), min(anchor), NULL) AS anchor) AS ours"""
    left_stats = store(postings.agg(expr(stats_sql)))
    right_stats = left_stats.select("value", col("ours").alias("theirs"))
    return (
        join_salted(left_stats, right_stats, "value", rows_per_slice=_BLOCKS_PER_SLICE)
        .filter(
            "ours.block <= theirs.block AND (ours.anchor = theirs.anchor) IS NOT TRUE"
        )
        .filter("ours.size <= theirs.reach AND theirs.size <= ours.reach")
        .selectExpr("ours.block AS first", "theirs.block AS second")
        .distinct()
    )


def _link_tile(tile: pa.Table, percent: int) -> pa.Table:
    nodes = tile["node"].to_numpy()
    blocks = tile["block"].to_numpy()
    shingle_sets = tile["shingles"].combine_chunks()
    left_rows, right_rows = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("first", "second")
    )
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    overlaps = _intersection_sizes(shingle_sets, left_rows, right_rows)
    is_match = 100 * overlaps >= percent * (
        sizes[left_rows, None] + sizes[right_rows] - overlaps
    )
    roots = np.arange(len(nodes))
    for row in np.flatnonzero(is_match.any(axis=1)):
        should_merge = np.zeros(len(nodes), bool)
        should_merge[roots[right_rows[is_match[row]]]] = True
        roots[should_merge[roots]] = roots[left_rows[row]]
    is_child = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_child], "other": nodes[roots[is_child]]})


def _intersection_sizes(
    shingle_sets: pa.ListArray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying indicator matrices of shared shingles."""
    shingles = shingle_sets.flatten().to_numpy()
    order = np.argsort(shingles)
    counts = np.unique(shingles[order], return_counts=True)[1]
    rows = shingle_sets.value_parent_indices().to_numpy()[order][
        np.repeat(counts > 1, counts)
    ]
    counts = counts[counts > 1]
    columns = np.repeat(np.arange(len(counts)), counts)
    overlaps = np.zeros((len(left_rows), len(right_rows)), np.int64)
    for start in range(0, len(counts), _COLUMNS_PER_MATMUL):
        width = min(_COLUMNS_PER_MATMUL, len(counts) - start)
        entries = slice(*np.searchsorted(columns, [start, start + width]))
        matrix = np.zeros((len(shingle_sets), width), np.float32)
        matrix[rows[entries], columns[entries] - start] = 1
        overlaps += (matrix[left_rows] @ matrix[right_rows].T).astype(np.int64)
    return overlaps
