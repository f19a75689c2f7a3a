"""Pack document chunks into as few training sequences as possible.

Chunks are hash-partitioned into pools of bounded size, each an independent bin-packing problem with
the same length distribution. Each pool is solved by an island-model genetic algorithm whose islands
run in parallel tasks. Between epochs, a shuffle migrates each island's best packing to the next
island in a ring. The search uses only lengths; token ids stay on disk until chunks are assigned.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from larder.llm.sequences.genetic import Island
from larder.llm.support.columns import unique_column_name
from larder.llm.support.staging import checkpoint_to_parquet, staging

_POPULATION_SCHEMA = "pool long, island long, sizes array<long>, packing array<long>, cost array<long>, place long"
_ISLANDS_PER_TASK = 32


class SearchConfig(NamedTuple):
    """Genetic search parameters. Each pool wastes half a sequence on average."""

    pool_pieces: int = 16_384
    islands: int = 4
    epochs: int = 3
    population: int = 6
    children_per_epoch: int = 30
    seed: int = 0


def pack_pieces(
    chunks: DataFrame, capacity: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add `sequence_id` and `offset` to chunks with a `length`, such as `chunk_documents` output.

    The chunks in a sequence are contiguous from offset 0 and total at most `capacity` tokens.
    Sequence ids are unique but not consecutive.

    Every row is a separate chunk, including duplicates. A row whose length is null, or not between
    1 and `capacity`, gets nulls. Chunks of equal length are interchangeable, and input order
    determines their assignment. Existing `sequence_id` and `offset` columns are replaced. An empty
    input returns an empty result.
    """
    row_id_col = unique_column_name("row", chunks)
    unassigned = chunks.drop("sequence_id", "offset")
    indexed = checkpoint_to_parquet(
        unassigned.withColumn(row_id_col, monotonically_increasing_id()), "pieces"
    )
    lengths = indexed.select(
        col(row_id_col).alias("row"), col("length").cast("long").alias("length")
    )
    full_sequences = lengths.filter(col("length") == capacity).selectExpr(
        "row", "row AS sequence_id", "0L AS offset"
    )
    with staging(chunks.sparkSession, "packing") as stage:
        pools = stage(
            _partition_into_pools(
                lengths.filter(col("length").between(1, capacity - 1)), config
            )
        )
        best_packings = _run_genetic_search(pools, capacity, config)
        assignments = checkpoint_to_parquet(
            _assign_sequence_offsets(pools.join(best_packings, "pool")).unionByName(
                full_sequences
            ),
            "places",
        )
    # Use a sort-merge join: the assignments grow with the corpus and must not be broadcast.
    return indexed.join(
        assignments.withColumnRenamed("row", row_id_col).hint("merge"),
        row_id_col,
        "left",
    ).drop(row_id_col)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate packed `chunk_documents` output into one row per sequence.

    The columns are `sequence_id`, `doc_ids` and `token_ids`.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    grouped = packed_chunks.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return grouped.agg(parts.alias("parts")).selectExpr(
        "sequence_id",
        "parts.doc_id AS doc_ids",
        "aggregate(parts, X'', (ids, part) -> concat(ids, part.token_ids)) AS token_ids",
    )


def _partition_into_pools(lengths: DataFrame, config: SearchConfig) -> DataFrame:
    """Hash-partition chunks into one row per `pool`, with its `items` sorted longest first."""
    pool_id = pmod(xxhash64("row"), lit(lengths.count() // config.pool_pieces + 1))
    items = sort_array(collect_list(struct("length", "row")), asc=False)
    return lengths.groupBy(pool_id.alias("pool")).agg(items.alias("items"))


def _run_genetic_search(
    pools: DataFrame, capacity: int, config: SearchConfig
) -> DataFrame:
    """Return the best `packing` found for each `pool`."""
    if min(config[:4]) < 1:
        raise ValueError("a search needs pieces, islands, epochs and a population")
    # Islands are small but CPU-heavy, so Spark must not coalesce their partitions by size.
    n_islands = pools.count() * config.islands
    parallelism = pools.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min(n_islands, 2 * parallelism), n_islands // _ISLANDS_PER_TASK, 1
    )
    epoch_input = pools.selectExpr(
        "pool",
        f"explode(sequence(0L, {config.islands - 1})) AS island",
        "items.length AS sizes",
        "CAST(NULL AS array<long>) AS packing",
    )
    migration_sql = (
        f"if(place = 0, array(island, (island + 1) % {config.islands}), array(island))"
    )
    for epoch in range(config.epochs):
        grouped = epoch_input.repartition(n_partitions, "pool", "island").groupBy(
            "pool", "island"
        )
        population = grouped.applyInArrow(
            _make_evolve_fn(epoch, capacity, config), _POPULATION_SCHEMA
        )
        epoch_input = population.selectExpr(
            "pool", f"explode({migration_sql}) AS island", "sizes", "packing"
        )
    elites = population.filter("place = 0").groupBy("pool")
    return elites.agg(min_by("packing", struct("cost", "island")).alias("packing"))


def _make_evolve_fn(epoch: int, capacity: int, config: SearchConfig):
    def evolve_island(table: pa.Table) -> pa.Table:
        pool_id = table["pool"][0].as_py()
        island_id = table["island"][0].as_py()
        sizes = table["sizes"][0].values.to_numpy()
        island = Island(sizes, capacity, (config.seed, pool_id, island_id, epoch))
        # Sort the parents so task retries are deterministic regardless of input row order.
        parents = [
            packing.values.to_numpy() for packing in table["packing"].drop_null()
        ]
        parents.sort(key=np.ndarray.tobytes)
        packings = island.evolve(parents, config.population, config.children_per_epoch)
        rows = [
            {
                "pool": pool_id,
                "island": island_id,
                "sizes": sizes,
                "packing": packing,
                "cost": island.cost(packing),
                "place": rank,
            }
            for rank, packing in enumerate(packings)
        ]
        return pa.Table.from_pylist(rows)

    return evolve_island


def _assign_sequence_offsets(packed_pools: DataFrame) -> DataFrame:
    """Compute each row's `sequence_id` (the lowest `row` in its bin) and `offset`."""
    items = packed_pools.selectExpr(
        "pool", "inline(arrays_zip(items, packing))"
    ).selectExpr("pool", "packing AS bin", "items.*")
    bin_window = Window.partitionBy("pool", "bin").orderBy("row")
    return items.select(
        "row",
        first("row").over(bin_window).alias("sequence_id"),
        (F.sum("length").over(bin_window) - col("length")).alias("offset"),
    )
