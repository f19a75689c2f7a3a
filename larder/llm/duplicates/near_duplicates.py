"""Near-duplicate detection with bottom-k MinHash sketches.

1. Documents with identical shingle sets become one node, whose sketch is its k smallest hashes.
2. Similar sets share most of their sketches, so each node is indexed only under its rarest sketch
   values (prefix filtering). This keeps it out of the long posting lists of common passages.
3. Each node is paired with the leader of each of its posting lists. The union sketch estimates
   their similarity, and pairs that may reach the threshold are verified on the full sets. This
   resolves a group of close duplicates of any size with a few comparisons per member.
4. Posting lists whose members are still not all connected are searched exactly, in `tiles`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from larder.frames import with_columns_no_pushdown
from larder.llm.duplicates.components import connected_components
from larder.llm.duplicates.shingles import shingle_set, shingle_summary
from larder.llm.duplicates.tiles import link_unresolved_members
from larder.llm.support.binomial import binomial_critical_value
from larder.llm.support.columns import unique_column_name
from larder.llm.support.joins import join_lookup, join_salted
from larder.llm.support.staging import StageFn, checkpoint_to_parquet, staging

# Probability that sketches miss a pair exactly at the threshold. Far lower for more similar pairs.
FALSE_NEGATIVE_PROBABILITY = 1e-9
# Distinguishes rows, even those that share an id, without a Python UDF.
_ROW_KEY = "concat_ws(':', doc_id, xxhash64(text))"


def find_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    sketch_size: int = 64,
    block_sets: int = 512,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least `percent` percent.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in the
    connected component) and `kept` (whether that is the row's own id). Shingles are defined in
    `shingle_set`. `sketch_size` and `block_sets` (typical sets per tile side) only affect cost.

    Null or blank texts match nothing. Rows that share an id are each evaluated on their own text,
    so duplicate rows get identical results. A null id is never the smallest, unless its component
    has no other id. Columns other than `doc_id` and `text` are ignored.
    """
    return _assign_duplicate_groups(
        documents, shingle_words, percent, sketch_size, block_sets
    ).drop("row_key")


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    sketch_size: int = 64,
    block_sets: int = 512,
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as `kept`, with all their columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    key_col, kept_col = (
        unique_column_name(name, documents) for name in ("row_key", "kept")
    )
    groups = _assign_duplicate_groups(
        documents, shingle_words, percent, sketch_size, block_sets
    )
    duplicate_keys = (
        groups.groupBy("row_key", "kept").count().filter("NOT kept OR count > 1")
    )
    duplicate_keys = checkpoint_to_parquet(
        duplicate_keys.drop("count").toDF(key_col, kept_col), "duplicates"
    )
    keyed_df = documents.withColumn(key_col, expr(_ROW_KEY))
    flagged_df = join_lookup(
        keyed_df,
        duplicate_keys,
        key_col,
        "left",
        census=groups.select("row_key").toDF(key_col),
    )
    deduplicated_df = flagged_df.filter(col(kept_col).isNull())
    if not duplicate_keys.filter(kept_col).isEmpty():
        deduplicated_df = deduplicated_df.union(
            flagged_df.filter(kept_col).dropDuplicates([key_col])
        )
    return deduplicated_df.drop(key_col, kept_col)


def _assign_duplicate_groups(
    documents: DataFrame,
    shingle_words: int,
    percent: int,
    sketch_size: int,
    block_sets: int,
) -> DataFrame:
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be positive and percent between 1 and 100")
    min_overlap = (
        binomial_critical_value(sketch_size, percent / 100, FALSE_NEGATIVE_PROBABILITY)
        + 1
    )
    if min_overlap < 1:
        raise ValueError(
            f"sketches of {sketch_size} values would miss links of {percent} percent"
        )
    texts = documents.selectExpr("doc_id", "text", f"{_ROW_KEY} AS row_key")
    summary_col = shingle_summary(shingle_words, sketch_size).alias("summary")
    with staging(documents.sparkSession, "near-duplicates") as stage:
        summaries = texts.select("doc_id", "row_key", summary_col)
        doc_sketches = stage(summaries.select("doc_id", "row_key", "summary.*"))
        nodes = stage(_deduplicate_shingle_sets(doc_sketches))
        prefix_index = stage(_build_prefix_index(nodes, percent, min_overlap, stage))
        pairs = stage(_pair_with_leaders(prefix_index, stage))
        # Recomputing shingles for the paired nodes is cheaper than storing every node's full set.
        paired_nodes = stage(
            nodes.select("node", "row_key").join(pairs, "node", "semi")
        )
        shingle_sets = stage(
            _compute_shingle_sets(
                join_lookup(texts, paired_nodes, "row_key", census=doc_sketches),
                shingle_words,
            )
        )
        candidate_pairs = stage(
            _filter_by_sketch_overlap(
                pairs, nodes, percent, sketch_size, min_overlap, stage
            )
        )
        links = stage(_filter_by_exact_jaccard(candidate_pairs, shingle_sets, percent))
        unresolved_members = stage(
            _find_unresolved_members(prefix_index, pairs, links, stage)
        )
        extra_links = link_unresolved_members(
            unresolved_members, shingle_sets, percent, block_sets, stage
        )
        roots = connected_components(
            links.select("node", "other").union(extra_links), stage
        )
        groups = join_lookup(
            doc_sketches, _assign_component_ids(nodes, roots, stage), "digest", "left"
        )
        component_id = coalesce("component_id", "doc_id")
        result_df = groups.select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
            "row_key",
        )
        return checkpoint_to_parquet(result_df, "near-duplicates")


def _deduplicate_shingle_sets(doc_sketches: DataFrame) -> DataFrame:
    """Return one `node` per distinct non-empty set, with its smallest doc id and one row key."""
    distinct_sets = (
        doc_sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            first("row_key").alias("row_key"),
            first("sketch").alias("sketch"),
        )
    )
    return distinct_sets.withColumn("node", monotonically_increasing_id())


def _build_prefix_index(
    nodes: DataFrame, percent: int, min_overlap: int, stage: StageFn
) -> DataFrame:
    """Return the posting `lists` and leader `rank` of each `node` that may have a match.

    Two sketches that share n values share one outside the n - 1 most frequent values of either.
    Nodes with more frequent values rank higher, as they are more central to their group.
    """
    postings = nodes.select("node", "n_shingles", explode("sketch").alias("value"))
    frequencies = stage(
        postings.groupBy("value").agg(count("*").alias("length")).filter("length > 1")
    )
    shared_values = (
        join_salted(postings, frequencies, "value")
        .groupBy("node", "n_shingles")
        .agg(
            sort_array(collect_list(struct("length", "value")))["value"].alias(
                "values"
            ),
            F.sum("length").alias("typicality"),
        )
    )
    required_overlap = least(
        ceil(col("n_shingles") * percent / 100), lit(min_overlap)
    ).cast("int")
    return shared_values.filter(size("values") >= required_overlap).select(
        "node",
        F.slice("values", 1, size("values") - required_overlap + 1).alias("lists"),
        struct("typicality", "node").alias("rank"),
    )


def _pair_with_leaders(prefix_index: DataFrame, stage: StageFn) -> DataFrame:
    """Pair each `node` with the leader (`other`, with its `rank`) of each list that it shares."""
    postings = prefix_index.select("node", "rank", explode("lists").alias("value"))
    list_stats = postings.groupBy("value").agg(
        F.max("rank").alias("rank"), count("*").alias("length")
    )
    leaders = stage(list_stats.filter("length > 1").drop("length"))
    pairs = join_lookup(postings.drop("rank"), leaders, "value")
    return pairs.select("node", col("rank.node").alias("other"), "rank").distinct()


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    return texts.select(
        "node", shingle_set(shingle_words).alias("shingles")
    ).dropDuplicates(["node"])


def _join_pair_values(pairs: DataFrame, node_values: DataFrame) -> DataFrame:
    """Join the second column of `node_values` as `ours` on `node` and as `theirs` on `other`."""
    joined_df = join_salted(pairs, node_values.toDF("other", "theirs"), "other")
    return joined_df.join(node_values.toDF("node", "ours").hint("merge"), "node")


def _filter_by_sketch_overlap(
    pairs: DataFrame,
    nodes: DataFrame,
    percent: int,
    sketch_size: int,
    min_overlap: int,
    stage: StageFn,
) -> DataFrame:
    """Return the pairs whose union sketch has enough values common to both sets."""
    paired_nodes = stage(pairs.select("node").distinct())
    sketches = join_lookup(nodes.select("node", "sketch"), paired_nodes, "node")
    union_sketch = F.slice(sort_array(array_union("ours", "theirs")), 1, sketch_size)
    overlap = size(array_intersect(union_sketch, array_intersect("ours", "theirs")))
    scaled_threshold = least(size(union_sketch) * percent, lit(100 * min_overlap))
    pair_sketches = _join_pair_values(pairs.filter("node != other"), sketches)
    return pair_sketches.filter(100 * overlap >= scaled_threshold).select(pairs.columns)


def _filter_by_exact_jaccard(
    pairs: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    size_exprs = {
        "common": "bigint(size(array_intersect(ours, theirs)))",
        "total": "bigint(size(ours)) + size(theirs)",
    }
    pair_sizes = with_columns_no_pushdown(
        _join_pair_values(pairs, shingle_sets), size_exprs, drop=("ours", "theirs")
    )
    return pair_sizes.filter(f"100 * common >= {percent} * (total - common)").select(
        pairs.columns
    )


def _find_unresolved_members(
    prefix_index: DataFrame, pairs: DataFrame, links: DataFrame, stage: StageFn
) -> DataFrame:
    """Return the members of posting lists with multiple anchors, for `link_unresolved_members`.

    A node's `home` is the highest-ranked leader it was paired with. Its `anchor` is the
    highest-ranked leader it has a verified link to, or the node itself if there is none.
    """
    top_leaders = pairs.groupBy("node").agg(F.max("rank")["node"].alias("home"))
    anchors = (
        links.select("node", "rank")
        .union(prefix_index.select("node", "rank"))
        .groupBy("node")
        .agg(F.max("rank")["node"].alias("anchor"))
    )
    anchored_nodes = stage(
        prefix_index.select("node", "lists")
        .join(top_leaders, "node")
        .join(anchors, "node")
    )
    postings = anchored_nodes.select(
        "node", "home", "anchor", explode("lists").alias("value")
    )
    # Skip two-member lists, whose only pair has already been compared.
    is_unresolved = expr("count(*) > 2 AND min(anchor) < max(anchor) AS is_open")
    unresolved_lists = stage(
        postings.groupBy("value").agg(is_unresolved).filter("is_open").select("value")
    )
    members = join_lookup(postings, unresolved_lists, "value").groupBy(
        "node", "home", "anchor"
    )
    return members.agg(collect_list("value").alias("lists"))


def _assign_component_ids(
    nodes: DataFrame, roots: DataFrame, stage: StageFn
) -> DataFrame:
    """Return the `component_id` of each `digest` that has multiple documents or a link."""
    duplicate_nodes = (
        nodes.select("node", "digest", "first_id", "copies")
        .join(roots, "node", "left")
        .filter("copies > 1 OR root IS NOT NULL")
    )
    duplicate_nodes = stage(
        duplicate_nodes.selectExpr("digest", "first_id", "coalesce(root, node) AS root")
    )
    component_ids = stage(
        duplicate_nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return stage(
        join_lookup(duplicate_nodes, component_ids, "root").select(
            "digest", "component_id"
        )
    )
