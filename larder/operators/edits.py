"""Process the edit log, where each edit is a full record and may be delivered more than once."""

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larder.functions.times import count_earlier, instant, exceeds_time_gap
from larder.models.centroid import CentroidModel
from larder.operators.assignment import assign
from larder.operators.cleaning import conform_schema, filter_valid_rows
from larder.operators.keyed import (
    ROWS_PER_SLICE,
    estimate_hot_key_slices,
    latest_per_key,
)

# Sort key that orders a product's edits from oldest to newest.
EDIT_ORDER = ("edited_at", "edit_id")
IS_LATE = exceeds_time_gap("received_at", "edited_at", timedelta(hours=1))


def deduplicate_edits(edits_df: DataFrame) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame by `edit_id`.

    In streaming, Spark shuffles every duplicate to the task that holds the key's state.
    Deduplicating each Arrow batch first keeps a heavily redelivered edit from overloading one task.
    The key is the byte-swapped id: the state store sorts keys by least significant byte first, so
    swapping keeps edits that are close in the log close in the store.
    """
    if not edits_df.isStreaming:
        return edits_df.dropDuplicates(["edit_id"])

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, indices = np.unique(batch["edit_id"].to_numpy(), return_index=True)
            yield batch.take(indices).append_column("_key", pa.array(ids.byteswap()))

    batch_deduped_df = edits_df.mapInArrow(
        deduplicate_batches, f"{edits_df.schema.toDDL()}, _key bigint"
    )
    return batch_deduped_df.dropDuplicates(["_key"]).drop("_key")


def get_valid_product_edits(edits_df: DataFrame) -> DataFrame:
    """Return conformed edits that have a non-null product id and no out-of-bounds measures."""
    return filter_valid_rows(conform_schema(edits_df.filter("id IS NOT NULL")))


def score_edits(
    edits_df: DataFrame, model: CentroidModel, *extra_cols: str
) -> DataFrame:
    """Score valid edits, returning `id`, `edit_id`, `edited_at`, `cluster` and `extra_cols`.

    Scoring every edit is cheaper than carrying seven measures through the downstream shuffle.
    """
    scored_df = assign(get_valid_product_edits(edits_df), model)
    return scored_df.selectExpr("id", "edit_id", "edited_at", "cluster", *extra_cols)


def compute_category_totals(edits_df: DataFrame, model: CentroidModel) -> DataFrame:
    """Count `products` by the category and cluster of their latest valid edit, at every `grain`."""
    latest_df = latest_per_key(
        score_edits(edits_df, model, "category"), ["id"], EDIT_ORDER
    )
    # Pre-aggregate, because the cube expands each input row into four.
    counts_df = latest_df.groupBy("category", "cluster").count()
    totals_df = counts_df.cube("category", "cluster").agg(
        expr(
            "array('both', 'category', 'cluster', 'total')[int(grouping_id())] AS grain"
        ),
        expr("sum(count) AS products"),
    )
    return totals_df.select("grain", "category", "cluster", "products")


def restate_runs(assignments_df: DataFrame, run_times: Sequence[datetime]) -> DataFrame:
    """Rebuild history for ascending `run_times` from the latest valid edit received by each run.

    `assignments_df` is the output of `score_edits`, including `received_at`. To avoid joining edits
    to runs, each edit is bucketed into the first run at or after its arrival. That leaves at most
    one candidate per product and run, and the latest edit so far applies until the next candidate.
    """
    received_df = assignments_df.filter(f"received_at <= {instant(run_times[-1])}")
    bucketed_df = received_df.withColumn(
        "first_run", expr(count_earlier("received_at", run_times))
    )
    candidates_df = latest_per_key(
        bucketed_df.drop("received_at"), ["id", "first_run"], EDIT_ORDER
    )
    over_clause = "OVER (PARTITION BY id ORDER BY first_run)"
    intervals_df = candidates_df.selectExpr(
        "id",
        "first_run",
        f"max(struct({', '.join(EDIT_ORDER)}, cluster)) {over_clause} AS winner",
        f"lead(first_run, 1, {len(run_times)}) {over_clause} - first_run AS length",
    )
    run_times_expr = f"array({', '.join(map(instant, run_times))})"
    return intervals_df.selectExpr(
        "id",
        "winner.cluster",
        f"explode(slice({run_times_expr}, first_run + 1, length)) AS processed_at",
    )


def join_cluster_as_of(
    edits_df: DataFrame, history_df: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Join each distinct edit to the latest `cluster` and `processed_at` as of its `edited_at`.

    Edits and history rows are unioned into one sorted timeline per product, and the last assignment
    is forward-filled. Duplicates end up adjacent, so most products need only one shuffle. To handle
    skew, edits with a hot key or a null id are first deduplicated and then salted by `edit_id`,
    with the product's history replicated to each slice.
    """
    hot_key_slices = estimate_hot_key_slices(edits_df, "id", rows_per_slice)
    map_entries = ", ".join(f"{key}L, {count}" for key, count in hot_key_slices.items())
    is_hot_key = (
        f"id IN ({', '.join(f'{key}L' for key in hot_key_slices)})"
        if hot_key_slices
        else "false"
    )
    num_slices = (
        f"if({is_hot_key}, map({map_entries})[id], 1)" if hot_key_slices else "1"
    )
    projected_df = edits_df.select("edit_id", "id", "edited_at")
    is_skewed = expr(f"id IS NULL OR {is_hot_key}")
    deliveries_df = projected_df.filter(~is_skewed).unionByName(
        projected_df.filter(is_skewed).distinct()
    )
    salted_edits_df = deliveries_df.selectExpr(
        "id",
        f"if(id IS NULL, edit_id, pmod(xxhash64(edit_id), {num_slices})) AS slice",
        "edited_at AS at",
        "edit_id",
    )
    replicated_history_df = history_df.selectExpr(
        "id",
        f"explode(sequence(0L, {num_slices} - 1L)) AS slice",
        "processed_at AS at",
        "cluster",
    )
    window_spec = "PARTITION BY id, slice ORDER BY at, edit_id NULLS FIRST"
    forward_fill_clause = f"IGNORE NULLS OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    timeline_df = salted_edits_df.unionByName(
        replicated_history_df, allowMissingColumns=True
    ).selectExpr(
        "edit_id",
        "id",
        "at AS edited_at",
        f"last(cluster) {forward_fill_clause} AS cluster",
        f"last(if(edit_id IS NULL, at, NULL)) {forward_fill_clause} AS processed_at",
        f"edit_id <=> lag(edit_id) OVER ({window_spec}) AS is_repeat",
    )
    return timeline_df.filter("edit_id IS NOT NULL AND NOT is_repeat").drop("is_repeat")
