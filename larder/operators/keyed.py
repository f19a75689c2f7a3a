"""Per-key operations that are robust to data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, row_number, struct

MAX_BROADCAST_ROWS = 1_000_000
ROWS_PER_SLICE = 50_000
MAX_HOT_KEYS = 4_096
MAX_SLICES = 16_384
_SAMPLED_ROWS_PER_SLICE = 50


def fits_broadcast(row_count: int) -> bool:
    """Return whether a narrow table of `row_count` rows is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join for a narrow DataFrame, or a sort-merge join if it is too large."""
    return broadcast(df) if fits_broadcast(row_count) else df.hint("merge")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order` values. Nulls sort lowest.

    Map-side partial aggregation means each task shuffles at most one row per key.
    """
    fields = [*order, *(name for name in df.columns if name not in (*keys, *order))]
    latest = df.groupBy(*keys).agg(F.max(struct(*fields)).alias("latest"))
    return latest.select(*keys, "latest.*").selectExpr(*df.columns)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows of each group, with their 1-based rank as `place`.

    Spark applies a limit on `row_number` in every task before the shuffle (`WindowGroupLimit` in
    the plan), which avoids shuffling entire groups.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(f"place <= {count}")


def with_share(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Add `share`: each row's `products` count divided by the total for its group."""
    total_expr = f"sum(products) OVER (PARTITION BY {', '.join(group_cols)})"
    return counts.selectExpr("*", f"products / {total_expr} AS share")


def estimate_hot_key_slices(
    df: DataFrame, key: str, rows_per_slice: int
) -> dict[int, int]:
    """Map each key with over `rows_per_slice` rows to the number of slices to split it into.

    Counts are estimated from a sample and affect only partitioning, never results. At most
    `MAX_HOT_KEYS` keys are returned; any key beyond that cap holds under 1 / `MAX_HOT_KEYS` of the
    table.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE / rows_per_slice)
    sampled_per_slice = rows_per_slice * fraction
    counts = df.select(key).sample(fraction, seed=0).dropna().groupBy(key).count()
    hot_keys = (
        counts.filter(col("count") > sampled_per_slice)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return {
        value: min(math.ceil(count / sampled_per_slice), MAX_SLICES)
        for value, count in hot_keys.collect()
    }
