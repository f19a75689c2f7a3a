"""Exact proportional stratified sampling by cluster."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from larder.frames import create_local_df, union_all
from larder.functions.draws import random_long

_BAND_BITS = 14


def stratified_sample(scored: DataFrame, one_in: int = 10, seed: int = 0) -> DataFrame:
    """Randomly sample ceil(n / `one_in`) of each cluster's n rows. Ids must be unique.

    Each product gets a random key derived from its id and the seed, and the lowest keys are
    selected. To avoid sorting a whole cluster, its keys are counted in 16,384 buckets: the low
    buckets are selected in full, and only the boundary bucket that fills the quota is ranked.
    """
    random_expr = _draw(seed)
    bucketed = scored.selectExpr(
        "*", f"{random_expr} AS _draw", f"{random_expr} >> {64 - _BAND_BITS} AS _band"
    )
    quota_expr = f"(sum(count) OVER (PARTITION BY cluster) + {one_in - 1}) div {one_in}"
    preceding_count_expr = (
        "sum(count) OVER (PARTITION BY cluster ORDER BY _band) - count"
    )
    counts = bucketed.groupBy("cluster", "_band").count()
    bucket_quotas = counts.selectExpr(
        "*", f"{quota_expr} - ({preceding_count_expr}) AS _due"
    )
    # One row per cluster: its boundary bucket and the number of rows to take from it. Both branches
    # below need these rows, so collect them to avoid recomputation.
    cutoff_rows = (
        bucket_quotas.filter("_due BETWEEN 1 AND count").drop("count").collect()
    )
    cutoffs = create_local_df(
        scored.sparkSession, cutoff_rows, "cluster int, _last bigint, _due bigint"
    )
    joined = bucketed.join(broadcast(cutoffs), "cluster")
    rank_expr = "row_number() OVER (PARTITION BY cluster ORDER BY _draw, id)"
    boundary_df = joined.filter("_band = _last").selectExpr(
        "*", f"{rank_expr} AS _rank"
    )
    sample_parts = (joined.filter("_band < _last"), boundary_df.filter("_rank <= _due"))
    return union_all(df.select(*scored.columns) for df in sample_parts)


def build_holdout_condition(products: DataFrame, one_in: int = 5, seed: int = 0) -> str:
    """Build a SQL predicate selecting exactly ceil(n / `one_in`) of the n unique ids at random."""
    sample = stratified_sample(products.selectExpr("id", "0 AS cluster"), one_in, seed)
    random_expr = _draw(seed)
    (threshold,) = sample.selectExpr(f"max({random_expr})").first()
    return "false" if threshold is None else f"({random_expr} <= {threshold}L)"


def _draw(seed: int) -> str:
    return random_long("id", "cluster sample", seed)
