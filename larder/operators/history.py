"""Reports on the history table. A run is one value of `processed_at`.

The primary key allows at most one row per product and run, so per-product windows stay small
regardless of catalogue size. Runs and clusters are skewed keys: rows are always aggregated first,
and windows over those keys operate only on the resulting counts.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from larder.functions.measures import is_valid
from larder.functions.times import instant, utc_month
from larder.operators.cleaning import conform_schema
from larder.operators.keyed import with_share
from larder.operators.naming import with_product_names

_PRODUCT_WINDOW = "OVER (PARTITION BY id ORDER BY processed_at)"
# 2**14 registers give a standard error of 0.8% in at most 16 kB.
_HLL_LG_CONFIG_K = 14


def compute_histogram(history: DataFrame) -> DataFrame:
    """Count rows per `cluster` across runs as `cnt`, with the total as `n`, sorted by cluster."""
    counts = history.groupBy("cluster").agg(expr("count(*) AS cnt"))
    return counts.selectExpr("*", "sum(cnt) OVER () AS n").orderBy("cluster")


def compute_combined_histogram(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute the cluster histogram of both inputs, with the count of new rows as `appended`."""
    combined = existing_df.selectExpr("cluster", "false AS is_new").unionByName(
        new_df.selectExpr("cluster", "true AS is_new")
    )
    counts = combined.groupBy("cluster").agg(
        expr("count(*) AS cnt"), expr("count_if(is_new) AS appended")
    )
    return counts.selectExpr("*", "sum(cnt) OVER () AS n").orderBy("cluster")


def count_by_run_and_cluster(history: DataFrame) -> DataFrame:
    """Count rows per run and cluster as `cnt`."""
    return history.groupBy("processed_at", "cluster").agg(expr("count(*) AS cnt"))


def check_key_uniqueness(history: DataFrame) -> DataFrame:
    """Count rows (`cnt`) and distinct ids (`products`) per run and cluster. They should match."""
    return history.groupBy("processed_at", "cluster").agg(
        expr("count(*) AS cnt"), expr("count(DISTINCT id) AS products")
    )


def get_latest_assignments(history: DataFrame) -> DataFrame:
    """Return each product's latest `cluster` and `processed_at`, and its `first_processed_at`."""
    return history.groupBy("id").agg(
        expr("max_by(cluster, processed_at) AS cluster"),
        expr("max(processed_at) AS processed_at"),
        expr("min(processed_at) AS first_processed_at"),
    )


def merge_run(
    current: DataFrame, assignments: DataFrame, run_at: datetime
) -> DataFrame:
    """Upsert a run into the latest assignments. Only a strictly newer assignment replaces one."""
    updates = assignments.selectExpr(
        "id", "cluster AS new_cluster", f"{instant(run_at)} AS new_at"
    )
    return current.join(updates, "id", "full").selectExpr(
        "id",
        "if(processed_at IS NULL OR new_at > processed_at, new_cluster, cluster) AS cluster",
        "greatest(processed_at, new_at) AS processed_at",
        "least(first_processed_at, new_at) AS first_processed_at",
    )


def get_changed_assignments(
    assignments: DataFrame, history: DataFrame, run_at: datetime
) -> DataFrame:
    """Return assignments not yet in the run that are new or differ from `previous_cluster`."""
    latest = get_latest_assignments(
        history.filter(f"processed_at <= {instant(run_at)}")
    ).selectExpr(
        "id",
        "cluster AS previous_cluster",
        f"processed_at = {instant(run_at)} AS in_run",
    )
    return (
        assignments.join(latest, "id", "left")
        .filter(
            "previous_cluster IS NULL OR (cluster <> previous_cluster AND NOT in_run)"
        )
        .selectExpr(
            "id", "cluster", "previous_cluster", f"{instant(run_at)} AS processed_at"
        )
    )


def compute_current_cluster_sizes(history: DataFrame) -> DataFrame:
    """Compute `products` and `share` per cluster from the latest assignments.

    `stale` counts the products whose latest assignment predates the last run.
    """
    counts = count_by_run_and_cluster(get_latest_assignments(history)).selectExpr(
        "*",
        "processed_at < max(processed_at) OVER () AS is_stale",
        "sum(cnt) OVER () AS total",
    )
    return counts.groupBy("cluster").agg(
        expr("sum(cnt) AS products"),
        expr("sum(if(is_stale, cnt, 0)) AS stale"),
        expr("sum(cnt) / max(total) AS share"),
    )


def compute_run_shares(history: DataFrame) -> DataFrame:
    """Compute `products`, `share` and `previous_share` per run for every cluster ever published."""
    counts = count_by_run_and_cluster(history).selectExpr(
        "*", "collect_set(cluster) OVER () AS clusters"
    )
    runs = counts.groupBy("processed_at").agg(
        expr("map_from_entries(collect_list(struct(cluster, cnt))) AS sizes"),
        expr("sum(cnt) AS total"),
        expr("any_value(clusters) AS clusters"),
    )
    size_expr = "coalesce(try_element_at(sizes, cluster), 0)"
    shares = runs.selectExpr("*", "explode(clusters) AS cluster").selectExpr(
        "processed_at",
        "cluster",
        f"{size_expr} AS products",
        f"{size_expr} / total AS share",
    )
    previous_share_expr = "lag(share) OVER (PARTITION BY cluster ORDER BY processed_at)"
    return shares.selectExpr("*", f"{previous_share_expr} AS previous_share")


def with_previous_assignment(history: DataFrame) -> DataFrame:
    """Add `previous_cluster` and `previous_at` from the product's preceding row."""
    return history.selectExpr(
        "*",
        f"lag(cluster) {_PRODUCT_WINDOW} AS previous_cluster",
        f"lag(processed_at) {_PRODUCT_WINDOW} AS previous_at",
    )


def get_product_transitions(history: DataFrame) -> DataFrame:
    """Return `from_cluster` and `to_cluster` for every row after a product's first."""
    transitions = with_previous_assignment(history).filter(
        "previous_cluster IS NOT NULL"
    )
    return transitions.selectExpr(
        "id",
        "processed_at",
        "previous_cluster AS from_cluster",
        "cluster AS to_cluster",
    )


def count_transitions(history: DataFrame) -> DataFrame:
    """Count `products` per run and cluster transition, with their `share` of the `from_cluster`."""
    grouped = get_product_transitions(history).groupBy(
        "processed_at", "from_cluster", "to_cluster"
    )
    return with_share(
        grouped.agg(expr("count(*) AS products")), "processed_at", "from_cluster"
    )


def audit_runs(history: DataFrame) -> DataFrame:
    """Diff each run against the previous: `added`, `dropped`, `moved`, `unchanged`, `is_repeat`.

    No self-join is needed: a product is in both runs if and only if its previous row is from the
    previous run.
    """
    run_pair_counts = (
        with_previous_assignment(history)
        .groupBy("processed_at", "previous_at")
        .agg(
            expr("count(*) AS cnt"),
            expr("count_if(cluster <> previous_cluster) AS moves"),
        )
    )
    run_stats = run_pair_counts.groupBy("processed_at").agg(
        expr("sum(cnt) AS products"),
        expr("max(struct(previous_at, cnt, moves)) AS origin"),
    )
    run_window = "OVER (ORDER BY processed_at)"
    is_consecutive = f"origin.previous_at = lag(processed_at) {run_window}"
    compared = run_stats.selectExpr(
        "processed_at",
        "products",
        f"lag(products, 1, 0) {run_window} AS earlier_products",
        f"if({is_consecutive}, origin.cnt, 0) AS in_both",
        f"if({is_consecutive}, origin.moves, 0) AS moved",
    )
    return compared.selectExpr(
        "processed_at",
        "products",
        "products - in_both AS added",
        "earlier_products - in_both AS dropped",
        "moved",
        "in_both - moved AS unchanged",
        "products = in_both AND earlier_products = in_both AND moved = 0 AS is_repeat",
    )


def build_assignment_intervals(history: DataFrame) -> DataFrame:
    """Collapse a product's consecutive assignments to the same cluster into SCD Type 2 intervals.

    Each interval has `valid_from`, an exclusive `valid_to`, and its row count as `publishes`.
    """
    numbered = with_previous_assignment(history).selectExpr(
        "*",
        f"row_number() {_PRODUCT_WINDOW} AS position",
        """count(*) OVER (PARTITION BY id ORDER BY processed_at
                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS length""",
    )
    return numbered.filter("NOT cluster <=> previous_cluster").selectExpr(
        "id",
        "cluster",
        "processed_at AS valid_from",
        f"lead(processed_at) {_PRODUCT_WINDOW} AS valid_to",
        f"coalesce(lead(position) {_PRODUCT_WINDOW}, length + 1) - position AS publishes",
    )


def find_most_unstable_products(
    history: DataFrame, products: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the top products by cluster `switches`, breaking ties by fewer `publishes` then id."""
    stats = (
        with_previous_assignment(history)
        .groupBy("id")
        .agg(
            expr("count_if(cluster <> previous_cluster) AS switches"),
            expr("count(*) AS publishes"),
            expr("count(DISTINCT cluster) AS clusters"),
        )
    )
    top = (
        stats.filter("switches > 0")
        .orderBy(desc("switches"), "publishes", "id")
        .limit(top_n)
    )
    rank_expr = "row_number() OVER (ORDER BY switches DESC, publishes, id) AS place"
    enriched = with_product_names(top.selectExpr(rank_expr, "*"), products, top_n)
    return enriched.select("place", "id", "name", "switches", "publishes", "clusters")


def compute_coverage(products: DataFrame, history: DataFrame) -> DataFrame:
    """Return each id's scoring `status` and `last_processed_at`.

    The status is one of orphan, rejected, unscored, stale or current.
    """
    catalogue = conform_schema(products).selectExpr("id", f"{is_valid()} AS is_valid")
    combined = catalogue.unionByName(
        history.select("id", "processed_at"), allowMissingColumns=True
    )
    per_id = combined.groupBy("id").agg(
        expr("bool_or(is_valid) AS is_valid"),
        expr("max(processed_at) AS last_processed_at"),
    )
    return per_id.withColumn(
        "last_run", history.agg(F.max("processed_at")).scalar()
    ).selectExpr(
        "id",
        """CASE WHEN is_valid IS NULL THEN 'orphan'
                WHEN NOT is_valid THEN 'rejected'
                WHEN last_processed_at IS NULL THEN 'unscored'
                WHEN last_processed_at < last_run THEN 'stale'
                ELSE 'current' END AS status""",
        "last_processed_at",
    )


def build_monthly_sketches(history: DataFrame) -> DataFrame:
    """Compute exact `publishes` and a HyperLogLog id `sketch` per `month_start` and `cluster`."""
    month = expr(utc_month("processed_at")).alias("month_start")
    return history.groupBy(month, "cluster").agg(
        expr("count(*) AS publishes"),
        expr(f"hll_sketch_agg(id, {_HLL_LG_CONFIG_K}) AS sketch"),
    )


def estimate_distinct_products(sketches: DataFrame) -> DataFrame:
    """Estimate distinct `products` and `products_to_date` per month and cluster from sketches."""
    cumulative_sketch_expr = (
        "hll_union_agg(sketch) OVER (PARTITION BY cluster ORDER BY month_start)"
    )
    return sketches.selectExpr(
        "month_start",
        "cluster",
        "publishes",
        "hll_sketch_estimate(sketch) AS products",
        f"hll_sketch_estimate({cumulative_sketch_expr}) AS products_to_date",
    )
