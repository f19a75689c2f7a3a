"""Evaluate and compare Euclidean models. All models share each scan of the features."""

import math
from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larder.frames import create_local_df
from larder.functions.text import lookup_by_index, string_literal
from larder.models.centroid import CentroidModel
from larder.operators.assignment import (
    assign,
    assign_clusters_per_model,
    coordinate_columns,
    assign_clusters_with_cost,
    with_squared_distances,
)


def costs(features: DataFrame, models: Mapping[str, CentroidModel]) -> DataFrame:
    """Return `k`, `clusters_used`, the `largest` cluster size and total `cost` per `model_name`."""
    placeholder_rows = ((name, model.k, 0, 0.0) for name, model in models.items())
    stats_df = create_local_df(
        features.sparkSession,
        placeholder_rows,
        "model_name string, k int, size bigint, cost double",
    )
    if models:
        grouped = assign_clusters_per_model(features, models).groupBy(
            "model_name", "cluster"
        )
        cluster_stats_df = grouped.agg(
            expr("count(*) AS size"), expr("sum(cost) AS cost")
        )
        stats_df = stats_df.unionByName(cluster_stats_df, allowMissingColumns=True)
    return stats_df.groupBy("model_name").agg(
        expr("max(k) AS k"),
        expr("int(count_if(size > 0)) AS clusters_used"),
        expr("max(size) AS largest"),
        expr("sum(cost) AS cost"),
    )


def silhouette(features: DataFrame, model: CentroidModel) -> DataFrame:
    """Return `products` and mean `silhouette` per non-empty cluster, with the `overall` mean.

    A product scores (b - a) / max(a, b), where a is its mean squared distance to the rest of its
    cluster and b is the smallest such mean for any other cluster. The score is 0 in singleton
    clusters, or when only one cluster is non-empty.
    """
    grouped = _compute_silhouette_scores(
        assign_clusters_with_cost(features, model), model
    ).groupBy("cluster")
    means_df = grouped.agg(
        expr("count(*) AS products"), expr("avg(score) AS silhouette")
    )
    overall_expr = "sum(products * silhouette) OVER () / sum(products) OVER ()"
    return means_df.selectExpr("*", f"{overall_expr} AS overall")


def compute_model_agreement(
    features: DataFrame, models: Mapping[str, CentroidModel]
) -> DataFrame:
    """Compute the `adjusted_rand` index and first model's `purity` per name-ordered model pair.

    Both metrics come from the pair's contingency table. Products are counted once per combination
    of labels, and each pair's table is aggregated from those counts.
    """
    names = sorted(models)
    if len(names) < 2:
        schema = "model_a string, model_b string, adjusted_rand double, purity double"
        return create_local_df(features.sparkSession, [], schema)
    label_cols = [f"_cluster{index}" for index in range(len(names))]
    for name, label_col in zip(names, label_cols, strict=True):
        features = assign(features, models[name], label_col)
    pair_structs = ", ".join(
        f"struct({string_literal(names[a])} AS model_a, {string_literal(names[b])} AS model_b, "
        f"{label_cols[a]} AS a, {label_cols[b]} AS b)"
        for a, b in combinations(range(len(names)), 2)
    )
    counts_df = (
        features.groupBy(*label_cols)
        .count()
        .selectExpr("count", f"inline(array({pair_structs}))")
    )
    contingency_df = counts_df.groupBy("model_a", "model_b", "a", "b").agg(
        expr("sum(count) AS shared")
    )
    return _compute_agreement_metrics(contingency_df)


def _compute_silhouette_scores(scored_df: DataFrame, model: CentroidModel) -> DataFrame:
    """Return each point's `cluster` and exact silhouette `score` without pairwise distances.

    The mean squared distance to a cluster's members equals the squared distance to their mean plus
    their total variance, so one row of summary statistics per cluster is sufficient.
    """
    coord_cols = coordinate_columns(model.dimensions)
    agg_exprs = (
        "count(*)",
        f"array({', '.join(f'avg({col_name})' for col_name in coord_cols)})",
        "avg(cost)",
    )
    cluster_stats = sorted(
        scored_df.groupBy("cluster").agg(*map(expr, agg_exprs)).collect()
    )
    if len(cluster_stats) < 2:
        return scored_df.selectExpr("cluster", "0D AS score")
    means = list(model.centres)
    variances = [math.inf] * model.k
    corrections = [0.0] * model.k
    for cluster, size, mean, mean_cost in cluster_stats:
        means[cluster] = mean
        variances[cluster] = max(
            mean_cost - math.dist(mean, model.centres[cluster]) ** 2, 0.0
        )
        # Exclude the point itself from its mean intra-cluster distance; 0 marks a singleton.
        corrections[cluster] = size / (size - 1) if size > 1 else 0.0
    correction_expr = lookup_by_index(corrections, "cluster")
    distances_df = with_squared_distances(
        scored_df, model.with_centres(means), variances
    ).selectExpr(
        "cluster",
        f"gaps[cluster] * {correction_expr} AS a",
        "if(gaps[cluster] = best, sort_array(gaps)[1], best) AS b",
    )
    score_expr = f"if({correction_expr} = 0, 0D, coalesce(try_divide(b - a, greatest(a, b)), 0D))"
    return distances_df.selectExpr("cluster", f"{score_expr} AS score")


def _compute_agreement_metrics(contingency_df: DataFrame) -> DataFrame:
    """Compute ARI and purity, counting ordered pairs as decimals to avoid bigint overflow."""
    over_clause = "OVER (PARTITION BY model_a, model_b, {})".format
    cells_df = contingency_df.repartition("model_a", "model_b").selectExpr(
        "*",
        "cast(shared AS decimal(18, 0)) AS exact",
        f"sum(shared) {over_clause('a')} AS size_a",
        f"sum(shared) {over_clause('b')} AS size_b",
        f"row_number() {over_clause('a ORDER BY shared DESC')} = 1 AS is_largest",
    )
    totals_df = cells_df.groupBy("model_a", "model_b").agg(
        expr("double(sum(exact * (shared - 1))) AS in_both"),
        expr("double(sum(exact * (size_a - 1))) AS in_a"),
        expr("double(sum(exact * (size_b - 1))) AS in_b"),
        expr("double(sum(exact) * (sum(shared) - 1)) AS pairs"),
        expr("sum(if(is_largest, shared, 0)) / sum(shared) AS purity"),
    )
    numerator = "2 * (in_both * pairs - in_a * in_b)"
    denominator = "in_a * (pairs - in_b) + in_b * (pairs - in_a)"
    adjusted_rand_expr = (
        f"coalesce(try_divide({numerator}, {denominator}), 1D) AS adjusted_rand"
    )
    return totals_df.selectExpr("model_a", "model_b", adjusted_rand_expr, "purity")
