"""Profile the clusters that a staged model assigns to a feature snapshot.

Cluster sizes can be heavily skewed, so a cluster's rows are never shuffled to one task. Statistics
come from partial aggregates and, at no more than one row per cluster, are broadcast back to the
products.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, percentile_approx, struct

from larder.frames import create_local_df
from larder.functions.geometry import dot_product
from larder.functions.measures import known_count
from larder.functions.text import double_literal
from larder.models.centroid import CentroidModel
from larder.operators.assignment import (
    assign,
    coordinate_columns,
    assign_clusters_with_cost,
    with_coordinates,
)
from larder.operators.keyed import top_n_per_group, with_share
from larder.operators.naming import with_product_names
from larder.operators.profiling import summarize
from larder.schema import MEASURE_NAMES, RAW_MEASURE_NAMES

# One task per cluster merges the quantile sketches from every partition, regardless of row count.
_MAX_SKETCHES_TO_MERGE = 16_384


def sizes(features: DataFrame, model: CentroidModel) -> DataFrame:
    """Count `products` and `unknown_products` (all measures null) per cluster, even if empty."""
    scored_df = assign(features, model).selectExpr(
        "cluster", f"{known_count(MEASURE_NAMES)} AS known"
    )
    placeholder_rows = ((cluster, None) for cluster in range(model.k))
    all_clusters_df = create_local_df(
        features.sparkSession, placeholder_rows, "cluster int, known int"
    )
    return (
        scored_df.unionByName(all_clusters_df)
        .groupBy("cluster")
        .agg(
            expr("count(known) AS products"),
            expr("count_if(known = 0) AS unknown_products"),
        )
    )


def profile_clusters(features: DataFrame, model: CentroidModel) -> DataFrame:
    """Summarize the non-null values per cluster and measure, in their original units."""
    return summarize(assign(features, model), by=["cluster"]).select(
        "cluster", "measure", "products", "known", "mean", "stddev", "lowest", "highest"
    )


def estimate_quantiles(
    features: DataFrame,
    model: CentroidModel,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate percentiles per cluster and measure, with a rank error up to `known / accuracy`."""
    probabilities = [percentile / 100 for percentile in percentiles]
    sketch_exprs = (
        struct(
            F.count(name).alias("known"),
            percentile_approx(name, probabilities, accuracy).alias("found"),
        ).alias(name)
        for name in MEASURE_NAMES
    )
    scored_df = assign(features, model).coalesce(_MAX_SKETCHES_TO_MERGE)
    wide_df = scored_df.groupBy("cluster").agg(*sketch_exprs)
    estimates_df = wide_df.unpivot(
        "cluster", list(MEASURE_NAMES), "measure", "figures"
    ).selectExpr(
        "cluster",
        "measure",
        "figures.known",
        "posexplode(figures.found) AS (pos, estimate)",
    )
    percent_expr = f"array({', '.join(map(str, percentiles))})[pos] AS percent"
    return estimates_df.selectExpr(
        "cluster", "measure", percent_expr, "known", "estimate"
    )


def find_exemplars(
    features: DataFrame, model: CentroidModel, products_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each cluster's `top_n` products nearest the centroid, with names; ties sort by id."""
    nearest_df = top_n_per_group(
        _compute_centre_distances(features, model),
        ["cluster"],
        ["distance", "id"],
        top_n,
    )
    named_df = with_product_names(nearest_df, products_df, top_n * model.k)
    return named_df.select("cluster", "place", "id", "name", "distance")


def find_outliers(
    features: DataFrame, model: CentroidModel, num_stddevs: float = 3.0
) -> DataFrame:
    """Return products whose centroid distance has a within-cluster z-score above `num_stddevs`."""
    distances_df = _compute_centre_distances(features, model)
    # Skip zero-variance clusters: rounding could put the mean just below their identical distances.
    threshold_expr = f"""if(min(distance) < max(distance),
                       avg(distance) + {double_literal(num_stddevs)} * stddev(distance), NULL)"""
    thresholds_df = distances_df.groupBy("cluster").agg(
        expr(f"{threshold_expr} AS threshold")
    )
    outliers_df = distances_df.join(broadcast(thresholds_df), "cluster").filter(
        "distance > threshold"
    )
    return outliers_df.select("id", "cluster", "distance", "threshold")


def count_missing_patterns(features: DataFrame, model: CentroidModel) -> DataFrame:
    """Count `products` per cluster and `known_mask`, with their `share` of that mask's total.

    The mask has one digit per measure: 1 if present, 0 if null.
    """
    mask_bits = ", ".join(f"if({name} IS NULL, '0', '1')" for name in MEASURE_NAMES)
    masks_df = assign(features, model).selectExpr(
        f"concat({mask_bits}) AS known_mask", "cluster"
    )
    counts_df = masks_df.groupBy("known_mask", "cluster").agg(
        expr("count(*) AS products")
    )
    return with_share(counts_df, "known_mask")


def compute_feature_subset_impact(
    features: DataFrame,
    model: CentroidModel,
    subset_cols: Sequence[str] = RAW_MEASURE_NAMES,
) -> DataFrame:
    """Count `products` by `full_cluster` (all measures) and `narrow_cluster` (`subset_cols`)."""
    subset_df = assign(features, model, "full_cluster").select(
        "full_cluster", *subset_cols
    )
    grouped = assign(subset_df, model, "narrow_cluster").groupBy(
        "full_cluster", "narrow_cluster"
    )
    return with_share(grouped.agg(expr("count(*) AS products")), "full_cluster")


def impute_cluster_means(features: DataFrame, model: CentroidModel) -> DataFrame:
    """Impute nulls with the cluster mean, or else the global mean, and count them in `filled`."""
    scored_df = assign(features, model)
    totals_df = scored_df.groupBy("cluster").agg(
        *(
            expr(f"struct(sum({m}) AS total, count({m}) AS known) AS {m}")
            for m in MEASURE_NAMES
        )
    )
    mean_exprs = (f"""coalesce(try_divide({name}.total, {name}.known),
                     try_divide(sum({name}.total) OVER (), sum({name}.known) OVER ()))
            AS mean_{name}""" for name in MEASURE_NAMES)
    imputed_count = " + ".join(
        f"int({m} IS NULL AND mean_{m} IS NOT NULL)" for m in MEASURE_NAMES
    )
    return scored_df.join(
        broadcast(totals_df.selectExpr("cluster", *mean_exprs)), "cluster"
    ).selectExpr(
        "id",
        "cluster",
        *(f"coalesce({name}, mean_{name}) AS {name}" for name in MEASURE_NAMES),
        f"{imputed_count} AS filled",
    )


def compute_pca_projection(features: DataFrame, model: CentroidModel) -> DataFrame:
    """Return each product's `cluster` and first two principal component scores, `pc1` and `pc2`."""
    coord_cols = coordinate_columns(model.dimensions)
    row_idx, col_idx = np.tril_indices(model.dimensions)
    terms = [
        *coord_cols,
        *(
            f"{coord_cols[i]} * {coord_cols[j]}"
            for i, j in zip(row_idx, col_idx, strict=True)
        ),
    ]
    sum_exprs = ", ".join(f"coalesce(sum({term}), 0)" for term in terms)
    points_df = with_coordinates(features, model.inputs)
    count, totals = points_df.selectExpr("count(*)", f"array({sum_exprs})").first()
    mean, second_moments = np.split(
        np.array(totals) / max(count, 1), [model.dimensions]
    )
    covariance = np.zeros((model.dimensions, model.dimensions))
    covariance[row_idx, col_idx] = second_moments - mean[row_idx] * mean[col_idx]
    centred_exprs = [
        f"({x} - {double_literal(m)})" for x, m in zip(coord_cols, mean, strict=True)
    ]
    pc1, pc2 = (
        dot_product(centred_exprs, axis) for axis in _top_two_eigenvectors(covariance)
    )
    return assign_clusters_with_cost(features, model).selectExpr(
        "id", "cluster", f"{pc1} pc1", f"{pc2} pc2"
    )


def _top_two_eigenvectors(lower_triangle: np.ndarray) -> list[np.ndarray]:
    """Return the top two unit eigenvectors, signed so the largest-magnitude entry is positive.

    For one-dimensional input, the second vector is zero.
    """
    vectors = np.linalg.eigh(lower_triangle).eigenvectors.T[::-1]
    # Treat magnitudes within floating-point tolerance as tied, and use the first such entry.
    is_max = np.abs(vectors) >= np.abs(vectors).max(axis=1, keepdims=True) - 1e-12
    oriented = [
        axis * np.sign(axis[mask][0])
        for axis, mask in zip(vectors, is_max, strict=True)
    ]
    return [*oriented, np.zeros(len(vectors))][:2]


def _compute_centre_distances(features: DataFrame, model: CentroidModel) -> DataFrame:
    return assign_clusters_with_cost(features, model).selectExpr(
        "id", "cluster", "sqrt(cost) AS distance"
    )
