"""Distinguish stable clusters from training artefacts using Hennig's cluster-wise bootstrap."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larder.frames import create_local_df
from larder.functions.draws import bootstrap_weight
from larder.models.centroid import CentroidModel
from larder.operators.assignment import (
    coordinate_columns,
    assign_clusters_with_cost,
    with_coordinates,
)
from larder.training.kmeans import FitSpec, fit_kmeans_jointly
from larder.training.passes import sum_over_batches, extract_coordinates, nearest

RECOVERY_THRESHOLD = 0.75
DISSOLUTION_THRESHOLD = 0.5


def bootstrap_stability(
    features: DataFrame, model: CentroidModel, resamples: int = 20, seed: int = 0
) -> DataFrame:
    """Retrain from scratch on bootstrap resamples and measure each saved cluster's stability.

    Resamples are represented as per-product weights, so the table is never copied. In each one, a
    saved cluster's score is its highest Jaccard similarity to any new cluster, over all products.
    Returns one row per `cluster` with its `products`, the number of `resamples` scored,
    `mean_jaccard`, `lowest_jaccard` and the fractions of resamples in which it was recovered or
    dissolved. Empty clusters are not scored.
    """
    specs = [
        FitSpec(model.k, bootstrap_weight("id", i, seed)) for i in range(resamples)
    ]
    centre_sets = fit_kmeans_jointly(
        with_coordinates(features, model.inputs), model.dimensions, specs, seed
    )
    scores = [(cluster, 0, None) for cluster in range(model.k)]
    for contingency in _compute_contingency_tables(
        features, model, [centres for centres in centre_sets if len(centres)]
    ):
        for cluster in np.flatnonzero(contingency.any(axis=1)):
            size = contingency[cluster].sum()
            jaccards = contingency[cluster] / (
                size + contingency.sum(axis=0) - contingency[cluster]
            )
            scores.append((cluster, int(size), jaccards.max()))
    scores_df = create_local_df(
        features.sparkSession, scores, "cluster int, products long, jaccard double"
    )
    return scores_df.groupBy("cluster").agg(
        expr("max(products) AS products"),
        expr("int(count(jaccard)) AS resamples"),
        expr("avg(jaccard) AS mean_jaccard"),
        expr("min(jaccard) AS lowest_jaccard"),
        expr(f"avg(int(jaccard >= {RECOVERY_THRESHOLD})) AS recovered_share"),
        expr(f"avg(int(jaccard <= {DISSOLUTION_THRESHOLD})) AS dissolved_share"),
    )


def _compute_contingency_tables(
    features: DataFrame, model: CentroidModel, centre_sets: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Count products per (saved cluster, new cluster) pair for each set of centres."""
    k, dimensions = model.k, model.dimensions

    def count_label_pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        coordinates = extract_coordinates(batch, dimensions)
        saved_labels = batch["cluster"].to_numpy()
        for centres in centre_sets:
            yield np.bincount(
                saved_labels * k + nearest(coordinates, centres)[0], minlength=k * k
            )

    assigned_df = assign_clusters_with_cost(features, model).select(
        "cluster", *coordinate_columns(dimensions)
    )
    return (
        sum_over_batches(assigned_df, count_label_pairs, [(k, k)] * len(centre_sets))
        if centre_sets
        else []
    )
