"""Select the number of clusters by silhouette score."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.errors import EmptyTrainingDataError
from larder.models.centroid import CentroidModel
from larder.operators.assignment import select_coordinates, with_coordinates
from larder.training.kmeans import FitSpec, fit_kmeans_jointly
from larder.training.passes import (
    ClusterTotals,
    sum_over_batches,
    centre_totals,
    extract_coordinates,
    nearest,
    squared_distances,
)
from larder.training.scaling import fit_scaling


@dataclass(frozen=True)
class Candidate:
    """A model trained for `k` clusters, with its cost and mean silhouette over all `products`."""

    k: int
    model: CentroidModel
    products: int
    cost: float
    silhouette: float


def train_candidates(
    features: DataFrame, k_values: Sequence[int], seed: int = 0
) -> list[Candidate]:
    """Train and evaluate one staged model per value of k, sharing each pass over the data."""
    scaling = fit_scaling(features)
    if not scaling.products:
        raise EmptyTrainingDataError("the feature snapshot is empty")
    points_df = with_coordinates(features, scaling.inputs)
    centre_sets = fit_kmeans_jointly(
        points_df, len(scaling.inputs), [FitSpec(k) for k in k_values], seed
    )
    points_df = select_coordinates(features, scaling.inputs)
    clusterings = list(
        zip(centre_sets, centre_totals(points_df, centre_sets), strict=True)
    )

    def sum_silhouettes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        coordinates = extract_coordinates(batch, batch.num_columns)
        return (
            _silhouettes(coordinates, *clustering).sum() for clustering in clusterings
        )

    scores = (
        np.array(sum_over_batches(points_df, sum_silhouettes, [()] * len(k_values)))
        / scaling.products
    )
    models = (CentroidModel(centres, scaling.inputs) for centres in centre_sets)
    return [
        Candidate(k, model, scaling.products, float(totals.costs.sum()), float(score))
        for k, model, (_, totals), score in zip(
            k_values, models, clusterings, scores, strict=True
        )
    ]


def select_best_candidate(candidates: Sequence[Candidate]) -> Candidate:
    """Return the candidate with the highest silhouette score, breaking ties by smallest `k`."""
    return max(candidates, key=lambda candidate: (candidate.silhouette, -candidate.k))


def _silhouettes(
    coordinates: np.ndarray, centres: np.ndarray, totals: ClusterTotals
) -> np.ndarray:
    """Compute each point's score as defined by `larder.operators.evaluation.silhouette`."""
    labels = nearest(coordinates, centres)[0]
    assigned_index = (labels, np.arange(len(labels)))
    sizes = totals.sizes[labels]
    with np.errstate(divide="ignore", invalid="ignore"):
        variances = np.maximum(totals.costs - totals.gains(centres), 0) / totals.sizes
        mean_sq_distances = (
            squared_distances(coordinates, totals.means(centres)) + variances[:, None]
        )
        intra_cluster = mean_sq_distances[assigned_index] * sizes / (sizes - 1)
        mean_sq_distances[assigned_index] = np.inf
        inter_cluster = mean_sq_distances[totals.sizes > 0].min(axis=0)
        # A singleton cluster or a single-cluster result gives NaN here, which is scored as 0.
        return np.nan_to_num(
            (inter_cluster - intra_cluster) / np.maximum(intra_cluster, inter_cluster)
        )
