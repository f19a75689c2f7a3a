"""Small test inputs and brute-force reference implementations."""

import contextlib
import io

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from larder.models.centroid import CentroidModel, ModelInput
from larder.schema import MEASURE_NAMES
from larder.sources.catalog import table_path

# Products with over 20 g of fat are assigned to cluster 1, the rest to cluster 0.
FAT_MODEL = CentroidModel(
    [[0.0], [4.0]], [ModelInput("fat_100g", fill=0.0, shift=0.0, scale=10.0)]
)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows in ascending order, nulls first, with timestamps as UTC instants."""
    rows = zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of `df.explain` as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def read_local_features(data_dir: str) -> pd.DataFrame:
    """Read the feature snapshot into pandas, indexed and sorted by id."""
    return (
        pd.read_parquet(table_path(data_dir, "product_features"))
        .set_index("id")
        .sort_index()
    )


def to_pandas_by_id(df: DataFrame) -> pd.DataFrame:
    """Convert a result with one row per product to pandas, sorted like `read_local_features`."""
    return df.toArrow().to_pandas().set_index("id").sort_index()


def to_model_points(features: pd.DataFrame, model: CentroidModel) -> np.ndarray:
    """Return each row's coordinates after a staged model's imputation and scaling."""
    return np.column_stack(
        [(features[i.measure].fillna(i.fill) - i.shift) / i.scale for i in model.inputs]
    )


def standardise(features: pd.DataFrame) -> np.ndarray:
    """Scale each measure to mean 0 and standard deviation 1, filling missing values with 0."""
    measures = features[list(MEASURE_NAMES)]
    return ((measures - measures.mean()) / measures.std()).fillna(0).to_numpy()


def pairwise_squared_distances(points: np.ndarray, other_points) -> np.ndarray:
    """Return the squared distance matrix between `points` and `other_points`."""
    return np.square(points[:, None] - np.asarray(other_points)).sum(axis=2)


def nearest(points: np.ndarray, centres) -> np.ndarray:
    """Return each point's nearest centre index (lowest on ties)."""
    return pairwise_squared_distances(points, centres).argmin(axis=1)


def compute_cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the mean of each non-empty cluster."""
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def compute_cost(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the within-cluster sum of squared distances to the cluster means."""
    cluster_indices = np.unique(labels, return_inverse=True)[1]
    return np.square(
        points - compute_cluster_means(points, labels)[cluster_indices]
    ).sum()


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest cost of ten independent k-means fits, each run to convergence."""
    rng, costs = np.random.default_rng(7), []
    for _ in range(10):
        centres = [rng.choice(points)]
        while (
            len(centres) < k
            and (
                sq_distances := pairwise_squared_distances(points, centres).min(axis=1)
            ).any()
        ):
            centres.append(rng.choice(points, p=sq_distances / sq_distances.sum()))
        labels = nearest(points, centres)
        previous_labels = None
        while not np.array_equal(labels, previous_labels):
            labels, previous_labels = (
                nearest(points, compute_cluster_means(points, labels)),
                labels,
            )
        costs.append(compute_cost(points, labels))
    return min(costs)


def compute_silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette score from all pairwise squared distances."""
    scores = np.zeros(len(points))
    for i, sq_distances in enumerate(pairwise_squared_distances(points, points)):
        same_cluster = labels == labels[i]
        if same_cluster.sum() > 1 and not same_cluster.all():
            intra_cluster = sq_distances[same_cluster].sum() / (same_cluster.sum() - 1)
            inter_cluster = min(
                sq_distances[labels == label].mean()
                for label in np.unique(labels[~same_cluster])
            )
            scores[i] = (inter_cluster - intra_cluster) / max(
                intra_cluster, inter_cluster
            )
    return scores
