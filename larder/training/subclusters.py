"""Split each of a model's clusters into subclusters without changing the published labels."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf

from larder.functions.geometry import first_position, array_and_min, squared_distance
from larder.functions.text import lookup_by_index
from larder.models.centroid import CentroidModel
from larder.operators.assignment import coordinate_columns, assign_clusters_with_cost
from larder.training.kmeans import FitSpec, fit_kmeans_jointly

# Each term looks up its centre by cluster. More terms make methods too large for the JVM to compile.
_MAX_INLINE_TERMS = 32


def train_subclusters(
    features: DataFrame, model: CentroidModel, n_subclusters: int = 3, seed: int = 0
) -> list[CentroidModel]:
    """Train a model with up to `n_subclusters` centres on all members of each cluster.

    No cluster is collected into a single task. An empty cluster keeps its original centre.
    """
    specs = [
        FitSpec(n_subclusters, f"tinyint(cluster = {cluster})")
        for cluster in range(model.k)
    ]
    centre_sets = fit_kmeans_jointly(
        assign_clusters_with_cost(features, model), model.dimensions, specs, seed
    )
    return [
        model.with_centres(centres if len(centres) else [parent_centre])
        for parent_centre, centres in zip(model.centres, centre_sets, strict=True)
    ]


def assign_subclusters(
    features: DataFrame, model: CentroidModel, submodels: Sequence[CentroidModel]
) -> DataFrame:
    """Return each product's `id`, `cluster` and the `subcluster` from that cluster's submodel."""
    n_subclusters = max(submodel.k for submodel in submodels)
    axes = coordinate_columns(model.dimensions)
    # Pad smaller models with their last centre. Ties go to the first, so padding is never selected.
    centres = np.array(
        [
            [submodel.centres[min(i, submodel.k - 1)] for submodel in submodels]
            for i in range(n_subclusters)
        ]
    )
    assigned_df = assign_clusters_with_cost(features, model)
    if n_subclusters * model.dimensions <= _MAX_INLINE_TERMS:
        centre_exprs = (
            [lookup_by_index(values, "cluster") for values in subcentres.T]
            for subcentres in centres
        )
        distance_exprs = [squared_distance(axes, centre) for centre in centre_exprs]
        distances_df = assigned_df.selectExpr(
            "*", *array_and_min(distance_exprs, "gaps", "best")
        )
        return distances_df.selectExpr(
            "id", "cluster", f"{first_position('gaps', 'best')} subcluster"
        )

    @arrow_udf("int")
    def predict_subcluster(clusters: pa.Array, vectors: pa.Array) -> pa.Array:
        points = vectors.flatten().to_numpy().reshape(len(vectors), centres.shape[2])
        sq_distances = [
            np.square(points - subcentres[clusters.to_numpy()]).sum(axis=1)
            for subcentres in centres
        ]
        return pa.array(np.argmin(sq_distances, axis=0).astype(np.int32))

    subcluster = predict_subcluster("cluster", array(*axes))
    return assigned_df.select("id", "cluster", subcluster.alias("subcluster"))
