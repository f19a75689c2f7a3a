"""Refit a saved model's centres on newer data, preserving cluster ids and scaling."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from larder.frames import cached
from larder.models.centroid import CentroidModel
from larder.operators.assignment import select_coordinates, require_euclidean
from larder.training.passes import ClusterTotals, centre_totals

# Floating-point sums vary with summation order; that noise must not count as centre movement.
_CONVERGENCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class CountedModel:
    """A model and the number of points assigned to each of its centres."""

    model: CentroidModel
    members: tuple[int, ...]

    def rows(self) -> list[tuple[int, str, float, int]]:
        """Return one `COUNTED_MODEL_SCHEMA` row per centre and input."""
        return [
            (cluster, measure, coordinate, self.members[cluster])
            for cluster, centre in enumerate(self.model.centres)
            for measure, coordinate in zip(self.model.measures, centre, strict=True)
        ]


COUNTED_MODEL_SCHEMA = "cluster int, measure string, coordinate double, members bigint"


def refit(
    features: DataFrame, model: CentroidModel, max_iterations: int = 10
) -> CountedModel:
    """Warm-start Lloyd's algorithm from the model's centres, which MLlib's k-means cannot do.

    Each iteration computes the cluster means in one pass. Empty clusters keep their centres.
    """
    require_euclidean(model)
    centres = np.array(model.centres)
    with cached(select_coordinates(features, model.inputs)) as points_df:
        (totals,) = centre_totals(points_df, [centres])
        for _ in range(max_iterations):
            if np.allclose(
                totals.means(centres),
                centres,
                rtol=_CONVERGENCE_TOLERANCE,
                atol=_CONVERGENCE_TOLERANCE,
            ):
                break
            centres = totals.means(centres)
            (totals,) = centre_totals(points_df, [centres])
    return CountedModel(model.with_centres(centres), tuple(map(int, totals.sizes)))


def update_model(state: CountedModel, features: DataFrame) -> CountedModel:
    """Assign new points to their nearest centres and update each centre to its cumulative mean."""
    require_euclidean(state.model)
    centres = np.array(state.model.centres)
    sizes = np.array(state.members)
    (increment,) = centre_totals(
        select_coordinates(features, state.model.inputs), [centres]
    )
    cumulative = ClusterTotals(
        increment.sizes + sizes,
        increment.costs,
        increment.sums + sizes[:, None] * centres,
    )
    return CountedModel(
        state.model.with_centres(cumulative.means(centres)),
        tuple(map(int, cumulative.sizes)),
    )
