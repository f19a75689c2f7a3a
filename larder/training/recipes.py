"""Training for the three model types used in scoring: full, fast and bare."""

import logging

from pyspark.sql import DataFrame

from larder.errors import EmptyTrainingDataError
from larder.functions.draws import random_uniform
from larder.functions.geometry import is_finite_vector
from larder.functions.text import double_literal
from larder.models.centroid import CentroidModel
from larder.operators.assignment import (
    coordinate_columns,
    with_double_vectors,
    with_coordinates,
)
from larder.schema import MEASURE_NAMES, VECTOR_COLUMN
from larder.training.kmeans import FitSpec, fit_kmeans_jointly
from larder.training.scaling import Scaling, fit_scaling

log = logging.getLogger(__name__)


def train_on_measures(features: DataFrame, k: int = 8, seed: int = 0) -> CentroidModel:
    """Train a staged model (standard scaling and `k` centres) on the full feature snapshot."""
    return _train_scaled(features, fit_scaling(features), k, seed)


def train_on_sample(
    features: DataFrame,
    k: int = 8,
    fraction: float = 0.1,
    min_rows: int = 2_000,
    seed: int = 0,
) -> tuple[CentroidModel, str]:
    """Return a staged model with centres fitted on a uniform sample, and the sample's SQL predicate.

    The sample holds about `fraction` of the products, with a minimum of about `min_rows` if there
    are that many.
    """
    scaling = fit_scaling(features)
    sample_rate = max(fraction, min_rows / max(scaling.products, 1))
    sample_predicate = f"{random_uniform('id', 'training sample', seed)} < {double_literal(sample_rate)}"
    return (
        _train_scaled(features.filter(sample_predicate), scaling, k, seed),
        sample_predicate,
    )


def train_on_vectors(
    rows: DataFrame, k: int = 12, dimensions: int = len(MEASURE_NAMES), seed: int = 0
) -> CentroidModel:
    """Train a bare model on finite vectors of length `dimensions`, logging how many are skipped."""
    vectors_df = with_double_vectors(rows, VECTOR_COLUMN)
    is_valid = is_finite_vector(VECTOR_COLUMN, dimensions)
    total_count, valid_count = vectors_df.selectExpr(
        "count(*)", f"count_if({is_valid})"
    ).first()
    log.info(
        "training on %d vectors; %d are unusable and left out",
        valid_count,
        total_count - valid_count,
    )
    if not valid_count:
        raise EmptyTrainingDataError(
            f"none of the {total_count} vectors has {dimensions} finite elements"
        )
    coordinate_exprs = (
        f"{VECTOR_COLUMN}[{i}] AS {axis}"
        for i, axis in enumerate(coordinate_columns(dimensions))
    )
    # Ids may be null or duplicated, so key the random sampling on a hash of each distinct vector.
    distinct_df = (
        vectors_df.filter(is_valid)
        .selectExpr(*coordinate_exprs)
        .groupBy(*coordinate_columns(dimensions))
        .count()
    )
    points_df = distinct_df.selectExpr(
        "*", f"xxhash64({', '.join(coordinate_columns(dimensions))}) AS id"
    )
    return CentroidModel(
        fit_kmeans_jointly(points_df, dimensions, [FitSpec(k, "count")], seed)[0]
    )


def _train_scaled(
    features: DataFrame, scaling: Scaling, k: int, seed: int
) -> CentroidModel:
    if not scaling.products:
        raise EmptyTrainingDataError("the feature snapshot is empty")
    points_df = with_coordinates(features, scaling.inputs)
    (centres,) = fit_kmeans_jointly(points_df, len(scaling.inputs), [FitSpec(k)], seed)
    return CentroidModel(centres, scaling.inputs)
