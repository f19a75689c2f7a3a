"""Standardise measures so that no single measure dominates distance calculations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from larder.models.centroid import ModelInput
from larder.operators.assignment import coordinate_columns, with_coordinates
from larder.operators.profiling import summarize
from larder.schema import MEASURE_NAMES, VECTOR_COLUMN


@dataclass(frozen=True)
class Scaling:
    """Scaling parameters for each model input, fitted on a snapshot of `products` rows."""

    inputs: tuple[ModelInput, ...]
    products: int


def fit_scaling(
    features: DataFrame, measures: Sequence[str] = MEASURE_NAMES
) -> Scaling:
    """Fit a scaling that gives non-null values mean 0 and sample standard deviation 1.

    Nulls and zero-variance measures map to 0.
    """
    summary = summarize(features, measures).collect()
    inputs = {}
    for row in summary:
        has_variance = row.known > 1 and row.lowest < row.highest and row.stddev > 0
        centre, scale = (
            (row.mean, row.stddev) if has_variance else (row.lowest or 0.0, 1.0)
        )
        inputs[row.measure] = ModelInput(
            row.measure, fill=centre, shift=centre, scale=scale
        )
    return Scaling(tuple(inputs[measure] for measure in measures), summary[0].products)


def to_vectors(features: DataFrame, inputs: Sequence[ModelInput]) -> DataFrame:
    """Return each `id` with its coordinates as the `features` array that bare models expect."""
    vector_expr = (
        f"array({', '.join(coordinate_columns(len(inputs)))}) AS {VECTOR_COLUMN}"
    )
    return with_coordinates(features, inputs).selectExpr("id", vector_expr)
