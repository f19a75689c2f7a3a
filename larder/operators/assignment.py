"""Assign rows to their nearest centroid without a join or a shuffle.

Centroids are inlined as literals in generated code. Models too large to inline are scored with
NumPy on Arrow batches instead, with the same result.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, arrow_udf, col, when
from pyspark.sql.types import ArrayType, NumericType, UserDefinedType

from larder.errors import ModelMismatchError
from larder.frames import (
    with_columns_no_pushdown,
    find_fields,
    unpivot_fields,
    require_field,
)
from larder.functions import geometry
from larder.functions.text import double_literal, quoted
from larder.models.centroid import (
    BARE,
    COSINE,
    EUCLIDEAN,
    STAGED,
    CentroidModel,
    ModelInput,
)

# Above these limits the JVM stops JIT-compiling the generated methods, making them 10x slower.
_MAX_INLINE_CENTRES = 64
_MAX_INLINE_DIMENSIONS = 16
_MAX_INLINE_TERMS = 448


def coordinate_columns(dimensions: int) -> list[str]:
    """Return the coordinate column names, one per dimension."""
    return [f"_x{index}" for index in range(dimensions)]


def with_coordinates(df: DataFrame, inputs: Sequence[ModelInput]) -> DataFrame:
    """Add coordinates by imputing and scaling the measures. Missing columns are treated as null."""
    fields = find_fields(df, (spec.measure for spec in inputs))
    coordinate_exprs = []
    for spec, col_name in zip(inputs, coordinate_columns(len(inputs)), strict=True):
        value = f"double({quoted(spec.measure) if spec.measure in fields else 'NULL'})"
        coordinate_exprs.append(
            f"{geometry.impute_and_scale(value, spec.fill, spec.shift, spec.scale)} {col_name}"
        )
    return df.selectExpr("*", *coordinate_exprs)


def select_coordinates(df: DataFrame, inputs: Sequence[ModelInput]) -> DataFrame:
    """Select only the coordinate columns computed by `with_coordinates`."""
    return with_coordinates(df, inputs).selectExpr(*coordinate_columns(len(inputs)))


def with_double_vectors(df: DataFrame, column: str) -> DataFrame:
    """Convert a column of MLlib vectors or numeric arrays to `array<double>`."""
    data_type = require_field(df, column).dataType
    if data_type.simpleString() == "array<double>":
        return df
    if isinstance(data_type, UserDefinedType):
        vector = col(quoted(column))
        return df.withColumn(column, when(vector.isNotNull(), vector_to_array(vector)))
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return df.withColumn(column, F.expr(f"cast({quoted(column)} AS array<double>)"))
    raise ModelMismatchError(
        f"column {column} holds {data_type.simpleString()}, not vectors"
    )


def valid_vector_condition(model: CentroidModel) -> str:
    """Build a SQL predicate for vectors a bare model can score. Cosine excludes zero vectors."""
    vector = quoted(model.vector_column)
    is_finite = geometry.is_finite_vector(vector, model.dimensions)
    if model.metric == COSINE:
        return f"({is_finite} AND {geometry.largest_magnitude(vector)} > 0)"
    return is_finite


def split_valid_vectors(
    df: DataFrame, model: CentroidModel
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, invalid) by whether a bare model can score their vector."""
    vectors_df = with_double_vectors(df, model.vector_column)
    return vectors_df.filter(valid_vector_condition(model)), vectors_df.filter(
        f"NOT {valid_vector_condition(model)}"
    )


def assign_clusters_with_cost(df: DataFrame, model: CentroidModel) -> DataFrame:
    """Add coordinates, `cluster` and `cost` (the squared distance to the assigned centroid)."""
    require_euclidean(model)
    return _with_nearest_centre(
        _with_model_coordinates(df, model), model, "cluster", "cost"
    )


def assign(
    df: DataFrame,
    model: CentroidModel,
    label_col: str = "cluster",
    cost: str | None = None,
) -> DataFrame:
    """Add the index of the nearest centroid as `label_col`, breaking ties by lowest index.

    If `cost` is set, add a column of that name with the squared Euclidean distance to the centroid.
    The label is undefined for vectors that fail `valid_vector_condition`.
    """
    if cost:
        require_euclidean(model)
    if model.kind == BARE and not can_inline_distances(model):
        return _with_nearest_centre(
            with_double_vectors(df, model.vector_column), model, label_col, cost
        )
    points_df = _with_model_coordinates(df, model)
    return _with_nearest_centre(points_df, model, label_col, cost).drop(
        *coordinate_columns(model.dimensions)
    )


def assign_clusters_per_model(
    df: DataFrame, models: Mapping[str, CentroidModel]
) -> DataFrame:
    """Return `model_name`, `cluster` and `cost` for each row and model, using a single scan."""
    exprs_by_model = {}
    for index, (name, model) in enumerate(models.items()):
        df = assign(df, model, f"_cluster{index}", f"_cost{index}")
        exprs_by_model[name] = f"_cluster{index} AS cluster, _cost{index} AS cost"
    return unpivot_fields(df, [], "model_name", exprs_by_model)


def with_squared_distances(
    points_df: DataFrame, model: CentroidModel, biases: Sequence[float] | None = None
) -> DataFrame:
    """Add `gaps` (the squared distance to each centroid plus its bias) and `best` (the minimum)."""
    coord_cols, biases = coordinate_columns(model.dimensions), biases or [0.0] * model.k
    if can_inline_distances(model):
        distance_exprs = (
            geometry.squared_distance(coord_cols, centre) for centre in model.centres
        )
        adjusted_exprs = [
            f"{expr} + {double_literal(bias)}" if bias else expr
            for expr, bias in zip(distance_exprs, biases, strict=True)
        ]
        return points_df.selectExpr(
            "*", *geometry.array_and_min(adjusted_exprs, "gaps", "best")
        )
    centres = np.array(model.centres)

    @arrow_udf("array<double>")
    def compute_distances(points: pa.Array) -> pa.Array:
        coordinates = points.flatten().to_numpy().reshape(-1, centres.shape[1]).T.copy()
        sq_dists = [
            np.square(coordinates - centre).sum(axis=0)
            for centre in centres[:, :, None]
        ]
        offsets = np.arange(len(points) + 1, dtype=np.int32) * len(centres)
        return pa.ListArray.from_arrays(
            offsets, (np.column_stack(sq_dists) + biases).ravel()
        )

    distances_df = points_df.withColumn("gaps", compute_distances(array(*coord_cols)))
    return distances_df.withColumn("best", array_min("gaps"))


def margins(features: DataFrame, model: CentroidModel) -> DataFrame:
    """Return the two nearest centroids and their Euclidean distances for each `id`."""
    require_euclidean(model)
    ranked_df = with_squared_distances(
        _with_model_coordinates(features, model), model
    ).selectExpr(
        "*",
        f"{geometry.first_position('gaps', 'best')} AS cluster",
        "get(sort_array(gaps), 1) AS next_best",
    )
    next_tie_offset = geometry.first_position(
        f"slice(gaps, cluster + 2, {model.k})", "best"
    )
    second_index = geometry.first_position("gaps", "next_best")
    return ranked_df.selectExpr(
        "id",
        "cluster",
        "sqrt(best) AS distance",
        f"if(next_best = best, cluster + 1 + {next_tie_offset}, {second_index}) AS second_cluster",
        "sqrt(next_best) AS second_distance",
    )


def require_euclidean(model: CentroidModel) -> None:
    """Raise `ModelMismatchError` unless the model assigns clusters by Euclidean distance."""
    if model.metric != EUCLIDEAN:
        raise ModelMismatchError(
            f"distances need a Euclidean model, not a {model.metric} one"
        )


def can_inline_distances(model: CentroidModel) -> bool:
    """Return whether the model is small enough to inline all distances in generated code."""
    return (
        model.k <= _MAX_INLINE_CENTRES
        and model.dimensions <= _MAX_INLINE_DIMENSIONS
        and model.k * model.dimensions <= _MAX_INLINE_TERMS
    )


def _with_nearest_centre(
    df: DataFrame, model: CentroidModel, label_col: str, cost: str | None
) -> DataFrame:
    if can_inline_distances(model):
        distance_exprs = [
            _distance_expr(coordinate_columns(model.dimensions), centre, model.metric)
            for centre in model.centres
        ]
        df = df.selectExpr(
            "*", *geometry.array_and_min(distance_exprs, "_gaps", "_found")
        )
        label_expr = geometry.first_position("_gaps", "_found")
        cost_expr = "_found"
    else:
        df = df.withColumn("_found", _nearest_centre_vectorized(model))
        label_expr = "_found.position"
        cost_expr = "_found.gap"
    output_exprs = (
        {label_col: label_expr, cost: cost_expr} if cost else {label_col: label_expr}
    )
    return with_columns_no_pushdown(df, output_exprs, drop=("_gaps", "_found"))


def _with_model_coordinates(df: DataFrame, model: CentroidModel) -> DataFrame:
    if model.kind == STAGED:
        return with_coordinates(df, model.inputs)
    vector = quoted(model.vector_column)
    # Cosine similarity is scale-invariant, so rescale to keep dot products from overflowing.
    divisor = geometry.largest_magnitude(vector) if model.metric == COSINE else "1D"
    coordinate_exprs = (
        f"coalesce(try_divide(get({vector}, {index}), _divisor), 0D) AS {col_name}"
        for index, col_name in enumerate(coordinate_columns(model.dimensions))
    )
    vectors_df = with_double_vectors(df, model.vector_column).withColumn(
        "_divisor", F.expr(divisor)
    )
    return vectors_df.selectExpr("* EXCEPT (_divisor)", *coordinate_exprs)


def _distance_expr(point: Sequence[str], centre: Sequence[float], metric: str) -> str:
    """Build a SQL expression whose value is smallest for the nearest centroid."""
    if metric == COSINE:
        return f"-{geometry.dot_product(point, geometry.unit_length(centre))}"
    return geometry.squared_distance(point, centre)


def _nearest_centre_vectorized(model: CentroidModel) -> Column:
    """Return the nearest centroid's index (`position`) and `_distance_expr` value (`gap`)."""
    is_cosine = model.metric == COSINE
    centres = np.array(
        list(map(geometry.unit_length, model.centres)) if is_cosine else model.centres
    )

    @arrow_udf("position int, gap double")
    def find_nearest(points: pa.Array) -> pa.Array:
        coordinates = points.flatten().to_numpy().reshape(-1, centres.shape[1]).T.copy()
        if is_cosine:
            max_abs = np.abs(coordinates).max(axis=0)
            coordinates /= np.where(max_abs > 0, max_abs, 1)
        labels = np.zeros(len(points), np.int32)
        min_distances = np.full(len(points), np.inf)
        for index, centre in enumerate(centres[:, :, None]):
            distances = (
                -coordinates * centre if is_cosine else np.square(coordinates - centre)
            ).sum(axis=0)
            is_closer = distances < min_distances
            labels[is_closer], min_distances[is_closer] = index, distances[is_closer]
        return pa.StructArray.from_arrays([labels, min_distances], ["position", "gap"])

    if model.kind == BARE:
        zero_vector = f"array_repeat(0D, {model.dimensions})"
        return find_nearest(
            F.expr(
                f"if({valid_vector_condition(model)}, {quoted(model.vector_column)}, {zero_vector})"
            )
        )
    return find_nearest(
        F.expr(f"array({', '.join(coordinate_columns(model.dimensions))})")
    )
