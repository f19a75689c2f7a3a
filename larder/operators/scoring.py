"""Score compatible datasets with saved models."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, md5, struct, to_json

from larder.errors import ModelMismatchError
from larder.frames import find_fields, unpivot_fields, create_local_df, union_all
from larder.functions.text import string_literal
from larder.models.centroid import BARE, CentroidModel
from larder.models.store import Model
from larder.operators.assignment import (
    assign,
    valid_vector_condition,
    split_valid_vectors,
)
from larder.operators.predictions import project_predictions
from larder.schema import MEASURE_NAMES

log = logging.getLogger(__name__)

# Scoring modes: from precomputed feature vectors, from measure columns, or skipped as incompatible.
VECTOR_MODE = "kmeans_model"
STAGED_MODE = "pipeline_model"
REFUSED = "refused"


@dataclass(frozen=True)
class ScoringResult:
    """The result of `score`. `set_aside` holds the input rows that could not be scored."""

    mode: str
    predictions: DataFrame
    set_aside: DataFrame


def choose_mode(df: DataFrame, model: Model) -> str:
    """Return the scoring mode, or raise `ModelMismatchError` if the dataset is incompatible.

    A bare model requires its vector column; a pipeline model requires at least one measure column.
    """
    if isinstance(model, PipelineModel):
        mode, input_cols = STAGED_MODE, MEASURE_NAMES
    elif model.kind == BARE:
        mode = VECTOR_MODE
        input_cols = (model.vector_column,)
    else:
        mode = STAGED_MODE
        input_cols = tuple(dict.fromkeys(MEASURE_NAMES + model.measures))
    if not find_fields(df, input_cols):
        raise ModelMismatchError(
            f"the model needs a column {' or '.join(input_cols)}, but the dataset has {df.columns}"
        )
    return mode


def score(df: DataFrame, model: Model) -> ScoringResult:
    """Score a dataset, returning an `id` and a `cluster` for every row that can be scored.

    Surrogate ids are generated only if the dataset has no id column. An existing `cluster` column
    takes precedence over the model's prediction. Rows with invalid vectors, and rows dropped by an
    MLlib pipeline stage, are returned in `set_aside`.
    """
    mode = choose_mode(df, model)
    if isinstance(model, PipelineModel):
        return _score_with_pipeline(df, model)
    if missing_cols := sorted(
        set(model.measures) - set(find_fields(df, model.measures))
    ):
        log.warning(
            "the dataset lacks %s; the model's fill values stand in",
            ", ".join(missing_cols),
        )
    valid_df, rejected_df = (
        split_valid_vectors(df, model) if mode == VECTOR_MODE else (df, df.limit(0))
    )
    scored = assign(valid_df.drop("prediction"), model, "prediction")
    return ScoringResult(mode, project_predictions(scored), rejected_df)


def check_model_compatibility(
    datasets: Mapping[str, DataFrame], models: Mapping[str, CentroidModel]
) -> DataFrame:
    """Check every model against every dataset, scanning each dataset once.

    Return `score_mode`, `rows_scored` and `clusters_used` per `dataset` and `model_name`. The
    reason for each incompatibility is logged.
    """
    mode_rows, cluster_size_dfs = [], []
    for dataset_name, df in datasets.items():
        compatible_models = {}
        for name, model in models.items():
            try:
                mode_rows.append((dataset_name, name, choose_mode(df, model), None, 0))
                compatible_models[name] = model
            except ModelMismatchError as exc:
                log.info("%s is refused for %s: %s", name, dataset_name, exc)
                mode_rows.append((dataset_name, name, REFUSED, None, 0))
        if compatible_models:
            literal_exprs = (
                f"{string_literal(dataset_name)} AS dataset",
                "string(NULL) AS score_mode",
            )
            cluster_size_dfs.append(
                _compute_cluster_sizes(df, compatible_models).selectExpr(
                    "*", *literal_exprs
                )
            )
    spark = next(iter(datasets.values())).sparkSession
    schema = "dataset string, model_name string, score_mode string, cluster int, count bigint"
    return (
        union_all([create_local_df(spark, mode_rows, schema), *cluster_size_dfs])
        .groupBy("dataset", "model_name")
        .agg(
            expr("max(score_mode) AS score_mode"),
            expr("sum(count) AS rows_scored"),
            expr("int(count(cluster)) AS clusters_used"),
        )
    )


def _compute_cluster_sizes(
    df: DataFrame, models: Mapping[str, CentroidModel]
) -> DataFrame:
    label_exprs = {}
    for i, (name, model) in enumerate(models.items()):
        df = assign(df, model, f"_cluster{i}")
        is_valid = valid_vector_condition(model) if model.kind == BARE else "true"
        label_exprs[name] = f"if({is_valid}, _cluster{i}, NULL) AS cluster"
    scored = unpivot_fields(df, [], "model_name", label_exprs).filter(
        "cluster IS NOT NULL"
    )
    return scored.groupBy("model_name", "cluster").count()


def _score_with_pipeline(df: DataFrame, model: PipelineModel) -> ScoringResult:
    """Score with an MLlib pipeline and identify the rows it drops with an anti join.

    The join key is a row hash, since ids may be null or duplicated. It falls back to `id` only if a
    stage drops the hash column. Computing the predictions alone never evaluates the hash.
    """
    hashed = df.withColumn("_row", md5(to_json(struct("*"))))
    scored = _apply_pipeline(hashed, model)
    join_keys = [
        key for key in find_fields(scored, ["_row", "id"]) if find_fields(hashed, [key])
    ]
    dropped = (
        hashed.join(scored.select(join_keys[0]).distinct(), join_keys[0], "left_anti")
        if join_keys
        else None
    )
    rejected_df = df.limit(0) if dropped is None else dropped.drop("_row")
    return ScoringResult(STAGED_MODE, project_predictions(scored), rejected_df)


def _apply_pipeline(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Apply an MLlib pipeline, renaming its final predictor's output to `prediction` if needed."""
    scored = model.transform(df)
    prediction_col = _prediction_column(model)
    if (
        prediction_col in (None, "cluster", "prediction")
        or prediction_col not in scored.columns
    ):
        return scored
    return scored.drop("prediction").withColumnRenamed(prediction_col, "prediction")


def _prediction_column(stage: Transformer) -> str | None:
    if isinstance(stage, PipelineModel):
        return next(filter(None, map(_prediction_column, reversed(stage.stages))), None)
    return (
        stage.getOrDefault("predictionCol") if stage.hasParam("predictionCol") else None
    )
