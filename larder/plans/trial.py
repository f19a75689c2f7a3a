"""Helpers for setting up a scratch mart from a directory of tables."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from larder.errors import ModelNotFoundError
from larder.functions.text import string_literal
from larder.models.centroid import STAGED, CentroidModel
from larder.models.store import models_from_table, save_model
from larder.settings import MartSettings
from larder.sources.catalog import read_table, table_path
from larder.sources.history import ParquetHistory
from larder.sources.storage import join, scratch_folder

# Plans publish with a fixed timestamp for reproducibility. Jobs default to the current time.
RUN_TIME = datetime(2025, 7, 1, tzinfo=UTC)

FAST_MODEL = "kmeans_model_fast"
FULL_MODEL = "kmeans_model"
VECTOR_MODEL = "vector_model"
COSINE_MODEL = "vector_model_cosine"


def create_scratch_mart(
    spark: SparkSession, data_dir: str, **inputs: str
) -> MartSettings:
    """Return settings for a new, empty mart.

    `inputs` maps settings to tables in `data_dir`. Use it only for paths that are never written.
    """
    settings = MartSettings().under(scratch_folder(spark, "mart"))
    return settings.changed(
        **{key: table_path(data_dir, table) for key, table in inputs.items()}
    )


def saved_models(
    spark: SparkSession, data_dir: str, predicate: str = "true"
) -> dict[str, CentroidModel]:
    """Load the models in the `saved_models` table that match a SQL predicate, keyed by name."""
    return models_from_table(
        read_table(spark, data_dir, "saved_models").filter(predicate)
    )


def load_staged_models(spark: SparkSession, data_dir: str) -> dict[str, CentroidModel]:
    """Load the saved models that build their own feature vectors from measure columns."""
    return saved_models(spark, data_dir, f"kind = '{STAGED}'")


def load_saved_model(spark: SparkSession, data_dir: str, name: str) -> CentroidModel:
    """Load a model by name from the `saved_models` table."""
    models = saved_models(spark, data_dir, f"model_name = {string_literal(name)}")
    if name not in models:
        raise ModelNotFoundError(f"saved_models has no model named {name}")
    return models[name]


def load_features_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, CentroidModel]:
    """Load the feature snapshot and the full model."""
    return read_table(spark, data_dir, "product_features"), load_saved_model(
        spark, data_dir, FULL_MODEL
    )


def model_folder(settings: MartSettings, name: str) -> str:
    """Return the mart's directory for the named model."""
    model_paths = {FAST_MODEL: settings.fast_model, FULL_MODEL: settings.full_model}
    return model_paths.get(name, join(settings.artifacts, name))


def install_models(
    spark: SparkSession, settings: MartSettings, models: Mapping[str, CentroidModel]
) -> None:
    """Save each model to its directory in the mart."""
    for name, model in models.items():
        save_model(spark, model, model_folder(settings, name))


def install_model(
    spark: SparkSession, data_dir: str, settings: MartSettings, name: str
) -> str:
    """Copy a model from the `saved_models` table into the mart and return its directory."""
    install_models(spark, settings, {name: load_saved_model(spark, data_dir, name)})
    return model_folder(settings, name)


def copy_history(
    spark: SparkSession, data_dir: str, settings: MartSettings
) -> ParquetHistory:
    """Seed the mart's history with a copy of `prediction_history`."""
    history = ParquetHistory(spark, settings.history)
    history.append(read_table(spark, data_dir, "prediction_history"))
    return history
