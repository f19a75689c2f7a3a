"""Scoring plans that assign clusters using saved models."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from larder.frames import union_all
from larder.jobs.incremental import PredictionTable
from larder.jobs.score import score
from larder.models.mllib import to_mllib
from larder.models.store import ARTIFACT_PREFIX
from larder.operators import scoring
from larder.operators.assignment import margins
from larder.operators.cleaning import clean
from larder.operators.clusters import sizes
from larder.plans.trial import (
    COSINE_MODEL,
    FAST_MODEL,
    FULL_MODEL,
    VECTOR_MODEL,
    install_model,
    install_models,
    model_folder,
    load_saved_model,
    saved_models,
    create_scratch_mart,
)
from larder.schema import PREDICTION_SCHEMA
from larder.settings import MartSettings
from larder.sources.catalog import read_table, table_path
from larder.sources.files import read_snapshot
from larder.sources.storage import scratch_folder


def valid_products_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid raw products per cluster using the fast model, without writing any output."""
    features = clean(read_table(spark, data_dir, "raw_products"))
    return sizes(features, load_saved_model(spark, data_dir, FAST_MODEL))


def score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feature snapshot and return the stored predictions.

    All saved models are installed, and the fast model takes precedence.
    """
    mart = create_scratch_mart(spark, data_dir, features="product_features")
    install_models(spark, mart, saved_models(spark, data_dir))
    return _score_and_read_predictions(spark, mart)


def score_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid precomputed vectors by Euclidean distance and return the stored predictions."""
    return _score_with_vector_model(spark, data_dir, VECTOR_MODEL)


def score_vectors_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid, non-zero vectors by cosine distance and return the stored predictions."""
    return _score_with_vector_model(spark, data_dir, COSINE_MODEL)


def score_fallback_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score using the fallback paths and return predictions with the resolved model name.

    Only the sample dataset and the `model_k*` directories exist.
    """
    mart = create_scratch_mart(spark, data_dir, sample="product_features")
    mart = mart.changed(model_override=model_folder(mart, "withdrawn_model"))
    artifacts = saved_models(
        spark, data_dir, f"startswith(model_name, '{ARTIFACT_PREFIX}')"
    )
    install_models(spark, mart, artifacts)
    return _score_with_model_name(spark, mart)


def resolved_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions with the resolved model name when only the fast model is missing."""
    mart = create_scratch_mart(spark, data_dir, features="product_features")
    install_models(
        spark, mart, saved_models(spark, data_dir, f"model_name <> '{FAST_MODEL}'")
    )
    return _score_with_model_name(spark, mart)


def kmeans_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the vectors with the bare model exported as an MLlib `KMeansModel`."""
    mart = create_scratch_mart(spark, data_dir, vectors="product_vectors")
    to_mllib(spark, load_saved_model(spark, data_dir, VECTOR_MODEL)).save(
        mart.full_model
    )
    return _score_and_read_predictions(spark, mart)


def staged_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feature snapshot with the full model exported as an MLlib `PipelineModel`."""
    mart = create_scratch_mart(spark, data_dir, features="product_features")
    to_mllib(spark, load_saved_model(spark, data_dir, FULL_MODEL)).save(mart.full_model)
    return _score_and_read_predictions(spark, mart)


def auto_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score measures and vectors through the same API, adding the detected `score_mode`."""
    models = saved_models(spark, data_dir)
    results = (
        scoring.score(read_table(spark, data_dir, table), models[name])
        for table, name in (
            ("product_features", FULL_MODEL),
            ("product_vectors", VECTOR_MODEL),
        )
    )
    return union_all(
        result.predictions.withColumn("score_mode", lit(result.mode))
        for result in results
    )


def score_mode_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report compatibility, score mode and scored counts for each saved model on three datasets."""
    tables = ("product_features", "product_vectors", "pending_predictions")
    datasets = {
        table: read_snapshot(spark, table_path(data_dir, table)) for table in tables
    }
    return scoring.check_model_compatibility(datasets, saved_models(spark, data_dir))


def score_with_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's two nearest clusters and distances, to find ambiguous assignments."""
    features = read_table(spark, data_dir, "product_features")
    return margins(features, load_saved_model(spark, data_dir, FULL_MODEL))


def rescore_changed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the previous snapshot's predictions by scoring only new or changed raw products."""
    previous_features = read_table(spark, data_dir, "product_features")
    model = load_saved_model(spark, data_dir, FAST_MODEL)
    table = PredictionTable(spark, scratch_folder(spark, "predictions"), model)
    table.start_from(previous_features)
    table.follow(previous_features, clean(read_table(spark, data_dir, "raw_products")))
    return table.read()


def _score_and_read_predictions(spark: SparkSession, mart: MartSettings) -> DataFrame:
    return read_snapshot(spark, score(spark, mart).output, PREDICTION_SCHEMA)


def _score_with_vector_model(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    mart = create_scratch_mart(spark, data_dir, vectors="product_vectors")
    model_path = install_model(spark, data_dir, mart, model_name)
    return _score_and_read_predictions(spark, mart.changed(model_override=model_path))


def _score_with_model_name(spark: SparkSession, mart: MartSettings) -> DataFrame:
    report = score(spark, mart)
    predictions = read_snapshot(spark, report.output, PREDICTION_SCHEMA)
    return predictions.withColumn("model_name", lit(posixpath.basename(report.model)))
