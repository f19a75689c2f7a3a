"""Plans that train, refit and relabel models and build their scoring datasets."""

from pyspark.sql import DataFrame, SparkSession

from larder.frames import create_local_df
from larder.jobs import promotion, train
from larder.models.store import load_model, save_model
from larder.operators.assignment import assign, split_valid_vectors
from larder.plans.trial import (
    FULL_MODEL,
    VECTOR_MODEL,
    load_features_and_model,
    install_model,
    model_folder,
    create_scratch_mart,
)
from larder.schema import FEATURE_SCHEMA, MEASURE_NAMES, VECTOR_COLUMN, VECTOR_SCHEMA
from larder.sources.catalog import read_table
from larder.sources.files import read_snapshot
from larder.sources.storage import scratch_folder
from larder.training import recipes
from larder.training.refitting import COUNTED_MODEL_SCHEMA, refit
from larder.training.selection import select_best_candidate
from larder.training.stability import bootstrap_stability
from larder.training.subclusters import assign_subclusters


def train_staged_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a staged model (k=8), then return each product's cluster."""
    features = read_table(spark, data_dir, "product_features")
    path = create_scratch_mart(spark, data_dir).full_model
    model = train.save_and_reload(spark, recipes.train_on_measures(features), path)
    return assign(features, model).select("id", "cluster")


def train_fast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a 10% random sample and return each product's cluster and `in_sample` flag."""
    features = read_table(spark, data_dir, "product_features")
    trained, in_sample = recipes.train_on_sample(features)
    model = train.save_and_reload(
        spark, trained, create_scratch_mart(spark, data_dir).fast_model
    )
    return assign(features, model).selectExpr(
        "id", "cluster", f"{in_sample} AS in_sample"
    )


def train_vector_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bare model (k=12) and return each valid vector with its cluster."""
    vectors = read_table(spark, data_dir, "product_vectors")
    path = model_folder(create_scratch_mart(spark, data_dir), VECTOR_MODEL)
    model = train.save_and_reload(spark, recipes.train_on_vectors(vectors), path)
    valid_vectors, _ = split_valid_vectors(vectors, model)
    return assign(valid_vectors, model)


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain a candidate model and promote it if it outperforms the full model.

    Return each product's cluster and cost under both models, plus its final cluster.
    """
    mart = create_scratch_mart(spark, data_dir, features="product_features")
    install_model(spark, data_dir, mart, FULL_MODEL)
    decision = promotion.retrain_and_promote(spark, mart)
    comparison = promotion.compare_models(
        read_table(spark, data_dir, "product_features"),
        load_model(spark, decision.in_service, decision.previous_revision),
        load_model(spark, decision.candidate),
    )
    return comparison.join(read_snapshot(spark, mart.predictions), "id").selectExpr(
        "id",
        f"{decision.held_out} AS held_out",
        *("old_cluster", "old_cost", "new_cluster", "new_cost"),
        f"{decision.promoted} AS promoted",
        "cluster",
    )


def sweep_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep k from 4 to 12 and return each saved model's cost and silhouette, flagging the best."""
    features = read_table(spark, data_dir, "product_features")
    candidates = train.sweep(features, create_scratch_mart(spark, data_dir).artifacts)
    best = select_best_candidate(list(candidates.values()))
    rows = (
        (
            result.k,
            name,
            result.products,
            result.cost,
            result.silhouette,
            result is best,
        )
        for name, result in candidates.items()
    )
    metrics_ddl = "products bigint, cost double, silhouette double"
    return create_local_df(
        spark, rows, f"k int, model_name string, {metrics_ddl}, chosen boolean"
    )


def refit_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the full model on the current snapshot and return its centroids and cluster sizes.

    Refitting runs for at most ten iterations.
    """
    refitted = refit(*load_features_and_model(spark, data_dir))
    save_model(spark, refitted.model, scratch_folder(spark, "refitted"))
    return create_local_df(spark, refitted.rows(), COUNTED_MODEL_SCHEMA)


def split_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three subclusters per cluster and return each product's cluster and subcluster."""
    features, model = load_features_and_model(spark, data_dir)
    submodels = train.split(features, model, scratch_folder(spark, "subclusters"))
    return assign_subclusters(features, model, submodels)


def align_cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the full model's clusters to the labels that best match the latest published run."""
    history = read_table(spark, data_dir, "prediction_history")
    path = scratch_folder(spark, "aligned")
    label_mappings = train.align(
        *load_features_and_model(spark, data_dir), history, path
    )
    schema = "cluster int, new_label int, products bigint, agreeing bigint"
    return create_local_df(spark, label_mappings, schema)


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the full model's per-cluster stability by retraining on 20 bootstrap samples."""
    return bootstrap_stability(*load_features_and_model(spark, data_dir))


def assemble_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each product's standardised vector and read it back as one column per measure."""
    path = create_scratch_mart(spark, data_dir).vectors
    train.assemble(read_table(spark, data_dir, "product_features"), path)
    measure_exprs = (
        f"{VECTOR_COLUMN}[{i}] AS {name}" for i, name in enumerate(MEASURE_NAMES)
    )
    return read_snapshot(spark, path, VECTOR_SCHEMA).selectExpr("id", *measure_exprs)


def sample_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% random sample stratified by cluster and return it with cluster assignments."""
    features, model = load_features_and_model(spark, data_dir)
    path = create_scratch_mart(spark, data_dir).sample
    train.draw_sample(features, model, path)
    sample = read_snapshot(spark, path, FEATURE_SCHEMA)
    return assign(sample, model).select("id", "cluster", *MEASURE_NAMES)
