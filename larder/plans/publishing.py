"""Plans that publish predictions to the history table, standalone or within top-level mart jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from larder.jobs.cycle import refresh
from larder.jobs.incremental import ServingTable
from larder.jobs.publish import publish, publish_changes
from larder.jobs.score import score
from larder.operators.history import compute_coverage, compute_combined_histogram
from larder.operators.predictions import find_constraint_violations
from larder.plans.trial import (
    FAST_MODEL,
    RUN_TIME,
    copy_history,
    install_model,
    create_scratch_mart,
)
from larder.sources.catalog import read_table
from larder.sources.history import ParquetHistory
from larder.sources.storage import scratch_folder
from larder.sources.tables import WriteCommit


def publish_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending predictions as a single run and return the full history table."""
    mart = create_scratch_mart(spark, data_dir, predictions="pending_predictions")
    history = copy_history(spark, data_dir, mart)
    publish(spark, mart, RUN_TIME)
    return history.read()


def refresh_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a mart that has pending predictions.

    Returns the total and newly appended history row counts per cluster.
    """
    mart = create_scratch_mart(
        spark, data_dir, raw_products="raw_products", predictions="pending_predictions"
    )
    history = copy_history(spark, data_dir, mart)
    previous_commits = history.loads()
    features_written = refresh(spark, mart, RUN_TIME).features
    histogram_df = _compute_histogram_since(history, previous_commits).drop("n")
    return histogram_df.withColumn(
        "features_written", lit(features_written).cast("bigint")
    )


def mart_full_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, score and publish a new mart, then count history rows per cluster."""
    mart = create_scratch_mart(spark, data_dir, raw_products="raw_products")
    install_model(spark, data_dir, mart, FAST_MODEL)
    history = copy_history(spark, data_dir, mart)
    previous_commits = history.loads()
    refresh(spark, mart, RUN_TIME)
    score(spark, mart)
    publish(spark, mart, RUN_TIME)
    return _compute_histogram_since(history, previous_commits)


def publish_changes_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only new and changed assignments and return the appended rows."""
    mart = create_scratch_mart(spark, data_dir, predictions="pending_predictions")
    copy_history(spark, data_dir, mart)
    return publish_changes(spark, mart, RUN_TIME)


def upsert_current_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table (one row per product) from history and upsert the pending run."""
    table = ServingTable(spark, scratch_folder(spark, "serving"))
    table.start_from(read_table(spark, data_dir, "prediction_history"))
    table.merge(read_table(spark, data_dir, "pending_predictions"), RUN_TIME)
    return table.read()


def publish_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls, conflicts and duplicates in the pending predictions."""
    return find_constraint_violations(
        read_table(spark, data_dir, "pending_predictions")
    )


def publish_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product as current, stale, unscored, rejected or orphan (no longer on sale)."""
    history_df = read_table(spark, data_dir, "prediction_history")
    return compute_coverage(read_table(spark, data_dir, "raw_products"), history_df)


def _compute_histogram_since(
    history: ParquetHistory, previous_commits: Sequence[WriteCommit]
) -> DataFrame:
    new_commits = [
        commit for commit in history.loads() if commit not in previous_commits
    ]
    return compute_combined_histogram(
        history.read_loads(previous_commits), history.read_loads(new_commits)
    )
