"""Plans that replay a table through each streaming job in three batches, restarting in between."""

from pyspark.sql import DataFrame, SparkSession

from larder.frames import create_local_df
from larder.models.store import load_model
from larder.plans.trial import (
    FAST_MODEL,
    FULL_MODEL,
    load_features_and_model,
    install_model,
    load_saved_model,
    create_scratch_mart,
)
from larder.sources.catalog import read_table
from larder.sources.history import ParquetHistory
from larder.sources.storage import join, scratch_folder
from larder.streaming import edits, features, history
from larder.streaming.replay import replay
from larder.training.refitting import COUNTED_MODEL_SCHEMA

# Long text columns, dropped before replay for jobs that do not read them.
_DESCRIPTIVE_COLUMNS = ("name", "brand", "category")


def stream_prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the edit log and return the parsed, validated and deduplicated edits."""
    mart = create_scratch_mart(spark, data_dir)
    quarantine = join(mart.quarantine, "edits")
    replay(
        read_table(spark, data_dir, "product_edits"),
        lambda stream, schedule: edits.clean_edits(
            stream, mart.features, quarantine, schedule
        ),
    )
    return edits.read_clean_edits(spark, mart.features)


def stream_current_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the edit log and return each product's cluster based on its latest valid edit."""
    model = load_saved_model(spark, data_dir, FULL_MODEL)
    table = edits.assignment_table(spark, scratch_folder(spark, "assignments"))
    replay(
        read_table(spark, data_dir, "product_edits").drop(*_DESCRIPTIVE_COLUMNS),
        lambda stream, schedule: edits.track_assignments(
            stream, model, table, schedule
        ),
    )
    return table.read()


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the edit log and return daily counts of total, rejected, null-id and late edits."""
    table = edits.quality_table(spark, scratch_folder(spark, "quality"))
    replay(
        read_table(spark, data_dir, "product_edits").drop(*_DESCRIPTIVE_COLUMNS),
        lambda stream, schedule: edits.monitor_quality(stream, table, schedule),
    )
    return table.read()


def stream_score_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and score the feature snapshot into a new history table, one run per micro-batch."""
    mart = create_scratch_mart(spark, data_dir)
    model = load_model(spark, install_model(spark, data_dir, mart, FAST_MODEL))
    table = ParquetHistory(spark, mart.history)
    replay(
        read_table(spark, data_dir, "product_features"),
        lambda stream, schedule: features.score_and_publish(
            stream, model, table, mart.quarantine, schedule
        ),
    )
    return table.read()


def stream_update_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the features and return the full model's updated centroids and cluster sizes."""
    snapshot, model = load_features_and_model(spark, data_dir)
    series = features.ModelSeries(spark, scratch_folder(spark, "centres"), model)
    replay(
        snapshot,
        lambda stream, schedule: features.update_centres(stream, series, schedule),
    )
    return create_local_df(spark, series.latest().rows(), COUNTED_MODEL_SCHEMA)


def stream_cluster_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the history in arbitrary order and return the running count per cluster."""
    table = history.histogram_table(spark, scratch_folder(spark, "histogram"))
    replay(
        read_table(spark, data_dir, "prediction_history"),
        lambda stream, schedule: history.count_clusters(stream, table, schedule),
    )
    return table.read()


def stream_cluster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the history in run order and return alerts for products that changed cluster."""
    alerts = history.alert_table(spark, scratch_folder(spark, "alerts"))
    last_clusters = history.last_cluster_table(
        spark, scratch_folder(spark, "last-clusters")
    )
    replay(
        read_table(spark, data_dir, "prediction_history"),
        lambda stream, schedule: history.alert_on_cluster_changes(
            stream, alerts, last_clusters, schedule
        ),
        in_order_of="processed_at",
    )
    return alerts.read()
