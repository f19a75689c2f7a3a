"""Commands that run streaming queries on a directory of incoming files.

Each command stores its checkpoint and output in a subdirectory of `settings.streams` named after
the command.
"""

from argparse import Namespace

from pyspark.sql import SparkSession

from larder.cli.commands import (
    MODEL,
    Command,
    Option,
    resolve_model,
    resolve_centroid_model,
)
from larder.jobs.publish import open_history
from larder.schema import EDIT_SCHEMA, FEATURE_SCHEMA, HISTORY_SCHEMA
from larder.settings import MartSettings
from larder.sources.storage import join
from larder.streaming import edits, features, history
from larder.streaming.runtime import Schedule, read_parquet_stream, await_queries


def _clean(spark: SparkSession, settings: MartSettings, options: Namespace) -> None:
    """Append each incoming edit exactly once to the features or quarantine directory."""
    output_dir, schedule = _get_output_dir_and_schedule(settings, options)
    stream = read_parquet_stream(spark, options.inbox, EDIT_SCHEMA)
    quarantine_dir = join(settings.quarantine, "edits")
    await_queries(
        edits.clean_edits(
            stream, join(output_dir, "features"), quarantine_dir, schedule
        )
    )


def _assign(spark: SparkSession, settings: MartSettings, options: Namespace) -> None:
    """Update each product's cluster assignment from incoming edits."""
    output_dir, schedule = _get_output_dir_and_schedule(settings, options)
    stream = read_parquet_stream(spark, options.inbox, EDIT_SCHEMA)
    model = resolve_centroid_model(spark, settings, options)
    table = edits.assignment_table(spark, join(output_dir, "assignments"))
    await_queries(edits.track_assignments(stream, model, table, schedule))


def _monitor_quality(
    spark: SparkSession, settings: MartSettings, options: Namespace
) -> None:
    """Track daily counts of total, rejected, missing-ID and late edits."""
    output_dir, schedule = _get_output_dir_and_schedule(settings, options)
    stream = read_parquet_stream(spark, options.inbox, EDIT_SCHEMA)
    table = edits.quality_table(spark, join(output_dir, "days"))
    await_queries(edits.monitor_quality(stream, table, schedule))


def _publish(spark: SparkSession, settings: MartSettings, options: Namespace) -> None:
    """Score incoming feature files and publish each micro-batch as a run."""
    _, schedule = _get_output_dir_and_schedule(settings, options)
    stream = read_parquet_stream(spark, options.inbox, FEATURE_SCHEMA)
    model = resolve_model(spark, settings, options)
    table = open_history(spark, settings)
    await_queries(
        features.score_and_publish(stream, model, table, settings.quarantine, schedule)
    )


def _update_centroids(
    spark: SparkSession, settings: MartSettings, options: Namespace
) -> None:
    """Update a model's centroids from incoming feature files, saving one model per micro-batch."""
    output_dir, schedule = _get_output_dir_and_schedule(settings, options)
    stream = read_parquet_stream(spark, options.inbox, FEATURE_SCHEMA)
    model = resolve_centroid_model(spark, settings, options)
    model_series = features.ModelSeries(spark, join(output_dir, "models"), model)
    await_queries(features.update_centres(stream, model_series, schedule))


def _count(spark: SparkSession, settings: MartSettings, options: Namespace) -> None:
    """Count incoming history rows per cluster."""
    output_dir, schedule = _get_output_dir_and_schedule(settings, options)
    stream = read_parquet_stream(spark, options.inbox, HISTORY_SCHEMA)
    table = history.histogram_table(spark, join(output_dir, "counts"))
    await_queries(history.count_clusters(stream, table, schedule))


def _alert(spark: SparkSession, settings: MartSettings, options: Namespace) -> None:
    """Record an alert whenever an incoming history row changes a product's cluster."""
    output_dir, schedule = _get_output_dir_and_schedule(settings, options)
    stream = read_parquet_stream(spark, options.inbox, HISTORY_SCHEMA)
    alert_table = history.alert_table(spark, join(output_dir, "alerts"))
    state_table = history.last_cluster_table(spark, join(output_dir, "last-clusters"))
    await_queries(
        history.alert_on_cluster_changes(stream, alert_table, state_table, schedule)
    )


def _get_output_dir_and_schedule(
    settings: MartSettings, options: Namespace
) -> tuple[str, Schedule]:
    output_dir = join(settings.streams, options.command)
    return output_dir, Schedule(join(output_dir, "checkpoint"), options.every)


_INBOX = Option("--inbox", "folder in which Parquet files arrive", required=True)
_EVERY = Option(
    "--every", "keep running and look this often, e.g. '1 minute'; by default, once"
)

COMMANDS = (
    Command("stream-clean", _clean, [_INBOX, _EVERY]),
    Command("stream-assign", _assign, [_INBOX, _EVERY, MODEL]),
    Command("stream-quality", _monitor_quality, [_INBOX, _EVERY]),
    Command("stream-publish", _publish, [_INBOX, _EVERY, MODEL]),
    Command("stream-centres", _update_centroids, [_INBOX, _EVERY, MODEL]),
    Command("stream-count", _count, [_INBOX, _EVERY]),
    Command("stream-alert", _alert, [_INBOX, _EVERY]),
)
