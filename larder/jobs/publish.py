"""Jobs that append the predictions snapshot to the history table."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession

from larder.frames import cached, find_fields, coalesce_small_partitions
from larder.functions.times import format_run_label, run_time
from larder.operators.cleaning import cast_id
from larder.operators.history import get_changed_assignments
from larder.operators.predictions import (
    get_consistent_labels,
    compute_label_ranges,
    project_predictions,
    get_unpublishable_rows,
)
from larder.schema import PREDICTION_SCHEMA
from larder.settings import MartSettings
from larder.sources.files import materialize, read_snapshot, replace_snapshot
from larder.sources.history import DatabaseHistory, HistoryStore, ParquetHistory
from larder.sources.storage import Storage, join
from larder.sources.tables import StoredTable

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class PublishReport:
    """The run timestamp, this call's appended and quarantined row counts, and preview rows."""

    at: datetime
    appended: int
    set_aside: int
    preview: tuple[Row, ...]


def open_history(spark: SparkSession, settings: MartSettings) -> HistoryStore:
    """Return the mart's history store: the database if one is configured, otherwise Parquet."""
    if settings.database:
        return DatabaseHistory(spark, settings.database, settings.history_table)
    return ParquetHistory(spark, settings.history)


def publish(
    spark: SparkSession, settings: MartSettings, at: datetime | None = None
) -> PublishReport | None:
    """Publish the predictions snapshot, if it exists, with run timestamp `at` (default: now).

    Idempotent for a given timestamp: a retry appends only the missing rows, so it completes an
    interrupted run and leaves a completed one unchanged.
    """
    if not Storage(spark).exists(settings.predictions):
        log.info("no predictions at %s; nothing is published", settings.predictions)
        return None
    at = run_time(at)
    history = open_history(spark, settings)
    snapshot = read_snapshot(spark, settings.predictions)
    if not find_fields(snapshot, ["id"]):
        snapshot = _persist_generated_ids(
            snapshot, join(settings.runs, f"{format_run_label(at)}-numbered")
        )
    return publish_rows(snapshot, history, at, settings.quarantine)


def publish_rows(
    snapshot: DataFrame, history: HistoryStore, at: datetime, quarantine_path: str
) -> PublishReport:
    """Append each id that has exactly one label to the history, and quarantine the other rows."""
    with _validate_assignments(snapshot, at, quarantine_path) as (
        valid_df,
        quarantined_count,
    ):
        appended_count = history.append_run(valid_df, at)
        preview = tuple(valid_df.take(PREVIEW_ROWS)) if appended_count else ()
    log.info(
        "appended %d rows to the history as the run of %s",
        appended_count,
        at.isoformat(),
    )
    for row in preview:
        log.info("  id %d is in cluster %d", row.id, row.cluster)
    return PublishReport(at, appended_count, quarantined_count, preview)


def publish_changes(
    spark: SparkSession, settings: MartSettings, at: datetime | None = None
) -> DataFrame:
    """Publish only the predictions that are new or differ from the product's last published one.

    Returns the appended rows, each with its `previous_cluster`. The snapshot must already have ids.
    """
    at = run_time(at)
    history = open_history(spark, settings)
    snapshot = cast_id(read_snapshot(spark, settings.predictions))
    with _validate_assignments(snapshot, at, settings.quarantine) as (valid_df, _):
        changes_df = materialize(
            get_changed_assignments(valid_df, history.read(), at), "changes"
        )
    appended_count = history.append_run(changes_df.select("id", "cluster"), at)
    log.info(
        "appended %d changed assignments as the run of %s",
        appended_count,
        at.isoformat(),
    )
    return changes_df


@contextmanager
def _validate_assignments(
    snapshot: DataFrame, at: datetime, quarantine_path: str
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the publishable assignments and the number of quarantined rows.

    Rows with nulls and ids with conflicting labels would violate the history's constraints, so they
    go to a per-run directory under `quarantine_path`. A fully valid snapshot is scanned only once.
    """
    predictions_df = project_predictions(snapshot)
    with cached(compute_label_ranges(predictions_df)) as cached_ranges_df:
        counts_df = cached_ranges_df.selectExpr(
            "count(*)", "count_if(lowest < highest)", "count_if(has_null)"
        )
        id_count, conflict_count, null_count = counts_df.first()
        ranges_df, quarantined_count = (
            coalesce_small_partitions(cached_ranges_df, id_count),
            0,
        )
        if conflict_count or null_count:
            run_dir = join(quarantine_path, "predictions", format_run_label(at))
            quarantined_count = replace_snapshot(
                get_unpublishable_rows(predictions_df, ranges_df, conflict_count),
                run_dir,
            )
            log.warning(
                "%d predictions cannot be published; see %s", quarantined_count, run_dir
            )
        yield get_consistent_labels(ranges_df), quarantined_count


def _persist_generated_ids(snapshot: DataFrame, path: str) -> DataFrame:
    """Persist a run's generated ids for reuse on retry, since they depend on input partitioning."""
    table = StoredTable(snapshot.sparkSession, path, PREDICTION_SCHEMA)
    if not table.version():
        table.replace(project_predictions(snapshot))
    return table.read()
