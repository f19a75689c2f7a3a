"""Commands for loading, inspecting and maintaining the data mart."""

from argparse import Namespace
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from larder.cli.commands import MODEL, Command, Option, resolve_centroid_model
from larder.errors import MartError
from larder.jobs import cycle, prepare, publish, score, upkeep
from larder.jobs.incremental import ServingTable
from larder.operators.history import compute_histogram
from larder.plans import available_plans
from larder.settings import MartSettings
from larder.sources.files import (
    find_first_existing_path,
    read_snapshot,
    replace_snapshot,
    require_disjoint_paths,
)
from larder.sources.history import ParquetHistory

_MAX_DISPLAY_ROWS = 100


def _extract(spark: SparkSession, settings: MartSettings, _: Namespace) -> None:
    """Extract the product table from the database to the landing directory."""
    prepare.extract(spark, settings)


def _prepare(spark: SparkSession, settings: MartSettings, options: Namespace) -> None:
    """Rebuild the feature snapshot from the raw products that pass validation."""
    prepare.prepare(spark, settings)
    if options.quarantine:
        prepare.quarantine_rejected(spark, settings)


def _score(spark: SparkSession, settings: MartSettings, options: Namespace) -> None:
    """Assign clusters with a saved model and replace the predictions snapshot."""
    score.score(
        spark,
        settings,
        dataset=options.input,
        model=options.model,
        output=options.output,
    )


def _publish(spark: SparkSession, settings: MartSettings, options: Namespace) -> None:
    """Append the predictions snapshot to the history table."""
    job = publish.publish_changes if options.changes_only else publish.publish
    job(spark, settings, options.at)


def _refresh(spark: SparkSession, settings: MartSettings, options: Namespace) -> None:
    """Rebuild the feature snapshot, then publish any pending predictions."""
    cycle.refresh(spark, settings, options.at)


def _cycle(spark: SparkSession, settings: MartSettings, options: Namespace) -> None:
    """Prepare, score and publish in a single resumable run."""
    cycle.run_cycle(spark, settings, options.at)


def _check(spark: SparkSession, settings: MartSettings, _: Namespace) -> None:
    """Show per-cluster and total row counts for the history table."""
    compute_histogram(publish.open_history(spark, settings).read()).show(
        _MAX_DISPLAY_ROWS
    )


def _archive(spark: SparkSession, settings: MartSettings, options: Namespace) -> None:
    """Move Parquet history rows older than the retention period to the monthly archive."""
    history = _open_parquet_history(spark, settings)
    upkeep.archive_old_rows(
        history, settings.archive, timedelta(days=options.keep_days)
    )


def _compact(spark: SparkSession, settings: MartSettings, _: Namespace) -> None:
    """Compact small loads in the Parquet history and list the superseded directories."""
    history = _open_parquet_history(spark, settings)
    history.compact()
    print(*history.superseded(), sep="\n")


def _retire(spark: SparkSession, settings: MartSettings, _: Namespace) -> None:
    """Move superseded loads out of the history and serving tables and list their new paths."""
    for table in (
        ParquetHistory(spark, settings.history),
        ServingTable(spark, settings.serving),
    ):
        for retired_dir in table.retire_superseded():
            print(retired_dir)


def _serve(spark: SparkSession, settings: MartSettings, _: Namespace) -> None:
    """Build the serving table from each product's latest cluster assignment in the history."""
    ServingTable(spark, settings.serving).start_from(
        publish.open_history(spark, settings).read()
    )


def _retract(spark: SparkSession, settings: MartSettings, options: Namespace) -> None:
    """Quarantine bad runs from the Parquet history and roll them back in the serving table."""
    history = _open_parquet_history(spark, settings)
    serving = ServingTable(spark, settings.serving)
    upkeep.retract_runs(
        history, serving, ParquetHistory(spark, settings.retracted), options.runs
    )


def _backfill(spark: SparkSession, settings: MartSettings, options: Namespace) -> None:
    """Backfill past runs with the current model, writing the results outside the history table."""
    runs = options.runs or upkeep.run_times(
        publish.open_history(spark, settings).read()
    )
    edits = read_snapshot(spark, options.edits)
    model = resolve_centroid_model(spark, settings, options)
    upkeep.backfill(edits, model, runs, settings.backfill)


def _plan(spark: SparkSession, _: MartSettings, options: Namespace) -> None:
    """Run a predefined query on a directory of tables."""
    if options.output:
        require_disjoint_paths(spark, options.data, options.output)
    result = available_plans()[options.name](
        spark, find_first_existing_path(spark, [options.data])
    )
    if options.output:
        replace_snapshot(result, options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _open_parquet_history(
    spark: SparkSession, settings: MartSettings
) -> ParquetHistory:
    if settings.database:
        raise MartError(
            "the history is in a database, which has to look after it itself"
        )
    return ParquetHistory(spark, settings.history)


_AT = Option(
    "--at", "the run's time in UTC; repeat it to resume", type=datetime.fromisoformat
)
_BAD_RUNS = Option(
    "--runs", "their times", type=datetime.fromisoformat, nargs="+", required=True
)
_CHANGES_ONLY = Option(
    "--changes-only", "skip unchanged assignments", action="store_true"
)
_DATA = Option("--data", "folder of the tables", required=True)
_EDITS = Option("--edits", "the edit log", required=True)
_INPUT = Option("--input", "Parquet or CSV dataset, instead of the first that exists")
_KEEP_DAYS = Option(
    "--keep-days",
    "days that stay live",
    type=int,
    default=upkeep.DEFAULT_RETENTION.days,
)
_OUTPUT = Option(
    "--output", "folder to replace with the result; CSV if it is named *.csv"
)
_PLAN = Option("name", "one of %(choices)s", choices=available_plans(), metavar="NAME")
_QUARANTINE = Option(
    "--quarantine", "also list the rejected products", action="store_true"
)
_RUNS = Option(
    "--runs", "the runs, instead of all", type=datetime.fromisoformat, nargs="+"
)

COMMANDS = (
    Command("extract", _extract),
    Command("prepare", _prepare, [_QUARANTINE]),
    Command("score", _score, [_INPUT, _OUTPUT, MODEL]),
    Command("publish", _publish, [_AT, _CHANGES_ONLY]),
    Command("refresh", _refresh, [_AT]),
    Command("cycle", _cycle, [_AT]),
    Command("check", _check),
    Command("archive", _archive, [_KEEP_DAYS]),
    Command("compact", _compact),
    Command("retire", _retire),
    Command("serve", _serve),
    Command("retract", _retract, [_BAD_RUNS]),
    Command("backfill", _backfill, [_EDITS, _RUNS, MODEL]),
    Command("plan", _plan, [_PLAN, _DATA, _OUTPUT]),
)
