"""History maintenance jobs: archival, run retraction, assignment intervals and backfills."""

import logging
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from larder.frames import cached, create_local_df, union_all
from larder.functions.times import from_micros, instant, run_time, to_micros, utc_month
from larder.jobs.incremental import ServingTable
from larder.models.centroid import CentroidModel
from larder.operators.edits import score_edits, restate_runs
from larder.operators.history import build_assignment_intervals
from larder.schema import HISTORY_SCHEMA
from larder.sources.files import read_snapshot, replace_snapshot, replace_folder
from larder.sources.history import ParquetHistory
from larder.sources.storage import Storage, join, temporary_folder, unique_name

log = logging.getLogger(__name__)

DEFAULT_RETENTION = timedelta(days=90)
RUNS_PER_PASS = 64


def archive_old_rows(
    history: ParquetHistory, archive_path: str, retention: timedelta = DEFAULT_RETENTION
) -> int:
    """Archive rows more than `retention` older than the last run, and return the number moved.

    A product's latest row is never archived. Only rows before the cutoff are joined, and only loads
    with rows to archive are rewritten. The archive is written first and skips rows that it already
    contains, so the job is safe to retry after a failure at any point.
    """
    spark, version = history.spark, history.version()
    loads = [load for load in history.loads() if load.rows]
    if not loads:
        return 0
    cutoff = from_micros(max(load.newest for load in loads)) - retention
    candidate_loads = [
        load for load in loads if load.may_start_before(to_micros(cutoff))
    ]
    if not candidate_loads:
        return 0
    is_expired = f"processed_at < {instant(cutoff)}"
    latest_df = (
        history.read_loads(loads)
        .groupBy("id")
        .agg(F.max("processed_at").alias("latest"))
    )
    expired_df = union_all(
        history.read_loads([load]).selectExpr("*", f"{index} AS source")
        for index, load in enumerate(candidate_loads)
    ).filter(is_expired)
    month_expr = (
        f"if(processed_at < latest, {utc_month('processed_at')}, NULL) AS month_start"
    )
    with cached(
        expired_df.join(latest_df, "id").selectExpr(*expired_df.columns, month_expr)
    ) as flagged_df:
        to_archive_df = flagged_df.filter("month_start IS NOT NULL")
        groups = to_archive_df.groupBy("month_start", "source").count().collect()
        if not groups:
            return 0
        months, load_indices, counts = map(list, zip(*groups, strict=True))
        archived_df = read_archive(spark, archive_path).filter(
            col("month_start").isin(months)
        )
        _add_to_archive(
            to_archive_df.join(archived_df, ["id", "processed_at"], "left_anti"),
            archive_path,
        )
        affected_loads = [candidate_loads[index] for index in set(load_indices)]
        recent_df = history.read_loads(affected_loads).filter(f"NOT {is_expired}")
        still_current_df = flagged_df.filter(
            col("month_start").isNull() & col("source").isin(load_indices)
        )
        retained_df = recent_df.union(
            still_current_df.select(recent_df.columns).hint("rebalance")
        )
        history.replace(
            retained_df,
            version,
            keeping=[load for load in loads if load not in affected_loads],
        )
    log.info("moved %d rows from before %s to %s", sum(counts), cutoff, archive_path)
    return sum(counts)


def retract_runs(
    history: ParquetHistory,
    serving: ServingTable,
    quarantine: ParquetHistory,
    runs: Iterable[datetime],
) -> int:
    """Move runs from the history to quarantine and roll them back in the serving table.

    Returns the number of rows moved. Only loads whose time range covers one of the runs are
    rewritten. Each of the three steps builds on what the previous one persisted, so the job is safe
    to retry after a failure at any point.
    """
    run_micros = sorted(set(map(to_micros, runs)))
    if not run_micros:
        return 0
    run_filter = (
        f"processed_at IN ({', '.join(instant(from_micros(ts)) for ts in run_micros)})"
    )
    version = history.version()
    loads = history.loads()
    affected_loads = [
        load
        for load in loads
        if any(load.may_start_before(ts + 1) and ts <= load.newest for ts in run_micros)
    ]
    affected_df = history.read_loads(affected_loads)
    retracted_df = affected_df.filter(run_filter)
    if retracted_count := retracted_df.count():
        quarantined_df = quarantine.read().filter(run_filter)
        quarantine.append(
            retracted_df.join(quarantined_df, ["id", "processed_at"], "left_anti")
        )
        unaffected_loads = [load for load in loads if load not in affected_loads]
        history.replace(
            affected_df.filter(f"NOT {run_filter}"),
            based_on=version,
            keeping=unaffected_loads,
        )
    if serving.version():
        serving.restore(quarantine.read().filter(run_filter), history.read())
    log.info(
        "moved %d rows of %d runs to %s",
        retracted_count,
        len(run_micros),
        quarantine.path,
    )
    return retracted_count


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the archived history rows, including the `month_start` partition column."""
    return _read_partitioned(spark, archive_path, "month_start", "date").drop("load")


def storage_by_month(history: ParquetHistory, archive_path: str) -> DataFrame:
    """Return `row_count` and distinct `products` by `store` (live or archive) and `month_start`."""
    live_df = history.read().selectExpr(
        "'live' AS store", utc_month("processed_at"), "id"
    )
    archived_df = read_archive(history.spark, archive_path).selectExpr(
        "'archive'", "month_start", "id"
    )
    combined_df = live_df.union(archived_df).toDF("store", "month_start", "id")
    return combined_df.groupBy("store", "month_start").agg(
        expr("count(*) AS row_count"), expr("count(DISTINCT id) AS products")
    )


def store_intervals(history: DataFrame, path: str) -> DataFrame:
    """Overwrite the table of cluster assignment intervals per product, and read it back."""
    intervals_df = build_assignment_intervals(history)
    log.info("wrote %d intervals to %s", replace_snapshot(intervals_df, path), path)
    return read_snapshot(history.sparkSession, path, intervals_df.schema.toDDL())


def run_times(history: DataFrame) -> Iterator[datetime]:
    """Yield every run timestamp in ascending order, using keyset pagination."""
    timestamps_df, page_filter = (
        history.selectExpr("unix_micros(processed_at) AS at").distinct(),
        "true",
    )
    while True:
        page = [
            row.at
            for row in timestamps_df.filter(page_filter)
            .orderBy("at")
            .take(RUNS_PER_PASS)
        ]
        yield from map(from_micros, page)
        if len(page) < RUNS_PER_PASS:
            return
        page_filter = f"at > {page[-1]}"


def backfill(
    edits: DataFrame, model: CentroidModel, runs: Iterable[datetime], path: str
) -> None:
    """Restate runs with `model` from the edits received as of each run, one partition per run.

    Only the given runs' partitions are overwritten, and their previous rows move to `_replaced`.
    Runs are processed in batches, and the edits are parsed and scored once for all batches.
    """
    batches = list(batched(sorted(set(map(run_time, runs))), RUNS_PER_PASS))
    spark = edits.sparkSession
    assignments_df = score_edits(edits, model, "received_at")
    with temporary_folder(spark, "backfill") as temp_dir:
        if len(batches) > 1:
            assignments_df.write.parquet(temp_dir)
            assignments_df = spark.read.parquet(temp_dir)
        for batch in batches:
            _replace_runs(restate_runs(assignments_df, batch), batch, path)
            log.info("restated %d runs in %s", len(batch), path)


def read_backfill(spark: SparkSession, path: str) -> DataFrame:
    """Read the backfilled history rows."""
    return _read_partitioned(spark, path, "run", "bigint").drop("run")


def _replace_runs(df: DataFrame, runs: Sequence[datetime], path: str) -> None:
    """Stage the run partitions, then swap each into place. Remove the partitions of empty runs."""
    storage = Storage(df.sparkSession)
    with storage.new_folder(path, "_incoming-") as staging_dir:
        output_df = df.selectExpr("*", "unix_micros(processed_at) AS run")
        output_df.write.parquet(staging_dir, partitionBy="run")
        for ts in runs:
            staged_path, target_path = (
                join(parent, f"run={to_micros(ts)}") for parent in (staging_dir, path)
            )
            if storage.exists(staged_path):
                replace_folder(storage, staged_path, target_path)
            elif storage.exists(target_path):
                storage.set_aside(target_path, beside=target_path)


def _add_to_archive(df: DataFrame, archive_path: str) -> None:
    """Write to a staging directory, then move each completed month partition into the archive.

    Appending in place could commit task files left behind by an earlier, killed attempt.
    """
    storage = Storage(df.sparkSession)
    load_id = unique_name("load-")
    staging_dir = join(archive_path, "_incoming", load_id)
    output_df = df.select("id", "cluster", "processed_at", "month_start")
    output_df.hint("rebalance", "month_start").write.parquet(
        staging_dir, partitionBy="month_start"
    )
    for partition in storage.entries(staging_dir, "month_start=*"):
        storage.move(
            join(staging_dir, partition.name),
            join(archive_path, partition.name, f"load={load_id}"),
        )


def _read_partitioned(
    spark: SparkSession, path: str, partition_col: str, sql_type: str
) -> DataFrame:
    schema = f"{HISTORY_SCHEMA}, {partition_col} {sql_type}"
    if not Storage(spark).count(path, f"{partition_col}=*"):
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path)
