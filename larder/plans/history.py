"""Plans that validate, analyse and maintain the history of published assignments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from larder.frames import union_all
from larder.functions.times import from_micros
from larder.jobs import upkeep
from larder.jobs.incremental import ServingTable, SketchTable
from larder.operators import history as reports
from larder.operators.edits import join_cluster_as_of
from larder.plans.trial import (
    FULL_MODEL,
    copy_history,
    load_saved_model,
    create_scratch_mart,
)
from larder.sources.catalog import read_table
from larder.sources.history import ParquetHistory
from larder.sources.storage import scratch_folder


def cluster_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per cluster and in total across all runs, as a routine sanity check."""
    return reports.compute_histogram(_read_history(spark, data_dir))


def current_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cluster sizes from each product's latest assignment."""
    return reports.compute_current_cluster_sizes(_read_history(spark, data_dir))


def run_cluster_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's size and share per run, along with its share in the previous run."""
    return reports.compute_run_shares(_read_history(spark, data_dir))


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with the previous one to detect duplicate snapshots and partial appends."""
    return reports.audit_runs(_read_history(spark, data_dir))


def cluster_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cluster transitions per run, relative to each product's previous assignment."""
    return reports.count_transitions(_read_history(spark, data_dir))


def unstable_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 products that changed cluster most often, with their names."""
    products_df = read_table(spark, data_dir, "raw_products")
    return reports.find_most_unstable_products(
        _read_history(spark, data_dir), products_df
    )


def edits_cluster_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each edit to its product's published cluster as of the edit time."""
    return join_cluster_as_of(
        read_table(spark, data_dir, "product_edits"), _read_history(spark, data_dir)
    )


def assignment_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the validity intervals of each product's assignments (SCD Type 2)."""
    return upkeep.store_intervals(
        _read_history(spark, data_dir), scratch_folder(spark, "intervals")
    )


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct products per cluster from stored sketches."""
    sketches = SketchTable(spark, scratch_folder(spark, "sketches"))
    sketches.start_from(_read_history(spark, data_dir))
    return reports.estimate_distinct_products(sketches.read())


def archive_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows older than 90 days and return monthly counts for the live table and archive."""
    mart = create_scratch_mart(spark, data_dir)
    history = copy_history(spark, data_dir, mart)
    upkeep.archive_old_rows(history, mart.archive)
    history.retire_superseded()
    return upkeep.storage_by_month(history, mart.archive)


def retract_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the latest run and all duplicate runs.

    Returns each product's serving row with its live and retracted row counts.
    """
    mart = create_scratch_mart(spark, data_dir)
    history = copy_history(spark, data_dir, mart)
    serving = ServingTable(spark, mart.serving)
    quarantine = ParquetHistory(spark, mart.retracted)
    serving.start_from(history.read())
    runs_df = reports.audit_runs(history.read()).selectExpr(
        "unix_micros(processed_at) AS at",
        "is_repeat OR processed_at = max(processed_at) OVER () AS is_bad",
    )
    runs_to_retract = [
        from_micros(run.at) for run in runs_df.filter("is_bad").collect()
    ]
    upkeep.retract_runs(history, serving, quarantine, runs_to_retract)
    history.retire_superseded()
    serving.retire_superseded()
    combined_df = union_all(
        table.read().select("id", lit(table is history).alias("is_live"))
        for table in (history, quarantine)
    )
    counts_df = combined_df.groupBy("id").agg(
        expr("count_if(is_live) AS publishes"),
        expr("count_if(NOT is_live) AS retracted"),
    )
    joined_df = counts_df.join(serving.read(), "id", "left")
    return joined_df.select("id", "cluster", "processed_at", "publishes", "retracted")


def backfill_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill past runs with the full model and return the cluster sizes per run.

    Each run uses only the edits received by its run time.
    """
    path = scratch_folder(spark, "backfill")
    model = load_saved_model(spark, data_dir, FULL_MODEL)
    run_times = upkeep.run_times(_read_history(spark, data_dir))
    upkeep.backfill(
        read_table(spark, data_dir, "product_edits"), model, run_times, path
    )
    sizes_df = reports.count_by_run_and_cluster(upkeep.read_backfill(spark, path))
    return sizes_df.withColumnRenamed("cnt", "products")


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_history")
