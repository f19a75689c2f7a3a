"""Test that job results are unchanged when an executor's shuffle files and cached blocks are lost."""

from pyspark.sql import DataFrameWriter

from larder.plans import (
    clusters,
    history,
    history_sql,
    publishing,
    publishing_sql,
    training,
)
from larder.training import refitting
from tests.comparing import assert_matches_sql, assert_same_table


def simulate_executor_loss_before(monkeypatch, spark, target, attr_name: str) -> None:
    """Patch a callable to drop the only executor's shuffle output and cache before each call."""
    original = getattr(target, attr_name)
    spark_env = spark.sparkContext._jsc.env()

    def call_after_executor_loss(*args, **kwargs):
        executor_id = spark_env.blockManager().blockManagerId().executorId()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(executor_id)
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, attr_name, call_after_executor_loss)


def test_publishing_and_archiving_recompute_lost_cached_rows(
    spark, sample_dir, monkeypatch
):
    simulate_executor_loss_before(monkeypatch, spark, DataFrameWriter, "parquet")
    published_df = publishing.publish_predictions(spark, sample_dir)
    assert_matches_sql(published_df, publishing_sql.HISTORY_AFTER_PUBLISH, sample_dir)
    archived_df = history.archive_history(spark, sample_dir)
    assert_matches_sql(archived_df, history_sql.STORAGE_BY_MONTH, sample_dir)


def test_neighbour_search_resumes_from_materialised_results(
    spark, sample_dir, monkeypatch
):
    expected = clusters.similar_products(spark, sample_dir).toArrow()
    simulate_executor_loss_before(monkeypatch, spark, DataFrameWriter, "parquet")
    assert_same_table(clusters.similar_products(spark, sample_dir).toArrow(), expected)


def test_refit_iterations_recover_from_lost_cached_points(
    spark, sample_dir, monkeypatch
):
    expected = training.refit_centres(spark, sample_dir).toArrow()
    simulate_executor_loss_before(monkeypatch, spark, refitting, "centre_totals")
    assert_same_table(training.refit_centres(spark, sample_dir).toArrow(), expected)
