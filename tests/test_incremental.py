"""Tests for incrementally updated tables and history maintenance jobs."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from larder.frames import create_local_df
from larder.jobs import upkeep
from larder.jobs.incremental import (
    FeatureTable,
    PredictionTable,
    ServingTable,
    SketchTable,
)
from larder.operators.edits import IS_LATE, join_cluster_as_of
from larder.operators.history import (
    estimate_distinct_products,
    count_by_run_and_cluster,
)
from larder.plans import history_sql, preparation_sql, publishing_sql
from larder.plans.trial import FULL_MODEL, RUN_TIME, copy_history, load_saved_model
from larder.schema import EDIT_SCHEMA, FEATURE_SCHEMA
from larder.sources.catalog import read_table
from larder.sources.history import ParquetHistory
from tests.comparing import assert_matches_sql
from tests.helpers import FAT_MODEL, collect_sorted_rows
from tests.tables import make_edit, features, utc


def test_merge_edits_handles_out_of_order_and_replayed_batches(
    spark, data_dir, tmp_path
):
    table = FeatureTable(spark, str(tmp_path))
    edits = read_table(spark, data_dir, "product_edits")
    table.start_from(read_table(spark, data_dir, "product_features"))
    for batch_filter in (IS_LATE, f"NOT {IS_LATE}"):
        table.merge_edits(edits.filter(batch_filter))
    table.compact()
    table.merge_edits(edits.filter(IS_LATE))
    assert_matches_sql(
        table.read().drop("edited_at"), preparation_sql.MERGED_FEATURES, data_dir
    )


def test_unchanged_products_are_not_rescored(spark, tmp_path):
    old_df = create_local_df(
        spark, [features(n, fat=1) for n in (1, 2, 3, 4)], FEATURE_SCHEMA
    )
    new_rows = [
        features(1, fat=1, salt=5),
        features(2, fat=50),
        features(4, fat=1),
        features(5),
    ]
    table = PredictionTable(spark, str(tmp_path), FAT_MODEL)
    table.replace(
        create_local_df(spark, [(n, 77, "added") for n in (1, 2, 3)], table.schema)
    )
    table.follow(old_df, create_local_df(spark, new_rows, FEATURE_SCHEMA))
    expected = [(1, 77, "kept"), (2, 1, "rescored"), (4, 0, "added"), (5, 0, "added")]
    assert collect_sorted_rows(table.read()) == expected


def test_serving_table_merge_is_idempotent(spark, awkward_dir, tmp_path):
    table = ServingTable(spark, str(tmp_path))
    table.start_from(read_table(spark, awkward_dir, "prediction_history"))
    for _ in range(2):
        table.merge(read_table(spark, awkward_dir, "pending_predictions"), RUN_TIME)
    assert_matches_sql(table.read(), publishing_sql.CURRENT_ASSIGNMENTS, awkward_dir)


def test_sketch_update_does_not_read_closed_months(spark, mart, tmp_path):
    history = ParquetHistory(spark, mart.history)
    sketches = SketchTable(spark, str(tmp_path / "s"))
    for num_products, run_date in ((3, "01-31"), (2, "02-01")):
        history.append_run(
            spark.range(num_products).selectExpr("id", "0 AS cluster"), utc(run_date)
        )
    sketches.catch_up(history)
    # Corrupt January's files so that any attempt to read them fails.
    for file in Path(mart.history, history.loads()[0].folder).glob("part-*"):
        file.write_text("gone")
    for num_products, run_date in ((4, "02-20"), (1, "03-01")):
        history.append_run(
            spark.range(num_products).selectExpr("id", "0 AS cluster"), utc(run_date)
        )
    sketches.catch_up(history)
    assert collect_sorted_rows(estimate_distinct_products(sketches.read())) == [
        (date(2025, 1, 1), 0, 3, 3, 3),
        (date(2025, 2, 1), 0, 6, 4, 4),
        (date(2025, 3, 1), 0, 1, 1, 4),
    ]


def test_archiving_recovers_from_failure_between_writes(
    spark, mart, sample_dir, monkeypatch
):
    history = copy_history(spark, sample_dir, mart)
    original_rows = collect_sorted_rows(history.read())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(history, "replace", lambda *_, **__: 1 / 0)
        upkeep.archive_old_rows(history, mart.archive, timedelta(days=130))
    assert collect_sorted_rows(history.read()) == original_rows

    assert upkeep.archive_old_rows(history, mart.archive) > 0
    assert upkeep.archive_old_rows(history, mart.archive) == 0
    archived_df = upkeep.read_archive(spark, mart.archive).drop("month_start")
    assert collect_sorted_rows(history.read().union(archived_df)) == original_rows
    partitions = sorted(path.name for path in Path(mart.archive).glob("month_start=*"))
    assert partitions == [f"month_start=2025-0{month}-01" for month in (1, 2, 3)]


def publish_runs(spark, mart, *runs: tuple[str, range]) -> ParquetHistory:
    history = ParquetHistory(spark, mart.history)
    for cluster, (run_date, ids) in enumerate(runs):
        products = spark.range(ids.start, ids.stop)
        history.append_run(
            products.selectExpr("id", f"{cluster} AS cluster"), utc(run_date)
        )
    return history


def test_archiving_rewrites_only_affected_loads(spark, mart):
    runs = [
        ("01-01", range(8, 9)),
        ("01-02", range(5)),
        ("06-01", range(3)),
        ("06-02", range(2)),
    ]
    history = publish_runs(spark, mart, *runs)
    original_loads = history.loads()
    assert upkeep.archive_old_rows(history, mart.archive) == 3
    assert [load in history.loads() for load in original_loads] == [
        True,
        False,
        True,
        True,
    ]
    assert len(list(Path(mart.archive).glob("month_start=*/*/part-*"))) == 1

    (retired_path,) = history.retire_superseded()
    assert collect_sorted_rows(
        spark.read.parquet(f"{mart.history}/load-*")
    ) == collect_sorted_rows(history.read())
    assert (history.read().count(), spark.read.parquet(retired_path).count()) == (8, 5)


@pytest.mark.parametrize("failing", ["quarantine", "history", "serving"])
def test_retraction_is_idempotent_and_order_independent_after_failed_commit(
    spark, mart, failing
):
    history = publish_runs(
        spark, mart, ("01-01", range(2)), ("02-01", range(3)), ("03-01", range(1))
    )
    serving = ServingTable(spark, mart.serving)
    quarantine = ParquetHistory(spark, mart.retracted)
    serving.start_from(history.read())
    original_rows = collect_sorted_rows(history.read())
    first_load = history.loads()[0]
    failing_table = {"quarantine": quarantine, "history": history, "serving": serving}[
        failing
    ]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(failing_table, "_commit", lambda *_: 1 / 0)
        upkeep.retract_runs(history, serving, quarantine, [utc("02-01")])
    for run_dates in (["03-01"], ["02-01"], ["02-01", "03-01", "12-24"], []):
        upkeep.retract_runs(history, serving, quarantine, map(utc, run_dates))
    assert collect_sorted_rows(serving.read()) == [
        (n, 0, utc("01-01"), utc("01-01")) for n in range(2)
    ]
    assert collect_sorted_rows(history.read().union(quarantine.read())) == original_rows
    assert [load for load in history.loads() if load.rows] == [first_load]


def test_backfill_overwrites_only_requested_run(spark, tmp_path):
    edits = create_local_df(
        spark,
        [make_edit(1, 1, "01-01", fat="50"), make_edit(2, 2, "01-01")],
        EDIT_SCHEMA,
    )
    path = str(tmp_path / "backfill")
    feb_run = utc("02-01")
    mar_run = utc("03-01")
    upkeep.backfill(edits, FAT_MODEL, [mar_run, feb_run], path)
    upkeep.backfill(
        edits.filter("id = 1"), FAT_MODEL.with_centres([[5]]), [mar_run], path
    )
    expected = [(1, 0, mar_run), (1, 1, feb_run), (2, 0, feb_run)]
    assert collect_sorted_rows(upkeep.read_backfill(spark, path)) == expected
    upkeep.backfill(edits.limit(0), FAT_MODEL, [feb_run], path)
    assert collect_sorted_rows(upkeep.read_backfill(spark, path)) == [(1, 0, mar_run)]
    replaced_df = spark.read.parquet(
        *map(str, Path(path).glob("_replaced/*/*/*.parquet"))
    )
    assert collect_sorted_rows(replaced_df) == [
        (1, 1, feb_run),
        (1, 1, mar_run),
        (2, 0, feb_run),
        (2, 0, mar_run),
    ]


def test_multi_pass_backfill_matches_sql(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(upkeep, "RUNS_PER_PASS", 8)
    runs = upkeep.run_times(read_table(spark, sample_dir, "prediction_history"))
    edits = read_table(spark, sample_dir, "product_edits")
    path = str(tmp_path / "backfill")
    upkeep.backfill(edits, load_saved_model(spark, sample_dir, FULL_MODEL), runs, path)
    sizes = count_by_run_and_cluster(
        upkeep.read_backfill(spark, path)
    ).withColumnRenamed("cnt", "products")
    assert_matches_sql(sizes, history_sql.RESTATED_CLUSTER_SIZES, sample_dir)


def test_splitting_hot_keys_preserves_as_of_join_result(spark, data_dir):
    edits = read_table(spark, data_dir, "product_edits")
    history = read_table(spark, data_dir, "prediction_history")
    joined_df = join_cluster_as_of(edits, history, rows_per_slice=2)
    assert_matches_sql(joined_df, history_sql.EDIT_CLUSTERS_AS_OF, data_dir)
