"""Tests for the publish, refresh and resumable cycle jobs with file-based history."""

import logging
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pytest

from larder.errors import MissingColumnError, ModelNotFoundError
from larder.frames import create_local_df
from larder.functions.times import format_run_label
from larder.jobs import cycle
from larder.jobs.cycle import RunReport, refresh, run_cycle
from larder.jobs.publish import open_history, publish, publish_changes
from larder.jobs.score import score
from larder.models.store import save_model
from larder.operators import keyed
from larder.schema import PREDICTION_SCHEMA
from larder.sources.files import replace_snapshot
from tests.helpers import FAT_MODEL, collect_sorted_rows
from tests.tables import EDGE_CASE_TABLES, utc, write_table

AT, LATER = utc("07-01"), utc("07-02")
PRODUCTS = [
    (1, "Oil", None, 90.0, None),
    (2, "Tea", None, None, None),
    (3, "Slip", -1.0, 1.0, 1.0),
]
FRESH_RUN = [(1, 1, AT), (2, 0, AT)]


def read_history_rows(spark, mart):
    return collect_sorted_rows(open_history(spark, mart).read())


def seed_predictions(spark, mart, rows, schema=PREDICTION_SCHEMA):
    replace_snapshot(create_local_df(spark, rows, schema), mart.predictions)


def stop(*_):
    raise KeyboardInterrupt


@pytest.fixture
def stocked(spark, mart):
    write_table(mart.raw_products, "raw_products", PRODUCTS)
    save_model(spark, FAT_MODEL, mart.fast_model)
    return mart


def test_publish_is_noop_without_snapshot(spark, mart):
    assert publish(spark, mart) is None
    assert not Path(mart.history).exists()


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_constraint_violations_are_quarantined(
    spark, mart, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_ROWS", broadcast_rows)
    write_table(
        mart.predictions, "pending_predictions", EDGE_CASE_TABLES["pending_predictions"]
    )
    report = publish(spark, mart, AT)
    assert (report.appended, report.set_aside, len(report.preview)) == (6, 8, 5)
    assert collect_sorted_rows(
        spark.read.parquet(f"{mart.quarantine}/predictions/{format_run_label(AT)}")
    ) == [
        *((None, label, "null_id") for label in (None, 1, 2)),
        *((2, label, "conflict") for label in (1, 2, 2)),
        *((product_id, None, "null_label") for product_id in (3, 4)),
    ]


def test_publish_prefers_cluster_to_prediction_column_and_requires_one(spark, mart):
    seed_predictions(
        spark, mart, [(1, 5.0, 6)], "id int, cluster double, prediction int"
    )
    publish(spark, mart, AT)
    seed_predictions(spark, mart, [(1, 5)], "id int, label int")
    with pytest.raises(MissingColumnError, match="cluster or prediction"):
        publish(spark, mart, LATER)
    assert read_history_rows(spark, mart) == [(1, 5, AT)]


def test_snapshot_without_ids_is_published_once_regardless_of_partitioning(spark, mart):
    seed_predictions(spark, mart, [(4,)] * 20, "prediction int")
    low_parallelism = spark.newSession()
    low_parallelism.conf.set("spark.sql.files.minPartitionNum", "1")
    assert [
        publish(session, mart, AT).appended for session in (spark, low_parallelism)
    ] == [20, 0]
    assert len({row[0] for row in read_history_rows(spark, mart)}) == 20


def test_run_time_defaults_to_now_and_is_shared_by_all_rows(spark, mart):
    seed_predictions(spark, mart, [(1, 0), (2, 0)])
    report = publish(spark, mart)
    assert {row[2] for row in read_history_rows(spark, mart)} == {report.at}
    assert abs(datetime.now(UTC) - report.at) < timedelta(minutes=5)


def test_retry_completes_partial_run_and_new_timestamp_starts_new_run(spark, mart):
    seed_predictions(spark, mart, [(1, 1), (2, 0)])
    open_history(spark, mart).append_run(
        create_local_df(spark, [(2, 0)], PREDICTION_SCHEMA), AT
    )
    same_instant = AT.astimezone(timezone(timedelta(hours=9)))
    run_times = (AT, same_instant, AT.replace(tzinfo=None), LATER, AT)
    assert [publish(spark, mart, run_time).appended for run_time in run_times] == [
        1,
        0,
        0,
        2,
        0,
    ]
    assert read_history_rows(spark, mart) == sorted(
        [*FRESH_RUN, (1, 1, LATER), (2, 0, LATER)]
    )


def test_reading_new_run_skips_files_from_earlier_runs(spark, mart):
    seed_predictions(spark, mart, [(1, 1)])
    publish(spark, mart, AT)
    assert open_history(spark, mart).read_run(LATER).inputFiles() == []


def test_publish_changes_is_idempotent(spark, mart):
    seed_predictions(spark, mart, [(1, 1), (2, 0)])
    publish(spark, mart, AT)
    seed_predictions(spark, mart, [(1, 1), (2, 5), (3, 0), (4, None)])
    changes = publish_changes(spark, mart, LATER)
    assert collect_sorted_rows(publish_changes(spark, mart, LATER)) == []
    assert (
        spark.read.parquet(
            f"{mart.quarantine}/predictions/{format_run_label(LATER)}"
        ).count()
        == 1
    )
    assert collect_sorted_rows(changes) == [(2, 5, 0, LATER), (3, 0, None, LATER)]
    assert read_history_rows(spark, mart) == [*FRESH_RUN, (2, 5, LATER), (3, 0, LATER)]


def test_refresh_before_and_after_scoring_publishes_once(spark, stocked):
    assert refresh(spark, stocked, AT) == RunReport(2, 0, ("prepare",))
    score(spark, stocked)
    assert refresh(spark, stocked, AT) == RunReport(2, 2, ("prepare", "publish"))
    assert read_history_rows(spark, stocked) == FRESH_RUN


@pytest.mark.parametrize("job", [refresh, run_cycle])
def test_load_without_valid_rows_warns_and_publishes_nothing(
    spark, stocked, caplog, job
):
    write_table(stocked.raw_products, "raw_products", PRODUCTS[2:])
    seed_predictions(spark, stocked, [(9, 9)])
    with caplog.at_level(logging.WARNING):
        assert job(spark, stocked, AT) == RunReport(0, 0, ("prepare",))
    assert "no product survived" in caplog.text
    assert collect_sorted_rows(spark.read.parquet(stocked.predictions)) == [(9, 9)]
    assert read_history_rows(spark, stocked) == []
    write_table(stocked.raw_products, "raw_products", PRODUCTS)
    assert job(spark, stocked, AT).features == 2


def test_cycle_resumes_after_completed_stages_and_ignores_stale_predictions(
    spark, mart
):
    write_table(mart.raw_products, "raw_products", PRODUCTS)
    seed_predictions(spark, mart, [(9, 9)])
    with pytest.raises(ModelNotFoundError):
        run_cycle(spark, mart, AT)
    save_model(spark, FAT_MODEL, mart.fast_model)
    assert run_cycle(spark, mart, AT) == RunReport(2, 2, ("score", "publish"))
    assert run_cycle(spark, mart, AT) == RunReport(2, 0, ())
    assert read_history_rows(spark, mart) == FRESH_RUN
    assert run_cycle(spark, mart, LATER).stages == ("prepare", "score", "publish")
    assert run_cycle(spark, mart, AT).stages == ()


@pytest.mark.parametrize(
    ("replaced", "stages"), [(False, ("publish",)), (True, ("score", "publish"))]
)
def test_cycle_publishes_only_its_own_predictions(
    spark, stocked, monkeypatch, replaced, stages
):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(cycle, "publish", stop)
        run_cycle(spark, stocked, AT)
    if replaced:
        seed_predictions(spark, stocked, [(9, 9)])
    assert run_cycle(spark, stocked, AT).stages == stages
    assert read_history_rows(spark, stocked) == FRESH_RUN
