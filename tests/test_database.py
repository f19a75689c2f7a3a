"""Tests for the JDBC source and sink, using an embedded Derby database private to this process."""

import uuid
from bisect import bisect, bisect_left
from collections import Counter
from contextlib import closing
from dataclasses import replace
from unittest.mock import MagicMock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from larder.frames import create_local_df
from larder.jobs.cycle import run_cycle
from larder.models.store import save_model
from larder.operators.cleaning import clean
from larder.schema import HISTORY_SCHEMA, PREDICTION_SCHEMA, RAW_SCHEMA
from larder.sources.database import Database
from larder.sources.history import DatabaseHistory
from larder.sources.key_ranges import KeyRange, find_balanced_split_points
from tests.helpers import FAT_MODEL, explain_plan, collect_sorted_rows
from tests.tables import utc

RUN_TIME = utc("07-01")
PRODUCTS = [
    (-5, None, None, -1.0, None),
    (1, "", 1e-7, 90.0, 0.0),
    (2_000_000_000_017, " Crème 'ユ' ", 4000.0, None, 0.1),
]


@pytest.fixture
def database(spark) -> Database:
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        connection.createStatement().execute(
            """CREATE TABLE predictions (id BIGINT NOT NULL, cluster INT NOT NULL,
               processed_at TIMESTAMP NOT NULL, PRIMARY KEY (id, processed_at))"""
        )
    return Database(url)


@pytest.fixture
def history(spark, database) -> DatabaseHistory:
    return DatabaseHistory(spark, database, "predictions")


@pytest.fixture
def set_machine_zone(spark):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_zone = timezone_cls.getDefault()
    yield lambda zone_id: timezone_cls.setDefault(timezone_cls.getTimeZone(zone_id))
    timezone_cls.setDefault(original_zone)


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(-(2**62), 2**62), st.integers(1, 10**6)), min_size=1)
)
def test_split_points_balance_skewed_keys(key_clusters):
    keys = sorted(
        {start + step * i for start, step in key_clusters for i in range(200)}
    )

    def probe(aggregate, ranges):
        keys_by_range = {
            r: keys[bisect_left(keys, r.lowest) : bisect(keys, r.highest)]
            for r in ranges
        }
        if aggregate == "COUNT":
            return {r: len(range_keys) for r, range_keys in keys_by_range.items()}
        return {
            r: min(range_keys, default=None) for r, range_keys in keys_by_range.items()
        }

    split_points = find_balanced_split_points(probe, KeyRange(keys[0], keys[-1]), 8)
    assert len(split_points) == 7
    assert (
        max(Counter(bisect(split_points, key) for key in keys).values())
        <= 1.5 * len(keys) / 8
    )


def test_sparse_key_ranges_are_read_in_balanced_partitions(spark, database):
    keys = [
        None,
        -(2**63),
        *range(100),
        *range(2 * 10**12, 2 * 10**12 + 2_700, 3),
        2**63 - 1,
    ]
    create_local_df(spark, zip(keys), "id bigint").write.jdbc(database.url, "sparse")
    df = replace(database, connections=5).read_table(spark, "sparse")
    assert collect_sorted_rows(df) == list(zip(keys))
    partition_sizes = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 5
    assert max(partition_sizes) <= 1.5 * len(keys) / 5


@pytest.mark.parametrize(
    ("keys", "schema"),
    [
        ([], "id int"),
        ([None] * 3, "id int"),
        ([1, 7, 7, 7, 7], "id int"),
        ([0.5, 1.5], "id double"),
        ([1, 2], "code int"),
    ],
)
def test_reads_all_rows_when_table_cannot_be_partitioned_evenly(
    spark, database, keys, schema
):
    create_local_df(spark, zip(keys), schema).write.jdbc(database.url, "lumpy")
    df = replace(database, connections=3).read_table(spark, "lumpy")
    assert collect_sorted_rows(df) == list(zip(keys))


def test_decimal_key_supports_partitioned_reads(spark, database):
    spark.range(90).selectExpr("cast(id AS decimal(20, 0)) AS id").write.jdbc(
        database.url, "wide"
    )
    df = replace(database, connections=3).read_table(spark, "wide")
    assert collect_sorted_rows(df) == list(zip(range(90)))
    assert df.groupBy(spark_partition_id()).count().count() == 3


def test_lazy_read_of_empty_table_includes_later_appends(spark, database, history):
    df = history.read()
    history.append(create_local_df(spark, [(1, 0, RUN_TIME)], HISTORY_SCHEMA))
    assert collect_sorted_rows(df) == [(1, 0, RUN_TIME)]


def test_mysql_defaults_to_utc_and_cursor_fetch_unless_overridden():
    def get_jdbc_properties(url, **options):
        session = MagicMock()
        Database(url, options=options).read_table(session, "goods")
        return session.read.jdbc.call_args.kwargs["properties"]

    defaults = get_jdbc_properties("jdbc:mysql://db.example.com/food")
    assert defaults["driver"] == "com.mysql.cj.jdbc.Driver"
    assert (defaults["connectionTimeZone"], defaults["useCursorFetch"]) == (
        "UTC",
        "true",
    )
    overridden = get_jdbc_properties(
        "jdbc:mysql://db.example.com/food?connectionTimeZone=CET", useCursorFetch="no"
    )
    assert ("connectionTimeZone" in overridden, overridden["useCursorFetch"]) == (
        False,
        "no",
    )
    assert "driver" not in get_jdbc_properties("jdbc:postgresql://db.example.com/food")


def test_bounds_filters_are_pushed_down(spark, database):
    create_local_df(spark, PRODUCTS, RAW_SCHEMA).write.jdbc(database.url, "goods")
    plan = explain_plan(clean(database.read_table(spark, "goods")))
    assert "LessThanOrEqual(fat_100g,100.0)" in plan
    assert "name" not in plan


def test_cycle_runs_with_jdbc_source_and_sink(spark, mart, database, history):
    create_local_df(spark, PRODUCTS, RAW_SCHEMA).write.jdbc(
        database.url, "raw_products"
    )
    save_model(spark, FAT_MODEL, mart.fast_model)
    assert run_cycle(spark, mart.changed(database=database), RUN_TIME).published == 2
    assert collect_sorted_rows(history.read()) == [
        (1, 1, RUN_TIME),
        (2_000_000_000_017, 0, RUN_TIME),
    ]


def test_append_run_skips_existing_keys_and_preserves_constraints(spark, history):
    history.append_run(create_local_df(spark, [(1, 7)], PREDICTION_SCHEMA), RUN_TIME)
    assert (
        history.append_run(
            create_local_df(spark, [(1, 0), (2, 0)], PREDICTION_SCHEMA), RUN_TIME
        )
        == 1
    )
    assert collect_sorted_rows(history.read()) == [(1, 7, RUN_TIME), (2, 0, RUN_TIME)]
    with pytest.raises(Exception, match="duplicate key"):
        history.append(create_local_df(spark, [(1, 0, RUN_TIME)], HISTORY_SCHEMA))


def test_append_does_not_create_missing_table(spark, database):
    with pytest.raises(Exception, match="does not exist"):
        database.append(spark.range(1), "misspelt")


def test_handles_uppercase_columns_in_case_sensitive_session(spark, database):
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    history = DatabaseHistory(session, database, "predictions")
    history.append_run(create_local_df(session, [(1, 7)], PREDICTION_SCHEMA), RUN_TIME)
    assert collect_sorted_rows(history.read()) == [(1, 7, RUN_TIME)]


def test_append_run_recovers_from_task_retry_after_partial_commit(
    spark, history, monkeypatch
):
    def commit_one_row_twice(df):
        monkeypatch.undo()
        history.append(df.filter("id = 3"))
        history.append(df)

    monkeypatch.setattr(history, "append", commit_one_row_twice)
    assert (
        history.append_run(spark.range(20).selectExpr("id", "1 AS cluster"), RUN_TIME)
        == 20
    )
    assert collect_sorted_rows(history.read()) == [
        (product_id, 1, RUN_TIME) for product_id in range(20)
    ]


def test_timestamps_are_independent_of_jvm_time_zone(
    spark, database, history, set_machine_zone
):
    # The last two timestamps are both 01:30 in Los Angeles because daylight saving time ends.
    timestamps = [RUN_TIME, utc("11-02 08:30"), utc("11-02 09:30")]
    set_machine_zone("America/Los_Angeles")
    history.append(
        create_local_df(spark, [(1, 0, ts) for ts in timestamps], HISTORY_SCHEMA)
    )
    set_machine_zone("Asia/Kolkata")
    assert (
        history.append_run(
            create_local_df(spark, [(1, 0)], PREDICTION_SCHEMA), RUN_TIME
        )
        == 0
    )
    assert [row[2] for row in collect_sorted_rows(history.read())] == timestamps


def test_repr_does_not_leak_password():
    # Dummy credentials.
    assert "sesame" not in repr(Database("jdbc:x?password=sesame", "mart", "sesame"))
