"""Tests for snapshots, stored tables and the shared scratch folder."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name

from larder.errors import DatasetNotFoundError, StorageError
from larder.frames import create_local_df
from larder.operators import keyed
from larder.schema import FEATURE_SCHEMA
from larder.sources.files import (
    find_first_existing_path,
    read_snapshot,
    replace_snapshot,
)
from larder.sources.storage import (
    REPLACED_FOLDER,
    Storage,
    scratch_folder,
    temporary_folder,
)
from larder.sources.tables import UpsertTable, StoredTable
from tests.helpers import explain_plan, collect_sorted_rows
from tests.tables import features


def failing_rows(spark):
    df = spark.range(0, 100, numPartitions=4)
    return df.selectExpr("if(id < 99, id, raise_error('lost')) AS id")


@pytest.mark.parametrize("name", ["features.parquet", "features.csv"])
def test_replace_snapshot_overwrites_and_round_trips_values(spark, tmp_path, name):
    path = str(tmp_path / name)
    rows = [features(1, fat=0.1 + 0.2, salt=5e-324), features(2**62)]
    assert (
        replace_snapshot(create_local_df(spark, [features(9)], FEATURE_SCHEMA), path)
        == 1
    )
    assert replace_snapshot(create_local_df(spark, rows, FEATURE_SCHEMA), path) == 2
    assert collect_sorted_rows(read_snapshot(spark, path)) == rows
    empty_df = create_local_df(spark, [], FEATURE_SCHEMA)
    assert replace_snapshot(empty_df, path) == 0
    assert read_snapshot(spark, path).dtypes == empty_df.dtypes


@pytest.mark.parametrize("name", ["features.parquet", "features.csv"])
def test_failed_write_preserves_previous_snapshot_and_cleans_up(spark, tmp_path, name):
    replace_snapshot(spark.range(2), str(tmp_path / name))
    with pytest.raises(Exception, match="lost"):
        replace_snapshot(failing_rows(spark), str(tmp_path / name))
    assert collect_sorted_rows(read_snapshot(spark, str(tmp_path / name))) == [
        (0,),
        (1,),
    ]
    assert [entry.name for entry in tmp_path.iterdir()] == [name]


def test_failed_swap_rolls_back_to_previous_snapshot(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "features")
    original_move = Storage.move
    replace_snapshot(spark.range(2), path)

    def fail_move_from_staging(storage, source, target):
        if "_incoming" in source:
            raise StorageError("refused by the test")
        original_move(storage, source, target)

    monkeypatch.setattr(Storage, "move", fail_move_from_staging)
    with pytest.raises(StorageError, match="refused by the test"):
        replace_snapshot(spark.range(5), path)
    assert read_snapshot(spark, path).count() == 2


def test_replaced_snapshot_is_kept_as_backup(spark, tmp_path):
    for row_count in (2, 5):
        replace_snapshot(spark.range(row_count), str(tmp_path / "features"))
    (backup_path,) = (tmp_path / REPLACED_FOLDER / "features").iterdir()
    assert read_snapshot(spark, str(backup_path)).count() == 2


def test_csv_columns_are_matched_by_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("salt_100g,note,id\n1.5,x,7\n,,8\n")
    assert collect_sorted_rows(read_snapshot(spark, str(tmp_path))) == [
        (None, None, 8),
        (1.5, "x", 7),
    ]


def test_replace_snapshot_rejects_non_snapshot_paths(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for path in (tmp_path, notes_path):
        with pytest.raises(StorageError, match="left as it is"):
            replace_snapshot(spark.range(1), str(path))
    assert notes_path.read_text() == "keep me"


def test_replace_snapshot_rejects_overwriting_its_source(spark, tmp_path):
    path = str(tmp_path / "with space")
    replace_snapshot(spark.range(2), path)
    with pytest.raises(StorageError, match="read from"):
        replace_snapshot(read_snapshot(spark, path).filter("id > 0"), path)
    assert read_snapshot(spark, path).count() == 2
    assert replace_snapshot(read_snapshot(spark, path), str(tmp_path / "with")) == 2


def test_incomplete_snapshot_cannot_be_read_but_can_be_replaced(spark, tmp_path):
    replace_snapshot(spark.range(1), str(tmp_path))
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(StorageError, match="half-written"):
        read_snapshot(spark, str(tmp_path))
    replace_snapshot(spark.range(2), str(tmp_path))
    assert read_snapshot(spark, str(tmp_path)).count() == 2


def test_find_first_existing_path_respects_candidate_order(spark, tmp_path):
    paths = [str(tmp_path / name) for name in "abc"]
    with pytest.raises(DatasetNotFoundError, match=", ".join(paths)):
        find_first_existing_path(spark, paths)
    for path in reversed(paths):
        Path(path).mkdir()
        assert find_first_existing_path(spark, paths) == path


def test_commit_json_does_not_overwrite_existing_file(spark, tmp_path):
    storage = Storage(spark)
    path = str(tmp_path / "new" / "record.json")
    storage.commit_json(path, {"name": "Ёж"})
    with pytest.raises(StorageError):
        storage.commit_json(path, {})
    assert storage.read_json(path) == {"name": "Ёж"}


def test_counts_sequentially_numbered_files(spark, tmp_path):
    for file_count in range(20):
        assert (
            Storage(spark).count_numbered(lambda number: f"{tmp_path}/{number}")
            == file_count
        )
        (tmp_path / str(file_count + 1)).touch()


def test_scratch_folders_are_unique_and_under_shared_folder():
    session = Mock(**{"conf.get.return_value": "hdfs:///shared"})
    first = scratch_folder(session, "job")
    second = scratch_folder(session, "job")
    assert first != second
    assert first.startswith("hdfs:///shared/")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        scratch_folder(session, "job")


def test_temporary_folder_is_removed_after_use(spark):
    with temporary_folder(spark, "job") as folder:
        spark.range(1).write.parquet(folder)
        assert Storage(spark).exists(folder)
    assert not Storage(spark).exists(folder)


def test_local_session_gets_scratch_folder_without_setting_checkpoint_dir():
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": "local[2]"})
    session.sparkContext.getCheckpointDir.return_value = None
    assert scratch_folder(session, "job").startswith("file:/")
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_table_supports_append_and_self_overwrite(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    assert collect_sorted_rows(table.read()) == []
    assert [table.append(spark.range(n)) for n in (2, 0, 1)] == [2, 0, 1]
    original_df = table.read()
    table.replace(original_df.filter("id = 0"))
    assert collect_sorted_rows(
        StoredTable(spark, str(tmp_path), "id bigint").read()
    ) == [(0,), (0,)]
    assert collect_sorted_rows(original_df) == [(0,), (0,), (1,)]
    assert len(table.superseded()) == 3


@pytest.mark.parametrize("write", [StoredTable.append, StoredTable.replace])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, write):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(1))
    with pytest.raises(Exception, match="lost"):
        write(table, failing_rows(spark))
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_replace_fails_on_concurrent_write(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    version, stale_df = table.version(), table.read()
    table.append(spark.range(1))
    with pytest.raises(StorageError, match="another writer"):
        table.replace(stale_df, based_on=version)
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    assert [table.append(spark.range(1), batch_id) for batch_id in (0, 0, 1)] == [
        1,
        0,
        1,
    ]
    table.compact()
    assert table.append(spark.range(1), batch=1) == 0
    assert [load.rows for load in table.loads()] == [2]


def test_frequent_appends_compact_only_small_loads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("larder.sources.tables.MAX_LOADS", 4)
    table = StoredTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(100))
    (large_load,) = table.loads()
    for batch_id in range(8):
        table.append(spark.range(100 + batch_id, 101 + batch_id), batch_id)
        assert len(table.loads()) <= 4
    assert table.append(spark.range(1), batch=7) == 0
    assert (table.loads()[0], collect_sorted_rows(table.read())) == (
        large_load,
        list(zip(range(108))),
    )


@pytest.mark.parametrize("max_loads", [1, 2, 16])
def test_upsert_keeps_latest_row_per_key_regardless_of_compaction(
    spark, tmp_path, max_loads
):
    schema = "id int, at int, value string"
    table = UpsertTable(spark, str(tmp_path), schema, "id", ["at"], max_loads)
    loads = [
        [(1, None, "base"), (2, None, "base")],
        [(1, 5, None), (1, 4, "older")],
        [(1, 3, "late"), (3, 1, "new")],
    ]
    for load in [*loads, loads[1]]:
        table.upsert(create_local_df(spark, load, table.schema))
    assert collect_sorted_rows(table.read()) == [
        (1, 5, None),
        (2, None, "base"),
        (3, 1, "new"),
    ]
    assert len(table.loads()) <= max_loads


def test_small_upserts_to_large_table_are_merged_by_broadcast_join(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_ROWS", 3)
    table = UpsertTable(spark, str(tmp_path), "id bigint, at int", "id", ["at"])
    table.upsert(spark.range(4).selectExpr("id", "5 AS at"))
    table.upsert(create_local_df(spark, [(0, 9), (1, 2), (7, 1)], table.schema))
    assert "BroadcastHashJoin" in explain_plan(table.read())
    assert collect_sorted_rows(table.read()) == [(0, 9), (1, 5), (2, 5), (3, 5), (7, 1)]
    assert collect_sorted_rows(table.read_keys(spark.range(2))) == [(0, 9), (1, 5)]


def test_small_key_lookup_pushes_down_range_filters(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_ROWS", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = UpsertTable(session, str(tmp_path), "id bigint, at int", "id", ["at"])
    table.upsert(session.range(8_000).selectExpr("id", "5 AS at"))
    file_stats_df = (
        table.read()
        .groupBy(input_file_name())
        .agg(F.max("id") - F.min("id"), count("*"))
    )
    assert [
        id_span + 1 == row_count for _, id_span, row_count in file_stats_df.collect()
    ] == [True] * 8
    matched_df = table.read_keys(
        create_local_df(session, [(3,), (7_000,), (None,)], "id bigint")
    )
    assert collect_sorted_rows(matched_df) == [(3, 5), (7_000, 5)]
    assert (
        "Or(And(GreaterThanOrEqual(id,3),LessThanOrEqual(id,3)),And("
        in explain_plan(matched_df)
    )
    assert collect_sorted_rows(table.read_keys(session.range(0))) == []


def test_repeated_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id bigint, at int", "id", ["at"], max_loads=3
    )
    table.upsert(spark.range(100).selectExpr("id", "0 AS at"))
    base_load = table.loads()[0]
    for updated_at in range(1, 6):
        table.upsert(
            create_local_df(spark, [(updated_at % 2, updated_at)], table.schema)
        )
    assert table.loads()[0] == base_load
    assert len(table.loads()) <= 3
    assert collect_sorted_rows(table.read().filter("id < 3")) == [
        (0, 4),
        (1, 5),
        (2, 0),
    ]
