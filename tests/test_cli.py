"""Tests for settings loading and the CLI."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest

from larder import cli
from larder.errors import ModelMismatchError, StorageError
from larder.jobs.incremental import ServingTable
from larder.jobs.publish import open_history
from larder.jobs.upkeep import read_backfill
from larder.models.store import load_model, save_model
from larder.settings import MODEL_ENV_VAR, PASSWORD_ENV_VAR, load_settings
from tests.helpers import FAT_MODEL, collect_sorted_rows
from tests.tables import EDGE_CASE_TABLES, make_edit, features, utc, write_table

# The host and credentials are dummy values.
SETTINGS_FILE = """
root = "hdfs:///marts/food"
predictions = "latest.parquet"
artifacts = "file:///models"
history_table = "assignments"

[database]
url = "jdbc:mysql://db.example.com/food"
user = "mart"
password = "from-file"
"""


def test_loads_settings_from_file_and_environment(tmp_path):
    config_path = tmp_path / "mart.toml"
    config_path.write_text(SETTINGS_FILE)
    file_settings = load_settings(str(config_path), environment={MODEL_ENV_VAR: " "})
    assert file_settings.predictions == "hdfs:///marts/food/latest.parquet"
    assert (file_settings.artifacts, file_settings.history_table) == (
        "file:///models",
        "assignments",
    )
    assert (file_settings.model_override, file_settings.database.password) == (
        None,
        "from-file",
    )
    environment = {MODEL_ENV_VAR: "/m", PASSWORD_ENV_VAR: "from-shell"}
    overridden = load_settings(str(config_path), "/other", environment)
    assert (overridden.predictions, overridden.preferred_models[0]) == (
        "/other/latest.parquet",
        "/m",
    )
    assert overridden.database.password == "from-shell"


def test_arguments_override_default_paths(spark, mart, tmp_path):
    save_model(spark, FAT_MODEL.with_centres([[0]]), mart.fast_model)
    save_model(spark, FAT_MODEL, mart.full_model)
    input_path = tmp_path / "in.csv"
    output_path = tmp_path / "out.csv"
    input_path.write_text("id,fat_100g\n1,50.0\n2,\n")
    path_args = [
        f"--root={tmp_path}",
        f"--input={input_path}",
        f"--output={output_path}",
    ]
    cli.run(
        spark, ["score", *path_args, f"--model={mart.full_model}", "--log-level=warn"]
    )
    assert [file.read_text() for file in output_path.glob("part-*")] == [
        "id,cluster\n1,1\n2,0\n"
    ]
    assert not Path(mart.predictions).exists()


def test_commands_build_mart_end_to_end(spark, mart, tmp_path, capsys):
    write_table(mart.raw_products, "raw_products", EDGE_CASE_TABLES["raw_products"])
    for command in (
        "prepare --quarantine",
        "sweep --clusters 2 3",
        "train --clusters 2",
        "score",
        "publish --at 2025-01-01",
        "publish --at 2025-01-02 --changes-only",
        "refresh --at 2025-06-01T02:00+02:00",
        "train --fast",
        "cycle --at 2025-07-01",
        "compact",
        "archive",
        "check",
    ):
        cli.run(spark, [*command.split(), "--root", str(tmp_path)])
    run_counts_df = open_history(spark, mart).read().groupBy("processed_at").count()
    assert collect_sorted_rows(run_counts_df) == [(utc("06-01"), 6), (utc("07-01"), 6)]
    assert " 12|" in capsys.readouterr().out

    for command in ("serve", "retract --runs 2025-07-01", "retire", "retrain"):
        cli.run(spark, [*command.split(), "--root", str(tmp_path)])
    serving_counts_df = (
        ServingTable(spark, mart.serving).read().groupBy("processed_at").count()
    )
    assert collect_sorted_rows(serving_counts_df) == [(utc("06-01"), 6)]
    assert spark.read.parquet(f"{mart.history}/load-*").count() == 6
    assert len(list(Path(mart.candidates).iterdir())) == 1


@pytest.mark.parametrize(
    ("flags", "level"),
    [([], "WARN"), (["--log-level=warning"], "WARN"), (["--log-level=info"], "INFO")],
)
def test_main_sets_spark_log_level(monkeypatch, flags, level):
    mock_session_cls = MagicMock()
    monkeypatch.setattr(cli, "SparkSession", mock_session_cls)
    monkeypatch.setattr(cli, "logging", MagicMock())
    assert cli.main(["extract", *flags]) == 1
    session = mock_session_cls.builder.appName().getOrCreate().__enter__()
    session.sparkContext.setLogLevel.assert_called_once_with(level)


def test_model_commands_produce_models_usable_for_scoring(spark, mart, tmp_path):
    write_table(
        mart.features, "product_features", [features(1, fat=10), features(2, fat=90)]
    )
    save_model(spark, FAT_MODEL, mart.full_model)
    for command in (
        f"refit --output {tmp_path}/refitted",
        f"align --model {tmp_path}/refitted --output {tmp_path}/aligned",
        f"export --model {tmp_path}/aligned --output {tmp_path}/exported",
        "sample",
        "assemble",
        f"score --input {mart.sample} --model {tmp_path}/exported",
    ):
        cli.run(spark, [*command.split(), "--root", str(tmp_path)])
    assert load_model(spark, f"{tmp_path}/aligned").centres == ((1.0,), (9.0,))
    assert collect_sorted_rows(spark.read.parquet(mart.predictions)) == [(1, 0), (2, 1)]
    assert spark.read.parquet(mart.vectors).count() == 2
    with pytest.raises(ModelMismatchError, match="staged"):
        cli.run(spark, ["sample", f"--model={tmp_path}/exported", f"--root={tmp_path}"])


def test_backfills_selected_runs(spark, mart, tmp_path):
    edits_path = write_table(
        tmp_path / "edits.parquet",
        "product_edits",
        [make_edit(1, 7, "01-01", fat="50")],
    )
    save_model(spark, FAT_MODEL, mart.full_model)
    cli.run(
        spark,
        [
            "backfill",
            "--edits",
            edits_path,
            "--runs",
            "2025-02-01",
            f"--root={tmp_path}",
        ],
    )
    assert collect_sorted_rows(read_backfill(spark, mart.backfill)) == [
        (7, 1, utc("02-01"))
    ]


@pytest.mark.parametrize(
    ("command", "table", "result"),
    [
        ("stream-clean", "product_edits", "streams/stream-clean/features/part-*"),
        ("stream-assign", "product_edits", "streams/stream-assign/assignments/load-*"),
        ("stream-quality", "product_edits", "streams/stream-quality/days/load-*"),
        ("stream-publish", "product_features", "out/history/load-*"),
        (
            "stream-centres",
            "product_features",
            "streams/stream-centres/models/*/model.json",
        ),
        ("stream-count", "prediction_history", "streams/stream-count/counts/load-*"),
        ("stream-alert", "prediction_history", "streams/stream-alert/alerts/load-*"),
    ],
)
def test_stream_command_processes_input_files_only_once(
    spark, mart, tmp_path, command, table, result
):
    write_table(tmp_path / "inbox" / "first.parquet", table, EDGE_CASE_TABLES[table])
    save_model(spark, FAT_MODEL, mart.full_model)
    outputs_per_run = []
    for _ in range(2):
        cli.run(spark, [command, f"--inbox={tmp_path}/inbox", f"--root={tmp_path}"])
        outputs_per_run.append(set(tmp_path.glob(f"data/{result}")))
    assert outputs_per_run[0]
    assert outputs_per_run[0] == outputs_per_run[1]


def test_plan_runs_by_name_and_rejects_output_in_data_directory(
    spark, awkward_dir, tmp_path
):
    command = ["plan", "row_count", "--data", awkward_dir, "--output"]
    cli.run(spark, [*command, str(tmp_path)])
    assert ("cleaned", 6) in collect_sorted_rows(spark.read.parquet(str(tmp_path)))
    with pytest.raises(StorageError):
        cli.run(spark, [*command, f"{awkward_dir}/raw_products.parquet"])
