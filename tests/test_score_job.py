"""Tests for the scoring job: input resolution, mode selection and output format."""

import logging
from pathlib import Path

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.feature import Imputer, MinMaxScaler, SQLTransformer, VectorAssembler

from larder.errors import (
    DatasetNotFoundError,
    ModelMismatchError,
    ModelNotFoundError,
    NoPredictionsError,
    StorageError,
)
from larder.frames import create_local_df
from larder.jobs.cycle import run_cycle
from larder.jobs.score import ScoreReport, score
from larder.models.centroid import CentroidModel
from larder.models.mllib import to_mllib
from larder.models.store import save_model
from larder.operators import scoring
from larder.sources.catalog import read_table, table_path
from tests.helpers import FAT_MODEL, collect_sorted_rows
from tests.tables import EDGE_CASE_TABLES, features, utc, write_table

BARE_MODEL = CentroidModel([[0] * 7, [2] * 7])


@pytest.fixture
def stocked(spark, mart):
    write_table(mart.features, "product_features", [features(1, fat=90), features(2)])
    save_model(spark, FAT_MODEL, mart.fast_model)
    return mart


def test_score_reports_resolved_inputs_and_is_idempotent(spark, stocked):
    write_table(stocked.sample, "product_features", [features(3)])
    expected = ScoreReport(
        stocked.features,
        stocked.fast_model,
        scoring.STAGED_MODE,
        stocked.predictions,
        2,
        0,
    )
    assert [score(spark, stocked) for _ in range(2)] == [expected] * 2
    assert collect_sorted_rows(spark.read.parquet(stocked.predictions)) == [
        (1, 1),
        (2, 0),
    ]


def test_invalid_vectors_are_quarantined(spark, mart):
    write_table(mart.vectors, "product_vectors", EDGE_CASE_TABLES["product_vectors"])
    save_model(spark, BARE_MODEL, mart.full_model)
    report = score(spark, mart)
    assert report.mode == scoring.VECTOR_MODE
    assert report.scored + report.set_aside == len(EDGE_CASE_TABLES["product_vectors"])
    quarantined_df = spark.read.parquet(f"{mart.quarantine}/vectors")
    assert [row[0] for row in collect_sorted_rows(quarantined_df.select("id"))] == [
        3,
        4,
        5,
        6,
        7,
        8,
        10,
    ]


def test_explicit_paths_do_not_fall_back_to_defaults(spark, stocked, tmp_path):
    with pytest.raises(DatasetNotFoundError):
        score(spark, stocked, dataset=str(tmp_path / "absent"))
    with pytest.raises(ModelNotFoundError):
        score(spark, stocked, model=str(tmp_path / "absent"))


def test_rejects_output_path_overlapping_input(spark, stocked):
    for output in (stocked.features, Path(stocked.features).parent.as_uri()):
        with pytest.raises(StorageError, match="overlaps"):
            score(spark, stocked, output=output)


def test_model_mismatch_preserves_existing_predictions(spark, stocked):
    score(spark, stocked)
    save_model(spark, BARE_MODEL, stocked.fast_model)
    with pytest.raises(ModelMismatchError, match="features"):
        score(spark, stocked)
    assert spark.read.parquet(stocked.predictions).count() == 2


def test_model_determines_mode_when_schema_supports_both(spark):
    df = create_local_df(spark, [], "fat_100g double, features array<double>")
    assert scoring.choose_mode(df, BARE_MODEL) == scoring.VECTOR_MODE
    assert scoring.choose_mode(df, FAT_MODEL) == scoring.STAGED_MODE
    with pytest.raises(ModelMismatchError):
        scoring.choose_mode(df.select("features"), FAT_MODEL)


def test_missing_model_input_column_is_logged(spark, caplog):
    df = create_local_df(spark, [(1, 5.0)], "id int, salt_100g double")
    assert collect_sorted_rows(scoring.score(df, FAT_MODEL).predictions) == [(1, 0)]
    assert "lacks fat_100g" in caplog.text


def test_input_cluster_is_preserved_but_input_prediction_is_recomputed(spark):
    df = create_local_df(
        spark, [(1, 90.0, 7)], "id int, fat_100g double, cluster bigint"
    )
    assert collect_sorted_rows(scoring.score(df, FAT_MODEL).predictions) == [(1, 7)]
    stale_df = df.withColumnRenamed("cluster", "prediction")
    assert collect_sorted_rows(scoring.score(stale_df, FAT_MODEL).predictions) == [
        (1, 1)
    ]


def test_ids_are_generated_only_when_id_column_is_missing(spark):
    df = spark.range(0, 50, numPartitions=4).selectExpr(
        "bigint(NULL) AS id", "1D AS fat_100g"
    )
    assert (
        collect_sorted_rows(scoring.score(df, FAT_MODEL).predictions)
        == [(None, 0)] * 50
    )
    assert (
        scoring.score(df.drop("id"), FAT_MODEL).predictions.dropna().distinct().count()
        == 50
    )


@pytest.mark.parametrize(
    ("predictor", "parameters"),
    [
        (KMeans, {"k": 3, "maxIter": 2, "predictionCol": "cluster"}),
        (BisectingKMeans, {"k": 3, "maxIter": 2, "predictionCol": "segment"}),
        (DecisionTreeClassifier, {"maxDepth": 2, "predictionCol": "prediction"}),
    ],
)
def test_score_matches_mllib_transform(spark, mart, sample_dir, predictor, parameters):
    products_df = read_table(spark, sample_dir, "product_features")
    stages = [
        Imputer(inputCols=["fat_100g", "salt_100g"], outputCols=["fat", "salt"]),
        VectorAssembler(inputCols=["fat", "salt"], outputCol="raw"),
        MinMaxScaler(inputCol="raw", outputCol="features"),
        predictor(**parameters),
    ]
    labelled_df = products_df.selectExpr("*", "if(fat_100g > 9, 1, 0) AS label")
    model = Pipeline(stages=stages).fit(labelled_df)
    PipelineModel([*model.stages[:2], PipelineModel(model.stages[2:])]).save(
        mart.full_model
    )
    score(spark, mart, dataset=table_path(sample_dir, "product_features"))
    expected_df = model.transform(products_df).select("id", parameters["predictionCol"])
    assert collect_sorted_rows(
        spark.read.parquet(mart.predictions)
    ) == collect_sorted_rows(expected_df)


def save_dropping_model(
    spark, path: str, input_col: str, *preprocessing_stages
) -> None:
    assembler = VectorAssembler(
        inputCols=[input_col], outputCol="features", handleInvalid="skip"
    )
    PipelineModel(
        [*preprocessing_stages, assembler, to_mllib(spark, CentroidModel([[0], [9]]))]
    ).save(path)


def test_rows_dropped_by_stage_are_counted_and_quarantined(spark, mart):
    dropped_rows = [
        features(None),
        features(1),
        features(2, salt=1),
        features(2, salt=1),
    ]
    write_table(
        mart.features,
        "product_features",
        [features(1, fat=8), features(None, fat=1), *dropped_rows],
    )
    save_dropping_model(spark, mart.full_model, "fat_100g")
    report = score(spark, mart)
    assert (report.scored, report.set_aside) == (2, 4)
    assert (
        collect_sorted_rows(spark.read.parquet(f"{mart.quarantine}/unscored"))
        == dropped_rows
    )
    write_table(mart.features, "product_features", [features(1, fat=8)])
    assert score(spark, mart).set_aside == 0
    assert spark.read.parquet(f"{mart.quarantine}/unscored").count() == 0


def test_dropped_rows_are_matched_by_id_when_stage_drops_columns(spark, mart):
    write_table(
        mart.features, "product_features", [features(1, fat=8), features(2, salt=1)]
    )
    projection = SQLTransformer(statement="SELECT id, fat_100g FROM __THIS__")
    save_dropping_model(spark, mart.full_model, "fat_100g", projection)
    assert score(spark, mart).set_aside == 1
    assert collect_sorted_rows(spark.read.parquet(f"{mart.quarantine}/unscored")) == [
        features(2, salt=1)
    ]


def test_cycle_without_predictions_fails_and_can_be_resumed(spark, mart):
    write_table(mart.raw_products, "raw_products", [(1, "Butter", 3000.0, 82.0, 0.5)])
    save_dropping_model(spark, mart.full_model, "salt_100g")
    with pytest.raises(NoPredictionsError):
        run_cycle(spark, mart, utc("07-01"))
    assert not Path(mart.runs).exists()
    save_model(spark, FAT_MODEL, mart.fast_model)
    assert run_cycle(spark, mart, utc("07-01")).published == 1


def test_compatibility_check_logs_rejection_reason(spark, caplog):
    datasets = {"measures": create_local_df(spark, [], "fat_100g double")}
    with caplog.at_level(logging.INFO, "larder"):
        scoring.check_model_compatibility(datasets, {"bare": BARE_MODEL})
    assert (
        "bare is refused for measures: the model needs a column features" in caplog.text
    )
