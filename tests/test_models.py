"""Tests for saving, loading and locating models."""

import math
from pathlib import Path

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler

from larder.errors import ModelNotFoundError, UnreadableModelError
from larder.models.centroid import COSINE, CentroidModel, ModelInput
from larder.models.mllib import to_mllib
from larder.models.store import find_model, load_model, save_model
from larder.operators.scoring import score
from larder.sources.catalog import read_table
from tests.helpers import FAT_MODEL, collect_sorted_rows


@pytest.mark.parametrize(
    "model", [FAT_MODEL, CentroidModel([[0.1, 1e-300]], metric=COSINE)]
)
def test_saved_model_round_trips_exactly(spark, tmp_path, model):
    save_model(spark, CentroidModel([[7]]), str(tmp_path))
    save_model(spark, model, str(tmp_path))
    assert load_model(spark, tmp_path.as_uri()) == model


def test_mllib_round_trip_preserves_duplicate_centres_and_order(spark, tmp_path):
    model = CentroidModel(
        [[3, 1], [0.1, 2], [3, 1]], metric=COSINE, vector_column="embedding"
    )
    to_mllib(spark, model).save(str(tmp_path / "model"))
    assert load_model(spark, str(tmp_path / "model")) == model


@pytest.mark.parametrize(
    ("filling", "scaling", "metric", "is_reduced"),
    [
        ({}, {"withMean": True}, "euclidean", True),
        ({"strategy": "median"}, {"withStd": False}, "cosine", True),
        ({"missingValue": 0.0}, {}, "euclidean", False),
    ],
)
def test_supported_mllib_pipelines_load_as_equivalent_centroid_models(
    spark, sample_dir, tmp_path, filling, scaling, metric, is_reduced
):
    products = read_table(spark, sample_dir, "product_features").filter(
        "NOT fat_100g <=> 0"
    )
    stages = [
        Imputer(
            inputCols=["fat_100g", "fiber_100g"], outputCols=["fat", "fiber"], **filling
        ),
        VectorAssembler(inputCols=["fiber", "fat"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", **scaling),
        KMeans(k=4, maxIter=2, seed=1, distanceMeasure=metric),
    ]
    pipeline_model = Pipeline(stages=stages).fit(products)
    pipeline_model.save(str(tmp_path / "model"))
    loaded_model = load_model(spark, str(tmp_path / "model"))
    assert isinstance(loaded_model, CentroidModel) == is_reduced
    expected = pipeline_model.transform(products).select("id", "prediction")
    assert collect_sorted_rows(
        score(products, loaded_model).predictions
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize(
    "arguments",
    [
        {"centres": []},
        {"centres": [[1], [1, 2]]},
        {"centres": [[math.nan]]},
        {"centres": [[1]], "metric": "manhattan"},
        {"centres": [[0]], "metric": COSINE},
        {"centres": [[1, 2]], "inputs": FAT_MODEL.inputs},
    ],
)
def test_centroid_model_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        CentroidModel(**arguments)


def test_model_input_requires_positive_scale():
    with pytest.raises(ValueError, match="positive"):
        ModelInput("fat_100g", 0, 0, 0)


def test_load_errors_report_their_cause(spark, tmp_path):
    with pytest.raises(ModelNotFoundError):
        load_model(spark, str(tmp_path / "absent"))
    with pytest.raises(UnreadableModelError, match="holds no saved model"):
        load_model(spark, str(tmp_path))
    VectorAssembler().save(str(tmp_path / "stage"))
    with pytest.raises(UnreadableModelError, match="VectorAssembler"):
        load_model(spark, str(tmp_path / "stage"))
    # The JSON is deliberately truncated.
    (tmp_path / "model.json").write_text('{"kind": "ba')
    with pytest.raises(UnreadableModelError, match="damaged"):
        load_model(spark, str(tmp_path))


def test_find_model_follows_precedence_order(spark, mart, tmp_path):
    mart = mart.changed(model_override=str(tmp_path / "override"))
    artifacts = [
        f"{mart.artifacts}/{name}" for name in ("model_k10", "model_k64", "model_k9")
    ]
    for preferred_path in [
        *artifacts,
        mart.full_model,
        mart.fast_model,
        mart.model_override,
    ]:
        Path(preferred_path).mkdir(parents=True)
        assert (
            find_model(spark, mart.preferred_models, mart.artifacts) == preferred_path
        )


def test_find_model_ignores_regular_files_and_non_matching_names(spark, mart):
    Path(mart.artifacts, "other_model").mkdir(parents=True)
    Path(mart.artifacts, "model_k99").touch()
    Path(mart.fast_model).parent.mkdir(parents=True)
    Path(mart.fast_model).touch()
    with pytest.raises(ModelNotFoundError) as exc_info:
        find_model(spark, mart.preferred_models, mart.artifacts)
    assert all(
        path in str(exc_info.value) for path in (*mart.preferred_models, mart.artifacts)
    )
