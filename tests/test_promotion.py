"""Tests for retraining the production model and promoting the candidate."""

import json
import math
from pathlib import Path

import numpy as np
import pytest

from larder.errors import ModelMismatchError, StorageError
from larder.jobs.promotion import DECISION_FILE, retrain_and_promote
from larder.models.centroid import CentroidModel
from larder.models.store import load_model, save_model
from larder.plans import training
from larder.plans.trial import FULL_MODEL, load_saved_model
from larder.sources.storage import Storage
from tests.helpers import (
    FAT_MODEL,
    best_kmeans_cost,
    to_pandas_by_id,
    compute_cost,
    read_local_features,
    to_model_points,
    pairwise_squared_distances,
)
from tests.tables import features, write_table


def seed_mart(spark, mart, fats) -> None:
    rows = [features(product_id, fat=fats[product_id % 2]) for product_id in range(41)]
    write_table(mart.features, "product_features", rows)
    save_model(spark, FAT_MODEL, mart.full_model)


def test_evaluates_both_models_and_scores_with_lower_holdout_cost_model(spark, any_dir):
    model = load_saved_model(spark, any_dir, FULL_MODEL)
    points = to_model_points(read_local_features(any_dir), model)
    result = to_pandas_by_id(training.retrain_and_promote(spark, any_dir))
    holdout = result[result.held_out]
    train = result[~result.held_out]
    assert (len(result), len(holdout)) == (len(points), math.ceil(len(points) / 5))
    sq_dists = pairwise_squared_distances(points, model.centres)
    assert list(result.old_cluster) == list(sq_dists.argmin(axis=1))
    assert np.allclose(result.old_cost, sq_dists.min(axis=1))
    assert (result.promoted == (holdout.new_cost.sum() < holdout.old_cost.sum())).all()
    assert (
        result.cluster == result.new_cluster.where(result.promoted, result.old_cluster)
    ).all()
    if len(train):
        train_points = points[~result.held_out]
        cost = train.new_cost.sum() - 1e-9
        assert cost <= 1.03 * compute_cost(train_points, train.new_cluster.to_numpy())
        assert cost <= 1.3 * best_kmeans_cost(train_points, model.k)


@pytest.mark.parametrize(("fats", "promoted"), [((60, 90), True), ((0, 40), False)])
def test_promotes_only_better_candidate_and_records_decision(
    spark, mart, fats, promoted
):
    seed_mart(spark, mart, fats)
    decision = retrain_and_promote(spark, mart)
    record = json.loads(Path(decision.candidate, DECISION_FILE).read_text())
    assert record["promoted"] == (record["old_cost"] > 0) == promoted
    assert record["new_cost"] == 0
    expected_model = load_model(spark, decision.candidate) if promoted else FAT_MODEL
    assert load_model(spark, mart.full_model) == expected_model
    assert load_model(spark, mart.full_model, decision.previous_revision) == FAT_MODEL
    assert (
        spark.read.parquet(mart.predictions).select("cluster").distinct().count() == 2
    )


def test_failed_promotion_leaves_production_model_unchanged(spark, mart, monkeypatch):
    seed_mart(spark, mart, (60, 90))
    original_move = Storage.move

    def fail_move_to_production(storage, source, target):
        if target.startswith(mart.full_model):
            raise StorageError("refused by the test")
        original_move(storage, source, target)

    monkeypatch.setattr(Storage, "move", fail_move_to_production)
    with pytest.raises(StorageError, match="refused by the test"):
        retrain_and_promote(spark, mart)
    assert load_model(spark, mart.full_model) == FAT_MODEL


def test_retraining_rejects_model_without_preprocessing(spark, mart):
    seed_mart(spark, mart, (60, 90))
    save_model(spark, CentroidModel([[1.0]]), mart.fast_model)
    with pytest.raises(ModelMismatchError, match="staged"):
        retrain_and_promote(spark, mart)
