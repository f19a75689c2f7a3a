"""Test nearest-neighbour search against brute-force results."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.frames import create_local_df
from larder.models.centroid import CentroidModel, ModelInput
from larder.operators import keyed, neighbours
from larder.operators.cells import KDTreePartitioner, CellIndex
from larder.operators.neighbours import find_nearest_neighbours
from larder.plans.clusters import similar_products
from larder.plans.trial import FULL_MODEL, load_saved_model
from larder.schema import FEATURE_SCHEMA, MEASURE_NAMES
from tests.helpers import (
    read_local_features,
    to_model_points,
    collect_sorted_rows,
    pairwise_squared_distances,
)

UNSCALED_MODEL = CentroidModel(
    [[0] * 7], [ModelInput(name, 0, 0, 1) for name in MEASURE_NAMES]
)


def brute_force_neighbours(ids, points, k=5):
    rows = []
    for query_id, dists in zip(
        ids, np.sqrt(pairwise_squared_distances(points, points)), strict=True
    ):
        ranked = sorted(
            pair for pair in zip(dists, ids, strict=True) if pair[1] != query_id
        )
        rows += [
            (query_id, n + 1, other_id, dist)
            for n, (dist, other_id) in enumerate(ranked[:k])
        ]
    return sorted(rows)


def search(spark, points, **options):
    rows = [(product_id, *point) for product_id, point in enumerate(points.tolist())]
    features = create_local_df(spark, rows, FEATURE_SCHEMA)
    return collect_sorted_rows(
        find_nearest_neighbours(features, UNSCALED_MODEL, **options)
    )


def test_similar_products_match_brute_force(spark, any_dir):
    features = read_local_features(any_dir).dropna()
    points = to_model_points(features, load_saved_model(spark, any_dir, FULL_MODEL))
    actual = similar_products(spark, any_dir)
    expected = brute_force_neighbours(features.index, points)
    assert collect_sorted_rows(actual) == [
        (*keys, pytest.approx(distance)) for *keys, distance in expected
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"points_per_task": 40},
        {"points_per_task": 4},
        {"points_per_task": 30, "max_cells": 2},
    ],
    ids=["cells", "nearly empty cells", "shards"],
)
def test_ties_duplicates_and_outliers_are_exact_for_any_partitioning(
    spark, monkeypatch, options
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_ROWS", 0)
    rng = np.random.default_rng(1)
    groups = [
        rng.integers(0, 3, (120, 7)),
        np.ones((70, 7)),
        np.full((6, 7), 50),
        [[99] * 7],
    ]
    points = rng.permutation(np.vstack(groups))
    assert search(spark, points, **options) == brute_force_neighbours(
        range(len(points)), points
    )


def test_queries_to_hot_cell_are_split_across_tasks(spark, monkeypatch):
    max_task_sizes = []
    original_by_task = neighbours._by_task

    def spy_by_task(df, task, num_tasks):
        groups = original_by_task(df, task, num_tasks)
        max_task_sizes.append(groups.count().agg({"count": "max"}).first()[0])
        return groups

    monkeypatch.setattr(neighbours, "_by_task", spy_by_task)
    points = np.round(np.random.default_rng(4).lognormal(3, 2, size=(1_000, 7)))
    assert search(spark, points, points_per_task=60) == brute_force_neighbours(
        range(len(points)), points
    )
    assert len(max_task_sizes) == 3
    assert max(max_task_sizes) <= 1.6 * 60


@pytest.mark.parametrize("size", [1, 2, 5])
def test_returns_all_neighbours_when_fewer_than_k_exist(spark, size):
    points = np.arange(7.0 * size).reshape(size, 7)
    assert search(spark, points) == brute_force_neighbours(range(size), points)


@settings(max_examples=30, deadline=None, database=None)
@given(
    st.integers(0),
    st.integers(6, 600),
    st.integers(1, 7),
    st.sampled_from([2, 5, 10**6]),
)
def test_cell_index_matches_brute_force(seed, size, dimensions, levels):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(size)
    points = rng.integers(0, levels, (size, dimensions)) / 4
    sq_dists, neighbour_ids = CellIndex(ids, points).nearest(ids, points, 5)
    all_sq_dists = pairwise_squared_distances(points, points[np.argsort(ids)])
    all_sq_dists[np.arange(size), ids] = np.inf
    assert np.array_equal(neighbour_ids, all_sq_dists.argsort(kind="stable")[:, :5])
    assert np.array_equal(sq_dists, np.sort(all_sq_dists)[:, :5])


def cell_sizes(points, capacity):
    return [
        len(rows) for _, rows in KDTreePartitioner(points, capacity).holding(points)
    ]


def test_cells_are_balanced_for_skewed_points():
    points = np.random.default_rng(2).lognormal(sigma=3, size=(4_096, 3))
    assert cell_sizes(points, 256) == [256] * 16


def test_cells_stay_within_capacity_when_widest_axes_are_mostly_constant():
    rng = np.random.default_rng(3)
    mostly_zero = rng.choice([0, 1_000], size=(4_096, 6), p=[0.98, 0.02])
    assert (
        max(cell_sizes(np.column_stack([mostly_zero, rng.random(4_096)]), 256)) <= 256
    )
