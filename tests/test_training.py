"""Tests that compare trained models with independent NumPy k-means fits."""

import json
import logging
from itertools import permutations
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.errors import EmptyTrainingDataError, ConvergenceError
from larder.frames import create_local_df
from larder.functions.draws import bootstrap_weight
from larder.jobs import train
from larder.jobs.score import score
from larder.models.centroid import CentroidModel, ModelInput
from larder.models.store import load_model, save_model
from larder.operators.alignment import find_best_permutation
from larder.plans import training
from larder.plans.trial import FULL_MODEL, load_features_and_model, load_saved_model
from larder.schema import FEATURE_SCHEMA, VECTOR_SCHEMA
from larder.sources.catalog import read_table, table_path
from larder.training import recipes
from larder.training.kmeans import FitSpec, fit_kmeans_jointly
from larder.training.stability import bootstrap_stability
from tests import tables
from tests.helpers import (
    FAT_MODEL,
    best_kmeans_cost,
    to_pandas_by_id,
    compute_cost,
    read_local_features,
    compute_cluster_means,
    nearest,
    to_model_points,
    collect_sorted_rows,
    compute_silhouettes,
    pairwise_squared_distances,
    standardise,
)


def assert_good_clustering(points, labels, k):
    cost = compute_cost(points, labels)
    assert set(labels) <= set(range(k))
    assert cost <= 1.3 * best_kmeans_cost(points, k) + 1e-9
    assert (
        pairwise_squared_distances(points, compute_cluster_means(points, labels))
        .min(axis=1)
        .sum()
        >= 0.97 * cost - 1e-9
    )


def test_staged_model_is_near_optimal(spark, data_dir):
    labels = to_pandas_by_id(
        training.train_staged_model(spark, data_dir)
    ).cluster.to_numpy()
    assert_good_clustering(standardise(read_local_features(data_dir)), labels, 8)


def test_vector_model_is_near_optimal(spark, data_dir):
    result = training.train_vector_model(spark, data_dir).toArrow().to_pandas()
    vectors = pd.read_parquet(table_path(data_dir, "product_vectors")).features.dropna()
    assert len(result) == sum(
        len(vector) == 7 and np.isfinite(vector).all() for vector in vectors
    )
    assert_good_clustering(np.vstack(result.features), result.cluster.to_numpy(), 12)


def test_model_trained_on_sample_generalises_to_held_out_products(spark, larger_dir):
    result = to_pandas_by_id(training.train_fast_model(spark, larger_dir))
    held_out = standardise(read_local_features(larger_dir))[~result.in_sample]
    assert result.in_sample.sum() == pytest.approx(2_000, rel=0.05)
    labels = result.cluster[~result.in_sample].to_numpy()
    assert compute_cost(held_out, labels) <= 1.4 * best_kmeans_cost(held_out, 8)


def test_sample_includes_all_rows_of_small_table(spark, awkward_dir):
    assert to_pandas_by_id(
        training.train_fast_model(spark, awkward_dir)
    ).in_sample.all()


@pytest.mark.parametrize(
    ("learn", "table"),
    [
        (recipes.train_on_measures, "product_features"),
        (recipes.train_on_sample, "product_features"),
        (recipes.train_on_vectors, "product_vectors"),
    ],
)
def test_training_raises_on_empty_input(spark, empty_dir, learn, table):
    with pytest.raises(EmptyTrainingDataError):
        learn(read_table(spark, empty_dir, table))


def test_sweep_saves_every_candidate_and_reports_correct_metrics(spark, data_dir, mart):
    candidates = train.sweep(
        read_table(spark, data_dir, "product_features"), mart.artifacts
    )
    points = standardise(read_local_features(data_dir))
    for name, candidate in candidates.items():
        squared_distances = pairwise_squared_distances(
            points, load_model(spark, f"{mart.artifacts}/{name}").centres
        )
        assert (name, candidate.products) == (f"model_k{candidate.k}", len(points))
        assert candidate.cost == pytest.approx(squared_distances.min(axis=1).sum())
        assert candidate.cost <= 1.3 * best_kmeans_cost(points, candidate.k) + 1e-9
        silhouettes = compute_silhouettes(points, squared_distances.argmin(axis=1))
        assert candidate.silhouette == pytest.approx(silhouettes.mean())
    best_model_info = json.loads(
        Path(mart.artifacts, train.BEST_MODEL_FILE).read_text()
    )
    assert best_model_info["model_name"] == max(
        candidates, key=lambda name: candidates[name].silhouette
    )


def test_sweep_plan_selects_smallest_k_with_highest_silhouette(spark, awkward_dir):
    rows = training.sweep_cluster_counts(spark, awkward_dir).orderBy("k").collect()
    assert [row.model_name for row in rows] == [
        f"model_k{k}" for k in (4, 6, 8, 10, 12)
    ]
    assert [row for row in rows if row.chosen] == [
        max(rows, key=lambda row: row.silhouette)
    ]


def test_joint_fits_are_independent_and_find_rare_points(spark):
    points_df = spark.range(50_000).selectExpr(
        "id", "CASE id WHEN 0 THEN 1e6 WHEN 1 THEN 0.1001D ELSE 0.1D END AS _x0"
    )
    specs = [
        FitSpec(3),
        FitSpec(5),
        FitSpec(3, "int(id > 1)"),
        FitSpec(2, "0"),
        FitSpec(1, "if(id < 2, 1 + 2 * id, 0)"),
    ]
    centres = [
        sorted(fitted_centres.ravel())
        for fitted_centres in fit_kmeans_jointly(points_df, 1, specs)
    ]
    expected = [
        [0.1, 0.1001, 1e6],
        [0.1, 0.1001, 1e6],
        [0.1],
        [],
        [(1e6 + 3 * 0.1001) / 4],
    ]
    assert centres == [pytest.approx(values) for values in expected]


def test_fit_raises_when_not_converged(spark):
    points_df = spark.range(5_000).selectExpr("id", "pow(id, 3) AS _x0")
    with pytest.raises(ConvergenceError):
        fit_kmeans_jointly(points_df, 1, [FitSpec(6)], tolerance=0, max_passes=2)


def test_vector_model_does_not_depend_on_partitioning(spark, larger_dir):
    vectors_df = read_table(spark, larger_dir, "product_vectors")
    baseline_model, repartitioned_model = (
        recipes.train_on_vectors(df) for df in (vectors_df, vectors_df.repartition(3))
    )
    assert np.allclose(baseline_model.centres, repartitioned_model.centres)


def test_invalid_vectors_are_logged_and_duplicates_add_weight(spark, caplog):
    rows = [(1, [0.0]), (1, [0.0]), (2, [3.0]), (3, []), (4, None)]
    with caplog.at_level(logging.INFO, "larder"):
        model = recipes.train_on_vectors(
            create_local_df(spark, rows, VECTOR_SCHEMA), 1, dimensions=1
        )
    assert model.centres == ((1.0,),)
    assert "training on 3 vectors; 2 are unusable" in caplog.text


def test_subcluster_centres_are_saved(spark, tmp_path):
    rows = [
        tables.features(product_id, fat=fat)
        for product_id, fat in enumerate([0, 10, 50])
    ]
    train.split(create_local_df(spark, rows, FEATURE_SCHEMA), FAT_MODEL, str(tmp_path))
    saved_centres = [
        sorted(load_model(spark, f"{tmp_path}/cluster_{label}").centres)
        for label in (0, 1)
    ]
    assert saved_centres == [[(0.0,), (1.0,)], [(5.0,)]]


def test_subclusters_are_near_optimal_and_preserve_parent_labels(spark, any_dir):
    model = load_saved_model(spark, any_dir, FULL_MODEL)
    points = to_model_points(read_local_features(any_dir), model)
    result = to_pandas_by_id(training.split_clusters(spark, any_dir))
    assert list(result.cluster) == list(nearest(points, model.centres))
    for cluster, members in result.groupby("cluster"):
        cluster_points = points[result.cluster == cluster]
        assert members.subcluster.nunique() == min(
            3, len(np.unique(cluster_points, axis=0))
        )
        assert_good_clustering(cluster_points, members.subcluster.to_numpy(), 3)


def test_refit_matches_lloyds_algorithm(spark, any_dir):
    model = load_saved_model(spark, any_dir, FULL_MODEL)
    points = to_model_points(read_local_features(any_dir), model)
    centres = np.array(model.centres)
    for _ in range(10 if len(points) else 0):
        labels = nearest(points, centres)
        centres[np.unique(labels)] = compute_cluster_means(points, labels)
    cluster_sizes = np.bincount(nearest(points, centres), minlength=model.k)
    result = training.refit_centres(spark, any_dir).collect()
    assert len(result) == centres.size
    for cluster, measure, coordinate, count in result:
        expected = centres[cluster, model.measures.index(measure)]
        assert coordinate == pytest.approx(expected, abs=1e-9)
        assert count == cluster_sizes[cluster]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.integers(1, 6), st.sampled_from([2, 4, 10**12]), st.randoms(use_true_random=True)
)
def test_find_best_permutation_returns_lexicographically_first_optimum(
    k, upper_bound, rng
):
    overlaps = [[rng.randrange(upper_bound) for _ in range(k)] for _ in range(k)]
    overlap_matrix = np.array(overlaps)
    best_permutation = max(
        permutations(range(k)),
        key=lambda labels: overlap_matrix[range(k), labels].sum(),
    )
    assert find_best_permutation(overlaps) == list(best_permutation)


def test_aligned_model_preserves_most_labels_from_latest_run(
    spark, sample_dir, tmp_path
):
    features_df, model = load_features_and_model(spark, sample_dir)
    features_pdf = read_local_features(sample_dir)
    shifted_labels = (
        nearest(to_model_points(features_pdf, model), model.centres) + 3
    ) % model.k
    published = zip(features_pdf.index[5:], shifted_labels[5:], strict=True)
    rows = [
        (product_id, cluster, tables.utc("02-01")) for product_id, cluster in published
    ]
    rows += [(product_id, 0, tables.utc("01-01")) for product_id in features_pdf.index]
    rows += [(features_pdf.index[0], 99, tables.utc("02-01"))]
    history_df = create_local_df(
        spark, rows, "id bigint, cluster int, processed_at timestamp"
    )
    result = train.align(features_df, model, history_df, str(tmp_path))
    assert sum(entry.products for entry in result) == len(features_pdf)
    assert sum(entry.agreeing for entry in result) == len(features_pdf) - 5
    aligned_model = load_model(spark, str(tmp_path))
    assert list(
        nearest(to_model_points(features_pdf, aligned_model), aligned_model.centres)
    ) == list(shifted_labels)


def test_alignment_matches_brute_force_search(spark, data_dir):
    model = load_saved_model(spark, data_dir, FULL_MODEL)
    features_pdf = read_local_features(data_dir)
    clusters = pd.Series(
        nearest(to_model_points(features_pdf, model), model.centres), features_pdf.index
    )
    history_pdf = pd.read_parquet(table_path(data_dir, "prediction_history")).set_index(
        "id"
    )
    latest_run = history_pdf[history_pdf.processed_at == history_pdf.processed_at.max()]
    labels = range(model.k)
    contingency_table = pd.crosstab(clusters, latest_run.cluster)
    overlap_matrix = contingency_table.reindex(
        index=labels, columns=labels, fill_value=0
    ).to_numpy()
    best_permutation = max(
        permutations(labels),
        key=lambda permutation: overlap_matrix[labels, permutation].sum(),
    )
    assert collect_sorted_rows(training.align_cluster_labels(spark, data_dir)) == [
        (cluster, label, (clusters == cluster).sum(), overlap_matrix[cluster, label])
        for cluster, label in enumerate(best_permutation)
    ]


def test_alignment_leaves_labels_unchanged_without_history(spark, empty_dir):
    result = training.align_cluster_labels(spark, empty_dir)
    assert collect_sorted_rows(result) == [
        (cluster, cluster, 0, 0) for cluster in range(5)
    ]


def test_bootstrap_has_expected_sample_size_and_out_of_bag_fraction(spark):
    weight_expr = bootstrap_weight("id", resample=0, seed=3)
    stats = (
        spark.range(100_000)
        .selectExpr(f"avg({weight_expr})", f"avg(int({weight_expr} = 0))")
        .first()
    )
    assert stats == pytest.approx((1, 1 / np.e), abs=0.02)


def test_true_clusters_are_stable_and_merged_or_split_clusters_are_not(spark):
    rng = np.random.default_rng(0)
    blobs = np.concatenate([rng.normal(mean, 1, 300) for mean in (10, 40, 60, 90)])
    df = create_local_df(spark, enumerate(blobs), "id bigint, fat_100g double")
    # The first blob has its own cluster, the next two share one, and the last is split in two.
    model = CentroidModel([[10], [50], [89], [91]], [ModelInput("fat_100g", 0, 0, 1)])
    report = bootstrap_stability(df, model, resamples=6).orderBy("cluster").collect()
    assert tuple(report[0]) == (0, 300, 6, 1.0, 1.0, 1.0, 0.0)
    assert all(
        row.mean_jaccard < 0.6 and row.recovered_share == 0 for row in report[1:]
    )


def test_stability_report_has_one_row_per_cluster(spark, any_dir):
    model = load_saved_model(spark, any_dir, FULL_MODEL)
    labels = nearest(
        to_model_points(read_local_features(any_dir), model), model.centres
    )
    cluster_sizes = np.bincount(labels, minlength=model.k)
    report = training.cluster_stability(spark, any_dir).orderBy("cluster").collect()
    assert [row.products for row in report] == list(cluster_sizes)
    assert all(
        0 < row.lowest_jaccard <= row.mean_jaccard + 1e-12
        for row in report
        if row.products
    )


def test_assembled_vectors_can_be_scored_and_their_scaling_reused(
    spark, mart, tmp_path
):
    rows = [
        tables.features(product_id, fat=fat, salt=2)
        for product_id, fat in enumerate([1, 3, 5, None])
    ]
    train.assemble(create_local_df(spark, rows, FEATURE_SCHEMA), mart.vectors)
    save_model(spark, CentroidModel([[0] * 7, [0, 0, 1, 0, 0, 0, 0]]), mart.fast_model)
    score(spark, mart)
    assert collect_sorted_rows(spark.read.parquet(mart.predictions)) == [
        (0, 0),
        (1, 0),
        (2, 1),
        (3, 0),
    ]
    new_features_df = create_local_df(
        spark, [tables.features(9, fat=7)], FEATURE_SCHEMA
    )
    path = str(tmp_path / "later")
    train.assemble(new_features_df, path, train.load_scaling(spark, mart.vectors))
    assert collect_sorted_rows(spark.read.parquet(path)) == [(9, [0, 0, 2, 0, 0, 0, 0])]
