"""Test quantiles, distinct counts, sampling and PCA projection against brute-force results."""

import math

import numpy as np
import pandas as pd
import pytest

from larder.frames import create_local_df
from larder.operators.evaluation import silhouette
from larder.operators.profiling import RankQuery, find_values_at_ranks
from larder.operators.sampling import stratified_sample
from larder.plans import clusters, history, training
from larder.plans.trial import FULL_MODEL, load_features_and_model, load_saved_model
from larder.schema import MEASURE_NAMES
from larder.sources.catalog import table_path
from tests.helpers import (
    to_pandas_by_id,
    read_local_features,
    nearest,
    to_model_points,
    collect_sorted_rows,
    compute_silhouettes,
)


def score_locally(spark, data_dir):
    features = read_local_features(data_dir)
    model = load_saved_model(spark, data_dir, FULL_MODEL)
    points = to_model_points(features, model)
    return features.assign(cluster=nearest(points, model.centres)), points


def test_order_statistics_are_exact_for_duplicate_and_near_equal_values(spark):
    values = sorted(
        [0.0, 5e-324, *[1.0] * 40, *(1 + n * 2**-52 for n in range(30)), 4000.0]
    )
    queries = [
        RankQuery("x", values[0], values[-1], rank)
        for rank in (1, 2, 3, 43, 44, 60, 73)
    ]
    actual = find_values_at_ranks(
        create_local_df(spark, zip(values), "x double"), queries, bins=4
    )
    assert actual == {query: values[query.rank - 1] for query in queries}


def test_approx_quantiles_are_within_rank_tolerance(spark, any_dir):
    features, _ = score_locally(spark, any_dir)
    rows = collect_sorted_rows(clusters.approx_cluster_quantiles(spark, any_dir))
    assert len(rows) == 5 * (features.groupby("cluster").count() > 0).to_numpy().sum()
    for cluster, measure, percent, non_null_count, estimate in rows:
        values = np.sort(features[measure][features.cluster == cluster].dropna())
        ranks = np.flatnonzero(values == estimate) + 1
        assert non_null_count == len(values)
        assert (
            np.abs(ranks - non_null_count * percent / 100).min()
            <= non_null_count / 100 + 1
        )


@pytest.mark.parametrize("tables", ["larger_dir", "awkward_dir", "empty_dir"])
def test_approx_distinct_product_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = pd.read_parquet(table_path(data_dir, "prediction_history"))
    rows["month"] = [ts.date().replace(day=1) for ts in rows.processed_at]
    result = collect_sorted_rows(history.approx_distinct_products(spark, data_dir))
    assert len(result) == rows.groupby(["month", "cluster"]).ngroups
    for month, cluster, publish_count, monthly, to_date in result:
        cumulative = rows[(rows.cluster == cluster) & (rows.month <= month)]
        ids = cumulative.id[cumulative.month == month]
        assert publish_count == len(ids)
        assert (monthly, to_date) == pytest.approx(
            (ids.nunique(), cumulative.id.nunique()), 0.05, 2
        )


def test_sample_takes_ten_percent_per_cluster_and_preserves_values(spark, any_dir):
    features, _ = score_locally(spark, any_dir)
    sample = to_pandas_by_id(training.sample_products(spark, any_dir))
    quotas = {
        cluster: math.ceil(n / 10)
        for cluster, n in features.cluster.value_counts().items()
    }
    assert sample.index.is_unique
    assert dict(sample.cluster.value_counts()) == quotas
    assert sample[list(MEASURE_NAMES)].equals(
        features.loc[sample.index, list(MEASURE_NAMES)]
    )


def test_stratified_sample_is_uniform_and_depends_on_seed_not_partitioning(spark):
    scored_df = spark.range(200_001).selectExpr("id", "int(id > 10) AS cluster")
    sample = collect_sorted_rows(stratified_sample(scored_df))
    assert len(sample) == 2 + 19_999
    assert np.bincount([row[0] // 20_001 for row in sample]) == pytest.approx(
        [2_000] * 10, rel=0.1
    )
    assert collect_sorted_rows(stratified_sample(scored_df.repartition(5))) == sample
    assert collect_sorted_rows(stratified_sample(scored_df, seed=1)) != sample


def test_principal_projection_matches_svd(spark, data_dir):
    features, points = score_locally(spark, data_dir)
    centred = points - points.mean(axis=0)
    axes = [
        axis * np.sign(axis[np.abs(axis).argmax()])
        for axis in np.linalg.svd(centred).Vh[:2]
    ]
    result = to_pandas_by_id(clusters.principal_projection(spark, data_dir))
    assert list(result.cluster) == list(features.cluster)
    assert np.allclose(result[["pc1", "pc2"]], centred @ np.transpose(axes), atol=1e-9)


def test_principal_projection_of_empty_snapshot_is_empty(spark, empty_dir):
    assert collect_sorted_rows(clusters.principal_projection(spark, empty_dir)) == []


def test_silhouette_matches_pairwise_computation(spark, data_dir):
    features, points = score_locally(spark, data_dir)
    scores = features.assign(
        score=compute_silhouettes(points, features.cluster.to_numpy())
    )
    expected = [
        (cluster, len(members), members.score.mean(), scores.score.mean())
        for cluster, members in scores.groupby("cluster")
    ]
    assert np.allclose(
        collect_sorted_rows(silhouette(*load_features_and_model(spark, data_dir))),
        expected,
    )
