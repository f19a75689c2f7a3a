"""Tests comparing nearest-centre assignment with brute force on the codegen and Arrow paths."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from larder.errors import ModelMismatchError
from larder.frames import create_local_df
from larder.models.centroid import COSINE, EUCLIDEAN, CentroidModel
from larder.operators.assignment import assign, margins, split_valid_vectors
from larder.schema import VECTOR_SCHEMA
from tests.helpers import (
    FAT_MODEL,
    to_pandas_by_id,
    nearest,
    collect_sorted_rows,
    pairwise_squared_distances,
)


def vectors(spark, points):
    return create_local_df(
        spark, enumerate(np.asarray(points, float).tolist()), VECTOR_SCHEMA
    )


@pytest.mark.parametrize("metric", [EUCLIDEAN, COSINE])
@pytest.mark.parametrize(
    ("k", "dimensions"), [(1, 2), (5, 3), (64, 7), (200, 4), (6, 130)]
)
def test_assignment_matches_brute_force_across_model_sizes(
    spark, metric, k, dimensions
):
    rng = np.random.default_rng(k)
    points, centres = (rng.normal(size=(num_rows, dimensions)) for num_rows in (300, k))
    centres[-1] = centres[0]
    scored_df = assign(
        vectors(spark, points).repartition(3), CentroidModel(centres, metric=metric)
    )
    if metric == COSINE:
        centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    assert list(to_pandas_by_id(scored_df).cluster) == list(nearest(points, centres))


@pytest.mark.parametrize("k", [4, 70])
def test_margins_match_brute_force_with_tied_distances(spark, k):
    rng = np.random.default_rng(k)
    points = rng.integers(0, 4, (200, 2))
    centres = rng.integers(0, 4, (k, 2))
    result_pdf = to_pandas_by_id(
        margins(vectors(spark, points), CentroidModel(centres))
    )
    squared_distances = pairwise_squared_distances(points, centres)
    assert np.array_equal(
        result_pdf[["cluster", "second_cluster"]],
        squared_distances.argsort(kind="stable")[:, :2],
    )
    assert np.allclose(
        result_pdf[["distance", "second_distance"]] ** 2,
        np.sort(squared_distances)[:, :2],
    )


def test_second_cluster_is_null_for_single_centre_model(spark):
    result_df = margins(vectors(spark, [[3, 4]]), CentroidModel([[0, 0]]))
    assert collect_sorted_rows(result_df) == [(0, 0, 5.0, None, None)]


@pytest.mark.parametrize("repeats", [1, 40])
def test_cosine_is_scale_invariant_at_extreme_magnitudes(spark, repeats):
    model = CentroidModel([[100, 0], [1, 1]] * repeats, metric=COSINE)
    points = [[scale, scale] for scale in (5e-324, 1.0, 1.7e308)]
    assert list(to_pandas_by_id(assign(vectors(spark, points), model)).cluster) == [
        1,
        1,
        1,
    ]


def test_margins_rejects_cosine_model(spark):
    with pytest.raises(ModelMismatchError, match="Euclidean"):
        margins(vectors(spark, [[1, 1]]), CentroidModel([[1, 0]], metric=COSINE))


def test_null_nan_and_missing_measures_are_imputed(spark):
    df = create_local_df(
        spark, enumerate([None, np.nan, 20.0, 21.0]), "id int, fat_100g double"
    )
    assert list(to_pandas_by_id(assign(df, FAT_MODEL)).cluster) == [0, 0, 0, 1]
    assert list(to_pandas_by_id(assign(df.select("id"), FAT_MODEL)).cluster) == [
        0,
        0,
        0,
        0,
    ]


def test_mllib_vectors_and_other_numeric_arrays_are_accepted(spark):
    model = CentroidModel([[0, 0], [0, 9]])
    values = [Vectors.dense(1, 1), Vectors.sparse(2, {1: 8}), None, Vectors.dense(1)]
    rows = list(enumerate(values, 1))
    valid_df, invalid_df = split_valid_vectors(
        spark.createDataFrame(rows, ["id", "features"]), model
    )
    assert collect_sorted_rows(assign(valid_df, model).select("id", "cluster")) == [
        (1, 0),
        (2, 1),
    ]
    assert collect_sorted_rows(invalid_df.select("id")) == [(3,), (4,)]
    float_df = create_local_df(
        spark, [(1, [0.0, 7.0])], "id int, features array<float>"
    )
    assert collect_sorted_rows(assign(float_df, model).select("cluster")) == [(1,)]


def test_rejects_non_vector_features_column(spark):
    with pytest.raises(ModelMismatchError, match="string"):
        split_valid_vectors(
            create_local_df(spark, [("x",)], "features string"), CentroidModel([[1]])
        )
