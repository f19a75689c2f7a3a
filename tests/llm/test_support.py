"""Tests for the helpers shared by the corpus operators."""

import math
from fractions import Fraction

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import arrow_udf, expr, spark_partition_id

from larder.frames import create_local_df
from larder.llm.support import columns, joins
from larder.llm.support.binomial import binomial_critical_value
from larder.llm.support.labels import sample_labelled_documents
from larder.llm.support.staging import checkpoint_to_parquet
from larder.llm.support.words import split_words
from tests.helpers import explain_plan, collect_sorted_rows
from tests.llm.corpus import make_documents_df, with_conflicting_columns


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("ab é\t\n\x0b\x0c\r\x1c\xa0\0", max_size=12), min_size=1))
def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["sliced off", *texts])[1:])
    expected = [[word.decode() for word in text.encode().split()] for text in texts]
    assert words.vocabulary.take(words.ids).to_pylist() == sum(expected, [])
    assert words.counts().tolist() == list(map(len, expected))


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.integers(0, 300),
    st.sampled_from([0.01, 0.05, 0.5, 0.85]),
    st.sampled_from([1e-9, 0.013, 0.4]),
)
def test_binomial_critical_value_matches_exact_arithmetic(trials, probability, alpha):
    p = Fraction(str(probability))
    cdf = 0
    expected = -1
    for k in range(trials + 1):
        cdf += math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
        expected += cdf <= alpha
    assert binomial_critical_value(trials, probability, alpha) == expected


def test_map_texts_passes_bounded_slices_of_valid_utf8(spark, monkeypatch):
    monkeypatch.setattr(columns, "SLICE_BYTES", 100)

    def measure_slice_bytes(texts):
        texts.validate(full=True)
        return pa.array([pc.sum(pc.binary_length(texts)).as_py()] * len(texts))

    # The last row deliberately contains invalid UTF-8.
    text_expr = (
        "CASE id WHEN 0 THEN NULL WHEN 99 THEN string(X'FF41') ELSE repeat('x', 30) END"
    )
    sizes_df = spark.range(0, 100, 1, 1).select(
        columns.map_texts(measure_slice_bytes, expr(text_expr), "long")
    )
    assert len(collect_sorted_rows(sizes_df)) == 100
    assert max(collect_sorted_rows(sizes_df)) <= (130,)


def test_checkpoint_limits_arrow_batch_size_and_preserves_session_config(spark):
    @arrow_udf("long")
    def measure_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    texts_df = spark.range(0, 2_000, 1, 1).selectExpr("rpad(id, 10000, 'x') AS text")
    original_conf = spark.conf.getAll
    sizes = collect_sorted_rows(
        checkpoint_to_parquet(
            texts_df.select(measure_batch_bytes("text").alias("size")), "sizes"
        )
    )
    assert len(sizes) == 2_000
    assert max(sizes) < (1.1 * columns.SLICE_BYTES,)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_balances_skewed_key_and_matches_plain_join(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    key_expr = "CASE WHEN id % 3 = 0 THEN 8 WHEN id > 5 THEN id END AS key"
    skewed_df = with_conflicting_columns(
        session.range(30_000).selectExpr("id", key_expr), "salt", "slices"
    )
    lookup_df = session.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = joins.join_salted(skewed_df, lookup_df, "key", how, rows_per_slice=100)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 1.6 * sum(partition_sizes) / 8


def test_lookup_is_broadcast_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_LOOKUP_ROWS", 5)
    small_join_df, large_join_df = (
        joins.join_lookup(spark.range(9), spark.range(n), "id") for n in (5, 6)
    )
    assert "BroadcastHashJoin" in explain_plan(small_join_df)
    assert "Broadcast" not in explain_plan(large_join_df)


def test_labelled_sample_is_bounded_deterministic_and_skips_invalid_or_conflicting_labels(
    spark,
):
    documents_df = make_documents_df(spark, [None, *"bcdefgh"])
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (4, 0),
        (5, 0),
        (99, 1),
    ]
    labels_df = create_local_df(spark, label_rows, "doc_id bigint, toxic int")
    full_sample_df = sample_labelled_documents(
        documents_df.union(documents_df), labels_df, "toxic", 100
    )
    assert collect_sorted_rows(full_sample_df.drop("draw")) == [
        (0, "e"),
        (0, "f"),
        (1, ""),
    ]
    limited_sample_df = sample_labelled_documents(
        documents_df.repartition(3), labels_df, "toxic", 2
    )
    assert (
        collect_sorted_rows(limited_sample_df)
        == collect_sorted_rows(full_sample_df)[:2]
    )
