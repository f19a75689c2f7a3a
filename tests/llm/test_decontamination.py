"""Test winnowing-based benchmark search against a brute-force n-gram lookup."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.frames import create_local_df
from larder.llm.filters import decontamination
from larder.llm.filters.decontamination import (
    BenchmarkIndex,
    find_benchmark_passages,
    winnow,
)
from tests.helpers import collect_sorted_rows
from tests.llm.brute_force import benchmark_hits
from tests.llm.corpus import (
    EDGE_CASE_TABLES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

SMALL_VOCAB_TEXT = st.lists(
    st.sampled_from(["a", "A,", "b", "b", "é", "-"]), max_size=30
).map(" ".join)
ITEM_SCHEMA = "item_id bigint, text string"


def build_index(items, min_words=10, ngram_size=5) -> BenchmarkIndex:
    records = [{"item_id": item_id, "text": text} for item_id, text in items]
    table = pa.Table.from_pylist(
        records, pa.schema({"item_id": "int64", "text": "string"})
    )
    return BenchmarkIndex(table, min_words, ngram_size)


def summary(found: dict) -> tuple:
    hit_positions = {
        i
        for passage in found["passages"]
        for i in range(passage["start"], passage["stop"])
    }
    return (
        found["n_words"],
        hit_positions,
        {passage["item_id"] for passage in found["passages"]},
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(SMALL_VOCAB_TEXT, min_size=1, max_size=5),
    st.lists(st.tuples(st.none() | st.integers(0, 3), SMALL_VOCAB_TEXT), max_size=5),
    st.integers(1, 4),
    st.integers(0, 4),
)
def test_search_matches_brute_force(texts, items, ngram_size, extra_words):
    results = build_index(items, ngram_size + extra_words, ngram_size).search(
        pa.array(texts)
    )
    assert list(map(summary, results.to_pylist())) == benchmark_hits(
        texts, items, ngram_size + extra_words
    )


def test_winnowing_covers_every_window_at_expected_density():
    hashes = np.random.default_rng(0).permutation(10_000)
    selected = winnow(hashes, np.arange(10_000) <= 10_000 - 6, 6)
    assert np.diff(selected).max() <= 6
    assert len(selected) == pytest.approx(10_000 * 2 / 7, rel=0.05)


def test_batched_seed_extension_handles_repetitive_items_and_shared_templates(
    monkeypatch,
):
    monkeypatch.setattr(decontamination, "_SEEDS_PER_STEP", 1_000)
    items = [
        (0, "ha " * 5_000),
        *((n, f"{random_text(0, 12)} {random_text(n, 5)}") for n in range(1, 500)),
    ]
    texts = ["ha " * 20_000, f"{random_text(0, 12)} " * 20]
    results = build_index(items).search(pa.array(texts)).to_pylist()
    assert results[0]["passages"] == [{"start": 0, "stop": 20_000, "item_id": 0}]
    assert list(map(summary, results)) == benchmark_hits(texts, items)


def test_returns_maximal_passages_and_ignores_matches_below_min_words(spark):
    item_words = random_text(1, 40).split()
    texts = [" ".join(["x", "y", *item_words[5:stop], "z"]) for stop in (14, 15, 33)]
    benchmark_df = create_local_df(
        spark, [("q1", " ".join(item_words))], "item_id string, text string"
    )
    result_df = find_benchmark_passages(make_documents_df(spark, texts), benchmark_df)
    actual = [
        (row.n_hit, list(map(tuple, row.passages))) for row in result_df.collect()
    ]
    assert actual == [(0, []), (10, [(2, 12, "q1")]), (28, [(2, 30, "q1")])]


def test_sharded_index_matches_single_index_on_edge_cases(spark):
    base_df = make_documents_df(spark, EDGE_CASE_TEXTS).selectExpr(
        "nullif(doc_id, 3) AS doc_id", "text"
    )
    documents_df = with_conflicting_columns(
        base_df.union(base_df), "n_hit", "found", "more", "text_key"
    )
    benchmark_df = create_local_df(
        spark, EDGE_CASE_TABLES["benchmark"] * 2, ITEM_SCHEMA
    )
    unsharded_df, sharded_df = (
        find_benchmark_passages(
            documents_df, benchmark_df, index_bytes=size
        ).selectExpr("doc_id", "n_hit", "string(passages)", "found", "more", "text_key")
        for size in (10_000, 120)
    )
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(unsharded_df)
    hit_counts = [
        len(positions)
        for _, positions, _ in benchmark_hits(
            EDGE_CASE_TEXTS, EDGE_CASE_TABLES["benchmark"]
        )
    ]
    assert sorted(row[1] for row in collect_sorted_rows(unsharded_df)) == sorted(
        hit_counts * 2
    )
    assert {row[3:] for row in collect_sorted_rows(unsharded_df)} == {("mine",) * 3}


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_benchmark_passages(
        make_documents_df(spark, ["a b"]), create_local_df(spark, [], ITEM_SCHEMA)
    )
    assert collect_sorted_rows(result_df) == [(0, "a b", 2, [], 0)]
