"""Tests for the byte-level network: forward pass, gradients and training on synthetic spam."""

import numpy as np
import pytest

from larder.llm.filters import quality_model
from larder.llm.filters.byte_network import CHUNK_BYTES, chunk_texts, fit_network
from larder.llm.filters.quality_model import score_quality, train_quality_model
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

TEXTS = [
    random_text(seed, num_words).encode()
    for seed, num_words in enumerate([0, 5, 40, 200])
]
LABELS = np.array([0, 1, 0, 1])


@pytest.fixture(scope="module")
def network():
    model = fit_network(TEXTS, LABELS, filters=3, taps=2, hidden=4, steps=3, batch=4)
    return model._replace(filters=model.filters.astype(float))


@pytest.mark.parametrize(
    "length", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 496, 497, 5_000]
)
def test_overlapping_chunks_cover_every_byte_window(length):
    text = np.random.default_rng(0).bytes(length)
    chunks = [chunk.tobytes() for chunk in chunk_texts([text]).data]
    assert chunks
    assert all(
        any(text[start : start + 16] in chunk for chunk in chunks)
        for start in range(length)
    )


def test_probabilities_match_reference_implementation(network):
    def compute_activations(chunk):
        responses = [
            network.filters[0, a] + network.filters[1, b]
            for a, b in zip(chunk, chunk[1:])
        ]
        pooled = np.max(responses, axis=0) - network.response_mean
        return np.maximum(pooled @ network.hidden + network.hidden_bias, 0)

    for text, probability in zip(TEXTS, network.probabilities(TEXTS), strict=True):
        activations = np.array(list(map(compute_activations, chunk_texts([text]).data)))
        logit = (
            np.append(activations.mean(axis=0), activations.max(axis=0))
            @ network.output
        )
        assert probability == pytest.approx(
            1 / (1 + np.exp(-logit - network.output_bias[0]))
        )


def test_gradients_match_finite_differences(network):
    def compute_loss(model):
        return -np.log(np.abs(1 - LABELS - model.probabilities(TEXTS))).mean()

    for name, gradient in zip(network._fields, network.gradients(TEXTS, LABELS)):
        weights = getattr(network, name)
        step = 1e-7 * np.random.default_rng(1).normal(size=weights.shape)
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: weights + sign * step}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradient * step), rel=1e-4
        )


def test_trained_model_detects_spam_even_at_end_of_long_unseen_text(spark):
    def make_text(doc_id: int, num_words: int = 100) -> str:
        return random_text(doc_id, num_words) + (
            "" if doc_id % 3 else " $$$ CLICK HERE $$$"
        )

    documents_df = make_documents_df(
        spark,
        [*map(make_text, range(300)), make_text(300, 20_000), make_text(301, 20_000)],
    )
    labels_df = spark.range(200).selectExpr(
        "id AS doc_id", "int(id % 3 > 0) AS quality"
    )
    scored_df = score_quality(
        documents_df, train_quality_model(documents_df, labels_df)
    )
    spam_df = scored_df.filter("doc_id >= 200 AND quality_score < 0.5").select("doc_id")
    assert collect_sorted_rows(spam_df) == list(zip(range(201, 301, 3)))


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(quality_model, "fit_network", lambda texts, labels: texts)
    documents_df = make_documents_df(spark, ["x" * 1_000, *["ten bytes."] * 20])
    labels_df = spark.range(21).selectExpr("id AS doc_id", "1 AS quality")
    assert len(train_quality_model(documents_df, labels_df, max_rows=7)) == 7
    assert (
        train_quality_model(documents_df, labels_df, max_bytes=55)
        == [b"ten bytes."] * 5
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, network):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS * 2), "quality_score"
    )
    scored_rows = collect_sorted_rows(
        score_quality(documents_df, network).select("doc_id", "quality_score")
    )
    expected = network.probabilities(
        [(text or "").encode() for text in EDGE_CASE_TEXTS * 2]
    )
    assert [score for _, score in scored_rows] == pytest.approx(expected)


def test_scores_default_to_one_half_without_labels(spark):
    labels_df = spark.range(3).selectExpr("id AS doc_id", "int(NULL) AS quality")
    untrained_model = train_quality_model(
        make_documents_df(spark, EDGE_CASE_TEXTS), labels_df
    )
    assert untrained_model.probabilities(TEXTS).tolist() == [0.5] * len(TEXTS)
