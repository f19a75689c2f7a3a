"""Learn a toxicity lexicon from labelled documents in any language.

Spark counts every word and stem by label and selects those overrepresented in toxic documents. A
sparse logistic regression on the automaton's matches then weights these candidates, dropping words
that merely co-occur with toxic terms. Bigrams in which a term is always benign become exceptions.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from larder.llm.filters.folding import TextNormaliser
from larder.llm.filters.toxicity import Lexicon, ScanResult, map_scans
from larder.llm.support.columns import map_texts
from larder.llm.support.descent import Adam, sigmoid
from larder.llm.support.labels import sample_labelled_documents
from larder.llm.support.staging import staging

_STEM_LENGTHS = range(4, 9)
_MAX_ENTRY_LENGTH = 64
# Minimum support for a term or exception, in distinct texts.
_MIN_DOCUMENTS = 3
# Minimum ratio of a term's frequency in toxic documents to its frequency in clean ones.
_MIN_LIFT = 3
_L1_PENALTY = 0.125
_L2_PENALTY = 0.02
_STEPS = 400
# Use the first length exponent whose cross-validated error is within this factor of the best.
_LENGTH_POWERS = (1.0, 2 / 3, 1 / 3)
_ERROR_TOLERANCE = 1.25
_FOLDS = 3


class _DocumentTermMatrix(NamedTuple):
    """A sparse matrix of term counts per document, with the document labels."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray
    labels: np.ndarray


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    exceptions: Sequence[str] = (),
    max_rows: int = 10_000,
) -> Lexicon:
    """Learn terms, weights and exceptions from labelled documents, where label 1 means toxic.

    Training uses the full texts of a random sample of at most `max_rows` documents, deduplicated by
    text and label. Every word or stem overrepresented in the sample's toxic documents is a
    candidate term, and every benign phrase is added to the given exceptions.

    Rows with a missing id, a missing label or conflicting labels are excluded, and null texts are
    treated as empty. With no toxic examples, the lexicon is empty and classifies all text as clean.
    """
    with staging(documents.sparkSession, "toxicity-sample") as store:
        sample = sample_labelled_documents(documents, labels, label, max_rows)
        sample = sample.groupBy("label", "text").agg(F.min("draw").alias("draw"))
        num_partitions = documents.sparkSession.sparkContext.defaultParallelism
        sample = store(sample.repartition(num_partitions, "draw"))
        terms = _select_candidate_terms(sample)
        if not terms:
            return Lexicon({}, exceptions=tuple(exceptions))
        lexicon = _fit_lexicon_weights(sample, terms, exceptions)
        new_exceptions = _find_exception_phrases(sample, lexicon)
        return (
            _fit_lexicon_weights(
                sample, list(lexicon.weights), [*exceptions, *new_exceptions]
            )
            if new_exceptions
            else lexicon
        )


def _select_candidate_terms(sample: DataFrame) -> list[str]:
    """Select words and stems by support and lift, dropping stems redundant with a longer term."""
    totals = Counter(dict(sample.groupBy("label").count().collect()))
    counts = _count_by_label(
        sample, map_texts(_words_and_stems, "text", "array<string>")
    )
    lift = (col("toxic") / (totals[1] + 1)) / ((col("clean") + 0.5) / (totals[0] + 1))
    candidates = counts.filter((col("toxic") >= _MIN_DOCUMENTS) & (lift >= _MIN_LIFT))
    support = dict(candidates.select("entry", "toxic").collect())
    redundant_stems = {
        stem
        for term, toxic_count in support.items()
        for stem in _stems(term.removesuffix("*"))
        if stem != term and support.get(stem, 0) <= 1.1 * toxic_count
    }
    return sorted(support.keys() - redundant_stems)


def _find_exception_phrases(sample: DataFrame, lexicon: Lexicon) -> list[str]:
    phrases = map_scans(
        sample.sparkSession, lexicon, _get_context_phrases, pa.list_(pa.string())
    )
    benign_phrases = _count_by_label(sample, phrases).filter(
        f"toxic = 0 AND clean >= {_MIN_DOCUMENTS}"
    )
    return sorted(row.entry for row in benign_phrases.select("entry").collect())


def _count_by_label(sample: DataFrame, entries) -> DataFrame:
    """Count the toxic and clean documents that contain each entry."""
    labelled_entries = sample.select("label", entries.alias("entries"))
    return (
        labelled_entries.select("label", explode("entries").alias("entry"))
        .filter(F.length("entry") <= _MAX_ENTRY_LENGTH)
        .groupBy("entry")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean"))
    )


def _stems(word: str) -> list[str]:
    return [word[:length] + "*" for length in _STEM_LENGTHS if length <= len(word)]


def _words_and_stems(texts: pa.Array) -> pa.Array:
    normaliser, entries = TextNormaliser(), []
    for text in texts.to_pylist():
        words = set(normaliser.words(text))
        entries.append(" ".join(words.union(*map(_stems, words))))
    return pc.ascii_split_whitespace(
        pa.array([entry or None for entry in entries], pa.string())
    )


def _get_context_phrases(scan: ScanResult) -> list[str]:
    """Return the phrases formed by each match with its previous word and with its next word."""
    text, phrases = scan.folded, set()
    for start, stop, _ in scan.hits:
        if start > 1:
            phrases.add(text[text.rindex(" ", 0, start - 1) + 1 : stop])
        if stop < len(text) - 1:
            phrases.add(text[start : text.index(" ", stop + 1)])
    return list(phrases)


def _fit_lexicon_weights(
    sample: DataFrame, terms: Sequence[str], exceptions: Sequence[str]
) -> Lexicon:
    """Fit the term weights and length exponent on the same matches that scoring uses."""
    term_ids = {term: term_id for term_id, term in enumerate(terms)}

    def extract_features(scan: ScanResult) -> list[tuple[int, int, float]]:
        counts = Counter(term_ids[term] for _, _, term in scan.hits)
        return [(term_id, count, scan.length) for term_id, count in counts.items()]

    unweighted_lexicon = Lexicon(dict.fromkeys(terms, 0.0), exceptions=exceptions)
    return_type = pa.list_(
        pa.struct({"term": "int32", "count": "int32", "length": "float32"})
    )
    features_col = map_scans(
        sample.sparkSession, unweighted_lexicon, extract_features, return_type
    )
    table = (
        sample.select("draw", "label", features_col.alias("cells"))
        .toArrow()
        .sort_by("draw")
    )
    features = table["cells"].combine_chunks()
    columns = (
        features.value_parent_indices(),
        *features.flatten().flatten(),
        table["label"],
    )
    matrix = _DocumentTermMatrix(*(column.to_numpy() for column in columns))
    errors = {power: _cross_validated_error(matrix, power) for power in _LENGTH_POWERS}
    power = next(
        candidate
        for candidate in errors
        if errors[candidate] <= _ERROR_TOLERANCE * min(errors.values())
    )
    weights, bias, _ = _fit_logistic_regression(
        matrix, power, used=np.ones(len(table), bool)
    )
    nonzero_weights = {
        terms[term_id]: float(weights[term_id]) for term_id in np.flatnonzero(weights)
    }
    return Lexicon(nonzero_weights, bias, tuple(exceptions), power)


def _cross_validated_error(matrix: _DocumentTermMatrix, power: float) -> float:
    folds = np.arange(len(matrix.labels)) % _FOLDS
    holdout_residuals = (
        _fit_logistic_regression(matrix, power, used=folds != fold)[2][folds == fold]
        for fold in range(_FOLDS)
    )
    return sum(residuals @ residuals for residuals in holdout_residuals)


def _fit_logistic_regression(
    matrix: _DocumentTermMatrix, power: float, used: np.ndarray
) -> tuple[np.ndarray, float, np.ndarray]:
    """Fit a non-negative elastic-net logistic regression on the documents in the `used` mask.

    Returns the weights, the bias, and the residual of every document's predicted probability.
    """
    values = matrix.counts / matrix.lengths**power
    weights = np.zeros(matrix.terms.max(initial=0) + 1)
    bias = np.array([-2.0])
    weight_optimizer = Adam([weights])
    bias_optimizer = Adam([bias])
    for step in range(_STEPS):
        log_odds = bias + np.bincount(
            matrix.rows, weights[matrix.terms] * values, len(used)
        )
        residuals = sigmoid(log_odds) - matrix.labels
        gradient = np.bincount(
            matrix.terms, (residuals * used)[matrix.rows] * values, len(weights)
        )
        lr_scale = 1 - step / _STEPS
        weight_optimizer.step(
            [gradient + _L1_PENALTY + _L2_PENALTY * weights], 0.3 * lr_scale
        )
        bias_optimizer.step([residuals @ used], 0.1 * lr_scale)
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0]), residuals
