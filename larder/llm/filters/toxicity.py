"""Toxicity scores from a weighted lexicon, matched in one pass by an Aho-Corasick automaton."""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from larder.llm.filters.folding import TextNormaliser
from larder.llm.support.columns import map_texts, share, expand_struct
from larder.llm.support.descent import sigmoid

# Added to each word count to limit the influence of a single term in a short text.
_LENGTH_SMOOTHING_WORDS = 50


class Lexicon(NamedTuple):
    """Term weights, a bias (the log odds of a text with no hits) and allowlisted phrases.

    Terms and exceptions are words or phrases matched on word boundaries. A trailing `*` matches
    any suffix of the last word. A term that occurs inside an exception is ignored.

    The total hit weight is divided by `length ** length_power`, with length in hundreds of words.
    At 1 only hit density matters; lower powers make it harder to hide abuse in a long text.
    """

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = ()
    length_power: float = 1.0


class ScanResult(NamedTuple):
    """Normalised text, its smoothed length in hundreds of words, and (start, stop, term) hits."""

    folded: str
    length: float
    hits: list[tuple[int, int, str]]


class LexiconMatcher:
    """Aho-Corasick matcher for a lexicon's terms and exceptions."""

    def __init__(self, lexicon: Lexicon):
        self._folder = TextNormaliser()
        patterns_by_key = defaultdict(list)
        for raw_pattern, term in [
            *((term, term) for term in lexicon.weights),
            *((phrase, None) for phrase in lexicon.exceptions),
        ]:
            if words := self._folder.words(raw_pattern):
                pattern = (
                    " " + " ".join(words) + ("" if raw_pattern.endswith("*") else " ")
                )
                patterns_by_key[_normalise_confusables(pattern)].append((pattern, term))
        self._automaton = ahocorasick.Automaton()
        for key, candidates in patterns_by_key.items():
            self._automaton.add_word(key, candidates)
        self._automaton.make_automaton()

    def scan(self, text: str) -> ScanResult:
        """Find all term matches in the full text, excluding those inside an exception."""
        words = self._folder.words(text)
        normalised = f" {' '.join(words)} "
        hits, exception_stop = [], 0
        # Exceptions sort before terms with the same start offset.
        for start, stop, term in sorted(
            self._matches(normalised), key=lambda m: (m[0], bool(m[2]))
        ):
            if term is None:
                exception_stop = max(exception_stop, stop)
            elif stop > exception_stop:
                hits.append((start, stop, term))
        return ScanResult(
            normalised, (len(words) + _LENGTH_SMOOTHING_WORDS) / 100, hits
        )

    def _matches(self, normalised: str):
        """Yield word-aligned (start, stop, term) matches, with `term` None for exceptions."""
        for end_idx, candidates in (
            self._automaton.iter(_normalise_confusables(normalised))
            if len(self._automaton)
            else ()
        ):
            for pattern, term in candidates:
                start = end_idx + 1 - len(pattern)
                matched = normalised[start : end_idx + 1]
                if matched == pattern or all(
                    a in (b, "1") for a, b in zip(matched, pattern)
                ):
                    yield start + 1, normalised.index(" ", end_idx), term


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add `toxicity`, from 0 to 1, and `toxic_terms`, the sorted terms found in the full `text`.

    The log odds are the lexicon's bias plus the length-normalised weight of the hits.
    Texts and terms use the same normalisation (see `TextNormaliser`). No shuffle is required.

    Null or empty text is scored from the bias alone. All rows, including duplicates, are preserved
    and scored independently. Existing columns with the output names are overwritten. An empty
    input produces an empty result.
    """

    def score(scan: ScanResult) -> tuple[float, list[str]]:
        counts = Counter(term for _, _, term in scan.hits)
        weight = sum(lexicon.weights[term] * count for term, count in counts.items())
        log_odds = lexicon.bias + weight / scan.length**lexicon.length_power
        return float(sigmoid(log_odds)), sorted(counts)

    return_type = pa.struct(
        {"toxicity": pa.float64(), "toxic_terms": pa.list_(pa.string())}
    )
    return expand_struct(
        documents, map_scans(documents.sparkSession, lexicon, score, return_type)
    )


def map_scans(
    spark: SparkSession, lexicon: Lexicon, summarise, return_type: pa.DataType
) -> Column:
    """Return a column that applies `summarise` to the `ScanResult` of each `text`."""
    matcher = share(spark, LexiconMatcher(lexicon))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [summarise(matcher.value.scan(text)) for text in texts.to_pylist()],
            return_type,
        )

    return map_texts(scan_batch, "text", from_arrow_type(return_type).simpleString())


def _normalise_confusables(text: str) -> str:
    """Map `l` and `1` to `i` for automaton lookup; they are disambiguated after matching."""
    return text.replace("l", "i").replace("1", "i")
