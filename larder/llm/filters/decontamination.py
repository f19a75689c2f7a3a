"""Detect benchmark passages in training documents by winnowing.

Both sides keep the smallest k-gram hash of every sliding window as a fingerprint. A shared passage
of `min_words` words contains a full window, so both sides select the same k-gram and there are no
false negatives. Matching fingerprints are only seeds: they are extended word by word, so there are
no false positives either. See Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003.

Fingerprints are matched with a map-side join, so the corpus is never shuffled.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    lit,
    md5,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from larder.frames import union_all
from larder.llm.support.columns import (
    sanitize_text,
    unique_column_name,
    map_texts,
    share,
    iter_slice_bounds,
)
from larder.llm.support.joins import join_salted
from larder.llm.support.words import (
    TokenizedTexts,
    counts_to_offsets,
    offsets_to_segment_ids,
    splitmix64,
    split_words,
)

_SEEDS_PER_STEP = 500_000
# Lowercase ASCII letters, keep digits and non-ASCII bytes, and treat all other bytes as separators.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_COVERED_WORDS_SQL = """aggregate(
    passages,
    struct(0L AS covered, 0L AS reach),
    (seen, next) -> struct(
        seen.covered + greatest(next.stop - greatest(next.start, seen.reach), 0L) AS covered,
        greatest(next.stop, seen.reach) AS reach),
    seen -> seen.covered)"""


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    min_words: int = 10,
    gram_words: int = 5,
    index_bytes: int = 32 << 20,
) -> DataFrame:
    """Add the passages that each document's `text` shares with a benchmark (`item_id`, `text`).

    A passage is at least `min_words` consecutive words of an item, or the whole of a shorter item.
    Matching ignores ASCII case and ASCII punctuation. The added columns are:

    - `n_words`: the number of words in the document.
    - `passages`: sorted structs of `start` and `stop` (zero-based, half-open word positions) and
      `item_id`. Overlapping passages of the same item are merged.
    - `n_hit`: the number of words covered by any passage.

    The benchmark is measured and broadcast in shards of about `index_bytes` of text, and the corpus
    is scanned once per shard.

    All rows, including duplicates, are kept and matched independently on their full text. Null
    texts have no words, and items without words match nothing. Items that share an id count as one,
    and a null `item_id` is reported as null. Existing columns with the output names are replaced.
    An empty benchmark matches nothing, and an empty input returns an empty result.
    """
    if not 1 <= gram_words <= min_words:
        raise ValueError("gram_words must be between 1 and min_words")
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    num_shards = (
        items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    ) // index_bytes + 1
    shard_col = pmod(xxhash64("item_id", "text"), lit(num_shards))
    first_search, *remaining_searches = (
        _build_search_column(items.filter(shard_col == shard), min_words, gram_words)
        for shard in range(num_shards)
    )
    result_col = unique_column_name("found", documents)
    annotated = documents.withColumn(result_col, first_search).withColumns(
        {name: col(result_col)[name] for name in ("n_words", "passages")}
    )
    if remaining_searches:
        annotated = _run_remaining_searches(annotated, documents, remaining_searches)
    result = annotated.drop(result_col).withColumn("passages", sort_array("passages"))
    return result.withColumn("n_hit", expr(_COVERED_WORDS_SQL))


def _build_search_column(items: DataFrame, min_words: int, gram_words: int) -> Column:
    index = share(
        items.sparkSession, BenchmarkIndex(items.toArrow(), min_words, gram_words)
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    return_type = f"n_words long, passages array<struct<start long, stop long, item_id {id_type}>>"
    return map_texts(lambda texts: index.value.search(texts), "text", return_type)


def _run_remaining_searches(
    annotated: DataFrame, documents: DataFrame, searches: list[Column]
) -> DataFrame:
    """Run each search in a separate scan, so that no task holds more than one index."""
    key_col, matches_col = (
        unique_column_name(name, annotated) for name in ("text_key", "more")
    )
    text_hash = md5(sanitize_text("text"))
    matches = union_all(
        documents.select(text_hash.alias(key_col), search.alias(matches_col)).select(
            key_col, explode(f"{matches_col}.passages").alias(matches_col)
        )
        for search in searches
    )
    matches_by_text = matches.groupBy(key_col).agg(
        collect_set(matches_col).alias(matches_col)
    )
    joined = join_salted(
        annotated.withColumn(key_col, text_hash), matches_by_text, key_col, "left"
    )
    passages = coalesce(concat("passages", matches_col), "passages")
    return joined.withColumn("passages", passages).drop(key_col, matches_col)


def winnow(
    hashes: np.ndarray, window_starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the positions of the minimum hash in each window, including ties.

    `window_starts` is a mask of the positions where a window of `window_size` hashes begins.
    """
    minima = hashes.copy()
    for shift in range(1, window_size):
        np.minimum(minima[:-shift], hashes[shift:], out=minima[:-shift])
    is_selected = window_starts & (hashes == minima)
    for shift in range(1, window_size):
        is_selected[shift:] |= window_starts[:-shift] & (
            hashes[shift:] == minima[:-shift]
        )
    return np.flatnonzero(is_selected)


class _Fingerprints(NamedTuple):
    hashes: np.ndarray
    positions: np.ndarray


class BenchmarkIndex:
    """Tokenized benchmark items and their sorted fingerprints, keyed by minimum passage length."""

    def __init__(self, items: pa.Table, min_words: int, gram_words: int):
        encoded_ids = pc.dictionary_encode(
            items["item_id"].combine_chunks(), null_encoding="encode"
        )
        self._item_ids = encoded_ids.dictionary
        self._item_numbers = encoded_ids.indices.to_numpy()
        self._words = _tokenize(items["text"].combine_chunks())
        self._gram_words = gram_words
        min_spans = np.minimum(self._words.counts(), min_words)[self._words.owners()]
        self._tables = {
            int(span): self._index(span, min_spans == span)
            for span in np.unique(min_spans)
        }

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count and matching benchmark passages for each text."""
        words = _tokenize(texts)
        vocab_mapping = (
            pc.index_in(words.vocabulary, self._words.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        words = words._replace(
            vocabulary=self._words.vocabulary, ids=vocab_mapping[words.ids]
        )
        stride = len(words.ids) + 1
        # Offset each item into a disjoint range, so that only passages of the same item merge.
        ranges = np.empty((2, 0), np.int64)
        for span in self._tables:
            for text_positions, item_positions in self._seeds(words, span):
                items, match_ranges = self._extend(
                    words, text_positions, item_positions, span
                )
                ranges = _merged(np.hstack([ranges, match_ranges + items * stride]))
        items, (starts, stops) = ranges[0] // stride, ranges % stride
        order = np.argsort(starts)
        items = items[order]
        starts = starts[order]
        stops = stops[order]
        passage_offsets = np.searchsorted(starts, words.offsets)
        text_starts = words.offsets[offsets_to_segment_ids(passage_offsets)]
        passages = pa.StructArray.from_arrays(
            [starts - text_starts, stops - text_starts, self._item_ids.take(items)],
            ["start", "stop", "item_id"],
        )
        passages_by_text = pa.ListArray.from_arrays(
            passage_offsets.astype(np.int32), passages
        )
        return pa.StructArray.from_arrays(
            [words.counts(), passages_by_text], ["n_words", "passages"]
        )

    def _fingerprints(self, words: TokenizedTexts, span: int) -> _Fingerprints:
        gram_size = min(self._gram_words, span)
        hashes = words.gram_hashes(splitmix64(words.ids), gram_size)
        positions = winnow(hashes, words.remaining() >= span, span - gram_size + 1)
        return _Fingerprints(hashes[positions], positions)

    def _index(self, span: int, mask: np.ndarray) -> _Fingerprints:
        """Return fingerprints sorted by hash, deduplicated by item and surrounding words."""
        words = self._words
        hashes, positions = self._fingerprints(words, span)
        hashes = hashes[mask[positions]]
        positions = positions[mask[positions]]
        rows = words.owners()[positions]
        lookback = np.minimum(positions - words.offsets[rows], span)
        context_hashes = words.gram_hashes(splitmix64(words.ids), 2 * span)[
            positions - lookback
        ]
        keys = np.column_stack(
            [hashes, context_hashes, rows.astype(np.uint64), lookback.astype(np.uint64)]
        )
        unique_indices = np.unique(keys, axis=0, return_index=True)[1]
        return _Fingerprints(hashes[unique_indices], positions[unique_indices])

    def _seeds(self, words: TokenizedTexts, span: int):
        """Yield batches of text positions and item positions with matching fingerprints."""
        table, (hashes, positions) = self._tables[span], self._fingerprints(words, span)
        match_starts = np.searchsorted(table.hashes, hashes)
        is_match = table.hashes.take(match_starts, mode="clip") == hashes
        match_starts = match_starts[is_match]
        positions = positions[is_match]
        counts = (
            np.searchsorted(table.hashes, hashes[is_match], side="right") - match_starts
        )
        for start, stop in iter_slice_bounds(counts, _SEEDS_PER_STEP):
            offsets = counts_to_offsets(counts[start:stop])
            segment_ids = offsets_to_segment_ids(offsets)
            entries = (
                match_starts[start + segment_ids]
                + np.arange(len(segment_ids))
                - offsets[segment_ids]
            )
            yield positions[start + segment_ids], table.positions[entries]

    def _extend(
        self,
        words: TokenizedTexts,
        text_positions: np.ndarray,
        item_positions: np.ndarray,
        span: int,
    ):
        """Extend seeds both ways and return the items and ranges matching at least `span` words."""
        _, text_before, text_after = _locate_positions(words, text_positions)
        rows, item_before, item_after = _locate_positions(self._words, item_positions)

        def count_matching_words(offsets: range, max_length: np.ndarray) -> np.ndarray:
            length = np.zeros(len(text_positions), np.int64)
            for step, offset in enumerate(offsets):
                text_tokens = words.ids.take(text_positions + offset, mode="clip")
                item_tokens = self._words.ids.take(item_positions + offset, mode="clip")
                length += (
                    (length == step)
                    & (step < max_length)
                    & (text_tokens == item_tokens)
                )
            return length

        left_length = count_matching_words(
            range(-1, -span, -1), np.minimum(text_before, item_before)
        )
        right_length = count_matching_words(
            range(span), np.minimum(text_after, item_after)
        )
        is_long_enough = left_length + right_length >= span
        items = self._item_numbers[rows[is_long_enough]].astype(np.int64)
        return (
            items,
            np.stack([text_positions - left_length, text_positions + right_length])[
                :, is_long_enough
            ],
        )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    normalised = [
        text.translate(_WORD_BYTES) for text in texts.cast(pa.binary()).to_pylist()
    ]
    return split_words(pa.array(normalised, pa.binary()).view(pa.string()))


def _locate_positions(
    words: TokenizedTexts, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each position's text index, offset in that text and words remaining (inclusive)."""
    rows = np.searchsorted(words.offsets, positions, side="right") - 1
    return rows, positions - words.offsets[rows], words.offsets[rows + 1] - positions


def _merged(ranges: np.ndarray) -> np.ndarray:
    """Merge overlapping ranges, given as a row of starts and a row of stops."""
    if not ranges.size:
        return ranges
    starts, stops = ranges[:, np.argsort(ranges[0])]
    max_stops = np.maximum.accumulate(stops)
    is_new_range = np.append(True, starts[1:] >= max_stops[:-1])
    return np.stack([starts[is_new_range], max_stops[np.roll(is_new_range, -1)]])
