"""Text statistics used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from larder.llm.support.columns import map_texts, expand_struct
from larder.llm.support.words import TokenizedTexts, splitmix64, split_words

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 5
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
)


def with_text_counts(documents: DataFrame) -> DataFrame:
    """Add count columns computed over the full `text`, tokenized on ASCII whitespace.

    - `n_words` and `word_chars`: the number of words and their total length in code points.
    - `n_symbols`: characters matching `SYMBOLS`.
    - `n_lines` and `n_dup_lines`: non-blank lines, and those that duplicate an earlier line.
    - `n_repeat_words`: words covered by a repeated n-gram of `REPEAT_WINDOW` words.
    - `n_upper_words`: uppercase words of at least two characters.

    All counts are zero for null or empty text. All rows are preserved, and existing columns with
    these names are overwritten.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return expand_struct(documents, map_texts(_compute_text_counts, "text", schema))


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    symbol_counts = pc.count_substring_regex(words.vocabulary, SYMBOLS).to_numpy()
    is_upper = pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False) & (
        word_lengths > 1
    )
    n_lines, n_distinct_lines = _line_counts(texts)
    counts = [
        words.counts(),
        words.totals(word_lengths[words.ids]),
        words.totals(symbol_counts[words.ids]),
        n_lines - n_distinct_lines,
        words.totals(_is_repeated(words)),
        n_lines,
        words.totals(is_upper[words.ids]),
    ]
    return pa.StructArray.from_arrays(counts, COUNT_COLUMNS)


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    counts = np.zeros((2, len(texts)), np.int64)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        counts[:, row] = len(lines), len(set(lines))
    return counts[0], counts[1]


def _is_repeated(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text."""
    starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    ngram_hashes = words.gram_hashes(splitmix64(words.ids), REPEAT_WINDOW)
    keys = (ngram_hashes + words.owners().astype(np.uint64))[starts]
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    covered = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeat_starts + offset] = True
    return covered
