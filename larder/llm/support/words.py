"""Tokenize batches of texts into flat word arrays for vectorized kernels."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text `i` has vocabulary ids `ids[offsets[i]:offsets[i + 1]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.offsets)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts()) - np.arange(len(self.ids))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word `values` for each text."""
        return np.diff(counts_to_offsets(values)[self.offsets])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word's string value."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)[self.ids]

    def gram_hashes(self, word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        hashes = word_hashes.copy()
        remaining = self.remaining()
        for shift in range(1, ngram_size):
            hashes *= _NGRAM_HASH_MULTIPLIER
            hashes[:-shift] += word_hashes[shift:] * (remaining[:-shift] > shift)
        return splitmix64(hashes)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(tokens.flatten())
    ids = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
    return TokenizedTexts(
        encoded.dictionary,
        ids[is_word],
        counts_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Convert segment offsets to the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to well-distributed 64-bit values with the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + _NGRAM_HASH_MULTIPLIER
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))
