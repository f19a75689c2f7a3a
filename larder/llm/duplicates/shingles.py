"""Word shingle sets, hashed with a single 64-bit hash function, and their bottom-k sketches."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from larder.llm.support.columns import map_texts
from larder.llm.support.words import counts_to_offsets, split_words


def shingle_set(shingle_words: int) -> Column:
    """Return the sorted, distinct hashes of all n-grams of `shingle_words` words in `text`.

    Words are split on ASCII whitespace, and the case of ASCII letters is ignored. A text with fewer
    words yields one shingle, and a text without words yields none.
    """
    return map_texts(
        lambda texts: _compute_shingle_sets(texts, shingle_words), "text", "array<long>"
    )


def shingle_summary(shingle_words: int, sketch_size: int) -> Column:
    """Return a struct with the size, 128-bit digest and bottom-k sketch of the `shingle_set`."""

    def summarise_batch(texts: pa.Array) -> pa.StructArray:
        shingle_sets = _compute_shingle_sets(texts, shingle_words)
        hashes = shingle_sets.values.to_numpy()
        offsets = shingle_sets.offsets.to_numpy()
        digests = [
            xxhash.xxh3_128_digest(hashes[start:stop])
            for start, stop in pairwise(offsets)
        ]
        fields = [
            np.diff(offsets).astype(np.int64),
            pa.array(digests, pa.binary()),
            pc.list_slice(shingle_sets, 0, sketch_size),
        ]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "sketch"])

    return map_texts(
        summarise_batch, "text", "n_shingles long, digest binary, sketch array<long>"
    )


def _compute_shingle_sets(texts: pa.Array, shingle_words: int) -> pa.ListArray:
    words = split_words(pc.ascii_lower(texts))
    is_shingle_start = words.remaining() >= shingle_words
    is_shingle_start[words.offsets[:-1][words.counts() > 0]] = True
    # Use signed integers so that NumPy and Spark agree on the sort order.
    hashes = words.gram_hashes(words.hashes(), shingle_words)[is_shingle_start].view(
        np.int64
    )
    offsets = counts_to_offsets(is_shingle_start)[words.offsets]
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    distinct_offsets = counts_to_offsets(is_first_occurrence)[offsets].astype(np.int32)
    return pa.ListArray.from_arrays(distinct_offsets, hashes[is_first_occurrence[:-1]])
