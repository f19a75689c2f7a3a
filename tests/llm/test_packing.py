"""Tests for token chunks against the reference tokenizer and for sequence packing bounds."""

import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from larder.frames import create_local_df
from larder.llm import plans
from larder.llm.sequences.encoder import Encoder
from larder.llm.sequences.genetic import Island
from larder.llm.sequences.packing import SearchConfig, assemble_sequences, pack_pieces
from larder.llm.sequences.tokens import chunk_documents
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_local_rows,
    with_conflicting_columns,
)

EDGE_CASE_TEXT = st.lists(
    st.sampled_from([*" \n\x0b\x1c\xa0'sΣİ1.\u0301", "'ll", "word", "<|endoftext|>"])
    | st.characters(max_codepoint=0x540)
    | st.characters(codec="utf-8")
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    token_format = plans.token_format(id_bytes=2)
    path = str(Path(token_format.tokenizer_file).with_name(request.param))
    return Encoder(token_format._replace(tokenizer_file=path)), Tokenizer.from_file(
        path
    )


def make_triplet_sizes(num_bins: int) -> np.ndarray:
    """Generate triplets of sizes that each sum to 1,000, a hard case for best-fit decreasing."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1_000 - first) // 2)
    return np.concatenate([first, second, 1_000 - first - second])


def sequence_count(placements, capacity: int) -> int:
    """Count sequences in (sequence_id, offset, length) rows, asserting each is contiguous and within capacity."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert all(end <= capacity for end in end_offsets.values())
    return len(end_offsets)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=4))
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    actual = [
        np.frombuffer(ids, "<u2").tolist()
        for ids in encoder.encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]


def test_documents_are_chunked_correctly_and_packed_near_optimally(spark, any_corpus):
    tokenizer = Tokenizer.from_file(plans.token_format().tokenizer_file)
    expected = []
    for doc_id, text in read_local_rows(any_corpus, "documents", "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), 4_096)):
            chunk = ids[start : start + 4_096]
            expected.append((doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)))
    rows = collect_sorted_rows(plans.packed_pieces(spark, any_corpus))
    assert [row[:5] for row in rows] == expected
    num_sequences = sequence_count([(*row[5:], row[3]) for row in rows], 4_096)
    assert num_sequences <= sum(row[3] for row in rows) // 4_096 + 2


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=60), st.integers(0, 99))
def test_offspring_assign_each_item_once_within_bin_capacity(sizes, seed):
    island = Island(np.array(sizes), 20, [seed])
    child = island.cross(np.arange(len(sizes)), island.evolve([], 1, 0)[0])
    for packing in (child, island.mutate(child), *island.evolve([child], 3, 5)):
        bin_loads = np.bincount(packing, sizes)
        assert 1 <= bin_loads.min() <= bin_loads.max() <= 20


def test_genetic_search_outperforms_best_fit_decreasing():
    island = Island(make_triplet_sizes(40), 1_000, [0])
    greedy = island.evolve([], 1, 0)[0]
    evolved = island.evolve([], 6, 300)[0]
    assert island.cost(evolved)[0] <= 41 < 44 <= island.cost(greedy)[0]


def test_multi_pool_island_search_improves_with_more_epochs(spark):
    chunks_df = create_local_df(
        spark, zip(make_triplet_sizes(200).tolist()), "length long"
    )
    sequence_counts = []
    for epochs, children in [(1, 0), (1, 10), (4, 10)]:
        config = SearchConfig(
            pool_pieces=250, islands=3, epochs=epochs, children_per_epoch=children
        )
        placements = collect_sorted_rows(
            pack_pieces(chunks_df, 1_000, config).select(
                "sequence_id", "offset", "length"
            )
        )
        assert sorted(row[2] for row in placements) == sorted(make_triplet_sizes(200))
        sequence_counts.append(sequence_count(placements, 1_000))
    assert sequence_counts[0] > sequence_counts[1] > sequence_counts[2]


def test_handles_invalid_lengths_duplicate_rows_and_conflicting_columns(spark):
    chunks_df = create_local_df(
        spark, zip([None, 0, 11, 10, 10, 5, 5, 5]), "length int"
    )
    packed_df = pack_pieces(
        with_conflicting_columns(chunks_df, "row", "offset", "pool"), 10
    )
    assert packed_df.columns == ["length", "row", "pool", "sequence_id", "offset"]
    rows = collect_sorted_rows(packed_df.select("sequence_id", "offset", "length"))
    assert rows[:3] == [(None, None, None), (None, None, 0), (None, None, 11)]
    assert (len(rows), sequence_count(rows[3:], 10)) == (8, 4)


def test_assembled_sequences_contain_each_chunk_at_its_offset(spark):
    base_df = make_documents_df(spark, EDGE_CASE_TEXTS[:-1]).selectExpr(
        "nullif(doc_id, 3) AS doc_id", "text"
    )
    documents_df = with_conflicting_columns(
        base_df.union(base_df), "ids", "piece", "length"
    )
    packed_df = pack_pieces(
        chunk_documents(documents_df, plans.token_format(), 100), 100
    )
    sequences_by_id = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    chunks = packed_df.collect()
    assert sum(chunk.piece == 0 for chunk in chunks) == documents_df.count()
    for chunk in chunks:
        sequence = sequences_by_id[chunk.sequence_id]
        assert sequence.token_ids[4 * chunk.offset :].startswith(chunk.token_ids)
        assert chunk.doc_id in sequence.doc_ids
