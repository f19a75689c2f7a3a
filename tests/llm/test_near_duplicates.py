"""Tests for near-duplicate grouping against a brute-force all-pairs reference."""

import random
from itertools import accumulate

import pytest

from larder.frames import create_local_df
from larder.llm.duplicates import tiles
from larder.llm.duplicates.components import connected_components
from larder.llm.duplicates.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
)
from larder.llm.support import joins
from larder.llm.support.staging import staging
from tests.helpers import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    mutate_text,
    random_text,
    with_conflicting_columns,
)


def make_edge_case_corpus() -> list[str | None]:
    """Build a shuffled corpus of loose clusters, cumulative edits, shared prefixes and short texts."""
    clustered_texts = [
        mutate_text(random_text(n % 3, 120), n, 1 + n % 6) for n in range(240)
    ]
    edit_chain = [random_text(10, 150)]
    for step in range(40):
        edit_chain.append(mutate_text(edit_chain[-1], step, 2))
    shared_prefix_texts = [
        f"{random_text(11, 100)} {random_text(100 + n, n % 30)}" for n in range(90)
    ]
    short_texts = [
        " ".join(random.Random(n).choices("ab", k=n % 12)) for n in range(80)
    ]
    texts = [
        *clustered_texts,
        *edit_chain,
        *shared_prefix_texts,
        *short_texts,
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "block_sets", "lookup_rows"),
    [(3, 85, 512, 10**5), (5, 80, 8, 0)],
)
def test_groups_match_brute_force(
    spark, monkeypatch, width, percent, block_sets, lookup_rows
):
    monkeypatch.setattr(joins, "MAX_LOOKUP_ROWS", lookup_rows)
    texts = make_edge_case_corpus()
    groups_df = find_near_duplicates(
        make_documents_df(spark, texts),
        shingle_words=width,
        percent=percent,
        block_sets=block_sets,
    )
    assert collect_sorted_rows(groups_df) == brute_force.near_duplicates(
        dict(enumerate(texts)), width, percent
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{pair_id}x{word_index}" for word_index in range(size))
        for pair_id, sizes in enumerate(
            [(17, 20), (16, 19), (850, 1_000), (849, 1_000)]
        )
        for size in sizes
    ]
    groups_df = find_near_duplicates(
        make_documents_df(spark, texts), shingle_words=1, percent=85
    )
    assert [row[2] for row in collect_sorted_rows(groups_df)] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
    ]


def test_large_groups_of_duplicate_and_templated_texts_produce_no_tiles(
    spark, monkeypatch
):
    tile_counts, plan_tiles = [], tiles._tiles

    def plan_and_count_tiles(*args):
        tiles_df = plan_tiles(*args)
        tile_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(tiles, "_tiles", plan_and_count_tiles)

    def append_unique_words(text: str, suffix_id: int, count: int) -> str:
        return text + "".join(
            f" own{suffix_id}x{word_index}" for word_index in range(count)
        )

    groups = [
        [random_text(1)] * 2_000,
        [append_unique_words(random_text(2, 200), n, 1) for n in range(2_000)],
        *([append_unique_words(random_text(3, 100), n, 16)] for n in range(2_000)),
        *(
            [append_unique_words(random_text(4, 100), -n, count) for count in (40, 41)]
            for n in range(1, 999)
        ),
    ]
    groups_df = find_near_duplicates(
        make_documents_df(spark, [text for group in groups for text in group])
    )
    first_doc_ids = accumulate(map(len, groups), initial=0)
    expected = [doc_id for doc_id, group in zip(first_doc_ids, groups) for _ in group]
    assert [row[2] for row in collect_sorted_rows(groups_df)] == expected
    assert tile_counts == [0]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (5, random_text(1)),
        (5, random_text(1)),
        (5, random_text(2)),
        (3, random_text(2)),
        (None, random_text(1)),
    ]
    rows += [(None, random_text(3)), (6, None), (7, None), (7, None)]
    documents_df = create_local_df(spark, rows, "doc_id bigint, text string")
    documents_df = with_conflicting_columns(
        documents_df, "kept", "row_key", "node", "summary"
    )
    assert collect_sorted_rows(
        find_near_duplicates(documents_df).drop("n_shingles")
    ) == [
        (None, None, True),
        (None, 5, False),
        (3, 3, True),
        (5, 3, False),
        *[(5, 5, True)] * 2,
        (6, 6, True),
        *[(7, 7, True)] * 2,
    ]
    expected = [
        (None, random_text(3)),
        (3, random_text(2)),
        (5, random_text(1)),
        (6, None),
        (7, None),
    ]
    assert collect_sorted_rows(drop_near_duplicates(documents_df)) == [
        (*row, *["mine"] * 4) for row in expected
    ]


def test_rejects_sketch_too_small_for_threshold(spark):
    with pytest.raises(ValueError, match="would miss links"):
        find_near_duplicates(make_documents_df(spark, []), percent=50, sketch_size=16)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(400, 700)),
        (5_000, 5_000),
    ]
    edges += [
        (rng.randrange(1_000, 1_600), rng.randrange(1_000, 1_600)) for _ in range(300)
    ]
    connected_nodes = {node for edge in edges if edge[0] != edge[1] for node in edge}
    expected = brute_force.smallest_reachable(
        connected_nodes, (edge for edge in edges if edge[0] in connected_nodes)
    )
    with staging(spark, "test") as store:
        components_df = connected_components(
            create_local_df(spark, edges, "node long, other long"), store
        )
        assert collect_sorted_rows(components_df) == sorted(expected.items())
