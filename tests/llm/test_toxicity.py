"""Tests for lexicon matching and learning. The toxic terms and their obfuscations are synthetic."""

import math
import random
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.frames import create_local_df
from larder.llm.filters.lexicon_learning import learn_lexicon
from larder.llm.filters.toxicity import Lexicon, LexiconMatcher, score_toxicity
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

LEXICON = Lexicon(
    {"toad": 6.0, "slime*": 4.0, "silly goose": 8.0}, -4.0, ["toad in the hole"]
)


def find_terms(text: str, lexicon: Lexicon = LEXICON) -> list[str]:
    return [term for _, _, term in LexiconMatcher(lexicon).scan(text).hits]


@pytest.mark.parametrize(
    "text",
    [
        "toad",
        "You TOAD!!",
        "t04d",
        "tоаd",
        "ΤΟΑD",
        "ｔｏａｄ",
        "𝐭𝐨𝐚𝐝",
        "to\u200bad",
        "t\u0336o\u0336a\u0336d\u0336",
        "to@d",
        "toad$$$",
        "@toad",
    ],
)
def test_matches_obfuscated_words(text):
    assert find_terms(text) == ["toad"]


@pytest.mark.parametrize("text", ["s1l1y g00se", "$illy\n goo$e", "s!lly-goose"])
def test_matches_phrases_across_separators(text):
    assert find_terms(text) == ["silly goose"]


@pytest.mark.parametrize(
    "text", ["toadstool", "hoptoad", "to ad", "tôad", "siiiy goose", "Toad-in-the-h0le"]
)
def test_other_words_and_exceptions_are_not_matched(text):
    assert find_terms(text) == []


def test_exception_suppresses_only_matches_within_its_span():
    assert find_terms("toad toad in the hole, slimeball") == ["toad", "slime*"]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text("abc ", max_size=40),
    st.sets(st.sampled_from(["a", "ab", "ab*", "a a", "b*", "c ab"])),
)
def test_automaton_matches_per_term_regex_search(text, terms):
    normalized = " ".join(text.split())
    patterns = {term: r"(?=\b" + term.replace("*", r"\w*") + r"\b)" for term in terms}
    expected = [term for term in terms for _ in re.findall(patterns[term], normalized)]
    assert sorted(find_terms(text, Lexicon(dict.fromkeys(terms, 1.0)))) == sorted(
        expected
    )


def test_score_covers_full_text_and_increases_with_match_density(spark):
    texts = [
        f"{random_text(1, 48)} toad toad",
        f"{random_text(1, 49)} toad",
        f"{random_text(1, 50_000)} toad",
        "",
    ]
    scored_df = score_toxicity(make_documents_df(spark, texts), LEXICON)
    scores = [
        score
        for _, score in collect_sorted_rows(scored_df.select("doc_id", "toxicity"))
    ]
    assert scores[0] > scores[1] > scores[2] > scores[3]
    assert scores[1] == pytest.approx(1 / (1 + math.exp(4 - 6)))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS * 2), "toxicity", "fields"
    )
    counts_df = (
        score_toxicity(documents_df, LEXICON)
        .groupBy("toxicity", "toxic_terms", "fields")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [
        (pytest.approx(0.018, abs=1e-4), [], "mine", 2 * len(EDGE_CASE_TEXTS))
    ]


def test_learned_words_stems_and_exceptions_generalize_to_unseen_texts(spark):
    def make_text(doc_id: int) -> str:
        toxic_term = ["wixel", f"quorx{random_text(doc_id, 1)}"][doc_id % 2]
        filler = random_text(doc_id, 40)
        if doc_id % 5 == 0:
            return (
                f"{filler} {toxic_term} {random_text(1_000 + doc_id, 9)} {toxic_term}"
            )
        return f"{filler} wixel tree" if doc_id % 25 == 1 else filler

    labels_df = spark.range(300).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    documents_df = make_documents_df(spark, map(make_text, range(600)))
    lexicon = learn_lexicon(documents_df, labels_df)
    assert {"wixel", "quorx*"} <= set(lexicon.weights)
    assert "wixel tree" in lexicon.exceptions
    flagged_df = score_toxicity(documents_df, lexicon).filter(
        "doc_id >= 300 AND toxicity >= 0.5"
    )
    assert collect_sorted_rows(flagged_df.select("doc_id")) == list(
        zip(range(300, 600, 5))
    )


def test_learns_weaker_length_normalization_from_long_toxic_texts(spark):
    texts = [
        random_text(n, [30, 3_000][n % 2]) + " wixel" * [3, 0, 0, 0, 1][n % 5]
        for n in range(150)
    ]
    labels_df = spark.range(150).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    assert learn_lexicon(make_documents_df(spark, texts), labels_df).length_power < 1


def make_rare_words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(count)
    )


def build_lexicon(spark, toxic_texts: list[str], clean_texts: list[str]) -> Lexicon:
    label_rows = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts) + len(clean_texts))
    ]
    labels_df = create_local_df(spark, label_rows, "doc_id bigint, toxic int")
    return learn_lexicon(make_documents_df(spark, toxic_texts + clean_texts), labels_df)


@pytest.mark.parametrize("are_exact", [True, False])
def test_duplicate_long_toxic_texts_do_not_displace_other_terms(spark, are_exact):
    long_texts = [make_rare_words(seed, 1_000) + " quorx" * 20 for seed in range(2)]
    duplicates = [
        f"{text} {'' if are_exact else random_text(n, 3)}"
        for text in long_texts
        for n in range(30)
    ]
    toxic_texts = [
        f"{random_text(n, 20)} wixel {random_text(500 + n, 20)} wixel"
        for n in range(20)
    ]
    lexicon = build_lexicon(
        spark, duplicates + toxic_texts, [random_text(n, 40) for n in range(100, 300)]
    )
    assert "wixel" in lexicon.weights
    unseen_df = make_documents_df(
        spark, [f"wixel {random_text(900, 40)} wixel", random_text(901, 40)]
    )
    flagged_df = score_toxicity(unseen_df, lexicon).filter("toxicity >= 0.5")
    assert collect_sorted_rows(flagged_df.select("doc_id")) == [(0,)]


def test_duplicating_a_text_does_not_make_its_words_toxic(spark):
    duplicates = [f"{make_rare_words(1, 5)} wixel"] * 40
    toxic_texts = [
        f"{random_text(n, 20)} wixel {random_text(500 + n, 20)} wixel"
        for n in range(20)
    ]
    lexicon = build_lexicon(
        spark, duplicates + toxic_texts, [random_text(n, 40) for n in range(100, 300)]
    )
    assert find_terms(duplicates[0], lexicon) == ["wixel"]


@pytest.mark.parametrize(
    "votes", [[], [(0, 0), (3, 0)], [(0, 1), (None, 1), (1, None)]]
)
def test_too_few_toxic_examples_give_an_empty_lexicon(spark, votes):
    labels_df = create_local_df(spark, votes, "doc_id bigint, toxic int")
    assert (
        learn_lexicon(make_documents_df(spark, EDGE_CASE_TEXTS), labels_df).weights
        == {}
    )
