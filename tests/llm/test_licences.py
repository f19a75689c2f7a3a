"""Tests for licence detection across all templates. Copyright holders are fictional."""

import re
import textwrap

from larder.llm.intake.licence_templates import TEMPLATES, Template
from larder.llm.intake.licences import scan_licences
from tests.helpers import explain_plan, collect_sorted_rows
from tests.llm.brute_force import ngrams
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    mutate_text,
    random_text,
    with_conflicting_columns,
)

FULL_TEXTS = dict(sorted(TEMPLATES, key=lambda template: len(template.text)))


def detect_text_licences(spark, texts, **options):
    scanned_df = scan_licences(make_documents_df(spark, texts), **options)
    return [
        licence
        for _, licence in collect_sorted_rows(scanned_df.select("doc_id", "licence"))
    ]


def test_each_template_matches_its_own_licence(spark):
    assert detect_text_licences(spark, [text for _, text in TEMPLATES]) == [
        name for name, _ in TEMPLATES
    ]


def test_detects_licence_regardless_of_formatting_and_surrounding_text(spark):
    header = "Copyright (c) 2031 Example Widgets\n" + FULL_TEXTS["Apache-2.0"]
    comment = "\n".join(f"# {line}" for line in header.splitlines())
    cases = {
        f"{comment}\n\n{random_text(1, 900)}": "Apache-2.0",
        f"{random_text(2, 900)}. RELEASED under the mit licence! {random_text(3)}": "MIT",
        f"Copyright 2031 Example Widgets. All rights reserved.\n\n{FULL_TEXTS['ISC']}": "ISC",
        mutate_text(FULL_TEXTS["BSD-3-Clause"], 4, 3): "BSD-3-Clause",
        "This project is licensed under the Widget License.": None,
        "We argued about whether the MIT License is too short for our project.": None,
    }
    assert detect_text_licences(spark, cases) == list(cases.values())


def test_embedded_multi_paragraph_licence_matches_once(spark):
    names = ["BSD-2-Clause", "BSD-3-Clause"]
    headers = [re.sub(r"\s(?=\d\. )", "\n\n", FULL_TEXTS[name]) for name in names]
    texts = [
        f"{random_text(1, 900)}\n\n{header}\n\n{random_text(2, 900)}"
        for header in headers
    ]
    scanned_df = scan_licences(make_documents_df(spark, [*texts, FULL_TEXTS["MIT"]]))
    actual = collect_sorted_rows(scanned_df.select("doc_id", "licence_matches.licence"))
    assert actual == [(0, ["BSD-2-Clause"]), (1, ["BSD-3-Clause"]), (2, ["MIT"])]


def test_detects_each_wrapped_licence_without_blank_line_separators(spark):
    groups = [
        ["MIT", "BSD-2-Clause"],
        ["BSD-3-Clause", "ISC", "Apache-2.0"],
        ["GPL-3.0", "MIT"],
    ]
    cases = {}
    for names in groups:
        for width, separator in [
            (30, "\n"),
            (72, "\n"),
            (72, f"\n{random_text(3, 12)}\n"),
        ]:
            wrapped = separator.join(
                textwrap.fill(FULL_TEXTS[name], width) for name in names
            )
            cases[f"{random_text(1, 900)}\n{wrapped}\n{random_text(2, 900)}"] = sorted(
                names
            )
    scanned_df = scan_licences(make_documents_df(spark, cases))
    actual = collect_sorted_rows(scanned_df.select("doc_id", "licence_matches.licence"))
    assert [sorted(names) for _, names in actual] == list(cases.values())


def test_reworded_and_interrupted_licence_does_not_match_shorter_template(spark):
    reworded = FULL_TEXTS["BSD-3-Clause"].replace(
        "the copyright holder", "Example Widgets"
    )
    lines = textwrap.wrap(reworded, 72)
    text = "\n".join([random_text(1, 900), *lines[:9], random_text(2, 200), *lines[9:]])
    (row,) = scan_licences(make_documents_df(spark, [text])).collect()
    assert [match.licence for match in row.licence_matches] == ["BSD-3-Clause"]


def test_pruned_scan_matches_brute_force(spark):
    base_texts = [
        random_text(seed, num_words)
        for seed, num_words in enumerate([3, 8, 20, 21, 60])
    ]
    templates = [
        Template(f"L{n}", mutate_text(base_texts[n % 5], n, n // 5)) for n in range(15)
    ]
    texts = [
        f"{mutate_text(base_texts[n % 5], n, n % 3)} {random_text(n, n % 11)}"
        for n in range(300)
    ]

    def find_best_match(text):
        text_bigrams = set(ngrams(text.split(), 2))
        candidates = []
        for name, template_text in templates:
            template_bigrams = set(ngrams(template_text.split(), 2))
            overlap = len(text_bigrams & template_bigrams)
            candidates.append(
                (
                    -2 * overlap / max(len(text_bigrams) + len(template_bigrams), 1),
                    -overlap,
                    name,
                )
            )
        neg_dice, _, name = min(candidates)
        return (name, -neg_dice) if -neg_dice >= 0.7 else (None, None)

    scanned_df = scan_licences(make_documents_df(spark, texts), templates, min_dice=0.7)
    expected = [(doc_id, *find_best_match(text)) for doc_id, text in enumerate(texts)]
    assert (
        collect_sorted_rows(scanned_df.select("doc_id", "licence", "dice")) == expected
    )
    assert 50 < sum(name is not None for _, name, _ in expected) < 250


def test_lists_multiple_licences_and_breaks_ties_by_name(spark):
    templates = [
        Template("B", "free for all"),
        Template("A", "free for all"),
        Template("C", "ask me"),
    ]
    (row,) = scan_licences(
        make_documents_df(spark, ["Ask me.\nFree for all."]), templates
    ).collect()
    assert [tuple(match) for match in row.licence_matches] == [
        ("A", 1.0, 2),
        ("C", 1.0, 1),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    documents_df = make_documents_df(spark, [*EDGE_CASE_TEXTS, "All rights reserved"])
    duplicated_df = with_conflicting_columns(
        documents_df.union(documents_df), "licence", "passages"
    )
    counts_df = scan_licences(duplicated_df).groupBy("licence", "passages").count()
    expected = [
        (None, "mine", 2 * len(EDGE_CASE_TEXTS)),
        ("All-Rights-Reserved", "mine", 2),
    ]
    assert collect_sorted_rows(counts_df) == expected
    assert detect_text_licences(
        spark, ["word"], templates=[Template("short", "word")]
    ) == [None]


def test_scan_plan_has_no_python_udf_or_shuffle(spark):
    documents_df = spark.range(9).selectExpr("string(id) AS text")
    query_plan = explain_plan(scan_licences(documents_df).where("licence = 'MIT'"))
    assert not re.search("Python|Pandas|Arrow|Exchange|Join", query_plan)
    assert query_plan.count("regexp_extract_all") == 1
