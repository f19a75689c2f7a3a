"""Tests for every corpus plan on realistic, edge-case and empty tables."""

import html
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from larder.llm import __main__ as command
from larder.llm import plans, plans_sql
from larder.llm.sequences import shards
from tests.comparing import assert_same_table, run_sql
from tests.helpers import explain_plan, collect_sorted_rows
from tests.llm.corpus import SCHEMAS, read_local_rows
from tests.test_lost_work import simulate_executor_loss_before


@pytest.mark.parametrize(
    ("plan", "sql", "calibrated"),
    [
        (plans.benchmark_overlap, plans_sql.BENCHMARK_OVERLAP, []),
        (plans.near_duplicates, plans_sql.NEAR_DUPLICATE_GROUPS, []),
        (plans.warc_round_trip, plans_sql.ARCHIVED_RECORDS, []),
        (plans.quality_rules, plans_sql.BASE_QUALITY_COUNTS, ["kept", "broken_rules"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_plan_matches_reference_sql(spark, any_corpus, plan, sql, calibrated):
    result_df = plan(spark, any_corpus).drop(*calibrated)
    assert_same_table(result_df.toArrow(), run_sql(sql, any_corpus, SCHEMAS))


def test_licence_scan_detects_all_notices_without_false_positives(spark, any_corpus):
    licence_by_phrase = {
        "All rights reserved": "All-Rights-Reserved",
        "Apache License": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "General Public License": "GPL-3.0",
        "MIT License": "MIT",
    }
    expected = [
        (
            doc_id,
            next(
                (
                    name
                    for phrase, name in licence_by_phrase.items()
                    if phrase in (text or "")
                ),
                None,
            ),
        )
        for doc_id, text in read_local_rows(any_corpus, "documents", "doc_id", "text")
    ]
    assert (
        collect_sorted_rows(
            plans.licence_scan(spark, any_corpus).select("doc_id", "licence")
        )
        == expected
    )


def test_main_text_matches_article_element_on_realistic_pages(spark, larger_dir):
    expected = []
    for page_id, url, page_html in read_local_rows(
        larger_dir, "pages", "page_id", "url", "html"
    ):
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>.*</article>", page_html)[0]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(plans.main_text(spark, larger_dir)) == expected


@pytest.mark.parametrize("plan", [plans.toxicity_scores, plans.quality_scores])
@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"])
def test_classifiers_score_every_edge_case_document(spark, request, tables, plan):
    data_dir = request.getfixturevalue(tables)
    rows = collect_sorted_rows(plan(spark, data_dir))
    assert [row[:1] for row in rows] == read_local_rows(data_dir, "documents", "doc_id")
    for doc_id, held_out, score, _ in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1


@pytest.mark.parametrize(
    ("plan", "label"),
    [(plans.toxicity_scores, "toxic"), (plans.quality_scores, "quality")],
)
def test_classifiers_are_accurate_on_holdout_set(spark, larger_dir, plan, label):
    labels_df = plans.read_table(spark, larger_dir, "labels")
    holdout_df = plan(spark, larger_dir).filter("held_out").join(labels_df, "doc_id")
    y_true, y_pred = np.array(
        collect_sorted_rows(holdout_df.select(label, "predicted"))
    ).T
    assert np.mean(y_true == y_pred) >= 0.95
    assert min(np.mean(y_pred[y_true == value] == value) for value in (0, 1)) >= 0.8


def test_training_labels_exclude_holdout_set(spark, larger_dir):
    training_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            plans.training_labels(spark, larger_dir).select("doc_id")
        )
    }
    labelled_ids = {
        doc_id for (doc_id,) in read_local_rows(larger_dir, "labels", "doc_id")
    }
    assert training_ids == {
        doc_id for doc_id in labelled_ids if zlib.crc32(str(doc_id).encode()) % 5
    }


@pytest.mark.parametrize(
    "plan",
    [
        plans.main_text,
        plans.benchmark_overlap,
        plans.toxicity_scores,
        plans.quality_scores,
    ],
)
def test_row_wise_plans_prune_columns_and_run_one_arrow_udf_without_shuffle(
    spark, odd_corpus, plan
):
    query_plan = explain_plan(plan(spark, odd_corpus).dropna(), "simple")
    assert query_plan.count("ArrowEvalPython") == 1
    assert not re.search("Exchange|Join|BatchEvalPython|lang", query_plan)


@pytest.mark.parametrize("plan", [plans.training_shards, plans.warc_round_trip])
def test_output_files_are_identical_after_executor_loss(
    spark, sample_dir, monkeypatch, plan
):
    expected = collect_sorted_rows(plan(spark, sample_dir))
    simulate_executor_loss_before(monkeypatch, spark, DataFrameWriter, "parquet")
    simulate_executor_loss_before(monkeypatch, spark, shards, "_write_wave")
    assert collect_sorted_rows(plan(spark, sample_dir)) == expected


def test_cli_runs_plan_by_name(spark, odd_corpus, tmp_path):
    output_path = str(tmp_path / "texts")
    command.run(
        spark,
        command.parse_args(
            ["main_text", "--data", odd_corpus, "--output", output_path]
        ),
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == collect_sorted_rows(
        plans.main_text(spark, odd_corpus)
    )
