"""Tests for quality-rule text counts and the false rejection bound of calibrated thresholds."""

import random

import pytest
from pyspark.sql.functions import avg, col, count_if, expr, lit

from larder.llm.filters.quality_rules import apply_rules, calibrate_rules
from larder.llm.filters.text_counts import COUNT_COLUMNS, with_text_counts
from larder.llm.support.binomial import binomial_critical_value
from larder.llm.support.labels import in_first_fold
from tests.helpers import collect_sorted_rows
from tests.llm.brute_force import text_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def population(spark):
    """Build labelled text counts where both bad documents and good source code have many symbols."""
    stratum_expr = "if(id % 1000 = 3, 'rare', array('code', 'en', NULL)[int(id % 3)])"
    labelled_df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        f"{stratum_expr} AS lang",
        "int(pmod(xxhash64(id, 1), 10) < 4) AS quality",
    )
    symbol_range_expr = (
        "CASE WHEN quality = 0 THEN 3000 WHEN lang = 'code' THEN 9000 ELSE 100 END"
    )
    return labelled_df.selectExpr(
        "*",
        f"pmod(xxhash64(doc_id, 2), {symbol_range_expr}) + 200 * (1 - quality) AS n_symbols",
        *("1000 AS n_words", "5000 AS word_chars", "10 AS n_lines"),
        *("0 AS n_dup_lines", "0 AS n_repeat_words", "0 AS n_upper_words"),
    )


def test_text_counts_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a", "a ", "b ", "a b ", "é$", "\n", "\r\n", " ", "\xa0", "|"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(500)),
    ]
    counts_df = with_text_counts(make_documents_df(spark, texts)).select(
        "doc_id", *COUNT_COLUMNS[:5]
    )
    assert collect_sorted_rows(counts_df) == [
        (doc_id, *text_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_false_rejection_bound_holds_per_stratum_on_unlabelled_documents(population):
    downsample_filter = (
        "lang <=> 'en' OR lang IS NULL OR pmod(xxhash64(doc_id, 3), 6) = 0"
    )
    labels_df = population.filter(
        f"doc_id < 20000 AND ({downsample_filter} OR lang = 'rare')"
    )
    calibration = calibrate_rules(population, labels_df)
    assert list(calibration.limits) == ["symbols_per_word"]
    result_df = apply_rules(population, calibration)
    rates_df = (
        result_df.filter("doc_id >= 20000")
        .groupBy("lang", "quality")
        .agg(avg(expr("int(NOT kept)")))
    )
    rejection_rates = {
        (lang, quality): rate for lang, quality, rate in rates_df.collect()
    }
    assert all(
        rejection_rates[lang, 1] <= 0.05 for lang in ("en", "code", "rare", None)
    )
    assert rejection_rates["en", 0] == rejection_rates[None, 0] == 1
    assert rejection_rates["rare", 0] == 0

    holdout_df = (
        result_df.join(labels_df, "doc_id", "semi")
        .filter(~in_first_fold(4))
        .filter("quality = 1")
    )
    false_rejections = dict(
        holdout_df.groupBy("lang").agg(count_if(~col("kept"))).collect()
    )
    strata = {row.stratum: row for row in calibration.strata.collect()}
    for name, row in strata.items():
        assert row.allowed == binomial_critical_value(row.good, 0.05, 0.05 / 4)
        assert (
            row.slack is None
            if name == "rare"
            else row.rejected == false_rejections[name] <= row.allowed
        )
    assert strata["code"].slack > 10 * strata["en"].slack


@pytest.mark.parametrize(
    ("words", "repeated", "failed"),
    [(9, 0, True), (10, 0, False), (10, 2, False), (100, 21, True)],
)
def test_base_rule_accepts_values_at_threshold(population, words, repeated, failed):
    single_row_df = population.limit(1).withColumns(
        {"n_words": lit(words), "n_repeat_words": lit(repeated)}
    )
    result_df = apply_rules(
        single_row_df, calibrate_rules(single_row_df, single_row_df.limit(0))
    )
    assert collect_sorted_rows(result_df.select("base_failed", "kept")) == [
        (failed, not failed)
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    base_df = make_documents_df(spark, EDGE_CASE_TEXTS).selectExpr(
        "nullif(doc_id, 9) doc_id", "text", "NULL lang"
    )
    counts_df = with_text_counts(
        with_conflicting_columns(
            base_df.union(base_df), "n_words", "kept", "slack", "signals"
        )
    )
    labels_df = spark.range(20).selectExpr(
        "id DIV 2 AS doc_id", "nullif(id % 3, 2) AS quality"
    )
    result_df = apply_rules(counts_df, calibrate_rules(counts_df, labels_df))
    expected_counts = list(map(text_counts, EDGE_CASE_TEXTS * 2))
    expected = [
        (c[0], c[0] >= 10 and 5 * c[4] <= c[0], "mine", "mine") for c in expected_counts
    ]
    assert collect_sorted_rows(
        result_df.select("n_words", "kept", "slack", "signals")
    ) == sorted(expected)
