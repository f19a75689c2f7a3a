"""End-to-end pipeline tests on a synthetic corpus with known bad documents."""

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from larder.llm import plans
from larder.sources.files import materialize
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    mutate_text,
    random_text,
    with_conflicting_columns,
    write_tables,
)
from tests.test_lost_work import simulate_executor_loss_before

CLEAN_TEXTS = {n: random_text(n, 150) for n in range(300)}
BAD_TEXTS_BY_STAGE = {
    "toxicity": {n: f"wixel {random_text(n, 150)} W1XEL" for n in range(300, 340)},
    "quality_rules": {
        n: random_text(n, 150).replace(" ", " | ") for n in range(340, 380)
    }
    | {380: None},
    "near_duplicates": {
        400: CLEAN_TEXTS[7],
        401: mutate_text(CLEAN_TEXTS[7], 1, 1),
        402: mutate_text(CLEAN_TEXTS[8], 2, 2),
    },
    "decontamination": {
        410: f"{random_text(410)} {random_text(9_000, 12)} {random_text(411)}"
    },
}


@pytest.fixture(scope="module")
def planted_corpus(tmp_path_factory) -> str:
    texts = CLEAN_TEXTS | {
        n: text
        for bad_texts in BAD_TEXTS_BY_STAGE.values()
        for n, text in bad_texts.items()
    }
    labels = [
        (
            n,
            int(n not in BAD_TEXTS_BY_STAGE["quality_rules"]),
            int(n in BAD_TEXTS_BY_STAGE["toxicity"]),
        )
        for n in texts
        if n % 4
    ]
    tables = {
        "documents": [(n, text, "en") for n, text in texts.items()],
        "labels": labels,
        "benchmark": [(1, random_text(9_000, 30))],
    }
    return write_tables(tmp_path_factory.mktemp("planted"), tables)


def test_each_stage_drops_only_its_bad_documents_despite_executor_loss(
    spark, planted_corpus, monkeypatch
):
    simulate_executor_loss_before(monkeypatch, spark, DataFrameWriter, "parquet")
    documents_df = plans.read_table(spark, planted_corpus, "documents")
    documents_df = with_conflicting_columns(
        documents_df, "toxicity", "kept", "n_hit", "document"
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        expected_rows = [
            row
            for row in collect_sorted_rows(documents_df)
            if row[0] not in BAD_TEXTS_BY_STAGE[name]
        ]
        expected_dtypes, documents_df = documents_df.dtypes, materialize(
            stage(spark, documents_df, planted_corpus), name
        )
        assert (documents_df.dtypes, collect_sorted_rows(documents_df)) == (
            expected_dtypes,
            expected_rows,
        )
    assert collect_sorted_rows(
        pack_stage(spark, documents_df, planted_corpus).select("doc_id")
    ) == list(zip(CLEAN_TEXTS))


@pytest.mark.parametrize(
    ("tables", "kept"), [("odd_corpus", [22, 29, 43, 78]), ("empty_corpus", [])]
)
def test_pipeline_handles_edge_case_and_empty_tables(spark, request, tables, kept):
    packed_df = corpus_pipeline.run_pipeline(spark, request.getfixturevalue(tables))
    assert collect_sorted_rows(packed_df.select("doc_id").distinct()) == list(zip(kept))
