"""Tests for the physical plan properties that performance at scale depends on."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from larder.models.centroid import COSINE, EUCLIDEAN, CentroidModel, ModelInput
from larder.operators import assignment
from larder.operators.assignment import margins
from larder.operators.cleaning import clean
from larder.operators.edits import join_cluster_as_of, deduplicate_edits
from larder.operators.evaluation import silhouette
from larder.operators.scoring import score
from larder.plans import (
    clusters,
    history,
    preparation,
    publishing,
    quality,
    scoring,
    training,
)
from larder.plans.trial import FAST_MODEL, load_saved_model
from larder.schema import MEASURE_NAMES
from larder.sources.catalog import read_table
from larder.streaming.runtime import Schedule, read_parquet_stream
from larder.training import subclusters
from larder.training.subclusters import assign_subclusters
from tests.comparing import assert_same_table
from tests.helpers import read_local_features, explain_plan, to_model_points

# HotSpot interprets methods with more bytecode than this instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8_000


@pytest.fixture
def fixed_plans(spark):
    """Return a session with AQE disabled so that plans can be inspected before execution."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def assert_compiled(df):
    method_sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", explain_plan(df, "codegen"))
    assert method_sizes
    assert all(
        0 < int(size) <= MAX_COMPILED_METHOD_BYTES for size in method_sizes
    ), method_sizes


def test_cleaning_and_scoring_use_pruned_scan_without_shuffle_or_python_udf(
    spark, sample_dir
):
    features = clean(read_table(spark, sample_dir, "raw_products"))
    plan = explain_plan(
        score(features, load_saved_model(spark, sample_dir, FAST_MODEL)).predictions
    )
    assert "LessThanOrEqual(energy_100g,4000.0)" in plan
    assert not re.search("name:string|Exchange|Python", plan)


def test_scoring_prunes_unused_columns(spark, sample_dir):
    features = read_table(spark, sample_dir, "product_features")
    plan = explain_plan(
        score(features, load_saved_model(spark, sample_dir, FAST_MODEL)).predictions
    )
    assert (
        "struct<id:bigint,energy_100g:double,fat_100g:double,sugars_100g:double>"
        in plan
    )


def test_filter_does_not_duplicate_string_parsing(spark, sample_dir):
    plan = explain_plan(clean(read_table(spark, sample_dir, "product_edits")))
    assert plan.count("replace(fat_100g") == 1


@pytest.mark.parametrize(
    "plan",
    [
        history.run_audit,
        history.cluster_transitions,
        history.current_cluster_sizes,
        history.edits_cluster_as_of,
        publishing.publish_coverage,
    ],
)
def test_history_is_shuffled_by_product_once_and_never_joined(spark, sample_dir, plan):
    plan_text = explain_plan(plan(spark, sample_dir))
    assert plan_text.count("hashpartitioning(id#") == 1
    assert "Join" not in plan_text


def test_top_n_per_group_is_limited_before_shuffle(spark, sample_dir):
    assert "row_number(), 20, Partial" in explain_plan(
        quality.unreadable_values_top(spark, sample_dir)
    )


def test_product_edits_are_partially_aggregated_before_shuffle(spark, sample_dir):
    plan = explain_plan(clusters.category_cluster_totals(spark, sample_dir))
    assert "partial_max(struct(edited_at" in plan
    assert "Window" not in plan


@pytest.mark.parametrize(
    "plan",
    [
        clusters.category_cluster_totals,
        clusters.cluster_outliers,
        clusters.cluster_profiles,
        clusters.fill_measures_by_cluster,
        clusters.missing_measure_impact,
        clusters.model_agreement,
        clusters.model_costs,
        clusters.model_silhouette,
        history.run_cluster_shares,
        preparation.feature_snapshot_diff,
        quality.brand_reject_rates,
        quality.feature_drift,
        quality.measure_correlations,
        quality.measure_parse_report,
        quality.unreadable_values_top,
        scoring.score_mode_dispatch,
        scoring.score_with_margins,
    ],
)
def test_reports_use_codegen_without_cross_joins_or_python_udfs(
    fixed_plans, sample_dir, plan
):
    result = plan(fixed_plans, sample_dir)
    assert_compiled(result)
    assert not re.search("Cartesian|NestedLoop|Python", explain_plan(result))


@pytest.mark.parametrize("metric", [EUCLIDEAN, COSINE])
@pytest.mark.parametrize(
    ("k", "dimensions"), [(64, 7), (28, 16), (64, 16), (8, 64), (500, 7), (20, 768)]
)
def test_scoring_fits_jit_limit_for_any_model_size(
    fixed_plans, sample_dir, k, dimensions, metric
):
    model = CentroidModel(
        np.random.default_rng(0).normal(size=(k, dimensions)), metric=metric
    )
    vectors = read_table(fixed_plans, sample_dir, "product_vectors")
    assert_compiled(score(vectors, model).predictions)


@pytest.mark.parametrize("report", [margins, silhouette, assign_subclusters])
@pytest.mark.parametrize(
    ("k", "dimensions"), [(64, 7), (28, 16), (64, 16), (8, 64), (200, 7)]
)
def test_reports_fit_jit_limit_for_any_model_size(
    fixed_plans, sample_dir, report, k, dimensions
):
    inputs = [
        ModelInput(MEASURE_NAMES[1 + axis % 6], 0, axis, 30)
        for axis in range(dimensions)
    ]
    products = read_table(fixed_plans, sample_dir, "product_features")
    model = CentroidModel([[0] * dimensions], inputs)
    model = model.with_centres(
        to_model_points(read_local_features(sample_dir), model)[:k]
    )
    extra_args = (
        [[model.with_centres(model.centres[:6])] * k]
        if report is assign_subclusters
        else []
    )
    assert_compiled(report(products, model, *extra_args))


def test_arrow_batch_reports_match_inlined_reports(spark, data_dir, monkeypatch):
    plans = (
        scoring.score_with_margins,
        clusters.model_silhouette,
        training.split_clusters,
    )
    inlined_results = [plan(spark, data_dir).toArrow() for plan in plans]
    for module in (assignment, subclusters):
        monkeypatch.setattr(module, "_MAX_INLINE_TERMS", 0)
    for plan, expected in zip(plans, inlined_results, strict=True):
        assert_same_table(plan(spark, data_dir).toArrow(), expected)


def test_as_of_join_spreads_hot_key_across_partitions(fixed_plans):
    edits = fixed_plans.range(90_000).selectExpr(
        "id AS edit_id",
        "CASE WHEN id < 30000 THEN 7 WHEN id < 60000 THEN id END AS id",
        "timestamp_seconds(0) AS edited_at",
    )
    history_df = edits.limit(1).selectExpr(
        "7L AS id", "1 AS cluster", "edited_at AS processed_at"
    )
    result = join_cluster_as_of(edits, history_df, rows_per_slice=500)
    partition_sizes = [
        count for _, count in result.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 1.5 * 90_000 / 8
    assert result.filter("cluster = 1").count() == 30_000


def test_stream_is_partially_deduplicated_before_shuffle(spark, tmp_path):
    source_dir = str(tmp_path / "inbox")
    events = spark.range(0, 60_000, numPartitions=2)
    events.selectExpr("least(id, 9) AS edit_id").write.parquet(source_dir)
    deduped_df = deduplicate_edits(
        read_parquet_stream(spark, source_dir, "edit_id bigint")
    )
    query = Schedule(str(tmp_path)).start(
        spark, deduped_df.writeStream.format("noop"), "checkpoint"
    )
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsUpdated == 10
    assert state.customMetrics["numDroppedDuplicateRows"] < 10
