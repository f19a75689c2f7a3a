"""Test each SQL-expressible plan against reference SQL on realistic, edge-case and empty tables."""

import pytest

from larder.plans import (
    clusters,
    clusters_sql,
    history,
    history_sql,
    preparation,
    preparation_sql,
    publishing,
    publishing_sql,
    quality,
    quality_sql,
    scoring,
    scoring_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.comparing import assert_matches_sql

STATEMENTS = {
    steps.parquet_scan: steps_sql.STORED_FEATURES,
    steps.fallback_scan: steps_sql.STORED_FEATURES,
    steps.parquet_overwrite: preparation_sql.CLEAN_RAW_FEATURES,
    steps.parse_decimal_comma: steps_sql.PARSED_MEASURES,
    steps.add_missing_columns: steps_sql.RAW_WITH_ALL_MEASURES,
    steps.range_filter: steps_sql.RAW_WITHIN_BOUNDS,
    steps.project_features: steps_sql.RAW_AS_FEATURES,
    steps.resolve_cluster: steps_sql.PENDING_CLUSTERS,
    steps.project_predictions: steps_sql.HISTORY_AS_PREDICTIONS,
    steps.stamp_processed_at: steps_sql.STAMPED_PREDICTIONS,
    steps.row_count: steps_sql.STAGE_ROW_COUNTS,
    steps.preview: steps_sql.FIRST_PUBLISHABLE_ROWS,
    preparation.prepare_features: preparation_sql.CLEAN_RAW_FEATURES,
    preparation.prepare_features_from_text: preparation_sql.CLEAN_EDIT_FEATURES,
    preparation.prepare_mixed_sources: preparation_sql.SOURCE_COUNTS,
    preparation.rejected_products: preparation_sql.BOUND_VIOLATIONS,
    preparation.feature_snapshot_diff: preparation_sql.SNAPSHOT_DIFFERENCES,
    preparation.upsert_features: preparation_sql.MERGED_FEATURES,
    scoring.valid_products_per_cluster: scoring_sql.VALID_CLUSTER_SIZES,
    scoring.score_features: scoring_sql.FAST_MODEL_PREDICTIONS,
    scoring.score_vectors: scoring_sql.VECTOR_PREDICTIONS,
    scoring.score_vectors_cosine: scoring_sql.COSINE_PREDICTIONS,
    scoring.score_fallback_lookup: scoring_sql.LAST_ARTIFACT_PREDICTIONS,
    scoring.resolved_model_score: scoring_sql.NAMED_FULL_MODEL_PREDICTIONS,
    scoring.kmeans_score: scoring_sql.VECTOR_PREDICTIONS,
    scoring.staged_model_score: scoring_sql.FULL_MODEL_PREDICTIONS,
    scoring.auto_score: scoring_sql.PREDICTIONS_BY_MODE,
    scoring.score_mode_dispatch: scoring_sql.MODEL_COMPATIBILITY,
    scoring.score_with_margins: scoring_sql.ASSIGNMENT_MARGINS,
    scoring.rescore_changed_products: scoring_sql.RESCORED_PREDICTIONS,
    publishing.publish_predictions: publishing_sql.HISTORY_AFTER_PUBLISH,
    publishing.refresh_mart: publishing_sql.COUNTS_AFTER_REFRESH,
    publishing.mart_full_cycle: publishing_sql.COUNTS_AFTER_CYCLE,
    publishing.publish_changes_only: publishing_sql.CHANGED_ASSIGNMENTS,
    publishing.upsert_current_assignments: publishing_sql.CURRENT_ASSIGNMENTS,
    publishing.publish_precheck: publishing_sql.CONSTRAINT_VIOLATIONS,
    publishing.publish_coverage: publishing_sql.PRODUCT_COVERAGE,
    history.cluster_histogram: history_sql.CLUSTER_HISTOGRAM,
    history.current_cluster_sizes: history_sql.CURRENT_CLUSTER_SIZES,
    history.run_cluster_shares: history_sql.RUN_CLUSTER_SHARES,
    history.run_audit: history_sql.RUN_AUDIT,
    history.cluster_transitions: history_sql.CLUSTER_TRANSITIONS,
    history.unstable_products: history_sql.UNSTABLE_PRODUCTS,
    history.edits_cluster_as_of: history_sql.EDIT_CLUSTERS_AS_OF,
    history.assignment_intervals: history_sql.ASSIGNMENT_INTERVALS,
    history.archive_history: history_sql.STORAGE_BY_MONTH,
    history.retract_runs: history_sql.ASSIGNMENTS_AFTER_RETRACTION,
    history.backfill_assignments: history_sql.RESTATED_CLUSTER_SIZES,
    quality.measure_parse_report: quality_sql.PARSE_OUTCOMES,
    quality.unreadable_values_top: quality_sql.TOP_UNPARSEABLE_VALUES,
    quality.brand_reject_rates: quality_sql.BRAND_REJECT_RATES,
    quality.feature_drift: quality_sql.MONTHLY_DRIFT,
    quality.feature_profile: quality_sql.MEASURE_PROFILES,
    quality.measure_correlations: quality_sql.MEASURE_CORRELATIONS,
    clusters.cluster_profiles: clusters_sql.CLUSTER_PROFILES,
    clusters.cluster_exemplars: clusters_sql.CLUSTER_EXEMPLARS,
    clusters.cluster_outliers: clusters_sql.CLUSTER_OUTLIERS,
    clusters.category_cluster_totals: clusters_sql.CATEGORY_TOTALS,
    clusters.missing_measure_patterns: clusters_sql.MISSING_PATTERNS,
    clusters.missing_measure_impact: clusters_sql.FEATURE_SUBSET_IMPACT,
    clusters.fill_measures_by_cluster: clusters_sql.IMPUTED_FEATURES,
    clusters.model_silhouette: clusters_sql.CLUSTER_SILHOUETTES,
    clusters.model_costs: clusters_sql.MODEL_COSTS,
    clusters.model_agreement: clusters_sql.MODEL_AGREEMENT,
    training.assemble_vectors: training_sql.STANDARDISED_VECTORS,
    streams.stream_prepare_features: streams_sql.DISTINCT_VALID_EDITS,
    streams.stream_current_assignments: streams_sql.LATEST_EDIT_ASSIGNMENTS,
    streams.stream_daily_quality: streams_sql.DAILY_QUALITY,
    streams.stream_cluster_histogram: streams_sql.RUNNING_HISTOGRAM,
    streams.stream_cluster_changes: streams_sql.CLUSTER_MOVES,
}


@pytest.mark.parametrize("plan", STATEMENTS, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(spark, any_dir, plan):
    assert_matches_sql(plan(spark, any_dir), STATEMENTS[plan], any_dir)
