"""Compare two feature snapshots, each with one row per id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from larder.functions.text import quoted, string_literal
from larder.schema import RAW_MEASURE_NAMES


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, measures: Sequence[str] = RAW_MEASURE_NAMES
) -> DataFrame:
    """Return differing ids with `change_kind` (added, removed, changed) and `changed_measures`."""
    joined_df = _pack_measures(old_df, measures, "old").join(
        _pack_measures(new_df, measures, "new"), "id", "full"
    )
    changed_name_exprs = ", ".join(
        f"if(old.{quoted(name)} <=> new.{quoted(name)}, NULL, {string_literal(name)})"
        for name in measures
    )
    return joined_df.filter("NOT old <=> new").selectExpr(
        "id",
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind""",
        f"if(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_name_exprs})) AS changed_measures",
    )


def with_rescoring_outcome(
    new_df: DataFrame,
    old_df: DataFrame,
    predictions_df: DataFrame,
    measures: Sequence[str],
) -> DataFrame:
    """Add `stored_cluster` and `outcome` (added, rescored or kept) columns to the new snapshot."""
    stored_df = predictions_df.selectExpr("id", "cluster AS stored_cluster")
    joined_df = new_df.join(_pack_measures(old_df, measures, "old"), "id", "left").join(
        stored_df, "id", "left"
    )
    unchanged_condition = " AND ".join(
        f"old.{quoted(name)} <=> {quoted(name)}" for name in measures
    )
    outcome_expr = f"""CASE WHEN old IS NULL OR stored_cluster IS NULL THEN 'added'
                       WHEN {unchanged_condition} THEN 'kept' ELSE 'rescored' END AS outcome"""
    return joined_df.selectExpr("*", outcome_expr).drop("old")


def _pack_measures(
    snapshot_df: DataFrame, measures: Sequence[str], alias: str
) -> DataFrame:
    """Pack the measures into a struct that is null after an outer join only for unmatched ids."""
    return snapshot_df.selectExpr(
        "id", f"struct({', '.join(map(quoted, measures))}) AS {alias}"
    )
