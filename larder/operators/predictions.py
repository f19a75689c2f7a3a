"""Prepare a predictions snapshot for the history table, which allows one label per id and run."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larder.frames import find_fields, require_field
from larder.functions.times import instant, run_time
from larder.operators.cleaning import cast_id, cast_key
from larder.operators.keyed import broadcast_if_small


def resolve_cluster(df: DataFrame) -> DataFrame:
    """Cast the label to an int `cluster`, falling back to `prediction` if that column is absent."""
    return cast_key(df, require_field(df, "cluster", "prediction"), "cluster", "int")


def ensure_id(df: DataFrame) -> DataFrame:
    """Add a surrogate `id` if there is none. Generated ids are unique but not consecutive."""
    if find_fields(df, ["id"]):
        return df
    return df.selectExpr("monotonically_increasing_id() AS id", "*")


def project_predictions(df: DataFrame) -> DataFrame:
    """Project a scored dataset to a bigint `id` and an int `cluster`."""
    return cast_id(ensure_id(resolve_cluster(df))).selectExpr("id", "cluster")


def to_history_rows(
    predictions: DataFrame, run_at: datetime | None = None
) -> DataFrame:
    """Return `id`, `cluster` and a shared `processed_at`, which defaults to the current time."""
    return predictions.selectExpr(
        "id", "cluster", f"{instant(run_time(run_at))} AS processed_at"
    )


def compute_label_ranges(predictions: DataFrame) -> DataFrame:
    """Compute each id's `lowest` and `highest` label, flagging null ids or labels as `has_null`.

    These aggregates are enough to decide what can be published, and they reduce duplicate ids
    before the shuffle.
    """
    return predictions.groupBy("id").agg(
        expr("min(cluster) AS lowest"),
        expr("max(cluster) AS highest"),
        expr("bool_or(id IS NULL OR cluster IS NULL) AS has_null"),
    )


def get_consistent_labels(label_ranges: DataFrame) -> DataFrame:
    """Return `id` and `cluster` for the ids in `label_ranges` that have exactly one label."""
    return label_ranges.filter("id IS NOT NULL AND lowest = highest").selectExpr(
        "id", "lowest AS cluster"
    )


def get_publishable_rows(snapshot: DataFrame) -> DataFrame:
    """Return one row per id that has exactly one distinct label, ignoring rows with nulls."""
    return get_consistent_labels(compute_label_ranges(project_predictions(snapshot)))


def get_unpublishable_rows(
    predictions: DataFrame, label_ranges: DataFrame, num_conflicts: int
) -> DataFrame:
    """Return rows with a null id, a null label or conflicting labels, each with its `problem`.

    `num_conflicts` is the number of ids in `label_ranges` with conflicting labels; it determines
    whether they are broadcast.
    """
    conflicting_ids = label_ranges.filter("lowest < highest").selectExpr(
        "id AS key", "true AS is_disputed"
    )
    # Salt null join keys with the partition id so they are not all shuffled to one partition.
    keyed = predictions.selectExpr("*", "coalesce(id, spark_partition_id()) AS key")
    flagged = keyed.join(
        broadcast_if_small(conflicting_ids, num_conflicts), "key", "left"
    )
    return flagged.selectExpr(
        *predictions.columns,
        """CASE WHEN id IS NULL THEN 'null_id'
                WHEN cluster IS NULL THEN 'null_label'
                WHEN is_disputed THEN 'conflict' END AS problem""",
    ).filter("problem IS NOT NULL")


def find_constraint_violations(snapshot: DataFrame) -> DataFrame:
    """Find the (`id`, `prediction`) pairs that violate the history table's constraints.

    `problem` is the violation type and `copies` is the pair's row count.
    """
    counts = project_predictions(snapshot).groupBy("id", "cluster").count()
    return counts.selectExpr(
        "id",
        "cluster AS prediction",
        """CASE WHEN id IS NULL THEN 'null_id'
                WHEN cluster IS NULL THEN 'null_label'
                WHEN count(cluster) OVER (PARTITION BY id) > 1 THEN 'conflict'
                WHEN count > 1 THEN 'repeated' END AS problem""",
        "count AS copies",
    ).filter("problem IS NOT NULL")
