"""DuckDB SQL equivalents of the `streams` plans."""

from larder.plans.common_sql import (
    EDITS,
    HISTORY,
    IS_VALID,
    LATEST_EDITS,
    MEASURE_LIST,
    STEPS,
    VALID_EDITS,
    scored,
)

DISTINCT_VALID_EDITS = f"SELECT edit_id, id, {MEASURE_LIST} FROM {VALID_EDITS}"

LATEST_EDIT_ASSIGNMENTS = f"""
SELECT id, edit_id, edited_at, cluster FROM {scored(LATEST_EDITS, "kmeans_model")}"""

DAILY_QUALITY = f"""
SELECT CAST(edited_at AS DATE) AS edit_day, count(*) AS edits,
       count(*) FILTER (NOT ({IS_VALID})) AS rejected, count(*) FILTER (id IS NULL) AS without_id,
       count(*) FILTER (received_at > edited_at + INTERVAL 1 HOUR) AS late
FROM {EDITS} GROUP BY ALL"""

RUNNING_HISTOGRAM = f"""
SELECT cluster, count(*) AS cnt, max(processed_at) AS last_processed_at
FROM {HISTORY} GROUP BY ALL"""

CLUSTER_MOVES = f"""
SELECT id, processed_at, previous AS from_cluster, cluster AS to_cluster
FROM {STEPS} WHERE previous <> cluster"""
