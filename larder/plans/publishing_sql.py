"""DuckDB reference queries for the `publishing` plans."""

from larder.plans.common_sql import (
    FAST_SCORED_RAW,
    HISTORY,
    IS_VALID,
    PUBLISHABLE,
    RAW,
    RUN_TIME,
    VALID_RAW,
    new_history_rows,
)


def _counts_after_publish(assignments: str) -> str:
    return f"""(
        SELECT cluster, count(*) AS cnt, count(*) FILTER (is_new) AS appended
        FROM (SELECT cluster, false AS is_new FROM prediction_history
              UNION ALL SELECT cluster, true FROM {new_history_rows(assignments)})
        GROUP BY cluster)"""


HISTORY_AFTER_PUBLISH = (
    f"SELECT * FROM {HISTORY} UNION ALL SELECT * FROM {new_history_rows(PUBLISHABLE)}"
)

COUNTS_AFTER_REFRESH = f"""
SELECT *, (SELECT count(*) FROM {VALID_RAW}) AS features_written
FROM {_counts_after_publish(f"(SELECT * FROM {PUBLISHABLE} WHERE EXISTS {VALID_RAW})")}"""

COUNTS_AFTER_CYCLE = f"""
SELECT *, CAST(sum(cnt) OVER () AS BIGINT) AS n FROM {_counts_after_publish(FAST_SCORED_RAW)}
ORDER BY cluster"""

CHANGED_ASSIGNMENTS = f"""
SELECT id, cluster, previous_cluster, processed_at
FROM {new_history_rows(PUBLISHABLE)}
LEFT JOIN (SELECT id, arg_max(cluster, processed_at) AS previous_cluster FROM {HISTORY}
           WHERE processed_at < {RUN_TIME} GROUP BY id) USING (id)
WHERE previous_cluster IS DISTINCT FROM cluster"""

CURRENT_ASSIGNMENTS = f"""
SELECT id, arg_max(h.cluster, h.processed_at) AS cluster, max(h.processed_at) AS processed_at,
       min(h.processed_at) AS first_processed_at
FROM ({HISTORY_AFTER_PUBLISH}) h GROUP BY id"""

CONSTRAINT_VIOLATIONS = """
SELECT * FROM (
    SELECT id, prediction,
           CASE WHEN id IS NULL THEN 'null_id'
                WHEN prediction IS NULL THEN 'null_label'
                WHEN EXISTS (SELECT 1 FROM pending_predictions o
                             WHERE o.id = g.id AND o.prediction <> g.prediction) THEN 'conflict'
                WHEN copies > 1 THEN 'repeated' END AS problem,
           copies
    FROM (SELECT id, prediction, count(*) AS copies FROM pending_predictions GROUP BY ALL) g)
WHERE problem IS NOT NULL"""

PRODUCT_COVERAGE = f"""
SELECT coalesce(r.id, h.id) AS id,
       CASE WHEN r.id IS NULL THEN 'orphan'
            WHEN NOT ({IS_VALID}) THEN 'rejected'
            WHEN h.id IS NULL THEN 'unscored'
            WHEN last_processed_at < (SELECT max(processed_at) FROM {HISTORY}) THEN 'stale'
            ELSE 'current' END AS status,
       last_processed_at
FROM {RAW} r
FULL JOIN (SELECT id, max(processed_at) AS last_processed_at FROM {HISTORY} GROUP BY id) h
    ON r.id = h.id"""
