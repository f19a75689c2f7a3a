"""DuckDB reference queries for the `history` plans."""

from larder.plans.common_sql import (
    HISTORY,
    STEPS,
    VALID_EDITS,
    truncate_to_month,
    scored,
    to_utc,
)

_RUNS = f"""(
    SELECT processed_at, lag(processed_at) OVER (ORDER BY processed_at) AS run_before
    FROM (SELECT DISTINCT processed_at FROM {HISTORY}))"""

CLUSTER_HISTOGRAM = """
SELECT cluster, count(*) AS cnt, (SELECT count(*) FROM prediction_history) AS n
FROM prediction_history GROUP BY cluster ORDER BY cluster"""

CURRENT_CLUSTER_SIZES = f"""
SELECT cluster, count(*) AS products,
       count(*) FILTER (processed_at < (SELECT max(processed_at) FROM {HISTORY})) AS stale,
       count(*) / (SELECT count(DISTINCT id) FROM prediction_history) AS share
FROM (SELECT * FROM {HISTORY} QUALIFY processed_at = max(processed_at) OVER (PARTITION BY id))
GROUP BY cluster"""

RUN_CLUSTER_SHARES = f"""
WITH grid AS (
    SELECT processed_at, unnest((SELECT list(DISTINCT cluster) FROM prediction_history)) AS cluster
    FROM {_RUNS}),
shares AS (
    SELECT processed_at, cluster, count(id) AS products,
           count(id) / sum(count(id)) OVER (PARTITION BY processed_at) AS share
    FROM grid LEFT JOIN {HISTORY} USING (processed_at, cluster)
    GROUP BY processed_at, cluster)
SELECT *, lag(share) OVER (PARTITION BY cluster ORDER BY processed_at) AS previous_share
FROM shares"""

RUN_AUDIT = f"""
WITH earlier AS (
    SELECT r.processed_at, h.id, h.cluster AS was
    FROM {_RUNS} r JOIN {HISTORY} h ON h.processed_at = r.run_before)
SELECT processed_at, count(cluster) AS products,
       count(*) FILTER (was IS NULL) AS added, count(*) FILTER (cluster IS NULL) AS dropped,
       count(*) FILTER (cluster <> was) AS moved, count(*) FILTER (cluster = was) AS unchanged,
       bool_and(cluster IS NOT DISTINCT FROM was) AS is_repeat
FROM {HISTORY} FULL JOIN earlier USING (processed_at, id)
GROUP BY processed_at"""

CLUSTER_TRANSITIONS = f"""
SELECT processed_at, previous AS from_cluster, cluster AS to_cluster, count(*) AS products,
       count(*) / sum(count(*)) OVER (PARTITION BY processed_at, previous) AS share
FROM {STEPS} WHERE previous IS NOT NULL
GROUP BY processed_at, previous, cluster"""

UNSTABLE_PRODUCTS = f"""
SELECT CAST(row_number() OVER (ORDER BY switches DESC, publishes, id) AS INTEGER) AS place,
       id, name, switches, publishes, clusters
FROM (SELECT id, count(*) FILTER (cluster <> previous) AS switches, count(*) AS publishes,
             count(DISTINCT cluster) AS clusters
      FROM {STEPS} GROUP BY id)
LEFT JOIN raw_products USING (id)
WHERE switches > 0
QUALIFY place <= 100"""

EDIT_CLUSTERS_AS_OF = f"""
SELECT edit_id, e.id, edited_at, arg_max(h.cluster, h.processed_at) AS cluster,
       max(h.processed_at) AS processed_at
FROM (SELECT DISTINCT edit_id, id, {to_utc("p.edited_at")} AS edited_at FROM product_edits p) e
LEFT JOIN {HISTORY} h ON h.id = e.id AND h.processed_at <= e.edited_at
GROUP BY edit_id, e.id, edited_at"""

ASSIGNMENT_INTERVALS = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (cluster IS DISTINCT FROM previous)
              OVER (PARTITION BY id ORDER BY processed_at) AS stay
    FROM {STEPS})
SELECT id, cluster, min(processed_at) AS valid_from,
       lead(min(processed_at)) OVER (PARTITION BY id ORDER BY stay) AS valid_to,
       count(*) AS publishes
FROM numbered GROUP BY id, stay, cluster"""

STORAGE_BY_MONTH = f"""
SELECT store, {truncate_to_month("processed_at")} AS month_start, count(*) AS row_count,
       count(DISTINCT id) AS products
FROM (SELECT *, CASE WHEN processed_at < max(processed_at) OVER () - INTERVAL 90 DAY
                      AND processed_at < max(processed_at) OVER (PARTITION BY id)
                     THEN 'archive' ELSE 'live' END AS store
      FROM {HISTORY})
GROUP BY ALL"""

RESTATED_CLUSTER_SIZES = f"""
SELECT processed_at, cluster, count(*) AS products
FROM (SELECT r.processed_at, e.cluster
      FROM {_RUNS} r JOIN {scored(VALID_EDITS, "kmeans_model")} e ON e.received_at <= r.processed_at
      WHERE e.id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY r.processed_at, e.id
                                 ORDER BY e.edited_at DESC, e.edit_id DESC) = 1)
GROUP BY ALL"""

ASSIGNMENTS_AFTER_RETRACTION = f"""
WITH runs AS (
    SELECT processed_at, is_repeat OR processed_at = max(processed_at) OVER () AS is_bad
    FROM ({RUN_AUDIT}))
SELECT id, arg_max(cluster, processed_at) FILTER (NOT is_bad) AS cluster,
       max(processed_at) FILTER (NOT is_bad) AS processed_at,
       count(*) FILTER (NOT is_bad) AS publishes, count(*) FILTER (is_bad) AS retracted
FROM {HISTORY} JOIN runs USING (processed_at)
GROUP BY id"""
