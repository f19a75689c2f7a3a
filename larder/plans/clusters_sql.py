"""DuckDB reference queries for the `clusters` plans."""

from larder.plans.common_sql import (
    LATEST_EDITS,
    MEASURE_LIST,
    ONLY_RAW_MEASURES,
    SCORED_FEATURES,
    unpivot_measures,
    scored,
    score_with_staged_models,
)
from larder.schema import MEASURE_NAMES

_SCORED_BY_STAGED_MODELS = score_with_staged_models("product_features", "true")
_KNOWN_MASK = " || ".join(
    f"CASE WHEN {name} IS NULL THEN '0' ELSE '1' END" for name in MEASURE_NAMES
)
_IMPUTED_MEASURES = ", ".join(
    f"coalesce(s.{m}, avg(s.{m}) OVER (PARTITION BY cluster), avg(s.{m}) OVER ()) AS {m}"
    for m in MEASURE_NAMES
)

CLUSTER_PROFILES = f"""
SELECT cluster, measure, count(*) AS products, count(amount) AS known, avg(amount) AS mean,
       stddev_samp(amount) AS stddev, min(amount) AS lowest, max(amount) AS highest
FROM {unpivot_measures(SCORED_FEATURES, "cluster")} GROUP BY ALL"""

CLUSTER_EXEMPLARS = f"""
SELECT cluster,
       CAST(row_number() OVER (PARTITION BY cluster ORDER BY sqrt(cost), id) AS INTEGER) AS place,
       id, name, sqrt(cost) AS distance
FROM {SCORED_FEATURES} LEFT JOIN (SELECT id, name FROM raw_products) USING (id)
QUALIFY place <= 10"""

CLUSTER_OUTLIERS = f"""
SELECT id, cluster, distance,
       avg(distance) OVER members + 3 * stddev_samp(distance) OVER members AS threshold
FROM (SELECT id, cluster, sqrt(cost) AS distance FROM {SCORED_FEATURES})
WINDOW members AS (PARTITION BY cluster)
QUALIFY distance > threshold AND distance > min(distance) OVER members"""

CATEGORY_TOTALS = f"""
WITH latest AS (SELECT category, cluster FROM {scored(LATEST_EDITS, "kmeans_model")})
SELECT 'both' AS grain, category, cluster, count(*) AS products FROM latest GROUP BY ALL
UNION ALL SELECT 'category', category, NULL, count(*) FROM latest GROUP BY category
UNION ALL SELECT 'cluster', NULL, cluster, count(*) FROM latest GROUP BY cluster
UNION ALL SELECT 'total', NULL, NULL, count(*) FROM latest HAVING count(*) > 0"""

MISSING_PATTERNS = f"""
SELECT known_mask, cluster, count(*) AS products,
       count(*) / sum(count(*)) OVER (PARTITION BY known_mask) AS share
FROM (SELECT {_KNOWN_MASK} AS known_mask, cluster FROM {SCORED_FEATURES})
GROUP BY known_mask, cluster"""

FEATURE_SUBSET_IMPACT = f"""
SELECT f.cluster AS full_cluster, n.cluster AS narrow_cluster, count(*) AS products,
       count(*) / sum(count(*)) OVER (PARTITION BY f.cluster) AS share
FROM {SCORED_FEATURES} f
JOIN {scored(f"(SELECT id, {ONLY_RAW_MEASURES} FROM product_features)", "kmeans_model")} n
    USING (id)
GROUP BY f.cluster, n.cluster"""

IMPUTED_FEATURES = f"""
SELECT id, cluster, {MEASURE_LIST}, CAST(list_count([{MEASURE_LIST}]) - known AS INTEGER) AS filled
FROM (SELECT id, cluster, list_count([{MEASURE_LIST}]) AS known, {_IMPUTED_MEASURES}
      FROM {SCORED_FEATURES} s)"""

CLUSTER_SILHOUETTES = f"""
WITH coordinates AS (
    SELECT id, cluster, unnest(range(len(point))) AS axis, unnest(point) AS x
    FROM {SCORED_FEATURES}),
moments AS (
    SELECT cluster AS other, axis, count(*) AS n, avg(x) AS mean, var_pop(x) AS spread
    FROM coordinates GROUP BY ALL),
totals AS (
    SELECT id, cluster, other, n, n * sum((x - mean) * (x - mean) + spread) AS total
    FROM coordinates JOIN moments USING (axis) GROUP BY id, cluster, other, n),
sides AS (
    SELECT cluster, min(total / nullif(n - 1, 0)) FILTER (other = cluster) AS a,
           min(total / n) FILTER (other <> cluster) AS b
    FROM totals GROUP BY id, cluster),
scores AS (SELECT cluster, coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS score FROM sides)
SELECT cluster, count(*) AS products, avg(score) AS silhouette,
       (SELECT avg(score) FROM scores) AS overall
FROM scores GROUP BY cluster"""

MODEL_COSTS = f"""
SELECT model_name, CAST(len(centres) AS INTEGER) AS k, CAST(count(n) AS INTEGER) AS clusters_used,
       coalesce(max(n), 0) AS largest, coalesce(sum(total), 0) AS cost
FROM saved_models
LEFT JOIN (SELECT model_name, cluster, count(*) AS n, sum(cost) AS total FROM {_SCORED_BY_STAGED_MODELS}
           GROUP BY ALL) USING (model_name)
WHERE kind = 'staged' GROUP BY model_name, k"""

MODEL_AGREEMENT = f"""
WITH assigned AS (SELECT id, model_name, cluster FROM {_SCORED_BY_STAGED_MODELS}),
cells AS (
    SELECT x.model_name AS model_a, y.model_name AS model_b, x.cluster AS a, y.cluster AS b,
           count(*) AS n
    FROM assigned x JOIN assigned y ON x.id = y.id AND x.model_name < y.model_name GROUP BY ALL),
whole AS (
    SELECT model_a, model_b, sum(n) AS total, sum(n * (n - 1) / 2) AS together
    FROM cells GROUP BY ALL),
by_a AS (
    SELECT model_a, model_b, sum(size * (size - 1) / 2) AS in_a, sum(largest) AS matched
    FROM (SELECT model_a, model_b, a, sum(n) AS size, max(n) AS largest FROM cells GROUP BY ALL)
    GROUP BY ALL),
by_b AS (
    SELECT model_a, model_b, sum(size * (size - 1) / 2) AS in_b
    FROM (SELECT model_a, model_b, b, sum(n) AS size FROM cells GROUP BY ALL) GROUP BY ALL)
SELECT model_a, model_b,
       coalesce((together - expected) / nullif((in_a + in_b) / 2 - expected, 0), 1)
           AS adjusted_rand,
       matched / total AS purity
FROM (SELECT *, in_a * in_b / nullif(total * (total - 1) / 2, 0) AS expected
      FROM whole JOIN by_a USING (model_a, model_b) JOIN by_b USING (model_a, model_b))"""
