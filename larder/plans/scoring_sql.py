"""DuckDB SQL equivalents of the `scoring` plans."""

from larder.plans.common_sql import (
    FAST_SCORED_FEATURES,
    FAST_SCORED_RAW,
    MEASURE_LIST,
    SCORED_FEATURES,
    score_with_bare_models,
    score_with_staged_models,
)

_EUCLIDEAN_VECTORS = score_with_bare_models("m.model_name = 'vector_model'")
_COSINE_VECTORS = score_with_bare_models("m.model_name = 'vector_model_cosine'")
_LAST_ARTIFACT = (
    "(SELECT max(model_name) FROM saved_models WHERE model_name GLOB 'model_k*')"
)

VALID_CLUSTER_SIZES = f"""
SELECT CAST(c.cluster AS INTEGER) AS cluster, count(s.id) AS products,
       count(s.id) FILTER (coalesce({MEASURE_LIST}) IS NULL) AS unknown_products
FROM (SELECT unnest(range(len(centres))) AS cluster FROM saved_models
      WHERE model_name = 'kmeans_model_fast') c
LEFT JOIN {FAST_SCORED_RAW} s ON s.cluster = c.cluster
GROUP BY c.cluster"""

FAST_MODEL_PREDICTIONS = f"SELECT id, cluster FROM {FAST_SCORED_FEATURES}"

FULL_MODEL_PREDICTIONS = f"SELECT id, cluster FROM {SCORED_FEATURES}"

VECTOR_PREDICTIONS = f"SELECT id, cluster FROM {_EUCLIDEAN_VECTORS}"

COSINE_PREDICTIONS = f"SELECT id, cluster FROM {_COSINE_VECTORS}"

LAST_ARTIFACT_PREDICTIONS = f"""
SELECT id, cluster, model_name
FROM {score_with_staged_models("product_features", f"m.model_name = {_LAST_ARTIFACT}")}"""

NAMED_FULL_MODEL_PREDICTIONS = f"SELECT id, cluster, model_name FROM {SCORED_FEATURES}"

PREDICTIONS_BY_MODE = f"""
SELECT id, cluster, 'pipeline_model' AS score_mode FROM {SCORED_FEATURES}
UNION ALL SELECT id, cluster, 'kmeans_model' FROM {_EUCLIDEAN_VECTORS}"""

MODEL_COMPATIBILITY = f"""
WITH pairs AS (
    SELECT unnest(['product_features', 'product_vectors', 'pending_predictions']) AS dataset,
           model_name, kind
    FROM saved_models),
results AS (
    SELECT 'product_features' AS dataset, model_name, cluster
    FROM {score_with_staged_models("product_features", "true")}
    UNION ALL SELECT 'product_vectors', model_name, cluster FROM {score_with_bare_models("true")})
SELECT dataset, model_name,
       CASE WHEN dataset = 'product_features' AND kind = 'staged' THEN 'pipeline_model'
            WHEN dataset = 'product_vectors' AND kind = 'bare' THEN 'kmeans_model'
            ELSE 'refused' END AS score_mode,
       count(cluster) AS rows_scored, CAST(count(DISTINCT cluster) AS INTEGER) AS clusters_used
FROM pairs LEFT JOIN results USING (dataset, model_name)
GROUP BY dataset, model_name, kind"""

ASSIGNMENT_MARGINS = f"""
SELECT id, cluster, sqrt(cost) AS distance,
       CAST(ranked[2].place - 1 AS INTEGER) AS second_cluster,
       sqrt(ranked[2].gap) AS second_distance
FROM (SELECT *, list_sort(list_transform(gaps, lambda g, i: {{'gap': g, 'place': i}})) AS ranked
      FROM {SCORED_FEATURES})"""

RESCORED_PREDICTIONS = f"""
SELECT n.id, n.cluster,
       CASE WHEN o.id IS NULL THEN 'added'
            WHEN o.energy_100g IS DISTINCT FROM n.energy_100g
              OR o.fat_100g IS DISTINCT FROM n.fat_100g
              OR o.sugars_100g IS DISTINCT FROM n.sugars_100g THEN 'rescored'
            ELSE 'kept' END AS outcome
FROM {FAST_SCORED_RAW} n LEFT JOIN product_features o ON o.id = n.id"""
