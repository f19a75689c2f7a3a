"""DuckDB SQL equivalents of the `steps` plans."""

from larder.plans.common_sql import (
    DELIVERIES,
    IS_VALID,
    MEASURE_LIST,
    PUBLISHABLE,
    RAW,
    RUN_TIME,
    VALID_RAW,
)

STORED_FEATURES = f"SELECT id, {MEASURE_LIST} FROM product_features"

PARSED_MEASURES = f"SELECT edit_id, {MEASURE_LIST} FROM {DELIVERIES}"

RAW_WITH_ALL_MEASURES = f"""
SELECT id, name, energy_100g, fat_100g, sugars_100g,
       proteins_100g, carbohydrates_100g, fiber_100g, salt_100g
FROM {RAW}"""

RAW_WITHIN_BOUNDS = f"""
SELECT id, name, energy_100g, fat_100g, sugars_100g FROM {RAW} WHERE {IS_VALID}"""

RAW_AS_FEATURES = f"SELECT id, {MEASURE_LIST} FROM {RAW}"

PENDING_CLUSTERS = "SELECT id, prediction AS cluster FROM pending_predictions"

HISTORY_AS_PREDICTIONS = "SELECT id, cluster FROM prediction_history"

STAMPED_PREDICTIONS = f"""
SELECT id, prediction AS cluster, {RUN_TIME} AS processed_at FROM pending_predictions"""

STAGE_ROW_COUNTS = f"""
SELECT 'raw' AS stage, count(*) AS n FROM raw_products
UNION ALL SELECT 'cleaned', count(*) FROM {VALID_RAW}
UNION ALL SELECT 'pending', count(*) FROM pending_predictions
UNION ALL SELECT 'history', count(*) FROM prediction_history"""

FIRST_PUBLISHABLE_ROWS = f"""
SELECT id, cluster, {RUN_TIME} AS processed_at FROM {PUBLISHABLE} ORDER BY id LIMIT 5"""
