"""DuckDB reference queries for the `preparation` plans."""

from larder.plans.common_sql import (
    DELIVERIES,
    IS_VALID,
    LATEST_EDITS,
    MEASURE_LIST,
    RAW,
    VALID_RAW,
    unpivot_measures,
)

CLEAN_RAW_FEATURES = f"SELECT * FROM {VALID_RAW}"

CLEAN_EDIT_FEATURES = f"SELECT id, {MEASURE_LIST} FROM {DELIVERIES} WHERE {IS_VALID}"

_SOURCES = {
    "raw_products": RAW,
    "product_edits": DELIVERIES,
    "product_features": "product_features",
}
SOURCE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS source_table, count(*) AS rows_read,
           count(*) FILTER ({IS_VALID}) AS rows_stored,
           CAST(coalesce(sum(list_count([{MEASURE_LIST}])) FILTER ({IS_VALID}), 0) AS BIGINT)
               AS values_known
    FROM {source}""" for name, source in _SOURCES.items())

BOUND_VIOLATIONS = f"""
SELECT id, name, measure, amount,
       CASE WHEN isnan(amount) THEN 'nan' WHEN amount < 0 THEN 'below' ELSE 'above' END AS reason
FROM {unpivot_measures(RAW, "id", "name")}
WHERE amount NOT BETWEEN 0 AND CASE measure WHEN 'energy_100g' THEN 4000 ELSE 100 END"""

SNAPSHOT_DIFFERENCES = f"""
SELECT id, change_kind, CASE change_kind WHEN 'changed' THEN differing END AS changed_measures
FROM (
    SELECT coalesce(o.id, n.id) AS id,
           CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END
               AS change_kind,
           concat_ws(',',
               CASE WHEN o.energy_100g IS DISTINCT FROM n.energy_100g THEN 'energy_100g' END,
               CASE WHEN o.fat_100g IS DISTINCT FROM n.fat_100g THEN 'fat_100g' END,
               CASE WHEN o.sugars_100g IS DISTINCT FROM n.sugars_100g THEN 'sugars_100g' END)
               AS differing
    FROM product_features o FULL JOIN {VALID_RAW} n ON o.id = n.id)
WHERE change_kind <> 'changed' OR differing <> ''"""

MERGED_FEATURES = f"""
WITH winners AS {LATEST_EDITS}
SELECT id, {MEASURE_LIST}, edit_id FROM winners
UNION ALL
SELECT id, {MEASURE_LIST}, NULL FROM product_features WHERE id NOT IN (SELECT id FROM winners)"""
