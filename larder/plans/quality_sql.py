"""DuckDB reference queries for the `quality` plans."""

from itertools import combinations

from larder.plans.common_sql import (
    EDITS,
    IS_VALID,
    VALID_EDITS,
    unpivot_measures,
    truncate_to_month,
    parse_double,
)
from larder.schema import MEASURE_NAMES

_MEASURE_TEXTS = f"""(
    SELECT measure, amount AS typed_text, {parse_double("amount")} AS number,
           CASE measure WHEN 'energy_100g' THEN 4000 ELSE 100 END AS high
    FROM {unpivot_measures("(SELECT DISTINCT ON (edit_id) * FROM product_edits)")})"""
_ALL_MEASURES = f"(SELECT unnest({list(MEASURE_NAMES)}) AS measure)"
_BIN = "least(floor(amount / CASE measure WHEN 'energy_100g' THEN 200 ELSE 5 END), 19)"

PARSE_OUTCOMES = f"""
SELECT measure, count(high) FILTER (typed_text IS NULL) AS missing,
       count(typed_text) FILTER (number IS NULL) AS unreadable,
       count(*) FILTER (number BETWEEN 0 AND high) AS in_bounds,
       count(*) FILTER (number NOT BETWEEN 0 AND high) AS out_of_bounds,
       count(number) FILTER (contains(typed_text, ',')) AS comma_repaired
FROM {_ALL_MEASURES} LEFT JOIN {_MEASURE_TEXTS} USING (measure) GROUP BY measure"""

TOP_UNPARSEABLE_VALUES = f"""
SELECT measure,
       CAST(row_number() OVER (PARTITION BY measure ORDER BY count(*) DESC, typed_text) AS INTEGER)
           AS place,
       typed_text, count(*) AS edits
FROM {_MEASURE_TEXTS} WHERE typed_text IS NOT NULL AND number IS NULL
GROUP BY measure, typed_text
QUALIFY place <= 20"""

BRAND_REJECT_RATES = f"""
SELECT nullif(lower(trim(e.brand, ' ')), '') AS brand, count(*) AS edits,
       count(DISTINCT id) AS products, count(*) FILTER (NOT ({IS_VALID})) AS rejected,
       rejected / edits AS reject_rate
FROM {EDITS} e GROUP BY 1"""

MONTHLY_DRIFT = f"""
WITH incoming AS (
    SELECT {truncate_to_month("edited_at")} AS month_start, measure, {_BIN} AS bin, count(*) AS n
    FROM {unpivot_measures(VALID_EDITS, "edited_at")} WHERE amount IS NOT NULL GROUP BY ALL),
usual AS (
    SELECT measure, bin, n / sum(n) OVER (PARTITION BY measure) AS share
    FROM (SELECT measure, {_BIN} AS bin, count(*) AS n
          FROM {unpivot_measures("product_features")} WHERE amount IS NOT NULL GROUP BY ALL)),
grid AS (
    SELECT month_start, measure, known, unnest(range(20)) AS bin
    FROM (SELECT month_start, measure, CAST(sum(n) AS BIGINT) AS known FROM incoming GROUP BY ALL))
SELECT month_start, measure, known,
       CASE WHEN count(share) > 0
            THEN sum(abs(coalesce(n, 0) / known - coalesce(share, 0))) / 2 END AS drift
FROM grid LEFT JOIN incoming USING (month_start, measure, bin) LEFT JOIN usual USING (measure, bin)
GROUP BY month_start, measure, known"""

MEASURE_PROFILES = " UNION ALL ".join(f"""
    SELECT '{name}' AS measure, count({name}) AS known, count(*) - count({name}) AS missing,
           min({name}) AS lowest, max({name}) AS highest, avg({name}) AS mean,
           stddev_samp({name}) AS stddev, median({name}) AS median
    FROM product_features""" for name in MEASURE_NAMES)

MEASURE_CORRELATIONS = " UNION ALL ".join(
    f"""
    SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS products,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END
               AS correlation
    FROM product_features WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(sorted(MEASURE_NAMES), 2)
)
