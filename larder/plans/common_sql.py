"""The mart's business rules as DuckDB SQL fragments, shared by the queries that verify the plans."""

from larder.schema import MEASURE_NAMES, MEASURES, RAW_MEASURE_NAMES

MEASURE_LIST = ", ".join(MEASURE_NAMES)
RUN_TIME = "TIMESTAMP '2025-07-01 00:00:00'"
IS_VALID = " AND ".join(
    f"coalesce({m.name} BETWEEN {m.low} AND {m.high}, true)" for m in MEASURES
)

_WHITESPACE_PATTERN = r"[ \t\n\x0b\f\r]*"
_NUMBER_PATTERN = rf"(?i)^{_WHITESPACE_PATTERN}([+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?[fd]?|nan|infinity|inf)){_WHITESPACE_PATTERN}$"
_HEX_FLOAT_PATTERN = rf"(?i)^{_WHITESPACE_PATTERN}([+-]?)0x([\da-f]*)\.?([\da-f]*)p([+-]?\d+)[fd]?{_WHITESPACE_PATTERN}$"


def to_utc(timestamp: str) -> str:
    """Build SQL that converts a timestamp to naive UTC, regardless of the connection time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def truncate_to_month(timestamp: str) -> str:
    """Build SQL that truncates a UTC timestamp to the first day of its month."""
    return f"CAST(date_trunc('month', {timestamp}) AS DATE)"


def parse_double(text_expr: str) -> str:
    """Build SQL that parses user-entered text as a double. Values that overflow become infinite."""
    normalised = f"replace({text_expr}, ',', '.')"
    number = rf"regexp_replace(regexp_extract({normalised}, '{_NUMBER_PATTERN}', 1), '([\d.])[fdFD]$', '\1')"
    overflow = (
        f"CASE WHEN {number} LIKE '-%' THEN '-inf' WHEN {number} <> '' THEN 'inf' END"
    )
    sign, integer_part, fraction, exponent = (
        f"regexp_extract({normalised}, '{_HEX_FLOAT_PATTERN}', {group})"
        for group in (1, 2, 3, 4)
    )
    hexadecimal = f"""CASE WHEN {text_expr} ILIKE '%0x%' THEN
        CAST({sign} || '1' AS DOUBLE) * TRY_CAST('0x' || {integer_part} || {fraction} AS UBIGINT)
        * pow(2, TRY_CAST({exponent} AS INTEGER) - 4 * length({fraction})) END"""
    return f"coalesce(TRY_CAST({number} AS DOUBLE), CAST({overflow} AS DOUBLE), {hexadecimal})"


def unpivot_measures(source: str, *id_columns: str) -> str:
    """Build SQL that unpivots the measures into (`measure`, `amount`) rows, including nulls."""
    columns = "".join(f"{name}, " for name in id_columns)
    measure_literals = ", ".join(f"'{name}'" for name in MEASURE_NAMES)
    return f"""(
        SELECT {columns}unnest([{measure_literals}]) AS measure, unnest([{MEASURE_LIST}]) AS amount
        FROM {source})"""


def score_with_staged_models(source: str, condition: str) -> str:
    """Build SQL that scores each source row with each staged model matching `condition`.

    Adds `model_name`, `point`, `gaps` (squared distances to the centroids), `cluster` and `cost`.
    """
    when_clauses = " ".join(f"WHEN '{name}' THEN s.{name}" for name in MEASURE_NAMES)
    return f"""(
        SELECT *, CAST(list_position(gaps, list_min(gaps)) - 1 AS INTEGER) AS cluster,
               list_min(gaps) AS cost
        FROM (
            SELECT *, list_transform(centres, lambda c: list_sum(
                list_transform(c, lambda v, i: (point[i] - v) * (point[i] - v)))) AS gaps
            FROM (
                SELECT s.*, m.model_name, m.centres, list_transform(m.inputs, lambda i:
                    (coalesce(CASE i.measure {when_clauses} END, i.fill) - i.shift) / i.scale) AS point
                FROM {source} s JOIN saved_models m ON m.kind = 'staged' AND {condition})))"""


def scored(source: str, model_name: str) -> str:
    """Build the `score_with_staged_models` query for a single model."""
    return score_with_staged_models(source, f"m.model_name = '{model_name}'")


def score_with_bare_models(condition: str) -> str:
    """Build SQL that scores each valid vector with each bare model matching `condition`.

    The query returns `id`, `model_name` and `cluster`.
    """
    return f"""(
        SELECT id, model_name, CAST(list_position(gaps, list_min(gaps)) - 1 AS INTEGER) AS cluster
        FROM (
            SELECT id, model_name, list_transform(centres, lambda c: CASE WHEN metric = 'cosine'
                THEN -list_sum(list_transform(c, lambda v, i: features[i] * v))
                     / sqrt(list_sum(list_transform(c, lambda v: v * v)))
                ELSE list_sum(list_transform(c, lambda v, i: (features[i] - v) * (features[i] - v)))
                END) AS gaps
            FROM product_vectors JOIN saved_models m ON m.kind = 'bare' AND {condition}
            WHERE len(features) = len(centres[1])
              AND len(list_filter(features, lambda x: isfinite(x))) = len(features)
              AND (metric <> 'cosine' OR len(list_filter(features, lambda x: x <> 0)) > 0)))"""


def new_history_rows(assignments: str, processed_at: str = RUN_TIME) -> str:
    """Build SQL for the history rows appended by publishing `assignments` at `processed_at`."""
    return f"""(
        SELECT id, cluster, {processed_at} AS processed_at FROM {assignments}
        WHERE id NOT IN (SELECT id FROM {HISTORY} WHERE processed_at = {processed_at}))"""


ONLY_RAW_MEASURES = ", ".join(
    name if name in RAW_MEASURE_NAMES else f"NULL::DOUBLE AS {name}"
    for name in MEASURE_NAMES
)
RAW = f"(SELECT id, name, {ONLY_RAW_MEASURES} FROM raw_products)"
VALID_RAW = f"(SELECT id, {MEASURE_LIST} FROM {RAW} WHERE {IS_VALID})"

DELIVERIES = f"""(
    SELECT edit_id, id, brand, category,
           {", ".join(f"{parse_double(f'e.{name}')} AS {name}" for name in MEASURE_NAMES)},
           {to_utc("e.edited_at")} AS edited_at, {to_utc("e.received_at")} AS received_at
    FROM product_edits e)"""
EDITS = f"(SELECT DISTINCT ON (edit_id) * FROM {DELIVERIES})"
VALID_EDITS = f"(SELECT * FROM {EDITS} WHERE {IS_VALID})"
LATEST_EDITS = f"""(
    SELECT * FROM {VALID_EDITS} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY edited_at DESC, edit_id DESC) = 1)"""

HISTORY = f"(SELECT id, cluster, {to_utc('h.processed_at')} AS processed_at FROM prediction_history h)"
STEPS = f"""(
    SELECT *, lag(cluster) OVER (PARTITION BY id ORDER BY processed_at) AS previous
    FROM {HISTORY})"""
PUBLISHABLE = """(
    SELECT id, min(prediction) AS cluster FROM pending_predictions WHERE id IS NOT NULL
    GROUP BY id HAVING count(DISTINCT prediction) = 1)"""

SCORED_FEATURES = scored("product_features", "kmeans_model")
FAST_SCORED_FEATURES = scored("product_features", "kmeans_model_fast")
FAST_SCORED_RAW = scored(VALID_RAW, "kmeans_model_fast")
