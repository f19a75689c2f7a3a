"""Data quality reports on the edit log: repaired values, parse failures and rejected records.

Duplicate deliveries are identical in every column, so each report projects only the values it needs
before deduplicating. This keeps names and raw measure strings out of the shuffle.
"""

from enum import IntFlag, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc

from larder.frames import unpivot_fields, create_local_df
from larder.functions.measures import bin_of, in_bounds, is_valid
from larder.functions.times import utc_day, utc_month
from larder.operators.cleaning import conform_schema, filter_valid_rows, parse_measures
from larder.operators.edits import IS_LATE, deduplicate_edits
from larder.operators.keyed import top_n_per_group
from larder.schema import MEASURE_NAMES, MEASURES


class _ParseOutcome(IntFlag):
    """The result of parsing a value: one of the first four flags, optionally `COMMA_REPAIRED`."""

    MISSING = auto()
    UNREADABLE = auto()
    IN_BOUNDS = auto()
    OUT_OF_BOUNDS = auto()
    COMMA_REPAIRED = auto()


def count_parse_outcomes(edits: DataFrame) -> DataFrame:
    """Count edits per `measure` that are `missing`, `unreadable`, `in_bounds` or `out_of_bounds`.

    `comma_repaired` counts the successfully parsed values that contained a decimal comma.
    """
    outcome_exprs = (
        f"""CASE WHEN typed_{measure.name} IS NULL THEN {_ParseOutcome.MISSING}
                 WHEN {measure.name} IS NULL THEN {_ParseOutcome.UNREADABLE}
                 ELSE if({in_bounds(measure)}, {_ParseOutcome.IN_BOUNDS}, {_ParseOutcome.OUT_OF_BOUNDS})
                    | if(contains(typed_{measure.name}, ','), {_ParseOutcome.COMMA_REPAIRED}, 0)
            END AS {measure.name}""" for measure in MEASURES
    )
    deduplicated = (
        _select_raw_and_parsed(edits).selectExpr("edit_id", *outcome_exprs).distinct()
    )
    combination_counts = deduplicated.groupBy(*MEASURE_NAMES).count()
    counts = combination_counts.unpivot(
        "count", list(MEASURE_NAMES), "measure", "outcome"
    )
    schema = "count bigint, measure string, outcome int"
    zero_counts = create_local_df(
        edits.sparkSession, ((0, name, 0) for name in MEASURE_NAMES), schema
    )
    total_exprs = (
        f"sum(if(outcome & {flag} > 0, count, 0)) {flag.name.lower()}"
        for flag in _ParseOutcome
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy("measure")
        .agg(*map(F.expr, total_exprs))
    )


def find_top_unparseable_values(edits: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the most frequent unparseable values per `measure`: `place`, `typed_text`, `edits`."""
    unparseable_exprs = {
        name: f"if({name} IS NULL, typed_{name}, NULL)" for name in MEASURE_NAMES
    }
    parse_failures = _select_raw_and_parsed(edits).filter(
        f"coalesce({', '.join(unparseable_exprs.values())}) IS NOT NULL"
    )
    fields = {name: f"{expr} AS typed_text" for name, expr in unparseable_exprs.items()}
    raw_values = unpivot_fields(parse_failures, ["edit_id"], "measure", fields).filter(
        "typed_text IS NOT NULL"
    )
    counts = (
        raw_values.distinct()
        .groupBy("measure", "typed_text")
        .agg(F.expr("count(*) AS edits"))
    )
    ranked = top_n_per_group(counts, ["measure"], [desc("edits"), "typed_text"], top_n)
    return ranked.select("measure", "place", "typed_text", "edits")


def compute_reject_rates_by_brand(edits: DataFrame) -> DataFrame:
    """Compute `edits`, `products`, `rejected` and `reject_rate` per trimmed, lowercased `brand`."""
    flagged = conform_schema(edits).selectExpr(
        "edit_id",
        "id",
        "nullif(lower(trim(brand)), '') AS brand",
        f"NOT {is_valid()} AS invalid",
    )
    brand_counts = (
        flagged.distinct()
        .groupBy("brand")
        .agg(
            F.expr("count(*) AS edits"),
            F.expr("count(DISTINCT id) AS products"),
            F.expr("count_if(invalid) AS rejected"),
        )
    )
    return brand_counts.selectExpr("*", "rejected / edits AS reject_rate")


def compute_daily_quality(edits: DataFrame) -> DataFrame:
    """Count `edits`, `rejected`, `without_id` and `late` per UTC `edit_day`, batch or streaming."""
    flagged = conform_schema(edits).selectExpr(
        "edit_id",
        f"{utc_day('edited_at')} AS edit_day",
        f"NOT {is_valid()} AS rejected",
        "id IS NULL AS without_id",
        f"{IS_LATE} AS late",
    )
    flag_counts = (
        F.expr(f"count_if({flag}) AS {flag}")
        for flag in ("rejected", "without_id", "late")
    )
    by_day = deduplicate_edits(flagged).groupBy("edit_day")
    return by_day.agg(F.expr("count(*) AS edits"), *flag_counts)


def compute_monthly_drift(
    edits: DataFrame, features: DataFrame, bins: int = 20
) -> DataFrame:
    """Compute the drift of valid edits from the feature snapshot per `month_start` and `measure`.

    `drift` is the total variation distance between the two histograms: 0 for equal shares, 1 for no
    overlap. It is the sum of the positive share differences, so a month's empty bins contribute 0.
    """
    measure_cols = list(MEASURE_NAMES)
    bin_exprs = [f"{bin_of(measure, bins)} AS {measure.name}" for measure in MEASURES]

    def compute_bin_shares(df: DataFrame, *keys: str) -> DataFrame:
        unpivoted = df.unpivot(list(keys), measure_cols, "measure", "bin").filter(
            "bin IS NOT NULL"
        )
        total_expr = f"sum(count) OVER (PARTITION BY {', '.join([*keys, 'measure'])})"
        counts = unpivoted.groupBy(*keys, "measure", "bin").count()
        return counts.selectExpr(
            "*", f"{total_expr} AS known", f"count / {total_expr} AS share"
        )

    month_expr = f"{utc_month('edited_at')} AS month_start"
    binned_edits = (
        filter_valid_rows(conform_schema(edits))
        .selectExpr("edit_id", month_expr, *bin_exprs)
        .distinct()
    )
    # At most one row per measure and bin.
    baseline = compute_bin_shares(features.selectExpr(*bin_exprs)).selectExpr(
        "measure", "bin", "share AS usual"
    )
    baseline_shares = baseline.groupBy("measure").agg(
        F.expr("map_from_entries(collect_list(struct(bin, usual))) AS usual")
    )
    positive_diff_expr = "if(usual IS NULL, NULL, greatest(share - coalesce(try_element_at(usual, bin), 0), 0))"
    return (
        compute_bin_shares(binned_edits, "month_start")
        .join(broadcast(baseline_shares), "measure", "left")
        .groupBy("month_start", "measure")
        .agg(
            F.expr("max(known) AS known"), F.expr(f"sum({positive_diff_expr}) AS drift")
        )
    )


def _select_raw_and_parsed(edits: DataFrame) -> DataFrame:
    """Select `edit_id`, the parsed measures, and each raw string as `typed_<measure>`."""
    raw_exprs = (f"{name} AS typed_{name}" for name in MEASURE_NAMES)
    return parse_measures(edits.selectExpr("edit_id", *MEASURE_NAMES, *raw_exprs))
