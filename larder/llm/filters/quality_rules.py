"""Quality rules with thresholds calibrated to bound the false rejection rate.

A quarter of the labelled documents is used to propose one threshold per rule. The rest is a holdout
used to find each stratum's smallest slack, a multiplier on all thresholds, for which an exact
binomial bound shows that the false rejection rate is low enough. Slacks are nested, so
fixed-sequence testing from the loosest needs no multiple-testing correction; the Bonferroni
correction is applied across strata. See Angelopoulos et al., "Learn then Test", 2021.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    arrow_udf,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from larder.llm.support.binomial import binomial_critical_value
from larder.llm.support.columns import unique_column_name
from larder.llm.support.joins import join_lookup, join_salted
from larder.llm.support.labels import get_consistent_labels, in_first_fold
from larder.llm.support.staging import checkpoint_to_parquet, staging

# Documents that are too short or too repetitive are rejected regardless of the labels.
BASE_RULE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
# Signals computed from the `with_text_counts` columns. All are non-negative, and higher is worse.
RULES = {
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "capitals": "try_divide(n_upper_words, n_words)",
    "long_words": "try_divide(word_chars, n_words)",
    "short_words": "try_divide(n_words, word_chars)",
}

# Thresholds and slacks are powers of 2 ** (1 / _STEPS_PER_DOUBLING), with exponents up to _MAX_STEP.
_STEPS_PER_DOUBLING = 8
_MAX_STEP = 96
# Cost of rejecting a good document relative to accepting a bad one, when proposing thresholds.
_FALSE_REJECTION_COST = 5


class Calibration(NamedTuple):
    """Thresholds for the selected rules, and holdout results for each stratum.

    `strata` contains `stratum`, `good` (the number of good holdout documents), `allowed` (the most
    false rejections the bound permits), `slack`, and `rejected` (false rejections at that slack).
    The last two are null if no slack satisfies the bound.
    """

    stratum_column: str
    rules: Mapping[str, str]
    limits: Mapping[str, float]
    strata: DataFrame


def calibrate_rules(
    text_counts: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    stratum: str = "lang",
    rules: Mapping[str, str] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> Calibration:
    """Calibrate thresholds on all labelled rows of `with_text_counts`, where label 1 means good.

    With probability `confidence`, simultaneously across strata, the combined rules reject at most a
    fraction `max_false_rejection` of the good documents that pass `BASE_RULE`, provided that the
    labelled documents are a random sample. Strata with too few labels for this get no thresholds.

    Null is treated as a separate stratum. Rows with a missing id, a missing label or conflicting
    labels are excluded, and duplicate rows count once. With no labels, no rule gets a threshold.
    """
    if not (0 < max_false_rejection < 1 and 0.5 <= confidence < 1):
        raise ValueError(
            "max_false_rejection must be in (0, 1) and confidence in [0.5, 1)"
        )
    signals = struct(
        *(_build_signal_column(sql).alias(name) for name, sql in rules.items())
    )
    doc_signals = text_counts.filter(f"NOT ({BASE_RULE})").select(
        "doc_id", col(stratum).cast("string").alias("stratum"), signals.alias("signals")
    )
    with staging(text_counts.sparkSession, "calibration") as store:
        deduplicated = store(doc_signals.distinct())
        labelled = store(
            join_salted(deduplicated, get_consistent_labels(labels, label), "doc_id")
        )
        thresholds = _propose_limits(labelled.filter(in_first_fold(4)), list(rules))
        holdout = labelled.filter(~in_first_fold(4) & (col("label") == 1))
        strata = _calibrate_slack(
            holdout, thresholds, max_false_rejection, 1 - confidence
        )
        return Calibration(
            stratum, rules, thresholds, checkpoint_to_parquet(strata, "strata")
        )


def apply_rules(text_counts: DataFrame, calibration: Calibration) -> DataFrame:
    """Add `base_failed`, `broken_rules` and `kept` to the output of `with_text_counts`.

    A rule is violated when its signal strictly exceeds its threshold times the stratum's slack.
    Strata without thresholds use only `BASE_RULE`, which also rejects null and empty texts. All
    rows, including duplicates, are returned, and existing columns with the output names are
    replaced. An empty input returns an empty result.
    """
    key_col, slack_col = (
        unique_column_name(name, text_counts) for name in ("stratum_key", "slack")
    )
    slack_lookup = calibration.strata.select(
        xxhash64("stratum").alias(key_col), col("slack").alias(slack_col)
    )
    keyed = text_counts.withColumn(
        key_col, xxhash64(col(calibration.stratum_column).cast("string"))
    )
    violations = [
        when(
            _build_signal_column(calibration.rules[name]) / threshold > col(slack_col),
            name,
        )
        for name, threshold in calibration.limits.items()
    ]
    evaluated = join_lookup(keyed, slack_lookup, key_col, "left").withColumns(
        {
            "base_failed": expr(BASE_RULE),
            "broken_rules": array_compact(array(*violations).cast("array<string>")),
        }
    )
    passes_rules = ~col("base_failed") & (size("broken_rules") == 0)
    return evaluated.withColumn("kept", passes_rules).drop(key_col, slack_col)


def _build_signal_column(sql: str) -> Column:
    return coalesce(expr(sql).cast("double"), lit(0.0))


def _grid_value(step: Column) -> Column:
    return F.pow(lit(2.0), step / _STEPS_PER_DOUBLING)


def _grid_step(value: Column, min_step: int) -> Column:
    """Round `value` up to a grid step of at least `min_step`, or `_MAX_STEP + 1` on overflow."""
    clamped = greatest(value, _grid_value(lit(min_step)))
    nearest_step = F.round(log2(clamped) * _STEPS_PER_DOUBLING)
    step = nearest_step + (clamped > _grid_value(nearest_step)).cast("int")
    return least(step, lit(_MAX_STEP + 1)).cast("int")


def _propose_limits(labelled: DataFrame, rule_names: list[str]) -> dict[str, float]:
    """Greedily select rules and thresholds by marginal gain until no rule has a positive gain.

    A redundant rule would only add false rejections. When several thresholds tie for a rule, the
    median one is used.
    """
    thresholds = {}
    while rule_names := [name for name in rule_names if name not in thresholds]:
        gains = _gains_by_limit(labelled, rule_names)
        if gains.max() <= 0:
            break
        best_rule = gains.max(axis=1).argmax()
        best_steps = np.flatnonzero(gains[best_rule] == gains.max()) - _MAX_STEP
        thresholds[rule_names[best_rule]] = threshold = 2.0 ** (
            int(best_steps[len(best_steps) // 2]) / _STEPS_PER_DOUBLING
        )
        labelled = labelled.filter(col("signals")[rule_names[best_rule]] <= threshold)
    return thresholds


def _gains_by_limit(labelled: DataFrame, rule_names: list[str]) -> np.ndarray:
    """Return true rejections minus cost-weighted false rejections for each rule and threshold."""
    steps = array(
        *(_grid_step(col("signals")[name], -_MAX_STEP) for name in rule_names)
    )
    gain = when(col("label") == 0, 1).otherwise(-_FALSE_REJECTION_COST)
    histogram = labelled.select(
        gain.alias("gain"), posexplode(steps).alias("rule", "step")
    )
    gains = np.zeros((len(rule_names), 2 * _MAX_STEP + 2), np.int64)
    for rule, step, total in histogram.groupBy("rule", "step").sum("gain").collect():
        gains[rule, step + _MAX_STEP] = total
    return gains.sum(axis=1, keepdims=True) - gains.cumsum(axis=1)


def _calibrate_slack(
    holdout: DataFrame,
    thresholds: Mapping[str, float],
    max_false_rejection: float,
    alpha: float,
) -> DataFrame:
    """Find each stratum's smallest slack that keeps false rejections within the binomial bound."""
    signal_ratios = [
        col("signals")[name] / threshold for name, threshold in thresholds.items()
    ]
    required_step = _grid_step(array_max(array(lit(0.0), *signal_ratios)), 0)
    histogram = holdout.groupBy("stratum", required_step.alias("step")).count()
    stratum_alpha = alpha / max(holdout.select("stratum").distinct().count(), 1)

    @arrow_udf("long")
    def get_allowed_rejections(totals: pa.Array) -> pa.Array:
        critical_values = {
            total: binomial_critical_value(total, max_false_rejection, stratum_alpha)
            for total in set(totals.to_pylist())
        }
        return pa.array(
            [critical_values[total] for total in totals.to_pylist()], pa.int64()
        )

    stratum_window = Window.partitionBy("stratum")
    good_count = F.sum("count").over(stratum_window)
    passed_count = F.sum("count").over(stratum_window.orderBy("step"))
    candidates = histogram.withColumns(
        {"good": good_count, "rejected": good_count - passed_count}
    )
    candidates = candidates.withColumn("allowed", get_allowed_rejections("good"))
    is_within_bound = (col("rejected") <= col("allowed")) & (col("step") <= _MAX_STEP)
    return candidates.groupBy("stratum", "good", "allowed").agg(
        _grid_value(F.min(when(is_within_bound, col("step")))).alias("slack"),
        F.max(when(is_within_bound, col("rejected"))).alias("rejected"),
    )
