"""Profiling statistics for a feature snapshot. Measures are assumed to be finite or null."""

from collections.abc import Iterable, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from larder.frames import unpivot_fields, create_local_df
from larder.functions.text import double_literal, quoted
from larder.schema import MEASURE_NAMES

_SELECTION_BINS = 1_024
_SUMMARY_AGGREGATES = {
    "known": "count",
    "lowest": "min",
    "highest": "max",
    "mean": "avg",
    "stddev": "stddev",
}


class RankQuery(NamedTuple):
    """A query for a column's `rank`-th smallest value (1-based) within [`lowest`, `highest`]."""

    column: str
    lowest: float
    highest: float
    rank: int


def summarize(
    df: DataFrame, columns: Sequence[str] = MEASURE_NAMES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute summary statistics per group and `measure`.

    These are `products` (rows), `known` (non-null values), `lowest`, `highest`, `mean`, `stddev`.
    """
    aggregates, fields = ["count(*) AS products"], {}
    for i, name in enumerate(columns):
        stat_exprs = (
            f"{function}({quoted(name)}) AS {alias}"
            for alias, function in _SUMMARY_AGGREGATES.items()
        )
        aggregates.append(f"struct({', '.join(stat_exprs)}) AS figures{i}")
        fields[name] = f"figures{i}.*"
    wide = df.groupBy(*by).agg(*map(expr, aggregates))
    return unpivot_fields(wide, [*by, "products"], "measure", fields)


def profile(features: DataFrame, columns: Sequence[str] = MEASURE_NAMES) -> DataFrame:
    """Compute null counts and descriptive statistics per `measure`.

    These are `known`, `missing`, `lowest`, `highest`, `mean`, `stddev` and the exact `median`.
    """
    summary = summarize(features, columns).collect()
    median_queries = {
        row.measure: [
            RankQuery(row.measure, row.lowest, row.highest, rank)
            for rank in ((row.known + 1) // 2, row.known // 2 + 1)
        ]
        for row in summary
        if row.known
    }
    values = find_values_at_ranks(
        features, (query for pair in median_queries.values() for query in pair)
    )
    medians = {
        name: (values[low] + values[high]) / 2
        for name, (low, high) in median_queries.items()
    }
    rows = [
        (
            measure,
            non_null_count,
            row_count - non_null_count,
            min_value,
            max_value,
            mean,
            stddev,
            medians.get(measure),
        )
        for row_count, measure, non_null_count, min_value, max_value, mean, stddev in summary
    ]
    schema = (
        "measure string, known bigint, missing bigint, lowest double, highest double, "
        "mean double, stddev double, median double"
    )
    return create_local_df(features.sparkSession, rows, schema)


def find_values_at_ranks(
    df: DataFrame, queries: Iterable[RankQuery], bins: int = _SELECTION_BINS
) -> dict[RankQuery, float]:
    """Compute exact order statistics without sorting.

    Spark's exact percentile collects all distinct values in one task. Instead, each scan builds a
    fixed-size histogram of every unresolved range and narrows it to the bin containing the rank,
    until that bin has a single distinct value. Measures with a few decimals need two scans.
    """
    narrowed = {query: query for query in queries}
    while unresolved := {
        query: current
        for query, current in narrowed.items()
        if current.lowest < current.highest
    }:
        ranges = sorted({current[:3] for current in unresolved.values()})
        histograms = _compute_histograms(df, ranges, bins)
        for query, current in unresolved.items():
            rank = current.rank
            for min_value, max_value, count in histograms[current[:3]]:
                if rank <= count:
                    narrowed[query] = RankQuery(
                        current.column, min_value, max_value, rank
                    )
                    break
                rank -= count
            else:
                raise ValueError(f"{current.column} has no value of rank {query.rank}")
    return {query: current.lowest for query, current in narrowed.items()}


def compute_correlations(
    features: DataFrame, columns: Sequence[str] = MEASURE_NAMES
) -> DataFrame:
    """Compute the Pearson `correlation` of each pair of measures in a single scan.

    Each pair uses only the rows where both measures are non-null, counted as `products`.
    """
    pairs = list(combinations(sorted(columns), 2))
    pair_structs = ", ".join(
        f"struct({quoted(a)} AS a, {quoted(b)} AS b)" for a, b in pairs
    )
    complete_pairs = (
        features.selectExpr(f"posexplode(array({pair_structs})) AS (pair, both)")
        .selectExpr("pair", "both.*")
        .dropna()
    )
    stats = complete_pairs.groupBy("pair").agg(
        expr("count(*) AS products"),
        expr(
            """if(min(a) < max(a) AND min(b) < max(b),
                     try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)), NULL) AS r"""
        ),
    )
    pair_rows = ((i, *pair) for i, pair in enumerate(pairs))
    schema = "pair int, measure_a string, measure_b string"
    all_pairs = create_local_df(features.sparkSession, pair_rows, schema)
    return all_pairs.join(broadcast(stats), "pair", "left").selectExpr(
        "measure_a",
        "measure_b",
        "coalesce(products, 0) AS products",
        "if(abs(r) > 1, sign(r), r) AS correlation",
    )


def _compute_histograms(
    df: DataFrame, ranges: Sequence[tuple[str, float, float]], bins: int
) -> dict[tuple[str, float, float], list[tuple[float, float, int]]]:
    """Return (min, max, count) of each non-empty bin per column and range, in ascending order."""
    bin_structs = []
    for column, min_value, max_value in ranges:
        value = quoted(column)
        low = double_literal(min_value)
        high = double_literal(max_value)
        bin_expr = f"floor(({value} - {low}) / ({high} - {low}) * {bins})"
        in_range = f"{value} >= {low} AND {value} <= {high}"
        bin_structs.append(
            f"if({in_range}, struct({bin_expr} AS bin, {value} AS value), NULL)"
        )
    binned = df.selectExpr(f"posexplode(array({', '.join(bin_structs)}))").filter(
        "col IS NOT NULL"
    )
    counts = binned.groupBy("pos", "col.bin").agg(
        expr("min(col.value)"), expr("max(col.value)"), expr("count(*)")
    )
    histograms = {key: [] for key in ranges}
    for range_index, _, *bin_stats in sorted(counts.collect()):
        histograms[ranges[range_index]].append(tuple(bin_stats))
    return histograms
