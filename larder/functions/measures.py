"""SQL expressions for parsing and validating measure values."""

from collections.abc import Iterable

from larder.functions.text import double_literal, quoted, string_literal
from larder.schema import MEASURES, Measure

_DECIMAL = r"(?:\d++[.,]?+\d*+|[.,]\d++)(?:e[+-]?\d++)?"
_HEXADECIMAL = r"0x(?:[\da-f]++[.,]?+[\da-f]*+|[.,][\da-f]++)p[+-]?\d++"
# An ASCII number (dot or comma separator) or infinity, with optional sign and ASCII whitespace.
_NUMBER = rf"(?i)\A\s*+[+-]?(?:(?:{_DECIMAL}|{_HEXADECIMAL})[fd]?|inf|infinity)\s*+\z"
_NOT_A_NUMBER = r"(?i)\A\s*+[+-]?nan\s*+\z"
# Any character except digits and the punctuation that directly precedes them in ASCII: , - . /
_UNUSUAL_CHARACTER = "[^,-9]"


def parse_decimal(text: str) -> str:
    """Return SQL that parses free text as a double, allowing decimal commas; null if invalid.

    Java literals such as `2f` and `0x1p3` are accepted. Spark's cast alone would also ignore
    control characters, so the few values with unusual characters are checked with the full regex.
    """
    return (
        f"CASE WHEN NOT {text} RLIKE r'{_UNUSUAL_CHARACTER}' OR {text} RLIKE r'{_NUMBER}' "
        f"THEN try_cast(replace({text}, ',', '.') AS double) "
        f"WHEN {text} RLIKE r'{_NOT_A_NUMBER}' THEN double('NaN') END"
    )


def strict_cast(column: str, sql_type: str, is_fractional: bool = False) -> str:
    """Return a SQL cast for key columns that fails on malformed values regardless of ANSI mode.

    Set `is_fractional` for fractional source types to also fail on values that would be truncated.
    """
    value = quoted(column)
    cast = f"try_cast({value} AS {sql_type})"
    if is_fractional:
        cast = f"if({value} % 1 = 0, {cast}, NULL)"
    error_prefix = string_literal(
        f"column {column} holds a value that is no {sql_type}: "
    )
    return (
        f"CASE WHEN {value} IS NOT NULL THEN coalesce({cast}, "
        f"raise_error(concat({error_prefix}, string({value})))) END"
    )


def in_bounds(measure: Measure) -> str:
    """Return an inclusive SQL range check: false for NaN and infinities, null for null input."""
    value = quoted(measure.name)
    low = double_literal(measure.low)
    high = double_literal(measure.high)
    return f"({value} >= {low} AND {value} <= {high})"


def is_valid(measures: Iterable[Measure] = MEASURES) -> str:
    """Return a predicate that every measure is null or in bounds. Never evaluates to null."""
    checks = [
        f"({quoted(measure.name)} IS NULL OR {in_bounds(measure)})"
        for measure in measures
    ]
    return f"({' AND '.join(checks)})"


def is_invalid(measures: Iterable[Measure] = MEASURES) -> str:
    """Return the negation of `is_valid` in a form that is not pushed down to the scan.

    Parquet statistics may ignore NaN, so predicate pushdown could skip files whose only invalid
    values are NaN.
    """
    checks = [
        f"isnan({quoted(measure.name)}) OR {in_bounds(measure)} <=> false"
        for measure in measures
    ]
    return f"({' OR '.join(checks)})"


def known_count(columns: Iterable[str]) -> str:
    """Return SQL that counts a row's non-null values across `columns`."""
    return (
        "(" + " + ".join(f"int({quoted(name)} IS NOT NULL)" for name in columns) + ")"
    )


def bin_of(measure: Measure, num_bins: int) -> str:
    """Return SQL for the zero-based, equal-width bin index of an in-bounds value.

    The last bin includes the upper bound.
    """
    value = quoted(measure.name)
    width = (measure.high - measure.low) / num_bins
    bin_index = (
        f"floor(({value} - {double_literal(measure.low)}) / {double_literal(width)})"
    )
    return f"CASE WHEN {value} IS NOT NULL THEN int(least({bin_index}, {num_bins - 1})) END"
