"""Helpers for formatting Spark SQL identifiers and literals."""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(value: float) -> str:
    """Return a SQL double literal that preserves the full precision of `value`."""
    text = repr(float(value))
    return f"{text}D" if text[-1].isdigit() else f"double('{text}')"


def lookup_by_index(values: Iterable[float], index: str) -> str:
    """Return SQL for a zero-based constant array lookup, avoiding a join for per-cluster values."""
    return f"array({', '.join(map(double_literal, values))})[{index}]"
