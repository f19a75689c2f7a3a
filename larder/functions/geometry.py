"""Distances between a point, given as one SQL expression per coordinate, and constant centroids."""

import math
from collections.abc import Sequence

from larder.functions.text import double_literal


def impute_and_scale(value: str, fill_value: float, shift: float, scale: float) -> str:
    """Return SQL for `(value - shift) / scale`, imputing null and NaN with `fill_value`.

    The `coalesce` is outermost so that Spark infers a non-nullable result and generates no null
    checks for the many terms that use it.
    """
    scaled = (
        f"(nanvl({value}, NULL) - {double_literal(shift)}) / {double_literal(scale)}"
    )
    return f"coalesce({scaled}, {double_literal((fill_value - shift) / scale)})"


def squared_distance(point: Sequence[str], centroid: Sequence[float | str]) -> str:
    """Return SQL for the squared Euclidean distance to a centroid given as numbers or SQL.

    Subtracting (x - c) * (c - x) is exactly equivalent to adding (x - c) squared. It is faster than
    `pow` and, unlike (x - c) * (x - c), has no common subexpression for Spark to extract into a
    separate method.
    """
    values = (
        value if isinstance(value, str) else double_literal(value) for value in centroid
    )
    terms = (
        f" - ({x} - {c}) * ({c} - {x})" for x, c in zip(point, values, strict=True)
    )
    return f"(0D{''.join(terms)})"


def dot_product(point: Sequence[str], direction: Sequence[float]) -> str:
    """Return SQL for the dot product of a point and a constant vector."""
    terms = (
        f"{x} * {double_literal(c)}" for x, c in zip(point, direction, strict=True)
    )
    return f"({' + '.join(terms)})"


def unit_length(vector: Sequence[float]) -> list[float]:
    """L2-normalize a non-zero vector, rescaling it first so parallel vectors give equal results."""
    max_abs = max(map(abs, vector))
    scaled = [value / max_abs for value in vector]
    norm = math.hypot(*scaled)
    return [value / norm for value in scaled]


def array_and_min(
    values: Sequence[str], array_alias: str, min_alias: str
) -> tuple[str, str]:
    """Return two SQL expressions for a single projection: an array of the values and their minimum.

    Each value is deliberately repeated. Subexpression elimination then evaluates it once in a
    separate method, which keeps every generated method small enough for the JVM to compile.
    """
    values_sql = ", ".join(values)
    min_expr = f"least({values_sql})" if len(values) > 1 else values_sql
    return f"array({values_sql}) AS {array_alias}", f"{min_expr} AS {min_alias}"


def first_position(array: str, value: str) -> str:
    """Return SQL for the zero-based index of a value's first occurrence in an array."""
    return f"(int(array_position({array}, {value})) - 1)"


def is_finite_vector(vector: str, length: int) -> str:
    """Return a null-safe predicate that an array has `length` elements, all finite and non-null."""
    # array_contains returns null instead of false if there is no match and the array has a null.
    return (
        f"coalesce(array_size({vector}) = {length} AND NOT array_contains({vector}, double('NaN')) "
        f"AND {largest_magnitude(vector)} < double('inf'), false)"
    )


def largest_magnitude(vector: str) -> str:
    """Return SQL for the maximum absolute value in an array."""
    return f"greatest(array_max({vector}), -array_min({vector}))"
