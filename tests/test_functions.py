"""Tests for the SQL literal and date/time expression builders."""

import math
from datetime import UTC, date, datetime, timedelta

from larder.functions import times
from larder.functions.text import double_literal, quoted, string_literal
from tests.tables import utc


def evaluate(spark, expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


def test_double_literals_round_trip_exactly(spark):
    values = [0.1 + 0.2, -1e-300, 5e-324, 1e308, -3.0, math.inf, -math.inf]
    assert evaluate(spark, map(double_literal, values)) == values


def test_string_literals_and_identifiers_preserve_special_characters(spark):
    text = "it's `a.b` \\n \\ ユ --"
    result = spark.range(1).selectExpr(f"{string_literal(text)} AS {quoted(text)}")
    assert result.first().asDict() == {text: text}


def test_day_and_month_truncation_uses_utc_before_and_after_epoch(spark):
    timestamps = [utc("03-01"), datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)]
    days = (times.utc_day(times.instant(ts)) for ts in timestamps)
    months = (times.utc_month(times.instant(ts)) for ts in timestamps)
    assert evaluate(spark, days) == [date(2025, 3, 1), date(1969, 12, 31)]
    assert evaluate(spark, months) == [date(2025, 3, 1), date(1969, 12, 1)]
    assert [times.from_micros(times.to_micros(ts)) for ts in timestamps] == timestamps


def test_count_earlier_counts_only_strictly_earlier_timestamps(spark):
    runs = [utc(f"0{month}-01") for month in range(1, 6)]
    timestamps = [
        ts + timedelta(microseconds=offset) for ts in runs for offset in (-1, 0, 1)
    ]
    counts = evaluate(
        spark, (times.count_earlier(times.instant(ts), runs) for ts in timestamps)
    )
    assert counts == [sum(run < ts for run in runs) for ts in timestamps]
