"""Timestamp and UTC date helpers that are independent of the session and system time zones."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)


def run_time(at: datetime | None = None) -> datetime:
    """Convert `at` to UTC, treating naive values as UTC. Defaults to now, truncated to seconds."""
    if at is None:
        return datetime.now(UTC).replace(microsecond=0)
    return at.replace(tzinfo=UTC) if at.tzinfo is None else at.astimezone(UTC)


def to_micros(at: datetime) -> int:
    """Return microseconds since the Unix epoch, matching Spark's `unix_micros`."""
    return (run_time(at) - _EPOCH) // _MICROSECOND


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return _EPOCH + micros * _MICROSECOND


def format_run_label(at: datetime) -> str:
    """Format a run timestamp as a path-safe string that sorts chronologically."""
    return run_time(at).strftime("%Y%m%dT%H%M%S.%fZ")


def instant(at: datetime) -> str:
    """Return SQL for a constant timestamp."""
    return f"timestamp_micros({to_micros(at)}L)"


def utc_day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_month(timestamp: str) -> str:
    """Return SQL for the first day of a timestamp's UTC month."""
    return f"trunc({utc_day(timestamp)}, 'month')"


def exceeds_time_gap(end_ts: str, start_ts: str, gap: timedelta) -> str:
    """Return a predicate that `end_ts` is more than `gap` after `start_ts`."""
    return f"(unix_micros({end_ts}) - unix_micros({start_ts}) > {gap // _MICROSECOND}L)"


def count_earlier(
    timestamp: str, sorted_times: Sequence[datetime], offset: int = 0
) -> str:
    """Return SQL that counts the `sorted_times` strictly before `timestamp`.

    Uses binary search, so `sorted_times` must be in ascending order.
    """
    if not sorted_times:
        return str(offset)
    mid = len(sorted_times) // 2
    left_expr = count_earlier(timestamp, sorted_times[:mid], offset)
    right_expr = count_earlier(timestamp, sorted_times[mid + 1 :], offset + mid + 1)
    return f"if({timestamp} <= {instant(sorted_times[mid])}, {left_expr}, {right_expr})"
