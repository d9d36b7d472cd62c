"""Date and time helpers. All timestamps are TIMESTAMP_NTZ in UTC, so the session time zone has no effect."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel end values for open-ended intervals.
OPEN_END_DATE = date(9999, 12, 31)
OPEN_END = datetime(9999, 12, 31)


def moment_sql(value: date | datetime | None) -> str:
    """Return the SQL literal for a date or timestamp; ``None`` becomes a null timestamp."""
    if value is None:
        return "CAST(NULL AS TIMESTAMP_NTZ)"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    return f"DATE '{value.isoformat()}'"


def moment(value: date | datetime | None) -> Column:
    """Return a date or timestamp literal. ``F.lit`` would interpret a timestamp in the system time zone."""
    return F.expr(moment_sql(value))


def timestamp_array(values: Iterable[datetime]) -> Column:
    """Return an array literal of timestamps."""
    return F.expr(
        f"CAST(array({', '.join(map(moment_sql, values))}) AS ARRAY<TIMESTAMP_NTZ>)"
    )


def format_timestamp(timestamp: str) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``, for clients such as pandas whose timestamps cannot represent `OPEN_END`."""
    return F.expr(f"substring_index(CAST({timestamp} AS STRING), '.', 1)")


def end_of_day(timestamp: str) -> Column:
    """Return the last microsecond of the timestamp's day."""
    return F.expr(
        f"CAST(CAST({timestamp} AS DATE) + 1 AS TIMESTAMP_NTZ) - INTERVAL 1 MICROSECOND"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``."""
    return F.expr(f"CAST({end} - {start} AS DECIMAL(20, 6))")


def year_month(date_column: str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date_column, "yyyy-MM")
