"""Load run metadata and watermark helpers. The metadata grows with the number of runs, not the data volume."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from histore.functions.literals import create_literal_table
from histore.functions.times import moment_sql
from histore.operators.joins import union_all


def collect_run_times(
    dfs: Mapping[str, DataFrame], column: str
) -> dict[str, list[datetime]]:
    """Collect each DataFrame's sorted, distinct run timestamps from ``column`` in a single job."""
    run_times: dict[str, list[datetime]] = {name: [] for name in dfs}
    if dfs:
        tagged_df = union_all(
            df.selectExpr(f"'{name}' AS frame", column) for name, df in dfs.items()
        )
        for name, run_ts in sorted(tagged_df.distinct().collect()):
            run_times[name].append(run_ts)
    return run_times


def get_high_water_mark(
    stored_df: DataFrame | None, column: str
) -> date | datetime | None:
    """Return the maximum stored value of a column.

    The result is a Python value so that filters on it are pushed down to the Parquet scan and skip whole files.
    """
    return (
        None
        if stored_df is None
        else stored_df.selectExpr(f"max({column})").collect()[0][0]
    )


def apply_lookback(watermark: datetime | None, lookback: timedelta) -> datetime | None:
    """Subtract ``lookback`` from the watermark, or return ``None`` if there is no watermark."""
    return None if watermark is None else watermark - lookback


def filter_after(
    df: DataFrame, column: str, watermark: date | datetime | None
) -> DataFrame:
    """Return the rows strictly after the watermark, or all rows if there is no watermark yet."""
    return df if watermark is None else df.filter(f"{column} > {moment_sql(watermark)}")


def filter_at_or_after(
    df: DataFrame, column: str, watermark: date | datetime | None
) -> DataFrame:
    """Return the rows at or after the watermark, or all rows if there is no watermark yet."""
    return (
        df if watermark is None else df.filter(f"{column} >= {moment_sql(watermark)}")
    )


def find_effective_start(
    start_times: Sequence[datetime], as_of: datetime | None
) -> datetime | None:
    """Return the latest of the sorted ``start_times`` at or before ``as_of``, if any."""
    index = 0 if as_of is None else bisect_right(start_times, as_of)
    return start_times[index - 1] if index else None


def create_run_table(
    spark: SparkSession,
    columns: Sequence[str],
    rows: Sequence[Sequence[datetime | None]],
) -> DataFrame:
    """Create a small DataFrame of timestamp columns with a few rows per run."""
    return create_literal_table(spark, dict.fromkeys(columns, "timestamp_ntz"), rows)


def build_adjacent_runs(spark: SparkSession, runs: Sequence[datetime]) -> DataFrame:
    """Build a lookup table mapping each ``run_ts`` to its ``previous_run`` and ``next_run``."""
    rows = list(zip(runs, [None, *runs], [*runs[1:], None]))
    return create_run_table(spark, ("run_ts", "previous_run", "next_run"), rows)
