"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histore.functions.times import OPEN_END_DATE, moment_sql
from histore.operators.temporal import over


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Check uniqueness: return the keys that occur more than once, with their ``row_count``."""
    return df.groupBy(*key).agg(F.expr("count(*) AS row_count")).filter("row_count > 1")


def null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check for nulls: return the rows in which any of the given columns is null."""
    return df.filter(" OR ".join(f"{column} IS NULL" for column in columns))


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Check referential integrity: return non-null child keys missing from the parent, with their ``row_count``."""
    child_keys_df = (
        child_df.dropna(subset=list(key))
        .groupBy(*key)
        .agg(F.expr("count(*) AS row_count"))
    )
    return child_keys_df.join(parent_df, list(key), "anti")


def count_interval_violations(
    versions_df: DataFrame, key: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return one row counting gaps, overlaps, empty intervals and keys without exactly one open version."""
    intervals_df = versions_df.selectExpr(
        *key,
        start_col,
        end_col,
        f"lead({start_col}) {over(key, start_col, end_col)} AS next_start",
    )
    key_stats_df = intervals_df.groupBy(*key).agg(
        F.expr("count(*) AS versions"),
        F.expr(f"count_if({end_col} < next_start) AS gaps"),
        F.expr(f"count_if({end_col} > next_start) AS overlaps"),
        F.expr(f"count_if({end_col} <= {start_col}) AS empty"),
        F.expr(
            f"count_if(CAST({end_col} AS DATE) = {moment_sql(OPEN_END_DATE)}) AS open"
        ),
    )
    return key_stats_df.selectExpr(
        "coalesce(sum(versions), 0) AS versions",
        "count(*) AS key_count",
        "count_if(versions > 1) AS changed_keys",
        "coalesce(max(versions), 0) AS max_versions",
        "coalesce(sum(gaps), 0) AS gap_count",
        "coalesce(sum(overlaps), 0) AS overlap_count",
        "coalesce(sum(empty), 0) AS empty_intervals",
        "count_if(open <> 1) AS bad_open_keys",
    )
