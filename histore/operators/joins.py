"""Null-safe equi-joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    also: str | None = None,
) -> DataFrame:
    """Join on the ``key`` columns using null-safe equality, keeping only the left side's key columns.

    ``also`` is an additional SQL join condition.

    Adaptive query execution splits a skewed join partition only when both sides come directly from a
    shuffle. With plain equality, a side that was just aggregated by the same key reuses that
    partitioning, which prevents the split. Null-safe equality gives each side its own shuffle.
    """
    right_aliases = {column: f"_right_{column}" for column in key}
    conditions = [f"{column} <=> {alias}" for column, alias in right_aliases.items()]
    if also:
        conditions.append(f"({also})")
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases), F.expr(" AND ".join(conditions)), how
    )
    return (
        joined_df
        if how in ("semi", "anti")
        else joined_df.drop(*right_aliases.values())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
