"""Helpers for comparing Spark results with reference SQL and with each other."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from histore.statements import build_statement


def run_sql(archive_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over an archive's tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(archive_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def to_multiset(rows) -> Counter:
    """Return rows as a multiset for order-independent comparison, rounding doubles to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_matches_sql(result: DataFrame, name: str, archive_dir: str) -> None:
    expected_columns, expected_rows = run_sql(archive_dir, build_statement(name))
    assert (
        expected_rows
    ), f"The statement {name} gives no rows here, so the comparison would prove nothing"
    assert result.columns == expected_columns
    assert to_multiset(result) == to_multiset(expected_rows)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
