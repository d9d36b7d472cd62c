"""Temporal operators for history tables with at most one row per key and run.

These histories have few rows per key even when the source data is skewed, so windowing by key is safe.
Use `get_max_per_key` to deduplicate raw rows to this grain. For unbounded histories, such as
message feeds, use `histore.operators.asof`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from histore.functions.times import moment_sql
from histore.operators.joins import null_safe_join, union_all


def over(key: Sequence[str], *order_by: str) -> str:
    """Build a SQL OVER clause partitioned by ``key`` and ordered by ``order_by``."""
    order_clause = f" ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(key)}{order_clause})"


def get_max_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the top row per key, sorting by the ``order_by`` columns descending with nulls last.

    Spark applies a window group limit before and after the shuffle, so each task shuffles only one row
    per key, even for heavily skewed keys.
    """
    row_number_sql = f"row_number() {over(key, *(f'{column} DESC NULLS LAST' for column in order_by))}"
    return (
        df.selectExpr("*", f"{row_number_sql} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def get_latest_per_key(
    history: DataFrame, key: Sequence[str], time_col: str = "load_ts"
) -> DataFrame:
    """Return the latest version of each key."""
    return get_max_per_key(history, key, [time_col])


def drop_consecutive_duplicates(
    history: DataFrame, key: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Keep each key's first row and every row whose ``value_col`` differs from the previous row.

    The comparison is null-safe. Non-consecutive duplicates are retained: A, B, A keeps all three rows.
    """
    window = over(key, *order_by)
    is_duplicate = (
        f"row_number() {window} > 1 AND lag({value_col}) {window} <=> {value_col}"
    )
    return (
        history.selectExpr("*", f"{is_duplicate} AS _repeats")
        .filter("NOT _repeats")
        .drop("_repeats")
    )


def to_intervals(
    history: DataFrame,
    key: Sequence[str],
    start_col: str,
    end_col: str,
    open_end: date | datetime,
) -> DataFrame:
    """End-date each version at the start of the key's next version. The latest gets ``open_end`` and ``is_current``."""
    next_start = f"lead({start_col}) {over(key, start_col)}"
    return history.selectExpr(
        "*",
        f"coalesce({next_start}, {moment_sql(open_end)}) AS {end_col}",
        f"{next_start} IS NULL AS is_current",
    )


def build_timeline(
    histories: Mapping[str, DataFrame], key: Sequence[str], time_col: str = "load_ts"
) -> DataFrame:
    """Merge histories that share a key into a single timeline, using one shuffle and no joins.

    The result has one row per key and timestamp ``as_of_ts`` at which any history changed, valid until
    ``until_ts`` (null for the latest row). Each history becomes a struct column of the same name holding the
    effective version (``time_col`` and all other non-key columns), or null before its first version.
    """
    events = []
    for name, history in histories.items():
        struct_cols = [
            time_col,
            *(column for column in history.columns if column not in (*key, time_col)),
        ]
        events.append(
            history.selectExpr(
                *key,
                f"{time_col} AS as_of_ts",
                f"struct({', '.join(struct_cols)}) AS {name}",
            )
        )
    # The default RANGE frame includes ties, so the forward fill covers all versions with the same timestamp.
    window = over(key, "as_of_ts")
    forward_filled = union_all(events).selectExpr(
        *key,
        "as_of_ts",
        f"lead(as_of_ts) {window} AS until_ts",
        *(f"last({name}, true) {window} AS {name}" for name in histories),
    )
    return forward_filled.filter("until_ts IS DISTINCT FROM as_of_ts")


def join_pit_versions(
    pit: DataFrame, histories: Mapping[str, DataFrame], key: Sequence[str]
) -> DataFrame:
    """Join each history to a point-in-time (PIT) table on ``key`` and ``<name>_load_ts``.

    Produces the same structs as `build_timeline` using equi-joins, which is cheaper when ``pit`` has few rows.
    """
    for name, history in histories.items():
        struct_fields = ", ".join(
            column for column in history.columns if column not in key
        )
        versions = history.selectExpr(
            *key, f"load_ts AS {name}_load_ts", f"struct({struct_fields}) AS {name}"
        )
        pit = pit.join(versions, [*key, f"{name}_load_ts"], "left")
    return pit


def interval_join(
    df: DataFrame,
    intervals: DataFrame,
    key: Sequence[str],
    as_of_sql: str,
    start_col: str,
    end_col: str,
    how: str = "left",
) -> DataFrame:
    """Join rows to intervals on ``key`` where ``start_col <= as_of_sql < end_col``; a null end is open-ended.

    ``as_of_sql`` is a SQL expression over ``df``. The result has both inputs' columns except the interval bounds.
    """
    renamed_intervals = intervals.withColumnsRenamed(
        {start_col: "_start", end_col: "_end"}
    )
    range_condition = f"_start <= {as_of_sql} AND (_end IS NULL OR {as_of_sql} < _end)"
    return null_safe_join(df, renamed_intervals, key, how, also=range_condition).drop(
        "_start", "_end"
    )


def with_versions_as_of(
    df: DataFrame,
    histories: Mapping[str, DataFrame],
    key: Sequence[str],
    as_of_sql: str,
) -> DataFrame:
    """Add one struct column per history with the latest version loaded at or before ``as_of_sql``."""
    return interval_join(
        df, build_timeline(histories, key), key, as_of_sql, "as_of_ts", "until_ts"
    )
