"""Change data capture (CDC), including deletes, from full snapshots identified by ``run_ts``.

Comparisons are exact and null-safe: null equals null and differs from ``''``. Rows are first deduplicated to
one per key and run, so window partitions stay small even for a heavily skewed key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histore.operators.runs import build_adjacent_runs
from histore.operators.temporal import get_max_per_key, over


def get_max_states(
    snapshots_df: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one ``state`` struct of the value columns per key and run, keeping the maximum when rows conflict."""
    deduped_df = get_max_per_key(
        snapshots_df.selectExpr(*key, "run_ts", *value_cols),
        [*key, "run_ts"],
        value_cols,
    )
    return deduped_df.selectExpr(
        *key, "run_ts", f"struct({', '.join(value_cols)}) AS state"
    )


def get_nonconflicting_states(
    snapshots_df: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Like `get_max_states`, but treat a key with conflicting rows as absent from that run."""
    states_df = snapshots_df.selectExpr(
        *key, "run_ts", f"struct({', '.join(value_cols)}) AS state"
    )
    min_max_df = states_df.groupBy(*key, "run_ts").agg(
        F.expr("max(state) AS state"), F.expr("min(state) AS least")
    )
    return min_max_df.filter("state <=> least").drop("least")


def with_adjacent_states(
    states_df: DataFrame, key: Sequence[str], runs: Sequence[datetime]
) -> DataFrame:
    """Add ``before`` (previous run's state, null if absent), ``next_run`` and ``vanishes`` (absent from next run)."""
    window_sql = over(key, "run_ts")
    return states_df.join(
        F.broadcast(build_adjacent_runs(states_df.sparkSession, runs)), "run_ts"
    ).selectExpr(
        *key,
        "run_ts",
        "state",
        f"IF(lag(run_ts) {window_sql} = previous_run, lag(state) {window_sql}, NULL) AS before",
        "next_run",
        f"lead(run_ts) {window_sql} IS DISTINCT FROM next_run AS vanishes",
    )


def build_change_log(
    snapshots_df: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
    runs: Sequence[datetime],
) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive runs, with ``changed_columns``."""
    changed_cols_sql = ", ".join(
        f"IF(state.{column} <=> before.{column}, NULL, '{column}')"
        for column in value_cols
    )
    upsert_action_sql = "CASE WHEN before IS NULL THEN 'insert' WHEN NOT state <=> before THEN 'update' END"
    events_sql = (
        f"stack(2, run_ts, {upsert_action_sql}, IF(before IS NULL, NULL, concat_ws(',', {changed_cols_sql})),"
        " next_run, IF(vanishes, 'delete', NULL), NULL) AS (run_ts, action, changed_columns)"
    )
    states_df = with_adjacent_states(
        get_max_states(snapshots_df, key, value_cols), key, runs
    )
    return (
        states_df.filter("vanishes OR NOT state <=> before")
        .selectExpr(*key, events_sql)
        .filter("action IS NOT NULL")
    )


def build_version_history(
    snapshots_df: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
    runs: Sequence[datetime],
) -> DataFrame:
    """Return one version per interval of consecutive runs in which a key is present and unchanged.

    ``valid_to`` is the first run after the interval and ``end_reason`` says why it ended; both are null while open.
    """
    states_df = with_adjacent_states(
        get_max_states(snapshots_df, key, value_cols), key, runs
    )
    # Only rows that start an interval or precede a gap are needed, and an interval has at most one of each.
    boundaries_df = states_df.selectExpr("*", "NOT state <=> before AS opens").filter(
        "opens OR vanishes"
    )
    next_boundary_sql = (
        f"lead(struct(opens, run_ts, next_run)) {over(key, 'run_ts')} AS following"
    )
    return (
        boundaries_df.selectExpr("*", next_boundary_sql)
        .filter("opens")
        .selectExpr(
            *key,
            "state.*",
            "run_ts AS valid_from",
            "CASE WHEN vanishes THEN next_run WHEN following.opens THEN following.run_ts"
            " ELSE following.next_run END AS valid_to",
            "CASE WHEN vanishes OR NOT following.opens THEN 'deleted'"
            " WHEN following.opens THEN 'changed' END AS end_reason",
        )
    )
