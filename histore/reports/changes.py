"""History and change log reports that supplement the vault tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histore.functions.hashing import HashKey, hash_sql, with_hash_keys
from histore.functions.times import OPEN_END, format_timestamp, moment_sql
from histore.models.dimensions import CUSTOMER_ATTRIBUTES, select_customer_histories
from histore.models.keys import CUSTOMER, ORDER, ORDER_CUSTOMER, ORDER_LINE
from histore.models.virtual import VirtualVault
from histore.operators.joins import union_all
from histore.operators.runs import create_run_table
from histore.operators.snapshots import (
    build_change_log,
    get_nonconflicting_states,
    build_version_history,
    with_adjacent_states,
)
from histore.operators.temporal import (
    join_pit_versions,
    drop_consecutive_duplicates,
    get_max_per_key,
    over,
    build_timeline,
    to_intervals,
)
from histore.sources.schemas import BUSINESS_KEYS, get_value_columns
from histore.sources.snapshots import CUSTOMERS, LINES, MASTER, ORDERS, Archive

# Line item columns that are not stored in any satellite.
UNTRACKED_LINE_COLUMNS = (
    "l_suppkey",
    "l_returnflag",
    "l_linestatus",
    "l_shipinstruct",
    "l_shipmode",
    "l_comment",
)


def build_daily_pit(pit_customer: DataFrame, end_date: date) -> DataFrame:
    """Forward-fill each customer's last point-in-time row of a day to every day until the next change."""
    next_change_date_sql = (
        f"CAST(lead(as_of_ts) {over(['hk_customer'], 'as_of_ts')} AS DATE)"
    )
    intervals_df = pit_customer.selectExpr(
        "*",
        "CAST(as_of_ts AS DATE) AS from_day",
        f"coalesce({next_change_date_sql} - 1, {moment_sql(end_date)}) AS to_day",
    )
    return intervals_df.filter("from_day <= to_day").selectExpr(
        "hk_customer",
        "explode(sequence(from_day, to_day)) AS snapshot_date",
        "core_load_ts",
        "contact_load_ts",
        "master_load_ts",
    )


def pit_customer_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's end-of-day satellite versions, so that date lookups can use an equi-join."""
    vault = VirtualVault(spark, source_dir)
    return build_daily_pit(
        vault.pit_customer, vault.archive.last_day(CUSTOMERS, MASTER)
    )


def get_customer_changes(
    core_df: DataFrame,
    contact_df: DataFrame,
    master_df: DataFrame,
    points: DataFrame | None = None,
) -> DataFrame:
    """Return one row per customer change, with the satellites that changed and all resulting attribute values.

    By default, each satellite is read once. For just a few changes, pass their ``pit_customer`` rows as ``points``.
    """
    histories = select_customer_histories(core_df, contact_df, master_df)
    key_cols = ["h_customer_pk"]
    if points is None:
        states_df = build_timeline(histories, key_cols)
    else:
        states_df = join_pit_versions(
            points.withColumnRenamed("hk_customer", *key_cols), histories, key_cols
        )
    changed_sql = ", ".join(
        f"IF({name}.load_ts = as_of_ts, '{name}', NULL)" for name in histories
    )
    return states_df.selectExpr(
        *key_cols,
        "as_of_ts",
        f"concat_ws(',', {changed_sql}) AS changed",
        *CUSTOMER_ATTRIBUTES,
    )


def customer_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's full change history, including intraday changes that the dimension collapses."""
    return get_customer_changes(*VirtualVault(spark, source_dir).customer_satellites)


def find_deleted_keys(staged_df: DataFrame, key: HashKey) -> DataFrame:
    """Return the keys missing from the latest staged run, with the first and last runs in which they appeared."""
    keys_df = staged_df.groupBy(*key.parts).agg(
        F.expr("min(load_ts) AS first_seen_ts"), F.expr("max(load_ts) AS last_seen_ts")
    )
    deleted_df = keys_df.filter(
        F.col("last_seen_ts") < staged_df.selectExpr("max(load_ts)").scalar()
    )
    return deleted_df.selectExpr(
        f"{hash_sql(*key.parts)} AS hash_key", "first_seen_ts", "last_seen_ts"
    )


def vanished_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customer, order and line item keys deleted from the source but still current in the warehouse."""
    vault = VirtualVault(spark, source_dir)
    deleted_keys_by_table = {
        "hub_customer": find_deleted_keys(vault.stg_customer, CUSTOMER),
        "hub_order": find_deleted_keys(vault.stg_orders, ORDER),
        "lnk_order_lineitem": find_deleted_keys(vault.stg_lineitem, ORDER_LINE),
    }
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "*")
        for name, df in deleted_keys_by_table.items()
    )


def build_order_ownership_intervals(stg_orders: DataFrame) -> DataFrame:
    """Return the intervals in which an order belonged to one customer. Conflicts resolve to the highest hash key."""
    orders_df = stg_orders.filter("order_id IS NOT NULL").select(
        "order_id", "customer_id", "h_customer_pk", "load_ts"
    )
    owners_df = get_max_per_key(orders_df, ["order_id", "load_ts"], ["h_customer_pk"])
    owner_changes_df = drop_consecutive_duplicates(
        owners_df, ["order_id"], ["load_ts"], "customer_id"
    ).selectExpr("order_id", "customer_id", "load_ts AS effective_from")
    intervals_df = to_intervals(
        owner_changes_df, ["order_id"], "effective_from", "effective_to", OPEN_END
    )
    return with_hash_keys(intervals_df, ORDER, CUSTOMER, ORDER_CUSTOMER).select(
        "h_order_pk",
        "h_customer_pk",
        "l_order_customer_pk",
        "effective_from",
        "effective_to",
        "is_current",
    )


def eff_order_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order ownership history, including reassignments to a previous customer, which the link cannot show."""
    intervals_df = build_order_ownership_intervals(
        VirtualVault(spark, source_dir).stg_orders
    )
    return intervals_df.withColumn("effective_to", format_timestamp("effective_to"))


def customer_snapshot_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the version history of the customer source, including deletes and reinserts."""
    archive = Archive(spark, source_dir)
    customers_df = archive.table(CUSTOMERS).filter("c_custkey IS NOT NULL")
    return build_version_history(
        customers_df,
        BUSINESS_KEYS[CUSTOMERS],
        get_value_columns(CUSTOMERS),
        archive.runs(CUSTOMERS),
    )


def order_snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive order snapshots."""
    archive = Archive(spark, source_dir)
    orders_df = archive.table(ORDERS).filter("o_orderkey IS NOT NULL")
    change_log_df = build_change_log(
        orders_df,
        BUSINESS_KEYS[ORDERS],
        get_value_columns(ORDERS),
        archive.runs(ORDERS),
    )
    return change_log_df.selectExpr(
        "run_ts", "o_orderkey AS order_id", "action", "changed_columns"
    )


def count_untracked_changes(lines_df: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    """Count the line items compared, changed, and missed by the hashdiff, per run and untracked column."""
    key = BUSINESS_KEYS[LINES]
    value_cols = get_value_columns(LINES)
    same_hashdiff_sql = " AND ".join(
        f"state.{c} <=> before.{c}"
        for c in value_cols
        if c not in UNTRACKED_LINE_COLUMNS
    )
    pairs_df = with_adjacent_states(
        get_nonconflicting_states(lines_df, key, value_cols), key, runs
    ).filter("before IS NOT NULL")
    flags_df = pairs_df.selectExpr(
        "run_ts",
        f"{same_hashdiff_sql} AS unseen",
        *(f"NOT state.{c} <=> before.{c} AS {c}" for c in UNTRACKED_LINE_COLUMNS),
    )
    # Placeholder rows with null flags are not counted, but give zero counts for runs with no comparable line items.
    runs_df = create_run_table(
        lines_df.sparkSession, ["run_ts"], [[run] for run in runs[1:]]
    )
    counts_sql = ", ".join(
        f"named_struct('column_name', '{c}', 'lines_compared', count({c}),"
        f" 'lines_changed', count_if({c}), 'lines_unseen', count_if({c} AND unseen))"
        for c in UNTRACKED_LINE_COLUMNS
    )
    run_counts_df = (
        union_all([flags_df, runs_df])
        .groupBy("run_ts")
        .agg(F.expr(f"array({counts_sql}) AS tallies"))
    )
    return run_counts_df.selectExpr("run_ts", "inline(tallies)")


def untracked_line_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how often untracked line item columns change, and how often no tracked column changes with them."""
    archive = Archive(spark, source_dir)
    return count_untracked_changes(archive.table(LINES), archive.runs(LINES))
