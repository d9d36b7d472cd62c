"""Per-run merge actions on the marts, derived from the vault without replaying the merges."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histore.functions.times import OPEN_END_DATE, moment_sql, timestamp_array
from histore.models.dimensions import select_customer_histories
from histore.models.sales import (
    with_customer_key_after,
    with_customer_version,
    with_refresh_runs,
)
from histore.models.virtual import VirtualVault
from histore.operators.temporal import over, build_timeline


def derive_customer_merge_actions(
    core: DataFrame, contact: DataFrame, master: DataFrame
) -> DataFrame:
    """Return the merge action and resulting state for every customer version written by each run."""
    key_columns = ["h_customer_pk"]
    states = build_timeline(
        select_customer_histories(core, contact, master), key_columns
    ).selectExpr(
        *key_columns,
        "as_of_ts",
        "until_ts",
        "CAST(as_of_ts AS DATE) AS valid_from",
        "CAST(until_ts AS DATE) AS next_day",
        f"CAST(lag(as_of_ts) {over(key_columns, 'as_of_ts')} AS DATE) AS previous_day",
        f"collect_list(as_of_ts) {over(key_columns, 'as_of_ts DESC')} AS runs_from_here",
        "core.market_segment",
        "contact.account_balance",
        "master.vip_flag",
    )
    # A state is written by the run that loads it. Unless superseded that day, it is rewritten on every later change.
    writes = states.selectExpr(
        "*",
        "explode(IF(next_day = valid_from, array(as_of_ts), runs_from_here)) AS run_ts",
    )
    return writes.selectExpr(
        "run_ts",
        *key_columns,
        "valid_from",
        "CASE WHEN run_ts = as_of_ts THEN IF(previous_day = valid_from, 'overwrite', 'insert')"
        " WHEN run_ts = until_ts THEN 'close' ELSE 'restate' END AS action",
        f"IF(run_ts = as_of_ts, {moment_sql(OPEN_END_DATE)}, next_day) AS valid_to",
        "run_ts = as_of_ts AS is_current",
        "market_segment",
        "account_balance",
        "vip_flag",
    )


def dim_customer_merge_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report every insert, overwrite, close and restatement in the customer dimension by run."""
    return derive_customer_merge_actions(
        *VirtualVault(spark, source_dir).customer_satellites
    )


def derive_sales_merge_actions(
    versions: DataFrame, pit_customer: DataFrame, runs: Sequence[datetime]
) -> DataFrame:
    """Return one row per fact version for each run that inserts, refreshes or closes it."""
    projected = versions.select(
        "sales_key", "h_customer_pk", "valid_from", "valid_to", "net_amount"
    )
    versions_with_refresh = with_refresh_runs(projected, max(runs, default=None))
    write_runs = F.filter(
        timestamp_array(runs),
        lambda run: run.between(F.col("valid_from"), F.col("refresh_run"))
        | (run == F.col("valid_to")),
    )
    # A closed version retains the customer key from its last refresh.
    writes = versions_with_refresh.withColumn(
        "run_ts", F.explode(write_runs)
    ).withColumn("keyed_at", F.least("run_ts", "refresh_run"))
    return with_customer_key_after(writes, pit_customer, "keyed_at").selectExpr(
        "run_ts",
        "sales_key",
        "valid_from",
        "CASE run_ts WHEN valid_from THEN 'insert' WHEN valid_to THEN 'close' ELSE 'refresh' END AS action",
        "run_ts < valid_to AS is_current",
        "customer_key",
        f"lag(customer_key) {over(['sales_key', 'valid_from'], 'run_ts')} AS previous_customer_key",
        "net_amount",
    )


def fct_sales_merge_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report every insert, close and key refresh in the sales fact table by run."""
    vault = VirtualVault(spark, source_dir)
    return derive_sales_merge_actions(
        *vault.tables("sales", "pit_customer"), vault.archive.runs()
    )


def stale_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report fact versions whose customer key is stale after the merges and would be corrected by a mart refresh."""
    vault = VirtualVault(spark, source_dir)
    versions, pit_customer = vault.tables("sales", "pit_customer")
    projected = versions.select(
        "sales_key", "h_customer_pk", "valid_from", "is_current", "net_amount"
    )
    versions_with_refresh = with_refresh_runs(
        projected, max(vault.archive.runs(), default=None)
    )
    merged = with_customer_key_after(
        versions_with_refresh, pit_customer, "refresh_run"
    ).withColumnRenamed("customer_key", "merged_key")
    return (
        with_customer_version(merged, vault.dim_customer, "valid_from")
        .filter("merged_key IS DISTINCT FROM customer_key")
        .selectExpr(
            "sales_key",
            "valid_from",
            "is_current",
            "net_amount",
            "merged_key",
            "customer_key AS rebuilt_key",
        )
    )
