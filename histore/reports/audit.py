"""Audit reports on the current and point-in-time state of customers and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histore.functions.hashing import HashKey, hash_sql
from histore.functions.times import OPEN_END, moment_sql
from histore.models.dimensions import CUSTOMER_ATTRIBUTES, select_customer_histories
from histore.models.keys import CUSTOMER, ORDER
from histore.models.sales import build_order_states, with_customer_version
from histore.models.virtual import VirtualVault
from histore.operators.asof import asof_join
from histore.operators.temporal import (
    interval_join,
    build_timeline,
    with_versions_as_of,
)
from histore.sources.schemas import read_source


def get_current_customers(
    hub_df: DataFrame, core_df: DataFrame, contact_df: DataFrame, master_df: DataFrame
) -> DataFrame:
    """Return every hub customer with the latest version from each satellite, preserving nulls in that version."""
    latest_df = build_timeline(
        select_customer_histories(core_df, contact_df, master_df), ["h_customer_pk"]
    ).filter("until_ts IS NULL")
    customers_df = hub_df.selectExpr(
        "h_customer_pk", "bk_customer_id AS customer_id", "load_ts AS first_seen_ts"
    )
    return customers_df.join(latest_df, "h_customer_pk", "left").selectExpr(
        *customers_df.columns, *CUSTOMER_ATTRIBUTES, "as_of_ts AS last_change_ts"
    )


def customer_current_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's latest state directly from the hub and its three satellites."""
    vault = VirtualVault(spark, source_dir)
    return get_current_customers(vault.hub_customer, *vault.customer_satellites)


def get_customer_states_as_of(
    requests_df: DataFrame,
    core_df: DataFrame,
    contact_df: DataFrame,
    master_df: DataFrame,
) -> DataFrame:
    """For each request, return the latest version of each satellite loaded by its ``as_of_ts``."""
    keys_df = requests_df.selectExpr(
        "request_id", _request_hash_key_sql(CUSTOMER), "as_of_ts"
    )
    joined_df = with_versions_as_of(
        keys_df,
        select_customer_histories(core_df, contact_df, master_df),
        ["h_customer_pk"],
        "as_of_ts",
    )
    return joined_df.selectExpr(
        "request_id",
        "core.load_ts AS core_load_ts",
        "core.customer_name",
        "core.market_segment",
        "contact.load_ts AS contact_load_ts",
        "contact.phone",
        "contact.account_balance",
        "master.load_ts AS master_load_ts",
        "master.business_segment",
        "master.vip_flag",
    )


def customer_state_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customer's state as of each audit request's timestamp."""
    vault = VirtualVault(spark, source_dir)
    return get_customer_states_as_of(
        vault.archive.table("asof_requests"), *vault.customer_satellites
    )


def get_order_statuses_as_of(
    requests_df: DataFrame, eff_sat_order_status: DataFrame
) -> DataFrame:
    """For each request, return the status interval containing its ``as_of_ts`` (start inclusive, end exclusive)."""
    keys_df = requests_df.selectExpr(
        "request_id", "order_id", "as_of_ts", _request_hash_key_sql(ORDER)
    )
    intervals_df = eff_sat_order_status.selectExpr(
        "h_order_pk",
        "order_status",
        "effective_from",
        f"effective_to = {moment_sql(OPEN_END)} AS is_open",
        "effective_from AS start",
        "effective_to",
    )
    return interval_join(
        keys_df, intervals_df, ["h_order_pk"], "as_of_ts", "start", "effective_to"
    ).drop("h_order_pk")


def order_status_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order's status as of each audit request's timestamp."""
    vault = VirtualVault(spark, source_dir)
    return get_order_statuses_as_of(
        vault.archive.table("asof_requests"), vault.eff_sat_order_status
    )


def get_order_owners_as_of(
    requests_df: DataFrame,
    sat_order_core: DataFrame,
    lnk_order_customer: DataFrame,
    dim_customer: DataFrame,
) -> DataFrame:
    """Return the order version, customer and customer version as of each request, omitting orders not yet known."""
    keys_df = requests_df.selectExpr(
        "request_id", _request_hash_key_sql(ORDER), "as_of_ts"
    )
    states_df = build_order_states(
        sat_order_core, lnk_order_customer, "h_order_pk", ["order_date", "total_price"]
    )
    matched_df = interval_join(
        keys_df, states_df, ["h_order_pk"], "as_of_ts", "as_of_ts", "until_ts", "inner"
    )
    return with_customer_version(
        matched_df, dim_customer, "as_of_ts", ["customer_key", "market_segment"]
    ).select(
        "request_id",
        "order_date",
        "total_price",
        "h_customer_pk",
        "customer_key",
        "market_segment",
    )


def order_owner_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customer who owned the order as of each audit request's timestamp."""
    vault = VirtualVault(spark, source_dir)
    orders_df, customers_df = vault.tables("sat_order_core", "dim_customer")
    return get_order_owners_as_of(
        vault.archive.table("asof_requests"),
        orders_df,
        vault.lnk_order_customer,
        customers_df,
    )


def get_bitemporal_contacts(requests_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """For each request, return the latest effective message (``true``) and the latest also sent by then (``known``)."""
    joined_df = asof_join(
        requests_df.select("request_id", "customer_id", "as_of_ts"),
        feed_df.withColumnRenamed("c_custkey", "customer_id"),
        key=["customer_id"],
        at="as_of_ts",
        probe_id="request_id",
        version=F.struct("changed_at", "change_id", "c_acctbal"),
        clocks={
            "actual": F.col("changed_at"),
            "known": F.greatest("changed_at", "sent_at"),
        },
    )
    return joined_df.selectExpr(
        "request_id",
        "actual.change_id AS true_change_id",
        "actual.c_acctbal AS true_balance",
        "known.change_id AS known_change_id",
        "known.c_acctbal AS known_balance",
    )


def contact_as_of_bitemporal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the actual balance and the known balance as of each audit request's timestamp."""
    return get_bitemporal_contacts(
        read_source(spark, source_dir, "asof_requests"),
        read_source(spark, source_dir, "contact_feed"),
    )


def _request_hash_key_sql(key: HashKey) -> str:
    """Return SQL for a request's hash key. A null business key stays null so it cannot match the null-key hub row."""
    return f"IF({key.parts[0]} IS NULL, NULL, {hash_sql(*key.parts)}) AS {key.name}"
