"""Staging views: one row per source row, with business column names, hash keys and hashdiffs. Not materialized."""

from __future__ import annotations

from pyspark.sql import DataFrame

from histore.functions.hashing import hash_sql
from histore.models.keys import (
    CUSTOMER,
    ORDER,
    ORDER_CUSTOMER,
    ORDER_LINE,
    PRODUCT,
    record_source,
)
from histore.sources.snapshots import CUSTOMERS, LINES, ORDERS

# Payload columns of each satellite, in the order they are concatenated for the hashdiff.
CUSTOMER_CORE = ("customer_name", "market_segment")
CUSTOMER_CONTACT = ("phone", "account_balance", "customer_address")
ORDER_CORE = (
    "order_status",
    "total_price",
    "order_date",
    "order_priority",
    "clerk",
    "ship_priority",
    "order_comment",
)
LINE_MEASURES = (
    "quantity",
    "extended_price",
    "discount",
    "tax",
    "ship_date",
    "commit_date",
    "receipt_date",
)


def stage_customers(source: DataFrame) -> DataFrame:
    """Stage customers with two hashdiffs, because contact data changes far more often than name and segment."""
    return source.selectExpr(
        "c_custkey AS customer_id",
        "c_name AS customer_name",
        "c_address AS customer_address",
        "c_nationkey AS nation_id",
        "c_phone AS phone",
        "c_acctbal AS account_balance",
        "c_mktsegment AS market_segment",
        "c_comment AS customer_comment",
        f"'{record_source('sales', 'CUSTOMER')}' AS record_source",
        CUSTOMER.sql,
        f"{hash_sql(*CUSTOMER_CORE, 'record_source')} AS hd_customer_core",
        f"{hash_sql(*CUSTOMER_CONTACT, 'record_source')} AS hd_customer_contact",
        "run_ts AS load_ts",
    )


def stage_orders(source: DataFrame) -> DataFrame:
    """Stage orders. The hashdiff excludes the customer, because that relationship is tracked in a link."""
    return source.selectExpr(
        "o_orderkey AS order_id",
        "o_custkey AS customer_id",
        "o_orderstatus AS order_status",
        "o_totalprice AS total_price",
        "o_orderdate AS order_date",
        "o_orderpriority AS order_priority",
        "o_clerk AS clerk",
        "o_shippriority AS ship_priority",
        "o_comment AS order_comment",
        f"'{record_source('sales', 'ORDERS')}' AS record_source",
        ORDER.sql,
        CUSTOMER.sql,
        f"{hash_sql(*ORDER_CORE, 'record_source')} AS hashdiff",
        ORDER_CUSTOMER.sql,
        "run_ts AS load_ts",
    )


def stage_lines(source: DataFrame) -> DataFrame:
    """Stage order lines, keyed by order, line number and product. The hashdiff tracks only amounts and dates."""
    return source.selectExpr(
        "l_orderkey AS order_id",
        "l_linenumber AS line_number",
        "l_partkey AS part_id",
        "l_suppkey AS supplier_id",
        "l_quantity AS quantity",
        "l_extendedprice AS extended_price",
        "l_discount AS discount",
        "l_tax AS tax",
        "l_returnflag AS return_flag",
        "l_linestatus AS line_status",
        "l_shipdate AS ship_date",
        "l_commitdate AS commit_date",
        "l_receiptdate AS receipt_date",
        "l_shipinstruct AS ship_instruct",
        "l_shipmode AS ship_mode",
        "l_comment AS line_comment",
        f"'{record_source('sales', 'LINEITEM')}' AS record_source",
        "run_ts AS load_ts",
        ORDER.sql,
        PRODUCT.sql,
        ORDER_LINE.sql,
        f"{hash_sql(*LINE_MEASURES, 'record_source')} AS hashdiff",
    )


def stage_master(source: DataFrame) -> DataFrame:
    """Stage customer master snapshots as is, using the run that first read each one as its ``load_ts``."""
    return source.withColumnRenamed("run_ts", "load_ts")


def stage_contact_feed(source: DataFrame) -> DataFrame:
    """Stage contact change events. Events reach the warehouse when sent, so ``sent_at`` is the load time."""
    return source.selectExpr(
        "change_id",
        "c_custkey AS customer_id",
        "c_phone AS phone",
        "c_acctbal AS account_balance",
        "c_address AS customer_address",
        "changed_at",
        f"'{record_source('feed', 'CONTACT')}' AS record_source",
        CUSTOMER.sql,
        f"{hash_sql(*CUSTOMER_CONTACT, 'record_source')} AS hashdiff",
        "sent_at AS load_ts",
    )


# Maps each staging view to its source table and staging function.
VIEWS = {
    "stg_customer": (CUSTOMERS, stage_customers),
    "stg_orders": (ORDERS, stage_orders),
    "stg_lineitem": (LINES, stage_lines),
}
