"""Build and return a single table from a snapshot archive.

Stored tables are loaded into a temporary warehouse along with their upstream dependencies. This makes these
functions the quickest way to inspect a model or to compare it with a warehouse being migrated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from histore.functions.times import format_timestamp
from histore.models import dimensions
from histore.models.raw_vault import (
    HUB_CUSTOMER,
    HUB_PRODUCT,
    SAT_LINE_MEASURES,
    SAT_ORDER_CORE,
)
from histore.models.staging import stage_contact_feed
from histore.models.virtual import VirtualVault
from histore.plans.backfill import backfill_and_load, rebuild


def stg_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all customer rows with business column names, a hash key and two hashdiffs."""
    return VirtualVault(spark, source_dir).stg_customer


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all order rows with business column names, hub and link keys, and a hashdiff."""
    return VirtualVault(spark, source_dir).stg_orders


def stg_lineitem(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all line item rows with business column names, hub and link keys, and a hashdiff."""
    return VirtualVault(spark, source_dir).stg_lineitem


def hub_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per customer key, with the run in which it first appeared."""
    return _build_and_read_table(spark, source_dir, "hub_customer")


def hub_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per order key, with the run in which it first appeared."""
    return _build_and_read_table(spark, source_dir, "hub_order")


def hub_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per product key, with the run in which it first appeared."""
    return _build_and_read_table(spark, source_dir, "hub_product")


def hub_product_keep_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the product hub without deduplication: one row per line item in the product's first run."""
    staged_df = VirtualVault(spark, source_dir).stg_lineitem
    return HUB_PRODUCT.new_rows(staged_df, dedup=False).select(*HUB_PRODUCT.columns)


def hub_customer_multi_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer hub from customers, orders and the contact feed, so that no link row is orphaned."""
    vault = VirtualVault(spark, source_dir)
    feed_df = stage_contact_feed(vault.archive.table("contact_feed"))
    return HUB_CUSTOMER.new_rows_from(
        [vault.stg_customer, vault.stg_orders, feed_df]
    ).select(*HUB_CUSTOMER.columns)


def lnk_order_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct order-customer pairs across all runs."""
    return _build_and_read_table(spark, source_dir, "lnk_order_customer")


def lnk_order_lineitem(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct line items across all runs, with their order and product."""
    return _build_and_read_table(spark, source_dir, "lnk_order_lineitem")


def sat_customer_core(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per change to a customer's name or market segment."""
    return _build_and_read_table(spark, source_dir, "sat_customer_core")


def sat_customer_contact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per change to a customer's phone, balance or address."""
    return _build_and_read_table(spark, source_dir, "sat_customer_contact")


def sat_order_core(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per order change that passed its run's date watermark filter."""
    return _build_and_read_table(spark, source_dir, "sat_order_core")


def sat_order_lookback(
    spark: SparkSession, source_dir: str, lookback_days: int = 30
) -> DataFrame:
    """Build the order satellite with a lookback window to capture late-arriving orders and recent corrections."""
    satellite = SAT_ORDER_CORE.with_lookback(lookback_days)
    return satellite.new_rows(VirtualVault(spark, source_dir).stg_orders).select(
        *satellite.columns
    )


def sat_order_lineitem_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per change to a line item's amounts or dates that passed its run's date watermark filter."""
    return _build_and_read_table(spark, source_dir, "sat_order_lineitem_measures")


def sat_lineitem_full_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the line satellite without a date watermark, capturing every change in the retained snapshots."""
    satellite = SAT_LINE_MEASURES.with_lookback(None)
    return satellite.new_rows(VirtualVault(spark, source_dir).stg_lineitem).select(
        *satellite.columns
    )


def bv_customer_master_sat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customers' segment, VIP flag and manager from the master list, with defaults for unmatched customers."""
    return _build_and_read_table(spark, source_dir, "bv_customer_master_sat")


def eff_sat_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the half-open validity interval of each order version's status, with ``effective_to`` as a string."""
    return _build_and_read_table(spark, source_dir, "eff_sat_order_status").withColumn(
        "effective_to", format_timestamp("effective_to")
    )


def pit_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the load timestamps of the three satellite versions in effect at each customer change."""
    return _build_and_read_table(spark, source_dir, "pit_customer")


def pit_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the start of the status interval in effect at each order change."""
    return _build_and_read_table(spark, source_dir, "pit_order")


def pit_order_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the timestamp at which each order-customer pair was first seen."""
    return _build_and_read_table(spark, source_dir, "pit_order_customer")


def bridge_customer_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the bridge from customers to products via line items, so that queries avoid joining both links."""
    return rebuild(spark, source_dir, "bridge_customer_product").read(
        "bridge_customer_product"
    )


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product with its minimum, maximum and average price over the latest version of its line items."""
    return rebuild(spark, source_dir, "dim_product").read("dim_product")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the date dimension over the stored order dates, with Sunday as day 0 and only Saturday as weekend."""
    return rebuild(spark, source_dir, "dim_date").read("dim_date")


def dim_date_iso(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the date dimension with Monday as day 1, and Saturday and Sunday as weekend."""
    return dimensions.build_calendar(
        VirtualVault(spark, source_dir).sat_order_core, iso_weeks=True
    )


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer dimension, with one version per customer and change date."""
    return _build_and_read_table(spark, source_dir, "dim_customer")


def fct_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the sales fact table from the fully loaded vault, with ``valid_to`` as a string."""
    return (
        rebuild(spark, source_dir, "fct_sales")
        .read("fct_sales")
        .withColumn("valid_to", format_timestamp("valid_to"))
    )


def fct_sales_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sales fact table as merged run by run: older rows retain their original customer keys."""
    return _build_and_read_table(spark, source_dir, "fct_sales").withColumn(
        "valid_to", format_timestamp("valid_to")
    )


def _build_and_read_table(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    return backfill_and_load(spark, source_dir, table_name).read(table_name)
