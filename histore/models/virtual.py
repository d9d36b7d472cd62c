"""The warehouse as views over a snapshot archive, for queries that need no materialized tables."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from histore.functions.hashing import with_hash_keys
from histore.functions.times import OPEN_END
from histore.models import business_vault, dimensions, raw_vault, sales, staging
from histore.models.keys import PRODUCT
from histore.operators.temporal import to_intervals
from histore.session import run_concurrently
from histore.sources.snapshots import CUSTOMERS, LINES, MASTER, ORDERS, Archive


class VirtualVault:
    """Views of the warehouse tables as of the archive's last run, built with the same functions as the loads.

    Rows keep their business keys alongside the hash keys. Joining on business keys is cheaper, avoids joins
    through link tables, and lets Spark prune any hash column that the query does not use.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.archive = Archive(spark, source_dir)

    def tables(self, *names: str) -> list[DataFrame]:
        """Build the named tables concurrently so that small preliminary jobs, such as computing watermarks, overlap."""
        return run_concurrently(
            self.archive.spark, *(partial(getattr, self, name) for name in names)
        )

    @cached_property
    def stg_customer(self) -> DataFrame:
        return staging.stage_customers(self.archive.table(CUSTOMERS))

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stage_orders(self.archive.table(ORDERS))

    @cached_property
    def stg_lineitem(self) -> DataFrame:
        return staging.stage_lines(self.archive.table(LINES))

    @cached_property
    def hub_customer(self) -> DataFrame:
        return raw_vault.HUB_CUSTOMER.new_rows(self.stg_customer)

    @cached_property
    def hub_order(self) -> DataFrame:
        return raw_vault.HUB_ORDER.new_rows(self.stg_orders)

    @cached_property
    def hub_product(self) -> DataFrame:
        return raw_vault.HUB_PRODUCT.new_rows(self.stg_lineitem)

    @cached_property
    def lnk_order_customer(self) -> DataFrame:
        return raw_vault.LNK_ORDER_CUSTOMER.new_rows(self.stg_orders)

    @cached_property
    def lnk_order_lineitem(self) -> DataFrame:
        return raw_vault.LNK_ORDER_LINEITEM.new_rows(self.stg_lineitem)

    @cached_property
    def order_admission(self) -> str:
        """The SQL predicate that filters staged orders by their run's date watermark."""
        return raw_vault.SAT_ORDER_CORE.admission(self.stg_orders)

    @cached_property
    def line_admission(self) -> str:
        """The SQL predicate that filters staged lines by their run's date watermark."""
        return raw_vault.SAT_LINE_MEASURES.admission(self.stg_lineitem)

    @cached_property
    def sat_order_core(self) -> DataFrame:
        return raw_vault.SAT_ORDER_CORE.changes(
            self.stg_orders.filter(self.order_admission)
        )

    @cached_property
    def admitted_lines(self) -> DataFrame:
        """Staged lines that pass the watermark filter. Cheaper than the line satellite when only keys are needed."""
        return self.stg_lineitem.filter(self.line_admission)

    @cached_property
    def sat_order_lineitem_measures(self) -> DataFrame:
        return raw_vault.SAT_LINE_MEASURES.changes(self.admitted_lines)

    @cached_property
    def customer_satellites(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The core, contact and master satellites."""
        master = staging.stage_master(self.archive.table(MASTER))
        return (
            raw_vault.SAT_CUSTOMER_CORE.new_rows(self.stg_customer),
            raw_vault.SAT_CUSTOMER_CONTACT.new_rows(self.stg_customer),
            business_vault.build_customer_master_versions(self.hub_customer, master),
        )

    @cached_property
    def eff_sat_order_status(self) -> DataFrame:
        """Order status intervals with ``is_current``. Every staged order has a link row, so no link join is needed."""
        versions = self.sat_order_core.selectExpr("*", "load_ts AS effective_from")
        return to_intervals(
            versions,
            ["order_id", "record_source"],
            "effective_from",
            "effective_to",
            OPEN_END,
        )

    @cached_property
    def pit_customer(self) -> DataFrame:
        return business_vault.pit_customer(*self.customer_satellites)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.build_customer_versions(*self.customer_satellites)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.build_calendar(self.sat_order_core)

    @cached_property
    def products(self) -> DataFrame:
        """The product dimension, without price statistics."""
        part_ids = self.admitted_lines.select("part_id").distinct()
        return with_hash_keys(part_ids, PRODUCT, dimensions.PRODUCT_KEY)

    @cached_property
    def sales(self) -> DataFrame:
        """All sales fact versions, with ``order_id`` and ``part_id`` but no surrogate keys."""
        measures, orders = self.tables("sat_order_lineitem_measures", "sat_order_core")
        versions = measures.withColumnsRenamed(
            {"l_order_lineitem_pk": "sales_key", "load_ts": "valid_from"}
        )
        line_keys = [*raw_vault.SAT_LINE_MEASURES.key.parts, "record_source"]
        lines = to_intervals(versions, line_keys, "valid_from", "valid_to", OPEN_END)
        return sales.build_sales_versions(
            lines, orders, self.lnk_order_customer, self.dim_date, "order_id"
        )

    @cached_property
    def current_sales(self) -> DataFrame:
        return self.sales.filter("is_current")
