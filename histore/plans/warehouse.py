"""A persisted warehouse, with one directory per layer and one subdirectory per table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from histore.functions.packing import pack_hashes, truncate_hashes, unpack_hashes
from histore.models.sales import with_dimensions, with_order_and_part
from histore.plans.catalog import MODELS, SEED
from histore.session import create_work_dir
from histore.sources.tables import Table


class Warehouse:
    """The warehouse at ``location``, which may be empty. All of its state is persisted in storage."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._tables: dict[str, Table] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse on shared storage, scoped to the lifetime of the application."""
        return cls(spark, create_work_dir(spark, "warehouse"))

    def table(self, name: str, layer: str | None = None) -> Table:
        """Return a table by name. ``layer`` is required only for tables that are not in the catalog."""
        if name not in self._tables:
            path = f"{self.location}/{layer or MODELS[name].layer}/{name}"
            layout = (
                (MODELS[name].partition_by, MODELS[name].hashes, MODELS[name].derived)
                if name in MODELS
                else ()
            )
            self._tables[name] = Table(self.spark, path, *layout)
        return self._tables[name]

    @property
    def master_list(self) -> Table:
        """The seeded master list. Once it exists, loads read it instead of the source's ``customer_master``."""
        return self.table("master_list", SEED)

    @property
    def withdrawals(self) -> Table:
        """The audit table recording the ``run_ts`` of each rolled-back run."""
        return self.table("withdrawn_runs", "audit")

    def withdrawn_runs(self) -> set[datetime]:
        return (
            {row.run_ts for row in self.withdrawals.read().collect()}
            if self.withdrawals.exists
            else set()
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def loaded_through(self, name: str) -> datetime | None:
        """Return a table's watermark: the timestamp of the last run it loaded."""
        watermark = self.table(name).position
        return datetime.fromisoformat(watermark) if watermark else None

    def sales(self) -> DataFrame:
        """Return all row versions of the sales fact table, joined to its three dimensions."""
        joined_df = with_dimensions(
            truncate_hashes(
                pack_hashes(self.read("fct_sales"), "sales_key", "customer_key"),
                "product_key",
            ),
            pack_hashes(self.read("dim_customer"), "customer_key"),
            truncate_hashes(self.read("dim_product"), "product_key"),
            self.read("dim_date"),
        )
        return unpack_hashes(joined_df, "sales_key", "customer_key").selectExpr(
            "sales_key",
            "valid_from",
            "is_current",
            "order_date_key",
            "customer_key",
            "quantity",
            "net_amount",
            "customer_name",
            "business_segment",
            "part_id",
            "max_price",
            "year_month",
        )

    def current_sales(self) -> DataFrame:
        """Return `sales` filtered to the current version of each line item."""
        return self.sales().filter("is_current").drop("is_current")

    def sales_for_reports(self) -> DataFrame:
        """Return current fact rows with their order and part, the sales input that ``reports`` functions expect."""
        current_sales_df = self.read("fct_sales").filter("is_current")
        return with_order_and_part(
            current_sales_df, self.read("lnk_order_lineitem"), self.read("dim_product")
        )
