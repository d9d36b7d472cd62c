"""Load submitted master CSV files into a typed table and quarantine invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histore.functions.amounts import coalesce_to_zero
from histore.operators.joins import union_all
from histore.plans.backfill import NO_RUN
from histore.plans.catalog import SEED
from histore.plans.load import load_warehouse, get_pending_runs
from histore.plans.warehouse import Warehouse
from histore.session import checkpoint, create_work_dir
from histore.sources.master_csv import FIELD_TYPES, parse_master_lines
from histore.sources.schemas import read_source
from histore.sources.snapshots import Archive
from histore.sources.tables import Table
from histore.sources.text_lines import read_submitted_files, write_submitted_files


def load_seed(parsed_df: DataFrame, warehouse: Warehouse) -> tuple[Table, Table]:
    """Overwrite ``seed/master_list`` with the valid lines and ``seed/master_rejects`` with the invalid ones."""
    checkpointed_df = checkpoint(parsed_df)
    master_table = warehouse.master_list
    rejects_table = warehouse.table("master_rejects", SEED)
    rejects_table.replace(
        checkpointed_df.filter("problem IS NOT NULL").drop(*FIELD_TYPES)
    )
    master_table.replace(
        checkpointed_df.filter("problem IS NULL").drop("line_text", "problem")
    )
    return master_table, rejects_table


def seed_master_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restore the submitted files from archived lines, load them, and return each line's validation result."""
    tables = _seed_from_archive(Warehouse.temporary(spark), source_dir)
    return union_all(table.read() for table in tables).select(
        "file_id", "line_no", *FIELD_TYPES, "problem"
    )


def seeded_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seed the master list once, load all runs against it, and return current sales totals per customer version."""
    archive = Archive(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    _seed_from_archive(warehouse, source_dir)
    runs = get_pending_runs(archive, warehouse) or [NO_RUN]
    for batch in filter(None, (runs[:-1], runs[-1:])):
        load_warehouse(archive, warehouse, batch)
    sales_df = warehouse.read("fct_sales").filter("is_current")
    totals_df = sales_df.groupBy("customer_key").agg(
        F.expr("count(*) AS lines"), F.expr("sum(net_amount) AS net")
    )
    return (
        warehouse.read("dim_customer")
        .join(totals_df, "customer_key", "left")
        .select(
            "h_customer_pk",
            "valid_from",
            "is_current",
            "customer_name",
            "business_segment",
            "vip_flag",
            "manager_id",
            coalesce_to_zero(F.col("lines"), "bigint").alias("line_count"),
            coalesce_to_zero(F.col("net")).alias("net_amount"),
        )
    )


def _seed_from_archive(warehouse: Warehouse, source_dir: str) -> tuple[Table, Table]:
    spark = warehouse.spark
    csv_dir = f"{create_work_dir(spark, 'submissions')}/csv"
    write_submitted_files(read_source(spark, source_dir, "master_csv_lines"), csv_dir)
    return load_seed(
        parse_master_lines(read_submitted_files(spark, csv_dir)), warehouse
    )
