"""Product sales and market basket reports. ``sales`` holds the current sales fact rows with ``part_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histore.functions.amounts import (
    MONEY_TOTAL_TYPE,
    NET_TOTAL_TYPE,
    coalesce_to_zero,
    total,
)
from histore.functions.times import year_month
from histore.models.virtual import VirtualVault
from histore.operators.joins import null_safe_join
from histore.operators.pairs import find_cooccurring_pairs
from histore.operators.ranks import with_running_total
from histore.operators.temporal import over
from histore.sources.schemas import read_source
from histore.sources.snapshots import LINES


def rank_top_products(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` products by net revenue, with their share of the monthly total."""
    sales_with_month = sales.withColumn(
        "year_month", year_month("order_date_key")
    ).dropna(subset=["year_month", "part_id"])
    totals = sales_with_month.groupingSets(
        [["year_month", "part_id"], ["year_month"]], "year_month", "part_id"
    ).agg(
        F.expr("count(*) AS line_count"),
        total("quantity", MONEY_TOTAL_TYPE).alias("quantity"),
        total("net_amount").alias("net_amount"),
    )
    # Rank the monthly total first so it is retained by the top-N limit each task applies before the shuffle.
    row_number_sql = f"row_number() {over(['year_month'], 'part_id IS NOT NULL', 'net_amount DESC', 'part_id')}"
    top_rows = totals.selectExpr("*", f"{row_number_sql} AS row").filter(
        f"row <= {top_n + 1}"
    )
    return top_rows.selectExpr(
        "year_month",
        "row - 1 AS place",
        "part_id",
        "line_count",
        "quantity",
        "net_amount",
        f"try_divide(CAST(net_amount AS DOUBLE), first(net_amount) {over(['year_month'], 'row')}) AS month_share",
    ).filter("place > 0")


def top_products_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each month's top ten products by net revenue."""
    return rank_top_products(VirtualVault(spark, source_dir).current_sales)


def assign_abc_classes(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Classify products by cumulative net revenue: A for the first 80%, B for the next 15% and C for the rest."""
    revenue = sales.groupBy("part_id").agg(F.expr("sum(net_amount) AS net"))
    products = null_safe_join(dim_product, revenue, ["part_id"], "left").select(
        "product_key", "part_id", coalesce_to_zero(F.col("net")).alias("net_amount")
    )
    ranked = with_running_total(
        products.selectExpr("*", "-net_amount AS descending"),
        ["descending", "product_key"],
        "net_amount",
    )
    return ranked.selectExpr(
        *products.columns,
        "place",
        f"CAST(total_before + net_amount AS {NET_TOTAL_TYPE}) AS cumulative_net",
        "CASE WHEN net_amount <= 0 OR grand_total <= 0 THEN 'C' WHEN 100 * total_before < 80 * grand_total THEN 'A'"
        " WHEN 100 * total_before < 95 * grand_total THEN 'B' ELSE 'C' END AS abc_class",
    )


def product_abc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each product's ABC class based on cumulative share of net revenue."""
    vault = VirtualVault(spark, source_dir)
    return assign_abc_classes(vault.current_sales, vault.products)


def product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report product pairs that co-occur in at least two orders, with their lift."""
    return find_cooccurring_pairs(
        read_source(spark, source_dir, LINES), "l_orderkey", "l_partkey"
    ).selectExpr(
        "item_a AS part_a",
        "item_b AS part_b",
        "shared AS orders_both",
        "baskets_a AS orders_a",
        "baskets_b AS orders_b",
        "CAST(shared AS DOUBLE) * baskets / (CAST(baskets_a AS DOUBLE) * baskets_b) AS lift",
    )
