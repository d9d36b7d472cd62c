"""Revenue reports by period and customer segment. ``sales`` holds the current rows of the sales fact table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histore.functions.amounts import (
    MONEY_TOTAL_TYPE,
    NET_TOTAL_TYPE,
    coalesce_to_zero,
    total,
)
from histore.functions.times import timestamp_array, year_month
from histore.models.sales import with_customer_version
from histore.models.virtual import VirtualVault
from histore.sources.snapshots import LINES, ORDERS


def rollup(sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Aggregate sales by year, month and business segment, with subtotals per ``depth`` (0 is the grand total)."""
    levels = ("year", "year_month", "business_segment")
    # Pre-aggregate to one row per customer, month and load date, so large customers do not skew the lookup.
    daily_sales = sales.groupBy(
        "h_customer_pk",
        F.expr("CAST(valid_from AS DATE) AS day"),
        F.year("order_date_key").alias("year"),
        year_month("order_date_key").alias("year_month"),
    ).agg(
        F.expr("count(*) AS lines"),
        F.expr("sum(quantity) AS units"),
        F.expr("sum(net_amount) AS net"),
    )
    sales_with_segment = with_customer_version(
        daily_sales, dim_customer, "day", ["business_segment"]
    )
    totals = sales_with_segment.rollup(*levels).agg(
        F.expr(f"{len(levels)} - bit_count(grouping_id()) AS depth"),
        F.expr("sum(lines) AS line_count"),
        F.expr("count(DISTINCT h_customer_pk) AS customer_count"),
        total("units", MONEY_TOTAL_TYPE).alias("quantity"),
        total("net").alias("net_amount"),
    )
    return totals.select(
        "depth", *levels, "line_count", "customer_count", "quantity", "net_amount"
    )


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report net revenue by year, month and business segment, with subtotals and a grand total."""
    return rollup(
        *VirtualVault(spark, source_dir).tables("current_sales", "dim_customer")
    )


def compute_market_shifts(sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Aggregate sales by the customer's market segment at load time (as-was) and today (as-is)."""
    daily_sales = sales.groupBy(
        "h_customer_pk", F.expr("CAST(valid_from AS DATE) AS day")
    ).agg(F.expr("count(*) AS lines"), F.expr("sum(net_amount) AS net"))
    # A customer has at most one version per run, so the array stays small and one join serves both lookups.
    segment_history = dim_customer.groupBy("h_customer_pk").agg(
        F.expr("collect_list(struct(valid_from, market_segment)) AS versions")
    )
    attributed_sales = daily_sales.join(
        segment_history, "h_customer_pk", "left"
    ).selectExpr(
        "array_max(filter(versions, version -> version.valid_from <= day)).market_segment AS market_then",
        "array_max(versions).market_segment AS market_now",
        *daily_sales.columns,
    )
    return attributed_sales.groupBy("market_then", "market_now").agg(
        F.expr("sum(lines) AS line_count"),
        F.expr("count(DISTINCT h_customer_pk) AS customer_count"),
        total("net").alias("net_amount"),
    )


def revenue_as_was_as_is(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how revenue shifts between market segments when attributed to the current customer version."""
    return compute_market_shifts(
        *VirtualVault(spark, source_dir).tables("current_sales", "dim_customer")
    )


def compute_revenue_restatements(
    fct_sales: DataFrame, runs: Sequence[datetime]
) -> DataFrame:
    """Compute monthly revenue as of each run, using all fact versions.

    Each version is added at ``valid_from`` and reversed at ``valid_to``; the running sum is the reported revenue.
    """
    deltas = fct_sales.filter("order_date_key IS NOT NULL").select(
        year_month("order_date_key").alias("year_month"),
        F.expr(
            "stack(2, valid_from, 1, net_amount, valid_to, -1, -net_amount) AS (at, lines, net)"
        ),
    )
    deltas_by_run = deltas.groupBy("year_month", "at").agg(
        F.expr("struct(sum(lines) AS lines, sum(net) AS net) AS change")
    )
    dense_deltas = (
        deltas_by_run.groupBy("year_month")
        .agg(F.expr("map_from_entries(collect_list(struct(at, change))) AS changes"))
        .withColumn("run_ts", F.explode(timestamp_array(runs)))
        .selectExpr("run_ts", "year_month", "changes[run_ts] AS change")
    )
    cumulative_window = Window.partitionBy("year_month").orderBy("run_ts")
    return dense_deltas.select(
        "run_ts",
        "year_month",
        coalesce_to_zero(F.sum("change.lines").over(cumulative_window), "bigint").alias(
            "line_count"
        ),
        coalesce_to_zero(F.sum("change.net").over(cumulative_window)).alias(
            "net_amount"
        ),
        coalesce_to_zero(F.col("change.net")).alias("net_change"),
    )


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly revenue as of each run, and the amount by which it was restated."""
    vault = VirtualVault(spark, source_dir)
    return compute_revenue_restatements(vault.sales, vault.archive.runs(ORDERS, LINES))


def compute_daily_trend(sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Compute revenue per calendar day, with running totals and the value for the same weekday 52 weeks earlier."""
    daily_sales = sales.groupBy(F.col("order_date_key").alias("date_key")).agg(
        F.expr("count(*) AS lines"), F.expr("sum(net_amount) AS net")
    )
    calendar_sales = dim_date.select("date_key").join(daily_sales, "date_key", "left")
    calendar_sales = calendar_sales.select(
        "date_key",
        F.expr("coalesce(lines, 0) AS line_count"),
        coalesce_to_zero(F.col("net")).alias("net_amount"),
    )
    # The calendar is bounded and has one row per day with no gaps, so an unpartitioned window is safe.
    date_window = Window.orderBy("date_key")
    ytd_window = Window.partitionBy(F.year("date_key")).orderBy("date_key")
    return calendar_sales.withColumns(
        {
            "net_7_days": F.sum("net_amount")
            .over(date_window.rowsBetween(-6, 0))
            .cast(NET_TOTAL_TYPE),
            "net_year_to_date": F.sum("net_amount")
            .over(ytd_window)
            .cast(NET_TOTAL_TYPE),
            "net_year_before": F.lag("net_amount", 364).over(date_window),
        }
    )


def daily_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report daily revenue over the whole calendar, with trailing 7-day and year-to-date totals."""
    vault = VirtualVault(spark, source_dir)
    return compute_daily_trend(vault.current_sales, vault.dim_date)
