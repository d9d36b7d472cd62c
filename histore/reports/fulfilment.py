"""Order status, backlog and delivery performance reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histore.functions.amounts import MONEY_TOTAL_TYPE, total
from histore.functions.times import (
    OPEN_END,
    format_timestamp,
    timestamp_array,
    seconds_between,
    year_month,
)
from histore.models.keys import ORDER_LINE
from histore.models.virtual import VirtualVault
from histore.operators.temporal import (
    drop_consecutive_duplicates,
    get_latest_per_key,
    over,
    to_intervals,
)
from histore.sources.snapshots import ORDERS


def build_status_periods(
    sat_order_core: DataFrame, order_key: str = "h_order_pk"
) -> DataFrame:
    """Return the first version of each period of unchanged status, with the period's end and version count."""
    key_columns = [order_key]
    window = over(key_columns, "load_ts")
    numbered = sat_order_core.selectExpr(
        "*", f"count(*) {over(key_columns)} - row_number() {window} + 1 AS remaining"
    )
    period_starts = drop_consecutive_duplicates(
        numbered, key_columns, ["load_ts"], "order_status"
    ).selectExpr(
        "*",
        "load_ts AS effective_from",
        f"remaining - lead(remaining, 1, 0) {window} AS versions",
    )
    return to_intervals(
        period_starts, key_columns, "load_ts", "effective_to", OPEN_END
    ).drop("remaining")


def order_status_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each order's periods of unchanged status, with ``effective_to`` formatted as a string."""
    return build_status_periods(
        VirtualVault(spark, source_dir).sat_order_core, "order_id"
    ).select(
        "h_order_pk",
        "order_status",
        "effective_from",
        format_timestamp("effective_to").alias("effective_to"),
        "versions",
    )


def summarize_status_transitions(
    sat_order_core: DataFrame, order_key: str = "h_order_pk"
) -> DataFrame:
    """Aggregate transition counts and hours spent in the previous status for each pair of statuses."""
    window = over([order_key], "load_ts")
    transitions = drop_consecutive_duplicates(
        sat_order_core, [order_key], ["load_ts"], "order_status"
    ).selectExpr(
        order_key,
        f"lag(order_status) {window} AS from_status",
        "order_status AS to_status",
        f"lag(load_ts) {window} AS entered",
        "load_ts",
    )
    seconds_in_status = seconds_between("entered", "load_ts")
    return (
        transitions.filter("entered IS NOT NULL")
        .groupBy("from_status", "to_status")
        .agg(
            F.expr("count(*) AS transitions"),
            F.count_distinct(F.struct(order_key)).alias("order_count"),
            (F.sum(seconds_in_status).cast("double") / F.count("*") / 3600).alias(
                "mean_stay_hours"
            ),
            (F.max(seconds_in_status).cast("double") / 3600).alias("max_stay_hours"),
        )
    )


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report order status transitions and the time spent in the previous status."""
    return summarize_status_transitions(
        VirtualVault(spark, source_dir).sat_order_core, "order_id"
    )


def compute_backlog(
    sat_order_core: DataFrame, runs: Sequence[datetime], order_key: str = "h_order_pk"
) -> DataFrame:
    """Compute order count and value per run and status, pre-aggregating versions by interval before exploding runs."""
    interval_totals = (
        to_intervals(sat_order_core, [order_key], "load_ts", "until_ts", OPEN_END)
        .groupBy("order_status", "load_ts", "until_ts")
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("sum(total_price) AS price"),
            F.expr("min(order_date) AS oldest"),
        )
    )
    return (
        interval_totals.withColumn("run_ts", F.explode(timestamp_array(runs)))
        .filter("load_ts <= run_ts AND run_ts < until_ts")
        .groupBy("run_ts", "order_status")
        .agg(
            F.expr("sum(orders) AS order_count"),
            total("price", MONEY_TOTAL_TYPE).alias("total_price"),
            F.expr("min(oldest) AS oldest_order_date"),
        )
    )


def order_backlog_by_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the warehouse's order count and total value by status after each run."""
    vault = VirtualVault(spark, source_dir)
    return compute_backlog(vault.sat_order_core, vault.archive.runs(ORDERS), "order_id")


def compute_delivery_metrics(
    measures: DataFrame, line_key: Sequence[str] = (ORDER_LINE.name,)
) -> DataFrame:
    """Compute late deliveries and transit times per ship month from each line's latest version.

    Transit time is a whole number of days, so a monthly histogram gives the exact 90th percentile.
    """
    histogram = (
        get_latest_per_key(measures, line_key)
        .filter("ship_date IS NOT NULL")
        .groupBy(
            year_month("ship_date").alias("ship_month"),
            F.expr("datediff(receipt_date, ship_date) AS transit"),
        )
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count_if(receipt_date > commit_date) AS overdue"),
        )
        .selectExpr("*", "IF(transit >= 0, lines, 0) AS received")
    )
    month_key = ["ship_month"]
    reaches_p90 = f"10 * sum(received) {over(month_key, 'transit')} >= 9 * sum(received) {over(month_key)} AS reaches_p90"
    return (
        histogram.selectExpr("*", reaches_p90)
        .groupBy(*month_key)
        .agg(
            F.expr("sum(lines) AS shipped_lines"),
            F.expr("sum(received) AS received_lines"),
            F.expr("sum(IF(transit < 0, lines, 0)) AS impossible_lines"),
            F.expr("sum(IF(transit >= 0, overdue, 0)) AS late_lines"),
            F.expr(
                "try_divide(sum(transit * received), sum(received)) AS mean_transit_days"
            ),
            F.expr(
                "min(transit) FILTER (WHERE received > 0 AND reaches_p90) AS p90_transit_days"
            ),
        )
    )


def delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report late deliveries and transit times by ship month."""
    return compute_delivery_metrics(
        VirtualVault(spark, source_dir).sat_order_lineitem_measures, ORDER_LINE.parts
    )
