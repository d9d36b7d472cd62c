"""Reconciliation reports for mismatches between sources and for rows excluded by high-water marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histore.functions.amounts import MONEY_TOTAL_TYPE, net_amount, total
from histore.functions.literals import create_literal_table
from histore.models.keys import ORDER, ORDER_LINE
from histore.models.raw_vault import SAT_LINE_MEASURES, SAT_ORDER_CORE
from histore.models.sales import AMOUNT_COLUMNS
from histore.models.staging import stage_lines, stage_orders
from histore.models.virtual import VirtualVault
from histore.operators.joins import union_all
from histore.operators.satellites import Satellite
from histore.operators.temporal import get_max_per_key, get_latest_per_key
from histore.sources.snapshots import LINES, ORDERS, Archive


def compute_watermark_stats(satellite: Satellite, staged: DataFrame) -> DataFrame:
    """Return the satellite's watermark and the counts of accepted, excluded and stored rows for each run."""
    watermarks = satellite.marks(staged)
    watermarks_df = create_literal_table(
        staged.sparkSession,
        {"load_ts": "timestamp_ntz", "mark": "date"},
        list(watermarks.items()),
    )
    staged_counts = staged.groupBy(
        "load_ts", F.col(satellite.mark.column).alias("day")
    ).count()
    versions = satellite.changes(staged.filter(satellite.mark.admits(watermarks)))
    stored_counts = versions.groupBy("load_ts").agg(F.expr("count(*) AS stored"))
    return (
        union_all([staged_counts, stored_counts])
        .join(F.broadcast(watermarks_df), "load_ts")
        .groupBy(F.col("load_ts").alias("run_ts"), "mark")
        .agg(
            F.expr(
                "coalesce(sum(count) FILTER (WHERE mark IS NULL OR day >= mark), 0) AS rows_admitted"
            ),
            F.expr("coalesce(sum(count) FILTER (WHERE day < mark), 0) AS rows_too_old"),
            F.expr(
                "coalesce(sum(count) FILTER (WHERE mark IS NOT NULL AND day IS NULL), 0) AS rows_undated"
            ),
            F.expr("coalesce(sum(stored), 0) AS rows_stored"),
        )
    )


def high_water_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each run's watermark and excluded row counts for the order and line satellites."""
    vault = VirtualVault(spark, source_dir)
    stats_by_table = {
        "sat_order_core": compute_watermark_stats(SAT_ORDER_CORE, vault.stg_orders),
        "sat_order_lineitem_measures": compute_watermark_stats(
            SAT_LINE_MEASURES, vault.stg_lineitem
        ),
    }
    return union_all(
        df.selectExpr(f"'{table_name}' AS table_name", "*")
        for table_name, df in stats_by_table.items()
    )


def find_late_orders(latest_staged: DataFrame, sat_order_core: DataFrame) -> DataFrame:
    """Find staged orders that are absent from the satellite (``missing``) or out of date in it (``stale``)."""
    source_orders = get_max_per_key(
        latest_staged, [ORDER.name], ["hashdiff", "order_date"]
    ).selectExpr(ORDER.name, "order_id", "order_date", "hashdiff AS source_hashdiff")
    stored_orders = get_latest_per_key(sat_order_core, [ORDER.name]).selectExpr(
        ORDER.name,
        "order_status AS stored_status",
        "hashdiff AS stored_hashdiff",
        "load_ts AS stored_load_ts",
    )
    mismatches = source_orders.join(stored_orders, ORDER.name, "left").filter(
        "source_hashdiff IS DISTINCT FROM stored_hashdiff"
    )
    return mismatches.selectExpr(
        ORDER.name,
        "order_id",
        "IF(stored_load_ts IS NULL, 'missing', 'stale') AS problem",
        "order_date",
        "source_hashdiff",
        "stored_status",
        "stored_hashdiff",
        "stored_load_ts",
    )


def late_order_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report orders whose latest source state was not loaded into the order satellite."""
    vault = VirtualVault(spark, source_dir)
    return find_late_orders(
        stage_orders(vault.archive.newest(ORDERS)), vault.sat_order_core
    )


def find_order_total_mismatches(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Find orders in one snapshot where the header and line totals differ by more than 0.01 or either is missing."""
    headers = (
        orders.filter("o_orderkey IS NOT NULL")
        .groupBy(F.col("o_orderkey").alias("order_id"))
        .agg(F.expr("max(o_totalprice) AS header_total"), F.expr("true AS has_header"))
    )
    line_amount_sql = (
        "l_extendedprice * (1 - coalesce(l_discount, 0)) * (1 + coalesce(l_tax, 0))"
    )
    line_totals = (
        lines.filter("l_orderkey IS NOT NULL")
        .distinct()
        .groupBy(F.col("l_orderkey").alias("order_id"))
        .agg(
            F.expr("count(*) AS lines"),
            F.expr(f"CAST(sum({line_amount_sql}) AS {MONEY_TOTAL_TYPE}) AS line_total"),
        )
    )
    comparison = headers.join(line_totals, "order_id", "full").selectExpr(
        "*", f"CAST(header_total - line_total AS {MONEY_TOTAL_TYPE}) AS difference"
    )
    return comparison.selectExpr(
        "order_id",
        "CASE WHEN has_header IS NULL THEN 'no_header' WHEN lines IS NULL THEN 'no_lines'"
        " WHEN difference IS NULL THEN 'unknown' WHEN abs(difference) > 0.01 THEN 'differs' END AS problem",
        "header_total",
        "coalesce(lines, 0) AS line_count",
        "line_total",
        "difference",
    ).filter("problem IS NOT NULL")


def order_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report orders in the latest snapshots whose header total does not match the sum of their lines."""
    archive = Archive(spark, source_dir)
    return find_order_total_mismatches(archive.newest(ORDERS), archive.newest(LINES))


def reconcile_source_to_mart(
    latest_staged: DataFrame, current_sales: DataFrame
) -> DataFrame:
    """Aggregate line counts and net amounts by outcome: source only, mart only, equal or different."""
    amounts_sql = f"struct({', '.join(AMOUNT_COLUMNS)})"
    deduplicated = get_max_per_key(latest_staged, [ORDER_LINE.name], ["hashdiff"])
    source = deduplicated.selectExpr(
        f"{ORDER_LINE.name} AS sales_key", f"{amounts_sql} AS source"
    )
    outcome = F.expr(
        "CASE WHEN mart IS NULL THEN 'only_source' WHEN source IS NULL THEN 'only_mart'"
        " WHEN source <=> mart THEN 'equal' ELSE 'different' END AS outcome"
    )
    return (
        source.join(
            current_sales.selectExpr("sales_key", f"{amounts_sql} AS mart"),
            "sales_key",
            "full",
        )
        .groupBy(outcome)
        .agg(
            F.expr("count(*) AS line_count"),
            total(net_amount("source.extended_price", "source.discount")).alias(
                "source_net"
            ),
            total(net_amount("mart.extended_price", "mart.discount")).alias("mart_net"),
        )
    )


def source_to_mart_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the latest line snapshot with the current sales fact rows by line count and net amount."""
    vault = VirtualVault(spark, source_dir)
    return reconcile_source_to_mart(
        stage_lines(vault.archive.newest(LINES)), vault.current_sales
    )
