"""Customer value and retention reports. ``sales`` holds the current rows of the sales fact table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histore.functions.amounts import MONEY_TOTAL_TYPE, total
from histore.functions.times import moment_sql, year_month
from histore.models.virtual import VirtualVault
from histore.operators.ranks import with_quantile_scores
from histore.operators.temporal import over
from histore.session import checkpoint
from histore.sources.snapshots import LINES, ORDERS


def summarize_manager_portfolios(
    sales: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Aggregate current customers, their balances and their lifetime revenue by account manager."""
    customer_revenue = sales.groupBy("h_customer_pk").agg(
        total("net_amount").alias("net")
    )
    return (
        dim_customer.filter("is_current")
        .join(customer_revenue, "h_customer_pk", "left")
        .groupBy("manager_id")
        .agg(
            F.expr("count(*) AS customer_count"),
            F.expr("count_if(vip_flag) AS vip_count"),
            F.expr("count(net) AS buyer_count"),
            total("account_balance", MONEY_TOTAL_TYPE).alias("total_balance"),
            total("net").alias("net_amount"),
            total(F.expr("IF(vip_flag, net, NULL)")).alias("vip_net_amount"),
        )
    )


def manager_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report current customers, balances and revenue per account manager. Manager ID -1 means unassigned."""
    return summarize_manager_portfolios(
        *VirtualVault(spark, source_dir).tables("current_sales", "dim_customer")
    )


def compute_rfm_metrics(
    sales: DataFrame, as_of_date: date, order_key: str = "h_order_pk"
) -> DataFrame:
    """Compute each customer's ``recency_days``, ``order_count`` and ``net_amount`` for orders through ``as_of_date``."""
    orders = (
        sales.filter(f"order_date_key <= {moment_sql(as_of_date)}")
        .groupBy("h_customer_pk", order_key)
        .agg(F.expr("max(order_date_key) AS ordered"), F.expr("sum(net_amount) AS net"))
    )
    return orders.groupBy("h_customer_pk").agg(
        F.expr(f"datediff({moment_sql(as_of_date)}, max(ordered)) AS recency_days"),
        F.expr("count(*) AS order_count"),
        total("net").alias("net_amount"),
    )


def compute_archive_rfm_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run `compute_rfm_metrics` as of the archive's last run date and checkpoint the result for reuse."""
    vault = VirtualVault(spark, source_dir)
    return checkpoint(
        compute_rfm_metrics(
            vault.current_sales, vault.archive.last_day(ORDERS, LINES), "order_id"
        )
    )


def add_rfm_scores(rfm_metrics: DataFrame) -> DataFrame:
    """Add RFM scores from 1 to 5 based on the fraction of customers ranked strictly lower. Ties get the same score."""
    score_exprs = {
        "recency_score": "-recency_days",
        "frequency_score": "order_count",
        "monetary_score": "net_amount",
    }
    return with_quantile_scores(rfm_metrics, score_exprs, levels=5)


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each customer with a purchase from 1 to 5 on recency, frequency and monetary value."""
    return add_rfm_scores(compute_archive_rfm_metrics(spark, source_dir))


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by first-purchase month and months elapsed."""
    monthly_activity = (
        sales.filter("order_date_key IS NOT NULL")
        .groupBy("h_customer_pk", F.trunc("order_date_key", "month").alias("month"))
        .agg(F.expr("sum(net_amount) AS net"))
        .selectExpr("*", f"min(month) {over(['h_customer_pk'])} AS cohort")
    )
    cohort_metrics = monthly_activity.groupBy(
        year_month("cohort").alias("cohort_month"),
        F.expr(
            "12 * (year(month) - year(cohort)) + month(month) - month(cohort) AS months_since"
        ),
    ).agg(F.expr("count(*) AS active_customers"), total("net").alias("net_amount"))
    cohort_size = f"first(active_customers) {over(['cohort_month'], 'months_since')}"
    return cohort_metrics.selectExpr(
        "cohort_month",
        "months_since",
        "active_customers",
        f"{cohort_size} AS cohort_size",
        f"active_customers / {cohort_size} AS retention",
        "net_amount",
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly customer retention by first-purchase cohort."""
    return compute_cohort_retention(VirtualVault(spark, source_dir).current_sales)
