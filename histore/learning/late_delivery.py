"""Predict the probability that a shipped line item arrives after its commit date.

The model is a lookup table of late rates by ship mode and slack, the days from ship date to commit date.
Sparse cells are smoothed towards their ship mode's rate, and sparse modes towards the overall rate. Training
is a single aggregation, and predictions use only features known at shipping time.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histore.functions.times import moment_sql
from histore.operators.joins import null_safe_join
from histore.session import checkpoint
from histore.sources.snapshots import LINES, Archive

# Pseudo-count of deliveries used to smooth each rate towards the rate of its parent level.
PRIOR_WEIGHT = 10
# Clipping bounds: lines with less slack are always late, and lines with more are too rare to model separately.
SLACK_DAYS = (-1, 60)


def predict_late_probabilities(train_df: DataFrame, shipped_df: DataFrame) -> DataFrame:
    """Fit on ``train_df``, line items with a known ``late`` label, and add ``late_probability`` to ``shipped_df``."""
    slack_sql = f"least(greatest(datediff(l_commitdate, l_shipdate), {SLACK_DAYS[0]}), {SLACK_DAYS[1]}) AS slack"
    cell_counts_df = checkpoint(
        train_df.groupBy("l_shipmode", F.expr(slack_sql)).agg(
            F.expr("count_if(late) AS cell_late"), F.expr("count(*) AS cell_lines")
        )
    )
    mode_counts_df = cell_counts_df.groupBy("l_shipmode").agg(
        F.expr("sum(cell_late) AS mode_late"), F.expr("sum(cell_lines) AS mode_lines")
    )
    overall_rate = cell_counts_df.selectExpr(
        "coalesce(sum(cell_late) / sum(cell_lines), 0.5)"
    ).scalar()
    joined_df = null_safe_join(
        shipped_df.selectExpr("*", slack_sql),
        cell_counts_df,
        ["l_shipmode", "slack"],
        "left",
    )
    joined_df = null_safe_join(
        joined_df, mode_counts_df, ["l_shipmode"], "left"
    ).withColumn("overall", overall_rate)
    return joined_df.selectExpr(
        *shipped_df.columns,
        f"{_smoothed_rate_sql('cell', _smoothed_rate_sql('mode', 'overall'))} AS late_probability",
    )


def _smoothed_rate_sql(level: str, prior: str) -> str:
    late_count = f"coalesce({level}_late, 0)"
    line_count = f"coalesce({level}_lines, 0)"
    return (
        f"({late_count} + {PRIOR_WEIGHT} * {prior}) / ({line_count} + {PRIOR_WEIGHT})"
    )


def predict_late_delivery(
    spark: SparkSession, source_dir: str, split_date: date = date(2024, 7, 1)
) -> DataFrame:
    """Train on the latest snapshot's lines shipped before ``split_date``, and score those shipped on or after it."""
    lines_df = (
        Archive(spark, source_dir)
        .newest(LINES)
        .dropna(subset=["l_shipdate", "l_commitdate"])
        .distinct()
    )
    lines_df = lines_df.selectExpr("*", "l_receiptdate > l_commitdate AS late")
    is_before_split = F.expr(f"l_shipdate < {moment_sql(split_date)}")
    return predict_late_probabilities(
        lines_df.filter(is_before_split).filter("late IS NOT NULL"),
        lines_df.filter(~is_before_split),
    ).selectExpr(
        "l_orderkey AS order_id",
        "l_linenumber AS line_number",
        "l_partkey AS part_id",
        "l_shipmode AS ship_mode",
        "late",
        "late_probability",
    )
