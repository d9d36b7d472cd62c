"""Exact global ranking without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histore.operators.slices import (
    partition_into_slices,
    aggregate_preceding,
    sum_aggregator,
)


def with_running_total(
    df: DataFrame, order_by: Sequence[str], amount_col: str
) -> DataFrame:
    """Add ``place`` (1-based rank), ``total_before`` and ``grand_total``. The ascending ordering must be unique."""
    sliced_df = partition_into_slices(df, [], order_by)
    aggregators = {
        "_rows_before": sum_aggregator(F.lit(1)),
        "_total_before": sum_aggregator(F.col(amount_col)),
    }
    return aggregate_preceding(sliced_df, [], order_by, aggregators).select(
        *df.columns,
        F.expr("coalesce(_rows_before, 0) + 1 AS place"),
        F.expr("coalesce(_total_before, 0) AS total_before"),
        sliced_df.agg(F.sum(amount_col)).scalar().alias("grand_total"),
    )


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, str], levels: int
) -> DataFrame:
    """Add a score per metric (non-null numeric SQL): ``1 + floor(levels * rows with a lower value / total rows)``.

    Only the minimum metric value for each score is collected, so the rows themselves are not shuffled.
    ``df`` is read twice and should be stored or checkpointed.
    """
    value_counts_df = (
        df.selectExpr(*(f"{metric} AS {name}" for name, metric in metrics.items()))
        .unpivot([], list(metrics), "name", "merit")
        .groupBy("name", "merit")
        .count()
    )
    sliced_df = partition_into_slices(value_counts_df, ["name"], ["merit"])
    ranked_df = aggregate_preceding(
        sliced_df, ["name"], ["merit"], {"worse": sum_aggregator(F.col("count"))}
    )
    total_rows = sliced_df.selectExpr(f"sum(count) div {len(metrics)}").scalar()
    thresholds = (
        ranked_df.withColumn("everyone", total_rows)
        .groupBy(
            "name", F.expr(f"1 + {levels} * coalesce(worse, 0) div everyone AS score")
        )
        .agg(F.expr("min(merit) AS merit"))
        .collect()
    )
    scores = dict.fromkeys(metrics, F.lit(1))
    for threshold in sorted(thresholds, key=lambda row: row.score):
        meets_threshold = F.expr(metrics[threshold.name]) >= threshold.merit
        scores[threshold.name] = F.when(meets_threshold, threshold.score).otherwise(
            scores[threshold.name]
        )
    return df.withColumns(scores)
