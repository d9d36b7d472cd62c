"""Running aggregates over preceding or following rows, for groups too large for one task.

A window function sends a whole group to one task. Here the rows are instead range-partitioned into
slices of roughly equal size, so a large group spans many slices. Each slice evaluates its own window
and combines the result with the group's partial aggregates from the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histore.operators.joins import null_safe_join
from histore.session import checkpoint

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Aggregator:
    """An aggregate over ``value`` and a function to combine two partial results, either of which may be null."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_aggregator(value: Column) -> Aggregator:
    return Aggregator(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def max_aggregator(value: Column) -> Aggregator:
    return Aggregator(value, F.max, F.greatest)


def min_aggregator(value: Column) -> Aggregator:
    return Aggregator(value, F.min, F.least)


def partition_into_slices(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition by ``key`` and ``order_by``, which together must be unique, and add a slice id.

    Range boundaries are sampled, so the result is checkpointed: all downstream readers and retried
    tasks must see the same boundaries. Filtering the result keeps the slices valid.
    """
    return checkpoint(
        df.repartitionByRange(*key, *order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def aggregate_preceding(
    sliced_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    aggregators: Mapping[str, Aggregator],
) -> DataFrame:
    """Add a column per aggregator, computed over the key's strictly preceding rows (null if there are none)."""
    return _aggregate_across_slices(sliced_df, key, order_by, aggregators, F.asc)


def aggregate_following(
    sliced_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    aggregators: Mapping[str, Aggregator],
) -> DataFrame:
    """Add a column per aggregator, computed over the key's strictly following rows (null if there are none)."""
    return _aggregate_across_slices(sliced_df, key, order_by, aggregators, F.desc)


def _aggregate_across_slices(
    sliced_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    aggregators: Mapping[str, Aggregator],
    direction: Callable[[str], Column],
) -> DataFrame:
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    cross_slice_window = preceding_frame.partitionBy(*key).orderBy(
        direction(SLICE_COLUMN)
    )
    local_window = preceding_frame.partitionBy(*key, SLICE_COLUMN).orderBy(
        *map(direction, order_by)
    )
    carry_cols = {name: f"_carried_{name}" for name in aggregators}

    partial_aggs_df = sliced_df.groupBy(*key, SLICE_COLUMN).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregators.items())
    )
    carry_df = partial_aggs_df.select(
        *key,
        SLICE_COLUMN,
        *(
            agg.aggregate(F.col(name)).over(cross_slice_window).alias(carry_cols[name])
            for name, agg in aggregators.items()
        ),
    ).filter(" OR ".join(f"{column} IS NOT NULL" for column in carry_cols.values()))

    local_df = sliced_df.withColumns(
        {
            name: agg.aggregate(agg.value).over(local_window)
            for name, agg in aggregators.items()
        }
    )
    # Safe to broadcast: only one key can span each boundary, so carry_df has fewer rows than there are slices.
    joined_df = null_safe_join(
        local_df, F.broadcast(carry_df), [*key, SLICE_COLUMN], "left"
    )
    combined_exprs = {
        name: agg.combine(F.col(name), F.col(carry_cols[name]))
        for name, agg in aggregators.items()
    }
    return joined_df.withColumns(combined_exprs).drop(*carry_cols.values())
