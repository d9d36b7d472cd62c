"""As-of join for long histories that runs in linear time regardless of key skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histore.operators.joins import union_all
from histore.operators.slices import (
    partition_into_slices,
    aggregate_preceding,
    max_aggregator,
)


def asof_join(
    probe_df: DataFrame,
    history_df: DataFrame,
    key: Sequence[str],
    at: str,
    probe_id: str,
    version: Column,
    clocks: Mapping[str, Column],
) -> DataFrame:
    """For each probe row and clock, look up the key's maximum ``version`` as of the time in column ``at``.

    ``version`` is a struct of history columns, compared field by field. ``clocks`` maps each output
    column name to the time a history row becomes effective. The output is null when there is no match,
    and null keys or timestamps never match. ``probe_id`` must be unique and non-null.

    Joining on the key would pair every probe row of a hot key with every one of its versions. Instead,
    both sides are unioned and sorted, and the version is computed as a running maximum.
    """
    effective_times = F.array(
        *(
            F.struct(F.lit(name).alias("_clock"), ts.alias(at))
            for name, ts in clocks.items()
        )
    )
    events_df = history_df.select(
        *key, version.alias("_version"), F.inline(effective_times)
    ).dropna(subset=[*key, at])
    changes_df = events_df.groupBy(*key, at).agg(
        *(
            F.max(F.when(F.col("_clock") == name, F.col("_version"))).alias(f"_{name}")
            for name in clocks
        )
    )
    # Change rows have a null probe id and nulls sort first, so they precede probe rows with the same timestamp.
    order_by = [at, probe_id]
    sliced_df = partition_into_slices(union_all([probe_df, changes_df]), key, order_by)
    result_df = aggregate_preceding(
        sliced_df,
        key,
        order_by,
        {name: max_aggregator(F.col(f"_{name}")) for name in clocks},
    )
    return result_df.filter(F.col(probe_id).isNotNull()).select(
        *probe_df.columns, *clocks
    )
