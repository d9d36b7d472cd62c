"""Skew-aware repartitioning by key in a single shuffle, with no map-side sort or hash table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of hash buckets used to count rows, independent of key cardinality.
BUCKETS = 4096


@dataclass(frozen=True)
class SkewSplit:
    """Non-skewed rows (``calm``), safe to repartition into ``tasks`` by ``key``, and skewed rows (``hot``)."""

    key: Sequence[str]
    tasks: int
    calm: DataFrame
    hot: DataFrame | None

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition by the key. If the rows fit in one task, Spark picks the number of partitions."""
        if self.tasks == 1:
            return df.repartition(*self.key)
        return df.repartition(
            max(self.tasks, df.sparkSession.sparkContext.defaultParallelism), *self.key
        )


def split_hot_keys(df: DataFrame, key: Sequence[str], rows_per_task: int) -> SkewSplit:
    """Split off hot keys using row counts from one narrow scan. Keys sharing a hot key's bucket count as hot too."""
    bucket = F.expr(f"xxhash64({', '.join(key)}) & {BUCKETS - 1}")
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    median_size = median(bucket_sizes.get(bucket_id, 0) for bucket_id in range(BUCKETS))
    skew_threshold = median_size + min(rows_per_task, 1000 + total_rows // 500)
    num_tasks = total_rows // rows_per_task + 1
    if hot_buckets := [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]:
        return SkewSplit(
            key,
            num_tasks,
            df.filter(~bucket.isin(hot_buckets)),
            df.filter(bucket.isin(hot_buckets)),
        )
    return SkewSplit(key, num_tasks, df, None)
