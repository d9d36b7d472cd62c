"""Balance shards by byte size with Karmarkar-Karp differencing, keeping each group in a single shard.

See Karmarkar and Karp, "The differencing method of set partitioning" (1982). Every group starts as its own partial
partition. The two with the largest spread are repeatedly merged, pairing the largest subset of one with the
smallest of the other, until a single partition remains.

The algorithm is sequential, so it runs on blocks of bounded size in three batches. The first assigns the largest
groups. The second processes all but one of the remaining blocks in parallel, each seeded with its share of the
current imbalance as an extra partial partition. The third uses the last block to even out the residual imbalance.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histore.llm.frames import (
    Store,
    left_join_columns,
    digest,
    unique_column_name,
    scratch_tables,
    stored,
)
from histore.llm.tasks import map_small_groups
from histore.operators.joins import union_all
from histore.operators.slices import (
    partition_into_slices,
    aggregate_preceding,
    sum_aggregator,
)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    together: Sequence[str] | None = None,
    row_overhead: int = 8,
    block_groups: int = 8192,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add each row's ``size`` (UTF-8 bytes plus ``row_overhead``), ``shard``, and zero-based ``slot`` in that shard.

    Rows with equal values in the ``together`` columns (the text by default) are co-located, using null-safe
    equality. A group larger than the target shard size gets a dedicated shard, and the remaining shards are
    balanced. Slots are contiguous and pseudo-randomly ordered, with consecutive slots for duplicate rows. Null text
    counts as zero bytes. If there are fewer groups than shards, some shards stay empty. ``block_groups`` is the
    approximate maximum number of groups a task partitions at once.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    together = list(together or [text])
    key = digest(*dict.fromkeys([doc_id, text, *together]))
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + row_overhead
    with scratch_tables(docs.sparkSession, "sharding") as store:
        key_counts = store(
            docs.groupBy(
                key.alias("key"), digest(*together).alias("group"), size.alias("size")
            ).count()
        )
        groups = store(
            key_counts.groupBy("group").agg(F.expr("sum(size * count) AS bytes"))
        )
        key_shards = store(
            key_counts.join(
                _assign_groups_to_shards(groups, num_shards, block_groups, store).drop(
                    "bytes"
                ),
                "group",
            )
        )
        sliced = partition_into_slices(key_shards.drop("group"), ["shard"], ["key"])
        with_offsets = aggregate_preceding(
            sliced, ["shard"], ["key"], {"before": sum_aggregator(F.col("count"))}
        )
        slots = stored(
            with_offsets.selectExpr(
                "key", "size", "shard", "coalesce(before, 0) AS slot", "count"
            ),
            "shards",
        )
    count_col = unique_column_name(docs, "repeats")
    assigned = left_join_columns(docs, key, slots.withColumnRenamed("count", count_col))
    if slots.filter("count > 1").isEmpty():
        return assigned.drop(count_col)
    unique_rows, duplicate_rows = (
        assigned.filter(f"{count_col} {condition}").drop(count_col)
        for condition in ("= 1", "> 1")
    )
    return unique_rows.union(_assign_consecutive_slots(duplicate_rows))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet directory per shard, with files and rows sorted by slot."""
    sorted_rows = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def partition_by_largest_differencing(
    sizes: Sequence[int], loads: Sequence[float], turn: int = 0
) -> list[int]:
    """Return the bin index for each item, given the bins' existing ``loads``. Tie-breaking starts at bin ``turn``."""
    num_bins = len(loads)
    # A partial partition lists (load, members) by descending load. The sentinel ~b represents bin b's existing load.
    initial_bins = [
        (loads[bin_idx % num_bins], [~(bin_idx % num_bins)])
        for bin_idx in range(turn, turn + num_bins)
    ]
    partitions = [sorted(initial_bins, key=itemgetter(0), reverse=True)]
    partitions += [
        [(size, [item]), *[(0, [])] * (num_bins - 1)] for item, size in enumerate(sizes)
    ]
    heap = [
        (partition[-1][0] - partition[0][0], index, partition)
        for index, partition in enumerate(partitions)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, index, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(heap)
        merged = [
            (left[0] + right[0], left[1] + right[1])
            for left, right in zip(first, reversed(second))
        ]
        merged.sort(key=itemgetter(0), reverse=True)
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], index, merged))
    bin_by_item = {}
    for _, members in heap[0][2]:
        bin_by_item.update(dict.fromkeys(members, ~min(members)))
    return [bin_by_item[item] for item in range(len(sizes))]


def _assign_consecutive_slots(duplicate_rows: DataFrame) -> DataFrame:
    """Assign consecutive slots to duplicate rows, starting from their shared slot.

    Range partitioning spreads the work across tasks even when all rows are duplicates of one record.
    """
    group_cols = ["shard", "slot"]
    rows = duplicate_rows.select(
        *group_cols,
        F.struct("*").alias("given"),
        F.monotonically_increasing_id().alias("number"),
    )
    sliced = partition_into_slices(
        stored(rows, "repeated-rows"), group_cols, ["number"]
    )
    with_offsets = aggregate_preceding(
        sliced, group_cols, ["number"], {"before": sum_aggregator(F.lit(1))}
    )
    updated_row = F.col("given").withField("slot", F.expr("slot + coalesce(before, 0)"))
    return with_offsets.select(updated_row.alias("given")).select("given.*")


def _assign_groups_to_shards(
    groups: DataFrame, num_shards: int, block_groups: int, store: Store
) -> DataFrame:
    num_groups, total_bytes = groups.selectExpr(
        "count(*)", "coalesce(sum(bytes), 0)"
    ).first()
    largest = groups.orderBy(F.desc("bytes"), "group").limit(block_groups)
    num_blocks = math.ceil(num_groups / block_groups) - 1
    batches = [largest.withColumn("block", F.lit(0))]
    if num_blocks > 0:
        remaining = groups.join(F.broadcast(largest), "group", "anti")
        remaining = remaining.withColumn(
            "block", F.pmod(F.xxhash64("group"), F.lit(num_blocks))
        )
        batches += [remaining.filter("block > 0"), remaining.filter("block = 0")]
    loads, assignments = np.zeros(num_shards), []
    for batch in batches:
        assignments.append(
            store(_assign_batch_to_shards(batch, loads, total_bytes - loads.sum()))
        )
        for shard, added_bytes in (
            assignments[-1].groupBy("shard").sum("bytes").collect()
        ):
            loads[shard] += added_bytes
    return union_all(assignments)


def _assign_batch_to_shards(
    batch: DataFrame, loads: np.ndarray, remaining_bytes: float
) -> DataFrame:
    """Assign groups to shards, seeding each block with its share of the imbalance ``remaining_bytes`` can correct."""
    target_load = (
        (remaining_bytes + np.cumsum(np.sort(loads))) / np.arange(1, len(loads) + 1)
    ).min()
    imbalance_per_byte = (np.minimum(loads, target_load) - loads.min()) / max(
        remaining_bytes, 1
    )

    def assign_block(block: list[tuple]) -> zip:
        group_keys, sizes = zip(*sorted(block))
        return zip(
            group_keys,
            sizes,
            partition_by_largest_differencing(
                sizes,
                (imbalance_per_byte * sum(sizes)).tolist(),
                turn=group_keys[0][-1],
            ),
        )

    rows = batch.select("block", "group", "bytes")
    return map_small_groups(
        rows, ["block"], assign_block, "group binary, bytes long, shard int"
    )
