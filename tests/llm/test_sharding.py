"""Tests that sharding balances load, co-locates groups and assigns contiguous row numbers."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from histore.llm.sharding import (
    assign_shards,
    partition_by_largest_differencing,
    write_shards,
)
from tests.llm.corpora import (
    Doc,
    documents,
    make_edge_case_docs,
    make_random_text,
    results,
)


def compute_shard_loads(sizes, loads):
    return sorted(
        np.bincount(partition_by_largest_differencing(sizes, loads), sizes, len(loads))
        + loads
    )


def test_largest_differencing_matches_textbook_examples():
    assert compute_shard_loads([8, 7, 6, 5, 4], [0, 0]) == [14, 16]
    assert compute_shard_loads([8, 7, 6, 5, 4], [0, 0, 0]) == [8, 11, 11]
    assert partition_by_largest_differencing([3, 9], [9, 3, 12]) == [0, 1]


def test_largest_differencing_balances_better_than_greedy():
    sizes = np.random.default_rng(0).integers(1, 10**9, 600).tolist()
    greedy_loads = np.zeros(8)
    for size in sorted(sizes, reverse=True):
        greedy_loads[greedy_loads.argmin()] += size
    assert np.ptp(compute_shard_loads(sizes, [0] * 8)) < np.ptp(greedy_loads) / 10


@pytest.mark.parametrize("block_groups", [8192, 150])
def test_isolates_oversized_groups_and_balances_remaining_shards(
    spark, tmp_path, block_groups
):
    rng = random.Random(11)
    docs = [
        Doc(doc_id, make_random_text(rng, int(rng.paretovariate(1.2)) % 400))
        for doc_id in range(1200)
    ]
    docs += [
        Doc(doc_id, "copy " * 40) for doc_id in range(2000, 2600)
    ] + make_edge_case_docs()
    sharded_df = assign_shards(
        documents(spark, docs, "slot", "group"), 7, block_groups=block_groups
    )
    rows = results(sharded_df)
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    expected_sizes = Counter(
        (doc.doc_id, len((doc.text or "").encode()) + 8) for doc in docs
    )
    assert Counter((row.doc_id, row.size) for row in rows) == expected_sizes
    assert len({(row.text, row.shard) for row in rows}) == len(
        {doc.text for doc in docs}
    )
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    *balanced_loads, duplicates_load, max_load = sorted(
        sum(row.size for row in shards[shard]) for shard in range(7)
    )
    assert (duplicates_load, max_load) == (600 * 208, max(row.size for row in rows))
    assert balanced_loads[-1] - balanced_loads[0] < np.median(
        [row.size for row in rows]
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards/shard=3")).count() == len(
        shards[3]
    )


def test_duplicate_rows_are_numbered_across_multiple_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": "12"})
    docs = [Doc(None, None)] * 600 + [Doc(1, None), Doc(2, "other")]
    sharded_df = assign_shards(documents(spark, docs, "given", "number", "before"), 1)
    rows = results(sharded_df.withColumn("task", F.spark_partition_id()))
    assert sorted(row.slot for row in rows) == list(range(len(docs)))
    assert max(Counter(row.task for row in rows).values()) < 600 / 2


def test_groups_by_custom_columns_with_fewer_groups_than_shards(spark):
    docs = [
        Doc(1, "a", source="x"),
        Doc(2, "b", source="x"),
        Doc(3, "a", source=None),
        Doc(4, "c", source=None),
    ]
    first, second, third, fourth = sorted(
        results(assign_shards(documents(spark, docs), 5, together=["source"]))
    )
    assert first.shard == second.shard != third.shard == fourth.shard


def test_handles_empty_input(spark):
    assert results(assign_shards(documents(spark, []), 3)) == []
