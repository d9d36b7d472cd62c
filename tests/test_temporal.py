"""Check interval, timeline and as-of lookup operators against brute-force results."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from histore.functions.times import OPEN_END
from histore.operators.asof import asof_join
from histore.operators.ranks import with_quantile_scores, with_running_total
from histore.operators.slices import (
    SLICE_COLUMN,
    partition_into_slices,
    aggregate_preceding,
    aggregate_following,
    max_aggregator,
    min_aggregator,
    sum_aggregator,
)
from histore.operators.temporal import (
    drop_consecutive_duplicates,
    get_max_per_key,
    interval_join,
    to_intervals,
    with_versions_as_of,
)
from tests.archives import T1, T2
from tests.compare import to_sorted_tuples


def test_max_per_key_compares_columns_in_order_with_nulls_lowest(spark):
    df = spark.createDataFrame(
        [(1, None, 9), (1, "", 1), (1, "", None), (None, "x", 0)],
        "k int, a string, b int",
    )
    assert to_sorted_tuples(get_max_per_key(df, ["k"], ["a", "b"])) == [
        (None, "x", 0),
        (1, "", 1),
    ]


def test_drop_consecutive_duplicates_is_null_safe(spark):
    values = [None, None, "", "A", "A", "B", "A", None]
    df = spark.createDataFrame(
        [(1, *row) for row in enumerate(values)], "k int, t int, v string"
    )
    assert to_sorted_tuples(
        drop_consecutive_duplicates(df, ["k"], ["t"], "v"), "t"
    ) == [(0,), (2,), (3,), (5,), (6,), (7,)]


def test_intervals_are_contiguous_and_last_is_open_ended(spark):
    df = spark.createDataFrame([(1, T2), (1, T1)], "k int, start timestamp_ntz")
    assert to_sorted_tuples(to_intervals(df, ["k"], "start", "stop", OPEN_END)) == [
        (1, T1, T2, False),
        (1, T2, OPEN_END, True),
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_interval_join_includes_start_and_excludes_end(spark, how):
    intervals = [(1, 2, 4, "a"), (1, 4, 4, "empty"), (1, 5, None, "open")]
    intervals_df = spark.createDataFrame(
        intervals, "k int, start int, stop int, name string"
    )
    probes_df = spark.createDataFrame(
        [(1, t) for t in (None, 1, 2, 3, 4, 5, 99)], "k int, t int"
    )
    expected = [
        (None, None),
        (1, None),
        (2, "a"),
        (3, "a"),
        (4, None),
        (5, "open"),
        (99, "open"),
    ]
    joined_df = interval_join(probes_df, intervals_df, ["k"], "t", "start", "stop", how)
    assert to_sorted_tuples(joined_df, "t", "name") == [
        row for row in expected if row[1] or how == "left"
    ]


def test_versions_as_of_match_brute_force(spark):
    rng = random.Random(1)
    key_times = [(key, time) for key in range(5) for time in range(8)]
    histories = {
        name: [
            (*key_time, rng.choice([None, "x", "y"]))
            for key_time in rng.sample(key_times, 14)
        ]
        for name in "ab"
    }
    history_dfs = {
        name: spark.createDataFrame(rows, "k int, load_ts int, v string")
        for name, rows in histories.items()
    }
    results = with_versions_as_of(
        spark.createDataFrame(key_times, "k int, t int"), history_dfs, ["k"], "t"
    ).collect()
    assert len(results) == len(key_times)
    for row in results:
        for name, history in histories.items():
            assert row[name] == max(
                ((t, v) for k, t, v in history if k == row.k and t <= row.t),
                default=None,
            )


def test_asof_join_matches_brute_force_when_one_key_spans_many_slices(
    spark, many_partitions
):
    rng = random.Random(2)
    keys = [None, 0, 1, 1, 1, 1, 1, 1, 2]
    history = [
        (rng.choice(keys), rng.randrange(40), change_id, rng.randrange(60))
        for change_id in range(60)
    ]
    probes = [
        (
            probe_id,
            rng.choice([*keys, 3]),
            rng.choice([None, 20, rng.randrange(-2, 60)]),
        )
        for probe_id in range(400)
    ]
    results = asof_join(
        spark.createDataFrame(probes, "id int, k int, t int"),
        spark.createDataFrame(
            history + history[:9], "k int, changed int, number int, sent int"
        ),
        key=["k"],
        at="t",
        probe_id="id",
        version=F.struct("changed", "number"),
        clocks={"actual": F.col("changed"), "known": F.greatest("changed", "sent")},
    ).collect()
    assert sorted(row[:3] for row in results) == probes
    for row in results:
        key_history = [
            rest for key, *rest in history if key == row.k and None not in (key, row.t)
        ]
        assert row.actual == max(
            ((c, n) for c, n, sent in key_history if c <= row.t), default=None
        )
        assert row.known == max(
            ((c, n) for c, n, sent in key_history if max(c, sent) <= row.t),
            default=None,
        )


def test_preceding_and_following_aggregates_cross_slice_boundaries(
    spark, many_partitions
):
    values = {
        None: [5, None],
        1: [None if n % 50 else n for n in range(1, 400)],
        2: [3],
    }
    rows = [
        (key, i, value)
        for key, key_values in values.items()
        for i, value in enumerate(key_values)
    ]
    sliced_df = partition_into_slices(
        spark.createDataFrame(rows, "k int, t int, v int"), ["k"], ["t"]
    )
    assert (
        max(row["count"] for row in sliced_df.groupBy(SLICE_COLUMN).count().collect())
        < len(rows) / 4
    )
    preceding_df = aggregate_preceding(
        sliced_df,
        ["k"],
        ["t"],
        {"total": sum_aggregator(F.col("v")), "most": max_aggregator(F.col("v"))},
    )
    results = aggregate_following(
        preceding_df, ["k"], ["t"], {"least": min_aggregator(F.col("v"))}
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        preceding, following = (
            list(filter(None, part))
            for part in (values[row.k][: row.t], values[row.k][row.t + 1 :])
        )
        assert row[-3:] == (
            sum(preceding) or None,
            max(preceding, default=None),
            min(following, default=None),
        )


def test_running_total_with_many_ties(spark, many_partitions):
    rows = sorted((0 if i % 3 else i - 100, i) for i in range(300))
    ranked_df = with_running_total(
        spark.createDataFrame(rows, "amount int, id int"), ["amount", "id"], "amount"
    )
    *prefix_sums, grand_total = accumulate((amount for amount, _ in rows), initial=0)
    assert to_sorted_tuples(ranked_df) == [
        (*row, i + 1, prefix_sums[i], grand_total) for i, row in enumerate(rows)
    ]


def test_quantile_scores_count_strictly_lower_ranked_rows(spark, many_partitions):
    rng = random.Random(3)
    rows = [(rng.randrange(1000), rng.choice([1, 1, 1, 2, 3])) for _ in range(203)]
    scored_df = with_quantile_scores(
        spark.createDataFrame(rows, "a int, b int"),
        {"low_a": "-a", "high_b": "b"},
        levels=5,
    )
    assert to_sorted_tuples(scored_df) == sorted(
        (
            a,
            b,
            1 + 5 * sum(x > a for x, _ in rows) // len(rows),
            1 + 5 * sum(y < b for _, y in rows) // len(rows),
        )
        for a, b in rows
    )
