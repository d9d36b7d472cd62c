"""Tests for hub, link and satellite loading rules."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from histore.functions.hashing import NULL_KEY_HASH, HashKey
from histore.operators.registers import Hub
from histore.operators.satellites import (
    DateWatermark,
    Satellite,
    deduplicate_by_hashdiff,
)
from tests.archives import T1, T2, T3, T4
from tests.compare import to_multiset, to_sorted_tuples

KEY = HashKey("hash_key", ("id",))
WATERMARK_FLOOR = date(2000, 1, 5)
PLAIN_SATELLITE = Satellite(KEY, ("day",))
WATERMARKED_SATELLITE = Satellite(
    KEY, ("day",), mark=DateWatermark("day", WATERMARK_FLOOR)
)


def day(number):
    return date(2000, 1, number)


@pytest.fixture
def staged(spark):
    def make_staged_df(*rows, source="S"):
        df = spark.createDataFrame(
            list(rows), "id bigint, load_ts timestamp_ntz, hashdiff string, day date"
        )
        return df.selectExpr("*", f"'{source}' AS record_source")

    return make_staged_df


def test_hub_deduplicates_keys_keeping_earliest_run(staged):
    staged_df = staged(
        (1, T1, "", None), (1, T1, "", None), (1, T2, "", None), (None, T2, "", None)
    )
    hub_df = Hub(KEY).new_rows(staged_df)
    assert to_sorted_tuples(hub_df, "bk_id", "load_ts") == [(None, T2), (1, T1)]
    assert to_sorted_tuples(hub_df.filter("id IS NULL"), "hash_key") == [
        (NULL_KEY_HASH,)
    ]
    assert to_sorted_tuples(
        Hub(KEY).new_rows(staged_df, dedup=False), "bk_id", "load_ts"
    ) == [(None, T2), (1, T1), (1, T1)]
    assert to_sorted_tuples(
        Hub(KEY).new_rows(staged_df.union(staged((2, T3, "", None))), hub_df), "bk_id"
    ) == [(2,)]


def test_multi_source_hub_prefers_earliest_load_then_source_order(staged):
    primary_df = staged(
        (1, T2, "", None), (2, T2, "", None), (3, T2, "", None), source="Z"
    )
    secondary_df = staged((1, T1, "", None), (2, T2, "", None), source="A")
    existing_df = Hub(KEY).new_rows(staged((3, T1, "", None)))
    assert to_sorted_tuples(
        Hub(KEY).new_rows_from([primary_df, secondary_df], existing_df),
        "id",
        "record_source",
    ) == [(1, "A"), (2, "Z")]


def test_reverted_value_creates_version_unless_deduplicated_by_hashdiff(staged):
    staged_df = staged(
        (1, T1, "A", None), (1, T2, "B", None), (1, T3, "A", None), (1, T4, "A", None)
    )
    assert to_sorted_tuples(PLAIN_SATELLITE.new_rows(staged_df), "load_ts") == [
        (T1,),
        (T2,),
        (T3,),
    ]
    assert to_sorted_tuples(
        deduplicate_by_hashdiff(staged_df, ["id"], None), "load_ts"
    ) == [(T1,), (T2,)]


def test_satellite_tracks_history_per_record_source(staged):
    existing_df = PLAIN_SATELLITE.new_rows(staged((1, T1, "A", None)))
    assert (
        PLAIN_SATELLITE.new_rows(staged((1, T2, "A", None)), existing_df).count() == 0
    )
    assert (
        PLAIN_SATELLITE.new_rows(
            staged((1, T2, "A", None), source="other"), existing_df
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    ("lookback", "admitted"), [(0, [2]), (1, [2, 3]), (None, [2, 3, 4, 5])]
)
def test_watermark_filters_out_older_and_null_dates(staged, lookback, admitted):
    existing_df = WATERMARKED_SATELLITE.new_rows(
        staged((0, T1, "A", None), (1, T1, "A", day(9)))
    )
    assert existing_df.count() == 2
    staged_df = staged(
        (2, T2, "A", day(9)),
        (3, T2, "A", day(8)),
        (4, T2, "A", day(7)),
        (5, T2, "A", None),
    )
    assert to_sorted_tuples(
        WATERMARKED_SATELLITE.with_lookback(lookback).new_rows(
            staged_df, existing_df, [T2]
        ),
        "id",
    ) == [(n,) for n in admitted]


def test_row_dropped_by_deduplication_does_not_advance_watermark(staged):
    staged_df = staged(
        (1, T1, "A", day(20)),
        (1, T1, "B", day(8)),
        (2, T1, "C", day(9)),
        (3, T2, "D", day(9)),
    )
    assert WATERMARKED_SATELLITE.marks(staged_df) == {T1: None, T2: day(9)}


def test_watermark_defaults_to_floor_until_a_date_is_stored(staged):
    staged_df = staged(
        (1, T1, "A", None),
        (1, T2, "B", day(4)),
        (1, T3, "C", day(6)),
        (1, T4, "D", None),
    )
    assert WATERMARKED_SATELLITE.marks(staged_df) == {
        T1: None,
        T2: WATERMARK_FLOOR,
        T3: WATERMARK_FLOOR,
        T4: day(6),
    }


def load_one_run_at_a_time(rows, lookback_days):
    loaded_rows = []
    for run in sorted({row[1] for row in rows}):
        watermark = max(
            (row[3] for row in loaded_rows if row[3]), default=WATERMARK_FLOOR
        ) - timedelta(lookback_days)
        eligible_rows = [
            row
            for row in rows
            if row[1] == run and (not loaded_rows or (row[3] and row[3] >= watermark))
        ]
        latest_hashdiffs = {row[0]: row[2] for row in loaded_rows}
        deduplicated_rows = {
            row[0]: row for row in sorted(eligible_rows, key=lambda row: row[2])
        }
        loaded_rows += [
            row
            for key, row in deduplicated_rows.items()
            if latest_hashdiffs.get(key) != row[2]
        ]
    return loaded_rows


@pytest.mark.parametrize(("seed", "lookback"), [(1, 0), (2, 0), (3, 2)])
def test_batched_load_matches_sequential_load(staged, seed, lookback):
    rng = random.Random(seed)
    dates = [None, *map(day, range(1, 14))]
    hashdiffs = {
        (event_date, variant): f"{rng.random()}"
        for event_date in dates
        for variant in "ab"
    }
    rows = [
        (
            rng.choice([None, 1, 2]),
            T1 + timedelta(run_idx),
            hashdiffs[event_date, rng.choice("ab")],
            event_date,
        )
        for run_idx in range(6)
        for event_date in rng.choices(
            [None, *dates[2 * run_idx : 2 * run_idx + 4]], k=7
        )
    ]
    satellite = WATERMARKED_SATELLITE.with_lookback(lookback)
    columns = ("id", "load_ts", "hashdiff", "day")
    expected = to_multiset(load_one_run_at_a_time(rows, lookback))
    assert to_multiset(satellite.new_rows(staged(*rows)).select(*columns)) == expected
    initial_df = satellite.new_rows(staged(*(row for row in rows if row[1] <= T2)))
    incremental_df = satellite.new_rows(
        staged(*(row for row in rows if row[1] > T2)), initial_df
    )
    assert (
        to_multiset(initial_df.select(*columns))
        + to_multiset(incremental_df.select(*columns))
        == expected
    )
