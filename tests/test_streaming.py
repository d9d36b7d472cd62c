"""Streaming jobs with edge-case micro-batch boundaries and crashes between any two writes."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import StreamingQueryException

from histore.functions.times import OPEN_END, format_timestamp
from histore.models.raw_vault import LNK_ORDER_LINEITEM, SAT_ORDER_CORE
from histore.models.staging import stage_lines, stage_orders
from histore.sources.snapshots import LINES, ORDERS
from histore.sources.tables import Table
from histore.streaming import contacts, snapshots
from histore.streaming.contacts import FEED
from histore.streaming.landing import is_batch_committed, read_landing
from tests.archives import (
    T1,
    T2,
    T3,
    T4,
    make_messy_tables,
    make_order,
    write_archive,
    write_table,
)
from tests.compare import assert_matches_sql, to_sorted_tuples

TABLES = make_messy_tables(seed=3)


class CrashingTable(Table):
    """Table that raises right after its second commit, before the stream can checkpoint the batch."""

    def _commit(self, previous, *args):
        super()._commit(previous, *args)
        if previous.number == 1:
            raise OSError("crashed on purpose")


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("archive"), **TABLES)


@pytest.fixture
def table(spark, tmp_path):
    return lambda name, *partition_by: CrashingTable(
        spark, str(tmp_path / name), *partition_by
    )


@pytest.fixture
def play(spark, tmp_path):
    """Return a function that lands each source's batches in order, restarting the job after each batch or crash."""

    def replay_batches(job, **batches_by_source):
        for name in batches_by_source:
            (tmp_path / name).mkdir()
        streams = [
            read_landing(spark, str(tmp_path / name), name)
            for name in batches_by_source
        ]
        crash_count = 0
        for batch_index, current_batches in enumerate(zip(*batches_by_source.values())):
            for name, rows in zip(batches_by_source, current_batches):
                write_table(tmp_path / name / f"{batch_index}.parquet", name, rows)
            while True:
                try:
                    job(*streams, str(tmp_path / "progress"))
                    break
                except StreamingQueryException as error:
                    assert "crashed on purpose" in str(error)
                    crash_count += 1
        assert crash_count

    return replay_batches


def split_into_thirds(rows):
    return [rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3] for i in range(3)]


def sort_by_run(table_name):
    return sorted(TABLES[table_name], key=lambda row: row["run_ts"])


def make_shuffled_feed():
    return split_into_thirds(random.Random(4).sample(TABLES[FEED], len(TABLES[FEED])))


def test_link_stream_handles_runs_split_across_batches(play, table, archive):
    link = table("link")

    def run_job(lines_df, checkpoint_dir):
        snapshots.stream_into_hub_or_link(
            stage_lines(lines_df), LNK_ORDER_LINEITEM, link, checkpoint_dir
        )

    play(run_job, src_lineitem=split_into_thirds(sort_by_run(LINES)))
    assert_matches_sql(link.read(), "lnk_order_lineitem", archive)


def test_satellite_stream_skips_watermark_filter_only_on_first_run(
    play, table, archive
):
    satellite = table("satellite")
    rows = sort_by_run(ORDERS)

    def run_job(orders_df, checkpoint_dir):
        snapshots.stream_into_satellite(
            stage_orders(orders_df), SAT_ORDER_CORE, satellite, checkpoint_dir
        )

    first_run_rows = [row for row in rows if row["run_ts"] == rows[0]["run_ts"]]
    play(run_job, src_orders=[[], first_run_rows, rows[len(first_run_rows) :]])
    assert_matches_sql(satellite.read(), "sat_order_core", archive)


def test_satellite_stream_fails_when_run_spans_two_batches(spark, tmp_path):
    satellite = Table(spark, str(tmp_path / "satellite"))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    staged_df = stage_orders(read_landing(spark, str(landing_dir), ORDERS))

    def ingest_batch(name, *rows):
        write_table(landing_dir / f"{name}.parquet", ORDERS, list(rows))
        snapshots.stream_into_satellite(
            staged_df, SAT_ORDER_CORE, satellite, str(tmp_path / "progress")
        )

    ingest_batch("first", make_order(T1, 1))
    # Simulate a batch load that processed the entire second run, so the stream can safely skip that run.
    satellite.append(satellite.read().limit(0), T2.isoformat())
    ingest_batch("second", make_order(T2, 1), make_order(T3, 2))
    with pytest.raises(StreamingQueryException, match=f"More rows of the run {T3}"):
        ingest_batch("third", make_order(T3, 3), make_order(T4, 4))
    assert to_sorted_tuples(satellite.read(), "load_ts") == [(T1,), (T3,)]


def test_stream_join_matches_regardless_of_arrival_order(play, table, archive):
    arrivals = table("arrivals")
    matches = table("matches")
    early, middle, late = split_into_thirds(sort_by_run(ORDERS))
    play(
        lambda orders_df, lines_df, checkpoint_dir: snapshots.join_order_line_streams(
            orders_df, lines_df, arrivals, matches, checkpoint_dir
        ),
        src_orders=[[], early + middle + late[:5], late[5:], []],
        src_lineitem=[
            *split_into_thirds(sort_by_run(LINES)[:-9]),
            sort_by_run(LINES)[-20:],
        ],
    )
    assert_matches_sql(matches.read(), "stream_order_line_match", archive)


def test_commit_check_raises_when_table_is_ahead_of_stream(spark, table):
    matches = table("matches")
    matches.append(spark.range(1), 3)
    assert (is_batch_committed(matches, 3), is_batch_committed(matches, 4)) == (
        True,
        False,
    )
    with pytest.raises(RuntimeError, match="reset together"):
        is_batch_committed(matches, 0)


def test_contact_history_handles_out_of_order_messages(
    play, table, archive, many_partitions
):
    messages = table("messages")
    history = table("history", contacts.END_DATE_PARTITION)
    play(
        lambda feed_df, checkpoint_dir: contacts.update_contact_history(
            feed_df, messages, history, checkpoint_dir
        ),
        contact_feed=make_shuffled_feed(),
    )
    intervals_df = history.read().withColumn(
        "effective_to", format_timestamp("effective_to")
    )
    assert_matches_sql(intervals_df, "stream_contact_history", archive)


@pytest.mark.parametrize(
    "partition_by", [None, contacts.END_DATE_PARTITION], ids=["plain", "partitioned"]
)
def test_late_message_splits_only_affected_interval(play, table, partition_by):
    messages = table("messages")
    history = table("history", partition_by)
    updates = [
        (1, T1, 10),
        (1, T3, 10),
        (2, T1, 50),
        (2, T2, 50),
        (2, T3, 60),
        (1, T2, 20),
    ]
    feed_rows = [
        {
            "change_id": change_id,
            "c_custkey": key,
            "c_acctbal": balance,
            "changed_at": changed_at,
            "sent_at": T4,
        }
        for change_id, (key, changed_at, balance) in enumerate(updates)
    ]
    play(
        lambda feed_df, checkpoint_dir: contacts.update_contact_history(
            feed_df, messages, history, checkpoint_dir
        ),
        contact_feed=[feed_rows[:-1], feed_rows[-1:]],
    )
    assert to_sorted_tuples(
        history.read(), "change_id", "effective_from", "effective_to"
    ) == [
        (0, T1, T2),
        (1, T3, OPEN_END),
        (2, T1, T3),
        (4, T3, OPEN_END),
        (5, T2, T3),
    ]


def test_upsert_never_overwrites_newer_message_with_older(play, table, archive):
    current = table("current")
    play(
        lambda feed_df, checkpoint_dir: contacts.upsert_current_contacts(
            feed_df, current, checkpoint_dir
        ),
        contact_feed=make_shuffled_feed(),
    )
    assert_matches_sql(current.read(), "stream_current_contact", archive)


def test_duplicates_are_counted_once_across_batches(play, table, archive):
    counts = table("tallies")
    play(
        lambda feed_df, checkpoint_dir: contacts.update_feed_counts(
            feed_df, counts, checkpoint_dir
        ),
        contact_feed=make_shuffled_feed(),
    )
    assert_matches_sql(
        contacts.aggregate_hourly_counts(counts.read()),
        "stream_change_windows",
        archive,
    )
