"""Streaming jobs for the contact feed, whose messages can be late, duplicated and out of order.

None of these jobs sets a watermark, so late messages are never dropped. Duplicate messages do not affect
the results, which also makes retrying a batch after a crash idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histore.functions.times import OPEN_END, format_timestamp, moment_sql
from histore.models.staging import CUSTOMER_CONTACT, stage_contact_feed
from histore.operators.joins import null_safe_join, union_all
from histore.operators.slices import (
    partition_into_slices,
    aggregate_preceding,
    aggregate_following,
    max_aggregator,
    min_aggregator,
)
from histore.operators.temporal import get_max_per_key
from histore.session import create_work_dir
from histore.sources.schemas import read_source
from histore.sources.tables import MergeStrategy, Table
from histore.streaming.landing import (
    NUM_DELIVERIES,
    run_available_now,
    read_landing,
    replay_feed,
)

FEED = "contact_feed"
# Partition the history by end date, so a batch skips versions that ended on days before its earliest message.
END_DATE_PARTITION = "'until-' || date(effective_to)"

_CUSTOMER_KEY = ["h_customer_pk"]
_VERSION_COLUMNS = ("change_id", *CUSTOMER_CONTACT, "hashdiff")


def build_contact_versions(messages: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions: one per customer and timestamp at which the contact values changed.

    Messages can be heavily skewed towards one customer, so previous and next rows are computed in slices.
    """
    order_columns = ["effective_from"]
    sliced = partition_into_slices(
        get_max_per_key(messages, [*_CUSTOMER_KEY, *order_columns], ["change_id"]),
        _CUSTOMER_KEY,
        order_columns,
    )
    with_previous = aggregate_preceding(
        sliced,
        _CUSTOMER_KEY,
        order_columns,
        {"previous": max_aggregator(F.struct(*order_columns, "hashdiff"))},
    )
    changes = with_previous.filter("previous.hashdiff IS DISTINCT FROM hashdiff")
    with_next = aggregate_following(
        changes,
        _CUSTOMER_KEY,
        order_columns,
        {"following": min_aggregator(F.col("effective_from"))},
    )
    return with_next.selectExpr(
        *_CUSTOMER_KEY,
        *order_columns,
        f"coalesce(following, {moment_sql(OPEN_END)}) AS effective_to",
        *_VERSION_COLUMNS,
    )


def filter_by_batch_customers(
    df: DataFrame, batch: DataFrame, how: str = "semi"
) -> DataFrame:
    """Keep rows for the batch's customers, or exclude them with ``anti``. Spark can split skewed keys in this join."""
    return null_safe_join(
        df, batch.select(*_CUSTOMER_KEY).distinct(), _CUSTOMER_KEY, how
    )


def update_contact_history(
    feed: DataFrame, messages: Table, history: Table, checkpoint_dir: str
) -> None:
    """Recompute ``history`` for each batch's customers, starting from the batch's earliest message.

    ``messages`` also retains no-op messages, because a late arrival can turn them into changes.
    """
    columns = (*_CUSTOMER_KEY, "effective_from", *_VERSION_COLUMNS)

    def write_batch(batch: DataFrame, _: int) -> None:
        messages.append(batch)
        batch_start = moment_sql(batch.selectExpr("min(effective_from)").first()[0])
        overlap_filter = f"effective_to >= {batch_start}"
        affected = [messages.read().filter(f"effective_from >= {batch_start}")]
        if (existing := history.rows_if_any()) is not None:
            affected.append(
                existing.filter(
                    f"effective_from < {batch_start} AND {overlap_filter}"
                ).selectExpr(*columns)
            )

        def drop_recomputed(target: DataFrame, _: DataFrame) -> DataFrame:
            return target.filter(f"NOT {overlap_filter}").union(
                filter_by_batch_customers(target.filter(overlap_filter), batch, "anti")
            )

        versions = build_contact_versions(
            filter_by_batch_customers(union_all(affected), batch)
        )
        strategy = MergeStrategy(
            drop_recomputed, _CUSTOMER_KEY, among=lambda _: F.expr(overlap_filter)
        )
        history.merge(versions, [*_CUSTOMER_KEY, "effective_from"], revision=strategy)

    staged = stage_contact_feed(feed).filter("customer_id IS NOT NULL")
    run_available_now(
        staged.withColumnRenamed("changed_at", "effective_from").selectExpr(*columns),
        write_batch,
        checkpoint_dir,
    )


def stream_contact_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the feed as a stream and return the contact history, with ``effective_to`` formatted as a string."""
    work_dir = create_work_dir(spark, "contact-history")
    messages = Table(spark, f"{work_dir}/messages")
    history = Table(spark, f"{work_dir}/history", END_DATE_PARTITION)
    _run_with_replay(
        spark,
        source_dir,
        lambda feed: update_contact_history(
            feed, messages, history, f"{work_dir}/progress"
        ),
    )
    return history.read().withColumn("effective_to", format_timestamp("effective_to"))


def upsert_current_contacts(
    feed: DataFrame, target: Table, checkpoint_dir: str
) -> None:
    """Upsert each customer's latest message. Existing rows are compared too, so stale messages cannot replace them."""
    latest_expr = (
        f"max(struct(changed_at, change_id, {', '.join(CUSTOMER_CONTACT)})) AS newest"
    )
    value_columns = ("change_id", *CUSTOMER_CONTACT, "changed_at")

    def write_batch(batch: DataFrame, _: int) -> None:
        if (existing := target.rows_if_any()) is not None:
            batch_keys = batch.select("customer_id").distinct()
            batch = batch.unionByName(existing.join(batch_keys, "customer_id", "semi"))
        latest = batch.groupBy("customer_id").agg(
            F.expr(latest_expr), F.expr("min(first_changed_at) AS first")
        )
        updates = latest.selectExpr(
            "customer_id",
            *(f"newest.{column}" for column in value_columns),
            "first AS first_changed_at",
        )
        target.merge(updates, ["customer_id"])

    staged = stage_contact_feed(feed).filter("customer_id IS NOT NULL")
    run_available_now(
        staged.selectExpr(
            "customer_id", *value_columns, "changed_at AS first_changed_at"
        ),
        write_batch,
        checkpoint_dir,
    )


def stream_current_contact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the feed as a stream and return each customer's latest contact values."""
    work_dir = create_work_dir(spark, "current-contact")
    target = Table(spark, f"{work_dir}/current")
    _run_with_replay(
        spark,
        source_dir,
        lambda feed: upsert_current_contacts(feed, target, f"{work_dir}/progress"),
    )
    return target.read()


def update_feed_counts(
    feed: DataFrame, counts_table: Table, checkpoint_dir: str
) -> None:
    """Count distinct messages per hourly ``changed_at`` window, using Spark's state store.

    The state is a bitmap with one bit per message, in words of 64 consecutive ids. Setting a bit is
    idempotent, so duplicates count once. Unlike ``dropDuplicates``, this deduplicates before the shuffle
    and keeps up to 64 times fewer state rows.
    """
    bit_mask = "shiftleft(1L, CAST(change_id & 63 AS INT))"

    def count_distinct_sql(condition: str) -> str:
        return f"bit_count(bit_or(IF({condition}, {bit_mask}, 0L)))"

    bitmap_counts = feed.groupBy(
        F.window("changed_at", "1 hour"), F.expr("shiftright(change_id, 6) AS word")
    ).agg(
        F.expr(f"{count_distinct_sql('true')} AS messages"),
        F.expr(f"{count_distinct_sql('c_custkey IS NULL')} AS keyless_messages"),
        F.expr(
            f"{count_distinct_sql('sent_at > changed_at + INTERVAL 1 HOUR')} AS late_messages"
        ),
        F.expr("max(sent_at) AS last_sent_at"),
    )
    updates = bitmap_counts.selectExpr("window.start AS window_start", "*").drop(
        "window"
    )
    run_available_now(
        updates, lambda batch, _: counts_table.append(batch), checkpoint_dir, "update"
    )


def aggregate_hourly_counts(bitmap_counts: DataFrame) -> DataFrame:
    """Sum the counts per hour. A bitmap word's metrics never decrease, so the maximum is the latest value."""
    count_columns = ("messages", "keyless_messages", "late_messages")
    latest = bitmap_counts.groupBy("window_start", "word").agg(
        *(
            F.expr(f"max({column}) AS {column}")
            for column in (*count_columns, "last_sent_at")
        )
    )
    return latest.groupBy("window_start").agg(
        *(F.expr(f"sum({column}) AS {column}") for column in count_columns),
        F.expr("max(last_sent_at) AS last_sent_at"),
    )


def stream_change_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the feed as a stream and return volume and lateness metrics per hourly ``changed_at`` window."""
    work_dir = create_work_dir(spark, "feed-monitor")
    counts_table = Table(spark, f"{work_dir}/tallies")
    _run_with_replay(
        spark,
        source_dir,
        lambda feed: update_feed_counts(feed, counts_table, f"{work_dir}/progress"),
    )
    return aggregate_hourly_counts(counts_table.read())


def _run_with_replay(
    spark: SparkSession, source_dir: str, job: Callable[[DataFrame], None]
) -> None:
    replay = replay_feed(read_source(spark, source_dir, FEED))
    feed = read_landing(spark, replay.folder, FEED)
    for delivery in range(NUM_DELIVERIES):
        replay.land(delivery)
        job(feed)
