"""Load Data Vault tables as snapshot files arrive, using the same operators as the batch load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histore.functions.times import moment_sql
from histore.models.raw_vault import LNK_ORDER_LINEITEM, SAT_ORDER_CORE
from histore.models.staging import stage_lines, stage_orders
from histore.operators.joins import union_all
from histore.operators.registers import Hub, Link
from histore.operators.runs import collect_run_times, filter_after
from histore.operators.satellites import Satellite
from histore.session import create_work_dir
from histore.sources.schemas import BUSINESS_KEYS
from histore.sources.snapshots import LINES, ORDERS, Archive
from histore.sources.tables import Table
from histore.streaming.landing import (
    NUM_DELIVERIES,
    Replay,
    compute_run_boundaries,
    run_available_now,
    is_batch_committed,
    read_landing,
)

MATCH_COLUMNS = ("run_ts", "order_id", "line_number", "part_id", "customer_id")


class SplitRunError(RuntimeError):
    """Raised when the files of one snapshot arrive in more than one batch."""


def stream_into_hub_or_link(
    staged: DataFrame, entity: Hub | Link, table: Table, checkpoint_dir: str
) -> None:
    """Append new keys from a staged stream, oldest run first, to a hub or link.

    Keys are deduplicated against the target table, so batch retries are idempotent and no state store is needed.
    """

    def write_batch(batch: DataFrame, _: int) -> None:
        if (existing := table.rows_if_any()) is not None:
            batch_keys = (
                batch.select(*entity.key.parts).distinct().selectExpr(entity.key.sql)
            )
            existing = existing.join(batch_keys, entity.key.name, "semi")
        table.append(entity.new_rows(batch, existing).selectExpr(*entity.columns))

    run_available_now(
        staged.select(*entity.key.parts, "record_source", "load_ts"),
        write_batch,
        checkpoint_dir,
    )


def stream_link_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the line item snapshots as a stream into the line item link, and return the link."""
    archive = Archive(spark, source_dir)
    work_dir = create_work_dir(spark, "line-link")
    replay = Replay(
        _read_line_keys(archive), "run_ts", compute_run_boundaries(archive.runs(LINES))
    )
    staged = stage_lines(read_landing(spark, replay.folder, LINES))
    link = Table(spark, f"{work_dir}/lnk_order_lineitem")
    for delivery in range(NUM_DELIVERIES):
        replay.land(delivery)
        stream_into_hub_or_link(
            staged, LNK_ORDER_LINEITEM, link, f"{work_dir}/progress"
        )
    return link.read()


def stream_into_satellite(
    staged: DataFrame, satellite: Satellite, table: Table, checkpoint_dir: str
) -> None:
    """Append changes from a staged stream to a satellite. Runs must arrive complete and in chronological order.

    The table records its last loaded run, as in the batch load, so streaming and batch loads can alternate. It also
    tracks the runs this stream has closed. Further rows for a closed run raise `SplitRunError`: a run's output
    depends on all of its rows, so the late rows can be neither appended nor ignored.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        high_water_mark = (
            datetime.fromisoformat(table.position) if table.position else None
        )
        batch_runs, closed_runs = collect_run_times({"batch": batch}, "load_ts")[
            "batch"
        ], table.note.get("closed_runs", [])
        if batch_id != table.note.get("batch_id") and (
            split_runs := [run for run in batch_runs if run.isoformat() in closed_runs]
        ):
            raise SplitRunError(
                f"More rows of the run {split_runs[0]} have landed since {table.path} took it in. "
                "Rewind the table to before that run, and restart from a new landing folder that holds whole runs."
            )
        new_runs = [
            run
            for run in batch_runs
            if high_water_mark is None or run > high_water_mark
        ]
        if new_runs or not table.exists:
            versions = satellite.new_rows(
                filter_after(batch, "load_ts", high_water_mark),
                table.rows_if_any(),
                new_runs,
            )
            closed_runs = [*closed_runs, *(run.isoformat() for run in new_runs)]
            metadata = {"batch_id": batch_id, "closed_runs": closed_runs}
            table.append(
                versions.selectExpr(*satellite.columns),
                closed_runs[-1] if new_runs else None,
                metadata,
            )

    run_available_now(staged, write_batch, checkpoint_dir)


def stream_sat_order_core(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the order snapshots as a stream into the order satellite, and return the satellite."""
    archive = Archive(spark, source_dir)
    work_dir = create_work_dir(spark, "order-satellite")
    replay = Replay(
        archive.table(ORDERS), "run_ts", compute_run_boundaries(archive.runs(ORDERS))
    )
    staged = stage_orders(read_landing(spark, replay.folder, ORDERS))
    satellite = Table(spark, f"{work_dir}/sat_order_core")
    for delivery in range(NUM_DELIVERIES):
        replay.land(delivery)
        stream_into_satellite(staged, SAT_ORDER_CORE, satellite, f"{work_dir}/progress")
    return satellite.read()


def join_order_line_streams(
    orders: DataFrame,
    lines: DataFrame,
    arrivals: Table,
    matches: Table,
    checkpoint_dir: str,
) -> None:
    """Join line items to orders from the same run, appending each match as soon as both sides have arrived.

    Rows are buffered in ``arrivals`` instead of using a stream-stream join, which would send all of an
    order's line items to one task and require a watermark that drops late data.
    """
    orders = orders.selectExpr(
        "run_ts", "o_orderkey AS order_id", "o_custkey AS customer_id"
    )
    lines = lines.selectExpr(
        "run_ts",
        "l_orderkey AS order_id",
        "l_linenumber AS line_number",
        "l_partkey AS part_id",
    )
    combined = union_all(
        [
            orders.selectExpr("*", "false AS is_line"),
            lines.selectExpr("*", "true AS is_line"),
        ]
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        min_ts, max_ts = batch.selectExpr("min(run_ts)", "max(run_ts)").first()
        run_filter = f"run_ts BETWEEN {moment_sql(min_ts)} AND {moment_sql(max_ts)}"
        if not is_batch_committed(arrivals, batch_id):
            seen = batch.selectExpr("*", f"{batch_id}L AS batch_id")
            if arrivals.exists:
                seen = seen.unionByName(arrivals.read().filter(run_filter))
            first_seen = seen.groupBy(*batch.columns).agg(
                F.expr("min(batch_id) AS batch_id")
            )
            arrivals.append(first_seen.filter(f"batch_id = {batch_id}"), batch_id)
        if not is_batch_committed(matches, batch_id):
            matches.append(
                _get_new_matches(arrivals.read().filter(run_filter), batch_id), batch_id
            )

    run_available_now(
        combined.filter("order_id IS NOT NULL"), write_batch, checkpoint_dir
    )


def _get_new_matches(arrivals: DataFrame, batch_id: int) -> DataFrame:
    """Join new line items to all orders and earlier line items to new orders, emitting each match exactly once."""
    join_keys = ["run_ts", "order_id"]

    def join_arrivals(line_filter: str, order_filter: str) -> DataFrame:
        lines = arrivals.filter(f"is_line AND {line_filter}").selectExpr(
            *join_keys, "line_number", "part_id"
        )
        orders = arrivals.filter(f"NOT is_line AND {order_filter}").selectExpr(
            *join_keys, "customer_id"
        )
        return lines.join(orders, join_keys)

    is_new = f"batch_id = {batch_id}"
    is_earlier = f"batch_id < {batch_id}"
    return (
        join_arrivals(is_new, "true")
        .union(join_arrivals(is_earlier, is_new))
        .selectExpr(*MATCH_COLUMNS)
    )


def stream_order_line_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay orders and line items as two out-of-sync streams, and return each line item with its customer."""
    archive = Archive(spark, source_dir)
    work_dir = create_work_dir(spark, "order-lines")
    runs = archive.runs(ORDERS, LINES)
    order_keys = archive.table(ORDERS).select("o_orderkey", "o_custkey", "run_ts")
    order_replay = Replay(order_keys, "run_ts", [*runs[1:2], *runs[-1:]])
    line_replay = Replay(
        _read_line_keys(archive), "run_ts", compute_run_boundaries(runs)
    )
    streams = read_landing(spark, order_replay.folder, ORDERS), read_landing(
        spark, line_replay.folder, LINES
    )
    arrivals = Table(spark, f"{work_dir}/arrivals")
    matches = Table(spark, f"{work_dir}/matches")
    for delivery in range(NUM_DELIVERIES):
        order_replay.land(delivery)
        line_replay.land(delivery)
        join_order_line_streams(*streams, arrivals, matches, f"{work_dir}/progress")
    return matches.read()


def _read_line_keys(archive: Archive) -> DataFrame:
    """Read only the line item columns these jobs need, so the replay does not copy unused columns."""
    return archive.table(LINES).select(*BUSINESS_KEYS[LINES], "run_ts")
