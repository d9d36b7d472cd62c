"""Helpers for streaming from a landing directory and replaying archived tables into one."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from histore.functions.times import moment_sql
from histore.session import create_work_dir
from histore.sources.files import FileSystem
from histore.sources.schemas import get_schema_ddl
from histore.sources.tables import Table

# Number of deliveries a replayed table is split into. The job stops and restarts after each one.
NUM_DELIVERIES = 3


def read_landing(spark: SparkSession, landing_dir: str, source: str) -> DataFrame:
    """Stream the Parquet files under ``landing_dir`` using the declared schema of ``source``."""
    return spark.readStream.schema(get_schema_ddl(source)).parquet(
        landing_dir, recursiveFileLookup=True
    )


def run_available_now(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
) -> None:
    """Process all data that has arrived since the checkpoint in ``checkpoint_dir``, then stop.

    After a crash, Spark retries the unfinished batch with the same id. ``write_batch`` must therefore
    either be idempotent, or commit the batch id with its rows and check `is_batch_committed` first.
    """
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    writer.foreachBatch(write_batch).trigger(
        availableNow=True
    ).start().awaitTermination()


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether this batch is already committed to a table that tracks batch ids."""
    if table.position is not None and table.position > batch_id:
        raise RuntimeError(
            f"{table.path} is ahead of the stream's checkpoint; the two must be reset together"
        )
    return table.position == batch_id


class Replay:
    """Splits an archived table's unmodified rows into deliveries that can be landed one at a time.

    Each of the ``boundaries`` is a delivery's exclusive upper bound on the column named by ``time``.
    """

    def __init__(self, df: DataFrame, time: str, boundaries: Sequence[datetime]):
        self._rows = df
        self._root = create_work_dir(df.sparkSession, "replay")
        self._files = FileSystem(df.sparkSession, self._root)
        self.folder = f"{self._root}/landed"
        self._files.make_folder(self.folder)
        delivery_expr = " + ".join(
            [
                "0",
                *(
                    f"CAST({time} >= {moment_sql(boundary)} AS INT)"
                    for boundary in boundaries
                ),
            ]
        )
        df.selectExpr("*", f"{delivery_expr} AS delivery").write.partitionBy(
            "delivery"
        ).parquet(f"{self._root}/waiting")

    def land(self, delivery: int) -> None:
        """Move a delivery to the landing directory in a single rename. An empty delivery lands as an empty file."""
        pending_dir = f"{self._root}/waiting/delivery={delivery}"
        if not self._files.exists(pending_dir):
            self._rows.limit(0).write.parquet(pending_dir)
        self._files.rename(pending_dir, f"{self.folder}/{delivery}")


def compute_run_boundaries(runs: Sequence[datetime]) -> list[datetime]:
    """Return boundaries that give each delivery roughly the same number of complete runs."""
    return (
        [
            runs[len(runs) * delivery // NUM_DELIVERIES]
            for delivery in range(1, NUM_DELIVERIES)
        ]
        if runs
        else []
    )


def replay_feed(feed: DataFrame) -> Replay:
    """Split a message feed into deliveries that cover equal intervals of ``sent_at``."""
    min_ts, max_ts = feed.selectExpr("min(sent_at)", "max(sent_at)").first()
    boundaries = (
        [
            min_ts + (max_ts - min_ts) * delivery / NUM_DELIVERIES
            for delivery in range(1, NUM_DELIVERIES)
        ]
        if min_ts
        else []
    )
    return Replay(feed, "sent_at", boundaries)
