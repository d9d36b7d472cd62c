"""Input sources for a load: an archive of historical snapshots, or current-state source tables.

A *run* is one extraction from the sources, identified by its start time. Run lists are kept on the driver
because they grow with the number of loads, not with data volume.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from histore.functions.times import moment, moment_sql
from histore.operators.runs import collect_run_times, find_effective_start
from histore.sources.schemas import SCHEMAS, conform_to_schema, read_source, source_path

CUSTOMERS = "src_customer"
ORDERS = "src_orders"
LINES = "src_lineitem"
MASTER = "customer_master"
SNAPSHOT_TABLES = (CUSTOMERS, ORDERS, LINES, MASTER)


class Source(Protocol):
    """Interface for supplying snapshot rows to a load."""

    def delivery(self, table_name: str, runs: Sequence[datetime]) -> DataFrame:
        """Return a snapshot table's rows for ``runs`` (oldest first), with a ``run_ts`` column."""

    def without(self, runs: Collection[datetime]) -> Source:
        """Return a view of this source that excludes ``runs``."""


class Archive:
    """A directory of source tables, each holding successive full snapshots identified by ``run_ts``."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        ignored_runs: Collection[datetime] = (),
    ):
        self.spark = spark
        self.folder = source_dir
        self._ignored_runs = ignored_runs
        self._tables: dict[str, DataFrame] = {}
        self._runs: dict[str, list[datetime]] = {}

    def table(self, table_name: str) -> DataFrame:
        """Return all rows of a source table, excluding ignored runs."""
        if table_name not in self._tables:
            df = read_source(self.spark, self.folder, table_name)
            should_filter = self._ignored_runs and table_name in SNAPSHOT_TABLES
            self._tables[table_name] = (
                df.filter(f"NOT {_run_filter_sql(self._ignored_runs)}")
                if should_filter
                else df
            )
        return self._tables[table_name]

    def without(self, runs: Collection[datetime]) -> Archive:
        return (
            Archive(self.spark, self.folder, {*self._ignored_runs, *runs})
            if runs
            else self
        )

    def runs(self, *table_names: str) -> list[datetime]:
        """Return the run timestamps of the given snapshot tables (all by default), oldest first."""
        table_names = table_names or SNAPSHOT_TABLES
        unscanned_tables = {
            name: self.table(name) for name in table_names if name not in self._runs
        }
        self._runs.update(collect_run_times(unscanned_tables, "run_ts"))
        return sorted({run for name in table_names for run in self._runs[name]})

    def last_day(self, *table_names: str) -> date:
        """Return the date of the latest run across the given tables."""
        return max(self.runs(*table_names), default=datetime.min).date()

    def delivery(self, table_name: str, runs: Sequence[datetime]) -> DataFrame:
        """Return the snapshot for each run. A customer master version stays in effect until the next one."""
        if table_name == MASTER:
            master_runs = self.runs(MASTER)
            runs = sorted(
                {find_effective_start(master_runs, run) for run in runs} - {None}
            )
        return self.table(table_name).filter(_run_filter_sql(runs))

    def newest(self, table_name: str) -> DataFrame:
        """Return the latest snapshot of the given table."""
        return self.delivery(table_name, self.runs(table_name)[-1:])

    def current_tables(self) -> CurrentTables:
        """Return a current-state source backed by each table's latest snapshot."""
        return CurrentTables(self.newest)


class CurrentTables:
    """Source tables that hold only their current state. Each load adds its own ``run_ts``.

    ``read_table`` returns a table by name from any storage, e.g. ``spark.table`` for catalog tables.
    """

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read = read_table

    @classmethod
    def in_folder(cls, spark: SparkSession, source_dir: str) -> CurrentTables:
        """Create a source from the tables in ``source_dir``, using the latest snapshot of any that keep history."""

        def read_table(table_name: str) -> DataFrame:
            df = spark.read.parquet(source_path(source_dir, table_name))
            return (
                Archive(spark, source_dir).newest(table_name)
                if "run_ts" in map(str.lower, df.columns)
                else df
            )

        return cls(read_table)

    def delivery(self, table_name: str, runs: Sequence[datetime]) -> DataFrame:
        if len(runs) != 1:
            raise ValueError("Tables without history can serve only one run at a time")
        return conform_to_schema(
            self._read(table_name).withColumn("run_ts", moment(runs[0])),
            table_name,
            SCHEMAS[table_name],
        )

    def without(self, runs: Collection[datetime]) -> CurrentTables:
        return self


def _run_filter_sql(runs: Collection[datetime]) -> str:
    return (
        f"run_ts IN ({', '.join(map(moment_sql, sorted(runs)))})" if runs else "false"
    )
