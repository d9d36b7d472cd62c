"""Recovery drills that use real snapshots to show that loads are resumable and idempotent."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from histore.functions.times import OPEN_END_DATE, moment_sql
from histore.operators.joins import union_all
from histore.plans.backfill import backfill_before_last_run, get_runs_to_load
from histore.plans.catalog import CORE_TABLES, MODELS
from histore.plans.load import LoadError, load_warehouse
from histore.plans.warehouse import Warehouse
from histore.sources.snapshots import Archive, Source
from histore.sources.tables import Table


class InjectedFailure(RuntimeError):
    """Raised by a drill to simulate a load failure."""


class _FailingTable(Table):
    """A table that writes its data files, then fails just before committing them."""

    def _commit(self, *_: object) -> None:
        raise InjectedFailure(f"Stopped on purpose while writing {self.path}")


class _FailingWarehouse(Warehouse):
    def __init__(self, warehouse: Warehouse, failing_tables: Collection[str]):
        super().__init__(warehouse.spark, warehouse.location)
        for name in failing_tables:
            table = warehouse.table(name)
            self._tables[name] = _FailingTable(
                warehouse.spark,
                table.path,
                table.partition_by,
                table.hashes,
                table.derived,
            )


def interrupt_load(
    source: Source, warehouse: Warehouse, load_ts: datetime, during: Collection[str]
) -> None:
    """Run an incremental load, injecting a write failure into each table named in ``during``."""
    try:
        load_warehouse(source, _FailingWarehouse(warehouse, during), load_ts)
    except LoadError as exc:
        errors = [
            outcome.error for outcome in exc.report.tables.values() if outcome.error
        ]
        if not all(isinstance(error, InjectedFailure) for error in errors):
            raise
    else:
        raise RuntimeError(
            f"The load of {load_ts} did not write {', '.join(during)}, so it never stopped"
        )


def resume_interrupted_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interrupt the last run's load twice, resume it to completion, and return row counts per table.

    The first failure leaves only the hubs, links and order satellite loaded; the second occurs during the
    fact table write. Each attempt reopens the warehouse, so it relies only on persisted state.
    """
    archive = Archive(spark, source_dir)
    warehouse, run = backfill_before_last_run(archive)
    failing_tables = (
        "sat_customer_core",
        "sat_customer_contact",
        "sat_order_lineitem_measures",
    )
    interrupt_load(archive, warehouse, run, during=failing_tables)
    interrupt_load(archive, warehouse, run, during=["fct_sales"])
    warehouse = Warehouse(spark, warehouse.location)
    load_warehouse(archive, warehouse, run)
    return union_all(
        warehouse.read(name).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS rows_total",
            _count_run_rows_sql(name, run),
            _count_open_rows_sql(name),
        )
        for name in CORE_TABLES
    )


def reload_unchanged_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the next day's load on unchanged sources and return each table's row counts before and after."""
    archive = Archive(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    backfill_report = load_warehouse(archive, warehouse, get_runs_to_load(archive))
    next_day = backfill_report.load_ts + timedelta(days=1)
    load_warehouse(archive.current_tables(), warehouse, next_day)
    return union_all(
        warehouse.read(name).selectExpr(
            f"'{name}' AS table_name",
            f"{backfill_report.tables[name].rows_total}L AS rows_before",
            "count(*) AS rows_after",
            _count_run_rows_sql(name, next_day),
        )
        for name in CORE_TABLES
    )


def _count_run_rows_sql(name: str, run: datetime) -> str:
    has_load_ts = "load_ts" in MODELS[name].columns
    return _count_if(
        f"load_ts = {moment_sql(run)}" if has_load_ts else None, "rows_of_run"
    )


def _count_open_rows_sql(name: str) -> str:
    end_col = next(
        (
            column
            for column in ("effective_to", "valid_to")
            if column in MODELS[name].columns
        ),
        None,
    )
    return _count_if(
        f"CAST({end_col} AS DATE) = {moment_sql(OPEN_END_DATE)}" if end_col else None,
        "open_rows",
    )


def _count_if(condition: str | None, alias: str) -> str:
    """Build a SQL expression that counts rows matching ``condition``, or is null if no condition is given."""
    return (
        f"count_if({condition}) AS {alias}"
        if condition
        else f"CAST(NULL AS BIGINT) AS {alias}"
    )
