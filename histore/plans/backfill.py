"""Backfill a new temporary warehouse from a snapshot archive."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import SparkSession

from histore.plans.catalog import LAYERS, MODELS, select, get_upstream_dependencies
from histore.plans.load import LoadMode, load_warehouse, get_source_runs
from histore.plans.warehouse import Warehouse
from histore.sources.snapshots import Archive

# Sentinel load timestamp for an archive with no runs. Loading it produces empty tables.
NO_RUN = datetime(1900, 1, 1)


def get_runs_to_load(archive: Archive, only: Iterable[str] = LAYERS) -> list[datetime]:
    """Return the source runs for the given layers or tables, or ``[NO_RUN]`` if there are none."""
    return get_source_runs(archive, only) or [NO_RUN]


def backfill_before_last_run(archive: Archive) -> tuple[Warehouse, datetime]:
    """Backfill all layers with every run except the last, and return the warehouse and that last run."""
    *earlier_runs, last_run = get_runs_to_load(archive)
    warehouse = Warehouse.temporary(archive.spark)
    if earlier_runs:
        load_warehouse(archive, warehouse, earlier_runs)
    return warehouse, last_run


def backfill_and_load(spark: SparkSession, source_dir: str, target: str) -> Warehouse:
    """Load a table or layer as a new deployment would: backfill history, then run the daily load."""
    archive, warehouse, runs = _prepare_inputs(spark, source_dir, target)
    for batch in filter(None, (runs[:-1], runs[-1:])):
        load_warehouse(archive, warehouse, batch, only=[target])
    return warehouse


def rebuild(spark: SparkSession, source_dir: str, target: str) -> Warehouse:
    """Fully refresh a table or layer as of the last run, from upstream tables loaded with all runs."""
    _, warehouse, runs = _prepare_inputs(spark, source_dir, target)
    load_warehouse(None, warehouse, runs[-1], LoadMode.FULL, only=[target])
    return warehouse


def _prepare_inputs(
    spark: SparkSession, source_dir: str, target: str
) -> tuple[Archive, Warehouse, list[datetime]]:
    archive = Archive(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    runs = get_runs_to_load(archive, [target])
    target_tables = {model.name for model in select([target])}
    load_warehouse(
        archive,
        warehouse,
        runs,
        only=(get_upstream_dependencies(target_tables) - target_tables) & MODELS.keys(),
    )
    return archive, warehouse, runs
