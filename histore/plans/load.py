"""Entry point for all batch loads: full or incremental, for one or more runs, and for all or selected tables."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime
from enum import StrEnum
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row

from histore.functions.times import moment_sql
from histore.models import staging
from histore.operators.runs import filter_after
from histore.operators.scd import close_succeeded, revisable
from histore.plans.catalog import (
    LAYERS,
    MART,
    MODELS,
    RAW_VAULT,
    select,
    get_upstream_dependencies,
)
from histore.plans.key_tests import run_key_tests
from histore.plans.model import Increment, Model, LoadSettings, Write
from histore.plans.warehouse import Warehouse
from histore.sources.snapshots import MASTER, Archive, CurrentTables, Source
from histore.sources.tables import MergeStrategy, upsert

log = logging.getLogger(__name__)

# Independent tables in a layer load concurrently, so small jobs use the capacity that large ones leave idle.
MAX_CONCURRENT_TABLES = 9

# A table rebuilt from inputs of at most this many rows is shuffled by partition to avoid small files.
GATHERED_ROWS = 200_000

_MASTER_VIEW = "stg_master"
_STAGED_INPUTS = {**staging.VIEWS, _MASTER_VIEW: (MASTER, staging.stage_master)}


class LoadMode(StrEnum):
    """``FULL`` overwrites the selected tables; ``INCREMENTAL`` builds on their existing data."""

    FULL = "full"
    INCREMENTAL = "incremental"


class LoadStatus(StrEnum):
    LOADED = "loaded"
    UP_TO_DATE = "up to date"
    FAILED = "failed"
    BLOCKED = "blocked"


@dataclass(frozen=True)
class TableLoadResult:
    """Result of loading a single table."""

    status: LoadStatus
    seconds: float = 0.0
    rows_total: int | None = None
    error: Exception | None = None

    @property
    def succeeded(self) -> bool:
        return self.status in (LoadStatus.LOADED, LoadStatus.UP_TO_DATE)


@dataclass
class LoadReport:
    """Per-table load results, plus key test results if the tests were run."""

    load_ts: datetime
    tables: dict[str, TableLoadResult] = field(default_factory=dict)
    key_tests: list[Row] = field(default_factory=list)


class LoadError(RuntimeError):
    """Raised when tables fail to load. Successful tables are committed, so rerunning the load resumes it."""

    def __init__(self, report: LoadReport):
        failed_tables = [
            name
            for name, result in report.tables.items()
            if result.status is LoadStatus.FAILED
        ]
        super().__init__(
            f"The load of {report.load_ts} failed at {', '.join(failed_tables)}"
        )
        self.report = report


def load_warehouse(
    source: Source | None,
    warehouse: Warehouse,
    load_ts: datetime | Sequence[datetime],
    mode: LoadMode = LoadMode.INCREMENTAL,
    only: Iterable[str] = LAYERS,
    settings: LoadSettings = LoadSettings(),
    test_keys: bool = False,
) -> LoadReport:
    """Load the run ``load_ts`` layer by layer: staging, raw vault, master table, business vault, marts.

    Given multiple load timestamps, each table loads them in a single write, with the same result as
    loading them sequentially. ``only`` selects layers or tables; ``source`` may be ``None`` if none
    of them reads it.

    Each table commits its data together with its last loaded run. An incremental load initializes missing
    tables and skips up-to-date ones, so it is idempotent and can be restarted at any point.
    A full load first marks its tables as obsolete, so if it is interrupted, the next load still overwrites
    the remaining ones. Include their downstream tables, which would otherwise retain the discarded history.

    The staging views used by the load are registered as temp views. A seeded warehouse uses its stored
    master list as the current version and ignores the source's.

    With ``test_keys``, the keys written by these runs are tested. Results are logged and appended to
    ``audit/key_tests``; a failing test does not fail the load.
    """
    runs = (load_ts,) if isinstance(load_ts, datetime) else tuple(sorted(set(load_ts)))
    if not runs or any(run.tzinfo for run in runs):
        raise ValueError("A load needs at least one load time, in UTC without a zone")
    models = select(only)
    is_full_load = LoadMode(mode) is LoadMode.FULL
    withdrawn_runs = warehouse.withdrawn_runs()
    if rejected_runs := withdrawn_runs.intersection(runs):
        raise ValueError(
            f"The run {min(rejected_runs)} has been withdrawn from this warehouse"
        )
    staged_inputs = _stage_inputs(
        source and source.without(withdrawn_runs), warehouse, models, runs, is_full_load
    )
    executor = _LoadExecutor(warehouse, staged_inputs, runs, settings)
    if is_full_load:
        for model in reversed(models):
            warehouse.table(model.name).mark_obsolete()
    _validate_no_skipped_runs(warehouse, models, runs)
    report = LoadReport(runs[-1])
    for layer in LAYERS:
        report.tables.update(
            executor.layer([model for model in models if model.layer == layer])
        )
        if errors := [
            result.error for result in report.tables.values() if result.error
        ]:
            raise LoadError(report) from errors[0]
    if test_keys and any(model.key for model in models):
        report.key_tests = _record_key_tests(
            warehouse, models, runs[-1], since=None if is_full_load else runs[0]
        )
    return report


def get_source_runs(
    archive: Archive, only: Iterable[str] = LAYERS, is_seeded: bool = False
) -> list[datetime]:
    """Return the runs of the sources upstream of the selected layers or tables, skipping the master if seeded."""
    views = get_upstream_dependencies(model.name for model in select(only)) - (
        {_MASTER_VIEW} if is_seeded else set()
    )
    source_names = [name for view, (name, _) in _STAGED_INPUTS.items() if view in views]
    return archive.runs(*source_names) if source_names else []


def get_pending_runs(
    archive: Archive, warehouse: Warehouse, only: Iterable[str] = LAYERS
) -> list[datetime]:
    """Return the archived runs that at least one selected table has not loaded, excluding withdrawn runs."""
    watermark = min(
        warehouse.loaded_through(model.name) or datetime.min for model in select(only)
    )
    runs = get_source_runs(archive, only, warehouse.master_list.exists)
    withdrawn_runs = warehouse.withdrawn_runs()
    return [run for run in runs if run > watermark and run not in withdrawn_runs]


def get_latest_input_run(warehouse: Warehouse, only: Iterable[str]) -> datetime | None:
    """Return the latest run loaded by all stored inputs of the selected layers or tables."""
    models = select(only)
    inputs = {name for model in models for name in model.inputs if name in MODELS} - {
        model.name for model in models
    }
    return min(filter(None, map(warehouse.loaded_through, inputs)), default=None)


def _stage_inputs(
    source: Source | None,
    warehouse: Warehouse,
    models: Sequence[Model],
    runs: Sequence[datetime],
    is_full_load: bool,
) -> dict[str, DataFrame]:
    staged_inputs = {}
    for view in sorted(
        {name for model in models for name in model.inputs} & _STAGED_INPUTS.keys()
    ):
        name, stage_fn = _STAGED_INPUTS[view]
        if name == MASTER and warehouse.master_list.exists:
            staged_inputs[view] = stage_fn(
                _read_seeded_master(warehouse, runs[:1] if is_full_load else runs)
            )
        elif source is None:
            raise ValueError(f"This load reads {view} and so needs a source")
        else:
            staged_inputs[view] = stage_fn(source.delivery(name, runs))
    for view in staged_inputs.keys() & staging.VIEWS.keys():
        staged_inputs[view].createOrReplaceTempView(view)
    return staged_inputs


def _read_seeded_master(warehouse: Warehouse, runs: Sequence[datetime]) -> DataFrame:
    """Read the stored master list as the snapshot for the first run that has no master snapshot yet."""
    watermark = warehouse.loaded_through(MASTER) or datetime.min
    first_pending_run = next((run for run in runs if run > watermark), runs[0])
    return CurrentTables(lambda _: warehouse.master_list.read()).delivery(
        MASTER, [first_pending_run]
    )


def _validate_no_skipped_runs(
    warehouse: Warehouse, models: Sequence[Model], runs: Sequence[datetime]
) -> None:
    """Require raw tables to load the same runs: lines loaded a run before their order never reach the fact table."""
    watermarks = {
        warehouse.loaded_through(model.name)
        for model in models
        if model.layer == RAW_VAULT
    } - {None}
    for partial_run in sorted(watermarks)[1:]:
        if partial_run not in runs and partial_run < runs[-1]:
            raise ValueError(
                f"Only some raw tables have taken in the run {partial_run}; load that run again first"
            )


def _record_key_tests(
    warehouse: Warehouse,
    models: Sequence[Model],
    load_ts: datetime,
    since: datetime | None,
) -> list[Row]:
    results_df = run_key_tests(warehouse, models, since).selectExpr(
        f"{moment_sql(load_ts)} AS load_ts", "*"
    )
    warehouse.table("key_tests", "audit").append(results_df.coalesce(1))
    tests = results_df.collect()
    for test in tests:
        if not test.passed:
            message = "%s %s: %s test on %s fails for %d keys"
            log.warning(
                message,
                load_ts,
                test.table_name,
                test.test,
                test.columns,
                test.failing_keys,
            )
    log.info(
        "%s: %d of %d key tests passed",
        load_ts,
        sum(test.passed for test in tests),
        len(tests),
    )
    return tests


@dataclass(frozen=True)
class _LoadExecutor:
    warehouse: Warehouse
    staged: Mapping[str, DataFrame]
    runs: tuple[datetime, ...]
    settings: LoadSettings

    def layer(self, models: Sequence[Model]) -> dict[str, TableLoadResult]:
        """Load a layer's tables concurrently. Each table waits for its upstream dependencies."""
        futures: dict[str, Future[TableLoadResult]] = {}
        with ThreadPoolExecutor(MAX_CONCURRENT_TABLES) as pool:
            for model in models:
                upstream_futures = [
                    futures[name] for name in model.inputs if name in futures
                ]
                thread_target = inheritable_thread_target(self.warehouse.spark)(
                    self._attempt
                )
                futures[model.name] = pool.submit(
                    thread_target, model, upstream_futures
                )
        return {name: future.result() for name, future in futures.items()}

    def _attempt(
        self, model: Model, upstream_futures: Sequence[Future[TableLoadResult]]
    ) -> TableLoadResult:
        label = f"{self.runs[-1]} {model.layer}.{model.name}"
        if not all(future.result().succeeded for future in upstream_futures):
            log.error("%s: blocked by a failed input", label)
            return TableLoadResult(LoadStatus.BLOCKED)
        log.info("%s: started", label)
        start_time = time.monotonic()
        try:
            status = self._table(model)
        except Exception as error:
            elapsed_seconds = time.monotonic() - start_time
            log.error("%s: failed after %.1f s: %s", label, elapsed_seconds, error)
            return TableLoadResult(LoadStatus.FAILED, elapsed_seconds, error=error)
        result = TableLoadResult(
            status,
            time.monotonic() - start_time,
            self.warehouse.table(model.name).row_count,
        )
        log.info(
            "%s: %s in %.1f s, %d rows",
            label,
            status,
            result.seconds,
            result.rows_total,
        )
        return result

    def _table(self, model: Model) -> LoadStatus:
        table = self.warehouse.table(model.name)
        watermark = self.warehouse.loaded_through(model.name)
        pending_runs = tuple(
            run for run in self.runs if watermark is None or run > watermark
        )
        if not pending_runs:
            return LoadStatus.UP_TO_DATE
        overwrite = (
            table.is_obsolete or not table.exists or model.write is Write.REPLACE
        )
        existing_df = None if overwrite else table.rows_if_any()
        increment = Increment(pending_runs, watermark, existing_df, self.settings)
        input_dfs = [self._input(name, watermark) for name in model.inputs]
        output_df = model.build(increment, *input_dfs).selectExpr(*model.columns)

        new_watermark = pending_runs[-1].isoformat()
        if overwrite:
            input_row_counts = [
                self.warehouse.table(name).row_count
                for name in model.inputs
                if name in MODELS
            ]
            table.replace(
                output_df,
                new_watermark,
                gather=max(input_row_counts, default=0) <= GATHERED_ROWS,
            )
        elif model.write is Write.APPEND:
            table.append(output_df, new_watermark)
        elif model.write is Write.MERGE:
            table.merge(
                output_df, model.key, new_watermark, upsert(model.key, model.open_rows)
            )
        else:
            close_versions = partial(
                close_succeeded, key=model.key[0], first_run=pending_runs[0]
            )
            table.merge(
                output_df,
                model.key,
                new_watermark,
                MergeStrategy(close_versions, model.key[:1], revisable),
            )
        return LoadStatus.LOADED

    def _input(self, name: str, watermark: datetime | None) -> DataFrame:
        """Return the staged rows after ``watermark``, or a stored table without rows from later runs."""
        if name in self.staged:
            return filter_after(self.staged[name], "load_ts", watermark)
        input_watermark = self.warehouse.loaded_through(name)
        load_ts = self.runs[-1]
        if input_watermark is None or input_watermark < load_ts:
            raise RuntimeError(
                f"Its input {name} has not been loaded through {load_ts}"
            )
        df = self.warehouse.read(name)
        exclude_later_runs = input_watermark > load_ts and MODELS[name].layer != MART
        return (
            df.filter(f"load_ts <= {moment_sql(load_ts)}") if exclude_later_runs else df
        )
