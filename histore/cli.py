"""Command-line interface (``python -m histore``), invoked by a scheduler once per run."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from histore.plans.catalog import LAYERS, MODELS, select
from histore.plans.key_tests import run_key_tests
from histore.plans.load import (
    LoadMode,
    load_warehouse,
    get_pending_runs,
    get_latest_input_run,
)
from histore.plans.model import LoadSettings
from histore.plans.seed import load_seed
from histore.plans.warehouse import Warehouse
from histore.plans.withdrawal import withdraw_run
from histore.reports.quality import INTERVAL_FAULTS, INTERVALS, check_interval_integrity
from histore.session import build_session
from histore.sources.master_csv import read_master_csv
from histore.sources.snapshots import Archive, CurrentTables


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the process's exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("histore").setLevel(logging.INFO)
    spark = spark or build_session(settings=dict(arguments.conf))
    return arguments.command(arguments, Warehouse(spark, arguments.warehouse))


def _run_load(arguments: argparse.Namespace, warehouse: Warehouse) -> int:
    if arguments.master_csv:
        _run_seed(arguments, warehouse)
    source = (
        CurrentTables.in_folder(warehouse.spark, arguments.source)
        if arguments.source
        else None
    )
    latest_run = None if source else get_latest_input_run(warehouse, arguments.only)
    load_ts = arguments.load_ts or latest_run or datetime.now(UTC).replace(tzinfo=None)
    load_warehouse(
        source, warehouse, load_ts, arguments.mode, **_build_load_options(arguments)
    )
    return 0


def _run_catch_up(arguments: argparse.Namespace, warehouse: Warehouse) -> int:
    archive = Archive(warehouse.spark, arguments.source)
    if pending_runs := get_pending_runs(archive, warehouse, arguments.only):
        load_warehouse(
            archive, warehouse, pending_runs, **_build_load_options(arguments)
        )
    return 0


def _run_withdraw(arguments: argparse.Namespace, warehouse: Warehouse) -> int:
    withdraw_run(
        Archive(warehouse.spark, arguments.source),
        warehouse,
        arguments.run,
        _build_settings(arguments),
    )
    return 0


def _run_seed(arguments: argparse.Namespace, warehouse: Warehouse) -> int:
    accepted, rejected = load_seed(
        read_master_csv(warehouse.spark, arguments.master_csv), warehouse
    )
    print(
        f"{accepted.row_count} lines accepted, {rejected.row_count} set aside in {rejected.path}"
    )
    return 0


def _run_tests(arguments: argparse.Namespace, warehouse: Warehouse) -> int:
    models = select(arguments.only)
    results = run_key_tests(warehouse, models).collect()
    for result in results:
        status = "passed" if result.passed else f"FAILED for {result.failing_keys} keys"
        print(f"{result.table_name}: {result.test} on {result.columns} {status}")
    all_passed = all(result.passed for result in results)
    versioned_tables = [model.name for model in models if model.name in INTERVALS]
    for counts in (
        check_interval_integrity(warehouse, versioned_tables).collect()
        if versioned_tables
        else []
    ):
        violations = ", ".join(
            f"{violation} {counts[violation]}"
            for violation in INTERVAL_FAULTS
            if counts[violation]
        )
        print(
            f"{counts.table_name}: intervals {f'FAILED with {violations}' if violations else 'passed'}"
        )
        all_passed = all_passed and not violations
    return 0 if all_passed else 1


def _run_compact(arguments: argparse.Namespace, warehouse: Warehouse) -> int:
    for model in select(arguments.only):
        table = warehouse.table(model.name)
        table.compact()
        for path in table.unused_paths():
            print(path)
    return 0


def _build_settings(arguments: argparse.Namespace) -> LoadSettings:
    return LoadSettings(
        None if arguments.no_date_marks else arguments.lookback_days,
        arguments.iso_weeks,
    )


def _build_load_options(arguments: argparse.Namespace) -> dict[str, Any]:
    return {
        "only": arguments.only,
        "settings": _build_settings(arguments),
        "test_keys": not arguments.skip_tests,
    }


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--warehouse", required=True, help="the warehouse's folder"
    )
    common_parser.add_argument(
        "--conf",
        action="append",
        type=_parse_setting,
        default=[],
        metavar="KEY=VALUE",
        help="for Spark",
    )
    selection_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    selection_parser.add_argument(
        "--only",
        nargs="+",
        choices=[*LAYERS, *MODELS],
        default=LAYERS,
        metavar="NAME",
        help="layers or tables",
    )
    settings_parser = argparse.ArgumentParser(add_help=False)
    settings_parser.add_argument(
        "--lookback-days",
        type=int,
        default=0,
        help="let in late rows and older customers' edits",
    )
    settings_parser.add_argument(
        "--no-date-marks",
        action="store_true",
        help="compare every order and line, however old",
    )
    settings_parser.add_argument(
        "--iso-weeks",
        action="store_true",
        help="number the calendar's days from Monday",
    )
    load_options_parser = argparse.ArgumentParser(
        add_help=False, parents=[selection_parser, settings_parser]
    )
    load_options_parser.add_argument(
        "--skip-tests",
        action="store_true",
        help="leave out the tests on the written keys",
    )

    parser = argparse.ArgumentParser(
        prog="histore", description="Load and test a history-keeping order warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    load = subparsers.add_parser(
        "load",
        parents=[load_options_parser],
        help="load the sources as they stand now, as one run",
    )
    load.add_argument(
        "--source",
        help="the folder of source tables; not needed above the raw vault and seed",
    )
    load.add_argument(
        "--master-csv", help="seed the master list from this CSV file or folder first"
    )
    load.add_argument(
        "--load-ts",
        type=_parse_utc_timestamp,
        help="ISO time (default: now; without a source, the last stored run)",
    )
    load.add_argument(
        "--mode", type=LoadMode, choices=list(LoadMode), default=LoadMode.INCREMENTAL
    )
    load.set_defaults(command=_run_load)

    catch_up = subparsers.add_parser(
        "catch-up",
        parents=[load_options_parser],
        help="load all archived runs that are missing",
    )
    catch_up.add_argument(
        "--source", required=True, help="the folder of snapshot tables with run_ts"
    )
    catch_up.set_defaults(command=_run_catch_up)

    withdraw = subparsers.add_parser(
        "withdraw",
        parents=[common_parser, settings_parser],
        help="take a bad run back out",
    )
    withdraw.add_argument(
        "--source",
        required=True,
        help="the folder of snapshot tables with the later runs",
    )
    withdraw.add_argument(
        "--run", type=_parse_utc_timestamp, required=True, help="the bad run's ISO time"
    )
    withdraw.set_defaults(command=_run_withdraw)

    seed = subparsers.add_parser(
        "seed",
        parents=[common_parser],
        help="store master CSV files for all later loads",
    )
    seed.add_argument(
        "--master-csv", required=True, help="a CSV file or a folder of them"
    )
    seed.set_defaults(command=_run_seed)

    test = subparsers.add_parser(
        "test",
        parents=[selection_parser],
        help="test keys and intervals; exit with 1 on a failure",
    )
    test.set_defaults(command=_run_tests)

    compact = subparsers.add_parser(
        "compact",
        parents=[selection_parser],
        help="merge small files and list unused ones",
    )
    compact.set_defaults(command=_run_compact)
    return parser
