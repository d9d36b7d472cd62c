"""Tests for full, incremental, partial and interrupted warehouse loads."""

from __future__ import annotations

import logging
import shutil
from collections import defaultdict
from dataclasses import replace
from datetime import UTC, date, timedelta
from pathlib import Path

import pytest

from histore.operators.checks import null_rows, find_orphan_keys, find_duplicate_keys
from histore.plans import drills, jobs, key_tests, seed
from histore.plans.catalog import CORE_TABLES, MART, MODELS, RAW_VAULT, SEED, select
from histore.plans.contact_sources import load_contacts
from histore.plans.load import (
    LoadError,
    LoadMode,
    LoadStatus,
    load_warehouse,
    get_pending_runs,
)
from histore.plans.model import LoadSettings
from histore.plans.warehouse import Warehouse
from histore.reports import (
    audit,
    changes,
    customers,
    fulfilment,
    products,
    quality,
    revenue,
)
from histore.sources.snapshots import CUSTOMERS, LINES, ORDERS, SNAPSHOT_TABLES, Archive
from histore.statements import build_statement
from tests.archives import (
    T1,
    T2,
    T3,
    T4,
    make_customer,
    make_master_entry,
    line,
    make_messy_tables,
    make_order,
    write_archive,
)
from tests.compare import assert_matches_sql, to_multiset, to_sorted_tuples, run_sql


@pytest.fixture(scope="module")
def tables():
    return make_messy_tables(seed=2)


@pytest.fixture(scope="module")
def archive(spark, tables, tmp_path_factory):
    return Archive(spark, write_archive(tmp_path_factory.mktemp("archive"), **tables))


@pytest.fixture(scope="module")
def run_by_run(spark, archive, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    for run in archive.runs():
        load_warehouse(archive, warehouse, run)
    return warehouse


def assert_same_tables(actual, expected, table_names=CORE_TABLES):
    for name in table_names:
        expected_rows = to_multiset(expected.read(name))
        assert (to_multiset(actual.read(name)), actual.table(name).row_count) == (
            expected_rows,
            expected_rows.total(),
        ), name


def broken(*_):
    raise OSError("disk full")


def copy_latest_snapshots(tables, run):
    """Return a copy of each table's latest snapshot with `run_ts` set to `run`."""
    latest_runs = {
        name: max(row["run_ts"] for row in tables[name]) for name in SNAPSHOT_TABLES
    }
    return {
        name: [
            {**row, "run_ts": run}
            for row in tables[name]
            if row["run_ts"] == latest_runs[name]
        ]
        for name in latest_runs
    }


def test_tables_are_stored_in_layer_directories(run_by_run):
    table_dirs = {
        (path.parent.name, path.name) for path in Path(run_by_run.location).glob("*/*")
    }
    assert table_dirs == {(model.layer, model.name) for model in select()}
    assert len(CORE_TABLES) == 18


def test_batched_and_resumed_loads_match_sequential_load(spark, archive, run_by_run):
    *earlier_runs, last_run = archive.runs()
    warehouse = Warehouse.temporary(spark)
    load_warehouse(archive, warehouse, earlier_runs[:2])
    load_warehouse(archive, warehouse, earlier_runs)
    fact_before = to_multiset(warehouse.read("fct_sales"))

    drills.interrupt_load(
        archive, warehouse, last_run, during=["hub_order", "sat_customer_core"]
    )
    with pytest.raises(ValueError, match="load that run again first"):
        load_warehouse(
            archive.current_tables(), warehouse, last_run + timedelta(days=1)
        )
    drills.interrupt_load(archive, warehouse, last_run, during=["fct_sales"])
    assert to_multiset(warehouse.read("fct_sales")) == fact_before
    assert get_pending_runs(archive, warehouse) == [last_run]

    outcomes = load_warehouse(
        archive, Warehouse(spark, warehouse.location), last_run
    ).tables
    assert [
        name
        for name, outcome in outcomes.items()
        if outcome.status is LoadStatus.LOADED
    ] == ["fct_sales"]
    assert_same_tables(warehouse, run_by_run)


def test_load_does_not_rewrite_closed_versions_or_unchanged_months(spark, tmp_path):
    runs = [T1, T2, T3, T4]
    warehouse = Warehouse.temporary(spark)
    orders = [
        make_order(run, month, orderdate=date(2024, month, 1))
        for run in runs
        for month in (1, 2)
    ]
    lines = [line(run, 1) for run in runs] + [
        line(run, 2, quantity=run.day) for run in runs
    ]
    archive = Archive(
        spark, write_archive(tmp_path, src_orders=orders, src_lineitem=lines)
    )

    def get_fact_files():
        return set(
            to_sorted_tuples(
                warehouse.read("fct_sales"),
                "month(order_date_key)",
                "valid_from",
                "_metadata.file_path",
            )
        )

    load_warehouse(archive, warehouse, runs[:-1])
    files_before = get_fact_files()
    load_warehouse(archive, warehouse, T4)
    assert sorted(row[:2] for row in get_fact_files() & files_before) == [
        (1, T1),
        (2, T1),
        (2, T2),
    ]
    assert sorted(row[:2] for row in get_fact_files() - files_before) == [
        (2, T3),
        (2, T4),
    ]


@pytest.mark.parametrize(
    "batches",
    [[[T1], [T2], [T3], [T4]], [[T1, T2, T3, T4]]],
    ids=["run by run", "in one write"],
)
def test_lookback_applies_to_all_four_watermarks(spark, tmp_path, batches):
    runs = [T1, T2, T3, T4]
    warehouse = Warehouse.temporary(spark)
    tables = {
        "src_customer": [
            make_customer(run, key)
            for key, first_run in enumerate(runs[:3])
            for run in runs
            if run >= first_run
        ],
        "customer_master": [
            make_master_entry(T4, str(key), "EDITED") for key in range(3)
        ],
        "src_orders": [
            make_order(T1, 1),
            *(
                make_order(T4, 1 + n, orderdate=date(2024, 3, 1) - timedelta(n))
                for n in (1, 2)
            ),
        ],
        "src_lineitem": [
            line(run, 1, quantity=run_idx) for run_idx, run in enumerate(runs[:3])
        ]
        + [
            line(T4, 2, n, quantity=10 + n, shipdate=date(2024, 3, 2) - timedelta(n))
            for n in (1, 2)
        ]
        + [line(T4, 3, quantity=13)],
    }
    archive = Archive(spark, write_archive(tmp_path, **tables))
    for batch in batches:
        load_warehouse(
            archive, warehouse, batch, settings=LoadSettings(lookback_days=1)
        )
    assert to_sorted_tuples(
        warehouse.read("bv_customer_master_sat").filter("segment = 'EDITED'"),
        "hub_load_ts",
    ) == [(T2,), (T3,)]
    assert to_sorted_tuples(
        warehouse.read("fct_sales"), "quantity", "valid_from", "is_current", "load_ts"
    ) == [
        (0, T1, False, T3),
        (1, T2, False, T4),
        (2, T3, True, T4),
        (11, T4, True, T4),
    ]


def test_seeded_warehouse_ignores_source_master_data(spark, tables, archive, tmp_path):
    first_run = archive.runs(CUSTOMERS, ORDERS, LINES)[0]
    accepted_rows = [
        row[2:6]
        for row in run_sql(archive.folder, build_statement("seed_master_load"))[1]
        if row[-1] is None
    ]
    master_snapshot = [
        make_master_entry(first_run, str(key), *values)
        for key, *values in accepted_rows
    ]
    expected_sql = f"""
        SELECT
            d.h_customer_pk, d.valid_from, d.is_current, customer_name, business_segment, vip_flag, manager_id,
            count(sales_key), coalesce(sum(net_amount), 0)
        FROM ({build_statement("dim_customer")}) d
        LEFT JOIN ({build_statement("fct_sales_merge")}) f ON f.customer_key = d.customer_key AND f.is_current
        GROUP BY ALL
    """
    _, expected_rows = run_sql(
        write_archive(tmp_path, **{**tables, "customer_master": master_snapshot}),
        expected_sql,
    )
    assert to_multiset(
        seed.seeded_warehouse_load(spark, archive.folder)
    ) == to_multiset(expected_rows)
    assert {row[4] for row in expected_rows} > {"UNKNOWN"}


def test_live_load_publishes_staging_views_and_audits_every_key(
    spark, tables, archive, tmp_path
):
    last_run = archive.runs()[-1]
    session = spark.newSession()
    live_tables = copy_latest_snapshots(tables, last_run)
    earlier_snapshots = {
        name: [row for row in tables[name] if row["run_ts"] < last_run]
        for name in live_tables
    }
    reference_archive = write_archive(
        tmp_path,
        **{name: earlier_snapshots[name] + live_tables[name] for name in live_tables},
    )
    audit_df = jobs.live_load_audit(session, archive.folder)
    expected = []
    for name, satellite in jobs.RAW_SATELLITES.items():
        (view,), key_column = MODELS[name].inputs, satellite.key.name
        live_rows_sql = f"({build_statement(view)}) WHERE load_ts = '{last_run}'"
        staged_sql = f"SELECT {key_column}, list({satellite.hashdiff}) FROM {live_rows_sql} GROUP BY 1"
        versions_sql = f"SELECT {key_column}, list((load_ts, hashdiff) ORDER BY load_ts) FROM ({build_statement(name)}) GROUP BY 1"
        versions_by_key = defaultdict(
            lambda: [(None, None)], run_sql(reference_archive, versions_sql)[1]
        )
        for hash_key, staged_hashdiffs in run_sql(reference_archive, staged_sql)[1]:
            *prior_versions, (version_ts, hashdiff) = versions_by_key[hash_key]
            if version_ts == last_run:
                outcome = "changed" if prior_versions else "new"
            else:
                outcome = "unchanged" if hashdiff in staged_hashdiffs else "shut_out"
            expected.append(
                (name, hash_key, last_run, len(staged_hashdiffs), version_ts, outcome)
            )
    assert to_multiset(audit_df) == to_multiset(expected)
    assert {row[-1] for row in expected} == {"new", "changed", "unchanged", "shut_out"}
    assert (
        session.table("stg_orders").columns
        == run_sql(reference_archive, build_statement("stg_orders"))[0]
    )


def test_multi_source_satellite_load_is_incremental_and_idempotent(spark, archive):
    table = Warehouse.temporary(spark).table("contacts", RAW_VAULT)
    snapshots_df = archive.table(CUSTOMERS)
    feed_df = archive.table("contact_feed")
    load_contacts(
        snapshots_df.filter("day(run_ts) < 10"),
        feed_df.filter("day(sent_at) < 11"),
        table,
    )
    for _ in range(2):
        load_contacts(snapshots_df, feed_df, table)
    assert_matches_sql(
        table.read(), "sat_customer_contact_multi_source", archive.folder
    )


def test_lagging_layer_ignores_later_upstream_runs(spark, archive, run_by_run):
    runs = archive.runs()
    warehouse = Warehouse.temporary(spark)
    load_warehouse(archive, warehouse, runs, only=[RAW_VAULT, SEED])
    load_warehouse(None, warehouse, runs[:3], only=["business_vault", MART])
    for name in ("bv_customer_master_sat", "pit_customer", "pit_order"):
        assert to_multiset(warehouse.read(name)) == to_multiset(
            r for r in run_by_run.read(name).collect() if r.load_ts <= runs[2]
        )
    load_warehouse(None, warehouse, runs, only=["business_vault", MART])
    assert_same_tables(warehouse, run_by_run)


@pytest.mark.parametrize("run", [0, -1])
def test_reloading_completed_run_is_noop(archive, run_by_run, run):
    outcomes = load_warehouse(archive, run_by_run, archive.runs()[run]).tables
    assert {outcome.status for outcome in outcomes.values()} == {LoadStatus.UP_TO_DATE}


def test_full_refresh_matches_single_initial_load(spark, tables, archive, tmp_path):
    last_run = archive.runs()[-1]
    single_run_archive = write_archive(
        tmp_path, **copy_latest_snapshots(tables, last_run)
    )
    assert_matches_sql(
        jobs.full_refresh_load(spark, archive.folder),
        "incremental_load",
        single_run_archive,
    )

    warehouse = Warehouse.temporary(spark)
    load_warehouse(archive, warehouse, archive.runs())
    load_warehouse(archive.current_tables(), warehouse, last_run, LoadMode.FULL)
    assert_matches_sql(warehouse.sales(), "marts_refresh", single_run_archive)


def test_next_load_resumes_interrupted_full_refresh(spark, archive, monkeypatch):
    warehouse = Warehouse.temporary(spark)
    hubs = ["hub_customer", "hub_order"]
    last_run = archive.runs()[-1]
    load_warehouse(archive, warehouse, archive.runs(), only=hubs)
    rows_before = to_multiset(warehouse.read("hub_order"))
    with monkeypatch.context() as patch, pytest.raises(LoadError):
        patch.setitem(MODELS, "hub_order", replace(MODELS["hub_order"], build=broken))
        load_warehouse(
            archive.current_tables(), warehouse, last_run, LoadMode.FULL, hubs
        )
    assert to_multiset(warehouse.read("hub_order")) == rows_before

    outcomes = load_warehouse(
        archive.current_tables(), warehouse, last_run, only=hubs
    ).tables
    assert [outcomes[name].status for name in hubs] == [
        LoadStatus.UP_TO_DATE,
        LoadStatus.LOADED,
    ]
    assert set(to_sorted_tuples(warehouse.read("hub_order"), "load_ts")) == {
        (last_run,)
    }


def test_empty_sources_produce_empty_tables(spark, tmp_path):
    assert jobs.incremental_load(spark, write_archive(tmp_path)).collect() == []


def test_table_failure_blocks_downstream_tables_and_is_logged(
    spark, archive, monkeypatch, caplog
):
    monkeypatch.setitem(
        MODELS,
        "eff_sat_order_status",
        replace(MODELS["eff_sat_order_status"], build=broken),
    )
    caplog.set_level(logging.INFO, "histore")
    warehouse = Warehouse.temporary(spark)
    with pytest.raises(LoadError, match="failed at eff_sat_order_status") as exc_info:
        load_warehouse(archive, warehouse, T1)
    outcomes = exc_info.value.report.tables
    assert (outcomes["pit_order"].status, outcomes["pit_customer"].status) == (
        LoadStatus.BLOCKED,
        LoadStatus.LOADED,
    )
    assert not any(
        warehouse.table(name).exists for name in ("pit_order", "dim_date", "fct_sales")
    )
    for message in (
        "hub_order: started",
        "hub_order: loaded in",
        "status: failed after",
        "pit_order: blocked",
    ):
        assert message in caplog.text


def test_invalid_load_requests_raise(spark, archive):
    warehouse = Warehouse.temporary(spark)
    with pytest.raises(ValueError, match="No such table or layer: hub_supplier"):
        load_warehouse(archive, warehouse, T1, only=["hub_supplier"])
    with pytest.raises(ValueError, match="needs a source"):
        load_warehouse(None, warehouse, T1)
    with pytest.raises(ValueError, match="without a zone"):
        load_warehouse(archive, warehouse, T1.replace(tzinfo=UTC))
    with pytest.raises(LoadError) as exc_info:
        load_warehouse(None, warehouse, T1, only=["dim_date"])
    assert "sat_order_core has not been loaded" in str(exc_info.value.__cause__)


def test_key_tests_only_fail_on_source_orphans_after_successful_load(spark, archive):
    failed_df = jobs.warehouse_key_tests(spark, archive.folder).filter("NOT passed")
    missing_keys_sql = f"""
        SELECT link_name, 'relationship', hub_name, count(*) FROM ({build_statement("dq_relationships")})
        WHERE problem = 'missing' GROUP BY ALL
    """
    expected = sorted(run_sql(archive.folder, missing_keys_sql)[1])
    assert (
        to_sorted_tuples(
            failed_df, "table_name", "test", "parent_table", "failing_keys"
        )
        == expected
        != []
    )


def test_key_tests_match_individual_checks_on_corrupted_tables(spark, run_by_run):
    warehouse = Warehouse.temporary(spark)
    versions_df = run_by_run.read("dim_customer")
    missing_valid_from_df = versions_df.limit(2).drop("valid_from")
    warehouse.table("dim_customer").replace(
        versions_df.union(versions_df.limit(3)).unionByName(missing_valid_from_df, True)
    )
    warehouse.table("hub_customer").replace(
        run_by_run.read("hub_customer").filter("bk_customer_id > 4")
    )

    def find_violations(test):
        keys_df = warehouse.read(test.table).select(*test.columns)
        if test.kind == "unique":
            return find_duplicate_keys(keys_df.dropna(), test.columns)
        if test.kind == "not_null":
            return null_rows(keys_df, test.columns).distinct()
        return find_orphan_keys(keys_df, warehouse.read(test.parent), test.columns)

    model = MODELS["dim_customer"]
    expected = [
        (test.kind, ",".join(test.columns), find_violations(test).count())
        for test in key_tests.derive_key_tests(model)
    ]
    assert to_sorted_tuples(
        key_tests.run_key_tests(warehouse, [model]), "test", "columns", "failing_keys"
    ) == sorted(expected)
    assert {kind for kind, _, failure_count in expected if failure_count} == {
        "unique",
        "not_null",
        "relationship",
    }


def test_incremental_key_tests_validate_new_keys_against_full_table(spark, run_by_run):
    warehouse = Warehouse.temporary(spark)
    hub_df = run_by_run.read("hub_order")
    versions_df = run_by_run.read("sat_order_core")

    def make_df(template_df, *keys):
        keys_df = spark.createDataFrame(
            keys, "h_order_pk string, load_ts timestamp_ntz"
        )
        return template_df.limit(0).unionByName(keys_df, allowMissingColumns=True)

    warehouse.table("hub_order").replace(
        make_df(
            hub_df, ("old twice", T1), ("old twice", T1), ("again", T1), ("again", T2)
        )
    )
    warehouse.table("sat_order_core").replace(
        make_df(versions_df, ("old orphan", T1), ("orphan", T2), ("old twice", T2))
    )
    for since, failure_count in ((None, 2), (T2, 1)):
        failed_df = key_tests.run_key_tests(
            warehouse, select(["hub_order", "sat_order_core"]), since
        ).filter("NOT passed")
        assert to_sorted_tuples(failed_df, "test", "failing_keys") == [
            ("relationship", failure_count),
            ("unique", failure_count),
        ]


def test_reports_on_warehouse_tables_match_reference_sql(archive, run_by_run):
    read = run_by_run.read
    requests_df = archive.table("asof_requests")
    sales_df = run_by_run.sales_for_reports()
    dim_customer_df = read("dim_customer")
    satellite_dfs = [
        read(name)
        for name in (
            "sat_customer_core",
            "sat_customer_contact",
            "bv_customer_master_sat",
        )
    ]
    results = {
        "revenue_rollup": revenue.rollup(sales_df, dim_customer_df),
        "daily_revenue_trend": revenue.compute_daily_trend(sales_df, read("dim_date")),
        "manager_portfolio": customers.summarize_manager_portfolios(
            sales_df, dim_customer_df
        ),
        "customer_state_as_of": audit.get_customer_states_as_of(
            requests_df, *satellite_dfs
        ),
        "order_status_as_of": audit.get_order_statuses_as_of(
            requests_df, read("eff_sat_order_status")
        ),
        "order_status_transitions": fulfilment.summarize_status_transitions(
            read("sat_order_core")
        ),
        "delivery_performance": fulfilment.compute_delivery_metrics(
            read("sat_order_lineitem_measures")
        ),
        "dq_interval_integrity": quality.check_interval_integrity(run_by_run),
        "revenue_as_was_as_is": revenue.compute_market_shifts(
            sales_df, dim_customer_df
        ),
        "revenue_restatement": revenue.compute_revenue_restatements(
            read("fct_sales"), archive.runs(ORDERS, LINES)
        ),
        "top_products_by_month": products.rank_top_products(sales_df),
        "product_abc": products.assign_abc_classes(sales_df, read("dim_product")),
        "customer_rfm": customers.add_rfm_scores(
            customers.compute_rfm_metrics(sales_df, archive.last_day(ORDERS, LINES))
        ),
        "cohort_retention": customers.compute_cohort_retention(sales_df),
        "customer_change_log": changes.get_customer_changes(
            *satellite_dfs, points=read("pit_customer")
        ),
    }
    for name, result_df in results.items():
        assert_matches_sql(result_df, name, archive.folder)
