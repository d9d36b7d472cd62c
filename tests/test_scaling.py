"""Physical plan properties required to handle large or skewed data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from histore.models.business_vault import build_customer_product_paths
from histore.models.raw_vault import HUB_PRODUCT, SAT_CUSTOMER_CORE
from histore.models.virtual import VirtualVault
from histore.operators.joins import null_safe_join
from histore.operators.temporal import get_max_per_key, with_versions_as_of
from histore.plans import key_tests
from histore.plans.catalog import MODELS, RAW_VAULT
from histore.plans.load import load_warehouse
from histore.plans.model import Increment
from histore.plans.warehouse import Warehouse
from histore.reports import changes, products, quality, revenue
from histore.session import checkpoint
from histore.sources.snapshots import Archive
from histore.streaming import contacts
from tests.compare import get_final_plan


@pytest.fixture
def skewed(spark, settings):
    """Return a DataFrame with a third of its rows on one key, and scale Spark's skew thresholds down to match."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
        }
    )
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS t"
    )


def test_max_per_key_reduces_hot_key_before_shuffle(skewed):
    pre_shuffle_plan = get_final_plan(get_max_per_key(skewed, ["k"], ["t"])).split(
        "Exchange"
    )[1]
    assert re.search(r"WindowGroupLimit .* 1, Partial", pre_shuffle_plan)


def test_join_to_own_aggregate_uses_skew_join(skewed):
    joined_df = null_safe_join(skewed, skewed.groupBy("k").count(), ["k"])
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("k").agg(F.max("t"), F.max("count"))
    )


def test_as_of_lookup_uses_skew_join(spark, skewed):
    history_df = spark.range(1000).selectExpr("id div 4 AS k", "id AS load_ts")
    assert "skew=true" in get_final_plan(
        with_versions_as_of(skewed, {"found": history_df}, ["k"], "t")
    )


def test_skewed_customer_messages_are_distributed_across_tasks(skewed, many_partitions):
    placeholder_columns = (
        f"'' AS {name}" for name in ("phone", "account_balance", "customer_address")
    )
    messages_df = skewed.selectExpr(
        "k AS h_customer_pk",
        "timestampadd(MICROSECOND, t div 100000, TIMESTAMP_NTZ '2024-01-01') AS effective_from",
        "t AS change_id",
        "string(t) AS hashdiff",
        *placeholder_columns,
    )
    assert "skew=true" in get_final_plan(
        contacts.filter_by_batch_customers(messages_df, messages_df)
    )
    task_counts_df = (
        contacts.build_contact_versions(messages_df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert task_counts_df.agg(F.max("count")).first()[0] < 60_000 / 6


@pytest.fixture
def scans(settings):
    """Return a function that lists a plan's file scans of a given table."""
    settings(
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.exchange.reuse": "false",
        }
    )
    return lambda plan, name: [
        line for line in plan.splitlines() if "FileScan" in line and f"/{name}" in line
    ]


@pytest.fixture(scope="module")
def raw_vault(spark, sample_archive):
    """Load the raw vault and return the warehouse and its last two run timestamps."""
    archive = Archive(spark, sample_archive)
    warehouse = Warehouse.temporary(spark)
    load_warehouse(archive, warehouse, archive.runs(), only=[RAW_VAULT])
    return warehouse, *archive.runs()[-2:]


def test_key_tests_scan_only_satellite_rows_from_current_run(
    raw_vault, scans, capsys, monkeypatch
):
    monkeypatch.setattr(key_tests, "written", lambda df, _: df)
    warehouse, _, last_run = raw_vault
    tests = [
        test
        for name in ("sat_order_core", "lnk_order_lineitem")
        for test in key_tests.derive_key_tests(MODELS[name])
    ]
    key_tests.failing_keys(warehouse, tests, last_run).explain()
    satellite_scans = scans(capsys.readouterr().out, "sat_order_core")
    assert satellite_scans and all(
        "GreaterThanOrEqual(load_ts," in scan for scan in satellite_scans
    )


def test_incremental_bridge_filters_one_side_of_each_join_to_current_run(
    raw_vault, scans
):
    warehouse, previous_run, _ = raw_vault
    links = ("lnk_order_customer", "lnk_order_lineitem")
    plan = get_final_plan(
        build_customer_product_paths(*map(warehouse.read, links), after=previous_run)
    )
    assert [
        sum("GreaterThan(load_ts," in scan for scan in scans(plan, link))
        for link in links
    ] == [1, 1]


def test_history_is_filtered_to_changed_keys_without_shuffle(raw_vault):
    warehouse, previous_run, last_run = raw_vault
    versions_df = warehouse.read("sat_order_core")
    increment = Increment((last_run,), previous_run, versions_df)
    (filtered_df,) = increment.narrowed(
        increment.news(versions_df), "h_order_pk", versions_df
    )
    assert "Exchange hashpartitioning" not in get_final_plan(filtered_df)


def test_satellite_shuffles_only_latest_stored_versions_per_task(
    spark, raw_vault, sample_archive
):
    staged_df = VirtualVault(spark, sample_archive).stg_customer
    plan = get_final_plan(
        SAT_CUSTOMER_CORE.new_rows(staged_df, raw_vault[0].read("sat_customer_core"))
    )
    assert re.search(r"WindowGroupLimit .*_latest_ts.* 1, Partial", plan)


def test_uniqueness_check_scans_each_source_once(spark, sample_archive, scans):
    plan = get_final_plan(quality.dq_unique(spark, sample_archive))
    assert [
        len(scans(plan, name))
        for name in ("src_customer", "src_orders", "src_lineitem")
    ] == [1, 1, 1]


def test_coverage_report_skips_customer_satellites_and_scans_line_items_twice(
    spark, sample_archive, scans
):
    plan = get_final_plan(quality.dq_vault_coverage(spark, sample_archive))
    assert [
        len(scans(plan, name))
        for name in ("customer_master", "src_customer", "src_lineitem")
    ] == [0, 1, 2]
    assert "ReadSchema: struct<c_custkey:bigint,run_ts:timestamp_ntz>" in plan


def test_change_log_builds_each_satellite_once(spark, sample_archive, scans):
    assert (
        len(
            scans(
                get_final_plan(changes.customer_change_log(spark, sample_archive)),
                "src_customer",
            )
        )
        == 3
    )


def test_revenue_is_aggregated_before_customer_join(spark, sample_archive):
    sales_df, customers_df = map(
        checkpoint,
        VirtualVault(spark, sample_archive).tables("current_sales", "dim_customer"),
    )
    _, pre_join_plan = get_final_plan(revenue.rollup(sales_df, customers_df)).split(
        "Join"
    )
    assert "partial_sum(net_amount" in pre_join_plan


def test_hub_prunes_columns_and_shuffles_once(spark, sample_archive):
    plan = get_final_plan(
        VirtualVault(spark, sample_archive).hub_product.select(*HUB_PRODUCT.columns)
    )
    assert "ReadSchema: struct<l_partkey:bigint,run_ts:timestamp_ntz>" in plan
    assert plan.count("Exchange") == 1


def test_date_watermarks_are_pushed_down_to_scan(spark, settings, sample_archive):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    plan = get_final_plan(VirtualVault(spark, sample_archive).sat_order_core)
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(o_orderdate,", plan)


def test_monthly_ranking_shuffles_only_top_products(spark, sample_archive):
    plan = get_final_plan(products.top_products_by_month(spark, sample_archive))
    assert re.search(r"WindowGroupLimit .* 11, Partial", plan)


def test_revenue_rollup_uses_only_equi_joins_and_no_python_udfs(spark, sample_archive):
    assert not re.search(
        "Cartesian|NestedLoop|Python",
        get_final_plan(revenue.revenue_rollup(spark, sample_archive)),
    )
