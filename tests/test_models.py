"""Tests for business vault and mart rules, using a scenario small enough to verify by hand."""

from __future__ import annotations

import hashlib
from datetime import date, timedelta
from decimal import Decimal

import pytest

from histore.functions.times import OPEN_END, OPEN_END_DATE
from histore.models import business_vault, dimensions
from histore.plans.load import load_warehouse
from histore.plans.warehouse import Warehouse
from histore.sources.snapshots import Archive
from tests.archives import (
    T1,
    T2,
    make_customer,
    make_master_entry,
    line,
    make_order,
    write_archive,
)
from tests.compare import to_sorted_tuples

NOON = T2 + timedelta(hours=10)


def sha256_hex(value):
    return hashlib.sha256(str(value).encode()).hexdigest()


@pytest.fixture(scope="module")
def story(spark, tmp_path_factory):
    """Return a warehouse loaded with three runs, the last two on the same day.

    Customer 2 and order 20 are late-arriving: each appears one run after it is first referenced.
    """
    archive_dir = write_archive(
        tmp_path_factory.mktemp("story"),
        src_customer=[
            make_customer(T1, 1, acctbal=1),
            *(make_customer(T2, key, acctbal=2) for key in (1, 2)),
            *(make_customer(NOON, key, acctbal=3) for key in (1, 3)),
        ],
        customer_master=[
            make_master_entry(T1, "1", "first"),
            make_master_entry(T2, " 1.0", "second"),
            *(make_master_entry(NOON, key, "third") for key in ("1", "2", "K-3")),
        ],
        src_orders=[
            make_order(T1, 10, custkey=2, orderstatus="O", totalprice=5),
            make_order(T2, 10, custkey=1, orderstatus="O", totalprice=6),
            make_order(T2, 20, custkey=1, orderdate=date(2024, 3, 3)),
        ],
        src_lineitem=[
            line(T1, 10, extendedprice=100, discount=Decimal("0.05")),
            line(NOON, 10, extendedprice=200, discount=Decimal("0.05")),
            line(T1, 20, extendedprice=50),
            line(T1, 30, extendedprice=None),
        ],
    )
    warehouse = Warehouse.temporary(spark)
    for run in (T1, T2, NOON):
        load_warehouse(Archive(spark, archive_dir), warehouse, run)
    return warehouse


def test_master_updates_only_apply_to_most_recently_added_customers(story):
    master_df = story.read("bv_customer_master_sat").join(
        story.read("hub_customer"), "h_customer_pk"
    )
    assert to_sorted_tuples(
        master_df, "bk_customer_id", "effective_from", "segment", "manager_id"
    ) == [
        (1, T1, "first", 7),
        (1, T2, "second", 7),
        (2, T2, "UNKNOWN", -1),
        (2, NOON, "third", 7),
        (3, NOON, "UNKNOWN", -1),
    ]


def test_one_interval_per_order_version_with_two_customers_and_unchanged_status(story):
    intervals_df = story.read("eff_sat_order_status").filter(
        f"h_order_pk = '{sha256_hex(10)}'"
    )
    assert to_sorted_tuples(
        intervals_df, "effective_from", "effective_to", "order_status"
    ) == [(T1, T2, "O"), (T2, OPEN_END, "O")]


def test_pit_references_effective_satellite_versions(story):
    pit_df = story.read("pit_customer").filter(f"hk_customer = '{sha256_hex(1)}'")
    assert to_sorted_tuples(
        pit_df, "as_of_ts", "core_load_ts", "contact_load_ts", "master_load_ts"
    ) == [
        (T1, T1, T1, T1),
        (T2, T1, T2, T2),
        (NOON, T1, NOON, T2),
    ]


def test_zero_length_interval_is_never_effective(story):
    intervals_df = story.read("eff_sat_order_status")
    zero_length_df = intervals_df.withColumn(
        "effective_to", intervals_df.effective_from
    )
    assert set(
        to_sorted_tuples(business_vault.pit_order(zero_length_df), "eff_load_ts")
    ) == {(None,)}


def test_dim_customer_keeps_latest_version_per_day(story):
    versions_df = story.read("dim_customer").filter(
        f"h_customer_pk = '{sha256_hex(1)}'"
    )
    assert to_sorted_tuples(
        versions_df,
        "valid_from",
        "valid_to",
        "account_balance",
        "is_current",
        "load_ts",
    ) == [
        (T1.date(), T2.date(), 1, False, NOON),
        (T2.date(), OPEN_END_DATE, 3, True, NOON),
    ]


def test_fct_sales_joins_order_and_customer_as_of_valid_from(story):
    columns = "valid_from", "valid_to", "net_amount", "h_customer_pk", "customer_key"
    assert to_sorted_tuples(story.read("fct_sales"), *columns) == [
        (T1, NOON, 95, sha256_hex(2), None),
        (
            NOON,
            OPEN_END,
            190,
            sha256_hex(1),
            sha256_hex(f"{sha256_hex(1)}|{T2.date()}"),
        ),
    ]


def test_product_prices_use_latest_version_of_each_line_item(story):
    assert to_sorted_tuples(story.read("dim_product")) == [
        (1, sha256_hex(1), 50, 200, 125.0, sha256_hex(sha256_hex(1)))
    ]


@pytest.mark.parametrize(
    ("iso_weeks", "sunday"), [(False, (0, False)), (True, (7, True))]
)
def test_sunday_is_weekend_only_in_iso_weeks(story, iso_weeks, sunday):
    calendar_df = dimensions.build_calendar(story.read("sat_order_core"), iso_weeks)
    assert to_sorted_tuples(
        calendar_df, "day", "day_name", "day_of_week", "is_weekend"
    ) == [
        (1, "Fri", 5, False),
        (2, "Sat", 6, True),
        (3, "Sun", *sunday),
    ]


def test_calendar_respects_max_days_and_handles_empty_input(story):
    orders_df = story.read("sat_order_core")
    assert to_sorted_tuples(
        dimensions.build_calendar(orders_df, max_days=2), "day"
    ) == [(1,), (2,)]
    assert to_sorted_tuples(dimensions.build_calendar(orders_df.filter("false"))) == []
