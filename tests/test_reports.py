"""Tests for reports on the `make_scenario_tables` dataset against hand-calculated results."""

from __future__ import annotations

from hashlib import sha256

from histore.reports import changes, customers, merges, products, quality, revenue
from tests.archives import EVENING, NOON, SCENARIO_RUNS, T1, T2, T3
from tests.compare import to_sorted_tuples


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def test_cohort_retention(spark, story):
    assert to_sorted_tuples(customers.cohort_retention(spark, story)) == [
        ("2024-01", 0, 2, 2, 1.0, 95),
        ("2024-01", 2, 1, 2, 0.5, 3),
        ("2024-03", 0, 1, 1, 1.0, 2),
    ]


def test_revenue_restatement(spark, story):
    january = [(2, 90, 90), (2, 90, 0), (2, 95, 5), (2, 95, 0), (2, 95, 0)]
    march = [(1, 3, 3), (2, 5, 2), (2, 5, 0), (2, 5, 0), (2, 5, 0)]
    metrics_by_month = {"2024-01": january, "2024-03": march}
    expected = [
        (run, month, *metrics[run_idx])
        for run_idx, run in enumerate(SCENARIO_RUNS)
        for month, metrics in metrics_by_month.items()
    ]
    assert to_sorted_tuples(revenue.revenue_restatement(spark, story)) == expected


def test_product_starting_at_abc_threshold_gets_lower_class(spark, story):
    actual = to_sorted_tuples(
        products.product_abc(spark, story),
        "place",
        "part_id",
        "cumulative_net",
        "abc_class",
    )
    assert actual == [
        (1, 1, 80, "A"),
        (2, 2, 95, "B"),
        (3, 3, 98, "C"),
        (4, 4, 100, "C"),
    ]


def test_customer_merges(spark, story):
    result_df = merges.dim_customer_merge_delta(spark, story)
    assert to_sorted_tuples(
        result_df,
        "run_ts",
        "market_segment",
        "day(valid_from)",
        "day(valid_to)",
        "action",
    ) == [
        (T1, "A", 8, 31, "insert"),
        (T1, "B", 8, 31, "insert"),
        (T2, "A", 8, 9, "close"),
        (T2, "C", 9, 31, "insert"),
        (NOON, "A", 8, 9, "restate"),
        (NOON, "D", 9, 31, "overwrite"),
        (EVENING, "E", 9, 31, "insert"),
        (T3, "A", 8, 9, "restate"),
        (T3, "D", 9, 10, "close"),
        (T3, "F", 10, 31, "insert"),
    ]


def test_sales_merges(spark, story):
    assert to_sorted_tuples(
        merges.fct_sales_merge_delta(spark, story), "run_ts", "net_amount", "action"
    ) == [
        *((T1, amount, "insert") for amount in (3, 10, 80)),
        (T2, 2, "insert"),
        *((T2, amount, "refresh") for amount in (3, 10, 80)),
        (NOON, 2, "refresh"),
        (NOON, 10, "close"),
        (NOON, 15, "insert"),
        (EVENING, 15, "refresh"),
        (T3, 15, "refresh"),
    ]


def test_customer_key_is_stale_when_customer_arrives_after_last_refresh(spark, story):
    actual = to_sorted_tuples(
        merges.stale_customer_keys(spark, story),
        "sales_key",
        "valid_from",
        "merged_key",
        "rebuilt_key",
    )
    assert actual == [
        (sha256_hex("13||4"), T2, None, sha256_hex(f"{sha256_hex('3')}|2024-03-09"))
    ]


def test_customer_snapshot_history(spark, story):
    result_df = changes.customer_snapshot_history(spark, story)
    assert to_sorted_tuples(
        result_df, "c_custkey", "valid_from", "valid_to", "end_reason"
    ) == [
        *(
            (1, start, end, "changed")
            for start, end in zip(SCENARIO_RUNS, SCENARIO_RUNS[1:])
        ),
        (1, T3, None, None),
        (2, T1, T2, "deleted"),
        (2, NOON, EVENING, "deleted"),
        (3, EVENING, None, None),
    ]


def test_order_snapshot_diff(spark, story):
    assert to_sorted_tuples(changes.order_snapshot_diff(spark, story)) == [
        *((T1, key, "insert", None) for key in (10, 11, 12)),
        (T2, 12, "update", "o_orderstatus"),
        (T2, 13, "insert", None),
        (T3, 11, "delete", None),
    ]


def test_customer_change_log(spark, story):
    assert to_sorted_tuples(
        changes.customer_change_log(spark, story),
        "as_of_ts",
        "market_segment",
        "changed",
    ) == [
        (T1, "A", "core,contact,master"),
        (T1, "B", "core,contact,master"),
        (T2, "C", "core"),
        (NOON, "D", "core"),
        (EVENING, "E", "core,contact,master"),
        (T3, "F", "core"),
    ]


def test_vanished_keys(spark, story):
    assert to_sorted_tuples(changes.vanished_keys(spark, story)) == [
        ("hub_customer", sha256_hex("2"), T1, NOON),
        ("hub_order", sha256_hex("11"), T1, EVENING),
        ("lnk_order_lineitem", sha256_hex("12||3"), T1, EVENING),
    ]


def test_null_to_empty_name_change_is_reported_as_ambiguous_hash(spark, story):
    actual = to_sorted_tuples(
        quality.dq_ambiguous_hashes(spark, story),
        "table_name",
        "hash_key",
        "variants",
        "last_variant_ts",
    )
    assert actual == [("sat_customer_core", sha256_hex("1"), 2, EVENING)]
