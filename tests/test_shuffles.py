"""Shuffle behavior of warehouse loads when no table is small enough to broadcast."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from histore.functions.hashing import NULL_KEY_HASH, HashKey
from histore.functions.packing import (
    strip_derivable_keys,
    pack_hashes,
    truncate_hashes,
    unpack_hashes,
)
from histore.models import raw_vault, sales
from histore.operators import key_filter, satellites
from histore.operators.dealing import split_hot_keys
from histore.plans import key_tests
from histore.plans.catalog import MODELS
from histore.plans.jobs import RAW_SATELLITES, classify_staged_keys
from histore.plans.load import LoadMode, load_warehouse
from histore.plans.model import Increment
from histore.plans.warehouse import Warehouse
from histore.reports.quality import check_interval_integrity
from histore.sources.snapshots import Archive
from histore.sources.tables import Table
from tests.archives import T1, T2, T3, T4
from tests.compare import to_multiset, get_final_plan, to_sorted_tuples


def get_shuffle_schemas(df):
    """Return the column names and types of each shuffle in the query plan."""

    def walk_plan(node):
        node = node.initialPlan() if node.nodeName() == "AdaptiveSparkPlan" else node
        if node.nodeName() == "Exchange":
            yield {
                field["name"]: field["type"]
                for field in json.loads(node.schema().json())["fields"]
            }
        children = node.children()
        for i in range(children.size()):
            yield from walk_plan(children.apply(i))

    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def find_shuffled_text_hashes(*dfs):
    """Return the hash columns that any of the DataFrames shuffles as strings."""
    string_columns = {
        name
        for df in dfs
        for schema in get_shuffle_schemas(df)
        for name, dtype in schema.items()
        if dtype == "string"
    }
    return {
        name
        for name in string_columns
        if re.search("(_pk|_key|hashdiff|_latest|offered)$", name)
    }


@dataclass
class Load:
    warehouse: Warehouse
    runs: list
    writes: list[DataFrame]

    def writes_of(self, model_name):
        model_writes = [
            df
            for df in self.writes
            if set(df.columns) - {"partition"} == set(MODELS[model_name].columns)
        ]
        assert model_writes
        return model_writes


def record_writes(patch):
    """Patch the Parquet writer and return a list that captures each DataFrame it writes."""
    writes = []
    original_write = DataFrameWriter.parquet
    patch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (writes.append(writer._df), original_write(writer, path)),
    )
    return writes


@pytest.fixture(scope="module")
def load(spark, messy_archive):
    """Run a backfill followed by a daily load, recording their writes."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    archive = Archive(session, messy_archive)
    warehouse = Warehouse.temporary(session)
    with pytest.MonkeyPatch.context() as patch:
        writes = record_writes(patch)
        for batch in (archive.runs()[:-1], archive.runs()[-1:]):
            load_warehouse(archive, warehouse, batch)
    return Load(warehouse, archive.runs(), writes)


def test_packing_halves_hash_size_and_round_trips_other_strings(spark):
    # All values except the first are synthetic malformed hashes.
    values = [
        NULL_KEY_HASH,
        NULL_KEY_HASH.upper(),
        NULL_KEY_HASH + "\n",
        "g" * 64,
        "a" * 32,
        "é",
        " ",
        "",
        None,
    ]
    df = spark.createDataFrame([(value,) for value in values], "key string")
    assert to_multiset(unpack_hashes(pack_hashes(df, "key"), "key")) == to_multiset(df)
    assert to_sorted_tuples(pack_hashes(df, "key").filter("length(key) <= 32")) == [
        (bytes.fromhex(NULL_KEY_HASH),)
    ]


def test_overloaded_key_filter_has_bounded_size_and_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(key_filter, "WORDS", 16)
    df = spark.range(3000).selectExpr("nullif(id, 0) AS id")
    keys_df = df.filter("id IS NULL OR id % 10 = 0")
    filter_df = key_filter.build_key_filter(keys_df, ["id"])
    passed, rejected = (
        to_multiset(apply_filter(df, filter_df, ["id"]))
        for apply_filter in (key_filter.passing, key_filter.held_back)
    )
    assert filter_df.count() == 16
    assert (
        to_multiset(keys_df) < passed
        and passed + rejected == to_multiset(df)
        and rejected.total() > 1500
    )


def test_history_is_not_shuffled_when_keys_exceed_broadcast_threshold(load):
    versions_df = load.warehouse.read("sat_order_core")
    increment = Increment(tuple(load.runs[1:]), load.runs[0], versions_df)
    (filtered_df,) = increment.narrowed(
        increment.news(versions_df), "h_order_pk", versions_df
    )
    assert get_shuffle_schemas(filtered_df) == []


def test_fact_build_and_merge_shuffle_hashes_as_binary(load):
    assert find_shuffled_text_hashes(*load.writes_of("fct_sales")) == set()


def test_merge_copies_unchanged_partition_rows_without_shuffle(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path), "'all'")
    table.replace(spark.range(100).selectExpr("id", "'old' AS value"))
    writes = record_writes(monkeypatch)
    table.merge(spark.range(1).selectExpr("id", "'new' AS value"), ["id"])
    assert (
        sum("partition" in df.columns and not get_shuffle_schemas(df) for df in writes)
        == 1
    )
    assert to_sorted_tuples(
        table.read().groupBy("_metadata.file_path").count(), "count"
    ) == [(1,), (99,)]
    assert to_sorted_tuples(table.read()) == [
        (0, "new"),
        *((key, "old") for key in range(1, 100)),
    ]


def test_product_dimension_shuffles_hashes_as_binary(load):
    assert find_shuffled_text_hashes(*load.writes_of("dim_product")) == set()


@pytest.mark.parametrize(
    "name", ["sat_customer_contact", "sat_order_core", "sat_order_lineitem_measures"]
)
def test_satellite_change_detection_shuffles_hashes_as_binary(load, name):
    assert find_shuffled_text_hashes(*load.writes_of(name)) == set()


def test_star_join_shuffles_hashes_as_binary(load):
    assert find_shuffled_text_hashes(load.warehouse.sales()) == set()


def test_staged_key_classification_shuffles_hashes_as_binary(load):
    for name, satellite in RAW_SATELLITES.items():
        staged_df = load.warehouse.spark.table(*MODELS[name].inputs)
        assert (
            find_shuffled_text_hashes(
                classify_staged_keys(staged_df, load.warehouse.read(name), satellite)
            )
            == set()
        )


def test_interval_integrity_check_shuffles_hashes_as_binary(load):
    assert find_shuffled_text_hashes(check_interval_integrity(load.warehouse)) == set()


def test_customer_master_satellite_shuffles_hashes_as_binary(load):
    assert find_shuffled_text_hashes(*load.writes_of("bv_customer_master_sat")) == set()


@pytest.mark.parametrize(
    "name", ["hub_order", "lnk_order_customer", "lnk_order_lineitem"]
)
def test_hubs_and_links_shuffle_hashes_as_binary(load, name):
    assert find_shuffled_text_hashes(*load.writes_of(name)) == set()


def test_customer_pit_table_shuffles_hashes_as_binary(load):
    assert find_shuffled_text_hashes(*load.writes_of("pit_customer")) == set()


def test_customer_dimension_shuffles_hashes_as_binary(load):
    assert find_shuffled_text_hashes(*load.writes_of("dim_customer")) == set()


def test_status_effectivity_satellite_shuffles_hashes_as_binary(load):
    assert find_shuffled_text_hashes(*load.writes_of("eff_sat_order_status")) == set()


def test_all_load_writes_shuffle_hashes_as_binary(load):
    assert find_shuffled_text_hashes(*load.writes) == set()


def test_derivable_fact_product_key_is_stripped_to_zero_bytes(load):
    table = load.warehouse.table("fct_sales")
    assert to_sorted_tuples(
        strip_derivable_keys(table.read(), *table.derived), "max(length(product_key))"
    ) == [(0,)]


def test_non_derivable_key_is_stored_unchanged(spark, tmp_path):
    df = spark.createDataFrame(
        [("", key) for key in (NULL_KEY_HASH, "other", "!", "", None)],
        "id string, k string",
    )
    table = Table(spark, str(tmp_path), "'all'", ["id", "k"], [HashKey("k", ("id",))])
    table.replace(df)
    assert to_multiset(table.read()) == to_multiset(df)


def test_watermarked_satellite_filters_stored_versions_before_shuffle(load):
    staged_df = load.warehouse.spark.table("stg_orders")
    stored_df = load.warehouse.read("sat_order_core")
    plan = get_final_plan(
        RAW_SATELLITES["sat_order_core"].changes(staged_df, stored_df, load.runs[-1:])
    )
    assert re.search(
        r"_latest_ts[^\n]* 1, Partial.*BroadcastHashJoin [^\n]*_word[^\n]*LeftSemi",
        plan,
        re.DOTALL,
    )


def test_backfill_scales_tasks_with_row_count_and_returns_same_versions(
    spark, monkeypatch
):
    staged_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, NULL, id div 10) AS k",
        "id % 4 AS load_ts",
        "id % 7 AS value",
        "'S' AS record_source",
        "sha2(value || '|S', 256) AS hashdiff",
    )
    key = HashKey("hash_key", ("k",))
    expected = to_multiset(satellites.Satellite(key, ("value",)).new_rows(staged_df))
    monkeypatch.setattr(satellites, "ROWS_PER_TASK", 1000)
    versions_df = satellites.Satellite(key, ("value",), rehash=True).new_rows(staged_df)
    assert to_multiset(versions_df) == expected
    assert (
        versions_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1000
    )


@pytest.mark.parametrize("name", RAW_SATELLITES)
def test_backfill_shuffles_satellite_rows_once_without_hashdiff(load, name):
    (shuffle_schema,) = get_shuffle_schemas(load.writes_of(name)[0])
    assert "hashdiff" not in shuffle_schema


def test_key_shared_by_all_rows_is_detected_as_hot(spark):
    split = split_hot_keys(
        spark.range(5000).selectExpr("id", "id div 5000 AS k"), ["k"], 1000
    )
    assert (split.calm.count(), split.hot.count()) == (0, 5000)


def test_large_backfill_shuffles_fact_rows_only_for_line_and_order_joins(
    load, monkeypatch
):
    monkeypatch.setattr("histore.plans.load.GATHERED_ROWS", 0)
    expected = to_multiset(load.warehouse.read("fct_sales"))
    writes = record_writes(monkeypatch)
    load_warehouse(None, load.warehouse, load.runs, LoadMode.FULL, only=["fct_sales"])
    (fact_df,) = writes
    assert to_multiset(load.warehouse.read("fct_sales")) == expected
    assert sum("h_product_pk" in schema for schema in get_shuffle_schemas(fact_df)) == 2
    assert not any(
        {"sales_key", "h_customer_pk"} <= schema.keys()
        for schema in get_shuffle_schemas(fact_df)
    )
    assert any("sat_order_lineitem_measures" in path for path in fact_df.inputFiles())


def test_run_starts_fact_versions_if_any_line_has_known_order(spark, monkeypatch):
    monkeypatch.setattr(sales, "WITNESSES", 1)
    keys = [f"{i:032x}" * 2 for i in range(200)]
    link_df = spark.createDataFrame(
        zip(keys, keys), "l_order_lineitem_pk string, h_order_pk string"
    )
    versions = [
        *((key, run) for key in keys for run in (T1, T2)),
        (keys[0], T3),
        (keys[7], T4),
    ]
    measures_df = spark.createDataFrame(
        versions, "l_order_lineitem_pk string, load_ts timestamp_ntz"
    )
    orders_df = spark.createDataFrame(
        [(keys[7], T2)], "h_order_pk string, load_ts timestamp_ntz"
    )
    assert sales.get_version_start_times(
        measures_df, link_df, truncate_hashes(orders_df, "h_order_pk")
    ) == [T2, T4]


def test_initial_link_load_clusters_lines_by_order_except_hot_keys(
    spark, many_partitions
):
    staged_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, NULL, id % 2999) AS order_id",
        "id % 5 AS line_number",
        "IF(id % 3 = 0, id, 0) AS part_id",
        "'S' AS record_source",
        "id % 4 AS load_ts",
    )
    link = raw_vault.LNK_ORDER_LINEITEM
    link_df = link.first_rows(staged_df)
    assert to_multiset(link_df.select(*link.columns)) == to_multiset(
        link.new_rows(staged_df).select(*link.columns)
    )
    assert (
        link_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 3000
    )
    order_ids = [row.order_id for row in link_df.collect()]
    assert sum(previous != current for previous, current in pairwise(order_ids)) < 3100


def test_key_tests_shuffle_valid_keys_only_in_batches_and_count_all_failures(
    spark, monkeypatch
):
    warehouse = Warehouse.temporary(spark)
    captured_dfs = []
    original_per_key = key_tests._per_key
    monkeypatch.setattr(
        key_tests,
        "_per_key",
        lambda dfs: (captured_dfs.extend(dfs), original_per_key(dfs))[1],
    )
    keys_by_table = {
        "hub_order": spark.range(20_000),
        "sat_order_core": spark.range(-1, 20_007),
    }
    for name, df in keys_by_table.items():
        warehouse.table(name).replace(
            df.selectExpr("string(nullif(id, -1)) AS h_order_pk", "0 AS load_ts")
        )

    def get_failures():
        results_df = key_tests.run_key_tests(
            warehouse, [MODELS[name] for name in keys_by_table]
        )
        return to_sorted_tuples(results_df.filter("NOT passed"), "test", "failing_keys")

    assert get_failures() == [("not_null", 1), ("relationship", 7)]
    assert sum(df.count() for df in captured_dfs) == 8
    warehouse.table("hub_order").append(
        warehouse.read("hub_order").filter("h_order_pk IN ('1', '2', '3')")
    )
    assert get_failures() == [("not_null", 1), ("relationship", 7), ("unique", 3)]


def test_orphan_with_partial_fingerprint_collision_is_candidate_failure(spark):
    schema = "home int, high bigint, low bigint, holders int, asks bigint"
    occurrences_df = spark.createDataFrame([(0, 1, 1, 1, 1), (0, 1, 2, 0, 2)], schema)
    assert to_sorted_tuples(
        key_tests._find_candidate_failures(occurrences_df, 1, [0])
    ) == [(0, 1)]
