"""Data quality checks on source snapshots and the tables loaded from them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histore.functions.hashing import HashKey, fingerprint_sql, hash_sql
from histore.functions.packing import pack_hashes
from histore.models.keys import CUSTOMER, ORDER, ORDER_LINE, PRODUCT
from histore.models.raw_vault import (
    SAT_CUSTOMER_CONTACT,
    SAT_CUSTOMER_CORE,
    SAT_ORDER_CORE,
)
from histore.models.virtual import VirtualVault
from histore.operators.checks import count_interval_violations
from histore.operators.joins import null_safe_join, union_all
from histore.operators.satellites import Satellite
from histore.plans.backfill import backfill_before_last_run
from histore.plans.load import load_warehouse
from histore.plans.warehouse import Warehouse
from histore.sources.schemas import BUSINESS_KEYS, get_value_columns
from histore.sources.snapshots import CUSTOMERS, LINES, ORDERS, Archive

# The source columns that the loads depend on.
REQUIRED_COLUMNS = {
    CUSTOMERS: ("c_custkey", "c_name"),
    ORDERS: ("o_orderkey", "o_custkey", "o_orderstatus", "o_orderdate"),
    LINES: (
        "l_orderkey",
        "l_linenumber",
        "l_partkey",
        "l_extendedprice",
        "l_discount",
        "l_shipdate",
    ),
}

# Key columns and validity interval start and end columns for each versioned table.
INTERVALS = {
    "eff_sat_order_status": (["h_order_pk"], "effective_from", "effective_to"),
    "dim_customer": (["h_customer_pk"], "valid_from", "valid_to"),
    "fct_sales": (["sales_key"], "valid_from", "valid_to"),
}
INTERVAL_FAULTS = ("gap_count", "overlap_count", "empty_intervals", "bad_open_keys")


def dq_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report duplicate business keys within each snapshot. ``distinct_rows`` is 1 for exact duplicates."""
    archive = Archive(spark, source_dir)
    return union_all(
        _repeats(archive.table(table_name), table_name) for table_name in BUSINESS_KEYS
    )


def _repeats(snapshots: DataFrame, table_name: str) -> DataFrame:
    """Find duplicate business keys in a single scan, shuffling keys and fingerprints instead of wide rows."""
    key_columns = ["run_ts", *BUSINESS_KEYS[table_name]]
    return (
        snapshots.groupBy(
            *key_columns, *map(F.expr, fingerprint_sql(*get_value_columns(table_name)))
        )
        .count()
        .groupBy(*key_columns)
        .agg(F.expr("sum(count) AS row_count"), F.expr("count(*) AS distinct_rows"))
        .filter("row_count > 1")
        .selectExpr(
            f"'{table_name}' AS table_name",
            "run_ts",
            f"{hash_sql(*BUSINESS_KEYS[table_name])} AS hash_key",
            "row_count",
            "distinct_rows",
        )
    )


def dq_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count nulls per run and required column. Passing checks are included in the result."""
    archive = Archive(spark, source_dir)
    return union_all(
        archive.table(table_name)
        .groupBy("run_ts")
        .agg(
            F.expr("count(*) AS rows_checked"),
            *(F.expr(f"count_if({c} IS NULL) AS {c}") for c in columns),
        )
        .unpivot(["run_ts", "rows_checked"], list(columns), "column_name", "null_rows")
        .selectExpr(
            f"'{table_name}' AS table_name",
            "column_name",
            "run_ts",
            "rows_checked",
            "null_rows",
            "null_rows = 0 AS passed",
        )
        for table_name, columns in REQUIRED_COLUMNS.items()
    )


def find_ambiguous_hashes(staged: DataFrame, satellite: Satellite) -> DataFrame:
    """Find hashdiffs shared by different sets of attribute values for the same key, across all runs."""
    key_columns = satellite.key.parts
    variants = staged.groupBy(*key_columns, *satellite.attributes, "record_source").agg(
        F.expr("min(load_ts) AS since_ts")
    )
    return (
        variants.groupBy(
            *key_columns,
            F.expr(f"{hash_sql(*satellite.attributes, 'record_source')} AS hashdiff"),
        )
        .agg(F.expr("count(*) AS variants"), F.expr("max(since_ts) AS last_variant_ts"))
        .filter("variants > 1")
        .selectExpr(
            f"{hash_sql(*key_columns)} AS hash_key",
            "hashdiff",
            "variants",
            "last_variant_ts",
        )
    )


def dq_ambiguous_hashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report string changes that satellite hashdiffs cannot detect: null becoming '', or a '|' moving between columns."""
    vault = VirtualVault(spark, source_dir)
    collisions = {
        "sat_customer_core": find_ambiguous_hashes(
            vault.stg_customer, SAT_CUSTOMER_CORE
        ),
        "sat_customer_contact": find_ambiguous_hashes(
            vault.stg_customer, SAT_CUSTOMER_CONTACT
        ),
        "sat_order_core": find_ambiguous_hashes(vault.stg_orders, SAT_ORDER_CORE),
    }
    return union_all(
        df.selectExpr(f"'{table_name}' AS table_name", "*")
        for table_name, df in collisions.items()
    )


def find_missing_or_late_keys(link: DataFrame, hub: DataFrame, key: str) -> DataFrame:
    """Find missing or late-arriving hub keys referenced by a link, and count the affected link rows."""
    reference_counts = link.groupBy(key, "load_ts").count()
    joined = null_safe_join(
        reference_counts, hub.selectExpr(key, "load_ts AS hub_load_ts"), [key], "left"
    )
    return (
        joined.filter("hub_load_ts IS NULL OR load_ts < hub_load_ts")
        .groupBy(key, "hub_load_ts")
        .agg(F.expr("sum(count) AS link_rows"), F.expr("min(load_ts) AS first_link_ts"))
        .selectExpr(
            key,
            "IF(hub_load_ts IS NULL, 'missing', 'late') AS problem",
            "link_rows",
            "first_link_ts",
            "hub_load_ts",
        )
    )


def dq_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check referential integrity between both links and their hubs, reporting missing or late-arriving keys."""
    vault = VirtualVault(spark, source_dir)

    def check_relationship(link_name: str, hub_name: str, key: HashKey) -> DataFrame:
        (key_column,) = key.parts
        violations = find_missing_or_late_keys(
            getattr(vault, link_name), getattr(vault, hub_name), key_column
        )
        identifier_exprs = (
            f"'{link_name}' AS link_name",
            f"'{hub_name}' AS hub_name",
            f"{hash_sql(key_column)} AS hash_key",
        )
        return violations.selectExpr(*identifier_exprs, "*").drop(key_column)

    return union_all(
        [
            check_relationship("lnk_order_customer", "hub_order", ORDER),
            check_relationship("lnk_order_customer", "hub_customer", CUSTOMER),
            check_relationship("lnk_order_lineitem", "hub_order", ORDER),
            check_relationship("lnk_order_lineitem", "hub_product", PRODUCT),
        ]
    )


def dq_vault_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report orders and lines in the vault that were dropped upstream of the fact table or lack a dimension key."""
    vault = VirtualVault(spark, source_dir)
    # A customer's versions cover every day since its first load, so the hub is enough to find unmatched sales.
    customer_first_seen = vault.hub_customer.selectExpr(
        CUSTOMER.name, "CAST(load_ts AS DATE) AS known_from"
    )
    line_key = ORDER_LINE.parts
    fact_lines = null_safe_join(
        vault.current_sales, customer_first_seen, [CUSTOMER.name], "left"
    ).selectExpr(
        *line_key,
        "valid_from AS sold_at",
        "(known_from <= CAST(valid_from AS DATE)) IS NOT TRUE AS nameless",
        "order_date_key IS NULL AS undated",
    )
    excluded_orders = (
        vault.stg_orders.groupBy(*ORDER.parts)
        .agg(
            F.expr("min(load_ts) AS load_ts"),
            F.expr(f"min(({vault.order_admission}) IS NOT TRUE) AS shut_out"),
        )
        .filter("shut_out")
    )

    # Union the source and fact rows so a single aggregation combines each line's load status from both.
    source_lines = vault.stg_lineitem.selectExpr(
        *line_key,
        "load_ts AS linked_at",
        f"({vault.line_admission}) IS NOT TRUE AS shut_out",
    )
    status_columns = ("linked_at", "shut_out", "sold_at", "nameless", "undated")
    line_status = (
        union_all([source_lines, fact_lines])
        .groupBy(*line_key)
        .agg(*(F.expr(f"min({c}) AS {c}") for c in status_columns))
    )
    line_violations = line_status.selectExpr(
        *line_key,
        "stack(4,"
        " 'line_without_measures', IF(shut_out, linked_at, NULL),"
        " 'line_without_fact', IF(NOT shut_out AND sold_at IS NULL, linked_at, NULL),"
        " 'fact_without_customer', IF(nameless, sold_at, NULL),"
        " 'fact_without_date', IF(undated, sold_at, NULL)) AS (problem, since_ts)",
    ).filter("since_ts IS NOT NULL")
    return union_all(
        [
            excluded_orders.selectExpr(
                "'order_without_version' AS problem",
                f"{hash_sql(*ORDER.parts)} AS hash_key",
                "load_ts AS since_ts",
            ),
            line_violations.selectExpr(
                "problem", f"{hash_sql(*line_key)} AS hash_key", "since_ts"
            ),
        ]
    )


def check_interval_integrity(
    warehouse: Warehouse, tables: Iterable[str] = tuple(INTERVALS)
) -> DataFrame:
    """Return one row of `count_interval_violations` results for each stored versioned table."""

    def check_table(table_name: str) -> DataFrame:
        key, start_column, end_column = INTERVALS[table_name]
        return count_interval_violations(
            pack_hashes(warehouse.read(table_name), *key), key, start_column, end_column
        )

    return union_all(
        check_table(table_name).selectExpr(f"'{table_name}' AS table_name", "*")
        for table_name in tables
    )


def dq_interval_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the last run into a stored warehouse, then check for gaps, overlaps and one open version per key."""
    archive = Archive(spark, source_dir)
    warehouse, last_run = backfill_before_last_run(archive)
    load_warehouse(archive, warehouse, last_run)
    return check_interval_integrity(warehouse)
