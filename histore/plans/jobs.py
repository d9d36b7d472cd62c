"""End-to-end batch jobs that load a snapshot archive into a temporary warehouse.

In production, use `histore.plans.load.load_warehouse` or the CLI with a persistent warehouse location.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histore.functions.hashing import hash_sql
from histore.functions.literals import create_literal_table
from histore.functions.packing import truncate_hash_sql, truncate_hashes
from histore.functions.times import OPEN_END, moment_sql
from histore.models import raw_vault, staging
from histore.models.keys import CUSTOMER, ORDER, ORDER_LINE
from histore.operators.joins import null_safe_join, union_all
from histore.operators.satellites import Satellite
from histore.plans.backfill import (
    backfill_before_last_run,
    backfill_and_load,
    rebuild,
    get_runs_to_load,
)
from histore.plans.catalog import (
    BUSINESS_VAULT,
    CORE_TABLES,
    MART,
    MODELS,
    RAW_VAULT,
    select,
)
from histore.plans.key_tests import run_key_tests
from histore.plans.load import LoadMode, load_warehouse, get_pending_runs
from histore.plans.model import LoadSettings
from histore.plans.warehouse import Warehouse
from histore.sources.snapshots import Archive, CurrentTables


def full_refresh_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fully refresh all tables from only the latest snapshots, run key tests, and return current sales."""
    archive = Archive(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    load_ts = get_runs_to_load(archive)[-1]
    load_warehouse(
        archive.current_tables(), warehouse, load_ts, LoadMode.FULL, test_keys=True
    )
    return warehouse.current_sales()


def incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill earlier runs, load the last run incrementally, run key tests, and return current sales."""
    archive = Archive(spark, source_dir)
    warehouse, last_run = backfill_before_last_run(archive)
    load_warehouse(archive, warehouse, last_run, LoadMode.INCREMENTAL, test_keys=True)
    return warehouse.current_sales()


def scheduled_daily_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the daily load once per snapshot, oldest first, and report total and added rows per table and run."""
    archive = Archive(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    metrics, previous_counts = [], dict.fromkeys(CORE_TABLES, 0)
    for run in get_pending_runs(archive, warehouse):
        outcomes = load_warehouse(archive, warehouse, run).tables
        counts = {name: outcomes[name].rows_total for name in CORE_TABLES}
        metrics += [
            (run, MODELS[name].layer, name, count, count - previous_counts[name])
            for name, count in counts.items()
        ]
        previous_counts = counts
    base_schema = {"run_ts": "timestamp_ntz", "layer": "string", "table_name": "string"}
    return create_literal_table(
        spark, {**base_schema, "rows_total": "bigint", "rows_added": "bigint"}, metrics
    )


def late_data_load(
    spark: SparkSession, source_dir: str, lookback_days: int = 2
) -> DataFrame:
    """Run daily loads with a lookback to capture late-arriving rows and master data updates for older customers.

    Returns all fact versions, joined to each customer's current master data attributes.
    """
    archive = Archive(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    for run in get_runs_to_load(archive):
        load_warehouse(archive, warehouse, run, settings=LoadSettings(lookback_days))
    customers = warehouse.read("dim_customer").filter("is_current")
    current_attrs = customers.selectExpr(
        "h_customer_pk",
        "business_segment AS current_segment",
        "vip_flag AS current_vip_flag",
        "manager_id AS current_manager_id",
    )
    fact_cols = (
        "sales_key",
        "valid_from",
        "is_current",
        "order_date_key",
        "customer_key",
        "net_amount",
        "load_ts",
    )
    return (
        warehouse.read("fct_sales")
        .join(current_attrs, "h_customer_pk", "left")
        .select(*fact_cols, *current_attrs.columns[1:])
    )


RAW_SATELLITES = {
    "sat_customer_core": raw_vault.SAT_CUSTOMER_CORE,
    "sat_customer_contact": raw_vault.SAT_CUSTOMER_CONTACT,
    "sat_order_core": raw_vault.SAT_ORDER_CORE,
    "sat_order_lineitem_measures": raw_vault.SAT_LINE_MEASURES,
}


def live_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the current source tables and report the outcome for each key in the published staging views."""
    archive = Archive(spark, source_dir)
    warehouse, last_run = backfill_before_last_run(archive)
    load_warehouse(
        CurrentTables(lambda name: archive.newest(name).drop("run_ts")),
        warehouse,
        last_run,
    )
    outcomes = {
        name: classify_staged_keys(
            spark.table(*MODELS[name].inputs), warehouse.read(name), satellite
        )
        for name, satellite in RAW_SATELLITES.items()
    }
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "*") for name, df in outcomes.items()
    )


def classify_staged_keys(
    staged: DataFrame, versions: DataFrame, satellite: Satellite
) -> DataFrame:
    """Classify each key in a loaded run as new, changed, unchanged or ``shut_out`` (excluded by the high-water mark)."""
    key = satellite.key
    incoming = staged.groupBy(
        *key.parts,
        "load_ts",
        F.expr(f"{truncate_hash_sql(satellite.hashdiff)} AS offered"),
    ).count()
    existing = (
        truncate_hashes(versions, key.name, "hashdiff")
        .groupBy(key.name)
        .agg(
            F.expr("max(struct(load_ts, hashdiff)) AS latest"),
            F.expr("count(*) AS versions"),
        )
    )
    key_stats = (
        null_safe_join(
            truncate_hashes(incoming.selectExpr("*", key.sql), key.name),
            existing,
            [key.name],
            "left",
        )
        .groupBy(
            *key.parts, "load_ts", F.expr("latest.load_ts AS version_ts"), "versions"
        )
        .agg(
            F.expr("sum(count) AS staged_rows"),
            F.expr("bool_or(offered = latest.hashdiff) AS is_stored"),
        )
    )
    return key_stats.selectExpr(
        f"{hash_sql(*key.parts)} AS hash_key",
        "load_ts",
        "staged_rows",
        "version_ts",
        "CASE WHEN version_ts = load_ts THEN IF(versions = 1, 'new', 'changed')"
        " WHEN is_stored THEN 'unchanged' ELSE 'shut_out' END AS outcome",
    )


def marts_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild only the star schema from the stored vault and return the full sales history."""
    return rebuild(spark, source_dir, MART).sales()


def warehouse_key_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all runs, then run the unique, not-null and relationship tests on every table's keys."""
    archive = Archive(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    load_warehouse(archive, warehouse, get_runs_to_load(archive))
    return run_key_tests(warehouse, select(CORE_TABLES))


def publish_staging_views(archive: Archive) -> None:
    """Validate the three source schemas, then register the staged DataFrames as temporary views."""
    staged = {
        view: stage(archive.table(source))
        for view, (source, stage) in staging.VIEWS.items()
    }
    for view, df in staged.items():
        df.createOrReplaceTempView(view)


# Key and hashdiff columns for each staging view. Only the last hashdiff column is reported.
_STAGING_HASH_COLUMNS = {
    "stg_customer": (CUSTOMER, ("hd_customer_core", "hd_customer_contact")),
    "stg_orders": (ORDER, ("hashdiff",)),
    "stg_lineitem": (ORDER_LINE, ("hashdiff",)),
}


def staging_layer_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staging views and count rows, distinct keys and distinct states (key plus hashdiffs) per run."""
    publish_staging_views(Archive(spark, source_dir))
    return union_all(
        _count_staged_by_run(spark.table(view), key.parts, hashdiff_cols).selectExpr(
            f"'{view}' AS view_name", "*"
        )
        for view, (key, hashdiff_cols) in _STAGING_HASH_COLUMNS.items()
    )


def _count_staged_by_run(
    staged: DataFrame, key: Sequence[str], hashdiff_cols: Sequence[str]
) -> DataFrame:
    """Count keys and states per run in separate aggregations, so hashdiffs are shuffled only once, as binary."""
    key_counts = (
        staged.select("load_ts", *key)
        .distinct()
        .groupBy("load_ts")
        .agg(F.expr("count(*) AS key_count"))
    )
    state_counts = (
        staged.groupBy(
            "load_ts", *key, *(F.unhex(name).alias(name) for name in hashdiff_cols)
        )
        .count()
        .groupBy("load_ts")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("count(*) AS state_count"),
            F.expr(f"lower(hex(max({hashdiff_cols[-1]}))) AS greatest_hashdiff"),
        )
    )
    return state_counts.join(key_counts, "load_ts").select(
        "load_ts", "row_count", "key_count", "state_count", "greatest_hashdiff"
    )


def raw_vault_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load only the raw vault and return the hash key and metadata of every row in its nine tables."""
    warehouse = backfill_and_load(spark, source_dir, RAW_VAULT)
    return union_all(
        warehouse.read(model.name).selectExpr(
            f"'{model.name}' AS table_name",
            f"{model.key[0]} AS hash_key",
            "load_ts",
            "record_source",
            (
                "hashdiff"
                if "hashdiff" in model.columns
                else "CAST(NULL AS STRING) AS hashdiff"
            ),
        )
        for model in select([RAW_VAULT])
    )


# SQL expressions for each business vault table's hash_key, moment, detail and related_ts output columns.
_BUSINESS_VAULT_COLUMNS = {
    "bv_customer_master_sat": (
        "h_customer_pk",
        "effective_from",
        "hashdiff",
        "hub_load_ts",
    ),
    "eff_sat_order_status": (
        "h_order_pk",
        "effective_from",
        "coalesce(order_status, '')",
        f"nullif(effective_to, {moment_sql(OPEN_END)})",
    ),
    "pit_customer": ("hk_customer", "as_of_ts", "''", "contact_load_ts"),
    "pit_order": ("h_order_pk", "as_of_ts", "''", "eff_load_ts"),
    "pit_order_customer": ("h_order_pk", "as_of_ts", "h_customer_pk", "link_load_ts"),
}


def business_vault_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load only the business vault from the stored raw vault and union its five tables into a common schema."""
    warehouse = backfill_and_load(spark, source_dir, BUSINESS_VAULT)
    return union_all(
        warehouse.read(name)
        .selectExpr(f"'{name}'", *select_exprs)
        .toDF("table_name", "hash_key", "moment", "detail", "related_ts")
        for name, select_exprs in _BUSINESS_VAULT_COLUMNS.items()
    )
