"""Catalog of warehouse tables with their inputs, columns, keys and write strategies."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from histore.functions.packing import pack_hashes, truncate_hashes, unpack_hashes
from histore.functions.times import OPEN_END, moment_sql
from histore.models import business_vault, dimensions, raw_vault, sales
from histore.operators.joins import union_all
from histore.operators.registers import Hub, Link
from histore.operators.runs import (
    get_high_water_mark,
    apply_lookback,
    filter_at_or_after,
)
from histore.operators.satellites import Satellite
from histore.plans.model import Increment, Model, Write

RAW_VAULT, SEED, BUSINESS_VAULT, MART = LAYERS = (
    "raw_vault",
    "seed",
    "business_vault",
    "mart",
)

# All models by table name, in dependency order.
MODELS: dict[str, Model] = {}


def _model(
    layer: str, inputs: str, columns: str, key: str, **options
) -> Callable[[Callable], Callable]:
    """Register the decorated function as a model of the same name. Inputs, columns and key are space-separated."""

    def register(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        name = build.__name__
        MODELS[name] = Model(
            name,
            layer,
            tuple(inputs.split()),
            build,
            tuple(columns.split()),
            tuple(key.split()),
            **options,
        )
        return build

    return register


_PARENT_TABLE_BY_KEY = {
    "h_customer_pk": "hub_customer",
    "h_order_pk": "hub_order",
    "h_product_pk": "hub_product",
    "l_order_customer_pk": "lnk_order_customer",
    "l_order_lineitem_pk": "lnk_order_lineitem",
}


def _get_parent_tables(*hash_keys: str) -> dict[str, str]:
    return {hash_key: _PARENT_TABLE_BY_KEY[hash_key] for hash_key in hash_keys}


def _state_month_partition_sql(is_open: str, open_date_col: str, end_col: str) -> str:
    """Build a state-and-month partition expression: open versions use ``open_date_col``, closed ones ``end_col``."""
    month = f"coalesce(left(string(IF({is_open}, date({open_date_col}), date({end_col}))), 7), 'undated')"
    return f"IF({is_open}, 'open-', 'closed-') || {month}"


def _register_hub_or_link(view: str, entity: Hub | Link) -> None:
    def build(increment: Increment, staged: DataFrame) -> DataFrame:
        if isinstance(entity, Link) and increment.stored is None:
            return entity.first_rows(staged)
        return entity.new_rows(staged, increment.stored)

    name = _PARENT_TABLE_BY_KEY[entity.key.name]
    parents = (
        _get_parent_tables(*(hub_key.name for hub_key in entity.ends))
        if isinstance(entity, Link)
        else {}
    )
    MODELS[name] = Model(
        name,
        RAW_VAULT,
        (view,),
        build,
        entity.columns,
        (entity.key.name,),
        parents=parents,
    )


def _register_satellite(name: str, view: str, satellite: Satellite) -> None:
    def build(increment: Increment, staged: DataFrame) -> DataFrame:
        configured = satellite.with_lookback(increment.settings.lookback_days)
        return configured.new_rows(staged, increment.stored, increment.runs)

    key = (satellite.key.name, "load_ts")
    MODELS[name] = Model(
        name,
        RAW_VAULT,
        (view,),
        build,
        satellite.columns,
        key,
        parents=_get_parent_tables(key[0]),
    )


_register_hub_or_link("stg_customer", raw_vault.HUB_CUSTOMER)
_register_hub_or_link("stg_orders", raw_vault.HUB_ORDER)
_register_hub_or_link("stg_lineitem", raw_vault.HUB_PRODUCT)
_register_hub_or_link("stg_orders", raw_vault.LNK_ORDER_CUSTOMER)
_register_hub_or_link("stg_lineitem", raw_vault.LNK_ORDER_LINEITEM)
_register_satellite("sat_customer_core", "stg_customer", raw_vault.SAT_CUSTOMER_CORE)
_register_satellite(
    "sat_customer_contact", "stg_customer", raw_vault.SAT_CUSTOMER_CONTACT
)
_register_satellite("sat_order_core", "stg_orders", raw_vault.SAT_ORDER_CORE)
_register_satellite(
    "sat_order_lineitem_measures", "stg_lineitem", raw_vault.SAT_LINE_MEASURES
)


@_model(
    SEED,
    inputs="stg_master",
    columns="customer_id segment vip_flag manager_id load_ts",
    key="",
)
def customer_master(increment: Increment, new_editions: DataFrame) -> DataFrame:
    """Retain every master data snapshot so the business vault can be loaded for any run at any time."""
    return new_editions


@_model(
    BUSINESS_VAULT,
    inputs="hub_customer customer_master",
    columns="h_customer_pk segment vip_flag manager_id record_source effective_from load_ts hub_load_ts hashdiff",
    key="h_customer_pk load_ts",
    parents=_get_parent_tables("h_customer_pk"),
)
def bv_customer_master_sat(
    increment: Increment, hub: DataFrame, master: DataFrame
) -> DataFrame:
    return business_vault.build_customer_master_versions(
        hub,
        master,
        increment.runs,
        increment.previous_run,
        increment.stored,
        increment.settings.lookback,
    )


_OPEN_INTERVAL_SQL = f"effective_to = {moment_sql(OPEN_END)}"


@_model(
    BUSINESS_VAULT,
    inputs="sat_order_core lnk_order_customer",
    columns="h_order_pk record_source order_status effective_from load_ts effective_to",
    key="h_order_pk effective_from record_source",
    write=Write.MERGE,
    open_rows=_OPEN_INTERVAL_SQL,
    partition_by=_state_month_partition_sql(
        _OPEN_INTERVAL_SQL, "effective_from", "effective_to"
    ),
    hashes=("h_order_pk",),
    parents=_get_parent_tables("h_order_pk"),
)
def eff_sat_order_status(
    increment: Increment, versions: DataFrame, link: DataFrame
) -> DataFrame:
    versions, link = increment.narrowed(
        increment.news(versions), "h_order_pk", versions, link
    )
    return business_vault.build_status_intervals(
        versions, link, after=increment.previous_run
    )


@_model(
    BUSINESS_VAULT,
    inputs="sat_customer_core sat_customer_contact bv_customer_master_sat",
    columns="hk_customer as_of_ts core_load_ts contact_load_ts master_load_ts load_ts",
    key="hk_customer as_of_ts",
    parents={"hk_customer": "hub_customer"},
)
def pit_customer(increment: Increment, *satellites: DataFrame) -> DataFrame:
    changed_keys = union_all(
        increment.news(satellite).select("h_customer_pk") for satellite in satellites
    )
    satellites = increment.narrowed(changed_keys, "h_customer_pk", *satellites)
    pit = business_vault.pit_customer(*satellites, after=increment.previous_run)
    return increment.stamp(pit, "as_of_ts")


@_model(
    BUSINESS_VAULT,
    inputs="eff_sat_order_status",
    columns="h_order_pk record_source as_of_ts eff_load_ts load_ts",
    key="h_order_pk record_source as_of_ts",
    parents=_get_parent_tables("h_order_pk"),
)
def pit_order(increment: Increment, intervals: DataFrame) -> DataFrame:
    pit = business_vault.pit_order(intervals, after=increment.previous_run)
    return increment.stamp(pit, "as_of_ts")


@_model(
    BUSINESS_VAULT,
    inputs="lnk_order_customer",
    columns="h_order_pk h_customer_pk record_source as_of_ts link_load_ts load_ts",
    key="h_order_pk h_customer_pk record_source as_of_ts",
    parents=_get_parent_tables("h_order_pk"),
)
def pit_order_customer(increment: Increment, link: DataFrame) -> DataFrame:
    pit = business_vault.pit_order_customer(link, after=increment.previous_run)
    return increment.stamp(pit, "as_of_ts")


@_model(
    BUSINESS_VAULT,
    inputs="lnk_order_customer lnk_order_lineitem",
    columns="l_order_customer_pk l_order_lineitem_pk h_customer_pk h_order_pk h_product_pk load_ts",
    key="l_order_customer_pk l_order_lineitem_pk",
    parents=_get_parent_tables("l_order_customer_pk", "l_order_lineitem_pk"),
    optional=True,
)
def bridge_customer_product(
    increment: Increment, owners: DataFrame, lines: DataFrame
) -> DataFrame:
    return business_vault.build_customer_product_paths(
        owners, lines, after=increment.previous_run
    )


@_model(
    MART,
    inputs="pit_customer sat_customer_core sat_customer_contact bv_customer_master_sat",
    columns="h_customer_pk valid_from customer_name market_segment phone account_balance customer_address"
    " business_segment vip_flag manager_id customer_key valid_to is_current load_ts",
    key="h_customer_pk valid_from",
    write=Write.MERGE_VERSIONS,
    surrogate="customer_key",
    hashes=("h_customer_pk", "customer_key"),
    parents=_get_parent_tables("h_customer_pk"),
)
def dim_customer(
    increment: Increment, pit: DataFrame, *satellites: DataFrame
) -> DataFrame:
    """Build customer versions. Changes are evenly spread, so partitioning would not help; merges rewrite the table."""
    changed_keys = dimensions.get_changed_customers(pit, increment.previous_run)
    satellites = increment.narrowed(changed_keys, "h_customer_pk", *satellites)
    return increment.stamp(
        increment.news(dimensions.build_customer_versions(*satellites)), "load_ts"
    )


@_model(
    MART,
    inputs="sat_order_lineitem_measures lnk_order_lineitem hub_product",
    columns="part_id h_product_pk min_price max_price avg_price product_key",
    key="product_key",
    write=Write.REPLACE,
    parents=_get_parent_tables("h_product_pk"),
)
def dim_product(
    increment: Increment, measures: DataFrame, link: DataFrame, hub: DataFrame
) -> DataFrame:
    return dimensions.products(measures, link, hub)


@_model(
    MART,
    inputs="sat_order_core",
    columns="date_key full_date year month day year_month month_name day_of_week day_name is_weekend",
    key="date_key",
    write=Write.REPLACE,
)
def dim_date(increment: Increment, orders: DataFrame) -> DataFrame:
    return dimensions.build_calendar(orders, increment.settings.iso_weeks)


@_model(
    MART,
    inputs="sat_order_lineitem_measures lnk_order_lineitem sat_order_core lnk_order_customer"
    " pit_customer dim_customer dim_product dim_date",
    columns="sales_key h_customer_pk h_product_pk order_date_key customer_key product_key extended_price"
    " quantity discount net_amount valid_from valid_to is_current load_ts",
    key="sales_key valid_from",
    write=Write.MERGE_VERSIONS,
    partition_by=_state_month_partition_sql("is_current", "order_date_key", "valid_to"),
    hashes=sales.HASH_COLUMNS,
    derived=(dimensions.PRODUCT_KEY,),
    parents={
        "customer_key": "dim_customer",
        "product_key": "dim_product",
        "order_date_key": "dim_date",
    },
)
def fct_sales(
    increment: Increment,
    measures: DataFrame,
    line_link: DataFrame,
    orders: DataFrame,
    owner_link: DataFrame,
    pit: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    days: DataFrame,
) -> DataFrame:
    """Build new sales versions and reprocess the latest stored ones to refresh their customer keys.

    ``products`` is unused, but the dependency loads the dimension first, which prevents orphaned product keys.
    """
    lookback = increment.settings.lookback
    measures = filter_at_or_after(
        measures,
        "load_ts",
        apply_lookback(get_high_water_mark(increment.stored, "valid_from"), lookback),
    )
    (line_link,) = increment.narrowed(measures, "l_order_lineitem_pk", line_link)
    orders, owner_link = increment.narrowed(line_link, "h_order_pk", orders, owner_link)
    orders = truncate_hashes(orders, "h_order_pk")
    owner_link = pack_hashes(truncate_hashes(owner_link, "h_order_pk"), "h_customer_pk")
    customers = pack_hashes(customers, "h_customer_pk", "customer_key")
    pit = pack_hashes(pit, "hk_customer")
    merged = sales.build_merged_sales(
        measures,
        line_link,
        orders,
        owner_link,
        days,
        customers,
        pit,
        increment.runs,
        lookback,
    )
    return sales.with_product_key(
        unpack_hashes(merged.drop("h_order_pk"), *sales.HASH_COLUMNS)
    )


# The 18 vault and star schema tables maintained by every full or daily load.
CORE_TABLES = tuple(
    name for name, model in MODELS.items() if model.layer != SEED and not model.optional
)


def select(names: Iterable[str] = LAYERS) -> list[Model]:
    """Return the models matching the given table or layer names. Optional tables must be named explicitly."""
    names = set(names)
    if unknown := names - {*LAYERS, *MODELS}:
        raise ValueError(f"No such table or layer: {', '.join(sorted(unknown))}")
    return [
        m
        for m in MODELS.values()
        if m.name in names or (m.layer in names and not m.optional)
    ]


def get_upstream_dependencies(names: Iterable[str]) -> set[str]:
    """Return all tables and staging views that the given tables depend on, directly or transitively."""
    direct_deps = {
        source for name in names if name in MODELS for source in MODELS[name].inputs
    }
    return (
        direct_deps | get_upstream_dependencies(direct_deps)
        if direct_deps
        else direct_deps
    )
