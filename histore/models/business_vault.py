"""The business vault: the raw vault enriched with master data, validity intervals and point-in-time (PIT) tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histore.functions.hashing import NULL_KEY_HASH, hash_sql
from histore.functions.packing import (
    pack_hashes,
    truncate_hash_sql,
    truncate_hashes,
    unpack_hashes,
)
from histore.functions.text import parse_numeric_key
from histore.functions.times import OPEN_END, moment_sql
from histore.models.keys import record_source
from histore.operators.joins import null_safe_join
from histore.operators.runs import (
    collect_run_times,
    find_effective_start,
    filter_after,
    apply_lookback,
    filter_at_or_after,
    create_run_table,
)
from histore.operators.satellites import deduplicate_by_hashdiff
from histore.operators.temporal import get_max_per_key, build_timeline, to_intervals

# Defaults for missing customer master attributes, as SQL expressions.
MASTER_DEFAULTS = {"segment": "'UNKNOWN'", "vip_flag": "false", "manager_id": "-1"}
_MASTER_HASHDIFF = hash_sql(*MASTER_DEFAULTS, "record_source")


def build_customer_master_versions(
    hub_customer: DataFrame,
    master: DataFrame,
    runs: Sequence[datetime] = (),
    previous_run: datetime | None = None,
    existing: DataFrame | None = None,
    lookback: timedelta = timedelta(),
) -> DataFrame:
    """Build the rows that ``runs`` add to the master satellite, which was last loaded at ``previous_run``.

    Each run looks up its new customers, the latest previously loaded customers, and those loaded within
    ``lookback`` of that watermark in the ``master`` snapshot effective at the time. Later updates to older customers
    are not picked up, and neither are reversions to a customer's earlier values. ``runs`` defaults to every run
    that loaded customers or a master snapshot.
    """
    load_times = collect_run_times(
        {"arrivals": hub_customer, "editions": master}, "load_ts"
    )
    hub_times = load_times["arrivals"]
    snapshot_times = load_times["editions"]
    runs = runs or sorted({*hub_times, *snapshot_times})
    run_rows = []
    for prior_run, run in zip([previous_run, *runs], runs):
        watermark = (
            apply_lookback(find_effective_start(hub_times, prior_run), lookback)
            or datetime.min
        )
        run_rows += [
            (hub_ts, run, find_effective_start(snapshot_times, run))
            for hub_ts in hub_times
            if watermark <= hub_ts <= run
        ]
    run_lookup = create_run_table(
        hub_customer.sparkSession, ("hub_load_ts", "load_ts", "edition"), run_rows
    )
    candidates = (
        filter_at_or_after(
            hub_customer,
            "load_ts",
            apply_lookback(find_effective_start(hub_times, previous_run), lookback),
        )
        .selectExpr(
            "h_customer_pk", "bk_customer_id AS customer_id", "load_ts AS hub_load_ts"
        )
        .join(F.broadcast(run_lookup), "hub_load_ts")
    )
    master_records = _deduplicate_master(
        filter_at_or_after(
            master, "load_ts", find_effective_start(snapshot_times, previous_run)
        )
    )
    states = _with_master_state(
        pack_hashes(candidates, "h_customer_pk").join(
            master_records, ["customer_id", "edition"], "left"
        )
    )
    existing_versions = (
        None
        if existing is None
        else truncate_hashes(pack_hashes(existing, "h_customer_pk"), "hashdiff")
    )
    new_versions = deduplicate_by_hashdiff(
        states, ["h_customer_pk"], existing_versions
    ).withColumn("hashdiff", F.expr(_MASTER_HASHDIFF))
    return unpack_hashes(new_versions, "h_customer_pk").selectExpr(
        "*", "load_ts AS effective_from"
    )


def _with_master_state(df: DataFrame) -> DataFrame:
    other_columns = [column for column in df.columns if column not in MASTER_DEFAULTS]
    return df.selectExpr(
        *other_columns,
        *(
            f"coalesce({column}, {default}) AS {column}"
            for column, default in MASTER_DEFAULTS.items()
        ),
        f"'{record_source('seed', 'CUSTOMER_MASTER')}' AS record_source",
    ).selectExpr("*", f"{truncate_hash_sql(_MASTER_HASHDIFF)} AS hashdiff")


def _deduplicate_master(master: DataFrame) -> DataFrame:
    keyed = master.withColumn(
        "customer_id", parse_numeric_key("customer_id")
    ).withColumnRenamed("load_ts", "edition")
    deduplicated = get_max_per_key(
        _with_master_state(keyed), ["customer_id", "edition"], ["hashdiff"]
    )
    return deduplicated.selectExpr("customer_id", "edition", *MASTER_DEFAULTS)


def build_status_intervals(
    sat_order_core: DataFrame,
    lnk_order_customer: DataFrame,
    after: datetime | None = None,
) -> DataFrame:
    """Build a validity interval for every version of a linked order, whether or not its status changed.

    If ``after`` is given, return only the intervals opened or closed after it.
    """
    order_keys = ["h_order_pk", "record_source"]
    versions = sat_order_core.selectExpr(
        *order_keys, "order_status", "load_ts AS effective_from", "load_ts"
    )
    links = pack_hashes(lnk_order_customer.select(*order_keys), "h_order_pk").distinct()
    linked_versions = pack_hashes(versions, "h_order_pk").join(
        links, order_keys, "semi"
    )
    intervals = unpack_hashes(
        to_intervals(
            linked_versions, order_keys, "effective_from", "effective_to", OPEN_END
        ),
        "h_order_pk",
    )
    return filter_after(
        intervals, "IF(is_current, effective_from, effective_to)", after
    )


def pit_customer(
    core: DataFrame,
    contact: DataFrame,
    master: DataFrame,
    after: datetime | None = None,
) -> DataFrame:
    """Build PIT rows with the three satellite versions effective at each customer change later than ``after``."""
    key = "h_customer_pk"
    satellites = {"core": core, "contact": contact, "master": master}
    load_times = {
        name: pack_hashes(df.selectExpr(key, "load_ts"), key)
        for name, df in satellites.items()
    }
    return filter_after(
        unpack_hashes(build_timeline(load_times, [key]), key), "as_of_ts", after
    ).selectExpr(
        "h_customer_pk AS hk_customer",
        "as_of_ts",
        *(f"{name}.load_ts AS {name}_load_ts" for name in satellites),
    )


def pit_order(
    eff_sat_order_status: DataFrame, after: datetime | None = None
) -> DataFrame:
    """Build PIT rows with the status interval effective at each order change later than ``after``.

    An order's intervals have distinct start times and do not overlap, so each non-empty interval is the one
    effective at its own start. No join or shuffle is needed.
    """
    return filter_after(eff_sat_order_status, "effective_from", after).selectExpr(
        "h_order_pk",
        "record_source",
        "effective_from AS as_of_ts",
        "IF(effective_from < effective_to, effective_from, NULL) AS eff_load_ts",
    )


def pit_order_customer(
    lnk_order_customer: DataFrame, after: datetime | None = None
) -> DataFrame:
    """Build PIT rows for the order-customer links loaded later than ``after``.

    Each pair is unique in the link table, so each row is also the one effective at its own load time.
    """
    return filter_after(lnk_order_customer, "load_ts", after).selectExpr(
        "h_order_pk",
        "h_customer_pk",
        "record_source",
        "load_ts AS as_of_ts",
        "load_ts AS link_load_ts",
    )


def build_customer_product_paths(
    lnk_order_customer: DataFrame,
    lnk_order_lineitem: DataFrame,
    after: datetime | None = None,
) -> DataFrame:
    """Build the customer-order-product bridge rows for which either link was loaded later than ``after``."""
    order_customers = lnk_order_customer.filter(
        f"h_order_pk <> '{NULL_KEY_HASH}'"
    ).selectExpr(
        "l_order_customer_pk", "h_order_pk", "h_customer_pk", "load_ts AS owner_ts"
    )
    lines = lnk_order_lineitem.selectExpr(
        "l_order_lineitem_pk", "h_order_pk", "h_product_pk", "load_ts"
    )
    paths = null_safe_join(
        filter_after(lines, "load_ts", after), order_customers, ["h_order_pk"]
    )
    if after:
        old_lines = lines.filter(f"load_ts <= {moment_sql(after)}")
        paths = paths.union(
            null_safe_join(
                old_lines,
                filter_after(order_customers, "owner_ts", after),
                ["h_order_pk"],
            )
        )
    return paths.withColumn("load_ts", F.greatest("load_ts", "owner_ts"))
