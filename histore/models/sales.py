"""The sales fact table: one row per version of an order line."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histore.functions.amounts import net_amount
from histore.functions.hashing import hash_sql, with_hash_keys
from histore.functions.packing import (
    TRUNCATED_HASH_BYTES,
    pack_hashes,
    truncate_hash_sql,
    truncate_hashes,
    unpack_hashes,
)
from histore.functions.times import OPEN_END, end_of_day, moment_sql
from histore.models.dimensions import CUSTOMER_KEY, PRODUCT_KEY
from histore.operators.joins import null_safe_join
from histore.operators.runs import collect_run_times, filter_after, create_run_table
from histore.operators.temporal import (
    drop_consecutive_duplicates,
    interval_join,
    build_timeline,
    to_intervals,
)
from histore.session import checkpoint

AMOUNT_COLUMNS = ("extended_price", "quantity", "discount")
HASH_COLUMNS = (
    "sales_key",
    "h_customer_pk",
    "h_product_pk",
    "customer_key",
    "product_key",
)

# Number of line versions sampled per run for the initial check of whether the run produces fact rows.
WITNESSES = 32


def build_line_versions(
    measures: DataFrame, lnk_order_lineitem: DataFrame
) -> DataFrame:
    """Build line versions with validity intervals, a truncated order key, and packed line and product keys."""
    versions = measures.selectExpr(
        f"{truncate_hash_sql('l_order_lineitem_pk')} AS _line",
        *AMOUNT_COLUMNS,
        "load_ts AS valid_from",
    )
    links = lnk_order_lineitem.selectExpr(
        "l_order_lineitem_pk AS sales_key", "h_order_pk", "h_product_pk"
    )
    links = pack_hashes(
        truncate_hashes(links, "h_order_pk"), "sales_key", "h_product_pk"
    )
    intervals = to_intervals(versions, ["_line"], "valid_from", "valid_to", OPEN_END)
    return intervals.join(
        links, F.expr(f"_line = substr(sales_key, 1, {TRUNCATED_HASH_BYTES})")
    ).drop("_line")


def build_order_states(
    sat_order_core: DataFrame,
    lnk_order_customer: DataFrame,
    order_key: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Build a timeline of each order's ``attributes`` and customer, starting at the order's first version.

    Each state is valid from ``as_of_ts`` until ``until_ts``. The most recently linked customer is used, with ties
    within a run broken by the greatest hash key.
    """
    order_customers = lnk_order_customer.groupBy(order_key, "load_ts").agg(
        F.expr("max(h_customer_pk) AS h_customer_pk")
    )
    histories = {
        "version": sat_order_core.selectExpr(order_key, "load_ts", *attributes),
        "owner": order_customers,
    }
    return (
        build_timeline(histories, [order_key])
        .filter("version IS NOT NULL")
        .selectExpr(
            order_key,
            "as_of_ts",
            "until_ts",
            "owner.h_customer_pk",
            *(f"version.{column}" for column in attributes),
        )
    )


def build_sales_versions(
    lines: DataFrame,
    sat_order_core: DataFrame,
    lnk_order_customer: DataFrame,
    dim_date: DataFrame,
    order_key: str = "h_order_pk",
    per_order: Callable[[DataFrame], DataFrame] = lambda orders: orders,
) -> DataFrame:
    """Build fact rows without surrogate keys: line versions with the order's date and customer as of their start.

    Versions that start before their order was loaded are dropped. Orders are never removed, so this only
    drops a line's oldest versions, and the remaining intervals need no adjustment.

    ``per_order`` adds columns to the output of `build_order_states`, which has fewer and narrower rows than the
    lines it is joined to.
    """
    orders = per_order(
        build_order_states(
            sat_order_core, lnk_order_customer, order_key, ["order_date"]
        )
    )
    # Safe to broadcast: the date dimension has at most CALENDAR_DAYS rows.
    date_keys = F.broadcast(dim_date.selectExpr("date_key AS order_date_key"))
    dated_orders = orders.join(
        date_keys, F.expr("order_date = order_date_key"), "left"
    ).drop("order_date")
    sales = interval_join(
        lines, dated_orders, [order_key], "valid_from", "as_of_ts", "until_ts", "inner"
    )
    return sales.withColumn("net_amount", net_amount())


def get_version_start_times(
    measures: DataFrame, lnk_order_lineitem: DataFrame, sat_order_core: DataFrame
) -> list[datetime]:
    """Return the run times at which sales versions start, oldest first.

    ``sat_order_core`` must have truncated order keys (see `truncate_hashes`). A run qualifies if any of its line
    versions has an order loaded by then. A small sample per run almost always contains one, so only the runs
    that the sample does not confirm are checked in full.
    """
    line_key = "l_order_lineitem_pk"
    versions = truncate_hashes(measures, line_key).selectExpr(
        line_key, "load_ts AS valid_from"
    )
    links = truncate_hashes(lnk_order_lineitem, line_key, "h_order_pk").select(
        line_key, "h_order_pk"
    )
    orders = sat_order_core.select("h_order_pk", "load_ts")

    def join_loaded_orders(
        candidates: DataFrame, hint: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        return null_safe_join(
            orders,
            hint(links.join(hint(candidates), line_key)),
            ["h_order_pk"],
            also="load_ts <= valid_from",
        )

    run_buckets = versions.groupBy(
        "valid_from", F.expr(f"pmod(hash({line_key}), {WITNESSES})")
    )
    sample_hashes = run_buckets.agg(
        F.expr(f"min(xxhash64({line_key}, valid_from)) AS _code")
    )
    sample = versions.join(
        F.broadcast(sample_hashes.select("_code")),
        F.expr(f"xxhash64({line_key}, valid_from) = _code"),
    )
    run_times = collect_run_times(
        {"offered": versions, "proven": join_loaded_orders(sample, F.broadcast)},
        "valid_from",
    )
    start_times = run_times["proven"]
    if unconfirmed_runs := sorted(set(run_times["offered"]) - set(start_times)):
        unconfirmed_versions = versions.filter(
            f"valid_from IN ({', '.join(map(moment_sql, unconfirmed_runs))})"
        )
        start_times += collect_run_times(
            {"rest": join_loaded_orders(unconfirmed_versions)}, "valid_from"
        )["rest"]
    return sorted(start_times)


def with_product_key(versions: DataFrame) -> DataFrame:
    """Add ``product_key``, derived from the product's hub key.

    Every line's product exists in the product dimension, so the key can be computed instead of looked up.
    This avoids shuffling the fact table by its most skewed column.
    """
    return with_hash_keys(versions, PRODUCT_KEY)


def with_customer_version(
    df: DataFrame,
    dim_customer: DataFrame,
    at: str,
    columns: Sequence[str] = ("customer_key",),
) -> DataFrame:
    """Add ``columns`` from the customer dimension version valid on the date of the timestamp ``at``."""
    versions = dim_customer.selectExpr(
        "h_customer_pk", "valid_from", "valid_to", *columns
    )
    return interval_join(
        df, versions, ["h_customer_pk"], f"CAST({at} AS DATE)", "valid_from", "valid_to"
    )


def with_refresh_runs(
    versions: DataFrame,
    last_run: datetime,
    lookback: timedelta = timedelta(),
    start_times: Sequence[datetime] | None = None,
) -> DataFrame:
    """Add ``refresh_run``, the last run that rebuilds a version when the fact table is merged incrementally.

    Each merge rebuilds the versions within ``lookback`` of the latest stored one, so a version is last rebuilt by
    the first run that loads a version more than ``lookback`` after it. Pass ``start_times`` from
    `get_version_start_times` to avoid checkpointing ``versions``.
    """
    if start_times is None:
        versions = checkpoint(versions)
        start_times = collect_run_times({"fact": versions}, "valid_from")["fact"]
    candidate_runs = [*start_times, last_run]
    refresh_rows = [
        (start, candidate_runs[bisect_right(start_times, start + lookback)])
        for start in start_times
    ]
    refresh_lookup = create_run_table(
        versions.sparkSession, ("valid_from", "refresh_run"), refresh_rows
    )
    return versions.join(F.broadcast(refresh_lookup), "valid_from")


def with_customer_changes(
    df: DataFrame, pit_customer: DataFrame, since: datetime | None = None
) -> DataFrame:
    """Add ``_changes``: the customer's first change timestamp per day, starting with the one effective at ``since``."""
    customer_keys = ["h_customer_pk"]
    changes = pit_customer.selectExpr(
        "hk_customer AS h_customer_pk", "as_of_ts", "CAST(as_of_ts AS DATE) AS _day"
    )
    first_daily_changes = drop_consecutive_duplicates(
        changes, customer_keys, ["as_of_ts"], "_day"
    )
    intervals = filter_after(
        to_intervals(
            first_daily_changes, customer_keys, "as_of_ts", "until_ts", OPEN_END
        ),
        "until_ts",
        since,
    )
    return null_safe_join(
        df,
        intervals.groupBy(*customer_keys).agg(
            F.expr("collect_list(as_of_ts) AS _changes")
        ),
        customer_keys,
        "left",
    )


def with_customer_key_after(
    versions: DataFrame, pit_customer: DataFrame, run: str
) -> DataFrame:
    """Add the ``customer_key`` for each version's start date, as of the end of the run in column ``run``.

    The dimension does not retain intraday states, so the key is derived from the point-in-time table.
    No shuffle is needed if `with_customer_changes` has already been applied to ``versions``.
    """
    if "_changes" not in versions.columns:
        versions = with_customer_changes(versions, pit_customer)
    cutoff_ts = F.least(run, end_of_day("valid_from"))
    change_date = F.array_max(
        F.filter("_changes", lambda change_ts: change_ts <= cutoff_ts)
    ).cast("date")
    dated_versions = unpack_hashes(
        versions.withColumn("_day", change_date), "h_customer_pk"
    )
    customer_key = F.expr(
        f"IF(_day IS NULL, NULL, {hash_sql('h_customer_pk', '_day')})"
    )
    return dated_versions.withColumn(CUSTOMER_KEY.name, customer_key).drop(
        "_changes", "_day"
    )


def build_merged_sales(
    measures: DataFrame,
    lnk_order_lineitem: DataFrame,
    sat_order_core: DataFrame,
    lnk_order_customer: DataFrame,
    dim_date: DataFrame,
    dim_customer: DataFrame,
    pit_customer: DataFrame,
    runs: Sequence[datetime],
    lookback: timedelta = timedelta(),
) -> DataFrame:
    """Build sales versions with the ``customer_key`` and ``load_ts`` that merging ``runs`` in order would produce."""
    inputs = (
        build_line_versions(measures, lnk_order_lineitem),
        sat_order_core,
        lnk_order_customer,
        dim_date,
    )
    if len(runs) == 1:
        keyed = with_customer_version(
            build_sales_versions(*inputs), dim_customer, "valid_from"
        )
        return keyed.selectExpr("*", f"{moment_sql(runs[0])} AS load_ts")
    start_times = get_version_start_times(measures, lnk_order_lineitem, sat_order_core)
    since = min(start_times, default=None)
    versions = build_sales_versions(
        *inputs,
        per_order=lambda orders: with_customer_changes(orders, pit_customer, since),
    )
    versions_with_runs = with_refresh_runs(versions, runs[-1], lookback, start_times)
    first_run = moment_sql(runs[0])
    versions_with_runs = versions_with_runs.withColumn(
        "refresh_run", F.expr(f"greatest(refresh_run, {first_run})")
    )
    keyed = with_customer_key_after(versions_with_runs, pit_customer, "refresh_run")
    return keyed.selectExpr(
        "*", "IF(is_current, refresh_run, greatest(valid_to, refresh_run)) AS load_ts"
    )


def with_order_and_part(
    fct_sales: DataFrame, lnk_order_lineitem: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Add ``h_order_pk`` and ``part_id``, which some reports need but the fact table does not store."""
    orders = lnk_order_lineitem.selectExpr(
        "l_order_lineitem_pk AS sales_key", "h_order_pk"
    )
    parts = dim_product.select("product_key", "part_id")
    return null_safe_join(
        fct_sales.join(orders, "sales_key"), parts, ["product_key"], "left"
    )


def with_dimensions(
    fct_sales: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Join the fact table to its dimensions, adding customer name and segment, product attributes and order month."""
    customers = dim_customer.selectExpr(
        "customer_key", "customer_name", "business_segment"
    )
    products = dim_product.selectExpr("product_key", "part_id", "max_price")
    # Safe to broadcast: the date dimension has at most CALENDAR_DAYS rows.
    months = F.broadcast(
        dim_date.selectExpr("date_key AS order_date_key", "year_month")
    )
    enriched = null_safe_join(
        null_safe_join(fct_sales, customers, ["customer_key"], "left"),
        products,
        ["product_key"],
        "left",
    )
    return enriched.join(months, "order_date_key", "left")
