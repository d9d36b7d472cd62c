"""Dimension tables of the star schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histore.functions.hashing import HashKey, with_hash_keys
from histore.functions.packing import (
    pack_hashes,
    truncate_hash_sql,
    truncate_hashes,
    unpack_hashes,
)
from histore.functions.times import OPEN_END_DATE
from histore.models.staging import CUSTOMER_CONTACT, CUSTOMER_CORE
from histore.operators.runs import filter_after
from histore.operators.temporal import (
    get_latest_per_key,
    over,
    build_timeline,
    to_intervals,
)

CUSTOMER_KEY = HashKey("customer_key", ("h_customer_pk", "valid_from"))
PRODUCT_KEY = HashKey("product_key", ("h_product_pk",))

# Cap the date dimension at fifty years so that one mistyped date cannot inflate it.
CALENDAR_DAYS = 365 * 50


def build_calendar(
    sat_order_core: DataFrame, iso_weeks: bool = False, max_days: int = CALENDAR_DAYS
) -> DataFrame:
    """Build the date dimension: one row per day from the first order date to the last, capped at ``max_days``.

    Days 6 and 7 of the week are flagged as the weekend. By default Sunday is day 0, so only Saturday is flagged;
    with ``iso_weeks`` Sunday is day 7.
    """
    date_range = sat_order_core.selectExpr(
        "min(order_date) AS first_day", "max(order_date) AS last_day"
    )
    days = date_range.selectExpr(
        f"explode(sequence(first_day, least(last_day, date_add(first_day, {max_days - 1})))) AS date_key"
    )
    return days.selectExpr(
        "date_key",
        "date_key AS full_date",
        "year(date_key) AS year",
        "month(date_key) AS month",
        "day(date_key) AS day",
        "date_format(date_key, 'yyyy-MM') AS year_month",
        "monthname(date_key) AS month_name",
        f"{'weekday(date_key) + 1' if iso_weeks else 'dayofweek(date_key) - 1'} AS day_of_week",
        "dayname(date_key) AS day_name",
        "day_of_week IN (6, 7) AS is_weekend",
    )


def products(
    measures: DataFrame, lnk_order_lineitem: DataFrame, hub_product: DataFrame
) -> DataFrame:
    """Build the product dimension, with price statistics over the latest version of each order line.

    Lines are aggregated before joining the hub, so best-selling products do not skew the join.
    """
    line_key = "l_order_lineitem_pk"
    latest_measures = get_latest_per_key(
        truncate_hashes(measures, line_key).selectExpr(
            line_key, "load_ts", "extended_price"
        ),
        [line_key],
    )
    product_key_expr = f"{truncate_hash_sql('h_product_pk')} AS _product"
    price_stats = (
        latest_measures.join(
            truncate_hashes(lnk_order_lineitem, line_key).selectExpr(
                line_key, product_key_expr
            ),
            line_key,
        )
        .groupBy("_product")
        .agg(
            F.expr("min(extended_price) AS min_price"),
            F.expr("max(extended_price) AS max_price"),
            F.expr(
                "CAST(sum(extended_price) AS DOUBLE) / nullif(count(extended_price), 0) AS avg_price"
            ),
        )
    )
    hub = pack_hashes(
        hub_product.selectExpr(
            product_key_expr, "h_product_pk", "bk_part_id AS part_id"
        ),
        "h_product_pk",
    )
    joined = unpack_hashes(price_stats.join(hub, "_product"), "h_product_pk")
    return with_hash_keys(
        joined.select("h_product_pk", *price_stats.columns[1:], "part_id"), PRODUCT_KEY
    )


def select_customer_histories(
    core: DataFrame, contact: DataFrame, master: DataFrame
) -> dict[str, DataFrame]:
    """Select and rename the columns that the marts use from the three customer satellites."""
    version_keys = ("h_customer_pk", "load_ts")
    return {
        "core": core.selectExpr(*version_keys, *CUSTOMER_CORE),
        "contact": contact.selectExpr(*version_keys, *CUSTOMER_CONTACT),
        "master": master.selectExpr(
            *version_keys, "segment AS business_segment", "vip_flag", "manager_id"
        ),
    }


# Attribute columns in a timeline built from `select_customer_histories`.
CUSTOMER_ATTRIBUTES = (
    *(f"core.{column}" for column in CUSTOMER_CORE),
    *(f"contact.{column}" for column in CUSTOMER_CONTACT),
    "master.business_segment",
    "master.vip_flag",
    "master.manager_id",
)


def get_changed_customers(pit_customer: DataFrame, after: datetime | None) -> DataFrame:
    """Return the hash keys of the customers that changed later than ``after``."""
    return filter_after(pit_customer, "as_of_ts", after).selectExpr(
        "hk_customer AS h_customer_pk"
    )


def build_customer_versions(
    core: DataFrame, contact: DataFrame, master: DataFrame
) -> DataFrame:
    """Build the SCD Type 2 customer dimension, with one end-of-day version per customer and change date.

    ``load_ts`` is the timestamp of the customer's latest change.
    """
    customer_keys = ["h_customer_pk"]
    states = build_timeline(
        select_customer_histories(
            *(pack_hashes(df, *customer_keys) for df in (core, contact, master))
        ),
        customer_keys,
    )
    daily_states = states.filter(
        "CAST(as_of_ts AS DATE) IS DISTINCT FROM CAST(until_ts AS DATE)"
    ).selectExpr(
        *customer_keys,
        "CAST(as_of_ts AS DATE) AS valid_from",
        *CUSTOMER_ATTRIBUTES,
        f"max(as_of_ts) {over(customer_keys)} AS load_ts",
    )
    versions = to_intervals(
        daily_states, customer_keys, "valid_from", "valid_to", OPEN_END_DATE
    )
    return with_hash_keys(unpack_hashes(versions, *customer_keys), CUSTOMER_KEY)
