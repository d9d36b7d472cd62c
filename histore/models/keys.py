"""Hash key definitions and record source names for the warehouse."""

from __future__ import annotations

from histore.functions.hashing import HashKey

CUSTOMER = HashKey("h_customer_pk", ("customer_id",))
ORDER = HashKey("h_order_pk", ("order_id",))
PRODUCT = HashKey("h_product_pk", ("part_id",))
ORDER_CUSTOMER = HashKey("l_order_customer_pk", ("order_id", "customer_id"))
ORDER_LINE = HashKey("l_order_lineitem_pk", ("order_id", "line_number", "part_id"))

# Source system names used in record_source. They are part of every hashdiff, so editing one
# makes every row from that source appear changed.
SOURCE_SYSTEMS = {
    "sales": "SNOWFLAKE_SAMPLE_DATA.TPCH_SF1",
    "seed": "SEED",
    "feed": "FEED",
}


def record_source(system: str, table: str | None = None) -> str:
    """Return the record source identifier for a system and optional table, such as ``SEED:CUSTOMER_MASTER``."""
    return f"{SOURCE_SYSTEMS[system]}:{table}" if table else SOURCE_SYSTEMS[system]
