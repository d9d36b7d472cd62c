"""The raw vault: hubs, links and satellites that record source history with no business rules applied."""

from __future__ import annotations

from datetime import date

from histore.models.keys import CUSTOMER, ORDER, ORDER_CUSTOMER, ORDER_LINE, PRODUCT
from histore.models.staging import (
    CUSTOMER_CONTACT,
    CUSTOMER_CORE,
    LINE_MEASURES,
    ORDER_CORE,
)
from histore.operators.registers import Hub, Link
from histore.operators.satellites import DateWatermark, Satellite

# Initial date watermarks, used until a satellite contains a row with a non-null date.
EARLIEST_ORDER_DATE = date(1992, 1, 1)
EARLIEST_SHIP_DATE = date(1992, 1, 2)

HUB_CUSTOMER = Hub(CUSTOMER)
HUB_ORDER = Hub(ORDER)
HUB_PRODUCT = Hub(PRODUCT)

LNK_ORDER_CUSTOMER = Link(ORDER_CUSTOMER, ends=(ORDER, CUSTOMER))
LNK_ORDER_LINEITEM = Link(ORDER_LINE, ends=(ORDER, PRODUCT))

SAT_CUSTOMER_CORE = Satellite(
    CUSTOMER, CUSTOMER_CORE, hashdiff="hd_customer_core", rehash=True
)
SAT_CUSTOMER_CONTACT = Satellite(
    CUSTOMER, CUSTOMER_CONTACT, hashdiff="hd_customer_contact", rehash=True
)
SAT_ORDER_CORE = Satellite(
    ORDER,
    ORDER_CORE,
    mark=DateWatermark("order_date", EARLIEST_ORDER_DATE),
    rehash=True,
)
SAT_LINE_MEASURES = Satellite(
    ORDER_LINE,
    LINE_MEASURES,
    mark=DateWatermark("ship_date", EARLIEST_SHIP_DATE),
    rehash=True,
)
