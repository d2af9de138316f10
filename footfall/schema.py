"""The store event schema and the expected values of its categorical fields."""

from __future__ import annotations

# Event column names and types, in table column order.
EVENT_COLUMNS = {
    "event_id": "string",
    "user_id": "string",
    "session_id": "string",
    "timestamp": "timestamp",
    "event_type": "string",
    "product_id": "string",
    "category": "string",
    "price": "double",
    "device_type": "string",
    "ad_campaign_id": "string",
    "revenue": "double",
}
EVENT_FIELDS = tuple(EVENT_COLUMNS)

# Producers also send a nested location object with these string fields.
LOCATION_FIELDS = ("country", "city", "ip_address")

# The values producers are expected to send for event_type and device_type.
PAGE_VIEW = "page_view"
SEARCH = "search"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"
AD_CLICK = "ad_click"
EVENT_TYPES = (PAGE_VIEW, SEARCH, ADD_TO_CART, PURCHASE, AD_CLICK)
DEVICE_TYPES = ("mobile", "desktop", "tablet")

# Purchase funnel steps in order, mapped to their report labels.
FUNNEL_STEPS = {
    PAGE_VIEW: "Page View",
    SEARCH: "Search",
    ADD_TO_CART: "Add to Cart",
    PURCHASE: "Purchase",
}
