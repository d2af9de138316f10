"""Price elasticity of demand, estimated from within-product price variation.

Expensive and cheap products differ in more than price, so products are never compared with each
other. The model is a least-squares regression of session conversion on log price with product fixed
effects. The estimate is observational, so anything that changes along with the price, such as a
promotion, is attributed to the price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    log,
    sqrt,
    var_pop,
    when,
)

from footfall.functions.measures import is_filled, is_type, safe_divide
from footfall.quality.rules import MAX_PRICE
from footfall.schema import ADD_TO_CART, PAGE_VIEW, PURCHASE


def price_elasticity(events: DataFrame) -> DataFrame:
    """Estimate each category's percent change in `take_rate` for a 1% price increase.

    An *offer* is a product viewed in a session, at the lowest price shown there. It is *taken* if
    the session carts or purchases the product. Products offered at only one price are excluded.
    """
    product_keys = ["category", "product_id"]
    price = col("price")
    log_price = col("log_price")
    taken = col("taken")
    is_valid_view = is_type(PAGE_VIEW) & (price > 0) & (price <= MAX_PRICE)
    offer_count = count("*")
    product_stats = (
        events.filter(
            is_type(PAGE_VIEW, ADD_TO_CART, PURCHASE) & is_filled("session_id")
        )
        .dropna(subset=product_keys)
        .groupBy(*product_keys, "session_id")
        .agg(
            log(F.min(when(is_valid_view, price))).alias("log_price"),
            bool_or(~is_type(PAGE_VIEW)).cast("double").alias("taken"),
        )
        .dropna(subset="log_price")
        .groupBy(*product_keys)
        .agg(
            offer_count.alias("offers"),
            F.sum(taken).alias("takes"),
            (offer_count * var_pop(log_price)).alias("xx"),
            (offer_count * covar_pop(log_price, taken)).alias("xy"),
            (offer_count * var_pop(taken)).alias("yy"),
            (F.min(log_price) < F.max(log_price)).alias("price_varies"),
        )
        .filter("price_varies")
    )
    take_rate = safe_divide(F.sum("takes"), F.sum("offers"))
    slope = safe_divide(F.sum("xy"), F.sum("xx"))
    residual_ss = greatest(F.sum("yy") - slope * F.sum("xy"), lit(0.0))
    slope_stderr = sqrt(
        safe_divide(residual_ss, (F.sum("offers") - count("*") - 1) * F.sum("xx"))
    )
    return product_stats.groupBy("category").agg(
        count("*").alias("products"),
        F.sum("offers").alias("offers"),
        take_rate.alias("take_rate"),
        safe_divide(slope, take_rate).alias("elasticity"),
        safe_divide(slope_stderr, take_rate).alias("standard_error"),
    )
