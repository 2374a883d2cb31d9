"""Storefront cart funnel and abandonment from cart events.

A cart is a ``cart_token``; its day is the UTC date of its earliest event and
it is purchased when any event is a purchase.  Event types arrive in mixed
case and with stray spaces, so they are compared trimmed and lower-cased.
Every per-cart measure is an idempotent aggregate (min, max, or) or a count
of distinct event ids, so repeated deliveries never count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.functions.columns import normalized


def _is(kind: str):
    return normalized("event_type") == F.lit(kind)


def cart_states(events: DataFrame, with_details: bool = False) -> DataFrame:
    """One row per cart: day, purchased flag and funnel flags (and details for follow-up)."""
    aggs = [
        F.min("event_time").alias("first_event_time"),
        F.bool_or(_is("purchase")).alias("purchased"),
        F.bool_or(_is("item_added")).alias("has_item"),
        F.bool_or(_is("checkout_started")).alias("checkout_started"),
    ]
    if with_details:
        aggs += [
            F.max("customer_id").alias("customer_id"),
            F.max("event_time").alias("last_event_time"),
            F.countDistinct(F.when(_is("item_added"), F.col("event_id"))).alias("items_added"),
        ]
    carts = events.groupBy("cart_token").agg(*aggs)
    return carts.withColumn("cart_day", F.to_date("first_event_time"))


def cart_abandon_rate_daily(carts: DataFrame) -> DataFrame:
    """Per cart day: carts, abandoned carts (no purchase) and their share."""
    daily = carts.groupBy(F.col("cart_day").alias("date_day")).agg(
        F.count(F.lit(1)).alias("carts"),
        F.count_if(~F.col("purchased")).alias("abandoned_carts"),
    )
    return daily.withColumn("cart_abandon_rate", F.col("abandoned_carts") / F.col("carts"))


def cart_funnel_daily(carts: DataFrame) -> DataFrame:
    """Per cart day: carts, carts with an item, reaching checkout and purchased."""
    return carts.groupBy(F.col("cart_day").alias("date_day")).agg(
        F.count(F.lit(1)).alias("carts"),
        F.count_if(F.col("has_item")).alias("carts_with_item"),
        F.count_if(F.col("checkout_started")).alias("carts_checkout"),
        F.count_if(F.col("purchased")).alias("carts_purchased"),
    )


def abandoned_carts(carts_with_details: DataFrame) -> DataFrame:
    """Abandoned carts for recovery follow-up."""
    return carts_with_details.where(~F.col("purchased")).select(
        "cart_token", "customer_id", "cart_day", "first_event_time", "last_event_time", "items_added",
        "checkout_started",
    )


def cart_to_order_latency(events: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Per purchased cart: cart start, first purchase event, the order named by the
    earliest purchase event that names one, and the minutes from cart start to
    purchase and to the order's creation (NULL when the order is unknown)."""
    purchases = events.where(_is("purchase"))
    per_cart = events.groupBy("cart_token").agg(F.min("event_time").alias("cart_started_at"))
    bought = purchases.groupBy("cart_token").agg(
        F.min("event_time").alias("purchased_at"),
        F.min_by("order_id", F.when(F.col("order_id").isNotNull(), F.struct("event_time", "event_id"))).alias(
            "order_id"
        ),
    )
    orders = current_orders.select(F.col("id").alias("order_id"), F.col("created_at").alias("order_created_at"))
    j = per_cart.join(bought, "cart_token").join(orders, "order_id", "left")

    def minutes(later: str, earlier: str):
        return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000.0)

    return j.select(
        "cart_token", "order_id", "cart_started_at", "purchased_at", "order_created_at",
        minutes("purchased_at", "cart_started_at").alias("minutes_to_purchase"),
        minutes("order_created_at", "cart_started_at").alias("minutes_to_order"),
    )
