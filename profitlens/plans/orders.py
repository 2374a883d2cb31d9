"""Order-level reports: refunds, line items, status pivot, value histogram,
shipping distance and traffic attribution from URLs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitlens.functions.columns import equal_width_bucket, haversine_distance, money, url_host, url_parameter, url_path
from profitlens.operators.versions import latest
from profitlens.operators import tables
from profitlens.plans.marts import REFUNDED_STATUSES

FINANCIAL_STATUSES = ("authorized", "paid", "partially_refunded", "pending", "refunded", "voided")
PII_COLUMNS = ("Customer", "SHIPPING_ADDRESS", "note")


def refund_rate_daily(product_orders: DataFrame) -> DataFrame:
    """Per order day: current orders, refunded (fully or partly) and their share, from the daily product sales."""
    daily = product_orders.groupBy("date_day").agg(
        F.sum("total_orders").alias("orders"), F.sum("refunded_orders").alias("refunded_orders"))
    return daily.withColumn("refund_rate", F.col("refunded_orders") / F.col("orders"))


def order_line_items(current_orders: DataFrame) -> DataFrame:
    """Child table: one row per element of each current order's ``line_items``, keyed by
    parent id and list position (from 0).  Empty or NULL lists give no rows."""
    exploded = current_orders.select(F.col("id").alias("order_id"), F.posexplode("line_items").alias("pos", "li"))
    return exploded.select(
        "order_id",
        F.col("pos").cast("int").alias("line_index"),
        F.col("li.id").alias("line_item_id"),
        F.col("li.product_id").alias("product_id"),
        F.col("li.sku").alias("sku"),
        F.col("li.title").alias("title"),
        F.col("li.quantity").alias("quantity"),
        F.col("li.price").alias("price"),
    )


def orders_without_pii(current_orders: DataFrame, exclude: Sequence[str] = PII_COLUMNS) -> DataFrame:
    """Current orders with personal-data columns removed (names matched ignoring case)."""
    return tables.select_except(current_orders, exclude)


def daily_status_pivot(current_orders: DataFrame, values: Sequence[str] = FINANCIAL_STATUSES) -> DataFrame:
    """Per order day, one count column per financial status (slugged name), 0 where none."""
    days = current_orders.select(F.to_date("created_at").alias("date_day"), "financial_status")
    out = tables.pivot(days, ["date_day"], "financial_status", values, agg="sum", then_value=1, else_value=0)
    return out.select("date_day", *[F.col(c).cast("bigint").alias(c) for c in out.columns if c != "date_day"])


def order_value_histogram(staged: DataFrame, lo: float = 0.0, hi: float = 500.0, n: int = 10) -> DataFrame:
    """Orders per equal-width net-sales bucket (0 = underflow, n + 1 = overflow)."""
    valued = staged.where(F.col("net_sales").isNotNull())
    return valued.groupBy(equal_width_bucket("net_sales", lo, hi, n).alias("bucket")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def location_coordinates(inventory: DataFrame) -> DataFrame:
    """Coordinates per fulfilling location: those of its inventory row with the greatest level id.

    One row per location; aggregated map-side, so the table that feeds the
    join has one row per location whatever the size of the stock history.
    """
    return inventory.groupBy("location_id").agg(
        F.max_by(F.struct("location_latitude", "location_longitude"), "level_id").alias("loc")
    ).select("location_id", F.col("loc.location_latitude").alias("lat"), F.col("loc.location_longitude").alias("lon"))


def shipping_distance(current_orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Great-circle distance from each order's fulfilling location to its shipping address."""
    orders = current_orders.where(
        F.col("location_id").isNotNull()
        & F.col("shipping_address.latitude").isNotNull()
        & F.col("shipping_address.longitude").isNotNull()
    ).select(
        F.col("id").alias("order_id"), "location_id",
        F.col("shipping_address.latitude").alias("ship_lat"), F.col("shipping_address.longitude").alias("ship_lon"),
    )
    j = orders.join(location_coordinates(inventory), "location_id", "inner")
    return j.select(
        "order_id", "location_id",
        haversine_distance("lat", "lon", "ship_lat", "ship_lon", "mi").alias("distance_mi"),
        haversine_distance("lat", "lon", "ship_lat", "ship_lon", "km").alias("distance_km"),
    )


def referrer_hosts(staged: DataFrame) -> DataFrame:
    """Orders and net sales per referring host (schemes removed, port and case kept)."""
    rows = staged.where(F.col("referring_site").isNotNull())
    return rows.groupBy(url_host("referring_site").alias("host")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net_sales").cast("double").alias("net_sales")
    )


def landing_paths(current_orders: DataFrame) -> DataFrame:
    """Orders per landing path parsed from ``landing_site``."""
    rows = current_orders.where(F.col("landing_site").isNotNull())
    return rows.groupBy(url_path("landing_site").alias("landing_path")).agg(F.count(F.lit(1)).alias("orders"))


def utm_campaign_revenue(staged: DataFrame) -> DataFrame:
    """Orders and net sales per (utm_source, utm_campaign) tag of the landing URL, NULL a value."""
    return staged.groupBy(
        url_parameter("landing_site", "utm_source").alias("utm_source"),
        url_parameter("landing_site", "utm_campaign").alias("utm_campaign"),
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("net_sales").cast("double").alias("net_sales"))


def daily_channel_sales(staged: DataFrame) -> DataFrame:
    """Orders and net sales per order day and acquisition channel, measured from the
    landing URL: the lower-cased ``utm_source`` tag, else ``referral`` when a referring
    site is given, else ``direct``."""
    tag = F.lower(url_parameter("landing_site", "utm_source"))
    referred = F.col("referring_site").isNotNull() & (F.col("referring_site") != F.lit(""))
    channel = F.coalesce(tag, F.when(referred, F.lit("referral")), F.lit("direct"))
    return staged.groupBy(F.col("order_date").alias("date_day"), channel.alias("channel")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net_sales").cast("double").alias("net_sales")
    )


def refund_amounts_daily(orders: DataFrame) -> DataFrame:
    """Refunded money per day, measured from order versions.

    Refunds raise ``total_discounts``; each landed version whose status is
    refunded or partially refunded contributes its rise over the order's
    previous distinct version, on the UTC day of its ``updated_at``.  Re-landed
    copies and stale re-landings collapse to one row per (order, ``updated_at``)
    first; the per-order window then sees only that order's few versions.
    Versions with blank discounts are skipped.
    """
    versions = latest(
        orders.select("id", "updated_at", "loaded_at", "financial_status", money("total_discounts").alias("discounts")),
        ["id", "updated_at"],
        ["loaded_at"],
    ).where(F.col("discounts").isNotNull())
    w = Window.partitionBy("id").orderBy("updated_at")
    rises = versions.withColumn("rise", F.col("discounts") - F.lag("discounts").over(w))
    refunds = rises.where(F.col("financial_status").isin(*REFUNDED_STATUSES) & (F.col("rise") > 0))
    return refunds.groupBy(F.to_date("updated_at").alias("date_day")).agg(
        F.count(F.lit(1)).alias("refunds"), F.sum("rise").cast("double").alias("refunded_amount")
    )


def refund_rate_by_product(orders: DataFrame) -> DataFrame:
    """Per order month and product: orders, refunded orders, their share and the refunded amount.

    A refund raises ``total_discounts``, so its amount is the rise since the order's
    newest version before it was refunded.  One aggregate over the landed versions
    finds both; copies and late landings don't change it.
    """
    refunded = F.coalesce(F.col("financial_status").isin(*REFUNDED_STATUSES), F.lit(False))
    discounts = money("total_discounts").alias("discounts")
    version = ["updated_at", "loaded_at"]
    per_order = orders.groupBy("id").agg(
        F.max(F.struct(*version, "created_at", "product_id", refunded.alias("refunded"), discounts)).alias("now"),
        F.max(F.when(~refunded, F.struct(*version, discounts))).alias("before"),
    )
    rise = F.greatest(F.coalesce(F.col("now.discounts") - F.col("before.discounts"), F.lit(0)), F.lit(0))
    monthly = per_order.groupBy(
        F.trunc(F.to_date("now.created_at"), "month").alias("month_date"), F.col("now.product_id").alias("product_id")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("now.refunded").alias("refunded_orders"),
        F.sum(F.when(F.col("now.refunded"), rise).otherwise(F.lit(0))).cast("double").alias("refunded_amount"),
    )
    return monthly.select(
        "month_date", "product_id", "orders", "refunded_orders",
        (F.col("refunded_orders") / F.col("orders")).alias("refund_rate"), "refunded_amount",
    )


def hourly_sales(staged: DataFrame, carts: DataFrame) -> DataFrame:
    """Orders, net sales and started carts for every UTC hour between the first and the last order."""
    hourly = staged.groupBy(F.date_trunc("hour", "created_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net_sales").cast("double").alias("net_sales"))
    started = carts.groupBy(F.date_trunc("hour", "first_event_time").alias("hour_start")).agg(F.count(F.lit(1)).alias("carts"))
    ends = staged.agg(F.date_trunc("hour", F.min("created_at")).alias("lo"), F.date_trunc("hour", F.max("created_at")).alias("hi"))
    hours = ends.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 hour"))).alias("hour_start"))
    return hours.join(hourly, "hour_start", "left").join(started, "hour_start", "left").select(
        "hour_start", F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
        F.coalesce("net_sales", F.lit(0.0)).alias("net_sales"), F.coalesce("carts", F.lit(0).cast("bigint")).alias("carts"))
