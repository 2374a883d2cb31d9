"""Staged (cleaned) tables: one typed row per current order or report row."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlens.functions.columns import MONEY, money
from profitlens.operators.ordering import with_rank

STAGED_ORDER_COLUMNS = [
    "order_id", "customer_id", "order_date", "financial_status", "net_sales", "cogs",
    "shipping_cost", "transaction_fee", "total_discounts", "total_line_items_price",
    "product_id", "product_title", "product_quantity", "product_price",
]
DECIMAL_ORDER_COLUMNS = [
    "net_sales", "cogs", "shipping_cost", "transaction_fee", "total_discounts", "total_line_items_price",
]


def _field(df: DataFrame, flat: str, nested: str) -> Column:
    """A nested field of a raw order, or its flattened column in a bronze order."""
    return F.col(flat) if flat in df.columns else F.col(nested)


def stage_orders(current: DataFrame, cogs_rate: float = 0.5, extra: tuple[str, ...] = ()) -> DataFrame:
    """Staged orders from current order rows (raw nested or bronze flattened shape).

    Money is kept as exact decimals: net sales = total price - total discounts,
    COGS = ``cogs_rate`` x line-item total, shipping from the shop-money amount and
    a transaction fee of 0.  No row is filtered.  ``extra`` names raw columns
    carried along for reports (URLs, source channel, total price).
    """
    rate = F.lit(Decimal(str(cogs_rate))).cast("decimal(10,4)")
    total_price = money("total_price")
    discounts = money("total_discounts")
    line_total = money("total_line_items_price")
    shipping = money(_field(current, "total_shipping_price_set__shop_money__amount",
                            "total_shipping_price_set.shop_money.amount"))
    cols = [
        F.col("id").alias("order_id"),
        _field(current, "customer__id", "customer.id").alias("customer_id"),
        F.to_date("created_at").alias("order_date"),
        F.col("financial_status"),
        (total_price - discounts).cast(MONEY).alias("net_sales"),
        (line_total * rate).cast(MONEY).alias("cogs"),
        shipping.alias("shipping_cost"),
        F.lit(0).cast(MONEY).alias("transaction_fee"),
        discounts.alias("total_discounts"),
        line_total.alias("total_line_items_price"),
        F.col("product_id"),
        F.col("product_title"),
        F.col("product_quantity"),
        F.col("product_price"),
    ]
    for name in extra:
        if name == "total_price":
            cols.append(total_price.alias("total_price"))
        else:
            cols.append(F.col(name))
    return current.select(*cols)


def staged_orders_output(staged: DataFrame) -> DataFrame:
    """Staged orders with money as double, in the published column order."""
    return staged.select(
        *[F.col(c).cast("double").alias(c) if c in DECIMAL_ORDER_COLUMNS else F.col(c) for c in STAGED_ORDER_COLUMNS]
    )


def customer_order_rank(staged: DataFrame) -> DataFrame:
    """Add ``customer_order_rank``: 1 + the customer's orders sorting before this one by
    (order date, order id), over all history; guest orders (NULL customer) form one group.

    The orders are dealt out by range, so a hot customer (guest checkout or a wholesale
    account) is spread over tasks, and so is a single day of theirs.
    """
    ranked = with_rank(staged, ["customer_id"], ["order_date", "order_id"], "customer_order_rank")
    return ranked.withColumn("customer_order_rank", F.col("customer_order_rank").cast("int"))


def stage_meta_ads(current_rows: DataFrame) -> DataFrame:
    """One row per current Meta insight row: ad, report day, platform (as given) and spend."""
    return current_rows.select(
        F.col("ad_id"),
        F.to_date(F.col("date_start")).alias("date_day"),
        F.col("publisher_platform"),
        F.col("spend"),
    )


def report_day(stat_time_day: Column) -> Column:
    """TikTok report day: the date in the first ten characters of ``stat_time_day``."""
    return F.to_date(F.substring(stat_time_day.cast("string"), 1, 10))


def stage_tiktok_ads(current_rows: DataFrame) -> DataFrame:
    """Total TikTok spend per report day."""
    return (
        current_rows.select(report_day(F.col("stat_time_day")).alias("date_day"), "spend")
        .groupBy("date_day")
        .agg(F.sum("spend").alias("spend"))
    )
