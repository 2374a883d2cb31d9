"""Profit from what the shop paid for its goods, instead of an assumed share of the price."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.functions.columns import money
from profitlens.operators.periods import disjoint


def unit_costs(product_costs: DataFrame) -> DataFrame:
    """``product_id``, ``valid_from``, ``valid_to`` and ``cost``, with one cost at most at any time.

    Costs without a number are left out; where periods overlap, the later one holds.
    """
    numeric = product_costs.select("product_id", "valid_from", "valid_to", "cost_id", money("unit_cost").alias("cost"))
    return disjoint(numeric.where("cost is not null and product_id is not null"), ["product_id"], "valid_from", "valid_to", "cost", ["cost_id"])


def daily_item_costs(orders: DataFrame, product_costs: DataFrame, assumed_rate: float = 0.5) -> DataFrame:
    """Per order day: the cost of all line items, and the part of it that is assumed.

    ``orders`` has ``created_at`` and ``line_items``.  An item costs what its product
    cost when the order was placed, or ``assumed_rate`` of its price if that isn't known.
    Costs have few periods for each product, so the join stays one by product: Spark
    sends the costs to the orders while they are small, and splits hot products otherwise.
    """
    items = orders.select("created_at", F.explode("line_items").alias("item")).select(
        "created_at", F.col("item.product_id").alias("item_product"),
        F.coalesce("item.quantity", F.lit(0).cast("bigint")).alias("quantity"),
        F.coalesce(money("item.price"), F.lit(0)).alias("price"))
    valid = (F.col("valid_from") <= F.col("created_at")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("created_at")))
    priced = items.join(unit_costs(product_costs), [F.col("item_product") == F.col("product_id"), valid], "left")
    assumed = F.when(F.col("cost").isNull(), F.col("quantity") * F.col("price") * F.lit(Decimal(str(assumed_rate))))
    return priced.groupBy(F.to_date("created_at").alias("date_day")).agg(
        F.sum(F.coalesce(assumed, F.col("quantity") * F.col("cost"))).cast("double").alias("cogs"),
        F.sum(assumed).cast("double").alias("assumed_cogs"))


def daily_profit_measured(kpis: DataFrame, sales: DataFrame, item_costs: DataFrame) -> DataFrame:
    """One row per KPI day: net sales less measured costs, shipping, fees and ad spend; missing parts count as 0."""
    zero = F.lit(0.0)
    paid = sales.select("date_day", *(F.col(f"total_{c}").cast("double").alias(c) for c in ("shipping_cost", "transaction_fee")))
    joined = kpis.select("date_day", "total_net_sales", "total_ad_spend").join(paid, "date_day", "left").join(item_costs, "date_day", "left")
    parts = joined.select(
        "date_day", F.col("total_net_sales").alias("net_sales"), F.coalesce("cogs", zero).alias("cogs"),
        F.coalesce("assumed_cogs", zero).alias("assumed_cogs"), F.col("total_ad_spend").alias("ad_spend"),
        (F.coalesce("shipping_cost", zero) + F.coalesce("transaction_fee", zero)).alias("paid"))
    margin = F.col("net_sales") - F.col("cogs") - F.col("paid") - F.col("ad_spend")
    return parts.withColumn("contribution_margin", margin).drop("paid")
