"""What customers will spend, learned from what customers like them went on to spend.

Two periods of equal length before and after a cut show how customers go on: those who
had ordered about as often, the last time about as long ago, are a kind, and a kind has
a growth: orders after the cut for each one before it.  The same period before today
then says what to expect.  Few orders of a kind say little, so its growth leans towards
that of all customers, and a customer's own order value towards the usual one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitlens.functions.columns import safe_divide
from profitlens.session import pinned

#: How many orders the average counts for beside a kind's, or a customer's, own.
LEAN = 5.0


def customer_totals(orders: DataFrame, until: Column, days: int) -> DataFrame:
    """Per customer before ``until``: orders, net sales and last day, orders in the last ``days`` (``recent``) and the customer's kind.

    The kind is ``often``, the recent orders on a doubling scale, and ``lately``, how many quarters of the period ago the last one was.
    """
    totals = orders.where(F.col("order_date") < until).groupBy("customer_id").agg(
        F.count("*").alias("n_orders"), F.coalesce(F.sum("net_sales").cast("double"), F.lit(0.0)).alias("net_sales"),
        F.max("order_date").alias("last_order_date"), F.count_if(F.col("order_date") >= F.date_sub(until, days)).alias("recent"))
    return totals.withColumns({
        "often": F.floor(F.log2(F.col("recent") + 1)), "lately": F.floor(4 * (F.datediff(until, "last_order_date") - 1) / days)})


def growth(orders: DataFrame, cut: Column, days: int) -> DataFrame:
    """Orders in the ``days`` from ``cut`` on for each one in the ``days`` before it, for every kind of customer, and for ``all``."""
    after = orders.where((F.col("order_date") >= cut) & (F.col("order_date") < F.date_add(cut, days))).groupBy("customer_id").agg(
        F.count("*").alias("followed"))
    kinds = customer_totals(orders, cut, days).where("recent > 0").join(after, "customer_id", "left").groupBy("often", "lately").agg(
        F.sum("recent").alias("recent"), F.coalesce(F.sum("followed"), F.lit(0)).alias("followed"))
    everyone = safe_divide(F.sum("followed").over(Window.partitionBy()), F.sum("recent").over(Window.partitionBy()))
    return kinds.withColumn("all", everyone).select(
        "often", "lately", "all", ((F.col("followed") + LEAN * F.col("all")) / (F.col("recent") + LEAN)).alias("growth"))


def forecast_sales(staged: DataFrame, days: int = 365, as_of: dt.date | None = None) -> DataFrame:
    """``expected_orders`` and ``expected_net_sales`` of each known customer in the ``days`` from ``as_of`` on.

    Only orders before ``as_of`` (default: the day after the last order) are looked at;
    they should reach back two times ``days``.  A customer who ordered nothing for
    ``days`` is expected to stay away, and a kind that wasn't there before the cut to go
    on like all customers.  Guest orders belong to nobody and are left out.  Without
    orders before the cut nothing can be learned, and expectations are NULL.
    """
    known = staged.where("customer_id is not null").select("customer_id", "order_date", "net_sales")
    orders = pinned(known if as_of is None else known.where(F.col("order_date") < F.lit(as_of)), "customer-orders")
    end = F.lit(as_of or orders.agg(F.date_add(F.max("order_date"), 1)).first()[0]).cast("date")
    learned = pinned(growth(orders, F.date_sub(end, days), days), "purchase-growth")
    customers = pinned(customer_totals(orders, end, days), "customer-totals")
    usual_value = customers.select(F.avg(F.col("net_sales") / F.col("n_orders"))).scalar()  # customers count alike: one large account isn't usual
    rows = customers.join(learned.drop("all"), ["often", "lately"], "left").withColumns({
        "usual_value": usual_value, "all": learned.select(F.max("all")).scalar()})
    expected = F.col("recent") * F.coalesce("growth", "all")
    value = (F.col("net_sales") + LEAN * F.col("usual_value")) / (F.col("n_orders") + LEAN)
    return rows.select(
        "customer_id", "n_orders", "net_sales", "last_order_date", expected.alias("expected_orders"), (expected * value).alias("expected_net_sales"))
