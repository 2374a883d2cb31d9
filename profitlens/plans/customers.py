"""Customer views: order-history summaries, first-order cohorts and measured
new-versus-returning sales."""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitlens.operators import tables
from profitlens.plans.marts import REFUNDED_STATUSES

COMPARISONS = {"at least": operator.ge, "above": operator.gt, "at most": operator.le, "below": operator.lt}
CUSTOMER_TEXT_COLUMNS = ["email", "first_name", "last_name", "phone", "state", "tags", "note", "total_spent"]


def customer_summary(staged: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer with orders: first and last order day, orders, net sales, refunded
    orders and whether the customer table knows the id.

    Aggregation is partial on each task, so a customer with a large share of
    orders still reaches the shuffle as one row per task.
    """
    per_customer = staged.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("net_sales").cast("double").alias("net_sales"),
        F.count_if(F.col("financial_status").isin(*REFUNDED_STATUSES)).alias("refunded_orders"),
    )
    known = customers.select(F.col("id").alias("customer_id")).distinct().withColumn("_known", F.lit(True))
    return per_customer.join(known, "customer_id", "left").select(
        "customer_id", "first_order_date", "last_order_date", "orders", "net_sales", "refunded_orders",
        F.coalesce("_known", F.lit(False)).alias("known_customer"),
    )


def customers_blank_to_null(current_customers: DataFrame) -> DataFrame:
    """Current customers with exactly empty text turned into NULL (spaces kept)."""
    return tables.blank_to_null(current_customers.select("id", *CUSTOMER_TEXT_COLUMNS), CUSTOMER_TEXT_COLUMNS)


def first_order_cohorts(staged: DataFrame) -> DataFrame:
    """Cohort month of each customer's first order against each later month of activity.

    Orders are summed per customer and month first, so a customer with a large share
    of all orders has one row a month when the first month is looked up.
    """
    monthly = staged.where(F.col("customer_id").isNotNull()).groupBy("customer_id", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net_sales").alias("net_sales"))
    j = monthly.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_id")))
    months = (
        (F.year("order_month") - F.year("cohort_month")) * 12 + F.month("order_month") - F.month("cohort_month")
    ).cast("int")
    return j.groupBy("cohort_month", months.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("orders").alias("orders"),
        F.sum("net_sales").cast("double").alias("net_sales"),
    )


def new_vs_returning_measured(ranked: DataFrame) -> DataFrame:
    """Monthly net sales of first orders, repeat orders and guest orders, and the new share."""
    known = F.col("customer_id").isNotNull()
    first = F.col("customer_order_rank") == 1
    sales = F.col("net_sales").cast("double")
    monthly = ranked.groupBy(F.trunc("order_date", "month").alias("month_date")).agg(
        F.coalesce(F.sum(F.when(known & first, sales)), F.lit(0.0)).alias("new_customer_sales"),
        F.coalesce(F.sum(F.when(known & ~first, sales)), F.lit(0.0)).alias("returning_customer_sales"),
        F.coalesce(F.sum(F.when(~known, sales)), F.lit(0.0)).alias("guest_sales"),
    )
    total = F.col("new_customer_sales") + F.col("returning_customer_sales") + F.col("guest_sales")
    return monthly.withColumn("new_share", F.try_divide(F.col("new_customer_sales"), total))


def cohort_ltv(cohorts: DataFrame) -> DataFrame:
    """Measured lifetime value per first-order cohort: cumulative net sales by months since
    the first order, and per cohort customer.

    The running sum is a window per cohort over at most one row per month.
    """
    size = cohorts.where(F.col("months_since") == 0).select("cohort_month", F.col("active_customers").alias("cohort_size"))
    w = Window.partitionBy("cohort_month").orderBy("months_since").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = cohorts.withColumn("cumulative_net_sales", F.sum(F.coalesce("net_sales", F.lit(0.0))).over(w))
    return cumulative.join(size, "cohort_month", "left").select(
        "cohort_month", "months_since", "cohort_size", "cumulative_net_sales",
        F.try_divide(F.col("cumulative_net_sales"), F.col("cohort_size").cast("double")).alias("ltv_per_customer"),
    )


def repeat_purchase_interval(staged: DataFrame) -> DataFrame:
    """Days between consecutive orders of a customer, summarised per month of the first order.

    A customer's intervals add up to the days from the first to the last order, so one
    aggregate per customer is enough and no customer's orders need sorting.  The median
    is over each repeat customer's own mean.
    """
    per_customer = staged.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("order_date").alias("first"), F.datediff(F.max("order_date"), F.min("order_date")).alias("days"),
        (F.count(F.lit(1)) - 1).alias("n"),
    )
    return per_customer.groupBy(F.trunc("first", "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("n") > 0).alias("repeat_customers"),
        F.sum("n").alias("intervals"),
        F.try_divide(F.sum("days").cast("double"), F.sum("n").cast("double")).alias("mean_days"),
        F.median(F.try_divide(F.col("days").cast("double"), F.col("n").cast("double"))).alias("median_customer_days"),
    )


def customers_by_order_value(
    staged: DataFrame, thresholds: Sequence[int] = (50, 100, 250, 500), comparison: str = "at least"
) -> DataFrame:
    """Per month: customers, and those with an order whose net sales meet each threshold.

    Orders are reduced to one row per customer and month first, so the customers are a plain count.
    """
    meets = COMPARISONS[comparison]
    monthly = staged.where(F.col("customer_id").isNotNull()).groupBy(
        F.trunc("order_date", "month").alias("month_date"), "customer_id"
    ).agg(*[F.bool_or(meets(F.col("net_sales"), F.lit(t))).alias(f"customers_{t}") for t in thresholds])
    return monthly.groupBy("month_date").agg(
        F.count(F.lit(1)).alias("customers"), *[F.count_if(f"customers_{t}").alias(f"customers_{t}") for t in thresholds]
    )
