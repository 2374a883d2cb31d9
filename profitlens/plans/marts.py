"""Daily marts: product sales, ad spend and the KPI mart.

Both inputs of every day-level join are aggregated to one row per day first,
which keeps the joins small and prevents fan-out; the two aggregates are
already hash-partitioned on ``date_day``, so the full outer joins add no
extra shuffle of the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitlens.functions.columns import div0

REFUNDED_STATUSES = ("refunded", "partially_refunded")
DAILY_PRODUCT_COLUMNS = [
    "date_day", "product_id", "product_title", "total_net_sales", "total_cogs", "total_shipping_cost",
    "total_transaction_fee", "total_discounts", "product_revenue", "product_cogs", "product_quantity",
    "total_orders", "first_time_orders", "total_customers",
]
DAILY_SALES_COLUMNS = [
    "date_day", "total_net_sales", "total_cogs", "total_shipping_cost", "total_transaction_fee",
    "total_orders", "first_time_orders", "total_customers",
]
KPI_COLUMNS = [
    "date_day", "total_net_sales", "total_ad_spend", "facebook_spend", "instagram_spend", "tiktok_spend",
    "contribution_margin", "mer_total_paid_ads", "mer_facebook", "mer_instagram", "nc_cpa", "npoas",
    "ltv_cac_ratio",
]
KPI_MEASURES = KPI_COLUMNS[1:]


def daily_product_orders(staged: DataFrame, cogs_rate: float = 0.5) -> DataFrame:
    """Per order day, product id and title (NULL one value each): sums of sales and costs,
    quantities, orders, customers' first orders and distinct customers.  For the reports
    on refunds and stock it also has refunded orders and units of orders not voided.

    Orders are first summed per customer, day and product, where they are.  A customer's
    first order (by day, then order id; guests count as one customer) is the least of
    these sums' own firsts, so no order needs a rank, and a customer with a third of all
    orders has at most a row for each day and product.  Money sums stay decimal;
    ``as_output`` turns them into doubles.
    """
    revenue = F.col("product_price") * F.col("product_quantity")
    summed = {
        "total_net_sales": F.col("net_sales"), "total_cogs": F.col("cogs"), "total_shipping_cost": F.col("shipping_cost"),
        "total_transaction_fee": F.col("transaction_fee"), "total_discounts": F.col("total_discounts"), "product_revenue": revenue,
        "product_cogs": revenue * F.lit(cogs_rate), "product_quantity": F.col("product_quantity"),
        "units_sold": F.when(F.col("financial_status") != "voided", F.col("product_quantity")),
    }
    counted = {"total_orders": F.count("order_id"), "refunded_orders": F.count_if(F.col("financial_status").isin(*REFUNDED_STATUSES))}
    keys = ["date_day", "product_id", "product_title"]
    per_customer = staged.withColumnRenamed("order_date", "date_day").groupBy(*keys, "customer_id").agg(
        *(F.sum(value).alias(name) for name, value in summed.items()), *(count.alias(name) for name, count in counted.items()),
        F.min("order_id").alias("first_id"))
    own = F.struct("date_day", "first_id")
    first = F.min(own).over(Window.partitionBy("customer_id"))
    return per_customer.withColumn("is_first", own.eqNullSafe(first)).groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in (*summed, *counted)),
        F.count_if("is_first").alias("first_time_orders"), F.count("customer_id").alias("total_customers"))


def as_output(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns`` with decimals cast to double."""
    out = []
    for c in columns:
        dtype = df.schema[c].dataType.typeName()
        out.append(F.col(c).cast("double").alias(c) if dtype == "decimal" else F.col(c))
    return df.select(*out)


def daily_sales(product_orders: DataFrame) -> DataFrame:
    """Re-sum the product mart per day.  ``total_customers`` adds per-product distinct
    counts, so a customer buying two products that day counts twice, by design."""
    return product_orders.groupBy("date_day").agg(
        *[F.sum(c).alias(c) for c in DAILY_SALES_COLUMNS[1:]]
    )


def meta_spend_by_platform(staged_meta: DataFrame) -> DataFrame:
    """Per day: Facebook and Instagram spend (platform compared in lower case) and all Meta spend."""
    platform = F.lower(F.col("publisher_platform"))
    return staged_meta.groupBy("date_day").agg(
        F.sum(F.when(platform == "facebook", F.col("spend")).otherwise(F.lit(0.0))).alias("facebook_spend"),
        F.sum(F.when(platform == "instagram", F.col("spend")).otherwise(F.lit(0.0))).alias("instagram_spend"),
        F.sum("spend").alias("meta_total_spend"),
    )


def daily_ad_spend(meta_by_platform: DataFrame, tiktok_daily: DataFrame) -> DataFrame:
    """Full outer join of Meta and TikTok daily spend; a missing side counts as 0."""
    zero = F.lit(0.0)
    joined = meta_by_platform.join(tiktok_daily, "date_day", "full")
    return joined.select(
        "date_day",
        (F.coalesce("meta_total_spend", zero) + F.coalesce("spend", zero)).alias("total_ad_spend"),
        F.coalesce("facebook_spend", zero).alias("facebook_spend"),
        F.coalesce("instagram_spend", zero).alias("instagram_spend"),
        F.coalesce("spend", zero).alias("tiktok_spend"),
    )


def daily_kpis(sales: DataFrame, spend: DataFrame) -> DataFrame:
    """The KPI mart: one row per day with sales or spend, NULL measures as 0.

    contribution margin = sales - COGS - shipping - fees - ad spend; MER divides
    sales by the three platform spends; nc_cpa = spend / first orders; npoas =
    margin / spend; LTV:CAC = (AOV x orders per customer) / nc_cpa, all with div0.
    """
    z = F.lit(0.0)
    joined = sales.join(spend, "date_day", "full")
    d = joined.select(
        "date_day",
        F.coalesce(F.col("total_net_sales").cast("double"), z).alias("ns"),
        F.coalesce(F.col("total_cogs").cast("double"), z).alias("cogs"),
        F.coalesce(F.col("total_shipping_cost").cast("double"), z).alias("ship"),
        F.coalesce(F.col("total_transaction_fee").cast("double"), z).alias("fee"),
        F.coalesce(F.col("total_orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.col("first_time_orders"), F.lit(0)).alias("first"),
        F.coalesce(F.col("total_customers"), F.lit(0)).alias("customers"),
        F.coalesce("total_ad_spend", z).alias("spend"),
        F.coalesce("facebook_spend", z).alias("fb"),
        F.coalesce("instagram_spend", z).alias("ig"),
        F.coalesce("tiktok_spend", z).alias("tt"),
    )
    margin = F.col("ns") - F.col("cogs") - F.col("ship") - F.col("fee") - F.col("spend")
    nc_cpa = div0("spend", "first")
    return (
        d.withColumn("contribution_margin", margin)
        .withColumn("nc_cpa", nc_cpa)
        .select(
            "date_day",
            F.col("ns").alias("total_net_sales"),
            F.col("spend").alias("total_ad_spend"),
            F.col("fb").alias("facebook_spend"),
            F.col("ig").alias("instagram_spend"),
            F.col("tt").alias("tiktok_spend"),
            "contribution_margin",
            div0(F.col("ns"), F.col("fb") + F.col("ig") + F.col("tt")).alias("mer_total_paid_ads"),
            div0("ns", "fb").alias("mer_facebook"),
            div0("ns", "ig").alias("mer_instagram"),
            "nc_cpa",
            div0("contribution_margin", "spend").alias("npoas"),
            div0(div0("ns", "orders") * div0("orders", "customers"), F.col("nc_cpa")).alias("ltv_cac_ratio"),
        )
    )


def ltv_cac_exact(staged: DataFrame, kpis: DataFrame) -> DataFrame:
    """LTV:CAC per KPI day with exact distinct daily customers instead of summed per-product counts."""
    per_day = staged.groupBy(F.col("order_date").alias("date_day")).agg(
        F.count("order_id").alias("total_orders"),
        F.countDistinct("customer_id").alias("total_customers_exact"),
    )
    j = kpis.select("date_day", "total_net_sales", "nc_cpa").join(per_day, "date_day", "left")
    orders = F.coalesce("total_orders", F.lit(0).cast("bigint"))
    customers = F.coalesce("total_customers_exact", F.lit(0).cast("bigint"))
    return j.select(
        "date_day",
        orders.alias("total_orders"),
        customers.alias("total_customers_exact"),
        "total_net_sales",
        "nc_cpa",
        div0(div0("total_net_sales", orders) * div0(orders, customers), F.col("nc_cpa")).alias("ltv_cac_ratio_exact"),
    )
