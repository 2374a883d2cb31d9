"""Dashboard reports: the daily health table and the daily, weekly and monthly
views built on it.

Period reports reduce the daily table to a handful of numbers (scalar
subqueries) before applying the fixed channel or platform assumptions, so no
report joins data against data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from profitlens.assumptions import DEFAULTS, Assumptions
from profitlens.functions.columns import div0, safe_divide, safe_subtract, utc_midnight_seconds
from profitlens.operators import tables
from profitlens.plans.marts import KPI_MEASURES

HEALTH_METRICS = ("net_sales", "gross_margin", "ad_spend", "marketing_efficiency", "cart_abandon_rate")
LOWER_IS_BETTER = ("ad_spend", "cart_abandon_rate")


def daily_health(
    kpis: DataFrame, sales: DataFrame, cart_rates: DataFrame, refund_rates: DataFrame, alerts: DataFrame
) -> DataFrame:
    """The dashboard's daily table from facts: sales, gross margin (sales - COGS), spend,
    efficiency (sales / spend), cart abandonment, refund rate and stock alerts, per KPI day."""
    k = kpis.select("date_day", F.col("total_net_sales").alias("net_sales"), F.col("total_ad_spend").alias("ad_spend"))
    cogs = sales.select("date_day", F.col("total_cogs").cast("double").alias("cogs"))
    j = (
        k.join(cogs, "date_day", "left")
        .join(cart_rates.select("date_day", "cart_abandon_rate"), "date_day", "left")
        .join(refund_rates.select("date_day", "refund_rate"), "date_day", "left")
        .join(alerts, "date_day", "left")
    )
    return j.select(
        "date_day",
        "net_sales",
        (F.col("net_sales") - F.coalesce("cogs", F.lit(0.0))).alias("gross_margin"),
        "ad_spend",
        div0("net_sales", "ad_spend").alias("marketing_efficiency"),
        "cart_abandon_rate",
        "refund_rate",
        F.coalesce("high_velocity_alerts", F.lit(0)).cast("bigint").alias("high_velocity_alerts"),
        F.coalesce("low_velocity_alerts", F.lit(0)).cast("bigint").alias("low_velocity_alerts"),
    )


def in_period(df: DataFrame, start: dt.date, end: dt.date, column: str = "date_day") -> DataFrame:
    """Rows with ``column`` in [start, end], both ends included."""
    return df.where(F.col(column).between(F.lit(start), F.lit(end)))


def _attainment(health: DataFrame, a: Assumptions) -> DataFrame:
    def ratio(c: str, target: float) -> Column:
        return safe_divide(F.col(c), F.lit(target))

    out = health.select(
        "*",
        ratio("net_sales", a.target_sales).alias("sales_ach"),
        ratio("gross_margin", a.target_margin).alias("margin_ach"),
        ratio("ad_spend", a.target_spend).alias("spend_ach"),
        ratio("marketing_efficiency", a.target_mer).alias("mer_ach"),
        ratio("cart_abandon_rate", a.target_abandon_rate).alias("abandon_ach"),
        ratio("refund_rate", a.target_refund_rate).alias("refund_ach"),
    )
    met = (
        (F.col("sales_ach") >= 1) & (F.col("margin_ach") >= 1) & (F.col("mer_ach") >= 1)
        & (F.col("spend_ach") <= 1) & (F.col("abandon_ach") <= 1) & (F.col("refund_ach") <= 1)
        & (F.col("high_velocity_alerts") == 0) & (F.col("low_velocity_alerts") == 0)
    )
    return out.withColumn("on_target", F.coalesce(met, F.lit(False)))


def target_attainment_daily(health: DataFrame, start: dt.date, end: dt.date, a: Assumptions = DEFAULTS) -> DataFrame:
    """Each health metric over its target per day in range, and whether all targets are met."""
    return _attainment(in_period(health, start, end), a).select(
        "date_day", "sales_ach", "margin_ach", "spend_ach", "mer_ach", "abandon_ach", "refund_ach", "on_target"
    ).orderBy(F.col("date_day").desc())


def health_check_latest(health: DataFrame, start: dt.date, end: dt.date, a: Assumptions = DEFAULTS) -> DataFrame:
    """The latest day in range with its headline metrics and attainment (at most one row)."""
    return (
        _attainment(in_period(health, start, end), a)
        .select("date_day", "net_sales", "ad_spend", "refund_rate", "sales_ach", "spend_ach", "refund_ach", "on_target")
        .orderBy(F.col("date_day").desc())
        .limit(1)
    )


def pick_metric(name: str) -> str:
    """A health metric by name; any other name means net sales."""
    return name if name in HEALTH_METRICS else "net_sales"


def metric_trend(health: DataFrame, start: dt.date, end: dt.date, metric: str = "net_sales") -> DataFrame:
    """Least-squares line of a daily metric on epoch seconds, with slope and its direction."""
    chosen = pick_metric(metric)
    rows = in_period(health, start, end).select(
        "date_day", F.col(chosen).cast("double").alias("metric_value"),
        utc_midnight_seconds("date_day").cast("double").alias("x"),
    )
    fit = tables.scalars(
        rows, slope=F.regr_slope("metric_value", "x"), intercept=F.regr_intercept("metric_value", "x")
    )
    good = (F.col("slope") <= 0) if chosen in LOWER_IS_BETTER else (F.col("slope") >= 0)
    return (
        rows.withColumn("_fit", fit)
        .withColumn("slope", F.col("_fit.slope"))
        .withColumn("trend_line", F.col("slope") * F.col("x") + F.col("_fit.intercept"))
        .withColumn("slope_good", F.when(F.col("slope").isNotNull(), good))
        .select("date_day", "metric_value", "trend_line", "slope", "slope_good")
    )


def period_totals(health: DataFrame, start: dt.date, end: dt.date, a: Assumptions = DEFAULTS) -> DataFrame:
    """One row: sales, spend and implied orders at the assumed AOV; all NULL for an empty period."""
    sums = in_period(health, start, end).agg(
        F.sum("net_sales").alias("total_net_sales"), F.sum("ad_spend").alias("total_ad_spend")
    )
    return sums.withColumn("total_simulated_orders", F.col("total_net_sales") / F.lit(a.assumed_aov))


def _channels_frame(spark: SparkSession, a: Assumptions) -> DataFrame:
    schema = StructType([
        StructField("channel", StringType()), StructField("type", StringType()),
        StructField("order_share", DoubleType()), StructField("spend_share", DoubleType()),
        StructField("poas_margin", DoubleType()),
    ])
    rows = [(c.name, c.type, c.order_share, c.spend_share, c.poas_margin) for c in a.channels]
    return spark.createDataFrame(rows, schema)


def channel_health(totals: DataFrame, a: Assumptions = DEFAULTS) -> DataFrame:
    """Assumed split of period sales, orders and spend over the channels, with funnel
    counts and unit costs (0 without spend)."""
    period = tables.scalars(totals, s=F.col("total_net_sales"), a=F.col("total_ad_spend"))
    s, spend_total = F.col("_period.s"), F.col("_period.a")
    paid = F.col("type") == F.lit("Paid")
    ch = _channels_frame(totals.sparkSession, a).withColumn("_period", period)
    n = s / F.lit(a.assumed_aov)
    base = ch.select(
        "channel", "type", "poas_margin",
        (n * F.col("order_share")).alias("orders"),
        (s * F.col("order_share")).alias("revenue"),
        (spend_total * F.col("spend_share")).alias("spend"),
    )
    orders, spend, revenue = F.col("orders"), F.col("spend"), F.col("revenue")

    def when_spend(e: Column) -> Column:
        return F.when(spend > 0, e).otherwise(F.lit(0.0))

    carts = orders * F.lit(a.carts_per_order)
    return base.select(
        "channel", "type", "orders", "revenue", "spend",
        (orders * F.when(paid, a.paid_impressions_per_order).otherwise(a.organic_impressions_per_order)).alias("impressions"),
        (orders * F.when(paid, a.paid_clicks_per_order).otherwise(a.organic_clicks_per_order)).alias("clicks"),
        carts.alias("carts"),
        F.when(paid, a.paid_rate).otherwise(a.organic_rate).alias("ctr"),
        F.when(paid, a.paid_rate).otherwise(a.organic_rate).alias("cvr"),
        F.lit(a.add_to_cart_rate).alias("atc_rate"),
        when_spend(safe_divide(spend, orders * F.lit(a.paid_impressions_per_order)) * 1000).alias("cpm"),
        when_spend(safe_divide(spend, orders * F.lit(a.paid_clicks_per_order))).alias("cpc"),
        when_spend(safe_divide(spend, carts)).alias("atc_cost"),
        when_spend(safe_divide(spend, orders)).alias("cac"),
        when_spend(safe_divide(revenue, spend)).alias("roas"),
        safe_divide(revenue, orders).alias("aov"),
        F.when(~paid, F.lit(0.0)).otherwise(safe_divide(revenue * F.col("poas_margin"), spend)).alias("poas"),
    )


def funnel_totals(
    channels: DataFrame,
    organic: Sequence[str] | None = None,
    paid: Sequence[str] | None = None,
) -> DataFrame:
    """Funnel sums per channel type over the selected channels (default: all)."""
    sel_org = F.col("type") == "Organic"
    if organic is not None:
        sel_org = sel_org & F.col("channel").isin(list(organic) or [""])
    sel_paid = F.col("type") == "Paid"
    if paid is not None:
        sel_paid = sel_paid & F.col("channel").isin(list(paid) or [""])
    chosen = channels.where(sel_org | sel_paid)
    z = F.lit(0.0)
    sums = chosen.groupBy("type").agg(*[
        F.sum(c).alias(c) for c in ("impressions", "clicks", "carts", "orders", "revenue", "spend")
    ])
    types = channels.sparkSession.createDataFrame([("Organic",), ("Paid",)], "type string")
    j = types.join(sums, "type", "left")
    is_paid = F.col("type") == "Paid"
    orders = F.coalesce("orders", z)
    revenue = F.coalesce("revenue", z)
    return j.select(
        "type",
        F.coalesce("impressions", z).alias("impressions"),
        F.coalesce("clicks", z).alias("clicks"),
        F.coalesce("carts", z).alias("carts"),
        orders.alias("orders"),
        revenue.alias("revenue"),
        F.when(is_paid, F.coalesce("spend", z)).alias("spend"),
        F.when(is_paid, F.when(orders == 0, z).otherwise(revenue / orders)).alias("aov"),
    )


def funnel_steps(totals: DataFrame) -> DataFrame:
    """Four (step, value) rows per channel type for the funnel chart."""
    steps = totals.select(
        "type", F.col("impressions").alias("Impressions"), F.col("clicks").alias("Clicks"),
        F.col("carts").alias("Carts"), F.col("orders").alias("Orders"),
    )
    return steps.unpivot(["type"], ["Impressions", "Clicks", "Carts", "Orders"], "step", "val")


def platform_comparison(health: DataFrame, start: dt.date, end: dt.date, a: Assumptions = DEFAULTS) -> DataFrame:
    """Meta versus TikTok for a period under the assumed spend and sales shares."""
    sums = tables.scalars(in_period(health, start, end), s=F.sum("net_sales"), a=F.sum("ad_spend"))
    s, spend_total = F.col("_period.s"), F.col("_period.a")
    rows = [(p.name, p.spend_share, p.sales_share, p.margin, p.cvr, p.aov) for p in a.platforms]
    plat = health.sparkSession.createDataFrame(
        rows, "platform string, spend_share double, sales_share double, margin double, cvr double, aov double"
    ).withColumn("_period", sums)
    spend = spend_total * F.col("spend_share")
    sales = s * F.col("sales_share")
    return plat.select(
        "platform",
        spend.alias("spend"),
        safe_divide(sales, spend).alias("roas"),
        safe_divide(sales * F.col("margin"), spend).alias("poas"),
        F.col("cvr"),
        safe_divide(spend, safe_divide(sales, F.col("aov"))).alias("cac"),
    )


def product_profit_ranking(product_orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Products ranked by profit over a period; margin on net sales; loss flag when profit <= 0.

    The ranking window runs over one row per product, after aggregation.
    """
    profit = safe_subtract("total_net_sales", "total_cogs", "total_shipping_cost", "total_transaction_fee")
    per_product = in_period(product_orders, start, end).groupBy("product_id").agg(
        F.max("product_title").alias("product_title"),
        F.sum("total_net_sales").cast("double").alias("net_sales"),
        F.sum(profit).cast("double").alias("profit"),
    )
    ranked = per_product.withColumn("margin", safe_divide("profit", "net_sales")).withColumn(
        "loss_flag", F.col("profit") <= 0
    )
    w = Window.orderBy(F.col("profit").desc())
    return ranked.withColumn("profit_rank", F.rank().over(w).cast("int")).select(
        "product_id", "product_title", "net_sales", "profit", "margin", "loss_flag", "profit_rank"
    )


def monthly_rollup(health: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per month in range: sums of sales, gross margin and spend, mean daily refund rate."""
    return in_period(health, start, end).groupBy(F.trunc("date_day", "month").alias("month_date")).agg(
        F.sum("net_sales").alias("net_sales"),
        F.sum("gross_margin").alias("gross_margin"),
        F.sum("ad_spend").alias("ad_spend"),
        F.avg("refund_rate").alias("refund_rate"),
    )


def period_growth(df: DataFrame, period: str, column: str) -> DataFrame:
    """Add the previous period's ``column`` and the growth ``(cur - prev) / prev`` (NULL for the
    first period or a zero previous value).  The window orders one row per period."""
    w = Window.orderBy(period)
    prev = F.lag(column).over(w)
    return df.withColumn(f"prev_{column}", prev).withColumn(
        f"{column}_growth", safe_divide(F.col(column) - F.col(f"prev_{column}"), F.col(f"prev_{column}"))
    )


def rank_products(df: DataFrame, measure: str, direction: str = "desc") -> DataFrame:
    """Add each product's ``position`` by a measure; anything but ``asc`` ranks the highest first.

    Values equal to six decimals share a position, and products without a value share the last.
    The window orders one row per product.
    """
    rounded = F.round(measure, 6)
    order = rounded.asc_nulls_last() if direction == "asc" else rounded.desc_nulls_last()
    return df.withColumn("position", F.rank().over(Window.orderBy(order)).cast("int"))


def product_risk_rankings(profits: DataFrame, cover: DataFrame, profit_sort: str = "desc", stock_sort: str = "desc", low_days: float = 5.0) -> DataFrame:
    """Products ranked by profit and by days of stock left; a loss or ``low_days`` or fewer put one at risk."""
    def ranked(df: DataFrame, measure: str, most: float, direction: str) -> DataFrame:
        value = F.col(measure)
        rows = df.select(F.lit(measure).alias("measure"), "product_id", value.alias("value"), F.coalesce(value <= most, F.lit(False)).alias("at_risk"))
        return rank_products(rows, "value", direction)

    return ranked(profits, "profit", 0.0, profit_sort).unionAll(ranked(cover, "days_left", low_days, stock_sort))


def _profit_and_loss(rollup: DataFrame, a: Assumptions) -> DataFrame:
    s, g, ad, r = F.col("net_sales"), F.col("gross_margin"), F.col("ad_spend"), F.col("refund_rate")
    gross = safe_divide(s, F.lit(1.0) - r)
    contribution = g - ad - F.lit(a.shipping_share) * s
    net_profit = contribution - F.lit(a.opex_share) * s
    return rollup.select(
        "month_date", "net_sales", "ad_spend",
        gross.alias("gross_sales"),
        (gross * r).alias("returns_val"),
        (s - g).alias("cogs_val"),
        (F.lit(a.shipping_share) * s).alias("shipping_val"),
        contribution.alias("contribution_margin_val"),
        (F.lit(a.opex_share) * s).alias("fixed_opex_val"),
        net_profit.alias("net_profit_val"),
    )


def monthly_pnl(rollup: DataFrame, a: Assumptions = DEFAULTS) -> DataFrame:
    """Monthly P&L from the rollup, with month-over-month profit growth.

    The growth window orders one row per month of the range.
    """
    base = _profit_and_loss(rollup, a).drop("net_sales", "ad_spend")
    margins = base.withColumn("cm_pct", safe_divide("contribution_margin_val", "gross_sales")).withColumn(
        "net_margin_pct", safe_divide("net_profit_val", "gross_sales")
    )
    grown = period_growth(margins, "month_date", "net_profit_val")
    return grown.withColumnsRenamed(
        {"prev_net_profit_val": "prev_month_profit", "net_profit_val_growth": "profit_growth_mom"}
    )


def pnl_latest_month(rollup: DataFrame, a: Assumptions = DEFAULTS) -> DataFrame:
    """The latest month's profit and loss, from gross sales down to net profit (at most one row)."""
    last = rollup.orderBy(F.col("month_date").desc()).limit(1)
    return _profit_and_loss(last, a).select(
        "month_date", "gross_sales", "returns_val", "net_sales", "cogs_val", "ad_spend", "shipping_val",
        "contribution_margin_val", "fixed_opex_val", "net_profit_val",
    )


def monthly_unit_economics(rollup: DataFrame, a: Assumptions = DEFAULTS) -> DataFrame:
    """Simulated CAC and LTV per month, their ratio, and the assumed new/returning revenue split."""
    s, ad = F.col("net_sales"), F.col("ad_spend")
    n = safe_divide(F.nullif(s, F.lit(0.0)), F.lit(a.assumed_aov)) + F.lit(1.0)
    cac = safe_divide(ad, n)
    ltv = safe_divide(s, n) * F.lit(a.ltv_multiplier)
    return rollup.select(
        "month_date",
        cac.alias("cac_val"),
        ltv.alias("ltv_val"),
        safe_divide(ltv, cac).alias("ltv_to_cac"),
        (safe_divide(s, ad + F.lit(1.0)) * F.lit(a.ltv_cac_multiplier)).alias("ltv_cac_val"),
        (F.lit(a.new_customer_share) * s).alias("new_customer_rev"),
        (F.lit(1.0 - a.new_customer_share) * s).alias("returning_customer_rev"),
    )


def daily_kpis_long(kpis: DataFrame) -> DataFrame:
    """The KPI mart in long form: (day, measure name, value); NULLs keep their row."""
    return tables.unpivot(kpis.select("date_day", *KPI_MEASURES), ["date_day"], cast_to="double")


def daily_kpis_gap_filled(kpis: DataFrame) -> DataFrame:
    """The KPI mart over every day between its first and last day, missing days as zeros."""
    ends = tables.scalars(kpis, lo=F.min("date_day"), hi=F.max("date_day"))
    calendar = (
        kpis.sparkSession.range(1)
        .withColumn("_ends", ends)
        .select(F.explode(F.sequence("_ends.lo", "_ends.hi")).alias("date_day"))
    )
    j = calendar.join(kpis, "date_day", "left")
    return j.select("date_day", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in KPI_MEASURES])

