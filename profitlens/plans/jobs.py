"""One runnable job per output table: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the landed tables as ``<name>.parquet``.
Jobs are lazy: they return a DataFrame and leave the action to the caller,
except where a job's purpose is to write (loads, streams, exports).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profitlens.assumptions import FRESHNESS_AS_OF, HEALTH_WINDOW, STOCK_AS_OF, WEEK_WINDOW, YEAR_WINDOW
from profitlens.operators import tables
from profitlens.plans import ads, audit, baskets, carts, checks, costs, customers, forecast, history, marts, orders, refresh, reports, staging, stock
from profitlens.plans.model import ShopModel
from profitlens.session import pinned
from profitlens.sources import catalog, ingest
from profitlens.sources.warehouse import Warehouse
from profitlens.streaming import jobs as streams


def staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per current order: order day, net sales, COGS, shipping, fee and first-product columns (money as double)."""
    return staging.staged_orders_output(ShopModel(spark, data_dir).staged_orders)


def customer_order_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current order's position in its customer's order history by (order day, order id); guests form one group."""
    return ShopModel(spark, data_dir).ranked_orders.select(
        "order_id", "customer_id", "order_date", "customer_order_rank"
    )


def staged_meta_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per current Meta insight row: ad, report day, publisher platform and spend."""
    return ShopModel(spark, data_dir).staged_meta_ads


def staged_tiktok_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total TikTok spend per report day over current report rows."""
    return ShopModel(spark, data_dir).staged_tiktok_ads


def daily_product_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order day, product id and title: sales, costs, quantities, orders, first orders and customers."""
    return marts.as_output(ShopModel(spark, data_dir).daily_product_orders, marts.DAILY_PRODUCT_COLUMNS)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day totals re-summed from the product mart (customers summed per product, by design)."""
    return marts.as_output(ShopModel(spark, data_dir).daily_sales, marts.DAILY_SALES_COLUMNS)


def meta_spend_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily Meta spend for Facebook and Instagram (any letter case) and for all platforms."""
    return ShopModel(spark, data_dir).meta_spend_by_platform


def daily_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily ad spend mart, published (replacing the previous version) and returned."""
    mart = ShopModel(spark, data_dir).daily_ad_spend
    return refresh.publish_table(spark, data_dir, "daily_ad_spend", mart, check=True)


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI mart, published after its checks pass on the written table, newest day first."""
    mart = ShopModel(spark, data_dir).daily_kpis
    published = refresh.publish_table(spark, data_dir, "daily_kpis", mart, check=True, blocking=refresh.breaks_keys)
    return published.orderBy(F.col("date_day").desc())


def ltv_cac_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily LTV:CAC with exact distinct daily customers instead of summed per-product counts."""
    return ShopModel(spark, data_dir, pin="orders").ltv_cac_exact


# Orders and customers ------------------------------------------------------------

def refund_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order day: current orders, refunded or partially refunded orders and their share."""
    return ShopModel(spark, data_dir).refund_rate_daily


def refund_amounts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunded money per day, measured from the rise of discounts between order versions."""
    return orders.refund_amounts_daily(ShopModel(spark, data_dir).source.shop_orders)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer with orders: first and last order day, orders, net sales, refunds, known to the customer table."""
    m = ShopModel(spark, data_dir)
    return customers.customer_summary(m.staged_orders, m.source.shop_customers)


def first_order_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by month of first order: active customers, orders and net sales in each later month."""
    return customers.first_order_cohorts(ShopModel(spark, data_dir).staged_orders)


def new_vs_returning_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net sales of first, repeat and guest orders, measured from order history."""
    return customers.new_vs_returning_measured(ShopModel(spark, data_dir).ranked_orders)


def customers_blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers with exactly empty text turned into NULL (spaces kept)."""
    return customers.customers_blank_to_null(ShopModel(spark, data_dir).current_customers)


def order_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child table of current orders: one row per line item with parent id and list position."""
    return orders.order_line_items(ShopModel(spark, data_dir).current_orders)


def orders_without_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders without the customer, shipping-address and note columns."""
    return orders.orders_without_pii(ShopModel(spark, data_dir).current_orders)


def daily_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders per day counted by financial status, one column per status."""
    return orders.daily_status_pivot(ShopModel(spark, data_dir).current_orders)


def order_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders per equal-width net-sales bucket, with underflow and overflow buckets."""
    return orders.order_value_histogram(ShopModel(spark, data_dir).staged_orders)


def shipping_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance from each order's fulfilling location to its shipping address."""
    m = ShopModel(spark, data_dir)
    return orders.shipping_distance(m.current_orders, m.source.inventory_levels)


def referrer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and net sales per referring host parsed from the referring URL."""
    return orders.referrer_hosts(ShopModel(spark, data_dir).staged_orders)


def landing_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per landing path parsed from the landing URL."""
    return orders.landing_paths(ShopModel(spark, data_dir).current_orders)


def utm_campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and net sales per utm_source and utm_campaign tag of the landing URL."""
    return orders.utm_campaign_revenue(ShopModel(spark, data_dir).staged_orders)


def daily_channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and net sales per day and measured acquisition channel (utm_source, referral or direct)."""
    return orders.daily_channel_sales(ShopModel(spark, data_dir).staged_orders)


def cohort_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative net sales of each first-order cohort by month, in total and per cohort customer."""
    return customers.cohort_ltv(customers.first_order_cohorts(ShopModel(spark, data_dir).staged_orders))


def refund_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunded orders and amounts per product and month, to find products with quality problems."""
    return orders.refund_rate_by_product(ShopModel(spark, data_dir).source.shop_orders)


def repeat_purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon customers buy again, per month of their first order."""
    return customers.repeat_purchase_interval(ShopModel(spark, data_dir).staged_orders)


def customers_by_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per month who placed an order of at least 50, 100, 250 or 500."""
    return customers.customers_by_order_value(ShopModel(spark, data_dir).staged_orders)


def hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, net sales and started carts for every hour, empty hours included."""
    m = ShopModel(spark, data_dir, pin="orders")
    return orders.hourly_sales(m.staged_orders, m.carts)


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought together in one order, and how much more often than by chance."""
    return baskets.product_pairs(ShopModel(spark, data_dir).current_orders)


def customer_lifetime_value_forecast(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """Each customer's expected net sales over the next twelve months, from how customers like them went on to buy."""
    return forecast.forecast_sales(ShopModel(spark, data_dir).staged_orders, days)


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's states with the periods in which they held, brought up to date with the landed loads."""
    wh = Warehouse.for_source(spark, data_dir)
    return history.load_order_history(spark, ShopModel(spark, data_dir).source.shop_orders, wh)


# Carts and stock -------------------------------------------------------------------

def cart_abandon_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts started per day and the share that never reached a purchase."""
    return ShopModel(spark, data_dir).cart_abandon_rate_daily


def cart_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts per day reaching each funnel step: item added, checkout, purchase."""
    return carts.cart_funnel_daily(ShopModel(spark, data_dir).carts)


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abandoned carts with customer, timing, items added and checkout flag, for follow-up."""
    m = ShopModel(spark, data_dir)
    return carts.abandoned_carts(carts.cart_states(m.source.cart_events, with_details=True))


def cart_to_order_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchased cart: minutes from cart start to purchase and to order creation."""
    m = ShopModel(spark, data_dir)
    return carts.cart_to_order_latency(m.source.cart_events, m.current_orders)


def velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day: products running out within a week and stocked products with no recent sales."""
    m = ShopModel(spark, data_dir)
    sold = pinned(m.daily_product_orders.select("product_id", "date_day", "units_sold"), "units-sold")
    return stock.velocity_alerts(sold, m.source.inventory_levels, m.a.stock_lookback_days, m.a.high_velocity_days)


def stock_cover(spark: SparkSession, data_dir: str, as_of=STOCK_AS_OF) -> DataFrame:
    """Days of stock cover per product as of a day, with a low-stock flag."""
    m = ShopModel(spark, data_dir)
    return stock.stock_cover(
        m.current_orders, m.source.inventory_levels, as_of, m.a.stock_lookback_days, m.a.low_stock_days
    )


def stockout_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past stock-outs per product with the units and sales they probably cost."""
    m = ShopModel(spark, data_dir)
    sold = pinned(m.daily_product_orders.select("product_id", "date_day", "units_sold"), "units-sold")
    return stock.stockout_losses(sold, m.source.inventory_levels, m.current_products, m.a.stock_lookback_days)


def product_risk_rankings(spark: SparkSession, data_dir: str, profit_sort: str = "desc", stock_sort: str = "desc") -> DataFrame:
    """Products ranked by profit and by days of stock left, with the risky ones flagged."""
    return reports.product_risk_rankings(
        product_profit_ranking(spark, data_dir), stock_cover(spark, data_dir), profit_sort, stock_sort)


# Dashboard reports ------------------------------------------------------------------

def daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's daily table, published (replacing the previous version) and returned."""
    return refresh.publish_table(spark, data_dir, "daily_health", ShopModel(spark, data_dir, pin="sales").daily_health)


def target_attainment_daily(spark: SparkSession, data_dir: str, start=HEALTH_WINDOW[0], end=HEALTH_WINDOW[1]) -> DataFrame:
    """Each health metric over its target per day in range, and whether all targets are met."""
    return reports.target_attainment_daily(ShopModel(spark, data_dir, pin="sales").daily_health, start, end)


def health_check_latest(spark: SparkSession, data_dir: str, start=HEALTH_WINDOW[0], end=HEALTH_WINDOW[1]) -> DataFrame:
    """The latest day in range with headline metrics and attainment."""
    return reports.health_check_latest(ShopModel(spark, data_dir, pin="sales").daily_health, start, end)


def metric_trend(
    spark: SparkSession, data_dir: str, metric: str = "net_sales", start=HEALTH_WINDOW[0], end=HEALTH_WINDOW[1]
) -> DataFrame:
    """Least-squares trend of a daily health metric over a range, with slope and direction."""
    return reports.metric_trend(ShopModel(spark, data_dir, pin="sales").daily_health, start, end, metric)


def daily_profit_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily profit from what the goods really cost, published (replacing the previous version) and returned."""
    m = ShopModel(spark, data_dir, pin="sales")
    profit = costs.daily_profit_measured(
        m.daily_kpis, m.daily_sales, costs.daily_item_costs(m.current_orders, m.source.product_costs, m.a.cogs_rate))
    return refresh.publish_table(spark, data_dir, "daily_profit_measured", profit)


def kpi_restatements(spark: SparkSession, data_dir: str, cutoff=FRESHNESS_AS_OF) -> DataFrame:
    """Past days whose net sales or ad spend have changed since ``cutoff``, as known then and now."""
    source = ShopModel(spark, data_dir).source
    return history.restated_days(*history.kpi_states(source.shop_orders, source.meta_insights, source.tiktok_reports, cutoff))


def period_totals(spark: SparkSession, data_dir: str, start=WEEK_WINDOW[0], end=WEEK_WINDOW[1]) -> DataFrame:
    """Sales, ad spend and implied orders over a reporting period."""
    return ShopModel(spark, data_dir, pin="sales").period_totals(start, end)


def channel_health(spark: SparkSession, data_dir: str, start=WEEK_WINDOW[0], end=WEEK_WINDOW[1]) -> DataFrame:
    """Assumed split of period sales, orders and spend over six channels, with funnel counts and unit costs."""
    return ShopModel(spark, data_dir, pin="sales").channel_health(start, end)


def funnel_totals(spark: SparkSession, data_dir: str, organic=None, paid=None) -> DataFrame:
    """Funnel sums per channel type over the selected channels."""
    return reports.funnel_totals(ShopModel(spark, data_dir, pin="sales").channel_health(*WEEK_WINDOW), organic, paid)


def funnel_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel chart rows: four steps with their values per channel type."""
    return reports.funnel_steps(funnel_totals(spark, data_dir))


def platform_comparison(spark: SparkSession, data_dir: str, start=WEEK_WINDOW[0], end=WEEK_WINDOW[1]) -> DataFrame:
    """Meta versus TikTok spend, ROAS, POAS, conversion rate and CAC for a period."""
    return reports.platform_comparison(ShopModel(spark, data_dir, pin="sales").daily_health, start, end)


def product_profit_ranking(spark: SparkSession, data_dir: str, start=WEEK_WINDOW[0], end=WEEK_WINDOW[1]) -> DataFrame:
    """Products ranked by profit over a period, with margin and loss flag."""
    return reports.product_profit_ranking(ShopModel(spark, data_dir).daily_product_orders, start, end)


def monthly_rollup(spark: SparkSession, data_dir: str, start=YEAR_WINDOW[0], end=YEAR_WINDOW[1]) -> DataFrame:
    """Monthly sums of sales, gross margin and spend, and the mean daily refund rate."""
    return ShopModel(spark, data_dir, pin="sales").monthly_rollup(start, end)


def monthly_pnl(spark: SparkSession, data_dir: str, start=YEAR_WINDOW[0], end=YEAR_WINDOW[1]) -> DataFrame:
    """Monthly P&L from the rollup with month-over-month profit growth."""
    return reports.monthly_pnl(ShopModel(spark, data_dir, pin="sales").monthly_rollup(start, end))


def monthly_unit_economics(spark: SparkSession, data_dir: str, start=YEAR_WINDOW[0], end=YEAR_WINDOW[1]) -> DataFrame:
    """Monthly simulated CAC and LTV, their ratio and the assumed new/returning split."""
    return reports.monthly_unit_economics(ShopModel(spark, data_dir, pin="sales").monthly_rollup(start, end))


def pnl_latest_month(spark: SparkSession, data_dir: str, start=YEAR_WINDOW[0], end=YEAR_WINDOW[1]) -> DataFrame:
    """Profit and loss card of the latest month in range."""
    return reports.pnl_latest_month(ShopModel(spark, data_dir, pin="sales").monthly_rollup(start, end))


def daily_kpis_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI mart as (day, measure, value) rows."""
    return reports.daily_kpis_long(ShopModel(spark, data_dir).daily_kpis)


def daily_kpis_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI mart over every calendar day between its ends, missing days as zeros."""
    return reports.daily_kpis_gap_filled(ShopModel(spark, data_dir, pin="sales").daily_kpis)


# Ads --------------------------------------------------------------------------------

def latest_ad_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of every ad of both networks."""
    m = ShopModel(spark, data_dir)
    return ads.latest_ad_versions(m.source.meta_ads, m.source.tiktok_ads)


def ad_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current report row of both networks with its ad group and campaign."""
    m = ShopModel(spark, data_dir)
    return ads.ad_hierarchy(m.current_meta, m.source.meta_ads, m.current_tiktok, m.source.tiktok_ads)


def ad_efficiency_by_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPC, CTR and ROAS as ratios of sums per ad."""
    return ads.ad_efficiency(ShopModel(spark, data_dir).ad_report_rows, "ad_id")


def ad_efficiency_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPC, CTR and ROAS as ratios of sums per campaign."""
    return ads.ad_efficiency(ShopModel(spark, data_dir).ad_report_rows, "campaign_id")


def ad_efficiency_by_adgroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPC, CTR and ROAS as ratios of sums per ad set or ad group."""
    return ads.ad_efficiency(ShopModel(spark, data_dir).ad_report_rows, "group_id")


def ad_spend_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend against the daily budget per ad set or ad group and day."""
    m = ShopModel(spark, data_dir)
    return ads.ad_spend_pacing(m.ad_report_rows, m.source.meta_adsets, m.source.tiktok_adgroups)


def campaign_spend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per platform, campaign and day."""
    return ads.campaign_spend_daily(ShopModel(spark, data_dir).ad_report_rows)


def objective_efficiency_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each campaign objective costs and returns per month and network."""
    m = ShopModel(spark, data_dir)
    return ads.objective_efficiency_monthly(m.ad_report_rows, m.source.meta_campaigns, m.source.tiktok_campaigns)


def ad_channel_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly return of each ad channel by the shop's own orders, beside what the networks claim."""
    m = ShopModel(spark, data_dir)
    return ads.channel_returns(m.current_meta, m.current_tiktok, m.staged_orders)


def meta_action_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per current Meta row and action type from the JSON action lists."""
    return ads.meta_action_metrics(ShopModel(spark, data_dir).current_meta)


def ad_targeting_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targeted countries (Meta) and age groups (TikTok) of each group's latest version."""
    m = ShopModel(spark, data_dir)
    return ads.ad_targeting_rows(m.source.meta_adsets, m.source.tiktok_adgroups)


def insight_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5 key of each current Meta row's grain."""
    return ads.insight_surrogate_keys(ShopModel(spark, data_dir).current_meta)


def publisher_platform_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct Meta publisher platforms of current rows, most frequent first."""
    current = ShopModel(spark, data_dir).current_meta.where(F.col("publisher_platform").isNotNull())
    counts = tables.column_values(current, "publisher_platform")
    w = Window.orderBy(F.col("rows").desc(), F.col("publisher_platform").asc())
    return counts.withColumn("value_rank", F.row_number().over(w).cast("int"))


def meta_insights_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meta insights at the report grain (newest load per ad, day and platform), published."""
    merged = ShopModel(spark, data_dir).current_meta
    return refresh.publish_table(spark, data_dir, "meta_insights_merged", merged)


def tiktok_reports_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """TikTok reports at the report grain (newest load per ad and day), published."""
    merged = ShopModel(spark, data_dir).current_tiktok
    return refresh.publish_table(spark, data_dir, "tiktok_reports_merged", merged)


def ad_catalog_union(spark: SparkSession, data_dir: str, pattern: str = "%_ads") -> DataFrame:
    """All ad tables whose names match a pattern, unioned by column name and tagged with their table."""
    return catalog.union_matching(spark, data_dir, pattern)


# Checks -------------------------------------------------------------------------------

def order_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders whose total differs from line items + shipping + tax."""
    return checks.order_total_check(ShopModel(spark, data_dir).current_orders)


def discount_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders whose discounts are negative or above the total price."""
    return checks.discount_range_check(ShopModel(spark, data_dir).staged_orders)


def denied_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart event types on a deny list, with their row counts."""
    return checks.denied_event_types(ShopModel(spark, data_dir).source.cart_events)


def product_title_not_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current products whose title is blank after trimming spaces."""
    return checks.product_title_not_blank(ShopModel(spark, data_dir).current_products)


def daily_email_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order days on which no current order carries a customer email."""
    return checks.daily_email_presence(ShopModel(spark, data_dir).current_orders)


def ad_spend_not_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meta ads whose current daily spend never varies."""
    return checks.ad_spend_not_constant(ShopModel(spark, data_dir).current_meta)


def customer_id_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order days where under 95% of current orders carry a customer id."""
    return checks.customer_id_fill_rate(ShopModel(spark, data_dir).current_orders)


def insight_grain_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed Meta (ad, day, platform) combinations occurring more than once."""
    return checks.insight_grain_uniqueness(ShopModel(spark, data_dir).source.meta_insights)


def order_freshness(spark: SparkSession, data_dir: str, as_of=FRESHNESS_AS_OF) -> DataFrame:
    """Sales channels whose newest current order is older than a day before the reference time."""
    return checks.order_freshness(ShopModel(spark, data_dir).current_orders, as_of)


def active_ads_not_reporting(spark: SparkSession, data_dir: str, as_of=FRESHNESS_AS_OF) -> DataFrame:
    """Ads that are switched on but have no report for the last full day."""
    source = ShopModel(spark, data_dir).source
    versions = ads.latest_ad_versions(source.meta_ads, source.tiktok_ads)
    return checks.active_ads_not_reporting(versions, source.meta_insights, source.tiktok_reports, as_of)


def product_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders whose product id is not in the product catalogue."""
    m = ShopModel(spark, data_dir)
    return checks.product_relationships(m.current_orders, m.source.shop_products)


def inventory_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock rows that are malformed or do not meet the next row of their product and location."""
    return checks.inventory_range_check(ShopModel(spark, data_dir).source.inventory_levels)


def order_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders whose order number is not the previous one plus one."""
    return checks.order_number_gaps(ShopModel(spark, data_dir).current_orders)


def purchase_rowcount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days where web orders and orders named by purchase events differ in number."""
    m = ShopModel(spark, data_dir)
    return checks.purchase_rowcount_check(m.current_orders, m.source.cart_events)


def purchase_order_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids whose purchase-event count differs from their web-order count."""
    m = ShopModel(spark, data_dir)
    return checks.purchase_order_cardinality(m.current_orders, m.source.cart_events)


def aggregate_shrink_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the KPI mart and staged orders; fails unless the mart is smaller."""
    m = ShopModel(spark, data_dir, pin="orders")
    return checks.aggregate_shrink_check(m.daily_kpis, m.staged_orders)


def daily_customers_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day rows where summed per-product customers differ from exact distinct customers."""
    m = ShopModel(spark, data_dir, pin="orders")
    return checks.daily_customers_equality(m.daily_sales, m.ltv_cac_exact)


def margin_logic_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI days with a positive contribution margin but no positive net sales."""
    return checks.margin_logic_check(ShopModel(spark, data_dir).daily_kpis)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and new keys landed per table and day, with missing and unusually small loads flagged."""
    source = ShopModel(spark, data_dir).source
    return audit.load_audit({name: (source.table(name), keys) for name, keys in audit.LANDED_KEYS.items()})


def kpi_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 data checks over staged tables and marts with failures and warn/error flags."""
    return checks.kpi_quality_suite(ShopModel(spark, data_dir, pin="orders").suite_tables())


# Loads, streams, export and the daily run ---------------------------------------------

def shop_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental upsert of landed order versions into the bronze orders table (and line items)."""
    return ingest.shop_orders_load(spark, data_dir)


def shop_customers_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental upsert of landed customer versions into the bronze customers table."""
    return ingest.shop_customers_load(spark, data_dir)


def shop_products_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental upsert of landed product versions into the bronze products table."""
    return ingest.shop_products_load(spark, data_dir)


def meta_ads_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly-once append of each landed Meta load; returns the bronze insights."""
    return ingest.meta_ads_load(spark, data_dir)


def tiktok_ads_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly-once append of each landed TikTok load; returns the bronze reports."""
    return ingest.tiktok_ads_load(spark, data_dir)


def ad_campaigns_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly-once append of each landed campaign load of both networks; returns the bronze campaigns."""
    return ingest.ad_campaigns_load(spark, data_dir)


def orders_stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming upsert of landed order versions into a bronze table, restartable from its checkpoint."""
    return streams.orders_stream_merge(spark, data_dir)


def daily_spend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming daily ad spend kept current as report loads arrive."""
    return streams.daily_spend_stream(spark, data_dir)


def cart_abandon_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming daily cart abandonment over timely cart events."""
    return streams.cart_abandon_stream(spark, data_dir)


def marts_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV export of the three marts with a header row; returns rows written per table."""
    return refresh.marts_csv_export(spark, data_dir)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run: loads, staging, marts, quality suite, export and atomic publication."""
    return refresh.daily_refresh(spark, data_dir)
