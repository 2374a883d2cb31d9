"""The model graph over one folder of landed tables.

``ShopModel`` defines each derived table once per instance and hands the same
DataFrame to every consumer.  Spark still plans each consumer's branch on its
own (column pruning makes the branches differ), which is why jobs with many
order branches write what these share once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from profitlens.assumptions import DEFAULTS, Assumptions
from profitlens.operators import versions
from profitlens.plans import ads, carts, marts, orders, reports, staging, stock
from profitlens.session import pinned
from profitlens.sources.tables import Source

ORDER_EXTRAS = ("total_price", "landing_site", "referring_site", "source_name", "created_at")


class ShopModel:
    """Derived tables over one folder of landed tables.

    Jobs that read orders along many branches name in ``pin`` what these share:
    ``"sales"``, the daily product sales, or ``"orders"``, the staged orders (one slim
    typed row per current order), too.  It is written once as Parquet to the cluster's
    shared checkpoint folder (``profitlens.session.pinned``), so the landed order
    versions are read once, and every branch restarts from reliable storage.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS, pin: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.source = Source(spark, data_dir)
        self.a = assumptions
        self.pin = pin

    # Current versions -------------------------------------------------------
    @cached_property
    def current_orders(self) -> DataFrame:
        return versions.current_orders(self.source.shop_orders)

    @cached_property
    def current_meta(self) -> DataFrame:
        return versions.current_meta_rows(self.source.meta_insights)

    @cached_property
    def current_tiktok(self) -> DataFrame:
        return versions.current_tiktok_rows(self.source.tiktok_reports)

    # Staging ----------------------------------------------------------------
    @cached_property
    def staged_orders(self) -> DataFrame:
        """Staged orders with decimal money and the raw columns reports need."""
        staged = staging.stage_orders(self.current_orders, self.a.cogs_rate, extra=ORDER_EXTRAS)
        return pinned(staged, "staged-orders") if self.pin == "orders" else staged

    @cached_property
    def ranked_orders(self) -> DataFrame:
        return staging.customer_order_rank(self.staged_orders)

    @cached_property
    def staged_meta_ads(self) -> DataFrame:
        return staging.stage_meta_ads(self.current_meta)

    @cached_property
    def staged_tiktok_ads(self) -> DataFrame:
        return staging.stage_tiktok_ads(self.current_tiktok)

    # Marts --------------------------------------------------------------------
    @cached_property
    def daily_product_orders(self) -> DataFrame:
        daily = marts.daily_product_orders(self.staged_orders, self.a.cogs_rate)
        return pinned(daily, "product-sales") if self.pin else daily

    @cached_property
    def daily_sales(self) -> DataFrame:
        return marts.daily_sales(self.daily_product_orders)

    @cached_property
    def meta_spend_by_platform(self) -> DataFrame:
        return marts.meta_spend_by_platform(self.staged_meta_ads)

    @cached_property
    def daily_ad_spend(self) -> DataFrame:
        return marts.daily_ad_spend(self.meta_spend_by_platform, self.staged_tiktok_ads)

    @cached_property
    def daily_kpis(self) -> DataFrame:
        return marts.daily_kpis(self.daily_sales, self.daily_ad_spend)

    @cached_property
    def ltv_cac_exact(self) -> DataFrame:
        return marts.ltv_cac_exact(self.staged_orders, self.daily_kpis)

    # Other current views -------------------------------------------------------
    @cached_property
    def current_customers(self) -> DataFrame:
        return versions.current_customers(self.source.shop_customers)

    @cached_property
    def current_products(self) -> DataFrame:
        return versions.current_products(self.source.shop_products)

    # Carts, refunds and stock ------------------------------------------------------
    @cached_property
    def carts(self) -> DataFrame:
        return carts.cart_states(self.source.cart_events)

    @cached_property
    def cart_abandon_rate_daily(self) -> DataFrame:
        return carts.cart_abandon_rate_daily(self.carts)

    @cached_property
    def refund_rate_daily(self) -> DataFrame:
        return orders.refund_rate_daily(self.daily_product_orders)

    @cached_property
    def velocity_alerts(self) -> DataFrame:
        return stock.velocity_alerts(
            self.daily_product_orders, self.source.inventory_levels, self.a.stock_lookback_days, self.a.high_velocity_days
        )

    # Dashboard ---------------------------------------------------------------------
    @cached_property
    def daily_health(self) -> DataFrame:
        return reports.daily_health(
            self.daily_kpis, self.daily_sales, self.cart_abandon_rate_daily, self.refund_rate_daily,
            self.velocity_alerts,
        )

    def period_totals(self, start, end) -> DataFrame:
        return reports.period_totals(self.daily_health, start, end, self.a)

    def channel_health(self, start, end) -> DataFrame:
        return reports.channel_health(self.period_totals(start, end), self.a)

    def monthly_rollup(self, start, end) -> DataFrame:
        return reports.monthly_rollup(self.daily_health, start, end)

    # Ads -------------------------------------------------------------------------
    @cached_property
    def ad_report_rows(self) -> DataFrame:
        meta = ads.meta_report_rows(self.current_meta)
        tiktok = ads.tiktok_report_rows(self.current_tiktok, self.source.tiktok_ads)
        return meta.unionByName(tiktok)

    # Quality ---------------------------------------------------------------------
    def suite_tables(self) -> dict[str, DataFrame]:
        return {
            "staged_orders": self.staged_orders,
            "staged_meta_ads": self.staged_meta_ads,
            "staged_tiktok_ads": self.staged_tiktok_ads,
            "daily_product_orders": self.daily_product_orders.select(*marts.DAILY_PRODUCT_COLUMNS),
            "daily_ad_spend": self.daily_ad_spend,
            "daily_kpis": self.daily_kpis,
        }
