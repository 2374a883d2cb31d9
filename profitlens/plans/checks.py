"""Named data checks over the shop, cart, ad and stock tables, and the KPI quality suite.

Each check returns its violations; an empty result means it passes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.functions.columns import money, normalized, safe_add
from profitlens.operators import quality
from profitlens.operators.ordering import previous_value
from profitlens.operators.quality import AggCheck, RowCheck, TableCheck
from profitlens.plans.staging import report_day

DENIED_EVENT_TYPES = ("heartbeat", "test", "debug")
OPEN_RANGE_END = dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)


def order_total_check(current_orders: DataFrame) -> DataFrame:
    """Orders whose total price differs from line items + shipping + tax (missing parts as 0)."""
    total = money("total_price")
    expected = safe_add(*map(money, ("total_line_items_price", "total_shipping_price_set.shop_money.amount", "total_tax")))
    rows = current_orders.select(F.col("id").alias("order_id"), total.alias("t"), expected.alias("e"))
    return rows.where(F.col("t").isNotNull() & (F.col("t") != F.col("e"))).select(
        "order_id",
        F.col("t").cast("double").alias("total_price"),
        F.col("e").cast("double").alias("expected_total"),
        (F.col("t") - F.col("e")).cast("double").alias("difference"),
    )


def discount_range_check(staged: DataFrame) -> DataFrame:
    """Orders whose discounts are negative or above the total price (equal values pass)."""
    bad = quality.accepted_range(staged, "total_discounts", min_value=0, max_value=F.col("total_price"))
    return bad.select(
        "order_id", F.col("total_discounts").cast("double").alias("total_discounts"),
        F.col("total_price").cast("double").alias("total_price"),
    )


def denied_event_types(events: DataFrame, deny: Sequence[str] = DENIED_EVENT_TYPES) -> DataFrame:
    """Distinct cart event types on a deny list (compared exactly), with their row counts."""
    return quality.not_accepted_values(events, "event_type", deny)


def product_title_not_blank(current_products: DataFrame) -> DataFrame:
    """Current products whose title is empty after trimming spaces; NULL titles pass."""
    return quality.not_empty_string(current_products, "title").select("id", "title")


def daily_email_presence(current_orders: DataFrame) -> DataFrame:
    """Order days on which no current order carries a customer email."""
    days = current_orders.select(F.to_date("created_at").alias("date_day"), F.col("customer.email").alias("email"))
    return quality.at_least_one(days, "email", by=["date_day"]).select("date_day", F.col("rows").alias("orders"))


def ad_spend_not_constant(current_meta: DataFrame) -> DataFrame:
    """Meta ads whose current daily spend takes exactly one value over all their rows."""
    return quality.not_constant(current_meta, "spend", by=["ad_id"]).select(
        "ad_id", "spend", F.col("rows").alias("report_rows")
    )


def customer_id_fill_rate(current_orders: DataFrame, at_least: float = 0.95, at_most: float = 1.0) -> DataFrame:
    """Order days whose share of orders with a customer id is outside [at_least, at_most]."""
    days = current_orders.select(F.to_date("created_at").alias("date_day"), F.col("customer.id").alias("customer_id"))
    return quality.not_null_proportion(days, "customer_id", at_least, at_most, by=["date_day"])


def insight_grain_uniqueness(meta_insights: DataFrame) -> DataFrame:
    """Landed (ad, day, platform) combinations occurring in more than one row; NULLs equal."""
    return quality.unique_combination(meta_insights, ["ad_id", "date_start", "publisher_platform"])


def order_freshness(current_orders: DataFrame, as_of: dt.datetime, interval: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Sales channels whose newest current order is older than ``as_of - interval``."""
    return quality.recency(current_orders, "created_at", as_of, interval, by=["source_name"]).select(
        "source_name", F.col("newest").alias("newest_created_at")
    )


def product_relationships(current_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Current orders whose product id is not in the catalog (any version); NULL ids pass."""
    return quality.relationships(current_orders, "product_id", products, "id").select(
        F.col("id").alias("order_id"), "product_id"
    )


def inventory_range_check(inventory: DataFrame) -> DataFrame:
    """Stock rows that are malformed or that do not meet the next row of their product and location."""
    rows = inventory.select(
        "level_id", "product_id", "location_id", "valid_from",
        F.coalesce(F.col("valid_to"), F.lit(OPEN_RANGE_END)).alias("valid_to"),
    )
    bad = quality.exclusive_ranges(
        rows, "valid_from", "valid_to", by=["product_id", "location_id"], gaps="not_allowed", tiebreak=["level_id"]
    )
    return bad.select(
        "level_id", "product_id", "location_id", "valid_from", "valid_to",
        F.col("next_lower").alias("next_valid_from"), "lower_ok", "adjacent_ok",
    )


def order_number_gaps(current_orders: DataFrame) -> DataFrame:
    """Current orders whose order number is not the previous one plus one (repeats fail)."""
    numbered = current_orders.select(F.col("id").alias("order_id"), "order_number")
    with_prev = previous_value(numbered, ["order_number", "order_id"], "order_number", "previous_order_number")
    return with_prev.where(
        F.col("previous_order_number").isNotNull()
        & (F.col("order_number") != F.col("previous_order_number") + 1)
    ).select("order_id", "order_number", "previous_order_number")


def _purchases(events: DataFrame) -> DataFrame:
    return events.where(normalized("event_type") == F.lit("purchase"))


def purchase_rowcount_check(current_orders: DataFrame, events: DataFrame) -> DataFrame:
    """Days where web orders and distinct orders named by purchase events differ."""
    a = current_orders.where(F.col("source_name") == "web").groupBy(F.to_date("created_at").alias("date_day")).agg(
        F.count(F.lit(1)).alias("rows_a")
    )
    b = _purchases(events).where(F.col("order_id").isNotNull()).groupBy(
        F.to_date("event_time").alias("date_day")
    ).agg(F.countDistinct("order_id").alias("rows_b"))
    j = a.join(b, "date_day", "full").select(
        "date_day", F.coalesce("rows_a", F.lit(0)).alias("rows_a"), F.coalesce("rows_b", F.lit(0)).alias("rows_b")
    )
    return j.withColumn("difference", F.abs(F.col("rows_a") - F.col("rows_b"))).where(F.col("difference") != 0)


def purchase_order_cardinality(current_orders: DataFrame, events: DataFrame) -> DataFrame:
    """Order ids whose purchase-event count differs from their web-order count (always 1)."""
    a = _purchases(events).where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.countDistinct("event_id").alias("occurrences")
    )
    b = current_orders.where(F.col("source_name") == "web").groupBy(F.col("id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return quality.equality(a, b, ["order_id", "occurrences"], tag="side")


def aggregate_shrink_check(kpis: DataFrame, staged: DataFrame) -> DataFrame:
    """The KPI mart must have strictly fewer rows than staged orders."""
    return quality.fewer_rows_than(kpis, staged).select("rows_a", "rows_b", "failures")


def daily_customers_equality(sales: DataFrame, exact: DataFrame) -> DataFrame:
    """Day rows where summed per-product customer counts differ from exact distinct customers."""
    a = sales.select("date_day", F.col("total_customers").cast("bigint").alias("total_customers"))
    b = exact.where(F.col("total_orders") > 0).select(
        "date_day", F.col("total_customers_exact").alias("total_customers")
    )
    return quality.equality(a, b, ["date_day", "total_customers"])


def margin_logic_check(kpis: DataFrame) -> DataFrame:
    """Days with a positive contribution margin but no positive net sales."""
    return quality.expression_is_true(kpis, "total_net_sales > 0 or contribution_margin <= 0").select(
        "date_day", "total_net_sales", "contribution_margin"
    )


ACCEPTED_PLATFORMS = ("facebook", "instagram")


def kpi_suite_checks() -> list[RowCheck | AggCheck | TableCheck]:
    """The 32 checks over staged tables and marts, named test_table_column.

    Everything but the uniqueness checks is fused into one aggregate per table.
    """
    checks: list[RowCheck | AggCheck | TableCheck] = []

    def nn(t: str, c: str):
        checks.append(RowCheck(f"not_null_{t}_{c}", t, F.col(c).isNull()))

    def neg(t: str, c: str):
        checks.append(RowCheck(f"not_negative_{t}_{c}", t, F.col(c) < 0))

    def uq(t: str, c: str):
        checks.append(TableCheck(f"unique_{t}_{c}", t, lambda df, c=c: quality.unique(df, c)))

    uq("staged_orders", "order_id")
    for c in ("order_id", "customer_id", "order_date"):
        nn("staged_orders", c)
    for c in ("net_sales", "cogs"):
        neg("staged_orders", c)
    for c in ("date_day", "publisher_platform"):
        nn("staged_meta_ads", c)
    neg("staged_meta_ads", "spend")
    platform = F.col("publisher_platform")
    checks.append(AggCheck(
        "accepted_values_staged_meta_ads_publisher_platform", "staged_meta_ads",
        F.count_distinct(F.when(platform.isNotNull() & ~platform.isin(*ACCEPTED_PLATFORMS), platform)),
    ))
    nn("staged_tiktok_ads", "date_day")
    neg("staged_tiktok_ads", "spend")
    nn("daily_product_orders", "date_day")
    uq("daily_ad_spend", "date_day")
    nn("daily_ad_spend", "date_day")
    for c in ("total_ad_spend", "facebook_spend", "instagram_spend", "tiktok_spend"):
        neg("daily_ad_spend", c)
    uq("daily_kpis", "date_day")
    nn("daily_kpis", "date_day")
    for c in ("total_net_sales", "total_ad_spend", "facebook_spend", "instagram_spend", "tiktok_spend",
              "mer_total_paid_ads", "mer_facebook", "mer_instagram", "nc_cpa", "ltv_cac_ratio"):
        neg("daily_kpis", c)
    checks.append(RowCheck(
        "assert_contribution_margin_logic", "daily_kpis",
        (F.col("total_net_sales") <= 0) & (F.col("contribution_margin") > 0),
    ))
    return checks


def kpi_quality_suite(tables: dict[str, DataFrame], thresholds=None) -> DataFrame:
    """Failures per check with warn and error flags (both: failures != 0 unless configured)."""
    return quality.quality_report(tables, kpi_suite_checks(), thresholds=thresholds)


def active_ads_not_reporting(
    versions: DataFrame, meta_insights: DataFrame, tiktok_reports: DataFrame, as_of: dt.datetime,
    interval_days: int = 1, active: tuple[str, ...] = ("ACTIVE", "AD_STATUS_ENABLE"),
) -> DataFrame:
    """Ads that are switched on but whose newest report day is before the last full day.

    Only the UTC date of ``as_of`` counts.  Ads that never had a report are left out.
    """
    threshold = F.lit(as_of.astimezone(dt.timezone.utc).date() - dt.timedelta(days=interval_days))
    days = meta_insights.select(F.lit("meta").alias("platform"), "ad_id", F.to_date("date_start").alias("day")).unionByName(
        tiktok_reports.select(F.lit("tiktok").alias("platform"), "ad_id", report_day(F.col("stat_time_day")).alias("day")))
    newest = days.groupBy("platform", "ad_id").agg(F.max("day").alias("most_recent")).where(F.col("most_recent") < threshold)
    return versions.where(F.col("status").isin(*active)).join(newest, ["platform", "ad_id"]).select(
        "platform", "ad_id", "most_recent", threshold.alias("threshold"))
