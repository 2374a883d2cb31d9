"""Ad reporting across Meta and TikTok: dimension versions, hierarchy, efficiency,
action metrics and targeting.

Report rows are reduced to their current version first; dimensions are reduced
to their latest version before any join, so each join key matches at most one
dimension row and no report row is lost or repeated.  Joins are left to
Spark's size-checked strategy selection: dimensions broadcast while they are
small and fall back to a shuffle join when they are not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlens.functions.columns import div0, surrogate_key, url_parameter
from profitlens.operators.versions import latest_dimension
from profitlens.plans.staging import report_day
from profitlens.schemas import AD_ACTIONS, META_TARGETING, TIKTOK_TARGETING

PURCHASE_ACTION = "offsite_conversion.fb_pixel_purchase"


def latest_ad_versions(meta_ads: DataFrame, tiktok_ads: DataFrame) -> DataFrame:
    """One latest row per (platform, ad) over both networks' appended ad tables."""
    meta = latest_dimension(meta_ads).select(
        F.lit("meta").alias("platform"), F.col("id").alias("ad_id"), "name", "status",
        F.col("adset_id").alias("group_id"), "campaign_id", "updated_time",
    )
    tiktok = latest_dimension(tiktok_ads).select(
        F.lit("tiktok").alias("platform"), F.col("id").alias("ad_id"), "name", "status",
        F.col("adgroup_id").alias("group_id"), "campaign_id", "updated_time",
    )
    return meta.unionByName(tiktok)


def _action_value(actions_json: Column, action_type: str) -> Column:
    parsed = F.from_json(actions_json, AD_ACTIONS)
    match = F.filter(parsed, lambda x: x["action_type"] == F.lit(action_type))
    return F.try_element_at(match, F.lit(1))["value"]


def meta_report_rows(current_meta: DataFrame) -> DataFrame:
    """Current Meta rows in the shared report shape, with purchases read from the action lists."""
    conversions = F.coalesce(_action_value(F.col("actions"), PURCHASE_ACTION).try_cast("bigint"), F.lit(0).cast("bigint"))
    value = F.coalesce(_action_value(F.col("action_values"), PURCHASE_ACTION).try_cast("double"), F.lit(0.0))
    return current_meta.select(
        F.lit("meta").alias("platform"), "ad_id", F.to_date("date_start").alias("date_day"), "publisher_platform",
        F.col("adset_id").alias("group_id"), "campaign_id", "spend", "impressions", "clicks",
        conversions.alias("conversions"), value.alias("conversion_value"),
    )


def tiktok_report_rows(current_tiktok: DataFrame, tiktok_ads: DataFrame) -> DataFrame:
    """Current TikTok rows in the shared report shape, ad group and campaign from the ad's latest version."""
    ads = latest_dimension(tiktok_ads).select(
        F.col("id").alias("ad_id"), F.col("adgroup_id").alias("group_id"), F.col("campaign_id")
    )
    return current_tiktok.join(ads, "ad_id", "left").select(
        F.lit("tiktok").alias("platform"), "ad_id", report_day(F.col("stat_time_day")).alias("date_day"),
        F.lit(None).cast("string").alias("publisher_platform"), "group_id", "campaign_id", "spend", "impressions",
        "clicks", "conversions", "conversion_value",
    )


def ad_hierarchy(current_meta: DataFrame, meta_ads: DataFrame, current_tiktok: DataFrame, tiktok_ads: DataFrame) -> DataFrame:
    """Every current report row of both networks with its ad group and campaign from the
    latest ad version (NULL when the ad is unknown)."""
    versions = latest_ad_versions(meta_ads, tiktok_ads).select(
        "platform", "ad_id", "group_id", F.col("campaign_id").alias("dim_campaign_id")
    )
    meta = current_meta.select(
        F.lit("meta").alias("platform"), "ad_id", F.to_date("date_start").alias("date_day"), "publisher_platform",
        "spend", "impressions", "clicks",
    )
    tiktok = current_tiktok.select(
        F.lit("tiktok").alias("platform"), "ad_id", report_day(F.col("stat_time_day")).alias("date_day"),
        F.lit(None).cast("string").alias("publisher_platform"), "spend", "impressions", "clicks",
    )
    rows = meta.unionByName(tiktok)
    return rows.join(versions, ["platform", "ad_id"], "left").select(
        "platform", "ad_id", "date_day", "publisher_platform", "spend", "impressions", "clicks", "group_id",
        F.col("dim_campaign_id").alias("campaign_id"),
    )


def _efficiency(rows: DataFrame, keys: list[str]) -> DataFrame:
    sums = rows.groupBy(*keys).agg(
        F.sum("spend").alias("spend"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
        F.sum("conversion_value").alias("conversion_value"),
    )
    return sums.select(
        *keys, "spend", "impressions", "clicks", "conversions", "conversion_value",
        div0("spend", "clicks").alias("cpc"),
        div0("clicks", "impressions").alias("ctr"),
        div0("conversion_value", "spend").alias("roas"),
    )


def ad_efficiency(report_rows: DataFrame, by: str = "ad_id") -> DataFrame:
    """CPC, CTR (a fraction) and ROAS as ratios of sums per platform and ``by``
    (``ad_id``, ``group_id`` or ``campaign_id``)."""
    return _efficiency(report_rows, ["platform", by])


def campaign_spend_daily(report_rows: DataFrame) -> DataFrame:
    """Spend per platform, campaign and day."""
    return report_rows.groupBy("platform", "campaign_id", "date_day").agg(F.sum("spend").alias("spend"))


def meta_action_metrics(current_meta: DataFrame) -> DataFrame:
    """One row per current Meta row and action type found in either JSON list, with the
    count (whole number) and value (number); unknown or non-numeric values are NULL.

    The lists are expanded row by row with array functions, so no shuffle is needed.
    """
    actions = F.from_json("actions", AD_ACTIONS)
    values = F.from_json("action_values", AD_ACTIONS)
    parsed = current_meta.select("ad_id", "date_start", "publisher_platform", actions.alias("a"), values.alias("v"))
    types = F.array_distinct(
        F.concat(
            F.coalesce(F.transform("a", lambda x: x["action_type"]), F.array().cast("array<string>")),
            F.coalesce(F.transform("v", lambda x: x["action_type"]), F.array().cast("array<string>")),
        )
    )
    exploded = parsed.select("*", F.explode(types).alias("action_type"))

    def pick(arr: str) -> Column:
        return F.try_element_at(F.filter(arr, lambda x: x["action_type"] == F.col("action_type")), F.lit(1))["value"]

    return exploded.select(
        "ad_id", "date_start", "publisher_platform", "action_type",
        pick("a").try_cast("bigint").alias("action_count"),
        pick("v").try_cast("double").alias("action_value"),
    )


def ad_targeting_rows(meta_adsets: DataFrame, tiktok_adgroups: DataFrame) -> DataFrame:
    """One row per targeted country (Meta ad sets) or age group (TikTok ad groups) of each
    group's latest version; a group without a usable list keeps one row of NULLs."""
    meta = latest_dimension(meta_adsets).select(
        F.lit("meta").alias("platform"), F.col("id").alias("group_id"),
        F.from_json("targeting", META_TARGETING)["geo_locations"]["countries"].alias("items"),
        F.lit("country").alias("kind"),
    )
    tiktok = latest_dimension(tiktok_adgroups).select(
        F.lit("tiktok").alias("platform"), F.col("id").alias("group_id"),
        F.from_json("targeting", TIKTOK_TARGETING)["age_groups"].alias("items"),
        F.lit("age_group").alias("kind"),
    )
    rows = meta.unionByName(tiktok).select("platform", "group_id", "kind", F.explode_outer("items").alias("value"))
    return rows.select(
        "platform", "group_id", F.when(F.col("value").isNotNull(), F.col("kind")).alias("dimension"), "value"
    )


def insight_surrogate_keys(current_meta: DataFrame) -> DataFrame:
    """MD5 key of each current Meta row's grain (ad, day, platform)."""
    return current_meta.select(
        "ad_id", "date_start", "publisher_platform",
        surrogate_key("ad_id", "date_start", "publisher_platform").alias("insight_key"),
    )


def ad_spend_pacing(report_rows: DataFrame, meta_adsets: DataFrame, tiktok_adgroups: DataFrame) -> DataFrame:
    """Per ad set or ad group and day: spend against the daily budget of the group's latest
    version (Meta budgets are cents as text, TikTok budgets are currency units), and the
    pacing ratio (NULL without a budget)."""
    budgets = latest_dimension(meta_adsets).select(
        F.lit("meta").alias("platform"), F.col("id").alias("group_id"),
        (F.col("daily_budget").try_cast("double") / F.lit(100.0)).alias("daily_budget"),
    ).unionByName(
        latest_dimension(tiktok_adgroups).select(
            F.lit("tiktok").alias("platform"), F.col("id").alias("group_id"), F.col("budget").alias("daily_budget")
        )
    )
    spend = report_rows.groupBy("platform", "group_id", "date_day").agg(F.sum("spend").alias("spend"))
    j = spend.join(budgets, ["platform", "group_id"], "left")
    return j.select(
        "platform", "group_id", "date_day", "spend", "daily_budget",
        F.try_divide(F.col("spend"), F.nullif(F.col("daily_budget"), F.lit(0.0))).alias("pacing"),
    )


def objective_efficiency_monthly(report_rows: DataFrame, meta_campaigns: DataFrame, tiktok_campaigns: DataFrame) -> DataFrame:
    """Per month, network and campaign objective: campaigns, sums, cost per conversion and ROAS.

    An objective is that of the campaign's latest version, whatever its letter case;
    unknown campaigns and blank objectives are NULL.  Reports are summed per month and
    campaign first, so campaigns are looked up once a month, not once a row.
    """
    measures = ["spend", "clicks", "conversions", "conversion_value"]
    monthly = report_rows.groupBy(F.trunc("date_day", "month").alias("month_date"), "platform", "campaign_id").agg(
        *[F.sum(c).alias(c) for c in measures])
    objective = F.nullif(F.upper(F.trim("objective")), F.lit("")).alias("objective")
    known = [latest_dimension(rows).select(F.lit(name).alias("platform"), F.col("id").alias("campaign_id"), objective)
             for name, rows in (("meta", meta_campaigns), ("tiktok", tiktok_campaigns))]
    sums = monthly.join(known[0].unionAll(known[1]), ["platform", "campaign_id"], "left").groupBy("month_date", "platform", "objective").agg(
        F.count("campaign_id").alias("campaigns"), *[F.sum(c).alias(c) for c in measures])
    return sums.select(
        "month_date", "platform", "objective", "campaigns", *measures,
        div0("spend", "conversions").alias("cost_per_conversion"), div0("conversion_value", "spend").alias("roas"))


#: Channels by Meta's publisher platform and by the source tag of an order's landing URL.
META_CHANNELS = {"facebook": "FB Ads", "instagram": "Instagram Ads"}
TAGGED_CHANNELS = {"fb": "FB Ads", "facebook": "FB Ads", "ig": "Instagram Ads", "instagram": "Instagram Ads", "tiktok": "TikTok Ads"}


def _channel(value: Column, names: dict[str, str]) -> Column:
    return F.element_at(F.create_map(*(F.lit(x) for pair in names.items() for x in pair)), F.lower(value))


def channel_returns(current_meta: DataFrame, current_tiktok: DataFrame, staged: DataFrame) -> DataFrame:
    """Per week (from Monday) and ad channel: spend, what the networks claim to have sold, and what tagged orders brought.

    An order belongs to the channel that its ``utm_source`` tag names; orders without such
    a tag are left out.  Report rows of other Meta platforms are ``Other Meta``.  A customer's first order is the
    least by day and order id, so it needs no rank; guests count as one customer.
    """
    claimed = ["date_day", "channel", "spend", F.col("conversions").alias("claimed_orders"), F.col("conversion_value").alias("claimed_sales")]
    meta = meta_report_rows(current_meta).withColumn("channel", F.coalesce(_channel(F.col("publisher_platform"), META_CHANNELS), F.lit("Other Meta")))
    tiktok = current_tiktok.withColumn("date_day", report_day(F.col("stat_time_day"))).withColumn("channel", F.lit("TikTok Ads"))
    sold = staged.select("customer_id", "order_id", F.col("order_date").alias("date_day"), "net_sales",
                         _channel(url_parameter("landing_site", "utm_source"), TAGGED_CHANNELS).alias("channel"))
    firsts = sold.groupBy("customer_id").agg(F.min(F.struct("date_day", "order_id", "channel")).alias("first")).select("first.date_day", "first.channel")
    parts = [
        meta.select(*claimed), tiktok.select(*claimed),
        sold.select("date_day", "channel", F.lit(1).alias("orders"), "net_sales"),
        firsts.withColumn("first_time_orders", F.lit(1)),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where("channel is not null")
    total = lambda name, kind: F.coalesce(F.sum(name).cast(kind), F.lit(0).cast(kind)).alias(name)
    return rows.groupBy(F.to_date(F.date_trunc("week", "date_day")).alias("week_start"), "channel").agg(
        total("spend", "double"), total("claimed_orders", "bigint"), total("claimed_sales", "double"),
        total("orders", "bigint"), total("net_sales", "double"), total("first_time_orders", "bigint"),
    ).withColumns({
        "claimed_roas": div0("claimed_sales", "spend"), "roas": div0("net_sales", "spend"), "nc_cpa": div0("spend", "first_time_orders"),
    })
