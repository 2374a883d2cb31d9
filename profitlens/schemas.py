"""Explicit schemas of the landed tables.

Reading with a fixed schema keeps scans stable when a landed file gains or
loses a column, and lets Parquet prune everything a job does not select.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, T, B = StringType(), LongType(), DoubleType(), TimestampType(), BooleanType()

MONEY_AMOUNT = _struct(("amount", S), ("currency_code", S))

LINE_ITEM = _struct(
    ("id", L), ("product_id", L), ("sku", S), ("title", S), ("quantity", L), ("price", S)
)

SHOP_ORDERS = _struct(
    ("id", L),
    ("admin_graphql_api_id", S),
    ("name", S),
    ("number", L),
    ("order_number", L),
    ("created_at", T),
    ("processed_at", T),
    ("updated_at", T),
    ("cancelled_at", T),
    ("currency", S),
    ("financial_status", S),
    ("fulfillment_status", S),
    ("source_name", S),
    ("total_price", S),
    ("subtotal_price", S),
    ("total_line_items_price", S),
    ("total_discounts", S),
    ("total_tax", S),
    ("total_shipping_price_set", _struct(("shop_money", MONEY_AMOUNT), ("presentment_money", MONEY_AMOUNT))),
    (
        "customer",
        _struct(
            ("id", L), ("email", S), ("first_name", S), ("last_name", S),
            ("state", S), ("created_at", T), ("tags", S),
        ),
    ),
    (
        "shipping_address",
        _struct(
            ("address1", S), ("city", S), ("province_code", S), ("country_code", S),
            ("zip", S), ("latitude", D), ("longitude", D),
        ),
    ),
    ("line_items", ArrayType(LINE_ITEM, True)),
    ("product_id", L),
    ("product_title", S),
    ("product_quantity", L),
    ("product_price", D),
    ("location_id", L),
    ("landing_site", S),
    ("referring_site", S),
    ("tags", S),
    ("note", S),
    ("loaded_at", T),
)

SHOP_CUSTOMERS = _struct(
    ("id", L),
    ("email", S),
    ("first_name", S),
    ("last_name", S),
    ("phone", S),
    ("state", S),
    ("verified_email", B),
    ("orders_count", L),
    ("total_spent", S),
    ("tags", S),
    ("note", S),
    ("email_marketing_consent", _struct(("state", S), ("opt_in_level", S), ("consent_updated_at", T))),
    (
        "default_address",
        _struct(
            ("address1", S), ("address2", S), ("city", S), ("province_code", S),
            ("country_code", S), ("zip", S),
        ),
    ),
    ("created_at", T),
    ("updated_at", T),
    ("loaded_at", T),
)

SHOP_PRODUCTS = _struct(
    ("id", L), ("title", S), ("body_html", S), ("vendor", S), ("product_type", S),
    ("handle", S), ("status", S), ("tags", S), ("price", S), ("created_at", T),
    ("published_at", T), ("updated_at", T), ("loaded_at", T),
)

CART_EVENTS = _struct(
    ("event_id", L), ("cart_token", S), ("customer_id", L), ("event_type", S),
    ("event_time", T), ("received_at", T), ("product_id", L), ("quantity", L),
    ("order_id", L), ("page_url", S), ("properties", S),
)

META_ADSETS = _struct(
    ("id", S), ("name", S), ("status", S), ("campaign_id", S), ("daily_budget", S),
    ("created_time", T), ("start_time", T), ("end_time", T), ("updated_time", T),
    ("targeting", S), ("loaded_at", T),
)

META_ADS = _struct(
    ("id", S), ("name", S), ("status", S), ("adset_id", S), ("campaign_id", S),
    ("created_time", T), ("updated_time", T), ("loaded_at", T),
)

META_INSIGHTS = _struct(
    ("campaign_id", S), ("adset_id", S), ("ad_id", S), ("date_start", S), ("date_stop", S),
    ("publisher_platform", S), ("impressions", L), ("clicks", L), ("spend", D), ("cpc", D),
    ("ctr", D), ("actions", S), ("action_values", S), ("account_id", S), ("loaded_at", T),
)

TIKTOK_ADGROUPS = _struct(
    ("id", S), ("name", S), ("campaign_id", S), ("status", S), ("budget", D),
    ("created_time", T), ("updated_time", T), ("advertiser_id", S), ("targeting", S),
    ("loaded_at", T),
)

TIKTOK_ADS = _struct(
    ("id", S), ("name", S), ("adgroup_id", S), ("campaign_id", S), ("status", S),
    ("created_time", T), ("updated_time", T), ("advertiser_id", S), ("loaded_at", T),
)

TIKTOK_REPORTS = _struct(
    ("ad_id", S), ("stat_time_day", S), ("spend", D), ("impressions", L), ("clicks", L),
    ("ctr", D), ("conversions", L), ("conversion_value", D), ("currency", S), ("loaded_at", T),
)

INVENTORY_LEVELS = _struct(
    ("level_id", L), ("product_id", L), ("location_id", L), ("location_name", S),
    ("location_latitude", D), ("location_longitude", D), ("available", L),
    ("valid_from", T), ("valid_to", T),
)

META_CAMPAIGNS = _struct(
    ("id", S), ("name", S), ("status", S), ("objective", S), ("created_time", T), ("start_time", T),
    ("stop_time", T), ("updated_time", T), ("account_id", S), ("loaded_at", T),
)

TIKTOK_CAMPAIGNS = _struct(
    ("id", S), ("name", S), ("status", S), ("objective", S), ("created_time", T), ("updated_time", T),
    ("advertiser_id", S), ("loaded_at", T),
)

PRODUCT_COSTS = _struct(
    ("cost_id", L), ("product_id", L), ("unit_cost", S), ("currency", S), ("valid_from", T), ("valid_to", T),
)

RAW_TABLES: dict[str, StructType] = {
    "shop_orders": SHOP_ORDERS,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_products": SHOP_PRODUCTS,
    "cart_events": CART_EVENTS,
    "meta_adsets": META_ADSETS,
    "meta_ads": META_ADS,
    "meta_insights": META_INSIGHTS,
    "tiktok_adgroups": TIKTOK_ADGROUPS,
    "tiktok_ads": TIKTOK_ADS,
    "tiktok_reports": TIKTOK_REPORTS,
    "inventory_levels": INVENTORY_LEVELS,
    "meta_campaigns": META_CAMPAIGNS,
    "tiktok_campaigns": TIKTOK_CAMPAIGNS,
    "product_costs": PRODUCT_COSTS,
}

# JSON payloads kept as text in the ad tables.
AD_ACTIONS = ArrayType(_struct(("action_type", S), ("value", S)), True)
META_TARGETING = _struct(("geo_locations", _struct(("countries", ArrayType(S, True)))))
TIKTOK_TARGETING = _struct(("age_groups", ArrayType(S, True)))
