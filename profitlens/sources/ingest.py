"""Ingestion jobs: landed shop and ad records into bronze tables.

The landing area of a source is its folder of landed tables; each job reads
its resources with explicit schemas and runs the matching loader against
the source's warehouse.  Every job fails loudly: any read or write error
propagates, and ledgers and cursors move only after the data is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.plans.staging import report_day
from profitlens.sources import loads
from profitlens.sources.tables import read_landed
from profitlens.sources.warehouse import Warehouse

META_INSIGHT_COLUMNS = [
    "campaign_id", "adset_id", "ad_id", "date_start", "date_stop", "publisher_platform", "impressions", "clicks",
    "spend", "cpc", "ctr", "actions", "action_values", "account_id", "loaded_at",
]
TIKTOK_REPORT_COLUMNS = [
    "ad_id", "stat_time_day", "spend", "impressions", "clicks", "ctr", "conversions", "conversion_value",
    "currency", "loaded_at",
]


# Leading columns of each bronze shop table as published; every other landed
# column follows, flattened, in landed order.
LEADING_COLUMNS = {
    "shop_orders": [
        "id", "created_at", "updated_at", "cancelled_at", "financial_status", "total_price", "total_discounts",
        "total_line_items_price", "total_shipping_price_set__shop_money__amount", "customer__id", "product_id",
        "product_title", "product_quantity", "product_price", "landing_site", "loaded_at",
    ],
    "shop_customers": [
        "id", "email", "first_name", "last_name", "state", "tags", "default_address__city",
        "default_address__country_code", "email_marketing_consent__state",
        "email_marketing_consent__consent_updated_at", "created_at", "updated_at", "loaded_at",
    ],
    "shop_products": [
        "id", "title", "body_html", "vendor", "product_type", "handle", "status", "tags", "price", "created_at",
        "published_at", "updated_at", "loaded_at",
    ],
}


def _leading_first(df: DataFrame, leading: list[str]) -> DataFrame:
    rest = [c for c in df.columns if c not in leading]
    return df.select(*[c for c in leading if c in df.columns], *rest)


def load_shop_resource(
    spark: SparkSession, data_dir: str, resource: loads.MergeResource, warehouse: Warehouse | None = None
) -> DataFrame:
    wh = warehouse or Warehouse.for_source(spark, data_dir)
    bronze = loads.load_merge(read_landed(spark, data_dir, resource.name), wh, resource)
    return _leading_first(bronze, LEADING_COLUMNS.get(resource.name, []))


def shop_orders_load(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Bronze orders: newest version per id, flattened, typed, line items split into a child table."""
    return load_shop_resource(spark, data_dir, loads.SHOP_ORDERS, warehouse)


def shop_customers_load(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Bronze customers: newest version per id, flattened, values kept as landed."""
    return load_shop_resource(spark, data_dir, loads.SHOP_CUSTOMERS, warehouse)


def shop_products_load(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Bronze products: newest version per id, kept exactly as landed."""
    return load_shop_resource(spark, data_dir, loads.SHOP_PRODUCTS, warehouse)


def meta_ads_load(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append each Meta load (ad sets, ads, insights) once; return the bronze insights."""
    wh = warehouse or Warehouse.for_source(spark, data_dir)
    insights = read_landed(spark, data_dir, "meta_insights").withColumn(
        "date_start", F.to_date("date_start")
    ).withColumn("date_stop", F.to_date("date_stop"))
    out = loads.load_append(
        {
            "meta_adsets": read_landed(spark, data_dir, "meta_adsets"),
            "meta_ads": read_landed(spark, data_dir, "meta_ads"),
            "meta_insights": insights,
        },
        wh,
    )
    return out["meta_insights"].select(*META_INSIGHT_COLUMNS)


def tiktok_ads_load(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append each TikTok load (ad groups, ads, reports) once; return the bronze reports.

    Ad ids stay text: 19-digit ids can exceed the 64-bit range.
    """
    wh = warehouse or Warehouse.for_source(spark, data_dir)
    reports = read_landed(spark, data_dir, "tiktok_reports").withColumn(
        "stat_time_day", report_day(F.col("stat_time_day"))
    )
    out = loads.load_append(
        {
            "tiktok_adgroups": read_landed(spark, data_dir, "tiktok_adgroups"),
            "tiktok_ads": read_landed(spark, data_dir, "tiktok_ads"),
            "tiktok_reports": reports,
        },
        wh,
    )
    return out["tiktok_reports"].select(*TIKTOK_REPORT_COLUMNS)


def ad_campaigns_load(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append each campaign load of both networks once; return both bronze tables in one shape."""
    wh = warehouse or Warehouse.for_source(spark, data_dir)
    out = loads.load_append({name: read_landed(spark, data_dir, name) for name in ("meta_campaigns", "tiktok_campaigns")}, wh)
    never = F.lit(None).cast("timestamp")
    tiktok = out["tiktok_campaigns"].withColumns({"start_time": never, "stop_time": never}).withColumnRenamed("advertiser_id", "account_id")
    columns = ["id", "name", "status", "objective", "created_time", "start_time", "stop_time", "updated_time", "account_id", "loaded_at"]
    return out["meta_campaigns"].select(F.lit("meta").alias("platform"), *columns).unionAll(
        tiktok.select(F.lit("tiktok").alias("platform"), *columns))
