"""The daily run: load all sources, rebuild staged tables and marts, check them,
export them and publish them together.

Nothing becomes visible until every step succeeded: marts are written to new
folders, checked and exported from those folders, and only then published
(one pointer file per table).  Any failing step raises, leaving the tables of the last
successful run readable and unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.assumptions import DEFAULTS, Assumptions
from profitlens.operators import quality, versions
from profitlens.plans import checks, marts, staging
from profitlens.sources import export, ingest
from profitlens.sources.warehouse import Warehouse

MART_TABLES = ("daily_product_orders", "daily_ad_spend", "daily_kpis")


def is_blocking(check_name: str) -> bool:
    """Checks that stop the run: the keys and rows of the marts, the business rule, and the
    keys of the staged tables.  Negative amounts are real (refunds can exceed a day's sales,
    ad networks give credits) and only reported.  Findings about raw data (guest orders without a customer,
    over-discounted orders, unexpected ad platforms) are reported but do not block."""
    if check_name == "assert_contribution_margin_logic":
        return True
    if check_name.startswith("not_negative_"):
        return False
    if any(f"_{t}_" in check_name for t in MART_TABLES):
        return True
    return check_name.startswith("unique_") or check_name.endswith(("_order_id", "_order_date", "_date_day"))


def breaks_keys(check_name: str) -> bool:
    """Checks that keep a single mart from being published: a missing or repeated day.

    A day of ad credits without sales has a margin above its sales.  It is real, so it is reported and stays.
    """
    return check_name.startswith(("unique_", "not_null_"))


def build_marts(orders: DataFrame, insights: DataFrame, reports: DataFrame, a: Assumptions = DEFAULTS) -> dict[str, DataFrame]:
    """Staged tables and marts from bronze orders (current, flattened) and appended ad reports."""
    staged = staging.stage_orders(orders, a.cogs_rate, extra=("total_price",))
    staged_meta = staging.stage_meta_ads(versions.current_meta_rows(insights))
    staged_tiktok = staging.stage_tiktok_ads(versions.current_tiktok_rows(reports))
    product_orders = marts.daily_product_orders(staged, a.cogs_rate)
    sales = marts.daily_sales(product_orders)
    spend = marts.daily_ad_spend(marts.meta_spend_by_platform(staged_meta), staged_tiktok)
    return {
        "staged_orders": staging.staged_orders_output(staged),
        "staged_meta_ads": staged_meta,
        "staged_tiktok_ads": staged_tiktok,
        "daily_product_orders": marts.as_output(product_orders, marts.DAILY_PRODUCT_COLUMNS),
        "daily_ad_spend": spend,
        "daily_kpis": marts.daily_kpis(sales, spend),
    }


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    blocking: Callable[[str], bool] = is_blocking,
    a: Assumptions = DEFAULTS,
) -> DataFrame:
    """Run the whole daily refresh and return the published KPI rows, newest day first."""
    wh = warehouse or Warehouse.for_source(spark, data_dir)
    orders = ingest.shop_orders_load(spark, data_dir, wh)
    ingest.shop_customers_load(spark, data_dir, wh)
    ingest.shop_products_load(spark, data_dir, wh)
    insights = ingest.meta_ads_load(spark, data_dir, wh)
    reports = ingest.tiktok_ads_load(spark, data_dir, wh)

    staged_folders = {name: wh.stage(df, name) for name, df in build_marts(orders, insights, reports, a).items()}
    written = {name: spark.read.parquet(folder) for name, folder in staged_folders.items()}

    report = checks.kpi_quality_suite(written)
    report_folder = wh.stage(report, "kpi_quality_report")
    quality.enforce(spark.read.parquet(report_folder).collect(), blocking)

    export.export_csv(spark, {name: written[name] for name in MART_TABLES}, wh.path("exports"))
    wh.commit(replace={**staged_folders, "kpi_quality_report": report_folder})
    return wh.read("daily_kpis").orderBy(F.col("date_day").desc())


def publish_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    df: DataFrame,
    check: bool = False,
    blocking: Callable[[str], bool] = is_blocking,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write ``df`` as the new version of table ``name``, replacing the previous one in full.

    With ``check``, the suite's checks on that table run against the written
    folder first and their report is published with it; a blocking failure
    raises and leaves the previous version in place.
    """
    wh = warehouse or Warehouse.for_source(spark, data_dir)
    folder = wh.stage(df, name)
    written = spark.read.parquet(folder)
    replace = {name: folder}
    if check:
        own = [c for c in checks.kpi_suite_checks() if c.table == name]
        report_folder = wh.stage(quality.quality_report({name: written}, own), f"{name}_checks")
        quality.enforce(spark.read.parquet(report_folder).collect(), blocking)
        replace[f"{name}_checks"] = report_folder
    wh.commit(replace=replace)
    return written


def marts_csv_export(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Export the three marts built from ``data_dir`` as CSV files with a header row."""
    from profitlens.plans.model import ShopModel

    wh = warehouse or Warehouse.for_source(spark, data_dir)
    m = ShopModel(spark, data_dir)
    tables = {
        "daily_product_orders": marts.as_output(m.daily_product_orders, marts.DAILY_PRODUCT_COLUMNS),
        "daily_ad_spend": m.daily_ad_spend,
        "daily_kpis": m.daily_kpis,
    }
    return export.export_csv(spark, tables, wh.path("exports"))
