"""The streaming jobs: order upserts, daily ad spend and daily cart abandonment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.functions.columns import normalized
from profitlens.operators.versions import latest
from profitlens.plans import carts, marts
from profitlens.plans.staging import report_day
from profitlens.schemas import CART_EVENTS, META_INSIGHTS, SHOP_ORDERS, TIKTOK_REPORTS
from profitlens.session import use_utc
from profitlens.sources import fs
from profitlens.sources.loads import key_range, merge_partitioned
from profitlens.sources.tables import table_path
from profitlens.sources.warehouse import Warehouse
from profitlens.streaming.runner import once_per_batch, run_available

ORDER_STREAM_COLUMNS = [
    "id", "updated_at", "created_at", "financial_status", "total_price", "total_discounts", "customer__id",
    "product_id", "loaded_at",
]


def _read_stream(spark: SparkSession, data_dir: str, name: str, schema, max_files: int = 1000) -> DataFrame:
    """Stream the landed files of table ``name`` in ``data_dir``: ``<name>.parquet`` is either
    a folder that receives files per load or a single file.  A backlog is read ``max_files``
    files at a time."""
    use_utc(spark)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    folder = table_path(data_dir, name)
    if fs.is_dir(spark, folder):
        return reader.option("recursiveFileLookup", "true").parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def orders_stream_merge(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Upsert landed order versions into a bronze table as they arrive; newest version per id wins.

    Each micro-batch rewrites only the id ranges it touches; the new ranges are
    published together by one pointer commit, so readers never see a
    half-applied batch.
    """
    wh = warehouse or Warehouse.for_source(spark, data_dir)
    table = "orders_stream"
    landed = _read_stream(spark, data_dir, "shop_orders", SHOP_ORDERS).select(
        "id", "updated_at", "created_at", "financial_status", "total_price", "total_discounts",
        F.col("customer.id").alias("customer__id"), "product_id", "loaded_at",
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        newest = latest(batch, ["id"], ["updated_at", "loaded_at"])
        parts = merge_partitioned(wh, table, newest, ["id"], ["updated_at", "loaded_at"], key_range("id", 1 << 16))
        wh.commit(parts={table: parts})

    run_available(landed, once_per_batch(wh, table, apply), wh.path("_checkpoints", table), "orders_stream_merge")
    if not wh.exists(table):
        return spark.createDataFrame([], landed.schema)
    return wh.read(table).select(*ORDER_STREAM_COLUMNS)


REPORT_LATENESS = dt.timedelta(days=11)


def _spend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    meta = _read_stream(spark, data_dir, "meta_insights", META_INSIGHTS).select(
        F.lit("meta").alias("network"), "ad_id", F.col("date_start").alias("report_day"),
        "publisher_platform", "spend", "loaded_at",
    )
    tiktok = _read_stream(spark, data_dir, "tiktok_reports", TIKTOK_REPORTS).select(
        F.lit("tiktok").alias("network"), "ad_id", F.col("stat_time_day").alias("report_day"),
        F.lit(None).cast("string").alias("publisher_platform"), "spend", "loaded_at",
    )
    rows = meta.unionByName(tiktok).withColumn(
        "date_day", F.when(F.col("network") == "meta", F.to_date("report_day")).otherwise(report_day(F.col("report_day")))
    )
    deadline = F.to_timestamp(F.date_add("date_day", REPORT_LATENESS.days))
    return rows.where(F.col("loaded_at") < deadline)


def daily_spend_from_grain(grain: DataFrame) -> DataFrame:
    """Daily ad spend mart from current report rows of both networks."""
    meta = grain.where(F.col("network") == "meta").select("date_day", "publisher_platform", "spend")
    tiktok = grain.where(F.col("network") == "tiktok").groupBy("date_day").agg(F.sum("spend").alias("spend"))
    return marts.daily_ad_spend(marts.meta_spend_by_platform(meta), tiktok)


def daily_spend_stream(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Keep daily ad spend current as report loads arrive; restated rows replace earlier ones.

    Rows landing 11 days or more after their report day are ignored.  Each
    micro-batch rewrites only the report weeks it touches in the report-grain
    table and recomputes only the days it touched.
    """
    wh = warehouse or Warehouse.for_source(spark, data_dir)
    grain_table, daily_table = "spend_grain", "daily_spend_stream"
    keys = ["network", "ad_id", "report_day", "publisher_platform"]
    # The report grain is partitioned by report week: a load restates recent days only.
    week = F.floor(F.datediff(F.col("date_day"), F.lit(dt.date(1970, 1, 1))) / 7).cast("bigint")

    def apply(batch: DataFrame, batch_id: int) -> None:
        grain_parts = merge_partitioned(wh, grain_table, latest(batch, keys, ["loaded_at"]), keys, ["loaded_at"], week)
        grain_now = spark.read.option("mergeSchema", "true").parquet(*grain_parts.values())
        touched = batch.select("date_day").distinct()
        fresh = daily_spend_from_grain(grain_now.join(touched, "date_day", "left_semi"))
        if wh.exists(daily_table):
            fresh = wh.read(daily_table).join(touched, "date_day", "left_anti").unionByName(fresh)
        daily_version = wh.stage(fresh, daily_table)
        wh.commit(parts={grain_table: grain_parts}, replace={daily_table: daily_version})

    run_available(_spend_rows(spark, data_dir), once_per_batch(wh, daily_table, apply),
                  wh.path("_checkpoints", daily_table), "daily_spend_stream")
    return wh.read(daily_table)


CART_LATENESS = dt.timedelta(days=3)


def cart_abandon_stream(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Daily cart abandonment kept current from cart events; events arriving more than three
    days after they happened are ignored.

    What counts of a cart is its earliest event and whether it was ever purchased.  Both
    merge: each micro-batch appends its carts with these two columns, and the daily table
    takes the least and the "or" over all rows of a cart.  So a batch doesn't read what
    came before it, and neither a repeated event nor a batch that is applied twice after
    a stop changes the result.
    """
    wh = warehouse or Warehouse.for_source(spark, data_dir)
    carts_table, daily_table = "cart_states_stream", "cart_abandon_stream"
    merged = [F.min("first_event_time").alias("first_event_time"), F.bool_or("purchased").alias("purchased")]
    events = _read_stream(spark, data_dir, "cart_events", CART_EVENTS).where(
        F.col("received_at") <= F.col("event_time") + F.expr(f"INTERVAL {CART_LATENESS.days} DAYS")
    ).select("cart_token", F.col("event_time").alias("first_event_time"), (normalized("event_type") == F.lit("purchase")).alias("purchased"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        wh.commit(append={carts_table: wh.stage(batch.groupBy("cart_token").agg(*merged), carts_table)})
        states = wh.read(carts_table).groupBy("cart_token").agg(*merged).withColumn("cart_day", F.to_date("first_event_time"))
        wh.commit(replace={daily_table: wh.stage(carts.cart_abandon_rate_daily(states), daily_table)})

    run_available(events, once_per_batch(wh, daily_table, apply), wh.path("_checkpoints", daily_table), "cart_abandon_stream")
    return wh.read(daily_table)
