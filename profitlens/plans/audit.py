"""Audit of the landed loads: a load that failed halfway can look like a success.

Every landed table gets one row per day, also for days on which nothing arrived, with
the rows that landed, how many keys were new, and whether that is unusually little.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What identifies a record of each landed table.
LANDED_KEYS = {
    "shop_orders": ["id"], "shop_customers": ["id"], "shop_products": ["id"],
    "meta_campaigns": ["id"], "meta_adsets": ["id"], "meta_ads": ["id"],
    "meta_insights": ["ad_id", "date_start", "publisher_platform"],
    "tiktok_campaigns": ["id"], "tiktok_adgroups": ["id"], "tiktok_ads": ["id"],
    "tiktok_reports": ["ad_id", "stat_time_day"],
}


def _landed(name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows, new keys and known keys of one table for each day on which something landed.

    A key is reduced to its distinct days where its rows lie, so one that landed
    millions of times moves no more data than its days.
    """
    day = F.to_date("loaded_at").alias("load_date")
    counted = rows.groupBy(day).agg(F.count(F.lit(1)).alias("landed_rows"))
    days = rows.groupBy(*keys).agg(F.collect_set(F.to_date("loaded_at")).alias("days"))
    landings = days.select(F.explode("days").alias("load_date"), F.array_min("days").alias("first"))
    is_new = F.col("load_date") == F.col("first")
    known = landings.groupBy("load_date").agg(F.count_if(is_new).alias("new_keys"), F.count_if(~is_new).alias("known_keys"))
    return counted.join(known, "load_date").select(F.lit(name).alias("table_name"), "load_date", "landed_rows", "new_keys", "known_keys")


def load_audit(tables: Mapping[str, tuple[DataFrame, Sequence[str]]], usual_days: int = 28, least_share: float = 0.5) -> DataFrame:
    """One row per table and day, from the table's first load to the latest load of any table.

    ``tables`` maps names to rows (with ``loaded_at``) and key columns; NULL counts as a
    key value.  ``usual_rows`` is the median over up to ``usual_days`` days before, days
    without a load included; a day with less than ``least_share`` of it is ``too_small``.
    A table without rows has no row here.
    """
    landed = reduce(DataFrame.unionAll, (_landed(name, rows, keys) for name, (rows, keys) in tables.items()))
    # from here on there is a row for each table and day
    table = Window.partitionBy("table_name").orderBy("load_date")
    until = F.coalesce(F.date_sub(F.lead("load_date").over(table), 1), F.max("load_date").over(Window.partitionBy()))
    spans = landed.withColumn("until", until).withColumn("day", F.explode(F.sequence("load_date", "until")))
    counts = ("landed_rows", "new_keys", "known_keys")
    arrived = F.col("day") == F.col("load_date")
    daily = spans.select("table_name", F.col("day").alias("load_date"), *(F.when(arrived, F.col(c)).otherwise(F.lit(0)).alias(c) for c in counts))
    usual = F.percentile("landed_rows", F.lit(0.5)).over(table.rowsBetween(-usual_days, -1))
    return daily.withColumn("usual_rows", usual).withColumn(
        "too_small", F.coalesce(F.col("landed_rows") < F.col("usual_rows") * least_share, F.lit(False)))
