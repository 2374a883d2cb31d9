"""Latest version per key.

Landed tables hold every version of a record, sometimes twice.  The current
state of a key is its newest row under an ordering (for example
``updated_at`` then ``loaded_at``).  ``row_number() == 1`` over the key lets
Spark plan a ``WindowGroupLimit`` below the shuffle, so every map task keeps
only one row per key before data moves: a key holding a third of the table
costs one row per task, not a third of the table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order`` (give descending columns for "newest").

    NULL key values form one group, as in ``GROUP BY``.
    """
    order_cols = [F.col(c).desc_nulls_last() if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return df.withColumn("_version_rank", F.row_number().over(w)).where(F.col("_version_rank") == 1).drop(
        "_version_rank"
    )


def deduplicate(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """Keep the first row per ``partition_by`` under ``order_by`` (ascending strings unless
    given as Columns).  Rows containing NULLs are kept."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    w = Window.partitionBy(*partition_by).orderBy(*order_cols)
    return df.withColumn("_dedup_rank", F.row_number().over(w)).where(F.col("_dedup_rank") == 1).drop(
        "_dedup_rank"
    )


def current_orders(orders: DataFrame) -> DataFrame:
    """Current shop orders: per id, greatest ``updated_at``, ties to greatest ``loaded_at``."""
    return latest(orders, ["id"], ["updated_at", "loaded_at"])


def current_customers(customers: DataFrame) -> DataFrame:
    return latest(customers, ["id"], ["updated_at", "loaded_at"])


def current_products(products: DataFrame) -> DataFrame:
    return latest(products, ["id"], ["updated_at", "loaded_at"])


def current_meta_rows(insights: DataFrame) -> DataFrame:
    """Current Meta report rows: per (ad, day, platform), NULL platform as one value, the newest load."""
    return latest(insights, ["ad_id", "date_start", "publisher_platform"], ["loaded_at"])


def current_tiktok_rows(reports: DataFrame) -> DataFrame:
    """Current TikTok report rows: per (ad, day), the newest load."""
    return latest(reports, ["ad_id", "stat_time_day"], ["loaded_at"])


def latest_dimension(dim: DataFrame) -> DataFrame:
    """Latest version of an ad or ad group: its row with the greatest ``loaded_at``."""
    return latest(dim, ["id"], ["loaded_at"])
