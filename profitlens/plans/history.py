"""Past states: what the tables said at some time, and when each order was in which state."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profitlens.assumptions import DEFAULTS, Assumptions
from profitlens.functions.columns import MONEY, money
from profitlens.operators.periods import versions_to_periods
from profitlens.operators.versions import latest
from profitlens.plans import marts, staging
from profitlens.session import pinned
from profitlens.sources import loads
from profitlens.sources.warehouse import Warehouse

HISTORY = "order_history"
HISTORY_COLUMNS = ["order_id", "valid_from", "valid_to", "financial_status", "fulfillment_status", "net_sales"]


def known_and_now(rows: DataFrame, key: Sequence[str], order: Sequence[str], cutoff: dt.datetime) -> DataFrame:
    """The current row of each key as of ``cutoff`` and as of now, marked ``was_known`` and ``is_now`` (often both).

    One pass finds both: of the rows landed before the cut-off and of those after it the
    newest one stays, and of these two at most the newer one is the state of today.
    """
    two = latest(rows.withColumn("was_known", F.col("loaded_at") < F.lit(cutoff)), [*key, "was_known"], order)
    newest = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return two.withColumn("is_now", F.row_number().over(newest) == 1).where("was_known or is_now")


def kpi_states(
    orders: DataFrame, insights: DataFrame, reports: DataFrame, cutoff: dt.datetime, a: Assumptions = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """The KPI mart as it was known at ``cutoff`` and as it is now, from one pass over each landed table."""
    flags = ("was_known", "is_now")
    both = {
        "orders": staging.stage_orders(known_and_now(orders, ["id"], ["updated_at", "loaded_at"], cutoff), a.cogs_rate, extra=flags),
        "meta": known_and_now(insights, ["ad_id", "date_start", "publisher_platform"], ["loaded_at"], cutoff).select(
            "ad_id", "date_start", "publisher_platform", "spend", *flags),
        "tiktok": known_and_now(reports, ["ad_id", "stat_time_day"], ["loaded_at"], cutoff).select("stat_time_day", "spend", *flags),
    }
    both = {name: pinned(rows, f"{name}-then-and-now") for name, rows in both.items()}

    def kpis(flag: str) -> DataFrame:
        sales = marts.daily_sales(marts.daily_product_orders(both["orders"].where(flag), a.cogs_rate))
        meta = marts.meta_spend_by_platform(staging.stage_meta_ads(both["meta"].where(flag)))
        return marts.daily_kpis(sales, marts.daily_ad_spend(meta, staging.stage_tiktok_ads(both["tiktok"].where(flag))))

    return kpis("was_known"), kpis("is_now")


def restated_days(known: DataFrame, now: DataFrame, least: float = 0.005) -> DataFrame:
    """KPI days of ``known`` whose net sales or ad spend have moved by ``least`` or more; a day missing now counts as 0."""
    old, new = (
        kpis.select("date_day", F.col("total_net_sales").alias(f"net_sales_{state}"), F.col("total_ad_spend").alias(f"ad_spend_{state}"),
                    F.col("contribution_margin").alias(f"margin_{state}"))
        for kpis, state in ((known, "known"), (now, "now")))
    zero = F.lit(0.0)
    both = old.join(new, "date_day", "left").withColumns({f"{c}_now": F.coalesce(f"{c}_now", zero) for c in ("net_sales", "ad_spend", "margin")})
    moved = lambda name: F.abs(F.col(f"{name}_now") - F.col(f"{name}_known")) >= least
    return both.where(moved("net_sales") | moved("ad_spend")).select(
        "date_day", "net_sales_known", "net_sales_now", "ad_spend_known", "ad_spend_now",
        (F.col("margin_now") - F.col("margin_known")).alias("margin_change"))


def order_versions(orders: DataFrame) -> DataFrame:
    """One slim row per order and ``updated_at``; of rows that share both, the one landed last counts."""
    slim = orders.select(
        F.col("id").alias("order_id"), F.col("updated_at").alias("valid_from"), "financial_status", "fulfillment_status",
        (money("total_price") - money("total_discounts")).cast(MONEY).alias("net_sales"), "loaded_at")
    return latest(slim, ["order_id", "valid_from"], ["loaded_at"])


def load_order_history(spark: SparkSession, landed: DataFrame, wh: Warehouse) -> DataFrame:
    """Bring the history of order states up to date with the landed loads that it doesn't hold yet, and return it.

    New versions are merged into the id ranges they belong to, and the periods of these
    ranges are drawn anew: a version that lands late takes its place in time, and its
    neighbours' periods end and begin there.  The ranges and the list of loads are
    published after all are written, so a run that stops half-way is simply repeated.
    """
    ledger = f"_loads_{HISTORY}"
    fresh = loads.new_loads(landed, wh.read(ledger) if wh.exists(ledger) else None)
    if not wh.exists(HISTORY) or not fresh.isEmpty():
        parts = loads.merge_partitioned(
            wh, HISTORY, order_versions(fresh), ["order_id", "valid_from"], ["loaded_at"], loads.key_range("order_id", loads.SHOP_ORDERS.part_width),
            finish=lambda rows: versions_to_periods(rows, ["order_id"], "valid_from"))
        done = wh.stage(loads.load_sizes(fresh), ledger)
        wh.commit(parts={HISTORY: parts})
        wh.commit(append={ledger: done})
    held = wh.read(HISTORY) if wh.exists(HISTORY) else versions_to_periods(order_versions(landed.limit(0)), ["order_id"], "valid_from")
    return held.select(*HISTORY_COLUMNS).withColumn("net_sales", F.col("net_sales").cast("double"))
