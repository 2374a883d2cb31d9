"""Streams equal the batch jobs over the same rows, also across a stop and restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from profitlens.operators.versions import current_orders, current_meta_rows, current_tiktok_rows
from profitlens.plans import carts, marts, staging
from profitlens.sources.tables import read_table
from profitlens.sources.warehouse import Warehouse
from profitlens.streaming import jobs as streams

from conftest import data_root, rows_match


def _wh(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="profitlens-wh-"))


def _landing_in_two_parts(spark, data_dir: str, name: str, order_col: str) -> tuple[str, str, object]:
    """Copy a table into a landing folder as two files split on ``order_col``; return
    (landing folder, table folder, split value)."""
    src = read_table(spark, data_dir, name)
    values = sorted(r[0] for r in src.select(order_col).distinct().collect())
    cut = values[len(values) // 2]
    landing = tempfile.mkdtemp(prefix="profitlens-landing-")
    folder = f"{landing}/{name}.parquet"
    src.where(F.col(order_col) <= F.lit(cut)).coalesce(1).write.parquet(f"{folder}/part1")
    return landing, folder, (src, cut)


def test_orders_stream_equals_batch_across_restart(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    landing, folder, (src, cut) = _landing_in_two_parts(spark, data_dir, "shop_orders", "loaded_at")
    wh = _wh(spark)
    streams.orders_stream_merge(spark, landing, wh)
    src.where(F.col("loaded_at") > F.lit(cut)).coalesce(1).write.parquet(f"{folder}/part2")
    out = streams.orders_stream_merge(spark, landing, wh)
    again = streams.orders_stream_merge(spark, landing, wh)
    expected = current_orders(src).select("id", "updated_at", "loaded_at")
    for got in (out, again):
        assert got.select("id", "updated_at", "loaded_at").exceptAll(expected).count() == 0
        assert got.count() == expected.count()


def test_daily_spend_stream_equals_batch_on_timely_rows(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    wh = _wh(spark)
    got = streams.daily_spend_stream(spark, data_dir, wh)
    meta = read_table(spark, data_dir, "meta_insights")
    meta = meta.where(F.col("loaded_at") < F.to_timestamp(F.date_add(F.to_date("date_start"), 11)))
    tiktok = read_table(spark, data_dir, "tiktok_reports")
    tiktok = tiktok.where(
        F.col("loaded_at") < F.to_timestamp(F.date_add(staging.report_day(F.col("stat_time_day")), 11))
    )
    expected = marts.daily_ad_spend(
        marts.meta_spend_by_platform(staging.stage_meta_ads(current_meta_rows(meta))),
        staging.stage_tiktok_ads(current_tiktok_rows(tiktok)),
    )
    ok, why = rows_match([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    assert ok, why


def test_cart_stream_equals_batch_on_timely_events_across_restart(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    landing, folder, (src, cut) = _landing_in_two_parts(spark, data_dir, "cart_events", "received_at")
    wh = _wh(spark)
    streams.cart_abandon_stream(spark, landing, wh)
    src.where(F.col("received_at") > F.lit(cut)).coalesce(1).write.parquet(f"{folder}/part2")
    got = streams.cart_abandon_stream(spark, landing, wh)
    timely = src.where(F.col("received_at") <= F.col("event_time") + F.expr("INTERVAL 3 DAYS"))
    expected = carts.cart_abandon_rate_daily(carts.cart_states(timely))
    ok, why = rows_match([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    assert ok, why


def test_daily_spend_stream_ignores_a_replayed_load(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    landing = tempfile.mkdtemp(prefix="profitlens-landing-")
    for name in ("meta_insights", "tiktok_reports"):
        read_table(spark, data_dir, name).coalesce(1).write.parquet(f"{landing}/{name}.parquet/load1")
    wh = _wh(spark)
    first = [tuple(r) for r in streams.daily_spend_stream(spark, landing, wh).collect()]
    # The same loads land a second time under new file names.
    for name in ("meta_insights", "tiktok_reports"):
        read_table(spark, data_dir, name).coalesce(1).write.parquet(f"{landing}/{name}.parquet/load1-again")
    again = [tuple(r) for r in streams.daily_spend_stream(spark, landing, wh).collect()]
    ok, why = rows_match(first, again)
    assert ok, why

