"""Plan shapes that keep the jobs scalable: no single-partition exchange over fact rows,
partial limits below the shuffle, hash aggregation for stock resolution, pruned scans."""

from __future__ import annotations

import os

from profitlens.plans import jobs
from profitlens.plans.model import ShopModel

from conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sf(name: str = "sf0.001") -> str:
    return os.path.join(data_root(), name)


def test_marts_read_the_orders_once_and_need_no_rank(spark):
    model = ShopModel(spark, _sf())
    plan = _plan(model.daily_kpis)
    assert plan.count("shop_orders.parquet") == 1 and "row_number() windowspecdefinition(customer_id" not in plan
    plan = _plan(ShopModel(spark, _sf(), pin="sales").daily_health)
    assert "shop_orders.parquet" not in plan and "staged-orders" not in plan  # only the written daily sales


def test_global_sequence_check_uses_range_partitions(spark):
    plan = _plan(jobs.order_number_gaps(spark, _sf()))
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_current_versions_are_cut_before_the_shuffle(spark):
    plan = _plan(jobs.staged_meta_ads(spark, _sf()))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_stock_overlaps_resolve_with_a_hash_aggregate(spark):
    plan = _plan(ShopModel(spark, _sf()).velocity_alerts)
    assert "max_by" in plan
    assert "SortAggregate" not in plan


def test_scans_read_only_the_columns_they_need(spark):
    plan = _plan(jobs.cart_abandon_rate_daily(spark, _sf()))
    assert "page_url" not in plan and "properties" not in plan
    plan = _plan(jobs.staged_tiktok_ads(spark, _sf()))
    assert "ReadSchema: struct<ad_id:string,stat_time_day:string,spend:double,loaded_at:timestamp>" in plan
