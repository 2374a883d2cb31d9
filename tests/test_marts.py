"""The KPI chain on small made-up facts, including the edge cases the landed data may
miss, plus properties that must hold on the real tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from profitlens.plans import jobs, marts, staging
from profitlens.plans.model import ShopModel

from conftest import data_root

D1, D2, D3 = dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2025, 3, 3)


def _staged(spark):
    """Made-up staged orders: a returning customer, a two-product buyer, a guest, a NULL
    net sales (blank discount) and a day with sales only (D3)."""
    rows = [
        (1, 10, D1, "paid", "100.00", "0.00", "60.00", "5.00", 1, "A", 1, 60.0),
        (2, 10, D2, "paid", "50.00", "10.00", "30.00", "5.00", 1, "A", 1, 30.0),
        (3, 11, D2, "refunded", "80.00", "80.00", "70.00", "5.00", 2, "B", 2, 35.0),
        (4, 11, D2, "paid", "20.00", "", "15.00", "5.00", 1, "A", 1, 15.0),
        (5, None, D2, "paid", "40.00", "0.00", "35.00", "5.00", 2, "B", 1, 35.0),
        (6, 12, D3, "paid", "10.00", "0.00", "8.00", "2.00", None, None, 1, 8.0),
    ]
    df = spark.createDataFrame(
        rows,
        "order_id long, customer_id long, order_date date, financial_status string, total_price string, "
        "total_discounts string, total_line_items_price string, ship string, product_id long, "
        "product_title string, product_quantity long, product_price double",
    )
    return df.select(
        F.col("order_id").alias("id"),
        F.struct(F.col("customer_id").alias("id")).alias("customer"),
        F.to_timestamp("order_date").alias("created_at"),
        "financial_status", "total_price", "total_discounts", "total_line_items_price",
        F.struct(F.struct(F.col("ship").alias("amount")).alias("shop_money")).alias("total_shipping_price_set"),
        "product_id", "product_title", "product_quantity", "product_price",
    )


def _spend(spark):
    meta = spark.createDataFrame(
        [("a1", D1, "facebook", 10.0), ("a1", D1, "Instagram", 5.0), ("a2", D1, "messenger", 2.0),
         ("a1", dt.date(2025, 3, 4), "facebook", 4.0)],
        "ad_id string, date_day date, publisher_platform string, spend double",
    )
    tiktok = spark.createDataFrame([(D2, 8.0)], "date_day date, spend double")
    return marts.daily_ad_spend(marts.meta_spend_by_platform(meta), tiktok)


def test_kpi_chain_by_hand(spark):
    staged = staging.stage_orders(_staged(spark))
    ranked = staging.customer_order_rank(staged)
    ranks = {r.order_id: r.customer_order_rank for r in ranked.collect()}
    assert ranks == {1: 1, 2: 2, 3: 1, 4: 2, 5: 1, 6: 1}
    kpis = {r.date_day: r for r in marts.daily_kpis(marts.daily_sales(marts.daily_product_orders(ranked)), _spend(spark)).collect()}
    assert set(kpis) == {D1, D2, D3, dt.date(2025, 3, 4)}  # spend-only day kept, sales-only day kept
    d1 = kpis[D1]
    assert d1.total_net_sales == 100.0 and d1.total_ad_spend == 17.0  # messenger counts in total spend
    assert d1.facebook_spend == 10.0 and d1.instagram_spend == 5.0  # platform case ignored
    assert d1.contribution_margin == pytest.approx(100 - 30 - 5 - 17)
    assert d1.mer_total_paid_ads == pytest.approx(100 / 15)  # messenger not in the MER denominator
    assert d1.nc_cpa == pytest.approx(17.0) and d1.npoas == pytest.approx(48 / 17)
    d2 = kpis[D2]
    # Net sales of order 4 are NULL (blank discount) and drop out of the sums.
    assert d2.total_net_sales == pytest.approx(40 + 0 + 40)
    assert d2.nc_cpa == pytest.approx(8 / 2)  # first orders on D2: order 3 and the guest order 5
    # customers: product 1 has customers {10, 11}, product 2 has {11} -> 3 summed, by design
    assert d2.ltv_cac_ratio == pytest.approx((80 / 4) * (4 / 3) / 4)
    d4 = kpis[dt.date(2025, 3, 4)]
    assert d4.total_net_sales == 0 and d4.nc_cpa == 0 and d4.ltv_cac_ratio == 0 and d4.npoas == pytest.approx(-1.0)
    assert kpis[D3].total_ad_spend == 0 and kpis[D3].mer_facebook == 0


def test_rank_is_independent_of_partitioning(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    m = ShopModel(spark, data_dir)
    a = {r.order_id: r.customer_order_rank for r in m.ranked_orders.collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r.order_id: r.customer_order_rank for r in ShopModel(spark, data_dir).ranked_orders.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_first_orders_sum_to_customers_and_sales_reconcile(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    m = ShopModel(spark, data_dir)
    firsts = m.daily_sales.agg(F.sum("first_time_orders")).first()[0]
    customers = m.staged_orders.select("customer_id").distinct().count()  # guests form one group
    assert firsts == customers
    mart_sales = m.daily_kpis.agg(F.sum("total_net_sales")).first()[0]
    order_sales = m.staged_orders.agg(F.sum("net_sales")).first()[0]
    assert mart_sales == pytest.approx(float(order_sales))


def test_exact_customers_never_exceed_summed_counts(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    m = ShopModel(spark, data_dir)
    j = m.ltv_cac_exact.join(m.daily_sales, "date_day")
    assert j.where(F.col("total_customers_exact") > F.col("total_customers")).count() == 0


def test_gap_filled_calendar_has_every_day(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    out = jobs.daily_kpis_gap_filled(spark, data_dir)
    lo, hi = out.agg(F.min("date_day"), F.max("date_day")).first()
    assert out.count() == (hi - lo).days + 1


def test_kpi_long_has_twelve_rows_per_day(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    assert jobs.daily_kpis_long(spark, data_dir).count() == 12 * jobs.daily_kpis(spark, data_dir).count()


def test_campaign_spend_reconciles_with_daily_spend(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    per_day = jobs.campaign_spend_daily(spark, data_dir).groupBy("date_day").agg(F.sum("spend").alias("s"))
    j = per_day.join(jobs.daily_ad_spend(spark, data_dir), "date_day", "full")
    bad = j.where(F.abs(F.coalesce("s", F.lit(0.0)) - F.coalesce("total_ad_spend", F.lit(0.0))) > 1e-6)
    assert bad.count() == 0


def test_cohort_size_equals_active_customers_at_month_zero(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    cohorts = jobs.first_order_cohorts(spark, data_dir).where("months_since = 0")
    total = cohorts.agg(F.sum("active_customers")).first()[0]
    customers = ShopModel(spark, data_dir).staged_orders.where("customer_id is not null").select("customer_id").distinct().count()
    assert total == customers


def test_plans_have_no_python_udfs_and_prune_columns(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    for name in ("daily_kpis", "daily_health", "meta_action_metrics", "ad_efficiency_by_campaign", "velocity_alerts"):
        plan = getattr(jobs, name)(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    plan = jobs.refund_rate_daily(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "line_items" not in plan  # the wide list column is never read for a daily count


def test_period_reports_on_an_empty_range(spark):
    from profitlens.plans import reports

    health = ShopModel(spark, os.path.join(data_root(), "sf0.001")).daily_health
    empty = (dt.date(1990, 1, 1), dt.date(1990, 1, 2))
    totals = reports.period_totals(health, *empty).first()
    assert totals.total_net_sales is None and totals.total_simulated_orders is None
    assert reports.health_check_latest(health, *empty).count() == 0
    channels = reports.channel_health(reports.period_totals(health, *empty)).collect()
    assert len(channels) == 6 and all(r.cpm == 0 for r in channels)
    funnel = {r.type: r for r in reports.funnel_totals(reports.channel_health(reports.period_totals(health, *empty))).collect()}
    assert funnel["Paid"].spend == 0 and funnel["Organic"].spend is None


def test_golden_day_kpis(spark):
    """One exported day worked through by hand: three products, three platforms."""
    day = dt.date(2026, 1, 5)
    sales = spark.createDataFrame(
        [(day, 5440.73, 2825.0, 490.73, 0.0, 40, 12, 40)],
        "date_day date, total_net_sales double, total_cogs double, total_shipping_cost double, "
        "total_transaction_fee double, total_orders long, first_time_orders long, total_customers long",
    )
    spend = spark.createDataFrame(
        [(day, 675.20, 243.71, 256.05, 175.44)],
        "date_day date, total_ad_spend double, facebook_spend double, instagram_spend double, tiktok_spend double",
    )
    row = marts.daily_kpis(sales, spend).first()
    assert row.contribution_margin == pytest.approx(1449.80)
    assert row.mer_total_paid_ads == pytest.approx(8.057953, rel=1e-6)
    assert row.mer_facebook == pytest.approx(22.324607, rel=1e-6)
    assert row.mer_instagram == pytest.approx(21.248701, rel=1e-6)
    assert row.nc_cpa == pytest.approx(56.266667, rel=1e-6)
    assert row.npoas == pytest.approx(2.147216, rel=1e-6)
    assert row.ltv_cac_ratio == pytest.approx(2.417386, rel=1e-6)


def test_written_sales_give_the_same_health_table(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    plain = ShopModel(spark, data_dir).daily_health
    pinned_model = ShopModel(spark, data_dir, pin="sales")
    pinned = pinned_model.daily_health
    assert "profitlens-pinned" in pinned_model.daily_product_orders.inputFiles()[0]
    assert plain.exceptAll(pinned).count() == 0 and pinned.exceptAll(plain).count() == 0


def test_orders_without_pii_drops_only_personal_columns(spark):
    from profitlens.sources.tables import read_table

    data_dir = os.path.join(data_root(), "sf0.001")
    out = jobs.orders_without_pii(spark, data_dir)
    landed = read_table(spark, data_dir, "shop_orders")
    assert out.columns == [c for c in landed.columns if c not in ("customer", "shipping_address", "note")]
    assert out.count() == landed.select("id").distinct().count()
    assert out.select("id").distinct().count() == out.count()
