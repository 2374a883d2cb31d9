"""Measured costs, product pairs, past states and forecasts on small made-up tables, worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from profitlens.operators import ordering, periods
from profitlens.plans import baskets, costs, forecast, history, marts, reports, staging, stock
from profitlens.sources.tables import read_table
from profitlens.sources.warehouse import Warehouse

from conftest import data_root

UTC = dt.timezone.utc


def day(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, 1, hour, tzinfo=UTC) + dt.timedelta(days=n)


def test_disjoint_periods_hold_what_a_look_at_each_day_finds(spark):
    rng = random.Random(1)
    rows = []
    for i in range(150):
        start = rng.randint(0, 40)
        rows.append((rng.choice("ab"), i, start, rng.choice([None, start, start + rng.randint(0, 12)]), rng.randint(1, 99)))
    cut = periods.disjoint(spark.createDataFrame(rows, "k string, id int, first int, after int, v int"), ["k"], "first", "after", "v", ["id"]).collect()
    for key in "ab":
        for at in range(60):
            valid = [r for r in rows if r[0] == key and r[2] <= at and (r[3] is None or r[3] > at)]
            expected = [max(valid, key=lambda r: (r[2], r[1]))[4]] if valid else []
            assert [r.v for r in cut if r.k == key and r.first <= at and (r.after is None or r.after > at)] == expected


def test_items_cost_what_was_valid_when_they_were_ordered(spark):
    """Overlapping, expired, blank and missing costs, at and beside the edges of their periods."""
    cost_rows = [
        (1, 7, "4.00", day(0), None), (2, 7, "5.00", day(10), day(20)), (3, 7, "9.00", day(10), day(12)), (4, 7, "", day(15), None),
        (5, 8, "1.00", day(0), day(5)), (6, 8, "2.00", day(6), day(6)),
    ]
    product_costs = spark.createDataFrame(cost_rows, "cost_id long, product_id long, unit_cost string, valid_from timestamp, valid_to timestamp")
    item = "array<struct<product_id: long, quantity: long, price: string>>"
    orders = [
        (day(9, 23), [(7, 2, "10.00")]), (day(10), [(7, 1, "10.00")]), (day(12), [(7, 1, "10.00")]), (day(20), [(7, 1, "10.00"), (7, 3, "10.00")]),
        (day(4, 23), [(8, 1, "6.00")]), (day(5), [(8, 1, "6.00")]), (day(6), [(8, 1, "6.00"), (None, 1, "3.00"), (8, None, "6.00"), (8, 1, "x")]),
        (day(7), []), (day(8), None),
    ]
    got = costs.daily_item_costs(spark.createDataFrame(orders, f"created_at timestamp, line_items {item}"), product_costs).collect()
    assert {(r.date_day - day(0).date()).days: (r.cogs, r.assumed_cogs) for r in got} == {
        9: (8.0, None), 10: (9.0, None), 12: (5.0, None), 20: (16.0, None), 4: (1.0, None), 5: (3.0, 3.0), 6: (4.5, 4.5)}


@pytest.mark.parametrize("chunk", [2, 100])
def test_product_pairs(spark, chunk):
    rng = random.Random(2)
    orders = [[rng.choice([None, *range(12)]) for _ in range(rng.randint(0, 9))] for _ in range(80)]
    held = [sorted({p for p in order if p is not None}) for order in orders]
    together, alone = Counter(x for h in held for x in combinations(h, 2)), Counter(p for h in held for p in h)
    df = spark.createDataFrame([([(p,) for p in order],) for order in orders] + [(None,)], "line_items array<struct<product_id: long>>")
    got = baskets.product_pairs(df, chunk).collect()
    assert {(r.product_a, r.product_b): r.orders_together for r in got} == together and len(got) == len(together)
    for r in got:
        assert (r.orders_a, r.orders_b) == (alone[r.product_a], alone[r.product_b])
        assert r.lift == pytest.approx(r.orders_together * sum(map(bool, held)) / (r.orders_a * r.orders_b))


def test_pairs_of_a_large_order_are_spread(spark):
    order = spark.createDataFrame([(list(range(1500)),)], "products array<long>")
    pairs = baskets._pairs(order, 100).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in pairs) == 1500 * 1499 // 2
    assert len(pairs) > 1 and max(r["count"] for r in pairs) < 0.5 * 1500 * 1499 // 2


def test_history_after_any_order_of_loads(spark):
    """Landed in three parts, in any order, with a run that finds nothing new, the history equals one built at once."""
    orders = read_table(spark, os.path.join(data_root(), "sf0.001"), "shop_orders")
    at_once = history.load_order_history(spark, orders, Warehouse(spark, tempfile.mkdtemp())).collect()
    wh = Warehouse(spark, tempfile.mkdtemp())
    part = F.pmod(F.xxhash64("loaded_at"), F.lit(3))
    for parts in ([2], [0, 2], [0, 2], [0, 1, 2]):
        stepwise = history.load_order_history(spark, orders.where(part.isin(parts)), wh)
    assert sorted(map(str, stepwise.collect())) == sorted(map(str, at_once)) and at_once
    by_order = {}
    for r in sorted(at_once, key=lambda r: (r.order_id, r.valid_from)):
        by_order.setdefault(r.order_id, []).append(r)
    for versions in by_order.values():
        assert [r.valid_to for r in versions] == [r.valid_from for r in versions[1:]] + [None]
    assert len(by_order) == orders.select("id").distinct().count()


def test_states_then_and_now(spark):
    """Key 1 changes after the cut-off, 2 lands again unchanged, 3 gets a stale version late, 4 is new."""
    rows = [(1, 1, 1, "a"), (1, 5, 9, "b"), (2, 1, 1, "a"), (2, 1, 9, "a"), (3, 4, 4, "b"), (3, 2, 9, "a"), (4, 8, 9, "c")]
    df = spark.createDataFrame([(k, u, day(l), v) for k, u, l, v in rows], "k int, updated int, loaded_at timestamp, v string")
    got = history.known_and_now(df, ["k"], ["updated", "loaded_at"], day(5)).collect()
    assert {r.k: r.v for r in got if r.was_known} == {1: "a", 2: "a", 3: "b"}
    assert {r.k: r.v for r in got if r.is_now} == {1: "b", 2: "a", 3: "b", 4: "c"}
    assert sum(r.was_known for r in got) == 3 and sum(r.is_now for r in got) == 4


def test_nothing_is_restated_after_the_last_load(spark):
    source = [read_table(spark, os.path.join(data_root(), "sf0.001"), t) for t in ("shop_orders", "meta_insights", "tiktok_reports")]
    assert history.restated_days(*history.kpi_states(*source, dt.datetime(2030, 1, 1, tzinfo=UTC))).count() == 0


def test_forecast_beats_a_fixed_factor_on_months_it_has_not_seen(spark):
    orders = read_table(spark, os.path.join(data_root(), "sf0.1"), "shop_orders")
    from profitlens.operators.versions import current_orders
    staged = staging.stage_orders(current_orders(orders)).cache()
    as_of, days = dt.date(2025, 7, 1), 180
    actual = staged.where(F.col("order_date").between(as_of, as_of + dt.timedelta(days=days - 1))).groupBy("customer_id").agg(
        F.sum("net_sales").cast("double").alias("actual"))
    rows = forecast.forecast_sales(staged, days, as_of).join(actual, "customer_id", "left").fillna(0.0, ["actual"]).collect()
    factor = lambda r: 2.5 * r.net_sales / r.n_orders
    error = lambda guess: sum(abs(guess(r) - r.actual) for r in rows)
    total = sum(r.actual for r in rows)
    assert len(rows) > 3000
    assert error(lambda r: r.expected_net_sales) < 0.7 * error(factor)
    assert abs(sum(r.expected_net_sales for r in rows) - total) < 0.5 * abs(sum(map(factor, rows)) - total)


def test_rank_splits_a_hot_group(spark):
    """80% of all orders belong to one customer; no range holds them all, and each row gets its place."""
    rows = [(None if i % 5 == 1 else 7 if i % 5 else i, i * 7919 % 3001) for i in range(3000)]
    df = spark.createDataFrame(rows, "customer long, n long").withColumn("text", F.lit("x"))
    ranked = ordering.with_rank(df, ["customer"], ["n"])
    places = {}
    for customer, n in rows:
        places.setdefault(customer, []).append(n)
    expected = {(c, n): i for c, ns in places.items() for i, n in enumerate(sorted(ns), 1)}
    assert {(r.customer, r.n): r["rank"] for r in ranked.collect()} == expected
    ranges = df.repartitionByRange(8, "customer", "n").groupBy(F.spark_partition_id(), "customer").count()
    assert ranges.agg(F.max("count")).first()[0] < 1200 and ranked.columns == ["customer", "n", "text", "rank"]


def test_alerts_follow_changes(spark):
    """Against a look at every day: stock at two locations with overlaps, gaps and open ends, and sales that fade out."""
    rng = random.Random(3)
    stocked = [(i, rng.randint(1, 4), rng.randint(1, 2), rng.randint(-3, 40), day(a := rng.randint(-5, 50), rng.randint(0, 23)),
                rng.choice([None, day(a + rng.randint(0, 20), 23)])) for i in range(40)]
    sales = {(rng.randint(1, 4), rng.randint(0, 60)): rng.randint(1, 30) for _ in range(25)} | {(9, 0): 1, (9, 60): 1}
    inventory = spark.createDataFrame(stocked, "level_id int, product_id long, location_id long, available long, valid_from timestamp, valid_to timestamp")
    daily = spark.createDataFrame([(p, day(d).date(), n) for (p, d), n in sales.items()], "product_id long, date_day date, units_sold long")
    got = {(r.date_day - day(0).date()).days: (r.high_velocity_alerts, r.low_velocity_alerts) for r in stock.velocity_alerts(daily, inventory).collect()}
    expected = {}
    for d in range(61):
        end, high, low = day(d + 1) - dt.timedelta(microseconds=1), 0, 0
        for product in range(1, 5):
            held = {}
            for level, p, location, n, start, stop in stocked:
                if p == product and start <= end and (stop is None or stop > end):
                    held[location] = max(held.get(location, ()), (start, level, n))
            left = sum(x[2] for x in held.values())
            sold = sum(n for (p, s), n in sales.items() if p == product and d - 29 <= s <= d)
            high += left > 0 and sold > 0 and left / (sold / 30) <= 7
            low += left > 0 and sold == 0
        expected[d] = (high, low)
    assert got == expected and any(h for h, _ in expected.values())


def test_ranks_in_either_direction(spark):
    rows = [(1, 5.0), (2, 5.0000001), (3, None), (4, -1.0), (5, None), (6, 0.0)]
    profits = spark.createDataFrame(rows, "product_id long, profit double")
    cover = spark.createDataFrame(rows, "product_id long, days_left double")
    got = {(r.measure, r.product_id): (r.at_risk, r.position) for r in reports.product_risk_rankings(profits, cover, "desc", "asc").collect()}
    assert [got["profit", i] for i in range(1, 7)] == [(False, 1), (False, 1), (False, 5), (True, 4), (False, 5), (True, 3)]
    assert [got["days_left", i] for i in range(1, 7)] == [(True, 3), (False, 3), (False, 5), (True, 1), (False, 5), (True, 2)]


def test_a_day_of_ad_credits_stays(spark):
    """Net credits without sales give a positive margin; the mart is published with that day."""
    from profitlens.plans import refresh

    credits = spark.createDataFrame([(dt.date(2025, 1, 1), -5.0, -5.0, 0.0, 0.0)], "date_day date, total_ad_spend double, facebook_spend double, instagram_spend double, tiktok_spend double")
    none = spark.createDataFrame([], "date_day date, total_net_sales double, total_cogs double, total_shipping_cost double, total_transaction_fee double, total_orders long, first_time_orders long, total_customers long")
    kpis, wh = marts.daily_kpis(none, credits), Warehouse(spark, tempfile.mkdtemp())
    publish = lambda df: refresh.publish_table(spark, "", "daily_kpis", df, check=True, blocking=refresh.breaks_keys, warehouse=wh)
    assert [r.contribution_margin for r in publish(kpis).collect()] == [5.0]
    assert wh.read("daily_kpis_checks").where("failures > 0").count() > 0
    with pytest.raises(Exception):
        publish(kpis.unionAll(kpis))
