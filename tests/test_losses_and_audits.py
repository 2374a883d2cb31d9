"""Stock-outs, channel returns and the audit of loads on small made-up tables, by brute force or worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from statistics import median

import pytest

from profitlens.plans import ads, audit, stock

UTC = dt.timezone.utc


def day(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, 1, hour, tzinfo=UTC) + dt.timedelta(days=n)


def test_stockouts_match_a_look_at_each_day(spark):
    """Made-up stock of two locations with gaps, overlaps and negative amounts."""
    rng = random.Random(4)
    levels, sold = [], [(None, day(0).date(), 3), (9, day(79).date(), 1)]
    for i in range(160):
        start = rng.randint(-5, 85)
        end = rng.choice([start, start + 3, start + 9, start + 20])
        levels.append((rng.randint(1, 4), rng.randint(1, 2), i, day(start, 5), day(end, 5), rng.choice([-2, 0, 0, 0, 2, 7])))
    levels.append((5, 1, 900, day(70), None, 0))
    for product in (1, 2, 3, 5):
        sold += [(product, day(n).date(), rng.randint(0, 6)) for n in range(80) if rng.random() < 0.6]
    sold += sold[2:12]  # a product can have several titles on a day

    def held(product, n):
        """Stock at the end of day n, or None where no location's is known."""
        at, found = day(n + 1) - dt.timedelta(microseconds=1), {}
        for p, location, level, start, end, available in levels:
            if p == product and start <= at and (end is None or end > at):
                found[location] = max(found.get(location, (start, level, available)), (start, level, available))
        return sum(x[2] for x in found.values()) if found else None

    units = lambda product, first, last: sum(q for p, d, q in sold if p == product and day(first).date() <= d <= day(last).date())
    expected = {}
    for product in range(1, 6):
        first = None
        for n in range(81):
            out = n < 80 and (stock_now := held(product, n)) is not None and stock_now <= 0
            if out and first is None:
                first = n
            if not out and first is not None:
                during, days = units(product, first, n - 1), n - first
                lost = max(days * units(product, first - 30, first - 1) / 30 - during, 0)
                price = {1: 2.5, 2: None}.get(product)
                expected[product, day(first).date()] = (day(n - 1).date(), days, during, pytest.approx(lost), None if price is None else pytest.approx(lost * price))
                first = None
    got = stock.stockout_losses(
        spark.createDataFrame(sold, "product_id long, date_day date, units_sold long"),
        spark.createDataFrame(levels, "product_id long, location_id long, level_id long, valid_from timestamp, valid_to timestamp, available long"),
        spark.createDataFrame([(1, "2.50"), (2, "on request")], "id long, price string")).collect()
    assert len(got) == len(expected) > 8
    assert {(r.product_id, r.first_day): tuple(r)[2:] for r in got} == expected


def test_load_audit_by_hand(spark):
    """Made-up loads: 8 rows a day, none on day 3, only 3 rows on day 5, and a second table that starts later."""
    rows = [(key, day(n, 4)) for n in (0, 1, 2, 4) for key in range(n, n + 8)] + [(1, day(5)), (1, day(5)), (99, day(5))]
    late = [("a", None, day(4)), ("a", None, day(6)), ("a", "x", day(6))]
    tables = {
        "orders": (spark.createDataFrame(rows, "id long, loaded_at timestamp"), ["id"]),
        "insights": (spark.createDataFrame(late, "ad string, platform string, loaded_at timestamp"), ["ad", "platform"]),
        "empty": (spark.createDataFrame([], "id long, loaded_at timestamp"), ["id"]),
    }
    got = {(r.table_name, (r.load_date - day(0).date()).days): tuple(r)[2:] for r in audit.load_audit(tables).collect()}
    landed = [8, 8, 8, 0, 8, 3, 0]
    usual = [None] + [float(median(landed[:n])) for n in range(1, 7)]
    new, known = [8, 1, 1, 0, 2, 1, 0], [0, 7, 7, 0, 6, 1, 0]
    assert got == {
        **{("orders", n): (landed[n], new[n], known[n], usual[n], n in (3, 5, 6)) for n in range(7)},
        ("insights", 4): (1, 1, 0, None, False), ("insights", 5): (0, 0, 0, 1.0, True), ("insights", 6): (2, 1, 1, 0.5, False),
    }


def test_channel_returns_by_hand(spark):
    """Made-up reports and orders of one week (from Monday, 6 January 2025) and the day before it."""
    purchase = '[{"action_type": "offsite_conversion.fb_pixel_purchase", "value": "%s"}]'
    meta = [("m", "2025-01-06", "Facebook", 10.0, purchase % 2, purchase % 30.5), ("m", "2025-01-12", "facebook", 5.0, None, None),
            ("m", "2025-01-07", None, 1.0, "[]", None)]
    tiktok = [("t", "2025-01-05 00:00:00", 4.0, 1, 9.0)]
    orders = [(1, 7, day(5).date(), 20.0, "/?utm_source=FB"), (2, 7, day(6).date(), None, "/?utm_source=facebook&x=1"), (3, 8, day(6).date(), 8.0, "/"),
              (4, 8, day(7).date(), 8.0, "/a?utm_source=ig"), (5, None, day(4).date(), 3.0, "/?source=fb")]
    got = ads.channel_returns(
        spark.createDataFrame(meta, "ad_id string, date_start string, publisher_platform string, spend double, actions string, action_values string").selectExpr(
            "*", "'' as adset_id", "'' as campaign_id", "1L as impressions", "1L as clicks"),
        spark.createDataFrame(tiktok, "ad_id string, stat_time_day string, spend double, conversions long, conversion_value double"),
        spark.createDataFrame(orders, "order_id long, customer_id long, order_date date, net_sales double, landing_site string")).collect()
    monday, before = dt.date(2025, 1, 6), dt.date(2024, 12, 30)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == {
        (monday, "FB Ads"): (15.0, 2, 30.5, 2, 20.0, 1, 30.5 / 15, 20 / 15, 15.0),
        (monday, "Other Meta"): (1.0, 0, 0.0, 0, 0.0, 0, 0.0, 0.0, 0.0),
        (monday, "Instagram Ads"): (0.0, 0, 0.0, 1, 8.0, 0, 0.0, 0.0, 0.0),  # the customer's first order had no tag
        (before, "TikTok Ads"): (4.0, 1, 9.0, 0, 0.0, 0, 9 / 4, 0.0, 0.0),
    }
