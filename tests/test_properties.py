"""Randomised checks against brute-force versions written in plain Python."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from profitlens.plans import carts, staging
from profitlens.operators.versions import latest

DAY0 = dt.date(2025, 1, 1)

orders_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(min_value=1, max_value=4)),  # customer, NULL for guests
        st.integers(min_value=0, max_value=5),  # day offset
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(orders_strategy)
def test_customer_order_rank_matches_brute_force(spark, rows):
    data = [(i + 1, c, DAY0 + dt.timedelta(days=d)) for i, (c, d) in enumerate(rows)]
    df = spark.createDataFrame(data, "order_id long, customer_id long, order_date date")
    got = {r.order_id: r.customer_order_rank for r in staging.customer_order_rank(df).collect()}
    expected = {}
    for oid, cust, day in data:
        expected[oid] = 1 + sum(1 for o2, c2, d2 in data if c2 == cust and (d2, o2) < (day, oid))
    assert got == expected


versions_strategy = st.lists(
    st.tuples(st.integers(0, 5), st.integers(0, 3), st.integers(0, 3)), min_size=1, max_size=40
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(versions_strategy)
def test_latest_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k int, u int, l int").repartition(3)
    got = sorted((r.k, r.u, r.l) for r in latest(df, ["k"], ["u", "l"]).collect())
    best: dict[int, tuple[int, int]] = {}
    for k, u, l in rows:
        best[k] = max(best.get(k, (u, l)), (u, l))
    assert got == sorted((k, u, l) for k, (u, l) in best.items())


events_strategy = st.lists(
    st.tuples(
        st.sampled_from(["c1", "c2", "c3"]),
        st.integers(0, 72),  # hour offset
        st.sampled_from(["cart_created", "ITEM_ADDED", " purchase ", "checkout_started", "heartbeat"]),
        st.integers(1, 6),  # event id, repeated ids are repeated deliveries
    ),
    min_size=1,
    max_size=30,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events_strategy)
def test_cart_rates_match_brute_force(spark, rows):
    t0 = dt.datetime(2025, 1, 1)
    data = [(tok, t0 + dt.timedelta(hours=h), kind, eid) for tok, h, kind, eid in rows]
    df = spark.createDataFrame(data, "cart_token string, event_time timestamp, event_type string, event_id long")
    got = {
        r.date_day: (r.carts, r.abandoned_carts)
        for r in carts.cart_abandon_rate_daily(carts.cart_states(df)).collect()
    }
    per_cart: dict[str, tuple[dt.datetime, bool]] = {}
    for tok, t, kind, _ in data:
        first, bought = per_cart.get(tok, (t, False))
        per_cart[tok] = (min(first, t), bought or kind.strip().lower() == "purchase")
    expected: dict[dt.date, list[int]] = {}
    for first, bought in per_cart.values():
        cell = expected.setdefault(first.date(), [0, 0])
        cell[0] += 1
        cell[1] += 0 if bought else 1
    assert got == {d: tuple(v) for d, v in expected.items()}
