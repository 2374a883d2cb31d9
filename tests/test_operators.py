"""Table utilities and data checks on small hand-built tables, each with a failing
and a passing case."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from profitlens.operators import quality as Q
from profitlens.operators import tables as T
from profitlens.operators.ordering import previous_value
from profitlens.operators.versions import deduplicate, latest


def test_deduplicate_keeps_first_version(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, None, 1)], "user_id int, event string, version int")
    out = deduplicate(df, ["user_id"], [F.col("version").desc()]).orderBy("user_id").collect()
    assert [(r.user_id, r.event) for r in out] == [(1, "b"), (2, None)]


def test_latest_with_hot_key_and_null_key(spark):
    rows = [(1, i, i) for i in range(500)] + [(None, 3, 1), (None, 5, 0), (2, 1, 1), (2, 1, 2)]
    df = spark.createDataFrame(rows, "k int, u int, l int").repartition(7)
    out = {(r.k): (r.u, r.l) for r in latest(df, ["k"], ["u", "l"]).collect()}
    assert out == {1: (499, 499), None: (5, 0), 2: (1, 2)}


def test_latest_plans_a_partial_limit_below_the_shuffle(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    plan = latest(df, ["k"], ["v"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_pivot_fills_absent_cells_with_zero(spark):
    df = spark.createDataFrame([("S", "red"), ("S", "blue"), ("S", "blue's"), ("M", "red")], "size string, color string")
    out = {r.size: r.asDict() for r in T.pivot(df, ["size"], "color", ["red", "blue", "blue's"]).collect()}
    assert out["M"]["blue"] == 0 and out["S"]["blue"] == 1 and out["S"]["blues"] == 1


def test_union_tables_superset_first_seen_order(spark):
    a = spark.createDataFrame([(1, "x", "7")], "id int, name string, favorite_number string")
    b = spark.createDataFrame([(2, "green", 9)], "id int, favorite_color string, favorite_number int")
    out = T.union_tables([("a", a), ("b", b)], source_column="source_table")
    assert out.columns == ["source_table", "id", "name", "favorite_number", "favorite_color"]
    rows = {r.id: r for r in out.collect()}
    assert rows[2].name is None and rows[2].favorite_number == "9" and rows[1].favorite_color is None
    with pytest.raises(ValueError):
        T.union_tables([("a", a)], include=["id"], exclude=["name"])


def test_unpivot_keeps_nulls_and_casts(spark):
    df = spark.createDataFrame(
        [(1, "a", True), (2, None, None), (3, "c", False)], "customer_id int, status string, is_updated boolean"
    )
    out = T.unpivot(df, ["customer_id"], field_name="prop", value_name="val")
    assert out.count() == 6
    assert out.where("customer_id = 2 and prop = 'is_updated'").first().val is None
    assert out.where("customer_id = 1 and prop = 'is_updated'").first().val == "true"


def test_date_spine_excludes_end(spark):
    days = [r.date_day for r in T.date_spine(spark, dt.date(2018, 1, 1), dt.date(2018, 1, 10)).collect()]
    assert len(days) == 9 and days[0] == dt.date(2018, 1, 1) and days[-1] == dt.date(2018, 1, 9)
    assert T.date_spine(spark, dt.date(2018, 1, 10), dt.date(2018, 1, 1)).count() == 0


def test_number_series(spark):
    assert [r.generated_number for r in T.number_series(spark, 3).collect()] == [1, 2, 3]
    with pytest.raises(ValueError):
        T.number_series(spark, 0)


def test_column_values_orders_by_frequency_then_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("c",), ("a",), (None,)], "v string")
    out = [(r.v, r.rows) for r in T.column_values(df.where("v is not null"), "v").collect()]
    assert out == [("a", 2), ("b", 2), ("c", 1)]


def test_select_except_ignores_case(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, Customer int, note int")
    assert T.select_except(df, ["customer", "NOTE"]).columns == ["a"]


def test_unique_and_not_null_and_accepted(spark):
    df = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z"), (2, "x")], "id int, v string")
    assert [r.id for r in Q.unique(df, "id").collect()] == [1]
    assert Q.unique(df.where("id = 2"), "id").count() == 0
    assert Q.not_null(df, "id").count() == 1
    assert {r.v for r in Q.accepted_values(df, "v", ["x"]).collect()} == {"y", "z"}
    assert Q.accepted_values(df, "v", ["x", "y", "z"]).count() == 0


def test_not_null_proportion(spark):
    rows = [(i if i < 5 else None, i if i < 9 else None) for i in range(10)]
    df = spark.createDataFrame(rows, "point_5 int, point_9 int")
    assert Q.not_null_proportion(df, "point_5", 0.5, 0.5).count() == 0
    assert Q.not_null_proportion(df, "point_9", 0.95).count() == 1


def test_relationships_with_filter(spark):
    child = spark.createDataFrame([(1,), (2,), (4,), (None,)], "id int")
    parent = spark.createDataFrame([(1,), (2,), (3,)], "id int")
    assert [r.id for r in Q.relationships(child, "id", parent, "id").collect()] == [4]
    assert Q.relationships(child, "id", parent, "id", from_condition="id <> 4").count() == 0


def test_exclusive_ranges(spark):
    d = dt.date
    rows = [(1, d(2020, 1, 1), d(2020, 2, 1)), (1, d(2020, 2, 1), d(2020, 3, 1)), (1, d(2020, 3, 5), None),
            (2, d(2020, 1, 1), d(2020, 1, 1)), (2, d(2020, 1, 1), d(2020, 2, 1))]
    df = spark.createDataFrame(rows, "sub int, lo date, hi date")
    allowed = Q.exclusive_ranges(df, "lo", "hi", by=["sub"], gaps="allowed", zero_length=True)
    assert allowed.where("sub = 1").count() == 1  # the open (NULL) upper bound fails
    not_allowed = Q.exclusive_ranges(df.where("sub = 1"), "lo", "hi", by=["sub"], gaps="not_allowed")
    assert not_allowed.count() == 2  # the gap and the open range
    zero = Q.exclusive_ranges(df.where("sub = 2"), "lo", "hi", by=["sub"])
    assert zero.count() == 1


def test_sequential_values(spark):
    df = spark.createDataFrame([(1, 2), (1, 4), (1, 8), (2, 2), (2, 4)], "g int, v int")
    assert [r.v for r in Q.sequential_values(df, "v", 2, by=["g"]).collect()] == [8]
    ts = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1, h),) for h in (0, 1, 2, 4)], "t timestamp"
    )
    assert Q.sequential_values(ts, "t", 1, datepart="hour").count() == 1


def test_row_count_checks_count_missing_side_as_zero(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "g int")
    b = spark.createDataFrame([(1,), (1,)], "g int")
    assert {r.g: r.difference for r in Q.equal_rowcount(a, b, ["g"]).collect()} == {2: 1}
    assert Q.fewer_rows_than(a, b).first().failures == 2
    assert Q.fewer_rows_than(b, a).first().failures == 0


def test_equality_and_cardinality(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (3, "z")], "k int, v string")
    out = {(r.which_diff, r.k) for r in Q.equality(a, b).collect()}
    assert out == {("a_minus_b", 2), ("b_minus_a", 3)}
    card = {(r.which_diff, r.value, r.occurrences) for r in Q.cardinality_equality(a, "k", b, "k").collect()}
    assert ("a_minus_b", 1, 2) in card and ("b_minus_a", 1, 1) in card


def test_recency_and_at_least_one(spark):
    now = dt.datetime(2026, 1, 1)
    df = spark.createDataFrame([("a", dt.datetime(2025, 12, 31, 12)), ("b", dt.datetime(2025, 12, 20))], "g string, t timestamp")
    assert [r.g for r in Q.recency(df, "t", now, dt.timedelta(days=1), by=["g"]).collect()] == ["b"]
    assert Q.recency(df.limit(0), "t", now, dt.timedelta(days=1)).count() == 0
    e = spark.createDataFrame([("a", None), ("b", "x")], "g string, v string")
    assert [r.g for r in Q.at_least_one(e, "v", by=["g"]).collect()] == ["a"]
    assert Q.at_least_one(e.limit(0), "v").count() == 1


def test_previous_value_matches_a_single_window(spark):
    rows = [(i % 97, i) for i in range(2000)] + [(5, 5000 + i) for i in range(700)]
    df = spark.createDataFrame(rows, "n long, id long").repartition(5)
    got = {r.id: r.previous_value for r in previous_value(df, ["n", "id"], "n", partitions=6).collect()}
    ordered = sorted(rows)
    expected = {ordered[0][1]: None}
    for prev, cur in zip(ordered, ordered[1:]):
        expected[cur[1]] = prev[0]
    assert got == expected


def test_quality_report_fuses_row_checks(spark):
    df = spark.createDataFrame([(1, -1.0), (None, 2.0)], "id int, x double")
    checks = [
        Q.RowCheck("not_null_t_id", "t", F.col("id").isNull()),
        Q.RowCheck("not_negative_t_x", "t", F.col("x") < 0),
        Q.TableCheck("unique_t_id", "t", lambda d: Q.unique(d, "id")),
    ]
    out = {r.check_name: (r.failures, r.should_warn, r.should_error) for r in Q.quality_report({"t": df}, checks).collect()}
    assert out == {"not_null_t_id": (1, True, True), "not_negative_t_x": (1, True, True), "unique_t_id": (0, False, False)}
    with pytest.raises(Q.QualityGateError):
        Q.enforce([{"check_name": "a", "failures": 1, "should_error": True}])
    Q.enforce([{"check_name": "a", "failures": 1, "should_error": True}], blocking=lambda n: False)


def test_column_values_default_for_an_empty_table(spark):
    empty = spark.createDataFrame([], "v string")
    assert [(r.v, r.rows) for r in T.column_values(empty, "v", default=["x", "y"]).collect()] == [("x", 0), ("y", 0)]
    full = spark.createDataFrame([("a",)], "v string")
    assert [r.v for r in T.column_values(full, "v", default=["x"]).collect()] == ["a"]


def test_rank_products_and_period_growth(spark):
    from profitlens.plans.reports import period_growth, rank_products

    df = spark.createDataFrame([("a", 1.0), ("b", None), ("c", 3.0)], "p string, v double")
    assert [r.p for r in rank_products(df, "v").collect()] == ["c", "a", "b"]
    assert [r.p for r in rank_products(df, "v", "asc").collect()] == ["a", "c", "b"]
    m = spark.createDataFrame([(1, 10.0), (2, 15.0), (3, 0.0), (4, 5.0)], "m int, x double")
    out = [r.x_growth for r in period_growth(m, "m", "x").orderBy("m").collect()]
    assert out == [None, 0.5, -1.0, None]


def test_daily_run_blocks_on_mart_and_key_checks_only(spark):
    from profitlens.plans.checks import kpi_suite_checks
    from profitlens.plans.refresh import is_blocking

    names = [c.name for c in kpi_suite_checks()]
    assert len(names) == 32 and len(set(names)) == 32
    blocking = {n for n in names if is_blocking(n)}
    assert "not_null_staged_orders_customer_id" not in blocking  # guest checkout is legitimate
    assert "accepted_values_staged_meta_ads_publisher_platform" not in blocking
    assert "not_negative_staged_orders_net_sales" not in blocking
    assert "not_negative_daily_ad_spend_total_ad_spend" not in blocking  # ad networks give credits
    assert {"unique_daily_kpis_date_day", "assert_contribution_margin_logic", "unique_staged_orders_order_id"} <= blocking


def test_group_by_first_columns(spark):
    df = spark.createDataFrame([(1, "a", 2), (1, "a", 3), (1, "b", 4)], "k int, s string, v int")
    assert sorted(map(tuple, T.group_by_first(df, 2, F.sum("v").alias("v")).collect())) == [(1, "a", 5), (1, "b", 4)]


def test_expression_is_true_lets_nulls_pass(spark):
    df = spark.createDataFrame([(1, 2), (3, 2), (None, 2)], "a int, b int")
    assert [r.a for r in Q.expression_is_true(df, "a < b").collect()] == [3]


def test_hours_between_two_times(spark):
    start = dt.datetime(2025, 3, 30, 22, tzinfo=dt.timezone.utc)
    hours = T.date_spine(spark, start, start + dt.timedelta(hours=5), "hour")
    assert hours.columns == ["date_hour"] and hours.count() == 5
    assert T.date_spine(spark, start, start, "hour").schema == hours.schema and T.date_spine(spark, start, start, "hour").count() == 0


def test_source_of_an_environment(spark, tmp_path):
    from profitlens.sources.tables import Source

    locations = {"dev": str(tmp_path), "prod": "/elsewhere"}
    assert Source.for_environment(spark, locations, "dev").data_dir == str(tmp_path)
    with pytest.raises(KeyError):
        Source.for_environment(spark, locations, "test")
