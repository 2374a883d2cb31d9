"""Laws of the incremental loaders: one full load equals any sequence of partial
loads, replays change nothing, stale versions never win, new columns appear."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from profitlens.operators.versions import current_orders
from profitlens.sources import ingest, loads
from profitlens.sources.tables import read_table
from profitlens.sources.warehouse import Warehouse

from conftest import data_root

T0 = dt.datetime(2024, 1, 1)

# Made-up landed order versions for the tests.
LANDED_SCHEMA = (
    "id long, updated_at timestamp, loaded_at timestamp, financial_status string, "
    "customer struct<id:long, email:string>, "
    "line_items array<struct<id:long, product_id:long, sku:string, title:string, quantity:long, price:string>>"
)


def _wh(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="profitlens-wh-"))


def _t(hours: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def _orders(spark, rows):
    return spark.createDataFrame(rows, LANDED_SCHEMA)


RES = loads.MergeResource("orders", {"location_id": "bigint"}, ("line_items",))


def _state(df):
    return sorted((r.id, r.updated_at, r.financial_status) for r in df.collect())


def test_stale_version_landing_late_never_wins(spark):
    item = [(1, 10, "s", "t", 1, "1.00")]
    rows = [
        (1, _t(1), _t(2), "pending", (7, "a@x.test"), item),
        (1, _t(3), _t(4), "paid", (7, "a@x.test"), item + [(2, 11, "s2", "t2", 1, "2.00")]),
        (1, _t(1), _t(6), "pending", (7, "a@x.test"), item),  # stale re-landing
        (2, _t(5), _t(6), "paid", None, []),
    ]
    wh = _wh(spark)
    out = loads.load_merge(_orders(spark, rows), wh, RES)
    assert _state(out) == [(1, _t(3), "paid"), (2, _t(5), "paid")]
    assert "customer__id" in out.columns and "customer__email" in out.columns and "line_items" not in out.columns
    assert out.schema["location_id"].dataType.typeName() == "long"  # hinted column exists while always NULL
    children = wh.read("orders__line_items").collect()
    assert sorted((r._parent_id, r._list_idx, r.id) for r in children) == [(1, 0, 1), (1, 1, 2)]


def test_partial_loads_equal_one_full_load_and_replay_is_a_no_op(spark):
    rows = [
        (i % 5, _t(i), _t(i + 1), f"s{i}", (i % 3, None), [(i, i, "k", "t", 1, "1.00")]) for i in range(20)
    ] + [(3, _t(2), _t(30), "late", None, [])]
    landed = _orders(spark, rows)
    full = _state(loads.load_merge(landed, _wh(spark), RES))
    wh = _wh(spark)
    for cut in (5, 12, 40):
        loads.load_merge(landed.where(F.col("loaded_at") < F.lit(_t(cut))), wh, RES)
    assert _state(wh.read("orders")) == full
    again = loads.load_merge(landed, wh, RES)
    assert _state(again) == full
    assert wh.read_state("orders")["cursor"] is not None


def test_unpublished_writes_are_invisible_after_a_stop(spark):
    rows = [(1, _t(1), _t(1), "pending", None, []), (2, _t(2), _t(2), "paid", None, [])]
    landed = _orders(spark, rows)
    wh = _wh(spark)
    loads.load_merge(landed.where(F.col("id") == 1), wh, RES)
    # A run that stopped after writing data but before publishing it.
    wh.stage(landed.where(F.col("id") == 2).withColumn("financial_status", F.lit("half-written")), "orders")
    assert _state(wh.read("orders")) == [(1, _t(1), "pending")]
    out = loads.load_merge(landed, wh, RES)
    assert _state(out) == [(1, _t(1), "pending"), (2, _t(2), "paid")]


def test_new_column_in_a_later_load(spark):
    wh = _wh(spark)
    first = spark.createDataFrame([(1, _t(1), _t(1))], "id long, updated_at timestamp, loaded_at timestamp")
    res = loads.MergeResource("customers")
    loads.load_merge(first, wh, res)
    second = spark.createDataFrame([(2, _t(2), _t(2), "vip")], "id long, updated_at timestamp, loaded_at timestamp, tier string")
    out = {r.id: r.tier for r in loads.load_merge(second, wh, res).collect()}
    assert out == {1: None, 2: "vip"}


def test_flatten_to_any_depth(spark):
    df = spark.createDataFrame([((("1.00", "USD"),),)], "p struct<shop_money:struct<amount:string,currency_code:string>>")
    assert loads.flatten(df).columns == ["p__shop_money__amount", "p__shop_money__currency_code"]


def test_shop_orders_load_equals_current_orders(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    wh = _wh(spark)
    bronze = ingest.shop_orders_load(spark, data_dir, wh)
    expected = current_orders(read_table(spark, data_dir, "shop_orders"))
    key = ["id", "updated_at", "loaded_at"]
    assert bronze.select(*key).exceptAll(expected.select(*key)).count() == 0
    assert expected.select(*key).exceptAll(bronze.select(*key)).count() == 0
    items = wh.read("shop_orders__line_items")
    assert items.count() == expected.select(F.explode("line_items")).count()


def test_append_loads_exactly_once(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    wh = _wh(spark)
    landed = read_table(spark, data_dir, "tiktok_reports")
    loads_sorted = sorted(r.loaded_at for r in landed.select("loaded_at").distinct().collect())
    cut = loads_sorted[len(loads_sorted) // 2]
    loads.load_append({"tiktok_reports": landed.where(F.col("loaded_at") <= F.lit(cut))}, wh)
    loads.load_append({"tiktok_reports": landed}, wh)
    out = loads.load_append({"tiktok_reports": landed}, wh)["tiktok_reports"]
    cols = landed.columns
    assert out.count() == landed.count()
    assert out.select(*cols).exceptAll(landed).count() == 0
    assert out.select("_load_id", "_row_id").where("_row_id is null").count() == 0


def test_tiktok_ids_stay_text(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    out = ingest.tiktok_ads_load(spark, data_dir, _wh(spark))
    assert out.schema["ad_id"].dataType.typeName() == "string"
    assert out.schema["stat_time_day"].dataType.typeName() == "date"


def test_a_run_rewrites_only_the_key_ranges_it_touches(spark):
    res = loads.MergeResource("narrow", part_width=10)
    wh = _wh(spark)
    schema = "id long, updated_at timestamp, loaded_at timestamp, v string"
    first = spark.createDataFrame([(1, _t(1), _t(1), "a"), (15, _t(1), _t(1), "b")], schema)
    loads.load_merge(first, wh, res)
    before = wh.parts("narrow")
    assert set(before) == {"0", "1"}
    second = spark.createDataFrame([(17, _t(2), _t(2), "c"), (15, _t(3), _t(2), "b2")], schema)
    out = {r.id: r.v for r in loads.load_merge(first.unionByName(second), wh, res).collect()}
    after = wh.parts("narrow")
    assert after["0"] == before["0"] and after["1"] != before["1"]
    assert out == {1: "a", 15: "b2", 17: "c"}


def test_new_loads_are_found_by_a_filter_pushed_into_the_scan(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    wh = _wh(spark)
    landed = read_table(spark, data_dir, "meta_insights")
    first = sorted(r.loaded_at for r in landed.select("loaded_at").distinct().collect())
    loads.load_append({"meta_insights": landed.where(F.col("loaded_at") <= F.lit(first[3]))}, wh)
    pending = loads.new_loads(read_table(spark, data_dir, "meta_insights"), loads.load_sizes(wh.read("bronze_meta_insights")))
    plan = pending._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(loaded_at" in plan
    assert pending.count() == landed.where(F.col("loaded_at") > F.lit(first[3])).count()


def test_split_and_late_loads_equal_one_full_load(spark):
    """A load that arrives in two parts, and one that arrives after newer ones, lose no rows."""
    schema = "id long, updated_at timestamp, loaded_at timestamp, v string"
    rows = [(1, _t(1), _t(1), "a"), (1, _t(1), _t(1), "a"), (2, _t(1), _t(1), "b"), (3, _t(2), _t(2), "c"), (4, _t(3), _t(3), "d"), (2, _t(3), _t(3), "e")]
    steps = [[0, 4], [0, 1, 4, 5], [0, 1, 2, 4, 5], [0, 1, 2, 3, 4, 5], [0, 1, 2, 3, 4, 5]]
    merged, appended, full = _wh(spark), _wh(spark), spark.createDataFrame(rows, schema)
    res = loads.MergeResource("late")
    for step in steps:
        landed = spark.createDataFrame([rows[i] for i in step], schema)
        bronze = loads.load_merge(landed, merged, res)
        history = loads.load_append({"late": landed}, appended)["late"]
    assert {r.id: r.v for r in bronze.collect()} == {1: "a", 2: "e", 3: "c", 4: "d"}
    same = history.select(full.columns)
    assert same.exceptAll(full).count() == 0 and full.exceptAll(same).count() == 0


def test_a_column_added_by_a_later_load_reaches_the_customers_table(spark, tmp_path):
    landed = read_table(spark, os.path.join(data_root(), "sf0.001"), "shop_customers").where('id is not null')
    folder = tmp_path / "shop_customers.parquet"
    landed.where("id % 2 = 0").write.parquet(str(folder / "load1"))
    landed.where("id % 2 = 1").withColumn("tier", F.lit("gold")).write.parquet(str(folder / "load2"))
    for load in ("load1", "load2"):  # one folder of files, as loads land
        for file in (folder / load).glob("part-*"):
            file.rename(folder / f"{load}-{file.name}")
    out = ingest.shop_customers_load(spark, str(tmp_path), _wh(spark))
    assert {(r.id % 2, r.tier) for r in out.select("id", "tier").collect()} == {(0, None), (1, "gold")}


def test_equal_rows_of_a_load_get_different_ids(spark):
    """Two equal rows land together, and a third one of the same load later."""
    from datetime import datetime

    at, wh = datetime(2025, 1, 1), Warehouse(spark, tempfile.mkdtemp(prefix="profitlens-wh-"))
    for n in (2, 3, 3):
        landed = spark.createDataFrame([("ad", 1.5, at)] * n + [("other", None, at)], "id string, spend double, loaded_at timestamp")
        bronze = loads.load_append({"ads": landed}, wh)["ads"]
    assert bronze.count() == 4 and bronze.select("_row_id").distinct().count() == 4
