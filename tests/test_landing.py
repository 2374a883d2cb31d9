"""Landed pages, seeds, incremental reads and CSV round trips."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from profitlens.plans.marts import KPI_COLUMNS
from profitlens.sources import export, landing
from profitlens.sources.warehouse import Warehouse
from profitlens.plans import jobs

from conftest import data_root


def test_read_pages_one_row_per_record_and_missing_key(spark):
    folder = tempfile.mkdtemp(prefix="profitlens-pages-")
    # Made-up API pages for the test: a nested object, a record without one of its fields,
    # a page of another resource and an empty one.
    pages = [
        {"orders": [{"id": 7, "total_price": "3.49", "customer": {"id": 55, "tags": "new"}}], "next": "p2"},
        {"orders": [{"id": 8, "customer": None}, {"id": 9, "total_price": "0.00"}]},
        {"refunds": [{"id": 7}]},
        {"orders": []},
    ]
    for i, page in enumerate(pages):
        with open(os.path.join(folder, f"page-{i}.json"), "w") as fh:
            json.dump(page, fh)
    schema = "id long, total_price string, customer struct<id: long, tags: string>"
    from pyspark.sql.types import DataType

    rows = landing.read_pages(spark, folder, "orders", DataType.fromDDL(schema)).orderBy("id").collect()
    assert [(r.id, r.total_price, r.customer and r.customer.id) for r in rows] == [(7, "3.49", 55), (8, None, None), (9, "0.00", None)]


def test_read_seed_with_overrides(spark):
    folder = tempfile.mkdtemp(prefix="profitlens-seed-")
    with open(os.path.join(folder, "seed.csv"), "w") as fh:
        fh.write("id,amount,code\n1,2.5,007\n2,3.0,010\n")
    df = landing.read_seed(spark, folder, {"code": "string"})
    assert df.schema["amount"].dataType.typeName() == "double"
    assert sorted(r.code for r in df.collect()) == ["007", "010"]


def test_csv_export_round_trip(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    kpis = jobs.daily_kpis(spark, data_dir)
    out_dir = tempfile.mkdtemp(prefix="profitlens-export-")
    result = export.export_csv(spark, {"daily_kpis": kpis, "missing_mart": None}, out_dir)
    rows = {r.table_name: r.rows for r in result.collect()}
    assert rows == {"daily_kpis": kpis.count()}
    run = [n for n in os.listdir(out_dir) if n.startswith("run-")][0]
    back = export.read_csv_export(spark, os.path.join(out_dir, run, "daily_kpis"), kpis.schema)
    assert back.select(*KPI_COLUMNS).exceptAll(kpis).count() == 0
    assert kpis.exceptAll(back.select(*KPI_COLUMNS)).count() == 0


def test_materialize_view_and_table(spark):
    df = spark.range(3)
    assert landing.materialize(df, "profitlens_test_view").count() == 3
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="profitlens-wh-"))
    assert landing.materialize(df, "t", "table", wh).count() == 3
    assert wh.read("t").agg(F.sum("id")).first()[0] == 3


def test_daily_refresh_returns_the_kpi_mart_and_publishes_it(spark):
    from profitlens.plans import refresh

    data_dir = os.path.join(data_root(), "sf0.001")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="profitlens-wh-"))
    out = refresh.daily_refresh(spark, data_dir, wh)
    expected = jobs.daily_kpis(spark, data_dir)
    assert out.columns == expected.columns
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0
    assert wh.read("kpi_quality_report").count() == 32
    again = refresh.daily_refresh(spark, data_dir, wh)
    assert again.exceptAll(out).count() == 0


def test_daily_refresh_fails_loudly_and_keeps_published_tables(spark):
    from profitlens.operators.quality import QualityGateError
    from profitlens.plans import refresh

    data_dir = os.path.join(data_root(), "sf0.001")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="profitlens-wh-"))
    first = refresh.daily_refresh(spark, data_dir, wh)
    before = wh.folders("daily_kpis")
    try:
        refresh.daily_refresh(spark, data_dir, wh, blocking=lambda name: "customer_id" in name)
        raised = False
    except QualityGateError:
        raised = True
    assert raised
    assert wh.folders("daily_kpis") == before
    assert wh.read("daily_kpis").count() == first.count()


def test_union_of_sharded_tables_by_pattern(spark):
    from profitlens.sources import catalog

    folder = tempfile.mkdtemp(prefix="profitlens-shards-")
    for i in range(3):
        spark.createDataFrame([(i * 2 + 1, "a"), (i * 2 + 2, "b")], "user_id int, event string").write.parquet(
            os.path.join(folder, f"events_shard_{i}.parquet")
        )
    spark.createDataFrame([(99, "x")], "user_id int, event string").write.parquet(os.path.join(folder, "other.parquet"))
    out = catalog.union_matching(spark, folder, "EVENTS_%")
    assert out.count() == 6 and out.columns[0] == "source_table"
    assert {r.source_table for r in out.collect()} == {"events_shard_0", "events_shard_1", "events_shard_2"}
    assert catalog.tables_matching(spark, folder, "%", exclude="other") == [
        "events_shard_0", "events_shard_1", "events_shard_2"
    ]


def test_csv_export_keeps_every_text(spark, tmp_path):
    titles = [None, "", " outer ", "two\nlines", "a\r\nb", 'q"uo"te', "back\\slash\\", ",", "\\\"", "null"]
    df = spark.createDataFrame(list(enumerate(titles)), "id int, title string")
    out = export.export_csv(spark, {"titles": df}, str(tmp_path))
    folder = out.schema["table_name"].metadata["export_folder"]
    back = export.read_csv_export(spark, f"{folder}/titles", df.schema)
    assert sorted((r.id, r.title) for r in back.collect()) == list(enumerate(titles))
