"""Column expressions against hand-worked vectors."""

from __future__ import annotations

import math

import pytest

from profitlens.functions import columns as C


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


def test_div0_and_safe_divide(spark):
    rows = [(10, 5), (0, 5), (6, 0), (17, None), (None, 3)]
    df = spark.createDataFrame(rows, "n int, d int")
    got = df.select(C.div0("n", "d").alias("z"), C.safe_divide("n", "d").alias("s")).collect()
    assert [r.z for r in got] == [2.0, 0.0, 0.0, 0.0, 0.0]
    assert [r.s for r in got] == [2.0, 0.0, None, None, None]


def test_safe_add_and_subtract(spark):
    df = spark.createDataFrame([(None, None, 2), (None, None, None), (5, 1, 1)], "a int, b int, c int")
    got = df.select(C.safe_add("a", "b", "c").alias("s"), C.safe_subtract("a", "b", "c").alias("d")).collect()
    assert [(r.s, r.d) for r in got] == [(2, -2), (0, 0), (7, 3)]


def test_surrogate_key_known_value(spark):
    assert one(spark, C.surrogate_key("a", "b", "c"), "a string, b string, c string", ("a", "b", "c")) == (
        "7b193b3d33184464106f41ddf733783b"
    )
    with_null = one(spark, C.surrogate_key("a", "b"), "a string, b string", ("x", None))
    import hashlib

    assert with_null == hashlib.md5(("x-" + C.SURROGATE_NULL_TOKEN).encode()).hexdigest()


@pytest.mark.parametrize(
    "value,bucket", [(190000.0, 0), (200000.0, 1), (399999.99, 2), (400000.0, 3), (600000.0, 5), (610000.0, 5)]
)
def test_equal_width_bucket(spark, value, bucket):
    assert one(spark, C.equal_width_bucket("v", 200000, 600000, 4), "v double", (value,)) == bucket


def test_haversine_paris_amsterdam(spark):
    row = (48.864716, 2.349014, 52.379189, 4.899431)
    schema = "a double, b double, c double, d double"
    km = one(spark, C.haversine_distance("a", "b", "c", "d", "km"), schema, row)
    mi = one(spark, C.haversine_distance("a", "b", "c", "d", "mi"), schema, row)
    assert round(km) == 430 and round(mi) == 267
    assert math.isclose(km, mi * 1.60934)
    with pytest.raises(ValueError):
        C.haversine_distance("a", "b", "c", "d", "ft")


@pytest.mark.parametrize(
    "url,host",
    [
        ("https://www.example.com/path?x=1", "www.example.com"),
        ("www.example.com/path", "www.example.com"),
        ("android-app://com.app.test/", "com.app.test"),
        ("https://WWW.Example.test:443/search?q=1", "WWW.Example.test:443"),
        ("example.com?q=1", "example.com"),
        ("", ""),
    ],
)
def test_url_host(spark, url, host):
    assert one(spark, C.url_host("u"), "u string", (url,)) == host


@pytest.mark.parametrize(
    "url,path",
    [
        ("/products/cap?utm_source=x", "products/cap"),
        ("https://shop.test/products/cap/", "products/cap/"),
        ("shop.test?x=1", ""),
        ("shop.test", "shop.test"),
        ("/a/b#frag", "a/b#frag"),
        ("", ""),
    ],
)
def test_url_path(spark, url, path):
    assert one(spark, C.url_path("u"), "u string", (url,)) == path


@pytest.mark.parametrize(
    "url,name,value",
    [
        ("/p?utm_source=fb&utm_campaign=x", "utm_source", "fb"),
        ("/p?source=news&utm_source=email", "source", "news"),
        ("/p?utm_source=email", "source", None),
        ("/p?utm_campaign=", "utm_campaign", None),
        ("/p?a=1&utm_campaign=Winter Sale#top", "utm_campaign", "Winter Sale#top"),
        (None, "utm_source", None),
    ],
)
def test_url_parameter_matches_whole_names(spark, url, name, value):
    assert one(spark, C.url_parameter("u", name), "u string", (url,)) == value


def test_money_parsing(spark):
    df = spark.createDataFrame([("12.50",), ("",), ("abc",), (None,), ("0.10",)], "m string")
    got = [r.v for r in df.select(C.money("m").cast("double").alias("v")).collect()]
    assert got == [12.5, None, None, None, 0.1]


def test_slugify():
    assert C.slugify("Partially Refunded") == "partially_refunded"
    assert C.slugify("a - b") == "a_b"
    assert C.slugify("it's") == "its"
    assert C.slugify("1st") == "_1st"


def test_blank_to_null_keeps_spaces(spark):
    df = spark.createDataFrame([("",), (" ",), ("x",), (None,)], "s string")
    assert [r.v for r in df.select(C.blank_to_null("s").alias("v")).collect()] == [None, " ", "x", None]


def test_no_python_udfs_in_expressions(spark):
    df = spark.createDataFrame([("https://a.test/x?utm_source=s",)], "u string")
    plan = df.select(C.url_host("u"), C.url_path("u"), C.url_parameter("u", "utm_source"))._jdf.queryExecution().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
