"""Column parsers on odd values (made up for the test)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnscope.functions import (
    descending_text_key, map_null_tokens, parse_date, parse_decimal, parse_display_value, parse_money,
    parse_month, parse_number, parse_timestamp, parse_whole, trim_ws,
)


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("value,expected", [
    ("12", 12), ("12.0", 12), ("12.5", None), ("n/a", None), ("1e3", 1000), ("NaN", None), ("1d", None),
    ("99999999999", None), ("-3", -3), (None, None),
])
def test_whole_numbers(spark, value, expected):
    assert one(spark, parse_whole, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("$1,234.50", Decimal("1234.50")), ("-250.0", Decimal("-250.00")), ("", None), ("abc", None),
    ("1.2.3", None), ("  99 ", Decimal("99.00")),
])
def test_money(spark, value, expected):
    assert one(spark, parse_money, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("2024-10-01", dt.date(2024, 10, 1)), ("2024-10-01 00:00:00", dt.date(2024, 10, 1)),
    ("01/08/2024", dt.date(2024, 8, 1)), ("1/8/2024", dt.date(2024, 8, 1)), ("2024-02-30", None),
    ("pending", None), ("2024", None), ("13/13/2024", None),
])
def test_dates_are_day_first(spark, value, expected):
    assert one(spark, parse_date, value) == expected


def test_month_accepts_no_slash_dates(spark):
    assert one(spark, parse_month, "01/08/2024") is None
    assert one(spark, parse_month, "2024-08-01 00:00:00") == dt.date(2024, 8, 1)


def test_timestamp_keeps_time(spark):
    assert one(spark, parse_timestamp, "2025-09-16 03:29:41") == dt.datetime(2025, 9, 16, 3, 29, 41)


def test_null_tokens_are_exact(spark):
    assert one(spark, map_null_tokens, "n/a") is None
    assert one(spark, map_null_tokens, " n/a") == " n/a"
    assert one(spark, lambda c: trim_ws(map_null_tokens(c)), "\t Growth  ") == "Growth"


def test_lenient_numbers(spark):
    assert one(spark, parse_number, "45.3") == 45.3
    assert one(spark, parse_number, "Infinity") is None
    assert one(spark, lambda c: parse_decimal(c), "163.14") == Decimal("163.14")


@pytest.mark.parametrize("value,number,text", [
    ("$2,318,040 (Mar 2025)", 2318040.0, None), ("27.9%", 27.9, None), (" 12,345 ", 12345.0, None),
    ("Business (11.6%)", None, "Business (11.6%)"), ("n/a", None, None), ("+3.5%", 3.5, None),
])
def test_display_values(spark, value, number, text):
    from churnscope.functions import map_null_tokens as m
    df = spark.createDataFrame([(value,)], "v string")
    n, t = parse_display_value(m(trim_ws("v")))
    row = df.select(n.alias("n"), t.alias("t")).first()
    assert row["n"] == number and row["t"] == text


def test_descending_text_key_reverses_order(spark):
    values = ["2024-01-02 10:00:00", "2024-01-02 09:00:00", "2024-01-10 00:00:00", "abc", "ab", "", "é"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    ordered = [r["v"] for r in df.orderBy(descending_text_key("v")).collect()]
    assert ordered == sorted(values, reverse=True)


def test_packed_text_sorts_like_its_columns_and_comes_back(spark):
    from itertools import product
    from churnscope.functions import pack_text, unpack_text
    # Made-up texts with the characters that the packing itself uses.
    rows = list(product(["", "a", "ab", "a\x00", "a\x00b", "a\x01", "a\x01\x02", "1", "\U0010ffff", None], repeat=2))
    packed = spark.createDataFrame(rows, "a string, b string").select("a", "b", pack_text(["a", "b"]).alias("p"))
    got = packed.orderBy("p").select("a", "b", unpack_text("p").alias("t")).collect()
    assert [(r.a, r.b) for r in got] == sorted(rows, key=lambda r: [(c is None, c or "") for c in r])
    assert all(r.t == [r.a, r.b] for r in got)


def test_timestamps_do_not_depend_on_the_session_zone(spark):
    from churnscope.functions import parse_timestamp
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("2025-03-09 02:30:00",), ("9/3/2025",), ("31/02/2025",), ("2025-02-30",), ("pending",)], "t string")
        got = [r[0] for r in rows.select(parse_timestamp("t").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2025-03-09 02:30:00", "2025-03-09 00:00:00", None, None, None]


def test_means_of_money_are_exact(spark):
    from churnscope.functions import mean
    rows = spark.sql("select cast(v as decimal(18,2)) v from values (0.01), (0.01), (0.02), (null) t(v)")
    assert abs(rows.select(mean("v")).first()[0] - 0.04 / 3) < 1e-12
