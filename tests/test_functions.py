"""Column expressions on the edge cases of the cleaning rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stratalake.functions import (
    coordinate, elapsed_seconds, first_json_name, join_text_parts, json_number_field,
    normalize_text, plan_importance, plan_price, release_year, utc_date,
)


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_text(spark):
    got = one_col(spark, ["  São Paulo ", "Winston-Salem", "A  &  B", "# 5", "서울", None], normalize_text)
    assert got == ["so paulo", "winstonsalem", "a    b", "5", "", None]


def test_normalize_is_idempotent(spark):
    values = ["  São Paulo ", "Winston-Salem", "A  &  B", "MiXeD 12"]
    once = one_col(spark, values, normalize_text)
    assert one_col(spark, once, normalize_text) == once


def test_latitude_cleaning(spark):
    values = ["45,5", " 12.5 ", "90", "90.000001", "90.00001", "-91", "NaN", "Infinity",
              "abc", "", "1,234.5", None, "35.25738891"]
    got = one_col(spark, values, lambda c: coordinate(c, 90.0))
    assert got[:8] == [45.5, 12.5, 90.0, 90.0, 0.0, 0.0, 0.0, 0.0]
    assert got[8:12] == [None, None, None, None]
    assert got[12] == pytest.approx(35.257389068603516, abs=0)


def test_longitude_bounds(spark):
    got = one_col(spark, ["180", "-180", "180.5", "-200"], lambda c: coordinate(c, 180.0))
    assert got == [180.0, -180.0, 0.0, 0.0]


def test_join_text_parts(spark):
    df = spark.createDataFrame([("a", None, "", "b"), (None, None, None, None)], "p string, q string, r string, s string")
    got = [r[0] for r in df.select(join_text_parts(", ", "p", "q", "r", "s")).collect()]
    assert got == ["a, , b", ""]


def test_release_year(spark):
    got = one_col(spark, ["1995-10-30", "1995", "30/10/1995", "", None], release_year)
    assert got == ["1995", "1995", "30/10/1995", "", None]


def test_first_json_name(spark):
    values = ["[{'id': 16, 'name': 'Animation'}, {'id': 35, 'name': 'Comedy'}]",
              '{"id":1,"name":"Solo"}', "[]", "junk", '[{"id":1}]', None, "N/A",
              '[{"id": 2, "name": "Drama"}]']
    got = one_col(spark, values, first_json_name)
    assert got == ["Animation", "Solo", None, None, None, None, None, "Drama"]


def test_elapsed_seconds_cuts_to_whole_seconds(spark):
    start = dt.datetime(2026, 1, 1, 0, 0, 0, 900000, tzinfo=dt.timezone.utc)
    end = dt.datetime(2026, 1, 1, 0, 0, 1, 100000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(start, end)], "s timestamp, e timestamp")
    assert df.select(elapsed_seconds("e", "s")).first()[0] == 1


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2026, 11, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t")).first()[0] == dt.date(2026, 11, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_plan_rules(spark):
    plans = ["Gold", "gold", "Professional", "Professianl", "Enterprise", None, "Free Trial", "Student"]
    df = spark.createDataFrame([(p,) for p in plans], "plan string")
    got = df.select(plan_price("plan"), plan_importance("plan")).collect()
    assert [r[0] for r in got] == [Decimal(x) for x in
                                   ["25.00", "0.00", "17.00", "0.00", "0.00", "0.00", "0.00", "2.00"]]
    assert [r[1] for r in got] == ["High", "Low", "Low", "Normal", "Low", "Low", "Low", "Low"]


def test_plan_functions_from_sql(spark):
    from stratalake.functions import register_plan_functions
    register_plan_functions(spark)
    row = spark.sql("SELECT fn_subscription_importance('Diamond'), fn_subscription_importance(NULL), "
                    "fn_subscription_price('Gold')").first()
    assert tuple(row) == ("High", "Low", Decimal("25.00"))


def test_json_number_field(spark):
    bodies = ['{"total": 17044, "page": 1}', '{"total": "372"}', '{"per_page": 100}', '{"total": " 5 "}']
    got = one_col(spark, bodies, lambda c: json_number_field(c, "total"))
    assert got == [17044, 372, None, 5]
