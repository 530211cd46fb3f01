"""Edge cases of the shared column expressions and the simple filters."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercato.functions.columns import (
    days_between,
    is_active,
    local_date,
    to_integer,
    to_local_timestamp,
    to_money,
)
from mercato.operators.quality import check_expression, check_unique


@pytest.mark.parametrize("source_tz,text,expected", [
    ("UTC", "2018-01-01 01:00:00", "2017-12-31 23:00:00"),
    ("UTC", "2018-07-01 12:00:00", "2018-07-01 09:00:00"),
    ("America/Los_Angeles", "2017-12-31 20:00:00", "2018-01-01 02:00:00"),
    ("America/Los_Angeles", "2018-03-11 02:30:00", "2018-03-11 07:30:00"),
    ("America/Sao_Paulo", "2017-10-15 00:30:00", "2017-10-15 01:30:00"),
])
def test_local_timestamp(spark, source_tz, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(to_local_timestamp("t", source_tz).alias("x")).first()["x"]
    assert got == dt.datetime.fromisoformat(expected)


def test_local_timestamp_ignores_session_zone(spark):
    df = spark.createDataFrame([("2018-01-01 01:00:00",)], "t string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = df.select(to_local_timestamp("t", "UTC").alias("x")).first()["x"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == dt.datetime(2017, 12, 31, 23, 0)


def test_null_time_stays_null_and_junk_raises(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(to_local_timestamp("t", "UTC")).first()[0] is None
    bad = spark.createDataFrame([("not a time",)], "t string")
    with pytest.raises(Exception):
        bad.select(to_local_timestamp("t", "UTC")).collect()


def test_to_integer_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5, "40.0"), (-2.5, "01037"), (250.5, None)], "d double, s string")
    rows = df.select(to_integer("d"), to_integer("s")).collect()
    assert [tuple(r) for r in rows] == [(3, 40), (-3, 1037), (251, None)]


def test_to_money_rounds_and_overflows(spark):
    df = spark.createDataFrame([(86.59,), (1.005,), (-0.125,)], "d double")
    assert [r[0] for r in df.select(to_money("d")).collect()] == [
        Decimal("86.59"), Decimal("1.01"), Decimal("-0.13")]
    big = spark.createDataFrame([(100_000_000.0,)], "d double")
    with pytest.raises(Exception):
        big.select(to_money("d")).collect()


def test_days_between_local_dates(spark):
    df = spark.createDataFrame(
        [("2018-03-01 02:59:00", "2018-03-01 03:01:00"),   # 23:59 -> 00:01 local
         ("2018-03-05 12:00:00", "2018-03-04 12:00:00")],  # delivered the day before
        "p string, d string")
    rows = df.select(days_between(local_date(to_local_timestamp("d", "UTC")),
                                  local_date(to_local_timestamp("p", "UTC")))).collect()
    assert [r[0] for r in rows] == [1, -1]


def test_active_status_is_exact(spark):
    df = spark.createDataFrame(
        [("delivered",), ("Delivered",), (" delivered",), (None,), ("shipped",), ("approved",)],
        "s string")
    assert sorted(r[0] for r in df.where(is_active("s")).collect()) == [
        "approved", "delivered", "shipped"]


def test_unique_counts_values_not_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,)], "v string")
    rows = check_unique(df, "v").collect()
    assert [(r["value"], r["n_records"]) for r in rows] == [("a", 3)]


def test_expression_null_passes(spark):
    df = spark.createDataFrame([(-1,), (0,), (None,)], "v int")
    assert check_expression(df, "v", ">= 0").count() == 1
    assert df.where(F.col("v").isNull()).count() == 1
