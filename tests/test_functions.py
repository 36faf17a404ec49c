"""Column functions: month gap, age, day gaps, money text and text folding."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ward_analytics.functions.dates import (
    age_years,
    as_of_plus_days,
    calendar_day_gap,
    elapsed_micros,
    event_time,
    from_event_time,
    month_gap,
    ts_lit,
    year_text,
)
from ward_analytics.functions.money import is_money, money_sum, parse_money


def _ts(s):
    return datetime.fromisoformat(s)


def _one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize("a,b,expected", [
    ("2021-02-28 00:00:00", "2020-11-30 00:00:00", 3.0),      # both month ends
    ("2020-04-15 00:00:00", "2020-01-15 00:00:00", 3.0),      # same day of month
    ("2020-04-16 00:00:00", "2020-01-15 00:00:00", 3.0 + 86400 / 2678400),
    ("2019-01-01 00:00:00", "2020-01-15 00:00:00", -12.0 - 14 * 86400 / 2678400),
    ("2020-03-15 12:00:00", "2020-03-15 00:00:00", 0.0),      # same day: time ignored
    ("2020-03-16 06:00:00", "2020-03-15 00:00:00", 30 * 3600 / 2678400),
])
def test_month_gap(spark, a, b, expected):
    got = _one(spark, month_gap(F.col("a"), F.col("b")), "a timestamp_ntz, b timestamp_ntz",
               (_ts(a), _ts(b)))
    assert got == pytest.approx(expected, abs=1e-12)


def test_month_gap_does_not_depend_on_session_zone(spark):
    row = (_ts("2021-03-31 23:30:00"), _ts("2020-10-25 01:30:00"))
    schema = "a timestamp_ntz, b timestamp_ntz"
    before = _one(spark, month_gap(F.col("a"), F.col("b")), schema, row)
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        after = _one(spark, month_gap(F.col("a"), F.col("b")), schema, row)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_month_gap_null(spark):
    assert _one(spark, month_gap(F.col("a"), F.col("b")), "a timestamp_ntz, b timestamp_ntz",
                (None, _ts("2020-01-01 00:00:00"))) is None


@pytest.mark.parametrize("dob,as_of,age", [
    ("2000-02-29 00:00:00", "2021-02-28 00:00:00", 21),   # both month ends: whole months
    ("2000-01-01 00:00:00", "2025-01-01 00:00:00", 25),
    ("2000-01-02 00:00:00", "2025-01-01 00:00:00", 24),
    ("2030-01-01 00:00:00", "2025-01-01 00:00:00", -5),   # birth date after as-of: toward zero
])
def test_age_years(spark, dob, as_of, age):
    assert _one(spark, age_years(F.col("d"), as_of), "d timestamp_ntz", (_ts(dob),)) == age


def test_as_of_plus_days_keeps_time(spark):
    got = spark.range(1).select(as_of_plus_days("2025-01-01 00:00:00", 31).alias("x")).first()["x"]
    assert got == _ts("2025-02-01 00:00:00")


def test_day_gaps(spark):
    schema = "a timestamp_ntz, b timestamp_ntz"
    row = (_ts("2020-01-08 01:00:00"), _ts("2020-01-01 23:00:00"))
    assert _one(spark, calendar_day_gap(F.col("a"), F.col("b")), schema, row) == 7
    assert _one(spark, elapsed_micros(F.col("a"), F.col("b")), schema, row) == (6 * 86400 + 2 * 3600) * 10**6


def test_year_text_and_event_time_round_trip(spark):
    row = (_ts("0999-12-31 23:59:59.123456"),)
    assert _one(spark, year_text(F.col("a")), "a timestamp_ntz", row) == "0999"
    back = _one(spark, from_event_time(event_time(F.col("a"))), "a timestamp_ntz", row)
    assert back == row[0]


def test_ts_lit_accepts_datetime(spark):
    got = spark.range(1).select(ts_lit(datetime(2017, 5, 6, 7, 8, 9)).alias("x")).first()["x"]
    assert got == datetime(2017, 5, 6, 7, 8, 9)


@pytest.mark.parametrize("text,valid,value", [
    ("1234.50", True, Decimal("1234.50")),
    ("  12 ", True, Decimal("12.00")),
    ("-3.5", True, Decimal("-3.50")),
    ("N/A", False, None),
    ("1,204.00", False, None),
    ("--", False, None),
    ("1.", False, None),
    (".5", False, None),
    (None, None, None),
])
def test_money_text(spark, text, valid, value):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(is_money(F.col("t")).alias("v"), parse_money(F.col("t")).alias("m")).first()
    assert row["v"] == valid
    assert row["m"] == value


def test_money_sum_is_exact(spark):
    df = spark.createDataFrame([("0.1",), ("0.2",), ("x",), (None,)], "t string")
    assert df.agg(money_sum(F.col("t"))).first()[0] == Decimal("0.30")
    assert spark.createDataFrame([("x",)], "t string").agg(money_sum(F.col("t"))).first()[0] is None


def test_months_back_start_bounds_the_gap(spark):
    from ward_analytics.functions.dates import months_back_start
    bound = spark.range(1).select(months_back_start("2025-01-01 00:00:00", 6).alias("b")).first()["b"]
    assert bound == datetime(2024, 7, 1)
    # Just before the bound the truncated gap is already above 5.
    gap = _one(spark, month_gap(ts_lit("2025-01-01 00:00:00"), F.col("t")), "t timestamp_ntz",
               (datetime(2024, 6, 30, 23, 59, 59),))
    assert int(gap) > 5
