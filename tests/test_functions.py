"""Column functions: strict parsing, text normalization, UTC calendar parts."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ovenhouse.functions import (
    combine_date_time,
    date_key,
    hms_is_valid,
    line_value,
    normalize_text,
    parse_int_text,
    price_to_money,
    utc_date,
    utc_midnight_days_before,
)
from ovenhouse.plans.dimensions import dim_date


def test_parse_int_text_accepts_only_signed_digits(spark):
    values = [" 3 ", "-1", "0", "2.0", "x", "", None, "1 ", " 2 ", "99999999999", "5\n", "+4", "\t7"]
    df = spark.createDataFrame([(v,) for v in values], "q string")
    got = [r[0] for r in df.select(parse_int_text("q")).collect()]
    assert got == [3, -1, 0, None, None, None, None, 1, 2, None, None, None, None]


def test_order_time_must_be_exact_hms(spark):
    times = ["11:30:00", "23:59:59", "00:00:00", "", "25:10:00", "12:61:07", "18:30", "noon", "7 PM", None, "12:00:00\n"]
    df = spark.createDataFrame([(dt.date(2015, 1, 1), t) for t in times], "d date, t string")
    valid = [r[0] for r in df.select(hms_is_valid("t")).collect()]
    assert valid == [True, True, True, False, False, False, False, False, False, False, False]
    ts = df.select(F.unix_micros(combine_date_time("d", "t"))).collect()
    assert ts[0][0] == int(dt.datetime(2015, 1, 1, 11, 30, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    assert all(r[0] is None for r in ts[3:])


def test_combined_timestamp_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 1), "00:00:00")], "d date, t string")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        row = df.select(F.unix_micros(combine_date_time("d", "t")).alias("m"), date_key(utc_date(combine_date_time("d", "t"))).alias("k")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.m == int(dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    assert row.k == 20160101


def test_normalize_text_uses_full_case_mapping_and_keeps_tabs(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("  crème brûlée ",), ("straße",), ("’nduja\t",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(normalize_text("s")).collect()]
    assert got == ["CRÈME BRÛLÉE", "STRASSE", "’NDUJA\t", "", None]


def test_money_is_exact(spark):
    df = spark.createDataFrame([(16.10, 3), (12.5, 2), (None, 1), (10.25, None)], "p double, q int")
    got = df.select(price_to_money("p").alias("p"), line_value("q", price_to_money("p")).alias("v")).collect()
    assert got[0].p == Decimal("16.10") and got[0].v == Decimal("48.30")
    assert got[1].v == Decimal("25.00")
    assert got[2].p is None and got[3].v is None


def test_lookback_is_midnight_of_the_previous_day(spark):
    df = spark.sql("select timestamp'2024-02-01 10:00:00' as m")
    got = df.select(F.unix_micros(utc_midnight_days_before("m", 1))).first()[0]
    assert got == int(dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc).timestamp() * 1e6)


def test_calendar_weeks_and_weekdays(spark):
    cal = {r.CD_DATE: r for r in dim_date(spark, "2015-01-01", "2020-12-31").collect()}
    assert len(cal) == 2192
    assert (cal[20160101].NR_WEEK, cal[20160101].NR_DAY_OF_WEEK, cal[20160101].NR_YEAR) == (53, 4, 2016)
    assert (cal[20160229].NR_WEEK, cal[20160229].NR_DAY_OF_WEEK) == (9, 0)
    assert (cal[20181231].NR_WEEK, cal[20181231].NR_DAY_OF_WEEK) == (1, 0)
    assert cal[20160101].NM_DAY == "Friday" and cal[20160101].NM_MONTH == "January"
    assert cal[20160101].NR_QUARTER == 1 and cal[20161001].NR_QUARTER == 4
