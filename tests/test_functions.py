"""Column expressions on hand-built rows with known answers."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import pedalcube.functions as pf
from pedalcube.functions.timestamps import is_fractional, lacks_seconds


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("9/1/2014 00:00:25", dt.datetime(2014, 9, 1, 0, 0, 25)),
        ("1/1/2015 0:01", dt.datetime(2015, 1, 1, 0, 1)),
        ("12/31/2019 23:59", dt.datetime(2019, 12, 31, 23, 59)),
        ("2018-01-01 13:50:57.4340", dt.datetime(2018, 1, 1, 13, 50, 57)),
        ("2013-06-01 00:01:57", dt.datetime(2013, 6, 1, 0, 1, 57)),
        # spring-forward hour in New York stays on the wall clock
        ("3/8/2015 2:30", dt.datetime(2015, 3, 8, 2, 30)),
        ("2019-03-10 02:30:00", dt.datetime(2019, 3, 10, 2, 30)),
    ],
)
def test_parse_trip_time(spark, text, expected):
    assert one(spark, pf.parse_trip_time(F.col("v")), text) == expected


def test_parse_trip_time_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("3/8/2015 2:30",)], "v string")
        row = df.select(F.hour(pf.parse_trip_time("v")).alias("h")).first()
        assert row["h"] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_unreadable_time_is_an_error(spark):
    with pytest.raises(Exception):
        one(spark, pf.parse_trip_time(F.col("v")), "not a time")


def test_unreadable_integer_is_an_error_without_ansi(spark):
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        with pytest.raises(Exception):
            one(spark, pf.strict_int(F.col("v")), "12x")
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


@pytest.mark.parametrize(
    "text, expected",
    [("1985", 1985), ("1985.0", None), ("\\N", None), ("-5", None), (" 12 ", None), ("", None),
     (None, None), ("99999999999", None), ("0", 0)],
)
def test_digits_or_null(spark, text, expected):
    assert one(spark, pf.digits_or_null(F.col("v")), text) == expected


def test_period_and_age(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 6, 3, 8, 0), 1990), (dt.datetime(2020, 1, 1), None)],
                               "t timestamp_ntz, b int")
    rows = df.select(pf.period_key("t").alias("p"), pf.age_at("t", "b").alias("a")).collect()
    assert [(r.p, r.a) for r in rows] == [("201906", 29), ("202001", None)]


@pytest.mark.parametrize(
    "ts, label",
    [
        (dt.datetime(2013, 5, 31, 23, 59), None),
        (dt.datetime(2013, 6, 1), "1st yr Jun 2013 - May 2014"),
        (dt.datetime(2015, 5, 1), "2nd yr Jun 2014 - May 2015"),
        (dt.datetime(2015, 6, 1), "3th yr Jun 2015 - May 2016"),
        (dt.datetime(2020, 5, 31, 23, 0), "7th yr Jun 2019 - May 2020"),
        (dt.datetime(2020, 6, 1), None),
    ],
)
def test_operating_year(spark, ts, label):
    assert one(spark, pf.operating_year(F.col("v")), ts, "v timestamp_ntz") == label


@pytest.mark.parametrize("month, season", [(1, "Winter"), (3, "Spring"), (6, "Summer"), (9, "Autumn"), (12, "Winter")])
def test_season(spark, month, season):
    assert one(spark, pf.season_of(F.col("v")), dt.datetime(2016, month, 15), "v timestamp_ntz") == season


@pytest.mark.parametrize("code, label", [(1, "Male"), (2, "Female"), (0, None), (3, None), (None, None)])
def test_gender_label(spark, code, label):
    assert one(spark, pf.gender_label(F.col("v")), code, "v int") == label


def test_whole_minutes_truncate_before_averaging(spark):
    df = spark.createDataFrame([(239,), (241,)], "s int")
    assert df.select(F.avg(pf.whole_minutes("s")).alias("a")).first().a == 3.5


def test_timestamp_spelling_flags(spark):
    df = spark.createDataFrame(
        [("6/2/2015 7:13",), ("2018-09-20 10:37:48.2143",), ("2013-06-01 00:01:57",)], "v string"
    )
    rows = df.select(
        pf.is_month_first("v").alias("m"), is_fractional("v").alias("f"), lacks_seconds("v").alias("n")
    ).collect()
    assert [(r.m, r.f, r.n) for r in rows] == [(True, False, True), (False, True, False), (False, False, False)]


@pytest.mark.parametrize(
    "text",
    [
        "2019-01-01",  # no time
        "2019-01-01T10:00:00",  # other separator
        "9/1/2014",  # no time
        " 2019-01-01 10:00:00",  # leading blank
        "2019-01-01 10:00:00Z",  # zone suffix
        "1/2/3/2014 10:00",  # extra field
        "2019-01-01 10:00:61",  # impossible second
        "2019-02-30 10:00:00",  # impossible day
        "2019-01-01 10:00:00.12a",  # fraction with a letter
        "2019-01-01 10",  # hour only
    ],
)
def test_malformed_times_are_unreadable(spark, text):
    assert one(spark, pf.parse_trip_time(F.col("v"), strict=False), text) is None
    with pytest.raises(Exception):
        one(spark, pf.parse_trip_time(F.col("v")), text)


def test_long_fraction_is_dropped(spark):
    assert one(spark, pf.parse_trip_time(F.col("v")), "2018-01-01 13:50:57.999999999") == dt.datetime(
        2018, 1, 1, 13, 50, 57
    )
