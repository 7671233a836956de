"""Parsing and name keys. All values below are made up for the test, malformed ones on purpose."""

import datetime as dt

from pyspark.sql import functions as F

from pollbook.functions import amount_as_float, clean, name_key, parse_amount, parse_date, parse_time, too_long


def one(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dates_accept_unpadded_and_reject_unreal_days(spark):
    got = one(spark, ["2015-07-09", "2015-7-9", " 2015-7-09 ", "2015-02-30", "31/12/1990", "",
                      None, "unknown", "2015-07-09T00:00", "20150-1-1"], parse_date)
    day = dt.date(2015, 7, 9)
    assert got == [day, day, day, None, None, None, None, None, None, None]


def test_times_are_24_hour_without_zone(spark):
    got = one(spark, ["2010-09-01 08:00", "2010-9-1 8:00:30", "2010-09-01 24:00", "2010-09-01 08:60",
                      "2010-09-01 08:00:60", "2010-02-30 08:00", "2010-09-01", None], parse_time)
    assert got[0] == dt.datetime(2010, 9, 1, 8, 0)
    assert got[1] == dt.datetime(2010, 9, 1, 8, 0, 30)
    assert got[2:] == [None] * 6


def test_amounts_are_plain_decimals_and_stored_as_float(spark):
    values = ["23.45", " 1e3 ", "-1", "0", "1,250.00", "n/a", "", None, "131072.01", ".5"]
    exact = one(spark, values, parse_amount)
    assert [None if v is None else float(v) for v in exact] == [
        23.45, 1000.0, -1.0, 0.0, None, None, None, None, 131072.01, 0.5]
    floats = one(spark, values, amount_as_float)
    assert floats[8] == 131072.015625


def test_name_keys_fold_case_space_and_sharp_s(spark):
    got = one(spark, ["  Straße ", "STRASSE", "alpha", None], name_key)
    assert got == ["STRASSE", "STRASSE", "ALPHA", None]
    assert one(spark, ["\tx y "], clean) == ["x y"]


def test_length_counts_characters_after_trimming(spark):
    got = one(spark, ["a" * 20, "a" * 21, "a" * 20 + "   ", "ü" * 20, None], lambda c: too_long(c, 20))
    assert got == [False, True, False, False, False]
