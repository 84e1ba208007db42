import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardlens.functions.categories import categorize
from cardlens.functions.dates import parse_payment_date, utc_day
from cardlens.functions.numbers import parse_decimal, parse_integer
from cardlens.functions.text import trim_control


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).collect()[0]["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2/30/25 0:30", dt.date(2025, 3, 2)),
        ("3/20/25 7:00 PM", dt.date(2025, 3, 20)),
        ("1/2/25", None),
        ("12/31/95 23:59", dt.date(1995, 12, 31)),
        ("  1/30/24 18:32", dt.date(2024, 1, 30)),
        ("1/15/2024 9:02", dt.date(2024, 1, 15)),
        ("1/1/49 0:00", dt.date(2049, 1, 1)),
        ("1/1/50 0:00", dt.date(1950, 1, 1)),
        ("1/1/24 24:00", dt.date(2024, 1, 2)),
        ("13/1/24 0:00", dt.date(2025, 1, 1)),
        ("2024-02-04T19:08:00", None),
        ("1/2/25 0000007:00", dt.date(2025, 1, 2)),
        ("1/2/25 0:1440000", dt.date(2027, 9, 29)),
        ("2/29/2000 0:00", dt.date(2000, 2, 29)),
        ("2/29/1900 0:00", dt.date(1900, 3, 1)),
        ("0/0/2024 0:00", dt.date(2023, 11, 30)),
        ("1/1/99999999999999999999 0:00", None),
        (None, None),
    ],
)
def test_parse_payment_date(spark, text, expected):
    assert one(spark, parse_payment_date, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [(" 1200", 1200.0), ("1e3", 1000.0), ("-35.00", -35.0), ("13,000", None), ("51,5", None), ("1.", 1.0), (".5", 0.5),
     ("Infinity", None), ("0x10", None), ("1d", None), ("\t7\n", 7.0), ("", None), (None, None)],
)
def test_parse_decimal(spark, text, expected):
    assert one(spark, parse_decimal, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("12", 12), ("+3", 3), ("-4", -4), ("12.5", None), ("12\n", None), (" 7", None), ("99999999999999999999", None), (None, None)],
)
def test_parse_integer(spark, text, expected):
    assert one(spark, parse_integer, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("\t Ana \n", "Ana"), ("   ", ""), (" Ana ", " Ana "), ("a b", "a b"), ("\x01x\x1f", "x"), (None, None)],
)
def test_trim_control(spark, text, expected):
    assert one(spark, trim_control, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("Restaurant", "Ocio"), ("Shoping Mall", "Hogar"), ("Shopping Mall", "Otros"), ("car insurace", "Otros"),
     ("home insurance", "Seguros"), ("RENT", "Otros"), ("leasing", "Otros"), ("cinema", "Otros")],
)
def test_categorize(spark, text, expected):
    assert one(spark, categorize, text) == expected


def test_utc_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2025-03-02T00:30:00.000+01:00",)], "t string")
        day = df.select(utc_day(F.to_timestamp("t")).alias("d")).collect()[0]["d"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert day == dt.date(2025, 3, 1)
