"""Edge vectors of every cleansing rule, under ANSI on and off and in a
non-UTC session time zone."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import cleanse as R
from ledgerflow.functions.text import canonical_text

DATES = [
    ("10/1/94", dt.date(1994, 1, 10), dt.date(1994, 1, 10)),
    ("02/08/16", dt.date(2016, 8, 2), dt.date(2016, 8, 2)),
    ("31/12/25", dt.date(2025, 12, 31), dt.date(2025, 12, 31)),
    ("1/1/26", None, dt.date(1926, 1, 1)),
    ("31/12/44", None, dt.date(1944, 12, 31)),
    ("1/6/45", dt.date(1945, 6, 1), dt.date(1945, 6, 1)),
    ("29/2/00", dt.date(2000, 2, 29), dt.date(2000, 2, 29)),
    ("1/1/1800", dt.date(1800, 1, 1), dt.date(1800, 1, 1)),
    ("2/8/16 x", dt.date(2016, 8, 2), dt.date(2016, 8, 2)),
    ("31/2/16", None, None),
    ("1/13/16", None, None),
    ("nan", None, None),
    ("2024-01-05", None, None),
    (None, None, None),
]
TIMES = [
    ("143207", "15:46:47", "14:32:07"),
    ("5", "00:00:05", "00:00:05"),
    ("60", "00:01:00", None),
    ("959", "00:15:59", "00:09:59"),
    ("235959", "17:32:39", "23:59:59"),
    ("240000", "18:40:00", None),
    ("-1", "23:59:59", None),
    ("abc", None, None),
    (None, None, None),
]
AMOUNTS = [
    ("1234.56", 1235.0, "1234.56"),
    ("2.5", 3.0, "2.50"),
    ("-2.5", -3.0, "-2.50"),
    ("-0.4", 0.0, "-0.40"),
    ("1000000.49", 1000001.0, "1000000.49"),
    ("16777217", 16777216.0, "16777217.00"),
    ("nan", float("nan"), None),
    ("abc", None, None),
    ("1,234.00", None, None),
    ("1.5f", None, None),
]
CURRENCY = [
    ("$12", 12, 12),
    ("$-12", -12, -12),
    ("-$12", None, -12),
    ("$12.7", 12, 12),
    ("$-12.7", -12, -12),
    ("$.5", 0, 0),
    ("$1,200", None, None),
    ("$1e3", None, None),
    ("$2147483648", None, None),
    ("$", None, None),
    (" $ 30", 30, 30),
]
GENDERS = [("M", "Male", "Male"), ("F", "Female", "Female"), ("T", "Other", "Other"),
           ("m", "m", "Other"), ("X", "X", "Other"), (" F", " F", "Other"), (None, None, "Other")]


@pytest.fixture(params=[("true", "UTC"), ("false", "Asia/Kolkata")], ids=["ansi-utc", "legacy-kolkata"])
def session(spark, request):
    ansi, tz = request.param
    old = (spark.conf.get("spark.sql.ansi.enabled"), spark.conf.get("spark.sql.session.timeZone"))
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.session.timeZone", tz)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", old[0])
    spark.conf.set("spark.sql.session.timeZone", old[1])


def _apply(spark, values, *exprs):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [tuple(r) for r in df.select(*exprs).collect()]


def test_dates(session):
    got = _apply(session, [d[0] for d in DATES], R.parse_short_date("x"), R.parse_short_date_documented("x"))
    assert got == [(d[1], d[2]) for d in DATES]


def test_times(session):
    got = _apply(session, [t[0] for t in TIMES], R.epoch_time_of_day("x"), R.packed_time_of_day("x"))
    assert got == [(t[1], t[2]) for t in TIMES]


def test_amounts(session):
    got = _apply(session, [a[0] for a in AMOUNTS], R.round_amount("x"), R.decimal_amount("x").cast("string"))
    for (raw, f6, v4), (g6, g4) in zip(AMOUNTS, got):
        if f6 is not None and math.isnan(f6):
            assert math.isnan(g6), raw
        else:
            assert g6 == f6, raw
        assert g4 == v4, raw


def test_currency(session):
    got = _apply(session, [c[0] for c in CURRENCY], R.currency_int("x"), R.currency_int_documented("x"))
    assert got == [(c[1], c[2]) for c in CURRENCY]


def test_gender(session):
    got = _apply(session, [g[0] for g in GENDERS], R.recode_gender("x"), R.recode_gender_documented("x"))
    assert got == [(g[1], g[2]) for g in GENDERS]


def test_duration_years(spark):
    df = spark.createDataFrame([(-1,), (0,), (364,), (365,), (730,), (None,)], "d int")
    assert [r[0] for r in df.select(R.duration_in_years("d")).collect()] == [-1, 0, 0, 1, 2, None]


def test_text_limit_ignores_trailing_spaces(spark):
    df = spark.createDataFrame([("a" * 255,), ("a" * 256,), ("a" * 255 + "   ",), (None,)], "s string")
    assert [r[0] for r in df.select(R.text_over_limit("s", 255)).collect()] == [False, True, False, False]


def test_canonical_text():
    # Made-up town spellings for the test: NFD accent, spacing and case.
    assert canonical_text("  königsfeld   east ") == "KÖNIGSFELD EAST"
    assert canonical_text("KÖNIGSFELD, DISTRICT 4") == "KÖNIGSFELD, DISTRICT 4"
    assert canonical_text(None) is None
