"""Silver rules on hand-written edge rows, and the parse and moon rules on single values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starlayer.functions.moon import moon_fraction
from starlayer.functions.temporal import parse_report_time
from starlayer.operators import cleaning
from starlayer.schemas import REPORT_COLUMNS

AS_OF = dt.date(2025, 1, 1)
# Made-up report rows for the test: one base report and single-field variations of it.
BASE = ("03/13/97 20:30", "Phoenix", "AZ", "USA", "Light", "5 minutes", "Row of lights", "01/28/99", None)


def _row(**changes):
    values = dict(zip(REPORT_COLUMNS, BASE))
    values.update(changes)
    return tuple(values[c] for c in REPORT_COLUMNS)


EDGE_ROWS = [
    _row(),
    _row(),
    _row(DateTime="03/13/97 20:55", Posted="02/01/99"),
    _row(Images="No"),
    _row(DateTime="03/13/97 21:05"),
    _row(DateTime="01/01/21", Images="Yes"),
    _row(DateTime="6/5/23 9:05", Posted=None),
    _row(DateTime="06/24/1947 15:00", City="Yakima", State="WA"),
    _row(DateTime="06/05/10 09:30 PM"),
    _row(DateTime="12/31/23 23:59", Shape=""),
    _row(Country="Canada"),
    _row(Country="usa"),
    _row(Country=None),
    _row(DateTime=None),
    _row(DateTime="unknown"),
    _row(DateTime="02/30/20 10:00"),
    _row(DateTime="06/05/23 24:00"),
    _row(DateTime="06/05/5 10:00"),
    _row(DateTime="06/15/35 12:00"),
    _row(DateTime="04/17/1897 06:00"),
    _row(Shape=None),
]

# (city, date, dayofweek, week, hour, moon, images, shape) of the seven silver rows.
EXPECTED = {
    ("Phoenix", dt.date(1997, 3, 13), "Thursday", 11, 20, 0.20, "No", "Light"),
    ("Phoenix", dt.date(1997, 3, 13), "Thursday", 11, 21, 0.20, "No", "Light"),
    ("Phoenix", dt.date(2021, 1, 1), "Friday", 53, 0, 0.96, "Yes", "Light"),
    ("Phoenix", dt.date(2023, 6, 5), "Monday", 23, 9, 0.99, "No", "Light"),
    ("Yakima", dt.date(1947, 6, 24), "Tuesday", 26, 15, 0.34, "No", "Light"),
    ("Phoenix", dt.date(2010, 6, 5), "Saturday", 22, 9, 0.49, "No", "Light"),
    ("Phoenix", dt.date(2023, 12, 31), "Sunday", 52, 23, 0.85, "No", ""),
}


@pytest.fixture()
def edge_bronze(spark):
    return spark.createDataFrame(EDGE_ROWS, ", ".join(f"{c} string" for c in REPORT_COLUMNS))


def test_edge_rows_give_seven_silver_rows(edge_bronze):
    silver = cleaning.silver_clean(edge_bronze, AS_OF)
    got = {
        (r.city, r.date, r.dayofweek, r.week, r.hour, r.moonPhaseAngle, r.images, r.shape)
        for r in silver.collect()
    }
    assert silver.count() == 7
    assert got == EXPECTED


def test_quarantine_reasons(edge_bronze):
    reasons = [r.reason for r in cleaning.silver_quarantine(edge_bronze, AS_OF).collect()]
    assert sorted(reasons) == sorted(
        ["country"] * 3 + ["timestamp"] * 5 + ["year"] + ["incomplete"] * 2
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("06/05/97 21:30", dt.datetime(1997, 6, 5, 21, 30)),
        ("6/5/23 9:05", dt.datetime(2023, 6, 5, 9, 5)),
        ("06/24/1947 15:00", dt.datetime(1947, 6, 24, 15, 0)),
        ("06/05/45 00:00", dt.datetime(1945, 6, 5)),
        ("06/05/44", dt.datetime(2044, 6, 5)),
        ("  06/05/23 09:30 PM", dt.datetime(2023, 6, 5, 9, 30)),
        ("02/29/00", dt.datetime(2000, 2, 29)),
        ("02/30/20 10:00", None),
        ("06/05/23 24:00", None),
        ("13/01/20", None),
        ("06/05/5 10:00", None),
        ("1999", None),
        ("00/00/00 00:00", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_report_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_report_time(F.col("t"), AS_OF).alias("ts")).first().ts == expected


def test_two_digit_year_window_follows_as_of(spark):
    df = spark.createDataFrame([("01/05/47",), ("01/10/47",)], "t string")
    got = [r.ts for r in df.select(parse_report_time("t", dt.date(2027, 1, 9)).alias("ts")).collect()]
    assert got == [dt.datetime(2047, 1, 5), dt.datetime(1947, 1, 10)]


@pytest.mark.parametrize(
    "day, fraction",
    [(dt.date(2000, 1, 21), 1.0), (dt.date(2024, 4, 9), 0.0), (dt.date(1899, 12, 31), None), (dt.date(2101, 1, 1), None)],
)
def test_moon_fraction(spark, day, fraction):
    df = spark.createDataFrame([(day,)], "d date")
    assert df.select(moon_fraction("d").alias("m")).first().m == fraction


def test_length_rule_rejects_only_null_with_or_bounds(spark):
    df = spark.createDataFrame([("",), ("x",), ("06/05/97 21:30",), (None,)], "t string")
    kept = [r.t for r in df.where(cleaning.length_rule(F.col("t"), 6, 13)).collect()]
    assert kept == ["", "x", "06/05/97 21:30"]
    assert df.where(cleaning.length_rule(F.col("t"))).count() == 3


def test_union_sources_matches_by_name(spark):
    from starlayer.plans.ingest import union_sources

    a = spark.createDataFrame([("1", "x")], "DateTime string, City string")
    b = spark.createDataFrame([("y", "2")], "City string, DateTime string")
    assert sorted(tuple(r) for r in union_sources([a, b]).collect()) == [("1", "x"), ("2", "y")]
    with pytest.raises(ValueError):
        union_sources([])
