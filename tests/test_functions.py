"""Edge cases of the column functions, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardbook.functions import (
    EXTENDED_DATE_FORMATS,
    age_band,
    capitalize_first,
    clean_name,
    coerce_double,
    coerce_integer,
    cost_band,
    date_outcome,
    is_ambiguous,
    parse_date,
    parse_flag,
    strip_text,
)


def one(spark, value, expr, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("value,expected", [
    ("\t a \n", "a"), (" x　", "x"), (None, ""), ("a b", "a b"), ("\x1f y  ", "y"),
])
def test_strip(spark, value, expected):
    assert one(spark, value, strip_text) == expected


@pytest.mark.parametrize("value,expected", [
    ("2024-01-05", dt.date(2024, 1, 5)), ("2024-1-5", dt.date(2024, 1, 5)), ("5-1-2024", dt.date(2024, 1, 5)),
    ("03/04/2024", dt.date(2024, 4, 3)), ("12/25/2024", dt.date(2024, 12, 25)),
    ("25/12/2024", dt.date(2024, 12, 25)), ("2024-02-29", dt.date(2024, 2, 29)),
    (" 2024-01-05\t", dt.date(2024, 1, 5)),
    ("2023-02-29", None), ("24-01-05", None), ("1/2/24", None), ("2024/01/05", None), ("12-25-2024", None),
    ("2024-01-05 10:00", None), ("2024-001-05", None), ("0000-01-01", None), ("", None), (None, None),
    ("n/a", None), ("pending", None), ("2024-13-01", None),
])
def test_parse_date(spark, value, expected):
    assert one(spark, value, parse_date) == expected


@pytest.mark.parametrize("value,expected", [
    ("2024-01-5\x00", None), ("2024-1 -01", None), ("2024-01- 5", None), ("2024-01-T5", None), ("+024-01-05", None),
    ("0000-02-03", None), ("2024-02-30", None), ("2024-01-٠5", None), ("2024-12-31", dt.date(2024, 12, 31)),
])
def test_only_digits_make_a_full_date(spark, value, expected):
    """Values of the length of a full ISO date, made up for this test."""
    assert one(spark, value, parse_date) == expected


def test_extended_formats(spark):
    assert one(spark, "2024/01/05", lambda c: parse_date(c, EXTENDED_DATE_FORMATS)) == dt.date(2024, 1, 5)
    assert one(spark, "2024-01-05 10:30", lambda c: parse_date(c, EXTENDED_DATE_FORMATS)) == dt.date(2024, 1, 5)
    assert one(spark, "2024-01-05 25:30", lambda c: parse_date(c, EXTENDED_DATE_FORMATS)) is None


@pytest.mark.parametrize("value,outcome,ambiguous", [
    ("03/04/2024", "d/M/yyyy", True), ("12/25/2024", "M/d/yyyy", False), ("25/12/2024", "d/M/yyyy", False),
    ("04/04/2024", "d/M/yyyy", False), ("2024-01-05", "yyyy-M-d", False), (None, "null", False),
    ("", "unparseable", False),
])
def test_date_profile(spark, value, outcome, ambiguous):
    assert one(spark, value, date_outcome) == outcome
    assert one(spark, value, is_ambiguous) is ambiguous


@pytest.mark.parametrize("value,expected", [
    ("45", 45), ("+7", 7), ("-3", -3), ("1_000", 1000), (" 61", 61), ("45.0", 0), ("1e2", 0), ("1__0", 0),
    ("x", 0), ("", 0), (None, 0), ("99999999999999999999", 0),
])
def test_coerce_integer(spark, value, expected):
    assert one(spark, value, coerce_integer) == expected


@pytest.mark.parametrize("value,expected", [
    ("1e3", 1000.0), (".5", 0.5), ("-2", -2.0), ("12_000", 12000.0), ("14793.08", 14793.08), ("1e4", 10000.0),
    ("1,000", 0.0), ("1.5d", 0.0), ("0x1p3", 0.0), ("", 0.0), (None, 0.0), ("nan", 0.0), ("inf", 0.0),
    ("free", 0.0), ("1e999", 0.0),
])
def test_coerce_double(spark, value, expected):
    assert one(spark, value, coerce_double) == expected


@pytest.mark.parametrize("value,expected", [
    ("o'neil", "O'Neil"), ("navi-mumbai", "Navi-Mumbai"), ("MRI scan", "Mri Scan"), ("3rd wing", "3Rd Wing"),
    ("children's", "Children'S"), ("  é école ", "É École"), (None, ""),
])
def test_title_case(spark, value, expected):
    assert one(spark, value, clean_name) == expected


@pytest.mark.parametrize("value,expected", [("fEMALE", "Female"), ("non binary", "Non binary"), ("", "")])
def test_capitalize(spark, value, expected):
    assert one(spark, value, capitalize_first) == expected


@pytest.mark.parametrize("value,expected", [
    ("true", True), ("TRUE", True), (" true", False), ("1", False), ("yes", False), ("", False), (None, False),
])
def test_flag(spark, value, expected):
    assert one(spark, value, parse_flag) is expected


@pytest.mark.parametrize("age,band", [
    (-1, "Paediatric"), (0, "Paediatric"), (17, "Paediatric"), (18, "Young Adult"), (39, "Young Adult"),
    (40, "Middle-Aged"), (59, "Middle-Aged"), (60, "Senior"), (None, "Senior"),
])
def test_age_band(spark, age, band):
    assert one(spark, age, age_band, "bigint") == band


@pytest.mark.parametrize("cost,band", [
    (-1.0, "Low"), (4999.99, "Low"), (5000.0, "Medium"), (19999.99, "Medium"), (20000.0, "High"),
    (49999.99, "High"), (50000.0, "Critical"), (None, "Critical"),
])
def test_cost_band(spark, cost, band):
    assert one(spark, cost, cost_band, "double") == band
