"""Column functions: trimming, slicing, parsing, rounding, conversions, calendar and paths."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from almanac.functions import numbers as N
from almanac.functions.calendar import is_real_date
from almanac.functions.sql import register_conversions
from almanac.functions.text import control_trim, slice_text


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize("text,expected", [("0.125", 0.13), ("-0.125", -0.13), ("1013.2", 1013.2),
                                           ("1.005", 1.01), ("2", 2.0)])
def test_round_half_up(spark, text, expected):
    assert one(spark, N.as_double(N.round_half_up(N.parse_decimal(F.col("v")))), text) == expected


@pytest.mark.parametrize("text,expected", [("1.101", 1.11), ("1.1", 1.1), ("-1.231", -1.24), ("0.125", 0.13),
                                           ("-0.001", -0.01), ("0", 0.0)])
def test_round_away_from_zero(spark, text, expected):
    assert one(spark, N.as_double(N.round_away_from_zero(N.parse_decimal(F.col("v")))), text) == expected


@pytest.mark.parametrize("text,expected", [("300.0", 1015.92), ("256.1", 867.25), ("255.0", 863.53), ("250.0", 846.6)])
def test_tenth_inch_to_hpa(spark, text, expected):
    assert one(spark, N.as_double(N.tenth_inch_to_hpa(N.parse_decimal(F.col("v")))), text) == expected


@pytest.mark.parametrize("text,expected", [("760.0", 1013.25), ("755.0", 1006.59), ("750.0", 999.92)])
def test_mmhg_to_hpa(spark, text, expected):
    assert one(spark, N.as_double(N.mmhg_to_hpa(N.parse_decimal(F.col("v")))), text) == expected


@pytest.mark.parametrize("text,status", [
    ("NaN", "missing"), ("12", "number"), ("-0.5", "number"), ("+.5", "number"), ("", "invalid"),
    ("1,5", "invalid"), ("9.9.9", "invalid"), ("−1.0", "invalid"), ("1.", "invalid"), ("nan", "invalid"),
    ("1e5", "invalid"), ("O.5", "invalid"), (None, "invalid")])
def test_reading_status(spark, text, status):
    assert one(spark, N.reading_status(F.col("v")), text) == status


@pytest.mark.parametrize("text,expected", [("1859", 1859), ("+5", 5), ("-3", -3), ("1.5", None), ("1_0", None),
                                           ("", None), ("x", None), ("99999999999", None)])
def test_parse_integer(spark, text, expected):
    assert one(spark, N.parse_integer(F.col("v")), text) == expected


def test_control_trim_keeps_no_break_space(spark):
    assert one(spark, control_trim(F.col("v")), "\t 12.5 \x01") == "12.5"
    assert one(spark, control_trim(F.col("v")), " 12.5 ") == " 12.5"
    assert one(spark, control_trim(F.col("v")), " a  b ") == "a  b"


def test_slice_past_end(spark):
    assert one(spark, slice_text(F.col("v"), 2, 5), "abcdef") == "cde"
    assert one(spark, slice_text(F.col("v"), 4, 10), "abcdef") == "ef"
    assert one(spark, slice_text(F.col("v"), 6, 10), "abcdef") is None
    assert one(spark, slice_text(F.col("v"), 3, None), "abcdef") == "def"


@pytest.mark.parametrize("y,m,d,ok", [(2000, 2, 29, True), (1900, 2, 29, False), (2001, 4, 31, False),
                                      (1756, 13, 1, False), (1756, 1, 0, False), (2017, 12, 31, True)])
def test_real_dates(spark, y, m, d, ok):
    df = spark.createDataFrame([(y, m, d)], "y int, m int, d int")
    assert df.select(is_real_date(F.col("y"), F.col("m"), F.col("d"))).first()[0] is ok


def test_sql_functions(spark):
    register_conversions(spark)
    row = spark.sql("SELECT tenth_inch_to_hpa('300.0') a, mmhg_to_hpa('755.0') b, mmhg_to_hpa('NaN') c, "
                    "tenth_inch_to_hpa('junk') d, mmhg_to_hpa(760.0) e").first()
    assert (row.a, row.b, row.c, row.d, row.e) == (1015.92, 1006.59, None, None, 1013.25)
    assert Decimal("1.33322") == N.MMHG_HPA
