"""Golden lines for all eight layouts and the historical P3 reading (values invented for the tests)."""

import pytest

from almanac.operators.decode import decode, decode_mixed
from almanac.operators.layouts import LAYOUTS, P3, P3_LEGACY, PRESSURE_COLUMNS, TEMPERATURE_COLUMNS

N = None
GOLDEN = [
    ("T1", " 1756   1   1    -8.7 -10.3   -9.0", (1756, 1, 1, -8.7, -10.3, -9.0)),
    ("T1", " 1756   2  29     0.5   3.0    NaN", (1756, 2, 29, 0.5, 3.0, N)),
    ("T2", "1859  1  1  -2.5   1.0 -11.2 -12.0   1.5", (1859, 1, 1, -2.5, 1.0, -11.2, -12.0, 1.5)),
    ("T2", "1960 12 31 0.125     2  -0.4   NaN   NaN", (1960, 12, 31, 0.13, 2.0, -0.4, N, N)),
    ("T3", "1961  7 15  15.2  21.0  17.4  12.1  22.3  17.6", (1961, 7, 15, 15.2, 21.0, 17.4, 12.1, 22.3, 17.6)),
    ("T3", "2013  1  1  -1.0   0.4  -0.6  -2.2   0.9   -0.5", (2013, 1, 1, -1.0, 0.4, -0.6, -2.2, 0.9, -0.5)),
    ("P1", "1756   1  1  25.31    4.0  25.35    6.5  25.40    5.0", (1756, 1, 1, 25.31, 4.0, 25.35, 6.5, 25.4, 5.0)),
    ("P1", "1858  12 31  24.98    NaN  25.02    NaN  25.10", (1858, 12, 31, 24.98, N, 25.02, N, 25.1, N)),
    ("P2", "1859   1  1   255.0  12.0  254.5   300.0  13.5  256.1   250.0  12.5 249.4",
     (1859, 1, 1, 863.53, 12.0, 861.84, 1015.92, 13.5, 867.25, 846.6, 12.5, 844.57)),
    ("P4", "  1938   1   1  1013.2   998.7 1001.0", (1938, 1, 1, 1013.2, 998.7, 1001.0)),
    ("P5", "1961  1  1 1013.2  998.7 1001.0", (1961, 1, 1, 1013.2, 998.7, 1001.0)),
    ("P5", "2017  12 31    NaN  998.71001.0", (2017, 12, 31, N, 998.7, 1001.0)),
    ("P3", "  1862   1   1  750.0  755.0 760.0", (1862, 1, 1, 999.92, 1006.59, 1013.25)),
    ("P3_LEGACY", "  1862   1   1  750.0  755.0 760.0", (1862, 1, 1, 1006.59, 1006.59, 1013.25)),
]


@pytest.mark.parametrize("code,line,expected", GOLDEN)
def test_golden_line(spark, code, line, expected):
    lay = P3_LEGACY if code == "P3_LEGACY" else LAYOUTS[code]
    row = decode(spark.createDataFrame([(line,)], "value string"), lay).first()
    assert not row["malformed"], row["problem"]
    assert tuple(row[c] for c in lay.columns) == expected


def test_mixed_decode_matches_single_layout(spark):
    lines = [(code, line) for code, line, _ in GOLDEN if code != "P3_LEGACY"]
    df = spark.createDataFrame(lines, "layout string, value string")
    t = decode_mixed(df.where("layout like 'T%'"), [LAYOUTS[c] for c in ("T1", "T2", "T3")], TEMPERATURE_COLUMNS,
                     keep=["layout", "value"]).collect()
    p = decode_mixed(df.where("layout like 'P%'"), [LAYOUTS[c] for c in ("P1", "P2", "P3", "P4", "P5")],
                     PRESSURE_COLUMNS, keep=["layout", "value"]).collect()
    expected = {(code, line): exp for code, line, exp in GOLDEN}
    for row in t + p:
        lay = LAYOUTS[row["layout"]]
        assert not row["malformed"]
        assert tuple(row[c] for c in lay.columns) == expected[(row["layout"], row["value"])]
    assert len(t) + len(p) == len(lines)


T2_LINE = "1859  1  1  -2.5   1.0 -11.2 -12.0   1.5"
P5_LINE = "2017  12 31    NaN  998.71001.0"


@pytest.mark.parametrize("code,line,problem", [
    ("T2", T2_LINE[:-1], "short_line"),
    ("T2", T2_LINE[:11] + " " * 6 + T2_LINE[17:], "morning"),
    ("T2", T2_LINE[:11] + "   abc" + T2_LINE[17:], "morning"),
    ("T2", "18x9  1  1  -2.5   1.0 -11.2 -12.0   1.5", "year"),
    ("T3", "1961  7 15  15.2  21.0  17.4  12.1  22.3", "estimated_diurnal_mean"),
    ("T3", "1961  7 15  15.2  21.0  17.4  12.1  22.3  17.6 *", "estimated_diurnal_mean"),
    ("T1", " 1756   1   1     abc -10.3   -9.0", "morning"),
    ("P5", P5_LINE[:-1], "short_line"),
    ("P5", P5_LINE[:11] + " " * 7 + P5_LINE[18:], "morning_pressure_hpa"),
    ("P1", "1858  12 31  24.98    NaN  25.02    NaN  25.10 corr", "evening_baro_temp"),
])
def test_malformed_lines(spark, code, line, problem):
    lay = LAYOUTS[code]
    row = decode(spark.createDataFrame([(line,)], "value string"), lay).first()
    assert row["malformed"] and row["problem"] == problem


def test_blank_text_reading_is_null_not_malformed(spark):
    row = decode(spark.createDataFrame([(" 1756   1   1         -10.3   -9.0",)], "value string"), LAYOUTS["T1"]).first()
    assert not row["malformed"] and row["morning"] is None


def test_later_long_line_is_fine_and_month_13_kept(spark):
    row = decode(spark.createDataFrame([("1859 13  1  -2.5   1.0 -11.2 -12.0   1.5 *",)], "value string"),
                 LAYOUTS["T2"]).first()
    assert not row["malformed"] and row["month"] == 13


def test_p3_legacy_ignores_junk_morning(spark):
    line = "  1862   1   1  xx.x   755.0 760.0"
    assert decode(spark.createDataFrame([(line,)], "value string"), P3).first()["malformed"]
    assert not decode(spark.createDataFrame([(line,)], "value string"), P3_LEGACY).first()["malformed"]


def test_mixed_decode_trims_tabs_and_controls_but_not_no_break_space(spark):
    tabbed = "1859\t 1  1 \t-2.5   1.0 -11.2 -12.0   1.5"
    nbsp = "1859  1  1  -2.5   1.0 -11.2 -12.0   1.5"
    df = spark.createDataFrame([("T2", tabbed), ("T2", nbsp)], "layout string, value string")
    rows = {r["value"]: r for r in decode_mixed(df, [LAYOUTS["T2"]], TEMPERATURE_COLUMNS, keep=["value"]).collect()}
    assert not rows[tabbed]["malformed"] and rows[tabbed]["morning"] == -2.5
    assert rows[nbsp]["malformed"] and rows[nbsp]["problem"] == "morning"


# Golden lines in the legacy text format (values made up for the tests).
AS_TEXT = [
    ("T1", " 1756   1   1    -8.7 -10.3   -9.0", (1756, 1, 1, "-8.7", "-10.3", "-9.0")),
    ("T1", " 1756   2  29     0.5   3.0    NaN", (1756, 2, 29, "0.5", "3.0", "NaN")),
    ("T2", "1859  1  1  -2.5   1.0 -11.2 -12.0   1.5", (1859, 1, 1, "-2.50", "1.00", "-11.20", "-12.00", "1.50")),
    ("T2", "1960 12 31 0.125     2  -0.4   NaN   NaN", (1960, 12, 31, "0.13", "2.00", "-0.40", "NaN", "NaN")),
    ("T3", "2013  1  1  -1.0   0.4  -0.6  -2.2   0.9   -0.5",
     (2013, 1, 1, "-1.00", "0.40", "-0.60", "-2.20", "0.90", "-0.50")),
    ("P1", "1756   1  1  25.31    4.0  25.35    6.5  25.40    5.0",
     ("1756", "1", "1", "25.31", "4.0", "25.35", "6.5", "25.40", "5.0")),
    ("P1", "1858  12 31  24.98    NaN  25.02    NaN  25.10", ("1858", "12", "31", "24.98", "NaN", "25.02", "NaN", "25.10", "")),
    ("P2", "1859   1  1   255.0  12.0  254.5   300.0  13.5  256.1   250.0  12.5 249.4",
     ("1859", "1", "1", "863.53", "12.0", "861.84", "1015.92", "13.5", "867.25", "846.60", "12.5", "844.57")),
    ("P3_LEGACY", "  1862   1   1  750.0  755.0 760.0", ("1862", "1", "1", "1006.59", "1006.59", "1013.25")),
    ("P4", "  1938   1   1  1013.2   998.7 1001.0", ("1938", "1", "1", "1013.2", "998.7", "1001.0")),
    ("P5", "1961  1  1 1013.2  998.7 1001.0", ("1961", "1", "1", "1013.20", "998.70", "1001.00")),
    ("P5", "2017  12 31    NaN  998.71001.0", ("2017", "12", "31", "NaN", "998.70", "1001.00")),
]


@pytest.mark.parametrize("code,line,expected", AS_TEXT)
def test_golden_line_as_text(spark, code, line, expected):
    lay = P3_LEGACY if code == "P3_LEGACY" else LAYOUTS[code]
    row = decode(spark.createDataFrame([(line,)], "value string"), lay, as_text=True).first()
    assert tuple(row[c] for c in lay.columns) == expected
