"""Series offsets, pressure corrections, inch factors and the regional index, worked out by hand on made-up rows."""

import datetime
from decimal import Decimal

import pytest

from almanac.plans.climate import regional_anomalies
from almanac.plans.homogenize import overlap_offsets
from almanac.plans.pressure_quality import corrected, inch_factors
from almanac.sources.archive import open_archive
from tests.archive_builder import STATION, write_archive


def day(n: int) -> datetime.date:
    return datetime.date(1990, 1, n)


def test_overlap_offsets(spark):
    rows = [(1, day(1), "manual", 1.0), (1, day(2), "manual", 1.0), (1, day(2), "manual", 2.0), (1, day(2), "automated", 2.0),
            (1, day(5), "manual", 3.0), (1, day(5), "automated", None),   # days 3 and 4 have no rows: still one overlap
            (1, day(6), "automated", 9.0), (1, day(7), "manual", 0.0), (1, day(7), "automated", 4.0),
            (2, day(1), "manual", 0.0), (2, day(1), "automated", 1.0)]    # never a single series: no switch
    got = overlap_offsets(spark.createDataFrame(rows, "station_id bigint, date date, series string, noon double"), ("noon",))
    assert sorted(map(tuple, got.collect())) == [
        (1, "noon", day(2), day(5), "manual", "automated", 1, 0.5),
        (1, "noon", day(7), day(7), "automated", None, 1, 4.0)]


def test_overlap_offsets_do_not_sort_rows_to_aggregate_days(spark):
    rows = spark.createDataFrame([], "station_id bigint, date date, series string, noon double")
    plan = overlap_offsets(rows, ("noon",))._jdf.queryExecution().sparkPlan().toString()
    days = [line for line in plan.splitlines() if "Aggregate" in line and "avg(" in line and "automated" in line]
    assert days and not [line for line in days if "SortAggregate" in line]


def test_corrections_add_up_and_lose_no_row(spark):
    rows = spark.createDataFrame(
        [("a", 1, 7, 1996, 1, 1, 1000.1, None, 999.99), ("a", 1, 7, 1996, 1, 1, 1000.1, None, 999.99),  # a repeated line
         ("a", 2, 7, 1996, 2, 30, 1000.0, 1.0, 1.0), ("a", 3, 7, 1995, 12, 31, 1000.0, 1.0, 1.0),
         ("b", 1, None, 1996, 1, 1, 1000.0, 1.0, 1.0), ("a", 4, 7, 2000, 12, 31, 1000.0, 1.0, 1.0)],
        "path string, line_no bigint, station_id bigint, year int, month int, day int, "
        "morning_pressure_hpa double, noon_pressure_hpa double, evening_pressure_hpa double")
    offsets = spark.createDataFrame(
        [(7, datetime.date(1990, 1, 1), datetime.date(1996, 1, 1), 0.1), (7, datetime.date(1996, 1, 1), datetime.date(1996, 1, 1), 0.2),
         (7, datetime.date(1999, 1, 1), datetime.date(1998, 1, 1), 50.0), (8, datetime.date(1990, 1, 1), datetime.date(2010, 1, 1), 9.0)],
        "station_id bigint, valid_from date, valid_to date, offset_hpa double")
    got = sorted(((r["path"], r["line_no"]), r["morning_pressure_hpa"], r["noon_pressure_hpa"], r["evening_pressure_hpa"],
                  r["correction_hpa"]) for r in corrected(rows, offsets).collect())
    assert got == [(("a", 1), 1000.4, None, 1000.29, 0.3)] * 2 + [
        (("a", 2), 1000.0, 1.0, 1.0, None), (("a", 3), 1000.0, 1.0, 1.0, None), (("a", 4), 1000.0, 1.0, 1.0, None),
        (("b", 1), 1000.0, 1.0, 1.0, None)]


def test_inch_factors(spark):
    inches = "1859   1  1  300.00  10.0 300.00  300.00  10.0    NaN  300.00  10.0300.00"
    later = "1961   1  11010.00    NaN1020.0"
    assert len(inches) == 73 and len(later) == 31
    archive = open_archive(spark, write_archive(spark, {"s/a_1859_1861.txt": ("P2", [inches]), "s/a_1961_2012.txt": ("P5", [later])}))
    got = {r["inch_factor"]: r for r in inch_factors(archive, (Decimal("33.86389"), Decimal("34"))).collect()}
    assert {(r["station_id"], r["readings"], r["later_mean"]) for r in got.values()} == {(STATION, 2, 1015.0)}
    assert got[33.86389]["converted_mean"] == 1015.92 and got[34.0]["converted_mean"] == 1020.0
    assert got[34.0]["difference"] == 5.0


def test_regional_anomalies(spark):
    days = [(1, datetime.date(1970, 1, 1), 0.0), (1, datetime.date(1970, 1, 2), 2.0), (1, datetime.date(2000, 1, 9), 3.0),
            (2, datetime.date(1970, 1, 1), 5.0), (2, datetime.date(2000, 1, 1), 9.0),
            (3, datetime.date(1970, 1, 1), 5.0), (3, datetime.date(2000, 1, 1), 4.0),
            (4, datetime.date(2000, 1, 1), 30.0), (5, datetime.date(1970, 1, 1), 1.0)]  # no normal; not registered
    daily = spark.createDataFrame(days, "station_id bigint, date date, daily_mean double")
    stations = spark.createDataFrame([(1, 0.0, 0.0), (2, 4.9, 4.9), (3, 60.0, -0.1), (4, 0.0, 0.0)],
                                     "station_id bigint, latitude double, longitude double")
    got = {r["year"]: r for r in regional_anomalies(daily, stations).collect()}
    assert set(got) == {1970, 2000} and got[1970]["anomaly"] == pytest.approx(0)
    # Cell of stations 1 and 2: (2 + 4) / 2 = 3 at 2.5 degrees; cell of station 3: -1 at 62.5 degrees.
    near, far = 0.9990482, 0.4617486
    assert (got[2000]["stations"], got[2000]["cells"]) == (3, 2)
    assert got[2000]["anomaly"] == pytest.approx((3 * near - far) / (near + far), abs=1e-6)
