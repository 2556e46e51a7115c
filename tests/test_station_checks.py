"""Climate indices, quality flags, revisions, breaks and conversions, worked out by hand on made-up rows."""

import datetime
import random
import statistics

import pytest

from almanac.plans.backfill import backfilled, fitted_means
from almanac.plans.barometer import in_hpa, pressure_changes
from almanac.plans.breaks import split_points, station_shifts
from almanac.plans.flags import flagged_readings
from almanac.plans.indices import climate_indices, warming_rates
from almanac.plans.revisions import first_deliveries, revisions

OBSERVED = ("path string, line_no bigint, station_id bigint, year int, month int, day int, morning double, noon double, "
            "evening double, tmin double, tmax double, estimated_diurnal_mean double")


def observed(spark, rows):
    return spark.createDataFrame(rows, OBSERVED)


def test_fitted_daily_means(spark):
    # In January the mean is 1 + 0.5 morning + 0.25 noon + 0.2 evening; February has too few days for a fit.
    rng = random.Random(1)
    rows = []
    for n in range(40):
        m, k, e = (rng.randrange(-80, 80) * 0.2 for _ in range(3))
        rows.append(("a", n, 1, 1970, 1, 40, m, k, e, None, None, round(1 + 0.5 * m + 0.25 * k + 0.2 * e, 2)))
    rows += [("a", 100 + n, None, 1970, 2, 1, 1.0, 2.0, float(n), None, None, 5.0) for n in range(3)]
    todo = [("b", 1, 1, 1800, 1, 1, 4.0, 8.0, 5.0, None, None, None), ("b", 2, 1, 1800, 2, 1, 4.0, 8.0, 5.0, None, None, None),
            ("b", 3, 1, 1800, 1, 1, None, 8.0, 5.0, None, None, None), ("b", 4, 1, 1800, 13, 1, 4.0, 8.0, 5.0, None, None, None)]
    fits = fitted_means(observed(spark, rows))
    assert set(fits) == {1} and fits[1] == pytest.approx([1, 0.5, 0.25, 0.2], abs=2e-3)
    got = {(r.path, r.line_no): (r.diurnal_mean, r.source) for r in backfilled(observed(spark, rows + todo), fits).collect()}
    assert len(got) == len(rows) + len(todo)
    assert got["b", 1] == (pytest.approx(6, abs=0.02), "estimated") and got["a", 100] == (5.0, "reported")
    assert got["b", 2] == got["b", 3] == got["b", 4] == (None, None)
    assert fitted_means(observed(spark, [])) == {}
    assert backfilled(observed(spark, todo), {}).where("diurnal_mean IS NULL").count() == 4


def test_barometer_readings_in_hpa(spark):
    schema = ("path string, line_no bigint, layout string, station_id bigint, year int, month int, day int, "
              + ", ".join(f"{s}_{c} double" for s in ("morning", "noon", "evening") for c in ("baro_raw", "baro_temp", "pressure_hpa")))
    rows = [("a", 1, "P1", 1, 1800, 1, 1, 25.6, 10.0, None, 25.6, None, None, None, 10.0, None),
            ("b", 1, "P4", 1, 1940, 2, 30, None, None, 1000.1, None, None, None, None, None, 999.9)]
    got = [tuple(r)[-3:] for r in in_hpa(spark.createDataFrame(rows, schema)).orderBy("path").collect()]
    assert got == [(1011.49, None, None), (1000.1, None, 999.9)]


def test_pressure_changes(spark):
    def row(day, morning, noon=None):
        return ("a", 1, "P5", 1, day.year, day.month, day.day, morning, noon, None)

    start = datetime.date(1969, 12, 31)
    days = [start + datetime.timedelta(n) for n in range(22)]
    rows = [row(d, 1000.0 + n * (n + 1) / 2) for n, d in enumerate(days)]          # changes of 1, 2, ... 21, all in 1970
    rows += [row(days[-1], 1231.0), row(datetime.date(1970, 3, 1), 5.0, 1.0), row(datetime.date(1970, 3, 2), None, 1.5)]
    schema = ("path string, line_no bigint, layout string, station_id bigint, year int, month int, day int, "
              "morning_pressure_hpa double, noon_pressure_hpa double, evening_pressure_hpa double")
    got = pressure_changes(spark.createDataFrame(rows, schema)).collect()
    # 22 changes with noon's 0.5: 21 of them make 95.5%, all 22 are needed for 99%.
    assert [tuple(r) for r in got] == [(1, 1970, 22, 20.0, 21.0, 21.0)]


def test_climate_indices(spark):
    def year(station, of, temperature, skipped=()):
        day = datetime.date(of, 1, 1)
        while day.year == of:
            if day not in skipped:
                low = float(temperature(day))
                yield station, day, low, low + 4
            day += datetime.timedelta(1)

    first, cold = datetime.date(2001, 3, 1), datetime.date(2001, 10, 1)
    rows = list(year(1, 2001, lambda d: 10 if first <= d < cold else -10))
    rows += [(1, datetime.date(2001, 7, 7), None, 26.0), (1, datetime.date(2001, 7, 7), 21.0, None)]  # repeated: low stays 10
    rows += year(2, 2000, lambda d: 3)                                    # just 5 degrees on average: no season
    rows += year(3, 2000, lambda d: 22, {datetime.date(2000, 1, n) for n in range(1, 16)})
    rows += year(4, 2000, lambda d: 22, {datetime.date(2000, 1, n) for n in range(1, 17)})
    rows.append((5, datetime.date(2000, 1, 1), None, None))
    got = {r[0]: tuple(r)[2:] for r in climate_indices(spark.createDataFrame(rows, "station_id bigint, date date, tmin double, tmax double")).collect()}
    season = (cold - first).days
    assert got == {1: (365, 365, 365 - season, 365 - season, 1, 0, season), 2: (366, 366, 0, 0, 0, 0, 0),
                   3: (351, 351, 0, 0, 351, 351, 351), 4: (350, 350, 0, 0, 350, 350, None), 5: (0, 0, None, None, None, None, None)}


def test_warming_rates(spark):
    means = [(1, datetime.date(1900, 1, 5), 0.0), (1, datetime.date(1900, 1, 6), 2.0), (1, datetime.date(1910, 1, 1), 3.0),
             (1, datetime.date(1920, 1, 1), 2.0), (1, datetime.date(1905, 7, 1), 20.0), (1, datetime.date(1906, 7, 1), 20.4),
             (2, datetime.date(1900, 1, 1), 1.0), (2, datetime.date(1901, 2, 1), 9.0), (1, datetime.date(1930, 1, 1), None)]
    got = warming_rates(spark.createDataFrame(means, "station_id bigint, date date, daily_mean double")).collect()
    # Slopes a year: 0.2, 0.05 and -0.1 in January, 0.4 in July.
    assert [tuple(r)[:5] for r in got] == [(1, 1900, 1920, 5, 4)] and got[0].degrees_per_decade == pytest.approx(1.25)


@pytest.mark.parametrize("block", [10, 65_536])
def test_quality_flags(spark, block):
    def line(n, morning, tmin=None, tmax=None, station=1, month=1):
        return ("a", n, station, 1900, month, 31, morning, None, None, tmin, tmax, None)

    rows = [line(n, 1.0 + n % 3) for n in range(1, 31)] + [line(n, 4.0) for n in range(31, 41)]
    rows += [line(41, 40.0), line(42, None), line(43, 40.0), line(44, 2.0, 3.0), line(45, 2.0, None, 1.9)]
    rows += [line(46, 30.0), line(47, 2.0)] + [("b", n, None, 1900, 1, 1, 7.0, None, None, None, None, None) for n in range(1, 20)]
    got = {(r.line_no, r.flag) for r in flagged_readings(observed(spark, rows), block).collect()}
    values = [r[6] for r in rows if r[2] and r[6] is not None]
    middle = statistics.median(values)
    spread = statistics.median(abs(v - middle) for v in values)
    outliers = {(r[1], "outlier") for r in rows if r[2] and r[6] is not None and abs(r[6] - middle) > 5 * spread}
    assert {n for n, _ in outliers} == {41, 43, 46}
    assert got == outliers | {(n, "streak") for n in range(31, 41)} | {(46, "spike"), (44, "outside_range"), (45, "outside_range")}


def test_revisions(spark):
    day = datetime.date(1900, 1, 1)
    rows = [("z", 1, "x", 1, 7, "manual", day, 1.0, 5.0), ("z", 2, "y", 1, 7, "manual", day, None, 5.0),
            ("z", 3, "v", 1, 7, "manual", day, 2.0, 5.0), ("a", 1, "w", 2, 7, "manual", day, 1.0, 6.0),
            ("c", 1, "x", 3, 7, "manual", day, 1.0, 5.0), ("c", 2, "y", 3, 7, "manual", day, None, 5.0),
            ("c", 3, "v", 3, 7, "manual", day, 2.0, 5.0),                                     # a copy of z that came later
            ("d", 1, "u", 4, 7, None, day, 9.0, 9.0), ("e", 1, "t", 4, 7, "automated", day, 8.0, 8.0)]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, value string, arrived int, station_id bigint, series string, "
                                        "date date, noon double, tmax double")
    got = sorted(tuple(r)[3:] for r in revisions(first_deliveries(lines), ["noon", "tmax"]).collect())
    assert got == [("noon", 1, 1.0, 2.0, "z", 3, 1), ("noon", 2, 2.0, 1.0, "a", 1, 2), ("tmax", 1, 5.0, 6.0, "a", 1, 2)]


def _plain_splits(values, at=0):
    """The same test, step by step."""
    n, spread = len(values), statistics.pstdev(values) if values else 0
    if n < 24 or spread < 1e-9:
        return {}
    z = [(v - statistics.fmean(values)) / spread for v in values]
    best, k = max((k * statistics.fmean(z[:k]) ** 2 + (n - k) * statistics.fmean(z[k:]) ** 2, -k) for k in range(12, n - 11))
    if best <= 10:
        return {}
    return {at - k: best} | _plain_splits(values[:-k], at) | _plain_splits(values[-k:], at - k)


def test_split_points():
    rng = random.Random(3)
    for length in (0, 1, 23, 24, 60, 300):
        for shift in (0, 1, 4):
            values = [rng.gauss(shift * (n * 3 // max(length, 1)), 1) for n in range(length)]
            assert split_points(values) == pytest.approx(dict(sorted(_plain_splits(values).items())))
    assert split_points([5.0] * 100) == {}


def test_station_shifts(spark):
    rng = random.Random(5)
    weather = {(y, m): rng.gauss(0, 3) for y in range(1950, 1960) for m in range(1, 13)}
    rows = [(s, y, m, w + rng.gauss(0, 0.1) + (2 if s == 3 and (y, m) >= (1955, 4) else 0))
            for (y, m), w in weather.items() for s in range(1, 12)]
    rows.append((3, 1900, 1, 50.0))  # no other station to compare with
    got = station_shifts(spark.createDataFrame(rows, "station_id bigint, year int, month int, anomaly double")).where("station_id = 3").collect()
    assert [(r.year, r.month) for r in got] == [(1955, 4)] and got[0]["shift"] == pytest.approx(2, abs=0.1)
