"""The merge of repeated, corrected and dual-series rows follows its precedence (rows made up for the test)."""

import datetime

from almanac.plans.homogenize import homogenized

UTC = datetime.timezone.utc
EARLY, LATE = datetime.datetime(2018, 1, 1, tzinfo=UTC), datetime.datetime(2019, 1, 1, tzinfo=UTC)
DAY = datetime.date(1990, 5, 17)
T_SCHEMA = ("station_id bigint, date date, series string, received_at timestamp, path string, line_no bigint, "
            "morning double, noon double, evening double, tmin double, tmax double, estimated_diurnal_mean double")
P_SCHEMA = ("station_id bigint, date date, series string, received_at timestamp, path string, line_no bigint, "
            "morning_pressure_hpa double, noon_pressure_hpa double, evening_pressure_hpa double")


def test_precedence(spark):
    t = spark.createDataFrame([
        (1, DAY, "automated", LATE, "a.txt", 5, 9.0, 9.0, 9.0, None, None, 9.0),
        (1, DAY, "manual", EARLY, "m.txt", 3, 1.0, None, 1.0, None, None, None),
        (1, DAY, "manual", EARLY, "m.txt", 40, 2.0, None, None, None, None, None),  # correction re-sent later
        (1, DAY, None, LATE, "u.txt", 1, 7.0, 7.0, 7.0, 7.0, 7.0, 7.0),
    ], T_SCHEMA)
    p = spark.createDataFrame([(1, DAY, "manual", EARLY, "p.txt", 1, 1000.0, None, 1001.0)], P_SCHEMA)
    got = {r["reading"]: r for r in homogenized(t, p).collect()}
    assert got["morning"]["value"] == 2.0 and got["morning"]["source_line_no"] == 40
    assert got["noon"]["value"] == 9.0 and got["noon"]["source_series"] == "automated"
    assert got["evening"]["value"] == 1.0 and got["evening"]["candidates"] == 3
    assert got["tmin"]["value"] == 7.0 and got["tmin"]["source_series"] is None
    assert got["estimated_diurnal_mean"]["value"] == 9.0
    assert got["morning_pressure_hpa"]["value"] == 1000.0
    assert "noon_pressure_hpa" not in got
    assert not got["morning"]["candidates_agree"]


def test_series_breaks(spark):
    from almanac.plans.homogenize import series_breaks

    rows = [(1, 1990, 5, 17, "noon", 1.0, "manual"), (1, 1990, 5, 18, "noon", 2.0, "automated"),
            (1, 1990, 5, 20, "noon", 2.5, "automated"), (1, 1990, 5, 21, "noon", 1.5, "manual"),
            (1, 1990, 5, 22, "noon", 1.0, None), (2, 1990, 5, 17, "noon", 0.0, "manual")]
    merged = spark.createDataFrame(rows, "station_id bigint, year int, month int, day int, reading string, "
                                         "value double, source_series string")
    got = sorted((r["day"], r["from_series"], r["to_series"], r["days_since_previous"], r["jump"])
                 for r in series_breaks(merged).collect())
    assert got == [(18, "manual", "automated", 1, 1.0), (21, "automated", "manual", 1, -1.0)]
