"""Publishing under supplied layouts and as text, and recovering lost files; all lines are made up for the tests."""

from __future__ import annotations

import datetime

from almanac.operators.layouts import NUMBER, P1, P2, P3, P4, P5, T1, T2, Field, Gate, Layout
from almanac.plans.archive_publish import archive_text_publish, custom_layout_publish
from almanac.plans.recovery import lost_file_recovery
from tests.archive_builder import STATION, write_archive

T1_LINE = " 1756   1   1    -8.7 -10.3   -9.0"
T2_LINE = "1859  1  1  -2.5   1.0 -11.2 -12.0   1.5"
T3_LINE = "1961  7 15  15.2  21.0  17.4  12.1  22.3  17.6"


def line(lay, *values):
    """A line with each value at the right end of its field."""
    text = ""
    for fld, value in zip(lay.fields, values):
        text = text.ljust(fld.start) + str(value).rjust((fld.end or fld.start) - fld.start)
    return text


def test_remarks_are_kept(spark):
    folder = write_archive(spark, {
        "/a/old.txt": ("T1", [T1_LINE, T1_LINE + " \t storm,  hail ", T1_LINE + "   "]),
        "/a/mid.txt": ("T2", [T2_LINE, T2_LINE + "*" + "x" * 5000]),
        "/a/new.txt": ("T3", [T3_LINE]),
        "/a/bad.txt": ("T1", [T1_LINE, "junk"])})
    table = custom_layout_publish(spark, folder)
    assert table.columns == ["path", "line_no", "year", "month", "day", "morning", "noon", "evening", "remark", "tmin", "tmax",
                             "estimated_diurnal_mean"]
    remarks = {(r.path, r.line_no): r.remark for r in table.collect()}
    assert remarks == {("/a/old.txt", 1): None, ("/a/old.txt", 2): "storm,  hail", ("/a/old.txt", 3): None,
                       ("/a/mid.txt", 1): None, ("/a/mid.txt", 2): "*" + "x" * 5000, ("/a/new.txt", 1): None}


def test_layouts_of_the_caller(spark):
    snow = Layout("T1", "temperature", (*T1.fields[:3], Field("snow_cm", 15, 21, NUMBER)), min_length=21, gate=Gate("min", 21))
    folder = write_archive(spark, {"/a/snow.txt": ("T1", [" 1756   1   1    12.5"]), "/a/mid.txt": ("T2", [T2_LINE])})
    rows = custom_layout_publish(spark, folder, layouts=(snow, T2)).collect()
    assert {(r.path, r.year, r.snow_cm, r.tmax) for r in rows} == {("/a/snow.txt", 1756, 12.5, None), ("/a/mid.txt", 1859, None, 1.5)}


def test_every_layout_as_text(spark):
    folder = write_archive(spark, {
        "/t1": ("T1", [line(T1, 1756, "01", "+1", -8.7, "x,y", "NaN")]),
        "/t2": ("T2", [line(T2, 1859, 1, 1, -2.5, 1, "-.001", "NaN", "0.125")]),
        "/t3": ("T3", [T3_LINE + "\t"]),
        "/t3bad": ("T3", [T3_LINE[:-3] + "  x"]),
        "/p1": ("P1", [line(P1, 1756, 1, 1, 25.31, "??", 25.35, 6.5, "25.40", "")]),
        "/p2": ("P2", [line(P2, 1859, 1, 1, 255.0, "12.0", 254.5, 300.0, 13.5, 256.1, 250.0, 12.5, 249.4)]),
        "/p3": ("P3", [line(P3, 1862, 1, 1, 750.0, 755.0, 760.0)]),
        "/p4": ("P4", [line(P4, 1938, 1, 1, 1013.2, 998.7, "-")]),
        "/p5": ("P5", [line(P5, 1961, 1, 1, 1013.2, 998.7, 1001.0)])})
    rows = {r.path: {k: v for k, v in r.asDict().items() if v is not None and k not in ("path", "line_no", "layout")}
            for r in archive_text_publish(spark, folder).collect()}
    dates = dict(month="1", day="1")
    assert rows == {
        "/t1": dict(year="1756", morning="-8.7", noon="x,y", evening="NaN", **dates),
        "/t2": dict(year="1859", morning="-2.50", noon="1.00", evening="0.00", tmin="NaN", tmax="0.13", **dates),
        "/t3": dict(year="1961", month="7", day="15", morning="15.20", noon="21.00", evening="17.40", tmin="12.10", tmax="22.30",
                    estimated_diurnal_mean="17.60"),
        "/p1": dict(year="1756", morning_baro_raw="25.31", morning_baro_temp="??", noon_baro_raw="25.35", noon_baro_temp="6.5",
                    evening_baro_raw="25.40", evening_baro_temp="", **dates),
        "/p2": dict(year="1859", morning_baro_hpa="863.53", morning_baro_temp="12.0", morning_pressure_hpa="861.84",
                    noon_baro_hpa="1015.92", noon_baro_temp="13.5", noon_pressure_hpa="867.25", evening_baro_hpa="846.60",
                    evening_baro_temp="12.5", evening_pressure_hpa="844.57", **dates),
        "/p3": dict(year="1862", morning_pressure_hpa="999.92", noon_pressure_hpa="1006.59", evening_pressure_hpa="1013.25", **dates),
        "/p4": dict(year="1938", morning_pressure_hpa="1013.2", noon_pressure_hpa="998.7", evening_pressure_hpa="-", **dates),
        "/p5": dict(year="1961", morning_pressure_hpa="1013.20", noon_pressure_hpa="998.70", evening_pressure_hpa="1001.00", **dates),
    }


def test_lost_files_are_recovered(spark):
    folder = write_archive(spark, {
        "/a/QVA00000_temp_1859_1860.txt": ("T1", [T2_LINE, T2_LINE]),  # listed with the wrong layout
        "/a/QVA00000A_temp_1961_1962.txt": ("T2", [T3_LINE]),
        "/a/qva00000_temp_1756_1757.txt": ("T2", [T1_LINE]),  # no station has this code
        "/a/QVA00000_temp_1757_1758.txt": ("T1", [T1_LINE]),  # loaded as listed
        "/a/QVA00000_temp_1758_1759.txt": ("T2", [T1_LINE, "junk"]),  # bad under any layout
        "/a/QVA00000_odd.txt": ("T2", ["x" * 37])})  # no layout has this width
    unlisted = "/a/QVA00000_temp_1962_1963.txt"
    spark.createDataFrame([(unlisted, 1, T3_LINE)], "path string, line_no bigint, value string") \
        .write.mode("append").parquet(f"{folder}/temperature_lines.parquet")
    rows = {(r.path.rsplit("/")[-1], r.line_no): (r.declared_layout, r.layout, r.station_id, r.series, r.year, r.tmax)
            for r in lost_file_recovery(spark, folder).collect()}
    assert rows == {
        ("QVA00000_temp_1859_1860.txt", 1): ("T1", "T2", STATION, "manual", 1859, 1.5),
        ("QVA00000_temp_1859_1860.txt", 2): ("T1", "T2", STATION, "manual", 1859, 1.5),
        ("QVA00000A_temp_1961_1962.txt", 1): ("T2", "T3", STATION, "automated", 1961, 22.3),
        ("qva00000_temp_1756_1757.txt", 1): ("T2", "T1", None, None, 1756, None),
        ("QVA00000_temp_1962_1963.txt", 1): (None, "T3", STATION, "manual", 1961, 22.3)}


def test_inventory_counts_listings_of_any_layout(spark):
    from almanac.plans.quality import station_inventory

    when = datetime.datetime(2018, 5, 1, tzinfo=datetime.timezone.utc)
    folder = write_archive(spark, {"/a/one.txt": ("T1", [T1_LINE, T1_LINE]), "/a/two.txt": ("P3", ["junk"])},
                           [("/a/three.txt", "X9", STATION, "manual", when)])
    row = station_inventory(spark, folder).first()
    assert (row.files, row.loaded_files, row.temperature_rows, row.pressure_rows, row.first_year, row.last_year) == (3, 1, 2, 0, 1756, 1756)
