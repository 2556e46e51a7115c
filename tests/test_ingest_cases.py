"""Whole-file validation: width gates, malformed lines, missing files, duplicate listings.

All archive contents here are made up for the tests.
"""

import datetime

from pyspark.sql import functions as F

from almanac.operators.ingest import Ingest, ingest_report
from almanac.sources.archive import open_archive
from tests.archive_builder import STATION, write_archive

T2_OK = "1859  1  1  -2.5   1.0 -11.2 -12.0   1.5"
T3_OK = "1961  7 15  15.2  21.0  17.4  12.1  22.3  17.6"
P5_OK = "1961  1  1 1013.2  998.7 1001.0"


def statuses(spark, files, extra=()):
    archive = open_archive(spark, write_archive(spark, files, extra))
    return {r["path"]: (r["status"], r["lines"], r["bad_lines"]) for r in ingest_report(archive).collect()}, archive


def test_gates_and_statuses(spark):
    files = {
        "a/T2_ok_1859_1859.txt": ("T2", [T2_OK, T2_OK + " x"]),
        "a/T2_wide_1859_1859.txt": ("T2", [T2_OK + " ", T2_OK]),
        "a/T2_narrow_1859_1859.txt": ("T2", [T2_OK[:-1], T2_OK]),
        "a/T2_late_short_1859_1859.txt": ("T2", [T2_OK, T2_OK[:-1]]),
        "a/T2_blank_1859_1859.txt": ("T2", [T2_OK, T2_OK[:11] + "      " + T2_OK[17:]]),
        "a/T3_45_1961_1961.txt": ("T3", [T3_OK[:45]]),
        "a/T3_47_1961_1961.txt": ("T3", [T3_OK[:40] + "  17.6 ", T3_OK]),
        "a/P5_ok_1961_1961.txt": ("P5", [P5_OK, P5_OK]),
        "a/P5_cut_1961_1961.txt": ("P5", [P5_OK, P5_OK[:30]]),
        "a/T2_empty_1859_1859.txt": ("T2", []),
    }
    got, _ = statuses(spark, files)
    assert got["a/T2_ok_1859_1859.txt"] == ("loaded", 2, 0)
    assert got["a/T2_wide_1859_1859.txt"][0] == "wrong_width"
    assert got["a/T2_narrow_1859_1859.txt"][0] == "wrong_width"
    assert got["a/T2_late_short_1859_1859.txt"] == ("malformed", 2, 1)
    assert got["a/T2_blank_1859_1859.txt"] == ("malformed", 2, 1)
    assert got["a/T3_45_1961_1961.txt"][0] == "wrong_width"
    assert got["a/T3_47_1961_1961.txt"][0] == "loaded"
    assert got["a/P5_ok_1961_1961.txt"] == ("loaded", 2, 0)
    assert got["a/P5_cut_1961_1961.txt"] == ("malformed", 2, 1)
    assert got["a/T2_empty_1859_1859.txt"] == ("empty_or_missing", 0, 0)


def test_latest_listing_decides_layout_and_duplicates_add_no_rows(spark):
    later = datetime.datetime(2020, 1, 2, tzinfo=datetime.timezone.utc)
    files = {"b/f_1859_1859.txt": ("T1", [T2_OK])}
    extra = [("b/f_1859_1859.txt", "T2", STATION, "manual", later),
             ("b/f_1859_1859.txt", "T2", STATION, "manual", later)]
    got, archive = statuses(spark, files, extra)
    assert got == {"b/f_1859_1859.txt": ("loaded", 1, 0)}
    loaded = Ingest(archive, "temperature").loaded
    assert loaded.count() == 1
    assert loaded.select("layout").first()[0] == "T2"


def test_loaded_files_keep_repeats_and_only_loaded_contribute(spark):
    files = {"c/ok_1859_1859.txt": ("T2", [T2_OK, T2_OK, T2_OK]),
             "c/bad_1859_1859.txt": ("T2", [T2_OK, "junk"])}
    _, archive = statuses(spark, files)
    loaded = Ingest(archive, "temperature").loaded
    assert loaded.count() == 3
    assert loaded.where(F.col("path") == "c/bad_1859_1859.txt").count() == 0
