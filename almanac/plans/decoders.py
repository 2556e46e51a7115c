"""Era decoders: the lines of loaded files of one layout, decoded into typed daily rows.

Each decoder keeps one row per line of every loaded file of its layout (repeated lines and dates
included) with the layout's columns: integer date parts and DOUBLE readings at two decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.decode import decode
from almanac.operators.ingest import Ingest
from almanac.operators.layouts import P1, P2, P3, P3_LEGACY, P4, P5, T1, T2, T3, Layout
from almanac.plans import sql_fragments as Q
from almanac.sources.archive import Archive, open_archive


def era_rows(archive: Archive, lay: Layout, ingest: Ingest | None = None,
             keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded rows of the loaded files of ``lay``, with ``keep`` columns first."""
    ingest = ingest or Ingest(archive, lay.kind)
    return ingest.loaded_of(lay).select(*keep, *lay.columns)


def temperature_1756_1858(spark: SparkSession, tables_dir: str) -> DataFrame:
    """T1: three daily readings, passed through, typed."""
    return era_rows(open_archive(spark, tables_dir), T1)


def temperature_1859_1960(spark: SparkSession, tables_dir: str) -> DataFrame:
    """T2: three daily readings plus minimum and maximum, at two decimals."""
    return era_rows(open_archive(spark, tables_dir), T2)


def temperature_1961_2017(spark: SparkSession, tables_dir: str) -> DataFrame:
    """T3: T2's columns plus the estimated diurnal mean read from the open-ended last field."""
    return era_rows(open_archive(spark, tables_dir), T3)


def pressure_1756_1858(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P1: barometer reading and its temperature three times a day, unconverted."""
    return era_rows(open_archive(spark, tables_dir), P1)


def pressure_1859_1861(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P2: barometer and air pressure converted from tenths of an inch to hPa."""
    return era_rows(open_archive(spark, tables_dir), P2)


def pressure_1862_1937(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P3: three air pressures converted from mmHg, morning read from its own slice."""
    return era_rows(open_archive(spark, tables_dir), P3)


def pressure_1862_1937_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P3 read the historical way: morning taken from the noon slice.

    Files are admitted under the corrected P3 rules; their lines are then decoded with the legacy
    offsets, so morning always equals noon.
    """
    archive = open_archive(spark, tables_dir)
    lines = Ingest(archive, "pressure").loaded_of(P3).select("value")
    return decode(lines, P3_LEGACY).select(*P3_LEGACY.columns)


def pressure_1938_1960(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P4: three hPa readings a day, passed through at two decimals."""
    return era_rows(open_archive(spark, tables_dir), P4)


def pressure_1961_2017(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P5: three hPa readings a day at two decimals; fields are cut by position, even when touching."""
    return era_rows(open_archive(spark, tables_dir), P5)


def filter_year(spark: SparkSession, tables_dir: str, year: int = 1859) -> DataFrame:
    """Rows of the 1859-1861 pressure era for one year, compared as integers."""
    return pressure_1859_1861(spark, tables_dir).where(F.col("year") == F.lit(year))


# --- DuckDB statements of the same results, for tests -------------------------------------------

_T = Q.TEMPERATURE_CTES
_P = Q.PRESSURE_CTES

TEMPERATURE_1756_1858_SQL = Q.with_ctes(_T, "SELECT year, month, day, morning, noon, evening FROM tload WHERE layout = 'T1'")
TEMPERATURE_1859_1960_SQL = Q.with_ctes(_T, "SELECT year, month, day, morning, noon, evening, tmin, tmax FROM tload WHERE layout = 'T2'")
TEMPERATURE_1961_2017_SQL = Q.with_ctes(_T, "SELECT year, month, day, morning, noon, evening, tmin, tmax, estimated_diurnal_mean FROM tload WHERE layout = 'T3'")
PRESSURE_1756_1858_SQL = Q.with_ctes(_P, "SELECT year, month, day, morning_baro_raw, morning_baro_temp, noon_baro_raw, noon_baro_temp, evening_baro_raw, evening_baro_temp FROM pload WHERE layout = 'P1'")
PRESSURE_1859_1861_SQL = Q.with_ctes(_P, "SELECT year, month, day, morning_baro_hpa, morning_baro_temp, morning_pressure_hpa, noon_baro_hpa, noon_baro_temp, noon_pressure_hpa, evening_baro_hpa, evening_baro_temp, evening_pressure_hpa FROM pload WHERE layout = 'P2'")
PRESSURE_1862_1937_SQL = Q.with_ctes(_P, "SELECT year, month, day, morning_pressure_hpa, noon_pressure_hpa, evening_pressure_hpa FROM pload WHERE layout = 'P3'")
PRESSURE_1862_1937_LEGACY_SQL = Q.with_ctes(
    _P + ",\nlegacy AS (" + Q.decode_sql("(SELECT * FROM pload WHERE layout = 'P3')", "P3", 34, Q.P3_LEGACY_FIELDS) + ")",
    "SELECT year, month, day, morning_pressure_hpa, noon_pressure_hpa, evening_pressure_hpa FROM legacy")
PRESSURE_1938_1960_SQL = Q.with_ctes(_P, "SELECT year, month, day, morning_pressure_hpa, noon_pressure_hpa, evening_pressure_hpa FROM pload WHERE layout = 'P4'")
PRESSURE_1961_2017_SQL = Q.with_ctes(_P, "SELECT year, month, day, morning_pressure_hpa, noon_pressure_hpa, evening_pressure_hpa FROM pload WHERE layout = 'P5'")
FILTER_YEAR_SQL = Q.with_ctes(_P, "SELECT year, month, day, morning_baro_hpa, morning_baro_temp, morning_pressure_hpa, noon_baro_hpa, noon_baro_temp, noon_pressure_hpa, evening_baro_hpa, evening_baro_temp, evening_pressure_hpa FROM pload WHERE layout = 'P2' AND year = 1859")
