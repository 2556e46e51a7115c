"""The observation archive as Spark tables.

An archive has a station register, a manifest of delivered files, and the lines of those files in
two tables (temperature and pressure), each line keyed by ``path`` and its 1-based ``line_no``.
Tables are read lazily as Parquet, so filters and column selections reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

STATIONS = "stations"
MANIFEST = "file_manifest"
TEMPERATURE_LINES = "temperature_lines"
PRESSURE_LINES = "pressure_lines"


@dataclass(frozen=True)
class Archive:
    spark: SparkSession
    base: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.base.rstrip('/')}/{name}.parquet")

    @property
    def stations(self) -> DataFrame:
        return self.table(STATIONS)

    @property
    def manifest(self) -> DataFrame:
        return self.table(MANIFEST)

    @property
    def temperature_lines(self) -> DataFrame:
        return self.table(TEMPERATURE_LINES).select("path", "line_no", "value")

    @property
    def pressure_lines(self) -> DataFrame:
        return self.table(PRESSURE_LINES).select("path", "line_no", "value")

    def lines(self, kind: str) -> DataFrame:
        return self.temperature_lines if kind == "temperature" else self.pressure_lines


def open_archive(spark: SparkSession, tables_dir: str) -> Archive:
    """The archive whose tables are ``<tables_dir>/<name>.parquet``."""
    return Archive(spark, tables_dir)
