"""Shared building blocks for jobs over decoded temperature observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions.calendar import is_real_date, real_date
from almanac.operators.ingest import Ingest
from almanac.operators.layouts import TEMPERATURE_COLUMNS
from almanac.sources.archive import Archive

SLOTS = ("morning", "noon", "evening")


def exact(reading: Column) -> Column:
    """A reading as the decimal it was written as, so that sums don't depend on binary fractions."""
    return reading.try_cast("decimal(28,6)")


def _total_and_count(cols: tuple[str, ...]) -> tuple[Column, Column]:
    total = sum((F.coalesce(exact(F.col(c)), F.lit(0)) for c in cols[1:]), F.coalesce(exact(F.col(cols[0])), F.lit(0)))
    return total, sum((F.col(c).isNotNull().cast("int") for c in cols[1:]), F.col(cols[0]).isNotNull().cast("int"))


def row_mean(*cols: str) -> Column:
    """Mean of the non-null values among ``cols``; null when all are null."""
    total, present = _total_and_count(cols)
    return F.when(present > 0, total.cast("double") / present)


def mean_of_row_means(*cols: str) -> Column:
    """Aggregate: the mean of ``row_mean`` over rows, exact up to one last division.

    Row means of up to three readings are whole multiples of a sixth; the sixths are what is added up.
    """
    total, present = _total_and_count(cols)
    sixths = F.when(present > 0, total * F.when(present == 1, 6).when(present == 2, 3).otherwise(2))
    return F.sum(sixths).cast("double") / (6 * F.count(sixths))


def observations(archive: Archive) -> DataFrame:
    """Decoded rows of loaded temperature files with provenance (path, line_no, station_id, series)."""
    return Ingest(archive, "temperature").loaded.select(
        "path", "line_no", "station_id", "series", *TEMPERATURE_COLUMNS)


def dated(df: DataFrame) -> DataFrame:
    """Rows whose (year, month, day) is a real date, with ``date`` added."""
    return (df.where(is_real_date(F.col("year"), F.col("month"), F.col("day")))
            .withColumn("date", real_date(F.col("year"), F.col("month"), F.col("day"))))


def station_observations(archive: Archive, real_dates: bool = True) -> DataFrame:
    """Observations with a station; with ``real_dates`` only real calendar dates (adds date, row_mean)."""
    obs = observations(archive).where(F.col("station_id").isNotNull()).withColumn("row_mean", row_mean(*SLOTS))
    return dated(obs) if real_dates else obs


def daily_temperature(archive: Archive) -> DataFrame:
    """Per station and real date: daily mean (mean of the non-null row means, repeats count) and max tmax."""
    obs = station_observations(archive)
    return obs.groupBy("station_id", "date").agg(
        mean_of_row_means(*SLOTS).alias("daily_mean"), F.max("tmax").alias("daily_max"),
        F.count(F.lit(1)).alias("rows"))


def date_parts(date: str = "date") -> list[Column]:
    return [F.year(date).cast("int").alias("year"), F.month(date).cast("int").alias("month"),
            F.dayofmonth(date).cast("int").alias("day")]


def materialized(df: DataFrame, label: str = "materialized") -> DataFrame:
    """Write ``df`` once as a Parquet table under the session's shared folder and read it back.

    For jobs that read the same decoded rows more than once: the decode runs once, and later
    stages start from shared storage, so a lost executor recomputes from the written table.
    (A reliable ``checkpoint()`` would compute the rows twice: once to count, once to write.)
    """
    from almanac.sources.storage import fresh_dir

    target = fresh_dir(df.sparkSession, label)
    df.write.parquet(target)
    return df.sparkSession.read.parquet(target)
