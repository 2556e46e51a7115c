"""One value per station, date and reading, merged from every row that observed it.

Several rows can carry the same station, day and reading: the manual and the automated series,
repeated lines, corrected days re-sent at the end of a file, and files delivered again.  The merge
keeps, for every (station, date, reading), the non-null value of the best row by this precedence:

1. the manual series before the automated one (the long, homogeneous record), unknown series last;
2. the later-received file (a re-delivery supersedes the earlier one);
3. the later line within a file (a correction re-sent at the end supersedes the original line);
4. the larger path, only to make ties deterministic.

Rows are dealt out once by (station, date), as they are, and then aggregated in place with a ``max_by``
per reading over a priority key that is null where the reading is null.  Each row's path thus travels
once, not once per reading, and a station holding a third of all rows is spread over tasks by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.operators.ingest import Ingest
from almanac.plans import sql_fragments as Q
from almanac.plans.observations import date_parts, dated
from almanac.sources.archive import open_archive

TEMPERATURE_READINGS = ("morning", "noon", "evening", "tmin", "tmax", "estimated_diurnal_mean")
PRESSURE_READINGS = ("morning_pressure_hpa", "noon_pressure_hpa", "evening_pressure_hpa")


def _merge(rows: DataFrame, readings: tuple[str, ...]) -> DataFrame:
    """One row per station and date with, per reading, the best non-null value and its source."""
    series_rank = F.when(F.col("series") == "manual", 2).when(F.col("series") == "automated", 1).otherwise(0)
    priority = F.struct(series_rank.alias("s"), F.unix_micros("received_at").alias("t"),
                        F.col("line_no").alias("l"), F.col("path").alias("p"))
    aggs = []
    for r in readings:
        value = F.col(r).cast("double")
        source = F.struct(value.alias("value"), "series", "path", "line_no")
        aggs += [F.max_by(source, F.when(value.isNotNull(), priority)).alias(f"{r}__best"),
                 F.count(value).alias(f"{r}__n"),
                 (F.min(value) == F.max(value)).alias(f"{r}__agree")]
    merged = (rows.select("station_id", "date", "series", "received_at", "line_no", "path", *readings)
              .repartition("station_id", "date").groupBy("station_id", "date").agg(*aggs))
    items = F.array(*[F.struct(F.lit(r).alias("reading"), F.col(f"{r}__best").alias("best"),
                               F.col(f"{r}__n").alias("candidates"), F.col(f"{r}__agree").alias("agree"))
                      for r in readings])
    return merged.select("station_id", "date", F.explode(items).alias("item")).where(F.col("item.candidates") > 0)


def homogenized(temperature: DataFrame, pressure: DataFrame) -> DataFrame:
    """Merge decoded rows (with station_id, date, series, received_at, path, line_no) into one value each."""
    merged = _merge(temperature, TEMPERATURE_READINGS).unionByName(_merge(pressure, PRESSURE_READINGS))
    return merged.select(
        "station_id", *date_parts(), F.col("item.reading").alias("reading"),
        F.col("item.best.value").alias("value"), F.col("item.candidates").cast("bigint").alias("candidates"),
        F.col("item.agree").alias("candidates_agree"), F.col("item.best.series").alias("source_series"),
        F.col("item.best.path").alias("source_path"), F.col("item.best.line_no").alias("source_line_no"))


def _station_rows(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    """Loaded temperature rows and loaded pressure rows that have a station and a real date."""
    archive = open_archive(spark, tables_dir)
    return [dated(Ingest(archive, kind).loaded.where(F.col("station_id").isNotNull()))
            for kind in ("temperature", "pressure")]


def homogenized_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature and air-pressure readings merged to one value per station, real date and reading."""
    return homogenized(*_station_rows(spark, tables_dir))


def series_breaks(merged: DataFrame) -> DataFrame:
    """Dates where the chosen source series of a station's reading changes from the previous date.

    ``merged`` is the output of ``homogenized``.  Only changes between two known series count.
    Each window runs over one station's dates for one reading, a number bounded by the calendar
    span of the archive, however many raw rows the station has.
    """
    dated_rows = merged.where(F.col("source_series").isNotNull()).withColumn(
        "date", F.make_date("year", "month", "day"))
    w = Window.partitionBy("station_id", "reading").orderBy("date")
    prior = dated_rows.select(
        "station_id", "reading", "date", "year", "month", "day", "value", "source_series",
        F.lag("date").over(w).alias("previous_date"), F.lag("value").over(w).alias("previous_value"),
        F.lag("source_series").over(w).alias("previous_series"))
    breaks = prior.where(F.col("previous_series").isNotNull() & (F.col("previous_series") != F.col("source_series")))
    return breaks.select(
        "station_id", "reading", "year", "month", "day",
        F.col("previous_series").alias("from_series"), F.col("source_series").alias("to_series"),
        F.datediff("date", "previous_date").cast("int").alias("days_since_previous"),
        F.col("previous_value"), F.col("value"), (F.col("value") - F.col("previous_value")).alias("jump"))


def homogenized_series_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where a station's homogenized series switches between manual and automated sources."""
    return series_breaks(homogenized_daily_series(spark, tables_dir))


def overlap_offsets(rows: DataFrame, readings: tuple[str, ...]) -> DataFrame:
    """Per overlap of a station's two series and reading, the mean of automated minus manual values.

    ``rows`` has station_id, date, series and the readings.  An overlap is a run of observed dates on which
    both series have rows; dates without rows don't end it.  Overlaps that no single-series date precedes or
    follows mark no switch and are left out.  Windows run over a station's dates, not over its rows.
    """
    def mean_of(series: str, reading: str) -> F.Column:
        return F.avg(F.when(F.col("series") == series, F.col(reading).cast("double")))

    # Counts instead of the least and greatest name: aggregates of strings would sort all rows.
    manual, automated = (F.count_if(F.col("series") == series) for series in ("manual", "automated"))
    days = rows.where(F.col("series").isin("manual", "automated")).groupBy("station_id", "date").agg(
        F.when(automated == 0, "manual").when(manual == 0, "automated").otherwise("both").alias("present"),
        *[(mean_of("automated", r) - mean_of("manual", r)).alias(r) for r in readings])
    w = Window.partitionBy("station_id").orderBy("date")
    both, before, after = F.col("present") == "both", F.lag("present").over(w), F.lead("present").over(w)
    runs = days.select("*", before.alias("before"), after.alias("after")).select(
        "*", F.count_if(both & ~F.col("before").eqNullSafe(F.lit("both"))).over(w).alias("run")).where(both)

    def neighbour(side: str) -> F.Column:
        return F.max(F.when(F.col(side) != "both", F.col(side))).alias(f"series_{side}")

    overlaps = runs.groupBy("station_id", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), neighbour("before"), neighbour("after"),
        F.array(*[F.struct(F.lit(r).alias("reading"), F.count(r).alias("days"), F.avg(r).alias("mean_difference"))
                  for r in readings]).alias("found"))
    return (overlaps.where("series_before IS NOT NULL OR series_after IS NOT NULL")
            .select("*", F.explode("found").alias("f"))
            .select("station_id", "f.reading", "start_date", "end_date", "series_before", "series_after", "f.days",
                    "f.mean_difference"))


def series_break_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What to add to manual readings to continue them with automated ones, at each switch of series."""
    temperature, pressure = _station_rows(spark, tables_dir)
    return overlap_offsets(temperature, TEMPERATURE_READINGS).unionByName(overlap_offsets(pressure, PRESSURE_READINGS))


# --- DuckDB statement of the same result, for tests ---------------------------------------------


def _readings_sql(source: str, kind: str, readings: tuple[str, ...]) -> str:
    pairs = ", ".join(f"{{'reading': '{r}', 'v': {r}}}" for r in readings)
    return (f"SELECT '{kind}' AS kind, station_id, make_date(year, month, day) AS date, series, unnest([{pairs}]) AS r "
            f"FROM {source} WHERE station_id IS NOT NULL AND series IS NOT NULL AND {Q.VALID_DATE}")


SERIES_BREAK_OFFSETS_SQL = Q.with_ctes(Q.ALL_CTES, f""", long AS (
    {_readings_sql("tload", "T", TEMPERATURE_READINGS)} UNION ALL {_readings_sql("pload", "P", PRESSURE_READINGS)}),
  days AS (SELECT kind, station_id, date, count(DISTINCT series) = 2 AS dual, min(series) AS series FROM long GROUP BY ALL),
  numbered AS (SELECT *, row_number() OVER (PARTITION BY kind, station_id ORDER BY date) AS n,
    row_number() OVER (PARTITION BY kind, station_id, dual ORDER BY date) AS k FROM days),
  runs AS (SELECT kind, station_id, min(date) AS start_date, max(date) AS end_date, min(n) AS first, max(n) AS last
    FROM numbered WHERE dual GROUP BY kind, station_id, n - k),
  means AS (SELECT kind, station_id, date, r.reading AS reading, avg(r.v) FILTER (WHERE series = 'automated')
    - avg(r.v) FILTER (WHERE series = 'manual') AS difference FROM long GROUP BY ALL)
  SELECT u.station_id, m.reading, u.start_date, u.end_date, b.series AS series_before, a.series AS series_after,
    CAST(count(m.difference) AS BIGINT) AS days, avg(m.difference) AS mean_difference
  FROM runs u LEFT JOIN numbered b ON b.kind = u.kind AND b.station_id = u.station_id AND b.n = u.first - 1
    LEFT JOIN numbered a ON a.kind = u.kind AND a.station_id = u.station_id AND a.n = u.last + 1
    JOIN means m ON m.kind = u.kind AND m.station_id = u.station_id AND m.date BETWEEN u.start_date AND u.end_date
  WHERE b.series IS NOT NULL OR a.series IS NOT NULL
  GROUP BY u.station_id, m.reading, u.start_date, u.end_date, b.series, a.series""")
