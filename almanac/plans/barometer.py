"""Air pressure since 1756 in one unit, and what its changes tell about storms."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions import numbers as N
from almanac.operators.ingest import Ingest
from almanac.operators.layouts import DATE_COLUMNS
from almanac.plans import sql_fragments as Q
from almanac.plans.observations import SLOTS, dated, exact
from almanac.sources.archive import open_archive
from almanac.sources.storage import fresh_dir, read_dataset, write_dataset

# hPa per unit of the earliest barometers, taken as an inch of 29.69 mm, and mercury's expansion per degree C.
UNIT_HPA = Decimal("39.5833")
EXPANSION = Decimal("0.000182")
PRESSURES = [f"{slot}_pressure_hpa" for slot in SLOTS]
SERIES_SCHEMA = ("path string, line_no bigint, layout string, station_id bigint, year int, month int, day int, "
                 + ", ".join(f"{c} double" for c in PRESSURES))


def barometer_to_hpa(reading: Column, temperature: Column, unit: Decimal = UNIT_HPA, expansion: Decimal = EXPANSION) -> Column:
    """A barometer reading in hPa, as its mercury would stand at 0 degrees C; two decimals, ties away from zero.

    The product is exact.  Null if either is null, or if the temperature has over ten digits before its point.
    """
    column = exact(reading).try_cast("decimal(10,2)") * F.lit(unit)
    return N.round_half_up(column * (F.lit(1) - exact(temperature).try_cast("decimal(12,2)") * F.lit(expansion))).cast("double")


def in_hpa(rows: DataFrame, unit: Decimal = UNIT_HPA, expansion: Decimal = EXPANSION) -> DataFrame:
    """Decoded pressure rows with all pressures in hPa; rows that are already keep theirs, and none is lost."""
    values = [F.when(F.col("layout") == "P1", barometer_to_hpa(F.col(f"{s}_baro_raw"), F.col(f"{s}_baro_temp"), unit, expansion))
              .otherwise(F.col(c)).alias(c) for s, c in zip(SLOTS, PRESSURES)]
    return rows.select("path", "line_no", "layout", "station_id", *DATE_COLUMNS, *values)


def pressure_series_in_hpa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all loaded air pressure as Parquet in hPa, the barometer readings before 1859 converted."""
    target = fresh_dir(spark, "pressure_in_hpa")
    write_dataset(in_hpa(Ingest(open_archive(spark, tables_dir), "pressure").loaded), target)
    return read_dataset(spark, target, schema=SERIES_SCHEMA)


def pressure_changes(rows: DataFrame) -> DataFrame:
    """Per station and year, how much air pressure changed from one day to the next at the same time of day.

    Repeated rows of a day are averaged first.  A station then has one row a day, so the window below is bounded by
    the calendar, and a year has 1,098 changes at most.  Days without a neighbour give none.
    """
    means = [(F.sum(exact(F.col(c))).cast("double") / F.count(c)).alias(c) for c in PRESSURES]
    daily = dated(rows.where("station_id IS NOT NULL")).groupBy("station_id", "date").agg(*means)
    before = Window.partitionBy("station_id").orderBy("date")
    follows = F.datediff("date", F.lag("date").over(before)) == 1
    changes = F.array_compact(F.array(*[F.when(follows, F.abs(F.col(c) - F.lag(c).over(before))) for c in PRESSURES]))
    yearly = (daily.select("station_id", F.year("date").alias("year"), changes.alias("changes"))
              .groupBy("station_id", "year").agg(F.sort_array(F.flatten(F.collect_list("changes"))).alias("sorted")))

    def reached(percent: int) -> Column:
        return F.expr(f"sorted[CAST((size(sorted) * {percent} + 99) DIV 100 AS int) - 1]").alias(f"p{percent}")

    return yearly.where(F.size("sorted") > 0).select(
        "station_id", "year", F.size("sorted").cast("bigint").alias("changes"), reached(95), reached(99),
        F.array_max("sorted").alias("largest"))


def storminess_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How stormy each year was at each station, by its greatest day-to-day changes of air pressure."""
    return pressure_changes(in_hpa(Ingest(open_archive(spark, tables_dir), "pressure").loaded))


# --- DuckDB statements of the same results, for tests -------------------------------------------

_CONVERTED = ", ".join(
    f"CASE WHEN layout = 'P1' THEN CAST(round(CAST({s}_baro_raw AS DECIMAL(10,2)) * 39.5833 "
    f"* (1 - CAST({s}_baro_temp AS DECIMAL(12,2)) * 0.000182), 2) AS DOUBLE) ELSE {c} END AS {c}" for s, c in zip(SLOTS, PRESSURES))
_HPA = f", hpa AS (SELECT path, line_no, layout, station_id, year, month, day, {_CONVERTED} FROM pload)"
PRESSURE_SERIES_IN_HPA_SQL = Q.with_ctes(Q.PRESSURE_CTES, _HPA + " SELECT * FROM hpa")
STORMINESS_INDEX_SQL = Q.with_ctes(Q.PRESSURE_CTES, _HPA + f""", v AS (
    SELECT station_id, make_date(year, month, day) AS d, slot, avg(p) AS p FROM (
      SELECT station_id, year, month, day, unnest([1, 2, 3]) AS slot, unnest([{', '.join(PRESSURES)}]) AS p FROM hpa
      WHERE station_id IS NOT NULL AND {Q.VALID_DATE}) WHERE p IS NOT NULL GROUP BY ALL),
  c AS (SELECT b.station_id, year(b.d) AS year, abs(b.p - a.p) AS change
    FROM v a JOIN v b ON a.station_id = b.station_id AND a.slot = b.slot AND b.d = a.d + 1),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY station_id, year ORDER BY change) AS r,
    count(*) OVER (PARTITION BY station_id, year) AS n FROM c)
  SELECT station_id, CAST(year AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS changes, min(change) FILTER (r * 100 >= n * 95) AS p95,
    min(change) FILTER (r * 100 >= n * 99) AS p99, max(change) AS largest FROM ranked GROUP BY station_id, year""")
