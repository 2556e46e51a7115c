"""Readings that a later line or delivery changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.operators.ingest import KINDS, Ingest
from almanac.operators.layouts import DATE_COLUMNS, PRESSURE_COLUMNS, TEMPERATURE_COLUMNS
from almanac.operators.listings import latest_listings
from almanac.plans import sql_fragments as Q
from almanac.plans.files import file_copies
from almanac.plans.observations import dated, materialized
from almanac.sources.archive import open_archive

COLUMNS = {"temperature": TEMPERATURE_COLUMNS, "pressure": PRESSURE_COLUMNS}


def first_deliveries(lines: DataFrame) -> DataFrame:
    """``lines`` without files that repeat another file line by line; of such copies the first to arrive stays.

    ``lines`` has path, line_no, value and arrived, the same for all lines of a path.
    """
    copies = file_copies(lines.select("path", "line_no", "value"))
    files = lines.groupBy("path").agg(F.min("arrived").alias("arrived")).join(copies, "path", "left")
    first = (files.groupBy(F.coalesce("copy_of", "path").alias("content"))
             .agg(F.min(F.struct("arrived", "path")).alias("first")).select("first.path"))
    return lines.join(first, "path", "left_semi")


def revisions(rows: DataFrame, readings: list[str]) -> DataFrame:
    """One row per value that differs from the one before it for the same station, series, date and reading.

    ``rows`` has path, line_no, arrived, station_id, series, date and ``readings``.  Values follow each other by arrival
    of their file, then by path and line; missing ones are passed over.  Series never revise each other, and rows
    without a series are one of their own.  A window holds what was ever delivered for one day of one series.
    """
    order = Window.partitionBy("station_id", "series", "date").orderBy("arrived", "path", "line_no")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({f"__old_{c}": F.last(c, ignorenulls=True).over(earlier) for c in readings})
    # A reading's first value has no earlier one, so the comparison is null and counts for nothing.
    rows = rows.withColumns({f"__nth_{c}": F.count_if(F.col(c) != F.col(f"__old_{c}")).over(order.rowsBetween(Window.unboundedPreceding, 0))
                             for c in readings})
    changes = F.array_compact(F.array(*[
        F.when(F.col(c) != F.col(f"__old_{c}"), F.struct(
            F.lit(c).alias("reading"), F.col(f"__nth_{c}").cast("int").alias("revision"),
            F.col(f"__old_{c}").alias("old_value"), F.col(c).alias("new_value"))) for c in readings]))
    return (rows.select("station_id", "series", "date", F.explode(changes).alias("c"), "path", "line_no", "arrived")
            .select("station_id", "series", "date", "c.*", "path", "line_no", F.col("arrived").alias("received_at")))


def revised_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every temperature and pressure reading that was changed later, with its old and new value and their source."""
    archive = open_archive(spark, tables_dir)
    listings = latest_listings(archive.manifest)
    parts = []
    for kind in KINDS:
        readings = [c for c in COLUMNS[kind] if c not in DATE_COLUMNS]
        loaded = materialized(Ingest(archive, kind, listings_df=listings).loaded.select(
            "path", "line_no", "value", F.col("first_received_at").alias("arrived"), "station_id", "series", *COLUMNS[kind]))
        parts.append(revisions(dated(first_deliveries(loaded).where("station_id IS NOT NULL")), readings))
    return parts[0].unionByName(parts[1])


# --- DuckDB statement of the same result, for tests ---------------------------------------------

def _values_sql(table: str, columns: list[str]) -> str:
    readings = [c for c in columns if c not in DATE_COLUMNS]
    names = ", ".join(f"'{c}'" for c in readings)
    return f"""SELECT * FROM (SELECT l.path, l.line_no, l.station_id, l.series, make_date(year, month, day) AS date, m.first_received_at AS arrived,
      unnest([{names}]) AS reading, unnest([{', '.join(readings)}]) AS value FROM {table} l JOIN listing m ON l.path = m.path
    WHERE l.station_id IS NOT NULL AND {Q.VALID_DATE} AND l.path IN (
      SELECT arg_min(path, (first_received_at, path)) FROM (
        SELECT path, string_agg(t.value, chr(10) ORDER BY line_no) AS content FROM {table} t GROUP BY path) JOIN listing USING (path)
      GROUP BY content)) WHERE value IS NOT NULL"""


REVISED_READINGS_SQL = Q.with_ctes(Q.ALL_CTES, f""", vals AS ({_values_sql('tload', TEMPERATURE_COLUMNS)}
    UNION ALL {_values_sql('pload', PRESSURE_COLUMNS)}),
  steps AS (SELECT *, lag(value) OVER (PARTITION BY station_id, series, date, reading ORDER BY arrived, path, line_no) AS old FROM vals)
  SELECT station_id, series, date, reading,
    CAST(row_number() OVER (PARTITION BY station_id, series, date, reading ORDER BY arrived, path, line_no) AS INTEGER) AS revision,
    old, value, path, line_no, arrived FROM steps WHERE value <> old""")
