"""Data-quality jobs: quarantine, calendar and ordering checks, duplicates, coverage and inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.calendar import days_in_year, is_real_date
from almanac.operators.ingest import KINDS, Ingest
from almanac.operators.layouts import TEMPERATURE_COLUMNS
from almanac.operators.listings import latest_listings
from almanac.operators.sequences import prior_running_max
from almanac.plans.observations import materialized, observations, station_observations
from almanac.plans import sql_fragments as Q
from almanac.sources.archive import open_archive
from almanac.sources.storage import fresh_dir, read_dataset, write_dataset


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set malformed lines of gate-passing files aside and keep their valid lines.

    Files that pass their width gate (status malformed or loaded) are split line by line: valid
    lines are written decoded per layout to ``valid/layout=..``, malformed lines with their source
    to ``quarantine``; the quarantine table is returned.
    """
    archive = open_archive(spark, tables_dir)
    listings = latest_listings(archive.manifest)
    target = fresh_dir(spark, "quarantine_bad_rows")
    for kind in KINDS:
        ingest = Ingest(archive, kind, listings_df=listings)
        decoded = materialized(ingest.decoded)
        gated = ingest.report_of(decoded).where(F.col("status").isin("malformed", "loaded")).select("path")
        lines = decoded.join(gated, "path", "left_semi")
        write_dataset(lines.where(~F.col("malformed")).drop("value", "width", "malformed", "problem"),
                      f"{target}/valid/{kind}", "parquet", partition_by=["layout"])
        write_dataset(lines.where(F.col("malformed")).select("path", "line_no", "layout", "value", "problem"),
                      f"{target}/quarantine", "parquet", mode="append")
    return read_dataset(spark, f"{target}/quarantine", "parquet").select("path", "line_no", "layout", "value")


def invalid_calendar_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded temperature rows whose date parts do not form a real calendar date."""
    obs = observations(open_archive(spark, tables_dir))
    return obs.where(~is_real_date(F.col("year"), F.col("month"), F.col("day"))).select(
        "path", "line_no", "station_id", "year", "month", "day")


def tmin_tmax_inversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded rows whose minimum exceeds their maximum."""
    obs = observations(open_archive(spark, tables_dir))
    return obs.where(F.col("tmin") > F.col("tmax")).select(
        "path", "line_no", "station_id", "year", "month", "day", "tmin", "tmax")


def out_of_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of loaded files whose date does not advance past every earlier line of the same file.

    kind = 'repeat' when the same date already occurred earlier in the file, else 'late'.
    """
    obs = materialized(observations(open_archive(spark, tables_dir)).select("path", "line_no", "year", "month", "day"))
    tuple_ = F.struct("year", "month", "day")
    with_prior = prior_running_max(obs, ["path"], "line_no", tuple_, out="prior")
    behind = with_prior.where(F.col("prior").isNotNull() & (tuple_ <= F.col("prior")))
    first_seen = obs.groupBy("path", "year", "month", "day").agg(F.min("line_no").alias("first_line"))
    joined = behind.join(first_seen, ["path", "year", "month", "day"])
    kind = F.when(F.col("first_line") < F.col("line_no"), F.lit("repeat")).otherwise(F.lit("late"))
    return joined.select("path", "line_no", "year", "month", "day", kind.alias("kind"))


def duplicate_station_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station dates carried by more than one temperature row, and whether those rows agree."""
    obs = observations(open_archive(spark, tables_dir)).where(F.col("station_id").isNotNull())
    values = F.struct(*TEMPERATURE_COLUMNS)
    grouped = obs.groupBy("station_id", "year", "month", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("path").alias("files"),
        F.min(values).alias("lo"), F.max(values).alias("hi"),
    )
    return grouped.where(F.col("rows") > 1).select(
        "station_id", "year", "month", "day", F.col("rows").cast("bigint"), F.col("files").cast("bigint"),
        F.col("lo").eqNullSafe(F.col("hi")).alias("all_equal"))


def station_year_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and year: days with at least one row against the days in the year."""
    obs = station_observations(open_archive(spark, tables_dir))
    per_day = obs.groupBy("station_id", "year", "date").agg(F.count(F.lit(1)).alias("n"))
    per_year = per_day.groupBy("station_id", "year").agg(
        F.count(F.lit(1)).alias("days_observed"), F.count_if(F.col("n") > 1).alias("duplicated_days"))
    diy = days_in_year(F.col("year"))
    return per_year.select(
        "station_id", "year", F.col("days_observed").cast("bigint"), diy.cast("int").alias("days_in_year"),
        (F.col("days_observed") / diy).cast("double").alias("coverage"),
        F.col("duplicated_days").cast("bigint"))


def observation_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days without any temperature row between a station's observed days."""
    from pyspark.sql import Window

    obs = station_observations(open_archive(spark, tables_dir))
    days = obs.select("station_id", "date").distinct()
    w = Window.partitionBy("station_id").orderBy("date")
    prev = days.withColumn("prev", F.lag("date").over(w))
    gaps = prev.where(F.datediff("date", "prev") > 1)
    return gaps.select(
        "station_id", F.date_add("prev", 1).alias("start_date"), F.date_sub("date", 1).alias("end_date"),
        (F.datediff("date", "prev") - 1).cast("int").alias("days"))


def station_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered station: files delivered, files loaded, rows loaded by kind, span of years."""
    archive = open_archive(spark, tables_dir)
    listings = latest_listings(archive.manifest)
    per_path = []
    for kind in KINDS:
        ingest = Ingest(archive, kind, listings_df=listings)
        years = ingest.loaded.groupBy("path").agg(
            F.count(F.lit(1)).alias("rows"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))
        per_path.append(ingest.report.select("path", "status").join(years, "path", "left")
                        .withColumn("kind", F.lit(kind)))
    # Every listing counts, also one whose layout is of neither kind.
    files = listings.select("path", "station_id").join(per_path[0].unionByName(per_path[1]), "path", "left")
    per_station = files.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("files_n"),
        F.count_if(F.col("status") == "loaded").alias("loaded_n"),
        F.sum(F.when(F.col("kind") == "temperature", F.col("rows"))).alias("t_rows"),
        F.sum(F.when(F.col("kind") == "pressure", F.col("rows"))).alias("p_rows"),
        F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"))
    stations = archive.stations.select("station_id", "station_code")
    out = stations.join(per_station, "station_id", "left")
    return out.select(
        "station_id", "station_code",
        F.coalesce("files_n", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("loaded_n", F.lit(0)).cast("bigint").alias("loaded_files"),
        F.coalesce("t_rows", F.lit(0)).cast("bigint").alias("temperature_rows"),
        F.coalesce("p_rows", F.lit(0)).cast("bigint").alias("pressure_rows"),
        F.col("first_year").cast("int"), F.col("last_year").cast("int"))


# --- DuckDB statements of the same results, for tests -------------------------------------------

_OBS = Q.TEMPERATURE_CTES + ",\nobs AS (SELECT path, line_no, station_id, series, " + ", ".join(Q.T_COLUMNS) + " FROM tload)"
_REAL = Q.VALID_DATE

INVALID_CALENDAR_DATES_SQL = Q.with_ctes(_OBS, f"SELECT path, line_no, station_id, year, month, day FROM obs WHERE NOT {_REAL}")
TMIN_TMAX_INVERSIONS_SQL = Q.with_ctes(_OBS, "SELECT path, line_no, station_id, year, month, day, tmin, tmax FROM obs WHERE tmin > tmax")
OUT_OF_ORDER_LINES_SQL = Q.with_ctes(_OBS, """SELECT path, line_no, year, month, day,
    CASE WHEN EXISTS (SELECT 1 FROM obs b WHERE b.path = a.path AND b.line_no < a.line_no AND b.year = a.year
      AND b.month = a.month AND b.day = a.day) THEN 'repeat' ELSE 'late' END AS kind
  FROM (SELECT *, max((year, month, day)) OVER (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
        FROM obs) a
  WHERE prior IS NOT NULL AND (year, month, day) <= prior""")
DUPLICATE_STATION_DATES_SQL = Q.with_ctes(_OBS, f"""SELECT station_id, year, month, day, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(DISTINCT path) AS BIGINT) AS files,
    count(DISTINCT ({", ".join("coalesce(CAST(" + c + " AS VARCHAR), '~')" for c in Q.T_COLUMNS)})) = 1 AS all_equal
  FROM obs WHERE station_id IS NOT NULL GROUP BY station_id, year, month, day HAVING count(*) > 1""")
STATION_YEAR_COVERAGE_SQL = Q.with_ctes(_OBS, f"""SELECT station_id, year, CAST(count(*) AS BIGINT) AS days_observed,
    CAST(CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366 ELSE 365 END AS INTEGER) AS days_in_year,
    count(*) / CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366.0 ELSE 365.0 END AS coverage,
    CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_days
  FROM (SELECT station_id, year, month, day, count(*) AS n FROM obs WHERE station_id IS NOT NULL AND {_REAL}
        GROUP BY station_id, year, month, day) GROUP BY station_id, year""")
OBSERVATION_GAPS_SQL = Q.with_ctes(_OBS, f"""SELECT station_id, prev + 1 AS start_date, d - 1 AS end_date, CAST(d - prev - 1 AS INTEGER) AS days
  FROM (SELECT station_id, d, lag(d) OVER (PARTITION BY station_id ORDER BY d) AS prev
        FROM (SELECT DISTINCT station_id, make_date(year, month, day) AS d FROM obs WHERE station_id IS NOT NULL AND {_REAL}))
  WHERE d - prev > 1""")
STATION_INVENTORY_SQL = Q.with_ctes(Q.ALL_CTES, """, files AS (
    SELECT r.path, r.status, m.station_id, 'T' AS k FROM treport r JOIN listing m USING (path)
    UNION ALL SELECT r.path, r.status, m.station_id, 'P' FROM preport r JOIN listing m USING (path)),
  yrs AS (SELECT path, 'T' AS k, year FROM tload UNION ALL SELECT path, 'P', year FROM pload)
  SELECT s.station_id, s.station_code,
    CAST((SELECT count(*) FROM listing f WHERE f.station_id = s.station_id) AS BIGINT) AS files,
    CAST((SELECT count(*) FROM files f WHERE f.station_id = s.station_id AND f.status = 'loaded') AS BIGINT) AS loaded_files,
    CAST((SELECT count(*) FROM yrs y JOIN listing m USING (path) WHERE m.station_id = s.station_id AND y.k = 'T') AS BIGINT) AS temperature_rows,
    CAST((SELECT count(*) FROM yrs y JOIN listing m USING (path) WHERE m.station_id = s.station_id AND y.k = 'P') AS BIGINT) AS pressure_rows,
    (SELECT min(year) FROM yrs y JOIN listing m USING (path) WHERE m.station_id = s.station_id) AS first_year,
    (SELECT max(year) FROM yrs y JOIN listing m USING (path) WHERE m.station_id = s.station_id) AS last_year
  FROM stations s""")
QUARANTINE_BAD_ROWS_SQL = Q.with_ctes(Q.ALL_CTES, """SELECT path, line_no, layout, value FROM tdec
    WHERE bad AND path IN (SELECT path FROM treport WHERE status IN ('malformed', 'loaded'))
  UNION ALL SELECT path, line_no, layout, value FROM pdec
    WHERE bad AND path IN (SELECT path FROM preport WHERE status IN ('malformed', 'loaded'))""")
