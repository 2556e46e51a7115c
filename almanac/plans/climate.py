"""Climate analytics over decoded temperature (and pressure) observations.

Station-level series are first reduced to one row per station and real calendar date by grouped
aggregation (partial on the map side).  Windows then run per station over those daily rows, whose
number per station is bounded by the calendar span of the archive, so a station holding a third of
all raw rows still yields small window partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.operators.ingest import Ingest
from almanac.operators.sequences import consecutive_runs, top_k_per_group
from almanac.plans.observations import (
    daily_temperature,
    date_parts,
    dated,
    exact,
    materialized,
    observations,
    station_observations,
)
from almanac.plans import sql_fragments as Q
from almanac.sources.archive import open_archive

NORMAL_FIRST_YEAR = 1961
NORMAL_LAST_YEAR = 1990
COLD_SPELL_MIN_DAYS = 5
CALIBRATION_MIN_DAYS = 10
CELL_DEGREES = 5


def annual_temperature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and year: row count, mean of row means, least tmin and greatest tmax."""
    obs = station_observations(open_archive(spark, tables_dir), real_dates=False)
    return obs.groupBy("station_id", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg("row_mean").alias("mean_temp"),
        F.min("tmin").alias("min_tmin"), F.max("tmax").alias("max_tmax"))


def monthly_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and calendar month: contributing years and mean morning, noon, evening."""
    obs = station_observations(open_archive(spark, tables_dir), real_dates=False)
    return obs.where(F.col("month").between(1, 12)).groupBy("station_id", "month").agg(
        F.count_distinct("year").cast("bigint").alias("years"),
        F.avg("morning").alias("morning"), F.avg("noon").alias("noon"), F.avg("evening").alias("evening"))


def monthly_pressure_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and calendar month: contributing years and mean morning, noon, evening air pressure (hPa).

    Rows are the decoded rows of loaded pressure files with a station, months 1 to 12; repeats count.
    """
    archive = open_archive(spark, tables_dir)
    rows = Ingest(archive, "pressure").loaded.where(
        F.col("station_id").isNotNull() & F.col("month").between(1, 12))
    return rows.groupBy("station_id", "month").agg(
        F.count_distinct("year").cast("bigint").alias("years"),
        F.avg("morning_pressure_hpa").alias("morning_hpa"), F.avg("noon_pressure_hpa").alias("noon_hpa"),
        F.avg("evening_pressure_hpa").alias("evening_hpa"))


def rolling_30_year_normals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and year, the plain mean of the annual means over the trailing thirty years."""
    annual = annual_temperature_summary(spark, tables_dir).where(F.col("mean_temp").isNotNull())
    w = Window.partitionBy("station_id").orderBy("year").rangeBetween(-29, 0)
    return annual.select(
        "station_id", "year", F.count(F.lit(1)).over(w).cast("int").alias("years_used"),
        F.avg("mean_temp").over(w).alias("normal"))


def daily_temperature_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's mean against the station's 1961-1990 normal for the same calendar day."""
    obs = materialized(station_observations(open_archive(spark, tables_dir)).where(F.col("row_mean").isNotNull()))
    normals = (obs.where(F.col("year").between(NORMAL_FIRST_YEAR, NORMAL_LAST_YEAR))
               .groupBy("station_id", "month", "day").agg(F.avg("row_mean").alias("normal")))
    joined = obs.join(normals, ["station_id", "month", "day"])
    return joined.select("path", "line_no", "station_id", "year", "month", "day", "row_mean", "normal",
                         (F.col("row_mean") - F.col("normal")).alias("anomaly"))


def running_record_highs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates on which a station's daily maximum beat every earlier one, with the record it broke."""
    daily = daily_temperature(open_archive(spark, tables_dir)).where(F.col("daily_max").isNotNull())
    w = Window.partitionBy("station_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    prior = daily.withColumn("previous_record", F.max("daily_max").over(w))
    records = prior.where(F.col("previous_record").isNull() | (F.col("daily_max") > F.col("previous_record")))
    return records.select("station_id", *date_parts(), F.col("daily_max").alias("tmax"), "previous_record")


def cold_spell_runs(spark: SparkSession, tables_dir: str, min_days: int = COLD_SPELL_MIN_DAYS) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days whose daily mean is below freezing."""
    daily = daily_temperature(open_archive(spark, tables_dir))
    cold = daily.where(F.col("daily_mean") < 0).select("station_id", "date", "daily_mean")
    runs = consecutive_runs(cold, ["station_id"])
    spells = runs.groupBy("station_id", "run_start").agg(
        F.max("date").alias("end_date"), F.count(F.lit(1)).alias("days"), F.min("daily_mean").alias("coldest"))
    return spells.where(F.col("days") >= min_days).select(
        "station_id", F.col("run_start").alias("start_date"), "end_date", F.col("days").cast("int"), "coldest")


def hottest_days_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` hottest daily maxima per station (a top-k report; repeated rows may take several ranks)."""
    obs = observations(open_archive(spark, tables_dir)).where(
        F.col("station_id").isNotNull() & F.col("tmax").isNotNull())
    order = [F.col("tmax").desc(), "year", "month", "day", "path", "line_no"]
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    top = top_k_per_group(obs, ["station_id"], order, k, bucket_by=["path"])
    return top.select("station_id", "rank", "year", "month", "day", "tmax", "path", "line_no")


def approx_monthly_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of noon temperature per station and month."""
    obs = station_observations(open_archive(spark, tables_dir)).where(F.col("noon").isNotNull())
    agg = obs.groupBy("station_id", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("noon", [0.1, 0.5, 0.9], 10_000).alias("p"))
    return agg.select("station_id", "month", "n", F.col("p")[0].alias("p10"), F.col("p")[1].alias("p50"),
                      F.col("p")[2].alias("p90"))


def approx_distinct_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct observed days per station (HyperLogLog++, about 1% standard error)."""
    obs = station_observations(open_archive(spark, tables_dir))
    agg = obs.groupBy("station_id").agg(F.approx_count_distinct("date", 0.01).alias("approx_days"))
    return agg.select("station_id", F.greatest(F.col("approx_days"), F.lit(1)).cast("bigint").alias("approx_days"))


def manual_automated_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day observed by both series: row counts, mean noon per series and their difference."""
    obs = station_observations(open_archive(spark, tables_dir)).where(F.col("series").isNotNull())
    manual = F.col("series") == "manual"
    automated = F.col("series") == "automated"
    per_day = obs.groupBy("station_id", "year", "month", "day").agg(
        F.count_if(manual).cast("bigint").alias("manual_rows"),
        F.count_if(automated).cast("bigint").alias("automated_rows"),
        F.avg(F.when(manual, exact(F.col("noon")))).cast("double").alias("manual_noon"),
        F.avg(F.when(automated, exact(F.col("noon")))).cast("double").alias("automated_noon"))
    both = per_day.where((F.col("manual_rows") > 0) & (F.col("automated_rows") > 0))
    return both.withColumn("difference", F.col("automated_noon") - F.col("manual_noon"))


def automated_series_calibration(spark: SparkSession, tables_dir: str,
                                 min_days: int = CALIBRATION_MIN_DAYS) -> DataFrame:
    """Per station, the least-squares line mapping manual noon readings to automated ones."""
    pairs = manual_automated_differences(spark, tables_dir).where(
        F.col("manual_noon").isNotNull() & F.col("automated_noon").isNotNull())
    x, y = F.col("manual_noon"), F.col("automated_noon")
    stats = pairs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
        F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"), F.covar_pop(x, y).alias("cxy"))
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    r2 = F.when((F.col("vx") > 0) & (F.col("vy") > 0),
                F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return stats.where(F.col("n") >= min_days).select(
        "station_id", F.col("n").cast("bigint"), slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"), r2.alias("r2"))


def station_daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's daily mean temperature joined with its daily mean air pressure."""
    archive = open_archive(spark, tables_dir)
    temp = daily_temperature(archive).where(F.col("daily_mean").isNotNull()).select("station_id", "date", "daily_mean")
    pressure = dated(Ingest(archive, "pressure").loaded.where(F.col("station_id").isNotNull()))
    slots = ["morning_pressure_hpa", "noon_pressure_hpa", "evening_pressure_hpa"]
    pooled = pressure.select("station_id", "date", F.explode(F.array(*[F.col(c) for c in slots])).alias("hpa"))
    daily_p = pooled.groupBy("station_id", "date").agg(F.avg("hpa").alias("pressure_hpa")) \
        .where(F.col("pressure_hpa").isNotNull())
    joined = temp.join(daily_p, ["station_id", "date"])
    return joined.select("station_id", *date_parts(), F.col("daily_mean").alias("temp_mean"), "pressure_hpa")


def station_anomalies(daily: DataFrame) -> DataFrame:
    """Per station, year and month, the mean temperature less the station's mean for that calendar month in 1961-1990.

    ``daily`` has station_id, date and daily_mean.  Stations without that month in these years give no row.
    """
    monthly = (daily.where(F.col("daily_mean").isNotNull())
               .groupBy("station_id", F.year("date").alias("year"), F.month("date").alias("month"))
               .agg(F.avg("daily_mean").alias("monthly_mean")))
    in_normal = F.col("year").between(NORMAL_FIRST_YEAR, NORMAL_LAST_YEAR)
    # One row per station and year: the window holds as many rows as the archive has years.
    normal = F.avg(F.when(in_normal, F.col("monthly_mean"))).over(Window.partitionBy("station_id", "month"))
    return (monthly.withColumn("anomaly", F.col("monthly_mean") - normal).where(F.col("anomaly").isNotNull())
            .drop("monthly_mean"))


def regional_anomalies(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Per year and month, the temperature anomaly of the region: stations, cells, anomaly.

    The anomalies of stations are averaged over cells of five by five degrees, so that dense networks don't
    outweigh sparse ones, and cells are weighted by their area.  A station on an edge belongs to the
    cell north or east of it.
    """
    row = F.least(F.floor(F.col("latitude") / CELL_DEGREES), F.lit(90 // CELL_DEGREES - 1))
    column = F.pmod(F.floor(F.col("longitude") / CELL_DEGREES), F.lit(360 // CELL_DEGREES))
    cells = (station_anomalies(daily)
             .join(stations.select("station_id", row.alias("row"), column.alias("column")), "station_id")
             .groupBy("year", "month", "row", "column").agg(F.count("*").alias("stations"), F.avg("anomaly").alias("anomaly")))
    weight = F.cos(F.radians((F.col("row") + 0.5) * CELL_DEGREES))
    return cells.groupBy("year", "month").agg(
        F.sum("stations").alias("stations"), F.count("*").alias("cells"),
        (F.sum(F.col("anomaly") * weight) / F.sum(weight)).alias("anomaly"))


def regional_temperature_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One monthly temperature anomaly series for the whole region."""
    archive = open_archive(spark, tables_dir)
    return regional_anomalies(daily_temperature(archive), archive.stations)


# --- DuckDB statements of the same results, for tests -------------------------------------------

_PRESENT = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in ("morning", "noon", "evening"))
_SUM = " + ".join(f"CAST(coalesce({c}, 0) AS DECIMAL(18, 6))" for c in ("morning", "noon", "evening"))
_SIXTHS = f"CASE {_PRESENT} WHEN 1 THEN 6 * ({_SUM}) WHEN 2 THEN 3 * ({_SUM}) WHEN 3 THEN 2 * ({_SUM}) END"
_MEAN = ("(CASE WHEN (morning IS NOT NULL)::INT + (noon IS NOT NULL)::INT + (evening IS NOT NULL)::INT > 0 THEN "
         "(coalesce(morning, 0) + coalesce(noon, 0) + coalesce(evening, 0)) / "
         "((morning IS NOT NULL)::INT + (noon IS NOT NULL)::INT + (evening IS NOT NULL)::INT) END)")
DAILY_TEMPERATURE_CTES = (Q.TEMPERATURE_CTES + ",\nobs AS (SELECT path, line_no, station_id, series, " + ", ".join(Q.T_COLUMNS)
        + f", {_MEAN} AS row_mean, {_SIXTHS} AS sixths FROM tload WHERE station_id IS NOT NULL),\n"
        + f"dobs AS (SELECT *, make_date(year, month, day) AS date FROM obs WHERE {Q.VALID_DATE}),\n"
        + "daily AS (SELECT station_id, date, CAST(sum(sixths) AS DOUBLE) / (6 * count(sixths)) AS daily_mean, max(tmax) AS daily_max FROM dobs GROUP BY station_id, date)")

_OBS = DAILY_TEMPERATURE_CTES
ANNUAL_TEMPERATURE_SUMMARY_SQL = Q.with_ctes(_OBS, """SELECT station_id, year, CAST(count(*) AS BIGINT) AS rows,
  avg(row_mean) AS mean_temp, min(tmin) AS min_tmin, max(tmax) AS max_tmax FROM obs GROUP BY station_id, year""")
MONTHLY_CLIMATOLOGY_SQL = Q.with_ctes(_OBS, """SELECT station_id, month, CAST(count(DISTINCT year) AS BIGINT) AS years,
  avg(morning) AS morning, avg(noon) AS noon, avg(evening) AS evening FROM obs WHERE month BETWEEN 1 AND 12 GROUP BY station_id, month""")
MONTHLY_PRESSURE_CLIMATOLOGY_SQL = Q.with_ctes(Q.PRESSURE_CTES, """SELECT station_id, month,
  CAST(count(DISTINCT year) AS BIGINT) AS years, avg(morning_pressure_hpa) AS morning_hpa,
  avg(noon_pressure_hpa) AS noon_hpa, avg(evening_pressure_hpa) AS evening_hpa
  FROM pload WHERE station_id IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY station_id, month""")
ROLLING_30_YEAR_NORMALS_SQL = Q.with_ctes(_OBS, """, annual AS (SELECT station_id, year, avg(row_mean) AS mean_temp FROM obs GROUP BY station_id, year)
  SELECT a.station_id, a.year, CAST(count(*) AS INTEGER) AS years_used, avg(b.mean_temp) AS normal
  FROM annual a JOIN annual b ON a.station_id = b.station_id AND b.year BETWEEN a.year - 29 AND a.year
  WHERE a.mean_temp IS NOT NULL AND b.mean_temp IS NOT NULL GROUP BY a.station_id, a.year""")
DAILY_TEMPERATURE_ANOMALY_SQL = Q.with_ctes(_OBS, """, normals AS (SELECT station_id, month, day, avg(row_mean) AS normal FROM dobs
    WHERE year BETWEEN 1961 AND 1990 AND row_mean IS NOT NULL GROUP BY station_id, month, day)
  SELECT o.path, o.line_no, o.station_id, o.year, o.month, o.day, o.row_mean, n.normal, o.row_mean - n.normal AS anomaly
  FROM dobs o JOIN normals n USING (station_id, month, day) WHERE o.row_mean IS NOT NULL""")
RUNNING_RECORD_HIGHS_SQL = Q.with_ctes(_OBS, """SELECT station_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    CAST(day(date) AS INTEGER) AS day, daily_max AS tmax, prev AS previous_record
  FROM (SELECT *, max(daily_max) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
        FROM daily WHERE daily_max IS NOT NULL) WHERE prev IS NULL OR daily_max > prev""")
COLD_SPELL_RUNS_SQL = Q.with_ctes(_OBS, """SELECT station_id, min(date) AS start_date, max(date) AS end_date,
    CAST(count(*) AS INTEGER) AS days, min(daily_mean) AS coldest
  FROM (SELECT *, date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY date) AS INTEGER) AS grp
        FROM daily WHERE daily_mean < 0) GROUP BY station_id, grp HAVING count(*) >= 5""")
HOTTEST_DAYS_TOP_K_SQL = Q.with_ctes(_OBS, """SELECT * FROM (SELECT station_id,
    CAST(row_number() OVER (PARTITION BY station_id ORDER BY tmax DESC, year, month, day, path, line_no) AS INTEGER) AS rank,
    year, month, day, tmax, path, line_no FROM obs WHERE tmax IS NOT NULL) WHERE rank <= 10""")
MANUAL_AUTOMATED_DIFFERENCES_SQL = Q.with_ctes(_OBS, """SELECT *, automated_noon - manual_noon AS difference FROM (
  SELECT station_id, year, month, day, CAST(count(*) FILTER (WHERE series = 'manual') AS BIGINT) AS manual_rows,
    CAST(count(*) FILTER (WHERE series = 'automated') AS BIGINT) AS automated_rows,
    avg(noon) FILTER (WHERE series = 'manual') AS manual_noon, avg(noon) FILTER (WHERE series = 'automated') AS automated_noon
  FROM dobs WHERE series IS NOT NULL GROUP BY station_id, year, month, day)
  WHERE manual_rows > 0 AND automated_rows > 0""")
AUTOMATED_SERIES_CALIBRATION_SQL = Q.with_ctes(_OBS, """, pairs AS (SELECT * FROM (
    SELECT station_id, manual_noon AS x, automated_noon AS y FROM (
      SELECT station_id, avg(noon) FILTER (WHERE series = 'manual') AS manual_noon, avg(noon) FILTER (WHERE series = 'automated') AS automated_noon,
        count(*) FILTER (WHERE series = 'manual') AS mr, count(*) FILTER (WHERE series = 'automated') AS ar
      FROM dobs WHERE series IS NOT NULL GROUP BY station_id, year, month, day)
    WHERE mr > 0 AND ar > 0 AND manual_noon IS NOT NULL AND automated_noon IS NOT NULL))
  SELECT station_id, CAST(count(*) AS BIGINT) AS n,
    CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
    CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
  FROM pairs GROUP BY station_id HAVING count(*) >= 10""")
STATION_DAILY_WEATHER_SQL = Q.with_ctes(_OBS + ",\n" + ",\n".join([Q.P_DECODED, Q.P_REPORT, Q.P_LOADED]), f""", pdaily AS (
    SELECT station_id, make_date(year, month, day) AS date, avg(v) AS pressure_hpa FROM (
      SELECT station_id, year, month, day, unnest([morning_pressure_hpa, noon_pressure_hpa, evening_pressure_hpa]) AS v
      FROM pload WHERE station_id IS NOT NULL AND {Q.VALID_DATE}) GROUP BY station_id, year, month, day)
  SELECT d.station_id, CAST(year(d.date) AS INTEGER) AS year, CAST(month(d.date) AS INTEGER) AS month,
    CAST(day(d.date) AS INTEGER) AS day, d.daily_mean AS temp_mean, p.pressure_hpa
  FROM daily d JOIN pdaily p USING (station_id, date) WHERE d.daily_mean IS NOT NULL AND p.pressure_hpa IS NOT NULL""")
REGIONAL_TEMPERATURE_INDEX_SQL = Q.with_ctes(_OBS, """, monthly AS (
    SELECT station_id, year(date) AS year, month(date) AS month, avg(daily_mean) AS m FROM daily WHERE daily_mean IS NOT NULL GROUP BY ALL),
  normals AS (SELECT station_id, month, avg(m) AS normal FROM monthly WHERE year BETWEEN 1961 AND 1990 GROUP BY ALL),
  cells AS (SELECT year, month, floor(latitude / 5) AS r, floor(longitude / 5) AS c, count(*) AS stations, avg(m - normal) AS anomaly
    FROM monthly JOIN normals USING (station_id, month) JOIN stations USING (station_id) GROUP BY ALL)
  SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(sum(stations) AS BIGINT) AS stations,
    CAST(count(*) AS BIGINT) AS cells, sum(anomaly * cos(radians(5 * r + 2.5))) / sum(cos(radians(5 * r + 2.5))) AS anomaly
  FROM cells GROUP BY year, month""")
