"""Standard climate indices of each station: frost and summer days, growing season, rate of warming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions.calendar import days_in_year
from almanac.plans import sql_fragments as Q
from almanac.plans.climate import DAILY_TEMPERATURE_CTES
from almanac.plans.observations import daily_temperature, exact, station_observations
from almanac.sources.archive import open_archive

SEASON_RUN_DAYS = 6
SEASON_DEGREES = 5
MAX_MISSING_DAYS = 15


def climate_indices(rows: DataFrame) -> DataFrame:
    """Per station and year, counts of days by their least and greatest temperature, and the growing season.

    ``rows`` has station_id, date, tmin and tmax; a date's rows are merged into one first, so a year's window
    holds 366 at most.  The season lasts from the first six days in a row that are warmer than 5 degrees on
    average to the first six after June that are colder.  It is null where over 15 days of the year are unknown.
    """
    days = (rows.groupBy("station_id", "date").agg(F.min("tmin").alias("low"), F.max("tmax").alias("high"))
            .select("station_id", "date", "low", "high", F.year("date").alias("year"), F.dayofyear("date").alias("at"),
                    (exact(F.col("low")) + exact(F.col("high"))).alias("twice_mid")))
    year = Window.partitionBy("station_id", "year")
    run = year.orderBy("at").rangeBetween(0, SEASON_RUN_DAYS - 1)

    def begins_run(of: Column) -> Column:
        return F.count(F.when(of, 1)).over(run) == SEASON_RUN_DAYS

    days = days.withColumns({"warm": begins_run(F.col("twice_mid") > 2 * SEASON_DEGREES),
                             "cold": begins_run(F.col("twice_mid") < 2 * SEASON_DEGREES)})
    days = days.withColumn("start", F.min(F.when(F.col("warm"), F.col("at"))).over(year))
    autumn = F.col("cold") & (F.month("date") > 6) & (F.col("at") > F.col("start"))
    yearly = days.groupBy("station_id", "year").agg(
        F.count("low").alias("low_days"), F.count("high").alias("high_days"), F.count("twice_mid").alias("mid_days"),
        F.count_if(F.col("low") < 0).alias("frost"), F.count_if(F.col("low") > 20).alias("tropical"),
        F.count_if(F.col("high") < 0).alias("ice"), F.count_if(F.col("high") > 25).alias("summer"),
        F.min("start").alias("start"), F.min(F.when(autumn, F.col("at"))).alias("stop"))
    length = days_in_year(F.col("year"))
    season = (F.when(length - F.col("mid_days") > MAX_MISSING_DAYS, None).when(F.col("start").isNull(), 0)
              .otherwise(F.coalesce(F.col("stop"), length + 1) - F.col("start")))
    has_low, has_high = F.col("low_days") > 0, F.col("high_days") > 0
    columns = {"low_days": F.col("low_days"), "high_days": F.col("high_days"), "frost_days": F.when(has_low, F.col("frost")),
               "ice_days": F.when(has_high, F.col("ice")), "summer_days": F.when(has_high, F.col("summer")),
               "tropical_nights": F.when(has_low, F.col("tropical")), "growing_season_days": season}
    return yearly.select("station_id", "year", *[c.cast("int").alias(name) for name, c in columns.items()])


def annual_climate_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frost, ice and summer days, tropical nights and length of the growing season, per station and year."""
    return climate_indices(station_observations(open_archive(spark, tables_dir)))


def warming_rates(daily: DataFrame) -> DataFrame:
    """Per station, the median slope between any two years of the same calendar month, in degrees a decade.

    ``daily`` has station_id, date and daily_mean.  Comparing like months only, and taking the median, keeps gaps and
    odd years from posing as a trend.  A station has one mean a month at most, so the calendar bounds its slopes
    (about 34,000 for each of twelve months), however many rows it has.
    """
    monthly = (daily.where("daily_mean IS NOT NULL")
               .groupBy("station_id", F.year("date").alias("year"), F.month("date").alias("month"))
               .agg(F.avg("daily_mean").alias("mean")))
    by_month = monthly.groupBy("station_id", "month").agg(F.sort_array(F.collect_list(F.struct("year", "mean"))).alias("m"))
    slopes = F.expr("flatten(transform(m, (a, i) -> transform(slice(m, i + 2, size(m)), b -> (b.mean - a.mean) / (b.year - a.year))))")
    stations = (by_month.select("station_id", F.col("m")[0]["year"].alias("first"), F.array_max("m.year").alias("last"),
                                F.size("m").alias("months"), slopes.alias("slopes"))
                .groupBy("station_id").agg(
                    F.min("first").alias("first_year"), F.max("last").alias("last_year"), F.sum("months").alias("months"),
                    F.sort_array(F.flatten(F.collect_list("slopes"))).alias("sorted")))
    n = F.size("sorted")
    middle = F.expr("(sorted[CAST((size(sorted) - 1) DIV 2 AS int)] + sorted[CAST(size(sorted) DIV 2 AS int)]) / 2")
    return stations.where(n > 0).select("station_id", "first_year", "last_year", "months", n.cast("bigint").alias("slopes"),
                                        (10 * middle).alias("degrees_per_decade"))


def station_warming_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast each station has warmed over its whole record."""
    return warming_rates(daily_temperature(open_archive(spark, tables_dir)))


# --- DuckDB statements of the same results, for tests -------------------------------------------

_RUN = """(SELECT count(*) FROM days b WHERE b.station_id = a.station_id AND b.year = a.year
      AND b.date BETWEEN a.date AND a.date + 5 AND b.low + b.high {test} 10) = 6"""
ANNUAL_CLIMATE_INDICES_SQL = Q.with_ctes(Q.TEMPERATURE_CTES, f""", days AS (
    SELECT station_id, year, make_date(year, month, day) AS date, CAST(min(tmin) AS DECIMAL(18,2)) AS low, CAST(max(tmax) AS DECIMAL(18,2)) AS high
    FROM tload WHERE station_id IS NOT NULL AND {Q.VALID_DATE} GROUP BY ALL),
  starts AS (SELECT station_id, year, min(date) AS start FROM days a WHERE {_RUN.format(test='>')} GROUP BY ALL),
  stops AS (SELECT a.station_id, a.year, min(date) AS stop FROM days a JOIN starts s ON a.station_id = s.station_id AND a.year = s.year
    WHERE date > start AND date > make_date(a.year, 6, 30) AND {_RUN.format(test='<')} GROUP BY ALL),
  yearly AS (SELECT station_id, year, count(low) AS lows, count(high) AS highs, count(low + high) AS mids,
      make_date(year + 1, 1, 1) - make_date(year, 1, 1) AS length, count(*) FILTER (low < 0) AS frost, count(*) FILTER (high < 0) AS ice,
      count(*) FILTER (high > 25) AS summer, count(*) FILTER (low > 20) AS tropical FROM days GROUP BY ALL)
  SELECT station_id, year, lows, highs, CASE WHEN lows > 0 THEN frost END, CASE WHEN highs > 0 THEN ice END,
    CASE WHEN highs > 0 THEN summer END, CASE WHEN lows > 0 THEN tropical END,
    CASE WHEN length - mids > 15 THEN NULL WHEN start IS NULL THEN 0 ELSE coalesce(stop, make_date(year + 1, 1, 1)) - start END
  FROM yearly LEFT JOIN starts USING (station_id, year) LEFT JOIN stops USING (station_id, year)""")
STATION_WARMING_RATE_SQL = Q.with_ctes(DAILY_TEMPERATURE_CTES, """, monthly AS (
    SELECT station_id, CAST(year(date) AS INTEGER) AS year, month(date) AS month, avg(daily_mean) AS m
    FROM daily WHERE daily_mean IS NOT NULL GROUP BY ALL),
  slopes AS (SELECT a.station_id, count(*) AS slopes, median((b.m - a.m) / (b.year - a.year)) AS slope
    FROM monthly a JOIN monthly b ON a.station_id = b.station_id AND a.month = b.month AND a.year < b.year GROUP BY a.station_id)
  SELECT station_id, min(year), max(year), CAST(count(*) AS BIGINT), any_value(slopes), 10 * any_value(slope)
  FROM monthly JOIN slopes USING (station_id) GROUP BY station_id""")
