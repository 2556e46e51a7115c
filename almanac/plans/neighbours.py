"""Checks of a station's readings against those of the stations around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.nearest import nearest_places
from almanac.plans.climate import DAILY_TEMPERATURE_CTES
from almanac.plans.observations import daily_temperature, materialized
from almanac.plans import sql_fragments as Q
from almanac.sources.archive import open_archive

NEIGHBOURS = 10
MIN_DAYS = 30


def expected_from_neighbours(days: DataFrame, pairs: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Per station and date what its neighbours suggest: neighbours, daily_mean, expected, residual.

    ``days`` has station_id, date and daily_mean, each station and date once; ``pairs`` has station_id and neighbour_id.
    Neighbours may be warmer or colder as a rule: their usual difference from the station, over all days that both
    have, is made up for.  Pairs with fewer than ``min_days`` such days don't count.
    """
    theirs = days.select(F.col("station_id").alias("neighbour_id"), "date", F.col("daily_mean").alias("theirs"))
    both = materialized(days.join(pairs, "station_id").join(theirs, ["neighbour_id", "date"]), "neighbour-days")
    usual = both.groupBy("station_id", "neighbour_id").agg(
        F.avg(F.col("daily_mean") - F.col("theirs")).alias("usual"), F.count(F.lit(1)).alias("days")).where(F.col("days") >= min_days)
    suggested = both.join(usual.drop("days"), ["station_id", "neighbour_id"]).groupBy("station_id", "date").agg(
        F.count(F.lit(1)).cast("int").alias("neighbours"), F.first("daily_mean").alias("daily_mean"),
        F.avg(F.col("theirs") + F.col("usual")).alias("expected"))
    return suggested.withColumn("residual", F.col("daily_mean") - F.col("expected"))


def neighbour_consistency_check(spark: SparkSession, tables_dir: str, k: int = NEIGHBOURS, min_days: int = MIN_DAYS) -> DataFrame:
    """Each station's daily mean temperature against what its ``k`` nearest stations suggest for the same day."""
    archive = open_archive(spark, tables_dir)
    days = daily_temperature(archive).where(F.col("daily_mean").isNotNull()).select("station_id", "date", "daily_mean")
    days = materialized(days.join(archive.stations.select("station_id"), "station_id", "left_semi"), "daily-means")
    return expected_from_neighbours(days, nearest_places(archive.stations, k).drop("distance"), min_days)


# --- DuckDB statement of the same result, for tests ----------------------------------------------

NEIGHBOUR_CONSISTENCY_CHECK_SQL = Q.with_ctes(DAILY_TEMPERATURE_CTES, """, days AS (
    SELECT station_id, date, daily_mean FROM daily JOIN stations USING (station_id) WHERE daily_mean IS NOT NULL),
  nearest AS (SELECT * FROM (
    SELECT a.station_id, b.station_id AS neighbour_id, row_number() OVER (PARTITION BY a.station_id ORDER BY
      pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2), b.station_id) AS rank
    FROM stations a JOIN stations b ON a.station_id <> b.station_id) WHERE rank <= 10),
  both_days AS (SELECT d.station_id, d.date, d.daily_mean, o.daily_mean AS theirs, n.neighbour_id
    FROM days d JOIN nearest n USING (station_id) JOIN days o ON o.station_id = n.neighbour_id AND o.date = d.date),
  usual AS (SELECT station_id, neighbour_id, avg(daily_mean - theirs) AS usual FROM both_days GROUP BY ALL HAVING count(*) >= 30)
  SELECT station_id, date, CAST(count(*) AS INTEGER) AS neighbours, any_value(daily_mean) AS daily_mean,
    avg(theirs + usual) AS expected, any_value(daily_mean) - avg(theirs + usual) AS residual
  FROM both_days JOIN usual USING (station_id, neighbour_id) GROUP BY station_id, date""")
