"""Doubtful temperature readings, by the usual climate checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.operators.layouts import DATE_COLUMNS, TEMPERATURE_COLUMNS
from almanac.plans import sql_fragments as Q
from almanac.plans.observations import SLOTS, exact, materialized, observations
from almanac.sources.archive import open_archive

READINGS = [c for c in TEMPERATURE_COLUMNS if c not in DATE_COLUMNS]
OUTLIER_SPREADS = 5
STREAK_LINES = 10
SPIKE_DEGREES = 25
LINE_BLOCK = 65_536


def _with_twice_median(counts: DataFrame, group: list[str], value: str, into: str) -> DataFrame:
    """Adds twice the median of ``value`` in each group, where every row stands for ``n`` equal values."""
    everything = Window.partitionBy(*group)
    so_far = F.sum("n").over(everything.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumns({"__to": so_far, "__all": F.sum("n").over(everything)})

    def holds(rank: str) -> Column:
        return F.expr(f"IF({rank} > __to - n AND {rank} <= __to, {value}, 0)")

    middle = holds("(__all + 1) DIV 2") + holds("__all DIV 2 + 1")
    return ranked.withColumn(into, F.sum(middle).over(everything)).drop("__to", "__all")


def usual_ranges(rows: DataFrame) -> DataFrame:
    """Per station and month, ``usual``: for each reading twice its median, and four times the median distance from it.

    Medians are exact.  They are taken over counts of equal values, which aggregate before the shuffle; readings are a
    few characters wide, so a station has few different ones, however many rows it has.
    """
    group = ["station_id", "month", "reading"]
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("reading"), exact(F.col(c)).alias("value")) for c in READINGS]))
    counts = (rows.select("station_id", "month", values.alias("r")).select("station_id", "month", "r.*").where("value IS NOT NULL")
              .groupBy(*group, "value").agg(F.count("*").alias("n")))
    counts = _with_twice_median(counts, group, "value", "middle").withColumn("distance", F.abs(2 * F.col("value") - F.col("middle")))
    limits = (_with_twice_median(counts, group, "distance", "spread")
              .groupBy(*group).agg(F.first("middle").alias("middle"), F.first("spread").alias("spread")).where("spread > 0"))
    return limits.groupBy("station_id", "month").agg(
        F.map_from_entries(F.collect_list(F.struct("reading", F.struct("middle", "spread")))).alias("usual"))


def _compared_with_neighbours(rows: DataFrame, block: int) -> DataFrame:
    """Adds, for each reading, whether it is part of a streak and whether it is a spike.

    Both depend on nine lines either way at most.  A file is cut into blocks, each with a copy of the nine lines
    around it, so no task holds more than a block of a file of any size.
    """
    reach = STREAK_LINES - 1
    blocks = F.sequence(*[F.floor((F.col("line_no") + d) / F.lit(block)) for d in (-reach, reach)])
    near = rows.withColumn("__block", F.explode(blocks))
    lines = Window.partitionBy("path", "__block").orderBy("line_no")
    past, coming = lines.rowsBetween(-reach, 0), lines.rowsBetween(0, reach)
    near = near.withColumns({f"__same_{c}": (F.count(c).over(past) == STREAK_LINES) & (F.min(c).over(past) == F.max(c).over(past))
                             for c in READINGS})

    def spike(c: str) -> Column:
        before, after = (exact(F.col(c)) - exact(near_value(c).over(lines)) for near_value in (F.lag, F.lead))
        return ((before > SPIKE_DEGREES) & (after > SPIKE_DEGREES)) | ((before < -SPIKE_DEGREES) & (after < -SPIKE_DEGREES))

    near = near.withColumns({f"__streak_{c}": F.col(c).isNotNull() & F.max(f"__same_{c}").over(coming) for c in READINGS}
                            | {f"__spike_{c}": spike(c) for c in READINGS})
    return near.where(F.col("__block") == F.floor(F.col("line_no") / F.lit(block)))


def flagged_readings(rows: DataFrame, block: int = LINE_BLOCK) -> DataFrame:
    """One row per doubtful reading and reason.

    ``outlier``: farther from the station's median of that month than five times the median distance.
    ``streak``: one of at least ten successive lines with the same value.  ``spike``: over 25 degrees above, or below,
    both lines around it.  ``outside_range``: morning, noon or evening beyond the day's own minimum or maximum.
    Missing readings are never flagged, and rows without a station are left out.
    """
    rows = rows.where("station_id IS NOT NULL")
    checked = _compared_with_neighbours(rows, block).join(usual_ranges(rows), ["station_id", "month"], "left")

    def outlier(c: str) -> Column:
        usual = F.col("usual")[c]
        return 2 * F.abs(2 * exact(F.col(c)) - usual["middle"]) > OUTLIER_SPREADS * usual["spread"]

    checks = [(c, "outlier", outlier(c)) for c in READINGS]
    checks += [(c, flag, F.col(f"__{flag}_{c}")) for c in READINGS for flag in ("streak", "spike")]
    checks += [(c, "outside_range", F.coalesce(F.col(c) < F.col("tmin"), F.lit(False)) | (F.col(c) > F.col("tmax"))) for c in SLOTS]
    found = F.array_compact(F.array(*[
        F.when(doubt, F.struct(F.lit(c).alias("reading"), F.lit(flag).alias("flag"), F.col(c).alias("value"))) for c, flag, doubt in checks]))
    return (checked.select("path", "line_no", "station_id", *DATE_COLUMNS, F.explode(found).alias("f"))
            .select("path", "line_no", "f.reading", "f.flag", "station_id", *DATE_COLUMNS, "f.value"))


def temperature_quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags doubtful readings of all loaded temperature files."""
    return flagged_readings(materialized(observations(open_archive(spark, tables_dir))))


# --- DuckDB statement of the same result, for tests ---------------------------------------------

_PAIRS = f"unnest([{', '.join(repr(c) for c in READINGS)}]) AS reading, unnest([{', '.join(READINGS)}]) AS value"
TEMPERATURE_QUALITY_FLAGS_SQL = Q.with_ctes(Q.TEMPERATURE_CTES, f""", u AS (
    SELECT *, CAST(round(value * 100) AS BIGINT) AS v FROM (
      SELECT path, line_no, station_id, year, month, day, tmin, tmax, {_PAIRS} FROM tload WHERE station_id IS NOT NULL)),
  med AS (SELECT station_id, month, reading, median(v) AS m FROM u GROUP BY ALL),
  mad AS (SELECT station_id, month, reading, any_value(m) AS m, median(abs(v - m)) AS s FROM u JOIN med USING (station_id, month, reading) GROUP BY ALL),
  runs AS (SELECT *, line_no - row_number() OVER (PARTITION BY path, reading, v ORDER BY line_no) AS run,
    lag(v) OVER w AS before, lead(v) OVER w AS after FROM u WINDOW w AS (PARTITION BY path, reading ORDER BY line_no)),
  streaks AS (SELECT *, count(*) OVER (PARTITION BY path, reading, v, run) AS length FROM runs),
  flags AS (
    SELECT u.*, 'outlier' AS flag FROM u JOIN mad USING (station_id, month, reading) WHERE s > 0 AND abs(v - m) > 5 * s
    UNION ALL SELECT * EXCLUDE (run, before, after, length), 'streak' FROM streaks WHERE v IS NOT NULL AND length >= 10
    UNION ALL SELECT * EXCLUDE (run, before, after), 'spike' FROM runs
      WHERE least(v - before, v - after) > 2500 AND before + after IS NOT NULL OR greatest(v - before, v - after) < -2500 AND before + after IS NOT NULL
    UNION ALL SELECT *, 'outside_range' FROM u WHERE reading IN ('morning', 'noon', 'evening') AND (value < tmin OR value > tmax))
  SELECT path, line_no, reading, flag, station_id, year, month, day, value FROM flags""")
