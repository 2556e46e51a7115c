"""Air pressure put right: stated corrections, and a test of the factor that converts inches."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions import numbers as N
from almanac.functions.calendar import real_date
from almanac.operators.decode import field_text
from almanac.operators.ingest import Ingest
from almanac.operators.layouts import DATE_COLUMNS, P2
from almanac.plans import sql_fragments as Q
from almanac.plans.observations import exact
from almanac.sources.archive import Archive, open_archive
from almanac.sources.storage import fresh_dir, read_dataset, write_dataset

PRESSURES = ("morning_pressure_hpa", "noon_pressure_hpa", "evening_pressure_hpa")
CORRECTED_FROM, CORRECTED_TO = "1996-01-01", "2000-12-31"
CORRECTED_SCHEMA = ("path string, line_no bigint, station_id bigint, year int, month int, day int, "
                    + ", ".join(f"{c} double" for c in PRESSURES) + ", correction_hpa double")
# hPa per inch of mercury: the standard inch, and an inch of 29.69 mm.
INCH_FACTORS = (Decimal("33.86389"), Decimal("39.5833"))


def corrected(rows: DataFrame, corrections: DataFrame) -> DataFrame:
    """Decoded pressure rows of 1996-2000 with the sum of all offsets that hold on their date added.

    ``corrections`` has station_id, valid_from, valid_to (both included) and offset_hpa.  They are summed
    per station and day first, at most 1,827 days each, so rows meet one sum by equality and none is lost
    or repeated.  Rows without an offset, or without a real date in these years, keep their values.
    """
    first, last = F.greatest("valid_from", F.lit(CORRECTED_FROM).cast("date")), F.least("valid_to", F.lit(CORRECTED_TO).cast("date"))
    offsets = (corrections.select("station_id", "offset_hpa", first.alias("first"), last.alias("last"))
               .where("first <= last")
               .select("station_id", "offset_hpa", F.explode(F.sequence("first", "last")).alias("date"))
               .groupBy("station_id", "date").agg(F.sum(exact(F.col("offset_hpa"))).alias("offset")))
    dated = rows.withColumn("date", real_date(*map(F.col, DATE_COLUMNS)))
    values = [F.coalesce(N.round_half_up(exact(F.col(c)) + F.col("offset")).cast("double"), F.col(c)).alias(c) for c in PRESSURES]
    return dated.join(offsets, ["station_id", "date"], "left").select(
        "path", "line_no", "station_id", *DATE_COLUMNS, *values, F.col("offset").cast("double").alias("correction_hpa"))


def pressure_1996_2000_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all loaded air pressure as Parquet with the corrections stated for 1996-2000 applied."""
    archive = open_archive(spark, tables_dir)
    target = fresh_dir(spark, "corrected_pressure")
    write_dataset(corrected(Ingest(archive, "pressure").loaded, archive.table("pressure_corrections")), target)
    return read_dataset(spark, target, schema=CORRECTED_SCHEMA)


def inch_factors(archive: Archive, factors: tuple[Decimal, ...] = INCH_FACTORS) -> DataFrame:
    """Per factor (hPa per inch) and station: mean air pressure read in inches against the later mean.

    The right factor leaves a small difference.  Only stations with readings in inches and later ones count.
    """
    rows = Ingest(archive, "pressure").loaded.where("station_id IS NOT NULL")
    fields = [f for f in P2.fields if f.name in PRESSURES]
    # Of lines in inches the reading itself counts, before any factor.
    inches = F.array(*[N.parse_decimal(field_text(F.col("value"), f)) for f in fields])
    old, later = F.col("layout") == "P2", F.col("layout").isin("P3", "P4", "P5")
    readings = rows.select("station_id", F.when(old, inches).alias("inches"),
                           F.when(later, F.array(*map(exact, map(F.col, PRESSURES)))).alias("hpa"))

    def total(values: F.Column) -> F.Column:
        return F.aggregate(values, F.lit(0).cast("decimal(28,6)"), lambda a, x: (a + F.coalesce(x, F.lit(0))).cast("decimal(28,6)"))

    def known(values: F.Column) -> F.Column:
        return F.size(F.filter(values, lambda x: x.isNotNull()))

    def converted(factor: Decimal) -> F.Column:
        return total(F.transform("inches", lambda x: N.tenth_inch_to_hpa(x, factor)))

    sums = readings.groupBy("station_id").agg(
        F.sum(F.when(F.col("inches").isNotNull(), known(F.col("inches")))).alias("readings"),
        F.sum(F.when(F.col("hpa").isNotNull(), known(F.col("hpa")))).alias("later"),
        F.sum(total(F.col("hpa"))).alias("later_sum"),
        *[F.sum(converted(f)).alias(f"sum_{n}") for n, f in enumerate(factors)])
    means = F.array(*[F.struct(F.lit(float(f)).alias("inch_factor"),
                               (F.col(f"sum_{n}").cast("double") / F.col("readings")).alias("converted_mean"))
                      for n, f in enumerate(factors)])
    later_mean = F.col("later_sum").cast("double") / F.col("later")
    return (sums.where("readings > 0 AND later > 0")
            .select("station_id", "readings", later_mean.alias("later_mean"), F.explode(means).alias("m"))
            .select("m.inch_factor", "station_id", "readings", "m.converted_mean", "later_mean",
                    (F.col("m.converted_mean") - F.col("later_mean")).alias("difference")))


def inch_factor_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which factor makes air pressure of 1859-1861, read in inches, agree with the stations' later pressure."""
    return inch_factors(open_archive(spark, tables_dir))


# --- DuckDB statements of the same results, for tests -------------------------------------------

_VALUES = ", ".join(
    f"CASE WHEN o.offset_sum IS NULL THEN {c} ELSE CAST(round(CAST({c} AS DECIMAL(20,6)) + o.offset_sum, 2) AS DOUBLE) END AS {c}"
    for c in PRESSURES)
PRESSURE_1996_2000_CORRECTION_SQL = Q.with_ctes(Q.PRESSURE_CTES, f""", dated AS (
    SELECT *, CASE WHEN {Q.VALID_DATE} AND year BETWEEN 1996 AND 2000 THEN make_date(year, month, day) END AS date FROM pload),
  sums AS (SELECT d.station_id, d.date, sum(CAST(c.offset_hpa AS DECIMAL(18,6))) AS offset_sum
    FROM (SELECT DISTINCT station_id, date FROM dated) d JOIN pressure_corrections c
      ON d.station_id = c.station_id AND d.date BETWEEN c.valid_from AND c.valid_to GROUP BY d.station_id, d.date)
  SELECT d.path, d.line_no, d.station_id, d.year, d.month, d.day, {_VALUES}, CAST(o.offset_sum AS DOUBLE) AS correction_hpa
  FROM dated d LEFT JOIN sums o ON d.station_id = o.station_id AND d.date = o.date""")

_INCHES = ", ".join(Q.dec_sql(Q.trimmed(Q.slice_sql(*span))) for span in ((25, 32), (46, 53), (67, 73)))
INCH_FACTOR_CHECK_SQL = Q.with_ctes(Q.PRESSURE_CTES, f""", old AS (
    SELECT station_id, unnest([{_INCHES}]) AS x FROM pload WHERE layout = 'P2'),
  later AS (SELECT station_id, avg(v) AS later_mean FROM (
    SELECT station_id, unnest([{', '.join(PRESSURES)}]) AS v FROM pload WHERE layout IN ('P3', 'P4', 'P5')) GROUP BY station_id)
  SELECT *, converted_mean - later_mean AS difference FROM (
    SELECT f.inch_factor, o.station_id, CAST(count(*) AS BIGINT) AS readings,
      avg(CAST(round(o.x * f.tenth, 2) AS DOUBLE)) AS converted_mean, any_value(l.later_mean) AS later_mean
    FROM old o JOIN later l ON o.station_id = l.station_id AND l.later_mean IS NOT NULL,
      (VALUES (33.86389::DOUBLE, 3.386389), (39.5833::DOUBLE, 3.958330)) f(inch_factor, tenth)
    WHERE o.x IS NOT NULL GROUP BY f.inch_factor, o.station_id)""")
