"""Recovery of delivered files that no ingest loads: unlisted ones, and those listed with a wrong layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.paths import basename
from almanac.operators.ingest import Ingest, gate_passes
from almanac.operators.layouts import TEMPERATURE_COLUMNS, TEMPERATURE_LAYOUTS, Layout
from almanac.operators.listings import latest_listings, layout_kind
from almanac.plans import sql_fragments as Q
from almanac.sources.archive import Archive, open_archive


def fitting_layout(first_length: F.Column, layouts: tuple[Layout, ...]) -> F.Column:
    """The first of ``layouts`` whose width gate a file with such a first line passes, or null."""
    return F.coalesce(*[F.when(gate_passes(F.lit(lay.name), first_length, (lay,)), F.lit(lay.name)) for lay in layouts])


def stations_by_file_name(stations: DataFrame) -> DataFrame:
    """What the start of a file name says: ``code``, station_id, series.

    A station's code stands for its manual series, the code with an 'A' for the automated one.  Where both readings are
    possible it is a manual series; of several stations with one code the least id counts.
    """
    codes = stations.select("station_id", F.explode(F.array(
        F.struct(F.col("station_code").alias("code"), F.lit(0).alias("rank")),
        F.struct(F.concat("station_code", F.lit("A")).alias("code"), F.lit(1).alias("rank")))).alias("name"))
    best = codes.select("name.*", "station_id").groupBy("code").agg(F.min(F.struct("rank", "station_id")).alias("best"))
    return best.select("code", "best.station_id", F.when(F.col("best.rank") == 0, "manual").otherwise("automated").alias("series"))


def lost_temperature_lines(archive: Archive, layouts: tuple[Layout, ...] = TEMPERATURE_LAYOUTS) -> DataFrame:
    """Decoded lines of the temperature files that are not loaded as listed, but would be under another layout.

    A file's first line tells which layout it can have.  It is then validated like any listed file, so the lines of all
    lost files are decoded once, each under the layout that fits.
    """
    listings = latest_listings(archive.manifest)
    firsts = archive.temperature_lines.groupBy("path").agg(F.min_by(F.length("value"), "line_no").alias("first_length"))
    loaded = Ingest(archive, "temperature", listings_df=listings).paths_with_status("loaded")
    # A path can be listed, and loaded, as a pressure file too; only those need to be judged as such.
    elsewhere = listings.where(layout_kind(F.col("layout")) == "pressure").join(firsts, "path", "left_semi")
    loaded = loaded.unionByName(Ingest(archive, "pressure", listings_df=elsewhere).paths_with_status("loaded"))
    trial = (firsts.join(loaded, "path", "left_anti")
             .select("path", fitting_layout(F.col("first_length"), layouts).alias("layout")).where("layout IS NOT NULL"))
    names = trial.withColumn("code", F.substring_index(basename(F.col("path")), "_", 1))
    known = names.join(stations_by_file_name(archive.stations), "code", "left").select(
        "path", "layout", "station_id", "series", F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("timestamp").alias("first_received_at"))
    declared = listings.select("path", F.col("layout").alias("declared_layout"))
    return Ingest(archive, "temperature", layouts, listings_df=known).loaded.join(declared, "path", "left")


def lost_file_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of temperature files that the manifest omits or declares with a layout they don't have."""
    return lost_temperature_lines(open_archive(spark, tables_dir)).select(
        "path", "line_no", "declared_layout", "layout", "station_id", "series", *TEMPERATURE_COLUMNS)


# --- DuckDB statement of the same result, for tests ----------------------------------------------

_NINE = ", ".join(Q.T_COLUMNS)
_NAME = "split_part(regexp_extract(regexp_replace(path, '/+$', ''), '[^/]*$'), '_', 1)"
LOST_FILE_RECOVERY_SQL = Q.with_ctes(Q.ALL_CTES, f""", lost AS (
    SELECT path, arg_min(length(value), line_no) AS width FROM temperature_lines
    WHERE path NOT IN (SELECT path FROM treport WHERE status = 'loaded' UNION ALL SELECT path FROM preport WHERE status = 'loaded')
    GROUP BY path),
  rlines AS (SELECT l.path, l.line_no, l.value, CAST(NULL AS BIGINT) AS station_id, CAST(NULL AS VARCHAR) AS series,
      CASE WHEN width = 34 THEN 'T1' WHEN width = 40 THEN 'T2' WHEN width >= 46 THEN 'T3' END AS layout
    FROM temperature_lines l JOIN lost USING (path)),
  {Q.T_DECODED.replace('tdec AS', 'rdec AS', 1).replace('FROM tlines', 'FROM rlines')},
  found AS (SELECT *, {_NAME} AS code FROM rdec WHERE path NOT IN (SELECT path FROM rdec WHERE bad)),
  manual AS (SELECT station_code AS code, min(station_id) AS id FROM stations GROUP BY ALL),
  automated AS (SELECT station_code || 'A' AS code, min(station_id) AS id FROM stations GROUP BY ALL)
  SELECT f.path, f.line_no, m.layout AS declared_layout, f.layout, coalesce(h.id, a.id) AS station_id,
    CASE WHEN h.id IS NOT NULL THEN 'manual' WHEN a.id IS NOT NULL THEN 'automated' END AS series, {_NINE}
  FROM found f LEFT JOIN listing m ON m.path = f.path LEFT JOIN manual h ON h.code = f.code LEFT JOIN automated a ON a.code = f.code""")
