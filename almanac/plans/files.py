"""File-level jobs: scanning, listing, gating, validation reports, duplicates and copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.paths import basename, period_from_name
from almanac.operators.ingest import first_lines, gate_passes, ingest_report as build_report
from almanac.operators.layouts import T1, T2, T3
from almanac.operators.listings import latest_listings, layout_kind
from almanac.plans import sql_fragments as Q
from almanac.sources.archive import Archive, open_archive


def all_lines(archive: Archive) -> DataFrame:
    """Every line of both line tables with ``kind``: 'temperature' or 'pressure'."""
    t = archive.temperature_lines.select(F.lit("temperature").alias("kind"), "path", "line_no", "value")
    p = archive.pressure_lines.select(F.lit("pressure").alias("kind"), "path", "line_no", "value")
    return t.unionByName(p)


def text_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every delivered file, one record per line, untouched, with file and position."""
    return all_lines(open_archive(spark, tables_dir))


def listed_file_lines(archive: Archive) -> DataFrame:
    """Lines of every listed path with the layout of its latest listing (path, line_no, layout, value)."""
    listings = latest_listings(archive.manifest)
    parts = []
    for kind in ("temperature", "pressure"):
        wanted = listings.filter(layout_kind(F.col("layout")) == kind).select("path", "layout")
        parts.append(archive.lines(kind).join(wanted, "path"))
    return parts[0].unionByName(parts[1]).select("path", "line_no", "layout", "value")


def multi_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of all files named in the manifest, each tagged with its declared layout."""
    return listed_file_lines(open_archive(spark, tables_dir))


def first_line_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First line (smallest line_no) of every delivered file and its length in characters."""
    lines = all_lines(open_archive(spark, tables_dir))
    return first_lines(lines).select("path", "first_line", F.col("length").cast("int"))


def _width_gate(archive: Archive, layouts) -> DataFrame:
    listings = latest_listings(archive.manifest).filter(F.col("layout").isin(*[lay.name for lay in layouts]))
    # Only the first line's length is needed: a fixed-width buffer keeps this a hash aggregate.
    firsts = archive.temperature_lines.groupBy("path").agg(
        F.min_by(F.length("value"), "line_no").alias("length"))
    joined = listings.select("path", "layout").join(firsts, "path")
    return joined.select(
        "path", "layout", F.col("length").cast("int").alias("first_length"),
        gate_passes(F.col("layout"), F.col("length"), layouts).alias("admitted"),
    )


def width_gate_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """T1 and T2 files admitted only when their first line has exactly the layout's width."""
    return _width_gate(open_archive(spark, tables_dir), (T1, T2))


def width_gate_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """T3 files admitted only when their first line has at least 46 characters."""
    return _width_gate(open_archive(spark, tables_dir), (T3,))


def line_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of line lengths per declared layout: lines and files per (layout, length)."""
    lines = listed_file_lines(open_archive(spark, tables_dir))
    per_file = lines.groupBy("layout", F.length("value").alias("length"), "path").agg(
        F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("layout", "length").agg(
        F.sum("n").cast("bigint").alias("lines"), F.count(F.lit(1)).cast("bigint").alias("files")
    ).select("layout", F.col("length").cast("int"), "lines", "files")


def duplicate_manifest_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths listed more than once: how often, how many listings are exact copies, and disagreements."""
    manifest = open_archive(spark, tables_dir).manifest
    distinct_rows = manifest.groupBy("path", "layout", "station_id", "series", "received_at").agg(
        F.count(F.lit(1)).alias("n"))
    per_path = distinct_rows.groupBy("path").agg(
        F.sum("n").alias("listings"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count_distinct("layout").alias("layouts"),
    )
    return per_path.where(F.col("listings") > 1).select(
        "path", F.col("listings").cast("bigint"),
        (F.col("listings") - F.col("distinct_rows")).cast("bigint").alias("exact_copies"),
        "first_received_at", "last_received_at", F.col("layouts").cast("bigint"),
    )


def unlisted_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files the manifest never lists, with their kind and line count."""
    archive = open_archive(spark, tables_dir)
    listed = archive.manifest.select("path")
    counts = all_lines(archive).groupBy("path", "kind").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    return counts.join(listed, "path", "left_anti").select("path", "kind", "lines")


def path_basename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file-name part of each listed path."""
    paths = open_archive(spark, tables_dir).manifest.select("path").distinct()
    return paths.select("path", basename(F.col("path")).alias("basename"))


def period_from_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed file's period label, taken from its file name."""
    named = path_basename(spark, tables_dir)
    return named.select("path", "basename", period_from_name(F.col("basename")).alias("period"))


def ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed file: layout, line count, malformed-line count and load status."""
    return build_report(open_archive(spark, tables_dir))


def skip_bad_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed file, the rows it contributes once missing, wrong-width and malformed files are skipped."""
    report = build_report(open_archive(spark, tables_dir))
    loaded = F.when(F.col("status") == "loaded", F.col("lines")).otherwise(F.lit(0)).cast("bigint")
    return report.select("path", "layout", "status", loaded.alias("rows_loaded"))


def _file_fingerprints(lines: DataFrame) -> DataFrame:
    """Order-independent 128-bit fingerprint of each file's (line_no, value) pairs, plus its size.

    ``line_no`` never repeats within a file, so XOR over per-line hashes is a faithful multiset hash;
    it aggregates partially, so a file of any size costs one partial row per task.
    """
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("line_no", "value")).alias("h1"),
        F.bit_xor(F.xxhash64("value", "line_no", F.lit("copy-check"))).alias("h2"),
    )


def file_copies(lines: DataFrame) -> DataFrame:
    """Paths that are exact copies of a smaller path: (path, copy_of), copy_of the smallest copy.

    Candidates share size and fingerprint.  Each candidate is then verified line by line against
    the smallest path of its group (a join on line_no, never all pairs), so a hash collision cannot
    report a false copy.
    """
    prints = _file_fingerprints(lines)
    groups = prints.groupBy("n", "h1", "h2").agg(F.min("path").alias("copy_of"), F.count(F.lit(1)).alias("members"))
    candidates = prints.join(groups.where(F.col("members") > 1), ["n", "h1", "h2"]) \
        .where(F.col("path") != F.col("copy_of")).select("path", "copy_of", "n")
    mine = lines.join(candidates, "path")
    representatives = candidates.select(F.col("copy_of").alias("path")).distinct()
    theirs = lines.join(representatives, "path", "left_semi").select(
        F.col("path").alias("copy_of"), "line_no", F.col("value").alias("their_value"))
    compared = mine.join(theirs, ["copy_of", "line_no"], "left")
    verdict = compared.groupBy("path", "copy_of", "n").agg(
        F.count_if(F.col("their_value").isNull() | (F.col("their_value") != F.col("value"))).alias("differences"),
        F.count(F.lit(1)).alias("matched"),
    )
    return verdict.where((F.col("differences") == 0) & (F.col("matched") == F.col("n"))).select("path", "copy_of")


def identical_file_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files that are exact copies of another file of the same kind."""
    archive = open_archive(spark, tables_dir)
    parts = [file_copies(archive.lines(kind)).select("path", F.lit(kind).alias("kind"), "copy_of")
             for kind in ("temperature", "pressure")]
    return parts[0].unionByName(parts[1])


# --- DuckDB statements of the same results, for tests -------------------------------------------

TEXT_SCAN_SQL = """SELECT 'temperature' AS kind, path, line_no, value FROM temperature_lines
UNION ALL SELECT 'pressure', path, line_no, value FROM pressure_lines"""

MULTI_FILE_INGEST_SQL = Q.with_ctes(",\n".join([Q.LISTING, Q.LINES]),
    "SELECT path, line_no, layout, value FROM tlines UNION ALL SELECT path, line_no, layout, value FROM plines")

FIRST_LINE_PER_FILE_SQL = """SELECT path, arg_min(value, line_no) AS first_line,
  CAST(length(arg_min(value, line_no)) AS INTEGER) AS length
FROM (SELECT path, line_no, value FROM temperature_lines UNION ALL SELECT path, line_no, value FROM pressure_lines)
GROUP BY path"""

_GATE = """SELECT m.path, m.layout, CAST(length(f.first_line) AS INTEGER) AS first_length, {test} AS admitted
FROM listing m JOIN (SELECT path, arg_min(value, line_no) AS first_line FROM temperature_lines GROUP BY path) f
  ON m.path = f.path WHERE m.layout IN ({layouts})"""
WIDTH_GATE_EXACT_SQL = Q.with_ctes(Q.LISTING, _GATE.format(
    test="CASE m.layout WHEN 'T1' THEN length(f.first_line) = 34 ELSE length(f.first_line) = 40 END",
    layouts="'T1', 'T2'"))
WIDTH_GATE_MIN_SQL = Q.with_ctes(Q.LISTING, _GATE.format(test="length(f.first_line) >= 46", layouts="'T3'"))

LINE_LENGTH_SQL = Q.with_ctes(",\n".join([Q.LISTING, Q.LINES]),
    """SELECT layout, CAST(length(value) AS INTEGER) AS length, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT path) AS BIGINT) AS files
    FROM (SELECT * FROM tlines UNION ALL SELECT * FROM plines) GROUP BY layout, length(value)""")

DUPLICATE_MANIFEST_ENTRIES_SQL = """SELECT path, CAST(count(*) AS BIGINT) AS listings,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM file_manifest d WHERE d.path = m.path)) AS BIGINT) AS exact_copies,
  CAST(min(received_at) AS TIMESTAMP) AS first_received_at, CAST(max(received_at) AS TIMESTAMP) AS last_received_at,
  CAST(count(DISTINCT layout) AS BIGINT) AS layouts
FROM file_manifest m GROUP BY path HAVING count(*) > 1"""

UNLISTED_FILES_SQL = """SELECT path, kind, CAST(count(*) AS BIGINT) AS lines FROM (
  SELECT 'temperature' AS kind, path FROM temperature_lines UNION ALL SELECT 'pressure', path FROM pressure_lines)
WHERE path NOT IN (SELECT path FROM file_manifest) GROUP BY path, kind"""

PATH_BASENAME_SQL = """SELECT path, regexp_extract(regexp_replace(path, '/+$', ''), '[^/]*$') AS basename
FROM (SELECT DISTINCT path FROM file_manifest)"""

PERIOD_FROM_PATH_SQL = f"""SELECT path, basename,
  CASE WHEN length(basename) >= 13 THEN substring(basename, length(basename) - 12, 9) END AS period
FROM ({PATH_BASENAME_SQL})"""

INGEST_REPORT_SQL = Q.with_ctes(Q.ALL_CTES, """SELECT path, layout, status, lines, bad_lines FROM treport
UNION ALL SELECT path, layout, status, lines, bad_lines FROM preport
UNION ALL SELECT path, layout, 'empty_or_missing', 0, 0 FROM listing WHERE layout NOT LIKE 'T%' AND layout NOT LIKE 'P%'""")

SKIP_BAD_FILES_SQL = f"""SELECT path, layout, status, CAST(CASE WHEN status = 'loaded' THEN lines ELSE 0 END AS BIGINT) AS rows_loaded
FROM ({INGEST_REPORT_SQL})"""

IDENTICAL_FILE_COPIES_SQL = """WITH files AS (
  SELECT 'temperature' AS kind, path, line_no, value FROM temperature_lines
  UNION ALL SELECT 'pressure', path, line_no, value FROM pressure_lines),
sizes AS (SELECT kind, path, count(*) AS n FROM files GROUP BY kind, path),
same AS (
  SELECT a.kind, a.path, b.path AS other
  FROM sizes a JOIN sizes b ON a.kind = b.kind AND a.n = b.n AND b.path < a.path
  WHERE NOT EXISTS (
    SELECT 1 FROM files x LEFT JOIN files y ON y.kind = x.kind AND y.path = b.path AND y.line_no = x.line_no
    WHERE x.kind = a.kind AND x.path = a.path AND (y.value IS NULL OR y.value <> x.value)))
SELECT path, kind, min(other) AS copy_of FROM same GROUP BY path, kind"""
