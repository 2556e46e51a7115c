"""Publishing the archive in other forms: under layouts that the caller supplies, and with every value as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.ingest import KINDS, Ingest
from almanac.operators.layouts import (
    DATE_COLUMNS,
    PRESSURE_COLUMNS,
    T1,
    T2,
    T3,
    TEMPERATURE_COLUMNS,
    Layout,
    merged_columns,
    with_remark,
)
from almanac.plans import sql_fragments as Q
from almanac.sources.archive import Archive, open_archive
from almanac.sources.storage import AVRO, fresh_dir, read_dataset, write_dataset

# T1 and T2 lines may go on after the last reading; T3 reads that part itself.
REMARK_LAYOUTS = (with_remark(T1), with_remark(T2), T3)
TEXT_COLUMNS = [*TEMPERATURE_COLUMNS, *(c for c in PRESSURE_COLUMNS if c not in DATE_COLUMNS)]


def publish_with_layouts(archive: Archive, layouts: tuple[Layout, ...], target: str) -> DataFrame:
    """Publishes the temperature files as Avro under ``layouts`` and returns the table read back.

    Layouts go by the names that the manifest uses.  Every field of theirs becomes a column, in first-seen order;
    rows of layouts without it hold null.
    """
    rows = Ingest(archive, "temperature", tuple(layouts)).settled(f"{target}/ingest_report")
    write_dataset(rows.select("path", "line_no", *merged_columns(layouts)), f"{target}/rows", AVRO)
    return read_dataset(archive.spark, f"{target}/rows", AVRO)


def custom_layout_publish(spark: SparkSession, tables_dir: str, layouts: tuple[Layout, ...] = REMARK_LAYOUTS) -> DataFrame:
    """Publishes the temperature archive under the caller's layouts; by default they keep remarks after the readings."""
    return publish_with_layouts(open_archive(spark, tables_dir), layouts, fresh_dir(spark, "custom_layout_publish"))


def publish_as_text(archive: Archive, target: str) -> DataFrame:
    """Publishes both kinds of files with every value as text, temperature as Avro and pressure as Parquet.

    Passed-through values are kept as written, so they never make a file unfit.  Bad files are skipped.
    """
    published = []
    for kind, fmt, columns in zip(KINDS, (AVRO, "parquet"), (TEMPERATURE_COLUMNS, PRESSURE_COLUMNS)):
        rows = Ingest(archive, kind, as_text=True).settled(f"{target}/{kind}_report")
        write_dataset(rows.select("path", "line_no", "layout", *columns), f"{target}/{kind}", fmt)
        published.append(read_dataset(archive.spark, f"{target}/{kind}", fmt))
    both = published[0].unionByName(published[1], allowMissingColumns=True)
    return both.select("path", "line_no", "layout", *TEXT_COLUMNS)


def archive_text_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the whole archive with every value as text and returns what was published."""
    return publish_as_text(open_archive(spark, tables_dir), fresh_dir(spark, "archive_text_publish"))


# --- DuckDB statements of the same results, for tests -------------------------------------------

_REMARK = Q.trimmed("CASE layout WHEN 'T1' THEN substring(value, 35) WHEN 'T2' THEN substring(value, 41) END")
CUSTOM_LAYOUT_PUBLISH_SQL = Q.with_ctes(Q.TEMPERATURE_CTES, f"""SELECT path, line_no, year, month, day, morning, noon, evening,
    nullif({_REMARK}, '') AS remark, tmin, tmax, estimated_diurnal_mean
  FROM tload""")


def _text_rows(source: str, code: str, min_length: int, fields: list[tuple[str, int, int | None, str]], first_line: str) -> str:
    """SELECT of the text rows of one layout whose files pass ``first_line`` and have no bad line."""
    texts = {name: f"coalesce({Q.trimmed(Q.slice_sql(start, end))}, '')" for name, start, end, _ in fields}
    values, bad = {}, [f"length(value) < {min_length}"]
    for name, _, _, rule in fields:
        text = texts[name]
        number = Q.dec_sql(text)
        if rule == "text":
            values[name] = text
        elif rule == "int":
            values[name] = f"CAST({Q.int_sql(text)} AS VARCHAR)"
            bad.append(f"{Q.int_sql(text)} IS NULL")
        else:
            value = {"num": f"round({number}, 2)", "inch": f"round(({number}) * 3.386389, 2)",
                     "mmhg": Q.away_sql(f"({number}) * 1.33322")}[rule]
            values[name] = f"CASE WHEN {text} = 'NaN' THEN 'NaN' ELSE CAST(CAST({value} AS DECIMAL(20,2)) AS VARCHAR) END"
            bad.append(f"({number} IS NULL AND {text} <> 'NaN')")
    columns = ", ".join(f"{values.get(c, 'CAST(NULL AS VARCHAR)')} AS {c}" for c in TEXT_COLUMNS)
    rows = f"SELECT path, line_no, layout, {columns}, length(value) AS width, ({' OR '.join(bad)}) AS bad FROM {source} WHERE layout = '{code}'"
    return (f"SELECT * EXCLUDE (width, bad, unfit, first_width) FROM (SELECT *, bool_or(bad) OVER (PARTITION BY path) AS unfit, "
            f"first_value(width) OVER (PARTITION BY path ORDER BY line_no) AS first_width FROM ({rows})) WHERE NOT unfit AND {first_line}")


ARCHIVE_TEXT_PUBLISH_SQL = Q.with_ctes(f"{Q.LISTING}, {Q.LINES}", " UNION ALL ".join([
    _text_rows("tlines", "T1", 34, Q.T1_FIELDS, "first_width = 34"), _text_rows("tlines", "T2", 40, Q.T2_FIELDS, "first_width = 40"),
    _text_rows("tlines", "T3", 40, Q.T3_FIELDS, "first_width >= 46"), _text_rows("plines", "P1", 46, Q.P1_FIELDS, "true"),
    _text_rows("plines", "P2", 73, Q.P2_FIELDS, "true"), _text_rows("plines", "P3", 34, Q.P3_FIELDS, "true"),
    _text_rows("plines", "P4", 37, Q.P4_FIELDS, "true"), _text_rows("plines", "P5", 31, Q.P5_FIELDS, "true")]))
