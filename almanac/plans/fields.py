"""Field-level jobs: raw slices, trimming, integer and number parsing, rounding and unit conversion.

These work on every line of the listed files of a layout whatever the file's status, so they show
exactly how each field is read before any file is accepted or rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions import numbers as N
from almanac.functions.sql import MMHG_FUNCTION, TENTH_INCH_FUNCTION, register_conversions
from almanac.functions.text import control_trim, slice_text
from almanac.operators.layouts import LAYOUTS, P2, P3, P5, T2, Field, Layout
from almanac.operators.listings import latest_listings
from almanac.plans.files import listed_file_lines
from almanac.plans import sql_fragments as Q
from almanac.sources.archive import Archive, open_archive


def lines_of_layout(archive: Archive, lay: Layout) -> DataFrame:
    """path, line_no, value of every line of the distinct listed paths whose latest layout is ``lay``."""
    listings = latest_listings(archive.manifest).where(F.col("layout") == lay.name).select("path")
    return archive.lines(lay.kind).join(listings, "path").select("path", "line_no", "value")


def long_fields(lines: DataFrame, fields: list[Field], keep=("path", "line_no"), trimmed: bool = True) -> DataFrame:
    """One row per line and field: ``field`` name and ``text`` of its slice."""
    items = []
    for fld in fields:
        piece = slice_text(F.col("value"), fld.start, fld.end)
        items.append(F.struct(F.lit(fld.name).alias("field"),
                              (control_trim(piece) if trimmed else piece).alias("text")))
    return lines.select(*keep, F.explode(F.array(*items)).alias("item")).select(*keep, "item.field", "item.text")


def fixed_width_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every listed file cut into named, trimmed raw field values by its layout.

    One pass: the array of (field, text) pairs is chosen per row by the file's layout, then exploded.
    """
    lines = listed_file_lines(open_archive(spark, tables_dir))
    chosen = None
    for lay in LAYOUTS.values():
        items = F.array(*[
            F.struct(F.lit(f.name).alias("field"),
                     control_trim(slice_text(F.col("value"), f.start, f.end)).alias("text"))
            for f in lay.fields])
        cond = F.col("layout") == lay.name
        chosen = F.when(cond, items) if chosen is None else chosen.when(cond, items)
    exploded = lines.select("path", "line_no", F.explode(chosen).alias("item"))
    return exploded.select("path", "line_no", "item.field", "item.text")


def _p5_slices(spark: SparkSession, tables_dir: str, trimmed: bool) -> DataFrame:
    lines = lines_of_layout(open_archive(spark, tables_dir), P5)
    cols = []
    for f in P5.fields:
        piece = slice_text(F.col("value"), f.start, f.end)
        name = f.name.replace("_pressure_hpa", "") + "_raw"
        cols.append((control_trim(piece) if trimmed else piece).alias(name))
    return lines.select("path", "line_no", *cols)


def slice_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of listed P5 files cut into their raw fixed-width slices, untrimmed."""
    return _p5_slices(spark, tables_dir, trimmed=False)


def trim_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The P5 slices with characters U+0000..U+0020 stripped from both ends."""
    return _p5_slices(spark, tables_dir, trimmed=True)


def cast_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date parts of every T2 line parsed to integers; ``valid`` when all three parse."""
    lines = lines_of_layout(open_archive(spark, tables_dir), T2)
    parts = {f.name: N.parse_integer(control_trim(slice_text(F.col("value"), f.start, f.end)))
             for f in T2.fields[:3]}
    out = lines.select("path", "line_no", *[expr.alias(name) for name, expr in parts.items()])
    valid = F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull()
    return out.withColumn("valid", valid)


def reading_texts(archive: Archive, lay: Layout, fields: list[Field] | None = None) -> DataFrame:
    """One row per line and reading field of a layout: path, line_no, field, trimmed text."""
    lines = lines_of_layout(archive, lay)
    fields = fields if fields is not None else [f for f in lay.fields if f.name in lay.reading_columns]
    return long_fields(lines, fields)


def cast_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every T2 reading classified as 'missing', 'number' or 'invalid', with its exact value."""
    texts = reading_texts(open_archive(spark, tables_dir), T2)
    status = N.reading_status(F.col("text"))
    value = F.when(status == "number", N.as_double(N.parse_decimal(F.col("text"))))
    return texts.select("path", "line_no", "field", "text", status.alias("status"), value.alias("value"))


def _rounded(spark: SparkSession, tables_dir: str, rounding) -> DataFrame:
    texts = reading_texts(open_archive(spark, tables_dir), T2)
    number = N.parse_decimal(F.col("text"))
    return texts.where(number.isNotNull()).select(
        "path", "line_no", "field", "text", N.as_double(rounding(number)).alias("rounded"))


def round_half_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid T2 reading rounded to two decimals, ties away from zero, on the exact decimal."""
    return _rounded(spark, tables_dir, N.round_half_up)


def round_away_from_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid T2 reading cut to two decimals, any remainder moved away from zero."""
    return _rounded(spark, tables_dir, N.round_away_from_zero)


_P2_CONVERTED = [Field(f.name.replace("_hpa", ""), f.start, f.end, f.rule) for f in P2.fields
                 if f.name.endswith("_hpa")]
_P3_CONVERTED = [Field(f.name.replace("_pressure_hpa", ""), f.start, f.end, f.rule) for f in P3.fields
                 if f.name.endswith("_hpa")]


def _converted(archive: Archive, lay: Layout, fields: list[Field], convert) -> DataFrame:
    texts = reading_texts(archive, lay, fields)
    number = N.parse_decimal(F.col("text"))
    return texts.where(number.isNotNull()).select(
        "path", "line_no", "field", "text", N.as_double(convert(number)).alias("hpa"))


def tenth_inch_to_hpa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid P2 barometer and air-pressure reading converted from tenths of an inch to hPa."""
    return _converted(open_archive(spark, tables_dir), P2, _P2_CONVERTED, N.tenth_inch_to_hpa)


def mmhg_to_hpa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid P3 air-pressure reading converted from mmHg to hPa, remainder away from zero."""
    return _converted(open_archive(spark, tables_dir), P3, _P3_CONVERTED, N.mmhg_to_hpa)


def sql_callable_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both conversions registered as SQL functions and applied by a SQL query to raw P2 and P3 readings."""
    archive = open_archive(spark, tables_dir)
    register_conversions(spark)
    reading_texts(archive, P2, _P2_CONVERTED).createOrReplaceTempView("p2_readings")
    reading_texts(archive, P3, _P3_CONVERTED).createOrReplaceTempView("p3_readings")
    return spark.sql(f"""
        SELECT path, line_no, field, text, 'inch_tenths' AS unit, {TENTH_INCH_FUNCTION}(text) AS hpa
        FROM p2_readings WHERE {TENTH_INCH_FUNCTION}(text) IS NOT NULL
        UNION ALL
        SELECT path, line_no, field, text, 'mmhg' AS unit, {MMHG_FUNCTION}(text) AS hpa
        FROM p3_readings WHERE {MMHG_FUNCTION}(text) IS NOT NULL""")


# --- DuckDB statements of the same results, for tests -------------------------------------------


def _of_layout(code: str, table: str) -> str:
    return (f"(SELECT l.path, l.line_no, l.value FROM {table} l JOIN listing m ON l.path = m.path "
            f"WHERE m.layout = '{code}')")


def _long(code: str, table: str, fields) -> str:
    parts = [f"SELECT path, line_no, '{name}' AS field, {Q.trimmed(Q.slice_sql(a, b))} AS text FROM {_of_layout(code, table)}"
             for name, a, b, _ in fields]
    return " UNION ALL ".join(parts)


_ALL_FIELDS = {"T1": Q.T1_FIELDS, "T2": Q.T2_FIELDS, "T3": Q.T3_FIELDS, "P1": Q.P1_FIELDS, "P2": Q.P2_FIELDS,
               "P3": Q.P3_FIELDS, "P4": Q.P4_FIELDS, "P5": Q.P5_FIELDS}

FIXED_WIDTH_DECODE_SQL = Q.with_ctes(Q.LISTING, " UNION ALL ".join(
    _long(code, "temperature_lines" if code.startswith("T") else "pressure_lines", fields)
    for code, fields in _ALL_FIELDS.items()))

_P5_RAW = ", ".join(f"{Q.slice_sql(a, b)} AS {name.replace('_pressure_hpa', '')}_raw" for name, a, b, _ in Q.P5_FIELDS)
_P5_TRIM = ", ".join(f"{Q.trimmed(Q.slice_sql(a, b))} AS {name.replace('_pressure_hpa', '')}_raw"
                     for name, a, b, _ in Q.P5_FIELDS)
SLICE_FIELDS_SQL = Q.with_ctes(Q.LISTING, f"SELECT path, line_no, {_P5_RAW} FROM {_of_layout('P5', 'pressure_lines')}")
TRIM_FIELDS_SQL = Q.with_ctes(Q.LISTING, f"SELECT path, line_no, {_P5_TRIM} FROM {_of_layout('P5', 'pressure_lines')}")

CAST_INT_SQL = Q.with_ctes(Q.LISTING, f"""SELECT path, line_no, y AS year, m AS month, d AS day,
  (y IS NOT NULL AND m IS NOT NULL AND d IS NOT NULL) AS valid FROM (
  SELECT path, line_no, {Q.int_sql(Q.trimmed(Q.slice_sql(0, 4)))} AS y, {Q.int_sql(Q.trimmed(Q.slice_sql(5, 8)))} AS m,
         {Q.int_sql(Q.trimmed(Q.slice_sql(8, 11)))} AS d FROM {_of_layout('T2', 'temperature_lines')})""")

_T2_READINGS = Q.with_ctes(Q.LISTING, _long("T2", "temperature_lines", [f for f in Q.T2_FIELDS if f[3] != "int"]))
CAST_NUMBER_SQL = f"""SELECT path, line_no, field, text,
  CASE WHEN text = 'NaN' THEN 'missing' WHEN {Q.dec_sql('text')} IS NOT NULL THEN 'number' ELSE 'invalid' END AS status,
  CASE WHEN text <> 'NaN' THEN CAST({Q.dec_sql('text')} AS DOUBLE) END AS value
FROM ({_T2_READINGS})"""
ROUND_HALF_UP_SQL = f"""SELECT path, line_no, field, text, CAST(round({Q.dec_sql('text')}, 2) AS DOUBLE) AS rounded
FROM ({_T2_READINGS}) WHERE {Q.dec_sql('text')} IS NOT NULL"""
ROUND_AWAY_FROM_ZERO_SQL = f"""SELECT path, line_no, field, text, CAST({Q.away_sql(Q.dec_sql('text'))} AS DOUBLE) AS rounded
FROM ({_T2_READINGS}) WHERE {Q.dec_sql('text')} IS NOT NULL"""

_P2_READINGS = Q.with_ctes(Q.LISTING, _long("P2", "pressure_lines",
    [(n.replace("_hpa", ""), a, b, r) for n, a, b, r in Q.P2_FIELDS if r == "inch"]))
_P3_READINGS = Q.with_ctes(Q.LISTING, _long("P3", "pressure_lines",
    [(n.replace("_pressure_hpa", ""), a, b, r) for n, a, b, r in Q.P3_FIELDS if r == "mmhg"]))
TENTH_INCH_TO_HPA_SQL = f"""SELECT path, line_no, field, text, CAST(round({Q.dec_sql('text')} * 3.386389, 2) AS DOUBLE) AS hpa
FROM ({_P2_READINGS}) WHERE {Q.dec_sql('text')} IS NOT NULL"""
MMHG_TO_HPA_SQL = f"""SELECT path, line_no, field, text, CAST({Q.away_sql(Q.dec_sql('text') + ' * 1.33322')} AS DOUBLE) AS hpa
FROM ({_P3_READINGS}) WHERE {Q.dec_sql('text')} IS NOT NULL"""
SQL_CALLABLE_CONVERSIONS_SQL = f"""SELECT path, line_no, field, text, 'inch_tenths' AS unit, hpa FROM ({TENTH_INCH_TO_HPA_SQL})
UNION ALL SELECT path, line_no, field, text, 'mmhg' AS unit, hpa FROM ({MMHG_TO_HPA_SQL})"""
