"""DuckDB SQL building blocks that state, independently of the Spark plans, what the jobs return.

Tests run these statements over the same Parquet tables (registered as views under their table
names) and compare the results with the Spark jobs.  The SQL restates the rules directly: slice
offsets are written out again here, on purpose, so an offset mistake in the layouts cannot hide in
both places.  Numbers are handled as DECIMAL throughout and cast to DOUBLE only at the end.
"""

from __future__ import annotations

# Characters U+0000..U+0020 removed from both ends of every slice.
_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_INT = r"'^[+-]?[0-9]+$'"
_DEC = r"'^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$'"


def trimmed(expr: str) -> str:
    return _TRIM.format(x=expr)


def slice_sql(start: int, end: int | None, value: str = "value") -> str:
    """0-based half-open slice; null when it starts at or past the end of the line."""
    piece = (f"substring({value}, {start + 1})" if end is None
             else f"substring({value}, {start + 1}, {end - start})")
    return f"CASE WHEN length({value}) > {start} THEN {piece} END"


def int_sql(text: str) -> str:
    return f"CASE WHEN regexp_matches({text}, {_INT}) THEN TRY_CAST({text} AS INTEGER) END"


def dec_sql(text: str) -> str:
    return f"CASE WHEN regexp_matches({text}, {_DEC}) THEN TRY_CAST({text} AS DECIMAL(24,10)) END"


def away_sql(dec: str) -> str:
    """Two decimals, any nonzero remainder moved away from zero."""
    return (f"(CASE WHEN ({dec}) >= 0 THEN ceil(({dec}) * 100) ELSE floor(({dec}) * 100) END) * 0.01")


def decode_sql(source: str, code: str, min_length: int, fields: list[tuple[str, int, int | None, str]],
               keep: str = "path, line_no, value, layout") -> str:
    """SELECT decoding the lines of ``source`` with layout ``code``; adds ``bad`` (malformed)."""
    texts = ", ".join(f"{trimmed(slice_sql(a, b))} AS t_{name}" for name, a, b, _ in fields)
    values, bads = [], [f"length(value) < {min_length}"]
    for name, _, _, rule in fields:
        t = f"t_{name}"
        if rule == "int":
            values.append(f"{int_sql(t)} AS {name}")
            bads.append(f"{int_sql(t)} IS NULL")
            continue
        d = dec_sql(t)
        not_missing = f"{t} IS DISTINCT FROM 'NaN'"
        if rule == "text":
            bads.append(f"({d} IS NULL AND {not_missing} AND coalesce({t}, '') <> '')")
        else:
            bads.append(f"({d} IS NULL AND {not_missing})")
        if rule == "inch":
            v = f"round(({d}) * 3.386389, 2)"
        elif rule == "mmhg":
            v = away_sql(f"({d}) * 1.33322")
        else:
            v = f"round({d}, 2)"
        values.append(f"CAST({v} AS DOUBLE) AS {name}")
    return (
        f"SELECT {keep}, {', '.join(values)}, ({' OR '.join(bads)}) AS bad "
        f"FROM (SELECT *, {texts} FROM {source} WHERE layout = '{code}')"
    )


# Field specs restated from the archive's documented layouts: (column, start, end, rule).
T1_FIELDS = [("year", 1, 5, "int"), ("month", 7, 9, "int"), ("day", 11, 13, "int"),
             ("morning", 15, 21, "text"), ("noon", 22, 27, "text"), ("evening", 29, 34, "text")]
T2_FIELDS = [("year", 0, 4, "int"), ("month", 5, 8, "int"), ("day", 8, 11, "int"),
             ("morning", 11, 17, "num"), ("noon", 17, 22, "num"), ("evening", 22, 29, "num"),
             ("tmin", 29, 34, "num"), ("tmax", 34, 40, "num")]
T3_FIELDS = T2_FIELDS + [("estimated_diurnal_mean", 40, None, "num")]
P1_FIELDS = [("year", 0, 4, "int"), ("month", 4, 8, "int"), ("day", 8, 11, "int"),
             ("morning_baro_raw", 11, 18, "text"), ("morning_baro_temp", 18, 25, "text"),
             ("noon_baro_raw", 25, 32, "text"), ("noon_baro_temp", 32, 39, "text"),
             ("evening_baro_raw", 39, 46, "text"), ("evening_baro_temp", 46, None, "text")]
P2_FIELDS = [("year", 0, 4, "int"), ("month", 4, 8, "int"), ("day", 8, 11, "int"),
             ("morning_baro_hpa", 11, 19, "inch"), ("morning_baro_temp", 19, 25, "text"),
             ("morning_pressure_hpa", 25, 32, "inch"), ("noon_baro_hpa", 32, 40, "inch"),
             ("noon_baro_temp", 40, 46, "text"), ("noon_pressure_hpa", 46, 53, "inch"),
             ("evening_baro_hpa", 53, 61, "inch"), ("evening_baro_temp", 61, 67, "text"),
             ("evening_pressure_hpa", 67, 73, "inch")]
P3_FIELDS = [("year", 0, 6, "int"), ("month", 6, 10, "int"), ("day", 10, 14, "int"),
             ("morning_pressure_hpa", 14, 21, "mmhg"), ("noon_pressure_hpa", 21, 28, "mmhg"),
             ("evening_pressure_hpa", 28, 34, "mmhg")]
P3_LEGACY_FIELDS = [("year", 0, 6, "int"), ("month", 6, 10, "int"), ("day", 10, 14, "int"),
                    ("morning_pressure_hpa", 21, 28, "mmhg"), ("noon_pressure_hpa", 21, 28, "mmhg"),
                    ("evening_pressure_hpa", 28, 34, "mmhg")]
P4_FIELDS = [("year", 0, 6, "int"), ("month", 6, 10, "int"), ("day", 10, 14, "int"),
             ("morning_pressure_hpa", 14, 22, "text"), ("noon_pressure_hpa", 22, 30, "text"),
             ("evening_pressure_hpa", 30, 37, "text")]
P5_FIELDS = [("year", 0, 5, "int"), ("month", 5, 8, "int"), ("day", 8, 11, "int"),
             ("morning_pressure_hpa", 11, 18, "num"), ("noon_pressure_hpa", 18, 25, "num"),
             ("evening_pressure_hpa", 25, 31, "num")]

T_COLUMNS = ["year", "month", "day", "morning", "noon", "evening", "tmin", "tmax", "estimated_diurnal_mean"]
P_COLUMNS = ["year", "month", "day", "morning_baro_raw", "morning_baro_temp", "noon_baro_raw",
             "noon_baro_temp", "evening_baro_raw", "evening_baro_temp", "morning_baro_hpa",
             "morning_pressure_hpa", "noon_baro_hpa", "noon_pressure_hpa", "evening_baro_hpa",
             "evening_pressure_hpa"]

# Latest listing per path: greatest received_at, then smallest layout, station, series, nulls last.
LISTING = """listing AS (
  SELECT path, layout, station_id, series, received_at, first_received_at FROM (
    SELECT *, min(received_at) OVER (PARTITION BY path) AS first_received_at,
           row_number() OVER (PARTITION BY path ORDER BY received_at DESC NULLS LAST,
             layout ASC NULLS LAST, station_id ASC NULLS LAST, series ASC NULLS LAST) AS rn
    FROM file_manifest) WHERE rn = 1)"""

LINES = """tlines AS (
  SELECT l.path, l.line_no, l.value, m.layout, m.station_id, m.series, m.received_at
  FROM temperature_lines l JOIN listing m ON l.path = m.path WHERE m.layout LIKE 'T%'),
plines AS (
  SELECT l.path, l.line_no, l.value, m.layout, m.station_id, m.series, m.received_at
  FROM pressure_lines l JOIN listing m ON l.path = m.path WHERE m.layout LIKE 'P%')"""

_T_KEEP = "path, line_no, value, layout, station_id, series"


def _padded(select: str, fields, columns) -> str:
    names = {f[0] for f in fields}
    cols = ", ".join(c if c in names else f"CAST(NULL AS {'INTEGER' if c in ('year','month','day') else 'DOUBLE'}) AS {c}"
                     for c in columns)
    return f"SELECT {_T_KEEP}, {cols}, bad FROM ({select})"


T_DECODED = "tdec AS (" + " UNION ALL ".join(
    _padded(decode_sql("tlines", code, n, f, keep=_T_KEEP), f, T_COLUMNS)
    for code, n, f in (("T1", 34, T1_FIELDS), ("T2", 40, T2_FIELDS), ("T3", 40, T3_FIELDS))) + ")"

P_DECODED = "pdec AS (" + " UNION ALL ".join(
    _padded(decode_sql("plines", code, n, f, keep=_T_KEEP), f, P_COLUMNS)
    for code, n, f in (("P1", 46, P1_FIELDS), ("P2", 73, P2_FIELDS), ("P3", 34, P3_FIELDS),
                       ("P4", 37, P4_FIELDS), ("P5", 31, P5_FIELDS))) + ")"


def _report(kind_prefix: str, lines: str, decoded: str, name: str) -> str:
    return f"""{name} AS (
  SELECT m.path, m.layout,
    CASE WHEN coalesce(s.lines, 0) = 0 THEN 'empty_or_missing'
         WHEN (m.layout = 'T1' AND length(s.first_line) <> 34)
           OR (m.layout = 'T2' AND length(s.first_line) <> 40)
           OR (m.layout = 'T3' AND length(s.first_line) < 46) THEN 'wrong_width'
         WHEN s.bad_lines > 0 THEN 'malformed' ELSE 'loaded' END AS status,
    CAST(coalesce(s.lines, 0) AS BIGINT) AS lines, CAST(coalesce(s.bad_lines, 0) AS BIGINT) AS bad_lines
  FROM listing m LEFT JOIN (
    SELECT d.path, count(*) AS lines, count(*) FILTER (WHERE d.bad) AS bad_lines,
           max(CASE WHEN d.line_no = f.first_no THEN d.value END) AS first_line
    FROM {decoded} d JOIN (SELECT path, min(line_no) AS first_no FROM {lines} GROUP BY path) f ON d.path = f.path
    GROUP BY d.path) s ON m.path = s.path
  WHERE m.layout LIKE '{kind_prefix}%')"""


T_REPORT = _report("T", "tlines", "tdec", "treport")
P_REPORT = _report("P", "plines", "pdec", "preport")

# Decoded rows of loaded temperature / pressure files.
T_LOADED = "tload AS (SELECT * FROM tdec WHERE path IN (SELECT path FROM treport WHERE status = 'loaded'))"
P_LOADED = "pload AS (SELECT * FROM pdec WHERE path IN (SELECT path FROM preport WHERE status = 'loaded'))"

TEMPERATURE_CTES = ",\n".join([LISTING, LINES, T_DECODED, T_REPORT, T_LOADED])
PRESSURE_CTES = ",\n".join([LISTING, LINES, P_DECODED, P_REPORT, P_LOADED])
ALL_CTES = ",\n".join([LISTING, LINES, T_DECODED, T_REPORT, T_LOADED, P_DECODED, P_REPORT, P_LOADED])

# A real proleptic Gregorian date, from integer parts.
VALID_DATE = """(month BETWEEN 1 AND 12 AND day >= 1 AND day <= CASE
    WHEN month IN (1,3,5,7,8,10,12) THEN 31 WHEN month IN (4,6,9,11) THEN 30
    WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 29 ELSE 28 END)"""


def with_ctes(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"
