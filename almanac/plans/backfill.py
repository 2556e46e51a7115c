"""Daily mean temperatures for the years before stations reported them."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.layouts import DATE_COLUMNS
from almanac.plans import sql_fragments as Q
from almanac.plans.observations import SLOTS, exact, materialized, observations
from almanac.sources.archive import open_archive
from almanac.sources.storage import fresh_dir, read_dataset, write_dataset

REPORTED_MEAN = "estimated_diurnal_mean"
BACKFILLED_SCHEMA = ("path string, line_no bigint, station_id bigint, year int, month int, day int, "
                     + ", ".join(f"{c} double" for c in (*SLOTS, "tmin", "tmax", "diurnal_mean")) + ", source string")


def _solved(matrix: list[list[Fraction]]) -> list[Fraction] | None:
    """The solution of linear equations, each a row of coefficients and its right side; None unless it is unique."""
    rows = [list(row) for row in matrix]
    for i in range(len(rows)):
        pivot = next((r for r in range(i, len(rows)) if rows[r][i]), None)
        if pivot is None:
            return None
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(len(rows)):
            if r != i:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[-1] for row in rows]


def fitted_means(rows: DataFrame) -> dict[int, list[float]]:
    """For each month the least-squares fit of the daily mean: its constant and a factor for each of ``SLOTS``.

    Spark adds up the products of readings, in whole hundredths, so the sums are exact; what reaches the driver is
    one row of 14 sums for each of twelve months.  A month whose equations have no unique solution is left out.
    """
    reading = [(exact(F.col(c)) * 100).try_cast("decimal(12,0)") for c in SLOTS]
    terms = [F.lit(1).cast("decimal(1,0)"), *reading, (exact(F.col(REPORTED_MEAN)) * 100).try_cast("decimal(24,0)")]
    known = rows.where(F.col("month").between(1, 12)).select("month", *[t.alias(f"x{n}") for n, t in enumerate(terms)]).dropna()
    pairs = [(i, j) for i in range(len(terms) - 1) for j in range(i, len(terms))]
    sums = known.groupBy("month").agg(*[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}{j}") for i, j in pairs]).collect()
    fits = {}
    for month in sums:
        matrix = [[Fraction(month[f"s{min(i, j)}{max(i, j)}"]) for j in range(len(terms))] for i in range(len(terms) - 1)]
        solution = _solved(matrix)
        if solution is not None:
            fits[month["month"]] = [float(solution[0] / 100), *map(float, solution[1:])]
    return fits


def backfilled(rows: DataFrame, fits: dict[int, list[float]]) -> DataFrame:
    """``rows`` with ``diurnal_mean``, reported where there is one and fitted elsewhere, and its ``source``."""

    def fitted(constant: float, *factors: float) -> Column:
        return sum((F.col(c) * F.lit(b) for c, b in zip(SLOTS, factors)), F.lit(constant))

    estimate = F.coalesce(*[F.when(F.col("month") == m, fitted(*fit)) for m, fit in sorted(fits.items())], F.lit(None).cast("double"))
    reported = F.col(REPORTED_MEAN)
    source = F.when(reported.isNotNull(), "reported").when(estimate.isNotNull(), "estimated")
    return rows.select("path", "line_no", "station_id", *DATE_COLUMNS, *SLOTS, "tmin", "tmax",
                       F.coalesce(reported, estimate).alias("diurnal_mean"), source.alias("source"))


def diurnal_mean_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all temperature rows as Avro with a daily mean, estimated where the file had none.

    Before 1961 no file holds a daily mean.  The estimate weighs the three readings of the day as later rows of the
    same month, of all stations, suggest.  Rows with a missing reading and no reported mean keep a null.
    """
    rows = materialized(observations(open_archive(spark, tables_dir)))
    target = fresh_dir(spark, "temperature_with_means")
    write_dataset(backfilled(rows, fitted_means(rows)), target, "avro")
    return read_dataset(spark, target, "avro", BACKFILLED_SCHEMA)


# --- DuckDB statement of the same result, for tests ---------------------------------------------

def _determinant(*columns: str) -> str:
    """Of the matrix with rows m, n, e and the given columns."""
    a, b, c = columns
    return f"(m{a} * (n{b} * e{c} - n{c} * e{b}) - m{b} * (n{a} * e{c} - n{c} * e{a}) + m{c} * (n{a} * e{b} - n{b} * e{a}))"


_CENTRED = ", ".join(f"sum(({a} - a{a[0]}) * ({b} - a{b[0]})) AS {a[0]}{b[0]}" for a in SLOTS for b in (*SLOTS, "diurnal"))
DIURNAL_MEAN_BACKFILL_SQL = Q.with_ctes(Q.TEMPERATURE_CTES, f""", known AS (
    SELECT month, morning, noon, evening, estimated_diurnal_mean AS diurnal, avg(morning) OVER w AS am, avg(noon) OVER w AS an,
      avg(evening) OVER w AS ae, avg(estimated_diurnal_mean) OVER w AS ad
    FROM tload WHERE month BETWEEN 1 AND 12 AND morning IS NOT NULL AND noon IS NOT NULL AND evening IS NOT NULL
      AND estimated_diurnal_mean IS NOT NULL WINDOW w AS (PARTITION BY month)),
  sums AS (SELECT month, any_value(am) AS am, any_value(an) AS an, any_value(ae) AS ae, any_value(ad) AS ad, {_CENTRED}
    FROM known GROUP BY month),
  fits AS (SELECT month, am, an, ae, ad, {_determinant("d", "n", "e")} / det AS bm, {_determinant("m", "d", "e")} / det AS bn,
      {_determinant("m", "n", "d")} / det AS be
    FROM (SELECT *, {_determinant("m", "n", "e")} AS det FROM sums) WHERE abs(det) > 1e-9 * mm * nn * ee),
  filled AS (SELECT t.*, ad + bm * (morning - am) + bn * (noon - an) + be * (evening - ae) AS fitted
    FROM tload t LEFT JOIN fits f ON t.month = f.month)
  SELECT path, line_no, station_id, year, month, day, morning, noon, evening, tmin, tmax,
    coalesce(estimated_diurnal_mean, fitted) AS diurnal_mean,
    CASE WHEN estimated_diurnal_mean IS NOT NULL THEN 'reported' WHEN fitted IS NOT NULL THEN 'estimated' END AS source FROM filled""")
