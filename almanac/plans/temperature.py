"""Temperature jobs: publish the era datasets, unify them, and the operations over the result.

``publish_temperature`` validates every listed temperature file, writes the ingest report as a
Parquet table, and writes one Avro dataset per era (1756_1858, 1859_1960, 1961_TillDate) with the
era's own columns.  Outputs are replaced, never appended, so a rerun, including one after an
interrupted run, leaves exactly one copy of every row.

``unify_temperature`` reads the era datasets back, merges their column lists in first-seen order,
pads absent columns with nulls and writes the UNION ALL as one nine-column Avro table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from almanac.operators.ingest import Ingest
from almanac.operators.layouts import T1, T2, T3, TEMPERATURE_COLUMNS, TEMPERATURE_LAYOUTS, typed_schema
from almanac.operators.unify import align, superset_schema, union_all
from almanac.plans.decoders import era_rows
from almanac.plans import sql_fragments as Q
from almanac.sources.archive import Archive, open_archive
from almanac.sources.storage import AVRO, fresh_dir, read_dataset, write_dataset

ERAS = {lay.era: lay for lay in TEMPERATURE_LAYOUTS}
UNIFIED = "unified"


class PublishStopped(RuntimeError):
    """Raised when a publish is deliberately stopped after some era datasets are written."""


@dataclass(frozen=True)
class TemperatureOutputs:
    root: str

    def era(self, era: str) -> str:
        return f"{self.root}/{era}"

    @property
    def report(self) -> str:
        return f"{self.root}/ingest_report"

    @property
    def unified(self) -> str:
        return f"{self.root}/unified"


def publish_temperature(archive: Archive, outputs: TemperatureOutputs, files: int | None = None,
                        stop_after: int | None = None) -> None:
    """Validate all listed temperature files and write the report and the three era datasets.

    The lines are decoded once for all of them.  Each dataset is overwritten as a whole.  ``files`` caps the data files per era (coalesce, no
    shuffle).  ``stop_after`` raises ``PublishStopped`` after that many era datasets are written.
    """
    loaded = Ingest(archive, "temperature").settled(outputs.report)
    for written, (era, lay) in enumerate(ERAS.items()):
        if stop_after is not None and written >= stop_after:
            raise PublishStopped(f"stopped after {written} era datasets")
        rows = loaded.filter(F.col("layout") == lay.name)
        write_dataset(rows.select(*lay.columns), outputs.era(era), AVRO, files=files)


def read_eras(spark: SparkSession, outputs: TemperatureOutputs) -> dict[str, DataFrame]:
    return {era: read_dataset(spark, outputs.era(era), AVRO) for era in ERAS}


def unify_temperature(spark: SparkSession, outputs: TemperatureOutputs, files: int | None = None) -> DataFrame:
    """Read the era datasets back, UNION ALL them onto the superset schema, write and return it."""
    eras = list(read_eras(spark, outputs).values())
    unified = union_all(eras, superset_schema(eras))
    write_dataset(unified, outputs.unified, AVRO, files=files)
    return read_dataset(spark, outputs.unified, AVRO)


def published_rows(spark: SparkSession, outputs: TemperatureOutputs) -> DataFrame:
    """The era datasets read back, each row tagged with its era, on the nine unified columns."""
    target = typed_schema(TEMPERATURE_COLUMNS)
    frames = [align(df, target).select(F.lit(era).alias("era"), *TEMPERATURE_COLUMNS)
              for era, df in read_eras(spark, outputs).items()]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def temperature_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the three temperature era datasets and return their rows tagged by era."""
    outputs = TemperatureOutputs(fresh_dir(spark, "temperature_publish"))
    publish_temperature(open_archive(spark, tables_dir), outputs)
    return published_rows(spark, outputs)


def temperature_unified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the eras, then union them into the null-padded nine-column Avro table."""
    outputs = TemperatureOutputs(fresh_dir(spark, "temperature_unified"))
    publish_temperature(open_archive(spark, tables_dir), outputs)
    return unify_temperature(spark, outputs)


def decoded_eras(archive: Archive) -> list[DataFrame]:
    """The three era tables decoded in memory, in era order, sharing one ingest plan."""
    ingest = Ingest(archive, "temperature")
    return [era_rows(archive, lay, ingest) for lay in TEMPERATURE_LAYOUTS]


def unified_rows(archive: Archive, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded rows of every loaded temperature file on the nine unified columns (no write)."""
    ingest = Ingest(archive, "temperature")
    return ingest.loaded.select(*keep, *TEMPERATURE_COLUMNS)


def superset_schema_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column lists of the T1, T2 and T3 era tables merged in first-seen order, with positions."""
    schema = superset_schema(decoded_eras(open_archive(spark, tables_dir)))
    rows = [(i + 1, f.name) for i, f in enumerate(schema.fields)]
    out = StructType([StructField("position", IntegerType(), False),
                      StructField("column_name", StringType(), False)])
    return spark.createDataFrame(rows, out)


def align_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The T1 era projected onto the nine unified columns, absent ones null."""
    eras = decoded_eras(open_archive(spark, tables_dir))
    return align(eras[0], superset_schema(eras))


def union_eras(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UNION ALL of the aligned T1, T2 and T3 tables, in memory, without a write and read-back."""
    eras = decoded_eras(open_archive(spark, tables_dir))
    return union_all(eras, superset_schema(eras))


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year of every unified temperature row, repeats kept."""
    return unified_rows(open_archive(spark, tables_dir)).select("year")


def distinct_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set of years present in the unified temperature table."""
    return unified_rows(open_archive(spark, tables_dir)).select("year").distinct()


def years_descending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct years, latest first, numbered from 1.

    The distinct year set is bounded by the calendar span of the archive, so the global ordering
    window runs over at most a few hundred rows.
    """
    from pyspark.sql import Window

    years = distinct_years(spark, tables_dir)
    ranked = years.withColumn("position", F.row_number().over(Window.orderBy(F.col("year").desc())))
    return ranked.select(F.col("position").cast("int"), "year").orderBy("position")


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` latest distinct years of the unified table with their positions (a top-n report)."""
    return years_descending(spark, tables_dir).where(F.col("position") <= n)


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per era dataset and in the unified table, counted in one pass."""
    archive = open_archive(spark, tables_dir)
    loaded = Ingest(archive, "temperature").loaded
    era_of = F.when(F.col("layout") == T1.name, T1.era).when(F.col("layout") == T2.name, T2.era) \
        .when(F.col("layout") == T3.name, T3.era)
    counts = loaded.groupBy(era_of.alias("dataset")).agg(F.count(F.lit(1)).alias("row_count"))
    labels = spark.createDataFrame([(era,) for era in ERAS], "dataset string")
    per_era = labels.join(counts, "dataset", "left").select(
        "dataset", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
    total = per_era.agg(F.sum("row_count").cast("bigint").alias("row_count")).select(
        F.lit(UNIFIED).alias("dataset"), "row_count")
    return per_era.unionByName(total)


def observations_with_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unified temperature rows tagged with source file, line, station and series."""
    return unified_rows(open_archive(spark, tables_dir),
                        keep=("path", "line_no", "station_id", "series"))


def missing_reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per era and reading column: rows of the era and how many of them lack the reading."""
    archive = open_archive(spark, tables_dir)
    loaded = Ingest(archive, "temperature").loaded
    readings = TEMPERATURE_COLUMNS[3:]
    era_of = F.when(F.col("layout") == T1.name, T1.era).when(F.col("layout") == T2.name, T2.era) \
        .when(F.col("layout") == T3.name, T3.era)
    per_era = loaded.groupBy(era_of.alias("era")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in readings],
    )
    labels = spark.createDataFrame([(era,) for era in ERAS], "era string")
    per_era = labels.join(per_era, "era", "left").na.fill(0)
    stacked = per_era.select(
        "era", "rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls"))
                            for c in readings])).alias("item"),
    )
    return stacked.select("era", "item.column_name", F.col("rows").cast("bigint"),
                          F.col("item.nulls").cast("bigint").alias("nulls"))


# --- DuckDB statements of the same results, for tests -------------------------------------------

_NINE = ", ".join(Q.T_COLUMNS)
_ERA = "CASE layout WHEN 'T1' THEN '1756_1858' WHEN 'T2' THEN '1859_1960' ELSE '1961_TillDate' END"

TEMPERATURE_UNIFIED_SQL = Q.with_ctes(Q.TEMPERATURE_CTES, f"SELECT {_NINE} FROM tload")
UNION_ERAS_SQL = TEMPERATURE_UNIFIED_SQL
TEMPERATURE_PUBLISH_SQL = Q.with_ctes(Q.TEMPERATURE_CTES, f"SELECT {_ERA} AS era, {_NINE} FROM tload")
ALIGN_COLUMNS_SQL = Q.with_ctes(Q.TEMPERATURE_CTES, f"SELECT {_NINE} FROM tload WHERE layout = 'T1'")
PROJECT_COLUMNS_SQL = Q.with_ctes(Q.TEMPERATURE_CTES, "SELECT year FROM tload")
DISTINCT_YEARS_SQL = Q.with_ctes(Q.TEMPERATURE_CTES, "SELECT DISTINCT year FROM tload")
YEARS_DESCENDING_SQL = Q.with_ctes(
    Q.TEMPERATURE_CTES,
    "SELECT CAST(row_number() OVER (ORDER BY year DESC) AS INTEGER) AS position, year FROM (SELECT DISTINCT year FROM tload)")
PREVIEW_ROWS_SQL = Q.with_ctes(
    Q.TEMPERATURE_CTES,
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY year DESC) AS INTEGER) AS position, year "
    "FROM (SELECT DISTINCT year FROM tload)) WHERE position <= 20")
ROW_COUNT_SQL = Q.with_ctes(
    Q.TEMPERATURE_CTES,
    f"""SELECT e.dataset, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
    FROM (VALUES ('1756_1858'), ('1859_1960'), ('1961_TillDate')) e(dataset)
    LEFT JOIN (SELECT {_ERA} AS dataset, count(*) AS n FROM tload GROUP BY 1) c USING (dataset)
    UNION ALL SELECT 'unified', CAST(count(*) AS BIGINT) FROM tload""")
OBSERVATIONS_WITH_PROVENANCE_SQL = Q.with_ctes(
    Q.TEMPERATURE_CTES, f"SELECT path, line_no, station_id, series, {_NINE} FROM tload")
MISSING_READING_COUNTS_SQL = Q.with_ctes(
    Q.TEMPERATURE_CTES,
    f"""SELECT e.era, c.column_name, CAST(coalesce(r.rows, 0) AS BIGINT) AS rows,
      CAST(coalesce(CASE c.column_name WHEN 'morning' THEN r.n1 WHEN 'noon' THEN r.n2 WHEN 'evening' THEN r.n3
        WHEN 'tmin' THEN r.n4 WHEN 'tmax' THEN r.n5 ELSE r.n6 END, 0) AS BIGINT) AS nulls
    FROM (VALUES ('1756_1858'), ('1859_1960'), ('1961_TillDate')) e(era)
    CROSS JOIN (VALUES ('morning'), ('noon'), ('evening'), ('tmin'), ('tmax'), ('estimated_diurnal_mean')) c(column_name)
    LEFT JOIN (SELECT {_ERA} AS era, count(*) AS rows,
        count(*) FILTER (WHERE morning IS NULL) AS n1, count(*) FILTER (WHERE noon IS NULL) AS n2,
        count(*) FILTER (WHERE evening IS NULL) AS n3, count(*) FILTER (WHERE tmin IS NULL) AS n4,
        count(*) FILTER (WHERE tmax IS NULL) AS n5, count(*) FILTER (WHERE estimated_diurnal_mean IS NULL) AS n6
      FROM tload GROUP BY 1) r ON r.era = e.era""")
SUPERSET_SCHEMA_SQL = """SELECT * FROM (VALUES (1, 'year'), (2, 'month'), (3, 'day'), (4, 'morning'), (5, 'noon'),
  (6, 'evening'), (7, 'tmin'), (8, 'tmax'), (9, 'estimated_diurnal_mean')) t(position, column_name)"""
