"""Dataset jobs over the published temperature eras: read-back, append, file counts, reruns and
partial year reloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.ingest import Ingest
from almanac.operators.layouts import T1, T3, TEMPERATURE_COLUMNS
from almanac.plans.decoders import era_rows
from almanac.plans.observations import materialized
from almanac.plans.temperature import (
    PublishStopped,
    TemperatureOutputs,
    publish_temperature,
    published_rows,
    unify_temperature,
)
from almanac.plans import sql_fragments as Q
from almanac.sources.archive import open_archive
from almanac.sources.storage import AVRO, fresh_dir, read_dataset, write_dataset

# Listings received from this instant on (2020-01-01T00:00:00Z, in microseconds) count as late.
LATE_FROM_MICROS = 1_577_836_800_000_000


def avro_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the temperature eras and read the 1859_1960 dataset back with its embedded schema."""
    outputs = TemperatureOutputs(fresh_dir(spark, "avro_scan"))
    publish_temperature(open_archive(spark, tables_dir), outputs)
    return read_dataset(spark, outputs.era("1859_1960"), AVRO)


def avro_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the T1 rows to a new Avro dataset, append the same rows again, and read it back.

    They are validated and decoded once, for both writes.
    """
    rows = materialized(era_rows(open_archive(spark, tables_dir), T1))
    target = fresh_dir(spark, "avro_append")
    write_dataset(rows, target, AVRO, mode="overwrite")
    write_dataset(rows, target, AVRO, mode="append")
    return read_dataset(spark, target, AVRO)


def coalesced_write(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """Write the T3 rows as Avro in at most ``n`` files without a shuffle, and read them back.

    They are decoded by as many tasks as read them and written once; only merging these files is left to ``n`` tasks.
    """
    rows = materialized(era_rows(open_archive(spark, tables_dir), T3))
    target = fresh_dir(spark, "coalesced_write")
    write_dataset(rows, target, AVRO, files=n, shuffle=False)
    return read_dataset(spark, target, AVRO)


def publish_rerun_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop a publish after its first era dataset, rerun it to completion, and return every dataset.

    Because each dataset is overwritten as a whole, the rerun leaves exactly one copy of every row.
    """
    archive = open_archive(spark, tables_dir)
    outputs = TemperatureOutputs(fresh_dir(spark, "publish_rerun_after_stop"))
    try:
        publish_temperature(archive, outputs, stop_after=1)
    except PublishStopped:
        pass
    publish_temperature(archive, outputs)
    unified = unify_temperature(spark, outputs).select(F.lit("unified").alias("dataset"), *TEMPERATURE_COLUMNS)
    eras = published_rows(spark, outputs).withColumnRenamed("era", "dataset")
    return eras.unionByName(unified)


def year_partitioned_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish unified temperature by year, then reload late files replacing only the years they touch."""
    archive = open_archive(spark, tables_dir)
    ingest = Ingest(archive, "temperature")
    target = fresh_dir(spark, "year_partitioned_reload")
    everything = ingest.loaded.select(*TEMPERATURE_COLUMNS)
    write_dataset(everything, target, "parquet", partition_by=["year"])
    late = ingest.loaded.where(F.unix_micros("received_at") >= F.lit(LATE_FROM_MICROS)).select(*TEMPERATURE_COLUMNS)
    write_dataset(late, target, "parquet", partition_by=["year"], dynamic_overwrite=True)
    return read_dataset(spark, target, "parquet", everything.schema).select(*TEMPERATURE_COLUMNS)


# --- DuckDB statements of the same results, for tests -------------------------------------------

_NINE = ", ".join(Q.T_COLUMNS)
AVRO_SCAN_SQL = Q.with_ctes(Q.TEMPERATURE_CTES, "SELECT year, month, day, morning, noon, evening, tmin, tmax FROM tload WHERE layout = 'T2'")
AVRO_APPEND_SQL = Q.with_ctes(Q.TEMPERATURE_CTES, "SELECT year, month, day, morning, noon, evening FROM tload, (VALUES (1), (2)) c(k) WHERE layout = 'T1'")
COALESCED_WRITE_SQL = Q.with_ctes(Q.TEMPERATURE_CTES, f"SELECT {_NINE} FROM tload WHERE layout = 'T3'")
PUBLISH_RERUN_AFTER_STOP_SQL = Q.with_ctes(Q.TEMPERATURE_CTES, f"""SELECT CASE layout WHEN 'T1' THEN '1756_1858' WHEN 'T2' THEN '1859_1960'
  ELSE '1961_TillDate' END AS dataset, {_NINE} FROM tload UNION ALL SELECT 'unified', {_NINE} FROM tload""")
YEAR_PARTITIONED_RELOAD_SQL = Q.with_ctes(Q.TEMPERATURE_CTES, f"""SELECT {_NINE} FROM tload l JOIN listing m USING (path)
  WHERE m.received_at >= TIMESTAMPTZ '2020-01-01 00:00:00+00'
  UNION ALL SELECT {_NINE} FROM tload WHERE year NOT IN (
    SELECT l.year FROM tload l JOIN listing m USING (path) WHERE m.received_at >= TIMESTAMPTZ '2020-01-01 00:00:00+00')""")
