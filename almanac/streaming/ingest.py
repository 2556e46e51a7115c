"""Incremental, restartable ingest of newly listed files.

The manifest is read as a stream (``readStream`` over a folder where listings land as Parquet
files, oldest first).  Each micro-batch, in ``foreachBatch``:

1. reduces the batch to one listing per path, its earliest (``first_listings``);
2. drops paths already seen by an earlier batch (anti join with the ``processed`` table), so a
   path is judged by its first listing only, whatever later listings say;
3. validates and decodes the new files exactly like the batch publish jobs, reading only the part of
   the line tables between the batch's least and greatest path;
4. appends the loaded rows to the era (or period) datasets and the report, then records the paths
   as processed.

Every write of batch ``b`` goes to ``batch_id=b`` partitions with dynamic partition overwrite, and
step 2 only looks at batches before ``b``.  Spark replays an unfinished batch with the same id and
the same input after a restart, so a replay replaces its own partial output: no file is lost or
taken twice, wherever the job stops.  The checkpoint keeps the stream's progress.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from almanac.functions.calendar import utc_day
from almanac.operators.ingest import Ingest
from almanac.operators.layouts import PRESSURE_COLUMNS, TEMPERATURE_COLUMNS, TEMPERATURE_LAYOUTS
from almanac.operators.listings import first_listings, layout_kind
from almanac.plans.pressure import with_period
from almanac.sources.archive import Archive
from almanac.sources.storage import AVRO, read_dataset, write_dataset

MANIFEST_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("layout", StringType()),
    StructField("station_id", LongType()),
    StructField("series", StringType()),
    StructField("received_at", TimestampType()),
])


@dataclass(frozen=True)
class StreamOutputs:
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def processed(self) -> str:
        return f"{self.root}/processed"

    @property
    def report(self) -> str:
        return f"{self.root}/ingest_report"

    def dataset(self, name: str) -> str:
        return f"{self.root}/data/{name}"


def manifest_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(MANIFEST_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def _write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet",
                 partition_by: tuple[str, ...] = ()) -> None:
    write_dataset(df.withColumn("batch_id", F.lit(batch_id)), path, fmt, mode="overwrite",
                  partition_by=[*partition_by, "batch_id"], dynamic_overwrite=True)


def _if_written(spark: SparkSession, path: str, fmt: str, schema: str) -> DataFrame | None:
    """A dataset, or None if nothing was written there yet; any other read error stops the caller."""
    try:
        return read_dataset(spark, path, fmt, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _processed_before(spark: SparkSession, outputs: StreamOutputs, batch_id: int) -> DataFrame | None:
    seen = _if_written(spark, outputs.processed, "parquet", "path string, batch_id int")
    if seen is None:
        return None
    return seen.where(F.col("batch_id") < batch_id).select("path")


def process_listings(archive: Archive, outputs: StreamOutputs, kind: str, batch: DataFrame, batch_id: int) -> None:
    """Ingest the files first listed in ``batch`` (one micro-batch); idempotent per ``batch_id``.

    Temperature rows go to ``data/temperature/era=<era>/batch_id=<b>`` (Avro, nine columns plus
    provenance), pressure rows to ``data/periods/period=<p>/batch_id=<b>`` (Parquet).
    """
    spark = archive.spark
    # Every path seen for the first time is recorded, whatever its kind: a path first listed with a
    # layout of the other kind is never taken later under a re-listing.
    first_seen = first_listings(batch)
    seen = _processed_before(spark, outputs, batch_id)
    if seen is not None:
        first_seen = first_seen.join(seen, "path", "left_anti")
    first_seen = first_seen.persist()
    new = first_seen.where(layout_kind(F.col("layout")) == kind)
    try:
        path_range = tuple(new.agg(F.min("path"), F.max("path")).first())
        _write_batch(Ingest(archive, kind, listings_df=new, path_range=path_range).report, outputs.report, batch_id)
        loaded_paths = (read_dataset(spark, outputs.report, "parquet", "path string, status string, batch_id int")
                        .where((F.col("batch_id") == batch_id) & (F.col("status") == "loaded")).select("path"))
        loaded = Ingest(archive, kind, listings_df=new.join(loaded_paths, "path", "left_semi"), path_range=path_range).decoded
        if kind == "temperature":
            era = F.when(F.col("layout") == "T1", TEMPERATURE_LAYOUTS[0].era) \
                .when(F.col("layout") == "T2", TEMPERATURE_LAYOUTS[1].era).otherwise(TEMPERATURE_LAYOUTS[2].era)
            rows = loaded.select(era.alias("era"), "path", "line_no", "first_received_at", *TEMPERATURE_COLUMNS)
            _write_batch(rows, outputs.dataset("temperature"), batch_id, AVRO, partition_by=("era",))
        else:
            rows = with_period(loaded).select("path", "line_no", "period", "layout", *PRESSURE_COLUMNS)
            _write_batch(rows, outputs.dataset("periods"), batch_id, "parquet", partition_by=("period",))
        _write_batch(first_seen.select("path"), outputs.processed, batch_id)
    finally:
        first_seen.unpersist()


def start_file_ingest(archive: Archive, landing_dir: str, outputs: StreamOutputs, kind: str,
                      available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Start the incremental ingest of ``kind`` ('temperature' or 'pressure') files."""
    stream = manifest_stream(archive.spark, landing_dir, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_listings(archive, outputs, kind, batch, batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", outputs.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_temperature(spark: SparkSession, outputs: StreamOutputs) -> DataFrame:
    """Everything the temperature stream has loaded: provenance and the nine unified columns."""
    schema = ("path string, line_no bigint, first_received_at timestamp, "
              + ", ".join(f"{c} {'int' if c in ('year', 'month', 'day') else 'double'}" for c in TEMPERATURE_COLUMNS))
    df = _if_written(spark, outputs.dataset("temperature"), AVRO, schema)
    # Without the columns that only name the folders.
    return spark.createDataFrame([], schema) if df is None else df.select(*spark.createDataFrame([], schema).columns)


def ingested_pressure(spark: SparkSession, outputs: StreamOutputs) -> DataFrame:
    """Everything the pressure stream has loaded, by period and layout."""
    schema = ("path string, line_no bigint, period string, layout string, "
              + ", ".join(f"{c} {'int' if c in ('year', 'month', 'day') else 'double'}" for c in PRESSURE_COLUMNS))
    df = _if_written(spark, outputs.dataset("periods"), "parquet", schema)
    return spark.createDataFrame([], schema) if df is None else df.select(*spark.createDataFrame([], schema).columns)


# --- arrivals per day ----------------------------------------------------------------------------

def process_arrivals(outputs: StreamOutputs, batch: DataFrame, batch_id: int) -> None:
    """Record one micro-batch of listings: counts per UTC day and each path's earliest listing."""
    per_day = batch.groupBy(utc_day(F.col("received_at")).alias("day")).agg(F.count(F.lit(1)).alias("listings"))
    _write_batch(per_day, outputs.dataset("listings_per_day"), batch_id)
    earliest = first_listings(batch).select("path", "layout", "received_at")
    _write_batch(earliest, outputs.dataset("earliest_listing"), batch_id)


def start_arrivals(spark: SparkSession, landing_dir: str, outputs: StreamOutputs,
                   files_per_batch: int = 1) -> StreamingQuery:
    stream = manifest_stream(spark, landing_dir, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_arrivals(outputs, batch, batch_id)

    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", outputs.checkpoint)
            .trigger(availableNow=True).start())


def arrivals_report(archive: Archive, outputs: StreamOutputs) -> DataFrame:
    """Per UTC day of arrival: listings, paths first listed that day, and the lines of those paths.

    The stream's state is compact (one row per day and per path and batch), so this reduction
    stays small; a listing that arrives late simply moves its path's first day earlier.
    """
    spark = archive.spark
    per_day = read_dataset(spark, outputs.dataset("listings_per_day"), "parquet") \
        .groupBy("day").agg(F.sum("listings").cast("bigint").alias("listings"))
    earliest = read_dataset(spark, outputs.dataset("earliest_listing"), "parquet")
    key = F.struct(F.unix_micros("received_at").alias("t"), F.col("layout").isNull().alias("n"), F.col("layout").alias("l"))
    first = earliest.groupBy("path").agg(F.min_by(F.struct("layout", "received_at"), key).alias("f")) \
        .select("path", "f.layout", "f.received_at")
    counts = []
    for kind in ("temperature", "pressure"):
        lines = archive.lines(kind).groupBy("path").agg(F.count(F.lit(1)).alias("n"))
        counts.append(first.where(layout_kind(F.col("layout")) == kind).join(lines, "path", "left"))
    paths = counts[0].unionByName(counts[1]).unionByName(
        first.where(layout_kind(F.col("layout")).isNull()).withColumn("n", F.lit(None).cast("bigint")))
    new = paths.groupBy(utc_day(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("new_paths"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("new_lines"))
    return per_day.join(new, "day", "left").select(
        "day", "listings", F.coalesce("new_paths", F.lit(0)).cast("bigint").alias("new_paths"),
        F.coalesce("new_lines", F.lit(0)).cast("bigint").alias("new_lines"))
