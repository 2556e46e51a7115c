"""Avro and Parquet datasets: reading, writing with a chosen file count, routing by period.

Writes default to full parallelism.  A caller that wants few files asks for them: ``coalesce``
merges partitions without moving rows between tasks, ``repartition`` shuffles to an exact count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Avro's data source class; its short name is not registered in every distribution.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
PARQUET = "parquet"

_FORMATS = {"avro": AVRO, "parquet": PARQUET, AVRO: AVRO}


def resolve_format(fmt: str) -> str:
    return _FORMATS.get(fmt, fmt)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    In local mode, when the setting is absent, a private folder is created and registered;
    on a cluster the setting is required, because machine-local folders are not shared.
    The folder is also registered as the context's checkpoint folder when none is set yet.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        import tempfile

        root = tempfile.mkdtemp(prefix="almanac-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one job's outputs."""
    return f"{shared_root(spark)}/almanac/{label}-{uuid.uuid4().hex[:12]}"


def write_dataset(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    files: int | None = None,
    shuffle: bool = False,
    partition_by: list[str] | None = None,
    dynamic_overwrite: bool = False,
) -> None:
    """Write ``df`` as a dataset.

    ``files`` asks for at most that many output files per partition folder: without ``shuffle``
    through ``coalesce`` (no data movement; upstream parallelism shrinks with it), with ``shuffle``
    through ``repartition`` (exactly that many non-empty files when rows allow).
    ``dynamic_overwrite`` replaces only the partition folders present in ``df``.  Without ``files``,
    a partitioned write is rebalanced on its partition columns first.
    """
    if files is not None:
        df = df.repartition(files) if shuffle else df.coalesce(files)
    elif partition_by:
        # Group rows by output folder so each folder gets few files; AQE splits oversized folders
        # into advisory-sized partitions and merges small ones.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(resolve_format(fmt)).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def read_dataset(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    reader = spark.read.format(resolve_format(fmt))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def data_files(spark: SparkSession, path: str, fmt: str = "parquet") -> int:
    """Number of data files that make up a dataset folder."""
    return len(read_dataset(spark, path, fmt).inputFiles())
