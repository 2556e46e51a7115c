"""Raw fixed-width text files as a line table: path, 1-based line_no, value.

``spark.read.text`` splits large files across tasks and packs small ones together.  Rows of one
split arrive in file order with consecutive ``monotonically_increasing_id`` values, so a line's
number is its position within its split plus the number of lines in the earlier splits of the same
file.  Both come from grouped aggregates (one row per split), never from a window over a whole
file, so a very large file is numbered by as many tasks as read it.  Line terminators (LF, CRLF or
CR) are removed; no header is skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.sources.archive import Archive


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every line of the given files or folders with its file path and 1-based line number."""
    raw = spark.read.text(paths if isinstance(paths, str) else list(paths))
    rows = raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row_id"),
        "value",
    )
    splits = rows.groupBy("path", "block").agg(F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("path", "block", "first_id",
                            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    numbered = rows.join(offsets, ["path", "block"])
    line_no = F.col("offset") + (F.col("row_id") - F.col("first_id")) + 1
    return numbered.select("path", line_no.cast("bigint").alias("line_no"), "value")


class TextArchive(Archive):
    """An archive whose line tables are read from folders of delivered text files.

    The manifest and station register are tables in ``base`` as usual; the paths listed in the
    manifest must be the files' full paths as Spark reports them (for instance ``file:/...``).
    """

    def __init__(self, spark: SparkSession, base: str, temperature_files: str | Sequence[str],
                 pressure_files: str | Sequence[str]):
        super().__init__(spark, base)
        object.__setattr__(self, "_temperature_files", temperature_files)
        object.__setattr__(self, "_pressure_files", pressure_files)

    @property
    def temperature_lines(self) -> DataFrame:
        return read_text_lines(self.spark, self._temperature_files)

    @property
    def pressure_lines(self) -> DataFrame:
        return read_text_lines(self.spark, self._pressure_files)
