"""Order-dependent operators that stay parallel under skew.

* ``prior_running_max`` - the greatest value on earlier rows of a group, computed in two levels
  (per chunk of the ordering key, then within chunks), so no task ever holds more than one chunk
  of a group however large the group is.
* ``consecutive_runs`` - gaps-and-islands over calendar dates: consecutive days share
  ``date - row_number`` as a run key.
* ``top_k_per_group`` - exact top-k by a total order, first within hash buckets of each group and
  then over the bucket winners, so a hot group is ranked by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 65_536


def prior_running_max(df: DataFrame, group: Sequence[str], order: str, value: Column,
                      out: str = "prior_max", chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: max of ``value`` over rows of the same group with a smaller ``order`` (null if none).

    ``order`` must be unique within a group (a line number, for instance).
    """
    keyed = df.withColumn("_value", value).withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)))
    per_chunk = keyed.groupBy(*group, "_chunk").agg(F.max("_value").alias("_chunk_max"))
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(*group, "_chunk", F.max("_chunk_max").over(before).alias("_carry"))
    within = Window.partitionBy(*group, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.withColumn("_local", F.max("_value").over(within))
    joined = local.join(carried, [*group, "_chunk"], "left")
    carry, loc = F.col("_carry"), F.col("_local")
    combined = (F.when(carry.isNull(), loc).when(loc.isNull(), carry)
                .otherwise(F.greatest(carry, loc)))
    return joined.withColumn(out, combined).drop("_value", "_chunk", "_chunk_max", "_carry", "_local")


def consecutive_runs(days: DataFrame, group: Sequence[str], date_col: str = "date") -> DataFrame:
    """Label runs of consecutive dates within each group: adds ``run_start`` (same for a whole run).

    ``days`` must hold each (group, date) once.  A group's distinct days are bounded by the
    calendar span of the data, which bounds every window partition here.
    """
    w = Window.partitionBy(*group).orderBy(date_col)
    anchored = days.withColumn("_rn", F.row_number().over(w))
    anchor = F.date_sub(F.col(date_col), F.col("_rn"))
    run = Window.partitionBy(*group, "_anchor")
    return (anchored.withColumn("_anchor", anchor)
            .withColumn("run_start", F.min(date_col).over(run))
            .drop("_rn", "_anchor"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    bucket_by: Sequence[str], buckets: int = 256, rank_col: str = "rank") -> DataFrame:
    """Exact top-``k`` rows per group under ``order`` (which must be a total order).

    Rows are first ranked within (group, bucket) where the bucket hashes ``bucket_by``; only each
    bucket's best ``k`` survive, so the final per-group ranking sees at most ``k * buckets`` rows
    per group, whatever the group's size.
    """
    bucket = F.pmod(F.xxhash64(*bucket_by), F.lit(buckets))
    staged = df.withColumn("_bucket", bucket)
    first = Window.partitionBy(*group, "_bucket").orderBy(*order)
    survivors = staged.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    ranked = survivors.withColumn(rank_col, F.row_number().over(final).cast("int"))
    return ranked.where(F.col(rank_col) <= k).drop("_bucket", "_r")
