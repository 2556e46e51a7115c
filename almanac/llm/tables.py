"""Small helpers for tables that a job writes and reads back to cut its lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.sources.storage import fresh_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written below the session's shared checkpoint folder and read back.

    Later steps read the written rows, so losing an executor never repeats the work behind them.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_ids(docs: DataFrame, ids: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not in the first column of ``ids``; a null id equals a null id."""
    dropped = ids.select(F.col(ids.columns[0]).alias("__dropped"))
    return docs.join(dropped, docs[doc_id].eqNullSafe(dropped["__dropped"]), "left_anti")
