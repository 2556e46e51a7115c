"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, decides, and hands on the rest.  ``run`` writes
every stage's result as Parquet below the session's shared checkpoint folder and reads it back for the next,
so a stage never repeats earlier work, also not after losing executors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.decontaminate import contained_items
from almanac.llm.exact_dedup import exact_duplicates
from almanac.llm.jobs import WORD_VOCABULARY
from almanac.llm.packing import packed_sequences
from almanac.llm.simhash import simhash_groups
from almanac.llm.tables import without_ids, written
from almanac.llm.token_ids import default_folder
from almanac.llm.toxicity import learn_toxicity, toxicity


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without those that are more likely toxic than not."""
    model = learn_toxicity(docs, _table(spark, tables_dir, "labels"))
    return docs.withColumn("__toxicity", toxicity(model, F.col("text"))).filter("__toxicity < 0.5").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_ids(docs, exact_duplicates(docs).filter("NOT kept").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    return without_ids(docs, simhash_groups(docs).filter("doc_id <> component_id").select("doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = contained_items(docs, _table(spark, tables_dir, "benchmark"))
    return without_ids(docs, found.select("doc_id").distinct())


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that are left, as pieces of full training sequences."""
    return packed_sequences(docs, os.path.join(default_folder(), WORD_VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark items", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies the stages in turn to the documents of a folder and returns the last one's result."""
    docs = _table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
