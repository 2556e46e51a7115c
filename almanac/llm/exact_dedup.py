"""Exact duplicates by a tree-merge of sorted digest runs.

Texts are equal when they agree after deleting ASCII white space.  Every document becomes a small
record: the SHA-256 of its normalised text, that text's length as a second check, and what decides
which copy stays.  The records form many runs; round by round, groups of runs are merged into one,
sorted by digest, and of equal digests only the best copy and the number of copies go on.  A round
combines records before it moves them, so a group of copies, however large, shrinks inside the tasks
that read it, and a run is itself spread over tasks by digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.tables import written

RUNS = 64
FAN_IN = 8

_BLANKS = r"[\x20\x09-\x0D]+"


def digest_records(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its id, the digest and length of its normalised text, its length in full."""
    full = F.coalesce(F.col(text), F.lit(""))
    return (
        docs.select(F.col(doc_id).alias("doc_id"), F.length(full).alias("n_chars"),
                    F.regexp_replace(full, _BLANKS, "").alias("__bare"))
        .select("doc_id", "n_chars", F.unhex(F.sha2("__bare", 256)).alias("digest"),
                F.length("__bare").alias("bare_chars"))
    )


def merge_runs(records: DataFrame, runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """One row per distinct text: digest, bare_chars, keep_id, group_size."""
    level = records.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(runs)).alias("run"), "digest", "bare_chars",
        F.struct((-F.col("n_chars")).alias("longest"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
        .alias("best"),
        F.lit(1).cast("bigint").alias("copies"))
    while runs > 1:
        # A minimum over records is a sort-based aggregate: tasks merge runs that are in digest order.
        level = (level.withColumn("run", F.floor(F.col("run") / fan_in))
                 .groupBy("run", "digest", "bare_chars")
                 .agg(F.min("best").alias("best"), F.sum("copies").alias("copies")))
        runs = -(-runs // fan_in)
    return level.select("digest", "bare_chars", F.col("best.doc_id").alias("keep_id"),
                        F.col("copies").alias("group_size"))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts, the one with the most characters stays, then the one with the smallest id (a null
    id comes last).  Null texts count as empty and are copies of one another.  Rows that repeat an id
    each count towards ``group_size`` and share the id's fate.  Other columns are ignored.
    """
    records = written(digest_records(docs, doc_id, text), "digests")
    return (
        records.join(merge_runs(records), ["digest", "bare_chars"])
        .select("doc_id", "keep_id", "group_size",
                F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                F.lower(F.hex("digest")).alias("text_sha256"))
    )
