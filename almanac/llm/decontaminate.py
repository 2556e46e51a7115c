"""Benchmark items hidden inside documents, by size-partitioned MinHash containment search.

An item is a short text, a document a long one, so their similarity as sets says little; what counts
is the share of the item's shingles that the document contains.  Items are partitioned by their number
of shingles.  Each partition has its own number of MinHash values: one more than the shingles that an
item of its largest size may lack.  These values are the item's smallest shingle hashes, so a document
that contains enough of the item contains at least one of them, always.  Documents that do are then compared
with the item's full shingle set.

Items are sought in blocks of a bounded number of values, each sent to every task.  An item too short for a
shingle is sought as one shingle of its own length, so its whole sequence of words must occur.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.shingles import MIN_CONTAINMENT, SHINGLE_WORDS, verified, with_shingles
from almanac.llm.tables import written

BLOCK_VALUES = 1 << 20


def item_signatures(items: DataFrame, item_id: str = "item_id", text: str = "text",
                    min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Per item: its id, distinct shingles and MinHash values, as many as its size asks for."""
    sets = (with_shingles(items.select(F.col(item_id).alias("item_id"), F.col(text).alias("__text")), "__text", "all")
            .select("item_id", F.array_sort(F.array_distinct("all")).alias("shingles")).distinct())
    # Sizes 1, 2-3, 4-7, 8-15 and so on share a partition.
    largest = F.pow(2, F.floor(F.log2(F.greatest(F.size("shingles"), F.lit(1)))) + 1) - 1
    values = (F.floor(largest * (1 - min_containment) + 1e-9) + 1).cast("int")
    return sets.withColumn("signature", F.slice("shingles", F.lit(1), values))


def _holders(docs: DataFrame, values: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Distinct doc_id, item_id of documents (doc_id, text) with a shingle among an item's ``values``."""
    blocks = values.count() // BLOCK_VALUES + 1
    within = with_shingles(docs, "text", "all", shingle_words).select("doc_id", F.explode_outer("all").alias("value"))
    return reduce(DataFrame.unionByName, [
        within.join(F.broadcast(values.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)), "value")
        .select("doc_id", "item_id").distinct()
        for block in range(blocks)
    ])


def short_items(items: DataFrame) -> DataFrame:
    """Of the items (item_id, text) with too few words for a shingle: their number of words and hash as one shingle."""
    sizes = [with_shingles(items, "text", "all", words).filter(F.size("all") == 1)
             .select("item_id", F.lit(words).alias("words"), F.col("all")[0].alias("value"))
             for words in range(1, SHINGLE_WORDS)]
    return reduce(DataFrame.unionByName, sizes).distinct()


def contained_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    item_id: str = "item_id", item_text: str = "text",
                    min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """doc_id, item_id, containment of every document that contains ``min_containment`` of an item's shingles.

    Texts are compared by lower-cased words, five to a shingle.  Items of fewer words match where all of them occur in
    a row; items without words, null ones included, match nothing.  Repeated items match alike; rows with equal ids in
    either table count as one.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    signatures = written(item_signatures(items, min_containment=min_containment), "signatures")
    candidates = _holders(docs, signatures.select("item_id", F.explode("signature").alias("value")))
    found = [verified(docs, written(candidates, "candidates"), signatures.select("item_id", "shingles"), "item_id",
                      "doc_id", "text", min_containment)]
    short = written(short_items(items), "short-items")
    for (words,) in short.select("words").distinct().collect():
        values = short.filter(F.col("words") == words).select("item_id", "value")
        found.append(_holders(docs, values, words).withColumn("containment", F.lit(1.0)))
    # An id whose rows hold items of several lengths may be found more than once.
    return found[0] if len(found) == 1 else reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment"))
