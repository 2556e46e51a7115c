"""Word shingles of documents as Spark expressions.

A word is a run of letters and digits, lower-cased; a shingle is five consecutive words.  Shingles
are held as 64-bit hashes: over 10^13 document shingles and 10^4 sought ones, fewer than one chance
match is expected, and no match below counts unless 80% of a text's shingles agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

_BETWEEN_WORDS = r"[^\p{L}\p{N}]+"


def with_shingles(df: DataFrame, text: str, into: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``df`` with ``into``: the hashes of every shingle of ``text``, in order, repeats included.

    A text of fewer words than a shingle has none; null counts as an empty text.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower(F.col(text)), _BETWEEN_WORDS, " ")), " ")
    # The words stay a column of their own: the lambda below reads them many times.  Neither a filter on
    # ``into`` nor explode(), which implies one, may follow in the same stage: Spark would move it below
    # this column and split the text again for every shingle.  explode_outer() implies none.
    at = [f"__words[i + {k}]" for k in range(shingle_words)]
    hashes = F.expr(
        f"CASE WHEN size(__words) >= {shingle_words} AND __words[0] <> '' "
        f"THEN transform(sequence(0, size(__words) - {shingle_words}), i -> xxhash64({', '.join(at)})) "
        "ELSE CAST(array() AS array<bigint>) END")
    return df.withColumn("__words", words).withColumn(into, hashes).drop("__words")


def verified(docs: DataFrame, candidates: DataFrame, sought: DataFrame, key: str, doc_id: str, text: str,
             min_containment: float) -> DataFrame:
    """The ``candidates`` (doc_id, ``key``) whose document really contains enough of what is sought.

    ``sought`` has ``key`` and its distinct ``shingles``; the result adds ``containment``, their exact
    share in the document.  Only candidate documents are cut into shingles again.
    """
    named = docs.select(F.col(doc_id).alias("__doc"), F.col(text).alias("__text"))
    pairs = named.join(candidates, F.col("__doc").eqNullSafe(F.col("doc_id"))).join(sought, key)
    found = F.array_intersect("shingles", "__within")
    return (
        with_shingles(pairs, "__text", "__within")
        .select("doc_id", key, (F.size(found) / F.size("shingles")).alias("containment"))
        .groupBy("doc_id", key).agg(F.max("containment").alias("containment"))
        .filter(F.col("containment") >= min_containment)
    )
