"""Toxicity scores by non-negative positive-unlabelled learning.

Few toxic texts are confirmed, and the rest of a corpus is unlabelled rather than clean.  The classifier
is therefore fitted on confirmed toxic texts and on plain text of the corpus, of which a known share (the
class prior) is toxic too.  The risk of calling clean text toxic is estimated from the plain text less what
its toxic share adds; where that estimate falls below zero, which is overfitting, the fit steps back.

A text is the set of its words.  A word stands for itself and for its first four and five letters, hashed,
so unseen forms of a telling stem count.  The fit uses a sample of at most ``POSITIVES`` confirmed and
``UNLABELLED`` plain texts, whole; every text is scored.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITIVES = 1500
UNLABELLED = 4000
KEPT_FEATURES = 4096
MIN_SURPLUS = 3.0
STEPS = 300
FOLDS = 5

_HASH_BITS = 18
_RATE, _DECAY = 0.05, 3e-4
_WORD = re.compile(r"[^\W\d_]+")


class Model(NamedTuple):
    """Weights of the features that are kept, and the score of a text without any."""

    features: bytes
    weights: bytes
    bias: float


def word_features(word: str) -> list[int]:
    return [zlib.crc32(part.encode("utf-8", "surrogatepass")) >> (32 - _HASH_BITS)
            for part in (word, "^" + word[:4], "^" + word[:5])]


def held_out(doc_id: Column) -> Column:
    """True for the fold whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> Model:
    """Fits the classifier on the features of confirmed and plain texts; ``prior`` is the toxic share of the latter."""
    prior = min(max(prior, 1e-3), 0.5)
    bias = float(np.log(prior / (1 - prior)))
    if not positive or not unlabelled:
        return Model(b"", b"", bias)
    texts = positive + unlabelled
    confirmed = np.arange(len(texts)) < len(positive)
    text_of = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    feature = np.concatenate(texts).astype(np.int64)

    def texts_with(part: list[np.ndarray]) -> np.ndarray:
        return np.bincount(np.concatenate([np.unique(t) for t in part]).astype(np.int64), minlength=1 << _HASH_BITS)

    # Features are kept if more confirmed texts have them than plain text lets expect, beyond chance.
    expected = (texts_with(unlabelled) + 0.5) / len(unlabelled) * len(positive)
    surplus = (texts_with(positive) - expected) / np.sqrt(expected + 1)
    kept = np.sort(np.argsort(-surplus, kind="stable")[:min(KEPT_FEATURES, int((surplus > MIN_SURPLUS).sum()))])
    place = np.full(1 << _HASH_BITS, -1)
    place[kept] = np.arange(len(kept))
    column = place[feature]
    text_of, column = text_of[column >= 0], column[column >= 0]

    weights, mean, square = np.append(np.zeros(len(kept)), bias), 0.0, 0.0
    for step in range(1, STEPS + 1):
        score = np.bincount(text_of, weights[column], len(texts)) + weights[-1]
        chance, as_clean = _sigmoid(score), np.logaddexp(0, score)
        clean_risk = as_clean[~confirmed].mean() - prior * as_clean[confirmed].mean()
        clean_part = np.where(confirmed, -prior * chance / len(positive), chance / len(unlabelled))
        toxic_part = np.where(confirmed, prior * (chance - 1) / len(positive), 0)
        slope = toxic_part + clean_part if clean_risk >= 0 else -clean_part
        gradient = np.append(np.bincount(column, slope[text_of], len(kept)) + _DECAY * weights[:-1], slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        weights = weights - _RATE * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return Model(kept.astype("<i4").tobytes(), weights[:-1].astype("<f8").tobytes(), float(weights[-1]))


class WordWeights(dict):
    """Maps a word to its part of the score; remembers a bounded number of words."""

    def __init__(self, model: Model) -> None:
        super().__init__()
        self.weights = np.zeros(1 << _HASH_BITS)
        self.weights[np.frombuffer(model.features, "<i4")] = np.frombuffer(model.weights, "<f8")

    def __missing__(self, word: str) -> float:
        weight = float(sum(self.weights[n] for n in word_features(word)))
        if len(self) < 500_000:
            self[word] = weight
        return weight


@lru_cache(maxsize=2)
def word_weights(model: Model) -> WordWeights:
    return WordWeights(model)


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   toxic: str = "toxic") -> Model:
    """Fits a model on labels outside the held-out fold.  Without a confirmed toxic text nothing is toxic."""
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(toxic).alias("toxic")).filter(
        ~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0

    def sample(ids: DataFrame, size: int, confirmed: bool) -> DataFrame:
        return ids.select("doc_id", F.lit(confirmed).alias("confirmed")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)

    plain = docs.select(F.col(doc_id).alias("doc_id")).filter(~held_out(F.col("doc_id")))
    chosen = sample(known.filter("toxic = 1"), POSITIVES, True).unionByName(sample(plain, UNLABELLED, False))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(n for word in set(_WORD.findall((t.as_py() or "").lower())) for n in word_features(word))
                     for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["confirmed", "features"])

    rows = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("confirmed", "text")
            .mapInArrow(features, "confirmed boolean, features array<int>").toArrow())
    texts = [np.asarray(f.values, np.int64) for f in rows.column("features")]
    order = sorted(range(len(texts)), key=lambda n: texts[n].tobytes())
    confirmed = rows.column("confirmed").to_pylist()
    return fit([texts[n] for n in order if confirmed[n]], [texts[n] for n in order if not confirmed[n]], float(prior))


def toxicity(model: Model, text: Column) -> Column:
    """The chance, from 0 to 1, that a text is toxic; null and empty texts have one too."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        weight = word_weights(model).__getitem__
        sums = [sum(map(weight, set(_WORD.findall((t or "").lower())))) for t in texts]
        return pd.Series(_sigmoid(np.array(sums, float) + model.bias))

    return score(text.cast("string"))


def scored_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, score, predicted (1 from a score of 0.5 on).

    Equal texts have equal scores.  A row without an id is in no fold: it is scored, and never learned from.
    """
    model = learn_toxicity(docs, labels, doc_id, text)
    scores = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(held_out(F.col(doc_id)), F.lit(False)).alias("held_out"),
                         toxicity(model, F.col(text)).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
