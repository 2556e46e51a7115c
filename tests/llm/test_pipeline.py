"""Every stage of the corpus pipeline on made-up documents with missing, repeated and empty rows."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "ra", "so", "ti") for b in ("den", "fal", "gor", "his", "jum", "kit", "lop", "mas")]


def _prose(seed: int, words: int = 120) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture
def folder(spark):
    """Makes a folder of tables from documents, toxic labels and benchmark items."""

    def make(texts, labels=(), items=()):
        path = tempfile.mkdtemp(prefix="almanac-corpus-")
        rows = [(i, t, None, "x", None) for i, t in texts]
        for name, data, schema in (("documents", rows, SCHEMA), ("labels", list(labels), "doc_id bigint, quality int, toxic int"),
                                   ("benchmark", list(items), "item_id bigint, text string")):
            spark.createDataFrame(data, schema).write.parquet(f"{path}/{name}.parquet")
        return path

    return make


def _kept(spark, stage, path):
    docs = spark.read.parquet(f"{path}/documents.parquet")
    kept = stage(spark, docs, path)
    assert kept.columns == docs.columns
    return sorted(r.doc_id for r in kept.collect())


def test_toxic_documents_go(spark, folder):
    # "grumble..." stands for insults.
    texts = [(n, _prose(n) + (f" grumble{'abcdefgh'[n // 5 % 8]} grumble" if n % 5 == 1 else "")) for n in range(600)] + [(600, None), (601, "")]
    path = folder(texts, [(n, None, int(n % 5 == 1)) for n in range(600) if n % 3])
    kept = set(_kept(spark, pipeline.drop_toxic, path))
    toxic = {n for n in range(600) if n % 5 == 1}
    assert len(kept & toxic) <= 0.05 * len(toxic) and len(kept - toxic) >= 0.98 * (602 - len(toxic)) and {600, 601} <= kept


def test_one_of_equal_texts_stays(spark, folder):
    path = folder([(1, "a b"), (2, "ab"), (3, "a  b"), (4, None), (5, ""), (6, _prose(1, 5000)), (7, _prose(1, 5000) + "\n")])
    assert _kept(spark, pipeline.drop_copies, path) == [3, 4, 7]


def test_one_of_near_copies_stays(spark, folder):
    text = _prose(2, 8000)
    path = folder([(1, text), (2, text + " end"), (3, text.upper()), (4, _prose(3)), (5, None), (6, " ")])
    assert _kept(spark, pipeline.drop_near_copies, path) == [1, 4, 5]


def test_documents_with_benchmark_items_go(spark, folder):
    item = _prose(4, 30)
    path = folder([(1, _prose(5) + " " + item + " " + _prose(6)), (2, item), (3, _prose(7)), (4, None), (5, "")],
                  items=[(1, item), (1, item), (2, None), (3, "")])
    assert _kept(spark, pipeline.drop_contaminated, path) == [3, 4, 5]


def test_empty_tables(spark, folder):
    path = folder([])
    for _, stage in pipeline.STAGES[:-1]:
        assert _kept(spark, stage, path) == []


def test_whole_pipeline(spark, folder):
    item, text = _prose(8, 30), _prose(9, 900)
    path = folder([(1, text), (2, text), (3, _prose(10) + item), (4, _prose(11)), (5, None)], items=[(1, " ".join(item.split()[1:]))])
    pieces = pipeline.run(spark, path).collect()
    assert {r.doc_id for r in pieces} == {1, 4, 5}
    for doc in (1, 4, 5):
        assert sum(r.length for r in pieces if r.doc_id == doc) == next(r.doc_tokens for r in pieces if r.doc_id == doc)
