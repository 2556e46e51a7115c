"""Ranked lexical search: the best documents for each of a set of texts, by weighted terms they share.

A first pass over the documents keeps what the search needs of each: its length and how often it holds every
term sought.  Corpus statistics and the weights of terms follow from that table.  Tasks then take documents in
segments and index each one.  A term's posting list is cut into blocks of similar documents, and a block stores
the greatest impact that any of its documents has for every term.  These summaries bound the score of all
documents in the block: it is skipped only where even that bound can't reach the ranking.  A text's rarest terms
come first; once all that is left together can't lift a document into the ranking, longer lists are never opened.
Nothing is estimated, so the result is that of scoring every document.

Every task hands on its own best documents for each text, and these are ranked at last.  The texts sought are
taken in groups with a bounded number of terms; each group costs one pass over the documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.tables import written
from almanac.operators.sequences import top_k_per_group

TOP = 20
# Terms that the texts of one pass may have together; a longer text has a pass of its own.
PASS_TERMS = 1 << 14

# Documents that a block is meant to have, and documents times terms in a segment.
_BLOCK = 32
_CELLS = 1 << 24
_SKETCH = 16
_NO_ID = np.iinfo(np.int64).max

# Letters and digits of ASCII and every character beyond it, in UTF-8.
_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class Query(NamedTuple):
    item_id: int | None
    terms: np.ndarray
    weights: np.ndarray


def text_terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, A-Z in small letters."""
    return _TERM.findall((text or "").encode("utf-8", "surrogatepass").lower())


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(counts: np.ndarray, lengths: np.ndarray, documents: int, total_length: int) -> np.ndarray:
    """What occurrences add to a score, before weights: less for each further one and in longer documents."""
    shares = 75 + 25 * lengths * documents // total_length
    return 1_000_000_000 * counts // (1000 * counts + 12 * shares)


def _term_vectors(docs: DataFrame, doc_id: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: doc_id, its length in terms, and the numbers and counts of the vocabulary's terms in it."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            lengths, ends, terms, counts = [], [0], [], []
            for value in batch.column(1):
                found = text_terms(value.as_py())
                held = Counter(vocabulary[t] for t in found if t in vocabulary)
                lengths.append(len(found))
                terms += held.keys()
                counts += held.values()
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.record_batch(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))], ["doc_id", "length", "terms", "counts"])

    named = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return named.mapInArrow(batches, "doc_id bigint, length bigint, terms array<int>, counts array<int>")


class Segment:
    """Some documents, and for each term its posting list in blocks of similar documents."""

    def __init__(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int) -> None:
        """``docs``, ``terms`` and ``values`` are the postings: a document's place, a term below ``width``, an impact."""
        self.ids = ids
        self.impacts = np.zeros((len(ids), width), np.int32)
        self.impacts[docs, terms] = values
        self.peaks = self.impacts.max(axis=0, initial=0).astype(np.int64)
        order = np.argsort(terms, kind="stable")
        self.docs = docs[order]
        self.starts = np.searchsorted(terms[order], np.arange(width + 1))
        # Similar documents have similar projections onto a few random directions.
        directions = np.random.default_rng(0).standard_normal((width, _SKETCH), np.float32)
        sketches = self.impacts.astype(np.float32) @ directions
        self.sketches = sketches / np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)
        self.lists: dict[int, tuple[list[np.ndarray], np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[list[np.ndarray], np.ndarray]:
        """The blocks of a term's posting list and their summaries, made when the list is first opened."""
        if term not in self.lists:
            docs = self.docs[self.starts[term]:self.starts[term + 1]]
            sketches = self.sketches[docs]
            nearest = np.argmax(sketches @ sketches[::_BLOCK].T, axis=1)
            order = np.argsort(nearest, kind="stable")
            blocks = np.split(docs[order], np.flatnonzero(np.diff(nearest[order])) + 1)
            self.lists[term] = blocks, np.stack([self.impacts[block].max(axis=0) for block in blocks])
        return self.lists[term]

    def search(self, query: Query, best: np.ndarray, top: int) -> np.ndarray:
        """``best`` (scores and ids, highest first) with the documents of this segment that belong there."""
        most = query.weights * self.peaks[query.terms]
        order = np.argsort(-most, kind="stable")
        left = np.cumsum(most[order][::-1])[::-1]
        seen = np.zeros(len(self.ids), bool)
        for place, within_reach in zip(order, left):
            bar = best[0, -1] if best.shape[1] == top else 1
            # Documents that no earlier list had can only score what is left.
            if within_reach < bar or not most[place]:
                break
            blocks, summaries = self.blocks(int(query.terms[place]))
            bounds = summaries[:, query.terms] @ query.weights
            opened = np.flatnonzero(bounds >= bar)
            if not len(opened):
                continue
            docs = np.concatenate([blocks[n] for n in opened])
            docs = docs[~seen[docs]]
            seen[docs] = True
            scores = self.impacts[docs[:, None], query.terms] @ query.weights
            good = scores >= bar
            both = np.concatenate([best, np.stack([scores[good], self.ids[docs[good]]])], axis=1)
            best = both[:, np.lexsort((both[1], -both[0]))[:top]]
        return best


def _best_documents(vectors: DataFrame, queries: list[Query], width: int, documents: int, total_length: int,
                    first: int, top: int) -> DataFrame:
    """For each query the best documents of every task: query (counted from ``first``), item_id, doc_id, score."""

    def search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((2, 0), np.int64)] * len(queries)
        size = max(1, _CELLS // width)
        for batch in rows:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                ids, lengths = part.column(0).fill_null(_NO_ID).to_numpy(), part.column(1).to_numpy()
                terms, counts = (part.column(n).flatten().to_numpy().astype(np.int64) for n in (2, 3))
                docs = np.repeat(np.arange(len(ids)), part.column(2).value_lengths().to_numpy())
                values = impacts(counts, lengths[docs], documents, total_length)
                segment = Segment(ids, docs, terms, values, width)
                best = [segment.search(query, held, top) for query, held in zip(queries, best)]
        for n, (query, held) in enumerate(zip(queries, best)):
            ids = pa.array(held[1], pa.int64(), mask=held[1] == _NO_ID)
            yield pa.record_batch([pa.array([first + n] * len(ids), pa.int64()), pa.array([query.item_id] * len(ids), pa.int64()),
                                   ids, pa.array(held[0])], ["query", "item_id", "doc_id", "score"])

    return vectors.mapInArrow(search, "query bigint, item_id bigint, doc_id bigint, score bigint")


def _passes(items: DataFrame, most_terms: int) -> Iterator[list[tuple[int | None, Counter]]]:
    """The items, each with its terms, in groups of at most ``most_terms`` different terms."""
    group, held = [], set()
    for item_id, text in items.toLocalIterator():
        terms = Counter(text_terms(text))
        if group and len(held | terms.keys()) > most_terms:
            yield group
            group, held = [], set()
        group.append((item_id, terms))
        held |= terms.keys()
    if group:
        yield group


def ranked_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     item_id: str = "item_id", item_text: str = "text", top: int = TOP,
                     pass_terms: int = PASS_TERMS) -> DataFrame:
    """The ``top`` documents for each item: item_id, rank (from 1), doc_id, score.

    Only documents that share a term with the item are listed.  Equal scores are ranked by ascending id, a null
    id last.  Null and empty texts have no terms: such documents are never found, such items find nothing.
    Documents that repeat an id are ranked each on their own.  An item that is repeated in full is sought once;
    different texts under one id have a ranking each.
    """
    sought = items.select(F.col(item_id).cast("bigint"), F.col(item_text).cast("string")).distinct()
    found, first = None, 0
    for group in _passes(sought, pass_terms):
        numbers = {term: n for n, term in enumerate(sorted(set().union(*(terms for _, terms in group))))}
        if not numbers:
            continue
        vectors = written(_term_vectors(docs, doc_id, text, numbers), "term-vectors")
        documents, length = vectors.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
        holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        queries = []
        for key, terms in group:
            held = [(numbers[term], repeats * term_weight(documents, holding[numbers[term]]))
                    for term, repeats in terms.items() if numbers[term] in holding]
            places, weights = np.array(held, np.int64).reshape(-1, 2).T
            queries.append(Query(key, places, weights))
        best = _best_documents(vectors.filter("size(terms) > 0"), queries, len(numbers), documents, length, first, top)
        found = best if found is None else found.unionByName(best)
        first += len(group)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    return top_k_per_group(found, ["query"], order, top, ["doc_id"]).select("item_id", "rank", "doc_id", "score")
