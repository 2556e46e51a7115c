"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from almanac.llm.lexical_search import ranked_documents

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in _TERM.findall(text or "")]


def _ranking(docs, query, top):
    """The whole formula in plain integers for every document."""
    held = [(i, Counter(_terms(text))) for i, text in docs]
    n_docs = sum(1 for _, terms in held if terms)
    total = sum(terms.total() for _, terms in held)
    scored = []
    for i, terms in held:
        score = 0
        for term in _terms(query):
            if terms[term]:
                df = sum(1 for _, other in held if other[term])
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                m = 100 - 25 + 25 * terms.total() * n_docs // total
                score += weight * (1000000000 * terms[term] // (1000 * terms[term] + 12 * m))
        if score > 0:
            scored.append((-score, i is None, i))
    return [(rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scored)[:top], 1)]


def _made_up(rng, words, count, longest):
    return [(i, " ".join(rng.choices(words, [1 / (n + 1) for n in range(len(words))], k=rng.randrange(longest)))) for i in range(count)]


def test_ranking_equals_scoring_all_documents(spark, documents):
    rng = random.Random(4)
    words = [f"w{n}" for n in range(60)] + ["Été", "été", "x_y", "Ünï"]
    docs = _made_up(rng, words, 700, 40) + [(None, "w3 w4 w5"), (1000, None), (1001, ""), (1002, "w1 " * 30_000), (5, "w9 w9"), (5, "w9 w9")]
    queries = _made_up(rng, words, 12, 12) + [(50, None), (51, "nothing"), (52, "w9 w9 W9 été"), (53, "w3 w4 w5"), (53, "w3 w4 w5")]
    items = spark.createDataFrame(queries, "item_id bigint, text string")
    for limit in (1 << 14, 40):  # the second needs several passes
        rows = ranked_documents(documents(docs), items, top=7, pass_terms=limit).collect()
        for item_id, query in set(queries):
            found = sorted((r.rank, r.doc_id, r.score) for r in rows if r.item_id == item_id)
            assert found == _ranking(docs, query, 7), query


def test_empty_tables_and_one_id_with_two_texts(spark, documents):
    docs = documents([(1, "alpha beta"), (2, "beta"), (3, "gamma")])
    items = spark.createDataFrame([(7, "alpha"), (7, "gamma")], "item_id bigint, text string")
    assert {(r.item_id, r.rank, r.doc_id) for r in ranked_documents(docs, items).collect()} == {(7, 1, 1), (7, 1, 3)}
    assert ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_documents(docs, items.limit(0)).count() == 0
