"""Near duplicates by compressed sketches against comparing all pairs of sets."""

from __future__ import annotations

import random

import numpy as np
import pytest

from almanac.llm.minhash import _cells, estimated_similarity, near_duplicates, shingle_set, sketch


def _set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[n:n + 2]) for n in range(max(1, len(words) - 1))} if words else set()


def _components(texts):
    """The smallest id that each text reaches over links between sets, from all pairs."""
    sets = {i: _set(t) for i, t in texts.items()}
    root = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = {n: low if r == high else r for n, r in root.items()}
    return root


def _made_up(rng, families, each):
    """Families of texts that grow apart by a few words at a time."""
    texts = []
    for _ in range(families):
        words = rng.choices([f"w{n}" for n in range(3000)], k=rng.choice((1, 2, 6, 12, 40, 90)))
        for _ in range(each):
            texts.append(" ".join(words))
            for _ in range(rng.randrange(1 + len(words) // 25 + rng.randrange(2))):
                words[rng.randrange(len(words))] = f"w{rng.randrange(3000)}"
    rng.shuffle(texts)
    return dict(enumerate(texts, 10))


@pytest.mark.parametrize("crowd", [1 << 12, 3])  # the second deals most buckets out to cells
def test_components_equal_all_pairs(documents, crowd):
    texts = _made_up(random.Random(7), 12, 14) | {1: None, 2: " \n", 3: "One", 4: "one", 5: "A b", 6: "a\tB", 7: "long " * 50_000}
    rows = near_duplicates(documents(texts), crowd=crowd).collect()
    assert {r.doc_id: r.component_id for r in rows} == _components(texts)
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(_set(t)) for i, t in texts.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_crowded_buckets_are_dealt_out_without_growing(spark):
    # A bulk of 900 sets and 100 of other components share one bucket.
    rows = [(5, n, 0 if n < 900 else n) for n in range(1000)] + [(6, 1, 0), (6, 2, 0), (7, 1, 0), (7, 950, 950)]
    cells = {}
    for r in _cells(spark.createDataFrame(rows, "bucket bigint, node bigint, root bigint"), 400).collect():
        cells.setdefault((r.bucket, r.cell), []).append(r.node)
    assert sorted(cells.pop((7, 7))) == [1, 950]
    assert {bucket for bucket, _ in cells} == {5}
    assert max(map(len, cells.values())) <= 400
    assert sum(map(len, cells.values())) == 900 + 100 * 5
    met = {(a, b) for nodes in cells.values() for a in nodes if a >= 900 for b in nodes}
    assert len(met) == 100 * 1000


def test_rows_without_or_with_repeated_ids(documents):
    docs = documents([(None, "a b c"), (None, "alone here"), (8, "a b c"), (9, "a b c"), (9, "x y z"), (9, "x y z"), (None, None)])
    rows = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=repr)
    assert rows == sorted([(None, 8, False), (None, None, True), (8, 8, True), (9, 8, False), (9, 9, True), (9, 9, True),
                           (None, None, True)], key=repr)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_estimates_are_close_to_the_similarity():
    rng = np.random.default_rng(5)
    for size, shared in ((30, 20), (400, 360), (9000, 100)):
        pool = rng.integers(0, 1 << 63, 2 * size).astype("u8")
        a, b = pool[:size], pool[size - shared:2 * size - shared]
        similarity = shared / (2 * size - shared)
        found = estimated_similarity(sketch(np.unique(a)), sketch(np.unique(b)), np.int64(size), np.int64(size))
        assert abs(found - similarity) < 0.13
    assert len(shingle_set("a b A B a")) == 2
