"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from almanac.llm.components import connected_components
from almanac.llm.exact_dedup import exact_duplicates
from almanac.llm.simhash import fingerprint, near_links, simhash_groups, trie_links


def test_exact_duplicates(documents):
    docs = documents([(5, "a b"), (3, "ab"), (4, "a  b"), (9, None), (8, ""), (7, " \n"), (1, "AB"), (None, "a   b"), (2, "z" * 100_000)])
    rows = {r.doc_id: r for r in exact_duplicates(docs).collect()}
    assert rows[3].keep_id is None and rows[3].group_size == 4  # the longest original text has no id
    assert {i for i, r in rows.items() if r.kept} == {None, 7, 1, 2}
    assert rows[9].keep_id == 7 and rows[9].group_size == 3
    assert rows[9].text_sha256 == hashlib.sha256(b"").hexdigest()
    assert rows[5].text_sha256 == hashlib.sha256(b"ab").hexdigest()
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_ties_keep_the_smallest_id(documents):
    rows = exact_duplicates(documents([(i, "x y") for i in range(40, 10, -1)])).collect()
    assert {(r.keep_id, r.group_size) for r in rows} == {(11, 30)}


def _groups(values: list[int], bits: int) -> list[int]:
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= bits:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def _near_values(rng: random.Random, centres: int, each: int) -> list[int]:
    """Clusters of fingerprints that differ from one another in none to five bits."""
    values = set()
    for centre in (rng.getrandbits(64) for _ in range(centres)):
        values |= {centre ^ sum(1 << b for b in set(rng.choices(range(64), k=rng.randrange(5)))) for _ in range(each)}
    return sorted(values)


def test_trie_join_equals_all_pairs():
    rng = random.Random(1)
    values = sorted({rng.getrandbits(12) for _ in range(150)})
    first = trie_links(np.zeros(len(values), int), np.array(values, "u8"), 12, 2)
    assert first.tolist() == _groups(values, 2)


def test_near_links_connect_exactly_the_close_fingerprints(spark):
    values = _near_values(random.Random(2), 8, 40)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame(list(enumerate(signed)), "doc_id bigint, bits bigint")
    for crowd in (1 << 18, 3):  # the second splits most groups once more
        roots = {r.node: r.root for r in connected_components(near_links(prints, crowd=crowd)).collect()}
        assert [roots.get(n, n) for n in range(len(values))] == _groups(values, 2)


def test_crowded_groups_at_other_distances(spark):
    values = _near_values(random.Random(3), 2, 40)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame(list(enumerate(signed)), "doc_id bigint, bits bigint")
    for bits in (1, 3):
        roots = {r.node: r.root for r in connected_components(near_links(prints, bits, crowd=1)).collect()}
        assert [roots.get(n, n) for n in range(len(values))] == _groups(values, bits)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(1, 60)] + [(100, 101), (101, 100), (7, 7)], "a bigint, b bigint")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {n: 1 for n in range(2, 61)} | {101: 100}


def test_simhash_of_odd_texts(documents):
    assert fingerprint(None) == fingerprint(" \t\n") == 0
    assert fingerprint("Ab cD") == fingerprint("ab\ncd")
    docs = documents([(4, None), (2, "  "), (3, "one two three four"), (9, "ONE two  three four"), (None, "one two three four")])
    rows = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(docs).collect()}
    assert rows[4] == rows[2] == ("0" * 16, 2)
    assert rows[9][1] == rows[3][1] == rows[None][1] == 3
    assert simhash_groups(docs.limit(0)).count() == 0
