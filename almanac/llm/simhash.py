"""Near duplicates by SimHash fingerprints that differ in few bits.

The fingerprints meet in a binary trie that is joined with itself: pairs of nodes go down together,
add up the bits in which their paths differ, and stop as soon as the error budget is spent.

Spark deals the trie out.  Two fingerprints within two bits of each other agree on at least two of
their four 16-bit blocks, so for each of the six choices of two blocks there is a trie that has these
blocks on top, where both nodes of a pair must be the same.  Each subtree below is a group of its own;
tasks walk their subtrees level by level, as arrays.  Groups hold distinct fingerprints, never the
documents behind them, and a task hands on at most one link for each fingerprint it read.  Crowded groups
are dealt out again by the same rule, on blocks of what is left: at two bits their parts hold 65,536
fingerprints at most, however many documents resemble each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.components import connected_components
from almanac.llm.tables import written

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42

# Fingerprints that one group may hold before it is split.
CROWD = 1 << 18

_PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    # Bytes: lower() changes A-Z only and split() parts at ASCII white space only.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.array(list(map(xxhash.xxh64_intdigest, shingles, repeat(SEED))), dtype="<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * ones > len(hashes)))


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``docs``: doc_id and ``bits``, the fingerprint as a signed long."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(np.array(prints, "<u8").view("<i8"))], ["doc_id", "bits"])

    ids = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return ids.mapInArrow(batches, "doc_id bigint, bits bigint")


def _joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (of each item, an item with a label no larger) after linking items ``a`` and ``b``."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            break
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def trie_links(top: np.ndarray, rest: np.ndarray, depth: int, max_bits: int) -> np.ndarray:
    """Joins a trie with itself; for each item the first item of its linked set.

    The items are sorted by ``top``, then ``rest``, and distinct.  Items link when their ``top`` is
    equal and the ``depth`` bits of their ``rest`` differ in at most ``max_bits`` places.
    """
    n = len(top)
    labels = np.arange(n)
    starts = np.flatnonzero(np.r_[True, top[1:] != top[:-1]]) if n else labels
    ends = np.r_[starts[1:], n] if n else labels
    roots = ends - starts > 1
    # A node is a run of items with a common path; a pair of nodes is two runs and the bits spent.
    waiting = [(depth - 1, np.stack([starts, ends, starts, ends, np.zeros_like(starts)])[:, roots])]
    ones: dict[int, np.ndarray] = {}
    while waiting:
        bit, pairs = waiting.pop()
        if pairs.shape[1] > _PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            waiting += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, single], pairs[2, single]
        near = np.bitwise_count(rest[a] ^ rest[b]) <= max_bits
        labels = _joined(labels, a[near], b[near])
        pairs = pairs[:, ~single]
        if bit < 0 or not pairs.shape[1]:
            continue
        if bit not in ones:
            ones[bit] = np.r_[0, np.cumsum((rest >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)]
        a0, a1, b0, b1, spent = pairs
        a_mid = a1 - (ones[bit][a1] - ones[bit][a0])
        b_mid = b1 - (ones[bit][b1] - ones[bit][b0])
        below = np.concatenate([
            np.stack([a0, a_mid, b0, b_mid, spent]),
            np.stack([a_mid, a1, b_mid, b1, spent]),
            np.stack([a0, a_mid, b_mid, b1, spent + 1]),
            # A node paired with itself would meet the same two children twice.
            np.stack([a_mid, a1, b0, b_mid, spent + 1])[:, a0 != b0],
        ], axis=1)
        alone = (below[0] == below[2]) & (below[1] - below[0] <= 1)
        keep = (below[1] > below[0]) & (below[3] > below[2]) & (below[4] <= max_bits) & ~alone
        waiting.append((bit - 1, below[:, keep]))
    return labels


def _dealt(items: DataFrame, depth: int, max_bits: int) -> tuple[DataFrame, int]:
    """Deals groups of items out to smaller ones; returns these and the depth that is left of ``rest``.

    An item is trie, top, rest, id.  Two that differ in ``max_bits`` of the ``depth`` bits of ``rest`` still
    agree on the other blocks of four, whichever these are: each choice of them moves to the top of a new trie.
    """
    shared, width = 4 - max_bits, depth // 4
    blocks = [F.shiftrightunsigned("rest", width * k).bitwiseAND(F.lit((1 << width) - 1)) for k in range(4)]

    def packed(value: F.Column, chosen: tuple[int, ...]) -> F.Column:
        for k in chosen:
            value = F.shiftleft(value, width).bitwiseOR(blocks[k])
        return value

    choices = list(combinations(range(4), shared))
    tries = [
        F.struct((F.col("trie") * len(choices) + n).alias("trie"), packed(F.col("top"), top).alias("top"),
                 packed(F.lit(0).cast("bigint"), tuple(k for k in range(4) if k not in top)).alias("rest"), "id")
        for n, top in enumerate(choices)
    ]
    return items.select(F.explode(F.array(*tries)).alias("t")).select("t.*"), depth - shared * width


def _walked(items: DataFrame, depth: int, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between the items of each group, found by tasks that hold whole groups."""

    def walk(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in rows if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        trie, top, rest, ids = (table.column(c).to_numpy() for c in table.column_names)
        order = np.lexsort((rest.view("u8"), top, trie))
        group = np.cumsum(np.r_[0, (np.diff(trie[order]) != 0) | (np.diff(top[order]) != 0)])
        first = trie_links(group, rest[order].view("u8"), depth, max_bits)
        linked = first != np.arange(len(first))
        yield pa.record_batch([pa.array(ids[order][linked]), pa.array(ids[order][first[linked]])], ["a", "b"])

    return items.select("trie", "top", "rest", "id").repartition("trie", "top").mapInArrow(walk, "a bigint, b bigint")


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` between the ids of distinct fingerprints (``doc_id``, ``bits``).

    The links connect all that lie within ``max_bits`` of each other, if not always directly.  Groups of
    more than ``crowd`` fingerprints are dealt out once more before tasks take them, which loses no link.
    """
    if max_bits > 3:
        raise ValueError("fingerprints can be linked at three differing bits or fewer")
    zero = F.lit(0).cast("bigint")
    groups, depth = _dealt(prints.select(zero.alias("trie"), zero.alias("top"), F.col("bits").alias("rest"),
                                         F.col("doc_id").alias("id")), 64, max_bits)
    group = ["trie", "top"]
    crowded = written(groups.groupBy(group).count().filter(F.col("count") > crowd).select(group), "crowded")
    finer, finer_depth = _dealt(groups.join(crowded, group, "left_semi"), depth, max_bits)
    return _walked(groups.join(crowded, group, "left_anti"), depth, max_bits).unionByName(
        _walked(finer, finer_depth, max_bits))


def simhash_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest id that can be reached over links of ``max_bits`` or fewer
    differing bits.  Null and blank texts have the fingerprint zero and link like any other.  Rows
    without an id link to nothing unless another row has their very fingerprint.  Rows that repeat an
    id are fingerprinted each on their own.
    """
    prints = written(fingerprints(docs, doc_id, text, shingle_words), "fingerprints")
    distinct = written(prints.groupBy("bits").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct.filter("doc_id IS NOT NULL"), max_bits))
    classes = (distinct.join(roots, F.col("doc_id") == F.col("node"), "left")
               .select("bits", F.coalesce("root", "doc_id").alias("component_id")))
    return prints.join(classes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
