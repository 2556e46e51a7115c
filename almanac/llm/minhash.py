"""Near duplicates by HyperMinHash sketches of word shingles.

Every distinct set of shingles has a sketch of many registers.  A register holds the least value of its own
hash function over the set, cut down to the number of leading zeros and a few bits after them: two bytes
instead of eight.  Sets with the same registers in a band, a few in a row, share a bucket.  Two sets that are 80%
alike miss each other in all bands with a chance below 10^-8.

Inside a bucket, every set is first compared with a single one, so a bucket brings as many pairs as sets.  A pair's
similarity is estimated from its registers, corrected for those that agree by chance, and pairs that may be similar
enough are confirmed on the full sets.  Most buckets then hold only sets that are already connected.  In the others,
sets of different components are compared with each other, and only links that connect two of them leave the task.
Crowded buckets are dealt out to cells first, in which every set still meets all those of other components, so that no
task holds a large one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almanac.llm.components import connected_components
from almanac.llm.tables import written

SHINGLE_WORDS = 2
MIN_PERCENT = 80
BANDS = 48
BAND_REGISTERS = 5
MANTISSA_BITS = 10

# Sets that a bucket may hold when its members are compared with each other in one task.
CROWD = 1 << 12

_REGISTERS = BANDS * BAND_REGISTERS
# Standard errors by which an estimate may fall short of the similarity sought.
_MARGIN = 6
_RANDOM = np.random.default_rng(2)
_FACTORS, _SHIFTS, _BAND_FACTORS = (_RANDOM.integers(0, 1 << 64, _REGISTERS, np.uint64) | np.uint64(1) for _ in range(3))
_FIRST, _SECOND = (np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F))


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes; a shorter text is a single shingle."""
    # Bytes: lower() changes A-Z only and split() parts at ASCII white space only.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.array(list(map(xxhash.xxh64_intdigest, words, repeat(0))), np.uint64)
    width = min(shingle_words, len(words))
    mixed = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k:len(words) - width + k + 1]) * _FIRST
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _SECOND
    return np.unique(mixed)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set: leading zeros of each hash function's least value, and the bits after them."""
    least = np.full(_REGISTERS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 128):
        values = shingles[at:at + 128, None] * _FACTORS
        values += _SHIFTS
        np.minimum(least, values.min(axis=0), out=least)
    # A double keeps 53 bits of a number as an exponent and the bits that follow its first one.
    bits = (least >> np.uint64(11)).astype(np.float64).view(np.int64) >> (52 - MANTISSA_BITS)
    zeros = np.minimum(1075 - (bits >> MANTISSA_BITS), 63)
    return (zeros << MANTISSA_BITS | bits & ((1 << MANTISSA_BITS) - 1)).astype("<u2")


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The Jaccard similarity that registers (in rows) suggest for sets of these sizes."""
    agree = np.count_nonzero(a == b, axis=-1) / _REGISTERS
    # Least values of unlike elements agree if they fall into one cell of the register's scale, whose cells
    # are on average 1 / (2 ln 2) of their value, divided by the number of mantissas.
    total = (size_a + size_b).astype(float)
    chance = size_a * size_b / (total * total) / (2 * np.log(2) * (1 << MANTISSA_BITS))
    return (agree - chance) / (1 - chance)


def _may_link(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    sought = percent / 100
    margin = _MARGIN * np.sqrt(sought * (1 - sought) / _REGISTERS)
    sizes = 100 * np.minimum(size_a, size_b) >= percent * np.maximum(size_a, size_b)
    return sizes & (estimated_similarity(a, b, size_a, size_b) >= sought - margin)


def sketches(named: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``node`` of each row, its number of shingles, a digest of them, and their registers."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            sizes, digests, registers = [], [], []
            for value in batch.column(2):
                shingles = shingle_set(value.as_py(), shingle_words)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh128_digest(shingles.tobytes()))
                registers.append(sketch(shingles).tobytes())
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                   pa.array(registers, pa.binary())], ["doc_id", "node", "n_shingles", "digest", "registers"])

    return named.select("doc_id", "node", "text").mapInArrow(
        batches, "doc_id bigint, node bigint, n_shingles bigint, digest binary, registers binary")


def _rows(column: pa.Array) -> np.ndarray:
    """Binary values of registers as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, _REGISTERS)


def _buckets(registers: np.ndarray) -> np.ndarray:
    """The bucket of every band (in columns) for the registers of some sets (in rows)."""
    bands = registers.reshape(-1, BANDS, BAND_REGISTERS) * _BAND_FACTORS.reshape(BANDS, BAND_REGISTERS)
    return bands.sum(axis=2, dtype=np.uint64).view(np.int64)


def _banded(sets: DataFrame) -> DataFrame:
    """``node``, ``bucket``: a row for each band of every set."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            buckets = _buckets(_rows(batch.column(1))).ravel()
            yield pa.record_batch([pa.array(np.repeat(batch.column(0).to_numpy(), BANDS)), pa.array(buckets)], ["node", "bucket"])

    return sets.select("node", "registers").mapInArrow(batches, "node bigint, bucket bigint")


def _full_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """``node`` and all its ``shingles``."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                full = [shingle_set(value.as_py(), shingle_words) for value in part.column(1)]
                ends = pa.array(np.cumsum([0, *map(len, full)]), pa.int32())
                yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(full).view(np.int64)))],
                                      ["node", "shingles"])

    return texts.select("node", "text").mapInArrow(batches, "node bigint, shingles array<bigint>")


def _only(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``rows`` that have one of the ``keys``, a column of the same name.

    The keys are written first.  Spark then knows how many there are, and moves the wide rows only if the keys are too
    many to be sent to every task.
    """
    return rows.join(written(keys.distinct(), "keys"), keys.columns[0], "left_semi")


def _members(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node"))


def _first_pairs(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of each set and the first one of its bucket that may be similar enough."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            near = _may_link(_rows(batch.column(2)), _rows(batch.column(4)), batch.column(3).to_numpy(),
                             batch.column(5).to_numpy(), percent)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(near))

    first = buckets.groupBy("bucket").agg(F.min("node").alias("b"))
    pairs = written(buckets.join(first, "bucket").filter("node <> b").select(F.col("node").alias("a"), "b").distinct(), "pairs")
    known = written(_only(sets.select("node", "n_shingles", "registers"), _members(pairs)), "registers")
    for side in "ab":
        pairs = pairs.join(known.select(F.col("node").alias(side), F.col("registers").alias(f"registers_{side}"),
                                       F.col("n_shingles").alias(f"size_{side}")), side)
    return pairs.select("a", "b", "registers_a", "size_a", "registers_b", "size_b").mapInArrow(batches, "a bigint, b bigint")


def _by_cell(rows: DataFrame, work: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """Applies ``work`` to all rows of each cell, one cell at a time; ``cell`` is the first column."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        current = None
        for batch in batches:
            cell = batch.column(0).to_numpy()
            cuts = np.r_[0, np.flatnonzero(np.diff(cell)) + 1, len(cell)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                if held and current != cell[start]:
                    yield from work(pa.Table.from_batches(held))
                    held = []
                current = cell[start]
                held.append(batch.slice(start, end - start))
        if held:
            yield from work(pa.Table.from_batches(held))

    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(walk, schema)


def _cells(placed: DataFrame, crowd: int) -> DataFrame:
    """``placed`` (bucket, node, root) with a ``cell``: buckets of several components, none with many more rows than ``crowd``.

    The largest component of a bucket is its bulk, whose members needn't meet each other.  In a crowded bucket, all sets
    are dealt out to columns and those beside the bulk to rows as well.  A cell holds the sets of one row and one column.
    """
    parts = placed.groupBy("bucket", "root").agg(F.count("*").alias("members"))
    mixed = parts.groupBy("bucket").agg(F.sum("members").alias("members"), F.max("members").alias("most"),
                                        F.max_by("root", F.struct("members", "root")).alias("bulk")).filter("members > most")
    side = max(1, crowd // 2)
    many = F.col("members") > crowd
    mixed = written(mixed.select("bucket", "bulk", F.when(many, F.ceil(F.col("members") / side)).otherwise(1).alias("columns"),
                                 F.when(many, F.ceil((F.col("members") - F.col("most")) / side)).otherwise(1).alias("rows")),
                    "mixed-buckets")
    dealt = placed.join(mixed, "bucket").select("*", F.xxhash64("node").alias("lot"))
    column = dealt.select("*", F.pmod("lot", "columns").alias("column"), F.explode(F.expr("sequence(0, rows - 1)")).alias("row"))
    row = (dealt.filter("columns > 1 AND root <> bulk")
           .select("*", F.explode(F.expr("sequence(0, columns - 1)")).alias("column"), F.pmod("lot", "rows").alias("row"))
           .filter("column <> pmod(lot, columns)"))
    cell = F.when(F.col("columns") > 1, F.xxhash64("bucket", "column", "row")).otherwise(F.col("bucket"))
    return column.unionByName(row).select(cell.alias("cell"), "bucket", "node", "root")


def _pairs_across(bucket: int, root: np.ndarray, size: np.ndarray, registers: np.ndarray,
                  percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For members of a bucket, those of other components that may be similar enough; each pair comes up once.

    A pair with several bands in common is left to the first of its buckets.
    """
    buckets = _buckets(registers)
    roots, members = np.unique(root, return_counts=True)
    # The members of the largest component needn't meet each other, so they come last.
    order = np.argsort(root == roots[members.argmax()], kind="stable")
    root, size, registers, buckets = root[order], size[order], registers[order], buckets[order]
    for n in range(len(root) - members.max()):
        near = _may_link(registers[n], registers[n + 1:], size[n], size[n + 1:], percent)
        rest = n + 1 + np.flatnonzero(near & (root[n + 1:] != root[n]))
        rest = rest[buckets[n, (buckets[rest] == buckets[n]).argmax(axis=1)] == bucket]
        if len(rest):
            yield order[n], order[rest]


def _other_links(placed: DataFrame, sets: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between different components, confirmed on full sets where the cells are.

    ``placed`` has cell, bucket, node and root, its component.  A cell brings fewer links than it has members, however
    many pairs are compared.
    """

    def suspects(held: pa.Table) -> Iterator[pa.RecordBatch]:
        root, size = (held.column(n).to_numpy() for n in (3, 4))
        found = np.zeros(len(root), bool)
        for one, rest in _pairs_across(held.column(1)[0].as_py(), root, size, _rows(held.column(5)), percent):
            found[one] = found[rest] = True
        yield from held.filter(pa.array(found)).to_batches()

    def links(held: pa.Table) -> Iterator[pa.RecordBatch]:
        node, root, size = (held.column(n).to_numpy() for n in (2, 3, 4))
        full: dict[int, np.ndarray] = {}
        marks = np.zeros(1 << 20, bool)
        component, found = root.copy(), []

        def shingles(n: int) -> np.ndarray:
            if n not in full:
                full[n] = shingle_set(held.column(6)[n].as_py(), shingle_words)
            return full[n]

        def places(n: int) -> np.ndarray:
            return shingles(n) & np.uint64(len(marks) - 1)

        def enough(shared: np.ndarray | int, one: int, other: np.ndarray | int) -> np.ndarray | bool:
            return 100 * shared >= percent * (size[one] + size[other] - shared)

        for one, rest in _pairs_across(held.column(1)[0].as_py(), root, size, _rows(held.column(5)), percent):
            rest = rest[component[rest] != component[one]]
            # Shingles may share a mark, so marks count too many at most; few pairs are left to be compared in full.
            marks[places(one)] = True
            most = np.array([np.count_nonzero(marks[places(n)]) for n in rest], np.int64)
            marks[places(one)] = False
            for other in rest[enough(most, one, rest)]:
                if component[one] != component[other] and enough(
                        len(np.intersect1d(shingles(one), shingles(other), assume_unique=True)), one, other):
                    found.append((node[one], node[other]))
                    component[component == component[other]] = component[one]
        if found:
            yield pa.record_batch(list(map(pa.array, zip(*found))), ["a", "b"])

    columns = ["cell", "bucket", "node", "root", "n_shingles", "registers"]
    placed = written(placed, "placed")
    registers = _only(sets.select("node", "n_shingles", "registers"), placed.select("node"))
    known = placed.join(written(registers, "registers"), "node").select(columns)
    suspected = written(_by_cell(known, suspects, known.schema), "suspects")
    with_texts = suspected.join(_texts_of(texts, suspected.select("node")), "node").select(*columns, "text")
    return _by_cell(with_texts, links, "a bigint, b bigint")


def _texts_of(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and ``text`` for the ``nodes`` given, each once."""
    return _only(texts, nodes).dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The ``pairs`` whose full sets are similar enough.  Only the texts of these pairs are cut up again."""
    pairs = written(pairs, "pairs")
    full = written(_full_sets(_texts_of(texts, _members(pairs)), shingle_words), "full-sets")
    for side in "ab":
        pairs = pairs.join(full.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    shared = pairs.select("a", "b", (F.size("set_a") + F.size("set_b")).cast("bigint").alias("both"),
                          F.size(F.array_intersect("set_a", "set_b")).cast("bigint").alias("shared"))
    return shared.filter(F.col("shared") * 100 >= (F.col("both") - F.col("shared")) * percent).select("a", "b")


def similar_sets(sets: DataFrame, texts: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT,
                 crowd: int = CROWD) -> DataFrame:
    """``node``, ``root`` for every set that is connected to one with a smaller node.

    ``sets`` has node, n_shingles and registers, and holds each set once; ``texts`` has node and text.
    """

    spread = _banded(sets)
    several = spread.groupBy("bucket").count().filter("count > 1").select("bucket")
    buckets = written(_only(spread, several), "buckets")
    links = written(_confirmed(_first_pairs(buckets, sets, percent), texts, shingle_words, percent), "similar")
    placed = (buckets.join(connected_components(links), "node", "left")
              .select("bucket", "node", F.coalesce("root", "node").alias("root")))
    others = written(_other_links(_cells(placed, crowd), sets, texts, shingle_words, percent), "similar")
    return connected_components(links.unionByName(others))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                    percent: int = MIN_PERCENT, crowd: int = CROWD) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id, kept.

    Documents link when their sets of shingles have ``percent`` of their union in common; ``component_id`` is
    the smallest id that can be reached.  Texts without words, null ones included, link to nothing.  Rows without an
    id have the component of their likes, or null.  Rows that repeat an id are compared each on their own.
    """
    named = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    # A row is known by its content, so that its text can be found again without being carried along.
    named = named.withColumn("node", F.xxhash64("doc_id", "text"))
    rows = written(sketches(named, shingle_words), "sketches")
    sets = written(rows.filter("n_shingles > 0").groupBy("digest")
                   .agg(F.min(F.struct("node", "n_shingles", "registers")).alias("one"), F.min("doc_id").alias("first_id"))
                   .select("digest", "first_id", "one.*"), "distinct-sets")
    roots = written(similar_sets(sets, named.select("node", "text"), shingle_words, percent, crowd), "roots")
    placed = sets.join(roots, "node", "left").select("digest", "first_id", F.coalesce("root", "node").alias("root"))
    least = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = placed.join(least, "root").select("digest", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (rows.select("doc_id", "n_shingles", "digest").join(components, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")))
