"""Hierarchical packing of documents into training sequences of several lengths.

Context sizes are powers of two up to the longest.  A document's full windows of the longest size
stand for themselves.  What is left of it is routed to the smallest context size that holds it.  Each
size is packed from its longest rest down, and the gap in a sequence goes to the longest rest of the
same or a smaller size that fits, or else to a piece cut from one.  Thus every sequence is full.  The
few tokens left when a task ends go to ever smaller full sequences, so nothing is padded at all.

Sequences of one size are dealt to step groups of about the same number of sequences and attention
cost, the largest cost first to the lightest group.

Tasks pack their own rows, in pools of a bounded number of tokens, so packing shuffles nothing.
"""

from __future__ import annotations

import heapq
import zlib
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.token_ids import ID_TYPE, encoder

LONGEST = 4096
SHORTEST = 512
END_ID = 2
STEP_TOKENS = 32 * LONGEST
POOL_TOKENS = 1 << 21

_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
    ("context", pa.int32()), ("step_group", pa.int64()),
])
PACKED = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, context int, step_group bigint")


class Piece(NamedTuple):
    """``length`` tokens of document ``doc`` (its place in the pool) from ``start`` on."""

    length: int
    doc: int
    start: int


def _context(length: int, shortest: int) -> int:
    return max(shortest, 1 << (length - 1).bit_length())


def pack(lengths: list[int], longest: int = LONGEST, shortest: int = SHORTEST) -> list[list[Piece]]:
    """Full sequences that hold each token of documents of these ``lengths`` exactly once."""
    full, rests = [], []
    for doc, length in enumerate(lengths):
        whole = length - length % longest
        full += [[Piece(longest, doc, start)] for start in range(0, whole, longest)]
        if length > whole:
            rests.append(Piece(length - whole, doc, whole))
    rests.sort()
    tokens = sum(piece.length for piece in rests)
    while rests:
        size = _context(rests[-1].length, shortest)
        while size > tokens:
            size //= 2
        sequence, gap = [], size
        while gap:
            # The longest rest that fits, or else a piece of the shortest that doesn't.
            at = bisect_right(rests, gap, key=lambda piece: piece.length)
            piece = rests.pop(at - 1 if at else 0)
            if piece.length > gap:
                insort(rests, Piece(piece.length - gap, piece.doc, piece.start + gap))
                piece = Piece(gap, piece.doc, piece.start)
            sequence.append(piece)
            gap -= piece.length
        tokens -= size
        full.append(sequence)
    return full


def step_groups(sequences: list[list[Piece]], step_tokens: int = STEP_TOKENS) -> list[int]:
    """For each sequence the number of its step group; a group has one context size."""
    sizes = defaultdict(list)
    for n, sequence in enumerate(sequences):
        sizes[sum(piece.length for piece in sequence)].append((-sum(p.length ** 2 for p in sequence), n))
    groups, first = [0] * len(sequences), 0
    for size, members in sorted(sizes.items()):
        room = max(1, step_tokens // size)
        count = -(-len(members) // room)
        lightest = [(0, first + k, 0) for k in range(count)]
        for cost, n in sorted(members):
            load, group, held = heapq.heappop(lightest)
            groups[n] = group
            if held + 1 < room:
                heapq.heappush(lightest, (load - cost, group, held + 1))
        first += count
    return groups


def packed_sequences(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
                     end_id: int = END_ID, longest: int = LONGEST, shortest: int = SHORTEST) -> DataFrame:
    """One row per piece of a document: where it starts in the document and in its sequence.

    A document is the ids of its whole text, then ``end_id``; null counts as an empty text.  Ids need
    not be unique, or there at all: every row is packed as a document of its own.  ``ids_crc32`` is
    the checksum of the piece's ids, ``doc_tokens`` the length of its document, ``context`` the length
    of its sequence.  No sequence holds padding.
    """
    end = np.array([end_id], ID_TYPE).tobytes()
    width = ID_TYPE.itemsize

    def rows(pool: list[tuple[int | None, bytes]], first_sequence: int, first_group: int) -> tuple[pa.RecordBatch, int, int]:
        sequences = pack([len(ids) // width for _, ids in pool], longest, shortest)
        groups = step_groups(sequences)
        out = []
        for n, sequence in enumerate(sequences):
            offset, context = 0, sum(piece.length for piece in sequence)
            for length, doc, start in sequence:
                key, ids = pool[doc]
                checksum = zlib.crc32(memoryview(ids)[start * width:(start + length) * width])
                out.append((key, start, length, checksum, len(ids) // width, first_sequence + n, offset,
                            context, first_group + groups[n]))
                offset += length
        batch = pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*out), _SCHEMA)], schema=_SCHEMA)
        return batch, first_sequence + len(sequences), first_group + max(groups) + 1

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        sequence = group = TaskContext.get().partitionId() << 36
        pool, tokens = [], 0
        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(value.as_py()) + end
                pool.append((key, ids))
                tokens += len(ids) // width
                if tokens >= POOL_TOKENS:
                    packed, sequence, group = rows(pool, sequence, group)
                    yield packed
                    pool, tokens = [], 0
        if pool:
            yield rows(pool, sequence, group)[0]

    ids = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return ids.mapInArrow(pack_partition, PACKED)
