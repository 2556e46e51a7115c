"""A compressed store of token ids in document order, coded with a range asymmetric numeral system.

The store is a Parquet table, one row per segment.  A segment holds whole documents in ascending id
order, and one static frequency table of all its tokens.  The table is shared by the segment's blocks,
which are coded independently, in lanes side by side: token n belongs to lane n mod LANES, and a lane is
one coder state.  Per block the row keeps a checkpoint (the states to start from and where the block's
words begin) and a checksum of its ids, so any block can be decoded and verified by itself.

Rows of a store:

===========  =====================================================================================
part         number of the range of ids that one task wrote; parts are in ascending order
segment      number of the segment in its part
first_token  tokens of the part before this segment
doc_ids      the documents, in ascending order (null ids first)
lengths      tokens of each document
symbols      the distinct ids, ascending, and ``counts`` their shares of 2^SCALE_BITS
words        32-bit words of all blocks, read forwards
blocks       per block: tokens, first_word, states (LANES unsigned 64-bit), crc32
===========  =====================================================================================
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.token_ids import ID_TYPE, encoder

END_ID = 2
LANES = 1024
SCALE_BITS = 16
BLOCK_TOKENS = 1 << 18
SEGMENT_TOKENS = 1 << 21

# A state lies between 2^31 and 2^63; one word of 32 bits takes it back there from either side.
_LOW, _WORD = np.uint64(1 << 31), np.uint64(32)
_BLOCK = pa.struct([("tokens", pa.int32()), ("first_word", pa.int32()), ("states", pa.binary()), ("crc32", pa.int64())])
_SEGMENT = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("first_token", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int32())), ("symbols", pa.binary()), ("counts", pa.binary()), ("words", pa.binary()),
    ("blocks", pa.list_(_BLOCK)),
])
STORED = ("part int, segment int, first_token bigint, doc_ids array<bigint>, lengths array<int>, symbols binary, "
          "counts binary, words binary, blocks array<struct<tokens:int,first_word:int,states:binary,crc32:bigint>>")


def shares(counts: np.ndarray, scale_bits: int) -> np.ndarray:
    """Counts scaled to a sum of 2^scale_bits, none below 1."""
    total = 1 << scale_bits
    scaled = np.maximum(1, counts * total // counts.sum())
    excess = int(scaled.sum()) - total
    for n in np.argsort(-scaled, kind="stable") if excess > 0 else ():
        taken = min(excess, int(scaled[n]) // 2)
        scaled[n] -= taken
        excess -= taken
        if not excess:
            break
    if excess < 0:
        scaled[np.argmax(scaled)] -= excess
    return scaled


def scale_for(symbols: int) -> int:
    """Bits that leave room for fine shares of this many symbols."""
    return max(SCALE_BITS, int(symbols).bit_length() + 2)


def encode_block(slots: np.ndarray, share: np.ndarray, start: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes symbol numbers; returns the states to decode from and the words in decoding order."""
    state = np.full(LANES, _LOW, np.uint64)
    f, s = share.astype(np.uint64), start.astype(np.uint64)
    out = []
    rows = -(-len(slots) // LANES)
    for row in range(rows - 1, -1, -1):
        now = slots[row * LANES:(row + 1) * LANES]
        x, freq = state[:len(now)], f[now]
        full = x >= freq << np.uint64(63 - bits)
        out.append(x[full].astype("<u4"))
        x = np.where(full, x >> _WORD, x)
        whole = x // freq
        state[:len(now)] = (whole << np.uint64(bits)) + (x - whole * freq) + s[now]
    return state, np.concatenate(out[::-1]) if out else np.zeros(0, "<u4")


def decode_block(count: int, state: np.ndarray, words: np.ndarray, share: np.ndarray, start: np.ndarray,
                 of_share: np.ndarray, bits: int) -> np.ndarray:
    """The symbol numbers of a block; ``of_share`` maps each part of the scale to its symbol."""
    state, at = state.copy(), 0
    f, s, mask = share.astype(np.uint64), start.astype(np.uint64), np.uint64((1 << bits) - 1)
    out = np.empty(count, np.int32)
    for first in range(0, count, LANES):
        x = state[:min(LANES, count - first)]
        low = x & mask
        now = of_share[low]
        out[first:first + len(x)] = now
        x = f[now] * (x >> np.uint64(bits)) + low - s[now]
        short = np.flatnonzero(x < _LOW)
        x[short] = (x[short] << _WORD) | words[at:at + len(short)]
        at += len(short)
        state[:len(x)] = x
    return out


def encode_segment(ids: np.ndarray) -> dict:
    """The symbols, counts, words and blocks of a segment's ids."""
    # Ids are small numbers, so counting them takes no sort.
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    slots = (np.cumsum(counts > 0) - 1)[ids]
    bits = scale_for(len(symbols))
    share = shares(counts[symbols], bits)
    start = np.cumsum(share) - share
    words, blocks, first = [], [], 0
    for at in range(0, len(ids), BLOCK_TOKENS):
        part = slots[at:at + BLOCK_TOKENS]
        states, coded = encode_block(part, share, start, bits)
        blocks.append({"tokens": len(part), "first_word": first, "states": states.astype("<u8").tobytes(),
                       "crc32": zlib.crc32(ids[at:at + BLOCK_TOKENS].tobytes())})
        words.append(coded)
        first += len(coded)
    return {"symbols": symbols.astype(ID_TYPE).tobytes(), "counts": share.astype("<u4").tobytes(),
            "words": np.concatenate(words).tobytes(), "blocks": blocks}


def decode_segment(row: dict) -> np.ndarray:
    """The ids of a stored segment; raises ValueError if a block fails its checksum."""
    symbols, share = np.frombuffer(row["symbols"], ID_TYPE), np.frombuffer(row["counts"], "<u4").astype(np.int64)
    start, bits = np.cumsum(share) - share, scale_for(len(symbols))
    of_share, words, ids = np.repeat(np.arange(len(share), dtype=np.int32), share), np.frombuffer(row["words"], "<u4"), []
    for block in row["blocks"]:
        slots = decode_block(block["tokens"], np.frombuffer(block["states"], "<u8"), words[block["first_word"]:],
                             share, start, of_share, bits)
        ids.append(symbols[slots])
        if zlib.crc32(ids[-1].tobytes()) != block["crc32"]:
            raise ValueError(f"block damaged in segment {row['segment']} of part {row['part']}")
    return np.concatenate(ids)


def write_tokens(docs: DataFrame, path: str, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
                 end_id: int = END_ID) -> None:
    """Writes the ids of every whole text, each followed by ``end_id``, in ascending order of ids.

    Null counts as an empty text.  Rows with a null id come first; rows that repeat an id are all kept.
    """
    end = np.array([end_id], ID_TYPE).tobytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        part, segment, written = TaskContext.get().partitionId(), 0, 0
        keys, texts, held = [], [], 0

        def row() -> pa.RecordBatch:
            stored = {"part": part, "segment": segment, "first_token": written, "doc_ids": keys,
                      "lengths": [len(ids) // ID_TYPE.itemsize for ids in texts]}
            return pa.RecordBatch.from_pylist([stored | encode_segment(np.frombuffer(b"".join(texts), ID_TYPE))], _SEGMENT)

        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(value.as_py()) + end
                keys.append(key)
                texts.append(ids)
                held += len(ids) // ID_TYPE.itemsize
                if held >= SEGMENT_TOKENS:
                    yield row()
                    segment, written, keys, texts, held = segment + 1, written + held, [], [], 0
        if texts:
            yield row()

    (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(rows, STORED).write.parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a store: doc_id, start, n_tokens, ids (little-endian unsigned 32-bit), ids_crc32.

    ``start`` is the number of tokens of all documents before it.  Columns that aren't used cost nothing
    but their decoding.
    """
    store = spark.read.schema(STORED).parquet(path)
    parts = (store.select("part", F.expr("first_token + aggregate(lengths, 0L, (a, b) -> a + b)").alias("tokens"))
             .groupBy("part").agg(F.max("tokens").alias("tokens")))
    # One row per part: as many as the store has files.
    before = parts.selectExpr("part", "sum(tokens) OVER (ORDER BY part) - tokens AS before")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                stored = batch.slice(n, 1).to_pylist()[0]
                ids, ends = decode_segment(stored).tobytes(), np.cumsum(stored["lengths"])
                starts = ends - stored["lengths"]
                texts = [ids[a * ID_TYPE.itemsize:b * ID_TYPE.itemsize] for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.record_batch([
                    pa.array([stored["part"]] * len(texts), pa.int32()), pa.array(stored["doc_ids"], pa.int64()),
                    pa.array(starts + stored["first_token"], pa.int64()), pa.array(stored["lengths"], pa.int64()),
                    pa.array(texts, pa.binary()), pa.array([zlib.crc32(t) for t in texts], pa.int64()),
                ], ["part", "doc_id", "start", "n_tokens", "ids", "ids_crc32"])

    documents = store.mapInArrow(rows, "part int, doc_id bigint, start bigint, n_tokens bigint, ids binary, ids_crc32 bigint")
    return documents.join(before, "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids", "ids_crc32")
