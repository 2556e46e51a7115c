"""Token counts of whole texts under a sentencepiece BPE vocabulary.

The vocabulary is examined once: when no piece holds a space after another character, or a line break,
merges never reach over the start of a run of spaces or over a line break.  A text's count is then the sum
over its segments: a word with the spaces before it, or a line break.  Vocabulary strings that the library
encodes by themselves as one token form a table of proven single tokens; segments found there count as
one directly.  Only the others are merged, by the library, and the counts of recurring ones remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

LIMIT = 4096
REMEMBERED = 600_000

_SPACE = "▁"  # stands for a space in pieces
_SEGMENT = re.compile(r" *[^ \n]+|\n| +")


class SegmentCounter(dict):
    """Maps a segment to its number of tokens."""

    def __init__(self, vocabulary: str) -> None:
        super().__init__()
        self.library = SentencePieceProcessor(model_file=vocabulary)
        pieces = [self.library.id_to_piece(n) for n in range(self.library.get_piece_size())]
        self.splits = not any(_SPACE in p.lstrip(_SPACE) or "\n" in p for p in pieces)
        texts = [p.replace(_SPACE, " ") for p in pieces if len(p) > 1 or p != _SPACE]
        segments = [t for t in texts if _SEGMENT.fullmatch(t)]
        self.update((t, 1) for t, n in zip(segments, self.merged(segments)) if n == 1)
        self.room = len(self) + REMEMBERED

    def merged(self, segments: list[str]) -> list[int]:
        # The library puts a space before a text.  A line break after it keeps that space, and itself,
        # out of the segment's merges; they are two tokens, which are taken off again.
        return [len(ids) - self.before for ids in self.library.encode(["\n" + s for s in segments], num_threads=1)]

    @property
    def before(self) -> int:
        if not hasattr(self, "_before"):
            self._before = len(self.library.encode("\n"))
        return self._before

    def __missing__(self, segment: str) -> int:
        # One text by itself: for a list the library would start threads, which costs more than the merges.
        count = len(self.library.encode("\n" + segment)) - self.before
        if len(self) < self.room:
            self[segment] = count
        return count

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.splits or _SPACE in text or "\0" in text:
            return len(self.library.encode(text))
        return sum(map(self.__getitem__, _SEGMENT.findall(" " + text)))


@lru_cache(maxsize=2)
def counter(vocabulary: str) -> SegmentCounter:
    """One counter for each vocabulary and Python worker, which keeps its memory between tasks."""
    return SegmentCounter(vocabulary)


def token_counts(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
                 limit: int = LIMIT) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit`` tokens).

    Counts are the library's for the whole text, without begin or end tokens.  Null counts as empty.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(vocabulary).count
        for batch in rows:
            tokens = [count(value.as_py()) for value in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(tokens, pa.int64()),
                                   pa.array([n > limit for n in tokens], pa.bool_())],
                                  ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    full = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.octet_length(full).cast("bigint").alias("n_bytes"),
                       full.alias("text")).mapInArrow(batches, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")
