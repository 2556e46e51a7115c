"""Packing, counting and storing tokens against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from almanac.llm.packing import pack, packed_sequences, step_groups
from almanac.llm.token_counts import token_counts
from almanac.llm.token_store import decode_segment, encode_segment, read_documents, write_tokens
from almanac.sources.storage import fresh_dir

WORD = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = {3: "Hello, World! It's 2024…", 1: None, 2: "", 7: "  two  spaces \n\n and\tTabs here ", 4: "É́tude naïve Straße ǅ İstanbul",
         5: "a<|endoftext|>b </s> <s> ▁x", 6: "sep\x1carated\x1f words", 9: "日本語 텍스트 😀😀", 8: "long text " * 9000, 10: "\n", 11: " "}


def _ids(text):
    return np.array(Tokenizer.from_file(WORD).encode(text or "", add_special_tokens=False).ids + [2], "<u4")


def test_every_token_lies_in_one_full_sequence():
    rng = random.Random(1)
    for case in range(30):
        lengths = [rng.choice((1, 7, 500, 4096, 9000, rng.randrange(1, 3000))) for _ in range(rng.randrange(40))]
        sequences = pack(lengths)
        assert all(sum(p.length for p in s).bit_count() == 1 and sum(p.length for p in s) <= 4096 for s in sequences)
        held = Counter((p.doc, n) for s in sequences for p in s for n in range(p.start, p.start + p.length))
        assert held == Counter((doc, n) for doc, length in enumerate(lengths) for n in range(length))
        assert len(step_groups(sequences)) == len(sequences)


def test_packed_documents(documents):
    rows = packed_sequences(documents(TEXTS), WORD).collect()
    for r in rows:
        ids = _ids(TEXTS[r.doc_id])
        assert r.doc_tokens == len(ids)
        assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    assert sum(r.length for r in rows) == sum(len(_ids(t)) for t in TEXTS.values())
    assert packed_sequences(documents(TEXTS).limit(0), WORD).count() == 0


def test_counts_equal_the_library(documents):
    library = SentencePieceProcessor(model_file=PIECE)
    rows = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(documents(TEXTS), PIECE).collect()}
    for key, text in TEXTS.items():
        n = len(library.encode(text or ""))
        assert rows[key] == (len((text or "").encode()), n, n > 4096)


def test_store_returns_what_was_written(spark, documents):
    path = fresh_dir(spark, "tokens")
    write_tokens(documents(TEXTS), path, WORD)
    rows, start = {r.doc_id: r for r in read_documents(spark, path).collect()}, 0
    for key in sorted(TEXTS):
        ids = _ids(TEXTS[key])
        assert (rows[key].start, rows[key].n_tokens, bytes(rows[key].ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)


@pytest.mark.parametrize("size, symbols", [(1, 1), (1025, 3), (300_000, 49_000), (200_000, 1)])
def test_coder_round_trip_and_damage(size, symbols):
    ids = (np.random.default_rng(size).zipf(1.2, size) % symbols).astype("<u4")
    row = encode_segment(ids) | {"part": 0, "segment": 0}
    assert (decode_segment(row) == ids).all()
    # Damaged on purpose: the checksum must notice.
    row["blocks"][0]["crc32"] ^= 1
    with pytest.raises(ValueError):
        decode_segment(row)
