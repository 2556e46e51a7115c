"""Token ids of whole texts under a word-level BPE vocabulary, as the tokenizers library gives them.

The vocabulary's pre-tokenizer never lets a token reach over white space, so the ids of a text are
those of its white-space separated chunks in turn.  Most chunks recur: their ids are remembered, as
bytes, up to a fixed number of chunks for each Python worker.  The library encodes all others.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

ID_TYPE = np.dtype("<u4")
REMEMBERED = 400_000

# Words whose lower-casing and splitting are the same in Python as in the vocabulary's normaliser.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
# White space to Python's split(), but not to the vocabulary.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def default_folder() -> str:
    """The folder of vocabulary files that the environment names."""
    return os.environ["TOKENIZER_DIR"]


class ChunkEncoder(dict):
    """Maps a chunk without white space to the bytes of its ids."""

    def __init__(self, vocabulary: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(vocabulary)
        if "\\s+" not in json.dumps(json.loads(self.tokenizer.to_str())["normalizer"]).replace("\\\\", "\\"):
            raise ValueError(f"{vocabulary} keeps white space in tokens")
        self.to_bytes_alphabet = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.words: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        plain = _PLAIN.fullmatch(chunk)
        ids = self.word(plain[1].lower()) + (self.word(plain[2]) if plain[2] else b"") if plain else self.whole(chunk)
        if len(self) < REMEMBERED:
            self[chunk] = ids
        return ids

    def word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            letters = word if word.isascii() else self.to_bytes_alphabet(word)[0][0]
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(letters)], ID_TYPE).tobytes()
            if len(self.words) < REMEMBERED:
                self.words[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        if any(mark in text for mark in _SEPARATORS):
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> ChunkEncoder:
    """One encoder for each vocabulary and Python worker, which keeps its memory between tasks."""
    return ChunkEncoder(vocabulary)
