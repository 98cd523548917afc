"""Byte-level BPE encoding and decoding by tree reduction.

A text is encoded in halves, and halves of halves, down to short leaves. Two
neighbouring results are joined by encoding a window around their border anew.
The window grows until it begins and ends where a word is followed by a space:
no token ever spans such a place, whatever stands around it, so the tokens
outside the window are those of the whole text. Decoding joins the bytes of
both halves. The result equals that of encoding the text in one go, while the
work on a very long text stays close to linear.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How the public byte-level vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF_CHARS = 8192
WINDOW_CHARS = 64
REMEMBERED_WORDS = 100_000
REMEMBERED_CHARS = 48

_WORD_END = re.compile(r"(?<=\w) ")
_SPACE_AFTER_SPACE = re.compile(r"\s ")


class _SpacedWords(dict):
    """Token ids of words with the space before them, encoded when first met."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> list[int]:
        ids = self._encode(" " + word)
        if len(word) <= REMEMBERED_CHARS:
            self[word] = ids
        return ids


class TreeCodec:
    """Encodes and decodes single texts with the ranks of one vocabulary."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN, leaf_chars: int = LEAF_CHARS):
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self._encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges, special_tokens={})
        self._words = _SpacedWords(self._encoding.encode_ordinary)
        self._width = np.zeros(max(merges.values()) + 1, dtype=np.int64)
        for token, rank in merges.items():
            self._width[rank] = len(token)
        self._leaf_chars = leaf_chars

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the text, as ``int32``."""
        return np.asarray(self._reduce(text, 0, len(text)), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        if len(ids) <= self._leaf_chars:
            return self._encoding.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _reduce(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self._leaf_chars:
            return self._leaf(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._reduce(text, start, middle), self._reduce(text, middle, end))

    def _leaf(self, text: str) -> list[int]:
        """A space after anything but white space starts a new token, so such words are encoded one by one."""
        if _SPACE_AFTER_SPACE.search(text):
            return self._encoding.encode_ordinary(text)
        if len(self._words) > REMEMBERED_WORDS:
            self._words.clear()
        first, *words = text.split(" ")
        ids = self._encoding.encode_ordinary(first)
        ids.extend(chain.from_iterable(map(self._words.__getitem__, words)))
        return ids

    def _join(self, text: str, start: int, middle: int, end: int, left: list[int], right: list[int]) -> list[int]:
        first = self._settled_before(text, start, middle)
        last = self._settled_after(text, middle, end)
        del left[len(left) - self._tokens_of(left, text[first:middle], backwards=True) :]
        left += self._leaf(text[first:last])
        left += right[self._tokens_of(right, text[middle:last]) :]
        return left

    @staticmethod
    def _settled_before(text: str, start: int, middle: int) -> int:
        reach = WINDOW_CHARS
        while middle - reach > start:
            found = _WORD_END.search(text, middle - reach, middle)
            if found:
                return found.start()
            reach *= 2
        return start

    @staticmethod
    def _settled_after(text: str, middle: int, end: int) -> int:
        reach = WINDOW_CHARS
        while middle + reach < end:
            # one character on, so that the word before the space lies in this half
            found = _WORD_END.search(text, middle + 1, middle + reach)
            if found:
                return found.start()
            reach *= 2
        return end

    def _tokens_of(self, ids: list[int], part: str, backwards: bool = False) -> int:
        """How many ids at the front, or at the back, make up the bytes of ``part``."""
        size = len(part.encode())
        if not size:
            return 0
        near = WINDOW_CHARS
        while True:
            some = ids[: -near - 1 : -1] if backwards else ids[:near]
            reached = np.cumsum(self._width[some])
            if reached[-1] >= size:
                return int(np.searchsorted(reached, size)) + 1
            near *= 4


@functools.lru_cache(maxsize=4)
def _codec(ranks: bytes, pattern: str) -> TreeCodec:
    return TreeCodec(ranks, pattern)


def _int_lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *parts])))


class BytePairs:
    """Column functions for one rank file: ``ids = pairs.encode(text)``, ``bytes = pairs.decode(ids)``.

    The rank file is read once, where the session runs, and broadcast: its size
    is that of a vocabulary and does not depend on the data. A NULL text gives
    NULL ids; an empty text gives an empty list.
    """

    def __init__(self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN):
        with open(rank_file, "rb") as file:
            ranks = spark.sparkContext.broadcast(file.read())

        def encode(texts: pa.Array) -> pa.Array:
            codec = _codec(ranks.value, pattern)
            ids = _int_lists([codec.encode(text.as_py() or "") for text in texts])
            return pc.if_else(texts.is_valid(), ids, None) if texts.null_count else ids

        def decode(lists: pa.Array) -> pa.Array:
            codec = _codec(ranks.value, pattern)
            return pa.array([codec.decode(np.asarray(ids.values)) if ids.is_valid else None for ids in lists], pa.binary())

        def both(texts: pa.Array) -> pa.Array:
            codec = _codec(ranks.value, pattern)
            ids, digests = [], []
            for text in texts:
                ids.append(codec.encode(text.as_py() or ""))
                digests.append(hashlib.sha256(codec.decode(ids[-1])).hexdigest())
            return pa.StructArray.from_arrays([_int_lists(ids), pa.array(digests)], ["ids", "decoded_sha256"])

        # marked so that Spark keeps one evaluation where a query uses the ids twice
        self._encode = F.arrow_udf(encode, "array<int>").asNondeterministic()
        self._decode = F.arrow_udf(decode, "binary")
        self._both = F.arrow_udf(both, "struct<ids: array<int>, decoded_sha256: string>").asNondeterministic()

    def encode(self, text: Column) -> Column:
        """Token ids of each text."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The UTF-8 bytes that each list of ids stands for."""
        return self._decode(ids)

    def round_trip(self, text: Column) -> Column:
        """Token ids of each text and the SHA-256 digest of the bytes decoded from them, without a second way to Python.

        Returns a struct of ids and decoded_sha256; a missing text counts as empty.
        """
        return self._both(text)
