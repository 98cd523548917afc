"""Token counts of whole texts, without the tokens.

The tokenizers counted for here drop white space, so no token spans it: a text
can be cut at any space and the counts of the parts add up. Texts are cut
there, gathered into batches of about equal size, and each different part of a
batch is encoded once. Only the lengths leave the task.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchday.llm.common import by_bytes

BATCH_CHARS = 1 << 20
ENCODED_AT_ONCE = 16_384
REMEMBERED_PARTS = 400_000


class PartCounter:
    """Counts tokens text by text, remembering the counts of recent parts."""

    def __init__(self, definition: bytes):
        # a task has one core, so the library's own threads would only compete with other tasks
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        totals = [0] * len(texts)
        owners, pieces = [], []
        for i, text in enumerate(texts):
            for piece in _pieces(text):
                owners.append(i)
                pieces.append(piece)
        at = 0
        for run in by_bytes(pieces, BATCH_CHARS):
            parts = [piece.replace("\n", " ").split(" ") for piece in run]
            self._learn(set().union(*parts))
            for owner, own in zip(owners[at:], parts):
                totals[owner] += sum(map(self._known.__getitem__, own))
            at += len(run)
        return totals

    def _learn(self, parts: set[str]) -> None:
        if len(self._known) > REMEMBERED_PARTS:
            self._known = {}
        new = list(parts - self._known.keys())
        for i in range(0, len(new), ENCODED_AT_ONCE):
            some = new[i : i + ENCODED_AT_ONCE]
            encoded = self._tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self._known.update(zip(some, map(len, encoded)))


def _pieces(text: str) -> Iterator[str]:
    """The text in pieces of about the batch size, cut at spaces; a longer run without a space stays whole."""
    start = 0
    while len(text) - start > BATCH_CHARS:
        cut = text.find(" ", start + BATCH_CHARS)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


@functools.lru_cache(maxsize=2)
def _counter(definition: bytes) -> PartCounter:
    return PartCounter(definition)


def token_counter(spark: SparkSession, definition_file: str) -> Callable[[Column], Column]:
    """A column function that counts the tokens of a text under a tokenizer definition (``.json``).

    The definition is read once, where the session runs, and broadcast: its
    size is that of a vocabulary. No tokens are added at the ends, nothing is
    cut off, and a missing text counts as empty (0).
    """
    with open(definition_file, "rb") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def count(texts: pa.Array) -> pa.Array:
        return pa.array(_counter(definition.value).count([text or "" for text in texts.to_pylist()]), pa.int64())

    return F.arrow_udf(count, "bigint")
