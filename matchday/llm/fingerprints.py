"""Document fingerprints from bucket quartiles.

Byte triplets within a sliding window are hashed into 256 buckets. The
fingerprint holds one byte for the length, on a logarithmic scale, and two bits
for each bucket: the quarter of all buckets in which its count lies. Two
fingerprints compare by a bounded difference score, so texts that share most of
their triplets stay close whatever was moved, added or replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 256
#: Places of the three bytes in the window, each with an odd multiplier of its own.
TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 2, 4))
_MULTIPLIERS = ((0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D), (0x27D4EB2F, 0x165667B1, 0xD3A2646D), (0xFD7046C5, 0xB55A4F09, 0x9E3779B9))
_SLICE = 1 << 20
#: Most that a difference in length adds to the score of one pair.
_LENGTH_LIMIT = 32


def _counts(raw: np.ndarray) -> np.ndarray:
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(raw), _SLICE):
        part = raw[start : start + _SLICE + 4].astype(np.uint32)
        for places, factors in zip(TRIPLETS, _MULTIPLIERS):
            size = min(_SLICE, len(part) - places[-1])
            if size > 0:
                mixed = sum(part[at : at + size] * np.uint32(factor) for at, factor in zip(places, factors))
                counts += np.bincount((mixed ^ (mixed >> 15)) * np.uint32(0x2C1B3C6D) >> 24, minlength=BUCKETS)
    return counts


def fingerprint(text: str) -> str:
    """Hexadecimal fingerprint of 65 bytes; equal texts have equal ones, and the empty text all zeros."""
    raw = np.frombuffer(text.encode(), dtype=np.uint8)
    counts = _counts(raw)
    quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = np.searchsorted(quartiles, counts, side="left").astype(np.uint8).reshape(-1, 4)
    packed = codes[:, 0] << 6 | codes[:, 1] << 4 | codes[:, 2] << 2 | codes[:, 3]
    length = min(255, round(12 * np.log1p(len(raw))))
    return bytes([length]).hex() + packed.tobytes().hex()


def likeness(left: str, right: str) -> float:
    """1 for equal fingerprints, down to 0 for the largest possible difference score."""
    a, b = (np.frombuffer(bytes.fromhex(x), dtype=np.uint8) for x in (left, right))
    apart = abs(int(a[0]) - int(b[0]))
    steps = np.abs(_unpacked(a[1:]) - _unpacked(b[1:]))
    # opposite quarters weigh double, as chance seldom moves a bucket so far
    score = int(steps.sum()) + 3 * int((steps == 3).sum()) + min(apart, _LENGTH_LIMIT)
    return 1 - score / (6 * BUCKETS + _LENGTH_LIMIT)


def _unpacked(packed: np.ndarray) -> np.ndarray:
    return (packed[:, None] >> np.array([6, 4, 2, 0], dtype=np.uint8) & 3).astype(np.int16)


def fingerprint_column(text: Column) -> Column:
    """The fingerprint of each text; a missing text counts as empty."""

    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text.as_py() or "") for text in texts], pa.string())

    return F.arrow_udf(digest, "string")(text)


def likeness_column(left: Column, right: Column) -> Column:
    """The likeness of two fingerprints of a row; NULL if either is missing."""

    def compare(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        pairs = zip(lefts.to_pylist(), rights.to_pylist())
        return pa.array([None if a is None or b is None else likeness(a, b) for a, b in pairs], pa.float64())

    return F.arrow_udf(compare, "double")(left, right)
