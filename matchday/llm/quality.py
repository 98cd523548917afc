"""Text quality by a factorisation machine.

Each text becomes a sparse vector of its hashed words, statistics of its
structure and its metadata. Besides a weight, every feature has a short factor
vector, and the product of two factor vectors says how the two features act
together. All pairs are summed in linear time, as half of the squared sum less
the sum of squares.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BUCKETS = 1 << 16
FACTORS = 8

_CLASSES = np.zeros((256, 6), dtype=np.float64)
for _row, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:'\"-")):
    _CLASSES[list(_bytes), _row] = 1
_CLASSES[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"-"], 5] = 1
STATISTICS = _CLASSES.shape[1] + 6


def features(text: str, metadata: Sequence[float | None] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a text's features; the same for equal texts and metadata."""
    raw = text.encode()
    words = raw.lower().split()
    n = max(1, len(words))
    buckets, counts = np.unique(np.fromiter(map(crc32, words), np.uint32, len(words)) % WORD_BUCKETS, return_counts=True)
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASSES / max(1, len(raw))
    repeats = sum(map(bytes.__eq__, words, words[1:])) / n
    structure = [
        *np.sqrt(shares), repeats, len(buckets) / n, counts.max(initial=0) / n,
        len(raw) / n / 20, np.log1p(len(raw)) / 12, 1.0,
        *(np.log1p(max(0.0, value or 0.0)) / 12 for value in metadata),
    ]
    return (
        np.concatenate([buckets.astype(np.int64), np.arange(WORD_BUCKETS, WORD_BUCKETS + len(structure))]),
        np.concatenate([np.sqrt(counts / n), structure]),
    )


@dataclass(frozen=True)
class FactorisationMachine:
    """Weights and factors of all features."""

    weights: np.ndarray
    factors: np.ndarray

    def logit(self, at: np.ndarray, values: np.ndarray) -> float:
        """Linear part and all pairwise interactions, in time linear in the number of features."""
        scaled = self.factors[at] * values[:, None]
        total = scaled.sum(axis=0)
        return float(self.weights[at] @ values + 0.5 * (total @ total - np.einsum("ij,ij->", scaled, scaled)))

    def score(self, text: str, metadata: Sequence[float | None] = ()) -> float:
        """Probability of label 1."""
        return _chance(self.logit(*features(text, metadata)))

    def column(self, text: Column, *metadata: Column) -> Column:
        """The score of each row from its text and numeric metadata; missing values count as empty and 0."""

        def score(texts: pa.Array, *numbers: pa.Array) -> pa.Array:
            known = zip(*(column.to_pylist() for column in numbers)) if numbers else iter(lambda: (), None)
            return pa.array([self.score(text.as_py() or "", row) for text, row in zip(texts, known)], pa.float64())

        return F.arrow_udf(score, "double")(text, *metadata)


def _chance(logit: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def fit(
    texts: Sequence[str], labels: Sequence[int], metadata: Sequence[Sequence[float | None]] | None = None,
    share: float = 0.5, rounds: int = 8, rate: float = 0.1, penalty: float = 1e-4, seed: int = 7,
) -> FactorisationMachine:
    """Train by adaptive gradient steps over the texts, with the classes weighted to ``share`` of label 1.

    Labels of one class alone, or none, give a machine that scores every text with that share.
    """
    extra = metadata if metadata is not None else [()] * len(texts)
    size = WORD_BUCKETS + STATISTICS + (len(extra[0]) if len(extra) else 0)
    rng = np.random.default_rng(seed)
    weights, factors = np.zeros(size), rng.normal(0, 0.02, (size, FACTORS))
    weights[WORD_BUCKETS + STATISTICS - 1] = np.log((share + 1e-3) / (1 - share + 1e-3))
    machine = FactorisationMachine(weights, factors)
    known = np.asarray(labels, dtype=float)
    if len(set(known.tolist())) < 2:
        factors[:] = 0
        return machine
    importance = np.where(known == 1, share / known.mean(), (1 - share) / (1 - known.mean()))
    rows = [features(text, more) for text, more in zip(texts, extra)]
    steps, factor_steps = np.full(size, 1e-2), np.full((size, FACTORS), 1e-2)
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            at, x = rows[i]
            wrong = importance[i] * (_chance(machine.logit(at, x)) - known[i])
            slope = wrong * x + penalty * weights[at]
            own = factors[at]
            factor_slope = wrong * x[:, None] * ((own * x[:, None]).sum(axis=0) - own * x[:, None]) + penalty * own
            steps[at] += slope**2
            factor_steps[at] += factor_slope**2
            weights[at] -= rate * slope / np.sqrt(steps[at])
            factors[at] -= rate * factor_slope / np.sqrt(factor_steps[at])
    return machine
