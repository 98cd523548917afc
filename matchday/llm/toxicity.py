"""Toxicity by compression distance.

Two zstandard dictionaries are built from labelled text: one of what ordinary
documents say, one of what toxic documents say besides. A text is cut into
overlapping windows and each is compressed with either dictionary. Where the
toxic one gives the shorter result, the window holds toxic language; the bytes
saved, at most and in all, become a probability by a logistic calibration.
"""

from __future__ import annotations

import functools
import heapq
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_BYTES = 40
STEP_BYTES = 24
ORDINARY_BYTES = 8_000
TOXIC_BYTES = 8_000
#: Length of the parts by which words are compared, with the space before a word.
PART_BYTES = 5

#: Letters of any script in UTF-8: ASCII letters and every byte beyond ASCII.
_WORD = re.compile(rb"[a-z\x80-\xff]+")


def _contexts(texts: Iterable[str]) -> Counter[bytes]:
    """For each word, in how many different surroundings it stands; copies of a passage add nothing."""
    seen: set[tuple[bytes, bytes, bytes]] = set()
    for text in texts:
        words = _WORD.findall(text.encode().lower())
        seen.update(zip([b"", *words], words, [*words[1:], b""]))
    return Counter(word for _, word, _ in seen)


def _parts(word: bytes) -> list[bytes]:
    """The different parts of a word, always in the same order, so that sums over them come out the same."""
    spaced = b" " + word
    return list(dict.fromkeys(spaced[i : i + PART_BYTES] for i in range(max(1, len(spaced) - PART_BYTES + 1))))


def _part_counts(words: Counter[bytes]) -> Counter[bytes]:
    counts: Counter[bytes] = Counter()
    for word, n in words.items():
        for part in _parts(word):
            counts[part] += n
    return counts


def _telling_words(ordinary: Counter[bytes], toxic: Counter[bytes], times_likelier: float) -> list[bytes]:
    """Words of toxic texts that hold all parts typical of them, the most telling first.

    Parts of words are counted, so a stem counts in whatever words it stands. A
    part is typical if it is ``times_likelier`` in toxic texts, and so frequent
    there that among all parts less than one would be so by chance.
    """
    usual, unusual = _part_counts(ordinary), _part_counts(toxic)
    scale = (sum(ordinary.values()) or 1) / (sum(toxic.values()) or 1)
    weights = {}
    for part, n in unusual.items():
        ratio = n * scale / (usual[part] + 1)
        # Chernoff's bound on the chance of a count that exceeds the expected one by this ratio
        if ratio > times_likelier and n * (np.log(ratio) - 1 + 1 / ratio) > np.log(len(unusual)):
            weights[part] = n * np.log(ratio)

    def rank(word: bytes) -> float:
        return -sum(weights.get(part, 0.0) for part in _parts(word)) / (len(word) + 1)

    waiting = [(at, word) for word in toxic if (at := rank(word)) < 0]
    heapq.heapify(waiting)
    chosen = []
    while waiting:
        _, word = heapq.heappop(waiting)
        now = rank(word)  # without the parts that words chosen since then hold
        if now == 0:
            continue
        if waiting and now > waiting[0][0]:
            heapq.heappush(waiting, (now, word))
            continue
        chosen.append(word)
        for part in _parts(word):
            weights.pop(part, None)
    return chosen


def _compressor(content: bytes) -> zstd.ZstdCompressor:
    # window and tables just large enough for the dictionary, as they are set up anew for each window
    how = zstd.ZstdCompressionParameters(
        strategy=zstd.STRATEGY_BTLAZY2, min_match=6, search_log=4, target_length=16,
        window_log=15, hash_log=13, chain_log=14,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    words = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=how)
    return zstd.ZstdCompressor(compression_params=how, dict_data=words)


@dataclass(frozen=True)
class CompressionDistance:
    """Two dictionaries and the calibration of the bytes saved between them."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def saved(self, text: str) -> tuple[float, float]:
        """Most bytes that the toxic dictionary saves in a window, and the sum over windows by the root of their number."""
        ordinary, toxic = _pair(self.ordinary, self.toxic)
        raw = text.encode().lower()
        windows = [raw[i : i + WINDOW_BYTES] for i in range(0, max(1, len(raw) - WINDOW_BYTES + STEP_BYTES), STEP_BYTES)]
        gains = [len(ordinary.compress(window)) - len(toxic.compress(window)) for window in windows]
        return float(max(gains)), sum(gain for gain in gains if gain > 0) / len(gains) ** 0.5

    def score(self, text: str) -> float:
        """Probability that the text is toxic."""
        most, total = self.saved(text)
        return _chance(self.weights[0] + self.weights[1] * most + self.weights[2] * total)

    def column(self, text: Column) -> Column:
        """The score of each text of a column; a missing text counts as empty."""

        def score(texts: pa.Array) -> pa.Array:
            return pa.array([self.score(text.as_py() or "") for text in texts], pa.float64())

        return F.arrow_udf(score, "double")(text)


@functools.lru_cache(maxsize=2)
def _pair(ordinary: bytes, toxic: bytes) -> tuple[zstd.ZstdCompressor, zstd.ZstdCompressor]:
    return _compressor(ordinary), _compressor(toxic)


def _chance(x: float | np.ndarray) -> float | np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: Sequence[str], labels: Sequence[int], share: float, times_likelier: float = 12.0) -> CompressionDistance:
    """Build both dictionaries from two thirds of the texts and calibrate on the rest.

    The toxic dictionary holds words whose parts are typical of toxic texts, at
    least ``times_likelier`` there than in ordinary ones. ``share`` is the share
    of toxic texts to calibrate for.
    With no such word, or with labels of one class alone, every text scores
    that share.
    """
    known = np.asarray(labels, dtype=bool)
    constant = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    build = np.arange(len(texts)) % 3 > 0
    ordinary = _contexts(texts[i] for i in np.flatnonzero(build & ~known))
    toxic = _contexts(texts[i] for i in np.flatnonzero(build & known))
    telling = _telling_words(ordinary, toxic, times_likelier)
    # the most telling words come last, where references to them are shortest
    toxic_text = b" ".join(reversed(telling))[-TOXIC_BYTES:]
    common = b" ".join(reversed(heapq.nsmallest(6000, ordinary, key=lambda word: (-ordinary[word], word))))
    shared, spare = common[-ORDINARY_BYTES:], common[: -ORDINARY_BYTES][-len(toxic_text) :]
    if not telling or len(shared) < 64:
        return CompressionDistance(common or b"-" * 64, common or b"-" * 64, (constant, 0.0, 0.0))
    model = CompressionDistance(shared + b" " + spare + b" ", shared + b" " + toxic_text + b" ")
    rest = np.flatnonzero(~build)
    saved = np.array([(1.0, *model.saved(texts[i])) for i in rest])
    return CompressionDistance(model.ordinary, model.toxic, _logistic(saved, known[rest], share, constant))


def _logistic(x: np.ndarray, y: np.ndarray, share: float, constant: float, ridge: float = 1e-2) -> tuple[float, float, float]:
    """Weights by Newton's method, with the classes weighted to their share among all documents."""
    if len(set(y.tolist())) < 2:
        return constant, 0.0, 0.0
    weight = np.where(y, share / y.mean(), (1 - share) / (1 - y.mean()))
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = _chance(x @ beta)
        slope = x.T @ (weight * (y - p)) - ridge * beta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta))
        beta += np.linalg.solve(curve, slope)
    return tuple(map(float, beta))
