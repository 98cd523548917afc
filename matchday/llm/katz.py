"""Texts scored by a Katz backoff model of word pairs.

A word's probability after another comes from discounted pair counts where the
pair was seen in training, and otherwise from the word's own frequency, times a
backoff weight that makes the probabilities after each word sum to one.

Counting and scoring follow one scheme. Texts are dealt to chunks. A chunk
sends each of its different words, with its count in training texts, to the
bucket of that word, which answers with the total. It then sends each of its
different pairs to the bucket of the first word, which holds all that followed
this word anywhere. How many pairs were seen once, twice and so on is added up
over all buckets and gives the discounts; with them, a bucket can normalise and
answer with the probability. So only different words and pairs of a chunk travel, as arrays,
and no table of counts is ever held in one place.

What follows a very frequent word would be too much for one bucket. Its pairs go
to the buckets of their second words instead, and only the sums that normalise
them are brought together.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.common import whole
from matchday.workspace import shared_dir

CHUNK_BYTES = 8 << 20
#: Pairs seen more often than this keep their whole count.
DISCOUNTED_UP_TO = 5
#: Pairs behind a word that training texts hold more often than this are spread over all buckets.
SPREAD_FROM = 1_000_000
#: Stands for the end of a text, and for what precedes its first word.
END = 0


class _Numbers(dict):
    """Numbers words from 1 in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) + 1
        return number


@dataclass(frozen=True)
class Chunk:
    """The tokens of some texts as indices into their different words, which are sorted by hash."""

    words: np.ndarray
    tokens: np.ndarray
    ends: np.ndarray
    training: np.ndarray

    @classmethod
    def of(cls, texts: pa.Table) -> Chunk:
        """Read the columns ``text`` and ``training``."""
        known = _Numbers()
        parts, ends, at = [], [], 0
        for text in texts["text"]:
            own = text.as_py().encode().lower().split()
            part = np.fromiter(map(known.__getitem__, own), np.int32, len(own))
            parts += [part, np.zeros(1, np.int32)]
            at += len(own) + 1
            ends.append(at)
        hashes = np.fromiter((xxhash.xxh64_intdigest(word) for word in known), np.uint64, len(known))
        words, place = np.unique(np.r_[np.uint64(END), hashes], return_inverse=True)
        tokens = place[np.concatenate(parts)] if parts else np.empty(0, np.int64)
        used = np.asarray(texts["training"].to_numpy(), dtype=bool)
        ends = np.asarray(ends, dtype=np.int64)
        return cls(words, tokens, ends, np.repeat(used, np.diff(ends, prepend=0)))

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The different pairs of a token and the one before, sorted as single numbers, and each token's place among them."""
        before = np.r_[0, self.tokens[:-1]] if len(self.tokens) else self.tokens
        return np.unique(before * len(self.words) + self.tokens, return_inverse=True)


def _packed(values: np.ndarray) -> bytes:
    """Numbers by rows of equal bytes, so that the many zero bytes of small ones compress away."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _array(packed: pa.BinaryScalar, kind: type = np.int64) -> np.ndarray:
    rows = np.frombuffer(packed.as_py(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(rows.T).view(kind).ravel()


def _table(chunk: list[int], bucket: list[int], **arrays: list[np.ndarray]) -> pa.Table:
    columns = {"chunk": pa.array(chunk, pa.int64()), "bucket": pa.array(bucket, pa.int64())}
    return pa.table(columns | {name: pa.array(map(_packed, parts), pa.binary()) for name, parts in arrays.items()})


_WORDS = "chunk bigint, bucket bigint, words binary, counts binary"
_TOTALS = "chunk bigint, bucket bigint, ids binary, totals binary, tokens bigint, types bigint"
_PAIRS = "chunk bigint, bucket bigint, before binary, after binary, totals binary, counts binary"
_SEEN = "word bigint, times bigint, pairs bigint, counts bigint, room bigint"
_CHANCES = "chunk bigint, bucket bigint, logs binary"


def _word_counts(key: tuple, texts: pa.Table, buckets: int) -> pa.Table:
    """The words of a chunk with their counts in training texts, by bucket."""
    chunk = Chunk.of(texts)
    counts = np.bincount(chunk.tokens[chunk.training], minlength=len(chunk.words)).astype(np.int64)
    where = (chunk.words % np.uint64(buckets)).astype(np.int64)
    used = np.unique(where)
    return _table(
        [key[0].as_py()] * len(used), used.tolist(),
        words=[chunk.words[where == b].view(np.int64) for b in used], counts=[counts[where == b] for b in used],
    )


def _word_totals(key: tuple, parts: pa.Table, buckets: int) -> pa.Table:
    """Answers each chunk with a number and the total for each of its words, and the bucket's sums."""
    words = [_array(x) for x in parts["words"]]
    counts = np.concatenate([_array(x) for x in parts["counts"]])
    known, place = np.unique(np.concatenate(words), return_inverse=True)
    totals = np.bincount(place, weights=counts, minlength=len(known)).astype(np.int64)
    # frequent words get small numbers, which take less room on the way
    rank = np.empty(len(known), np.int64)
    rank[np.argsort(-totals, kind="stable")] = np.arange(len(known))
    cuts = np.cumsum([len(x) for x in words])[:-1]
    answers = _table(
        parts["chunk"].to_pylist(), parts["bucket"].to_pylist(),
        ids=np.split(rank[place] * buckets + key[0].as_py(), cuts), totals=np.split(totals[place], cuts),
    )
    tokens, types = np.full((2, len(words)), [[totals.sum()], [np.count_nonzero(totals)]])
    return answers.append_column("tokens", pa.array(tokens)).append_column("types", pa.array(types))


def _answers(chunk: Chunk, answers: pa.Table, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Number and total of each word of the chunk, put together from all buckets."""
    ids, totals = np.zeros(len(chunk.words), np.int64), np.zeros(len(chunk.words), np.int64)
    where = (chunk.words % np.uint64(buckets)).astype(np.int64)
    for bucket, own, total in zip(answers["bucket"].to_pylist(), answers["ids"], answers["totals"]):
        ids[where == bucket], totals[where == bucket] = _array(own), _array(total)
    return ids, totals


def _pair_order(ids: np.ndarray, spread: np.ndarray, pairs: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ordered by bucket and first word, and the buckets' borders in that order.

    ``spread`` tells which first words leave their pairs to the buckets of the second words.
    """
    words = np.lexsort((ids, ids % buckets))
    starts = np.searchsorted(pairs, np.arange(len(ids) + 1) * len(ids))
    sizes = np.diff(starts)[words]
    order = np.repeat(starts[words] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(pairs))
    first, second = np.divmod(pairs[order], len(ids))
    where = (ids % buckets)[np.where(spread[first], second, first)]
    by_bucket = np.argsort(where, kind="stable")
    return order[by_bucket], np.searchsorted(where[by_bucket], np.arange(buckets + 1))


def _pair_counts(key: tuple, texts: pa.Table, answers: pa.Table, buckets: int, spread_from: int) -> pa.Table:
    """The pairs of a chunk with their counts in training texts, by bucket.

    First words whose pairs are spread have the complement of their number.
    """
    chunk = Chunk.of(texts)
    ids, totals = _answers(chunk, answers, buckets)
    pairs, place = chunk.pairs()
    counts = np.bincount(place[chunk.training], minlength=len(pairs)).astype(np.int64)
    order, borders = _pair_order(ids, totals > spread_from, pairs, buckets)
    first, second = np.divmod(pairs[order], len(chunk.words))
    used = np.flatnonzero(np.diff(borders))
    columns = {"before": np.where(totals > spread_from, ~ids, ids)[first], "after": ids[second], "counts": counts[order]}
    parts = {name: [x[borders[b] : borders[b + 1]] for b in used] for name, x in columns.items()}
    # Each second word's total goes along once, in the order of the words' numbers.
    firsts = [np.unique(after, return_index=True)[1] + borders[b] for b, after in zip(used, parts["after"])]
    return _table([key[0].as_py()] * len(used), used.tolist(), **parts, totals=[totals[second[at]] for at in firsts])


def times_seen(counts: np.ndarray) -> np.ndarray:
    """How many pairs have each count, from 0 to one beyond the limit, and how many have more."""
    return np.bincount(np.minimum(counts, DISCOUNTED_UP_TO + 2), minlength=DISCOUNTED_UP_TO + 3)


def discounts(seen: np.ndarray) -> np.ndarray:
    """Share of its count that a pair seen r times keeps, for r from 0 to the limit and one beyond.

    Good-Turing estimates from how many pairs were ``seen`` r times, scaled so that
    all discounts together free the mass of the pairs seen once. Where the
    counts are too few to give a share between 0 and 1, half a count is taken.
    """
    k = DISCOUNTED_UP_TO
    kept = np.ones(k + 2)
    tail = (k + 1) * seen[k + 1] / seen[1] if seen[1] else 1.0
    for r in range(1, k + 1):
        ratio = (r + 1) * seen[r + 1] / (r * seen[r]) if seen[r] else 0.0
        share = (ratio - tail) / (1 - tail) if tail < 1 else 0.0
        kept[r] = share if 0 < share < 1 else 1 - 0.5 / r
    return kept


@dataclass(frozen=True)
class Sums:
    """What normalises the pairs behind each first word: their counts, these after discounts, and the seen second words' own probabilities."""

    total: np.ndarray
    given: np.ndarray
    covered: np.ndarray

    @classmethod
    def of(cls, first: np.ndarray, counts: np.ndarray, discounted: np.ndarray, chances: np.ndarray, words: int = 0) -> Sums:
        return cls(*(np.bincount(first, weights=x, minlength=words) for x in (counts, discounted, chances)))

    def replaced(self, at: np.ndarray, by: Sums) -> Sums:
        """With the sums of some first words taken from elsewhere."""
        pairs = [(own.copy(), other) for own, other in zip((self.total, self.given, self.covered), (by.total, by.given, by.covered))]
        for own, other in pairs:
            own[at] = other
        return Sums(*(own for own, _ in pairs))


def pair_chances(
    first: np.ndarray, counts: np.ndarray, chances: np.ndarray, seen: np.ndarray | None = None, spread: tuple[np.ndarray, Sums] | None = None
) -> np.ndarray:
    """Probability of each different pair's second word after its first.

    ``first`` numbers the first words from 0; ``counts`` holds the pairs'
    training counts (0: not seen), ``chances`` the second words' own
    probabilities. ``seen`` tells how many pairs of the whole corpus have each
    count; without it, the given pairs are the corpus. ``spread`` names first
    words that have pairs elsewhere too, with their sums over all pairs. For
    each first word, the seen pairs and the backoff of all other words sum to one.
    """
    kept = discounts(times_seen(counts) if seen is None else seen)
    discounted = counts * kept[np.minimum(counts, DISCOUNTED_UP_TO + 1)]
    sums = Sums.of(first, counts, discounted, np.where(counts > 0, chances, 0))
    if spread:
        sums = sums.replaced(*spread)
    # a word followed only by frequent pairs has nothing discounted; it gives up one count
    total = np.where((sums.total > 0) & (sums.given >= sums.total), sums.total + 1, sums.total)
    free = np.where(total > 0, 1 - sums.given / np.maximum(total, 1), 1)
    backoff = free / (1 - sums.covered)
    return np.where(counts > 0, discounted / np.maximum(total, 1)[first], backoff[first] * chances)


@dataclass(frozen=True)
class Together:
    """The different pairs that chunks sent to a bucket, and the place of each pair sent among them."""

    words: np.ndarray
    first: np.ndarray
    counts: np.ndarray
    second_totals: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, parts: pa.Table) -> Together:
        before, after, counts = (np.concatenate([_array(x) for x in parts[name]]) for name in ("before", "after", "counts"))
        words, first = np.unique(before, return_inverse=True)
        _, at, place = np.unique(first * (int(after.max()) + 1) + after, return_index=True, return_inverse=True)
        totals = np.concatenate([_array(own)[np.unique(_array(x), return_inverse=True)[1]] for own, x in zip(parts["totals"], parts["after"])])
        return cls(words, first[at], np.bincount(place, weights=counts).astype(np.int64), totals[at], place)


def _pairs_seen(key: tuple, parts: pa.Table) -> pa.Table:
    """How many different pairs of a bucket have each count: in all, and behind each word whose pairs are spread.

    For the latter, the pairs' counts and what their second words take up of all
    probability are added up too.
    """
    pairs = Together.of(parts)
    classes = DISCOUNTED_UP_TO + 3
    seen = times_seen(pairs.counts)
    spread = np.flatnonzero((pairs.words[pairs.first] < 0) & (pairs.counts > 0))
    groups, group = np.unique(pairs.first[spread] * classes + np.minimum(pairs.counts[spread], classes - 1), return_inverse=True)
    sums = [np.bincount(group, weights=x, minlength=len(groups)).astype(np.int64) for x in (np.ones(len(spread)), pairs.counts[spread], pairs.second_totals[spread] + 1)]
    none = np.zeros(classes, np.int64)
    return pa.table({
        "word": pa.array(np.r_[none, pairs.words[groups // classes]], mask=np.arange(classes + len(groups)) < classes),
        "times": np.r_[np.arange(classes), groups % classes],
        "pairs": np.r_[seen, sums[0]], "counts": np.r_[none, sums[1]], "room": np.r_[none, sums[2]],
    })


def _spread_sums(words: np.ndarray, seen: pa.Table, of_all: np.ndarray, room: int) -> tuple[np.ndarray, Sums]:
    """Which of a bucket's first words have spread pairs, and their sums over all buckets."""
    spread = np.flatnonzero(words < 0)
    word, times, counts, taken = (seen[name].to_numpy() for name in ("word", "times", "counts", "room"))
    there = np.isin(word, words[spread])
    at = np.searchsorted(words[spread], word[there])
    discounted = counts * discounts(of_all)[np.minimum(times, DISCOUNTED_UP_TO + 1)]
    return spread, Sums.of(at, counts[there], discounted[there], taken[there] / room, len(spread))


def _pair_answers(key: tuple, parts: pa.Table, seen: pa.Table, tokens: int, types: int) -> pa.Table:
    """Answers each chunk with the logarithms of its pairs' probabilities, in the order in which it sent them."""
    if not parts.num_rows:
        return _table([], [], logs=[])
    pairs, room = Together.of(parts), tokens + types + 1
    # in one order, so that sums come out the same in every bucket
    seen = seen.sort_by([("word", "ascending"), ("times", "ascending")])
    of_all = seen.filter(pc.is_null(seen["word"]))["pairs"].to_numpy()
    spread = _spread_sums(pairs.words, seen.filter(pc.is_valid(seen["word"])), of_all, room)
    logs = np.log10(pair_chances(pairs.first, pairs.counts, (pairs.second_totals + 1) / room, of_all, spread)).astype(np.float32)[pairs.place]
    return _table(parts["chunk"].to_pylist(), parts["bucket"].to_pylist(), logs=np.split(logs, np.cumsum([len(x.as_py()) // 8 for x in parts["before"]])[:-1]))


def _scores(key: tuple, texts: pa.Table, answers: pa.Table, buckets: int, spread_from: int, tokens: int, types: int) -> pa.Table:
    """Scores of the texts of a chunk from the answers about its words and pairs."""
    chunk = Chunk.of(texts)
    about_pairs = answers.filter(pc.is_valid(answers["logs"]))
    ids, totals = _answers(chunk, answers.filter(pc.is_valid(answers["ids"])), buckets)
    pairs, place = chunk.pairs()
    order, borders = _pair_order(ids, totals > spread_from, pairs, buckets)
    logs = np.zeros(len(pairs))
    for bucket, own in zip(about_pairs["bucket"].to_pylist(), about_pairs["logs"]):
        logs[order[borders[bucket] : borders[bucket + 1]]] = _array(own, np.float32)
    seen = totals[chunk.tokens]
    starts = np.r_[0, chunk.ends[:-1]]
    return pa.table({
        "id": texts["id"],
        "training": texts["training"],
        "n_tokens": np.diff(chunk.ends, prepend=0),
        "n_known": np.add.reduceat((seen > 0).astype(np.int64), starts),
        "train_tokens": np.full(len(starts), tokens),
        "base_score": np.add.reduceat(np.log10((seen + 1) / (tokens + types + 1)), starts),
        "score": np.add.reduceat(logs[place], starts),
    })


def _keyed(step, **settings):
    """The step with its settings, under the signature that Spark looks for."""
    if step in (_pair_counts, _pair_answers, _scores):
        return lambda key, left, right: step(key, left, right, **settings)
    return lambda key, table: step(key, table, **settings)


def scored_texts(texts: DataFrame, training: Column, spread_from: int = SPREAD_FROM) -> DataFrame:
    """Score all texts (``id``, ``text``) by the model of those that ``training`` admits.

    Words are runs of anything but ASCII white space, with ASCII letters in
    lower case; each text ends with one more token. A missing text is empty and
    has that token alone. Returns ``id``, ``training``, ``n_tokens``,
    ``n_known`` (tokens that training texts hold), ``train_tokens`` (all tokens
    of training texts), ``base_score`` and ``score``: the logarithm to base 10
    of the text's probability by single words, and by the whole model.

    ``spread_from`` bounds what follows one word in one task, and changes no score.
    """
    shared_dir(texts.sparkSession)
    texts = texts.select("id", whole("text").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    chunks = max(1, ceil((texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0) / CHUNK_BYTES))
    dealt = texts.withColumn("chunk", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(chunks)))
    by_chunk = dealt.groupBy("chunk")
    words = (
        by_chunk.applyInArrow(_keyed(_word_counts, buckets=chunks), _WORDS)
        .groupBy("bucket").applyInArrow(_keyed(_word_totals, buckets=chunks), _TOTALS)
        .checkpoint()
    )
    sums = words.select("bucket", "tokens", "types").distinct().agg(F.sum("tokens"), F.sum("types")).first()
    model = {"buckets": chunks, "spread_from": spread_from, "tokens": sums[0] or 0, "types": sums[1] or 0}
    words = words.drop("tokens", "types")
    counted = by_chunk.cogroup(words.groupBy("chunk")).applyInArrow(_keyed(_pair_counts, buckets=chunks, spread_from=spread_from), _PAIRS).groupBy("bucket")
    seen = counted.applyInArrow(_keyed(_pairs_seen), _SEEN).groupBy("word", "times").agg(
        *[F.sum(name).alias(name) for name in ("pairs", "counts", "room")]
    )
    everywhere = texts.sparkSession.range(chunks).withColumnRenamed("id", "bucket").crossJoin(F.broadcast(seen))
    pairs = counted.cogroup(everywhere.groupBy("bucket")).applyInArrow(
        _keyed(_pair_answers, tokens=model["tokens"], types=model["types"]), _CHANCES
    )
    answers = words.unionByName(pairs, allowMissingColumns=True)
    return by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(
        _keyed(_scores, **model),
        "id bigint, training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )
