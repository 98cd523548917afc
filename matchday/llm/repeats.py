"""Long passages that occur more than once, removed with the help of a run-length index.

Every string of the wanted length holds one anchor: the least of its short
substrings by hash. Equal strings have equal anchors, so a text is cut into
segments that share one, and segments meet by anchor. Whole segments that occur
again need no further look. Where segments with one anchor differ, a repeat
begins or ends, and their bytes are indexed: a Burrows-Wheeler transform, of
which only the borders of its runs are kept, with the length of the match at
each. From these samples the matching statistics of all positions follow in one
pass, as a match loses one byte for each step to the right.

Texts are dealt to chunks and anchors to buckets; a chunk sends what it has
about an anchor to its bucket and gets an answer back. Spark may hand over the
rows of a group in another order each time, so every pass sorts them first:
answers are told apart by the place of their segment.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.common import whole

CHUNK_BYTES = 4 << 20
ANCHOR_BYTES = 32
#: Bytes hashed at a time, few enough for a processor's cache.
SLICE_BYTES = 1 << 17
#: Bytes of segments in one index, unless one anchor has more.
INDEX_BYTES = 1 << 16

#: What a bucket says about a segment.
SINGLE, REPEATED, SEND, REPEATED_SEND = 0, 1, 2, 3


def _substring_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of the 32 bytes from each position on."""
    words = raw.astype(np.uint64)
    for step in (1, 2, 4):
        words = words[:-step] | words[step:] << np.uint64(8 * step)
    for step in (8, 16):
        words = words[:-step] * np.uint64(0x9E3779B97F4A7C15) + words[step:] * np.uint64(0xC2B2AE3D27D4EB4F)
        words ^= words >> np.uint64(32)
    return words * np.uint64(0xD6E8FEB86659FD93)


def _anchors(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Place and hash of the anchor of each string of ``length`` bytes: the last of those with the least hash."""
    hashes = _substring_hashes(raw)
    # hash above, distance from the end below
    bits = np.uint64(len(raw).bit_length())
    least = hashes >> bits << bits | np.arange(len(hashes), 0, -1).astype(np.uint64)
    strings, width, reach = len(raw) - length + 1, length - ANCHOR_BYTES + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:strings], least[width - reach :][:strings])
    places = len(hashes) - (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return places, hashes[places]


@dataclass(frozen=True)
class Segments:
    """The bytes of some texts, and their segments: the string starts of each, and its anchor."""

    raw: bytes
    ends: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, texts: pa.Table, length: int) -> Segments:
        """Cut the column ``text``; texts shorter than ``length`` have no segment."""
        parts = [text.as_py().encode() for text in texts["text"]]
        raw = b"".join(parts)
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
        none = np.empty(0, np.int64)
        if len(raw) < length:
            return cls(raw, ends, none, none, none.astype(np.uint64))
        view = np.frombuffer(raw, np.uint8)
        some = [_anchors(view[at : at + SLICE_BYTES + length - 1], length) for at in range(0, len(raw) - length + 1, SLICE_BYTES)]
        places = np.concatenate([place + n * SLICE_BYTES for n, (place, _) in enumerate(some)])
        hashes = np.concatenate([own for _, own in some])
        starts = np.arange(len(places))
        owner = np.searchsorted(ends, starts, side="right")
        starts = starts[starts + length <= ends[owner]]
        if not len(starts):
            return cls(raw, ends, none, none, none.astype(np.uint64))
        new = np.flatnonzero((np.diff(places[starts]) != 0) | (np.diff(starts) != 1)) + 1
        first, last = starts[np.r_[0, new]], starts[np.r_[new - 1, len(starts) - 1]]
        return cls(raw, ends, first, last, hashes[first])

    def buckets(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Order of the segments by the bucket of their anchor, and the buckets' borders in that order."""
        where = (self.anchors >> np.uint64(20)) % np.uint64(count)
        order = np.argsort(where, kind="stable")
        return order, np.searchsorted(where[order], np.arange(count + 1).astype(np.uint64))


def _in_order(rows: pa.Table, column: str) -> pa.Table:
    """The rows of a group in an order that is the same in every pass."""
    return rows.take(pc.sort_indices(rows[column]))


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts)))


def _described(key: tuple, texts: pa.Table, length: int, buckets: int) -> pa.Table:
    """Anchor and content hash of each segment of a chunk, by bucket."""
    own = Segments.of(_in_order(texts, "text"), length)
    content = np.fromiter(
        (xxhash.xxh3_64_intdigest(own.raw[a : b + length]) for a, b in zip(own.first.tolist(), own.last.tolist())), np.uint64, len(own.first)
    )
    order, borders = own.buckets(buckets)
    used = np.flatnonzero(np.diff(borders))
    if not len(used):
        return pa.table({"chunk": pa.array([], pa.int64()), "bucket": pa.array([], pa.int64()), "anchors": pa.array([], pa.list_(pa.int64())), "contents": pa.array([], pa.list_(pa.int64()))})
    cut = lambda x: _lists([x[order[borders[b] : borders[b + 1]]].view(np.int64) for b in used])
    return pa.table({"chunk": [key[0].as_py()] * len(used), "bucket": used, "anchors": cut(own.anchors), "contents": cut(content)})


def _judged(key: tuple, parts: pa.Table) -> pa.Table:
    """Answers which segments occur again, and which must be sent to find where their repeats end.

    Of equal segments only the first is sent.
    """
    parts = _in_order(parts, "chunk")
    anchors, contents = (np.concatenate([np.asarray(x.values) for x in parts[name]]) for name in ("anchors", "contents"))
    order = np.lexsort((contents, anchors))
    a, c = anchors[order], contents[order]
    new_anchor = np.r_[True, a[1:] != a[:-1]]
    new = new_anchor | np.r_[True, c[1:] != c[:-1]]
    group, within = np.cumsum(new) - 1, np.cumsum(new_anchor) - 1
    repeated = np.bincount(group)[group] > 1
    differing = np.bincount(within, weights=new)[within] > 1
    verdict = np.empty(len(a), np.int8)
    verdict[order] = REPEATED * repeated + SEND * (differing & new)
    sizes = np.cumsum([len(x) for x in parts["anchors"]])[:-1]
    return pa.table({"chunk": parts["chunk"], "bucket": parts["bucket"], "verdicts": pa.array([x.tobytes() for x in np.split(verdict, sizes)], pa.binary())})


def _verdicts(own: Segments, answers: pa.Table, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the buckets said about each segment, in their order, with the order and the borders."""
    order, borders = own.buckets(buckets)
    verdict = np.zeros(len(order), np.int8)
    for bucket, said in zip(answers["bucket"].to_pylist(), answers["verdicts"].to_pylist()):
        verdict[borders[bucket] : borders[bucket + 1]] = np.frombuffer(said, np.int8)
    return verdict, order, borders


def _sent(key: tuple, texts: pa.Table, answers: pa.Table, length: int, buckets: int) -> pa.Table:
    """The bytes of the segments that were asked for, with their anchors."""
    own = Segments.of(_in_order(texts, "text"), length)
    verdict, order, borders = _verdicts(own, answers, buckets)
    wanted = np.flatnonzero(verdict & SEND)
    where = np.searchsorted(borders, wanted, side="right") - 1
    used = np.unique(where)
    if not len(used):
        return pa.table({"chunk": pa.array([], pa.int64()), "bucket": pa.array([], pa.int64()), "anchors": pa.array([], pa.list_(pa.int64())), "segments": pa.array([], pa.list_(pa.binary()))})
    asked = np.split(order[wanted], np.searchsorted(where, used[1:]))
    segments = [[own.raw[a : b + length] for a, b in zip(own.first[of].tolist(), own.last[of].tolist())] for of in asked]
    anchors = _lists([own.anchors[of].view(np.int64) for of in asked])
    return pa.table({"chunk": [key[0].as_py()] * len(used), "bucket": used, "anchors": anchors, "segments": pa.array(segments, pa.list_(pa.binary()))})


def _sorted_places(keys: np.ndarray) -> np.ndarray:
    """Places of the keys in ascending order, equal keys by place."""
    bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys << bits | np.arange(len(keys))) & (1 << bits) - 1


def matching_statistics(segments: list[bytes], depth: int | None = None) -> np.ndarray:
    """For each byte of the segments, joined with a separator behind each, the longest match that starts there and elsewhere.

    Suffixes are sorted by their first ``depth`` bytes, or whole. Below that
    length results are exact; a match of that length or more is given with at
    least that length.

    Only the ends of the transform's runs are compared; all other positions
    continue the match of the position before.
    """
    sizes = np.fromiter(map(len, segments), np.int64, len(segments)) + 1
    ends = np.cumsum(sizes) - 1
    raw = np.frombuffer(b"".join(s + b"\0" for s in segments), np.uint8)
    text = np.cumsum(np.bincount(raw, minlength=256) > 0)[raw]
    text[ends] = 0
    size, width = len(text), int(text.max()).bit_length() or 1
    reach = max(1, (63 - size.bit_length()) // width)
    padded, keys = np.r_[text, np.zeros(reach, np.int64)], np.zeros(size, np.int64)
    for i in range(reach):
        keys = keys << width | padded[i : i + size]
    levels = [(1, text)]
    while True:
        order = _sorted_places(keys)
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[0]]) != 0)
        levels.append((reach, rank))
        if rank[order[-1]] == size - 1 or reach >= (depth or size):
            break
        behind = np.r_[rank[reach:] + 1, np.zeros(min(reach, size), np.int64)]
        keys = rank << size.bit_length() | behind
        reach *= 2
    above = np.empty(size, np.int64)
    above[order[1:]] = order[:-1]
    above[order[0]] = order[0]  # nothing stands above the first suffix
    places = np.arange(size)
    room = np.repeat(ends, sizes) - places
    room[order[0]] = 0
    run_end = np.r_[True, (np.diff(above) != 1) | (text[:-1] != text[above[:-1]])]
    run_end[ends[:-1] + 1] = True
    lower = np.flatnonzero(run_end)
    upper, limit, match = above[lower], room[lower], np.zeros(len(lower), np.int64)
    for step, level in reversed(levels):
        going = np.flatnonzero(match < limit)
        while len(going):
            going = going[level[lower[going] + match[going]] == level[upper[going] + match[going]]]
            match[going] += step
            going = going[match[going] < limit[going]]
    sampled = np.zeros(size, np.int64)
    sampled[lower] = np.minimum(match, limit)
    source = np.maximum.accumulate(np.where(run_end, places, 0))
    with_upper = (sampled[source] - (places - source))[order]
    longest = np.empty(size, np.int64)
    longest[order] = np.maximum(with_upper, np.r_[with_upper[1:], 0])
    return longest


def _indexed(key: tuple, parts: pa.Table, length: int) -> pa.Table:
    """Answers for each string start of each segment sent whether the string occurs in another segment.

    Segments can only match under one anchor, so each index takes a few anchors
    with all of their segments, and stays small enough for a processor's cache.
    """
    segments = [segment for own in parts["segments"].to_pylist() for segment in own]
    anchors = np.concatenate([np.asarray(own.values) for own in parts["anchors"]])
    order = np.argsort(anchors, kind="stable")
    held = np.cumsum([len(segments[i]) for i in order])
    new_anchor = np.r_[True, np.diff(anchors[order]) != 0]
    index = (held // INDEX_BYTES)[np.maximum.accumulate(np.where(new_anchor, np.arange(len(order)), 0))]
    marks: list[np.ndarray] = [None] * len(segments)
    for together in np.split(order, np.flatnonzero(np.diff(index)) + 1):
        matched, at = matching_statistics([segments[i] for i in together], length) >= length, 0
        for i in together:
            marks[i] = matched[at : at + len(segments[i]) - length + 1]
            at += len(segments[i]) + 1
    borders = np.cumsum([0, *map(len, parts["segments"])])
    found = [np.packbits(np.concatenate(marks[a:b])).tobytes() for a, b in zip(borders, borders[1:])]
    return pa.table({"chunk": parts["chunk"], "bucket": parts["bucket"], "marks": pa.array(found, pa.binary())})


def _cleaned(key: tuple, texts: pa.Table, answers: pa.Table, length: int, buckets: int) -> pa.Table:
    """The texts of a chunk without their repeated strings."""
    texts = _in_order(texts, "text")
    own = Segments.of(texts, length)
    verdict, order, borders = _verdicts(own, answers.filter(pc.is_valid(answers["verdicts"])), buckets)
    change = np.zeros(len(own.raw) + 1, np.int64)

    def cover(first: np.ndarray, last: np.ndarray) -> None:
        np.add.at(change, first, 1)
        np.add.at(change, last + length, -1)

    again = order[(verdict & REPEATED) > 0]
    cover(own.first[again], own.last[again])
    marked = answers.filter(pc.is_valid(answers["marks"]))
    for bucket, marks in zip(marked["bucket"].to_pylist(), marked["marks"].to_pylist()):
        there = slice(borders[bucket], borders[bucket + 1])
        sent = order[there][(verdict[there] & SEND) > 0]
        sizes = own.last[sent] - own.first[sent] + 1
        starts = np.repeat(own.first[sent] - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
        starts = starts[np.unpackbits(np.frombuffer(marks, np.uint8), count=len(starts)) > 0]
        cover(starts, starts)
    repeated = np.cumsum(change[:-1]) > 0
    raw, rows = np.frombuffer(own.raw, np.uint8), []
    for start, end in zip([0, *own.ends[:-1].tolist()], own.ends.tolist()):
        gone = repeated[start:end]
        spans = int(gone[:1].sum() + np.count_nonzero(gone[1:] & ~gone[:-1]))
        rows.append((end - start, int(gone.sum()), spans, raw[start:end][~gone].tobytes()))
    sizes, removed, spans, kept = zip(*rows)
    return pa.table({"id": texts["id"], "n_bytes": sizes, "n_removed": removed, "n_spans": spans, "kept": pa.array(kept, pa.binary())})


def without_repeats(texts: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts anywhere else.

    Takes ``id`` and ``text``; a missing text is empty. Matches never cross
    texts, may overlap, and are judged on the texts as given, so all copies of
    a passage go. Returns ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    removed) and ``kept``, the bytes that are left.
    """
    if length < 2 * ANCHOR_BYTES:
        raise ValueError(f"length must be at least {2 * ANCHOR_BYTES}")
    texts = texts.select("id", whole("text").alias("text"))
    buckets = max(1, ceil((texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0) / CHUNK_BYTES))
    chunks = texts.withColumn("chunk", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(buckets))).groupBy("chunk")
    own = {"length": length, "buckets": buckets}
    verdicts = (
        chunks.applyInArrow(lambda key, part: _described(key, part, **own), "chunk bigint, bucket bigint, anchors array<bigint>, contents array<bigint>")
        .groupBy("bucket").applyInArrow(lambda key, part: _judged(key, part), "chunk bigint, bucket bigint, verdicts binary")
    )
    marks = (
        chunks.cogroup(verdicts.groupBy("chunk"))
        .applyInArrow(lambda key, part, said: _sent(key, part, said, **own), "chunk bigint, bucket bigint, anchors array<bigint>, segments array<binary>")
        .groupBy("bucket").applyInArrow(lambda key, part: _indexed(key, part, length), "chunk bigint, bucket bigint, marks binary")
    )
    answers = verdicts.unionByName(marks, allowMissingColumns=True)
    return chunks.cogroup(answers.groupBy("chunk")).applyInArrow(
        lambda key, part, said: _cleaned(key, part, said, **own), "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
