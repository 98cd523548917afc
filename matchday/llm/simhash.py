"""Near-duplicates by SimHash, found through the anchors of a covering code.

Fingerprints of 64 bits are near if few bits differ. The bits are dealt to three
blocks, so of up to five differing bits at most one falls into some block.
Each block has a covering code: every value lies within one bit of an anchor,
a codeword. A fingerprint is compared at its own anchor with all fingerprints
that have this anchor within the covering radius plus the bits allowed in a
block, and so meets every near one in at least one block. Only fingerprints
that share an anchor are ever compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.components import components
from matchday.workspace import shared_dir

BLOCKS = ((0, 21), (21, 21), (42, 22))
MOST_BITS = 5
SEED = 42
#: Positions of a block that the Hamming code covers; its other bits are kept as they are.
CODE_LENGTH = 15
#: Groups up to this size are compared pair by pair, larger ones by spreading from member to member.
PAIRWISE = 128


def simhash(text: str, words: int) -> int:
    """Fingerprint of all shingles of ``words`` words; a bit is 1 if it is set in over half of their hashes.

    ASCII letters count as lower case, and words end at ASCII white space. A
    shorter text is one shingle; a text without words has fingerprint 0.
    """
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(min(words, len(tokens))))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles), dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start : start + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def simhash_column(text: Column, words: int) -> Column:
    """Fingerprints as signed 64-bit integers; a missing text counts as empty."""

    def digest(texts: pa.Array) -> pa.Array:
        bits = np.array([simhash(text.as_py() or "", words) for text in texts], dtype=np.uint64)
        return pa.array(bits.view(np.int64))

    return F.arrow_udf(digest, "bigint")(text)


def _changes() -> dict[int, list[int]]:
    """By syndrome, the changes of up to two code bits that lead to a codeword."""
    found: dict[int, list[int]] = {s: [] for s in range(CODE_LENGTH + 1)}
    for i in range(CODE_LENGTH + 1):
        for j in range(i + 1, CODE_LENGTH + 1):
            change = (1 << i >> 1) | (1 << j >> 1)
            found[i ^ j].append(change)
    found[0].append(0)
    return found


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each fingerprint, its anchors: row number, anchor, and whether it is the row's own.

    An anchor is numbered by its block and codeword.
    """
    changes = _changes()
    own_change = np.array([0, *(1 << s >> 1 for s in range(1, CODE_LENGTH + 1))], dtype=np.uint64)
    rows, places, own = [], [], []
    for block, (shift, width) in enumerate(BLOCKS):
        value = prints >> np.uint64(shift) & np.uint64((1 << width) - 1)
        syndrome = np.zeros(len(prints), dtype=np.int64)
        for bit in range(CODE_LENGTH):
            syndrome ^= (value >> np.uint64(bit) & np.uint64(1)).astype(np.int64) * (bit + 1)
        rest = [0, *(1 << bit for bit in range(CODE_LENGTH, width))]
        pairs = [a | b for i, a in enumerate(rest[1:]) for b in rest[i + 2 :]]
        for s, code in changes.items():
            at = np.flatnonzero(syndrome == s)
            near = [c | r for c in code for r in (rest if c.bit_count() < 2 else [0])] + (pairs if s == 0 else [])
            for change in near:
                rows.append(at)
                places.append((value[at] ^ np.uint64(change)) | np.uint64(block << 32))
                own.append(np.full(len(at), change == own_change[s]))
    return np.concatenate(rows), np.concatenate(places), np.concatenate(own)


def _replicated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.asarray(batch["fingerprint"]).view(np.uint64)
        rows, places, own = anchors(prints)
        yield pa.RecordBatch.from_arrays(
            [pa.array(places.view(np.int64)), pa.array(prints[rows].view(np.int64)), pa.array(own)], ["anchor", "fingerprint", "own"]
        )


def _spread(prints: np.ndarray, bits: int) -> list[tuple[np.ndarray, int]]:
    """Members of one large group that reach each other, hung on the first member found."""
    found = []
    left = np.unique(prints)
    while len(left):
        root, left = left[0], left[1:]
        ahead = [root]
        while ahead and len(left):
            near = np.bitwise_count(left ^ ahead.pop()) <= bits
            if near.any():
                found.append((left[near], root))
                ahead.extend(left[near])
                left = left[~near]
    return found


def _links(places: np.ndarray, prints: np.ndarray, own: np.ndarray, bits: int) -> np.ndarray:
    """Pairs of near fingerprints among rows sorted by anchor; of a large group only as many as connect it."""
    starts = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
    sizes = np.diff(np.r_[starts, len(places)])
    pairs = []
    for at in np.flatnonzero(sizes > PAIRWISE):
        for members, root in _spread(prints[starts[at] : starts[at] + sizes[at]], bits):
            pairs.append(np.stack([members, np.full(len(members), root)]))
    small = sizes <= PAIRWISE
    after = np.repeat(np.where(small, starts + sizes, 0), sizes)
    rows = np.arange(len(places))
    for step in range(1, int(sizes[small].max(initial=0))):
        rows = rows[rows + step < after[rows]]
        a, b = prints[rows], prints[rows + step]
        near = (np.bitwise_count(a ^ b) <= bits) & (own[rows] | own[rows + step])
        pairs.append(np.stack([a[near], b[near]]))
    return np.unique(np.concatenate(pairs, axis=1), axis=1) if pairs else np.empty((2, 0), np.uint64)


def _compared(bits: int):
    """Links of a partition that is sorted by anchor, held one batch and one group at a time."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def linked(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            a, b = _links(*(np.concatenate(column) for column in zip(*parts)), bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            places, prints = np.asarray(batch["anchor"]), np.asarray(batch["fingerprint"]).view(np.uint64)
            own = np.asarray(batch["own"].to_numpy(zero_copy_only=False), dtype=bool)
            last = int(np.searchsorted(places, places[-1]))
            if last or (held and held[-1][0][-1] != places[0]):
                yield linked([*held, (places[:last], prints[:last], own[:last])])
                held = []
            held.append((places[last:], prints[last:], own[last:]))
        if held:
            yield linked(held)

    return compare


def near_duplicates(prints: DataFrame, bits: int) -> DataFrame:
    """Group rows (``id``, ``fingerprint``) whose fingerprints link at ``bits`` or fewer differing bits.

    Adds ``component_id``, the smallest id that a row reaches over any number
    of links, itself included. Equal fingerprints are compared once, so groups
    of copies of any size cost no more than one row. A NULL id takes part; it
    is never the smallest unless a whole group has none.
    """
    if not 0 <= bits <= MOST_BITS:
        raise ValueError(f"bits must lie between 0 and {MOST_BITS}")
    shared_dir(prints.sparkSession)
    prints = prints.select("id", "fingerprint").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
    links = (
        distinct.select("fingerprint")
        .mapInArrow(_replicated, "anchor bigint, fingerprint bigint, own boolean")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_compared(bits), "a bigint, b bigint")
    )
    reached = components(links).select(F.col("node").alias("fingerprint"), "root")
    members = distinct.join(reached, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = members.join(members.groupBy("root").agg(F.min("least_id").alias("component_id")), "root")
    return prints.join(groups.select("fingerprint", "component_id"), "fingerprint").select("id", "fingerprint", "component_id")
