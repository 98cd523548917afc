"""A Merkle manifest of a dataset, and proofs that rows belong to it.

Each row is a leaf: the digest of its columns. The leaves of a group form a
tree in the order of their key, and the roots of all groups form the tree above
them, so one digest stands for the whole dataset. A tree pairs neighbours level
by level; a node without a neighbour is hashed alone.

Trees are built in blocks of neighbouring nodes, each in one task. For proofs, a
block of leaves finds the nodes that it lacks for all of its proofs together,
fetches each of them once, derives the nodes that its leaves share, and puts
the proof of every single leaf together on the spot.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchday.workspace import shared_dir

#: Levels that one task builds at once: blocks of 4096 neighbouring nodes.
HEIGHT = 12
#: Number of the tree above all groups; the groups are numbered from 0.
ABOVE = -1

_NODE = pa.schema([("tree", pa.int64()), ("size", pa.int64()), ("height", pa.int32()), ("place", pa.int64()), ("digest", pa.string())])
_WANTED = pa.schema([("tree", pa.int64()), ("block", pa.int64()), ("of", pa.int64()), ("height", pa.int32()), ("place", pa.int64())])


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or ``-`` if it is missing."""

    def told(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(told, columns)), 256)


def _digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels(size: int) -> int:
    """Height of the root over ``size`` leaves."""
    return max(0, size - 1).bit_length()


def missing_nodes(places: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Height and place of the nodes needed beside some leaves to prove all of them, each named once."""
    lacking = []
    for height in range(levels(size)):
        beside = np.setdiff1d(places ^ 1, places)
        lacking += [(height, int(place)) for place in beside if place < -(-size >> height)]
        places = np.unique(places >> 1)
    return lacking


def derived_nodes(known: list[dict[int, str]], size: int) -> None:
    """Add every node that follows from the known ones, which are listed by height and named by place."""
    for height in range(levels(size)):
        last = (-(-size >> height)) - 1
        for place in {at >> 1 for at in known[height]}:
            parts = [known[height].get(at) for at in range(2 * place, min(2 * place + 1, last) + 1)]
            if None not in parts:
                known[height + 1].setdefault(place, _digest(parts))


def siblings(known: list[dict[int, str]], place: int, size: int) -> list[str | None]:
    """The digest beside the path from a leaf to the root at each level; None where there is no neighbour."""
    return [known[height][place >> height ^ 1] if place >> height ^ 1 < -(-size >> height) else None for height in range(levels(size))]


def folded(digest: str, place: int, beside: list[str | None]) -> str:
    """The root that follows from a leaf and its siblings."""
    for height, other in enumerate(beside):
        parts = [digest] if other is None else [other, digest] if place >> height & 1 else [digest, other]
        digest = _digest(parts)
    return digest


def _placed(rows: DataFrame, tree: Column, order: list[Column]) -> DataFrame:
    """Adds ``place``, the row's number within its ``tree`` by ``order``, and the tree's ``size``.

    Rows are sorted in ranges that are stored in the shared folder. What is left
    is one number for each range and tree, so no task holds a whole tree.
    """
    # Stored first: finding the ranges reads the rows twice.
    given = rows.withColumn("tree_key", tree).withColumn("_tie", F.monotonically_increasing_id()).checkpoint()
    keys = [F.asc_nulls_first("tree_key"), *order, F.col("_tie")]
    stored = (
        given.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    )
    runs = stored.groupBy("tree_key", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy("tree_key")
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("tree_key").alias("_key"), F.col("_part").alias("_of"), F.sum("_rows").over(whole).alias("size"),
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    joined = stored.join(runs, F.col("tree_key").eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_of")))
    return joined.withColumn("place", F.col("_at") + F.col("_shift")).drop("_key", "_of", "_shift", "_at", "_part", "_tie")


def _blocks(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key of a partition that is sorted by them, one block at a time."""
    held, key = [], None
    for batch in batches:
        values = np.stack([np.asarray(batch[name]) for name in keys], axis=1)
        cuts = np.flatnonzero(np.r_[True, (values[1:] != values[:-1]).any(1)]) if len(values) else []
        for start, end in zip(cuts, [*cuts[1:], len(values)]):
            if held and tuple(values[start]) != key:
                yield pa.Table.from_batches(held)
                held = []
            key = tuple(values[start])
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _built(lowest: int, tall: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes above each block of neighbouring nodes up to ``tall`` levels higher, from height ``lowest`` on, and the root wherever it lies."""
    for block in _blocks(batches, ["tree", "block"]):
        tree, first, size, place = (block[name][0].as_py() for name in ("tree", "height", "size", "place"))
        digests, found = block["digest"].to_pylist(), []
        for height in range(first, min(first + tall, levels(size)) + 1):
            if height > first:
                digests, place = [_digest(digests[i : i + 2]) for i in range(0, len(digests), 2)], place >> 1
            if height >= min(lowest, levels(size)) and (height > first or not first):
                found += [(tree, size, height, place + i, digest) for i, digest in enumerate(digests)]
        yield _batch(found, _NODE)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(list(column), field.type) for column, field in zip(columns, schema)], schema=schema)


def _nodes(leaves: DataFrame, lowest: int) -> DataFrame:
    """Nodes of all trees from height ``lowest`` on, and the roots; ``leaves`` has tree, size, place and digest.

    Each pass starts from the level that the last one ended with, which is 4096
    times smaller.
    """
    level = leaves.select("tree", "size", F.lit(0).alias("height"), "place", "digest")
    found, tallest = [], levels(leaves.agg(F.max("size")).first()[0] or 0)
    for height in range(0, max(1, tallest), HEIGHT):
        blocks = level.withColumn("block", F.shiftright("place", HEIGHT)).repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
        found.append(blocks.mapInArrow(partial(_built, lowest, HEIGHT), "tree bigint, size bigint, height int, place bigint, digest string").checkpoint())
        level = found[-1].where((F.col("height") == height + HEIGHT) & (F.col("size") > 1 << height + HEIGHT))
    return reduce(DataFrame.unionByName, found)


def _wanted(tall: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that each block of leaves (of ``tall`` levels) lacks, each once, and the roots to compare with."""
    for batch in batches:
        rows = []
        for block in batch.to_pylist():
            tree, size, trees = block["tree"], block["size"], block["trees"]
            own = np.arange(block["block"] << tall, min(size, block["block"] + 1 << tall))
            rows += [(tree, block["block"], tree, *at) for at in [*missing_nodes(own, size), (levels(size), 0)]]
            rows += [(tree, block["block"], ABOVE, *at) for at in [*missing_nodes(np.array([tree]), trees), (levels(trees), 0)]]
        yield _batch(rows, _WANTED)


def _proved(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Proofs of one block of leaves, and the roots that follow from the claimed digests."""
    tree, size, trees = (leaves[name][0].as_py() for name in ("tree", "size", "trees"))
    own, above = ([{} for _ in range(levels(n) + 1)] for n in (size, trees))
    for node in fetched.to_pylist():
        (above if node["of"] == ABOVE else own)[node["height"]][node["place"]] = node["digest"]
    own[0].update(zip(leaves["place"].to_pylist(), leaves["leaf"].to_pylist()))
    derived_nodes(own, size)
    upper, proofs, roots = siblings(above, tree, trees), [], []
    for place, claimed in zip(leaves["place"].to_pylist(), leaves["claimed"].to_pylist()):
        beside = siblings(own, place, size)
        proofs.append([digest for digest in beside + upper if digest])
        roots.append(folded(folded(claimed, place, beside), tree, upper))
    same = lambda digest: pa.array([digest] * len(roots), pa.string())
    columns = [leaves["key"], leaves["leaf"], same(own[-1][0]), same(above[-1][0]), pa.array(proofs, pa.list_(pa.string())), pa.array(roots, pa.string())]
    return pa.table(columns, ["key", "leaf", "subroot", "root", "proof", "folded_root"])


def proofs(rows: DataFrame) -> DataFrame:
    """Build the manifest of all rows and check each row's claimed digest against it.

    ``rows`` has the ``group`` and ``key`` of each row, its digest ``leaf`` and,
    in ``claimed``, the digest to be checked. Groups are in order of their name,
    NULL first, and rows in order of their key, then digest, so repeated rows
    and keys give the same manifest every time.

    Returns key, leaf, subroot (of the group), root (of the manifest), proof
    (the siblings from the leaf to the root) and folded_root, which equals the
    root if the claim is true. An empty table has no proofs.
    """
    placed = _placed(rows, F.col("group"), [F.asc_nulls_first("key"), F.asc("leaf")])
    groups = _placed(placed.select(F.col("tree_key").alias("of_group")).distinct(), F.lit(0), [F.asc_nulls_first("of_group")])
    numbers = groups.select("of_group", F.col("place").alias("tree"), F.col("size").alias("trees"))
    leaves = (
        placed.join(numbers, F.col("tree_key").eqNullSafe(F.col("of_group")))
        .select("tree", "trees", "size", "place", F.shiftright("place", HEIGHT).alias("block"), "key", "leaf", "claimed")
    )
    nodes = _nodes(leaves.withColumnRenamed("leaf", "digest"), HEIGHT)
    roots = nodes.where("place = 0 AND size <= shiftleft(1L, height)")
    subroots = roots.join(numbers.select("tree", "trees"), "tree").select(F.lit(ABOVE).cast("bigint").alias("tree"), F.col("trees").alias("size"), F.col("tree").alias("place"), "digest")
    every = nodes.unionByName(_nodes(subroots, 0)).select(F.col("tree").alias("of"), "height", "place", "digest")
    wanted = leaves.select("tree", "block", "size", "trees").distinct().mapInArrow(partial(_wanted, HEIGHT), "tree bigint, block bigint, of bigint, height int, place bigint")
    fetched = wanted.join(every, ["of", "height", "place"])
    return (
        leaves.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block"))
        .applyInArrow(_proved, f"key {rows.schema['key'].dataType.simpleString()}, leaf string, subroot string, root string, proof array<string>, folded_root string")
    )
