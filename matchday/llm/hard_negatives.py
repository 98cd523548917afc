"""Hard negatives for contrastive training, found with a multiway hyperplane tree.

Every node of the tree has several split points, and each vector belongs to the
nearest of them. A split point keeps the range of its distances to the vectors
of each sibling subtree. A search for scores within a window is a search for
distances within an annulus around the query, so a subtree is passed over as
soon as one such range cannot meet the annulus. Leaves are compared exactly.

The top of the tree is fitted to a bounded sample and cuts all vectors into
regions, large ones into several cells; the rest of the tree is built in the
task that holds a cell. Queries visit only the cells that they can't pass over,
and stream through them in batches.

Scores are inner products of the components times 256, rounded down, so they
are whole numbers and equal on every machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchday.workspace import shared_dir

SCALE = 256
#: Largest whole component, so that sums over up to 8192 of them stay exact.
LARGEST = 1 << 20
#: Vectors that the top split points are chosen from, and the most of these points.
SAMPLE, REGIONS = 4096, 128
#: Split points of a node below the top, and the vectors that a leaf may hold.
DEGREE, LEAF = 8, 256
#: A cell holds at least this many vectors, and more as the root of the table's size.
CELL = 4096
_NONE = -(1 << 62)

_PACKED = "id bigint, label bigint, vector binary"
_VISITS = f"{_PACKED}, lows array<bigint>, highs array<bigint>, cell int, query boolean"
_FOUND = "query_id bigint, window int, id bigint, score bigint"


def _packed(dimension: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components as whole numbers, packed; a shorter vector is filled up with zeros."""
    for batch in batches:
        lengths = np.asarray(batch["vector"].value_lengths())
        values = np.floor(SCALE * batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64))
        if len(values) and np.abs(values).max() > LARGEST:
            raise ValueError(f"a component exceeds {LARGEST // SCALE}")
        whole = np.zeros((len(lengths), dimension), np.int32)
        whole[np.arange(dimension) < lengths[:, None]] = values
        yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array([row.tobytes() for row in whole], pa.binary())], ["id", "label", "vector"])


def _vectors(column: pa.Array, dimension: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, dimension).astype(np.float64)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def split_points(vectors: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` different vectors, each as far as possible from those before it."""
    chosen = [0]
    nearest = _distances(vectors, vectors[:1])[:, 0]
    while len(chosen) < most and nearest.max(initial=0) > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(vectors, vectors[chosen[-1:]])[:, 0])
    return vectors[chosen]


@dataclass
class Siblings:
    """Split points with what they know of each other's subtrees.

    ``low`` and ``high`` hold the range of distances from point i to subtree j,
    ``least`` and ``most`` the range of squared lengths within subtree j.
    """

    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    least: np.ndarray
    most: np.ndarray

    def reached(self, queries: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """Which subtrees may hold a vector that scores within the window of each query."""
        lows, highs = lows.astype(np.float64), highs.astype(np.float64)
        apart = _distances(queries, self.points)[:, :, None]
        own = (queries * queries).sum(1)[:, None]
        outer = np.sqrt(np.maximum(own + self.most - 2 * lows[:, None], -1) + 1)[:, None, :]
        inner = np.sqrt(np.maximum(own + self.least - 2 * highs[:, None] - 1, 0))[:, None, :]
        slack = 1e-6 * (1 + apart)
        meets = (self.low <= apart + outer + slack) & (self.high >= np.maximum(apart - outer, inner - apart) - slack)
        return meets.all(1) & (own + self.most - 2 * lows[:, None] >= 0)


def _siblings(vectors: np.ndarray, points: np.ndarray) -> tuple[Siblings, np.ndarray]:
    """The siblings over some vectors, and the subtree of each vector; an empty subtree is never reached."""
    apart = _distances(vectors, points)
    owner = apart.argmin(1)
    n = len(points)
    found = Siblings(points, np.full((n, n), np.inf), np.full((n, n), -np.inf), np.full(n, np.inf), np.full(n, -np.inf))
    lengths = (vectors * vectors).sum(1)
    for j in np.unique(owner):
        at = owner == j
        found.low[:, j], found.high[:, j] = apart[at].min(0), apart[at].max(0)
        found.least[j], found.most[j] = lengths[at].min(), lengths[at].max()
    return found, owner


class Tree:
    """The tree over the vectors of one cell, with ``degree`` split points a node and ``leaf`` vectors a leaf at most."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, degree: int, leaf: int):
        self.ids, self.labels, self.vectors, self.degree, self.leaf = ids, labels, vectors, degree, leaf
        self.root = self._grown(np.arange(len(ids)))

    def _grown(self, rows: np.ndarray):
        if len(rows) <= self.leaf:
            return rows
        own = self.vectors[rows]
        siblings, owner = _siblings(own, split_points(own[:: max(1, len(rows) // self.leaf)], self.degree))
        if (owner == owner[0]).all():
            return rows
        return siblings, [self._grown(rows[owner == j]) for j in range(len(siblings.points))]

    def best(self, search: Search) -> None:
        """Offer the search every vector that it can't pass over."""
        self._visit(self.root, search, np.arange(len(search.ids)))

    def _visit(self, node, search: Search, active: np.ndarray) -> None:
        if isinstance(node, np.ndarray):
            for start in range(0, len(node), self.leaf):
                rows = node[start : start + self.leaf]
                search.offer(active, self.ids[rows], self.labels[rows], self.vectors[rows])
            return
        siblings, children = node
        for j, child in enumerate(children):
            # bounds tighten from child to child
            reached = siblings.reached(search.vectors[active], search.floor[active].min(1), search.highs[active].max(1))[:, j]
            if reached.any():
                self._visit(child, search, active[reached])


class Search:
    """A batch of queries, each with the best ``wanted`` scores found in each of its windows."""

    def __init__(self, ids, labels, vectors, lows, highs, wanted: int, same_label: bool):
        self.ids, self.labels, self.vectors, self.highs = ids, labels, vectors, highs
        self.floor, self.same_label = lows.copy(), same_label
        self.scores = np.full((*lows.shape, wanted), _NONE, np.int64)
        self.found = np.zeros((*lows.shape, wanted), np.int64)

    def offer(self, active: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        scores = np.rint(self.vectors[active] @ vectors.T).astype(np.int64)
        fits = ((self.labels[active, None] == labels) == self.same_label) & (self.ids[active, None] != ids)
        for window in range(self.floor.shape[1]):
            good = fits & (scores >= self.floor[active, window, None]) & (scores <= self.highs[active, window, None])
            rows = np.flatnonzero(good.any(1))
            if not len(rows):
                continue
            at = active[rows]
            both = np.hstack([self.scores[at, window], np.where(good[rows], scores[rows], _NONE)])
            names = np.hstack([self.found[at, window], np.broadcast_to(ids, (len(rows), len(ids)))])
            order = np.lexsort((names, -both), axis=1)[:, : self.scores.shape[2]]
            self.scores[at, window] = np.take_along_axis(both, order, 1)
            self.found[at, window] = np.take_along_axis(names, order, 1)
            self.floor[at, window] = np.maximum(self.floor[at, window], self.scores[at, window, -1])

    def results(self) -> pa.RecordBatch:
        query, window, place = np.nonzero(self.scores > _NONE)
        columns = [self.ids[query], window.astype(np.int32), self.found[query, window, place], self.scores[query, window, place]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "window", "id", "score"])


def _windows(column: pa.Array, rows: int) -> np.ndarray:
    """A row of bounds for each query; all queries of a batch are widened to the most windows."""
    lists = column.to_pylist()
    width = max(map(len, lists), default=0)
    return np.array([[*own, *[own[0]] * (width - len(own))] for own in lists], np.int64).reshape(rows, width)


def _searched(dimension: int, shape: tuple[int, int], wanted: int, same_label: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers of a partition that is sorted by cell, the vectors of a cell before its queries."""
    cell, held, tree = None, [], None
    for batch in batches:
        cells, asks = np.asarray(batch["cell"]), batch["query"].to_numpy(zero_copy_only=False).astype(bool)
        cuts = np.flatnonzero(np.r_[True, (cells[1:] != cells[:-1]) | (asks[1:] != asks[:-1])]) if len(cells) else []
        for start, end in zip(cuts, [*cuts[1:], len(cells)]):
            part = batch.slice(start, end - start)
            if cells[start] != cell:
                cell, held, tree = cells[start], [], None
            ids, labels, vectors = np.asarray(part["id"]), np.asarray(part["label"]), _vectors(part["vector"], dimension)
            if not asks[start]:
                held.append((ids, labels, vectors))
            elif held:
                tree = tree or Tree(*map(np.concatenate, zip(*held)), *shape)
                search = Search(ids, labels, vectors, _windows(part["lows"], len(ids)), _windows(part["highs"], len(ids)), wanted, same_label)
                tree.best(search)
                yield search.results()


class Index:
    """The top of the tree over all vectors (``id``, ``label``, ``vector``), which cuts them into cells."""

    def __init__(self, packed: DataFrame, dimension: int):
        self.dimension = dimension
        sample = packed.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
        size = packed.count()
        self.cell_size = max(CELL, int(16 * size**0.5))
        points = split_points(_vectors(sample, dimension), min(REGIONS, -(-size // CELL)))
        self._fit(packed, points)

    def _fit(self, packed: DataFrame, points: np.ndarray) -> None:
        """Ranges between regions over all vectors; tasks send their own ranges, which are joined by minimum and maximum."""
        dimension = self.dimension

        def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own, owner = _siblings(_vectors(batch["vector"], dimension), points)
                for j, rows in zip(*np.unique(owner, return_counts=True)):
                    arrays = [[int(j)], [int(rows)], [own.low[:, j]], [own.high[:, j]], [own.least[j]], [own.most[j]]]
                    yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["region", "size", "low", "high", "least", "most"])

        n = len(points)
        own = packed.mapInArrow(ranges, "region bigint, size bigint, low array<double>, high array<double>, least double, most double")
        joined = own.groupBy("region").agg(
            F.sum("size").alias("size"), F.min("least").alias("least"), F.max("most").alias("most"),
            F.array(*[F.min(F.get("low", F.lit(i))) for i in range(n)]).alias("low"), F.array(*[F.max(F.get("high", F.lit(i))) for i in range(n)]).alias("high"),
        )
        self.top = Siblings(points, np.full((n, n), np.inf), np.full((n, n), -np.inf), np.full(n, np.inf), np.full(n, -np.inf))
        sizes = np.zeros(n, np.int64)
        for row in joined.collect():  # at most one row a region
            j = row.region
            sizes[j], self.top.low[:, j], self.top.high[:, j], self.top.least[j], self.top.most[j] = row.size, row.low, row.high, row.least, row.most
        self.cells = -(-sizes // self.cell_size)
        self.first = np.cumsum(self.cells) - self.cells

    def _placed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch["id"]).astype(np.uint64)
            region = _distances(_vectors(batch["vector"], self.dimension), self.top.points).argmin(1)
            mixed = (ids * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
            cells = self.first[region] + mixed.astype(np.int64) % self.cells[region]
            yield self._visits(batch, np.arange(len(ids)), cells, query=False)

    def _routed(self, home_only: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, rows = _vectors(batch["vector"], self.dimension), batch.num_rows
            if home_only:
                region = _distances(vectors, self.top.points).argmin(1)
                reached = np.arange(len(self.cells)) == region[:, None]
            else:
                reached = self.top.reached(vectors, _windows(batch["lows"], rows).min(1), _windows(batch["highs"], rows).max(1))
            for region in np.flatnonzero(reached.any(0)):
                at = np.flatnonzero(reached[:, region])
                for cell in range(self.first[region], self.first[region] + self.cells[region]):
                    yield self._visits(batch, at, np.full(len(at), cell), query=True)

    def _visits(self, batch: pa.RecordBatch, at: np.ndarray, cells: np.ndarray, query: bool) -> pa.RecordBatch:
        own = batch.take(pa.array(at))
        none = pa.nulls(len(at), pa.list_(pa.int64()))
        windows = [own["lows"], own["highs"]] if query else [none, none]
        columns = [own["id"], own["label"], own["vector"], *windows, pa.array(cells.astype(np.int32)), pa.array(np.full(len(at), query))]
        return pa.RecordBatch.from_arrays(columns, ["id", "label", "vector", "lows", "highs", "cell", "query"])

    def search(self, vectors: DataFrame, queries: DataFrame, wanted: int, same_label: bool, home_only: bool = False) -> DataFrame:
        """The ``wanted`` best vectors in each window of each query: query_id, window, id, score and rank.

        Queries have an ``id``, ``label`` and ``vector`` and, in ``lows`` and
        ``highs``, the bounds of their windows. Equal scores rank by id.
        """
        found = (
            vectors.mapInArrow(self._placed, _VISITS).unionByName(queries.mapInArrow(partial(self._routed, home_only), _VISITS))
            .repartition("cell").sortWithinPartitions("cell", "query")
            .mapInArrow(partial(_searched, self.dimension, (DEGREE, LEAF), wanted, same_label), _FOUND)
        )
        best = Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted)


def _part(number: Column, percent: int, up: bool) -> Column:
    """``percent`` hundredths of a whole number, rounded down or up without fractions."""
    times = number * (-percent if up else percent)
    whole = (times - F.pmod(times, F.lit(100))) / 100
    return (-whole if up else whole).cast("bigint")


def hard_negatives(
    vectors: DataFrame, is_anchor: Callable[[Column], Column], positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels whose scores lie in a window.

    ``vectors`` has an ``id``, a ``label`` and a ``vector``; ``is_anchor`` tells
    anchors by their id. Positives are the ``positives`` best rows of the
    anchor's label. Negatives score from ``low`` to ``high`` percent of the
    positive. Rows lacking an id, a label, a vector or a finite component take
    no part, repeated rows count once, and shorter vectors end in zeros.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score; an anchor without positives or negatives has no rows.
    """
    shared_dir(vectors.sparkSession)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    usable = usable.select(F.col("id").cast("bigint"), F.col("label").cast("bigint"), "vector")
    dimension = usable.agg(F.max(F.size("vector"))).first()[0]
    if not dimension:
        none = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
        return vectors.sparkSession.createDataFrame([], none)
    packed = usable.mapInArrow(partial(_packed, dimension), _PACKED).distinct().checkpoint()
    index = Index(packed, dimension)
    anchors = packed.where(is_anchor(F.col("id")))

    def asked(lows: Column, highs: Column) -> list[Column]:
        return [F.col("id"), F.col("label"), F.col("vector"), lows.alias("lows"), highs.alias("highs")]

    # The best in the anchor's own region bound the search everywhere else.
    top = F.array(F.lit(-_NONE))
    near = index.search(packed, anchors.select(*asked(F.array(F.lit(_NONE + 1)), top)), positives, same_label=True, home_only=True)
    bounds = near.where(F.col("rank") == positives).select(F.col("query_id").alias("id"), F.col("score").alias("bound"))
    bounded = anchors.join(bounds, "id", "left").select(*asked(F.array(F.coalesce("bound", F.lit(_NONE + 1))), top))
    best = index.search(packed, bounded, positives, same_label=True).checkpoint()

    windows = best.groupBy(F.col("query_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("best"))
    narrowed = anchors.join(windows, "id").select(
        *asked(F.transform("best", lambda b: _part(b["score"], low, up=True)), F.transform("best", lambda b: _part(b["score"], high, up=False)))
    )
    found = index.search(packed, narrowed, negatives, same_label=False).select(
        F.col("query_id").alias("anchor_id"), (F.col("window") + 1).alias("place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    pairs = best.select(F.col("query_id").alias("anchor_id"), F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(pairs, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
