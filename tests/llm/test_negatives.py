import numpy as np
import pytest
from pyspark.sql import functions as F

from matchday.llm import hard_negatives as tree

SCHEMA = "id bigint, label int, vector array<float>"


def _by_hand(rows, every, positives=5, negatives=10):
    usable = {r for r in rows if None not in r and None not in r[2] and np.isfinite(r[2]).all()}
    width = max((len(r[2]) for r in usable), default=0)
    whole = sorted((i, label, np.floor(256 * np.array([*v, *[0] * (width - len(v))], np.float32).astype(float)).astype(int)) for i, label, v in usable)
    wanted = []
    for i, label, v in whole:
        if i % every:
            continue
        scored = sorted((-int(v @ w), j, other) for j, other, w in whole if j != i)
        for score, j, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [s for s in scored if s[2] != label and -30 * score <= -100 * s[0] <= -90 * score][:negatives]
            wanted += [(i, j, rank, k, -score, -other) for rank, (other, k, _) in enumerate(fitting, 1)]
    return sorted(wanted)


@pytest.fixture
def small_cells(monkeypatch):
    """Sizes so small that a few hundred rows fill many regions, cells and leaves."""
    for name, size in (("CELL", 40), ("LEAF", 8), ("DEGREE", 4), ("SAMPLE", 100)):
        monkeypatch.setattr(tree, name, size)


def test_negatives_by_brute_force(spark, small_cells):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 5))
    rows = []
    for i in range(600):
        vector = centres[rng.integers(6)] + rng.normal(size=5) * 0.6
        rows.append((i, int(rng.integers(4)), tuple(map(float, (vector / np.linalg.norm(vector)).astype(np.float32)))))
    rows += [(600 + i, i % 3, rows[7][2]) for i in range(200)]  # one vector many times over
    rows += [(1000, None, rows[0][2]), (1001, 1, None), (1002, 1, (0.1, None, 0.2)), (1003, 1, (float("nan"),) * 5), (1004, 2, (float("inf"),) * 5)]
    rows += [(None, 1, rows[1][2]), (1020, 1, (0.5, 0.5)), (1040, 1, ()), rows[20], rows[20], (1060, 9, rows[3][2])]
    got = tree.hard_negatives(spark.createDataFrame(rows, SCHEMA), lambda i: i % 20 == 0)
    wanted = _by_hand(rows, 20)
    assert len(wanted) > 1000 and sorted(map(tuple, got.collect())) == wanted
    few = rows[:3]
    assert sorted(map(tuple, tree.hard_negatives(spark.createDataFrame(few, SCHEMA), lambda i: i >= 0).collect())) == _by_hand(few, 1)


def test_no_vectors_no_negatives(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert tree.hard_negatives(none, lambda i: i % 2 == 0).count() == 0
    alone = spark.createDataFrame([(1, 1, [0.5])], SCHEMA)
    assert tree.hard_negatives(alone, lambda i: F.lit(True)).count() == 0


def test_subtrees_far_from_the_window_are_passed_over():
    rng = np.random.default_rng(2)
    near, far = (np.rint(rng.normal(size=(300, 4)) * 5 + centre) for centre in (200, -200))
    vectors = np.vstack([near, far])
    points = vectors[[0, 300]]
    siblings, owner = tree._siblings(vectors, points)
    scores = near[:5] @ near.T
    reached = siblings.reached(near[:5], scores.min(1), scores.max(1))
    assert reached[:, owner[0]].all() and not reached[:, owner[300]].any()
