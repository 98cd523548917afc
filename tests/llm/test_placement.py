"""Shards and the dataset manifest."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchday.llm import manifest
from matchday.llm.sharding import shard_of, with_slots


def test_a_new_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(40_000).select("id", shard_of(F.col("id"), [1, 1, 2, 4]).alias("old"), shard_of(F.col("id"), [1, 1, 2, 4, 2]).alias("new"))
    moved = Counter((r.old, r.new) for r in rows.collect())
    assert all(old == new or new == 4 for old, new in moved)
    sizes = Counter()
    for (old, new), n in moved.items():
        sizes[old] += n
        sizes["new"] += n * (new == 4)
    assert [sizes[s] / 5000 for s in range(4)] == pytest.approx([1, 1, 2, 4], rel=0.05)
    assert sizes["new"] / 40_000 == pytest.approx(0.2, rel=0.05)
    named = spark.range(200).select(shard_of(F.col("id"), {7: 1.0, 9: 1.0}).alias("s")).distinct().collect()
    assert {r.s for r in named} == {7, 9}
    with pytest.raises(ValueError):
        shard_of(F.col("id"), [1, 0])


def test_slots_have_no_gaps(spark):
    rows = spark.createDataFrame([(n % 3 if n % 5 else None, n // 7, "x") for n in range(500)], "shard int, n int, `SHARD no` string").repartition(7)
    got = with_slots(rows).collect()
    assert Counter((r.shard, r.n) for r in got) == Counter((r.shard, r.n) for r in rows.collect())
    for shard in (None, 0, 1, 2):
        own = sorted(r.slot for r in got if r.shard == shard)
        assert own == list(range(len(own)))
    assert with_slots(rows.where("false")).count() == 0


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root over some leaves, and the siblings of each."""
    beside, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for leaf, place in enumerate(at):
            beside[leaf] += leaves[place ^ 1 : (place ^ 1) + 1]
        leaves, at = [_hash(*leaves[i : i + 2]) for i in range(0, len(leaves), 2)], [place // 2 for place in at]
    return leaves[0], beside


@pytest.mark.parametrize("height", [2, 3, 12])
def test_proofs_by_brute_force(spark, monkeypatch, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)
    sizes = {None: 1, "": 2, "B": 67, "a": 33, "é": 5, **{f"g{n}": 1 for n in range(9)}}
    rows = [(group, key if key != 3 else None, _hash(str(group), str(key))) for group, n in sizes.items() for key in range(n)]
    rows += [rows[10]] * 3 + [("B", 11, _hash("another row of the same key"))]
    claims = [(*row, _hash("changed") if n % 7 == 0 else row[2]) for n, row in enumerate(rows)]
    wanted, trees = [], []
    for group in sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode())):
        own = sorted((c for c in claims if c[0] == group), key=lambda c: (c[1] is not None, c[1] or 0, c[2]))
        trees.append((own, *_tree([c[2] for c in own])))
    root, above = _tree([t[1] for t in trees])
    for (own, subroot, beside), upper in zip(trees, above):
        for (_, key, leaf, claimed), lower in zip(own, beside):
            wanted.append((str(key), leaf, subroot, root, len(lower + upper), claimed == leaf))
    given = spark.createDataFrame(claims, "group string, key bigint, leaf string, claimed string").repartition(5)
    got = manifest.proofs(given).collect()
    assert Counter((str(r.key), r.leaf, r.subroot, r.root, len(r.proof), r.folded_root == root) for r in got) == Counter(wanted)
    proofs = {(leaf[2], *lower, *upper) for (own, _, beside), upper in zip(trees, above) for leaf, lower in zip(own, beside)}
    assert {(r.leaf, *r.proof) for r in got} == proofs
    assert manifest.proofs(given.where("false")).count() == 0


def test_each_lacking_node_is_named_once():
    rng = np.random.default_rng(3)
    for size in (1, 2, 5, 16, 37):
        digests = [_hash(str(n)) for n in range(size)]
        whole = [dict(enumerate(digests)), *[{} for _ in range(manifest.levels(size))]]
        manifest.derived_nodes(whole, size)
        chosen = np.unique(rng.integers(0, size, 4))
        lacking = manifest.missing_nodes(chosen, size)
        assert len(set(lacking)) == len(lacking)
        known = [{} for _ in whole]
        known[0] = {int(place): digests[place] for place in chosen}
        assert all(place not in known[0] for height, place in lacking if height == 0)
        for height, place in lacking:
            known[height][place] = whole[height][place]
        manifest.derived_nodes(known, size)
        root, beside = _tree(digests)
        for place in map(int, chosen):
            own = manifest.siblings(known, place, size)
            assert [d for d in own if d] == beside[place] and manifest.folded(digests[place], place, own) == root


def test_row_digests_tell_missing_values_and_borders_apart(spark):
    rows = [("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("", "é"), ("", None)]
    got = spark.createDataFrame(rows, "x string, y string").select(manifest.leaf_digest(F.col("x"), F.col("y")).alias("d")).collect()
    told = lambda v: "-" if v is None else f"{len(v.encode())}:{v}"
    assert [r.d for r in got] == [_hash(told(x), told(y)) for x, y in rows]
