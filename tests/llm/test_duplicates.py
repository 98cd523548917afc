import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import functions as F

from matchday.llm import fingerprints, repeats, simhash
from matchday.llm.common import pick
from matchday.llm.components import components
from matchday.llm.decontamination import leaked_passages
from matchday.llm.repeats import matching_statistics, without_repeats


def test_repeated_strings_by_brute_force(docs):
    texts = pick(docs, id="doc_id", text="text")
    given = [(row.id, (row.text or "").encode()) for row in texts.collect()]
    for length in (64, 200):
        seen = Counter(raw[i : i + length] for _, raw in given for i in range(len(raw) - length + 1))
        wanted = Counter()
        for own, raw in given:
            gone = np.zeros(len(raw), bool)
            for i in range(len(raw) - length + 1):
                if seen[raw[i : i + length]] > 1:
                    gone[i : i + length] = True
            kept = bytes(b for b, g in zip(raw, gone) if not g)
            spans = sum(1 for i in range(len(raw)) if gone[i] and (i == 0 or not gone[i - 1]))
            wanted[own, len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()] += 1
        got = without_repeats(texts, length).collect()
        assert Counter((r.id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got) == wanted
    assert without_repeats(texts.where("false")).count() == 0


def test_repeated_strings_with_rows_in_another_order_each_time(texts):
    own = {"length": 64, "buckets": 2}
    chunks = [pa.table({"id": list(range(n, len(texts), 2)), "text": [text or "" for text in texts[n::2]]}) for n in (0, 1)]
    rng = np.random.default_rng(8)

    def cleaned(order) -> dict:
        def grouped(tables, by):
            rows = pa.concat_tables(tables)
            return {n: order(rows.filter(pc.equal(rows[by], n))) for n in (0, 1)}

        keys = [(pa.scalar(n),) for n in (0, 1)]

        def judged():
            parts = grouped([repeats._described(keys[n], order(chunks[n]), **own) for n in (0, 1)], "bucket")
            return [repeats._judged(keys[n], parts[n]) for n in (0, 1)]

        said = grouped(judged(), "chunk")
        sent = grouped([repeats._sent(keys[n], order(chunks[n]), said[n], **own) for n in (0, 1)], "bucket")
        marks = [repeats._indexed(keys[n], sent[n], 64) for n in (0, 1)]
        answers = grouped([pa.concat_tables([*judged(), *marks], promote_options="default")], "chunk")
        found = [repeats._cleaned(keys[n], order(chunks[n]), answers[n], **own).to_pylist() for n in (0, 1)]
        return {row["id"]: row for rows in found for row in rows}

    plain = cleaned(lambda rows: rows)
    assert sum(row["n_removed"] for row in plain.values()) > 0
    assert cleaned(lambda rows: rows.take(rng.permutation(len(rows)))) == plain


def test_matching_statistics_by_brute_force():
    rng = np.random.default_rng(4)
    for _ in range(60):
        segments = list({bytes(rng.integers(97, 99, int(rng.integers(3, 25))).astype(np.uint8)) for _ in range(int(rng.integers(1, 6)))})
        found = matching_statistics(segments)
        places = [(s, i) for s in segments for i in range(len(s) + 1)]
        for at, (s, i) in enumerate(places):
            longest = max((n for n in range(len(s) - i + 1) for o in segments for j in range(len(o)) if (o, j) != (s, i) and o[j : j + n] == s[i : i + n]), default=0)
            assert min(found[at], len(s) - i) == longest


def _plain_simhash(text: str, words: int) -> int:
    tokens = text.encode().lower().split()
    shingles = [b" ".join(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_and_links_by_brute_force(spark, texts):
    assert all(simhash.simhash(text or "", 4) == _plain_simhash(text or "", 4) for text in texts)
    rng = np.random.default_rng(3)
    prints = [int(x) for x in rng.integers(0, 2**63, 60)]
    for n in range(300):  # chains and clusters of fingerprints a few bits apart
        changed = prints[int(rng.integers(0, len(prints)))]
        for bit in rng.integers(0, 64, int(rng.integers(0, 7))):
            changed ^= 1 << int(bit)
        prints.append(changed)
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    for bits in (0, 4):
        least = list(range(len(prints)))
        for _ in prints:
            before = list(least)
            for i, a in enumerate(prints):
                least[i] = min(least[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= bits)
            if least == before:
                break
        got = simhash.near_duplicates(spark.createDataFrame(list(enumerate(signed)), "id bigint, fingerprint bigint"), bits)
        assert {r.id: r.component_id for r in got.collect()} == dict(enumerate(least))
    assert simhash.near_duplicates(spark.createDataFrame([], "id bigint, fingerprint bigint"), 4).count() == 0


def test_large_groups_are_connected_without_all_pairs():
    prints = np.array([1 << i | 1 << j for i in range(30) for j in range(i)], np.uint64)
    links = simhash._links(np.zeros(len(prints), np.int64), prints, np.ones(len(prints), bool), 4)
    assert len(prints) - 1 == links.shape[1]


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {(r.node, r.root) for r in components(links).collect()} == {(n, 0) for n in range(200)}


def test_fingerprints_tell_edits_from_other_texts(texts):
    prose = texts[:40]
    for text, other in zip(prose, prose[1:]):
        own, edited = fingerprints.fingerprint(text), fingerprints.fingerprint(text[: len(text) * 4 // 5] + other[:40])
        assert fingerprints.likeness(own, own) == 1
        assert 1 > fingerprints.likeness(own, edited) > fingerprints.likeness(own, fingerprints.fingerprint(other)) >= 0
    assert set(fingerprints.fingerprint("")) == {"0"}


def test_leaks_are_found_in_spite_of_replaced_words(spark, texts):
    item = " ".join(f"word{n}" for n in range(40))
    replaced = item.replace("word7 ", "other ").replace("word21 ", "other ").upper()
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (4, "one two three four five six seven")], "item_id bigint, text string")
    rows = [(0, f"{texts[0]} {item} {texts[1]}"), (1, replaced.replace(" ", ", ")), (2, texts[2]), (3, None), (4, ""), (5, "too short"),
            (6, item[:60]), (None, item), (7, "so one two three four five six seven"), (0, f"{texts[0]} {item} {texts[1]}")]
    found = leaked_passages(spark.createDataFrame(rows, "id bigint, text string"), benchmark).collect()
    assert sorted((str(r.id), r.item_id) for r in found) == [("0", 1), ("1", 1), ("7", 4), ("None", 1)]


def test_leaks_from_the_middle_of_an_item(spark, texts):
    item = [f"word{n}" for n in range(40)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    # as many words as the id says, between others
    rows = [(n, " ".join([texts[0], *item[11 : 11 + n], texts[1]])) for n in (9, 13, 15, 17, 22)]
    found = leaked_passages(spark.createDataFrame(rows, "id bigint, text string"), benchmark).collect()
    assert sorted((r.id, r.n_words, r.similarity) for r in found) == [(n, n, 1.0) for n in (13, 15, 17, 22)]
