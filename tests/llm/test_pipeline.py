"""The stages of the corpus pipeline over a folder of tables made up for the test."""

import random
from collections import Counter

import corpus_pipeline as pipeline
import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, TEXT string, row bigint, digest string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    spark.conf.set("spark.sql.caseSensitive", "true")  # so that column names may differ in case only
    rng = random.Random(8)
    words = ["".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 8))) for _ in range(300)]
    prose = [" ".join(rng.choices(words, k=60)) for _ in range(60)]
    item = " ".join(f"leaked{n}" for n in range(30))
    texts = [*prose, prose[3], prose[3], f"{prose[4]} {item}", "Mr. K. and Mr. L. met Mrs Ada Novak; write to k@mail.example.org", None, "", "x " * 9000]
    junk = [" ".join(w.upper() + "!!" for w in t.split()) for t in prose[:30]]
    rows = [(i, t, "en", None, len(t or ""), "clash", 7, "clash") for i, t in enumerate(texts + junk)]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([*rows, rows[5], (None, prose[6], *rows[6][2:])], SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < len(texts)), 0) for i in [*range(60), *range(len(texts), len(rows))]]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    yield str(path)
    spark.conf.unset("spark.sql.caseSensitive")


def _rows(df):
    return Counter((r[0], r[1]) for r in df.collect())


def test_stages_keep_columns_and_drop_what_they_should(spark, folder, tokenizer_dir):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    given = _rows(docs)
    kept = {name: stage(spark, docs, folder) for name, stage in pipeline.STAGES}
    assert all(df.columns == docs.columns for name, df in kept.items() if name != "tokens")
    good = _rows(kept["quality"])
    assert not good - given and sum(n for (_, text), n in good.items() if text and "!!" in text) <= 2 and sum(good.values()) >= 60
    groups = Counter(text or "" for (_, text), n in _rows(kept["near duplicates"]).items() for _ in range(n))
    assert set(groups.values()) == {1} and len(groups) > 60
    leaked = given - _rows(kept["benchmark leaks"])
    assert [text for _, text in leaked] == [text for _, text in given if text and "leaked3" in text]
    clean = _rows(kept["personal data"])
    assert sum(clean.values()) == sum(given.values()) and sum((given - clean).values()) == 1 and not any("Novak" in (t or "") for _, t in clean)
    tokens = kept["tokens"].collect()
    assert len(tokens) == sum(given.values()) and all(r.decodes_back and r.n_tokens == len(r.token_ids) for r in tokens)


def test_one_document_of_each_group_stays_however_the_input_is_cut(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stage = pipeline.keep_one_of_each_group(spark, docs, folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "23")
    try:
        kept = _rows(stage)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert set(Counter(text or "" for _, text in kept.elements()).values()) == {1}
    assert kept == _rows(pipeline.keep_one_of_each_group(spark, docs, folder))


def test_stages_take_an_empty_table(spark, folder, tokenizer_dir):
    none = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
