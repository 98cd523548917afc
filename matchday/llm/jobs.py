"""The text operators applied to the whole ``documents`` table of a folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm import quality, toxicity
from matchday.llm.byte_pairs import BytePairs
from matchday.llm.common import documents, pick, remainder, whole
from matchday.llm.decontamination import leaked_passages
from matchday.llm.katz import scored_texts
from matchday.llm.manifest import proofs
from matchday.llm.repeats import without_repeats
from matchday.llm.samples import labelled_texts
from matchday.llm.sharding import shard_of, with_slots
from matchday.llm.simhash import near_duplicates, simhash_column
from matchday.llm.surrogates import with_surrogates
from matchday.llm.token_counts import token_counter


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_pair_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of each document and the text decoded from them, both as digests.

    Returns doc_id, n_tokens, ids_sha256 (decimal ids joined by commas) and
    decoded_sha256 (equal to the digest of the text's own bytes).
    """
    pairs = BytePairs(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = documents(spark, source_dir).select("doc_id", pairs.round_trip(F.col("text")).alias("own"))
    return encoded.select(
        "doc_id",
        F.size("own.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("own.ids").cast("array<string>")), 256).alias("ids_sha256"),
        "own.decoded_sha256",
    )


def token_count_report(spark: SparkSession, source_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit`` tokens."""
    count = token_counter(spark, tokenizer_file("word_bpe_49k.json"))
    return (
        documents(spark, source_dir)
        .select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), count(F.col("text")).alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def quality_model(spark: SparkSession, source_dir: str, per_class: int = 3000) -> quality.FactorisationMachine:
    """The quality classifier, trained on at most ``per_class`` documents a class whose id has a remainder other than 0."""
    texts, labels, share = labelled_texts(spark, source_dir, "quality", remainder("doc_id", 5) != 0, per_class, longest=20_000)
    return quality.fit(texts, labels, metadata=[(len(text),) for text in texts], share=share)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is of good quality, with those held out of training marked.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.3).
    """
    model = quality_model(spark, source_dir)
    return _scored(documents(spark, source_dir), model.column(F.col("text"), F.length("text")), remainder("doc_id", 5) == 0, 0.3)


def toxicity_scores(spark: SparkSession, source_dir: str, per_class: int = 3000) -> DataFrame:
    """How likely each document is toxic, with those held out of training marked.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.7).
    """
    sample = labelled_texts(spark, source_dir, "toxic", remainder("doc_id", 3) != 1, per_class, longest=20_000)
    return _scored(documents(spark, source_dir), toxicity.fit(*sample).column(F.col("text")), remainder("doc_id", 3) == 1, 0.7)


def _scored(docs: DataFrame, score: Column, held_out: Column, threshold: float) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str, words: int = 4, bits: int = 4) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id among the documents that it reaches over near ones."""
    docs = documents(spark, source_dir).select(F.col("doc_id").alias("id"), simhash_column(F.col("text"), words).alias("fingerprint"))
    return near_duplicates(docs, bits).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that repeat a passage of a benchmark item: doc_id, item_id, n_words and similarity of the passage."""
    benchmark = pick(spark.read.parquet(f"{source_dir}/benchmark.parquet"), item_id="item_id", text="text")
    return leaked_passages(documents(spark, source_dir).withColumnRenamed("doc_id", "id"), benchmark).withColumnRenamed("id", "doc_id")


def surrogate_key() -> str:
    """The secret that surrogates depend on: SURROGATE_KEY of the environment, or one drawn for this run alone."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def documents_with_surrogates(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced: doc_id, text and n_replaced."""
    return with_surrogates(documents(spark, source_dir), surrogate_key()).select("doc_id", "text", "n_replaced")


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's probability under a Katz backoff model of those whose id has a remainder other than 2.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.
    """
    docs = documents(spark, source_dir).withColumnRenamed("doc_id", "id")
    return scored_texts(docs, remainder("id", 7) != 2).select(
        F.col("id").alias("doc_id"), (~F.col("training")).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score",
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document once every string of 200 bytes that occurs again is removed.

    Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256.
    """
    cleaned = without_repeats(documents(spark, source_dir).withColumnRenamed("doc_id", "id"), length=200)
    return cleaned.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, source_dir: str, shards: int = 16) -> DataFrame:
    """The shard of each document and its place there, decided by its id and the number of shards.

    Returns doc_id, size (bytes of the text and one more), text_crc32, law (the
    rule that holds: ``key``), shard, slot and grown_shard, its shard if there
    were one more. Documents without an id are placed by their text.
    """
    text = F.col("text").cast("binary")
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.col("doc_id"))
    placed = documents(spark, source_dir).select(
        "doc_id", (F.octet_length("text") + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(key, [1.0] * shards).alias("shard"), shard_of(key, [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return with_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def manifest_proofs(rows: DataFrame) -> DataFrame:
    """Check rows (``doc_id``, ``lang``, digests ``leaf`` and ``claimed``) against the manifest of all their leaves, by language.

    Returns doc_id, leaf, subroot, root, proof_sha256, folded_root and verified.
    """
    return proofs(rows.withColumnsRenamed({"doc_id": "key", "lang": "group"})).select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
