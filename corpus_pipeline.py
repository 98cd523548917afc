"""From raw documents to training tokens.

Five stages, each written to the session's shared folder and read again by the
next: drop text of poor quality, keep one document of each group of near
duplicates, drop documents that give benchmark items away, replace personal
data, and encode what is left. All but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.byte_pairs import BytePairs
from matchday.llm.common import Renamed, numbered, pick, whole
from matchday.llm.decontamination import leaked_passages
from matchday.llm.jobs import quality_model, surrogate_key, tokenizer_file
from matchday.llm.simhash import near_duplicates, simhash_column
from matchday.llm.surrogates import with_surrogates
from matchday.workspace import fresh_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches 0.3; a missing text counts as empty."""
    table = Renamed(docs)
    text = whole("text")
    return table.restore(table.rows.where(quality_model(spark, sf_dir).column(text, F.length(text)) >= 0.3))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates (four-word shingles, four bits); texts without words are one group."""
    table = Renamed(docs)
    rows = numbered(table.rows)
    prints = rows.select(F.col("row").alias("id"), simhash_column(F.col("text"), 4).alias("fingerprint"))
    others = near_duplicates(prints, 4).where("id <> component_id").select(F.col("id").alias("row"))
    return table.restore(rows.join(others, "row", "left_anti"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    table = Renamed(docs)
    benchmark = pick(spark.read.parquet(f"{sf_dir}/benchmark.parquet"), item_id="item_id", text="text")
    # Equal texts leak the same passages, so a digest of the text tells them as well as a row would.
    rows = table.rows.withColumn("digest", F.md5(whole("text").cast("binary")))
    leaks = leaked_passages(rows.select(F.col("digest").alias("id"), "text"), benchmark).select(F.col("id").alias("digest")).distinct()
    return table.restore(rows.join(leaks, "digest", "left_anti"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates in place of personal data and secrets; a missing text stays missing."""
    table = Renamed(docs)
    return table.restore(with_surrogates(table.rows, surrogate_key()))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    pairs = BytePairs(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = pick(docs, doc_id="doc_id", text="text").select("doc_id", whole("text").alias("text")).withColumn("own", pairs.round_trip(F.col("text")))
    return encoded.select(
        "doc_id",
        F.col("own.ids").alias("token_ids"),
        F.size("own.ids").alias("n_tokens"),
        (F.col("own.decoded_sha256") == F.sha2("text", 256)).alias("decodes_back"),
    )


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
