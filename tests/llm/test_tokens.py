import os

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchday.llm.byte_pairs import BytePairs, TreeCodec
from matchday.llm.common import pick
from matchday.llm.token_counts import token_counter


def test_tree_gives_the_tokens_of_the_whole_text(tokenizer_dir, texts):
    with open(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    for leaf in (7, 64, 8192):
        codec = TreeCodec(ranks, leaf_chars=leaf)
        for text in filter(None, texts):
            ids = codec.encode(text)
            assert ids.tolist() == codec._encoding.encode_ordinary(text)
            assert codec.decode(ids) == text.encode()


def test_encode_and_decode_columns(spark, docs, tokenizer_dir):
    pairs = BytePairs(spark, os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))
    own = pick(docs, doc_id="doc_id", text="text").withColumn("ids", pairs.encode(F.col("text"))).withColumn("back", pairs.decode(F.col("ids")))
    for row in own.collect():
        assert (row.ids is None) == (row.text is None)
        assert row.text is None or bytes(row.back) == row.text.encode()
    assert own.where("false").count() == 0


def test_counts_equal_the_librarys(spark, docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    counted = pick(docs, text="text").withColumn("n", token_counter(spark, path)(F.col("text"))).collect()
    assert len(counted) == docs.count()
    for row in counted:
        assert row.n == len(library.encode(row.text or "", add_special_tokens=False).ids)
