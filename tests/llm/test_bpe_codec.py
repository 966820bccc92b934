"""Encoding and decoding in Spark's own functions against the library that the rank files are made for, on texts made up here."""

import os
import random

import pytest
import tiktoken

from pyspark.sql import functions as F

from shoplens.llm import bpe_codec
from shoplens.llm.byte_bpe import SPLIT_PATTERN

RANDOM = random.Random(13)


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def ranks(request):
    return bpe_codec.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def texts():
    alphabets = ["ab", "a", " a", "=-", "etaoin shrdlu", "'sdltrvem x", "\n\r\t   x", "éßñüж漢字🎉́", "0123½ ²a", "퟿￿\U0001f600 z"]
    made = ["".join(RANDOM.choices(alphabet, k=RANDOM.randint(1, 60))) for alphabet in alphabets for _ in range(40)]
    newer = "ࡰࡱ \U00031350\U00031351x"  # letters that older Unicode tables lack
    return [None, "", "<|endoftext|> don't we'll", "a" * 20_000, " " * 3000 + "x", "word " * 30_000, "\x00\x01!\x7f\U0010ffff\U000fffff", newer, *made]


def test_equals_the_library_and_decodes(spark, ranks, monkeypatch):
    monkeypatch.setattr(bpe_codec, "FREQUENT", 50)  # most words are folded where they stand
    own = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [(i, text, "a", "b", "c") for i, text in enumerate(texts())]
    rows.append(rows[-1])
    codec = bpe_codec.BpeCodec(ranks)
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, tokens string, ids string").repartition(4)
    encoded = bpe_codec.encode_texts(docs, codec)
    assert encoded.columns == ["doc_id", "ids"]
    found = encoded.select("doc_id", "ids", codec.decode(F.col("ids")).alias("decoded"), codec.pack(F.col("ids")).alias("packed")).collect()
    assert sorted(row.doc_id for row in found) == sorted(row[0] for row in rows)
    for row in found:
        text = rows[row.doc_id][1] or ""
        assert row.ids == own.encode_ordinary(text), repr(text[:60])
        assert bytes(row.decoded) == text.encode()
        assert bytes(row.packed) == b"".join(token.to_bytes(4, "little") for token in row.ids)


def test_no_documents(spark, ranks):
    assert bpe_codec.encode_texts(spark.createDataFrame([], "doc_id long, text string"), bpe_codec.BpeCodec(ranks)).count() == 0


def test_gathers_no_words_beforehand(spark, ranks):
    docs = spark.range(20).selectExpr("id AS doc_id", "concat('made-up', id) AS text")
    spark.sparkContext.setJobGroup("encoding", "encoding")
    try:
        bpe_codec.encode_texts(docs, bpe_codec.BpeCodec(ranks))
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("encoding")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
