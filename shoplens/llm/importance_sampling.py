"""Draws the documents that look most like a target text collection, by importance weights on hashed word runs.

Both collections are counted in the same hashed buckets. A bucket that is more frequent in the target than in the corpus raises the
weight of the documents that hold it. Noise from each document's id turns the heaviest weights into a random sample in proportion to
the weights (the Gumbel top-k rule), so a rerun draws the same documents.

A 256-byte table puts a text's UTF-8 bytes in lower case and blanks everything but letters, digits and characters beyond ASCII, so one
``split`` gives the words. The CRC-32 of a run of words continues that of the run without its last word.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplens.session import run_folder

_TABLE = bytes(byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)).lower()
#: Bytes of a text that are split into words at once.
SLICE_BYTES = 1 << 20


def run_buckets(text: bytes | None, longest: int, buckets: int) -> Iterator[tuple[int, list[int]]]:
    """The text slice by slice: its number of words, and the bucket of each run of 1 to ``longest`` words that ends in it."""
    data, at, before = (text or b"").translate(_TABLE), 0, []
    while at < len(data):
        end = data.find(b" ", at + SLICE_BYTES)
        end = len(data) if end < 0 else end
        words = before + data[at:end].split()
        hashes = list(map(zlib.crc32, words))
        found = hashes[len(before):]
        following = [b" " + word for word in words] if longest > 1 else []
        for length in range(2, longest + 1):
            hashes = list(map(zlib.crc32, following[length - 1:], hashes))
            found += hashes[max(0, len(before) - length + 1):]
        yield len(words) - len(before), [value % buckets for value in found]
        before, at = words[len(words) - min(longest - 1, len(words)):], end


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> list[int]:
    """How many word runs of all texts (the only column) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                for _, found in run_buckets(text.as_py(), longest, buckets):
                    counts.update(found)
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())], ["bucket", "n"])

    counts = dict(texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect())
    return [counts.get(bucket, 0) for bucket in range(buckets)]


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """1,000 times the log ratio of each bucket's share in the target to that in the corpus, rounded down; every bucket counts once more."""
    corpus_total, target_total = float(sum(corpus) + len(corpus)), float(sum(target) + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * corpus_total / ((s + 1) * target_total))) for s, t in zip(corpus, target)], np.int64)


def importance_scores(docs: DataFrame, gains: np.ndarray, longest: int, seed: int) -> DataFrame:
    """``id, n_words, n_features, weight, score`` of each row of ``docs`` (``id, text``)."""
    known = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())):
                n_words = n_features = weight = 0
                for words, found in run_buckets(text.as_py(), longest, len(known.value)):
                    n_words, n_features, weight = n_words + words, n_features + len(found), weight + int(known.value[found].sum())
                draw = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
                noise = math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))
                rows.append((n_words, n_features, weight, weight + noise))
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(column, pa.int64()) for column in columns)],
                                             ["id", "n_words", "n_features", "weight", "score"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(score, f"id {id_type}, n_words long, n_features long, weight long, score long")


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1, buckets: int = 10_000,
                      seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_features, weight, score, rank`` of every document; ``rank`` counts from 1 and is NULL for documents that aren't drawn.

    ``percent`` % (rounded down) of the documents with ``min_words`` words or more are drawn, highest scores first, equal ones by the smaller
    id. A NULL or empty text has no features and weight 0. Rows that repeat an id are documents of their own; a NULL id comes
    last among equal scores. Either table may be empty; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(texts.select("text"), longest, buckets), bucket_counts(target.select(text_col), longest, buckets))
    folder = run_folder(spark, "importance-sample")
    importance_scores(texts, gains, longest, seed).write.parquet(f"{folder}/scores")

    # A row's rank is its place in its range of scores, after the rows of all ranges before.
    order = [F.col("open").desc(), F.col("score").desc(), F.col("id").asc_nulls_last()]
    (spark.read.parquet(f"{folder}/scores").withColumn("open", F.col("n_words") >= min_words).repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("range", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) + 1)
     .write.parquet(f"{folder}/ranges"))
    ranges = spark.read.parquet(f"{folder}/ranges")
    sizes = ranges.groupBy("range").agg(F.count("*").alias("rows"), F.count_if("open").alias("open")).orderBy("range").collect()
    drawn = percent * sum(row.open for row in sizes) // 100
    starts = np.cumsum([0, *(row.rows for row in sizes)]).tolist()
    before = spark.createDataFrame([(row.range, start) for row, start in zip(sizes, starts)], "range int, before long")
    rank = F.col("before") + F.col("place")
    return (ranges.join(F.broadcast(before), "range")
            .select(F.col("id").alias(id_col), "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")))


def sample_documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    return importance_sample(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
