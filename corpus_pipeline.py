"""Turns raw documents into packed token sequences for language-model training.

Toxic documents go, then passages that occurred before, near copies, and documents that hold a benchmark's items; what is left is
packed. Each stage takes the documents that the one before it kept and may be run alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplens.llm import decontamination, line_dedup, ngram_join, packing, toxicity
from shoplens.session import run_folder


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit; those without words are kept, and rows that repeat are treated alike."""
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    return toxicity.toxicity_scores(rows, toxicity.training_labels(spark, sf_dir)).where(F.col("score") < toxicity.TOXIC).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occurred before; those with nothing else go. ``n_chars``, if there, follows the text.

    NULL and empty texts, and rows without an id, stay as they are.
    """
    cleaned = line_dedup.drop_repeated_windows(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))).where("n_removed = 0 or n_removed < n_lines")
    columns = {name: F.col("row").getField(name) for name in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        length = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(columns["n_chars"])
        columns["n_chars"] = length.cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*(column.alias(name) for name, column in columns.items()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once for each text that has this id.

    NULL and empty texts are nobody's duplicates, and rows without an id only of rows with the same text.
    """
    copies = ngram_join.near_duplicate_groups(docs).where("component_id != doc_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, edited ones included."""
    leaks = decontamination.find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``. Each result is written to the session's shared folder before the next stage."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
