"""Byte-level BPE encoding and decoding of texts from a file of ranked byte strings.

Spark splits the texts into words and decodes the tokens. Between the two, each batch of rows has its distinct words merged once, and a task
remembers many of them. No text leaves its task, and the driver holds nothing but the ranks.
"""

from __future__ import annotations

import base64
import json
import os
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

#: Words whose tokens a task remembers, and the bytes that each may have. Other words cost time, not results.
FREQUENT, LONGEST = 1 << 18, 32


def _newer(kind: str) -> str:
    """A class of the characters of a kind that Python knows of and the JVM's older Unicode tables may lack."""
    known = [code for code in range(0x100, 0x40000) if unicodedata.category(chr(code))[0] == kind]
    runs = [[code for _, code in run] for _, run in groupby(enumerate(known), lambda item: item[1] - item[0])]
    return rf"[\p{{Cn}}&&[{''.join(rf'\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}' for run in runs)}]]"


def split_pattern() -> str:
    """The words that byte-level vocabularies of this family are merged within, as a Java pattern."""
    letter, number = rf"\p{{L}}{_newer('L')}", rf"\p{{N}}{_newer('N')}"
    return rf"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^\s{letter}{number}]+|\s+(?!\S)|\s+"


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks, which are also their token ids, from a file with a Base64 string and a rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The word's tokens: neighbours that are a ranked string together are joined, lowest rank first, then from the left."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    ends, before = list(range(1, size + 1)), list(range(-1, size - 1))  # by a token's start: its end, or 0, and the start of the one before
    pairs = [(ranks[word[at:at + 2]], at, at + 2) for at in range(size - 1) if word[at:at + 2] in ranks]
    heapify(pairs)

    def propose(start: int, end: int) -> None:
        if (rank := ranks.get(word[start:end])) is not None:
            heappush(pairs, (rank, start, end))

    while pairs:
        _, start, end = heappop(pairs)
        middle = ends[start]
        if not 0 < middle < end or ends[middle] != end:  # one of the two was joined with another
            continue
        ends[start], ends[middle] = end, 0
        if end < size:
            before[end] = start
            propose(start, ends[end])
        if start:
            propose(before[start], end)
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


class BpeCodec:
    """Encodes and decodes with the ranks of one vocabulary, which has all single bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        pieces = {rank: piece.hex() for piece, rank in ranks.items()}
        self._pieces = F.from_json(F.lit(json.dumps([pieces.get(rank) for rank in range(max(pieces) + 1)])), "array<string>")
        self._codes = F.from_json(F.lit(json.dumps([rank.to_bytes(4, "little").hex() for rank in range(max(pieces) + 1)])), "array<string>")

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for."""
        return F.unhex(F.array_join(F.transform(ids, lambda token: self._pieces[token]), ""))

    def pack(self, ids: Column) -> Column:
        """Token ids as little-endian unsigned 32-bit integers."""
        return F.unhex(F.array_join(F.transform(ids, lambda token: self._codes[token]), ""))


def encode_texts(docs: DataFrame, codec: BpeCodec, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids`` of each row of ``docs``: the token ids of its whole text, without special tokens.

    A NULL or empty text has no ids. Rows that repeat an id are kept as they are, other columns are ignored, and an empty table gives no rows.
    """
    ranks, remembered, longest = docs.sparkSession.sparkContext.broadcast(codec.ranks), FREQUENT, LONGEST

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, list[int]] = {}

        def tokens_of(word: bytes) -> list[int]:
            tokens = known.get(word)
            if tokens is None:
                tokens = encode_word(word, ranks.value)
                if len(word) <= longest and len(known) < remembered:
                    known[word] = tokens
            return tokens

        for batch in batches:
            words = batch.column(1)
            distinct = words.flatten().dictionary_encode()
            tokens = [tokens_of(word) for word in distinct.dictionary.cast(pa.binary()).to_pylist()]
            sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
            tokens = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32),
                                              np.fromiter(chain.from_iterable(tokens), np.int32, sizes.sum()))
            ends = np.concatenate(([0], np.cumsum(sizes[distinct.indices.to_numpy()])))
            starts = words.offsets.to_numpy()
            ids = pa.ListArray.from_arrays(ends[starts - starts[0]].astype(np.int32), tokens.take(distinct.indices).flatten())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], [id_col, "ids"])

    words = F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(split_pattern()), F.lit(0))
    texts = docs.select(id_col, words.alias("words"))
    return texts.mapInArrow(encode, StructType([texts.schema[0], StructField("ids", ArrayType(IntegerType()))]))


def round_trip_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    codec = BpeCodec(read_ranks(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    encoded = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), codec)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(codec.pack(F.col("ids")), 256).alias("ids_sha256"),
                          F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"))
