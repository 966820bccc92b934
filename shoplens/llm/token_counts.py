"""Token counts of whole texts, with overlap resynchronisation for huge ones.

A text of ordinary length is encoded in one call. A huge text is encoded in
overlapping chunks, so that no call sees more than a bounded piece of it. Two
neighbouring chunks are spliced where both have a token boundary at the same
byte and that boundary is stable: a white-space character follows another
character there. The split pattern starts a new piece at such a place whatever
comes before it, merges never cross pieces, and no special token holds white
space, so both chunks are right on their own side of it. If an overlap has no such
place (a megabyte without white space, say), it is widened until it has one or
the text ends.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplens.llm import byte_bpe

CHUNK = 1 << 16
OVERLAP = 1 << 9


def _stable_splice(data: bytes, left_ends: np.ndarray, right_ends: np.ndarray) -> int | None:
    """The first byte of the overlap where both encodings have a stable boundary."""
    for at in np.intersect1d(left_ends, right_ends).tolist():
        if 0 < at < len(data) and data[at] in b" \t\n\r\v\f" and not data[max(0, at - 4):at].decode(errors="ignore")[-1:].isspace():
            return at
    return None


def encode_in_chunks(encoder: byte_bpe.ByteBpe, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Iterator[np.ndarray]:
    """The token ids of ``text``, piece by piece; joined, they equal ``encoder.encode(text)``."""
    start, end = 0, chunk
    ids = encoder.encode(text[start:end])
    while end < len(text):
        width = min(overlap, (end - start) // 2)
        while True:
            shared = text[end - width:end].encode()
            before = len(text[start:end - width].encode())
            following = encoder.encode(text[end - width:end - width + max(chunk, 2 * width)])
            left, right = encoder.ends(ids), encoder.ends(following)
            at = _stable_splice(shared, left[left > before] - before, right)
            if at is not None:
                break
            if width == end - start:  # the chunk itself has no stable place: take a longer one
                end = min(len(text), end + chunk + width)
                ids = encoder.encode(text[start:end])
                if end == len(text):
                    break
            width = min(2 * width, end - start)
        if at is None:
            break
        yield ids[:np.searchsorted(left, before + at, "right")]
        ids = following[np.searchsorted(right, at, "right"):]
        start, end = end - width + len(shared[:at].decode()), end - width + max(chunk, 2 * width)
    yield ids


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text",
                 chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Per row: its id, its text's UTF-8 bytes and tokens, and whether the tokens exceed ``limit``.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can read. A NULL text counts as empty: 0 bytes, 0
    tokens. Repeated rows are each counted, a NULL id is kept, and other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe.load(tokenizer)
        for batch in batches:
            counts = [len(encoder.encode(text)) if len(text) <= chunk
                      else sum(map(len, encode_in_chunks(encoder, text, chunk, overlap)))
                      for text in (value.as_py() or "" for value in batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    id_type = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds 512 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
