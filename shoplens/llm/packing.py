"""Best-fit packing of token pieces into fixed-length sequences by exact-complement hashing.

Pieces of one length are interchangeable, so the plan is made on the number of
pieces of each length: at most ``capacity`` numbers, whatever the corpus holds.
Lengths are taken from the longest down. For each, the gap it leaves is looked up
in tables of single, pair and triple length sums, and as many sequences as the
counts allow are filled exactly at once. What no combination fills is packed
best-fit: the longest piece that still fits the smallest gap. The plan is a list of
rules such as "pieces 120..980 of length 700 open sequences 5000..5860".

Each Spark task numbers its own pieces of a length and a running sum over tasks makes
these numbers global, so no task sees all pieces of a length. Each piece then finds its
rule by binary search.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shoplens.llm import byte_bpe
from shoplens.llm.token_counts import CHUNK, encode_in_chunks
from shoplens.session import run_folder


class Rule(NamedTuple):
    """Pieces ``first``, ``first + 1``, ... of a length go to sequences ``sequence``, ``sequence + 1``, ... at ``offset``."""

    length: int
    first: int
    sequence: int
    offset: int


def _complements(gap: int, counts: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Combinations of one, two or three available lengths that fill ``gap`` exactly, fewest and longest pieces first."""
    if counts[gap]:
        yield (gap,)
    have = np.flatnonzero(counts[:gap])[::-1]

    def pairs(total: int, most: int) -> list[int]:
        first = have[(have <= min(most, total - 1)) & (have * 2 >= total)]
        return first[counts[total - first] > 0].tolist()

    for first in pairs(gap, gap):
        yield first, gap - first
    for first in have[(have * 3 >= gap) & (have < gap - 1)].tolist():
        for second in pairs(gap - first, first):
            yield first, second, gap - first - second


def plan_sequences(counts: np.ndarray, capacity: int) -> list[Rule]:
    """Rules that place every piece; ``counts[n]`` pieces have length ``n``."""
    left, used, rules, sequences = counts.astype(np.int64).copy(), np.zeros(capacity + 1, np.int64), [], 0
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room: runs of sequences, as (first, number)

    def place(pattern: tuple[int, ...], times: int, sequence: int, offset: int) -> None:
        for length in pattern:
            rules.append(Rule(length, int(used[length]), sequence, offset))
            used[length] += times
            left[length] -= times
            offset += length

    for length in range(capacity, 0, -1):
        while left[length]:
            if length == capacity:
                pattern, times = (length,), int(left[length])
            else:
                for rest in _complements(capacity - length, left):
                    pattern = (length, *rest)
                    times = min(int(left[n]) // pattern.count(n) for n in set(pattern))
                    if times:
                        break
                else:
                    break
            place(pattern, times, sequences, 0)
            sequences += times
        while left[length]:  # no exact filling is left for this length: best fit
            room = min((gap for gap in gaps if gap >= length), default=capacity)
            if gaps[room]:
                first, number = gaps[room].pop()
            else:
                first, number = sequences, int(left[length]) if 2 * length > capacity else -(-int(left[length]) // (capacity // length))
                sequences += number
            if not gaps[room]:
                del gaps[room]
            times = min(number, int(left[length]))
            place((length,), times, first, capacity - room)
            if times < number:
                gaps[room].append((first + times, number - times))
            if room > length:
                gaps[room - length].append((first, times))
    return rules


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Each text's tokens and ``end_id``, cut into pieces of ``capacity`` tokens of which the first may be shorter.

    Of each piece: id, number, start among the text's tokens, length, the CRC-32 of its ids as little-endian 32-bit integers,
    the Spark task that made it and how many pieces of that length the task had made before. The task's name changes with
    every attempt, so use these two only after the rows are written.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = byte_bpe.load(tokenizer), uuid.uuid4().hex, np.zeros(capacity + 1, np.int64)
        for batch in batches:
            pieces = []
            for row, value in enumerate(batch.column(1)):
                text = value.as_py() or ""
                parts = [encoder.encode(text)] if len(text) <= CHUNK else encode_in_chunks(encoder, text)
                ids = np.concatenate([*parts, np.array([end_id], np.uint32)]).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for number, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    pieces.append((row, number, start, end - start, zlib.crc32(ids[start:end].tobytes()), seen[end - start]))
                    seen[end - start] += 1
            if pieces:
                row, number, start, length, crc, rank = (pa.array(column, pa.int64()) for column in zip(*pieces))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), number.cast(pa.int32()), start, length, crc, pa.array([task] * len(pieces)), rank],
                    ["id", "piece", "start", "length", "ids_crc32", "task", "rank"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {id_type}, piece int, start long, length long, ids_crc32 long, task string, rank long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack all texts into sequences of at most ``capacity`` tokens: one row per piece with its sequence and offset.

    A NULL or empty text is a piece that holds ``end_id`` alone. Repeated rows are packed as often as they occur, NULL ids are
    kept, an empty table gives no rows, and other columns are ignored. The pieces, without their tokens, are first written to
    the session's shared checkpoint folder, so each text is encoded once and a lost executor changes no numbering.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "packing")
    token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, number in per_task.groupBy("length").agg(F.sum("n")).collect():  # at most a row for each length
        counts[length] = number
    rules = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 4)

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (rules[:, 0] << 48) + rules[:, 1]
        for batch in batches:
            rank = batch.column("rank").to_numpy() + batch.column("base").to_numpy()
            rule = rules[np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + rank, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.array(rule[:, 2] + rank - rule[:, 1]), pa.array(rule[:, 3].copy())],
                [*kept, "sequence_id", "offset"])

    kept = ["id", "piece", "start", "length", "ids_crc32"]
    schema = ", ".join(f"{name} {kind}" for name, kind in pieces.select(kept).dtypes)
    placed = pieces.join(bases, ["length", "task"]).mapInArrow(assign, f"{schema}, sequence_id long, offset long")
    return placed.withColumnRenamed("id", id_col)


def pack_corpus(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
