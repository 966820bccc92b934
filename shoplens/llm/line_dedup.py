"""Removal of repeated passages by overlapping windows of consecutive lines.

Every window of three consecutive non-blank lines is hashed. The first window
with a hash, in the order of document id and line, stays; later ones mark the lines
they cover, overlapping marks merge, and the marked lines are removed. Every
removed line is still there in an earlier document or earlier in its own.

The windows are reduced to (hash, document, line) before anything is shuffled, and only hashes
that occur again are joined back, so a passage that sits in a third of all documents
costs one small row for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from shoplens.llm.text_arrays import Texts, run_hashes, span_hashes, text_slices, word_spans


def _lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every non-blank line without outer white space, and where each text's lines begin among them."""
    breaks = np.union1d(np.flatnonzero(texts.data == 10), texts.offsets)
    starts, ends = word_spans(texts.data, texts.offsets)
    first = np.searchsorted(starts, breaks)
    opening = np.unique(first[first < len(starts)])
    line_starts = starts[opening]
    line_ends = ends[np.append(opening[1:], len(starts)) - 1] if len(starts) else ends
    return line_starts, line_ends, np.searchsorted(line_starts, texts.offsets)


def line_windows(docs: DataFrame, window: int = 3) -> DataFrame:
    """``hash, id, line`` of every window of consecutive non-blank lines; ``docs`` has columns id and text."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                starts, ends, bounds = _lines(texts)
                hashes = run_hashes(span_hashes(texts.data, starts, ends), window)
                row = np.searchsorted(bounds, np.arange(len(hashes)), "right") - 1
                line = np.arange(len(hashes)) - bounds[row]
                whole = np.arange(len(hashes)) + window <= bounds[row + 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[whole].view(np.int64)), batch.column(0).take(pa.array(row[whole] + texts.first)),
                     pa.array(line[whole].astype(np.int32))], ["hash", "id", "line"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(windows, f"hash long, id {id_type}, line int")


def repeated_windows(docs: DataFrame, window: int = 3) -> DataFrame:
    """``id, repeats``: of each document with later occurrences, their lines and from where each covers new lines."""
    windows = line_windows(docs, window)
    firsts = (windows.groupBy("hash").agg(F.min(F.struct("id", "line")).alias("first"), F.max(F.struct("id", "line")).alias("last"))
              .where("first != last").select("hash", "first"))
    # A window that overlaps its own first occurrence, as in a run of equal lines, covers only the lines after that.
    fresh = F.when(F.col("id") == F.col("first.id"), F.greatest("line", F.col("first.line") + window)).otherwise(F.col("line"))
    return (windows.join(firsts, "hash").where(F.struct("id", "line") != F.col("first"))
            .groupBy("id").agg(F.collect_set(F.struct("line", fresh.alias("fresh"))).alias("repeats")))


def drop_repeated_windows(docs: DataFrame, window: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the text freed of repeated passages, and new columns ``n_lines``, ``n_removed`` (non-blank lines).

    A passage is repeated where ``window`` consecutive non-blank lines, compared without outer white space, occurred before. Blank
    lines between removed ones go with them. Documents with fewer lines, a NULL text or a NULL id stay as they are, and rows that share an
    id are taken as copies of one document and treated alike. Other columns are kept, but for any that have the new ones' names.
    """
    docs = docs.drop("n_lines", "n_removed")
    keyed = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    repeats = repeated_windows(keyed, window)
    others = [name for name in docs.columns if name != text_col]
    joined = (docs.select(F.struct(*others).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .join(repeats, "id", "left").select("row", "text", "repeats"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, repeats = batch.column(1), batch.column(2)
            cleaned, lines, removed = [], [], []
            for part in text_slices(texts):
                starts, ends, bounds = _lines(part)
                for row in range(part.last - part.first):
                    low, high = bounds[row], bounds[row + 1]
                    lines.append(high - low)
                    found = repeats[part.first + row].as_py()
                    gone = np.zeros(high - low, bool)
                    for repeat in found or ():
                        gone[repeat["fresh"]:repeat["line"] + window] = True
                    removed.append(int(gone.sum()))
                    if not removed[-1]:
                        cleaned.append(texts[part.first + row].as_py())
                        continue
                    whole = part.data[part.offsets[row]:part.offsets[row + 1]].tobytes()
                    begins = starts[low:high] - part.offsets[row]
                    # A kept line runs from the break before it to the break before the next non-blank line.
                    edges = [0, *(whole.rfind(b"\n", 0, begin) + 1 for begin in begins[1:].tolist()), len(whole)]
                    text = b"".join(whole[edges[i]:edges[i + 1]] for i in np.flatnonzero(~gone).tolist())
                    cleaned.append((text.removesuffix(b"\n") if gone[-1] else text).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(cleaned, pa.string()), pa.array(lines, pa.int32()), pa.array(removed, pa.int32())],
                ["row", "text", "n_lines", "n_removed"])

    schema = StructType([joined.schema["row"], joined.schema["text"], StructField("n_lines", IntegerType()),
                         StructField("n_removed", IntegerType())])
    result = joined.mapInArrow(remove, schema)
    return result.select(*("text" if name == text_col else F.col("row").getField(name).alias(name) for name in docs.columns),
                         "n_lines", "n_removed").withColumnRenamed("text", text_col)


def dedup_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's id and text without passages of three lines or more that occurred before."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_windows(docs).select("doc_id", "n_lines", "n_removed", "text")
