"""Benchmark passages in a corpus, exact or edited, by the pieces that edits leave whole.

An item that may take e edits is cut into e + 1 pieces. Each edit changes one piece at most, so every occurrence holds one
piece at least word for word, no more than e words from its place in the item. Places where a text has a piece are
verified by the exact edit distance in words between the item and the best stretch of text around them: no occurrence is missed.

Benchmark items go round in blocks of bounded size, each of which takes one pass over the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplens.llm.text_arrays import Texts, lower_ascii, run_hashes, span_hashes, text_slices, word_spans

#: Words of a piece that are compared at most.
PIECE_WORDS = 8
#: Benchmark items handled in one pass.
BLOCK_ITEMS = 50_000
_TABLE_BITS = 22


class Index(NamedTuple):
    """A block of items: their word hashes, and the hashes of their pieces by number of words."""

    ids: list
    words: list[np.ndarray]
    pieces: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]  # filter bits, sorted hashes, item of each and its place there


def _word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = lower_ascii(texts.data)
    starts, ends = word_spans(data, texts.offsets)
    return span_hashes(data, starts, ends), starts, ends


def build_index(ids: list, texts: list[str], share: float) -> Index:
    """The search index of benchmark items of which a ``share`` of words may be edited; those without words match nothing."""
    words = []
    for part in text_slices(pa.array(texts, pa.string())):
        hashes, starts, _ = _word_hashes(part)
        bounds = np.searchsorted(starts, part.offsets)
        words += [hashes[low:high] for low, high in zip(bounds[:-1], bounds[1:])]
    found: dict[int, list[tuple[int, int, int]]] = {}
    for item, own in enumerate(words):
        count = int(share * len(own)) + 1
        cuts = [len(own) * piece // count for piece in range(count + 1)] if len(own) else []
        for low, high in zip(cuts[:-1], cuts[1:]):
            size = min(high - low, PIECE_WORDS)
            found.setdefault(size, []).append((int(run_hashes(own[low:low + size], size)[0]), item, low))
    pieces = {}
    for size, rows in found.items():
        hashes, items, places = zip(*sorted(rows))
        known = np.array(hashes, np.uint64)
        table = np.zeros(1 << _TABLE_BITS, bool)
        table[known >> np.uint64(64 - _TABLE_BITS)] = True
        pieces[size] = table, known, np.array(items), np.array(places)
    return Index(ids, words, pieces)


def best_stretch(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """The least edit distance of ``item`` to any stretch of ``text``, in words, and where that stretch starts and ends."""
    width = len(text) + 1
    cost, begin = np.zeros(width, np.int64), np.arange(width)
    steps = np.arange(width)
    for row, word in enumerate(item.tolist(), 1):
        change = cost[:-1] + (text != np.uint64(word))
        remove = cost[1:] + 1
        best = np.append(row, np.minimum(change, remove))
        start = np.append(0, np.where(change <= remove, begin[:-1], begin[1:]))
        # Words of the text that the item lacks cost one each: a running minimum along the row.
        packed = np.minimum.accumulate((best - steps) * width * 2 + steps)
        source = packed % (width * 2)
        cost, begin = best[source] + steps - source, start[source]
    end = int(np.argmin(cost))
    return int(cost[end]), int(begin[end]), end


def _search(index: Index, words: np.ndarray, bounds: np.ndarray, share: float) -> Iterator[tuple[int, int, int, int, int]]:
    """``text, item, distance, first word, end word`` of every item found in a text."""
    candidates = []
    for size, (table, known, items, places) in index.pieces.items():
        runs = run_hashes(words, size)
        hits = np.flatnonzero(table[runs >> np.uint64(64 - _TABLE_BITS)])
        low, high = np.searchsorted(known, runs[hits]), np.searchsorted(known, runs[hits], "right")
        for at, first, last in zip(hits.tolist(), low.tolist(), high.tolist()):
            candidates += [(at, item, place) for item, place in zip(items[first:last].tolist(), places[first:last].tolist())]
    seen: dict[tuple[int, int], int] = {}  # up to where an item was found in a text
    for at, item, place in sorted(candidates):
        own = index.words[item]
        text = int(np.searchsorted(bounds, at, "right")) - 1
        done = seen.get((text, item), 0)
        if at < done:
            continue
        edits = int(share * len(own))
        low, high = max(bounds[text], done, at - place - edits), min(bounds[text + 1], at - place + len(own) + edits)
        if np.isin(own, words[low:high]).sum() < (1 - share) * len(own):  # each missing word is an edit
            continue
        distance, first, end = best_stretch(own, words[low:high])
        if distance <= share * len(own):
            seen[text, item] = int(low) + end
            yield text, item, distance, int(low) + first - int(bounds[text]), int(low) + end - int(bounds[text])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, share: float = 0.2, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per occurrence of a benchmark item in a text: ``id, item, distance, first_word, end_word``.

    An occurrence is a stretch of words that takes at most ``share`` of the item's number of words in inserted, deleted or changed
    words, fewer than all; ASCII letters count in lower case. NULL and empty texts and items match nothing, NULL ids are kept, repeated rows are each searched, and other
    columns are ignored. An empty benchmark gives no rows.
    """
    if not 0 <= share < 1:
        raise ValueError("the share of edited words must be at least 0 and less than 1")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    schema = (f"{id_col} {texts.schema['id'].dataType.simpleString()}, {item_col} {items.schema['item'].dataType.simpleString()}, "
              "distance int, first_word int, end_word int")
    blocks = max(1, math.ceil(items.count() / BLOCK_ITEMS))
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().collect()
        index = docs.sparkSession.sparkContext.broadcast(build_index([row.item for row in rows], [row.text for row in rows], share))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch.column(1)):
                    words, starts, _ = _word_hashes(part)
                    hits = list(_search(index.value, words, np.searchsorted(starts, part.offsets), share))
                    if hits:
                        text, item, *numbers = zip(*hits)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array([part.first + i for i in text])),
                             pa.array([index.value.ids[i] for i in item]), *(pa.array(column, pa.int32()) for column in numbers)],
                            [id_col, item_col, "distance", "first_word", "end_word"])

        found = found.union(texts.mapInArrow(search, schema))
    return found


def find_leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occurrence of a benchmark item in the documents."""
    return find_benchmark_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
