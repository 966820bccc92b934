"""Words, lines and shingles of whole Arrow text columns as NumPy arrays.

Tasks that look at every word of a corpus work on the UTF-8 bytes of an Arrow
column directly: one vectorised pass finds the spans of all words of many
documents, another hashes them. Texts are taken in slices of a few megabytes,
so memory stays flat however large an Arrow batch is; only a single longer
text is taken as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int) -> np.ndarray:
    steps = np.full(SLICE_BYTES + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_POWERS = _powers(_BASE)
_INVERSES = _powers(pow(_BASE, -1, 2**64))


class Texts(NamedTuple):
    """Rows ``first`` .. ``last`` of a batch: row ``first + i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's UTF-8 bytes, a few megabytes at a time; NULL is the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, positions, values = column.buffers()
    offsets = np.frombuffer(positions, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Texts(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; other characters stay."""
    return _LOWER[data]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes other than ASCII white space; no word crosses a text's border."""
    inside = ~_WHITE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    starts, ends = offsets[:-1], offsets[1:] - 1
    starts, ends = starts[starts < len(data)], ends[ends >= 0]
    first[starts], last[ends] = inside[starts], inside[ends]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, wherever the span lies; spans are in order and don't overlap."""
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = int(np.searchsorted(ends, base + SLICE_BYTES, "right"))
        if to <= at:
            hashes[at] = xxhash.xxh3_64_intdigest(data[base:ends[at]].tobytes())
            at += 1
            continue
        sums = np.zeros(ends[to - 1] - base + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[base:ends[to - 1]]] * _POWERS[:len(sums) - 1], out=sums[1:])
        here = starts[at:to] - base
        hashes[at:to] = mix((sums[ends[at:to] - base] - sums[here]) * _INVERSES[here])
        at = to
    return hashes


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive hashes."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    total = np.zeros(len(hashes) - length + 1, np.uint64)
    for place in range(length):
        total += hashes[place:len(hashes) - length + 1 + place] * _PLACE[place]
    return mix(total)


def shingle_sets(texts: Texts, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct word shingles, sorted, in one array, and where each text's set starts and ends.

    ASCII letters are lower-cased. A text with fewer words than ``length`` has its whole sequence as its only shingle; a
    text without words has none.
    """
    data = lower_ascii(texts.data)
    starts, ends = word_spans(data, texts.offsets)
    words = span_hashes(data, starts, ends)
    bounds = np.searchsorted(starts, texts.offsets)
    runs = run_hashes(words, length)
    sets = []
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if high - low >= length:
            own = np.sort(runs[low:high - length + 1])
            keep = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            sets.append(own[keep])
        elif high > low:
            sets.append(run_hashes(words[low:high], high - low) ^ np.uint64(high - low))
        else:
            sets.append(words[:0])
    return (np.concatenate(sets) if sets else words[:0]), np.cumsum([0, *map(len, sets)])


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow column of lists of 64-bit integers."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))
