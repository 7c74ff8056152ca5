"""Words of whole texts, found and hashed on the UTF-8 bytes of Arrow columns.

Working on the byte buffers keeps tasks free of one Python object per word: a
text costs a few numpy passes over its bytes, in pieces of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at a time; one longer text is cut at a byte outside its words.
PIECE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _outside(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.ones(256, bool)
    for first, last in ranges:
        table[first:last + 1] = False
    return table


# Both classes apply after A-Z became a-z; bytes of 0x80 and above belong to letters beyond ASCII.
LETTERS_AND_DIGITS = _outside((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
NOT_BLANK = _outside((0x20, 0x20), (0x09, 0x0D))

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(max(n, PIECE_BYTES + 1024), base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = tuple(tables)
    return _powers


@dataclass
class Words:
    """Words of several texts: ``hashes[first[i]:first[i + 1]]`` are those of text ``i``.

    ``starts`` and ``stops`` are byte positions in the buffer the texts lie in.
    """

    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    first: np.ndarray


def _piece(data: np.ndarray, edges: np.ndarray, word_bytes: np.ndarray):
    low = _LOWER[data]
    inside = word_bytes[low]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    begins[edges] |= inside[edges]
    before = edges[edges > 0] - 1
    ends[before] |= inside[before]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((low.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    return mixed((sums[stops] - sums[starts]) * inverse[starts]), starts, stops


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``, A-Z lower-cased before hashing."""
    found, at, end = [], int(offsets[0]), int(offsets[-1])
    while at < end:
        to = min(at + PIECE_BYTES, end)
        while to < end and word_bytes[_LOWER[data[to - 1]]]:
            rest = np.flatnonzero(~word_bytes[_LOWER[data[to:to + PIECE_BYTES]]])
            to = to + int(rest[0]) + 1 if len(rest) else min(to + PIECE_BYTES, end)
        edges = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, to)] - at
        hashes, starts, stops = _piece(data[at:to], edges, word_bytes)
        found.append((hashes, starts + at, stops + at))
        at = to
    if not found:
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    hashes, starts, stops = (np.concatenate(x) for x in zip(*found))
    return Words(hashes, starts, stops, np.searchsorted(starts, offsets))


def text_pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes; null counts as empty.

    Yields the first row, the row after the last, all bytes and the offsets of these rows' texts.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    _, places, content = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, to, data, offsets[row:to + 1]
        row = to


def text_words(texts: pa.Array, word_bytes: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """Words of a text column in runs of rows: first row, row after the last, their words."""
    for row, to, data, offsets in text_pieces(texts):
        yield row, to, find_words(data, offsets, word_bytes)
