"""Vectorised access to the words, lines and bytes of an Arrow batch of texts.

Texts stay in their UTF-8 buffer: every helper returns offsets into it, so
work per byte is a handful of numpy operations and memory per batch is a
small multiple of the batch. Separators are ASCII, which never occurs inside
a multi-byte character, so cutting at bytes equals cutting at code points.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; bounds the 8-byte temporaries whatever a text's length.
BLOCK = 1 << 20

BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# Everything but digits, letters and non-ASCII characters, for comparing words whatever the punctuation.
MARKS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

_BYTE_CODES = np.random.default_rng(20250601).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK + 1, base & ((1 << 64) - 1), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: list[np.ndarray] = []


def _power_tables() -> list[np.ndarray]:
    if not _POWERS:
        _POWERS.extend((_powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))))
    return _POWERS


@dataclass
class Texts:
    """UTF-8 bytes of a batch and where each row's text starts and ends."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass
class Pieces:
    """Words or lines of a batch: row number, byte range, and a 64-bit hash where asked for."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray | None = None


def texts(column: pa.Array) -> Texts:
    """The column's bytes; a null reads as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = bounds[0]
    return Texts(whole[first : bounds[-1]], bounds[:-1] - first, bounds[1:] - first)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def words(batch: Texts, separators: np.ndarray = BLANKS, lower: bool = True, hashed: bool = True) -> Pieces:
    """Maximal runs of non-separator bytes in each text, hashed after lower-casing A-Z if asked."""
    inside = ~separators[batch.data]
    size = len(inside)
    edge = np.zeros(size + 1, bool)
    edge[batch.starts] = True
    before = np.ones(size, bool)
    before[1:] = ~inside[:-1]
    start = np.flatnonzero(inside & (before | edge[:-1]))
    after = np.ones(size, bool)
    after[:-1] = ~inside[1:] | edge[1:-1]
    end = np.flatnonzero(inside & after) + 1
    row = np.searchsorted(batch.starts, start, "right") - 1
    return Pieces(row, start, end, hash_ranges(batch.data, start, end, lower) if hashed else None)


def lines(batch: Texts) -> Pieces:
    """Lines of each text between line feeds; a text always has at least one line."""
    breaks = np.flatnonzero(batch.data == 0x0A)
    start = np.concatenate([batch.starts, breaks + 1])
    row = np.concatenate([np.arange(len(batch.starts)), np.searchsorted(batch.starts, breaks, "right") - 1])
    order = np.lexsort((start, row))
    start, row = start[order], row[order]
    last = np.ones(len(row), bool)
    last[:-1] = row[1:] != row[:-1]
    end = np.empty_like(start)
    end[:-1] = start[1:] - 1
    end[last] = batch.ends[row[last]]
    return Pieces(row, start, end)


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool) -> np.ndarray:
    """64-bit hashes of disjoint ascending byte ranges, equal for equal bytes wherever they stand."""
    powers, inverses = _power_tables()
    codes = _BYTE_CODES[LOWER] if lower else _BYTE_CODES
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        first = int(start[at])
        stop = int(np.searchsorted(end, first + BLOCK, "right"))
        if stop == at:
            out[at] = _hash_long(data[first : int(end[at])], codes)
            at += 1
            continue
        total = np.zeros(int(end[stop - 1]) - first + 1, np.uint64)
        np.cumsum(codes[data[first : int(end[stop - 1])]] * powers[: len(total) - 1], out=total[1:])
        s, e = start[at:stop] - first, end[at:stop] - first
        out[at:stop] = (total[e] - total[s]) * inverses[s]
        at = stop
    return mix(out)


def _hash_long(data: np.ndarray, codes: np.ndarray) -> np.uint64:
    powers, _ = _power_tables()
    value = 0
    for at in range(0, len(data), BLOCK):
        part = codes[data[at : at + BLOCK]]
        value += int((part * powers[: len(part)]).sum(dtype=np.uint64)) * pow(_BASE, at, 1 << 64)
    return np.uint64(value & ((1 << 64) - 1))


def runs(hashes: np.ndarray, row: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words of one text, and the index of each run's first word."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = np.zeros(count, np.uint64)
    for k in range(width):
        value = value * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + count]
    first = np.flatnonzero(row[:count] == row[width - 1 :])
    return mix(value[first]), first


def row_bounds(row: np.ndarray, rows: int) -> np.ndarray:
    """Where each of ``rows`` rows begins in an ascending row-number array, with its length appended."""
    return np.searchsorted(row, np.arange(rows + 1))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches; an empty stretch sums to 0."""
    total = np.zeros(len(values) + 1, np.float64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """64-bit hashes of every ``width`` consecutive bytes of at most ``BLOCK`` bytes."""
    powers, inverses = _power_tables()
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[: len(data)], out=total[1:])
    count = max(len(data) - width + 1, 0)
    return mix((total[width:] - total[:count]) * inverses[:count]) if count else np.zeros(0, np.uint64)
