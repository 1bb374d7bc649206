"""Find benchmark items inside documents, also when some of their words were changed.

A random walk over a window of words copies each word into the output once or
more, as a random bit of the word says. Two windows at a small edit distance
fall back into step after each edit, so their outputs differ in few places:
edit distance becomes Hamming distance. Samples of a few output places are
then equal with fair probability, and are repeated until a planted item is
missed at most as often as the target recall allows. Long items are searched
for by pieces, as the walks drift apart over many edits. Every candidate is
verified with the exact edit distance of the whole item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.llm import arrays

# Share of an item's words that may be inserted, deleted or replaced.
TOLERANCE = 0.2
RECALL = 0.98
# Output places compared by one sample.
PLACES = 3
# Items are held by every task, this many bytes of text at a time.
BLOCK_BYTES = 4 << 20

# Items of more words are searched for by pieces of at most this many.
PIECE = 40

_TABLE_BITS = 22


@dataclass
class Band:
    """Pieces of similar length; windows are as long as the shortest of them."""

    window: int
    edits: int  # most edits of its longest piece
    items: np.ndarray  # per piece: its item
    offsets: np.ndarray  # per piece: its first word in the item
    keys: list[tuple[np.ndarray, np.ndarray]]  # per sample: sorted keys, and the piece of each


def _sample(windows: np.ndarray, number: int) -> np.ndarray:
    """One sample of the random-walk output of every window (rows of word hashes)."""
    count, width = windows.shape
    rng = np.random.default_rng([number, width])
    taken = set(np.sort(rng.choice(2 * width, min(PLACES, 2 * width), replace=False)).tolist())
    at, key, row = np.zeros(count, np.int64), np.zeros(count, np.uint64), np.arange(count)
    for step in range(max(taken) + 1):
        word = np.where(at < width, windows[row, np.minimum(at, width - 1)], np.uint64(0))
        if step in taken:
            key = arrays.mix(key * np.uint64(3) + word)
        at += (arrays.mix(word + np.uint64(number * 100_003 + step)) >> np.uint64(63)).astype(np.int64)
    return key


def distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits between ``item`` and any stretch of ``text``, and where the stretch ends."""
    ahead = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for number, word in enumerate(item.tolist(), 1):
        best = np.empty_like(row)
        best[0] = number
        best[1:] = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(best - ahead) + ahead
    return int(row.min()), int(row.argmin())


def _edited(piece: np.ndarray, window: int, rng: np.random.Generator) -> np.ndarray:
    """A text's window over ``piece`` after as many random edits as are tolerated; half the texts end with it."""
    words = piece.tolist()
    for _ in range(int(TOLERANCE * len(piece))):
        at, new = int(rng.integers(len(words))), int(rng.integers(1, 1 << 63))
        kind = rng.integers(3)
        words[at : at + (kind != 0)] = [] if kind == 1 else [new]
    after = rng.integers(1, 1 << 63, window) if rng.integers(2) else np.zeros(window, np.int64)
    return np.concatenate([np.array(words, np.uint64), after.astype(np.uint64)])[:window]


def _samples_needed(pieces: list[np.ndarray], window: int, recall: float) -> int:
    """Samples until enough edited pieces are found, tried on the pieces themselves."""
    rng = np.random.default_rng(window)
    tried = [pieces[k % len(pieces)] for k in range(max(400, ceil(10 / (1 - recall))))]
    first = np.stack([piece[:window] for piece in tried])
    second = np.stack([_edited(piece, window, rng) for piece in tried])
    found, number = np.zeros(len(tried), bool), 0
    while found.mean() < recall:
        found |= _sample(first, number) == _sample(second, number)
        number += 1
    return number


def _pieces(words: list[np.ndarray]) -> list[tuple[int, int, int]]:
    """``(length, item, first word)``: items cut into equal pieces.

    If at most a fifth of an item's words are edited, so are at most a fifth of some piece's.
    """
    out = []
    for item, own in enumerate(words):
        cuts = np.linspace(0, len(own), ceil(len(own) / PIECE) + 1).astype(int).tolist()
        out += [(high - low, item, low) for low, high in zip(cuts, cuts[1:])]
    return sorted(out)


def _bands(words: list[np.ndarray], recall: float) -> list[Band]:
    left = _pieces(words)
    bands = []
    while left:
        window = left[0][0]
        group = [piece for piece in left if piece[0] <= max(window * 1.25, window + 1)]
        left = left[len(group) :]
        own = [words[item][low : low + size] for size, item, low in group]
        starts = np.stack([piece[:window] for piece in own])
        keys = []
        for number in range(_samples_needed(own, window, recall)):
            key = _sample(starts, number)
            by = np.argsort(key)
            keys.append((key[by], by))
        _, items, offsets = (np.array(column) for column in zip(*group))
        bands.append(Band(window, int(TOLERANCE * group[-1][0]), items, offsets, keys))
    return bands


def _pairs_of(hashes: np.ndarray) -> np.ndarray:
    """Table slots of adjacent word pairs."""
    return (arrays.mix(hashes[:-1] * np.uint64(3) + hashes[1:]) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def _candidates(word: arrays.Pieces, ends: np.ndarray, bands: list[Band], table: np.ndarray) -> set[tuple[int, int, int]]:
    """``(row, item, first word the item would have)`` wherever a sample agrees; ``ends`` closes each word's text."""
    out: set[tuple[int, int, int]] = set()
    if len(word.hash) == 0:
        return out
    known = np.concatenate([[0, 0], np.cumsum(table[_pairs_of(word.hash)])]) if len(word.hash) > 1 else np.zeros(2, np.int64)
    places = np.arange(len(word.hash))
    for band in bands:
        # An edit breaks two word pairs at most, so a window near a piece holds this many of the items' pairs.
        need = band.window - 1 - 2 * band.edits
        held = known[np.minimum(places + band.window, ends)] - known[places + 1]
        # A piece that lost words can be shorter than the window when the text ends with it.
        start = np.flatnonzero((held >= need) & (ends - places >= band.window - band.edits))
        for low in range(0, len(start), 1 << 15):
            part = start[low : low + (1 << 15)]
            at = part[:, None] + np.arange(band.window)
            windows = np.where(at < ends[part][:, None], word.hash[np.minimum(at, len(word.hash) - 1)], np.uint64(0))
            for number, (keys, pieces) in enumerate(band.keys):
                key = _sample(windows, number)
                first, last = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
                for k in np.flatnonzero(last > first).tolist():
                    place, own = int(part[k]), pieces[first[k] : last[k]]
                    starts = (place - band.offsets[own]).tolist()
                    out.update((int(word.row[place]), item, begin) for item, begin in zip(band.items[own].tolist(), starts))
    return out


def _stretches(candidates: set[tuple[int, int, int]], words: list[np.ndarray]) -> Iterator[tuple[int, int, int, int]]:
    """``(row, item, first word, end)`` of the text in which each item may stand; overlapping stretches merge."""
    last = None
    for row, item, begin in sorted(candidates):
        size = len(words[item])
        edits = int(TOLERANCE * size)
        low, high = begin - edits, begin + size + 2 * edits + 1
        if last and last[:2] == (row, item) and low <= last[3]:
            last = (row, item, last[2], high)
            continue
        if last:
            yield last
        last = (row, item, low, high)
    if last:
        yield last


def _scan(documents: DataFrame, items: list[tuple[int, str]], recall: float) -> DataFrame:
    found = arrays.words(arrays.texts(pa.array([text for _, text in items], pa.string())), arrays.MARKS)
    bounds = arrays.row_bounds(found.row, len(items))
    words = [found.hash[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    ids = [i for i, _ in items]
    table = np.zeros(1 << _TABLE_BITS, np.int8)
    for item in words:
        table[_pairs_of(item)] = 1
    shared = documents.sparkSession.sparkContext.broadcast((words, _bands(words, recall), table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, bands, table = shared.value
        for batch in batches:
            word = arrays.words(arrays.texts(batch.column("text")), arrays.MARKS)
            bounds = arrays.row_bounds(word.row, batch.num_rows)
            ends = bounds[1:][word.row]
            best: dict[tuple[int, int], tuple[int, int]] = {}
            for row, item, low, high in _stretches(_candidates(word, ends, bands, table), words):
                low, high = max(low, int(bounds[row])), min(high, int(bounds[row + 1]))
                edits = int(TOLERANCE * len(words[item]))
                apart, end = distance(words[item], word.hash[low:high])
                if apart <= edits and apart < best.get((row, item), (edits + 1, 0))[0]:
                    best[row, item] = apart, low + end - int(bounds[row])
            rows = [r for r, _ in best]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array([ids[i] for _, i in best], pa.int64()),
                    pa.array([end for _, end in best.values()], pa.int64()),
                    pa.array([d for d, _ in best.values()], pa.int64()),
                    pa.array([1 - d / len(words[i]) for (_, i), (d, _) in best.items()], pa.float64()),
                ],
                ["doc_id", "item_id", "end_word", "edits", "similarity"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, item_id long, end_word long, edits long, similarity double"
    )


def find_items(documents: DataFrame, benchmark: DataFrame, recall: float = RECALL) -> DataFrame:
    """One row for each document and benchmark item it holds, with at most a fifth of the item's words edited.

    ``end_word`` is the number of words up to the end of the best match,
    ``edits`` its edit distance and ``similarity`` one minus edits per word.
    Case of ASCII letters and punctuation do not count. Items without a word
    match nothing, null texts hold nothing, and rows that repeat an item or a
    document repeat its matches. Whole texts are searched. Items too many to
    hold at once are searched for in blocks, each with a pass of its own.
    ``recall`` is below 1.
    """
    items = benchmark.filter(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", "text")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + int(total) // BLOCK_BYTES
    out = None
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text")
        rows = _scan(documents, [tuple(r) for r in own.collect()], recall)
        out = rows if out is None else out.union(rows)
    return out
