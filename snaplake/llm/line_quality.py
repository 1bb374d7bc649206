"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own shape and that of its
neighbours, with transition weights between adjacent labels. The exact
marginals of the forward-backward recursion, weighted by line length, add up
to the share of good text in the document, which a one-variable logistic fit
turns into the probability that a reader marks the document as good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.llm import arrays

# Labelled documents the field is fitted on, at most, and their lines in total.
TRAINING_ROWS = 2000
TRAINING_LINES = 60_000
# Lines that one text gives at most where not all fit.
LONGEST_STRETCH = 1000

_KINDS = np.zeros(256, np.uint8)
for _kind, _members in enumerate(["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\v\f\r", ".,;:!?'\"()-", "!", "|"], 1):
    _KINDS[[ord(c) for c in _members]] = _kind
_KINDS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum() and not _KINDS[b]]] = 7
_SHAPES = 7 + 5


@dataclass
class Model:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # log-odds of a good line, for each feature
    change: np.ndarray  # 2 x 2 log weights of adjacent labels, bad first
    slope: float
    offset: float


def line_features(batch: arrays.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per line: its row, its length in bytes, and its shape with that of the lines around it."""
    found = arrays.lines(batch)
    kinds = _KINDS[batch.data]
    length = (found.end - found.start).astype(np.float64)
    shape = np.zeros((len(length), _SHAPES))
    for k in range(1, 8):
        total = np.zeros(len(kinds) + 1, np.int64)
        np.cumsum(kinds == k, out=total[1:])
        shape[:, k - 1] = (total[found.end] - total[found.start]) / np.maximum(length, 1)
    word = arrays.words(batch)
    bounds = np.searchsorted(word.start, np.append(found.start, len(batch.data) + 1))
    count = np.maximum(np.diff(bounds), 1)
    line_of = np.repeat(np.arange(len(length)), np.diff(bounds))
    again = np.zeros(len(word.hash))
    again[1:] = (word.hash[1:] == word.hash[:-1]) & (line_of[1:] == line_of[:-1])
    size = (word.end - word.start).astype(np.float64)
    shape[:, 7] = arrays.sums(again, bounds) / count
    shape[:, 8] = arrays.sums(size, bounds) / count / 10
    shape[:, 9] = np.sqrt(np.maximum(arrays.sums(size**2, bounds) / count - (shape[:, 8] * 10) ** 2, 0)) / 10
    shape[:, 10] = np.log1p(length)
    shape[:, 11] = length == 0
    shape[:, 8:10] = np.minimum(shape[:, 8:10], 5)
    above, below = np.zeros_like(shape), np.zeros_like(shape)
    joined = (found.row[1:] == found.row[:-1])[:, None]
    above[1:], below[:-1] = shape[:-1] * joined, shape[1:] * joined
    return found.row, length, np.hstack([shape, above, below, np.ones((len(shape), 1))])


def _chain(steps: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Running products of 2 x 2 matrices along every document, in log2(longest) vectorised steps."""
    out, reach = steps.copy(), 1
    longest = int(place.max(initial=0)) + 1
    while reach < longest:
        at = np.flatnonzero(place >= reach)
        product = np.einsum("nij,njk->nik", out[at - reach], out[at])
        out[at] = product / product.max(axis=(1, 2), keepdims=True)
        reach *= 2
    return out


def marginals(row: np.ndarray, odds: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probabilities of (bad, good), and of the label pair it forms with the line before."""
    size = len(row)
    first = np.ones(size, bool)
    first[1:] = row[1:] != row[:-1]
    starts = np.flatnonzero(first)
    number = np.cumsum(first) - 1
    place = np.arange(size) - starts[number]
    lengths = np.diff(np.append(starts, size))
    left = lengths[number] - 1 - place
    odds = np.clip(odds, -30, 30)
    seen = np.stack([np.exp(-odds / 2), np.exp(odds / 2)], axis=1)
    seen /= seen.max(axis=1, keepdims=True)
    moves = np.exp(change - change.max())
    step = moves[None] * seen[:, None, :]
    step[first] = seen[first][:, None, :] * 0.5
    ahead = _chain(step, place)[:, 0, :]
    back = np.transpose(moves[None] * seen[:, None, :], (0, 2, 1))[::-1]
    # Reversed and transposed, the product over the lines after t reads from the last line to t + 1.
    after = _chain(back, left[::-1])[::-1]
    later = np.ones((size, 2))
    inner = np.flatnonzero(left > 0)
    later[inner] = after[inner + 1].sum(axis=1)
    both = ahead * later
    both /= both.sum(axis=1, keepdims=True)
    pair = np.zeros((size, 2, 2))
    at = np.flatnonzero(~first)
    pair[at] = ahead[at - 1][:, :, None] * step[at] * later[at][:, None, :]
    pair[at] /= pair[at].sum(axis=(1, 2), keepdims=True)
    return both, pair


def _shares(row: np.ndarray, length: np.ndarray, good: np.ndarray, rows: int) -> np.ndarray:
    """Share of good text in each document, by line length; an empty line weighs as one byte."""
    weight = np.maximum(length, 1)
    bounds = arrays.row_bounds(row, rows)
    return arrays.sums(weight * good, bounds) / np.maximum(arrays.sums(weight, bounds), 1)


def _logit(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


def train(texts: pa.Array, good: np.ndarray, rounds: int = 150) -> Model:
    """Fit by gradient ascent on the likelihood of lines labelled as their document is."""
    row, length, x = line_features(arrays.texts(texts))
    # Every document counts the same, so one very long text does not set the scale.
    share = 1.0 / np.bincount(row, minlength=len(good))[row] / len(good)
    mean = share @ x
    scale = np.sqrt(share @ (x - mean) ** 2)
    mean[-1], scale[-1] = 0.0, 1.0
    scale[scale < 1e-9] = 1.0
    x = (x - mean) / scale
    label = good[row].astype(int)
    joined = np.flatnonzero(row[1:] == row[:-1]) + 1
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[joined - 1], label[joined]), 1)
    # Both classes count alike, and a document counts the same whatever its number of lines.
    weight = 1.0 / np.bincount(row, minlength=len(good))[row]
    for k in (0, 1):
        weight[label == k] /= max(weight[label == k].sum(), 1e-9)
    values = np.zeros(x.shape[1] + 4)
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        both, pair = marginals(row, x @ values[:-4], values[-4:].reshape(2, 2))
        moved = (np.eye(2)[label[joined - 1]][:, :, None] * np.eye(2)[label[joined]][:, None, :] - pair[joined]) * weight[joined][:, None, None]
        slope = np.concatenate([x.T @ (weight * (label - both[:, 1])), moved.sum(axis=0).ravel()]) - 1e-3 * values
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        values += 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    both, _ = marginals(row, x @ values[:-4], values[-4:].reshape(2, 2))
    share = _logit(_shares(row, length, both[:, 1], len(good)))
    fit = np.array([1.0, 0.0])
    design = np.stack([share, np.ones_like(share)], axis=1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(design @ fit, -30, 30)))
        slope = design.T @ (good - p) - 1e-2 * (fit - [1.0, 0.0])
        fit += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2), slope)
    return Model(mean, scale, values[:-4], values[-4:].reshape(2, 2), float(max(fit[0], 1e-3)), float(fit[1]))


def _stretches(texts: pa.Array) -> pa.Array:
    """The texts, the longest ones reduced to their middle lines so that all have ``TRAINING_LINES`` at most."""
    batch = arrays.texts(texts)
    found = arrays.lines(batch)
    bounds = arrays.row_bounds(found.row, len(texts))
    count = np.diff(bounds)
    if count.sum() <= TRAINING_LINES:
        return texts
    most, above = 1, min(int(count.max()), LONGEST_STRETCH) + 1
    while above - most > 1:
        middle = (most + above) // 2
        most, above = (middle, above) if np.minimum(count, middle).sum() <= TRAINING_LINES else (most, middle)
    kept = np.minimum(count, most)
    first = bounds[:-1] + (count - kept) // 2
    ranges = zip(found.start[first].tolist(), found.end[first + kept - 1].tolist())
    return pa.array([batch.data[start:end].tobytes().decode() for start, end in ranges], pa.large_string())


def fit(documents: DataFrame, labels: DataFrame, keep: Column, rows: int = TRAINING_ROWS) -> Model:
    """Fit on at most ``rows`` labelled documents (and ``TRAINING_LINES`` lines) for which ``keep`` holds.

    The sample follows a hash of ``doc_id``, so reruns agree. Where it has too
    many lines, the longest texts give only their middle ones. Rows of
    ``labels`` without an id or a quality are left out; a document labelled
    twice counts as good only if every label says so.
    """
    marks = labels.filter(keep & F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    marks = marks.groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    chosen = marks.orderBy(place, "doc_id").limit(rows)
    # At most ``rows`` narrow rows, so every executor can hold them.
    sample = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .orderBy("doc_id")
        .limit(rows)
        .select("text", "quality")
        .toArrow()
        .combine_chunks()
    )
    good = sample.column("quality").to_numpy()
    if len(good) == 0 or good.min() == good.max():
        width = 3 * _SHAPES + 1
        offset = 0.0 if len(good) == 0 else (4.0 if good[0] else -4.0)
        return Model(np.zeros(width), np.ones(width), np.zeros(width), np.zeros((2, 2)), 1.0, offset)
    return train(_stretches(sample.column("text")), good)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, the probability that a document is good; ``text`` and all other columns stay.

    Every line of every text is read. A null text scores as an empty one,
    which is a single empty line. An existing ``score`` column is replaced.
    """
    kept = [c for c in documents.columns if c != "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, length, x = line_features(arrays.texts(batch.column("text")))
            both, _ = marginals(row, ((x - model.mean) / model.scale) @ model.weights, model.change)
            share = _logit(_shares(row, length, both[:, 1], batch.num_rows))
            value = 1 / (1 + np.exp(-np.clip(model.slope * share + model.offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(value)], [*kept, "score"])

    schema = documents.select(*kept).schema.add("score", "double")
    return documents.select(*kept).mapInArrow(run, schema)
