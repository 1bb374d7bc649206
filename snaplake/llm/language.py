"""Language identification with error-correcting output codes.

Every language gets a codeword of +1/-1 bits. One linear classifier per bit
reads letter trigrams of the whole text and predicts that bit; the language
whose codeword has the least loss, weighted by how reliable each bit was in
training, wins. A text whose best two codewords are nearly equally close is
flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplake.llm import arrays
from snaplake.llm.plans import reads

UNDETERMINED = "und"
FEATURES = 4096
# Labelled texts the classifiers are fitted on, shared equally among the languages, but up to this many for each.
TRAINING_ROWS = 2000
LEAST_ROWS = 100

_LETTERS = np.where(
    ((arrays.LOWER >= ord("a")) & (arrays.LOWER <= ord("z"))) | (np.arange(256) >= 0x80), arrays.LOWER, 0x20
).astype(np.uint32)


@dataclass
class Model:
    languages: list[str]
    code: np.ndarray  # languages x bits, +1 or -1
    weights: np.ndarray  # bits x features
    bias: np.ndarray
    trust: np.ndarray  # weight of each bit's loss


def trigrams(batch: arrays.Texts) -> np.ndarray:
    """Feature number at every byte; 0 stands where no trigram of the text starts."""
    codes = _LETTERS[batch.data]
    out = np.zeros(len(codes), np.uint32)
    if len(codes) > 2:
        key = (codes[:-2] << np.uint32(16)) | (codes[1:-1] << np.uint32(8)) | codes[2:]
        out[:-2] = ((key * np.uint32(2654435761)) >> np.uint32(12)) % np.uint32(FEATURES - 1) + np.uint32(1)
        out[:-2][key == 0x202020] = 0
    filled = batch.ends > batch.starts
    out[batch.ends[filled] - 1] = 0
    out[np.maximum(batch.ends[filled] - 2, batch.starts[filled])] = 0
    return out


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = arrays.texts(batch.column("text"))
        features = trigrams(found)
        rows = []
        for start, end in zip(found.starts, found.ends):
            counts = np.bincount(features[start:end], minlength=FEATURES).astype(np.float64)
            counts[0] = 0
            rows.append((counts / max(counts.sum(), 1)).astype(np.float16).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), batch.column("place"), pa.array(rows, pa.binary())], ["lang", "place", "profile"]
        )


def codewords(count: int) -> np.ndarray:
    """Rows far apart from each other: all splits of up to five classes, chosen random splits of more."""
    if count <= 5:
        splits = np.arange(1, max(2, 2 ** (count - 1)))
        return np.array([[1 if c == 0 or not (s >> (c - 1)) & 1 else -1 for s in splits] for c in range(count)])
    rng = np.random.default_rng(count)
    bits = int(np.ceil(10 * np.log2(count)))
    tries = [rng.choice([-1, 1], (count, bits)) for _ in range(200)]
    return min(tries, key=lambda code: np.max(code @ code.T - 2 * bits * np.eye(count, dtype=int)))


def fit(documents: DataFrame, keep: Column, rows: int = TRAINING_ROWS) -> Model:
    """Fit on texts with a language among those for which ``keep`` holds.

    Each language gives an equal share of ``rows`` texts, or ``LEAST_ROWS`` if
    that is more, so that rare ones are learned in a table of any size. The
    sample follows a hash of the row, so reruns agree. Trigram profiles are
    counted on the executors; the driver sees one profile of fixed size for
    each sampled text.
    """
    labelled = documents.filter(keep & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = labelled.groupBy("lang").count()
    each = max(LEAST_ROWS, rows // max(sizes.count(), 1))
    place = F.xxhash64("doc_id", "text")
    # Twice as many as needed, so that hardly any language gets too few by chance.
    share = sizes.select("lang", F.least(F.lit(1.0), 2 * each / F.col("count")).alias("share"))
    near = labelled.select("lang", place.alias("place"), "text").join(F.broadcast(share), "lang")
    near = near.filter(F.pmod("place", F.lit(1 << 30)) <= F.col("share") * (1 << 30)).select("lang", "place", "text")
    profiles = near.mapInArrow(_profiles, "lang string, place long, profile binary")
    number = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    sample = profiles.withColumn("number", number).filter(F.col("number") <= each).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("place", "ascending")])
    langs = np.array(sample.column("lang").to_pylist(), dtype=object)
    languages = sorted(set(langs))
    if not languages:
        return Model([UNDETERMINED], np.ones((1, 1)), np.zeros((1, FEATURES)), np.ones(1), np.ones(1))
    x = np.stack([np.frombuffer(p, np.float16) for p in sample.column("profile").to_pylist()]).astype(np.float32)
    x = np.hstack([x * np.float32(np.sqrt(FEATURES)), np.ones((len(x), 1), np.float32)])
    code = codewords(len(languages))
    number = {v: k for k, v in enumerate(languages)}
    target = code[[number[v] for v in langs]].astype(np.float64)
    # Ridge regression on the bits, solved over texts or features, whichever are fewer.
    if len(x) <= x.shape[1]:
        solved = x.T @ np.linalg.solve((x @ x.T).astype(np.float64) + 1e-1 * np.eye(len(x)), target)
    else:
        solved = np.linalg.solve((x.T @ x).astype(np.float64) + 1e-1 * np.eye(x.shape[1]), x.T @ target)
    hits = np.mean(np.sign(x @ solved) == target, axis=0)
    return Model(languages, code, solved[:-1].T * np.sqrt(FEATURES), solved[-1], np.maximum(hits, 1e-3) / np.maximum(hits, 1e-3).sum())


def decode(model: Model, outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest codeword by weighted exponential loss: language number and its share of belief."""
    loss = np.exp(-np.clip(outputs, -3, 3)[:, None, :] * model.code[None]) @ model.trust
    belief = np.exp(-4 * (loss - loss.min(axis=1, keepdims=True)))
    belief /= belief.sum(axis=1, keepdims=True)
    return belief.argmax(axis=1), belief


@reads("text")
def predict(documents: DataFrame, model: Model, margin: float = 0.1) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to every document; ``text`` is dropped.

    Whole texts are read. A null text, or one without a letter, is ``und``
    with score 0. Other columns pass through, except ones with the three
    names above, which are replaced.
    """
    added = {"lang_pred", "score", "ambiguous"}
    kept = [c for c in documents.columns if c not in added and c != "text"]
    rows = documents.select(*kept, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters"), "text")
    weights = np.hstack([np.zeros((len(model.bias), 1)), model.weights[:, 1:]]).astype(np.float32)
    names = np.array(model.languages, dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = arrays.texts(batch.column("text"))
            features = trigrams(found)
            bounds = np.append(found.starts, len(found.data))
            count = np.maximum(arrays.sums(features > 0, bounds), 1)
            outputs = np.stack([arrays.sums(w[features], bounds) / count for w in weights], axis=1) + model.bias
            best, belief = decode(model, outputs)
            top = np.sort(belief, axis=1)
            gap = top[:, -1] - (top[:, -2] if belief.shape[1] > 1 else 0)
            letters = batch.column("_letters").to_numpy(zero_copy_only=False).astype(bool)
            columns = [batch.column(c) for c in kept] + [
                pa.array(np.where(letters, names[best], UNDETERMINED), pa.string()),
                pa.array(np.where(letters, belief[np.arange(len(best)), best], 0.0)),
                pa.array(~letters | (gap < margin)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "lang_pred", "score", "ambiguous"])

    schema = rows.select(*kept).schema.add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    return rows.mapInArrow(run, schema)
