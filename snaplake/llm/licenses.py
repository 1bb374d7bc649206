"""Find licence notices in texts: fixed phrases, and near copies of notice templates.

A block is any run of as many words as a template has. A block matches when
it holds at least the threshold share of the template's distinct words. That
is an exact set-similarity join: a template's words are ordered by how often
the whole corpus uses them, rarest first, and a matching block must hold one
of the first few (the prefix). Only places around such words are looked at,
and only in texts long enough to reach the threshold; a prefix word far down
the order must leave enough later words to reach it.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.llm import arrays

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening or defining sentence of common licence notices, as published with each licence.
TEMPLATES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0", "apache-2"),
    ("this work is licensed under the gnu general public license version 3", "gpl-3"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this work is licensed under a creative commons attribution 4 0 international license", "cc-by"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("all rights reserved", "all-rights-reserved"),
]

def _words(column: pa.Array) -> arrays.Pieces:
    return arrays.words(arrays.texts(column), arrays.MARKS)


def _hashes(text: str) -> np.ndarray:
    return _words(pa.array([text])).hash


def word_counts(documents: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """How often the whole corpus uses each word of a small vocabulary, by word hash."""
    known = np.sort(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            found = _words(batch.column("text")).hash
            at = np.minimum(np.searchsorted(known, found), len(known) - 1)
            total += np.bincount(at[known[at] == found], minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(total)], ["word", "uses"])

    rows = documents.select("text").mapInArrow(count, "word long, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))
    return {int(known[r.word]): r.uses for r in rows.collect()}  # one row for each word of the vocabulary


class _Template:
    def __init__(self, text: str, label: str, threshold: float, uses: dict[int, int]):
        words = _hashes(text)
        self.label, self.words = label, len(words)
        self.order = np.array(sorted(set(words.tolist()), key=lambda w: (uses.get(w, 0), w)), np.uint64)
        self.need = max(1, ceil(threshold * len(self.order) - 1e-9))
        self.prefix = self.order[: len(self.order) - self.need + 1]

    def best(self, words: np.ndarray, near: np.ndarray) -> int:
        """Most distinct template words in any block that holds one of the prefix words at ``near``."""
        known = {w: k for k, w in enumerate(self.order.tolist())}
        most, done = 0, -1
        for at in near.tolist():
            low = max(at - self.words + 1, done + 1, 0)
            high = min(at + self.words, len(words))
            held = [0] * len(known)
            inside, count = [], 0
            for i in range(max(low - self.words + 1, 0), high):
                k = known.get(int(words[i]))
                if k is not None:
                    inside.append((i, k))
                    held[k] += 1
                    count += held[k] == 1
                while inside and inside[0][0] <= i - self.words:
                    _, gone = inside.pop(0)
                    held[gone] -= 1
                    count -= held[gone] == 0
                most = max(most, count)
            done = high - 1
        return most


def scan(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Licence evidence in every document; ``text`` is dropped, all other columns stay.

    Adds ``n_words``; ``n_base``, ``first_word`` and ``last_word``, the number
    of places where a fixed phrase stands and their first and last word number
    (null without any); ``base_labels`` from phrases and ``labels`` from
    phrases and templates (comma-joined, empty without any); and ``score``, 1
    with a phrase, else the best matching block's share of its template, else
    0. A null text reads as empty. Existing columns of these names are replaced.
    """
    added = [("n_words", "long"), ("n_base", "long"), ("first_word", "long"), ("last_word", "long")]
    added += [("base_labels", "string"), ("labels", "string"), ("score", "double")]
    kept = [c for c in documents.columns if c != "text" and c not in dict(added)]
    phrases = [(_hashes(p), label) for p, label in PHRASES.items()]
    vocabulary = np.unique(np.concatenate([_hashes(t) for t, _ in TEMPLATES]))
    uses = word_counts(documents, vocabulary)
    templates = [_Template(t, label, threshold, uses) for t, label in TEMPLATES]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.num_rows
            found = _words(batch.column("text"))
            bounds = arrays.row_bounds(found.row, size)
            base: list[set[str]] = [set() for _ in range(size)]
            places = np.zeros(0, np.int64)
            for phrase, label in phrases:
                count = len(found.hash) - len(phrase) + 1
                if count <= 0:
                    continue
                hit = found.row[:count] == found.row[len(phrase) - 1 :]
                for k, word in enumerate(phrase):
                    hit = hit & (found.hash[k : k + count] == word)
                at = np.flatnonzero(hit)
                places = np.concatenate([places, at])
                for r in set(found.row[at].tolist()):
                    base[r].add(label)
            places.sort()
            where = np.searchsorted(places, bounds)
            every = [set(labels) for labels in base]
            score = np.array([1.0 if labels else 0.0 for labels in base])
            for template in templates:
                near = np.flatnonzero(np.isin(found.hash, template.prefix))
                for r in np.unique(found.row[near]).tolist():
                    low, high = bounds[r], bounds[r + 1]
                    if high - low < template.need:
                        continue
                    own = near[np.searchsorted(near, low) : np.searchsorted(near, high)] - low
                    most = template.best(found.hash[low:high], own)
                    if most >= template.need:
                        every[r].add(template.label)
                        score[r] = max(score[r], most / len(template.order))
            number = np.diff(where)
            some = number > 0
            ends = np.append(places, 0)
            first = ends[np.where(some, where[:-1], -1)] - bounds[:-1]
            last = ends[np.where(some, where[1:] - 1, -1)] - bounds[:-1]
            columns = [
                pa.array(np.diff(bounds).astype(np.int64)),
                pa.array(number.astype(np.int64)),
                pa.array(first, mask=~some),
                pa.array(last, mask=~some),
                pa.array([",".join(sorted(x)) for x in base], pa.string()),
                pa.array([",".join(sorted(x)) for x in every], pa.string()),
                pa.array(score),
            ]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], [*kept, *(n for n, _ in added)])

    rows = documents.select(*kept, "text")
    schema = rows.select(*kept).schema
    for name, kind in added:
        schema = schema.add(name, kind)
    return rows.mapInArrow(run, schema)
