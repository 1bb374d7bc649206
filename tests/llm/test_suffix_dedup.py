"""Byte-exact removal of copies, against a plain search for every string."""

import random

import pytest
from pyspark.sql import functions as F

from snaplake.llm import suffix_dedup


def plain(rows, length):
    """``{doc_id: (kept, spans)}`` by looking every string up among those before it."""
    seen, out = set(), {}
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            own = data[at : at + length]
            if own in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(own)
        spans, at = [], 0
        while (start := gone.find(1, at)) >= 0:
            at = gone.find(0, start) if 0 in gone[start:] else len(data)
            spans.append((start, at))
        out[doc_id] = (bytes(b for b, g in zip(data, gone) if not g), spans)
    return out


def made_up_texts(seed):
    """Made-up texts with shared passages, cut anywhere and set into other words, and runs of one letter."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé字") for _ in range(rng.randint(1, 6)))
    passages = [" ".join(word() for _ in range(60)) for _ in range(5)]
    rows = []
    for doc_id in range(120):
        parts = []
        for _ in range(rng.randint(0, 5)):
            whole = rng.choice(passages)
            cut = rng.randrange(len(whole) // 2)
            parts.append(rng.choice([whole, whole[cut:], whole[:-cut or None], word() * 40, " ".join(word() for _ in range(20))]))
        rows.append((doc_id, "".join(parts)))
    return rows + [(200, None), (201, ""), (202, "a" * 3000), (203, "ab" * 700), (204, rows[3][1]), (205, "\0" * 300)]


@pytest.mark.parametrize("length, group", [(100, 500), (100, 2), (30, 500), (12, 3)])
def test_equals_a_plain_search(spark, monkeypatch, length, group):
    monkeypatch.setattr(suffix_dedup, "GROUP", group)
    rows = made_up_texts(length + group)
    random.Random(1).shuffle(rows)
    out = suffix_dedup.remove_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), length).collect()
    got = {r.doc_id: (bytes(r.kept), [tuple(s) for s in r.removed]) for r in out}
    assert got == plain(rows, length)


def test_texts_longer_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup.arrays, "BLOCK", 1 << 12)
    rng = random.Random(2)
    long = "".join(rng.choice("abcdefgh ") for _ in range(20_000))
    rows = [(1, long), (2, "x" + long[5_000:] + "y" + long[:6_000]), (3, long[100:199] + "z")]
    out = suffix_dedup.remove_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (bytes(r.kept), [tuple(s) for s in r.removed]) for r in out} == plain(rows, 100)


def test_rows_without_or_with_a_shared_id(spark):
    text = "a passage that is long enough to count as a copy wherever it stands again, with some more words at its end"
    rows = [(None, text), (1, text), (1, text), (1, "before " + text), (2, text)]
    out = suffix_dedup.remove_copies(spark.createDataFrame(rows, "doc_id long, text string").withColumn("_found", F.lit(1)))
    assert out.columns == ["doc_id", "text", "_found", "kept", "removed"]
    kept = sorted((r.doc_id or 0, r.text == text, bytes(r.kept).decode()) for r in out.collect())
    assert (0, True, text) in kept and (2, True, "") in kept
    assert sum(k[2].count(text) for k in kept if k[0] == 1) in (1, 2)
