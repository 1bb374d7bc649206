import random

import pytest
from pyspark.sql import functions as F

from snaplake.llm.components import components
from snaplake.llm.jaccard_join import link_documents


def shingle_set(text, width):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1)))


def brute_force(rows, width, percent):
    sets = [shingle_set(t, width) for _, t in rows]
    group = list(range(len(rows)))

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= percent * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                group[max(a, b)] = min(a, b)
    least = {}
    for i, (d, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), d), d)
    return {d: (len(sets[i]), least[find(i)]) for i, (d, _) in enumerate(rows)}


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.choice([0, 1, 1])] = [f"new{rng.randrange(10**6)}"]
    return words


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_links_equal_brute_force(spark, width, percent):
    # Invented words: families around a base text that is itself present only half the time.
    rng = random.Random(width)
    texts = ["", None, " \t ", "one", "One", "one two", "ONE TWO", "one two three four five six seven"]
    for size in (6, 7, 8, 12, 20, 33, 60, 140, 400, 1500):
        for family in range(4):
            base = [f"w{rng.randrange(50 if family == 3 else 5000)}" for _ in range(size)]
            if family % 2:
                texts += [" ".join(base)] * 3
            for _ in range(14):
                texts.append(" ".join(edited(base, rng.randrange(0, 2 + size // 40), rng)))
    rng.shuffle(texts)
    rows = list(enumerate(texts, 100))
    got = link_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), width, percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == brute_force(rows, width, percent)


def test_odd_rows(spark):
    text = "a b c d e f g h i j"
    rows = [(1, text, "x"), (1, text, "x"), (None, text, "y"), (3, None, None), (4, text.upper(), "z")]
    got = link_documents(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (1, 1), (1, 1), (3, 3), (4, 1)]
    empty = spark.createDataFrame([], "doc_id long, text string, extra int")
    assert link_documents(empty).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    chain = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    star = spark.range(1001, 1200).select(F.lit(1000).cast("long").alias("a"), F.col("id").alias("b"))
    found = {r.node: r.component_id for r in components(chain.union(star)).collect()}
    assert found == {**{n: 1 for n in range(1, 301)}, **{n: 1000 for n in range(1000, 1200)}}
