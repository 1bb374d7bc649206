"""Near words and their groups, against comparing every two words."""

import random
from collections import Counter

import pytest

from snaplake.llm import spelling


def one_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(rows, ratio=10):
    counts = {w: n for w, n in Counter(w for w in rows if w).items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None
    out = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return out


def made_up_words(seed):
    """Made-up words over few letters, with edited copies, doubled letters and long runs of one letter."""
    rng = random.Random(seed)
    letters = "aabcé字"
    rows = [None, "", "short", "a" * 400, "a" * 401, "a" * 401, "a" * 400]
    for _ in range(150):
        word = "".join(rng.choice(letters) for _ in range(rng.randint(6, 12)))
        rows += [word] * rng.choice([2, 3, 30, 400])
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(word) + 1)
            edited = rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice(letters) + word[at:], word[:at] + rng.choice(letters) + word[at + 1 :]])
            rows += [edited] * rng.choice([1, 2, 25])
    return rows


@pytest.mark.parametrize("index", [60_000, 20])
def test_equals_comparing_all_words(spark, monkeypatch, index):
    monkeypatch.setattr(spelling, "INDEX", index)
    rows = made_up_words(index)
    out = spelling.group_variants(spark.createDataFrame([(w,) for w in rows], "word string"))
    assert out.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got = [tuple(r) for r in out.collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows)


def test_words_lower_only_plain_letters(spark):
    rows = [(1, "Été À-la_carte× x1Y"), (2, None), (None, "ÀB")]
    out = spelling.words(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, out.fillna(-1).collect())) == [(-1, "Àb"), (1, "carte×"), (1, "la"), (1, "x"), (1, "y"), (1, "À"), (1, "Été")]


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string")).collect() == []
