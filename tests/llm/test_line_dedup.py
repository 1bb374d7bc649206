import random
import re

from snaplake.llm.line_dedup import LEAST_BYTES, WINDOW, remove_repeats


def plain_lines(text):
    lines = re.split(r"(?<=\n)|(?<=[.!?] )", text)
    return lines if lines[-1] else lines[:-1]


def brute_force(rows):
    seen, first, out = {}, {}, {}
    cut = {d: [re.sub(r"[.!?]?[ \n]$|\n$", "", x) if re.search(r"([.!?] |\n)$", x) else x for x in plain_lines(t)] for d, t in rows}
    for d, _ in sorted(rows):
        covered = set()
        for at in range(len(cut[d]) - WINDOW + 1):
            window = tuple(cut[d][at : at + WINDOW])
            if sum(len(x.encode()) for x in window) < LEAST_BYTES:
                continue
            if window in seen:
                covered.update(range(at, at + WINDOW))
            seen.setdefault(window, (d, at))
        out[d] = covered
    return {d: ("".join(x for i, x in enumerate(plain_lines(t)) if i not in out[d]), len(out[d])) for d, t in rows}


def run(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return {r.doc_id: (r.text, r.removed_lines) for r in remove_repeats(frame).collect()}


def test_equals_brute_force(spark):
    # Invented sentences, glued together with every kind of line end.
    rng = random.Random(5)
    sentences = [" ".join(f"word{rng.randrange(400)}" for _ in range(rng.randrange(1, 9))) for _ in range(60)]
    ends = [". ", ".\n", "\n", "! ", "? ", ". \n", "\n\n"]
    rows = []
    for d in range(80):
        start = rng.randrange(55)
        chosen = sentences[start : start + rng.randrange(2, 6)] + [f"own{d} text {i} of this document only" for i in range(rng.randrange(4))]
        rows.append((d, "".join(s + rng.choice(ends) for s in chosen * rng.choice([1, 1, 2]))))
    assert run(spark, rows) == brute_force(rows)


def test_first_place_stays(spark):
    passage = "One long opening sentence of it. A second sentence follows here. And a third one ends it. "
    got = run(spark, [(7, "Mine. " + passage + "Tail seven."), (3, passage), (5, passage + passage)])
    assert got == {3: (passage, 0), 5: ("", 6), 7: ("Mine. Tail seven.", 3)}


def test_repeated_menu_goes(spark):
    # Invented pages under one menu of short lines; closing brackets alone are no passage.
    menu = "Home\nNews\nAbout us\nHelp\nLog in\n"
    pages = [(d, f"{menu}Page {d} tells its own story\n}}\n}}\n}}\n") for d in range(1, 9)]
    got = run(spark, pages)
    assert got == {d: (text, 0) if d == 1 else (text.removeprefix(menu), 5) for d, text in pages}


def test_passage_set_into_a_sentence(spark):
    # Invented text: two long sentences, copied into the middle of another one.
    passage = (
        "the old harbour master opens his books each morning and counts the ships that have come in during the night "
        "before he has eaten. Then his assistant carries the list of names to the town hall so that merchants know "
        "which goods are on sale in the main square"
    )
    first, second = f"We heard that {passage} of our town.", f"My neighbour wrote yesterday how {passage} until noon."
    got = run(spark, [(1, first), (2, second)])
    assert got[1] == (first, 0)
    left = got[2][0]
    assert left.startswith("My neighbour wrote yesterday") and left.endswith("until noon.")
    assert len(left) < len(second) - 0.7 * len(passage)


def test_short_lines_in_long_sentences(spark):
    # Invented text: the ends inside the long sentence leave lines too short to be compared by threes.
    passage = "Yes. The extraordinarily complicated thermometer on us in an up on us. No. "
    assert run(spark, [(1, passage), (2, "Mine. " + passage + "Tail.")])[2][0] == "Mine. Tail."


def test_odd_rows(spark):
    passage = "One long opening sentence of it. A second sentence follows here. And a third one ends it. "
    rows = [(1, passage, 9), (1, passage, 9), (1, "Other text. " + passage, 9), (None, passage, 8), (2, None, 7), (3, "", 6)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, removed_lines int")
    got = remove_repeats(frame).collect()
    assert sorted((r.doc_id or 0, r.text or "", r.removed_lines) for r in got) == sorted((d or 0, t or "", 0) for d, t, _ in rows)
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
