import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from snaplake import session
from snaplake.llm import fingerprints, mixing, pseudonyms, warc


def fingerprint_rows(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.f for r in fingerprints.fingerprint(rows, {"text": "f"}).orderBy("doc_id").collect()]


def likeness(spark, a, b):
    return spark.createDataFrame([(a, b)], "a string, b string").select(fingerprints.likeness(F.col("a"), F.col("b"))).first()[0]


def test_fingerprints_notice_edits_and_order(spark):
    words = [f"word{i}" for i in range(400)]
    text = " ".join(words)
    edited = " ".join(words[:300] + [f"new{i}" for i in range(100)])
    moved = " ".join(words[200:] + words[:200])
    other = " ".join(f"other{i}" for i in range(400))
    base, same, near, turned, far, none, empty, one = fingerprint_rows(
        spark, [text, text.replace(" ", "\n"), edited, moved, other, None, " ", "one"]
    )
    assert base == same and none == empty and one != none
    assert likeness(spark, base, far) == 0.0
    assert 0.4 < likeness(spark, base, near) < 1
    # Almost all runs are shared, but half of the pairs stand the other way round.
    assert likeness(spark, base, turned) < 0.95


def test_fingerprints_count_occurrences(spark):
    twice, often = fingerprint_rows(spark, ["a b c " * 2, "a b c " * 50])
    assert likeness(spark, twice, often) < 1


def test_targets_are_capped_and_reshared(spark):
    sizes = [("a", 10), ("b", 1000), ("c", 500), (None, 490), ("d", 0)]
    got = {r.source: r.target for r in mixing.targets(spark.createDataFrame(sizes, "source string, source_size long")).collect()}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}
    left, total, want = dict(sizes), 2000.0, {}
    while True:
        level = total / sum(weights[s] for s in left)
        full = [s for s in left if level * weights[s] > 3 * left[s]]
        if not full:
            break
        for s in full:
            want[s] = 3.0 * left.pop(s)
            total -= want[s]
    want |= {s: level * weights[s] for s in left}
    assert got == pytest.approx(want)


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, "w " * (1 + i % 40), "s" + str(i % 4 if i % 3 else 0), "kept") for i in range(4000)]
    rows += [(None, "some words", None, "x"), (1, None, "s1", "y"), (5, "", "s1", "z")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, taken string")
    mixed = mixing.mix(frame)
    first, again = mixed.collect(), mixing.mix(frame.repartition(7)).collect()
    assert len(first) == len(rows) and sorted(map(str, first)) == sorted(map(str, again))
    assert all(r.taken == r.copies * r.size <= 3 * r.size for r in first)
    for s in ("s0", "s1", "s2", "s3"):
        own = [r for r in first if r.source == s]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=40)
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix(empty).collect() == []


def valid_card(digits):
    doubled = [int(c) * 2 - 9 * (int(c) > 4) if i % 2 else int(c) for i, c in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data for the test.
    rows = [
        (1, "card 4111111111111111, mail jo.doe@example.com", "a"),
        (2, "4111-1111-1111-1111 born 1980-02-29 at 10.0.0.255.", "b"),
        (3, "call +1 (555) 555-0100, not a card: 4111111111111112, no day: 2021-02-30", "c"),
        (4, None, "d"),
        (5, "", "e"),
        (6, "x" * 200_000 + " 12 apples", "f"),
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string, replaced string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(frame, "key").collect()}
    assert [got[i].replaced for i in range(1, 7)] == [2, 3, 1, 0, 0, 0]
    assert got[4].text is None and got[5].text == "" and got[6].text == rows[5][1]
    plain = re.search(r"\d{16}", got[1].text)[0]
    dashed = re.search(r"[\d-]{19}", got[2].text)[0]
    assert plain != "4111111111111111" and valid_card(plain) and dashed.replace("-", "") == plain
    assert "jo.doe" not in got[1].text and got[1].text.endswith("@example.com")
    assert "4111111111111112" in got[3].text and "2021-02-30" in got[3].text and "555-0100" not in got[3].text


def test_cards_beside_other_numbers(spark):
    # Made-up card numbers, expiry dates and security codes for the test.
    card, plain = "4111 1111 1111 1111", "4111111111111111"
    around = [("", ""), ("", " 12/25"), ("", " 123"), ("123 ", ""), ("7 123 ", " 99"), ("12/25 ", " 1234")]
    texts = [a + c + b for c in (card, plain) for a, b in around] + ["6304 1111 1111 1111 127", f"{card} 123-45-6789", f"{card} {card}"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in pseudonyms.pseudonymise(frame, "key").orderBy("doc_id").collect()]
    assert card != got[0] and valid_card(got[6]) and got[0].replace(" ", "") == got[6]
    assert got[:12] == [a + c + b for c in (got[0], got[6]) for a, b in around]
    long = got[12].replace(" ", "")
    assert valid_card("6304111111111111127") and valid_card(long) and got[12] != texts[12]
    assert got[13].startswith(got[0]) and "123-45-6789" not in got[13]
    assert got[14] == f"{got[0]} {got[0]}"


def test_dates_map_one_to_one(spark):
    """All days of a century in three ways of writing, each way's pseudonyms valid and different."""
    day = F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int"))
    ways = F.array(*(F.date_format(day, p) for p in ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy")))
    days = spark.range(0, 36525).select(F.col("id").alias("doc_id"), F.explode(F.array_distinct(ways)).alias("text")).dropDuplicates(["text"])
    moved = pseudonyms.pseudonymise(days.repartition(8), "key").select("doc_id", "text").collect()
    assert len({r.text for r in moved}) == len(moved) == days.count()

    def read(text):
        for pattern in ("%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y"):
            try:
                return dt.datetime.strptime(text, pattern).date()
            except ValueError:
                pass

    assert all(read(r.text) for r in moved)
    # Days that can be read in one way only get the same pseudonym however they are written.
    by_day = {}
    for r in moved:
        if r.doc_id < 400 and (dt.date(1900, 1, 1) + dt.timedelta(r.doc_id)).day > 12:
            by_day.setdefault(r.doc_id, set()).add(read(r.text))
    assert by_day and all(len(found) == 1 for found in by_day.values())


def test_short_values_map_one_to_one(spark):
    """Every made-up address of a block, and every id of one, gets a pseudonym of its own."""
    rows = spark.range(0, 4096).select(
        F.col("id").alias("doc_id"),
        F.format_string("10.0.%d.%d and 123-%02d-%04d", F.floor(F.col("id") / 256), F.col("id") % 256, F.col("id") % 100, F.col("id")).alias("text"),
    )
    got = [r.text.split(" and ") for r in pseudonyms.pseudonymise(rows, "key").collect()]
    assert len({a for a, _ in got}) == len({b for _, b in got}) == 4096
    assert all(re.fullmatch(r"\d{3}-\d\d-\d{4}", b) and all(0 <= int(o) < 256 for o in a.split(".")) for a, b in got)
    other = [r.text.split(" and ") for r in pseudonyms.pseudonymise(rows, "other key").collect()]
    assert sum(a == b for a, b in zip(got, other)) < 5


def test_an_address_is_no_reference(spark):
    """A made-up address that reads like a header field does not make a page a revisit."""
    folder = session.run_dir(spark, "odd-address")
    rows = [(1, "http://a/?WARC-Refers-To: <urn:page:99>", "x"), (2, "WARC-Refers-To: <urn:page:98>", "y"), (3, "http://b", "y")]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    assert {(r.page_id, r.refers_to) for r in warc.read_archive(spark, folder).collect()} == {(1, None), (2, 3), (3, None)}
