import base64
import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from snaplake import session
from snaplake.llm import decontaminate, language, licenses, line_quality, queries, warc
from tests.conftest import data_folder


def held_out(doc_id, parts, part):
    return zlib.crc32(str(doc_id).encode()) % parts == part


def test_language_on_held_out_documents(spark):
    folder = data_folder("sf0.01")
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = queries.document_language(spark, folder).collect()
    assert len(rows) == len(known) and all(r.held_out == held_out(r.doc_id, 4, 2) for r in rows)
    tested = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == known[r.doc_id] for r in tested) > 0.97 * len(tested)


def test_language_of_odd_rows(spark):
    texts = [("en", "the house and the garden of the king"), ("de", "das haus und der garten von dem mann")] * 20
    learn = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    model = language.fit(learn, F.lit(True))
    rows = [(1, None, 5), (2, "", 5), (None, "12 !?", 5), (4, "the and", 5), (4, "das und " * 50_000, 5)]
    got = language.predict(spark.createDataFrame(rows, "doc_id long, text string, score int"), model).collect()
    assert [r.lang_pred for r in got] == ["und", "und", "und", "en", "de"] and all(0 <= r.score <= 1 for r in got)
    nothing = language.fit(learn.filter("false"), F.lit(True))
    assert {r.lang_pred for r in language.predict(learn, nothing).collect()} == {"und"}


def test_rare_language_is_learned(spark):
    # Invented texts: one in 300 is German.
    english, german = "the house and the garden of the king {}", "das haus und der garten von dem mann {}"
    rows = [(i, "de" if i % 300 == 7 else "en", (german if i % 300 == 7 else english).format(i)) for i in range(6000)]
    learn = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language.fit(learn, F.lit(True), rows=40)
    again = language.fit(learn.repartition(7), F.lit(True), rows=40)
    assert model.languages == ["de", "en"] and (model.weights == again.weights).all()
    tested = spark.createDataFrame([(1, german), (2, english)], "doc_id long, text string")
    assert [r.lang_pred for r in language.predict(tested, model).collect()] == ["de", "en"]
    few = language.fit(learn.filter("doc_id < 10 OR lang = 'de'"), F.lit(True), rows=1)
    assert few.languages == ["de", "en"]


def test_quality_on_held_out_documents(spark):
    folder = data_folder("sf0.1")
    marks = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    tested = [r for r in queries.document_quality(spark, folder).collect() if r.held_out and r.doc_id in marks]
    assert all(held_out(r.doc_id, 3, 1) and r.predicted == (r.score >= 0.5) for r in tested)
    for quality in (0, 1):
        own = [r for r in tested if marks[r.doc_id] == quality]
        assert sum(r.predicted == quality for r in own) > 0.95 * len(own)


def test_quality_of_odd_rows(spark):
    docs = [(i, "A plain line of text.\nAnother one follows it." if i % 2 else "### $$$ %%% ###\n@@ ## @@") for i in range(60)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    odd = [(1, None, "a"), (2, "", "b"), (None, "Some text.\n" * 20_000, "c"), (1, "### $$$", "d")]
    odd = spark.createDataFrame(odd, "doc_id long, text string, score string")
    for model in (line_quality.fit(docs, labels, F.lit(True)), line_quality.fit(docs, labels.filter("false"), F.lit(True))):
        assert all(0 <= r.score <= 1 for r in line_quality.score(odd, model).collect())


def test_quality_learns_from_all_texts_beside_a_very_long_one(spark):
    # Invented texts; the two first ones are unlike the others, and the second is labelled wrongly.
    good, bad = "A plain line of text.\nAnother one follows it.", "### $$$ %%% ###\n@@ ## @@"
    docs = [(0, "12 345 67\n" * 70_000, 1), (1, good, 0)] + [(i, good if i % 2 else bad, i % 2) for i in range(2, 80)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, quality int")
    model = line_quality.fit(docs.select("doc_id", "text"), docs.select("doc_id", "quality"), F.lit(True))
    scored = line_quality.score(docs.filter("doc_id > 1"), model).collect()
    assert all((r.score >= 0.5) == (r.quality == 1) for r in scored)


def test_benchmark_items_are_found(spark):
    # Invented words; a fifth of an item's words may be changed.
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(3000)}"
    items = [(i, " ".join(word() for _ in range(rng.randrange(10, 60)))) for i in range(40)] + [(90, None), (91, "")]
    docs, planted = [], set()
    for d in range(400):
        text = [word() for _ in range(rng.randrange(5, 300))]
        if d % 2:
            item, own = items[d % 40][0], items[d % 40][1].split()
            for at in rng.sample(range(len(own)), rng.randrange(0, len(own) // 5 + 1)):
                own[at] = "changed"
            at = rng.randrange(len(text))
            text[at:at] = own
            planted.add((d, item))
        docs.append((d, " ".join(text)))
    docs = spark.createDataFrame([*docs, (None, None), (900, "")], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found <= planted and len(found) >= 0.95 * len(planted)


@pytest.mark.parametrize("size", [20, 50, 400, 1000])
def test_edited_items_are_found_at_every_length(spark, size):
    # Invented words; a fifth of an item's words are replaced, deleted, inserted, or any of these.
    rng = random.Random(size)
    word = lambda: f"w{rng.randrange(5000)}"
    items = [(i, " ".join(word() for _ in range(size))) for i in range(10)]
    docs = []
    for d in range(160):
        own = items[d % 10][1].split()
        for _ in range(size // 5):
            at, kind = rng.randrange(len(own)), d % 4 if d % 4 < 3 else rng.randrange(3)
            own[at : at + (kind != 2)] = [] if kind == 1 else [word()]
        # The whole text, its end, its start or its middle.
        before, after = ([word() for _ in range(30 * (d // 40 in places))] for places in ((1, 3), (2, 3)))
        docs.append((d, " ".join(before + own + after)))
    docs = spark.createDataFrame(docs, "doc_id long, text string").repartition(8)
    found = decontaminate.find_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert all(r.item_id == r.doc_id % 10 and r.edits <= size // 5 for r in found)
    assert len(found) >= 0.95 * 160


def test_found_items_equal_a_plain_search(spark):
    # Invented words from a small vocabulary, so that much is alike.
    rng = random.Random(8)
    text = lambda n: [f"w{rng.randrange(40)}" for _ in range(n)]
    items, docs = {i: text(rng.randrange(1, 60)) for i in range(25)}, {}
    for d in range(150):
        docs[d] = text(rng.randrange(0, 40))
        for item in rng.sample(sorted(items), 2):
            own = [w for w in items[item] if rng.random() > 0.15 * (d % 3)]
            docs[d] = docs[d] + own + text(rng.randrange(0, 4))

    def edits(item, words):
        row = [0] * (len(words) + 1)
        for n, own in enumerate(item, 1):
            last, row = row, [n]
            for k, word in enumerate(words):
                row.append(min(last[k] + (own != word), last[k + 1] + 1, row[k] + 1))
        return min(row)

    near = {(d, i): edits(item, words) for d, words in docs.items() for i, item in items.items()}
    expected = {(d, i, n) for (d, i), n in near.items() if n <= int(0.2 * len(items[i]))}
    frame = lambda rows, name: spark.createDataFrame([(k, " ".join(v)) for k, v in rows.items()], f"{name} long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in decontaminate.find_items(frame(docs, "doc_id"), frame(items, "item_id")).collect()}
    assert {f[:2] for f in found} <= {e[:2] for e in expected}
    assert len(found & expected) >= 0.95 * len(expected)


def test_license_phrases_and_notices(spark):
    rows = [
        (1, "Released under the MIT License. Under the MIT license!"),
        (2, "x CC BY-NC 4.0, Apache License, Version 2.0"),
        (3, "Permission is hereby granted, free of charge, to any person getting a copy of this software"),
        (4, None),
        (5, "under the mit"),
        (6, "license"),
    ]
    got = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got] == [
        (9, 2, 1, 5, "mit"), (11, 2, 1, 6, "apache-2,cc-by-nc"), (16, 0, None, None, ""), (0, 0, None, None, ""), (3, 0, None, None, ""), (1, 0, None, None, "")
    ]
    assert got[2].labels == "mit" and 0.8 <= got[2].score < 1 and got[3].score == 0


def test_archive_round_trip(spark):
    pages = [(1, "http://a", "same"), (5, None, "same"), (3, "u", "same"), (2, "b", ""), (7, "c", None), (4, "d", "é\r\n\r\nx")]
    folder = session.run_dir(spark, "warc-test")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    got = {r.page_id: r for r in warc.read_archive(spark, folder).collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        r = got[page]
        assert bytes(r.payload) == payload and r.payload_bytes == len(payload) and r.digest_matches
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\n") and block == (payload if r.record_type == "response" else b"") + b"\r\n\r\n"
    assert {p: r.refers_to for p, r in got.items()} == {1: 5, 3: 5, 5: None, 2: 7, 7: None, 4: None}


def test_pipeline_stages_keep_columns(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    folder = data_folder("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    empty = docs.filter("false")
    for number, (_, stage) in enumerate(pipeline.STAGES):
        for rows in (docs, empty):
            out = stage(spark, rows, folder)
            assert out.columns[:5] == docs.columns and (number == 4 or len(out.columns) == 5)
            assert out.count() <= rows.count()
