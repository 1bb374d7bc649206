"""Every operator on rows that real tables hold now and then: nulls, repeats, empty and very long texts, clashing columns."""

import pytest
from pyspark.sql import functions as F

from snaplake import session
from snaplake.llm import decontaminate, fingerprints, jaccard_join, language, licenses, line_dedup, line_quality, mixing, pseudonyms, warc

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Names that operators give their own results or their own working columns.
CLASHING = [
    "limit", "whole", "size", "copies", "target", "score", "first", "node", "component_id", "_a", "_b", "_source", "_odds",
    "_row", "_hash", "_lines", "_covered", "_values", "_new", "_between", "_step0", "_letters", "_place", "removed_lines",
    "replaced", "fingerprint", "lang_pred", "n_words", "labels", "quality", "slot", "bucket", "address", "payload", "latest",
]
LINE = "This line is long enough to tell a passage from others."
# Made-up texts.
ROWS = [
    (None, None, None, None, None),
    (None, "a text without an id", "en", "web", 20),
    (1, None, "en", "web", None),
    (2, "", None, None, 0),
    (3, " \n\t ", "en", "web", 4),
    (4, "\n".join([LINE] * 4), "en", None, 200),
    (5, "\n".join([LINE] * 4), "en", "web", 200),
    (5, "\n".join([LINE] * 4), "en", "web", 200),
    (5, "another text under the same id", "en", "books", 30),
    (6, "long " * 300_000, "en", "web", 1_500_000),
    (7, "x" * 1_500_000, "de", "web", 1_500_000),
    (-8, "\x00 ퟿ é 字 🙂 mail@example.com 10.0.0.1", "fr", "", 30),
]


def model_of_quality(rows):
    return line_quality.fit(rows, rows.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")), F.lit(True))


def archived(rows):
    folder = session.run_dir(rows.sparkSession, "odd-archive")
    warc.write_archive(rows.withColumns({"page_id": F.col("doc_id"), "url": F.col("source"), "html": F.col("text")}), folder)
    return warc.read_archive(rows.sparkSession, folder)


OPERATORS = {
    "fingerprint": lambda rows: fingerprints.fingerprint(rows, {"text": "fingerprint"}),
    "mix": mixing.mix,
    "remove_repeats": line_dedup.remove_repeats,
    "link_documents": jaccard_join.link_documents,
    "pseudonymise": lambda rows: pseudonyms.pseudonymise(rows, "key"),
    "quality": lambda rows: line_quality.score(rows, model_of_quality(rows)),
    "archive": archived,
    "licenses": licenses.scan,
    "language": lambda rows: language.predict(rows, language.fit(rows, F.lit(True))),
}


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ROWS, DOCUMENTS)


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_all_come_back(odd, name):
    plain = OPERATORS[name](odd)
    assert plain.count() == len(ROWS)
    assert OPERATORS[name](odd.filter("false")).collect() == []
    crowded = odd.withColumns({c: F.lit("mine") for c in CLASHING})
    out = OPERATORS[name](crowded)
    assert len(set(out.columns)) == len(out.columns)
    if name == "archive":
        assert out.count() == len(ROWS)
        return
    results = set(plain.columns) - set(odd.columns)
    kept = [c for c in CLASHING if c not in results]
    assert set(kept) <= set(out.columns)
    rows = out.collect()
    assert len(rows) == len(ROWS) and all(r[c] == "mine" for r in rows for c in kept)
    assert sorted(map(str, out.select(*plain.columns).collect())) == sorted(map(str, plain.collect()))


def test_benchmark_search_takes_odd_rows(spark, odd):
    crowded = odd.withColumns({c: F.lit("mine") for c in CLASHING})
    items = spark.createDataFrame([(None, "a b c"), (1, None), (2, ""), (3, "another text under the same id"), (3, "zz yy xx ww vv")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_items(crowded, items).collect()} == {(5, 3)}
    assert decontaminate.find_items(odd.filter("false"), items).collect() == []
    assert decontaminate.find_items(odd, items.filter("false")).collect() == []


def test_pipeline_stages_take_odd_rows(spark, odd, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    folder = str(tmp_path)
    spark.createDataFrame([(3, 1), (7, 0), (5, 1), (None, 1), (4, None)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "zz yy xx ww vv"), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    crowded = odd.withColumns({c: F.lit("mine") for c in CLASHING})
    for _, stage in pipeline.STAGES:
        assert stage(spark, crowded, folder).count() <= len(ROWS)
        assert stage(spark, odd.filter("false"), folder).count() == 0
