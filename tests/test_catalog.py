import json

import pytest
from pyspark.sql import functions as F

from snaplake import jobs
from snaplake.sources import catalog
from tests.conftest import assert_same_rows, data_folder

PREFIX, SUFFIX = catalog.DEFAULT_URL_TEMPLATE.split("{app_id}")

CASES = [
    (jobs.catalog_scan, catalog.CATALOG_SCAN_SQL),
    (jobs.catalog_valid, catalog.CATALOG_VALID_SQL),
    (jobs.catalog_limit, catalog.CATALOG_LIMIT_SQL.format(limit=1000)),
    (jobs.catalog_to_work_list, catalog.CATALOG_TO_WORK_LIST_SQL.format(limit=1000, prefix=PREFIX, suffix=SUFFIX)),
    (jobs.catalog_invalid_entries, catalog.CATALOG_INVALID_ENTRIES_SQL),
    (jobs.catalog_duplicates, catalog.CATALOG_DUPLICATES_SQL),
    (jobs.catalog_diff, catalog.CATALOG_DIFF_SQL),
    (jobs.catalog_unscraped, catalog.CATALOG_UNSCRAPED_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_catalog_matches_sql(spark, scale, job, sql):
    folder = data_folder(scale)
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("limit", [100, 3])
def test_limit_keeps_first_valid_entries(spark, limit):
    folder = data_folder("sf0.01")
    assert_same_rows(jobs.catalog_limit(spark, folder, limit), folder, catalog.CATALOG_LIMIT_SQL.format(limit=limit))


def test_negative_limit_is_an_error(spark):
    with pytest.raises(ValueError):
        jobs.catalog_limit(spark, data_folder("sf0.001"), -1)


def _docs(spark, bodies):
    return spark.createDataFrame(
        [(f"doc{i}", i, b) for i, b in enumerate(bodies)], "doc_name string, fetched_at int, body string"
    ).selectExpr("doc_name", "timestamp_seconds(fetched_at) AS fetched_at", "body")


def test_entry_types_and_blank_names(spark):
    apps = [
        {"appid": 10, "name": "A"}, {"appid": "20", "name": "B"}, {"appid": 30.0, "name": "C"},
        {"appid": True, "name": "D"}, {"appid": None, "name": "E"}, {"name": "F"}, {"appid": -5, "name": "G"},
        {"appid": 12345678901234567890123, "name": "H"}, {"appid": 7, "name": "　 \t"}, {"appid": 8},
        {"appid": 9, "name": None}, {"appid": [1], "name": "I"}, {"appid": {"x": 1}, "name": "J"}, "plain",
        {"appid": 11, "name": "café ☃"},
    ]
    docs = _docs(spark, [json.dumps({"applist": {"apps": apps}}), '{"applist":{"apps":[', '{"apps": []}',
                         json.dumps({"applist": {"apps": []}})])
    scan = [(r.pos, r.appid_type, r.app_id, r.name) for r in catalog.catalog_scan(docs).orderBy("pos").collect()]
    assert scan == [
        (1, "integer", 10, "A"), (2, "string", None, "B"), (3, "number", None, "C"), (4, "boolean", None, "D"),
        (5, "null", None, "E"), (6, "missing", None, "F"), (7, "integer", -5, "G"), (8, "integer", None, "H"),
        (9, "integer", 7, "　 \t"), (10, "integer", 8, None), (11, "integer", 9, None), (12, "array", None, "I"),
        (13, "object", None, "J"), (14, "missing", None, None), (15, "integer", 11, "café ☃"),
    ]
    assert [r.pos for r in catalog.catalog_valid(docs).orderBy("pos").collect()] == [1, 7, 15]
    bad = sorted((r.doc_name, r.pos, r.reason) for r in catalog.catalog_invalid_entries(docs).collect()
                 if r.pos is None)
    assert bad == [("doc1", None, "bad_document"), ("doc2", None, "bad_document")]
    work = catalog.catalog_to_work_list(docs, 2, "u/{app_id}/x").collect()
    assert [(r.position, r.total, r.app_id, r.url) for r in work] == [(1, 2, 10, "u/10/x"), (2, 2, -5, "u/-5/x")]


def test_numbers_are_told_apart_as_written(spark):
    numbers = ["1" * 40, "12345678901234567890.0", "12345678901234567890", "1e3", "30.0", "-7", "9223372036854775807", "-0.5"]
    apps = ",".join(f'{{"name": "x", "appid": {n}}}' for n in numbers)
    repeated = '{"appid": 1, "appid": 2, "name": "twice"}'
    docs = _docs(spark, [f'{{"applist": {{"apps": [{apps}, {repeated}]}}}}', "{'applist': {'apps': []}}", '{"applist": {"apps": {}}}', "[]", None])
    rows = catalog.catalog_scan(docs).orderBy("pos").collect()
    assert [r.appid_type for r in rows] == ["integer", "number", "integer", "number", "number", "integer", "integer", "number", "integer"]
    assert [r.app_id for r in rows] == [None, None, None, None, None, -7, 9223372036854775807, None, 2]
    bad = catalog.catalog_invalid_entries(docs).filter("reason = 'bad_document'").collect()
    assert sorted(r.doc_name for r in bad) == ["doc1", "doc2", "doc3", "doc4"]


def test_a_very_large_document_is_read_whole(spark):
    entry = F.concat(F.lit('{"appid": '), F.col("id").cast("string"), F.lit(', "name": "' + "n" * 200 + '"}'))
    body = F.concat(F.lit('{"applist": {"apps": ['), F.array_join(F.collect_list(entry), ","), F.lit("]}}"))
    docs = spark.range(650_000).agg(body.alias("body")).selectExpr("'big' AS doc_name", "current_timestamp() AS fetched_at", "body")
    docs = docs.checkpoint()
    assert docs.select(F.length("body")).first()[0] > 140_000_000
    assert catalog.catalog_valid(docs).count() == 650_000


def test_read_stored_documents_whole(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"applist":\n {"apps": [{"appid": 1, "name": "x"}]}}', encoding="utf-8")
    docs = catalog.read_catalog_documents(spark, str(tmp_path))
    rows = catalog.catalog_valid(docs).collect()
    assert [(r.doc_name.endswith("a.json"), r.app_id) for r in rows] == [(True, 1)]


def test_work_list_for_some_ids(spark):
    docs = _docs(spark, [json.dumps({"applist": {"apps": [{"appid": i, "name": f"g{i}"} for i in (5, 6, 7, 5)]}})])
    rows = catalog.catalog_to_work_list(docs, None, "u/{app_id}", only_ids=[5, 7]).collect()
    assert [(r.position, r.total, r.app_id) for r in rows] == [(1, 3, 5), (2, 3, 7), (3, 3, 5)]
    assert catalog.catalog_to_work_list(docs, None, "u/{app_id}", only_ids=[]).count() == 0


def test_nothing_may_follow_a_document(spark):
    body = '{"applist": {"apps": [{"appid": 1, "name": "x"}]}}'
    docs = _docs(spark, [body, body + " xyz", body + body, body + "," + body, body + "]", f" {body}\n", f"[{body}]"])
    assert sorted(r.doc_name for r in catalog.catalog_valid(docs).collect()) == ["doc0", "doc5"]


def test_newest_list_names_each_game_once(spark):
    apps = [{"appid": i, "name": n} for i, n in ((5, "a"), (3, " "), (9, "b"), (5, "c"), (1, "d"))]
    docs = _docs(spark, [json.dumps({"applist": {"apps": apps[:1]}}), json.dumps({"applist": {"apps": apps}}), '{"applist": {"apps": []}}'])
    rows = catalog.newest_game_list(docs).collect()
    assert sorted((r.position, r.app_id) for r in rows) == [(1, 5), (2, 9), (3, 1)]
