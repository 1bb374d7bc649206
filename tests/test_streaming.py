import datetime as dt
import json
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from snaplake import jobs
from snaplake.operators.latest import keep_first, newest_first
from snaplake.schema import TABLES
from snaplake.sources.tables import read_table
from snaplake.streaming import batches as batch_stream
from snaplake.streaming import pages as page_stream
from tests.conftest import assert_same_rows, data_folder, normalise, spark_rows

SCREEN_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT ON (fetch_id) fetch_id, fetched_at,
             CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http_error'
                  WHEN html IS NULL OR html = '' THEN 'empty'
                  WHEN contains(lower(html), 'cloudflare') OR contains(lower(html), 'checking your browser') THEN 'challenge'
                  ELSE 'ok' END AS status FROM store_pages)
SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, fetched_at) + INTERVAL 1 HOUR AS window_end, status, COUNT(*) AS pages
FROM d GROUP BY ALL
"""


def split_into_files(spark, df, folder, column, parts, order):
    """Write ``df`` as ``parts`` Parquet files in ``order``, each file one second newer than the last."""
    os.makedirs(folder, exist_ok=True)
    bounded = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    paths = []
    for i in range(1, parts + 1):
        out = os.path.join(folder, f"tmp_{i:03d}")
        bounded.filter(F.col("_part") == i).drop("_part").orderBy(*order).coalesce(1).write.parquet(out)
        src = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        dest = os.path.join(folder, f"{column}_{i:03d}.parquet")
        os.rename(os.path.join(out, src), dest)
        os.utime(dest, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(dest)
    return paths


def test_screen_counts_match_sql(spark):
    folder = data_folder("sf0.01")
    assert_same_rows(jobs.stream_screen_counts_hourly(spark, folder), folder, SCREEN_COUNTS_SQL)


def test_latest_stream_equals_batch_rule(spark, tmp_path):
    folder = data_folder("odd")
    batches = read_table(spark, folder, "metric_batches")
    land = str(tmp_path / "land")
    split_into_files(spark, batches, land, "batches", 3, [F.col("scraped_at").desc()])
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = batch_stream.read_batch_stream(spark, land, glob="*.parquet", files_per_batch=1)
    batch_stream.write_latest(batch_stream.newest_per_key_stream(stream), out, ckpt).awaitTermination()
    got = batch_stream.read_latest(spark, out).drop("batch_id")
    keyed = batches.filter(F.col("app_id").isNotNull() & F.col("scrape_date").isNotNull())
    expected = keep_first(keyed, ["app_id", "scrape_date"], newest_first()).drop("batch_id")
    assert normalise(spark_rows(got)) == normalise(spark_rows(expected.select(*got.columns)))


def test_ingest_batch_brute_force(spark):
    import duckdb
    import pandas as pd

    from tests.test_pages import brute_force_pages, reference_count

    folder = data_folder("sf0.01")
    newest = {}
    for fetch_id, (app_id, status, fields, fetched_at) in brute_force_pages(folder).items():
        title, fol, pos, neg, own, _, err = fields
        if status != "ok" or err is not None or app_id is None:
            continue
        key = (app_id, fetched_at.date())
        row = (app_id, title or None, reference_count(fol), reference_count(pos), reference_count(neg),
               reference_count(own), fetched_at, fetched_at.date())
        if key not in newest or (fetched_at, fetch_id) > newest[key][0]:
            newest[key] = ((fetched_at, fetch_id), row)
    cols = ["app_id", "title_name", "current_followers", "positive_reviews", "negative_reviews",
            "owner_estimation", "scraped_at", "scrape_date"]
    src = pd.DataFrame([r for _, r in newest.values()], columns=cols)
    for c in cols[2:6]:
        src[c] = src[c].astype("Int64")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW app_metrics AS SELECT * FROM read_parquet('{folder}/app_metrics.parquet')")
    con.register("src", src)
    expected = con.execute("""
        SELECT t.app_id, b.title_name, b.current_followers, b.positive_reviews, b.negative_reviews, b.owner_estimation,
               b.scraped_at, t.scrape_date
        FROM app_metrics t JOIN src b ON t.app_id = b.app_id AND t.scrape_date = b.scrape_date
        UNION ALL SELECT * FROM app_metrics t
        WHERE NOT EXISTS (SELECT 1 FROM src b WHERE t.app_id = b.app_id AND t.scrape_date = b.scrape_date)
        UNION ALL SELECT * FROM src b
        WHERE NOT EXISTS (SELECT 1 FROM app_metrics t WHERE t.app_id = b.app_id AND t.scrape_date = b.scrape_date)
    """).fetchall()
    got = spark_rows(jobs.ingest_batch(spark, folder))
    assert normalise(got) == normalise(expected)


def test_screen_counts_across_restarts_count_each_fetch_once(spark, tmp_path):
    folder = data_folder("sf0.01")
    pages = read_table(spark, folder, "store_pages")
    land = str(tmp_path / "land")
    files = split_into_files(spark, pages, land, "pages", 4, ["fetched_at", "fetch_id"])
    held = [f + ".held" for f in files[2:]]
    for f, h in zip(files[2:], held):
        os.rename(f, h)
    out, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    for step in range(2):
        stream = page_stream.read_page_stream(spark, land, glob="*.parquet", files_per_batch=1)
        page_stream.write_screen_counts(page_stream.screen_counts_hourly(stream), out, ckpt).awaitTermination()
        if step == 0:
            closed_first = spark.read.parquet(out).count() if os.path.exists(out) else 0
            for f, h in zip(files[2:], held):
                os.rename(h, f)
    # Time-ordered input drops nothing, so the result equals the exact counts.
    assert_same_rows(page_stream.screen_counts(spark, out, ckpt), folder, SCREEN_COUNTS_SQL)
    emitted = spark.read.parquet(out)
    assert emitted.count() >= closed_first > 0
    assert emitted.groupBy("window_start", "status").count().filter("count > 1").count() == 0


def store_in_parts(spark, folder, name, rows):
    """Write made-up rows as a table of several part files, each row in a file of its own."""
    for row in rows:
        spark.createDataFrame([row], TABLES[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_latest_stream_reads_all_part_files(spark, tmp_path):
    day, early, late = dt.date(2026, 12, 10), dt.datetime(2026, 12, 10, 6), dt.datetime(2026, 12, 10, 9)
    # Made-up staged rows for the test: the newest row of game 1 is stored before an older one.
    rows = [
        (1, 1, "A", 20, 1, 1, 1, late, day),
        (2, 1, "A", 10, 1, 1, 1, early, day),
        (2, 2, None, None, None, None, None, early, day),
        (3, None, "C", 5, 1, 1, 1, early, day),
    ]
    store_in_parts(spark, tmp_path, "metric_batches", rows)
    got = spark_rows(jobs.stream_latest_snapshots(spark, str(tmp_path)))
    assert normalise(got) == normalise([rows[0], rows[2]])


def test_record_stream_reads_all_part_files(spark, tmp_path):
    # Made-up collector records for the test; the last one is an error record.
    records = [json.dumps({"AppID": i, "取得日時": f"2026-12-1{i}T06:00:00+00:00", "タイトル名": "A", "現在のfollower数": i,
                           "ポジティブレビュー数": 1, "ネガティブレビュー数": 1, "オーナー推定数": 1}) for i in (1, 2)]
    records.append(json.dumps({"AppID": 3, "エラー": "timeout"}))
    store_in_parts(spark, tmp_path, "scrape_records", [(i, 1, r) for i, r in enumerate(records)])
    got = jobs.stream_record_ingest(spark, str(tmp_path))
    assert sorted((r.record_id, r.app_id, r.current_followers) for r in got.collect()) == [(0, 1, 1), (1, 2, 2)]


def test_page_streams_read_all_part_files(spark, tmp_path):
    hour, day = dt.datetime(2026, 12, 10, 6), dt.date(2026, 12, 10)
    # Made-up pages and one made-up stored row for the test.
    pages = [
        (1, 1, "https://example.test/1", 200, '<h1 itemprop="name">New</h1>', hour),
        (2, 2, "https://example.test/2", 200, '<h1 itemprop="name">Other</h1>', hour),
        (3, 3, "https://example.test/3", 503, None, hour),
    ]
    store_in_parts(spark, tmp_path, "store_pages", pages)
    store_in_parts(spark, tmp_path, "app_metrics", [(1, "Old", 1, 1, 1, 1, hour, day)])
    counts = jobs.stream_screen_counts_hourly(spark, str(tmp_path))
    assert {(r.window_start, r.status, r.pages) for r in counts.collect()} == {(hour, "ok", 2), (hour, "http_error", 1)}
    stored = jobs.ingest_incremental(spark, str(tmp_path))
    assert sorted((r.app_id, r.title_name) for r in stored.collect()) == [(1, "New"), (2, "Other")]
