"""Collection runs, audits and rebuilds of the metrics table, against plain loops over the stored tables."""

import re
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from snaplake import jobs
from snaplake.operators import forecast, pages, quality
from snaplake.operators.latest import dedupe_batch, latest_snapshots
from snaplake.plans import table as mt
from snaplake.schema import METRIC_COLUMNS
from snaplake.sources import catalog
from snaplake.sources.tables import read_table
from tests.conftest import data_folder, duckdb_rows, normalise, spark_rows

SCALES = ["sf0.01", "odd"]


def fetches(spark, folder):
    """``(time, id, app_id, url, screen status, reject reason)`` of every fetch, in order."""
    status = {r.fetch_id: r.status for r in jobs.page_screen(spark, folder).collect()}
    reason = {r.fetch_id: r.reason for r in jobs.split_rejects(spark, folder).collect()}
    _, rows = duckdb_rows(folder, "SELECT DISTINCT fetched_at, fetch_id, app_id, url FROM store_pages")
    return sorted((*row, status[row[1]], reason[row[1]]) for row in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_outages_equal_one_loop_over_all_fetches(spark, scale):
    folder = data_folder(scale)
    expected, run = [], []

    def close(resumed):
        if run:
            games = {f[2] for f in run if f[2] is not None}
            challenges = sum(f[4] == "challenge" for f in run)
            expected.append((run[0][1], run[0][0], run[-1][0], len(run), challenges, len(games), resumed))
            run.clear()

    for fetch in fetches(spark, folder):
        if fetch[4] == "ok":
            close(fetch[0])
        else:
            run.append(fetch)
    close(None)
    for partitions in (1, 4, 64):
        out = pages.fetch_outages(read_table(spark, folder, "store_pages"), partitions)
        assert normalise(spark_rows(out)) == normalise(expected)


def test_an_outage_may_fill_whole_tasks(spark):
    rows = spark.range(400).selectExpr(
        "id AS fetch_id", "id % 7 AS app_id", "timestamp_seconds(id div 3) AS fetched_at", "'<p>' AS html",
        "IF(id IN (3, 350), 200, 503) AS http_status",
    )
    got = sorted((r.first_fetch_id, r.fetches, r.games, r.resumed_at is None) for r in pages.fetch_outages(rows, 16).collect())
    assert got == [(0, 3, 3, False), (4, 346, 7, False), (351, 49, 7, True)]


@pytest.mark.parametrize("scale", SCALES)
def test_refetch_list_equals_a_loop_per_game(spark, scale):
    folder = data_folder(scale)
    games = defaultdict(list)
    for fetch in fetches(spark, folder):
        if fetch[2] is not None:
            games[fetch[2]].append(fetch)
    expected = []
    for app_id, own in games.items():
        failures = 0
        while failures < len(own) and own[-1 - failures][5] is not None:
            failures += 1
        if failures:
            expected.append((app_id, own[-1][3], own[-1][5], failures, own[-1 - failures][0] if failures < len(own) else None))
    assert normalise(spark_rows(jobs.refetch_list(spark, folder))) == normalise(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_rebuilt_table_holds_the_newest_row_of_all_sources(spark, scale):
    folder = data_folder(scale)
    rows = [r for r in jobs.extract_metrics(spark, folder).collect() if r.error is None]
    rows += jobs.snapshot_project(spark, folder).collect() + jobs.staging_csv_load(spark, folder).collect()
    rows += read_table(spark, folder, "metric_batches").collect()
    best = {}
    for r in rows:
        if r.app_id is None or r.scraped_at is None:
            continue
        values = (r.title_name or None, r.current_followers, r.positive_reviews, r.negative_reviews, r.owner_estimation)
        rank = (r.scraped_at, *((v is not None, v.encode() if isinstance(v, str) else v or 0) for v in values))
        key = (r.app_id, r.scraped_at.date())
        if key not in best or rank > best[key][0]:
            best[key] = rank, (r.app_id, *values, r.scraped_at, key[1])
    assert normalise(spark_rows(jobs.rebuild_table(spark, folder))) == normalise(row for _, row in best.values())


def test_the_published_view_shows_the_merged_table(spark):
    folder = data_folder("odd")
    assert normalise(spark_rows(jobs.latest_view(spark, folder))) == normalise(spark_rows(latest_snapshots(jobs.replay_batches(spark, folder))))


@pytest.mark.parametrize("as_of", ["2026-12-13", "2026-12-06", "2026-11-20"])
def test_forecast_beats_repeating_the_last_count(spark, as_of):
    metrics = read_table(spark, data_folder("sf0.01"), "app_metrics")
    rows = forecast.follower_forecast(metrics, as_of).collect()
    real = {(r.app_id, r.scrape_date): r.current_followers for r in latest_snapshots(metrics).collect() if r.current_followers is not None}
    known = [r for r in rows if (r.app_id, r.forecast_date) in real]
    miss = statistics.median(abs(r.predicted_followers - real[r.app_id, r.forecast_date]) for r in known)
    assert miss <= 0.9 * statistics.median(abs(r.last_followers - real[r.app_id, r.forecast_date]) for r in known)
    assert all(0 <= r.predicted_followers < float("inf") for r in rows)
    past = {}
    for (app_id, day), count in sorted((k, v) for k, v in real.items() if None not in k):
        if str(day) <= as_of:
            past[app_id] = day, count
    assert {(r.app_id, r.last_date, r.last_followers) for r in rows} == {(a, *p) for a, p in past.items()}
    assert len(rows) == 7 * len(past)
    earlier = forecast.follower_forecast(metrics.filter(F.col("scrape_date") <= as_of), as_of).collect()
    assert sorted(earlier) == sorted(rows)


@pytest.mark.parametrize("scale", SCALES)
def test_changes_lead_from_batch_to_batch(spark, scale):
    folder = data_folder(scale)
    batches = read_table(spark, folder, "metric_batches")
    rows = Counter(normalise(spark_rows(read_table(spark, folder, "app_metrics").select(*METRIC_COLUMNS))))
    changes = defaultdict(lambda: defaultdict(Counter))
    for r in jobs.merge_change_feed(spark, folder).collect():
        changes[r[0]][r.change][normalise([tuple(r)[2:]])[0]] += 1
    step = jobs.working_table(spark, folder, "step")
    for (batch,) in sorted(batches.select("batch_id").distinct().collect()):
        own = changes[batch]
        assert not own["before"] - rows and not own["before"] & own["after"]
        rows = rows - own["before"] + own["after"] + own["insert"]
        mt.upsert(spark, step, dedupe_batch(batches.filter(F.col("batch_id") == batch).drop("batch_id")))
        assert rows == Counter(normalise(spark_rows(spark.table(step))))
