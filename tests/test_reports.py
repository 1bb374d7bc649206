import datetime as dt

import pytest

from snaplake import jobs
from snaplake.operators import latest as latest_ops
from snaplake.operators import ranges, reports
from tests.conftest import assert_same_rows, data_folder

AS_OF = "2026-12-20"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_latest_snapshots_matches_sql(spark, scale):
    folder = data_folder(scale)
    assert_same_rows(jobs.latest_snapshots(spark, folder), folder, latest_ops.LATEST_SNAPSHOTS_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_review_metrics_matches_sql(spark, scale):
    folder = data_folder(scale)
    assert_same_rows(jobs.review_metrics(spark, folder), folder, latest_ops.REVIEW_METRICS_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.top_followers, reports.TOP_FOLLOWERS_SQL),
        (jobs.review_satisfaction, reports.REVIEW_SATISFACTION_SQL),
        (jobs.owner_follower_ratio, reports.OWNER_FOLLOWER_RATIO_SQL),
        (jobs.follower_change, reports.FOLLOWER_CHANGE_SQL),
    ],
)
def test_reports_match_sql_in_order(spark, scale, job, sql):
    folder = data_folder(scale)
    df = job(spark, folder)
    if job is jobs.follower_change:
        # Only (app_id, scrape_date) order is promised; compare order on those and rows as a multiset.
        assert_same_rows(df, folder, sql.format(as_of=AS_OF))
        keys = [(r.app_id is None, r.app_id or 0, -r.scrape_date.toordinal()) for r in df.collect()]
        assert keys == sorted(keys, key=lambda k: (not k[0], k[1], k[2]))
    else:
        assert_same_rows(df, folder, sql.format(as_of=AS_OF), ordered=True)


GOLDEN = [
    # app_id, title, followers, positive, negative, owners, scraped_at, scrape_date
    (1, "Alpha", 900, 800, 100, 4000, "2024-01-22 06:00:00", "2024-01-22"),
    (1, "Alpha", 1000, 850, 150, 4000, "2024-01-23 06:00:00", "2024-01-23"),
    (1, "Alpha", None, 880, 150, 4500, "2024-01-25 06:00:00", "2024-01-25"),
    (1, "Alpha", 1200, 900, 200, 5000, "2024-01-30 06:00:00.123456", "2024-01-30"),
    (2, 'Beta, "II"', 0, 0, 0, 100, "2024-01-30 06:00:00", "2024-01-30"),
    (3, "Gamma", 300, 700, 300, None, "2024-01-30 06:00:00", "2024-01-30"),
    (4, "N/A", None, 2000, None, 50, "2024-01-30 06:00:00", "2024-01-30"),
    (5, "Delta", 50, 1500, 0, 20, "2024-01-31 06:00:00", "2024-01-31"),
]


def golden(spark):
    from pyspark.sql import functions as F

    from snaplake.schema import METRICS

    raw = spark.createDataFrame(
        [(a, t, f, p, n, o, s, d) for a, t, f, p, n, o, s, d in GOLDEN],
        "app_id bigint, title_name string, current_followers bigint, positive_reviews bigint, "
        "negative_reviews bigint, owner_estimation bigint, scraped_at string, scrape_date string",
    )
    return raw.select(
        *[F.col(f.name).cast(f.dataType) for f in METRICS.fields]
    )


def test_golden_reports(spark):
    day = dt.date(2024, 1, 30)
    t = golden(spark)
    assert [r.title_name for r in reports.top_followers(t, day).collect()] == ["Alpha", "Gamma", 'Beta, "II"']
    sat = reports.review_satisfaction(t, day).collect()
    assert [(r.title_name, r.satisfaction_rate, r.total_reviews) for r in sat] == [("Alpha", 81.82, 1100)]
    ratio = reports.owner_follower_ratio(t, day).collect()
    assert [(r.title_name, r.owner_follower_ratio) for r in ratio] == [("Alpha", 4.17)]
    change = {(r.app_id, str(r.scrape_date)): (r.previous_followers, r.followers_change)
              for r in reports.follower_change(t, day).collect()}
    assert change == {
        (1, "2024-01-23"): (None, None),
        (1, "2024-01-30"): (1000, 200),
        (2, "2024-01-30"): (None, None),
        (3, "2024-01-30"): (None, None),
        (5, "2024-01-31"): (None, None),
    }
    metrics = {r.app_id: (r.total_reviews, r.positive_review_percentage)
               for r in latest_ops.review_metrics(t).collect() if r.app_id in (2, 4, 5)}
    assert metrics == {2: (0, None), 4: (None, None), 5: (1500, 100.0)}


def _brute_force_change(rows, start):
    """Previous count per row by sorting each game's kept rows in Python."""
    kept = [r for r in rows if r[3] >= start and r[2] is not None]
    by_app = {}
    for r in kept:
        by_app.setdefault(r[0], []).append(r)
    out = []
    for group in by_app.values():
        group.sort(key=lambda r: (r[3], r[4] is None, r[4] or dt.datetime.min, r[2]))
        prev = None
        for r in group:
            out.append((r[0], r[3], r[2], prev))
            prev = r[2]
    return sorted(out, key=lambda t: (t[0] is None, t[0] or 0, t[1], t[2], t[3] is None, t[3] or 0))


@pytest.mark.parametrize("partitions", [1, 3, 8, 64])
def test_follower_change_splits_a_hot_game_day(spark, partitions):
    from pyspark.sql import functions as F

    day = dt.date(2024, 3, 10)
    t0 = dt.datetime(2024, 3, 10, 0, 0)
    rows = []
    # Game 7 on 2024-03-10 holds well over a third of all rows: distinct times, repeated
    # times with equal counts (copies), and rows without a scrape time.
    for i in range(300):
        rows.append((7, "Hot", 1000 + i % 37, day, t0 + dt.timedelta(seconds=i % 120)))
    for i in range(20):
        rows.append((7, "Hot", 5, day, None))
    for d in range(1, 6):
        for app in (1, 2, 3, None):
            rows.append((app, f"g{app}", 10 * d + (app or 0), day - dt.timedelta(days=d), t0 - dt.timedelta(days=d)))
    rows.append((7, "Hot", 900, day - dt.timedelta(days=1), t0 - dt.timedelta(days=1)))
    rows.append((7, "Hot", 800, day - dt.timedelta(days=30), t0))  # before the range
    rows.append((2, "g2", None, day, t0))  # no count
    df = spark.createDataFrame(
        rows, "app_id bigint, title_name string, current_followers bigint, scrape_date date, scraped_at timestamp"
    ).select("app_id", "title_name", "current_followers", F.lit(None).cast("bigint").alias("positive_reviews"),
             "scrape_date", "scraped_at")
    got = reports.follower_change(df.repartition(5), day, partitions=partitions)
    got = sorted(((r.app_id, r.scrape_date, r.current_followers, r.previous_followers) for r in got.collect()),
                 key=lambda t: (t[0] is None, t[0] or 0, t[1], t[2], t[3] is None, t[3] or 0))
    assert got == _brute_force_change(rows, day - dt.timedelta(days=7))
    if partitions > 1:
        order = [F.col(c).asc() for c in ("app_id", "scrape_date", "scraped_at", "current_followers", "_row")]
        tasks = [r["count"] for r in ranges.ordered_tasks(df, order, partitions).groupBy("_task").count().collect()]
        assert max(tasks) <= 2 * sum(tasks) / partitions


def test_follower_change_is_the_same_whatever_is_selected(spark):
    metrics = spark.read.parquet(f"{data_folder('sf0.01')}/app_metrics.parquet")
    full = reports.follower_change(metrics, "2026-12-20", days=400, partitions=32)
    order = ["app_id", "scrape_date", "current_followers", "previous_followers"]
    narrow = reports.follower_change(metrics, "2026-12-20", days=400, partitions=32).drop("title_name")
    assert sorted(map(str, narrow.select(*order).collect())) == sorted(map(str, full.select(*order).collect()))
    rows = metrics.filter("scrape_date >= date_sub(DATE'2026-12-20', 400) AND current_followers IS NOT NULL")
    lagged = rows.selectExpr(
        "app_id", "scrape_date", "current_followers",
        "lag(current_followers) OVER (PARTITION BY app_id ORDER BY scrape_date, scraped_at NULLS LAST, current_followers) AS previous_followers",
    )
    assert sorted(map(str, narrow.select(*order).collect())) == sorted(map(str, lagged.collect()))
