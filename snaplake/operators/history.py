"""Per-game time series over the latest view.

Every operator here starts from ``latest_snapshots``, which holds at most
one row per game and day. A window partitioned by game therefore holds at
most one row per calendar day of history, however hot the game is, so
these per-game windows stay bounded as the table grows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplake.operators.latest import latest_snapshots
from snaplake.operators.ranges import ordered_tasks, partition_count


def _day(value):
    return F.current_date() if value is None else F.lit(value).cast("date")


def _tracked(latest: DataFrame, *extra_not_null: str) -> DataFrame:
    cond = F.col("app_id").isNotNull() & F.col("scrape_date").isNotNull()
    for c in extra_not_null:
        cond = cond & F.col(c).isNotNull()
    return latest.filter(cond)


def follower_change_history(metrics: DataFrame) -> DataFrame:
    """Every (game, day) with its count, the previous reported count and date, and the change."""
    rows = _tracked(latest_snapshots(metrics), "current_followers")
    w = Window.partitionBy("app_id").orderBy("scrape_date")
    prev_date = F.lag("scrape_date").over(w)
    prev = F.lag("current_followers").over(w)
    return rows.select(
        "app_id",
        "scrape_date",
        "current_followers",
        prev_date.alias("previous_date"),
        prev.alias("previous_followers"),
        (F.col("current_followers") - prev).alias("followers_change"),
        F.datediff(F.col("scrape_date"), prev_date).alias("days_between"),
    )


def follower_rank_daily(metrics: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rank of each game's count within its day; equal counts share a rank, gaps follow.

    A game's rank is one plus the number of games with a greater count that
    day. Equal counts are first collapsed into one row per (day, count)
    with its number of games (partially aggregated before the shuffle).
    Those rows are range-partitioned on (day, count descending), so a
    crowded day is split evenly over ``partitions`` tasks; each task sums
    the greater counts it holds, and a table with one row per (day, task)
    adds the games of that day in earlier tasks. The split rows are
    checkpointed so both uses see the same task split.
    """
    rows = _tracked(latest_snapshots(metrics), "current_followers").select(
        "scrape_date", "app_id", "current_followers"
    )
    counts = rows.groupBy("scrape_date", "current_followers").agg(F.count("*").alias("_n"))
    order = [F.col("scrape_date").asc(), F.col("current_followers").desc()]
    ranged = ordered_tasks(counts, order, partition_count(metrics, partitions), row_id=False).checkpoint()
    earlier_in_task = Window.partitionBy("scrape_date", "_task").orderBy(order[1]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    in_task = ranged.withColumn("_above", F.coalesce(F.sum("_n").over(earlier_in_task), F.lit(0)))
    per_task = ranged.groupBy("scrape_date", "_task").agg(F.sum("_n").alias("_task_n"))
    earlier_tasks = Window.partitionBy("scrape_date").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select(
        "scrape_date", "_task", F.coalesce(F.sum("_task_n").over(earlier_tasks), F.lit(0)).alias("_before")
    )
    ranks = in_task.join(offsets, ["scrape_date", "_task"]).select(
        "scrape_date", "current_followers", (F.col("_before") + F.col("_above") + 1).cast("int").alias("follower_rank")
    )
    return rows.join(ranks, ["scrape_date", "current_followers"]).select(
        "scrape_date", "app_id", "current_followers", "follower_rank"
    )


def rolling_follower_average(metrics: DataFrame, days: int = 7) -> DataFrame:
    """Mean count over the ``days`` calendar days ending on each row's day; gaps are not filled."""
    rows = _tracked(latest_snapshots(metrics), "current_followers")
    w = Window.partitionBy("app_id").orderBy(F.unix_date("scrape_date")).rangeBetween(-(days - 1), 0)
    return rows.select(
        "app_id",
        "scrape_date",
        "current_followers",
        F.avg("current_followers").over(w).alias("avg_followers_7d"),
        F.count("*").over(w).cast("int").alias("days_present"),
    )


def weekly_app_summary(metrics: DataFrame) -> DataFrame:
    """Per game and Monday-based week: days scraped and the first, last and highest count."""
    rows = _tracked(latest_snapshots(metrics)).withColumn("week_start", F.trunc("scrape_date", "week"))
    counted_day = F.when(F.col("current_followers").isNotNull(), F.col("scrape_date"))
    return rows.groupBy("app_id", "week_start").agg(
        F.count("*").alias("days_scraped"),
        F.min_by("current_followers", counted_day).alias("followers_first"),
        F.max_by("current_followers", counted_day).alias("followers_last"),
        F.max("current_followers").alias("followers_max"),
    )


def app_latest_state(metrics: DataFrame) -> DataFrame:
    """Each game's most recent daily snapshot and the number of days it was tracked.

    An aggregate, not a window: partial aggregation keeps a hot game from
    gathering in one task.
    """
    latest = _tracked(latest_snapshots(metrics))
    cols = latest.columns
    picked = latest.groupBy("app_id").agg(
        F.max_by(F.struct(*cols), "scrape_date").alias("_row"),
        F.count("*").alias("days_tracked"),
    )
    return picked.select(*[F.col("_row")[c].alias(c) for c in cols], "days_tracked")


def _titled(metrics: DataFrame) -> DataFrame:
    rows = _tracked(latest_snapshots(metrics), "title_name")
    return rows.filter(F.col("title_name") != "N/A").select("app_id", "scrape_date", "title_name")


def title_changes(metrics: DataFrame) -> DataFrame:
    """Days on which a game's title differs from the one on its previous captured day."""
    w = Window.partitionBy("app_id").orderBy("scrape_date")
    rows = _titled(metrics).withColumn("old_title", F.lag("title_name").over(w))
    return rows.filter(F.col("old_title") != F.col("title_name")).select(
        "app_id", F.col("scrape_date").alias("change_date"), "old_title", F.col("title_name").alias("new_title")
    )


def title_history(metrics: DataFrame) -> DataFrame:
    """Validity intervals of each game's title; a title that returns starts a new version."""
    w = Window.partitionBy("app_id").orderBy("scrape_date")
    rows = _titled(metrics)
    changed = F.coalesce(F.lag("title_name").over(w) != F.col("title_name"), F.lit(True))
    rows = rows.withColumn("_version", F.sum(changed.cast("int")).over(w))
    versions = rows.groupBy("app_id", "_version").agg(
        F.first("title_name").alias("title_name"),
        F.min("scrape_date").alias("valid_from"),
        F.count("*").alias("days_seen"),
    )
    nxt = Window.partitionBy("app_id").orderBy("valid_from")
    return versions.select(
        "app_id", "title_name", "valid_from", F.lead("valid_from").over(nxt).alias("valid_to"), "days_seen"
    )


def missing_days(metrics: DataFrame) -> DataFrame:
    """Runs of calendar days without a snapshot between two captured days of a game."""
    days = metrics.filter(F.col("app_id").isNotNull() & F.col("scrape_date").isNotNull())
    days = days.select("app_id", "scrape_date").distinct()
    w = Window.partitionBy("app_id").orderBy("scrape_date")
    nxt = days.withColumn("_next", F.lead("scrape_date").over(w))
    gaps = nxt.filter(F.datediff("_next", "scrape_date") > 1)
    return gaps.select(
        "app_id",
        F.date_add("scrape_date", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "scrape_date") - 1).alias("missing"),
    )


def stale_apps(metrics: DataFrame, as_of: dt.date | str | None = None, days: int = 30) -> DataFrame:
    """Games whose latest snapshot on or before ``as_of`` is older than ``as_of - days``."""
    day = _day(as_of)
    rows = metrics.filter(
        F.col("app_id").isNotNull() & F.col("scrape_date").isNotNull() & (F.col("scrape_date") <= day)
    )
    last = rows.groupBy("app_id").agg(
        F.max(F.struct("scrape_date", "scraped_at", "title_name")).alias("_last")
    )
    last = last.select("app_id", F.col("_last.scrape_date").alias("last_date"), F.col("_last.title_name").alias("last_title"))
    stale = last.filter(F.col("last_date") < F.date_sub(day, days))
    return stale.select("app_id", "last_date", F.datediff(day, F.col("last_date")).alias("days_since"), "last_title")


def forward_filled_followers(metrics: DataFrame, as_of: dt.date | str | None = None, days: int = 30) -> DataFrame:
    """For each game and each of the ``days`` days up to ``as_of``, the latest known count.

    Each observed count holds from its day until the day before the game's
    next observation, so one per-game window finds that next day and every
    observation expands into the grid days it covers. The window holds one
    row per game and day (the latest view), never one row per scrape, and
    observations that end before the range are dropped before expanding.
    """
    day = _day(as_of)
    start = F.date_sub(day, days - 1)
    rows = _tracked(latest_snapshots(metrics), "current_followers").filter(F.col("scrape_date") <= day)
    w = Window.partitionBy("app_id").orderBy("scrape_date")
    spans = rows.select(
        "app_id",
        "scrape_date",
        "current_followers",
        F.coalesce(F.date_sub(F.lead("scrape_date").over(w), 1), day).alias("_until"),
    ).filter(F.col("_until") >= start)
    filled = spans.select(
        "app_id",
        F.explode(F.sequence(F.greatest(F.col("scrape_date"), start), F.col("_until"))).alias("day"),
        F.col("current_followers").alias("followers"),
        F.col("scrape_date").alias("source_date"),
    )
    return filled.select("app_id", "day", "followers", "source_date", F.datediff("day", "source_date").alias("age_days"))


def first_and_last_counts(metrics: DataFrame, as_of: dt.date | str | None, days: int) -> DataFrame:
    """Follower count on the first and the last day in range of every game with two or more days."""
    day = _day(as_of)
    rows = latest_snapshots(metrics).filter(
        F.col("app_id").isNotNull()
        & F.col("current_followers").isNotNull()
        & F.col("scrape_date").between(F.date_sub(day, days), day)
    )
    per_app = rows.groupBy("app_id").agg(
        F.min_by(F.struct("scrape_date", "current_followers"), "scrape_date").alias("_start"),
        F.max_by(F.struct("scrape_date", "current_followers", "title_name"), "scrape_date").alias("_end"),
        F.count("*").alias("_days"),
    )
    return per_app.filter("_days >= 2").select(
        "app_id",
        F.col("_end.title_name").alias("title_name"),
        F.col("_start.scrape_date").alias("start_date"),
        F.col("_end.scrape_date").alias("end_date"),
        F.col("_start.current_followers").alias("start_followers"),
        F.col("_end.current_followers").alias("end_followers"),
    )


def top_follower_gainers(
    metrics: DataFrame, as_of: dt.date | str | None = None, days: int = 7, k: int = 100
) -> DataFrame:
    """The ``k`` games with the largest follower gain between their first and last day in range."""
    per_app = first_and_last_counts(metrics, as_of, days).withColumn("gain", F.col("end_followers") - F.col("start_followers"))
    top = per_app.orderBy(F.col("gain").desc(), F.col("app_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("gain").desc(), F.col("app_id").asc())).cast("int")
    )
    return ranked.select("rank", "app_id", "title_name", "start_date", "end_date", "start_followers", "end_followers", "gain")


def follower_anomalies(metrics: DataFrame, min_days: int = 10, threshold: float = 3.0) -> DataFrame:
    """Day-over-day changes more than ``threshold`` standard deviations from the game's mean change."""
    daily = follower_change_history(metrics).filter("days_between = 1")
    stats = daily.groupBy("app_id").agg(
        F.count("*").alias("_n"),
        F.avg("followers_change").alias("mean_change"),
        F.stddev_pop("followers_change").alias("std_change"),
    ).filter(F.col("_n") >= min_days)
    joined = daily.join(stats, "app_id")
    flagged = joined.filter(
        (F.col("std_change") > 0)
        & (F.abs(F.col("followers_change") - F.col("mean_change")) > threshold * F.col("std_change"))
    )
    return flagged.select(
        "app_id",
        "scrape_date",
        "followers_change",
        "mean_change",
        "std_change",
        ((F.col("followers_change") - F.col("mean_change")) / F.col("std_change")).alias("z_score"),
    )


def review_share_trend(metrics: DataFrame) -> DataFrame:
    """Per game and captured day, the positive review share and its change since the previous share.

    Days without reviews (total 0 or unknown) carry no share and are
    skipped, so the previous share is that of the last day that had one.
    A sharp drop flags a burst of negative reviews.
    """
    rows = _tracked(latest_snapshots(metrics), "positive_review_percentage")
    w = Window.partitionBy("app_id").orderBy("scrape_date")
    prev = F.lag("positive_review_percentage").over(w)
    prev_date = F.lag("scrape_date").over(w)
    return rows.select(
        "app_id",
        "scrape_date",
        "total_reviews",
        "positive_review_percentage",
        prev.alias("previous_percentage"),
        F.round(F.col("positive_review_percentage") - prev, 2).alias("percentage_change"),
        F.datediff(F.col("scrape_date"), prev_date).alias("days_between"),
    )


# DuckDB statements stating what the operators return, over a view named
# app_metrics; ``{latest}`` is the latest view's statement and ``{as_of}``
# an ISO date.
_TRACKED_SQL = "SELECT * FROM latest WHERE app_id IS NOT NULL AND scrape_date IS NOT NULL"

FOLLOWER_CHANGE_HISTORY_SQL = """
WITH latest AS ({latest}),
r AS (SELECT * FROM latest WHERE app_id IS NOT NULL AND scrape_date IS NOT NULL AND current_followers IS NOT NULL)
SELECT app_id, scrape_date, current_followers,
       LAG(scrape_date) OVER w AS previous_date,
       LAG(current_followers) OVER w AS previous_followers,
       current_followers - LAG(current_followers) OVER w AS followers_change,
       CAST(scrape_date - LAG(scrape_date) OVER w AS INTEGER) AS days_between
FROM r WINDOW w AS (PARTITION BY app_id ORDER BY scrape_date)
"""

FOLLOWER_RANK_DAILY_SQL = """
WITH latest AS ({latest})
SELECT scrape_date, app_id, current_followers,
       CAST(RANK() OVER (PARTITION BY scrape_date ORDER BY current_followers DESC) AS INTEGER) AS follower_rank
FROM latest WHERE app_id IS NOT NULL AND scrape_date IS NOT NULL AND current_followers IS NOT NULL
"""

ROLLING_FOLLOWER_AVERAGE_SQL = """
WITH latest AS ({latest})
SELECT app_id, scrape_date, current_followers,
       AVG(current_followers) OVER w AS avg_followers_7d,
       CAST(COUNT(*) OVER w AS INTEGER) AS days_present
FROM latest WHERE app_id IS NOT NULL AND scrape_date IS NOT NULL AND current_followers IS NOT NULL
WINDOW w AS (PARTITION BY app_id ORDER BY scrape_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

WEEKLY_APP_SUMMARY_SQL = """
WITH latest AS ({latest}),
r AS (SELECT *, CAST(date_trunc('week', scrape_date) AS DATE) AS week_start FROM latest
      WHERE app_id IS NOT NULL AND scrape_date IS NOT NULL)
SELECT app_id, week_start, COUNT(*) AS days_scraped,
       arg_min(current_followers, scrape_date) FILTER (WHERE current_followers IS NOT NULL) AS followers_first,
       arg_max(current_followers, scrape_date) FILTER (WHERE current_followers IS NOT NULL) AS followers_last,
       MAX(current_followers) AS followers_max
FROM r GROUP BY app_id, week_start
"""

APP_LATEST_STATE_SQL = """
WITH latest AS ({latest}),
r AS (SELECT * FROM latest WHERE app_id IS NOT NULL AND scrape_date IS NOT NULL),
t AS (SELECT app_id AS a, MAX(scrape_date) AS d, COUNT(*) AS days_tracked FROM r GROUP BY app_id)
SELECT r.*, t.days_tracked FROM r JOIN t ON r.app_id = t.a AND r.scrape_date = t.d
"""

_TITLED_SQL = """
WITH latest AS ({latest}),
r AS (SELECT app_id, scrape_date, title_name FROM latest
      WHERE app_id IS NOT NULL AND scrape_date IS NOT NULL AND title_name IS NOT NULL AND title_name <> 'N/A')
"""

TITLE_CHANGES_SQL = _TITLED_SQL + """,
l AS (SELECT *, LAG(title_name) OVER (PARTITION BY app_id ORDER BY scrape_date) AS old_title FROM r)
SELECT app_id, scrape_date AS change_date, old_title, title_name AS new_title FROM l WHERE old_title <> title_name
"""

TITLE_HISTORY_SQL = _TITLED_SQL + """,
l AS (SELECT *, CASE WHEN LAG(title_name) OVER (PARTITION BY app_id ORDER BY scrape_date) = title_name
                     THEN 0 ELSE 1 END AS chg FROM r),
v AS (SELECT *, SUM(chg) OVER (PARTITION BY app_id ORDER BY scrape_date ROWS UNBOUNDED PRECEDING) AS ver FROM l),
g AS (SELECT app_id, ver, ANY_VALUE(title_name) AS title_name, MIN(scrape_date) AS valid_from,
             COUNT(*) AS days_seen FROM v GROUP BY app_id, ver)
SELECT app_id, title_name, valid_from,
       LEAD(valid_from) OVER (PARTITION BY app_id ORDER BY valid_from) AS valid_to, days_seen
FROM g
"""

MISSING_DAYS_SQL = """
WITH d AS (SELECT DISTINCT app_id, scrape_date FROM app_metrics WHERE app_id IS NOT NULL AND scrape_date IS NOT NULL),
n AS (SELECT app_id, scrape_date, LEAD(scrape_date) OVER (PARTITION BY app_id ORDER BY scrape_date) AS nx FROM d)
SELECT app_id, scrape_date + 1 AS gap_start, nx - 1 AS gap_end, CAST(nx - scrape_date - 1 AS INTEGER) AS missing
FROM n WHERE nx - scrape_date > 1
"""

STALE_APPS_SQL = """
WITH r AS (SELECT * FROM app_metrics
           WHERE app_id IS NOT NULL AND scrape_date IS NOT NULL AND scrape_date <= DATE '{as_of}'),
l AS (SELECT app_id, MAX(scrape_date) AS last_date FROM r GROUP BY app_id),
t AS (SELECT r.app_id, r.title_name,
             ROW_NUMBER() OVER (PARTITION BY r.app_id ORDER BY r.scraped_at DESC NULLS LAST,
                                r.title_name DESC NULLS LAST) AS rn
      FROM r JOIN l ON r.app_id = l.app_id AND r.scrape_date = l.last_date)
SELECT l.app_id, l.last_date, CAST(DATE '{as_of}' - l.last_date AS INTEGER) AS days_since, t.title_name AS last_title
FROM l JOIN t ON l.app_id = t.app_id AND t.rn = 1
WHERE l.last_date < DATE '{as_of}' - 30
"""

FORWARD_FILLED_FOLLOWERS_SQL = """
WITH latest AS ({latest}),
r AS (SELECT app_id, scrape_date, current_followers FROM latest
      WHERE app_id IS NOT NULL AND scrape_date IS NOT NULL AND current_followers IS NOT NULL
        AND scrape_date <= DATE '{as_of}'),
f AS (SELECT app_id, MIN(scrape_date) AS fd FROM r GROUP BY app_id),
s AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '{as_of}' - 29, DATE '{as_of}', INTERVAL 1 DAY) t(d)),
g AS (SELECT f.app_id, s.day FROM f JOIN s ON s.day >= f.fd)
SELECT g.app_id, g.day, r.current_followers AS followers, r.scrape_date AS source_date,
       CAST(g.day - r.scrape_date AS INTEGER) AS age_days
FROM g ASOF JOIN r ON g.app_id = r.app_id AND g.day >= r.scrape_date
"""

TOP_FOLLOWER_GAINERS_SQL = """
WITH latest AS ({latest}),
r AS (SELECT * FROM latest WHERE app_id IS NOT NULL AND current_followers IS NOT NULL
      AND scrape_date BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}'),
a AS (SELECT app_id, MIN(scrape_date) AS sd, MAX(scrape_date) AS ed FROM r GROUP BY app_id HAVING COUNT(*) >= 2),
j AS (SELECT a.app_id, e.title_name, a.sd AS start_date, a.ed AS end_date, s.current_followers AS start_followers,
             e.current_followers AS end_followers, e.current_followers - s.current_followers AS gain
      FROM a JOIN r s ON s.app_id = a.app_id AND s.scrape_date = a.sd
             JOIN r e ON e.app_id = a.app_id AND e.scrape_date = a.ed)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY gain DESC, app_id) AS INTEGER) AS "rank",
       app_id, title_name, start_date, end_date, start_followers, end_followers, gain
FROM j QUALIFY "rank" <= 100
"""

FOLLOWER_ANOMALIES_SQL = """
WITH h AS ({history}),
d AS (SELECT * FROM h WHERE days_between = 1),
s AS (SELECT app_id, AVG(followers_change) AS mean_change, STDDEV_POP(followers_change) AS std_change
      FROM d GROUP BY app_id HAVING COUNT(*) >= 10)
SELECT d.app_id, d.scrape_date, d.followers_change, s.mean_change, s.std_change,
       (d.followers_change - s.mean_change) / s.std_change AS z_score
FROM d JOIN s ON d.app_id = s.app_id
WHERE s.std_change > 0 AND ABS(d.followers_change - s.mean_change) > 3 * s.std_change
"""

REVIEW_SHARE_TREND_SQL = """
WITH latest AS ({latest}),
r AS (SELECT * FROM latest WHERE app_id IS NOT NULL AND scrape_date IS NOT NULL
        AND positive_review_percentage IS NOT NULL)
SELECT app_id, scrape_date, total_reviews, positive_review_percentage,
       LAG(positive_review_percentage) OVER w AS previous_percentage,
       CAST(ROUND(CAST(CAST(positive_review_percentage - LAG(positive_review_percentage) OVER w AS VARCHAR)
                       AS DECIMAL(38, 18)), 2) AS DOUBLE) AS percentage_change,
       CAST(scrape_date - LAG(scrape_date) OVER w AS INTEGER) AS days_between
FROM r WINDOW w AS (PARTITION BY app_id ORDER BY scrape_date)
"""
