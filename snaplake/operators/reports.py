"""The four daily reports over the metrics table.

All of them read the base table, not the latest view, so repeated keys
show up, as in the stored reports they reproduce. ``as_of`` is the report
day; it becomes a literal filter on the partition column, so only the
partitions it names are scanned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions.reviews import share_percent
from snaplake.operators.ranges import ordered_tasks, partition_count


def _day(as_of: dt.date | str | None):
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def top_followers(metrics: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """The as-of day's rows by follower count, highest first, without a limit."""
    cols = ["title_name", "current_followers", "positive_reviews", "negative_reviews", "owner_estimation", "scrape_date"]
    day = metrics.filter((F.col("scrape_date") == _day(as_of)) & F.col("current_followers").isNotNull())
    return day.select(*cols).orderBy(
        F.col("current_followers").desc(), *[F.col(c).asc_nulls_last() for c in cols if c != "current_followers"]
    )


def review_satisfaction(
    metrics: DataFrame, as_of: dt.date | str | None = None, min_reviews: int = 1000
) -> DataFrame:
    """The as-of day's rows with more than ``min_reviews`` reviews, by positive share."""
    total = F.col("positive_reviews") + F.col("negative_reviews")
    day = metrics.filter(
        (F.col("scrape_date") == _day(as_of))
        & F.col("positive_reviews").isNotNull()
        & F.col("negative_reviews").isNotNull()
    ).withColumn("total_reviews", total)
    day = day.filter(F.col("total_reviews") > min_reviews)
    out = day.select(
        "title_name",
        "positive_reviews",
        "negative_reviews",
        share_percent(F.col("positive_reviews"), F.col("total_reviews")).alias("satisfaction_rate"),
        "total_reviews",
    )
    return out.orderBy(
        F.col("satisfaction_rate").desc(), F.col("total_reviews").desc(), F.col("title_name").asc_nulls_last()
    )


def owner_follower_ratio(metrics: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """The as-of day's rows by estimated owners per follower, highest first."""
    day = metrics.filter(
        (F.col("scrape_date") == _day(as_of))
        & F.col("current_followers").isNotNull()
        & F.col("owner_estimation").isNotNull()
        & (F.col("current_followers") > 0)
    )
    out = day.select(
        "title_name",
        "current_followers",
        "owner_estimation",
        F.round(F.col("owner_estimation") / F.col("current_followers"), 2).alias("owner_follower_ratio"),
    )
    return out.orderBy(
        F.col("owner_follower_ratio").desc(), F.col("current_followers").desc(), F.col("title_name").asc_nulls_last()
    )


def counted_since(metrics: DataFrame, as_of: dt.date | str | None, days: int) -> DataFrame:
    """Rows with a follower count from ``as_of - days`` onward; the day filter reaches the scan."""
    return metrics.filter(
        (F.col("scrape_date") >= F.date_sub(_day(as_of), days)) & F.col("current_followers").isNotNull()
    ).select("app_id", "title_name", "scrape_date", "scraped_at", "current_followers")


def follower_change(
    metrics: DataFrame, as_of: dt.date | str | None = None, days: int = 7, partitions: int | None = None
) -> DataFrame:
    """Follower counts from ``as_of - days`` onward, with the previous row's count and the change.

    The filter comes first, so each game's first kept row has no previous
    count. Rows of a game are ordered by day, scrape time (NULL last) and
    count. Rows are range-partitioned on that order plus a unique row id,
    so any game or game-day, however many rows it holds, is split evenly
    over ``partitions`` tasks (default: the session's shuffle partitions).
    Inside a task the previous row comes from a window over (game, task);
    the first row of a game in a task takes the last row of the nearest
    earlier non-empty task, from a table with one row per task.
    """
    rows = counted_since(metrics, as_of, days)
    partitions = partition_count(metrics, partitions)
    order = [
        F.col("app_id").asc_nulls_first(),
        F.col("scrape_date").asc(),
        F.col("scraped_at").asc_nulls_last(),
        F.col("current_followers").asc(),
        F.col("_row").asc(),
    ]
    # Stored, so that both uses below see the same split into tasks whatever the plan reads.
    ranged = ordered_tasks(rows, order, partitions).checkpoint()
    # One row per non-empty task: its last (game, count), passed on to the next non-empty task.
    ends = ranged.groupBy("_task").agg(
        F.max_by(
            F.struct("app_id", "current_followers"),
            F.struct(F.col("app_id").isNotNull(), "app_id", "scrape_date", F.col("scraped_at").isNull(),
                     "scraped_at", "current_followers", "_row"),
        ).alias("_end")
    )
    carry = ends.select(
        F.col("_task").alias("_to_task"),
        F.lag("_end").over(Window.orderBy("_task")).alias("_carry"),
    )
    in_task = Window.partitionBy("app_id", "_task").orderBy(*order[1:])
    lagged = ranged.withColumns(
        {
            "_prev_in_task": F.lag("current_followers").over(in_task),
            "_first_in_task": F.row_number().over(in_task) == 1,
        }
    )
    joined = lagged.join(F.broadcast(carry), F.col("_task") == F.col("_to_task"), "left")
    from_carry = F.when(F.col("_carry.app_id").eqNullSafe(F.col("app_id")), F.col("_carry.current_followers"))
    previous = F.when(F.col("_first_in_task"), from_carry).otherwise(F.col("_prev_in_task"))
    out = joined.select(
        "app_id",
        "title_name",
        "scrape_date",
        "scraped_at",
        "current_followers",
        "_row",
        previous.alias("previous_followers"),
    )
    # The order promised is (game, day descending); the rest of the row order only splits hot days.
    out = out.orderBy(
        F.col("app_id").asc(), F.col("scrape_date").desc(), F.col("scraped_at").asc_nulls_last(),
        F.col("current_followers").asc(), F.col("_row").asc(),
    )
    return out.select(
        "app_id",
        "title_name",
        "scrape_date",
        "current_followers",
        "previous_followers",
        (F.col("current_followers") - F.col("previous_followers")).alias("followers_change"),
    )


# DuckDB statements stating what the reports return, over a view named
# app_metrics; ``{as_of}`` is an ISO date. ROUND goes through the double's
# shortest decimal text so that it rounds the way Spark does.
TOP_FOLLOWERS_SQL = """
SELECT title_name, current_followers, positive_reviews, negative_reviews, owner_estimation, scrape_date
FROM app_metrics
WHERE scrape_date = DATE '{as_of}' AND current_followers IS NOT NULL
ORDER BY current_followers DESC, title_name NULLS LAST, positive_reviews NULLS LAST,
         negative_reviews NULLS LAST, owner_estimation NULLS LAST
"""

REVIEW_SATISFACTION_SQL = """
SELECT title_name, positive_reviews, negative_reviews,
       CAST(ROUND(CAST(CAST(positive_reviews / (positive_reviews + negative_reviews) * 100 AS VARCHAR)
                       AS DECIMAL(38, 18)), 2) AS DOUBLE) AS satisfaction_rate,
       positive_reviews + negative_reviews AS total_reviews
FROM app_metrics
WHERE scrape_date = DATE '{as_of}' AND positive_reviews IS NOT NULL AND negative_reviews IS NOT NULL
  AND positive_reviews + negative_reviews > 1000
ORDER BY satisfaction_rate DESC, total_reviews DESC, title_name NULLS LAST
"""

OWNER_FOLLOWER_RATIO_SQL = """
SELECT title_name, current_followers, owner_estimation,
       CAST(ROUND(CAST(CAST(owner_estimation / current_followers AS VARCHAR) AS DECIMAL(38, 18)), 2)
            AS DOUBLE) AS owner_follower_ratio
FROM app_metrics
WHERE scrape_date = DATE '{as_of}' AND current_followers IS NOT NULL AND owner_estimation IS NOT NULL
  AND current_followers > 0
ORDER BY owner_follower_ratio DESC, current_followers DESC, title_name NULLS LAST
"""

FOLLOWER_CHANGE_SQL = """
SELECT app_id, title_name, scrape_date, current_followers,
       LAG(current_followers) OVER w AS previous_followers,
       current_followers - LAG(current_followers) OVER w AS followers_change
FROM app_metrics
WHERE scrape_date >= DATE '{as_of}' - 7 AND current_followers IS NOT NULL
WINDOW w AS (PARTITION BY app_id ORDER BY scrape_date, scraped_at NULLS LAST, current_followers)
ORDER BY app_id, scrape_date DESC
"""
