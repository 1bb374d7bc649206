"""The latest view: the newest row per (game, day), with review totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions.reviews import positive_review_percentage, total_reviews
from snaplake.schema import KEY, METRIC_COLUMNS

# Tie-breakers after scraped_at: the greater row wins, NULL lowest.
TIE_COLUMNS = [
    "title_name",
    "current_followers",
    "positive_reviews",
    "negative_reviews",
    "owner_estimation",
]


def newest_first() -> list[Column]:
    """Ordering that puts the newest row first: latest scraped_at, then the greater row."""
    return [F.col("scraped_at").desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in TIE_COLUMNS]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order``. NULL key values group together.

    ``row_number() == 1`` lets Spark insert a WindowGroupLimit on both sides
    of the shuffle, so only one row per key and map task crosses it.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def review_metrics(df: DataFrame) -> DataFrame:
    """Add ``total_reviews`` and ``positive_review_percentage`` to every row."""
    return df.withColumns(
        {
            "total_reviews": total_reviews(),
            "positive_review_percentage": positive_review_percentage(),
        }
    )


def latest_snapshots(metrics: DataFrame) -> DataFrame:
    """Newest row per (app_id, scrape_date), plus the two review columns.

    Groups are per game and day, so a hot game is spread over its days and
    no group grows beyond one game's scrapes of one day.
    """
    newest = keep_first(metrics.select(*METRIC_COLUMNS), KEY, newest_first())
    return review_metrics(newest)


def dedupe_batch(batch: DataFrame) -> DataFrame:
    """Keep one row per non-NULL key of a staged batch (newest, then greater); keep NULL-key rows."""
    has_key = F.col("app_id").isNotNull() & F.col("scrape_date").isNotNull()
    keyed = keep_first(batch.filter(has_key), KEY, newest_first())
    return keyed.unionByName(batch.filter(~has_key))


# DuckDB statements stating what the operators return, over a view named
# app_metrics. ROUND goes through the double's shortest decimal text so
# that it rounds the way Spark does.
_PERCENT_SQL = (
    "CASE WHEN positive_reviews + negative_reviews > 0 THEN CAST(ROUND(CAST(CAST("
    "positive_reviews / (positive_reviews + negative_reviews) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2)"
    " AS DOUBLE) END AS positive_review_percentage"
)

REVIEW_METRICS_SQL = f"""
SELECT app_id, title_name, current_followers, positive_reviews, negative_reviews, owner_estimation,
       scraped_at, scrape_date, positive_reviews + negative_reviews AS total_reviews, {_PERCENT_SQL}
FROM app_metrics
"""

LATEST_SNAPSHOTS_SQL = f"""
SELECT app_id, title_name, current_followers, positive_reviews, negative_reviews, owner_estimation,
       scraped_at, scrape_date, positive_reviews + negative_reviews AS total_reviews, {_PERCENT_SQL}
FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY app_id, scrape_date
    ORDER BY scraped_at DESC NULLS LAST, title_name DESC NULLS LAST, current_followers DESC NULLS LAST,
             positive_reviews DESC NULLS LAST, negative_reviews DESC NULLS LAST,
             owner_estimation DESC NULLS LAST) AS rn
  FROM app_metrics)
WHERE rn = 1
"""
