"""Approximate statistics with stated error bounds.

Each estimate is a mergeable sketch that Spark combines map-side
(HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles), so a day or a game never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.operators.latest import latest_snapshots

# Rank error of the quantile summaries is 1 / ACCURACY of the day's count.
QUANTILE_ACCURACY = 10_000


def approx_follower_quantiles(metrics: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per day of the latest view: count and the 0.5, 0.9 and 0.99 quantiles of follower counts."""
    rows = latest_snapshots(metrics).filter(
        F.col("scrape_date").isNotNull() & F.col("current_followers").isNotNull()
    )
    q = F.percentile_approx("current_followers", [0.5, 0.9, 0.99], accuracy)
    per_day = rows.groupBy("scrape_date").agg(F.count("*").alias("n"), q.alias("_q"))
    return per_day.select(
        "scrape_date",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )
