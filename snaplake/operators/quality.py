"""Data-quality profiles of the metrics table.

These are hash aggregates with map-side partial aggregation, so a hot game
or a crowded day is combined per task before the shuffle. Only the search
for duplicate keys shuffles and sorts the rows first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplake.operators.latest import latest_snapshots
from snaplake.operators.ranges import partition_count
from snaplake.schema import KEY, METRIC_COLUMNS


def duplicate_day_keys(metrics: DataFrame, partitions: int | None = None) -> DataFrame:
    """(game, day) keys stored more than once; NULL key parts group together.

    Rows are dealt by game, day and time over ``partitions`` tasks (default:
    the session's shuffle partitions) and sorted there, so that copies stand
    together: the first of each run counts as a distinct row. No task holds a
    table of all the rows it reads, and a crowded key is spread by its times.
    """
    moment = [*KEY, "scraped_at"]
    copies = Window.partitionBy(*moment).orderBy(*[c for c in METRIC_COLUMNS if c not in moment])
    dealt = metrics.repartition(partition_count(metrics, partitions), *moment)
    marked = dealt.select(*moment, F.row_number().over(copies).alias("_place"), F.rank().over(copies).alias("_first"))
    groups = marked.groupBy(*KEY).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("_place") == F.col("_first")).alias("distinct_rows"),
        F.count_if((F.col("_place") == 1) & F.col("scraped_at").isNotNull()).alias("distinct_scraped_at"),
        F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"),
    )
    return groups.filter("rows >= 2")


def scrape_date_mismatch(metrics: DataFrame) -> DataFrame:
    """Rows whose stored date differs from the UTC date of their scrape time."""
    utc_date = F.to_date("scraped_at")
    rows = metrics.filter(
        F.col("scraped_at").isNotNull() & F.col("scrape_date").isNotNull() & (F.col("scrape_date") != utc_date)
    )
    return rows.select(
        "app_id",
        "scraped_at",
        "scrape_date",
        utc_date.alias("utc_date"),
        F.datediff("scrape_date", utc_date).alias("day_offset"),
    )


def column_null_profile(metrics: DataFrame) -> DataFrame:
    """Per stored day: rows, NULLs per column, 'N/A' titles and zero follower counts."""
    nulls = {
        "null_app_id": "app_id",
        "null_title": "title_name",
        "null_followers": "current_followers",
        "null_positive": "positive_reviews",
        "null_negative": "negative_reviews",
        "null_owners": "owner_estimation",
        "null_scraped_at": "scraped_at",
    }
    return metrics.groupBy("scrape_date").agg(
        F.count("*").alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(name) for name, c in nulls.items()],
        F.count_if(F.col("title_name") == "N/A").alias("na_title"),
        F.count_if(F.col("current_followers") == 0).alias("zero_followers"),
    )


def partition_row_counts(metrics: DataFrame) -> DataFrame:
    """Rows, distinct ids (NULL counting once) and games in every date partition."""
    return metrics.groupBy("scrape_date").agg(
        F.count("*").alias("rows"),
        (F.count_distinct("app_id") + F.max(F.col("app_id").isNull().cast("int"))).alias("distinct_keys"),
        F.count_distinct("app_id").alias("games"),
    )


def daily_totals(metrics: DataFrame) -> DataFrame:
    """Per day of the latest view: games captured and totals of followers and reviews."""
    latest = latest_snapshots(metrics)
    return latest.groupBy("scrape_date").agg(
        F.count("*").alias("rows"),
        F.count_distinct("app_id").alias("games"),
        F.count("current_followers").alias("followers_reported"),
        F.sum("current_followers").alias("followers_sum"),
        F.sum("positive_reviews").alias("positive_sum"),
        F.sum("negative_reviews").alias("negative_sum"),
        F.count_if(F.col("title_name") == "N/A").alias("na_titles"),
    )


AUDITED_COLUMNS = ["title_name", "current_followers", "positive_reviews", "negative_reviews", "owner_estimation"]


def table_audit(page_rows: DataFrame, metrics: DataFrame) -> DataFrame:
    """Where the stored table disagrees with the rows its pages give, over the days that have such rows.

    ``page_rows`` holds one row per (game, day) with its ``fetch_id``. A key
    is ``missing`` from the table, ``unbacked`` by any page, or ``differs`` in
    the columns listed; keys that agree give no row.
    """
    # At most one value for each calendar day.
    days = F.broadcast(page_rows.select("scrape_date").distinct())
    stored = latest_snapshots(metrics).filter(F.col("app_id").isNotNull()).join(days, "scrape_date", "left_semi")
    values = F.struct(*AUDITED_COLUMNS)
    both = page_rows.select(*KEY, "fetch_id", values.alias("_page")).join(stored.select(*KEY, values.alias("_stored")), KEY, "full_outer")
    unequal = [F.when(~F.col(f"_page.{c}").eqNullSafe(F.col(f"_stored.{c}")), F.lit(c)) for c in AUDITED_COLUMNS]
    unequal = F.array_compact(F.array(*unequal))
    status = F.when(F.col("_stored").isNull(), "missing").when(F.col("_page").isNull(), "unbacked").when(F.size(unequal) > 0, "differs")
    found = both.select(*KEY, status.alias("status"), unequal.alias("_unequal"), "fetch_id").filter("status IS NOT NULL")
    return found.select(*KEY, "status", F.when(F.col("status") == "differs", F.col("_unequal")).alias("differing"), "fetch_id")


# DuckDB statements stating what the profiles return, over a view named
# app_metrics; ``{latest}`` is the latest view's statement.
DUPLICATE_DAY_KEYS_SQL = """
WITH k AS (SELECT app_id, scrape_date, COUNT(*) AS rows, COUNT(DISTINCT scraped_at) AS distinct_scraped_at,
                  MIN(scraped_at) AS first_scraped_at, MAX(scraped_at) AS last_scraped_at
           FROM app_metrics GROUP BY app_id, scrape_date HAVING COUNT(*) >= 2),
d AS (SELECT app_id, scrape_date, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM app_metrics)
      GROUP BY app_id, scrape_date)
SELECT k.app_id, k.scrape_date, k.rows, d.distinct_rows, k.distinct_scraped_at, k.first_scraped_at, k.last_scraped_at
FROM k JOIN d ON k.app_id IS NOT DISTINCT FROM d.app_id AND k.scrape_date IS NOT DISTINCT FROM d.scrape_date
"""

SCRAPE_DATE_MISMATCH_SQL = """
SELECT app_id, scraped_at, scrape_date, CAST(scraped_at AS DATE) AS utc_date,
       CAST(scrape_date - CAST(scraped_at AS DATE) AS INTEGER) AS day_offset
FROM app_metrics
WHERE scraped_at IS NOT NULL AND scrape_date IS NOT NULL AND scrape_date <> CAST(scraped_at AS DATE)
"""

COLUMN_NULL_PROFILE_SQL = """
SELECT scrape_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE app_id IS NULL) AS null_app_id,
       COUNT(*) FILTER (WHERE title_name IS NULL) AS null_title,
       COUNT(*) FILTER (WHERE current_followers IS NULL) AS null_followers,
       COUNT(*) FILTER (WHERE positive_reviews IS NULL) AS null_positive,
       COUNT(*) FILTER (WHERE negative_reviews IS NULL) AS null_negative,
       COUNT(*) FILTER (WHERE owner_estimation IS NULL) AS null_owners,
       COUNT(*) FILTER (WHERE scraped_at IS NULL) AS null_scraped_at,
       COUNT(*) FILTER (WHERE title_name = 'N/A') AS na_title,
       COUNT(*) FILTER (WHERE current_followers = 0) AS zero_followers
FROM app_metrics GROUP BY scrape_date
"""

PARTITION_ROW_COUNTS_SQL = """
SELECT scrape_date, COUNT(*) AS rows,
       COUNT(DISTINCT COALESCE(CAST(app_id AS VARCHAR), 'null')) AS distinct_keys,
       COUNT(DISTINCT app_id) AS games
FROM app_metrics GROUP BY scrape_date
"""

DAILY_TOTALS_SQL = """
WITH latest AS ({latest})
SELECT scrape_date, COUNT(*) AS rows, COUNT(DISTINCT app_id) AS games,
       COUNT(current_followers) AS followers_reported, SUM(current_followers) AS followers_sum,
       SUM(positive_reviews) AS positive_sum, SUM(negative_reviews) AS negative_sum,
       COUNT(*) FILTER (WHERE title_name = 'N/A') AS na_titles
FROM latest GROUP BY scrape_date
"""
