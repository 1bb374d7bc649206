"""Fetch-level reports over stored pages.

Copies of a fetch share its ``fetch_id``; they are removed after the
bodies have been dropped, so only narrow rows are shuffled. A hot game is
combined map-side by partial aggregation before any shuffle on ``app_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplake.operators.extract import page_outcomes, with_decision
from snaplake.operators.ranges import ordered_tasks, partition_count
from snaplake.sources.pages import screen_status

# Relative standard deviation of the distinct-game sketch.
DISTINCT_GAMES_RSD = 0.01


def _screened(pages: DataFrame) -> DataFrame:
    # Rows sharing a fetch_id are exact copies, so distinct() removes them
    # with a hash aggregate that combines map-side.
    return pages.select("fetch_id", "app_id", "fetched_at", screen_status().alias("status")).distinct()


def page_fetch_counts(pages: DataFrame) -> DataFrame:
    """Per game and UTC day: fetches, usable fetches, first and last fetch time."""
    rows = _screened(pages).filter(F.col("app_id").isNotNull())
    return rows.groupBy("app_id", F.to_date("fetched_at").alias("fetch_date")).agg(
        F.count("*").alias("fetches"),
        F.count_if(F.col("status") == "ok").alias("ok_pages"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )


def latest_page_per_app(pages: DataFrame) -> DataFrame:
    """The newest usable page of each game (ties: larger fetch_id), for re-extraction."""
    ok = pages.filter(F.col("app_id").isNotNull()).select(
        "app_id", "fetch_id", "fetched_at", "url", F.length("html").alias("html_length"), screen_status().alias("status")
    ).filter(F.col("status") == "ok")
    picked = ok.groupBy("app_id").agg(
        F.max_by(F.struct("fetch_id", "fetched_at", "url", "html_length"), F.struct("fetched_at", "fetch_id")).alias("_p")
    )
    return picked.select("app_id", "_p.fetch_id", "_p.fetched_at", "_p.url", "_p.html_length")


def _decided(pages: DataFrame) -> DataFrame:
    return with_decision(page_outcomes(pages)).select(
        "fetch_id", "app_id", "fetched_at", "accepted", "reason"
    ).distinct()


def run_summary(pages: DataFrame) -> DataFrame:
    """Per UTC fetch day: pages attempted and extractions accepted."""
    per_day = _decided(pages).groupBy(F.to_date("fetched_at").alias("fetch_date")).agg(
        F.count("*").alias("attempted"), F.count_if("accepted").alias("accepted")
    )
    return per_day.select(
        "fetch_date",
        "attempted",
        "accepted",
        (F.col("attempted") - F.col("accepted")).alias("rejected"),
        (F.col("accepted") / F.col("attempted")).alias("accepted_share"),
    )


def reject_reasons_daily(pages: DataFrame) -> DataFrame:
    """Per UTC fetch day and outcome (accepted or a reject reason): pages and games."""
    rows = _decided(pages).withColumn("outcome", F.coalesce(F.col("reason"), F.lit("accepted")))
    return rows.groupBy(F.to_date("fetched_at").alias("fetch_date"), "outcome").agg(
        F.count("*").alias("pages"), F.count_distinct("app_id").alias("games")
    )


def refetch_list(pages: DataFrame) -> DataFrame:
    """Games whose newest fetch was rejected, with its address and reason, as a list for the collector.

    ``failures`` counts the rejected fetches since the last accepted one.
    Fetches are ordered by time, then id. Both aggregates combine before they
    are shuffled, and of a game's rows only rejected ones are compared with
    its last success, so a game that is fetched very often is never sorted.
    """
    rows = with_decision(page_outcomes(pages)).filter(F.col("app_id").isNotNull())
    at = F.struct("fetched_at", "fetch_id")
    # Stored, as pages are costly to read and both steps below need the outcomes.
    rows = rows.select("app_id", at.alias("_at"), "url", "accepted", "reason").distinct().checkpoint()
    games = rows.groupBy("app_id").agg(
        F.max_by(F.struct("url", "reason", "accepted"), "_at").alias("_last"),
        F.max(F.when(F.col("accepted"), F.col("_at"))).alias("_success"),
    )
    failing = games.filter(~F.col("_last.accepted"))
    since = rows.filter(~F.col("accepted")).join(failing, "app_id")
    since = since.filter(F.col("_success").isNull() | (F.col("_at") > F.col("_success")))
    counted = since.groupBy("app_id").agg(
        F.count("*").alias("failures"), F.first("_last").alias("_last"), F.first("_success").alias("_success")
    )
    return counted.select("app_id", "_last.url", "_last.reason", "failures", F.col("_success.fetched_at").alias("last_accepted_at"))


def fetch_outages(pages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every unbroken run of failed fetches in the series of all fetches, and when a page came through again.

    Fetches are ordered by time, then id, and split evenly over tasks. The
    number of usable fetches before a failed one is the same for a whole run
    and different for each, so it names the run; a task adds the usable
    fetches of earlier tasks to its own count, and runs that cross from one
    task into the next meet under one name.
    """
    order = [F.col("fetched_at"), F.col("fetch_id")]
    ok = F.col("status") == "ok"
    rows = ordered_tasks(_screened(pages), order, partition_count(pages, partitions), row_id=False).checkpoint()
    # One element for each task.
    totals = rows.groupBy("_task").agg(F.count_if(ok).alias("_ok")).agg(F.sort_array(F.collect_list(F.struct("_task", "_ok"))).alias("_all"))
    earlier = F.transform(
        "_all", lambda t, i: F.struct(t["_task"], F.aggregate(F.slice("_all", F.lit(1), i), F.lit(0).cast("long"), lambda n, u: n + u["_ok"]).alias("_earlier"))
    )
    earlier = totals.select(F.inline(earlier))
    in_task = Window.partitionBy("_task").orderBy(*order)
    numbered = rows.withColumns(
        {
            "_own": F.count_if(ok).over(in_task.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - ok.cast("long"),
            # Of the usable fetches, only one right after a failed one tells anything.
            "_tells": ~ok | (F.coalesce(F.lag("status").over(in_task), F.lit("")) != "ok"),
        }
    )
    named = numbered.filter("_tells").join(F.broadcast(earlier), "_task").withColumn("_run", F.col("_own") + F.col("_earlier"))
    runs = named.groupBy("_run").agg(
        F.min(F.when(~ok, F.struct("fetched_at", "fetch_id"))).alias("_first"),
        F.max(F.when(~ok, F.col("fetched_at"))).alias("last_failed_at"),
        F.count_if(~ok).alias("fetches"),
        F.count_if(F.col("status") == "challenge").alias("challenges"),
        F.count_distinct(F.when(~ok, F.col("app_id"))).alias("games"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("resumed_at"),
    )
    return runs.filter("fetches > 0").select(
        F.col("_first.fetch_id").alias("first_fetch_id"),
        F.col("_first.fetched_at").alias("started_at"),
        "last_failed_at",
        "fetches",
        "challenges",
        "games",
        "resumed_at",
    )


def approx_distinct_games_daily(pages: DataFrame, rsd: float = DISTINCT_GAMES_RSD) -> DataFrame:
    """Per UTC fetch day: exact usable pages and an estimate of distinct games."""
    ok = _screened(pages).filter((F.col("status") == "ok") & F.col("app_id").isNotNull())
    return ok.groupBy(F.to_date("fetched_at").alias("fetch_date")).agg(
        F.count("*").alias("pages"), F.approx_count_distinct("app_id", rsd).alias("games_estimate")
    )


def approx_top_fetched_games(pages: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most fetched games with their fetch counts.

    Counting per game is a partial aggregate, so the counts are exact at
    the cost of one narrow shuffle; they are well within the stated error.
    """
    fetches = pages.filter(F.col("app_id").isNotNull()).select("fetch_id", "app_id").distinct()
    counts = fetches.groupBy("app_id").agg(F.count("*").alias("fetches_estimate"))
    return counts.orderBy(F.col("fetches_estimate").desc(), F.col("app_id").asc()).limit(k)


# DuckDB statements stating what the fetch reports return, over a view
# named store_pages; ``{screen}`` is the page screen's statement.
PAGE_FETCH_COUNTS_SQL = """
WITH s AS ({screen}),
d AS (SELECT DISTINCT ON (fetch_id) * FROM s WHERE app_id IS NOT NULL)
SELECT app_id, CAST(fetched_at AS DATE) AS fetch_date, COUNT(*) AS fetches,
       COUNT(*) FILTER (WHERE status = 'ok') AS ok_pages, MIN(fetched_at) AS first_fetch, MAX(fetched_at) AS last_fetch
FROM d GROUP BY ALL
"""

LATEST_PAGE_PER_APP_SQL = """
WITH s AS ({screen}),
p AS (SELECT s.app_id, s.fetch_id, s.fetched_at, sp.url, CAST(length(sp.html) AS INTEGER) AS html_length,
             ROW_NUMBER() OVER (PARTITION BY s.app_id ORDER BY s.fetched_at DESC, s.fetch_id DESC) AS rn
      FROM s JOIN (SELECT DISTINCT fetch_id, url, html FROM store_pages) sp ON s.fetch_id = sp.fetch_id
      WHERE s.status = 'ok' AND s.app_id IS NOT NULL)
SELECT app_id, fetch_id, fetched_at, url, html_length FROM p WHERE rn = 1
"""
