"""Compare each game with all games of about its size."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.operators.history import first_and_last_counts
from snaplake.operators.ranges import running_count


def _below(limit: Column, levels: int) -> Column:
    """Blocks ``(level, block)`` of 2^level growth places each that together make up all places below ``limit``."""
    own = F.transform(
        F.sequence(F.lit(0), F.lit(levels)),
        lambda level: F.when(
            F.call_function("shiftright", limit, level) % 2 == 1,
            F.named_struct(F.lit("level"), level, F.lit("block"), F.call_function("shiftright", limit, level) - 1),
        ),
    )
    return F.filter(own, lambda block: block.isNotNull())


def peer_growth(metrics: DataFrame, as_of: dt.date | str | None = None, days: int = 30, partitions: int | None = None) -> DataFrame:
    """Each game's mean daily follower growth, and how many games of half to twice its size grew slower and faster.

    Size is the follower count on a game's first day in range. Games without
    two days in range, or without followers on the first, are left out.

    Pairs of games are never formed. Games are numbered by growth, and every
    game stands in one block of 1, 2, 4, ... numbers on each level. All games
    that grew slower than one are a few such blocks, and in a block sorted by
    size its peers are the rows between two places. The work grows with the number of
    games times its logarithm, however alike their sizes are.
    """
    games = first_and_last_counts(metrics, as_of, days).filter("start_followers > 0")
    gain = F.col("end_followers").cast("double") - F.col("start_followers").cast("double")
    growth = gain / F.col("start_followers").cast("double") / F.datediff("end_date", "start_date")
    games = games.select("app_id", "start_followers", "end_followers", growth.alias("growth")).checkpoint()

    numbered = running_count(games.select("growth").distinct(), [F.col("growth")], F.lit(True), partitions)
    levels = numbered.count().bit_length()
    placed = games.join(numbered.select("growth", (F.col("_count") - 1).alias("_place")), "growth")

    size = F.col("start_followers").cast("decimal(22,0)")
    level = F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level")
    points = placed.select(level, "_place", (2 * size).cast("decimal(22,0)").alias("at")).select(
        "level", F.call_function("shiftright", "_place", F.col("level")).alias("block"), "at", F.lit(1).alias("kind"),
        F.lit(None).cast("long").alias("app_id"), F.lit(None).cast("string").alias("asks"),
    )
    limits = {"slower": F.col("_place"), "not_faster": F.col("_place") + 1, "all": F.lit(1 << levels).cast("long")}

    def blocks(name: str, limit: Column) -> Column:
        return F.transform(
            _below(limit, levels),
            lambda b: F.named_struct(F.lit("level"), b["level"], F.lit("block"), b["block"], F.lit("asks"), F.lit(name)),
        )

    asked = F.flatten(F.array(*(blocks(name, limit) for name, limit in limits.items())))
    # Before the smallest peer, and after the largest.
    ends = F.array(*(F.struct((times * size).cast("decimal(22,0)").alias("at"), F.lit(kind).alias("kind")) for times, kind in ((1, 0), (4, 2))))
    asking = placed.select("app_id", F.explode(ends).alias("end"), asked.alias("asked")).select("app_id", "end.*", F.inline("asked"))
    rows = points.unionByName(asking)
    counted = running_count(rows, [F.col(c) for c in ("level", "block", "at", "kind")], F.col("kind") == 1, partitions)

    signed = F.when(F.col("kind") == 2, F.col("_count")).otherwise(-F.col("_count"))
    per_game = counted.filter("kind <> 1").groupBy("app_id").agg(
        *(F.coalesce(F.sum(F.when(F.col("asks") == name, signed)), F.lit(0)).alias(f"_{name}") for name in limits)
    )
    return games.join(per_game, "app_id").select(
        "app_id",
        "start_followers",
        "end_followers",
        "growth",
        (F.col("_all") - 1).alias("peers"),
        F.col("_slower").alias("slower"),
        (F.col("_all") - F.col("_not_faster")).alias("faster"),
    )


# DuckDB statement of the same, over ``first_last``: app_id, start_date, end_date, start_followers and end_followers.
PEER_GROWTH_SQL = """
WITH games AS (
  SELECT app_id, start_followers, end_followers,
         (end_followers::DOUBLE - start_followers::DOUBLE) / start_followers::DOUBLE / (end_date - start_date) AS growth
  FROM ({first_last}) WHERE start_followers > 0)
SELECT a.app_id, a.start_followers, a.end_followers, a.growth, COUNT(b.app_id) AS peers,
       COUNT(*) FILTER (b.growth < a.growth) AS slower, COUNT(*) FILTER (b.growth > a.growth) AS faster
FROM games a LEFT JOIN games b
  ON a.app_id <> b.app_id AND 2 * b.start_followers >= a.start_followers AND b.start_followers <= 2 * a.start_followers
GROUP BY ALL
"""

FIRST_LAST_SQL = """
SELECT app_id, MIN(scrape_date) AS start_date, MAX(scrape_date) AS end_date,
       ARG_MIN(current_followers, scrape_date) AS start_followers, ARG_MAX(current_followers, scrape_date) AS end_followers
FROM ({latest})
WHERE app_id IS NOT NULL AND current_followers IS NOT NULL
  AND scrape_date BETWEEN DATE '{as_of}' - 30 AND DATE '{as_of}'
GROUP BY app_id HAVING COUNT(*) >= 2
"""
