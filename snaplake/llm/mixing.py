"""Mix sources of documents to target sizes, drawing whole documents.

A source whose target is r times its size gives every document floor(r)
certain copies. The rest is drawn by Pareto order sampling: each document
gets a reproducible random number u and ranks by the odds of u divided by
its odds of inclusion, and documents are taken in that order until the
source's remaining words are used up. Odds of inclusion grow with a
document's weight, so the sample is of fixed size with unequal probabilities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplake.llm.plans import OTHERS, together

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
# Stretches of the ranking that are summed before single documents are.
_STRETCHES = 1024
# Sources whose outcome (a few numbers each) is sent to every task; more are joined.
_BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Share the total size over sources by repeating ``weights``, none above ``most`` times its size.

    ``sources`` has one row per ``source`` with its ``source_size``; sources
    take weights in code point order, null last. What a capped source cannot
    take goes to the others by weight. Sources full at the lowest ratio of
    cap to weight are settled first, so one ordered pass finds the level at
    which all others stand: the highest at which the next source is not full.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*map(F.lit, weights))
    rows = sources.withColumn("_weight", F.element_at(listed, (place % len(weights) + 1).cast("int")))
    rows = rows.withColumn("_cap", F.col("source_size") * most).withColumn("_ratio", F.col("_cap") / F.col("_weight"))
    everything = Window.partitionBy()
    before = Window.orderBy("_ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum("_cap").over(before), F.lit(0))
    lighter = F.coalesce(F.sum("_weight").over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) - full) / (F.sum("_weight").over(everything) - lighter)
    rows = rows.withColumn("_level", F.when(level <= F.col("_ratio"), level))
    rows = rows.withColumn("_level", F.max("_level").over(everything))
    share = F.least(F.col("_cap").cast("double"), F.col("_level") * F.col("_weight"))
    return rows.select("source", "source_size", F.coalesce(share, F.col("_cap").cast("double")).alias("target"))


def _odds(seed: int) -> Column:
    """Random odds of a document divided by its odds of inclusion; the smallest are drawn first."""
    # 53 random bits from the key, and from the size for rows whose key is null.
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_key", "size"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return u / (1 - u) / F.greatest(F.coalesce("_weight", F.lit(0.0)), F.lit(1e-6))


def draw(rows: DataFrame) -> DataFrame:
    """Per source: its size, target, certain copies, and the odds up to which documents get one more.

    ``rows`` has ``source``, ``size`` and ``_odds``. A source may hold a third
    of all rows, so its ranking is summed in stretches, and only the stretch
    in which the target is reached is ranked document by document.
    """
    rows = rows.withColumn("_stretch", F.floor(F.col("_odds") / (1 + F.col("_odds")) * _STRETCHES))
    parts = rows.groupBy("source", "_stretch").agg(F.sum("size").alias("_words"), F.max("_odds").alias("_last")).checkpoint()
    wanted = targets(parts.groupBy("source").agg(F.sum("_words").alias("source_size")))
    whole = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0) + F.lit(1e-12))
    wanted = wanted.withColumn("whole", F.least(whole, F.lit(MOST_COPIES)))
    wanted = wanted.withColumn("_rest", F.col("target") - F.col("whole") * F.col("source_size")).checkpoint()
    before = Window.partitionBy("source").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
    parts = parts.withColumn("_earlier", F.max("_last").over(before))
    parts = parts.withColumnRenamed("source", "_source").join(wanted, F.col("_source").eqNullSafe(F.col("source")))
    reached = parts.filter((F.col("_before") < F.col("_rest")) & (F.col("_rest") <= F.col("_before") + F.col("_words")))
    reached = reached.select("_source", F.col("_stretch").alias("_at"), "_before", "_earlier", "_rest")
    near = rows.join(reached, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_stretch") == F.col("_at")))
    order = Window.partitionBy("source").orderBy("_odds").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.col("_before") + F.sum("size").over(order)
    # The document at the limit is taken when that leaves the source nearer to its target.
    near = near.withColumn("_taken", F.when(total - F.col("size") / 2 <= F.col("_rest"), F.col("_odds")))
    limit = near.groupBy("_source").agg(F.coalesce(F.max("_taken"), F.max("_earlier")).alias("limit"))
    return wanted.join(limit, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", "target", "whole", "limit"
    )


def mix(documents: DataFrame, key: str = "doc_id", weight: Column | None = None, seed: int = 17) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` to every document.

    ``taken`` is ``copies`` times ``size``, and a document is taken at most
    three times. ``weight`` (default: the logarithm of the size) raises or
    lowers the odds of an extra copy; null or non-positive weights count as
    the least. All other columns stay. Reruns agree, and rows that repeat key
    and text are drawn alike. A null source is a source of its own.
    """
    added = {"size", "source_size", "target", "copies", "taken"}
    kept = [c for c in documents.columns if c not in added]
    weight = F.lit(None) if weight is None else F.coalesce(weight.cast("double"), F.lit(0.0))
    rows = documents.select(
        together(kept), "source", F.col(key).alias("_key"), weight.cast("double").alias("_given"), word_count(F.col("text")).alias("size")
    )
    rows = rows.withColumn("_weight", F.coalesce("_given", F.log2(F.col("size") + 2))).withColumn("_odds", _odds(seed))
    # The draw works on narrow rows; its outcome is one row for each source, so documents are not shuffled.
    drawn = draw(rows.select("source", "size", "_odds").checkpoint()).withColumnRenamed("source", "_source").checkpoint()
    drawn = F.broadcast(drawn) if drawn.count() <= _BROADCAST_SOURCES else drawn
    rows = rows.join(drawn, F.col("source").eqNullSafe(F.col("_source")), "left")
    extra = F.coalesce(F.col("_odds") <= F.col("limit"), F.lit(False)).cast("long")
    rows = rows.withColumn("copies", F.col("whole") + extra)
    return rows.select(f"{OTHERS}.*", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
