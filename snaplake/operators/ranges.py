"""Splitting ordered work evenly over tasks, whatever the key skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_tasks(rows: DataFrame, order: list[Column], partitions: int, row_id: bool = True) -> DataFrame:
    """Range-partition ``rows`` on ``order`` into ``partitions`` tasks and number the tasks.

    With ``row_id`` a unique ``_row`` is added first and ``order`` must end
    with it, so that rows equal on every other key (copies) can still be
    split between tasks; without it the keys in ``order`` must already be
    unique. Adds ``_task``; task numbers follow the order, and empty tasks
    have no rows.
    """
    if row_id:
        rows = rows.withColumn("_row", F.monotonically_increasing_id())
    return rows.repartitionByRange(partitions, *order).withColumn("_task", F.spark_partition_id())


def partition_count(df: DataFrame, partitions: int | None) -> int:
    """``partitions``, or the session's shuffle partitions when not given."""
    if partitions is not None:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_count(rows: DataFrame, order: list[Column], counted: Column, partitions: int | None = None) -> DataFrame:
    """Add ``_count``: the rows up to and with each one, in ``order``, for which ``counted`` holds.

    Each task counts its own stretch of the order, and one number per task
    adds what stands in earlier ones, so no task sees all rows. Rows equal in
    ``order`` count in any one order. ``session.shared_dir`` must be set.
    """
    order = [*order, F.col("_row")]
    ranged = ordered_tasks(rows.withColumn("_one", counted.cast("long")), order, partition_count(rows, partitions)).checkpoint()
    per_task = ranged.groupBy("_task").agg(F.sum("_one").alias("_own"))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("_task", F.coalesce(F.sum("_own").over(earlier), F.lit(0)).alias("_before"))
    in_task = Window.partitionBy("_task").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = ranged.withColumn("_here", F.sum("_one").over(in_task)).join(F.broadcast(before), "_task")
    return found.withColumn("_count", F.col("_before") + F.col("_here")).drop("_before", "_here", "_one", "_task", "_row")
