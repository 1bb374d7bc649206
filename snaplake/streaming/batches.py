"""Stream of staged batches folded into a table of the newest row per (game, day)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snaplake.operators.latest import TIE_COLUMNS, keep_first
from snaplake.schema import KEY, METRIC_BATCHES
from snaplake.streaming.sinks import write_epoch

OUTPUT_COLUMNS = ["batch_id", "app_id", *TIE_COLUMNS, "scraped_at", "scrape_date"]


def read_batch_stream(spark: SparkSession, folder: str, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(METRIC_BATCHES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def newest_per_key_stream(batches: DataFrame) -> DataFrame:
    """Running newest row per key: latest scraped_at, then the greater row (NULL lowest).

    A streaming aggregate of ``max(struct(...))``: the state holds one row
    per key in the checkpoint, the result does not depend on micro-batch
    sizes, and a late older row never replaces a newer one.
    """
    keyed = batches.filter(F.col("app_id").isNotNull() & F.col("scrape_date").isNotNull())
    best = F.max(F.struct("scraped_at", *TIE_COLUMNS, "batch_id")).alias("_best")
    newest = keyed.groupBy(*KEY).agg(best)
    return newest.select(
        F.col("_best.batch_id").alias("batch_id"),
        "app_id",
        *[F.col(f"_best.{c}").alias(c) for c in TIE_COLUMNS],
        F.col("_best.scraped_at").alias("scraped_at"),
        "scrape_date",
    )


def write_latest(newest: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Add, per micro-batch, the keys whose newest row changed (update mode); ``read_latest`` reads them.

    Stored rows are never rewritten: a micro-batch has a folder of its own,
    which only its own replay replaces.
    """

    def add(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch.select(*OUTPUT_COLUMNS), output, epoch_id)

    return (
        newest.writeStream.outputMode("update")
        .foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_latest(spark: SparkSession, output: str) -> DataFrame:
    """The newest row per key: the one that the latest micro-batch wrote for it."""
    return keep_first(spark.read.parquet(output), KEY, [F.col("ingest_epoch").desc()]).select(*OUTPUT_COLUMNS)
