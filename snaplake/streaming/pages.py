"""Streams over stored page fetches: incremental ingest and hourly screen counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snaplake.operators.extract import accepted_rows, page_outcomes, rejected_pages, with_decision
from snaplake.plans import table as metrics_table
from snaplake.plans.ingest import newest_per_key
from snaplake.schema import STORE_PAGES
from snaplake.sources.pages import DEFAULT_CHALLENGE_MARKERS, screen_status
from snaplake.streaming.sinks import path_exists, write_epoch


def read_page_stream(
    spark: SparkSession, folder: str, glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stored page files as a stream with the declared schema, in stored order.

    ``_stream_order`` (file time, file path, row position) orders rows the
    way they were stored, so later rows can win within a micro-batch.
    """
    reader = spark.readStream.schema(STORE_PAGES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    pages = reader.parquet(folder)
    order = F.struct(
        F.col("_metadata.file_modification_time").alias("t"),
        F.col("_metadata.file_path").alias("f"),
        F.col("_metadata.row_index").alias("r"),
    )
    return pages.withColumn("_stream_order", order)


def ingest_incremental(
    spark: SparkSession,
    table: str,
    pages: DataFrame,
    checkpoint: str,
    quarantine_path: str,
    markers: Sequence[str] = DEFAULT_CHALLENGE_MARKERS,
) -> StreamingQuery:
    """Fold a page stream into the metrics table, one keyed upsert per micro-batch.

    Within a micro-batch the accepted page latest in stream order wins for
    its key; across batches the later batch overwrites, as the merge has
    no time test. Rejected pages land in ``quarantine_path`` under their
    micro-batch id. A replayed batch rewrites the same rows, so restarts
    neither lose nor double anything.
    """

    def upsert_batch(batch: DataFrame, epoch_id: int) -> None:
        # A copy of a fetch stored later counts at its latest position.
        order = batch.groupBy("fetch_id").agg(F.max("_stream_order").alias("_stream_order"))
        outcomes = page_outcomes(batch.select(*STORE_PAGES.fieldNames()), markers)
        decided = with_decision(outcomes).distinct().checkpoint()
        write_epoch(rejected_pages(decided), quarantine_path, epoch_id)
        rows = accepted_rows(decided).join(order, "fetch_id")
        newest = newest_per_key(rows, [F.col("_stream_order").desc()])
        metrics_table.upsert(batch.sparkSession, table, newest)

    return (
        pages.writeStream.foreachBatch(upsert_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def screen_counts_hourly(pages: DataFrame, lateness: str = "14 days") -> DataFrame:
    """Pages per aligned UTC hour of fetch time and screen status, with bounded lateness.

    Copies of a fetch count once while the first copy is within the
    lateness bound; deduplication state is dropped beyond it.
    """
    screened = pages.select("fetch_id", "fetched_at", screen_status().alias("status"))
    deduped = screened.withWatermark("fetched_at", lateness).dropDuplicatesWithinWatermark(["fetch_id"])
    counts = deduped.groupBy(F.window("fetched_at", "1 hour"), "status").agg(F.count("*").alias("pages"))
    return counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "status",
        "pages",
    )


def write_screen_counts(counts: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Append each hourly window to ``output`` once the watermark has passed its end.

    The Parquet file sink records committed files in its own log, so a
    restart never writes a window twice. Windows still open when the input
    ends stay in the aggregation state; ``screen_counts`` adds them.
    """
    return (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    """Counts of windows not yet emitted, read from the aggregation's state in the checkpoint."""
    if not path_exists(spark, f"{checkpoint}/state"):
        return None
    meta = spark.read.format("state-metadata").load(checkpoint)
    found = meta.filter(F.col("operatorName") == "stateStoreSave").select("operatorId").first()
    if found is None:
        return None
    state = spark.read.format("statestore").option("operatorId", found[0]).load(checkpoint)
    return state.select(
        F.col("key.window.start").alias("window_start"),
        F.col("key.window.end").alias("window_end"),
        F.col("key.status").alias("status"),
        F.col("value.count").alias("pages"),
    )


def screen_counts(spark: SparkSession, output: str, checkpoint: str) -> DataFrame:
    """Every window counted so far: the emitted (final) ones plus those still open."""
    cols = ["window_start", "window_end", "status", "pages"]
    parts = []
    if path_exists(spark, output):
        parts.append(spark.read.parquet(output).select(*cols))
    pending = open_windows(spark, checkpoint)
    if pending is not None:
        parts.append(pending)
    if not parts:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, status string, pages bigint")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
