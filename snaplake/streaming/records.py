"""Stream of collector records appended to a typed snapshot table, with a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from snaplake.schema import SCRAPE_RECORDS
from snaplake.sources.records import accepted_records, parse_records, quarantined_records
from snaplake.streaming.sinks import write_epoch


def read_record_stream(spark: SparkSession, folder: str, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCRAPE_RECORDS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def ingest_records(records: DataFrame, output: str, quarantine: str, checkpoint: str) -> StreamingQuery:
    """Append accepted records to ``output`` and rejected ones to ``quarantine``, exactly once.

    Each micro-batch replaces its own ``ingest_epoch`` partition in both
    folders. The checkpoint fixes which files belong to a micro-batch, so a
    batch replayed after a restart rewrites the same rows instead of
    adding them again.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        parsed = parse_records(batch).checkpoint()
        write_epoch(accepted_records(parsed), output, epoch_id)
        write_epoch(quarantined_records(parsed), quarantine, epoch_id)

    return (
        records.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """The typed table written by ``ingest_records``, without its epoch column."""
    return spark.read.parquet(output).drop("ingest_epoch")
