"""Idempotent micro-batch writes for streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def write_epoch(rows: DataFrame, path: str, epoch_id: int, column: str = "ingest_epoch") -> None:
    """Write one micro-batch's rows as partition ``column=epoch_id``, replacing a replayed epoch."""
    (
        rows.withColumn(column, F.lit(epoch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
