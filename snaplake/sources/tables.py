"""Read the stored Parquet inputs with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaplake.schema import TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with the declared schema of ``name``."""
    return spark.read.schema(TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_path(folder: str, name: str) -> str:
    """Path from which a stream reads the table ``name``, stored as one file or as a folder of part files.

    A stream rejects the plain path of a single file, but takes it as a pattern.
    """
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"
