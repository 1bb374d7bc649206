"""Session preparation and the shared working folder.

Jobs write tables, checkpoints and quarantines under the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be shared by
all executors (HDFS, S3, ...). Only a local-mode session without one gets
a private temporary folder, which is what tests use.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))

# Pages can be 150 KB each; smaller Arrow batches keep one batch of
# bodies well below a Python worker's memory.
ARROW_RECORDS_PER_BATCH = 256


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the UTC time zone, size Arrow batches and ship this package to workers."""
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    current = int(conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", "10000"))
    if current > ARROW_RECORDS_PER_BATCH:
        conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_RECORDS_PER_BATCH))
    # A repeated key in one JSON entry must not cost the whole document; the last value counts.
    conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    _ship_package(spark)
    return spark


def _ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if getattr(sc, "_snaplake_shipped", False):
        return
    archive_dir = tempfile.mkdtemp(prefix="snaplake-pyfiles-")
    base = shutil.make_archive(
        os.path.join(archive_dir, "snaplake"), "zip", os.path.dirname(_PACKAGE_DIR), "snaplake"
    )
    sc.addPyFile(base)
    sc._snaplake_shipped = True


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a temporary one only in local mode."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="snaplake-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/snaplake/{label}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, label: str) -> str:
    """Create an empty database located in a fresh run folder and return its name.

    Managed tables of this database live under that folder, so dropping a
    partition also removes its files.
    """
    name = f"snaplake_{label}_{uuid.uuid4().hex[:8]}"
    location = run_dir(spark, label)
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name
