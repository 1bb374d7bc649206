"""Turn a raw document table into a training mix, stage by stage.

Each stage is a function of ``(spark, docs, folder)``. ``run`` writes each
stage's result as Parquet in the cluster's shared folder and reads it back,
so a failed stage can start again from the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake import session
from snaplake.llm import decontaminate, jaccard_join, line_dedup, line_quality, mixing

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose lines read as good text; the model learns from the stored labels."""
    session.prepare(spark)
    model = line_quality.fit(docs, _table(spark, folder, "labels"), F.lit(True))
    return line_quality.score(docs.select(*COLUMNS), model).filter("score >= 0.5").select(*COLUMNS)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand in an earlier document; documents of which nothing is left go."""
    session.prepare(spark)
    left = line_dedup.remove_repeats(docs).filter("removed_lines = 0 OR trim(text) <> ''")
    return left.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast("long")).select(*COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    session.prepare(spark)
    session.shared_dir(spark)
    links = jaccard_join.link_documents(docs.select("doc_id", "text"))
    copies = links.filter("component_id <> doc_id").select("doc_id").distinct()
    left = docs.join(copies, "doc_id", "left_anti")
    # A stored row may be repeated as it is; rows without an id cannot be told apart and stay.
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    return left.withColumn("_place", place).filter("_place = 1 OR doc_id IS NULL").select(*COLUMNS)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    session.prepare(spark)
    found = decontaminate.find_items(docs, _table(spark, folder, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents the mix takes, with the number of ``copies`` of each."""
    session.prepare(spark)
    session.shared_dir(spark)
    return mixing.mix(docs).filter("copies > 0").select(*COLUMNS, "size", "copies", "taken")


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_passages),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("mixing sources to target weights", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``{folder}/documents.parquet``."""
    docs = _table(spark, folder, "documents")
    base = session.run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/stage{number}")
        docs = spark.read.parquet(f"{base}/stage{number}")
    return docs
