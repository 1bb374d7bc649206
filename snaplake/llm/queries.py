"""One ``(spark, folder)`` function per operator, over the tables stored in ``folder``."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake import session
from snaplake.llm import decontaminate, jaccard_join, language, licenses, line_dedup, line_quality, mixing, pseudonyms, suffix_dedup, warc


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    session.prepare(spark)
    session.shared_dir(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(parts: int, part: int) -> Column:
    """Documents kept for testing: those whose id's checksum leaves ``part``; a null id is not among them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mixing.mix(_read(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that stand in an earlier one."""
    return line_dedup.remove_repeats(_read(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 85% of their distinct four-word shingles."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    return jaccard_join.link_documents(documents, width=4, percent=85)


# Session setting that holds the secret of the pseudonyms.
PSEUDONYM_KEY = "spark.snaplake.pseudonymKey"


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced.

    The key is read from the session setting ``spark.snaplake.pseudonymKey``. Without one,
    every call draws its own, so pseudonyms link values within its result only.
    """
    key = spark.conf.get(PSEUDONYM_KEY, None) or secrets.token_hex(32)
    return pseudonyms.pseudonymise(_read(spark, folder, "documents"), key)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    documents = _read(spark, folder, "documents")
    held_out = _held_out(3, 1)
    model = line_quality.fit(documents, _read(spark, folder, "labels"), ~held_out)
    scored = line_quality.score(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, and which."""
    return decontaminate.find_items(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and report what the archive holds for each."""
    archive = session.run_dir(spark, "warc")
    warc.write_archive(_read(spark, folder, "pages"), archive)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "digest_matches"]
    return warc.read_archive(spark, archive).select(*columns)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan(_read(spark, folder, "documents").select("doc_id", "text"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    documents = _read(spark, folder, "documents")
    held_out = _held_out(4, 2)
    found = language.predict(documents.select("doc_id", "text"), language.fit(documents, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that stand earlier in the corpus."""
    rows = suffix_dedup.remove_copies(_read(spark, folder, "documents").select("doc_id", "text"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return rows.select(
        "doc_id",
        (F.octet_length("kept") + gone).alias("n_bytes"),
        gone.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "removed",
    )
