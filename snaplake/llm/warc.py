"""A content-addressed web archive: WARC headers in one table, each payload once in another.

Every page gets a WARC record. Records with equal payloads share one stored
copy, addressed by its SHA-256; the page with the largest id has the response
record, the others revisit it. The exact header of every record is kept as
text, so joining headers with payloads gives each original record back, byte
for byte. Digests are computed again whenever payloads are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_END = "\r\n"


def base32(hexadecimal: Column) -> Column:
    """Upper-case base32 of a hexadecimal digest whose length is a multiple of five."""

    def four(at: Column) -> Column:
        value = F.conv(F.substring(hexadecimal, at, F.lit(5)), 16, 10).cast("int")
        digits = (F.substring(F.lit(_BASE32), F.shiftright(value, s).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for s in (15, 10, 5, 0))
        return F.concat(*digits)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(hexadecimal), F.lit(5)), four), "")


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as ``{folder}/headers`` and ``{folder}/payloads``.

    A null html is an empty payload, a null url an empty target. Rows that
    repeat a ``page_id`` and payload are response or revisit alike. ``date``
    is written as every record's capture time.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = rows.withColumn("address", F.sha2("payload", 256))
    # Copies meet already on the side that reads them, so a page stored very often is not shuffled as often.
    rows.groupBy("address").agg(F.first("payload").alias("payload")).write.parquet(f"{folder}/payloads")

    narrow = rows.select("page_id", "url", "address", base32(F.sha1("payload")).alias("digest"), F.octet_length("payload").alias("bytes"))
    latest = narrow.groupBy("address").agg(F.max("page_id").alias("latest"))
    narrow = narrow.join(latest, "address")
    revisits = F.coalesce(F.col("page_id") != F.col("latest"), F.col("latest").isNotNull())

    def uri(page: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))

    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisits, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), uri(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        # concat_ws leaves out the nulls of response records.
        F.when(revisits, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisits, F.concat(F.lit("WARC-Refers-To: "), uri(F.col("latest")))),
        F.concat(F.lit("Content-Length: "), F.when(revisits, 0).otherwise(F.col("bytes")).cast("string")),
    ]
    header = F.concat(F.concat_ws(_END, *fields), F.lit(_END + _END))
    narrow.select("page_id", "address", header.alias("header")).write.parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive, with its header's fields and its payload's verified digest.

    ``record`` is the record as WARC files hold it (a revisit has no block);
    ``payload`` is the page itself for both kinds. A payload that no longer
    fits its address fails the read.
    """
    stored = spark.read.parquet(f"{folder}/payloads")
    intact = F.when(F.sha2("payload", 256) == F.col("address"), F.col("address"))
    stored = stored.select(
        F.coalesce(intact, F.raise_error(F.concat(F.lit("damaged payload "), F.col("address")))).alias("address"),
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32(F.sha1("payload")).alias("payload_digest"),
    )

    def field(name: str) -> Column:
        return F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)

    rows = spark.read.parquet(f"{folder}/headers").join(stored, "address")
    kind = field("WARC-Type")
    block = F.when(kind == "response", F.col("payload")).otherwise(F.lit(b""))
    return rows.select(
        "page_id",
        field("WARC-Target-URI").alias("url"),
        "payload_bytes",
        "payload_digest",
        kind.alias("record_type"),
        F.nullif(F.regexp_extract("header", r"\r\nWARC-Refers-To: <urn:page:(-?[0-9]+)>\r\n", 1), F.lit("")).try_cast("bigint").alias("refers_to"),
        (field("WARC-Payload-Digest") == F.concat(F.lit("sha1:"), F.col("payload_digest"))).alias("digest_matches"),
        "payload",
        F.concat(F.encode("header", "UTF-8"), block, F.lit(b"\r\n\r\n")).alias("record"),
    )
