"""Extraction: stored pages to typed metric records, in one pass with no shuffle.

Pages are screened with Spark expressions; only bodies of ``ok`` pages go
to Python, where one Arrow-batched ``mapInArrow`` task reads the raw
fields. Numbers, dates and the accept/reject decision are Spark
expressions again. Column pruning does not pass through ``mapInArrow``,
so the columns it needs are selected before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaplake.functions.counts import normalize_columns
from snaplake.sources.pages import DEFAULT_CHALLENGE_MARKERS, screen_status

_RAW_FIELDS = ["title_text", "followers_text", "positive_text", "negative_text", "owners_text", "margin_text", "error"]

_OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("app_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
    + [T.StructField(name, T.StringType()) for name in _RAW_FIELDS]
)

_PASS_THROUGH = ["fetch_id", "app_id", "url", "http_status", "fetched_at", "status"]


def _read_batches(batches):
    import pyarrow as pa

    from snaplake.functions.page_fields import read_fields

    for batch in batches:
        bodies = batch.column("html").to_pylist()
        rows = [(None,) * len(_RAW_FIELDS) if body is None else read_fields(body) for body in bodies]
        columns = [pa.array(list(col), pa.string()) for col in zip(*rows)] if rows else [
            pa.array([], pa.string()) for _ in _RAW_FIELDS
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column(name) for name in _PASS_THROUGH] + columns,
            names=_PASS_THROUGH + _RAW_FIELDS,
        )


def page_outcomes(pages: DataFrame, markers: Sequence[str] = DEFAULT_CHALLENGE_MARKERS) -> DataFrame:
    """Every page with its screen status, and for ``ok`` pages the typed fields and error.

    One row per input row; repeated rows stay.
    """
    screened = pages.select(*_PASS_THROUGH[:-1], "html").withColumn("status", screen_status(markers))
    to_read = screened.select(*_PASS_THROUGH, F.when(F.col("status") == "ok", F.col("html")).alias("html"))
    raw = to_read.mapInArrow(_read_batches, _OUTCOME_SCHEMA)
    typed = normalize_columns(
        raw,
        {
            "current_followers": "followers_text",
            "positive_reviews": "positive_text",
            "negative_reviews": "negative_text",
            "owner_estimation": "owners_text",
            "owner_margin": "margin_text",
        },
    )
    return typed.select(
        *_PASS_THROUGH,
        F.col("title_text").alias("title_name"),
        "current_followers",
        "positive_reviews",
        "negative_reviews",
        "owner_estimation",
        "owner_margin",
        "error",
    )


def _history_batches(batches):
    import pyarrow as pa

    from snaplake.functions.page_fields import read_history

    kind = pa.list_(pa.struct([("day", pa.string()), ("shown", pa.string())]))
    for batch in batches:
        shown = [[{"day": d, "shown": c} for d, c in read_history(body)] for body in batch.column("html").to_pylist()]
        kept = [batch.column(name) for name in ("app_id", "fetch_id", "fetched_at")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(shown, kind)], ["app_id", "fetch_id", "fetched_at", "_days"])


def page_histories(pages: DataFrame, markers: Sequence[str] = DEFAULT_CHALLENGE_MARKERS) -> DataFrame:
    """Every readable day in the history tables of accepted pages: (app_id, scrape_date, current_followers) and its page.

    ``_at`` is the day's place in the page's table.
    """
    accepted = pages.filter(F.col("app_id").isNotNull() & (screen_status(markers) == "ok"))
    schema = "app_id long, fetch_id long, fetched_at timestamp, _days array<struct<day: string, shown: string>>"
    rows = accepted.select("app_id", "fetch_id", "fetched_at", "html").mapInArrow(_history_batches, schema)
    rows = rows.select("app_id", "fetch_id", "fetched_at", F.posexplode("_days").alias("_at", "_day")).select("*", "_day.*")
    day = F.when(F.col("day").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("day").try_cast("date"))
    rows = normalize_columns(rows.withColumn("scrape_date", day), {"current_followers": "shown"})
    return rows.select("app_id", "scrape_date", "current_followers", "fetch_id", "fetched_at", "_at").dropna(subset=["scrape_date", "current_followers"])


def with_decision(outcomes: DataFrame) -> DataFrame:
    """Add ``accepted`` and the first reject ``reason`` that applies."""
    ok = F.col("status") == "ok"
    accepted = ok & F.col("error").isNull() & F.col("app_id").isNotNull()
    reason = (
        F.when(~ok, F.col("status"))
        .when(F.col("error").isNotNull(), "parse_error")
        .when(F.col("app_id").isNull(), "missing_app_id")
    )
    return outcomes.withColumns({"accepted": accepted, "reason": reason})


def extract_metrics(pages: DataFrame, markers: Sequence[str] = DEFAULT_CHALLENGE_MARKERS) -> DataFrame:
    """One typed, timestamped record per ``ok`` page."""
    # A record has no address, so the stored ones need not be read.
    pages = pages.withColumn("url", F.lit(None).cast("string"))
    ok = page_outcomes(pages, markers).filter(F.col("status") == "ok")
    return ok.select(
        "fetch_id",
        "app_id",
        "title_name",
        "current_followers",
        "positive_reviews",
        "negative_reviews",
        "owner_estimation",
        F.col("fetched_at").alias("scraped_at"),
        F.to_date("fetched_at").alias("scrape_date"),
        "error",
    )


def extract_title(pages: DataFrame) -> DataFrame:
    return extract_metrics(pages).select("fetch_id", "title_name")


def extract_followers(pages: DataFrame) -> DataFrame:
    return extract_metrics(pages).select("fetch_id", "current_followers")


def extract_reviews(pages: DataFrame) -> DataFrame:
    return extract_metrics(pages).select("fetch_id", "positive_reviews", "negative_reviews")


def extract_owners(pages: DataFrame) -> DataFrame:
    return extract_metrics(pages).select("fetch_id", "owner_estimation")


def extract_owner_margin(pages: DataFrame) -> DataFrame:
    """Owner estimates of ``ok`` pages with the ± margin shown beside them, in the same unit; NULL without one."""
    ok = page_outcomes(pages).filter(F.col("status") == "ok")
    return ok.select("fetch_id", "app_id", "owner_estimation", "owner_margin")


def split_rejects(pages: DataFrame, markers: Sequence[str] = DEFAULT_CHALLENGE_MARKERS) -> DataFrame:
    """Every page as accepted or rejected, with the reason for a rejection."""
    return with_decision(page_outcomes(pages, markers)).select("fetch_id", "app_id", "accepted", "reason")


def accepted_rows(decided: DataFrame) -> DataFrame:
    """Metric rows of accepted pages; an empty title is stored as NULL."""
    rows = decided.filter("accepted")
    return rows.select(
        "fetch_id",
        "app_id",
        F.nullif(F.col("title_name"), F.lit("")).alias("title_name"),
        "current_followers",
        "positive_reviews",
        "negative_reviews",
        "owner_estimation",
        "owner_margin",
        F.col("fetched_at").alias("scraped_at"),
        F.to_date("fetched_at").alias("scrape_date"),
    )


def rejected_pages(decided: DataFrame) -> DataFrame:
    """The quarantine: rejected pages with their reason (bodies are not kept)."""
    return decided.filter(~F.col("accepted")).select(
        "fetch_id", "app_id", "http_status", "fetched_at", "status", "reason", "error"
    )
