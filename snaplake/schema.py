"""Shared schemas and column lists.

One declared ``StructType`` per stored input; nothing is ever inferred.
"""

from pyspark.sql import types as T

KEY = ["app_id", "scrape_date"]

# The six columns a merge overwrites, in table order.
VALUE_COLUMNS = [
    "title_name",
    "current_followers",
    "positive_reviews",
    "negative_reviews",
    "owner_estimation",
    "scraped_at",
]

METRIC_COLUMNS = ["app_id"] + VALUE_COLUMNS + ["scrape_date"]

COUNT_COLUMNS = ["current_followers", "positive_reviews", "negative_reviews", "owner_estimation"]

METRICS = T.StructType(
    [
        T.StructField("app_id", T.LongType()),
        T.StructField("title_name", T.StringType()),
        T.StructField("current_followers", T.LongType()),
        T.StructField("positive_reviews", T.LongType()),
        T.StructField("negative_reviews", T.LongType()),
        T.StructField("owner_estimation", T.LongType()),
        T.StructField("scraped_at", T.TimestampType()),
        T.StructField("scrape_date", T.DateType()),
    ]
)

METRIC_BATCHES = T.StructType([T.StructField("batch_id", T.LongType())] + METRICS.fields)

STORE_PAGES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("app_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

CATALOG_DOCS = T.StructType(
    [
        T.StructField("doc_name", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

SCRAPE_RECORDS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("record", T.StringType()),
    ]
)

STAGING_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

FIGURE_TEXTS = T.StructType(
    [
        T.StructField("text_id", T.LongType()),
        T.StructField("source_field", T.StringType()),
        T.StructField("raw", T.StringType()),
    ]
)

TABLES = {
    "app_metrics": METRICS,
    "metric_batches": METRIC_BATCHES,
    "store_pages": STORE_PAGES,
    "catalog_docs": CATALOG_DOCS,
    "scrape_records": SCRAPE_RECORDS,
    "staging_files": STAGING_FILES,
    "figure_texts": FIGURE_TEXTS,
}
