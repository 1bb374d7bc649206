"""Runnable jobs: one function per job, each taking ``(spark, folder)``.

``folder`` holds the stored inputs as ``{name}.parquet``. Each job reads
the tables it needs with their declared schemas, runs the library's
operators and returns the result as a DataFrame. Jobs that change a table
work on their own copy of it in a fresh database under the cluster's
shared folder and return that table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pyspark.sql import DataFrame, SparkSession

from snaplake import session
from snaplake.functions.counts import normalize_columns
from snaplake.operators import approx, extract, forecast, history, imputation, pages, peers, quality, reports
from snaplake.operators import latest as latest_ops
from snaplake.plans import ingest
from snaplake.plans import table as metrics_table
from snaplake.schema import METRIC_COLUMNS
from snaplake.sources import catalog, records
from snaplake.streaming import batches as batch_stream
from snaplake.streaming import pages as page_stream
from snaplake.streaming import records as record_stream
from snaplake.sources import pages as page_source
from snaplake.sources import staging
from snaplake.sources.tables import read_table, stream_path

# Report day of the bundled example runs; every job also accepts its own.
EXAMPLE_AS_OF = dt.date(2026, 12, 20)


def _metrics(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, folder, "app_metrics")


def latest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return latest_ops.latest_snapshots(_metrics(spark, folder))


def review_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return latest_ops.review_metrics(_metrics(spark, folder))


def top_followers(spark: SparkSession, folder: str, as_of: dt.date = EXAMPLE_AS_OF) -> DataFrame:
    return reports.top_followers(_metrics(spark, folder), as_of)


def review_satisfaction(spark: SparkSession, folder: str, as_of: dt.date = EXAMPLE_AS_OF) -> DataFrame:
    return reports.review_satisfaction(_metrics(spark, folder), as_of)


def owner_follower_ratio(spark: SparkSession, folder: str, as_of: dt.date = EXAMPLE_AS_OF) -> DataFrame:
    return reports.owner_follower_ratio(_metrics(spark, folder), as_of)


def follower_change(spark: SparkSession, folder: str, as_of: dt.date = EXAMPLE_AS_OF) -> DataFrame:
    session.shared_dir(spark)
    return reports.follower_change(_metrics(spark, folder), as_of)


def follower_change_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.follower_change_history(_metrics(spark, folder))


def follower_rank_daily(spark: SparkSession, folder: str) -> DataFrame:
    session.shared_dir(spark)
    return history.follower_rank_daily(_metrics(spark, folder))


def rolling_follower_average(spark: SparkSession, folder: str) -> DataFrame:
    return history.rolling_follower_average(_metrics(spark, folder))


def weekly_app_summary(spark: SparkSession, folder: str) -> DataFrame:
    return history.weekly_app_summary(_metrics(spark, folder))


def app_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    return history.app_latest_state(_metrics(spark, folder))


def title_changes(spark: SparkSession, folder: str) -> DataFrame:
    return history.title_changes(_metrics(spark, folder))


def title_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.title_history(_metrics(spark, folder))


def missing_days(spark: SparkSession, folder: str) -> DataFrame:
    return history.missing_days(_metrics(spark, folder))


def stale_apps(spark: SparkSession, folder: str, as_of: dt.date = EXAMPLE_AS_OF, days: int = 30) -> DataFrame:
    return history.stale_apps(_metrics(spark, folder), as_of, days)


def forward_filled_followers(
    spark: SparkSession, folder: str, as_of: dt.date = EXAMPLE_AS_OF, days: int = 30
) -> DataFrame:
    return history.forward_filled_followers(_metrics(spark, folder), as_of, days)


def top_follower_gainers(
    spark: SparkSession, folder: str, as_of: dt.date = EXAMPLE_AS_OF, days: int = 7, k: int = 100
) -> DataFrame:
    return history.top_follower_gainers(_metrics(spark, folder), as_of, days, k)


def peer_growth(spark: SparkSession, folder: str, as_of: dt.date = EXAMPLE_AS_OF, days: int = 30) -> DataFrame:
    session.shared_dir(spark)
    return peers.peer_growth(_metrics(spark, folder), as_of, days)


def follower_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return history.follower_anomalies(_metrics(spark, folder))


# Last known day of the bundled example forecast.
EXAMPLE_FORECAST_AS_OF = dt.date(2026, 12, 13)


def follower_forecast(
    spark: SparkSession, folder: str, as_of: dt.date = EXAMPLE_FORECAST_AS_OF, horizon: int = 7
) -> DataFrame:
    return forecast.follower_forecast(_metrics(spark, folder), as_of, horizon)


def duplicate_day_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_day_keys(_metrics(spark, folder))


def scrape_date_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.scrape_date_mismatch(_metrics(spark, folder))


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.column_null_profile(_metrics(spark, folder))


def partition_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.partition_row_counts(_metrics(spark, folder))


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.daily_totals(_metrics(spark, folder))


def approx_follower_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_follower_quantiles(_metrics(spark, folder))


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, folder, "store_pages")


def normalize_counts(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    figures = read_table(spark, folder, "figure_texts")
    return normalize_columns(figures, {"value": "raw"}).select("text_id", "source_field", "raw", "value")


def page_screen(spark: SparkSession, folder: str) -> DataFrame:
    return page_source.page_screen(_pages(spark, folder))


def extract_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_metrics(_pages(spark, folder))


def extract_title(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_title(_pages(spark, folder))


def extract_followers(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_followers(_pages(spark, folder))


def extract_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_reviews(_pages(spark, folder))


def extract_owners(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_owners(_pages(spark, folder))


def owner_margin(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_owner_margin(_pages(spark, folder))


def refetch_list(spark: SparkSession, folder: str) -> DataFrame:
    session.shared_dir(spark)
    return pages.refetch_list(_pages(spark, folder))


def fetch_outages(spark: SparkSession, folder: str) -> DataFrame:
    session.shared_dir(spark)
    return pages.fetch_outages(_pages(spark, folder))


def split_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject every stored page; rejected pages are written to a quarantine table."""
    session.shared_dir(spark)
    decided = extract.with_decision(extract.page_outcomes(_pages(spark, folder))).checkpoint()
    name = f"{session.fresh_database(spark, 'pages')}.rejected_pages"
    extract.rejected_pages(decided).write.format("parquet").saveAsTable(name)
    return decided.select("fetch_id", "app_id", "accepted", "reason")


def page_fetch_counts(spark: SparkSession, folder: str) -> DataFrame:
    return pages.page_fetch_counts(_pages(spark, folder))


def latest_page_per_app(spark: SparkSession, folder: str) -> DataFrame:
    return pages.latest_page_per_app(_pages(spark, folder))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return pages.run_summary(_pages(spark, folder))


def reject_reasons_daily(spark: SparkSession, folder: str) -> DataFrame:
    return pages.reject_reasons_daily(_pages(spark, folder))


def approx_distinct_games_daily(spark: SparkSession, folder: str) -> DataFrame:
    return pages.approx_distinct_games_daily(_pages(spark, folder))


def approx_top_fetched_games(spark: SparkSession, folder: str) -> DataFrame:
    return pages.approx_top_fetched_games(_pages(spark, folder))


# Days used by the bundled example runs of the table-maintenance jobs.
EXAMPLE_DELETE_DAY = dt.date(2026, 12, 20)
EXAMPLE_REBUILD_DAY = dt.date(2026, 12, 15)
EXAMPLE_RETENTION_AS_OF = dt.date(2026, 12, 31)


def working_table(spark: SparkSession, folder: str, label: str) -> str:
    """Copy the stored metrics into a new managed table in a fresh database; return its name."""
    session.prepare(spark)
    name = f"{session.fresh_database(spark, label)}.app_metrics"
    metrics_table.create_or_replace(spark, name, read_table(spark, folder, "app_metrics"))
    return name


def _batch(spark: SparkSession, folder: str, batch_id: int | None) -> tuple[int, DataFrame]:
    batches = read_table(spark, folder, "metric_batches")
    if batch_id is None:
        batch_id = batches.agg(F.max("batch_id")).first()[0]
    return batch_id, batches.filter(F.col("batch_id") == batch_id).drop("batch_id")


def metrics_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Create the partitioned metrics table with its description and labels and load the stored rows."""
    return spark.table(working_table(spark, folder, "metrics"))


def upsert_snapshots(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Merge one staged batch (default: the latest) into a copy of the table; return the table."""
    name = working_table(spark, folder, "upsert")
    _, batch = _batch(spark, folder, batch_id)
    metrics_table.upsert(spark, name, batch)
    return spark.table(name)


def upsert_stats(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Rows one batch's merge would insert, update and affect; raises where the merge would fail."""
    session.prepare(spark)
    batch_id, batch = _batch(spark, folder, batch_id)
    dates = metrics_table.touched_dates(batch)
    target = read_table(spark, folder, "app_metrics").filter(metrics_table.dates_filter(dates))
    bad = metrics_table.conflicts(target, batch).limit(5).collect()
    if bad:
        raise metrics_table.MergeConflict(f"batch {batch_id}: stored rows matched twice, e.g. {bad}")
    counts = metrics_table.merged_rows(target, batch).agg(
        F.count_if("_inserted").alias("inserted"), F.count_if("_matched").alias("updated")
    )
    return counts.select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        "inserted",
        "updated",
        (F.col("inserted") + F.col("updated")).alias("affected"),
    )


def merge_batch_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged batch, keys that would make a strict merge into the stored table fail."""
    session.prepare(spark)
    batches = read_table(spark, folder, "metric_batches")
    keyed = batches.filter(F.col("app_id").isNotNull() & F.col("scrape_date").isNotNull())
    repeated = keyed.groupBy("batch_id", "app_id", "scrape_date").agg(F.count("*").alias("source_rows"))
    stored = read_table(spark, folder, "app_metrics").groupBy("app_id", "scrape_date").agg(
        F.count("*").alias("target_rows")
    )
    return repeated.filter("source_rows >= 2").join(stored, ["app_id", "scrape_date"]).select(
        "batch_id", "app_id", "scrape_date", "source_rows", "target_rows"
    )


def delete_day(spark: SparkSession, folder: str, day: dt.date = EXAMPLE_DELETE_DAY) -> DataFrame:
    name = working_table(spark, folder, "delete")
    return metrics_table.delete_day(spark, name, day)


def expire_partitions(
    spark: SparkSession, folder: str, as_of: dt.date = EXAMPLE_RETENTION_AS_OF, days: int = 365
) -> DataFrame:
    name = working_table(spark, folder, "expire")
    return metrics_table.expire_partitions(spark, name, as_of, days)


def snapshot_compaction(spark: SparkSession, folder: str) -> DataFrame:
    name = working_table(spark, folder, "compact")
    return metrics_table.compact(spark, name)


def ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pages to daily rows, upserted into a copy of the table; rejects go to a quarantine table."""
    name = working_table(spark, folder, "ingest")
    db = name.rsplit(".", 1)[0]
    report = ingest.ingest_pages(spark, name, read_table(spark, folder, "store_pages"), f"{db}.rejected_pages")
    _record_report(spark, f"{db}.ingest_reports", report)
    return spark.table(name)


def owner_margin_column(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics table with the owner estimate's margin as a ninth column, filled from the stored pages."""
    name = working_table(spark, folder, "margins")
    metrics_table.add_column(spark, name, "owner_margin", comment="± margin of the owner estimate")
    ingest.ingest_pages(spark, name, read_table(spark, folder, "store_pages"))
    return spark.table(name).select(*METRIC_COLUMNS, "owner_margin")


def collection_run(spark: SparkSession, folder: str) -> DataFrame:
    """The games of the newest catalog document, their stored pages loaded into the metrics table, and what came of each."""
    name = working_table(spark, folder, "collection")
    pages_in = read_table(spark, folder, "store_pages")
    return ingest.collect_games(spark, name, _docs(spark, folder), pages_in, name.rsplit(".", 1)[0] + ".rejected_pages")


def rebuild_table(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics table, built anew from stored pages, records, staged files and batches."""
    session.prepare(spark)
    db = session.fresh_database(spark, "rebuilt")
    sources = [read_table(spark, folder, name) for name in ("store_pages", "scrape_records", "staging_files", "metric_batches")]
    return ingest.rebuild_table(spark, f"{db}.app_metrics", *sources, f"{db}.rejected")


def latest_view(spark: SparkSession, folder: str) -> DataFrame:
    """A named view of the newest rows, defined before all staged batches are merged and read after."""
    name = working_table(spark, folder, "view")
    db = name.rsplit(".", 1)[0]
    metrics_table.create_latest_view(spark, name, f"{db}.metrics_latest")
    ingest.replay_batches(spark, name, read_table(spark, folder, "metric_batches"), f"{db}.applied_batches")
    return spark.table(f"{db}.metrics_latest")


def merge_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every row change that merging all staged batches makes to the metrics table."""
    name = working_table(spark, folder, "changes")
    db = name.rsplit(".", 1)[0]
    ingest.replay_batches(spark, name, read_table(spark, folder, "metric_batches"), f"{db}.applied_batches", f"{db}.row_changes")
    return spark.table(f"{db}.row_changes")


def history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Days that the metrics table lacked, added from the histories on stored pages."""
    return ingest.backfill_days(spark, working_table(spark, folder, "backfill"), read_table(spark, folder, "store_pages"))


def table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the metrics table that are missing, differ from their page or have none."""
    session.shared_dir(spark)
    page_rows = ingest.newest_pages(ingest.decide_pages(_pages(spark, folder))).checkpoint()
    return quality.table_audit(page_rows, _metrics(spark, folder))


def _record_report(spark: SparkSession, table: str, report) -> None:
    """Append one run's counts (attempted, accepted, inserted, updated) to a report table."""
    import dataclasses

    row = dataclasses.asdict(report)
    spark.createDataFrame([row]).withColumn("run_at", F.current_timestamp()).write.mode("append").format(
        "parquet"
    ).saveAsTable(table)


def rebuild_day(spark: SparkSession, folder: str, day: dt.date = EXAMPLE_REBUILD_DAY) -> DataFrame:
    name = working_table(spark, folder, "rebuild")
    quarantine = name.rsplit(".", 1)[0] + ".rejected_pages"
    ingest.rebuild_day(spark, name, read_table(spark, folder, "store_pages"), day, quarantine)
    return spark.table(name)


def replay_batches(spark: SparkSession, folder: str) -> DataFrame:
    name = working_table(spark, folder, "replay")
    progress = name.rsplit(".", 1)[0] + ".applied_batches"
    ingest.replay_batches(spark, name, read_table(spark, folder, "metric_batches"), progress)
    return spark.table(name)


def staging_csv_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write every staged batch as CSV, one folder per batch, and read the files back."""
    session.prepare(spark)
    out = session.run_dir(spark, "staging-csv")
    staging.write_staging_csv(read_table(spark, folder, "metric_batches"), out)
    return staging.read_written_csv(spark, out)


def _staged_texts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    session.prepare(spark)
    return staging.load_staged_texts(read_table(spark, folder, "staging_files"), session.run_dir(spark, "staged-texts"))


def staging_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every staged file that loads; the others are listed with their reason in a table."""
    rows, failed = _staged_texts(spark, folder)
    failed.write.format("parquet").saveAsTable(f"{session.fresh_database(spark, 'staged')}.failed_files")
    return rows.drop("written_at")


def staging_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged file that loads, merged into the metrics table in the order of writing."""
    rows, failed = _staged_texts(spark, folder)
    name = working_table(spark, folder, "staging")
    db = name.rsplit(".", 1)[0]
    failed.write.format("parquet").saveAsTable(f"{db}.failed_files")
    ingest.merge_staged_files(spark, name, rows, f"{db}.applied_files")
    return spark.table(name)


EXAMPLE_CATALOG_LIMIT = 1000


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, folder, "catalog_docs")


def catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_scan(_docs(spark, folder))


def catalog_valid(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_valid(_docs(spark, folder))


def catalog_limit(spark: SparkSession, folder: str, limit: int | None = EXAMPLE_CATALOG_LIMIT) -> DataFrame:
    return catalog.catalog_limit(_docs(spark, folder), limit)


def catalog_to_work_list(
    spark: SparkSession,
    folder: str,
    limit: int | None = EXAMPLE_CATALOG_LIMIT,
    url_template: str = catalog.DEFAULT_URL_TEMPLATE,
) -> DataFrame:
    """Build the fetch work list and store it as a table; return the table."""
    work = catalog.catalog_to_work_list(_docs(spark, folder), limit, url_template)
    name = f"{session.fresh_database(spark, 'work')}.work_list"
    work.write.format("parquet").saveAsTable(name)
    return spark.table(name)


def work_list(
    spark: SparkSession,
    folder: str,
    limit: int | None = EXAMPLE_CATALOG_LIMIT,
    url_template: str = catalog.DEFAULT_URL_TEMPLATE,
    only_ids: list[int] | None = None,
) -> DataFrame:
    """The fetch work list (position of total, id, url) per catalog document, optionally for some ids."""
    return catalog.catalog_to_work_list(_docs(spark, folder), limit, url_template, only_ids)


def catalog_invalid_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine unreadable documents and rejected entries in a table; return the table."""
    bad = catalog.catalog_invalid_entries(_docs(spark, folder))
    name = f"{session.fresh_database(spark, 'catalog')}.catalog_quarantine"
    bad.write.format("parquet").saveAsTable(name)
    return spark.table(name)


def catalog_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_duplicates(_docs(spark, folder))


def catalog_diff(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_diff(_docs(spark, folder))


def catalog_unscraped(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_unscraped(_docs(spark, folder), read_table(spark, folder, "app_metrics"))


def _records(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, folder, "scrape_records")


def record_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Label every record accepted (NULL reason) or with the first rule it breaks; quarantine the rest."""
    parsed = records.parse_records(_records(spark, folder))
    name = f"{session.fresh_database(spark, 'records')}.quarantined_records"
    records.quarantined_records(parsed).write.format("parquet").saveAsTable(name)
    return parsed.select("record_id", "run_id", "reason")


def snapshot_project(spark: SparkSession, folder: str) -> DataFrame:
    return records.snapshot_project(_records(spark, folder))


def records_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    return records.records_error_summary(_records(spark, folder))


def load_records(spark: SparkSession, folder: str) -> DataFrame:
    """Collector records into a copy of the metrics table, staged through CSV; rejects quarantined."""
    name = working_table(spark, folder, "records")
    db = name.rsplit(".", 1)[0]
    staged = session.run_dir(spark, "records-staging")
    stats = ingest.load_records(
        spark, name, read_table(spark, folder, "scrape_records"), f"{db}.quarantined_records", staged
    )
    _record_report(spark, f"{db}.load_reports", stats)
    return spark.table(name)


def ingest_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Fold the stored pages, read as a stream in stored order, into a copy of the table."""
    name = working_table(spark, folder, "incremental")
    work = session.run_dir(spark, "incremental")
    pages = page_stream.read_page_stream(spark, stream_path(folder, "store_pages"))
    query = page_stream.ingest_incremental(spark, name, pages, f"{work}/checkpoint", f"{work}/rejected_pages")
    query.awaitTermination()
    return spark.table(name)


def stream_latest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Newest row per (game, day) from the staged batches read as a stream."""
    session.prepare(spark)
    work = session.run_dir(spark, "stream-latest")
    batches = batch_stream.read_batch_stream(spark, stream_path(folder, "metric_batches"))
    newest = batch_stream.newest_per_key_stream(batches)
    batch_stream.write_latest(newest, f"{work}/latest", f"{work}/checkpoint").awaitTermination()
    return batch_stream.read_latest(spark, f"{work}/latest")


def stream_record_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Collector records read as a stream into a typed table, with a quarantine, exactly once."""
    session.prepare(spark)
    work = session.run_dir(spark, "stream-records")
    stream = record_stream.read_record_stream(spark, stream_path(folder, "scrape_records"))
    record_stream.ingest_records(stream, f"{work}/snapshots", f"{work}/quarantine", f"{work}/checkpoint").awaitTermination()
    return record_stream.read_ingested(spark, f"{work}/snapshots")


def stream_screen_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Pages per hour of fetch time and screen status, from the pages read as a stream."""
    session.prepare(spark)
    work = session.run_dir(spark, "stream-screen")
    counts = page_stream.screen_counts_hourly(page_stream.read_page_stream(spark, stream_path(folder, "store_pages")))
    page_stream.write_screen_counts(counts, f"{work}/counts", f"{work}/checkpoint").awaitTermination()
    return page_stream.screen_counts(spark, f"{work}/counts", f"{work}/checkpoint")


def owner_estimate_imputation(spark: SparkSession, folder: str) -> DataFrame:
    return imputation.owner_estimate_imputation(_metrics(spark, folder))


def review_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    return history.review_share_trend(_metrics(spark, folder))


def catalog_title_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_title_mismatch(_docs(spark, folder), read_table(spark, folder, "app_metrics"))
