"""Physical-plan properties: filters reach the scan, Python appears only in extraction, merges touch only their partitions."""

import os


from snaplake import jobs
from snaplake.operators import extract, quality, reports
from snaplake.operators.latest import latest_snapshots
from snaplake.plans import table as mt
from snaplake.sources.tables import read_table
from tests.conftest import data_folder


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_day_becomes_a_partition_filter(spark):
    name = jobs.working_table(spark, data_folder("sf0.001"), "pruning")
    text = plan(reports.top_followers(spark.table(name), "2026-12-20"))
    assert "PartitionFilters: [isnotnull(scrape_date" in text and "2026-12-20" in text
    text = plan(reports.counted_since(spark.table(name), "2026-12-20", 7))
    assert "PartitionFilters" in text and "2026-12-13" in text


def test_scans_read_only_needed_columns(spark):
    pages = read_table(spark, data_folder("sf0.001"), "store_pages")
    text = plan(jobs.page_fetch_counts(spark, data_folder("sf0.001")))
    assert "ReadSchema: struct<fetch_id:bigint,app_id:bigint,http_status:int,html:string,fetched_at:timestamp>" in text
    text = plan(reports.top_followers(read_table(spark, data_folder("sf0.001"), "app_metrics"), "2026-12-20"))
    assert "PushedFilters: [IsNotNull(scrape_date), EqualTo(scrape_date,2026-12-20)" in text
    assert "url" not in plan(extract.extract_title(pages)).split("ReadSchema")[1].split("\n")[0]


def test_only_extraction_runs_python(spark):
    folder = data_folder("sf0.001")
    metrics = read_table(spark, folder, "app_metrics")
    for df in (latest_snapshots(metrics), reports.follower_change(metrics, "2026-12-20"), jobs.page_screen(spark, folder),
               jobs.normalize_counts(spark, folder), jobs.catalog_limit(spark, folder), jobs.snapshot_project(spark, folder)):
        text = plan(df)
        assert "Python" not in text and "Arrow" not in text and "BatchEval" not in text
    assert "MapInArrow" in plan(jobs.extract_metrics(spark, folder))


def test_latest_view_limits_rows_before_the_shuffle(spark):
    text = plan(latest_snapshots(read_table(spark, data_folder("sf0.001"), "app_metrics")))
    before_exchange = text.split("Exchange")[1]
    assert "WindowGroupLimit" in before_exchange


def test_catalog_steps_do_not_shuffle(spark):
    folder = data_folder("sf0.001")
    for job in (jobs.catalog_scan, jobs.catalog_valid, jobs.catalog_limit, jobs.work_list):
        assert "Exchange" not in plan(job(spark, folder))


def _files(location):
    out = {}
    for root, _, names in os.walk(location):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[p] = os.stat(p).st_mtime_ns
    return out


def test_upsert_leaves_untouched_partitions_alone(spark):
    folder = data_folder("sf0.01")
    name = jobs.working_table(spark, folder, "untouched")
    loc = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").first()[1].replace("file:", "")
    before = _files(loc)
    batch = read_table(spark, folder, "metric_batches").filter("batch_id = 3").drop("batch_id")
    dates = {str(d) for d in mt.touched_dates(batch)}
    mt.upsert(spark, name, batch)
    after = _files(loc)
    for path, mtime in before.items():
        day = path.split("scrape_date=")[1].split("/")[0]
        if day not in dates:
            assert after.get(path) == mtime, path
    assert any(f"scrape_date={d}" in p for p in after for d in dates)


def test_duplicate_keys_do_not_multiply_rows(spark):
    metrics = read_table(spark, data_folder("sf0.001"), "app_metrics")
    text = plan(quality.duplicate_day_keys(metrics))
    assert "Expand" not in text
    # Rows are shuffled before anything is gathered from them.
    assert "Aggregate" not in text[text.rindex("Exchange"):]
