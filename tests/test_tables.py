import pytest
from pyspark.sql import functions as F

from snaplake import jobs, session
from snaplake.operators.latest import LATEST_SNAPSHOTS_SQL, dedupe_batch, latest_snapshots
from snaplake.plans import table as mt
from snaplake.sources.tables import read_table
from tests.conftest import data_folder, normalise, spark_rows


def test_table_layout_and_properties(spark):
    name = jobs.working_table(spark, data_folder("sf0.001"), "layout")
    props = mt.table_properties(spark, name)
    assert props["environment"] == "production" and "data_source" in props
    detail = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    assert "Daily metrics" in detail["Comment"]
    assert None in mt.partition_dates(spark, name)
    # Within a partition, files are written in app_id order.
    for day in mt.partition_dates(spark, name)[:20]:
        if day is None:
            continue
        ids = [r.app_id for r in spark.table(name).filter(F.col("scrape_date") == day).collect()]
        assert ids == sorted(ids, key=lambda x: (x is not None, x))
    before = normalise(spark_rows(spark.table(name)))
    mt.create_or_replace(spark, name, read_table(spark, data_folder("sf0.001"), "app_metrics"))
    assert normalise(spark_rows(spark.table(name))) == before


def _rows(spark, rows):
    raw = spark.createDataFrame(rows, "app_id bigint, current_followers bigint, scraped_at string, scrape_date string")
    return raw.select(
        "app_id",
        F.lit("t").alias("title_name"),
        "current_followers",
        *[F.lit(None).cast("bigint").alias(c) for c in ("positive_reviews", "negative_reviews", "owner_estimation")],
        F.col("scraped_at").cast("timestamp"),
        F.col("scrape_date").cast("date"),
    )


def _table(spark, rows):
    name = f"{session.fresh_database(spark, 'merge')}.m"
    mt.create_or_replace(spark, name, _rows(spark, rows))
    return name


def _nulls_first(row):
    return tuple((x is not None, x if x is not None else 0) for x in row)


def _state(spark, name):
    rows = [(r.app_id, str(r.scrape_date), r.current_followers, str(r.scraped_at)) for r in spark.table(name).collect()]
    return sorted(rows, key=_nulls_first)


def test_merge_cases(spark):
    name = _table(spark, [
        (1, 10, "2024-01-30 10:00:00", "2024-01-30"),   # followers replaced by NULL
        (2, 5, "2024-01-29 10:00:00", "2024-01-29"),    # other day of a touched id: untouched
        (3, 7, "2024-01-30 12:00:00", "2024-01-30"),    # newer stored row, older source wins
        (4, 1, "2024-01-30 01:00:00", "2024-01-30"),    # stored twice: both updated
        (4, 2, "2024-01-30 02:00:00", "2024-01-30"),
        (None, 9, "2024-01-30 01:00:00", "2024-01-30"), # NULL key: stays, source NULL key inserted
    ])
    source = _rows(spark, [
        (1, None, "2024-01-30 11:00:00", "2024-01-30"),
        (2, 6, "2024-01-30 11:00:00", "2024-01-30"),
        (3, 8, "2024-01-30 08:00:00", "2024-01-30"),
        (4, 3, "2024-01-30 09:00:00", "2024-01-30"),
        (5, 1, "2024-01-30 09:00:00", "2024-01-30"),    # key absent twice: both inserted
        (5, 2, "2024-01-30 09:30:00", "2024-01-30"),
        (None, 4, "2024-01-30 09:00:00", "2024-01-30"),
    ])
    stats = mt.upsert(spark, name, source)
    assert (stats.inserted, stats.updated) == (4, 4)
    assert _state(spark, name) == sorted([
        (1, "2024-01-30", None, "2024-01-30 11:00:00"),
        (2, "2024-01-29", 5, "2024-01-29 10:00:00"),
        (2, "2024-01-30", 6, "2024-01-30 11:00:00"),
        (3, "2024-01-30", 8, "2024-01-30 08:00:00"),
        (4, "2024-01-30", 3, "2024-01-30 09:00:00"),
        (4, "2024-01-30", 3, "2024-01-30 09:00:00"),
        (5, "2024-01-30", 1, "2024-01-30 09:00:00"),
        (5, "2024-01-30", 2, "2024-01-30 09:30:00"),
        (None, "2024-01-30", 9, "2024-01-30 01:00:00"),
        (None, "2024-01-30", 4, "2024-01-30 09:00:00"),
    ], key=_nulls_first)


def test_merge_conflict_leaves_table_unchanged(spark):
    name = _table(spark, [(1, 10, "2024-01-30 10:00:00", "2024-01-30")])
    before = _state(spark, name)
    with pytest.raises(mt.MergeConflict):
        mt.upsert(spark, name, _rows(spark, [(1, 1, "2024-01-30 11:00:00", "2024-01-30"),
                                             (1, 2, "2024-01-30 12:00:00", "2024-01-30")]))
    assert _state(spark, name) == before
    assert mt.upsert(spark, name, _rows(spark, [])) == mt.MergeStats(0, 0)
    assert _state(spark, name) == before


def test_merge_null_date_partition_kept(spark):
    name = _table(spark, [(1, 10, "2024-01-30 10:00:00", None), (2, 3, "2024-01-30 10:00:00", "2024-01-30")])
    mt.upsert(spark, name, _rows(spark, [(1, 11, "2024-01-30 11:00:00", None)]))
    assert _state(spark, name) == sorted([(1, "None", 10, "2024-01-30 10:00:00"), (1, "None", 11, "2024-01-30 11:00:00"),
                                          (2, "2024-01-30", 3, "2024-01-30 10:00:00")], key=_nulls_first)


def test_upsert_twice_equals_once(spark):
    folder = data_folder("sf0.01")
    name = jobs.working_table(spark, folder, "twice")
    batch = dedupe_batch(read_table(spark, folder, "metric_batches").filter("batch_id = 2").drop("batch_id"))
    batch = batch.filter(F.col("app_id").isNotNull() & F.col("scrape_date").isNotNull())
    mt.upsert(spark, name, batch)
    once = normalise(spark_rows(spark.table(name)))
    mt.upsert(spark, name, batch)
    assert normalise(spark_rows(spark.table(name))) == once


def test_a_stopped_rewrite_loses_no_row(spark, monkeypatch):
    stored = [(1, 10, "2024-01-30 10:00:00", "2024-01-30"), (2, 5, "2024-01-29 10:00:00", "2024-01-29")]
    update = _rows(spark, [(3, 7, "2024-01-30 11:00:00", "2024-01-30")])
    changes = {
        "upsert": lambda name: mt.upsert(spark, name, update),
        "replace_day": lambda name: mt.replace_day(spark, name, "2024-01-30", update),
        "create_or_replace": lambda name: mt.create_or_replace(spark, name, update),
        "compact": lambda name: mt.compact(spark, name),
    }

    def stop_midway(spark, table, stored, kind):
        # What a stop between removing the old files and adding the new ones leaves.
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (scrape_date = '2024-01-30')")
        raise KeyboardInterrupt

    for job in changes.values():
        whole, stopped = _table(spark, stored), _table(spark, stored)
        job(whole)
        with monkeypatch.context() as patch:
            patch.setattr(mt, "_put_in_place", stop_midway)
            with pytest.raises(KeyboardInterrupt):
                job(stopped)
        mt.finish_rewrites(spark, stopped)
        assert _state(spark, stopped) == _state(spark, whole)
        assert spark.sql(f"SHOW TABLES IN {stopped.split('.')[0]}").count() == 1


def test_latest_view_follows_the_table(spark):
    name = jobs.working_table(spark, data_folder("odd"), "view")
    view = mt.create_latest_view(spark, name, name + "_latest")
    assert normalise(spark_rows(view)) == normalise(spark_rows(latest_snapshots(spark.table(name))))
    mt.delete_day(spark, name, "2026-12-20")
    assert spark.table(name + "_latest").filter("scrape_date = '2026-12-20'").count() == 0


def test_a_failed_load_changes_nothing(spark):
    name = _table(spark, [(1, 10, "2024-01-30 10:00:00", "2024-01-30")])
    before = _state(spark, name)
    broken = _rows(spark, [(2, 1, "2024-01-30 10:00:00", "2024-01-30")]).withColumn("title_name", F.raise_error(F.lit("broken")).cast("string"))
    for job in (mt.create_or_replace, mt.upsert):
        with pytest.raises(Exception, match="broken"):
            job(spark, name, broken)
        assert _state(spark, name) == before
    with pytest.raises(Exception, match="broken"):
        mt.create_or_replace(spark, name + "2", broken)
    assert not spark.catalog.tableExists(name + "2")


def test_delete_and_expire_drop_files(spark):
    import os

    name = jobs.working_table(spark, data_folder("sf0.001"), "drop")
    loc = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").first()[1].replace("file:", "")
    assert os.path.isdir(f"{loc}/scrape_date=2026-12-20")
    mt.delete_day(spark, name, "2026-12-20")
    assert not os.path.exists(f"{loc}/scrape_date=2026-12-20")
    mt.expire_partitions(spark, name, "2026-12-31", 365)
    once = normalise(spark_rows(spark.table(name)))
    mt.expire_partitions(spark, name, "2026-12-31", 365)
    assert normalise(spark_rows(spark.table(name))) == once
    assert not os.path.exists(f"{loc}/scrape_date=2025-06-03")
    assert os.path.isdir(f"{loc}/scrape_date=__HIVE_DEFAULT_PARTITION__")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_equals_batch_by_batch(spark, scale):
    folder = data_folder(scale)
    batches = read_table(spark, folder, "metric_batches")
    replayed = jobs.replay_batches(spark, folder)
    naive = jobs.working_table(spark, folder, "naive")
    for (b,) in sorted(batches.select("batch_id").distinct().collect()):
        mt.upsert(spark, naive, dedupe_batch(batches.filter(F.col("batch_id") == b).drop("batch_id")))
    assert normalise(spark_rows(replayed)) == normalise(spark_rows(spark.table(naive)))
