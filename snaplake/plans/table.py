"""The date-partitioned metrics table and its maintenance.

The table is a managed Parquet table partitioned by ``scrape_date``;
within each date, files are written in ``app_id`` order so Parquet
min/max statistics skip files for id lookups. Because it is managed,
dropping a partition also deletes its files.

A rewrite replaces exactly the dates it produces and leaves every other
partition and its files alone. Its rows are first stored whole in a table of
their own, next to the metrics table, and only then put in place. A job that
is stopped in between loses nothing: the next one that changes the table, or
a call of ``finish_rewrites``, completes the rewrite. Run one writer per table
at a time.
"""

from __future__ import annotations

import contextlib
import dataclasses
import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snaplake import session
from snaplake.schema import KEY, METRIC_COLUMNS

DEFAULT_DESCRIPTION = "Daily metrics per game: followers, positive and negative reviews, estimated owners"
DEFAULT_LABELS = {"environment": "production", "data_source": "game_stats_pages"}

_COLUMNS_DDL = (
    "app_id BIGINT, title_name STRING, current_followers BIGINT, positive_reviews BIGINT, "
    "negative_reviews BIGINT, owner_estimation BIGINT, scraped_at TIMESTAMP, scrape_date DATE"
)


class MergeConflict(ValueError):
    """A stored row would be matched by more than one source row."""


@dataclasses.dataclass(frozen=True)
class MergeStats:
    inserted: int
    updated: int

    @property
    def affected(self) -> int:
        return self.inserted + self.updated


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_or_replace(
    spark: SparkSession,
    table: str,
    rows: DataFrame,
    description: str = DEFAULT_DESCRIPTION,
    labels: dict[str, str] | None = None,
) -> DataFrame:
    """Create the partitioned table with its description and labels, or replace its content by ``rows``.

    ``rows`` are loaded unchanged, repeats included. A failed load leaves the
    table as it was, or no table where there was none.
    """
    labels = DEFAULT_LABELS if labels is None else labels
    props = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in labels.items())
    if spark.catalog.tableExists(table):
        _rewrite(spark, table, rows.select(*METRIC_COLUMNS), _WHOLE)
        spark.sql(f"COMMENT ON TABLE {table} IS {_quote(description)}")
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({props})")
        return spark.table(table)
    spark.sql(
        f"CREATE TABLE {table} ({_COLUMNS_DDL}) USING parquet PARTITIONED BY (scrape_date) "
        f"COMMENT {_quote(description)} TBLPROPERTIES ({props})"
    )
    try:
        clustered(rows.select(*METRIC_COLUMNS)).write.insertInto(table)
    except Exception:
        spark.sql(f"DROP TABLE {table}")
        raise
    return spark.table(table)


def add_column(spark: SparkSession, table: str, name: str, kind: str = "BIGINT", comment: str = "") -> None:
    """Give the stored table one more column, NULL in all stored rows; no file is written, and an existing column stays.

    Merges fill it from sources that have a column of that name. Other merges leave it as it is.
    """
    finish_rewrites(spark, table)
    if name not in spark.table(table).columns:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({name} {kind} COMMENT {_quote(comment)})")


def _fitted(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``table`` in its order, NULL where they lack one."""
    fields = spark.table(table).schema.fields
    return rows.select(*(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in fields))


def clustered(rows: DataFrame) -> DataFrame:
    """Range-partition by (date, id) and sort, so each task writes few files, each in id order."""
    return rows.repartitionByRange("scrape_date", "app_id").sortWithinPartitions("scrape_date", "app_id")


@contextlib.contextmanager
def _overwrite_mode(spark: SparkSession, mode: str):
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, before)


# Marks in the names of tables that hold a rewrite's rows, and how each is put in place.
_DATES, _WHOLE = "_new_dates_", "_new_rows_"
_MODES = {_DATES: "dynamic", _WHOLE: "static"}
# Marks the table with a rewrite's progress rows; its property names the table they belong to.
_PROGRESS, _PROGRESS_OF = "_progress_", "progress_of"


def _rewrite(spark: SparkSession, table: str, rows: DataFrame, kind: str = _DATES, progress: dict[str, DataFrame] | None = None) -> None:
    """Store ``rows``, then let them replace their dates (or, as ``_WHOLE``, all rows) of ``table``.

    ``progress`` holds rows to append to other tables, by their names. They count from
    the moment the rewrite is stored, so all of it happens or nothing does.
    """
    finish_rewrites(spark, table)
    run = uuid.uuid4().hex[:12]
    for number, (name, own) in enumerate((progress or {}).items()):
        pending = f"{table}{_PROGRESS}{run}_{number}"
        own.write.format("parquet").saveAsTable(pending)
        spark.sql(f"ALTER TABLE {pending} SET TBLPROPERTIES ({_quote(_PROGRESS_OF)} = {_quote(name)})")
    # The stored table becomes visible only once all of its rows are written.
    rows.write.format("parquet").saveAsTable(f"{table}{kind}{run}")
    _put_in_place(spark, table, run, kind)


def _tables(spark: SparkSession, prefix: str) -> list[str]:
    """Names of the tables that begin with ``prefix``."""
    database, dot, name = prefix.rpartition(".")
    found = spark.sql(f"SHOW TABLES {'IN ' + database if dot else ''} LIKE {_quote(name + '*')}").collect()
    return [f"{database}{dot}{row.tableName}" for row in found]


def _put_in_place(spark: SparkSession, table: str, run: str, kind: str) -> None:
    stored = f"{table}{kind}{run}"
    with _overwrite_mode(spark, _MODES[kind]):
        clustered(_fitted(spark, table, spark.table(stored))).write.insertInto(table, overwrite=True)
    pending = _tables(spark, f"{table}{_PROGRESS}{run}")
    for name in pending:
        append_progress(spark, table_properties(spark, name)[_PROGRESS_OF], spark.table(name))
    for name in [stored, *pending]:
        spark.sql(f"DROP TABLE {name}")


def append_progress(spark: SparkSession, progress_table: str, rows: DataFrame) -> None:
    """Append the rows that ``progress_table`` does not hold yet."""
    if spark.catalog.tableExists(progress_table):
        rows = rows.exceptAll(spark.table(progress_table).select(*rows.columns))
    rows.write.mode("append").format("parquet").saveAsTable(progress_table)


def finish_rewrites(spark: SparkSession, table: str) -> None:
    """Complete a rewrite of ``table`` that a stopped job left behind; repeating one changes nothing."""
    for kind in _MODES:
        for stored in _tables(spark, table + kind):
            _put_in_place(spark, table, stored[len(table + kind) :], kind)
    # Progress whose rewrite was never stored, or is done.
    for pending in _tables(spark, table + _PROGRESS):
        spark.sql(f"DROP TABLE {pending}")


def dates_filter(dates: list) -> F.Column:
    known = [d for d in dates if d is not None]
    cond = F.col("scrape_date").isin(known) if known else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | F.col("scrape_date").isNull()
    return cond


def touched_dates(source: DataFrame) -> list:
    """Distinct dates of a batch: at most one value per calendar day, so collecting them is safe."""
    return [r[0] for r in source.select("scrape_date").distinct().collect()]


def conflicts(target: DataFrame, source: DataFrame) -> DataFrame:
    """Source keys held by two or more source rows and at least one target row."""
    keyed = source.filter(F.col("app_id").isNotNull() & F.col("scrape_date").isNotNull())
    repeated = keyed.groupBy(*KEY).agg(F.count("*").alias("source_rows")).filter("source_rows >= 2")
    stored = target.groupBy(*KEY).agg(F.count("*").alias("target_rows"))
    return repeated.join(stored, KEY)


def merged_rows(target: DataFrame, source: DataFrame, added: Sequence[str] = ()) -> DataFrame:
    """The MERGE result over ``target``: matches take the source's six columns, the rest is inserted.

    A full outer join on the key with a presence flag per side; the side is
    chosen by flag, never by coalescing, so source NULLs replace values.
    NULL key parts never match. ``_matched``/``_inserted`` feed the stats.
    ``added`` names further columns of the target; those that the source lacks keep their values.
    """
    t = target.select(*METRIC_COLUMNS, *added).withColumn("_t", F.lit(True))
    given = [*METRIC_COLUMNS, *(c for c in added if c in source.columns)]
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in given]).withColumn("_s", F.lit(True))
    cond = (F.col("app_id") == F.col("_s_app_id")) & (F.col("scrape_date") == F.col("_s_scrape_date"))
    joined = t.join(s, cond, "full_outer")
    in_t = F.coalesce(F.col("_t"), F.lit(False))
    in_s = F.coalesce(F.col("_s"), F.lit(False))
    out = []
    for c in [*METRIC_COLUMNS, *added]:
        if c not in given:
            out.append(F.col(c))
        elif c in KEY:
            out.append(F.when(in_t, F.col(c)).otherwise(F.col(f"_s_{c}")).alias(c))
        else:
            out.append(F.when(in_s, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c))
    return joined.select(*out, (in_t & in_s).alias("_matched"), (in_s & ~in_t).alias("_inserted"))


def upsert(spark: SparkSession, table: str, source: DataFrame, progress: dict[str, DataFrame] | None = None) -> MergeStats:
    """Merge ``source`` into ``table`` on (app_id, scrape_date).

    Raises ``MergeConflict`` before writing anything when a stored row
    would match several source rows. Only the partitions of the source's
    dates (the NULL date included) are scanned and rewritten. An empty
    source writes nothing to the table. The rows in ``progress`` are appended to
    the tables it names together with the merge: a job stopped at any point leaves all of it or nothing.
    """
    session.shared_dir(spark)
    finish_rewrites(spark, table)
    added = [c for c in spark.table(table).columns if c not in METRIC_COLUMNS]
    source = source.select(*METRIC_COLUMNS, *(c for c in added if c in source.columns)).checkpoint()
    dates = touched_dates(source)
    if not dates:
        for name, rows in (progress or {}).items():
            append_progress(spark, name, rows)
        return MergeStats(0, 0)
    target = spark.table(table).filter(dates_filter(dates))
    bad = conflicts(target, source).limit(5).collect()
    if bad:
        raise MergeConflict(f"stored rows matched by several source rows, e.g. {[tuple(r) for r in bad]}")
    obs = Observation("merge")
    merged = merged_rows(target, source, added).observe(
        obs, F.count_if("_inserted").alias("inserted"), F.count_if("_matched").alias("updated")
    )
    _rewrite(spark, table, merged.select(*METRIC_COLUMNS, *added), progress=progress)
    got = obs.get
    return MergeStats(int(got["inserted"]), int(got["updated"]))


def merge_outcomes(spark: SparkSession, table: str, source: DataFrame) -> DataFrame:
    """Per key of ``source``, which holds each once, the rows that a merge now would insert and update.

    The result is stored at once, so it keeps what was true before a merge that follows.
    """
    session.shared_dir(spark)
    finish_rewrites(spark, table)
    keys = source.select(*KEY)
    stored = spark.table(table).filter(dates_filter(touched_dates(keys))).groupBy(*KEY).agg(F.count("*").alias("_stored"))
    known = keys.join(stored, KEY, "left")
    found = F.coalesce("_stored", F.lit(0).cast("long"))
    return known.select(*KEY, (found == 0).cast("long").alias("inserted"), found.alias("updated")).checkpoint()


def merge_stats(target: DataFrame, source: DataFrame) -> MergeStats:
    """Rows a merge would insert and update, without writing."""
    row = merged_rows(target, source).agg(F.count_if("_inserted"), F.count_if("_matched")).first()
    return MergeStats(int(row[0]), int(row[1]))


def append(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Add rows as new files; stored files stay as they are."""
    finish_rewrites(spark, table)
    clustered(_fitted(spark, table, rows)).write.insertInto(table)


def replace_day(spark: SparkSession, table: str, day: dt.date | str, rows: DataFrame) -> int:
    """Put ``rows``, all of them dated ``day``, in place of that day's rows; returns their number."""
    session.shared_dir(spark)
    rows = rows.select(*METRIC_COLUMNS).checkpoint()
    count = rows.count()
    if count:
        _rewrite(spark, table, rows)
    else:
        delete_day(spark, table, day)
    return count


def delete_day(spark: SparkSession, table: str, day: dt.date | str) -> DataFrame:
    """Drop one date partition with its files; a day with no rows changes nothing."""
    finish_rewrites(spark, table)
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (scrape_date = {_quote(str(day))})")
    return spark.table(table)


def partition_dates(spark: SparkSession, table: str) -> list:
    """Dates of the table's partitions (catalog metadata, one entry per stored day); NULL as None."""
    dates = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        value = row[0].split("=", 1)[1]
        dates.append(None if value == "__HIVE_DEFAULT_PARTITION__" else dt.date.fromisoformat(value))
    return dates


def expire_partitions(spark: SparkSession, table: str, as_of: dt.date | str, days: int = 365) -> DataFrame:
    """Drop whole partitions dated on or before ``as_of - days``; the NULL date stays."""
    finish_rewrites(spark, table)
    as_of = dt.date.fromisoformat(str(as_of))
    cutoff = as_of - dt.timedelta(days=days)
    expired = [d for d in partition_dates(spark, table) if d is not None and d <= cutoff]
    if expired:
        specs = ", ".join(f"PARTITION (scrape_date = {_quote(d.isoformat())})" for d in expired)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
    return spark.table(table)


def create_latest_view(spark: SparkSession, table: str, view: str) -> DataFrame:
    """Create or replace a named view for SQL users: the newest row per (game, day) with review totals.

    It gives the same rows as ``operators.latest.latest_snapshots`` and follows
    every later change of ``table``.
    """
    from snaplake.operators.latest import TIE_COLUMNS

    columns = ", ".join(METRIC_COLUMNS)
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["scraped_at", *TIE_COLUMNS])
    reviews = "try_add(positive_reviews, negative_reviews)"
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS "
        f"SELECT {columns}, {reviews} AS total_reviews, "
        f"CASE WHEN {reviews} > 0 THEN round(positive_reviews / {reviews} * 100, 2) END AS positive_review_percentage "
        f"FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(KEY)} ORDER BY {order}) AS place FROM {table}) "
        "WHERE place = 1"
    )
    return spark.table(view)


def compact(spark: SparkSession, table: str) -> DataFrame:
    """Rewrite every partition to hold only the latest row per (game, day)."""
    from snaplake.operators.latest import keep_first, newest_first

    finish_rewrites(spark, table)
    newest = keep_first(spark.table(table), KEY, newest_first())
    _rewrite(spark, table, newest)
    return spark.table(table)


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


# DuckDB statements stating what the table jobs return, over views named
# app_metrics and metric_batches; ``{latest}`` is the latest view's
# statement, ``{day}``, ``{cutoff}`` ISO dates.
METRICS_TABLE_SQL = "SELECT * FROM app_metrics"

DELETE_DAY_SQL = "SELECT * FROM app_metrics WHERE scrape_date IS NULL OR scrape_date <> DATE '{day}'"

EXPIRE_PARTITIONS_SQL = "SELECT * FROM app_metrics WHERE scrape_date IS NULL OR scrape_date > DATE '{cutoff}'"

SNAPSHOT_COMPACTION_SQL = """
WITH latest AS ({latest})
SELECT app_id, title_name, current_followers, positive_reviews, negative_reviews, owner_estimation,
       scraped_at, scrape_date FROM latest
"""

_LATEST_BATCH_SQL = """
WITH b AS (SELECT * EXCLUDE (batch_id) FROM metric_batches
           WHERE batch_id = (SELECT MAX(batch_id) FROM metric_batches))
"""

UPSERT_SNAPSHOTS_SQL = _LATEST_BATCH_SQL + """
SELECT t.app_id, b.title_name, b.current_followers, b.positive_reviews, b.negative_reviews, b.owner_estimation,
       b.scraped_at, t.scrape_date
FROM app_metrics t JOIN b ON t.app_id = b.app_id AND t.scrape_date = b.scrape_date
UNION ALL
SELECT * FROM app_metrics t
WHERE NOT EXISTS (SELECT 1 FROM b WHERE t.app_id = b.app_id AND t.scrape_date = b.scrape_date)
UNION ALL
SELECT * FROM b
WHERE NOT EXISTS (SELECT 1 FROM app_metrics t WHERE t.app_id = b.app_id AND t.scrape_date = b.scrape_date)
"""

UPSERT_STATS_SQL = _LATEST_BATCH_SQL + """,
c AS (SELECT (SELECT MAX(batch_id) FROM metric_batches) AS batch_id,
             (SELECT COUNT(*) FROM b WHERE NOT EXISTS (SELECT 1 FROM app_metrics t
                  WHERE t.app_id = b.app_id AND t.scrape_date = b.scrape_date)) AS inserted,
             (SELECT COUNT(*) FROM app_metrics t WHERE EXISTS (SELECT 1 FROM b
                  WHERE t.app_id = b.app_id AND t.scrape_date = b.scrape_date)) AS updated)
SELECT batch_id, inserted, updated, inserted + updated AS affected FROM c
"""

MERGE_BATCH_CONFLICTS_SQL = """
WITH s AS (SELECT batch_id, app_id, scrape_date, COUNT(*) AS source_rows FROM metric_batches
           WHERE app_id IS NOT NULL AND scrape_date IS NOT NULL GROUP BY ALL HAVING COUNT(*) >= 2),
t AS (SELECT app_id, scrape_date, COUNT(*) AS target_rows FROM app_metrics GROUP BY ALL)
SELECT s.batch_id, s.app_id, s.scrape_date, s.source_rows, t.target_rows
FROM s JOIN t ON s.app_id = t.app_id AND s.scrape_date = t.scrape_date
"""
