"""Stored catalog documents: ``{"applist": {"apps": [{"appid": .., "name": ..}, ..]}}``.

Each entry of a document becomes a Variant of its own, so a document may be
of any size. Entries are classified, validated and limited inside the
document's own row with higher-order functions (``transform``, ``filter``, ``slice``), so the scan, the validity
filter and the first-N limit keep document order without any shuffle;
documents spread across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A name is blank when it has no character outside Unicode whitespace.
# (?U) makes \s Unicode-aware; U+001C..U+001F count as whitespace too.
NON_BLANK = r"(?U)[^\s\x{1c}-\x{1f}]"

# Numbers of these types may have been written as a long integer or with a
# fraction or exponent; only the text tells.
_UNSURE = r"^(DOUBLE|FLOAT|DECIMAL\((19|[2-9][0-9]),0\))$"

# Standard JSON only: the reader would otherwise also take single quotes and NaN.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

DEFAULT_URL_TEMPLATE = "https://stats.games.example/app/{app_id}/"

ENTRY_FIELDS = ["pos", "appid_type", "app_id", "name"]


def read_catalog_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read stored catalog files whole: one row per file with its name and modification time."""
    raw = spark.read.text(path, wholetext=True)
    return raw.select(
        F.col("_metadata.file_path").alias("doc_name"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )


def appid_type(appid: Column, entry_text: Column) -> Column:
    """JSON type of an entry's id; ``entry_text`` is the entry as written, read only for unsure numbers."""
    t = F.schema_of_variant(appid)
    written = F.from_json(entry_text, "appid string")["appid"]
    return (
        F.when(appid.isNull(), "missing")
        .when(t == "BIGINT", "integer")
        .when(t.rlike(_UNSURE), F.when(written.rlike(r"^-?[0-9]+$"), "integer").otherwise("number"))
        .when(t.startswith("DECIMAL"), "number")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("missing")
    )


def _apps(kind: str) -> Column:
    """The document's ``apps`` array with elements of one type; NULL where the document has none.

    The reader takes the first value of a text and ignores what follows. So
    the body is read as the first of two elements, of which the second must
    come next and end the array: nothing else can stand behind the document.
    """
    framed = F.concat(F.lit("["), F.col("body"), F.lit(',{"ends_here":true}]'))
    parsed = F.from_json(framed, f"array<struct<applist: struct<apps: array<{kind}>>, ends_here: boolean>>", _STRICT)
    alone = (F.size(parsed) == 2) & F.get(parsed, F.lit(1))["ends_here"]
    return F.when(alone, F.get(parsed, F.lit(0))["applist"]["apps"])


def _entry(pair: Column, index: Column) -> Column:
    appid = F.try_variant_get(pair["element"], "$.appid", "variant")
    name = F.try_variant_get(pair["element"], "$.name", "variant")
    kind = appid_type(appid, pair["text"])
    return F.struct(
        (index + 1).cast("bigint").alias("pos"),
        kind.alias("appid_type"),
        F.when(F.schema_of_variant(appid) == "BIGINT", F.try_variant_get(appid, "$", "bigint")).alias("app_id"),
        F.when(F.schema_of_variant(name) == "STRING", F.try_variant_get(name, "$", "string")).alias("name"),
    )


def _is_valid(entry: Column) -> Column:
    return (
        (entry["appid_type"] == "integer")
        & entry["app_id"].isNotNull()
        & F.coalesce(entry["name"].rlike(NON_BLANK), F.lit(False))
    )


def with_entries(docs: DataFrame) -> DataFrame:
    """Add ``readable`` and ``entries`` (array of pos, appid_type, app_id, name) per document.

    A document is readable when its body parses as JSON with an object
    ``applist`` holding an array ``apps``; otherwise ``entries`` is NULL.
    """
    unsure = F.exists(
        "_elements", lambda e: F.coalesce(F.schema_of_variant(F.try_variant_get(e, "$.appid", "variant")).rlike(_UNSURE), F.lit(False))
    )
    parsed = docs.withColumn("_elements", _apps("variant"))
    # The entries' own texts are read only from documents that need them.
    texts = F.coalesce(F.when(unsure, _apps("string")), F.array().cast("array<string>"))
    pairs = F.arrays_zip(F.col("_elements").alias("element"), texts.alias("text"))
    return parsed.withColumns(
        {"readable": F.col("_elements").isNotNull(), "entries": F.transform(pairs, _entry)}
    ).drop("_elements")


def _explode(docs: DataFrame, array: Column, fields=ENTRY_FIELDS) -> DataFrame:
    rows = docs.select("doc_name", "fetched_at", F.explode(array).alias("_e"))
    return rows.select("doc_name", "fetched_at", *[F.col(f"_e.{f}").alias(f) for f in fields])


def catalog_scan(docs: DataFrame) -> DataFrame:
    """Every entry of every readable document, in array order; repeats stay."""
    return _explode(with_entries(docs), F.col("entries")).drop("fetched_at")


def _valid_entries(docs: DataFrame) -> DataFrame:
    return with_entries(docs).withColumn("valid", F.filter("entries", _is_valid))


def valid_entries(docs: DataFrame) -> DataFrame:
    """Valid entries with the document's fetch time: integer id, non-blank string name."""
    return _explode(_valid_entries(docs), F.col("valid"), ["pos", "app_id", "name"])


def catalog_valid(docs: DataFrame) -> DataFrame:
    return valid_entries(docs).drop("fetched_at")


def _check_limit(limit: int | None) -> int | None:
    if limit is not None and limit < 0:
        raise ValueError(f"limit must be NULL, 0 or positive, not {limit}")
    return limit or None


def catalog_limit(docs: DataFrame, limit: int | None = 1000) -> DataFrame:
    """The first ``limit`` valid entries of each document; None or 0 keeps all."""
    limit = _check_limit(limit)
    valid = _valid_entries(docs)
    kept = F.slice("valid", 1, limit) if limit else F.col("valid")
    return _explode(valid, kept, ["pos", "app_id", "name"]).drop("fetched_at")


def catalog_to_work_list(
    docs: DataFrame,
    limit: int | None = 1000,
    url_template: str = DEFAULT_URL_TEMPLATE,
    only_ids: list[int] | None = None,
) -> DataFrame:
    """Number the first ``limit`` valid entries of each document as a fetch work list.

    ``only_ids`` optionally restricts the list to some games (a short list
    given by the caller, applied inside each document's row).
    """
    if url_template.count("{app_id}") != 1:
        raise ValueError("url_template needs exactly one {app_id} slot")
    limit = _check_limit(limit)
    valid = _valid_entries(docs)
    if only_ids is not None:
        wanted = F.array(*[F.lit(int(i)).cast("bigint") for i in only_ids]) if only_ids else F.array().cast("array<bigint>")
        valid = valid.withColumn("valid", F.filter("valid", lambda e: F.array_contains(wanted, e["app_id"])))
    kept = valid.withColumn("_kept", F.slice("valid", 1, limit) if limit else F.col("valid"))
    rows = kept.select("doc_name", F.size("_kept").cast("bigint").alias("total"), F.posexplode("_kept").alias("_i", "_e"))
    prefix, suffix = url_template.split("{app_id}")
    return rows.select(
        "doc_name",
        (F.col("_i") + 1).cast("bigint").alias("position"),
        "total",
        F.col("_e.app_id").alias("app_id"),
        F.concat(F.lit(prefix), F.col("_e.app_id").cast("string"), F.lit(suffix)).alias("url"),
    )


def newest_game_list(docs: DataFrame) -> DataFrame:
    """The games of the newest document with a valid entry (ties: the greater name), each once at its first place.

    ``position`` counts from 1 in document order. Repeats are dropped inside
    the document's own row, so no rows are sorted.
    """
    usable = _valid_entries(docs).filter(F.size("valid") > 0)
    games = F.array_distinct(F.transform("valid", lambda e: e["app_id"]))
    newest = usable.select(F.struct("fetched_at", "doc_name").alias("_age"), games.alias("_games")).agg(F.max_by("_games", "_age").alias("_games"))
    listed = newest.select(F.posexplode("_games").alias("_at", "app_id"))
    return listed.select((F.col("_at") + 1).cast("bigint").alias("position"), "app_id")


def catalog_invalid_entries(docs: DataFrame) -> DataFrame:
    """Unreadable documents and rejected entries, each with the first reason that applies."""
    with_e = with_entries(docs)
    bad_docs = with_e.filter(~F.col("readable")).select(
        "doc_name",
        F.lit(None).cast("bigint").alias("pos"),
        F.lit(None).cast("string").alias("appid_type"),
        F.lit(None).cast("bigint").alias("app_id"),
        F.lit(None).cast("string").alias("name"),
        F.lit("bad_document").alias("reason"),
    )
    rejected = with_e.withColumn("_bad", F.filter("entries", lambda e: ~_is_valid(e)))
    entries = _explode(rejected, F.col("_bad")).drop("fetched_at")
    reason = (
        F.when(F.col("appid_type") == "missing", "missing_id")
        .when(F.col("app_id").isNull(), "bad_id")
        .otherwise("blank_name")
    )
    return bad_docs.unionByName(entries.withColumn("reason", reason))


def catalog_duplicates(docs: DataFrame) -> DataFrame:
    """Games listed two or more times among one document's valid entries."""
    groups = catalog_valid(docs).groupBy("doc_name", "app_id").agg(
        F.count("*").alias("listings"),
        F.count_distinct("name").alias("distinct_names"),
        F.min("pos").alias("first_pos"),
        F.min_by("name", "pos").alias("first_name"),
    )
    return groups.filter("listings >= 2")


def catalog_diff(docs: DataFrame) -> DataFrame:
    """Games added and removed between consecutive usable documents (by fetched_at, then doc_name).

    The ordering window runs over one row per document, not per entry.
    """
    valid = valid_entries(docs)
    ids = valid.select("doc_name", "app_id").distinct()
    usable = valid.select("doc_name", "fetched_at").distinct()
    order = Window.orderBy("fetched_at", "doc_name")
    pairs = usable.select("doc_name", F.lag("doc_name").over(order).alias("prev_doc_name")).filter(
        F.col("prev_doc_name").isNotNull()
    )
    current = pairs.join(ids, "doc_name")
    previous = pairs.join(ids.withColumnRenamed("doc_name", "prev_doc_name"), "prev_doc_name")
    added = current.join(
        ids.withColumnRenamed("doc_name", "prev_doc_name"), ["prev_doc_name", "app_id"], "left_anti"
    ).withColumn("change", F.lit("added"))
    removed = previous.join(ids, ["doc_name", "app_id"], "left_anti").withColumn("change", F.lit("removed"))
    cols = ["doc_name", "prev_doc_name", "app_id", "change"]
    return added.select(*cols).unionByName(removed.select(*cols))


def catalog_unscraped(docs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Valid catalog games with no row in the metrics table: candidates for the next work list."""
    valid = valid_entries(docs)
    per_app = valid.groupBy("app_id").agg(
        F.count("*").alias("listings"),
        F.max_by("name", F.struct("fetched_at", "doc_name", (-F.col("pos")).alias("_p"))).alias("name"),
    )
    known = metrics.select("app_id").filter(F.col("app_id").isNotNull()).distinct()
    return per_app.join(known, "app_id", "left_anti").select("app_id", "listings", "name")


def catalog_title_mismatch(docs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Games whose newest catalog name differs from the title of their newest snapshot.

    The catalog name is the game's entry in the newest document listing it
    (ties: the greater doc_name, then the smallest pos); the title is that
    of the newest latest-view row with a real title (not NULL or 'N/A').
    Names are compared exactly, so a renamed game or a mangled title shows
    up with both spellings.
    """
    from snaplake.operators.latest import latest_snapshots

    named = valid_entries(docs).groupBy("app_id").agg(
        F.max_by(F.struct("name", "doc_name"), F.struct("fetched_at", "doc_name", (-F.col("pos")).alias("_p"))).alias("_c")
    )
    titled = latest_snapshots(metrics).filter(
        F.col("app_id").isNotNull() & F.col("scrape_date").isNotNull() & F.col("title_name").isNotNull()
        & (F.col("title_name") != "N/A")
    )
    newest = titled.groupBy("app_id").agg(
        F.max_by(F.struct("title_name", "scrape_date"), "scrape_date").alias("_t")
    )
    both = named.join(newest, "app_id")
    return both.filter(F.col("_c.name") != F.col("_t.title_name")).select(
        "app_id",
        F.col("_c.name").alias("catalog_name"),
        F.col("_c.doc_name").alias("doc_name"),
        F.col("_t.title_name").alias("latest_title"),
        F.col("_t.scrape_date").alias("latest_date"),
    )


# DuckDB statements stating what the catalog operators return, over views
# named catalog_docs and app_metrics. ``{limit}`` is the per-document limit.
# The character class lists the Unicode White_Space characters plus
# U+001C..U+001F, the same set NON_BLANK treats as blank.
_BLANK_CLASS = r"\t\n\x0b\f\r \x1c-\x1f" + "\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

CATALOG_ENTRIES_SQL = r"""
WITH d AS (SELECT doc_name, fetched_at, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM catalog_docs),
a AS (SELECT doc_name, fetched_at, json_extract(j, '$.applist.apps') AS apps FROM d
      WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.applist') = 'OBJECT'
        AND json_type(j, '$.applist.apps') = 'ARRAY'),
i AS (SELECT doc_name, fetched_at, apps, unnest(range(CAST(json_array_length(apps) AS BIGINT))) AS i FROM a),
e AS (SELECT doc_name, fetched_at, CAST(i + 1 AS BIGINT) AS pos, json_extract(apps, '$[' || i || ']') AS el FROM i),
t AS (SELECT *, CASE WHEN json_type(el) = 'OBJECT' THEN json_type(el, '$.appid') END AS jt,
             CASE WHEN json_type(el) = 'OBJECT' THEN json_type(el, '$.name') END AS nt FROM e),
entries AS (
  SELECT doc_name, fetched_at, pos,
         CASE WHEN jt IS NULL THEN 'missing' WHEN jt IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN 'integer'
              WHEN jt = 'DOUBLE' THEN 'number' WHEN jt = 'VARCHAR' THEN 'string' WHEN jt = 'BOOLEAN' THEN 'boolean'
              WHEN jt = 'NULL' THEN 'null' WHEN jt = 'OBJECT' THEN 'object' WHEN jt = 'ARRAY' THEN 'array' END AS appid_type,
         CASE WHEN jt IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(el, '$.appid') AS BIGINT) END AS app_id,
         CASE WHEN nt = 'VARCHAR' THEN json_extract_string(el, '$.name') END AS name
  FROM t),
valid AS (SELECT doc_name, fetched_at, pos, app_id, name FROM entries
          WHERE appid_type = 'integer' AND app_id IS NOT NULL
            AND regexp_matches(name, '[^""" + _BLANK_CLASS + r"""]'))
"""

CATALOG_SCAN_SQL = CATALOG_ENTRIES_SQL + "SELECT doc_name, pos, appid_type, app_id, name FROM entries"

CATALOG_VALID_SQL = CATALOG_ENTRIES_SQL + "SELECT doc_name, pos, app_id, name FROM valid"

CATALOG_LIMIT_SQL = CATALOG_ENTRIES_SQL + """
SELECT doc_name, pos, app_id, name FROM valid
QUALIFY ROW_NUMBER() OVER (PARTITION BY doc_name ORDER BY pos) <= {limit}
"""

CATALOG_TO_WORK_LIST_SQL = CATALOG_ENTRIES_SQL + """,
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY doc_name ORDER BY pos) AS position FROM valid
      QUALIFY position <= {limit})
SELECT doc_name, CAST(position AS BIGINT) AS position, COUNT(*) OVER (PARTITION BY doc_name) AS total, app_id,
       '{prefix}' || CAST(app_id AS VARCHAR) || '{suffix}' AS url
FROM k
"""

CATALOG_INVALID_ENTRIES_SQL = CATALOG_ENTRIES_SQL + """
SELECT doc_name, CAST(NULL AS BIGINT) AS pos, CAST(NULL AS VARCHAR) AS appid_type, CAST(NULL AS BIGINT) AS app_id,
       CAST(NULL AS VARCHAR) AS name, 'bad_document' AS reason
FROM catalog_docs WHERE doc_name NOT IN (SELECT doc_name FROM a)
UNION ALL
SELECT doc_name, pos, appid_type, app_id, name,
       CASE WHEN appid_type = 'missing' THEN 'missing_id' WHEN app_id IS NULL THEN 'bad_id' ELSE 'blank_name' END
FROM entries e WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.doc_name = e.doc_name AND v.pos = e.pos)
"""

CATALOG_DUPLICATES_SQL = CATALOG_ENTRIES_SQL + """
SELECT doc_name, app_id, COUNT(*) AS listings, COUNT(DISTINCT name) AS distinct_names, MIN(pos) AS first_pos,
       arg_min(name, pos) AS first_name
FROM valid GROUP BY doc_name, app_id HAVING COUNT(*) >= 2
"""

CATALOG_DIFF_SQL = CATALOG_ENTRIES_SQL + """,
ids AS (SELECT DISTINCT doc_name, app_id FROM valid),
docs AS (SELECT DISTINCT doc_name, fetched_at FROM valid),
pairs AS (SELECT doc_name, LAG(doc_name) OVER (ORDER BY fetched_at, doc_name) AS prev_doc_name FROM docs)
SELECT p.doc_name, p.prev_doc_name, c.app_id, 'added' AS change
FROM pairs p JOIN ids c ON c.doc_name = p.doc_name
WHERE p.prev_doc_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ids o WHERE o.doc_name = p.prev_doc_name AND o.app_id = c.app_id)
UNION ALL
SELECT p.doc_name, p.prev_doc_name, o.app_id, 'removed' AS change
FROM pairs p JOIN ids o ON o.doc_name = p.prev_doc_name
WHERE NOT EXISTS (SELECT 1 FROM ids c WHERE c.doc_name = p.doc_name AND c.app_id = o.app_id)
"""

CATALOG_UNSCRAPED_SQL = CATALOG_ENTRIES_SQL + """
SELECT app_id, COUNT(*) AS listings, arg_max(name, (fetched_at, doc_name, -pos)) AS name
FROM valid
WHERE app_id NOT IN (SELECT app_id FROM app_metrics WHERE app_id IS NOT NULL)
GROUP BY app_id
"""

CATALOG_TITLE_MISMATCH_SQL = CATALOG_ENTRIES_SQL + """,
latest AS ({latest}),
cn AS (SELECT app_id, arg_max(name, (fetched_at, doc_name, -pos)) AS catalog_name,
             arg_max(doc_name, (fetched_at, doc_name, -pos)) AS doc_name FROM valid GROUP BY app_id),
tt AS (SELECT app_id, arg_max(title_name, scrape_date) AS latest_title, MAX(scrape_date) AS latest_date FROM latest
      WHERE app_id IS NOT NULL AND scrape_date IS NOT NULL AND title_name IS NOT NULL AND title_name <> 'N/A'
      GROUP BY app_id)
SELECT c.app_id, c.catalog_name, c.doc_name, t.latest_title, t.latest_date
FROM cn c JOIN tt t ON c.app_id = t.app_id WHERE c.catalog_name <> t.latest_title
"""
