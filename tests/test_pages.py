import math
import re
from collections import defaultdict

import pytest

from snaplake import jobs
from snaplake.functions import page_fields
from snaplake.operators import pages as page_ops
from snaplake.sources.pages import PAGE_SCREEN_SQL
from tests.conftest import assert_same_rows, data_folder, duckdb_rows


def reference_count(text):
    """The counts rule written directly with Python's re and float."""
    if not text:
        return None
    text = text.translate(str.maketrans("０１２３４５６７８９", "0123456789"))
    m = re.search(r"([0-9.,]+)\s*([MKBmkb]?)", text)
    if not m:
        return None
    try:
        number = float(m.group(1).replace(",", ""))
    except ValueError:
        return None
    number *= {"k": 1e3, "m": 1e6, "b": 1e9}.get(m.group(2).lower(), 1)
    if not math.isfinite(number) or number >= 2.0**63:
        return None
    return int(number)


VECTORS = [
    ("12,345 followers", 12345), ("~1.2M", 1200000), ("12.5 k", 12500), ("1.5B", 1500000000),
    ("4.1M", 4099999), ("2.01k", 2009), ("95.9%", 95), (".5k", 500), ("-5", 5), ("1e3", 1),
    ("12 members", 12000000), ("20,000 .. 50,000", 20000), ("1.234,56", 1), ("１２", 12),
    ("No. 5", None), ("1.2.3", None), ("N/A", None), ("", None), (None, None), ("12　k", 12000),
    ("٣٤", None), ("99999999999999999999", None), ("9223372036854775807", None), ("9.2e18", 9),
]


def test_count_vectors(spark):
    from pyspark.sql import functions as F

    from snaplake.functions.counts import normalize_count

    df = spark.createDataFrame([(t,) for t, _ in VECTORS], "raw string")
    got = [r.value for r in df.select(normalize_count(F.col("raw")).alias("value")).collect()]
    assert got == [v for _, v in VECTORS]
    assert [reference_count(t) for t, _ in VECTORS] == [v for _, v in VECTORS]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_normalize_counts_brute_force(spark, scale):
    rows = jobs.normalize_counts(spark, data_folder(scale)).collect()
    assert rows
    for r in rows:
        assert r.value == reference_count(r.raw), r


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_screen_matches_sql(spark, scale):
    folder = data_folder(scale)
    assert_same_rows(jobs.page_screen(spark, folder), folder, PAGE_SCREEN_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.page_fetch_counts, page_ops.PAGE_FETCH_COUNTS_SQL),
    (jobs.latest_page_per_app, page_ops.LATEST_PAGE_PER_APP_SQL),
])
def test_page_reports_match_sql(spark, scale, job, sql):
    folder = data_folder(scale)
    assert_same_rows(job(spark, folder), folder, sql.format(screen=PAGE_SCREEN_SQL))


def brute_force_pages(folder):
    """Screen and read every stored page in plain Python."""
    _, rows = duckdb_rows(folder, "SELECT fetch_id, app_id, http_status, html, fetched_at FROM store_pages")
    out = {}
    for fetch_id, app_id, status, html, fetched_at in rows:
        if status != 200:
            st = "http_error"
        elif html is None or html == "":
            st = "empty"
        elif "cloudflare" in html.lower() or "checking your browser" in html.lower():
            st = "challenge"
        else:
            st = "ok"
        fields = page_fields.read_fields(html) if st == "ok" else (None,) * 7
        out[fetch_id] = (app_id, st, fields, fetched_at)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_extract_metrics_brute_force(spark, scale):
    folder = data_folder(scale)
    expected = brute_force_pages(folder)
    got = jobs.extract_metrics(spark, folder).collect()
    ok = [k for k, v in expected.items() if v[1] == "ok"]
    assert sorted({r.fetch_id for r in got}) == sorted(ok)
    for r in got:
        app_id, _, (title, fol, pos, neg, own, margin, err), fetched_at = expected[r.fetch_id]
        assert r.app_id == app_id
        assert r.title_name == title
        assert r.current_followers == reference_count(fol)
        assert r.positive_reviews == reference_count(pos)
        assert r.negative_reviews == reference_count(neg)
        assert r.owner_estimation == reference_count(own)
        assert r.error == err
        assert r.scrape_date == fetched_at.date()
    for r in jobs.owner_margin(spark, folder).collect():
        own, margin = expected[r.fetch_id][2][4:6]
        assert (r.owner_estimation, r.owner_margin) == (reference_count(own), reference_count(margin))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_run_summary_and_reasons_brute_force(spark, scale):
    folder = data_folder(scale)
    expected = brute_force_pages(folder)
    per_day = defaultdict(lambda: [0, 0])
    reasons = defaultdict(lambda: [0, set()])
    for fetch_id, (app_id, st, fields, fetched_at) in expected.items():
        if st != "ok":
            reason = st
        elif fields[6] is not None:
            reason = "parse_error"
        elif app_id is None:
            reason = "missing_app_id"
        else:
            reason = "accepted"
        day = fetched_at.date()
        per_day[day][0] += 1
        per_day[day][1] += reason == "accepted"
        reasons[(day, reason)][0] += 1
        if app_id is not None:
            reasons[(day, reason)][1].add(app_id)
    got = {r.fetch_date: (r.attempted, r.accepted, r.rejected, r.accepted_share) for r in jobs.run_summary(spark, folder).collect()}
    assert got == {d: (a, c, a - c, c / a) for d, (a, c) in per_day.items()}
    got = {(r.fetch_date, r.outcome): (r.pages, r.games) for r in jobs.reject_reasons_daily(spark, folder).collect()}
    assert got == {k: (n, len(g)) for k, (n, g) in reasons.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_page_counts_within_error(spark, scale):
    folder = data_folder(scale)
    _, exact = duckdb_rows(folder, f"""
        WITH s AS ({PAGE_SCREEN_SQL}), d AS (SELECT DISTINCT ON (fetch_id) * FROM s)
        SELECT CAST(fetched_at AS DATE), COUNT(*), COUNT(DISTINCT app_id) FROM d
        WHERE status = 'ok' AND app_id IS NOT NULL GROUP BY 1""")
    got = {r.fetch_date: r for r in jobs.approx_distinct_games_daily(spark, folder).collect()}
    assert set(got) == {d for d, _, _ in exact}
    errors = []
    for day, pages_, games in exact:
        assert got[day].pages == pages_
        assert abs(got[day].games_estimate - games) <= max(2, 0.1 * games)
        errors.append(abs(got[day].games_estimate - games) / games)
    assert sum(errors) / len(errors) <= 0.05

    _, counts = duckdb_rows(folder, """SELECT app_id, COUNT(DISTINCT fetch_id) FROM store_pages
        WHERE app_id IS NOT NULL GROUP BY 1 ORDER BY 2 DESC""")
    n = sum(c for _, c in counts)
    exact_counts = dict(counts)
    ck = counts[19][1] if len(counts) >= 20 else counts[-1][1]
    top = jobs.approx_top_fetched_games(spark, folder).collect()
    assert len(top) <= 20
    for r in top:
        assert abs(r.fetches_estimate - exact_counts[r.app_id]) <= 0.001 * n
        assert exact_counts[r.app_id] >= ck - 0.002 * n
    returned = {r.app_id for r in top}
    assert all(a in returned for a, c in counts if c > ck + 0.002 * n)


def test_split_rejects_partitions_every_page(spark):
    folder = data_folder("odd")
    expected = brute_force_pages(folder)
    rows = jobs.split_rejects(spark, folder).collect()
    _, stored = duckdb_rows(folder, "SELECT COUNT(*) FROM store_pages")
    assert len(rows) == stored[0][0]
    for r in rows:
        app_id, st, fields, _ = expected[r.fetch_id]
        reason = st if st != "ok" else ("parse_error" if fields[6] else ("missing_app_id" if app_id is None else None))
        assert (r.accepted, r.reason) == (reason is None, reason)


FRAGMENTS = [
    ('<h1>Decoy</h1><h1 itemprop="name"> A &amp; B </h1>', ("A & B", None, None, None, None, None, None)),
    ('<h1 itemprop="name">Half <b>Life</b></h1>', ("HalfLife", None, None, None, None, None, None)),
    ("<h1>Decoy</h1>", ("N/A", None, None, None, None, None, None)),
    ("<h3>STORE DATA</h3><p>x</p><ul><li>7</li><li>8</li></ul>", ("N/A", "7", None, None, None, None, None)),
    ("<h3><i></i> Store data</h3><ul><li>7</li></ul>", ("N/A", "7", None, None, None, None, None)),
    ("<div><h3>Store data</h3></div><h3><i></i>Store data</h3><ul><li>7</li></ul>", ("N/A", None, None, None, None, None, None)),
    ('<div><strong>User Reviews</strong><span class="tooltip">1,200<br>34</span></div>', ("N/A", None, "1,200", "34", None, None, None)),
    ('<div><strong>User Reviews</strong><span class="tooltip">1,200</span></div>', ("N/A", None, None, None, None, None, None)),
    ("<tr><td>Owners</td><td>1.5 M ± 20 k</td></tr>", ("N/A", None, None, None, "1.5 M", "20 k", None)),
    ("<tr><td> Owners </td><td>5</td></tr>", ("N/A", None, None, None, None, None, None)),
    ('<h1 itemprop="name"></h1><script>var a="<h3>Store data</h3><ul><li>1</li></ul>";</script>', ("", None, None, None, None, None, None)),
    ("<table><tr><td><td>Owners</td></tr><tr><td>x</td></tr></table><td>9</td>", ("N/A", None, None, None, None, None, None)),
    ('<h3>store data<ul><li>5</li></ul></h3><h3>Store data</h3><ul><li>6</li></ul>', ("N/A", "6", None, None, None, None, None)),
    ('<div><span class="tooltip"><b>3</b> <b>4</b></span><strong>user reviews</strong></div>', ("N/A", None, "3", "4", None, None, None)),
    ('<div><strong>User reviews</strong><span class="tooltip">1,200|30</span></div>', ("N/A", None, "1,200", "30", None, None, None)),
    ('<div><strong>User reviews</strong><span class="tooltip"><b>|7</b>8</span></div>', ("N/A", None, "", "7", None, None, None)),
    ("<tr><td><!--Owners--></td><td>5</td></tr><tr><td><b>Owners</b></td><td>6 ± </td></tr>", ("N/A", None, None, None, "6 ±", None, None)),
    ("<tr><td>Owners</td><td><i>12,000 ±</i> 1,200</td></tr>", ("N/A", None, None, None, "12,000 ±1,200", None, None)),
    ("<tr><td>Owners</td><td>? ± 1k ± 2</td></tr>", ("N/A", None, None, None, "?", "1k ± 2", None)),
    ("<h1 itemprop=name>A<tr><td> B</td><td></td></tr></h1>", ("AB", None, None, None, None, None, None)),
    ("<h3><tr><td>store data</td></tr></h3><ul><li>4</li></ul>", ("N/A", "4", None, None, None, None, None)),
    ("<H1 class='a>b' ItemProp = name>A<br/>B</H1>", ("AB", None, None, None, None, None, None)),
    ("<h1 itemprop=name>A < B</h1><!-- <h3>store data</h3><ul><li>1</li></ul> -->", ("A < B", None, None, None, None, None, None)),
]


@pytest.mark.parametrize("html,expected", FRAGMENTS)
def test_fields_of_irregular_markup(html, expected):
    assert page_fields.read_fields(html) == expected


def test_an_unclosed_heading_costs_one_parse():
    html = '<h1 itemprop="name">Title' + "<p>text</p>" * 100_000
    assert page_fields.read_fields(html)[0] == "Title" + "text" * 100_000
