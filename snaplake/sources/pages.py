"""Stored page fetches and the screen that labels them before extraction."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that marks a bot-challenge page instead of the statistics page.
DEFAULT_CHALLENGE_MARKERS = ("cloudflare", "checking your browser")

SCREEN_STATUSES = ("http_error", "empty", "challenge", "ok")


def screen_status(markers: Sequence[str] = DEFAULT_CHALLENGE_MARKERS) -> Column:
    """First label that applies: http_error, empty, challenge, else ok.

    A status other than 200, NULL included, is an HTTP error. NULL or ``""``
    is empty; blank text is not. A page is a challenge when its lower-cased
    body contains any marker, script addresses included.
    """
    html = F.col("html")
    status = F.col("http_status")
    if markers:
        lowered = F.lower(html)
        challenge = reduce(lambda a, b: a | b, [lowered.contains(m.lower()) for m in markers])
    else:
        challenge = F.lit(False)
    return (
        F.when(status.isNull() | (status != 200), "http_error")
        .when(html.isNull() | (html == ""), "empty")
        .when(challenge, "challenge")
        .otherwise("ok")
    )


def page_screen(pages: DataFrame, markers: Sequence[str] = DEFAULT_CHALLENGE_MARKERS) -> DataFrame:
    """One row per stored page with its screen status; bodies are dropped."""
    return pages.select("fetch_id", "app_id", "http_status", "fetched_at", screen_status(markers).alias("status"))


# DuckDB statement stating the screen, over a view named store_pages.
PAGE_SCREEN_SQL = """
SELECT fetch_id, app_id, http_status, fetched_at,
       CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http_error'
            WHEN html IS NULL OR html = '' THEN 'empty'
            WHEN contains(lower(html), 'cloudflare') OR contains(lower(html), 'checking your browser') THEN 'challenge'
            ELSE 'ok' END AS status
FROM store_pages
"""
