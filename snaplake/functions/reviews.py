"""Review totals and shares, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_reviews(positive: str = "positive_reviews", negative: str = "negative_reviews") -> Column:
    """Positive plus negative reviews; NULL when either is NULL (or on overflow)."""
    return F.try_add(F.col(positive), F.col(negative))


def share_percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` in double arithmetic, in that order, rounded half up to 2 places.

    Spark's ``round`` rounds the double's shortest decimal form, so 1.005
    becomes 1.01. NULL unless ``whole`` is above zero.
    """
    return F.when(whole > 0, F.round(part / whole * 100, 2))


def positive_review_percentage(
    positive: str = "positive_reviews", negative: str = "negative_reviews"
) -> Column:
    return share_percent(F.col(positive), total_reviews(positive, negative))
