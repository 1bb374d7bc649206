"""Forecast follower counts from each game's own history.

Counts follow a slow trend with noise and single misread days on top. Two
smoothed methods and the plain last count stand ready: each takes the median of
a game's last few counts, moved along the trend to the newest day, and goes on
from there. Every game uses the method that would have served it best on
its own latest days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.operators.latest import latest_snapshots

# Counts whose median is the level, per method; one count is the last count itself, without a trend.
LEVELS = (7, 3, 1)
# The trend comes from so many latest days with a count.
TREND_DAYS = 40
# Latest days on which the methods are compared, each forecast from the days before it.
TESTED_DAYS = 12
# The first method gives way only to one with less than this share of its error.
CLEARLY_BETTER = 0.7


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _last(values: Column, count: int) -> Column:
    return F.slice(values, F.greatest(F.size(values) - count, F.lit(0)) + 1, F.lit(count))


def _median(values: Column) -> Column:
    def middle(ordered: Column) -> Column:
        n = F.size(ordered)
        return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2

    return _let(F.sort_array(values), middle)


def _trend(past: Column) -> Column:
    """Daily change between the median day and count of the older half and those of the newer half."""

    def change(recent: Column) -> Column:
        half = F.floor(F.size(recent) / 2).cast("int")
        older, newer = F.slice(recent, F.lit(1), half), F.slice(recent, half + 1, F.size(recent))

        def median(part: Column, field: str) -> Column:
            return _median(F.transform(part, lambda x: x[field]))

        days = median(newer, "day") - median(older, "day")
        return F.when((F.size(recent) >= 4) & (days > 0), (median(newer, "count") - median(older, "count")) / days).otherwise(0.0)

    return _let(_last(past, TREND_DAYS), change)


def _fits(past: Column) -> Column:
    """For each method the level on the newest day of ``past`` and the daily change from there."""

    def each(trend: Column) -> Column:
        newest = F.get(past, F.size(past) - 1)

        def by(count: int) -> Column:
            if count == 1:
                return F.struct(newest["day"].alias("day"), newest["count"].alias("level"), F.lit(0.0).alias("change"))
            moved = F.transform(_last(past, count), lambda x: x["count"] + trend * (newest["day"] - x["day"]))
            return F.struct(newest["day"].alias("day"), _median(moved).alias("level"), trend.alias("change"))

        return F.array(*(by(count) for count in LEVELS))

    return _let(_trend(past), each)


def _forecast(fit: Column, day: Column) -> Column:
    return F.greatest(fit["level"] + fit["change"] * (day - fit["day"]), F.lit(0.0))


def _best_method(series: Column) -> Column:
    """Place in ``LEVELS`` of the method to use, by the mean error on the latest days of ``series``."""
    size = F.size(series)
    first = F.greatest(size - TESTED_DAYS, F.lit(4))
    tested = F.when(first < size, F.sequence(first, size - 1)).otherwise(F.array().cast("array<int>"))

    def errors(at: Column) -> Column:
        real = F.get(series, at)
        return F.transform(_fits(F.slice(series, F.lit(1), at)), lambda fit: F.abs(_forecast(fit, real["day"]) - real["count"]))

    none = F.array(*(F.lit(0.0) for _ in LEVELS))

    def choose(total: Column) -> Column:
        best = F.array_min(total)
        other = F.array_position(total, best).cast("int") - 1
        return F.when(best < CLEARLY_BETTER * F.get(total, F.lit(0)), other).otherwise(0)

    total = F.aggregate(F.transform(tested, errors), none, lambda total, found: F.zip_with(total, found, lambda a, b: a + b))
    return _let(total, choose)


def follower_forecast(metrics: DataFrame, as_of: dt.date | str, horizon: int = 7) -> DataFrame:
    """Each game's follower count on the ``horizon`` days after ``as_of``, from its snapshots up to that day.

    A game's history has one element per day at most, so it fits one row; only
    the latest days that the methods look at are kept in it.
    """
    as_of = F.lit(str(as_of)).cast("date")
    known = latest_snapshots(metrics).filter(
        F.col("app_id").isNotNull() & F.col("current_followers").isNotNull() & (F.col("scrape_date") <= as_of)
    )
    point = F.struct(F.unix_date("scrape_date").cast("double").alias("day"), F.col("current_followers").cast("double").alias("count"))
    newest = F.max_by(F.struct("scrape_date", "current_followers"), "scrape_date")
    games = known.groupBy("app_id").agg(F.sort_array(F.collect_list(point)).alias("_all"), newest.alias("_newest"))
    games = games.select("app_id", "_newest", _last(F.col("_all"), TREND_DAYS + TESTED_DAYS).alias("_series"))
    days = F.sequence(F.date_add(as_of, 1), F.date_add(as_of, horizon))

    fit = _let(_best_method(F.col("_series")), lambda method: F.get(_fits(F.col("_series")), method))
    rows = games.select("app_id", "_newest", fit.alias("_fit")).select("*", F.explode(days).alias("_day"))
    return rows.select(
        "app_id",
        F.col("_day").alias("forecast_date"),
        F.col("_newest.scrape_date").alias("last_date"),
        F.col("_newest.current_followers").alias("last_followers"),
        _forecast(F.col("_fit"), F.unix_date("_day")).alias("predicted_followers"),
    )
