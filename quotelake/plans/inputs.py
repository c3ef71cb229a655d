"""Typed inputs shared by the jobs, derived from the landing tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import bars as B
from quotelake.operators import dimension as D
from quotelake.operators.ticks import valid_ticks
from quotelake.sources import landing


def day_text_filter(days: list[dt.date]) -> Column:
    """Prefix filter on the raw ``date`` text for the given days.

    Valid reading times start with their day, so this keeps every valid tick
    of those days; unlike the derived trade_date it is a plain string-prefix
    predicate that the Parquet reader can use for row-group skipping.
    """
    cond = F.lit(False)
    for day in days:
        cond = cond | F.col("date").startswith(day.isoformat())
    return cond


def ticks(spark: SparkSession, data_dir: str, days: list[dt.date] | None = None) -> DataFrame:
    """Valid typed ticks, optionally restricted to some trade days."""
    raw = landing.quote_ticks(spark, data_dir)
    if days is not None:
        raw = raw.where(day_text_filter(days))
    t = valid_ticks(raw)
    if days is not None:
        t = t.where(F.col("trade_date").isin(days))
    return t


def moves(spark: SparkSession, data_dir: str, days: list[dt.date] | None = None) -> DataFrame:
    """daily_moves over all valid ticks (or the given days)."""
    return B.daily_moves(ticks(spark, data_dir, days))


def fact(spark: SparkSession, data_dir: str, days: list[dt.date] | None = None) -> DataFrame:
    """The maintained daily bar fact: every ticker-day of all valid ticks with
    calendar-week columns (what the recompute refresh keeps on disk).

    With ``days``, only the calendar weeks holding those days are computed
    and the result is restricted to the days themselves.
    """
    if days is None:
        return B.daily_bars(ticks(spark, data_dir), "calendar")
    week_days = sorted({d - dt.timedelta(days=d.weekday()) + dt.timedelta(days=i)
                        for d in days for i in range(7)})
    bars = B.daily_bars(ticks(spark, data_dir, week_days), "calendar")
    return bars.where(F.col("trade_date").isin(days))


def constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed constituent lines of every composition file."""
    return D.constituents(landing.portfolio_files(spark, data_dir))


def taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned issuer hierarchy of the classification sheet."""
    return D.taxonomy(landing.sector_rows(spark, data_dir))


def latest_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constituent lines of the newest composition file."""
    return D.latest_constituents(constituents(spark, data_dir))


def instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The instrument dimension: latest constituents with their classification."""
    return D.instruments(latest_constituents(spark, data_dir), taxonomy(spark, data_dir))
