"""Time expressions that never depend on the session time zone.

Ticks carry naive local exchange time (``timestamp_ntz``); every derivation
here works on that wall-clock value directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A reading time written YYYY-MM-DD HH:MM:SS, with a space or a T between.
TICK_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"


def parse_tick_time(text: Column) -> Column:
    """Text -> timestamp_ntz, or null unless it is a valid local time in the
    exact form above (so '', 'n/d', day-first text and 2026-02-30 are null).

    The strict pattern admits only the two layouts; Spark's native string
    cast (which reads both separators and rejects impossible dates and
    times) then converts without a per-row formatter.
    """
    return F.when(text.rlike(TICK_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def round_to_minute(ts: Column) -> Column:
    """Round to the nearest minute; exactly half a minute goes to the even
    minute (banker's rounding), so 10:00:30 -> 10:00 and 10:01:30 -> 10:02."""
    seconds = F.extract(F.lit("SECOND"), ts)  # decimal seconds with micros
    micros = (seconds * 1_000_000).cast("bigint")
    floor_minute = F.timestamp_add("MICROSECOND", -micros, ts)
    odd_minute = (F.minute(floor_minute) % 2) == 1
    up = (micros > 30_000_000) | ((micros == 30_000_000) & odd_minute)
    return F.timestamp_add("MINUTE", F.when(up, 1).otherwise(0), floor_minute)


def weekday_name(day: Column) -> Column:
    """Full English weekday name of a date."""
    return F.date_format(day, "EEEE")


def week_monday(day: Column) -> Column:
    """Monday of the Monday-to-Sunday week holding ``day``."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def iso_week(day: Column) -> Column:
    """ISO-8601 week number."""
    return F.weekofyear(day)
