"""Gaps in the collection of quotes: sweeps that never came, and prices to fill them with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.files import collector, sweep_end
from quotelake.session import checkpointed

# Sweeps are scheduled for each clock hour between these, from Monday to Friday.
FIRST_HOUR, LAST_HOUR = 8, 20
_HOURS = LAST_HOUR - FIRST_HOUR
_A_MONDAY = "1970-01-05"


def _days(day: Column) -> Column:
    return F.datediff(day, F.lit(_A_MONDAY).cast("date"))


def _slot(day: Column, past: int = 0) -> Column:
    """Number of the first scheduled hour of a day, or of ``past`` days later; on a weekend that of Monday."""
    days = _days(day)
    return (F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)) + past, F.lit(5))) * _HOURS


def _start(slot: Column) -> Column:
    """The time at which a scheduled hour begins."""
    day = F.floor(slot / _HOURS)
    date = F.date_add(F.lit(_A_MONDAY).cast("date"), (F.floor(day / 5) * 7 + F.pmod(day, F.lit(5))).cast("int"))
    return F.timestamp_add("HOUR", (F.pmod(slot, F.lit(_HOURS)) + FIRST_HOUR).cast("int"), date.cast("timestamp_ntz"))


def outages(raw: DataFrame) -> DataFrame:
    """Unbroken stretches of scheduled hours in which a collector delivered no snapshot file.

    Scheduled hours are numbered through, so that nights and weekends break nothing and a gap
    in the numbers that a collector delivered is an outage.
    """
    path = F.col("source_file")
    # Kept before they are parsed, as Spark would otherwise parse the name in every row of a file.
    names = checkpointed(raw.select("source_file").distinct())
    sweeps = names.select(collector(path).alias("collector"), sweep_end(path).alias("ended")).where(
        "collector IS NOT NULL AND ended IS NOT NULL")
    day, hour = F.to_date("ended"), F.hour("ended")
    scheduled = (F.pmod(_days(day), F.lit(7)) < 5) & hour.between(FIRST_HOUR, LAST_HOUR - 1)
    slots = checkpointed(sweeps.groupBy("collector", F.when(scheduled, _slot(day) + hour - FIRST_HOUR).alias("slot")).agg(
        F.min(day).alias("first"), F.max(day).alias("last")))
    span = slots.agg(_slot(F.min("first")).alias("begin"), _slot(F.max("last"), 1).alias("end"))
    # One row, so the join has a bound. Every collector is as good as present just outside the span.
    edges = slots.select("collector").distinct().join(F.broadcast(span)).select("collector", F.explode(F.array(F.col("begin") - 1, "end")).alias("slot"))
    after = F.lead("slot").over(Window.partitionBy("collector").orderBy("slot"))
    gaps = slots.where("slot IS NOT NULL").select("collector", "slot").unionByName(edges).withColumn("missed", after - F.col("slot") - 1)
    return gaps.where("missed > 0").select(
        "collector", _start(F.col("slot") + 1).alias("outage_start"),
        F.timestamp_add("HOUR", F.lit(1), _start(F.col("slot") + F.col("missed"))).alias("outage_end"),
        F.col("missed").cast("long").alias("n_missed"))


def hourly_panel(ticks: DataFrame) -> DataFrame:
    """The last known price of every ticker in every hour in which any ticker was priced.

    Hours are numbered, and each ticker's hourly price is repeated up to its next one. Windows
    run over hours, never over ticks.
    """
    # Cut as text, an hour does not depend on the session time zone.
    hour = F.concat(F.substring(F.col("ts").cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")
    latest = ticks.where("price IS NOT NULL").groupBy("ticker", hour.alias("hour")).agg(
        F.max(F.struct("ts", "price")).alias("last"))
    hours = latest.select("hour").distinct().select(
        "hour", F.row_number().over(Window.orderBy("hour")).alias("number"), F.count("*").over(Window.partitionBy()).alias("hours"))
    until = F.coalesce(F.lead("number").over(Window.partitionBy("ticker").orderBy("number")) - 1, F.col("hours"))
    filled = latest.join(hours, "hour").withColumn("until", until.cast("int")).select(
        "ticker", "last", F.explode(F.sequence("number", "until")).alias("number"))
    return filled.join(hours.select("number", F.col("hour").alias("hour_start")), "number").select(
        "ticker", "hour_start", "last.price", F.col("last.ts").alias("price_ts"), (F.col("last.ts") < F.col("hour_start")).alias("is_carried"))
