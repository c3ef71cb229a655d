"""Validation of raw snapshot rows into typed ticks, and the rejects.

A raw row becomes a tick when its ``date`` text is a valid local time written
``YYYY-MM-DD HH:MM:SS`` (space or T) and its ``codigo`` is present. Null or
zero prices are kept: they are readings, and they count as such. Every other
row goes to the quarantine table with a reason, so valid ticks plus rejects
are exactly the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.timeparts import parse_tick_time

RAW_COLUMNS = ["source_file", "row_index", "date", "codigo", "price", "loaded_at"]
TICK_COLUMNS = ["source_file", "row_index", "ticker", "ts", "trade_date", "price", "loaded_at"]


def classify(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``ts`` and ``reject_reason`` (null for a valid tick)."""
    ts = parse_tick_time(F.col("date"))
    return (raw.withColumn("ts", ts)
            .withColumn("reject_reason",
                        F.when(F.col("ts").isNull(), F.lit("bad_time"))
                        .when(F.col("codigo").isNull(), F.lit("null_ticker"))))


def valid_ticks(raw: DataFrame) -> DataFrame:
    """Typed ticks: source_file, row_index, ticker, ts, trade_date, price, loaded_at."""
    # A filter on a column moves below it and would parse each text twice; it does not move below an exploded list.
    ts = F.explode(F.array(parse_tick_time(F.col("date"))))
    return (raw.where(F.col("codigo").isNotNull())
            .withColumn("ts", ts)
            .where(F.col("ts").isNotNull())
            .select("source_file", "row_index", F.col("codigo").alias("ticker"), "ts",
                    F.to_date("ts").alias("trade_date"), "price", "loaded_at"))


def tick_rejects(raw: DataFrame) -> DataFrame:
    """Rows that cannot become ticks, as given, with ``reason``."""
    return (classify(raw).where(F.col("reject_reason").isNotNull())
            .select(*RAW_COLUMNS, F.col("reject_reason").alias("reason")))
