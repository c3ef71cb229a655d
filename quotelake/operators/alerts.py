"""First large move of each ticker-day, from a summary that can be merged.

Late ticks can change a day's open, and with it which tick raises the alert. Still,
only a tick priced above or below everything before it can ever be the first one far
enough from the open. Those ticks are few, so they are all that has to be kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.bars import change_pct

TICK_KEYS = ["ticker", "trade_date", "ts"]


def record_ticks(ticks: DataFrame) -> DataFrame:
    """Distinct readings (ticker, trade_date, ts, price) of each day's first moment, and
    those above or below all prices of earlier moments.

    The records of several parts together give the records of all their ticks, and
    repeated rows change nothing.
    """
    # Repeated readings stand side by side in this order, which also serves the running extremes below.
    in_order = Window.partitionBy("ticker", "trade_date").orderBy("ts", "price")
    price = F.col("price")
    repeated = (F.lag("ts").over(in_order) == F.col("ts")) & F.lag("price").over(in_order).eqNullSafe(price)
    readings = ticks.select(*TICK_KEYS, "price", F.coalesce(repeated, F.lit(False)).alias("repeated")).where("NOT repeated")
    earlier = ("OVER (PARTITION BY ticker, trade_date ORDER BY ts"
               " RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)")
    seen = readings.selectExpr(*TICK_KEYS, "price", f"count(*) {earlier} AS readings_before",
                               f"min(price) {earlier} AS low_before", f"max(price) {earlier} AS high_before")
    new_extreme = (price < F.col("low_before")) | (price > F.col("high_before"))
    first_price = F.col("low_before").isNull() & price.isNotNull()
    # A price of -0.0 is the same reading as 0.0.
    return seen.where((F.col("readings_before") == 0) | first_price | new_extreme).select(
        *TICK_KEYS, F.when(price == 0, 0.0).otherwise(price).alias("price"))


def move_alerts(records: DataFrame, limit_pct: float = 5.0) -> DataFrame:
    """One row per ticker-day of ``records``: the earliest tick ``limit_pct`` or more away
    from the open (the highest-priced of several), or nulls if there is none."""
    day = Window.partitionBy("ticker", "trade_date")
    moves = records.withColumn("open_price", F.min_by("price", F.struct("ts", "price")).over(day))
    moves = moves.withColumn("move_pct", change_pct(F.col("price"), F.col("open_price")))
    alert = F.struct("ts", (-F.col("price")).alias("order"), "price", "move_pct")
    first = moves.groupBy("ticker", "trade_date", "open_price").agg(
        F.min(F.when(F.abs("move_pct") >= limit_pct, alert)).alias("alert"))
    return first.select("ticker", "trade_date", F.col("alert.ts").alias("alert_ts"), "open_price", "alert.price",
                        "alert.move_pct")
