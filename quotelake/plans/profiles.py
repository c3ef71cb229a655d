"""The profile store: price profiles by trade day and arrival batch.

Each batch adds small folders of its own, and one that comes again replaces them.
The daily bars of the touched weeks are then rebuilt from the stored profiles.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import profiles as P
from quotelake.sources import landing

_STORED = ("ticker string, price double, n_readings bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, "
           "trade_date date, batch_id string")


def write_batches(ticks: DataFrame, path: str) -> list[dt.date]:
    """Store the profiles of valid ticks with their ``batch_id``; returns the trade days they touch."""
    parts = P.price_profile(ticks, "batch_id").persist()
    # Rebalancing gathers a day in one file, and splits a day too large for one task.
    try:
        (parts.hint("rebalance", "trade_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("trade_date", "batch_id").parquet(path))
        return sorted(r[0] for r in parts.select("trade_date").distinct().collect())
    finally:
        parts.unpersist()


def read_profile(spark: SparkSession, path: str, days: Collection[dt.date] | None = None) -> DataFrame:
    """The profile of all stored batches; ``days`` limits which folders are read."""
    parts = landing.read_or_empty(spark, path, _STORED)
    return P.merged(parts if days is None else parts.where(F.col("trade_date").isin(list(days))))
