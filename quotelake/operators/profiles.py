"""Price profiles: how often each ticker was read at each price on each day.

Profiles of parts of the ticks merge into that of all, and every daily statistic
follows from them. A ticker-day has as many rows as distinct prices, however many
readings it has, so late ticks can be added without reading the earlier ones again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYS = ["ticker", "trade_date", "price"]


def price_profile(ticks: DataFrame, *batch_keys: str) -> DataFrame:
    """Readings per ticker, day and price (null is a price of its own), with the
    first and last time of one."""
    return ticks.groupBy(*KEYS, *batch_keys).agg(
        F.count(F.lit(1)).alias("n_readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def merged(parts: DataFrame) -> DataFrame:
    """One profile from those of separate ticks."""
    # Rows of a ticker-day stay together, so that its statistics need no further exchange.
    return parts.repartition("ticker", "trade_date").groupBy(*KEYS).agg(
        F.sum("n_readings").alias("n_readings"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def profile_stats(profile: DataFrame) -> DataFrame:
    """What ``operators.bars.reading_stats`` gives for the ticks behind ``profile``."""
    day = Window.partitionBy("ticker", "trade_date")
    readings = F.when(F.col("price").isNotNull(), F.col("n_readings"))
    # Readings up to each price give the median without a list of prices. They come first, so that rows are sorted once.
    # Squares are taken of the distance to the mean, as large sums of squares would lose digits.
    rows = (profile.withColumn("_upto", F.sum(readings).over(day.orderBy("price")))
            .withColumn("_count", F.sum(readings).over(day))
            .withColumn("_mean", F.sum(F.col("price") * readings).over(day) / F.col("_count"))
            .withColumn("_square", readings * F.pow(F.col("price") - F.col("_mean"), 2)))

    def reading_at(number: Column) -> Column:
        return F.min(F.when(F.col("_upto") > number, F.col("price")))
    return rows.groupBy("ticker", "trade_date").agg(
        F.sum("n_readings").alias("n_readings"), F.min("price").alias("price_min"), F.max("price").alias("price_max"),
        F.max("_mean").alias("price_mean"), (reading_at(F.floor((F.col("_count") - 1) / 2)) * 0.5 + reading_at(F.floor(F.col("_count") / 2)) * 0.5).alias("price_median"),
        F.when(F.sum(readings) > 1, F.sqrt(F.sum("_square") / (F.sum(readings) - 1))).alias("price_std"),
        F.min_by("price", F.struct("first_ts", "price")).alias("open_price"),
        F.max_by("price", F.struct("last_ts", "price")).alias("close_price"))
