"""Data-quality reports over raw snapshot rows and typed ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.files import file_day
from quotelake.functions.timeparts import parse_tick_time
from quotelake.operators.joins import join_bounded


def _copies_where(flag: str):
    return F.sum(F.when(F.col(flag), F.col("copies")).otherwise(0))


def tick_quality(raw: DataFrame) -> DataFrame:
    """Per file day: rows, bad times, missing tickers and prices, zero prices
    and repeated rows (rows minus distinct rows).

    Rows sharing (source_file, row_index) are copies of one file line, so
    distinct rows are counted on that key: the only exchange carries the key
    and four flags, combined on the map side, never whole raw rows.
    """
    flags = raw.select(
        "source_file", "row_index",
        parse_tick_time(F.col("date")).isNull().alias("bad_time"),
        F.col("codigo").isNull().alias("null_ticker"),
        F.col("price").isNull().alias("null_price"),
        F.coalesce(F.col("price") == 0, F.lit(False)).alias("zero_price"))
    lines = flags.groupBy("source_file", "row_index").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.max(c).alias(c) for c in ("bad_time", "null_ticker", "null_price", "zero_price")])
    return (lines.withColumn("file_day", file_day(F.col("source_file")))
            .groupBy("file_day").agg(
                F.sum("copies").alias("n_rows"),
                _copies_where("bad_time").alias("n_bad_time"),
                _copies_where("null_ticker").alias("n_null_ticker"),
                _copies_where("null_price").alias("n_null_price"),
                _copies_where("zero_price").alias("n_zero_price"),
                F.sum(F.col("copies") - 1).alias("n_repeated")))


def duplicate_readings(ticks: DataFrame) -> DataFrame:
    """Ticker and minute with more than one valid tick, and the price spread."""
    return (ticks.groupBy("ticker", "ts")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("price").alias("n_distinct_prices"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"))
            .where(F.col("n_rows") > 1))


def late_arrivals(ticks: DataFrame) -> DataFrame:
    """Per trade day: ticks, ticks landing two or more days after the day
    started, and the largest landing delay in hours."""
    cutoff = F.date_add("trade_date", 2).cast("timestamp_ntz")
    delay_hours = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("loaded_at")) / 3.6e9
    return ticks.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.count_if(F.col("loaded_at") >= cutoff).alias("n_late"),
        F.max(delay_hours).alias("max_delay_hours"))


def stale_quotes(ticks: DataFrame, min_prices: int = 3) -> DataFrame:
    """Ticker-days whose non-null prices (at least ``min_prices``) are all equal."""
    return (ticks.where(F.col("price").isNotNull())
            .groupBy("ticker", "trade_date")
            .agg(F.count(F.lit(1)).alias("n_prices"), F.min("price").alias("price"),
                 F.max("price").alias("_max"))
            .where((F.col("n_prices") >= min_prices) & (F.col("price") == F.col("_max")))
            .drop("_max"))


def first_last_seen(ticks: DataFrame) -> DataFrame:
    """Activity span of every ticker."""
    return ticks.groupBy("ticker").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_ticks"), F.count_distinct("trade_date").alias("n_days"))


def anomaly_flags(ticks: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Readings far from their ticker-day median by a robust z-score.

    Median and MAD are exact, computed from a price -> count histogram per
    ticker-day (``percentile`` with frequencies), which is as small as the
    number of distinct prices however many ticks a hot ticker has. Only the
    (ticker, day, price) values found anomalous are joined back to the ticks
    to emit every reading that carries them.
    """
    priced = ticks.where(F.col("price").isNotNull())
    keys = ["ticker", "trade_date"]
    hist = priced.groupBy(*keys, "price").agg(F.count(F.lit(1)).alias("n"))
    med = hist.groupBy(*keys).agg(F.percentile("price", F.lit(0.5), F.col("n")).alias("day_median"))
    dev = hist.join(med, keys)
    mad = (dev.groupBy(*keys)
           .agg(F.percentile(F.abs(F.col("price") - F.col("day_median")), F.lit(0.5), F.col("n"))
                .alias("mad"))
           .where(F.col("mad") > 0))
    z = (F.col("price") - F.col("day_median")) / (F.lit(1.4826) * F.col("mad"))
    outliers = (dev.join(mad, keys).withColumn("robust_z", z)
                .where(F.abs("robust_z") > threshold)
                .select(*keys, "price", "day_median", "robust_z"))
    return (join_bounded(priced, outliers, [*keys, "price"])
            .select("source_file", "row_index", "ticker", "ts", "price", "day_median",
                    "robust_z"))


def asof_prices(ticks: DataFrame, hour: int = 12, minute: int = 0) -> DataFrame:
    """Last priced reading at or before a fixed time of each trade day; a tie
    at the same time goes to the highest price. Earlier days are never used,
    so this is a grouped ``max_by`` rather than a range join."""
    cutoff = F.timestamp_add("MINUTE", F.lit(hour * 60 + minute),
                             F.col("trade_date").cast("timestamp_ntz"))
    return (ticks.where(F.col("price").isNotNull() & (F.col("ts") <= cutoff))
            .groupBy("ticker", "trade_date")
            .agg(F.max_by(F.struct("ts", "price"), F.struct("ts", "price")).alias("_last"))
            .select("ticker", "trade_date", F.col("_last.ts").alias("ts"),
                    F.col("_last.price").alias("price")))


def coverage_gaps(cons: DataFrame, ticks: DataFrame) -> DataFrame:
    """Constituents of each composition file with no tick on that file's day."""
    listed = cons.select("as_of_date", "ticker").distinct()
    seen = ticks.select(F.col("trade_date").alias("as_of_date"), "ticker").distinct()
    return listed.join(seen, ["as_of_date", "ticker"], "left_anti")
