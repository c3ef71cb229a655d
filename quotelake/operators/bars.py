"""Daily, hourly and weekly bars from typed ticks.

Every bar comes from one grouped aggregate: open and close are
``min_by``/``max_by`` over ``(ts, price)``, so a tie at the same time goes
to the lowest price for the open (a null sorts lowest) and to the highest
for the close, without the self-joins of a row_number formulation. The
aggregate combines on the map side, so what is shuffled is one partial row
per group per task (measured: a ticker holding a third of all ticks gives
no straggler). A struct ordering key makes the map side sort its rows
rather than hash them; the alternative of pre-aggregating per reading time
shuffles close to every row when reading times are distinct. The exact median
(``percentile``) keeps a value -> count map per group, bounded by the number
of distinct prices of a ticker-day rather than by its row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.timeparts import iso_week, week_monday, weekday_name
from quotelake.schemas import DAILY_BAR_COLUMNS

WEEK_MODES = ("ordinal", "calendar")


def change_pct(new: Column, base: Column) -> Column:
    """(new - base) * 100 / base in that order, rounded half-up to 2 places;
    null when either is null or the base is 0."""
    return F.when(base != 0, F.round((new - base) * 100 / base, 2))


def _open(order_key: Column | None = None) -> Column:
    return F.min_by("price", F.struct(order_key if order_key is not None else F.col("ts"),
                                      F.col("price")))


def _close(order_key: Column | None = None) -> Column:
    return F.max_by("price", F.struct(order_key if order_key is not None else F.col("ts"),
                                      F.col("price")))


def open_close(ticks: DataFrame, keys: list[str]) -> DataFrame:
    """Open and close per group of ``keys``."""
    return ticks.groupBy(*keys).agg(_open().alias("open_price"), _close().alias("close_price"))


def daily_moves(ticks: DataFrame) -> DataFrame:
    """ticker, trade_date, open_price, close_price, change_pct."""
    return (open_close(ticks, ["ticker", "trade_date"])
            .select("ticker", "trade_date", "open_price", "close_price",
                    change_pct(F.col("close_price"), F.col("open_price")).alias("change_pct")))


def reading_stats(ticks: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per ticker and trade_date (and ``extra_keys``) with the day's
    reading count, price statistics over non-null prices, open and close."""
    return (ticks.groupBy("ticker", "trade_date", *extra_keys)
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.min("price").alias("price_min"),
                 F.max("price").alias("price_max"),
                 F.avg("price").alias("price_mean"),
                 F.percentile("price", F.lit(0.5)).alias("price_median"),
                 F.stddev_samp("price").alias("price_std"),
                 _open().alias("open_price"),
                 _close().alias("close_price")))


def with_ordinal_weeks(bars: DataFrame, batch_keys: tuple[str, ...] = ()) -> DataFrame:
    """week_no = 1 + the ticker's earlier days on the same weekday within the
    batch; week_min/week_max over the ticker's days sharing that week_no.

    The windows run over bars (a ticker's days), never over raw ticks.
    """
    by_weekday = Window.partitionBy("ticker", *batch_keys, "weekday").orderBy("trade_date")
    by_week = Window.partitionBy("ticker", *batch_keys, "week_no")
    return (bars.withColumn("week_no", F.row_number().over(by_weekday).cast("int"))
            .withColumn("week_min", F.min("price_min").over(by_week))
            .withColumn("week_max", F.max("price_max").over(by_week)))


def with_calendar_weeks(bars: DataFrame, batch_keys: tuple[str, ...] = ()) -> DataFrame:
    """week_no = ISO week number; weekly extremes over the ticker's days in the
    same Monday-to-Sunday week."""
    by_week = Window.partitionBy("ticker", *batch_keys, "_week_start")
    return (bars.withColumn("_week_start", week_monday(F.col("trade_date")))
            .withColumn("week_no", iso_week(F.col("trade_date")).cast("int"))
            .withColumn("week_min", F.min("price_min").over(by_week))
            .withColumn("week_max", F.max("price_max").over(by_week))
            .drop("_week_start"))


def daily_bars(ticks: DataFrame, week_mode: str = "ordinal",
               batch_keys: tuple[str, ...] = ()) -> DataFrame:
    """The fifteen-column daily bar fact for a batch of ticks.

    ``week_mode='ordinal'`` numbers each weekday's occurrences within the
    batch (the historical definition of a "week"); ``'calendar'`` uses
    Monday-to-Sunday weeks. ``batch_keys`` lets several independent batches
    be computed in one pass (their weeks never mix).
    """
    return bars_from_stats(reading_stats(ticks, batch_keys), week_mode, batch_keys)


def bars_from_stats(stats: DataFrame, week_mode: str, batch_keys: tuple[str, ...] = ()) -> DataFrame:
    """The daily bar fact from the statistics of each ticker-day."""
    if week_mode not in WEEK_MODES:
        raise ValueError(f"week_mode must be one of {WEEK_MODES}")
    weeks = with_ordinal_weeks if week_mode == "ordinal" else with_calendar_weeks
    days = (stats.withColumn("weekday", weekday_name(F.col("trade_date")))
            .withColumn("change_pct", change_pct(F.col("close_price"), F.col("open_price"))))
    return weeks(days, batch_keys).select(*DAILY_BAR_COLUMNS, *batch_keys)


def hourly_bars(ticks: DataFrame) -> DataFrame:
    """Open, close, low, high and readings per ticker, trade_date and hour."""
    return (ticks.withColumn("hour", F.hour("ts").cast("int"))
            .groupBy("ticker", "trade_date", "hour")
            .agg(_open().alias("open_price"), _close().alias("close_price"),
                 F.min("price").alias("price_min"), F.max("price").alias("price_max"),
                 F.count(F.lit(1)).alias("n_readings")))


def weekly_bars(ticks: DataFrame) -> DataFrame:
    """Open, close, low, high per ticker and Monday-based calendar week."""
    return (ticks.withColumn("week_start", week_monday(F.col("trade_date")))
            .groupBy("ticker", "week_start")
            .agg(F.min("trade_date").alias("first_day"), F.max("trade_date").alias("last_day"),
                 _open().alias("open_price"), _close().alias("close_price"),
                 F.min("price").alias("low"), F.max("price").alias("high"),
                 F.count(F.lit(1)).alias("n_readings")))
