"""Per-ticker daily series analytics over ``daily_moves``/``daily_bars`` rows.

These work on one row per ticker and trade day, whose count is bounded by
instruments x days and does not grow with tick volume. Windows partition by
ticker and order by trade_date; "previous" always means the previous day
with data for that ticker, never the previous calendar day.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, StringType, StructField,
                               StructType)

from quotelake.functions.timeparts import weekday_name
from quotelake.operators.bars import change_pct
from quotelake.session import checkpointed

def _by_day() -> Window:
    return Window.partitionBy("ticker").orderBy("trade_date")


def _whole() -> Window:
    return Window.partitionBy("ticker")


def _trailing(rows: int) -> Window:
    return _by_day().rowsBetween(-(rows - 1), Window.currentRow)


def with_previous_close(moves: DataFrame) -> DataFrame:
    return (moves.withColumn("prev_date", F.lag("trade_date").over(_by_day()))
            .withColumn("prev_close", F.lag("close_price").over(_by_day())))


def close_to_close(moves: DataFrame) -> DataFrame:
    """Return from the previous day-with-data's close to this day's close."""
    return (with_previous_close(moves).where(F.col("prev_date").isNotNull())
            .select("ticker", "trade_date", "prev_date", "prev_close", "close_price",
                    change_pct(F.col("close_price"), F.col("prev_close")).alias("return_pct")))


def opening_gaps(moves: DataFrame, min_abs_gap_pct: float = 2.0) -> DataFrame:
    """Days opening at least ``min_abs_gap_pct`` percent from the previous close."""
    gaps = (with_previous_close(moves).where(F.col("prev_date").isNotNull())
            .withColumn("gap_pct", change_pct(F.col("open_price"), F.col("prev_close"))))
    return (gaps.where(F.abs("gap_pct") >= min_abs_gap_pct)
            .select("ticker", "trade_date", "prev_close", "open_price", "gap_pct"))


def weekday_profile(moves: DataFrame) -> DataFrame:
    """Average daily change of each ticker by weekday."""
    return (moves.withColumn("weekday", weekday_name(F.col("trade_date")))
            .groupBy("ticker", "weekday")
            .agg(F.count(F.lit(1)).alias("n_days"), F.count("change_pct").alias("n_priced"),
                 F.avg("change_pct").alias("avg_change_pct")))


def moving_averages(moves: DataFrame, short: int = 5, long: int = 20) -> DataFrame:
    """Simple moving averages of the close over the last ``short``/``long``
    rows; null until the ticker has that many rows."""
    def sma(n: int):
        w = _trailing(n)
        return F.when(F.count(F.lit(1)).over(w) == n, F.avg("close_price").over(w))
    return moves.select("ticker", "trade_date", "close_price",
                        sma(short).alias(f"sma_{short}"), sma(long).alias(f"sma_{long}"))


def breakouts(bars: DataFrame, rows: int = 20) -> DataFrame:
    """Days that close above every price of the ticker's previous ``rows`` days with data."""
    before = _by_day().rowsBetween(-rows, -1)
    high = F.when(F.count(F.lit(1)).over(before) == rows, F.max("price_max").over(before))
    return (bars.select("ticker", "trade_date", "close_price", high.alias("previous_high"))
            .where("close_price > previous_high"))


def log_returns(moves: DataFrame) -> DataFrame:
    """r = ln(close / previous close), null unless both closes are positive."""
    prev = F.lag("close_price").over(_by_day())
    r = F.when((F.col("close_price") > 0) & (prev > 0), F.log(F.col("close_price") / prev))
    return moves.select("ticker", "trade_date", "close_price", r.alias("r"))


def rolling_volatility(moves: DataFrame, rows: int = 20) -> DataFrame:
    """Sample standard deviation of the last ``rows`` log returns, where all of
    them exist."""
    w = _trailing(rows)
    vol = F.when(F.count("r").over(w) == rows, F.stddev_samp("r").over(w))
    return (log_returns(moves).select("ticker", "trade_date", vol.alias(f"vol_{rows}"))
            .where(F.col(f"vol_{rows}").isNotNull()))


EMA_SCHEMA = StructType([StructField("ticker", StringType()), StructField("trade_date", DateType()),
                         StructField("close_price", DoubleType()), StructField("ema_10", DoubleType())])


def _ema_of_ticker(alpha: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date")
        return pdf.assign(ema_10=pdf["close_price"].astype(float).ewm(alpha=alpha, adjust=False, ignore_na=True).mean())
    return run


def ema_close(moves: DataFrame, span: int = 10) -> DataFrame:
    """Exponential moving average of the close by its recurrence,
    alpha = 2 / (span + 1); a null close keeps the previous value.

    A recurrence is sequential, so each ticker's daily rows (one per day, a
    bounded group) are folded in one grouped pandas call.
    """
    alpha = 2.0 / (span + 1)
    return (moves.select("ticker", "trade_date", "close_price")
            .groupBy("ticker").applyInPandas(_ema_of_ticker(alpha), EMA_SCHEMA))


def max_drawdown(moves: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of the close per ticker, with the earliest
    trough day and the earliest day that set the peak in effect there."""
    pos = moves.where(F.col("close_price") > 0)
    running_peak = F.max("close_price").over(
        _by_day().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    dd = (pos.withColumn("peak", running_peak)
          .withColumn("dd", (F.col("peak") - F.col("close_price")) / F.col("peak"))
          .withColumn("max_drawdown", F.max("dd").over(_whole()))
          .withColumn("trough_date", F.min(F.when(F.col("dd") == F.col("max_drawdown"),
                                                  F.col("trade_date"))).over(_whole()))
          .withColumn("trough_peak", F.max(F.when(F.col("trade_date") == F.col("trough_date"),
                                                  F.col("peak"))).over(_whole())))
    at_peak = (F.col("trade_date") <= F.col("trough_date")) & (F.col("close_price")
                                                                 == F.col("trough_peak"))
    return dd.groupBy("ticker").agg(
        F.first("max_drawdown").alias("max_drawdown"),
        F.min(F.when(at_peak, F.col("trade_date"))).alias("peak_date"),
        F.first("trough_date").alias("trough_date"))


TREND_ORIGIN = dt.date(2026, 1, 5)


def trend_fit(moves: DataFrame, origin: dt.date = TREND_ORIGIN) -> DataFrame:
    """Least-squares line of the close against days since ``origin``."""
    pts = (moves.where(F.col("close_price").isNotNull())
           .select("ticker", F.date_diff("trade_date", F.lit(origin)).cast("double").alias("x"),
                   F.col("close_price").alias("y")))
    fit = pts.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_points"), F.count_distinct("x").alias("_nx"),
        F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("_r2"), F.min("y").alias("_ymin"), F.max("y").alias("_ymax"))
    return (fit.where(F.col("_nx") >= 2)
            .select("ticker", "n_points", "slope", "intercept",
                    F.when(F.col("_ymin") != F.col("_ymax"), F.col("_r2")).alias("r2")))


def return_features(moves: DataFrame) -> DataFrame:
    """Per ticker: number of log returns, their mean and sample deviation."""
    return (log_returns(moves).where(F.col("r").isNotNull())
            .groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("n_returns"), F.avg("r").alias("mean_return"),
                 F.stddev_samp("r").alias("volatility")))


def volatility_regimes(moves: DataFrame, k: int = 3, seed: int = 7,
                       min_returns: int = 20) -> DataFrame:
    """Cluster tickers into regimes of return and volatility with k-means on
    standardised features (MLlib, distributed over the feature rows).

    Tickers with fewer than ``min_returns`` returns are listed with a null regime."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    every = checkpointed(moves.select("ticker").distinct().join(return_features(moves), "ticker", "left")
                         .fillna(0, ["n_returns"]))
    feats = every.where((F.col("n_returns") >= min_returns) & F.col("volatility").isNotNull())
    n_tickers = feats.count()  # one row per ticker: a bounded count
    if n_tickers == 0:
        return every.withColumn("regime", F.lit(None).cast("int"))
    k = min(k, n_tickers)
    vec = VectorAssembler(inputCols=["mean_return", "volatility"], outputCol="_raw").transform(feats)
    scaled = (StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
              .fit(vec).transform(vec))
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="_cluster").fit(scaled)
    labelled = model.transform(scaled)
    # Name clusters by ascending mean volatility so labels are stable.
    order = (labelled.groupBy("_cluster").agg(F.avg("volatility").alias("_v"))
             .withColumn("regime", F.row_number().over(Window.orderBy("_v", "_cluster")) - 1))
    regimes = labelled.join(order.select("_cluster", "regime"), "_cluster").select(
        "ticker", F.col("regime").cast("int").alias("regime"))
    return every.join(regimes, "ticker", "left")
