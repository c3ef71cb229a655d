"""Analytical jobs over per-ticker daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import bars as B
from quotelake.operators import pairs as P
from quotelake.operators import series as S
from quotelake.plans import catalog, inputs
from quotelake.plans.refine import own_table
from quotelake.session import checkpointed, fresh_dir


def _moves(spark: SparkSession, data_dir: str) -> DataFrame:
    # Daily series are small (instruments x days) and feed several windows.
    return inputs.moves(spark, data_dir)


def close_to_close_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return from each ticker's previous day-with-data close to this close, in percent."""
    return S.close_to_close(_moves(spark, data_dir))


def opening_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days opening at least 2 % away from the previous close."""
    return S.opening_gaps(_moves(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily change of every ticker by weekday."""
    return S.weekday_profile(_moves(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five- and twenty-row simple moving averages of the daily close."""
    return S.moving_averages(_moves(spark, data_dir))


def breakout_days(spark: SparkSession, data_dir: str, path: str | None = None, table: str | None = None) -> DataFrame:
    """Days closing above every price of the previous twenty.

    The bars are stored as a table bucketed by ticker, which this and other series per
    ticker read without a shuffle. Give ``path`` and ``table`` to keep it under a known name."""
    path = path or fresh_dir(spark, "bars_by_ticker")
    table = catalog.publish_by_ticker(inputs.fact(spark, data_dir), table or own_table("bars_by_ticker", path), path)
    return S.breakouts(spark.table(table))


def rolling_volatility_20d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample deviation of the last 20 daily log returns, where all exist."""
    return S.rolling_volatility(_moves(spark, data_dir), 20)


def ema_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-day exponential moving average of the close, by its recurrence."""
    return S.ema_close(_moves(spark, data_dir), 10)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest peak-to-trough fall of the close per ticker, with its days."""
    return S.max_drawdown(_moves(spark, data_dir))


def price_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of the close against days since 2026-01-05."""
    return S.trend_fit(_moves(spark, data_dir))


def return_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of daily log returns for pairs with 60+ common days."""
    return P.return_correlations(checkpointed(_moves(spark, data_dir)), 60)


def co_movement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of pairs correlated at 0.8 or more."""
    return P.co_movement_clusters(return_correlation_pairs(spark, data_dir), 0.8)


def volatility_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means regimes of tickers by mean return and volatility."""
    return S.volatility_regimes(checkpointed(_moves(spark, data_dir)))


def intraday_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly open, close, low, high and readings from the raw ticks."""
    return B.hourly_bars(inputs.ticks(spark, data_dir))


def weekly_bars_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday-to-Sunday weekly bars from the raw ticks."""
    return B.weekly_bars(inputs.ticks(spark, data_dir))


def approx_daily_median(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Daily median per ticker from a mergeable quantile sketch (bounded
    memory per group whatever the tick volume); rank error about 1/accuracy."""
    return (inputs.ticks(spark, data_dir).where(F.col("price").isNotNull())
            .groupBy("ticker", "trade_date")
            .agg(F.count(F.lit(1)).alias("n_prices"),
                 F.percentile_approx("price", 0.5, accuracy).alias("approx_median")))


def approx_tickers_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Distinct tickers per day from a HyperLogLog++ sketch."""
    return (inputs.ticks(spark, data_dir).groupBy("trade_date")
            .agg(F.approx_count_distinct("ticker", rsd).alias("approx_tickers")))


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """5th, 50th and 95th percentile of each ticker's price, from one sketch."""
    q = F.percentile_approx("price", [0.05, 0.5, 0.95], accuracy)
    return (inputs.ticks(spark, data_dir).where(F.col("price").isNotNull())
            .groupBy("ticker").agg(F.count(F.lit(1)).alias("n_prices"), q.alias("_q"))
            .select("ticker", "n_prices", F.col("_q")[0].alias("p05"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95")))
