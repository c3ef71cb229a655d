"""Reports over daily bars or moves and the instrument dimension.

They take DataFrames, so they run equally over bars computed from raw ticks
or over the published fact table (``spark.table("quotelake.daily_bars")``),
which is what a daily report should read at scale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.bars import change_pct


def period_summary(bars: DataFrame) -> DataFrame:
    """First open, last close, period change and extremes per ticker."""
    per = bars.groupBy("ticker").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.min_by("open_price", "trade_date").alias("first_open"),
        F.max_by("close_price", "trade_date").alias("last_close"),
        F.min("price_min").alias("period_low"), F.max("price_max").alias("period_high"))
    return per.select("ticker", "first_date", "last_date", "n_days", "first_open", "last_close",
                      change_pct(F.col("last_close"), F.col("first_open")).alias("period_change_pct"),
                      "period_low", "period_high")


def top_movers(moves: DataFrame, k: int = 5) -> DataFrame:
    """The k biggest gainers of every trade day (ties by ticker). The window
    is per day over one row per ticker, bounded by the instrument count."""
    ranked = moves.where(F.col("change_pct").isNotNull())
    rank = F.row_number().over(Window.partitionBy("trade_date")
                               .orderBy(F.desc("change_pct"), F.asc("ticker")))
    return (ranked.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select("trade_date", "rank", "ticker", "change_pct"))


def enrich(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every bar with its company, classification and index weight; a bar
    without an instrument row keeps null attributes, and a ticker with k
    instrument rows appears k times."""
    b = bars.select("ticker", "trade_date", "open_price", "close_price", "change_pct",
                    "price_min", "price_max", "n_readings")
    d = instruments.select("ticker", "company", "sector", "subsector", "segment",
                           "index_weight_pct")
    return b.join(d, "ticker", "left")


def sector_breadth(moves: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per sector and day: member tickers with a move, priced ones, average
    change, and how many moved up or down."""
    members = (instruments.where(F.col("sector").isNotNull())
               .select("ticker", "sector").distinct())
    return (moves.join(members, "ticker")
            .groupBy("sector", "trade_date")
            .agg(F.count_distinct("ticker").alias("n_tickers"),
                 F.count("change_pct").alias("n_priced"),
                 F.avg("change_pct").alias("avg_change_pct"),
                 F.count_if(F.col("change_pct") > 0).alias("n_up"),
                 F.count_if(F.col("change_pct") < 0).alias("n_down")))


def index_move(weights: DataFrame, moves: DataFrame) -> DataFrame:
    """Weighted daily change of each composition file's constituents.

    ``weights`` has one row per (as_of_date, ticker) with its ``weight``."""
    m = moves.select("ticker", F.col("trade_date").alias("as_of_date"), "change_pct")
    joined = weights.join(m, ["as_of_date", "ticker"], "left")
    priced = F.col("weight").isNotNull() & F.col("change_pct").isNotNull()
    per = joined.groupBy("as_of_date").agg(
        F.count_distinct("ticker").alias("n_constituents"),
        F.count_if(priced).alias("n_priced"),
        F.sum(F.when(priced, F.col("weight"))).alias("covered_weight_pct"),
        F.sum(F.when(priced, F.col("weight") * F.col("change_pct"))).alias("_wsum"))
    return per.select(F.col("as_of_date").alias("trade_date"), "n_constituents", "n_priced",
                      "covered_weight_pct",
                      F.try_divide("_wsum", "covered_weight_pct")
                      .alias("weighted_change_pct"))


def index_levels(cons: DataFrame, divisors: DataFrame, moves: DataFrame) -> DataFrame:
    """Value of each file's constituents over its divisor.

    A constituent is priced at its latest close up to the file's day. Closes
    and constituents meet in one window per ticker over daily rows; joining
    on ranges of days is not needed. The level is null when any constituent
    lacks a price or a quantity, or the divisor is null or 0.
    """
    shares = cons.groupBy("ticker", F.col("as_of_date").alias("day")).agg(
        F.struct(F.min_by("index_shares", "line_no").alias("shares")).alias("listed"))
    closes = moves.where("close_price IS NOT NULL").select(
        "ticker", F.col("trade_date").alias("day"), F.struct("trade_date", "close_price").alias("close"))
    latest = F.last("close", ignorenulls=True).over(Window.partitionBy("ticker").orderBy("day"))
    priced = (shares.unionByName(closes, allowMissingColumns=True).withColumn("close", latest)
              .where("listed IS NOT NULL"))
    value = F.col("close.close_price") * F.col("listed.shares")
    per_day = priced.groupBy(F.col("day").alias("as_of_date")).agg(
        F.count(F.lit(1)).alias("n_constituents"), F.count("close").alias("n_priced"),
        F.count_if(F.col("close.trade_date") < F.col("day")).alias("n_carried"),
        F.sum(value).alias("portfolio_value"), F.count(value).alias("n_valued"))
    complete = F.col("n_valued") == F.col("n_constituents")
    return divisors.join(per_day, "as_of_date", "left").select(
        F.col("as_of_date").alias("trade_date"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_constituents", "n_priced", "n_carried")),
        "portfolio_value", "divisor",
        F.when(complete, F.try_divide("portfolio_value", "divisor")).alias("index_level"))


def betas(moves: DataFrame, index: DataFrame) -> DataFrame:
    """Beta, alpha and correlation of each ticker's daily changes against the
    index, over the days that have both (two at least)."""
    x, y = F.col("weighted_change_pct"), F.col("change_pct")
    both = (moves.join(index.select("trade_date", x), "trade_date").where(x.isNotNull() & y.isNotNull())
            .groupBy("ticker").agg(
                F.count(F.lit(1)).alias("n_days"), F.avg(x).alias("mean_x"), F.avg(y).alias("mean_y"),
                F.covar_pop(x, y).alias("cov"), F.var_pop(x).alias("var_x"), F.var_pop(y).alias("var_y"),
                (F.min(x) < F.max(x)).alias("x_varies"), (F.min(y) < F.max(y)).alias("y_varies")))
    beta = F.when(F.col("x_varies"), F.col("cov") / F.col("var_x"))
    corr = F.when(F.col("x_varies") & F.col("y_varies"), F.col("cov") / F.sqrt(F.col("var_x") * F.col("var_y")))
    return both.where("n_days >= 2").select(
        "ticker", "n_days", beta.alias("beta"), (F.col("mean_y") - beta * F.col("mean_x")).alias("alpha"),
        corr.alias("corr"))


def sector_day(moves: DataFrame, instruments: DataFrame, sector: str,
               day: dt.date) -> DataFrame:
    """How each stock of one sector moved on one day."""
    dim = instruments.where(F.col("sector") == sector)
    return (moves.where(F.col("trade_date") == F.lit(day)).join(dim, "ticker")
            .select("ticker", "company", "sector", "subsector", "segment", "trade_date",
                    "open_price", "close_price", "change_pct"))
