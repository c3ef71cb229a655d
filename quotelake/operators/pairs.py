"""Pairwise co-movement of tickers.

Correlations are built from per-pair sums over the days both tickers have a
return. Instead of self-joining returns on the day (one row per pair per
day), returns are dealt into tiles: the days of one block and the tickers of
two. A tile's partial sums are matrix products, and a grouped sum combines the
tiles of a pair. A tile's size does not depend on the number of tickers or days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.series import log_returns
from quotelake.session import checkpointed

_SUMS = ("n", "sa", "sb", "saa", "sbb", "sab")
_LIMITS = ("min_a", "max_a", "min_b", "max_b")
_PARTIAL = "a string, b string, " + ", ".join(f"{name} double" for name in _SUMS + _LIMITS)
# Days and tickers on each side of a tile.
BLOCK_DAYS = 16
BLOCK_TICKERS = 256


def _tile_sums(tile: pd.DataFrame) -> pd.DataFrame:
    """Partial sums of every pair with a common day in a tile."""
    days = np.unique(tile["trade_date"])

    def side(block: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = tile[tile["block"] == tile[block]]
        names, column = np.unique(rows["ticker"].to_numpy(dtype=object), return_inverse=True)
        returns, known = np.zeros((2, len(days), len(names)))
        at = np.searchsorted(days, rows["trade_date"]), column
        returns[at], known[at] = rows["r"], 1.0
        return names, returns, known

    (a, x, in_a), (b, y, in_b) = side("low"), side("high")
    n = in_a.T @ in_b
    sums = [n, x.T @ in_b, in_a.T @ y, (x * x).T @ in_b, in_a.T @ (y * y), x.T @ y]
    limits = [np.full(n.shape, limit) for limit in (np.inf, -np.inf, np.inf, -np.inf)]
    for day in range(len(days)):
        both = np.outer(in_a[day], in_b[day]) > 0
        for k, values in enumerate((x[day][:, None], y[day][None, :])):
            np.minimum(limits[2 * k], values, out=limits[2 * k], where=both)
            np.maximum(limits[2 * k + 1], values, out=limits[2 * k + 1], where=both)
    same_block = tile["low"].iat[0] == tile["high"].iat[0]
    i, j = np.nonzero(np.triu(n, k=1) if same_block else n)
    return pd.DataFrame({"a": a[i], "b": b[j]} | {
        name: values[i, j] for name, values in zip(_SUMS + _LIMITS, sums + limits, strict=True)})


def return_correlations(moves: DataFrame, min_days: int = 60, block_days: int = BLOCK_DAYS,
                        block_tickers: int = BLOCK_TICKERS) -> DataFrame:
    """Pearson correlation of daily log returns for every ticker pair with at
    least ``min_days`` common days; null when either side is constant."""
    returns = checkpointed(log_returns(moves).where(F.col("r").isNotNull()).select("ticker", "trade_date", "r"))
    blocks = -(-returns.select("ticker").distinct().count() // block_tickers) or 1
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    tiles = (returns.withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")).withColumn("other", other)
             .select("ticker", "trade_date", "r", "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"),
                     F.floor(F.unix_date("trade_date") / block_days).alias("days")))
    partial = tiles.groupBy("days", "low", "high").applyInPandas(_tile_sums, _PARTIAL)
    sums = partial.groupBy("a", "b").agg(
        *(F.sum(name).alias(name) for name in _SUMS),
        *((F.min if name.startswith("min") else F.max)(name).alias(name) for name in _LIMITS))
    n = F.col("n")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    var_a = n * F.col("saa") - F.col("sa") * F.col("sa")
    var_b = n * F.col("sbb") - F.col("sb") * F.col("sb")
    constant = (F.col("min_a") == F.col("max_a")) | (F.col("min_b") == F.col("max_b"))
    corr = F.when(~constant & (var_a > 0) & (var_b > 0),
                  F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(var_a * var_b))))
    return sums.where(n >= min_days).select(
        F.least("a", "b").alias("ticker_a"), F.greatest("a", "b").alias("ticker_b"), n.cast("long").alias("n_days"),
        corr.alias("corr"))


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of every vertex to the smallest vertex next to it.

    ``edges`` are (src, dst) in one direction. With ``larger`` the neighbours
    above the vertex are linked, otherwise the vertex and those below it.
    """
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("low"))
    near = both.join(lowest, "src")
    if larger:
        linked = near.where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), "low")
    else:
        linked = (near.where(F.col("dst") < F.col("src")).select(F.col("dst").alias("src"), "low")
                  .unionByName(lowest))
    return linked.where(F.col("src") != F.col("low")).withColumnRenamed("low", "dst").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph given as (src, dst) edges.

    Alternates two rewrites that keep every component connected and pull its
    vertices towards the smallest one, until each component is a star around
    it. Long chains need a number of rounds that grows with the logarithm of
    their length. Edges with a null end are ignored. Returns vertex, component
    (its smallest vertex) and size.
    """
    edges = checkpointed(edges.select("src", "dst").dropna().distinct())
    vertices = edges.select(F.col("src").alias("vertex")).union(edges.select("dst")).distinct()
    links, before = edges.where(F.col("src") != F.col("dst")), None
    while True:
        links = checkpointed(_star(_star(links, larger=True), larger=False))
        now = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(src, dst))")).first()
        if now == before:
            break
        before = now
    labels = vertices.join(links.withColumnRenamed("src", "vertex"), "vertex", "left").select(
        "vertex", F.coalesce("dst", "vertex").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("vertex", "component", "size")


def co_movement_clusters(correlations: DataFrame, min_corr: float = 0.8) -> DataFrame:
    """Clusters of tickers linked by strongly correlated pairs."""
    edges = (correlations.where(F.col("corr") >= min_corr)
             .select(F.col("ticker_a").alias("src"), F.col("ticker_b").alias("dst")))
    comps = connected_components(edges)
    return comps.select(F.col("vertex").alias("ticker"), F.col("component").alias("cluster"),
                        F.col("size").alias("cluster_size"))
