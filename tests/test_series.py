import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.operators import pairs as P
from quotelake.operators import series as S

MOVES_SCHEMA = "ticker string, trade_date date, open_price double, close_price double, change_pct double"


def _moves(spark, closes):
    """closes: {ticker: [close or None, ...]} over consecutive business days."""
    day0 = dt.date(2026, 1, 5)
    rows = []
    for t, series in closes.items():
        for i, c in enumerate(series):
            c = None if c is None else float(c)
            rows.append((t, day0 + dt.timedelta(days=i), c, c, None))
    return spark.createDataFrame(rows, MOVES_SCHEMA)


def test_ema_matches_recurrence(spark):
    closes = {"A": [None, 10.0, 11.0, None, 12.5, 9.0], "B": [5.0] * 3, "C": [None, None]}
    got = {(r["ticker"], r["trade_date"]): r["ema_10"]
           for r in S.ema_close(_moves(spark, closes)).collect()}
    alpha = 2 / 11
    for t, series in closes.items():
        prev = None
        for i, c in enumerate(series):
            if c is not None:
                prev = c if prev is None else alpha * c + (1 - alpha) * prev
            value = got[(t, dt.date(2026, 1, 5) + dt.timedelta(days=i))]
            assert (value is None and prev is None) or math.isclose(value, prev)


def _drawdown_brute(series):
    best = (0.0, None, None)
    pts = [(i, c) for i, c in enumerate(series) if c is not None and c > 0]
    for j, (ti, ct) in enumerate(pts):
        peak = max(c for _, c in pts[: j + 1])
        dd = (peak - ct) / peak
        if best[1] is None or dd > best[0]:
            peak_day = min(i for i, c in pts[: j + 1] if c == peak)
            best = (dd, ti, peak_day)
    return best


def test_max_drawdown_brute_force(spark):
    rnd = random.Random(3)
    closes = {f"T{k}": [round(rnd.uniform(5, 15), 2) if rnd.random() > 0.1 else None
                        for _ in range(40)] for k in range(6)}
    closes["UP"] = [1.0, 2.0, 3.0]
    closes["ZERO"] = [0.0, 4.0, 2.0, 4.0, 1.0]
    got = {r["ticker"]: r for r in S.max_drawdown(_moves(spark, closes)).collect()}
    day0 = dt.date(2026, 1, 5)
    for t, series in closes.items():
        dd, trough, peak = _drawdown_brute(series)
        r = got[t]
        assert math.isclose(r["max_drawdown"], dd, abs_tol=1e-12)
        assert r["trough_date"] == day0 + dt.timedelta(days=trough)
        assert r["peak_date"] == day0 + dt.timedelta(days=peak)


@pytest.mark.parametrize("block_tickers", [2, 256])
def test_correlations_match_numpy(spark, block_tickers):
    rnd = np.random.default_rng(5)
    n = 90
    base = rnd.normal(size=n)
    closes = {}
    for k in range(5):
        r = 0.7 * base + 0.3 * rnd.normal(size=n) if k < 3 else rnd.normal(size=n)
        closes[f"T{k}"] = list(100 * np.exp(np.cumsum(r * 0.01)))
    closes["T1"][10] = None             # a gap breaks two returns
    closes["FLAT"] = [10.0] * n          # constant series: correlation is null
    closes["SHORT"] = closes["T0"][:30]  # fewer than 60 common days: no pair
    got = {(r["ticker_a"], r["ticker_b"]): r for r in
           P.return_correlations(_moves(spark, closes), 60, block_days=7, block_tickers=block_tickers).collect()}

    def rets(series):
        out = {}
        for i in range(1, len(series)):
            a, b = series[i - 1], series[i]
            if a is not None and b is not None and a > 0 and b > 0:
                out[i] = math.log(b / a)
        return out
    names = sorted(closes)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            ra, rb = rets(closes[a]), rets(closes[b])
            common = sorted(set(ra) & set(rb))
            if len(common) < 60:
                assert (a, b) not in got
                continue
            x, y = np.array([ra[d] for d in common]), np.array([rb[d] for d in common])
            row = got[(a, b)]
            assert row["n_days"] == len(common)
            if np.all(x == x[0]) or np.all(y == y[0]):
                assert row["corr"] is None
            else:
                assert math.isclose(row["corr"], float(np.corrcoef(x, y)[0, 1]), abs_tol=1e-9)


def test_connected_components(spark):
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("e", "d"), ("f", "g"), ("g", "f")],
                                  "src string, dst string")
    got = {r["vertex"]: (r["component"], r["size"])
           for r in P.connected_components(edges).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2),
                   "f": ("f", 2), "g": ("f", 2)}


def test_trend_fit_and_regimes(spark):
    closes = {"LIN": [2.0 + 0.5 * i for i in range(30)], "FLAT": [3.0] * 30, "ONE": [4.0]}
    fit = {r["ticker"]: r for r in S.trend_fit(_moves(spark, closes)).collect()}
    assert math.isclose(fit["LIN"]["slope"], 0.5) and math.isclose(fit["LIN"]["intercept"], 2.0)
    assert math.isclose(fit["LIN"]["r2"], 1.0)
    assert fit["FLAT"]["r2"] is None and "ONE" not in fit
    rnd = np.random.default_rng(1)
    noisy = {f"N{k}": list(50 * np.exp(np.cumsum(rnd.normal(scale=0.005 * (1 + k % 3), size=40))))
             for k in range(9)}
    regimes = S.volatility_regimes(_moves(spark, noisy), k=3).collect()
    assert {r["ticker"] for r in regimes} == set(noisy)
    assert {r["regime"] for r in regimes} <= {0, 1, 2}


def test_approximate_queries_stay_within_bounds(spark, sf001):
    from quotelake.plans import analytics, inputs
    ticks = inputs.ticks(spark, sf001).where(F.col("price").isNotNull())
    exact = {}
    for r in ticks.groupBy("ticker", "trade_date").agg(
            F.sort_array(F.collect_list("price")).alias("v")).collect():
        exact[(r["ticker"], r["trade_date"])] = r["v"]
    for r in analytics.approx_daily_median(spark, sf001).collect():
        v = exact[(r["ticker"], r["trade_date"])]
        n = len(v)
        lo, hi = max(1, math.floor(0.49 * n)), min(n, math.ceil(0.51 * n))
        assert r["n_prices"] == n and v[lo - 1] <= r["approx_median"] <= v[hi - 1]
    true_counts = {r[0]: r[1] for r in inputs.ticks(spark, sf001).groupBy("trade_date")
                   .agg(F.count_distinct("ticker")).collect()}
    for r in analytics.approx_tickers_per_day(spark, sf001).collect():
        e = true_counts[r["trade_date"]]
        assert abs(r["approx_tickers"] - e) <= 0.1 * e + 1
    per_ticker = {}
    for (t, _), v in exact.items():
        per_ticker.setdefault(t, []).extend(v)
    for r in analytics.approx_price_quantiles(spark, sf001).collect():
        v = sorted(per_ticker[r["ticker"]])
        n = len(v)
        for q, col in [(0.05, "p05"), (0.5, "p50"), (0.95, "p95")]:
            lo, hi = max(1, math.floor((q - 0.01) * n)), min(n, math.ceil((q + 0.01) * n))
            assert v[lo - 1] <= r[col] <= v[hi - 1], (r["ticker"], col)
        assert r["p05"] <= r["p50"] <= r["p95"]


def test_regimes_with_few_tickers(spark):
    few = {"A": [10.0 + i for i in range(30)], "B": [20.0 - 0.1 * i for i in range(30)]}
    regimes = S.volatility_regimes(_moves(spark, few), k=3).collect()
    assert {r["ticker"] for r in regimes} == {"A", "B"}
    assert [r["regime"] for r in S.volatility_regimes(_moves(spark, {"C": [1.0, 2.0]}), k=3).collect()] == [None]
