import datetime as dt

import pytest

from quotelake.operators import reports as R
from quotelake.schemas import INSTRUMENTS

# Moves and instruments made up for these tests.
D1, D2 = dt.date(2026, 3, 9), dt.date(2026, 3, 10)
MOVES = [  # ticker, day, open, close, change_pct
    ("AAAA3", D1, 10.0, 11.0, 10.0), ("AAAA3", D2, 11.0, 9.9, -10.0),
    ("BBBB4", D1, 5.0, 5.0, 0.0), ("BBBB4", D2, None, 6.0, None),
    ("CCCC11", D1, 2.0, 3.0, 50.0), ("ZZZZ3", D1, 1.0, 2.0, 100.0),
]
INSTR = [  # an issuer classified twice doubles AAAA3; BBBB4 has no sector
    ("AAAA3", "ALFA", "ON", None, "NM", 1.0, 60.0, "Financeiro", "Bancos", "Bancos"),
    ("AAAA3", "ALFA", "ON", None, "NM", 1.0, 60.0, "Consumo", "Alimentos", "Açúcar"),
    ("BBBB4", "BETA", "PN", None, None, 1.0, 30.0, None, None, None),
    ("CCCC11", "GAMA", "UNT", None, None, 1.0, 10.0, "Financeiro", "Seguros", "Seguros"),
]


@pytest.fixture(scope="module")
def moves(spark):
    return spark.createDataFrame(MOVES, "ticker string, trade_date date, open_price double, "
                                        "close_price double, change_pct double")


@pytest.fixture(scope="module")
def instruments(spark):
    return spark.createDataFrame(INSTR, INSTRUMENTS)


def test_sector_day(moves, instruments):
    rows = sorted((r["ticker"], r["segment"], r["change_pct"])
                  for r in R.sector_day(moves, instruments, "Financeiro", D1).collect())
    assert rows == [("AAAA3", "Bancos", 10.0), ("CCCC11", "Seguros", 50.0)]


def test_sector_breadth(moves, instruments):
    got = {(r["sector"], r["trade_date"]): tuple(r)[2:]
           for r in R.sector_breadth(moves, instruments).collect()}
    assert got[("Financeiro", D1)] == (2, 2, 30.0, 2, 0)
    assert got[("Consumo", D2)] == (1, 1, -10.0, 0, 1)
    assert ("Financeiro", D2) in got and got[("Financeiro", D2)][:2] == (1, 1)
    assert all(s is not None for s, _ in got)


def test_index_move(spark, moves):
    weights = spark.createDataFrame(
        [(D1, "AAAA3", 60.0), (D1, "BBBB4", 30.0), (D1, "DDDD3", 10.0),
         (D2, "AAAA3", 60.0), (D2, "BBBB4", None)], "as_of_date date, ticker string, weight double")
    got = {r["trade_date"]: tuple(r)[1:] for r in R.index_move(weights, moves).collect()}
    n, priced, covered, weighted = got[D1]
    assert (n, priced, covered) == (3, 2, 90.0) and weighted == pytest.approx((600 + 0) / 90)
    assert got[D2] == (2, 1, 60.0, -10.0)


def test_enrich_and_period_summary(spark, moves, instruments):
    bars = moves.selectExpr("*", "open_price AS price_min", "close_price AS price_max",
                            "1L AS n_readings")
    enriched = R.enrich(bars, instruments).collect()
    assert sum(1 for r in enriched if r["ticker"] == "AAAA3") == 4  # 2 days x 2 instrument rows
    assert [r["company"] for r in enriched if r["ticker"] == "ZZZZ3"] == [None]
    summary = {r["ticker"]: r for r in R.period_summary(bars).collect()}
    a = summary["AAAA3"]
    assert (a["first_open"], a["last_close"], a["period_change_pct"], a["n_days"]) == (10.0, 9.9, -1.0, 2)
    assert summary["BBBB4"]["period_change_pct"] == 20.0


def test_top_movers(spark):
    rows = [("T%02d" % i, D1, 1.0, 1.0, float(i % 4)) for i in range(10)]
    rows.append(("NULLCHG", D1, None, 1.0, None))
    moves = spark.createDataFrame(rows, "ticker string, trade_date date, open_price double, "
                                        "close_price double, change_pct double")
    got = [(r["rank"], r["ticker"]) for r in R.top_movers(moves, 5).orderBy("rank").collect()]
    assert got == [(1, "T03"), (2, "T07"), (3, "T02"), (4, "T06"), (5, "T01")]
