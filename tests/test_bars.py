import datetime as dt

import pytest

from quotelake.operators.bars import daily_bars, daily_moves, hourly_bars, weekly_bars
from quotelake.operators.ticks import tick_rejects, valid_ticks
from tests.helpers import close, raw_ticks, rows_by_key

# Invented readings covering an even-count median, a single reading,
# out-of-order rows, an exact repeat, a zero open, a null open and a
# mid-week start.
FIXTURE = [
    ("2026-03-05 10:00:00", "AAAA3", 10.0),
    ("2026-03-05 11:00:00", "AAAA3", 14.0),
    ("2026-03-05 12:00:00", "AAAA3", 9.0),
    ("2026-03-05 13:00:00", "AAAA3", 11.0),
    ("2026-03-06 10:00:00", "AAAA3", 8.0),
    ("2026-03-09 17:00:00", "AAAA3", 19.0),
    ("2026-03-09 10:00:00", "AAAA3", 20.0),
    ("2026-03-12 10:00:00", "AAAA3", 30.0),
    ("2026-03-12 10:00:00", "AAAA3", 30.0),
    ("2026-03-12 17:00:00", "AAAA3", 33.0),
    ("2026-03-09 10:00:00", "BBBB4", 0.0),
    ("2026-03-09 11:00:00", "BBBB4", 5.0),
    ("2026-03-10 10:00:00", "BBBB4", None),
    ("2026-03-10 11:00:00", "BBBB4", 7.0),
    ("2026-03-10 10:00:00", "CCCC11", 3.0),
    ("2026-03-10T11:00:00", "CCCC11", 4.0),
]

COLS = ["weekday", "n_readings", "price_min", "price_max", "price_mean", "price_median",
        "price_std", "open_price", "close_price", "change_pct", "week_no", "week_min", "week_max"]
EXPECTED = {
    ("AAAA3", "2026-03-05"): ("Thursday", 4, 9.0, 14.0, 11.0, 10.5, 2.160247, 10.0, 11.0, 10.0, 1, 8.0, 20.0),
    ("AAAA3", "2026-03-06"): ("Friday", 1, 8.0, 8.0, 8.0, 8.0, None, 8.0, 8.0, 0.0, 1, 8.0, 20.0),
    ("AAAA3", "2026-03-09"): ("Monday", 2, 19.0, 20.0, 19.5, 19.5, 0.707107, 20.0, 19.0, -5.0, 1, 8.0, 20.0),
    ("AAAA3", "2026-03-12"): ("Thursday", 3, 30.0, 33.0, 31.0, 30.0, 1.732051, 30.0, 33.0, 10.0, 2, 30.0, 33.0),
    ("BBBB4", "2026-03-09"): ("Monday", 2, 0.0, 5.0, 2.5, 2.5, 3.535534, 0.0, 5.0, None, 1, 0.0, 7.0),
    ("BBBB4", "2026-03-10"): ("Tuesday", 2, 7.0, 7.0, 7.0, 7.0, None, None, 7.0, None, 1, 0.0, 7.0),
    ("CCCC11", "2026-03-10"): ("Tuesday", 2, 3.0, 4.0, 3.5, 3.5, 0.707107, 3.0, 4.0, 33.33, 1, 3.0, 4.0),
}


@pytest.fixture(scope="module")
def ticks(spark):
    return valid_ticks(raw_ticks(spark, FIXTURE))


def _check(got, expected_overrides=None):
    assert len(got) == len(EXPECTED)
    for (ticker, day), values in EXPECTED.items():
        row = got[(ticker, dt.date.fromisoformat(day))]
        exp = dict(zip(COLS, values))
        exp.update((expected_overrides or {}).get((ticker, day), {}))
        for col, value in exp.items():
            assert close(row[col], value, 1e-6), (ticker, day, col, row[col], value)


def test_ordinal_bars_match_hand_derived_values(ticks):
    _check(rows_by_key(daily_bars(ticks, "ordinal"), "ticker", "trade_date"))


def test_calendar_weeks(ticks):
    got = rows_by_key(daily_bars(ticks, "calendar"), "ticker", "trade_date")
    overrides = {
        ("AAAA3", "2026-03-05"): {"week_no": 10, "week_min": 8.0, "week_max": 14.0},
        ("AAAA3", "2026-03-06"): {"week_no": 10, "week_min": 8.0, "week_max": 14.0},
        ("AAAA3", "2026-03-09"): {"week_no": 11, "week_min": 19.0, "week_max": 33.0},
        ("AAAA3", "2026-03-12"): {"week_no": 11, "week_min": 19.0, "week_max": 33.0},
        ("BBBB4", "2026-03-09"): {"week_no": 11}, ("BBBB4", "2026-03-10"): {"week_no": 11},
        ("CCCC11", "2026-03-10"): {"week_no": 11},
    }
    _check(got, overrides)


def test_daily_moves_and_ties(spark):
    rows = [("2026-03-09 10:00:00", "T1", 5.0), ("2026-03-09 10:00:00", "T1", 4.0),
            ("2026-03-09 12:00:00", "T1", 6.0), ("2026-03-09 12:00:00", "T1", 7.0),
            ("2026-03-09 10:00:00", "T2", None), ("2026-03-09 10:00:00", "T2", 1.0),
            ("2026-03-09 11:00:00", "T2", 2.0)]
    got = rows_by_key(daily_moves(valid_ticks(raw_ticks(spark, rows))), "ticker")
    assert (got[("T1",)]["open_price"], got[("T1",)]["close_price"]) == (4.0, 7.0)
    assert got[("T1",)]["change_pct"] == 75.0
    assert got[("T2",)]["open_price"] is None and got[("T2",)]["change_pct"] is None


def test_rejects_and_valid_cover_input(spark):
    rows = [("2026-03-09 10:00:00", "T1", 1.0), ("2026-03-09T10:00:00", "T1", None),
            ("", "T1", 1.0), ("n/d", "T1", 1.0), ("09/03/2026 10:00", "T1", 1.0),
            (None, "T1", 1.0), ("2026-02-30 10:00:00", "T1", 1.0),
            ("2026-03-09 10:00:00", None, 1.0), (None, None, 0.0),
            ("2026-03-09 10:00:00", "T1", 0.0)]
    raw = raw_ticks(spark, rows)
    valid = valid_ticks(raw)
    rejects = {r["row_index"]: r["reason"] for r in tick_rejects(raw).collect()}
    assert valid.count() == 3
    assert rejects == {2: "bad_time", 3: "bad_time", 4: "bad_time", 5: "bad_time",
                       6: "bad_time", 7: "null_ticker", 8: "bad_time"}


def test_hourly_and_weekly_bars(ticks):
    hourly = rows_by_key(hourly_bars(ticks), "ticker", "trade_date", "hour")
    row = hourly[("AAAA3", dt.date(2026, 3, 12), 10)]
    assert (row["n_readings"], row["open_price"], row["price_max"]) == (2, 30.0, 30.0)
    weekly = rows_by_key(weekly_bars(ticks), "ticker", "week_start")
    w = weekly[("AAAA3", dt.date(2026, 3, 9))]
    assert (w["first_day"], w["last_day"], w["open_price"], w["close_price"], w["low"],
            w["high"], w["n_readings"]) == (dt.date(2026, 3, 9), dt.date(2026, 3, 12),
                                            20.0, 33.0, 19.0, 33.0, 5)
