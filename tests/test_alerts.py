import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quotelake.operators import alerts as A
from quotelake.operators.ticks import valid_ticks
from quotelake.streaming import jobs
from tests.helpers import raw_ticks

# All readings below are made up for these tests.
DAY = dt.date(2026, 3, 9)
_ROWS = "ticker string, trade_date date, ts timestamp_ntz, price double"


def _at(minute):
    return dt.datetime(2026, 3, 9, 10, minute)


def _expected(readings, limit=5.0):
    """The alert by looking at every tick: (minute, price) readings of one ticker-day."""
    opening = min(readings, key=lambda r: (r[0], r[1] is not None, r[1] or 0))[1]
    if not opening:
        return None
    away = [(minute, -price) for minute, price in readings
            if price is not None and abs((price - opening) * 100 / opening) >= limit]
    return (_at(min(away)[0]), opening, -min(away)[1]) if away else None


prices = st.one_of(st.none(), st.sampled_from([0.0, 80.0, 90.0, 94.0, 100.0, 104.0, 106.0, 120.0]))
parts = st.lists(st.lists(st.tuples(st.integers(0, 5), prices), min_size=1, max_size=8), min_size=1, max_size=3)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(parts, min_size=8, max_size=8))
def test_records_of_parts_give_the_alerts_of_all_ticks(spark, days):
    # Every example checks eight ticker-days at once, each read in up to three parts.
    stored = spark.createDataFrame([], _ROWS)
    for number in range(3):
        part = [(f"T{i}", DAY, _at(m), p) for i, day in enumerate(days) for m, p in (day[number] if number < len(day) else [])]
        stored = stored.unionByName(A.record_ticks(spark.createDataFrame(part, _ROWS)))
    got = {r["ticker"]: (r["alert_ts"], r["open_price"], r["price"]) for r in A.move_alerts(A.record_ticks(stored)).collect()}
    assert len(got) == len(days)
    for i, day in enumerate(days):
        expected = _expected([reading for part in day for reading in part])
        assert (got[f"T{i}"] if got[f"T{i}"][0] else None) == expected


def test_records_gather_no_lists_of_prices(spark):
    # A moment at which many collectors read a ticker has as many prices.
    readings = [("T", DAY, _at(0), 100.0), *(("T", DAY, _at(1), 100.0 + i / 100) for i in range(-300, 300))]
    records = A.record_ticks(spark.createDataFrame(readings * 2, _ROWS))
    assert "collect_set" not in records._jdf.queryExecution().toString()
    assert sorted(r["price"] for r in records.collect()) == sorted({r[3] for r in readings})


def test_records_take_one_exchange(spark):
    readings = [("T", DAY, _at(0), 0.0), ("T", DAY, _at(0), -0.0), ("T", DAY, _at(1), None), ("T", DAY, _at(2), 5.0),
                ("T", DAY, _at(2), 5.0), ("T", DAY, _at(3), 4.0), (None, DAY, _at(3), 4.0), (None, None, None, 4.0)]
    records = A.record_ticks(spark.createDataFrame(readings * 2, _ROWS).repartition(3))
    assert records._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    # Repeats and negative zeros are one reading, and a reading without a time is no record.
    kept = [(r["ticker"], r["ts"], str(r["price"])) for r in records.collect()]
    assert sorted(kept, key=str) == [("T", _at(0), "0.0"), ("T", _at(2), "5.0"), (None, _at(3), "4.0")]


def test_late_ticks_correct_and_withdraw_alerts(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")

    def arrive(*rows):
        raw_ticks(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        return {r["ticker"]: (r["alert_ts"], r["price"], r["move_pct"]) for r in jobs.move_alerts(spark, landing, out).collect()}

    assert arrive(("2026-03-09 11:00:00", "AAAA3", 100.0), ("2026-03-09 12:00:00", "AAAA3", 105.0),
                  ("n/d", "AAAA3", 500.0)) == {"AAAA3": (dt.datetime(2026, 3, 9, 12), 105.0, 5.0)}
    # An earlier reading moves the open, so the day no longer has an alert.
    assert arrive(("2026-03-09 10:00:00", "AAAA3", 102.0)) == {}
    # A restart without new files changes nothing, and a repeated file neither.
    assert arrive(("2026-03-09 10:00:00", "AAAA3", 102.0)) == {}
    assert arrive(("2026-03-09 10:30:00", "AAAA3", 96.0)) == {"AAAA3": (dt.datetime(2026, 3, 9, 10, 30), 96.0, -5.88)}


def test_few_ticks_are_kept(spark):
    rows = [(f"2026-03-09 {10 + i // 60}:{i % 60:02d}:00", "AAAA3", 100.0 + i % 7) for i in range(300)]
    assert A.record_ticks(valid_ticks(raw_ticks(spark, rows))).count() == 7
