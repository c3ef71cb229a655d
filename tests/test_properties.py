"""Properties of the daily bars over generated ticks."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quotelake.operators.bars import daily_bars
from quotelake.operators.ticks import valid_ticks
from tests.helpers import raw_ticks

_tick = st.tuples(
    st.sampled_from(["AAAA3", "BBBB4"]),
    st.integers(min_value=0, max_value=20),           # day offset
    st.integers(min_value=8, max_value=20),           # hour
    st.sampled_from([0, 30]),                         # minute: ties happen
    st.one_of(st.none(), st.sampled_from([0.0, 1.5, 2.0, 7.25, 10.0, 33.3])))


def _rows(ticks):
    day0 = dt.date(2026, 3, 2)
    return [((day0 + dt.timedelta(days=d)).isoformat() + f" {h:02d}:{m:02d}:00", t, p)
            for t, d, h, m, p in ticks]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_tick, min_size=1, max_size=40))
def test_bar_invariants(spark, ticks):
    rows = _rows(ticks)
    raw = raw_ticks(spark, rows)
    for mode in ("ordinal", "calendar"):
        bars = daily_bars(valid_ticks(raw), mode).collect()
        assert sum(b["n_readings"] for b in bars) == len(rows)
        for b in bars:
            lo, hi = b["price_min"], b["price_max"]
            for v in (b["open_price"], b["close_price"], b["price_median"], b["price_mean"]):
                assert v is None or lo - 1e-9 <= v <= hi + 1e-9
            if lo is not None:
                assert b["week_min"] <= lo and b["week_max"] >= hi
    # Input order does not matter.
    shuffled = raw_ticks(spark, list(reversed(rows)))
    a = sorted(map(tuple, daily_bars(valid_ticks(raw), "ordinal").collect()))
    b = sorted(map(tuple, daily_bars(valid_ticks(shuffled), "ordinal").collect()))
    assert a == b
