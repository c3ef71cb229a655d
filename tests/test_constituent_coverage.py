"""Constituents that were never quoted on the day of their composition file."""

import datetime as dt

from quotelake.operators.quality import coverage_gaps


def test_constituents_without_a_tick_on_the_day_of_their_file(spark):
    monday, tuesday = dt.date(2026, 3, 9), dt.date(2026, 3, 10)
    listed = [(monday, "AAAA3"), (monday, "BBBB4"), (monday, "BBBB4"), (tuesday, "AAAA3"), (tuesday, "BBBB4")]
    quoted = [(monday, "AAAA3"), (monday, "AAAA3"), (tuesday, "BBBB4"), (tuesday, "CCCC3"), (tuesday, "aaaa3")]
    constituents = spark.createDataFrame(listed, "as_of_date date, ticker string")
    ticks = spark.createDataFrame(quoted, "trade_date date, ticker string")
    assert sorted(map(tuple, coverage_gaps(constituents, ticks).collect())) == [(monday, "BBBB4"), (tuesday, "AAAA3")]
    assert coverage_gaps(constituents, ticks.limit(0)).count() == 4
    assert coverage_gaps(constituents.limit(0), ticks).count() == 0
