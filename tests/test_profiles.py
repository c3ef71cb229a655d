"""Price profiles against statistics of the ticks themselves."""

import datetime as dt
import random

from pyspark.sql import functions as F

from quotelake.operators import bars as B
from quotelake.operators import profiles as P
from quotelake.operators.ticks import valid_ticks
from quotelake.plans import profiles, refine
from quotelake.schemas import DAILY_BAR_COLUMNS, QUOTE_TICKS
from tests.helpers import assert_same_rows, to_dicts


def _ticks(spark):
    """Made-up readings with ties, nulls, zeros and repeated rows, in three batches."""
    rng = random.Random(3)
    rows = [("f", k, f"2026-03-{rng.choice(['09', '10', '17'])} 1{rng.randint(0, 3)}:00:00", rng.choice(["AAAA3", "BBBB4"]),
             rng.choice([None, 0.0, 10.1, 10.2, 10.3, 99999.99]), dt.datetime(2026, 3, 18)) for k in range(80)]
    rows += [("g", k, "2026-03-11 10:00:00", "ONCE3", 0.1, dt.datetime(2026, 3, 18)) for k in range(3)]
    rows += [("h", 0, "2026-03-11 10:00:00", "NULL3", None, dt.datetime(2026, 3, 18)), rows[0], rows[0]]
    return valid_ticks(spark.createDataFrame(rows, QUOTE_TICKS)).withColumn("batch_id", (F.col("row_index") % 3).cast("string"))


def test_bars_follow_from_merged_profiles(spark, tmp_path):
    ticks, path = _ticks(spark), str(tmp_path / "profiles")
    for batch in ("2", "0", "1", "0"):
        profiles.write_batches(ticks.where(F.col("batch_id") == batch), path)
    stored = profiles.read_profile(spark, path)
    assert_same_rows(to_dicts(stored.select(*P.KEYS, "n_readings", "first_ts", "last_ts")), to_dicts(P.price_profile(ticks)))
    for mode in B.WEEK_MODES:
        assert_same_rows(to_dicts(B.bars_from_stats(P.profile_stats(stored), mode).select(DAILY_BAR_COLUMNS)),
                         to_dicts(B.daily_bars(ticks, mode)), 1e-9)


def test_a_killed_first_write_wins_run_can_be_repeated(spark, tmp_path, monkeypatch):
    raw = spark.createDataFrame([("f", k, f"2026-03-{9 + k:02} 10:00:00", "AAAA3", 1.0, dt.datetime(2026, 3, 18)) for k in range(4)],
                                QUOTE_TICKS)
    none, bars, rejects = spark.createDataFrame([], "trade_date date"), str(tmp_path / "bars"), str(tmp_path / "rejects")
    real = refine._write_days

    def halfway(days, path, mode):
        # One ticker's reading is still missing on the one day that was committed.
        real(days.where("trade_date = DATE'2026-03-10'").withColumn("n_readings", F.lit(0).cast("long")), path, mode)
        raise RuntimeError("killed")
    refine.refine_first_write_wins(spark, raw.limit(1), none, bars, rejects)
    monkeypatch.setattr(refine, "_write_days", halfway)
    try:
        refine.refine_first_write_wins(spark, raw, none, bars, rejects)
    except RuntimeError:
        pass
    monkeypatch.setattr(refine, "_write_days", real)
    assert refine.refine_first_write_wins(spark, raw, none, bars, rejects).count() == 3
    assert [r["n_readings"] for r in refine.read_bars(spark, bars).collect()] == [1] * 4
    assert refine.refine_first_write_wins(spark, raw, none, bars, rejects).count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_texts_are_parsed_once_and_profiles_exchanged_once(spark, tmp_path):
    ticks, path = _ticks(spark), str(tmp_path / "profiles")
    assert _plan(ticks.select("ticker", "ts", "trade_date")).count("RLIKE") == 1
    assert profiles.write_batches(ticks, path) == [dt.date(2026, 3, day) for day in (9, 10, 11, 17)]
    assert profiles.write_batches(ticks.where("price < 0"), path) == []
    assert _plan(P.profile_stats(profiles.read_profile(spark, path))).count("Exchange") == 1
