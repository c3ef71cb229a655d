"""Runs of the bar job that are killed halfway, repeated or caught up."""

import datetime as dt

import pytest

from quotelake.operators.files import processed_dates
from quotelake.operators.ticks import valid_ticks
from quotelake.plans import runs
from quotelake.plans.refine import replay_first_write_wins
from quotelake.schemas import DAILY_BAR_COLUMNS, QUOTE_TICKS
from quotelake.sources import landing

# Readings made up for these tests: (file, line, time, ticker, price, landing time).
LOADS = [dt.datetime(2026, 3, day, 21) for day in (9, 10, 11, 13)]
ROWS = [("a", 0, "2026-03-09 10:00:00", "AAAA3", 10.0, LOADS[0]), ("a", 1, "n/d", "AAAA3", 1.0, LOADS[0]),
        ("b", 0, "2026-03-10 10:00:00", "AAAA3", 11.0, LOADS[1]), ("b", 1, "2026-03-09 16:00:00", "AAAA3", 9.0, LOADS[1]),
        ("b", 2, "2026-03-07 16:00:00", "AAAA3", 9.0, LOADS[1]), ("c", 0, "2026-03-09 11:00:00", "BBBB4", 9.0, LOADS[2]),
        ("d", 0, "2026-03-13 10:00:00", None, 9.0, LOADS[3]), ("d", 1, "2026-03-13 10:00:00", "BBBB4", None, LOADS[3]),
        ("d", 1, "2026-03-13 10:00:00", "BBBB4", None, LOADS[3])]
LEDGER = [(dt.date(2026, 3, 9), 2, 1, 0, 1, 1, 1), (dt.date(2026, 3, 10), 3, 0, 1, 2, 2, 2),
          (dt.date(2026, 3, 11), 1, 0, 1, 0, 0, 0), (dt.date(2026, 3, 13), 3, 1, 0, 2, 1, 1)]


def _none(spark):
    return spark.createDataFrame([], "trade_date date")


def _state(spark, root):
    bars = sorted((tuple(r) for r in runs.read_bars(spark, root).collect()), key=str)
    return bars, sorted(tuple(r[c] for c in runs.LEDGER_COLUMNS) for r in runs.read_ledger(spark, root).collect())


def test_one_pass_equals_daily_runs(spark, tmp_path):
    raw = spark.createDataFrame(ROWS, QUOTE_TICKS)
    once, daily = str(tmp_path / "once"), str(tmp_path / "daily")
    runs.run_pending(spark, raw, _none(spark), once, "runs_once")
    for load in LOADS:
        runs.run_pending(spark, raw, _none(spark), daily, "runs_daily", before=load.date() + dt.timedelta(days=1))
    assert _state(spark, once)[1] == LEDGER and _state(spark, daily) == _state(spark, once)
    for table in ("runs_once", "runs_daily"):
        assert spark.table(f"quotelake.{table}").count() == 4
    runs.run_pending(spark, raw, _none(spark), once, "runs_once")
    assert _state(spark, once) == _state(spark, daily)


@pytest.mark.parametrize("step", ["_finish", "_register"])
def test_a_killed_run_loses_nothing(spark, tmp_path, monkeypatch, step):
    def killed(*_):
        raise RuntimeError("killed")
    raw, root, table = spark.createDataFrame(ROWS, QUOTE_TICKS), str(tmp_path / "runs"), f"killed_runs{step}"
    runs.run_pending(spark, raw, _none(spark), root, table, before=dt.date(2026, 3, 10))
    before = _state(spark, root)
    with monkeypatch.context() as patch:
        patch.setattr(runs, step, killed)
        with pytest.raises(RuntimeError):
            runs.run_pending(spark, raw, _none(spark), root, table)
    if step == "_finish":
        # All bars are written, but none of them counts.
        assert _state(spark, root) == before
    runs.run_pending(spark, raw, _none(spark), root, table)
    assert _state(spark, root)[1] == LEDGER and len(_state(spark, root)[0]) == 4
    assert spark.table(f"quotelake.{table}").count() == 4


def test_ledger_of_the_landed_ticks_accounts_for_every_row(spark, data_root, tmp_path):
    data, root = f"{data_root}/sf0.001", str(tmp_path / "runs")
    ledger = runs.refine_run_ledger(spark, data, root).toPandas()
    raw = landing.quote_ticks(spark, data)
    assert ledger["n_rows"].sum() == raw.count()
    assert (ledger["n_rows"] == ledger["n_rejected"] + ledger["n_ignored"] + ledger["n_used"]).all()
    bars = runs.read_bars(spark, root)
    replayed = replay_first_write_wins(valid_ticks(raw), processed_dates(landing.refined_objects(spark, data)))
    keys = [c for c in DAILY_BAR_COLUMNS if c not in ("price_mean", "price_std")]
    assert bars.select(keys).exceptAll(replayed.select(keys)).isEmpty() and bars.count() == replayed.count()
    used = bars.groupBy("run_date").sum("n_readings").toPandas().set_index("run_date").iloc[:, 0]
    assert ledger.set_index("run_date")["n_used"].loc[lambda n: n > 0].to_dict() == used.to_dict()
