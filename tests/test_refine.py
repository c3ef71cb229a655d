import datetime as dt
import os

from pyspark.sql import functions as F

from quotelake.operators.bars import daily_bars
from quotelake.operators.ticks import valid_ticks
from quotelake.plans import refine as R
from quotelake.schemas import DAILY_BAR_COLUMNS, QUOTE_PAGES, QUOTE_TICKS
from quotelake.streaming import jobs as S


def _raw(spark, rows):
    """rows: (source_file, row_index, date, codigo, price, loaded_at)."""
    return spark.createDataFrame(rows, QUOTE_TICKS)


def _run(path):
    return (os.path.join(path, "bars"), os.path.join(path, "rejects"))


# Snapshot rows made up for these tests.
LOAD1, LOAD2, LOAD3 = (dt.datetime(2026, 3, 9, 21), dt.datetime(2026, 3, 10, 21),
                       dt.datetime(2026, 3, 13, 9))
F1, F2, F3 = ("c0/file-2026-03-09-10-01.csv", "c0/file-2026-03-10-10-01.csv",
              "c1/file-2026-03-09-17-01.csv")
ROWS = [
    (F1, 0, "2026-03-09 10:00:00", "AAAA3", 10.0, LOAD1),
    (F1, 1, "2026-03-09 10:00:00", "BBBB4", 5.0, LOAD1),
    (F1, 2, "n/d", "AAAA3", 1.0, LOAD1),
    (F2, 0, "2026-03-10 10:00:00", "AAAA3", 11.0, LOAD2),
    (F2, 1, "2026-03-10T11:00:00", "AAAA3", None, LOAD2),
    (F2, 2, "2026-03-10 11:00:00", None, 3.0, LOAD2),
    # A late file for 9 March and a new ticker of that day, landing on the 13th.
    (F3, 0, "2026-03-09 17:00:00", "AAAA3", 12.0, LOAD3),
    (F3, 1, "2026-03-09 17:00:00", "CCCC11", 7.0, LOAD3),
    (F3, 2, "2026-03-16 10:00:00", "AAAA3", 13.0, LOAD3),
]


def _bars_set(df):
    return sorted(tuple(r[c] for c in DAILY_BAR_COLUMNS) for r in df.collect())


def test_first_write_wins_run_is_idempotent_and_seals_days(spark, tmp_path):
    bars_path, rejects_path = _run(str(tmp_path))
    none = spark.createDataFrame([], "trade_date date")
    early = _raw(spark, ROWS[:6])
    first = R.refine_first_write_wins(spark, early, none, bars_path, rejects_path, table="sealed_bars")
    assert {r["trade_date"] for r in first.collect()} == {dt.date(2026, 3, 9), dt.date(2026, 3, 10)}
    assert spark.table("quotelake.sealed_bars").count() == 3
    again = R.refine_first_write_wins(spark, early, none, bars_path, rejects_path, table="sealed_bars")
    assert again.count() == 0
    late = R.refine_first_write_wins(spark, _raw(spark, ROWS), none, bars_path, rejects_path,
                                     table="sealed_bars")
    assert [(r["ticker"], r["trade_date"]) for r in late.collect()] == [("AAAA3", dt.date(2026, 3, 16))]
    nine = R.read_bars(spark, bars_path).where("trade_date = DATE'2026-03-09'")
    assert nine.count() == 2  # CCCC11 and the late AAAA3 reading are ignored
    assert spark.table("quotelake.sealed_bars").count() == 4
    assert spark.read.parquet(rejects_path).count() == 2


def test_empty_batch_writes_nothing(spark, tmp_path):
    bars_path, rejects_path = _run(str(tmp_path))
    done = spark.createDataFrame([(dt.date(2026, 3, 9),), (dt.date(2026, 3, 10),)], "trade_date date")
    out = R.refine_first_write_wins(spark, _raw(spark, ROWS[:6]), done, bars_path, rejects_path,
                                    table="empty_batch_bars")
    assert out.count() == 0
    assert not os.path.exists(bars_path)
    assert spark.table("quotelake.empty_batch_bars").count() == 0


def test_replay_equals_running_the_job_per_landing_date(spark, tmp_path):
    raw = _raw(spark, ROWS)
    done = spark.createDataFrame([(dt.date(2026, 3, 10),)], "trade_date date")
    bars_path, rejects_path = _run(str(tmp_path))
    looped = []
    for load_day in sorted({r[5].date() for r in ROWS}):
        run = raw.where(F.to_date("loaded_at") == F.lit(load_day))
        looped += _bars_set(R.refine_first_write_wins(spark, run, done, bars_path, rejects_path,
                                                      table=None))
    replayed = R.replay_first_write_wins(valid_ticks(raw), done)
    assert sorted(looped) == _bars_set(replayed)
    assert {r["run_date"] for r in replayed.collect()} == {dt.date(2026, 3, 9), dt.date(2026, 3, 13)}


def test_recompute_does_not_depend_on_batching(spark, tmp_path):
    raw = _raw(spark, ROWS)
    expected = _bars_set(daily_bars(valid_ticks(raw), "calendar"))
    one = str(tmp_path / "one")
    R.refresh_recompute(spark, raw, "all", f"{one}/store", f"{one}/bars", f"{one}/rej", table=None)
    assert _bars_set(R.read_bars(spark, f"{one}/bars")) == expected
    split = str(tmp_path / "split")
    batches = [ROWS[6:], ROWS[:3], ROWS[3:6]]  # late file first: arrival order must not matter
    for i, rows in enumerate(batches):
        R.refresh_recompute(spark, _raw(spark, rows), f"b{i}", f"{split}/store", f"{split}/bars",
                            f"{split}/rej", table=None)
    R.refresh_recompute(spark, _raw(spark, batches[1]), "b1", f"{split}/store", f"{split}/bars",
                        f"{split}/rej", table=None)  # a retried batch
    assert _bars_set(R.read_bars(spark, f"{split}/bars")) == expected


def test_stream_restart_completes_without_duplicates(spark, tmp_path):
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "out")
    _raw(spark, ROWS[:6]).coalesce(1).write.mode("append").parquet(landing)
    first = S.refine_on_arrival(spark, landing, out, 1)
    assert first.count() == 3
    _raw(spark, ROWS[6:]).coalesce(1).write.mode("append").parquet(landing)
    final = S.refine_on_arrival(spark, landing, out, 1)
    assert _bars_set(final) == _bars_set(daily_bars(valid_ticks(_raw(spark, ROWS)), "calendar"))


def test_quote_stream_drops_redelivered_pages(spark, tmp_path):
    landing, out = str(tmp_path / "pages"), str(tmp_path / "out")
    page = '<div class="qv-last qv-main">R$ {},00</div>'
    t = dt.datetime(2026, 3, 9, 10, 0, 10)
    rows = [(i, "AAAA3", t, "u", 200, page.format(i)) for i in (1, 2, 3)]
    spark.createDataFrame(rows[:2], QUOTE_PAGES).coalesce(1).write.mode("append").parquet(landing)
    S.quote_extraction(spark, landing, out)
    spark.createDataFrame(rows[1:], QUOTE_PAGES).coalesce(1).write.mode("append").parquet(landing)
    got = sorted((r["page_id"], r["price"]) for r in S.quote_extraction(spark, landing, out).collect())
    assert got == [(1, 1.0), (2, 2.0), (3, 3.0)]


def test_compaction_stream_exactly_once(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _raw(spark, ROWS[:3]).coalesce(1).write.mode("append").parquet(landing)
    S.snapshot_compaction(spark, landing, out)
    _raw(spark, ROWS[3:]).coalesce(1).write.mode("append").parquet(landing)
    rows = S.snapshot_compaction(spark, landing, out).collect()
    assert len(rows) == len(ROWS)
    assert {r["file_day"] for r in rows} == {dt.date(2026, 3, 9), dt.date(2026, 3, 10)}


def test_incremental_scan_since_the_last_run_gives_the_same_bars(spark, tmp_path, sf001):
    none = spark.createDataFrame([], "trade_date date")
    early, everything = _raw(spark, ROWS[:6]), _raw(spark, ROWS)
    full_bars, full_rej = _run(str(tmp_path / "full"))
    R.refine_first_write_wins(spark, early, none, full_bars, full_rej, table=None)
    full = R.refine_first_write_wins(spark, everything, none, full_bars, full_rej, table=None)
    inc_bars, inc_rej = _run(str(tmp_path / "inc"))
    R.refine_first_write_wins(spark, early, none, inc_bars, inc_rej, table=None)
    mark = R.landing_high_water_mark(early)
    inc = R.refine_first_write_wins(spark, everything, none, inc_bars, inc_rej, table=None,
                                    landed_after=mark)
    assert _bars_set(inc) == _bars_set(full)
    assert _bars_set(R.read_bars(spark, inc_bars)) == _bars_set(R.read_bars(spark, full_bars))
    from quotelake.sources import landing
    scan = landing.quote_ticks(spark, sf001).where(F.col("loaded_at") > F.lit(mark))
    assert "GreaterThan(loaded_at" in scan._jdf.queryExecution().executedPlan().toString()
