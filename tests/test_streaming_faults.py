import datetime as dt

import pytest

from quotelake.operators.bars import daily_bars
from quotelake.operators.ticks import valid_ticks
from quotelake.plans import refine as R
from quotelake.schemas import DAILY_BAR_COLUMNS, QUOTE_TICKS
from quotelake.streaming import jobs as S

# All rows and pages below are made up for these tests.
LOADED = dt.datetime(2026, 3, 10, 21)


def _raw(spark, rows, name="c0/file-2026-03-09-10-01.csv"):
    return spark.createDataFrame([(name, i, d, t, p, LOADED) for i, (d, t, p) in enumerate(rows)],
                                 QUOTE_TICKS)


def _set(df):
    return sorted(tuple(r[c] for c in DAILY_BAR_COLUMNS) for r in df.collect())


def test_restart_after_a_crash_inside_a_micro_batch(spark, tmp_path, monkeypatch):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    files = [[("2026-03-09 10:00:00", "AAAA3", 1.0), ("2026-03-09 11:00:00", "AAAA3", 2.0)],
             [("2026-03-09 12:00:00", "AAAA3", 3.0), ("2026-03-10 10:00:00", "BBBB4", 4.0)],
             [("2026-03-09 09:00:00", "AAAA3", 0.5)]]
    for rows in files:
        _raw(spark, rows).coalesce(1).write.mode("append").parquet(landing)
    real = R.refresh_recompute
    calls = {"n": 0}

    def crash_after_writing(*args, **kwargs):
        result = real(*args, **kwargs)
        calls["n"] += 1
        if calls["n"] == 2:  # the second micro-batch dies after its writes
            raise RuntimeError("simulated executor loss")
        return result

    monkeypatch.setattr(S, "refresh_recompute", crash_after_writing)
    with pytest.raises(Exception):
        S.refine_on_arrival(spark, landing, out, 1)
    monkeypatch.setattr(S, "refresh_recompute", real)
    final = S.refine_on_arrival(spark, landing, out, 1)
    everything = _raw(spark, [r for rows in files for r in rows])
    assert _set(final) == _set(daily_bars(valid_ticks(everything), "calendar"))


def test_watermark_drops_ticks_later_than_the_threshold(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    # A micro-batch judges lateness by the watermark reached before it, so
    # the 09:30 reading lands two batches after the watermark passed 11:00.
    batches = [[("2026-03-09 10:05:00", "AAAA3", 1.0), ("2026-03-09 10:40:00", "AAAA3", 2.0)],
               [("2026-03-09 13:10:00", "AAAA3", 3.0)],
               [("2026-03-09 16:00:00", "AAAA3", 5.0)],
               [("2026-03-09 09:30:00", "AAAA3", 9.0), ("2026-03-09 19:00:00", "AAAA3", 6.0)]]
    for rows in batches:
        _raw(spark, rows).coalesce(1).write.mode("append").parquet(landing)
    bars = {r["hour_start"]: r for r in S.hourly_bars_watermarked(spark, landing, out, "2 hours", 1).collect()}
    ten = bars[dt.datetime(2026, 3, 9, 10)]
    assert (ten["open_price"], ten["close_price"], ten["n_readings"]) == (1.0, 2.0, 2)
    assert dt.datetime(2026, 3, 9, 9) not in bars  # arrived after the watermark passed it


def test_hourly_bars_sort_few_files_at_a_time(spark, tmp_path, monkeypatch):
    sessions, real = [], S._file_stream
    monkeypatch.setattr(S, "_file_stream", lambda session, *args: sessions.append(session) or real(session, *args))
    landing, large = str(tmp_path / "landing"), str(tmp_path / "large")
    _raw(spark, [("2026-03-09 10:05:00", "AAAA3", 1.0)]).write.parquet(landing)
    spark.range(0, 3_000_000, 1, 5).selectExpr("rand(1) AS price").write.parquet(large)  # 5 files of about 5 MB
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        S.hourly_bars_watermarked(spark, landing, str(tmp_path / "out"))
        assert spark.read.parquet(large).rdd.getNumPartitions() == 1  # other readers keep their settings
        assert sessions[0].read.parquet(large).rdd.getNumPartitions() >= 5
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_quote_stream_restart_after_a_crash_adds_no_duplicates(spark, tmp_path, monkeypatch):
    from quotelake.schemas import QUOTE_PAGES
    landing, out = str(tmp_path / "pages"), str(tmp_path / "out")
    page = '<div class="qv-last qv-main">R$ {},50</div>'
    when = dt.datetime(2026, 3, 9, 10, 0, 40)
    for ids in ([1, 2], [3, 4], [4, 5]):  # page 4 is delivered twice
        rows = [(i, "AAAA3", when, "u", 200, page.format(i)) for i in ids]
        spark.createDataFrame(rows, QUOTE_PAGES).coalesce(1).write.mode("append").parquet(landing)
    frame_class = type(spark.range(1))
    real = frame_class.unpersist
    calls = {"n": 0}

    def crash_after_writing(self, *args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 2:  # the second micro-batch dies after writing its ticks
            raise RuntimeError("simulated executor loss")
        return real(self, *args, **kwargs)

    monkeypatch.setattr(frame_class, "unpersist", crash_after_writing)
    with pytest.raises(Exception):
        S.quote_extraction(spark, landing, out, 1)
    monkeypatch.setattr(frame_class, "unpersist", real)
    written = spark.read.parquet(f"{out}/ticks").count()
    assert written == 4  # pages 1-4 landed before the crash
    got = sorted((r["page_id"], r["price"]) for r in S.quote_extraction(spark, landing, out, 1).collect())
    assert got == [(i, float(i) + 0.5) for i in (1, 2, 3, 4, 5)]
