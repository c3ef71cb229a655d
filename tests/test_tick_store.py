"""Merging settled days of the tick store."""

import datetime as dt
import os

from quotelake.plans import tick_store

DAYS = [dt.date(2026, 3, 9), dt.date(2026, 3, 10), dt.date(2026, 4, 9)]


def _ticks(spark, rows, batch):
    """Rows are (row_index, day)."""
    times = [(i, dt.datetime.combine(day, dt.time(10, i))) for i, day in rows]
    return spark.createDataFrame(
        [("f", i, "T", ts, ts.date(), float(i), ts, batch) for i, ts in times], tick_store.BATCHED_TICKS)


def _stored(spark, path, days=None):
    return sorted((r["trade_date"], r["row_index"], r["batch_id"], r["merged"])
                  for r in tick_store.read_ticks(spark, path, days).collect())


def test_merged_days_keep_every_tick_once(spark, tmp_path):
    path = str(tmp_path / "store")
    old, other, new = DAYS
    tick_store.write_batches(_ticks(spark, [(1, old), (1, old), (2, other), (3, new)], "a"), path)
    tick_store.write_batches(_ticks(spark, [(4, old), (5, new)], "b"), path)
    for _ in range(2):  # merging again changes nothing
        tick_store.compact(spark, path, new)
        assert _stored(spark, path) == [(old, 1, "a", True), (old, 1, "a", True), (old, 4, "b", True), (other, 2, "a", True),
                                        (new, 3, "a", False), (new, 5, "b", False)]
        assert [d for d in os.listdir(f"{path}_merged/trade_date={old}") if d[0] not in "._"] == ["n_batches=2"]
    # A batch that is later than expected is read beside the merged folder until the next merge.
    tick_store.write_batches(_ticks(spark, [(6, old)], "c"), path)
    assert [r[1:] for r in _stored(spark, path, [old])] == [(1, "a", True), (1, "a", True), (4, "b", True), (6, "c", False)]
    tick_store.compact(spark, path, new)
    assert [r[1:] for r in _stored(spark, path, [old])] == [(1, "a", True), (1, "a", True), (4, "b", True), (6, "c", True)]


def test_empty_store(spark, tmp_path):
    path = str(tmp_path / "store")
    tick_store.compact(spark, path, DAYS[0])
    assert _stored(spark, path) == []
