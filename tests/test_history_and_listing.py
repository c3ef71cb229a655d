import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from quotelake.operators import dimension as D
from quotelake.plans import history, monitoring
from quotelake.schemas import PORTFOLIO_FILES
from quotelake.sources.landing import read_listing
from tests.test_dimension import FILE_1, FILE_2


def _files(spark, days):
    text = {"09-03-26": FILE_1, "10-03-26": FILE_2}
    return spark.createDataFrame(
        [(f"landing/portfolio/portfolio-{d}.csv", dt.datetime(2026, 3, 10), len(text[d]),
          bytearray(text[d].encode("iso-8859-1"))) for d in days], PORTFOLIO_FILES)


def test_history_table_merges_new_files_only(spark, tmp_path):
    path = str(tmp_path / "history")
    history.merge_into_history(spark, _files(spark, ["09-03-26"]), path)
    merged = history.merge_into_history(spark, _files(spark, ["09-03-26", "10-03-26"]), path)
    again = history.merge_into_history(spark, _files(spark, ["09-03-26", "10-03-26"]), path)
    batch = D.membership_history(D.constituents(_files(spark, ["09-03-26", "10-03-26"])), D.composition_days(_files(spark, ["09-03-26", "10-03-26"])))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, batch.collect()))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, batch.collect()))


def test_listing_missing_is_empty_but_broken_fails(spark, tmp_path):
    assert read_listing(spark, str(tmp_path / "nothing")).count() == 0
    broken = tmp_path / "broken.parquet"
    broken.write_text("not parquet")
    with pytest.raises(Exception):
        read_listing(spark, str(broken)).collect()
    with pytest.raises(Exception) as err:
        read_listing(spark, "unknownscheme://bucket/listing")
    assert not isinstance(err.value, AnalysisException) or "PATH_NOT_FOUND" not in str(err.value)


def test_reruns_leave_tables_unchanged(spark, tmp_path, odd_dir):
    target = str(tmp_path / "ticks")
    first = sorted(map(tuple, monitoring.dedup_ticks(spark, odd_dir, target).collect()))
    second = sorted(map(tuple, monitoring.dedup_ticks(spark, odd_dir, target).collect()))
    assert first == second
    quarantine = str(tmp_path / "rejects")
    once = monitoring.tick_rejects(spark, odd_dir, quarantine).count()
    twice = monitoring.tick_rejects(spark, odd_dir, quarantine).count()
    assert once == twice > 0
