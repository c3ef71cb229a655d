import datetime as dt

from quotelake.operators.coverage import outages
from tests.helpers import raw_ticks


def test_outages_parse_each_file_name_once(spark, tmp_path):
    # Made-up sweeps of one morning: none ended between 09:00 and 10:00.
    rows = [("2026-03-09 08:00:00", f"T{i}", 1.0) for i in range(50)]
    names = [f"collector-00/file-2026-03-09-{hour:02}-30.csv" for hour in (8, *range(10, 20))]
    for name in names:
        raw_ticks(spark, rows, name).write.mode("append").parquet(str(tmp_path))
    found = outages(spark.read.parquet(str(tmp_path)))
    # The rows of the files were read for their distinct names only, which are kept.
    assert found.inputFiles() == []
    assert [tuple(r) for r in found.collect()] == [
        ("collector-00", dt.datetime(2026, 3, 9, 9), dt.datetime(2026, 3, 9, 10), 1)]
