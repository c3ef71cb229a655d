import pytest
from pyspark.sql.types import StructType

from quotelake.sources.named_files import NamedCsv, WrittenFiles
from quotelake.sources.snapshots import file_readings


def _write(df, folder):
    df.sparkSession.dataSource.register(NamedCsv)
    df.write.format("named_csv").mode("append").option("name_column", "file").save(str(folder))


def _names(folder):
    return sorted(p.name for p in folder.iterdir() if not p.name.endswith(".crc"))


# The readings are made up for these tests.
def test_one_file_of_each_name_that_reads_back(spark, tmp_path):
    rows = [("b.csv", "2026-03-09 10:00:00", ' A"A,\n3 ', 0.1), ("a.csv", "2026-03-09 10:01:00", "", None),
            ("a.csv", "2026-03-09 10:02:00", None, 1234.5)]
    df = spark.createDataFrame(rows, "file string, date string, codigo string, price double")
    for _ in range(2):  # the second run replaces the files of the first
        _write(df.repartition("file").sortWithinPartitions("file", "date"), tmp_path / "out")
        assert _names(tmp_path / "out") == ["a.csv", "b.csv"]
        assert file_readings((tmp_path / "out" / "b.csv").read_bytes()) == [[0, rows[0][1], ' A"A,\n3 ', "0.1"]]
        assert file_readings((tmp_path / "out" / "a.csv").read_bytes()) == [
            [0, rows[1][1], "", None], [1, rows[2][1], None, "1234.5"]]


def test_no_file_appears_when_a_task_fails_or_rows_lie_apart(spark, tmp_path):
    apart = spark.createDataFrame([("a.csv", 1), ("a.csv", 2)], "file string, n int").repartition(2)
    with pytest.raises(Exception, match="several partitions"):
        _write(apart, tmp_path / "apart")
    assert _names(tmp_path / "apart") == []
    mixed = spark.createDataFrame([("a.csv", 1), ("b.csv", 2), ("a.csv", 3)], "file string, n int").coalesce(1)
    with pytest.raises(Exception, match="do not lie together"):
        _write(mixed, tmp_path / "mixed")
    assert _names(tmp_path / "mixed") == []


def test_commit_skips_tasks_without_a_message(tmp_path):
    (tmp_path / ".a.csv.1").write_text("n\n")
    schema = StructType().add("file", "string").add("n", "integer")
    writer = NamedCsv({"path": f"file:{tmp_path}", "name_column": "file"}).writer(schema, False)
    writer.commit([None, WrittenFiles({"a.csv": ".a.csv.1"})])
    assert _names(tmp_path) == ["a.csv"]
