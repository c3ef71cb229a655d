"""Compaction of hourly snapshot files into daily datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.files import DAILY_NAME, daily_file_day, file_day
from quotelake.operators.files import compaction_rows
from quotelake.operators.joins import join_bounded
from quotelake.session import fresh_dir
from quotelake.sources import landing
from quotelake.sources.landing import read_or_empty
from quotelake.sources.snapshots import snapshot_readings

DAILY_SCHEMA = "snapshot_file string, date string, codigo string, price double, file_day date"


def read_daily(spark: SparkSession, daily_root: str) -> DataFrame:
    """The daily datasets written so far."""
    return read_or_empty(spark, daily_root, DAILY_SCHEMA)


def compacted_days(spark: SparkSession, daily_root: str) -> DataFrame:
    """File days already present in the daily datasets."""
    return read_daily(spark, daily_root).select("file_day").distinct()


def compact(spark: SparkSession, raw: DataFrame, daily_root: str, replace: bool = False) -> None:
    """Write the rows of file days not compacted yet, one partition per file
    day. Days already present are skipped, so a rerun writes nothing; with
    ``replace`` they are written anew from ``raw``."""
    rows = compaction_rows(raw)
    if not replace:
        rows = rows.join(compacted_days(spark, daily_root), "file_day", "left_anti")
    if rows.isEmpty():
        return
    # Rebalancing gathers a day in one file, and splits a day too large for one task.
    (rows.hint("rebalance", "file_day").write.mode("overwrite" if replace else "append")
     .option("partitionOverwriteMode", "dynamic").partitionBy("file_day").parquet(daily_root))


def backfill_daily_files(spark: SparkSession, data_dir: str, daily_root: str | None = None) -> DataFrame:
    """Write one daily dataset for every day of the collection folder that has
    snapshot files but no daily file, and return the days written so far.

    Only the files of such days are decoded. With a ``daily_root`` of its own,
    a second run finds its days there and writes nothing.
    """
    root = daily_root or f"{fresh_dir(spark, 'backfill')}/daily"
    files = landing.snapshot_files(spark, data_dir)
    path = F.col("path")
    done = files.where(path.rlike(DAILY_NAME)).select(daily_file_day(path).alias("file_day"))
    done = done.unionByName(compacted_days(spark, root)).where("file_day IS NOT NULL").distinct()
    dated = files.withColumn("file_day", file_day(path)).where("file_day IS NOT NULL")
    compact(spark, snapshot_readings(join_bounded(dated, done, ["file_day"], "left_anti")), root)
    return read_daily(spark, root).select("file_day", "date", "codigo", "price")
