"""The tick store: valid ticks in one folder per trade day and arrival batch.

Late files keep adding small folders to a day. Once no more are expected, the
day is settled and ``compact`` merges its folders into one. The merged folder
names how many batches it holds and each tick keeps its batch, so readers take
the fullest merged folder of a day and only those batch folders that it lacks.
A merged folder appears with a single rename: readers see the old folders or the
new one, and an interrupted run can simply be repeated. On an object store
without renames this needs a committer that publishes a folder at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from quotelake import schemas
from quotelake.operators.joins import join_bounded
from quotelake.operators.ticks import valid_ticks
from quotelake.session import fresh_dir
from quotelake.sources import landing

BATCHED_TICKS = StructType([*schemas.TICKS.fields, StructField("batch_id", StringType())])
_MERGED_TICKS = StructType([*BATCHED_TICKS.fields, StructField("n_batches", IntegerType())])
# Files land up to three weeks after their sweep.
SETTLED_AFTER_DAYS = 21


def _merged_path(path: str) -> str:
    return f"{path.rstrip('/')}_merged"


def _write(ticks: DataFrame, path: str, folder: str) -> None:
    # Rebalancing gathers a day in one file, and splits a day too large for one task.
    (ticks.hint("rebalance", "trade_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("trade_date", folder).parquet(path))


def write_batches(ticks: DataFrame, path: str) -> None:
    """Store valid ticks with their ``batch_id``; a batch written again replaces
    its own folders. Batches of settled days are final."""
    _write(ticks, path, "batch_id")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Ticks in batch folders, merged since or not."""
    return landing.read_or_empty(spark, path, BATCHED_TICKS)


def read_ticks(spark: SparkSession, path: str, days: Collection[dt.date] | None = None) -> DataFrame:
    """Every tick of the store once, with batch_id and ``merged``: whether it comes
    from a merged folder. ``days`` limits which folders are read."""
    wanted = F.lit(True) if days is None else F.col("trade_date").isin(list(days))
    batches = read_batches(spark, path).where(wanted).withColumn("merged", F.lit(False))
    if not landing.path_exists(spark, _merged_path(path)):
        return batches
    merged = spark.read.schema(_MERGED_TICKS).parquet(_merged_path(path)).where(wanted)
    fullest = merged.groupBy("trade_date").agg(F.max("n_batches").alias("n_batches"))
    merged = join_bounded(merged, fullest, ["trade_date", "n_batches"]).drop("n_batches")
    held = merged.select("trade_date", "batch_id").distinct()
    return join_bounded(batches, held, ["trade_date", "batch_id"], "left_anti").unionByName(
        merged.withColumn("merged", F.lit(True)))


def compact(spark: SparkSession, path: str, settled_before: dt.date) -> None:
    """Merge the folders of every day before ``settled_before`` into one.

    Days already merged are left alone unless another batch has arrived. The
    folders that a merged one replaces stay, for readers that have begun with
    them, and are no longer read; a retention rule of the storage may drop them.
    """
    ticks = read_ticks(spark, path).where(F.col("trade_date") < F.lit(settled_before))
    folders = ticks.groupBy("trade_date", "batch_id").agg(F.bool_and("merged").alias("merged"))
    grown = (folders.groupBy("trade_date").agg(F.count("*").cast("int").alias("n_batches"), F.every("merged").alias("whole"))
             .where(~F.col("whole")).drop("whole"))
    _write(join_bounded(ticks.drop("merged"), grown, ["trade_date"]), _merged_path(path), "n_batches")


def tick_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all landed ticks by landing date, merge the settled days, and report
    the folders and ticks of every day in the compacted store."""
    path = f"{fresh_dir(spark, 'tick_store_compaction')}/tick_store"
    landed = F.to_date("loaded_at").cast("string")
    write_batches(valid_ticks(landing.quote_ticks(spark, data_dir)).withColumn("batch_id", landed), path)
    latest = read_batches(spark, path).agg(F.max("batch_id").cast("date")).first()[0]
    settled_before = latest - dt.timedelta(days=SETTLED_AFTER_DAYS) if latest else dt.date.min
    compact(spark, path, settled_before)
    folders = read_ticks(spark, path).groupBy("trade_date", "batch_id", "merged").agg(F.count("*").alias("ticks"))
    return folders.groupBy("trade_date").agg(
        F.count("*").alias("n_batches"), (F.count_if(~F.col("merged")) + F.max(F.col("merged").cast("long"))).alias("n_folders"),
        F.sum("ticks").alias("n_ticks")).select(
        "trade_date", (F.col("trade_date") < F.lit(settled_before)).alias("settled"), "n_batches", "n_folders", "n_ticks")
