"""Operators over landed file names and object listings.

Progress of the incremental jobs is kept in the output's own layout: a day
is refined once a ``data=YYYY-MM-DD`` folder exists under the fact's prefix.
These operators read that state from a listing instead of the object store,
so a listing with thousands of keys is an ordinary distributed scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.files import base_name, collector, file_day, strict_date, sweep_end

REFINED_BARS_PREFIX = "refined/daily_bars/"
PARTITION_KEY = "data"


def processed_dates(listing: DataFrame, prefix: str = REFINED_BARS_PREFIX,
                    key: str = PARTITION_KEY) -> DataFrame:
    """Distinct days that already have a partition folder under ``prefix``.

    The day is the text after the first ``key=`` up to the next '/', kept only
    when it is a real date written YYYY-MM-DD. Keys under a ``_temporary``
    folder count as well: a partially committed day is still taken as done,
    which is what the first-write-wins refresh has always assumed.
    """
    marker = f"{key}="
    candidate = F.regexp_extract("object_key", _escape(marker) + r"([^/]*)", 1)
    return (listing.where(F.col("object_key").startswith(prefix)
                          & F.col("object_key").contains(marker))
            .select(strict_date(candidate).alias("trade_date"))
            .where(F.col("trade_date").isNotNull()).distinct())


def partition_sizes(listing: DataFrame, prefix: str = REFINED_BARS_PREFIX,
                    key: str = PARTITION_KEY) -> DataFrame:
    """Data files and bytes per day partition directly under ``prefix``."""
    pattern = "^" + _escape(prefix + key + "=") + r"([^/]*)/.*\.parquet$"
    day = strict_date(F.regexp_extract("object_key", pattern, 1))
    unfinished = F.col("object_key").contains("/_temporary/")
    return (listing.where(F.col("object_key").rlike(pattern) & ~unfinished)
            .withColumn("trade_date", day).where(F.col("trade_date").isNotNull())
            .groupBy("trade_date")
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("size_bytes").alias("total_bytes")))


def _escape(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?()[]{}|\/" else c for c in text)


def pending_days(raw: DataFrame, done: DataFrame) -> DataFrame:
    """Snapshot file days that have landed but are not refined yet.

    Only file names matter, so the scan reads the ``source_file`` column alone.
    """
    days = (raw.select(file_day(F.col("source_file")).alias("file_day"))
            .where(F.col("file_day").isNotNull()).distinct())
    return days.join(done.select(F.col("trade_date").alias("file_day")), "file_day", "left_anti")


def snapshot_inventory(raw: DataFrame) -> DataFrame:
    """One row per landed snapshot file: day, sweep end, rows, distinct rows,
    and first and last landing time."""
    # Rows sharing (source_file, row_index) are copies of one file line, so
    # distinct rows are distinct line numbers: a two-level aggregate whose
    # exchanges carry the key and a few values, never whole rows; a file is
    # one sweep, so the second level's groups stay small.
    lines = raw.groupBy("source_file", "row_index").agg(
        F.count(F.lit(1)).alias("copies"), F.min("loaded_at").alias("first"),
        F.max("loaded_at").alias("last"))
    per_file = lines.groupBy("source_file").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"),
        F.min("first").alias("first_loaded_at"), F.max("last").alias("last_loaded_at"))
    return (per_file
            .select("source_file", collector(F.col("source_file")).alias("collector"),
                    file_day(F.col("source_file")).alias("file_day"),
                    sweep_end(F.col("source_file")).alias("sweep_end"),
                    "n_rows", "n_distinct_rows", "first_loaded_at", "last_loaded_at"))


def file_day_mismatch(ticks: DataFrame) -> DataFrame:
    """Files whose readings fall on a day other than the day in their name."""
    return (ticks.withColumn("file_day", file_day(F.col("source_file")))
            .where(F.col("trade_date") != F.col("file_day"))
            .groupBy("source_file", "file_day", "trade_date")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def compaction_rows(raw: DataFrame) -> DataFrame:
    """Snapshot rows with the day and name of their file, untouched otherwise;
    the per-file row index is dropped."""
    path = F.col("source_file")
    return raw.select(file_day(path).alias("file_day"), base_name(path).alias("snapshot_file"), "date", "codigo",
                      "price")


def files_for_day(raw: DataFrame, day) -> DataFrame:
    """Snapshot rows whose file name carries ``day`` (not their reading day)."""
    return raw.where(file_day(F.col("source_file")) == F.lit(day).cast("date"))
