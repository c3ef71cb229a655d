"""File-level and data-quality jobs over the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import coverage
from quotelake.operators import files as FL
from quotelake.operators import quality as QA
from quotelake.operators.ticks import tick_rejects as _rejects
from quotelake.plans import inputs
from quotelake.plans.compaction import compact, read_daily
from quotelake.plans.refine import quarantine
from quotelake.session import fresh_dir
from quotelake.sources import landing


def processed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade days that already have a partition folder in the refined fact's listing."""
    return FL.processed_dates(landing.refined_objects(spark, data_dir))


def refined_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files and bytes per day partition of the refined fact (small-file check)."""
    return FL.partition_sizes(landing.refined_objects(spark, data_dir))


def pending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot file days that have landed but are not refined yet."""
    return FL.pending_days(landing.quote_ticks(spark, data_dir),
                           FL.processed_dates(landing.refined_objects(spark, data_dir)))


def snapshot_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed snapshot file: day, sweep end, rows, copies, landing times."""
    return FL.snapshot_inventory(landing.quote_ticks(spark, data_dir))


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily data-quality counts of the landed snapshot rows."""
    return QA.tick_quality(landing.quote_ticks(spark, data_dir))


def file_day_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose readings fall on a day other than the day in their name."""
    return FL.file_day_mismatch(inputs.ticks(spark, data_dir))


def tick_rejects(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Quarantine the rows that cannot become ticks and return them."""
    path = quarantine_path or f"{fresh_dir(spark, 'tick_rejects')}/rejects"
    rejects = _rejects(landing.quote_ticks(spark, data_dir))
    quarantine(rejects, path)
    return landing.read_or_empty(spark, path, rejects.schema).select(*rejects.columns)


def dedup_ticks(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the typed, deduplicated tick table partitioned by trade_date.

    Rerunning over the same input rewrites the same day partitions with the
    same rows (dynamic partition overwrite).
    """
    path = target or f"{fresh_dir(spark, 'ticks')}/ticks"
    # Copies are equal in every column, so a range exchange on (trade_date,
    # source_file, row_index) already clusters them: the distinct that
    # follows is a buffer-free hash aggregate with no second exchange, and
    # each task writes into one or two day folders.
    keys = ["trade_date", "source_file", "row_index"]
    deduped = inputs.ticks(spark, data_dir).repartitionByRange(*keys).distinct()
    (deduped.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("trade_date").parquet(path))
    return landing.read_or_empty(spark, path, deduped.schema).select("source_file", "row_index", "ticker", "ts",
                                           "trade_date", "price", "loaded_at")


def duplicate_ticks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conflicting readings: several ticks of one ticker at the same minute."""
    return QA.duplicate_readings(inputs.ticks(spark, data_dir))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late ticks land after their trade day (what first-write-wins misses)."""
    return QA.late_arrivals(inputs.ticks(spark, data_dir))


def stale_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-days whose (at least three) readings all returned the same price."""
    return QA.stale_quotes(inputs.ticks(spark, data_dir))


def first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity span of every ticker: first and last reading, readings, days."""
    return QA.first_last_seen(inputs.ticks(spark, data_dir))


def tick_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than 5 robust z-scores from their ticker-day median."""
    return QA.anomaly_flags(inputs.ticks(spark, data_dir))


def asof_noon_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last priced reading at or before 12:00 of each ticker and trade day."""
    return QA.asof_prices(inputs.ticks(spark, data_dir), 12, 0)


def constituent_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constituents of each composition file with no tick on that file's day."""
    return QA.coverage_gaps(inputs.constituents(spark, data_dir), inputs.ticks(spark, data_dir))


def compact_snapshots(spark: SparkSession, data_dir: str, daily_root: str | None = None) -> DataFrame:
    """Compact the landed snapshot rows into one dataset per file day."""
    root = daily_root or f"{fresh_dir(spark, 'daily')}/daily"
    compact(spark, landing.quote_ticks(spark, data_dir), root)
    return read_daily(spark, root).select("file_day", "date", "codigo", "price")


def collection_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each collector was down, and for how many scheduled sweeps."""
    return coverage.outages(landing.quote_ticks(spark, data_dir))


def hourly_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """A price for every ticker and hour, carried on where a quote failed."""
    return coverage.hourly_panel(inputs.ticks(spark, data_dir))
