"""Continuous jobs over landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake import schemas
from quotelake.operators import alerts as A
from quotelake.operators import quotes as Q
from quotelake.operators.files import compaction_rows
from quotelake.operators.ticks import valid_ticks
from quotelake.functions.timeparts import round_to_minute
from quotelake.plans.compaction import DAILY_SCHEMA
from quotelake.plans.refine import own_table, quarantine, read_bars, refresh_recompute
from quotelake.session import checkpointed, session_with
from quotelake.sources.landing import read_or_empty


def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _file_stream(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _start(writer, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=interval))
    return writer.start()


# ------------------------------------------------------- daily bar refresh

def start_refine_on_arrival(spark: SparkSession, landing_dir: str, out_root: str,
                            available_now: bool = True, interval: str = "1 minute",
                            max_files_per_trigger: int | None = None,
                            table: str | None = None) -> StreamingQuery:
    """Refresh the day-partitioned bar fact as snapshot files land.

    A micro-batch only tells which days changed: its price profiles
    go to the profile store and every calendar week it touches is recomputed
    from all stored profiles, so a day spread over several micro-batches ends complete.
    The batch id names the store partitions, which makes a replayed batch
    (after a restart mid-batch) overwrite its own output instead of adding.
    """
    store, bars, rejects = (f"{out_root}/profiles", f"{out_root}/daily_bars",
                            f"{out_root}/rejects")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        refresh_recompute(batch.sparkSession, batch, f"{batch_id:010d}", store, bars, rejects,
                          table)

    stream = _file_stream(spark, landing_dir, schemas.QUOTE_TICKS, max_files_per_trigger)
    return _start(stream.writeStream.foreachBatch(refresh), f"{out_root}/_checkpoint",
                  available_now, interval)


def refine_on_arrival(spark: SparkSession, landing_dir: str, out_root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every landed file, then return the maintained fact."""
    start_refine_on_arrival(spark, landing_dir, out_root,
                            max_files_per_trigger=max_files_per_trigger,
                            table=own_table("daily_bars", out_root)).awaitTermination()
    return read_bars(spark, f"{out_root}/daily_bars")


# ------------------------------------------------------- quote extraction

def start_quote_extraction(spark: SparkSession, pages_dir: str, out_root: str,
                           available_now: bool = True, interval: str = "1 minute",
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Extract ticks from quote pages as they land, once per page id.

    Output is partitioned by fetch day. A redelivered page has the same fetch
    time, so each micro-batch anti-joins its ticks only against the fetch-day
    partitions it touches; that also makes a replayed micro-batch a no-op.
    """
    ticks_path, rejects_path = f"{out_root}/ticks", f"{out_root}/rejects"
    tick_schema = "page_id bigint, ticker string, ts timestamp_ntz, price double, fetch_date date"

    def extract(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # The narrow outcomes are kept, so that pages are parsed once.
        pages = Q.page_outcomes(Q.extract_quotes(batch)).persist()
        quarantine(Q.rejected_pages(pages).withColumn("batch_id", F.lit(batch_id)), rejects_path, "batch_id")
        fresh = pages.where(F.col("reason").isNull()).select(
            "page_id", "ticker", round_to_minute(F.col("fetched_at")).alias("ts"), "price",
            F.to_date("fetched_at").alias("fetch_date"))
        days = [r["fetch_date"] for r in fresh.select("fetch_date").distinct().collect()]
        if days:
            seen = (read_or_empty(session, ticks_path, tick_schema)
                    .where(F.col("fetch_date").isin(days)).select("page_id"))
            (fresh.join(seen, "page_id", "left_anti").hint("rebalance", "fetch_date").write.mode("append")
             .partitionBy("fetch_date").parquet(ticks_path))
        pages.unpersist()

    stream = _file_stream(spark, pages_dir, schemas.QUOTE_PAGES, max_files_per_trigger)
    return _start(stream.writeStream.foreachBatch(extract), f"{out_root}/_checkpoint",
                  available_now, interval)


def quote_extraction(spark: SparkSession, pages_dir: str, out_root: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    start_quote_extraction(spark, pages_dir, out_root,
                           max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return (read_or_empty(spark, f"{out_root}/ticks",
                          "page_id bigint, ticker string, ts timestamp_ntz, price double, "
                          "fetch_date date")
            .select("page_id", "ticker", "ts", "price"))


# ------------------------------------------------------- compaction

def start_snapshot_compaction(spark: SparkSession, landing_dir: str, daily_root: str,
                              checkpoint: str, available_now: bool = True,
                              interval: str = "1 minute",
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Compact landed snapshot rows into day partitions with the file sink,
    whose commit log makes each micro-batch visible exactly once."""
    rows = compaction_rows(_file_stream(spark, landing_dir, schemas.QUOTE_TICKS,
                                        max_files_per_trigger))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", daily_root).partitionBy("file_day"))
    return _start(writer, checkpoint, available_now, interval)


def snapshot_compaction(spark: SparkSession, landing_dir: str, out_root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    start_snapshot_compaction(spark, landing_dir, f"{out_root}/daily", f"{out_root}/_checkpoint",
                              max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return read_or_empty(spark, f"{out_root}/daily", DAILY_SCHEMA).select("file_day", "date", "codigo", "price")


# ------------------------------------------------------- hourly bars

def hourly_bars_stream(raw: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Hourly bars per ticker from a stream of raw snapshot rows.

    The naive exchange time is mapped to an instant with the same wall-clock
    digits (UTC), so window boundaries never depend on the session time zone.
    A bar is emitted once the watermark (latest reading minus ``lateness``)
    passes its hour, so emitted bars are final. A reading older than the
    watermark reached before its micro-batch is dropped; one arriving in the
    very batch that moves the watermark past it may still be counted, in a
    bar of its own (Spark's watermark guarantee is strict in one direction).
    """
    ticks = valid_ticks(raw).withColumn(
        "event_time", F.timestamp_seconds(F.timestamp_diff("SECOND", _epoch(), F.col("ts"))))
    bars = (ticks.withWatermark("event_time", lateness)
            .groupBy(F.window("event_time", "1 hour").alias("w"), "ticker")
            .agg(F.min_by("price", F.struct("ts", "price")).alias("open_price"),
                 F.max_by("price", F.struct("ts", "price")).alias("close_price"),
                 F.min("price").alias("price_min"), F.max("price").alias("price_max"),
                 F.count(F.lit(1)).alias("n_readings")))
    start = F.timestamp_add("SECOND", F.unix_seconds(F.col("w.start")), _epoch())
    return bars.select("ticker", start.alias("hour_start"),
                       F.timestamp_add("HOUR", F.lit(1), start).alias("hour_end"),
                       "open_price", "close_price", "price_min", "price_max", "n_readings")


# Finding the first and last price of an hour sorts the ticks that a task reads. Landed files are packed into
# tasks by size, and ticks take some hundred bytes in memory but few in a file, so tasks get small shares.
_SORTED_SCAN = {"spark.sql.files.maxPartitionBytes": "8m", "spark.sql.files.openCostInBytes": "64k"}


def hourly_bars_watermarked(spark: SparkSession, landing_dir: str, out_root: str,
                            lateness: str = "2 hours",
                            max_files_per_trigger: int | None = None) -> DataFrame:
    raw = _file_stream(session_with(spark, _SORTED_SCAN), landing_dir, schemas.QUOTE_TICKS, max_files_per_trigger)
    bars = hourly_bars_stream(raw, lateness)
    writer = (bars.writeStream.format("parquet")
              .outputMode("append").option("path", f"{out_root}/hourly"))
    _start(writer, f"{out_root}/_checkpoint", True, "1 minute").awaitTermination()
    return read_or_empty(spark, f"{out_root}/hourly", bars.schema)


# ------------------------------------------------------- move alerts

_RECORDS = "ticker string, ts timestamp_ntz, price double, trade_date date, batch_id string"
_ALERTS = "ticker string, alert_ts timestamp_ntz, open_price double, price double, move_pct double, trade_date date"


def start_move_alerts(spark: SparkSession, landing_dir: str, out_root: str, limit_pct: float = 5.0,
                      available_now: bool = True, interval: str = "1 minute",
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the first large move of every ticker-day up to date as snapshot files land.

    A micro-batch stores its record ticks under its own batch id, so a replayed one
    replaces them. The alerts of the days it touches are then derived from the
    records of all batches; late ticks can correct or withdraw them.
    """
    store, alerts = f"{out_root}/records", f"{out_root}/alerts"

    def update(batch: DataFrame, batch_id: int) -> None:
        records = checkpointed(A.record_ticks(valid_ticks(batch)))
        days = [r[0] for r in records.select("trade_date").distinct().collect()]
        if not days:
            return
        (records.withColumn("batch_id", F.lit(f"{batch_id:010d}")).hint("rebalance", "trade_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("trade_date", "batch_id")
         .parquet(store))
        # Only the folders of these days are listed, however long the history.
        stored = (batch.sparkSession.read.schema(_RECORDS).option("basePath", store)
                  .parquet(*[f"{store}/trade_date={day}" for day in days]))
        # Days without an alert have rows too, so that a withdrawn alert is replaced.
        (A.move_alerts(A.record_ticks(stored), limit_pct).hint("rebalance", "trade_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("trade_date").parquet(alerts))

    stream = _file_stream(spark, landing_dir, schemas.QUOTE_TICKS, max_files_per_trigger)
    return _start(stream.writeStream.foreachBatch(update), f"{out_root}/_checkpoint", available_now, interval)


def read_move_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    """The alerts that stand, given what has arrived so far."""
    return read_or_empty(spark, f"{out_root}/alerts", _ALERTS).where("alert_ts IS NOT NULL").select(
        "ticker", "trade_date", "alert_ts", "open_price", "price", "move_pct")


def move_alerts(spark: SparkSession, landing_dir: str, out_root: str, limit_pct: float = 5.0,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every landed file, then return the standing alerts."""
    start_move_alerts(spark, landing_dir, out_root, limit_pct,
                      max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return read_move_alerts(spark, out_root)
