"""The daily bar refresh in its three flavours.

* ``refine_first_write_wins``: each run reduces the valid ticks of days not
  refined yet and appends them; a day, once written, is sealed for every
  ticker, so late ticks are ignored. Week columns are counted within the run.
* ``replay_first_write_wins``: the outcome of running the above once per
  landing date, computed in a single pass (each day is written by the first
  run holding a tick of it, from that run's ticks alone).
* ``refresh_recompute``: late ticks rebuild the days and calendar weeks they
  touch. How often each price was read is kept in a day-partitioned profile
  store, so a batch rereads no earlier ticks, and day partitions of the fact
  are replaced with dynamic partition overwrite, which makes a retried batch
  idempotent without any state store.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from quotelake import schemas
from quotelake.operators import bars as B
from quotelake.functions.files import file_day
from quotelake.operators.files import processed_dates
from quotelake.operators.joins import join_bounded
from quotelake.operators.profiles import profile_stats
from quotelake.operators.ticks import RAW_COLUMNS, tick_rejects, valid_ticks
from quotelake.plans import catalog
from quotelake.plans import inputs, profiles
from quotelake.session import checkpointed, fresh_dir
from quotelake.sources import landing

BAR_COLUMNS = schemas.DAILY_BAR_COLUMNS
_DAYS_SCHEMA = "trade_date date"


def read_bars(spark: SparkSession, bars_path: str) -> DataFrame:
    """The bar fact stored at ``bars_path`` (day-partitioned), empty if none."""
    return landing.read_or_empty(spark, bars_path, schemas.DAILY_BARS).select(*BAR_COLUMNS)


def sealed_days(spark: SparkSession, bars_path: str) -> list[dt.date]:
    """Days of the fact folder that a finished run has written.

    They are listed beside the folder. A fact without such a list is older
    than the list, and all its days count as finished.
    """
    path = _sealed_path(bars_path)
    stored = (landing.read_or_empty(spark, path, _DAYS_SCHEMA) if landing.path_exists(spark, path)
              else read_bars(spark, bars_path))
    return [r[0] for r in stored.select("trade_date").distinct().where("trade_date IS NOT NULL").collect()]


def _sealed_path(bars_path: str) -> str:
    return f"{bars_path.rstrip('/')}_sealed"


def _seal(days: DataFrame, bars_path: str) -> None:
    # One small file, which appears at once.
    days.select("trade_date").distinct().coalesce(1).write.mode("append").parquet(_sealed_path(bars_path))


def quarantine(rejects: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Store rejected rows so that rerunning the same input leaves the
    quarantine unchanged.

    Without ``partition_col`` the rows are appended under their file day,
    except lines already quarantined (same source_file and row_index); the
    rejects are materialised once and compared only with the file-day
    partitions they touch, never with the whole quarantine history. With
    ``partition_col`` (jobs that see one batch at a time) only the partitions
    this write covers are replaced.
    """
    spread = [c for c in rejects.columns if c != partition_col][0]
    if partition_col is None:
        keys = ["source_file", "row_index"]
        dated = checkpointed(rejects.withColumn("file_day", file_day(F.col("source_file"))))
        days = [r[0] for r in dated.select("file_day").distinct().collect()]
        if not days:
            return
        stored = landing.read_or_empty(dated.sparkSession, path, dated.schema)
        touched = F.col("file_day").isin([d for d in days if d is not None])
        if None in days:
            touched = touched | F.col("file_day").isNull()
        seen = stored.where(touched).select(*keys).distinct()
        new = dated.join(seen, keys, "left_anti")
        # Rejects are a small share of the input: one hash exchange gathers
        # them so adaptive execution can coalesce them into a few files.
        (new.repartition(F.col(spread)).write.mode("append").partitionBy("file_day")
         .parquet(path))
        return
    (rejects.repartition(F.col(spread)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))


def _write_days(bars: DataFrame, path: str, mode: str) -> None:
    # One task per day keeps a day's bars in one file; a day has one row per
    # instrument, so this never concentrates tick volume.
    writer = bars.repartition("trade_date").write.partitionBy("trade_date")
    if mode == "overwrite":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(path)


def refine_first_write_wins(spark: SparkSession, raw: DataFrame, done_days: DataFrame,
                            bars_path: str, rejects_path: str, week_mode: str = "ordinal",
                            table: str | None = None,
                            landed_after: dt.datetime | None = None) -> DataFrame:
    """One run of the first-write-wins bar job.

    ``done_days`` are days refined elsewhere (from the output listing); days
    that finished runs have written to ``bars_path`` are added to them, so a
    rerun adds nothing, and a run killed halfway can be repeated without loss.
    Returns the bars this run wrote.

    ``landed_after`` (the previous run's ``landing_high_water_mark``) limits
    the scan to rows landed since: a tick of a day that is not sealed yet
    cannot have landed before the previous run, or that run would have
    sealed its day, so the result is the same as scanning everything. The
    predicate on ``loaded_at`` reaches the Parquet scan.
    """
    if landed_after is not None:
        raw = raw.where(F.col("loaded_at") > F.lit(landed_after))
    quarantine(tick_rejects(raw), rejects_path)
    old = sealed_days(spark, bars_path)
    written = spark.createDataFrame([(d,) for d in old], _DAYS_SCHEMA)
    sealed = done_days.select("trade_date").unionByName(written).distinct()
    batch = join_bounded(valid_ticks(raw), sealed, ["trade_date"], "left_anti")
    # Bars are one row per ticker-day: materialise them once (reliable
    # checkpoint) so the emptiness test and the write share one tick scan.
    bars = checkpointed(B.daily_bars(batch, week_mode))
    if not bars.isEmpty():
        if not landing.path_exists(spark, _sealed_path(bars_path)):
            _seal(written, bars_path)
        # Days that a killed run has left half written are replaced.
        _write_days(bars, bars_path, "overwrite")
        _seal(bars, bars_path)
    if table:
        catalog.publish(spark, table, bars_path, schemas.DAILY_BARS, ("trade_date",))
    return read_bars(spark, bars_path).where(~F.col("trade_date").isin(old))


def landing_high_water_mark(raw: DataFrame) -> dt.datetime | None:
    """Latest landing time in ``raw``: the ``landed_after`` of the next run."""
    return raw.agg(F.max("loaded_at")).first()[0]


def replay_first_write_wins(ticks: DataFrame, sealed_days: DataFrame,
                            run_key: str = "run_date") -> DataFrame:
    """Bars written by replaying one first-write-wins run per landing date.

    A day not sealed beforehand is written by the earliest run that holds a
    tick of it, from that run's ticks only; weeks are numbered within each
    run. The per-day first run is a grouped min joined back by day (one row
    per day), so no window ever spans a day of ticks.
    """
    t = join_bounded(ticks.withColumn(run_key, F.to_date("loaded_at")),
                     sealed_days.select("trade_date").distinct(), ["trade_date"], "left_anti")
    first = t.groupBy("trade_date").agg(F.min(run_key).alias("_first_run"))
    batch = join_bounded(t, first, ["trade_date"]).where(F.col(run_key) == F.col("_first_run"))
    return B.daily_bars(batch, "ordinal", batch_keys=(run_key,))


def sealed_bars_off(ticks: DataFrame, sealed_days: DataFrame) -> DataFrame:
    """Ticker-days where the run that sealed the day saw fewer ticks than have
    landed since: 'missing' when it saw none of the ticker, else 'changed'.

    Published and full figures come from one aggregate: a tick counts as
    published when the day's first run brought it.
    """
    t = join_bounded(ticks.withColumn("run_date", F.to_date("loaded_at")),
                     sealed_days.select("trade_date").distinct(), ["trade_date"], "left_anti")
    first = t.groupBy("trade_date").agg(F.min("run_date").alias("sealed_on"))
    published = F.col("run_date") == F.col("sealed_on")
    reading = F.struct("ts", "price")
    both = join_bounded(t, first, ["trade_date"]).groupBy("ticker", "trade_date", "sealed_on").agg(
        F.count_if(published).alias("published_readings"), F.count(F.lit(1)).alias("full_readings"),
        F.max(F.when(published, reading))["price"].alias("published_close"),
        F.max(reading)["price"].alias("full_close"))
    status = F.when(F.col("published_readings") == 0, "missing").otherwise("changed")
    return both.where("published_readings < full_readings").select(
        "ticker", "trade_date", status.alias("status"), "sealed_on", "published_readings", "full_readings",
        "published_close", "full_close")


def _week_days(days: list[dt.date]) -> list[dt.date]:
    return sorted({d - dt.timedelta(days=d.weekday()) + dt.timedelta(days=i)
                   for d in days for i in range(7)})


def refresh_recompute(spark: SparkSession, raw_batch: DataFrame, batch_id: str | Column,
                      store_path: str, bars_path: str, rejects_path: str,
                      table: str | None = None) -> list[dt.date]:
    """Apply one arrival batch in recompute mode; returns the rewritten days.

    1. The price profiles of the batch's valid ticks land in the profile store
       under ``trade_date=…/batch_id=…``; a retry of the same batch replaces
       exactly its own partitions.
    2. Every calendar week the batch touches is recomputed from the stored
       profiles, without reading earlier ticks, and its day partitions in the
       fact are replaced.
    Rejected rows go to the quarantine under their batch id. A column over
    source_file or loaded_at as ``batch_id`` applies several batches at once.
    """
    batch = batch_id if isinstance(batch_id, Column) else F.lit(batch_id)
    touched = profiles.write_batches(valid_ticks(raw_batch).withColumn("batch_id", batch), store_path)
    quarantine(tick_rejects(raw_batch).withColumn("batch_id", batch), rejects_path, "batch_id")
    if touched:
        profile = profiles.read_profile(spark, store_path, _week_days(touched))
        _write_days(B.bars_from_stats(profile_stats(profile), "calendar"), bars_path, "overwrite")
    if table:
        catalog.publish(spark, table, bars_path, schemas.DAILY_BARS, ("trade_date",))
    return touched


# ---------------------------------------------------------------- jobs


def own_table(job: str, folder: str) -> str:
    """Catalog name for the output in ``folder``, so that it replaces no other."""
    return f"{job}_{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"


def refine_daily_bars(spark: SparkSession, data_dir: str, week_mode: str = "ordinal",
                      bars_path: str | None = None, table: str | None = None) -> DataFrame:
    """Reduce raw ticks of days not refined yet (per the refined folder's
    listing) to the daily bar fact, append and publish it.

    With ``bars_path`` and ``table`` every run adds its days to one growing
    table; without them a run has a folder and a table of its own. Returns
    the bars that this run wrote.
    """
    out = fresh_dir(spark, "refine_daily_bars")
    done = processed_dates(landing.refined_objects(spark, data_dir))
    return refine_first_write_wins(spark, landing.quote_ticks(spark, data_dir), done,
                                   bars_path or f"{out}/daily_bars",
                                   f"{bars_path.rstrip('/')}_rejects" if bars_path else f"{out}/rejects", week_mode,
                                   table=table or own_table("daily_bars", out))


def refine_daily_bars_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bar job with Monday-to-Sunday weekly extremes."""
    return refine_daily_bars(spark, data_dir, week_mode="calendar")


def refine_incremental_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar written when each landing date is one first-write-wins run.

    The bars are written by trade day and read back with their run."""
    done = processed_dates(landing.refined_objects(spark, data_dir))
    bars = replay_first_write_wins(inputs.ticks(spark, data_dir), done)
    path = f"{fresh_dir(spark, 'refine_incremental_replay')}/daily_bars"
    _write_days(bars, path, "append")
    schema = StructType([*schemas.DAILY_BARS.fields, StructField("run_date", DateType())])
    return landing.read_or_empty(spark, path, schema).select(*BAR_COLUMNS, "run_date")


def refine_rejects_quarantine(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The quarantine of the daily runs: each landing date is a run whose
    rejected rows form one partition, so running it again replaces them."""
    path = path or f"{fresh_dir(spark, 'refine_rejects')}/rejects"
    rejects = tick_rejects(landing.quote_ticks(spark, data_dir)).withColumn("run_date", F.to_date("loaded_at"))
    quarantine(rejects, path, "run_date")
    return landing.read_or_empty(spark, path, rejects.schema).select("run_date", *RAW_COLUMNS, "reason")


def sealed_bar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars that daily first-write-wins runs left out or published with other
    readings than all ticks give."""
    done = processed_dates(landing.refined_objects(spark, data_dir))
    return sealed_bars_off(inputs.ticks(spark, data_dir), done)


def price_profile_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the ticks of every landing date into the stored price profiles, refresh the
    bars of the days they touch from these, and return the profile of all batches.

    With ``root``, later runs add to the store and the bars of earlier ones."""
    root = root or fresh_dir(spark, "price_profiles")
    refresh_recompute(spark, landing.quote_ticks(spark, data_dir), F.to_date("loaded_at").cast("string"), f"{root}/profiles",
                      f"{root}/daily_bars", f"{root}/rejects")
    return profiles.read_profile(spark, f"{root}/profiles")


def refine_recompute_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """The maintained fact after applying all landed ticks in recompute mode."""
    out = fresh_dir(spark, "refine_recompute_late")
    refresh_recompute(spark, landing.quote_ticks(spark, data_dir), "all", f"{out}/profiles",
                      f"{out}/daily_bars", f"{out}/rejects", table=own_table("daily_bars", out))
    return read_bars(spark, f"{out}/daily_bars")
