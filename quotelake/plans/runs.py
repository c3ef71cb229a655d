"""Daily runs of the bar job with a ledger, each published all or nothing.

The bars of a run go to a folder that nobody reads yet. The run counts once its
rows stand in the ledger, which is a single small file and so appears at once; only
then are its days sealed and visible. A run that was killed before leaves a folder
that the next attempt replaces. Several landing dates that are still to be run are
computed in one pass and finished together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.operators.files import processed_dates
from quotelake.operators.ticks import classify, valid_ticks
from quotelake.plans import catalog
from quotelake.plans.refine import own_table, replay_first_write_wins
from quotelake.session import fresh_dir
from quotelake.sources import landing

LEDGER_COLUMNS = ["run_date", "n_rows", "n_rejected", "n_ignored", "n_used", "n_days", "n_bars"]
_LEDGER_SCHEMA = ("run_date date, n_rows bigint, n_rejected bigint, n_ignored bigint, n_used bigint, n_days bigint, "
                  "n_bars bigint, attempt string")
_BARS_SCHEMA = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schemas.DAILY_BARS)}, run_date date, attempt string"


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row for each finished run: its input rows by what became of them, and its output."""
    return landing.read_or_empty(spark, f"{root}/ledger", _LEDGER_SCHEMA)


def read_bars(spark: SparkSession, root: str) -> DataFrame:
    """The bars of all finished runs, with the ``run_date`` that wrote them."""
    finished = [r[0] for r in read_ledger(spark, root).select("attempt").distinct().collect()]
    bars = landing.read_or_empty(spark, f"{root}/daily_bars", _BARS_SCHEMA)
    return bars.where(F.col("attempt").isin(finished)).select(*schemas.DAILY_BAR_COLUMNS, "run_date")


def ledger_rows(raw: DataFrame, sealed: DataFrame, bars: DataFrame) -> DataFrame:
    """What became of the rows of each run, given the days sealed before and the bars that the runs gave.

    The rows are first counted by run and trade day, so only these counts are joined.
    """
    counts = (classify(raw).withColumn("trade_date", F.when(F.col("reject_reason").isNull(), F.to_date("ts")))
              .groupBy(F.to_date("loaded_at").alias("run_date"), "trade_date").agg(F.count("*").alias("n")))
    written = bars.groupBy("run_date", "trade_date").agg(F.count("*").alias("bars"))
    fates = counts.join(written, ["run_date", "trade_date"], "left")
    used, rejected = F.col("bars").isNotNull(), F.col("trade_date").isNull()

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return fates.groupBy("run_date").agg(
        F.sum("n").alias("n_rows"), total(rejected).alias("n_rejected"), total(~rejected & ~used).alias("n_ignored"),
        total(used).alias("n_used"), F.count_if(used).alias("n_days"), F.coalesce(F.sum("bars"), F.lit(0)).alias("n_bars"))


def run_pending(spark: SparkSession, raw: DataFrame, done_days: DataFrame, root: str, table: str | None = None,
                before: dt.date | None = None) -> None:
    """Run every landing date of ``raw`` that has not been run yet.

    ``done_days`` were refined elsewhere. A date is run once, so leave out the one that is
    still landing with ``before``. With ``table``, the days of finished runs are partitions of that
    catalog table; a call adds its own days only, whatever the history.
    """
    last = read_ledger(spark, root).agg(F.max("run_date"), F.max("attempt")).first()
    if last[0]:
        raw = raw.where(F.col("loaded_at") >= F.lit(dt.datetime.combine(last[0] + dt.timedelta(days=1), dt.time())))
    if before:
        raw = raw.where(F.col("loaded_at") < F.lit(dt.datetime.combine(before, dt.time())))
    first = raw.agg(F.min("loaded_at")).first()[0]
    if first:
        # Named after its first run, an attempt replaces what a killed one left.
        attempt = f"from-{first.date()}"
        sealed = done_days.select("trade_date").unionByName(read_bars(spark, root).select("trade_date")).distinct()
        path = f"{root}/daily_bars/attempt={attempt}"
        (replay_first_write_wins(valid_ticks(raw), sealed).repartition("trade_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("trade_date").parquet(path))
        bars = landing.read_or_empty(spark, path, _BARS_SCHEMA)
        _finish(ledger_rows(raw, sealed, bars), f"{root}/ledger/attempt={attempt}")
    if table:
        # The last finished attempt may have been killed before it was registered.
        _register(spark, root, table, attempt if first else last[1])


def _finish(rows: DataFrame, path: str) -> None:
    rows.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def _register(spark: SparkSession, root: str, table: str, attempt: str | None) -> None:
    catalog.create(spark, table, f"{root}/daily_bars", schemas.DAILY_BARS, ("trade_date",))
    if attempt:
        path = f"{root}/daily_bars/attempt={attempt}"
        days = landing.read_or_empty(spark, path, _BARS_SCHEMA).select("trade_date").distinct().collect()
        catalog.add_partitions(spark, table, {f"trade_date='{d}'": f"{path}/trade_date={d}" for d, in sorted(days)})


def refine_run_ledger(spark: SparkSession, data_dir: str, root: str | None = None, table: str | None = None) -> DataFrame:
    """Run the bar job for every landing date that is still to be run, and account for all runs."""
    root = root or fresh_dir(spark, "refine_runs")
    run_pending(spark, landing.quote_ticks(spark, data_dir), processed_dates(landing.refined_objects(spark, data_dir)), root,
                table or own_table("run_bars", root))
    return read_ledger(spark, root).select(LEDGER_COLUMNS)
