"""Reports over the daily fact and the instrument dimension."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.operators import dimension as D
from quotelake.operators import reports as R
from quotelake.plans import catalog, inputs
from quotelake.session import checkpointed, stable_dir
from quotelake.sources import landing

# The sector and day the historical sector report was written for.
REPORT_SECTOR = "Financeiro"
REPORT_DAY = dt.date(2026, 3, 10)
# The day of the historical one-day listing (a Sunday).
LISTING_DAY = dt.date(2026, 3, 8)
# Texts may hold line breaks and quotation marks.
_REPORT_CSV = {"header": True, "multiLine": True, "escape": '"', **landing.KEEP_SPACES}


def daily_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, close and change per ticker and day over all valid ticks."""
    return inputs.moves(spark, data_dir)


def sector_day_report(spark: SparkSession, data_dir: str, sector: str = REPORT_SECTOR,
                      day: dt.date = REPORT_DAY) -> DataFrame:
    """How each stock of one sector moved on one day.

    The day filter is applied to the raw text before the aggregate, so only
    that day's ticks are reduced; the sector filter is applied to the small
    dimension before the join.
    """
    return R.sector_day(inputs.moves(spark, data_dir, [day]), inputs.instruments(spark, data_dir),
                        sector, day)


def export_sector_report(spark: SparkSession, data_dir: str, results_dir: str | None = None,
                         sector: str = REPORT_SECTOR, day: dt.date = REPORT_DAY) -> DataFrame:
    """Write the sector-day report as CSV with a header, replacing an earlier
    export of the same report, and return it read back with its schema."""
    slug = re.sub(r"[^0-9A-Za-z]+", "_", sector).strip("_") or "sector"
    target = results_dir or f"{stable_dir(spark, 'results')}/sector_day_report/{slug}_{day}"
    report = sector_day_report(spark, data_dir, sector, day)
    # One small CSV per report: the report is one row per stock of a sector.
    report.repartition(1).write.mode("overwrite").options(**_REPORT_CSV).csv(target)
    schema = ("ticker string, company string, sector string, subsector string, segment string, "
              "trade_date date, open_price double, close_price double, change_pct double")
    return spark.read.schema(schema).options(**_REPORT_CSV).csv(target)


def fact_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the daily bar fact (ticker-days over all valid ticks)."""
    return inputs.fact(spark, data_dir).agg(F.count(F.lit(1)).alias("n_rows"))


def dimension_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the instrument dimension."""
    return inputs.instruments(spark, data_dir).agg(F.count(F.lit(1)).alias("n_rows"))


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last trade day of the fact."""
    return inputs.fact(spark, data_dir).agg(F.min("trade_date").alias("min_date"),
                                           F.max("trade_date").alias("max_date"))


def day_listing(spark: SparkSession, data_dir: str, day: dt.date = LISTING_DAY) -> DataFrame:
    """All fact columns for one day, by ticker; only that day's calendar week
    of ticks is read."""
    return inputs.fact(spark, data_dir, [day]).orderBy("ticker")


def fact_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Any five rows of the fact; only the weeks and tickers of some ticker-days are reduced to bars."""
    some = inputs.ticks(spark, data_dir).select("ticker", "trade_date").distinct().limit(n).collect()
    bars = inputs.fact(spark, data_dir, sorted({r["trade_date"] for r in some}))
    return bars.where(F.col("ticker").isin([r["ticker"] for r in some])).limit(n)


def dimension_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Any five rows of the dimension."""
    return inputs.instruments(spark, data_dir).limit(n)


def ticker_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First open, last close, period change and extremes per ticker."""
    return R.period_summary(inputs.fact(spark, data_dir))


def top_movers_per_day(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k biggest gainers of every trade day (ties by ticker)."""
    return R.top_movers(inputs.moves(spark, data_dir), k)


def bars_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily bar with its company, classification and index weight."""
    return R.enrich(inputs.fact(spark, data_dir), inputs.instruments(spark, data_dir))


def sector_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and day: members with a bar, priced members, average change,
    and how many moved up or down."""
    return R.sector_breadth(inputs.moves(spark, data_dir), inputs.instruments(spark, data_dir))


def index_weighted_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted daily change of the constituents of each composition file."""
    weights = D.first_weight_per_file(inputs.constituents(spark, data_dir))
    return R.index_move(weights, inputs.moves(spark, data_dir))


def index_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Theoretical index level of every composition day."""
    return R.index_levels(inputs.constituents(spark, data_dir), D.divisors(landing.portfolio_files(spark, data_dir)),
                          inputs.moves(spark, data_dir))


def ticker_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each ticker moves with the index."""
    # One row per ticker and day, used on both sides.
    moves = checkpointed(inputs.moves(spark, data_dir))
    weights = D.first_weight_per_file(inputs.constituents(spark, data_dir))
    return R.betas(moves, R.index_move(weights, moves))


def register_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and publish the fact (day-partitioned) and the dimension, then
    report what SQL users see through the catalog."""
    out = stable_dir(spark, "tables")
    bars_path, dim_path = f"{out}/daily_bars", f"{out}/instruments"
    # A full rebuild: static overwrite replaces every day, including days
    # that no longer have ticks.
    (inputs.fact(spark, data_dir).repartition("trade_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("trade_date").parquet(bars_path))
    inputs.instruments(spark, data_dir).repartition(1).write.mode("overwrite").parquet(dim_path)
    bars_table = catalog.publish(spark, "daily_bars", bars_path, schemas.DAILY_BARS,
                                 ("trade_date",), replace=True)
    dim_table = catalog.publish(spark, "instruments", dim_path, schemas.INSTRUMENTS, replace=True)
    return _table_summary(spark, bars_table, dim_table)


def _table_summary(spark: SparkSession, bars_table: str, dim_table: str) -> DataFrame:
    bars = spark.table(bars_table).agg(
        F.lit("daily_bars").alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("trade_date").alias("n_partitions"))
    dim = spark.table(dim_table).agg(
        F.lit("instruments").alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
        F.lit(None).cast("bigint").alias("n_partitions"))
    return bars.unionByName(dim)


def build_instruments(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build the instrument dimension, overwrite its table and publish it."""
    path = target or f"{stable_dir(spark, 'tables')}/instruments"
    inputs.instruments(spark, data_dir).repartition(1).write.mode("overwrite").parquet(path)
    table = catalog.publish(spark, "instruments", path, schemas.INSTRUMENTS, replace=True)
    return spark.table(table)


def build_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed constituent lines of all composition files. Lines with an empty label or an
    unparsable number are reported in ``results/constituent_issues``."""
    issues = D.constituent_issues(inputs.constituents(spark, data_dir))
    issues.coalesce(1).write.mode("overwrite").parquet(f"{stable_dir(spark, 'results')}/constituent_issues")
    return inputs.constituents(spark, data_dir).select(*D.CONSTITUENT_COLUMNS)


def constituent_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constituent lines with empty labels or unparsable numbers."""
    return D.constituent_issues(inputs.constituents(spark, data_dir))


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each sector, subsector and segment value occurs in the
    cleaned hierarchy."""
    return D.category_frequencies(inputs.taxonomy(spark, data_dir))


def build_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned, forward-filled issuer hierarchy."""
    return inputs.taxonomy(spark, data_dir)


def taxonomy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct issuers and categories per level of the hierarchy."""
    return D.taxonomy_profile(inputs.taxonomy(spark, data_dir))


def share_label_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct share-type label with its class, suffix and tier."""
    return D.label_split(inputs.constituents(spark, data_dir))


def distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers to quote: those of the latest composition file."""
    return inputs.latest_constituents(spark, data_dir).select("ticker").distinct()


def quote_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote-page URL of every ticker to quote."""
    return D.quote_urls(distinct_tickers(spark, data_dir))


def unmatched_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest tickers whose issuer has no classification row or several."""
    return D.unmatched(inputs.latest_constituents(spark, data_dir), inputs.taxonomy(spark, data_dir))


def portfolio_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per composition file: do quantities and weights add up to the footer?"""
    return D.portfolio_totals(landing.portfolio_files(spark, data_dir)).select(
        "as_of_date", "n_lines", "sum_shares", "footer_shares", "weight_sum", "balanced")


def weight_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight change of each ticker between consecutive composition files."""
    return D.weight_changes(inputs.constituents(spark, data_dir), D.composition_days(landing.portfolio_files(spark, data_dir)))


def sector_weight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index weight held by each sector on each composition day."""
    return D.sector_weight_totals(inputs.constituents(spark, data_dir),
                                  inputs.taxonomy(spark, data_dir))
