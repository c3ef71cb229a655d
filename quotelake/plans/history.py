"""Histories kept as tables: index membership and sector classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import dimension as D
from quotelake.plans import catalog, inputs
from quotelake.plans.refine import own_table
from quotelake.session import checkpointed, fresh_dir
from quotelake.sources import landing
from quotelake.sources.workbook import CLASSIFICATION_COLUMNS, workbook_rows

_LISTINGS_SCHEMA = "ticker string, as_of_date date"
_LINES_SCHEMA = "ticker string, company string, issuer_code string, as_of_date date"
_CLASSES_SCHEMA = "issuer_code string, sector string, subsector string, segment string, edition date"


def _replace(rows: DataFrame, day: str, path: str) -> None:
    """Store ``rows`` by ``day``, replacing the days they cover."""
    (rows.hint("rebalance", day).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day)
     .parquet(path))


def merge_into_history(spark: SparkSession, files: DataFrame, history_path: str) -> DataFrame:
    """Merge composition files into a membership history, in any order.

    The table keeps who was listed on each file day; a file replaces its own
    day, so merging it again changes nothing and a late one falls into place.
    From these few narrow rows the runs are closed and opened anew.
    """
    listings, runs = f"{history_path}/listings", f"{history_path}/runs"
    # A row without a ticker stands for the file itself, which may list nobody.
    listed = D.constituents(files).where("as_of_date IS NOT NULL").select("ticker", "as_of_date").distinct()
    _replace(listed.unionByName(D.composition_days(files), allowMissingColumns=True), "as_of_date", listings)
    stored = landing.read_or_empty(spark, listings, _LISTINGS_SCHEMA)
    # Checkpointed, the result stays readable when a later merge replaces the table.
    history = checkpointed(D.membership_history(stored.where("ticker IS NOT NULL"), stored))
    history.write.mode("overwrite").parquet(runs)
    return history


def constituent_history(spark: SparkSession, data_dir: str, history_path: str | None = None) -> DataFrame:
    """Merge the landed composition files into the membership history and
    return it: one row per ticker and run of consecutive files."""
    return merge_into_history(spark, landing.portfolio_files(spark, data_dir),
                              history_path or fresh_dir(spark, "constituent_history"))


def import_taxonomy_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned issuer hierarchy of every classification workbook; rows
    without any value are dropped."""
    return taxonomy_editions(landing.sector_workbooks(spark, data_dir))


def taxonomy_editions(workbooks: DataFrame) -> DataFrame:
    """The cleaned issuer hierarchy of each of the given workbooks."""
    rows = workbook_rows(workbooks)
    return D.taxonomy(rows.dropna("all", subset=CLASSIFICATION_COLUMNS)).select(
        "source_file", "row_no", "issuer_code", "trading_name", *D.HIERARCHY)


def classification_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each issuer was classified under which sector, subsector and segment."""
    return D.classification_history(import_taxonomy_workbooks(spark, data_dir),
                                    landing.sector_workbooks(spark, data_dir).select("path"))


def merge_instruments(spark: SparkSession, files: DataFrame, workbooks: DataFrame, root: str, table: str) -> DataFrame:
    """Merge composition files and classification workbooks into the versioned instrument
    dimension below ``root``, published as ``table``, in any order.

    The stored lines and classifications keep one partition per file day and edition, so merging a
    file again changes nothing. The versions, few rows, are closed and opened anew from these.
    """
    lines, classes = f"{root}/lines", f"{root}/classes"
    # Rows without a ticker or an issuer stand for the file itself, which may be empty.
    listed = D.constituents(files).where("as_of_date IS NOT NULL").select("ticker", "company", "issuer_code", "as_of_date").distinct()
    _replace(listed.unionByName(D.composition_days(files), allowMissingColumns=True), "as_of_date", lines)
    classified = D.edition_listings(taxonomy_editions(workbooks)).where("edition IS NOT NULL")
    _replace(classified.unionByName(D.workbook_editions(workbooks), allowMissingColumns=True), "edition", classes)
    stored, known = landing.read_or_empty(spark, lines, _LINES_SCHEMA), landing.read_or_empty(spark, classes, _CLASSES_SCHEMA)
    versions = checkpointed(D.instrument_versions(stored.where("ticker IS NOT NULL"), stored, known.where("issuer_code IS NOT NULL"),
                                                  known.select("edition").distinct()))
    versions.coalesce(1).write.mode("overwrite").parquet(f"{root}/versions")
    catalog.publish(spark, table, f"{root}/versions", versions.schema)
    return versions


def instrument_versions(spark: SparkSession, data_dir: str, root: str | None = None, table: str | None = None) -> DataFrame:
    """Which company and classification each ticker had, and between which composition files."""
    root = root or fresh_dir(spark, "instrument_versions")
    return merge_instruments(spark, landing.portfolio_files(spark, data_dir), landing.sector_workbooks(spark, data_dir), root,
                             table or own_table("instrument_versions", root))


def bars_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily move with the classification and index weight that held on its own day."""
    # One row per ticker and day, used for the list of days as well.
    moves = checkpointed(inputs.moves(spark, data_dir).withColumn("issuer_code", F.substring("ticker", 1, 4)))
    workbooks, files = landing.sector_workbooks(spark, data_dir), landing.portfolio_files(spark, data_dir)
    classified = D.classified_at(moves, "trade_date", D.edition_listings(taxonomy_editions(workbooks)), D.workbook_editions(workbooks))
    weights = D.first_weight_per_file(D.constituents(files)).withColumn("listed", F.lit(True))
    force = D.in_force(moves, D.composition_days(files), "trade_date", "as_of_date")
    return classified.join(force, "trade_date", "left").join(weights, ["as_of_date", "ticker"], "left").select(
        "ticker", "trade_date", "open_price", "close_price", "change_pct", *D.HIERARCHY,
        F.coalesce("listed", F.lit(False)).alias("is_constituent"), F.col("weight").alias("index_weight_pct"))
