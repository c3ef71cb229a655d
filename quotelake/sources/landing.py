"""Readers of the landing tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quotelake import schemas

# CSV options under which texts read back as they were written.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landing table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(schemas.LANDING_SCHEMAS[name]).parquet(table_path(data_dir, name))


def quote_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, data_dir, "quote_ticks")


def quote_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, data_dir, "quote_pages")


def portfolio_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, data_dir, "portfolio_files")


def sector_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, data_dir, "sector_rows")


def snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, data_dir, "snapshot_files")


def sector_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, data_dir, "sector_workbooks")


def refined_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_listing(spark, table_path(data_dir, "refined_objects"))


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """Read an object listing; a missing listing is an empty one.

    Only a path that does not exist means "nothing listed"; any other read
    error propagates so that a broken listing cannot make a job redo days.
    """
    try:
        df = spark.read.schema(schemas.OBJECT_LISTING).parquet(path)
        df.schema  # resolve the path now
        return df
    except AnalysisException as err:
        if (err.getCondition() or "") == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schemas.OBJECT_LISTING)
        raise


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Parquet data at ``path`` read with ``schema``; empty if the path does
    not exist yet (any other error propagates)."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema
        return df
    except AnalysisException as err:
        if (err.getCondition() or "") == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists (resolved the way a read would resolve it)."""
    try:
        spark.read.format("binaryFile").option("pathGlobFilter", "_none_").load(path)
        return True
    except AnalysisException as err:
        if (err.getCondition() or "") == "PATH_NOT_FOUND":
            return False
        raise
