"""Readers of landed files as whole-file rows (Spark's binaryFile source).

Listing and reading are distributed scans: file names and contents never
pass through the driver, and selecting only names skips reading contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.files import base_name

# Name pattern of the daily index-composition files.
COMPOSITION_GLOB = "portfolio-*.csv"


def _binary_files(spark: SparkSession, root: str, glob: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True)
            .option("pathGlobFilter", glob).load(root))


def list_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Files below ``root`` matching ``glob``: path, file_name, size_bytes,
    modified_at. File contents are not read."""
    files = _binary_files(spark, root, glob)
    return files.select("path", base_name(F.col("path")).alias("file_name"),
                        F.col("length").alias("size_bytes"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))


def read_composition_files(spark: SparkSession, root: str,
                           glob: str = COMPOSITION_GLOB) -> DataFrame:
    """Composition files below ``root`` as (path, modified_at, length,
    content), the layout the dimension operators read."""
    files = _binary_files(spark, root, glob)
    return files.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                        "length", "content")
