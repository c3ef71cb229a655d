"""Readings inside landed snapshot CSV files.

Collectors disagree on column order, line ends and the unnamed line-number
column, so columns are found by name. Files are decoded on the executors,
one file at a time.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READING_COLUMNS = ["date", "codigo", "price"]


def file_readings(content: bytes) -> list[list[str | None]]:
    """[line number from 0, date, codigo, price] of every data line. An empty
    field is None, a quoted empty text stays; a file whose first line lacks
    one of the names holds no readings."""
    lines = csv.reader(io.StringIO(content.decode("utf-8-sig", "replace"), newline=""), quoting=csv.QUOTE_NOTNULL)
    header = next(lines, [])
    if not set(READING_COLUMNS) <= set(header):
        return []
    places = [header.index(name) for name in READING_COLUMNS]
    filled = (line for line in lines if line)
    return [[number, *(line[i] if i < len(line) else None for i in places)] for number, line in enumerate(filled)]


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, modified_at, content in batch.itertuples(index=False):
            rows = pd.DataFrame(file_readings(content), columns=["row_index", *READING_COLUMNS])
            yield rows.assign(source_file=path, loaded_at=modified_at)


def snapshot_readings(files: DataFrame) -> DataFrame:
    """Raw snapshot rows of whole ``files`` (path, modified_at, content), in
    the layout of the landed ticks."""
    schema = "row_index bigint, date string, codigo string, price string, source_file string, loaded_at timestamp_ntz"
    rows = files.select("path", "modified_at", "content").mapInPandas(_decode, schema)
    return rows.select("source_file", "row_index", "date", "codigo", F.col("price").try_cast("double").alias("price"),
                       "loaded_at")


def read_snapshot_files(spark: SparkSession, root: str, names: str = "file-*.csv") -> DataFrame:
    """Raw rows of the snapshot CSVs below ``root`` whose names match the pattern ``names``."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", names).load(root))
    return snapshot_readings(files.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                                          "content"))
