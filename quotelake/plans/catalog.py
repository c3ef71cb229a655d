"""Publishing tables to the session catalog."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotelake.sources.landing import path_exists

DATABASE = "quotelake"


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _location(spark: SparkSession, table: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def _plain(path: str | None) -> str:
    return (path or "").removeprefix("file:").rstrip("/")


def _same_path(a: str | None, b: str) -> bool:
    return _plain(a) == _plain(b)


def publish(spark: SparkSession, name: str, path: str, schema: StructType,
            partition_by: tuple[str, ...] = (), database: str = DATABASE,
            replace: bool = False) -> str:
    """Register Parquet data at ``path`` as ``database.name`` and make every
    written partition visible. Idempotent: publishing the same location again
    changes nothing. A table of that name at another location is re-pointed
    only with ``replace``; otherwise this raises ValueError."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    full = f"`{database}`.`{name}`"
    if spark.catalog.tableExists(f"{database}.{name}"):
        if _same_path(_location(spark, full), path):
            # The files may have been rewritten: drop cached listings first.
            spark.catalog.refreshTable(f"{database}.{name}")
            _recover(spark, f"{database}.{name}", path, partition_by)
            return f"{database}.{name}"
        if not replace:
            raise ValueError(f"{database}.{name} is registered at another location than {path}")
        spark.sql(f"DROP TABLE {full}")  # external table: only the metadata goes
    parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({_ddl(schema)}) USING parquet {parts} "
              f"LOCATION '{path}'")
    _recover(spark, f"{database}.{name}", path, partition_by)
    return f"{database}.{name}"


def _recover(spark: SparkSession, table: str, path: str, partition_by: tuple[str, ...]) -> None:
    """Make written partitions visible; a location with no data yet has none."""
    if partition_by and path_exists(spark, path):
        spark.catalog.recoverPartitions(table)


def create(spark: SparkSession, name: str, path: str, schema: StructType, partition_by: tuple[str, ...],
           database: str = DATABASE) -> None:
    """Create a partitioned table without any partition, unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({_ddl(schema)}) USING parquet "
              f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{path}'")


def add_partitions(spark: SparkSession, name: str, locations: dict[str, str], database: str = DATABASE) -> None:
    """Register the given partitions, such as ``trade_date='2026-03-10'``, at their locations. Nothing
    is listed, so the cost does not grow with the table; partitions that it has already stay."""
    for some in batched(locations.items(), 100):
        parts = " ".join(f"PARTITION ({part}) LOCATION '{path}'" for part, path in some)
        spark.sql(f"ALTER TABLE `{database}`.`{name}` ADD IF NOT EXISTS {parts}")


def publish_by_ticker(bars: DataFrame, name: str, path: str, buckets: int = 64, database: str = DATABASE) -> str:
    """Write ``bars`` to ``path`` as a table bucketed by ticker, each bucket one file in
    order of ticker and day.

    Windows, groups and joins per ticker then need no shuffle, and a lookup of one ticker
    reads one file, of which row groups of other tickers are skipped. A bucket holds whole
    tickers, a row per day each, so its size does not depend on the volume of ticks.
    """
    spark = bars.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    (bars.repartition(buckets, "ticker").write.mode("overwrite").format("parquet").option("path", path)
     .bucketBy(buckets, "ticker").sortBy("ticker", "trade_date").saveAsTable(f"`{database}`.`{name}`"))
    return f"{database}.{name}"
