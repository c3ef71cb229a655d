"""The analysts' statements over the published catalog tables.

They run through Spark SQL against ``<database>.daily_bars`` and
``<database>.instruments`` (see ``catalog.publish``); day and sector are
bound as named parameters, so the day filter prunes fact partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quotelake.plans.catalog import DATABASE

FACT_ROW_COUNT = "SELECT count(*) AS n_rows FROM {db}.daily_bars"
FACT_DATE_RANGE = ("SELECT min(trade_date) AS min_date, max(trade_date) AS max_date "
                   "FROM {db}.daily_bars")
FACT_DAY_LISTING = "SELECT * FROM {db}.daily_bars WHERE trade_date = :day ORDER BY ticker"
FACT_PREVIEW = "SELECT * FROM {db}.daily_bars LIMIT 5"
DIMENSION_ROW_COUNT = "SELECT count(*) AS n_rows FROM {db}.instruments"
DIMENSION_PREVIEW = "SELECT * FROM {db}.instruments LIMIT 5"

STATEMENTS = {
    "fact_row_count": FACT_ROW_COUNT,
    "fact_date_range": FACT_DATE_RANGE,
    "fact_day_listing": FACT_DAY_LISTING,
    "fact_preview": FACT_PREVIEW,
    "dimension_row_count": DIMENSION_ROW_COUNT,
    "dimension_preview": DIMENSION_PREVIEW,
}


def run_statement(spark: SparkSession, name: str, database: str = DATABASE,
                  day: dt.date | None = None, sector: str | None = None) -> DataFrame:
    """Run one of the analysts' statements by name."""
    text = STATEMENTS[name].format(db=f"`{database}`")
    args = {k: v for k, v in {"day": day, "sector": sector}.items() if f":{k}" in text}
    return spark.sql(text, args=args) if args else spark.sql(text)
