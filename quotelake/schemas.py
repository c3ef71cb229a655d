"""Explicit schemas of the landing tables and of the published tables.

Raw data is never schema-inferred: every reader passes one of these, so a
drifting file fails loudly instead of silently changing column types.
"""

from pyspark.sql.types import (BinaryType, DateType, DoubleType,
                               IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Snapshot rows as the collectors land them: one row per price reading.
QUOTE_TICKS = _schema(
    ("source_file", StringType()), ("row_index", LongType()),
    ("date", StringType()), ("codigo", StringType()),
    ("price", DoubleType()), ("loaded_at", TimestampNTZType()))

# Fetched quote pages, one row per fetch.
QUOTE_PAGES = _schema(
    ("page_id", LongType()), ("ticker", StringType()),
    ("fetched_at", TimestampNTZType()), ("url", StringType()),
    ("http_status", IntegerType()), ("html", StringType()))

# Whole files with their bytes: index compositions, snapshots, workbooks.
LANDED_FILES = _schema(
    ("path", StringType()), ("modified_at", TimestampNTZType()),
    ("length", LongType()), ("content", BinaryType()))
PORTFOLIO_FILES = LANDED_FILES

# Rows of the sector-classification sheet.
SECTOR_ROWS = _schema(
    ("source_file", StringType()), ("row_no", IntegerType()),
    ("sector", StringType()), ("subsector", StringType()),
    ("segment", StringType()), ("trading_name", StringType()),
    ("issuer_code", StringType()), ("listing_segment", StringType()))

# Listing of an object-store folder.
OBJECT_LISTING = _schema(
    ("object_key", StringType()), ("size_bytes", LongType()),
    ("last_modified", TimestampNTZType()))

LANDING_SCHEMAS = {
    "quote_ticks": QUOTE_TICKS,
    "quote_pages": QUOTE_PAGES,
    "portfolio_files": PORTFOLIO_FILES,
    "snapshot_files": LANDED_FILES,
    "sector_workbooks": LANDED_FILES,
    "sector_rows": SECTOR_ROWS,
    "refined_objects": OBJECT_LISTING,
}

# Typed ticks after validation.
TICKS = _schema(
    ("source_file", StringType()), ("row_index", LongType()),
    ("ticker", StringType()), ("ts", TimestampNTZType()),
    ("trade_date", DateType()), ("price", DoubleType()),
    ("loaded_at", TimestampNTZType()))

# The daily bar fact, in published column order.
DAILY_BARS = _schema(
    ("ticker", StringType()), ("trade_date", DateType()),
    ("weekday", StringType()), ("n_readings", LongType()),
    ("price_min", DoubleType()), ("price_max", DoubleType()),
    ("price_mean", DoubleType()), ("price_median", DoubleType()),
    ("price_std", DoubleType()), ("open_price", DoubleType()),
    ("close_price", DoubleType()), ("change_pct", DoubleType()),
    ("week_no", IntegerType()), ("week_min", DoubleType()),
    ("week_max", DoubleType()))

DAILY_BAR_COLUMNS = [f.name for f in DAILY_BARS.fields]

# The instrument dimension, in published column order.
INSTRUMENTS = _schema(
    ("ticker", StringType()), ("company", StringType()),
    ("share_class", StringType()), ("class_suffix", StringType()),
    ("governance_tier", StringType()), ("index_shares", DoubleType()),
    ("index_weight_pct", DoubleType()), ("sector", StringType()),
    ("subsector", StringType()), ("segment", StringType()))

INSTRUMENT_COLUMNS = [f.name for f in INSTRUMENTS.fields]

# Quote extracted from one page.
QUOTE_TICK = _schema(
    ("page_id", LongType()), ("ticker", StringType()),
    ("ts", TimestampNTZType()), ("price", DoubleType()))
