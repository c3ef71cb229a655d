"""Expressions over landed file names.

Snapshot files are named ``<collector>/file-YYYY-MM-DD-HH-MM.csv`` after the
end of their sweep, truncated to the minute. The day in the name is the
file day; it can differ from the day of the readings inside near midnight.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SNAPSHOT_NAME = r"(?:^|/)file-(\d{4}-\d{2}-\d{2})-(\d{2})-(\d{2})\.csv\z"
# Compacted daily files in the collection folder.
DAILY_NAME = r"(?:^|/)daily-quotes-\d{4}-\d{2}-\d{2}\.parquet\z"


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def collector(path: Column) -> Column:
    """Folder part of a snapshot path (before its last '/')."""
    return F.when(path.contains("/"), F.regexp_extract(path, r"^(.*)/[^/]*$", 1))


def file_day(path: Column) -> Column:
    """Date carried by a snapshot file name, or null for other names."""
    # Jobs do this for every row: the pattern fits at the start of the name, instead of being tried all along the path,
    # and the plain cast needs no formatter.
    return F.regexp_extract(base_name(path), SNAPSHOT_NAME, 1).try_cast("date")


def sweep_end(path: Column) -> Column:
    """Sweep end time of a snapshot file (name date and minute, zero seconds)."""
    stamp = F.concat_ws(" ", F.regexp_extract(path, SNAPSHOT_NAME, 1),
                        F.concat_ws(":", F.regexp_extract(path, SNAPSHOT_NAME, 2),
                                    F.regexp_extract(path, SNAPSHOT_NAME, 3), F.lit("00")))
    return F.when(path.rlike(SNAPSHOT_NAME),
                  stamp.try_cast("timestamp_ntz"))


def strict_date(text: Column) -> Column:
    """Text written exactly YYYY-MM-DD that is a real calendar date, else null."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"),
                  F.try_to_date(text, "yyyy-MM-dd"))


def daily_file_day(path: Column) -> Column:
    """Day of a compacted daily file such as ``valores-acoes-2026-03-09.parquet``."""
    return strict_date(F.regexp_extract(base_name(path), r"(\d{4}-\d{2}-\d{2})", 1))
