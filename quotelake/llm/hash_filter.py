"""Sets of hashes in an array of fixed size, to be shipped to every task.

A hash that was put in is always found again. One that was not may be found as well,
the more often the fuller the array is, so a filter may only spare work.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 24


def slot_filter(slots: DataFrame, size: int = SLOTS) -> np.ndarray:
    """``size`` truth values, true at every slot in the column ``slot``; size is a multiple of 64."""
    # 64 slots to a row, so the driver gets a bounded number of rows.
    rows = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toPandas()
    words = np.zeros(size // 64, dtype="<i8")
    words[rows["at"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64)
    return np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
