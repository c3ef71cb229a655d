"""Joins of a large frame with a side that is expected to be small.

Catalyst can only broadcast a side whose estimated size is small, and a side
derived from an aggregate over a large input (days already refined, one row
per day; outlier values) or built from a local list has no useful estimate,
so it would be planned as a sort-merge join that shuffles every row of the
large side. Here the small side is materialised once, its
rows and bytes are counted, and it is broadcast only when both are within their
limits; beyond them the join stays a shuffle join (with adaptive skew handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import checkpointed

# Rows and bytes (as text) a small side may have to be broadcast.
BROADCAST_ROW_LIMIT = 200_000
BROADCAST_BYTE_LIMIT = 64 << 20


def join_bounded(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
                 max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``big.join(small, on, how)``, broadcasting ``small`` only after checking
    that it has at most ``max_rows`` rows and ``max_bytes`` bytes."""
    small = checkpointed(small)
    size = F.octet_length(F.to_json(F.struct(*(F.col(f"`{name}`") for name in small.columns))))
    if small.count() <= max_rows and (small.agg(F.sum(size)).first()[0] or 0) <= max_bytes:
        small = F.broadcast(small)
    return big.join(small, on, how)
