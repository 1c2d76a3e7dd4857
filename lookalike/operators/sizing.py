"""Size checks that decide between a broadcast and a shuffle join.

A side is broadcast only after counting it: the count is the proof that its
size is bounded. Larger sides fall back to a shuffle join, where adaptive
query execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated in-memory size of a side that may be broadcast.
BROADCAST_BYTES = 64 * 1024 * 1024


def small_enough(df: DataFrame, row_bytes: int, limit_bytes: int = BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``limit_bytes / row_bytes`` rows (checked by a count)."""
    max_rows = max(1, limit_bytes // max(1, row_bytes))
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, row_bytes: int, limit_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its counted size fits, else ``df`` unchanged."""
    return F.broadcast(df) if small_enough(df, row_bytes, limit_bytes) else df
