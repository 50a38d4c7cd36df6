"""Size checks: broadcast a join side only when small, and deal large tables into enough tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest estimated size, in bytes, of a side shipped whole to every task.
BROADCAST_BYTE_LIMIT = 8 * 1024 * 1024

#: Bytes of stored table that one task should get, so that its memory doesn't grow with the table.
TASK_BYTES = 4 * 1024 * 1024

#: Estimates from here on are Spark's "unknown".
UNKNOWN_BYTES = 2 ** 50


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (for a file scan, the bytes of its files)."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its estimated size is at most ``max_bytes``.

    The check uses the same statistics as Spark's automatic broadcast choice,
    read from the optimized plan without running a job.  Above the bound the
    frame is returned unhinted and Spark plans a shuffle join (adaptive
    execution may still broadcast it if its run-time size proves small).
    """
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys`` into parts of about ``TASK_BYTES``, however large it is."""
    size = estimated_bytes(df)
    if size >= UNKNOWN_BYTES:
        return df.repartition(*keys)
    return df.repartition(size // TASK_BYTES + 1, *keys)
