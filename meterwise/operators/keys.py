"""Look up a small batch's keys in a large stored table without shuffling the table.

An anti join of a batch against a stored table shuffles both sides when the
stored side is large.  Instead the stored keys are first narrowed with a semi
join against the batch keys, broadcast when their size is within the checked
bound, so the stored table is only scanned and filtered; the batch is then
tested against that small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterwise.operators.broadcast import bounded_broadcast


def stored_matches(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """The distinct ``keys`` of ``stored`` that also occur in ``batch``."""
    wanted = bounded_broadcast(batch.select(*keys).distinct())
    return stored.select(*keys).join(wanted, keys, "left_semi").distinct()
