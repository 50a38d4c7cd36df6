"""Resolve re-sent form posts into one request each.

Web forms can post the same request more than once.  Copies of a request_id
that agree in every field are one request, timed by their earliest arrival; a
request_id whose copies disagree is rejected.  One aggregation per request_id
decides both: the smallest and largest struct of the fields are equal exactly
when all copies agree (NULL fields compare equal to each other).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_copies(batch: DataFrame, fields: list[str], key: str = "request_id",
                   time: str = "received_at") -> tuple[DataFrame, DataFrame]:
    """(requests, conflicts): one row per agreeing request_id, and the disagreeing ids.

    ``requests`` has ``key``, ``fields`` and ``time`` (the earliest copy);
    ``conflicts`` has ``key`` and ``reason``.
    """
    body = F.struct(*fields)
    grouped = batch.groupBy(key).agg(F.min(body).alias("_lo"), F.max(body).alias("_hi"),
                                     F.min(time).alias(time))
    agree = grouped.where(F.col("_lo").eqNullSafe(F.col("_hi")))
    requests = agree.select(key, *[F.col(f"_lo.{f}").alias(f) for f in fields], time)
    conflicts = (grouped.where(~F.col("_lo").eqNullSafe(F.col("_hi")))
                 .select(key, F.lit("conflicting copies").alias("reason")))
    return requests, conflicts
