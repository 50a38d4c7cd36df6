"""Latest value per key in a feed that re-sends rows.

:func:`dedupe_readings` settles re-sends for the whole feed, which shuffles all of it.
:func:`readings_as_of` needs only one row per meter, so it filters by the latest cutoff at the scan
and keeps one candidate per meter in each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.operators.broadcast import dealt_by
from meterwise.operators.sequence import time_slice


#: Days in the slices that resolved readings are dealt by: few slices for a usual meter, many for one
#: that sends much of the feed.
READING_SLICE_DAYS = 28


def sliced_readings(readings: DataFrame) -> DataFrame:
    """One row per (meter_id, reading_date) with a non-NULL value, dealt by meter and ``slice`` of time.

    The row with the latest ``received_at`` gives the value (ties: the largest).
    The readings are shuffled and sorted once, in parts that don't grow with the
    feed; windows by meter and slice in order of time need neither again.
    ``slice`` is never NULL, so joins on it add no filter of their own and can
    all read the same shuffle.
    """
    rows = readings.where(F.col("reading_value").isNotNull() & F.col("reading_date").isNotNull()).select(
        "meter_id", "reading_date", "reading_value", "received_at",
        F.coalesce(time_slice("reading_date", READING_SLICE_DAYS), F.lit(0)).alias("slice"))
    in_order = Window.partitionBy("meter_id", "slice").orderBy("reading_date", "received_at", "reading_value")
    return (dealt_by(rows, "meter_id", "slice").withColumn("_next", F.lead("reading_date").over(in_order))
            .where("_next IS NULL OR _next > reading_date").drop("_next"))


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """The rows of :func:`sliced_readings` without their slice."""
    return sliced_readings(readings).drop("slice")


def readings_as_of(readings: DataFrame, cutoffs: dict[str, Column]) -> DataFrame:
    """Per meter, the latest reading at or before each cutoff.

    ``cutoffs`` maps an output prefix to a constant timestamp column.  The result has
    ``meter_id`` and, per prefix ``p``, ``p_date`` and ``p_value`` (NULL when
    the meter has no reading at or before that cutoff); meters without a reading at
    or before the latest cutoff have no row.  NULL values are ignored; re-sent rows of
    one (meter, time) resolve as in :func:`dedupe_readings`, because a maximum of
    (date, arrival, value) compares its fields in that order.
    """
    bounds = list(cutoffs.values())
    last = F.greatest(*bounds) if len(bounds) > 1 else bounds[0]
    known = readings.where(F.col("reading_value").isNotNull() & (F.col("reading_date") <= last))
    candidate = F.struct("reading_date", "received_at", "reading_value")
    latest = known.groupBy("meter_id").agg(
        *[F.max(F.when(F.col("reading_date") <= cut, candidate)).alias(f"_{p}")
          for p, cut in cutoffs.items()])
    fields = [F.col(f"_{p}.{field}").alias(f"{p}_{name}") for p in cutoffs
              for field, name in (("reading_date", "date"), ("reading_value", "value"))]
    return latest.select("meter_id", *fields)
