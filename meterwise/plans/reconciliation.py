"""Measured against billed consumption, to find usage that was never billed or billed twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.plans.readings import RESOLVED_READINGS_SQL
from meterwise.sources.tables import Tables

#: Parts into which each meter's bills are dealt, so that a meter with very many bills is no task's own.
PARTS = 16


def register_ends(readings: DataFrame) -> DataFrame:
    """The ``first`` and the ``last`` reading of each meter; ``first.value`` is negated.

    Re-sent readings count with the value that arrived last (ties: the largest).  Both ends come from one pass
    that keeps a candidate per meter in each task.
    """
    age = F.expr("-timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', received_at)")
    return readings.where("reading_value IS NOT NULL").groupBy("meter_id").agg(
        F.min(F.struct("reading_date", age.alias("age"), (-F.col("reading_value")).alias("value"))).alias("first"),
        F.max(F.struct("reading_date", "received_at", "reading_value")).alias("last"))


def measured_spans(readings: DataFrame) -> DataFrame:
    """Per meter with at least two reading dates: the first and the last, and the usage between them."""
    return register_ends(readings).where("first.reading_date < last.reading_date").select(
        "meter_id", F.col("first.reading_date").alias("first_read"), F.col("last.reading_date").alias("last_read"),
        (F.col("last.reading_value") + F.col("first.value")).cast("decimal(13,2)").alias("metered"))


def billed_vs_metered(t: Tables) -> DataFrame:
    """Per meter: what it measured from its first to its last reading, and what was billed in that time.

    A bill belongs to the time after the first reading up to the last one.  Meters with fewer than two reading dates have no
    measured usage, and all their bills count.  ``unbilled`` is negative where more was billed than measured.
    """
    meters = t.meter.select("meter_id").join(measured_spans(t.reading), "meter_id", "left")
    part = F.pmod(F.xxhash64("bill_id"), F.lit(PARTS))
    bills = t.bill.select("meter_id", "bill_date", "consumption", part.alias("part"))
    dealt = meters.select("meter_id", "first_read", "last_read", F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).alias("part"))
    inside = F.col("first_read").isNull() | (
        (F.col("bill_date") > F.col("first_read")) & (F.col("bill_date") <= F.col("last_read")))
    billed = (bills.join(dealt, ["meter_id", "part"]).where(inside).groupBy("meter_id", "part")
              .agg(F.count("*").alias("bills"), F.sum("consumption").alias("billed"))
              .groupBy("meter_id").agg(F.sum("bills").alias("bills"), F.sum("billed").alias("billed")))
    total = F.coalesce("billed", F.lit(0)).cast("decimal(22,2)")
    return meters.join(billed, "meter_id", "left").select(
        "meter_id", "first_read", "last_read", "metered", F.coalesce("bills", F.lit(0)).alias("bills"),
        total.alias("billed"), (F.col("metered") - total).cast("decimal(23,2)").alias("unbilled"))


def billed_vs_metered_job(spark: SparkSession, root: str) -> DataFrame:
    return billed_vs_metered(Tables(spark, root))


BILLED_VS_METERED_SQL = ("WITH " + RESOLVED_READINGS_SQL + """,
spans AS (
  SELECT meter_id, min(reading_date) AS first_read, max(reading_date) AS last_read,
         arg_max(reading_value, reading_date) - arg_min(reading_value, reading_date) AS metered
  FROM resolved GROUP BY meter_id HAVING count(*) > 1)
SELECT m.meter_id, s.first_read, s.last_read, s.metered, count(b.bill_id) AS bills,
       coalesce(sum(b.consumption), 0) AS billed, s.metered - coalesce(sum(b.consumption), 0) AS unbilled
FROM meter m LEFT JOIN spans s ON m.meter_id = s.meter_id
LEFT JOIN bill b ON b.meter_id = m.meter_id
  AND (s.first_read IS NULL OR b.bill_date > s.first_read AND b.bill_date <= s.last_read)
GROUP BY m.meter_id, s.first_read, s.last_read, s.metered
""")
