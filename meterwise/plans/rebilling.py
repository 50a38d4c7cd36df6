"""Find bills that late or corrected meter readings have since proved wrong, and the difference to settle.

Each month is billed twice: from the readings that had arrived when it ended, and from all of them.  One
aggregation keeps, per meter, the latest reading for each pair of months in which a reading was taken and
arrived; every register value of both billings is the latest among those.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators.bands import price_by_bands
from meterwise.sources.tables import Tables

#: the standard review: its first month and the number of months
FIRST_MONTH = dt.date(2024, 1, 1)
MONTHS = 24


def _boundary(time: str, first: dt.date, months: int) -> Column:
    """The number of the first month start at or after ``time``, counted from ``first``; 0 for earlier times."""
    start = F.date_trunc("month", F.col(time)).cast("timestamp_ntz")
    number = (F.year(time) - first.year) * 12 + F.month(time) - first.month + (F.col(time) > start).cast("int")
    return F.greatest(F.lit(0), F.least(F.lit(months + 1), number))


def registers_by_month(readings: DataFrame, first: dt.date, months: int) -> DataFrame:
    """Per meter and month (numbered from 0): consumption as ``issued`` at its end, and as known ``now``."""
    seen = F.coalesce(_boundary("received_at", first, months), F.lit(months + 1))
    latest = (readings.where("reading_value IS NOT NULL")
              .select("meter_id", _boundary("reading_date", first, months).alias("read"), seen.alias("seen"),
                      F.struct("reading_date", "received_at", "reading_value").alias("reading"))
              .where(F.col("read") <= months)
              .groupBy("meter_id", "read", "seen").agg(F.max("reading").alias("reading"))
              .groupBy("meter_id").agg(F.collect_list(F.struct("read", "seen", "reading")).alias("known")))

    def register(at: str, seen_by: str) -> str:
        return (f"array_max(transform(filter(known, k -> k.read <= {at} AND k.seen <= {seen_by}), "
                "k -> k.reading)).reading_value")

    def consumption(seen_by: str) -> Column:
        return F.expr(f"try_cast({register('month + 1', seen_by)} - {register('month', seen_by)} AS decimal(12,2))")

    return (latest.withColumn("month", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
            .select("meter_id", "month", consumption("month + 1").alias("issued"),
                    consumption(str(months + 1)).alias("now")))


def rebill_late_readings(t: Tables, first: dt.date = FIRST_MONTH, months: int = MONTHS) -> DataFrame:
    """One row per meter and month whose bill has changed, with the amount to charge or, if negative, to credit.

    Meters and tariffs count as they are now.  A side that gives no bill (a reading is missing, the register
    fell, no tariff) has NULLs and counts as 0.
    """
    def billable(c: str) -> Column:
        return F.when(F.col(c) >= 0, F.col(c)).alias(c)

    changed = (registers_by_month(t.reading, first, months)
               .select("meter_id", "month", billable("issued"), billable("now"))
               .where("NOT issued <=> now")
               .join(t.meter.select("meter_id", "customer_id", "utility_id"), "meter_id"))
    sides = changed.select("meter_id", "month", "customer_id", "utility_id", F.explode(F.array(
        F.struct(F.lit("issued").alias("side"), F.col("issued").alias("consumption")),
        F.struct(F.lit("now").alias("side"), F.col("now").alias("consumption")))).alias("s")).select(
        "meter_id", "month", "customer_id", "utility_id", "s.side", "s.consumption").where("consumption IS NOT NULL")
    bills = price_by_bands(sides, t.tariff).withColumn(
        "amount", F.expr("try_cast(amount AS decimal(10,2))")).where("amount IS NOT NULL")

    def of(side: str, column: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(column)))

    both = bills.groupBy("meter_id", "month", "customer_id").agg(
        of("issued", "consumption").alias("issued_consumption"), of("issued", "amount").alias("issued_amount"),
        of("now", "consumption").alias("new_consumption"), of("now", "amount").alias("new_amount"))
    adjustment = F.coalesce("new_amount", F.lit(0)) - F.coalesce("issued_amount", F.lit(0))
    return both.select(
        "meter_id", F.add_months(F.lit(first), F.col("month")).alias("month"), "customer_id", "issued_consumption",
        "issued_amount", "new_consumption", "new_amount", adjustment.cast("decimal(11,2)").alias("adjustment"))


def rebill_late_readings_job(spark: SparkSession, root: str) -> DataFrame:
    return rebill_late_readings(Tables(spark, root))


_BILLS_SQL = """
  SELECT u.meter_id, u.month, u.customer_id, u.consumption,
         round(sum(t.rate * greatest(0, CASE WHEN coalesce(t.max_units, 0) = 0 THEN u.consumption
                   ELSE least(u.consumption, t.max_units) END - t.min_units)), 2) AS amount
  FROM (SELECT m.meter_id, m.customer_id, m.utility_id, s.month,
               arg_max(reading_value, (reading_date, received_at, reading_value))
                 FILTER (WHERE reading_date <= s.month + INTERVAL 1 MONTH)
               - arg_max(reading_value, (reading_date, received_at, reading_value))
                 FILTER (WHERE reading_date <= s.month) AS consumption
        FROM months s CROSS JOIN meter_reading r JOIN meter m ON m.meter_id = r.meter_id
        WHERE reading_value IS NOT NULL AND {arrived} GROUP BY ALL) u
  JOIN tariff_band t ON u.utility_id = t.utility_id
  WHERE u.consumption >= 0 GROUP BY ALL HAVING amount < 100000000"""

REBILL_LATE_READINGS_SQL = """
WITH months AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS month),
issued AS (""" + _BILLS_SQL.replace("{arrived}", "received_at <= s.month + INTERVAL 1 MONTH") + """),
renewed AS (""" + _BILLS_SQL.replace("{arrived}", "true") + """)
SELECT coalesce(i.meter_id, n.meter_id) AS meter_id, CAST(coalesce(i.month, n.month) AS DATE) AS month,
       coalesce(i.customer_id, n.customer_id) AS customer_id, i.consumption AS issued_consumption,
       i.amount AS issued_amount, n.consumption AS new_consumption, n.amount AS new_amount,
       coalesce(n.amount, 0) - coalesce(i.amount, 0) AS adjustment
FROM issued i FULL JOIN renewed n ON i.meter_id = n.meter_id AND i.month = n.month
WHERE i.consumption IS DISTINCT FROM n.consumption OR i.amount IS DISTINCT FROM n.amount
"""
