"""Data-quality audits: dangling references and status spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.columns import canonical_or_null
from meterwise.operators.broadcast import bounded_broadcast
from meterwise.sources.tables import Tables


def _known(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(key).distinct().withColumn(flag, F.lit(True))


def orphan_bills(t: Tables) -> DataFrame:
    """Bills whose customer or meter is unknown, with one flag per reference."""
    known_customer = _known(t.account, "customer_id", "_c")
    known_meter = _known(t.meter, "meter_id", "_m")
    joined = (t.bill.select("bill_id", "customer_id", "meter_id")
              .join(known_customer, "customer_id", "left")
              .join(known_meter, "meter_id", "left"))
    return (joined.select("bill_id",
                          F.coalesce("_c", F.lit(False)).alias("customer_known"),
                          F.coalesce("_m", F.lit(False)).alias("meter_known"))
            .where(~F.col("customer_known") | ~F.col("meter_known")))


def orphan_meters(t: Tables) -> DataFrame:
    """Meters whose owner or utility is unknown."""
    known_customer = _known(t.account, "customer_id", "_c")
    known_utility = bounded_broadcast(_known(t.utility, "utility_id", "_u"))
    joined = (t.meter.select("meter_id", "customer_id", "utility_id")
              .join(known_customer, "customer_id", "left")
              .join(known_utility, "utility_id", "left"))
    return (joined.select("meter_id",
                          F.coalesce("_c", F.lit(False)).alias("customer_known"),
                          F.coalesce("_u", F.lit(False)).alias("utility_known"))
            .where(~F.col("customer_known") | ~F.col("utility_known")))


def bill_status_audit(t: Tables) -> DataFrame:
    """Census of stored status spellings and the canonical status of each."""
    return (t.bill.groupBy("status")
            .agg(F.count(F.lit(1)).alias("bills"), F.sum("amount_due").alias("amount_due"))
            .select("status", canonical_or_null("status").alias("canonical"),
                    "bills", "amount_due"))


def bill_owner_mismatch(t: Tables) -> DataFrame:
    """Bills charged to a customer other than their meter's owner."""
    owners = t.meter.select("meter_id", F.col("customer_id").alias("meter_customer_id"))
    return (t.bill.select("bill_id", "meter_id", F.col("customer_id").alias("bill_customer_id"),
                          "bill_date")
            .join(owners, "meter_id")
            .where(F.col("bill_customer_id") != F.col("meter_customer_id"))
            .select("bill_id", "meter_id", "bill_customer_id", "meter_customer_id", "bill_date"))


def orphan_bills_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_bills(Tables(spark, root))


def orphan_meters_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_meters(Tables(spark, root))


def bill_status_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return bill_status_audit(Tables(spark, root))


def bill_owner_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    return bill_owner_mismatch(Tables(spark, root))


ORPHAN_BILLS_SQL = """
SELECT bill_id,
       customer_id IN (SELECT customer_id FROM account) AS customer_known,
       meter_id IN (SELECT meter_id FROM meter) AS meter_known
FROM bill
WHERE customer_id NOT IN (SELECT customer_id FROM account)
   OR meter_id NOT IN (SELECT meter_id FROM meter)
"""

ORPHAN_METERS_SQL = """
SELECT meter_id,
       customer_id IN (SELECT customer_id FROM account) AS customer_known,
       utility_id IN (SELECT utility_id FROM utility_type) AS utility_known
FROM meter
WHERE customer_id NOT IN (SELECT customer_id FROM account)
   OR utility_id NOT IN (SELECT utility_id FROM utility_type)
"""

BILL_STATUS_AUDIT_SQL = """
SELECT status,
       CASE upper(rtrim(status)) WHEN 'UNPAID' THEN 'Unpaid' WHEN 'OVERDUE' THEN 'Overdue'
         WHEN 'PAID' THEN 'Paid' END AS canonical,
       count(*) AS bills, sum(amount_due) AS amount_due
FROM bill GROUP BY status
"""

BILL_OWNER_MISMATCH_SQL = """
SELECT b.bill_id, b.meter_id, b.customer_id AS bill_customer_id,
       m.customer_id AS meter_customer_id, b.bill_date
FROM bill b JOIN meter m ON b.meter_id = m.meter_id
WHERE b.customer_id <> m.customer_id
"""
