"""Mark unpaid bills overdue once their time to pay is up, and remind their customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.columns import OVERDUE, UNPAID, fold_key, ts
from meterwise.sources.schemas import columns
from meterwise.sources.store import Warehouse

#: the standard reminder run: its date, and the days that customers have to pay
REMINDER_DATE = dt.date(2025, 12, 31)
DAYS_TO_PAY = 30


def mark_overdue(bill: DataFrame, as_of, days: int = DAYS_TO_PAY) -> DataFrame:
    """``bill`` with status Overdue on unpaid bills from more than ``days`` days before ``as_of``."""
    late = (fold_key("status") == UNPAID.upper()) & (
        F.col("bill_date") < ts(as_of, "as_of") - F.make_dt_interval(F.lit(days)))
    return bill.withColumn("status", F.when(late, F.lit(OVERDUE)).otherwise(F.col("status"))).select(*columns("bill"))


def reminders(bill: DataFrame, account: DataFrame) -> DataFrame:
    """One row per customer with overdue bills that have a balance: where to write, which bills, how much."""
    owed = bill.where((fold_key("status") == OVERDUE.upper()) & (F.col("amount_due") > 0))
    per_customer = owed.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("bill_date", "bill_id"))).alias("bills"),
        F.sum("amount_due").cast("decimal(20,2)").alias("total_due"))
    address = F.when(F.col("billing_address").rlike(r"\S"), F.col("billing_address")).otherwise(
        F.col("service_address"))
    return account.join(per_customer, "customer_id").select(
        "customer_id", "customer_name", address.alias("address"), F.col("bills.bill_id").alias("bill_ids"), "total_due")


def overdue_reminders(wh: Warehouse, as_of, days: int = DAYS_TO_PAY, batch_id: str = "overdue") -> DataFrame:
    """Publish the bill table with its new statuses, then list the reminders that it gives."""
    marked = wh.replace("bill", batch_id, lambda bill: mark_overdue(bill, as_of, days))
    return reminders(marked, wh.read("account"))


def overdue_reminders_job(spark: SparkSession, root: str) -> DataFrame:
    return overdue_reminders(Warehouse(spark, root), REMINDER_DATE)


OVERDUE_REMINDERS_SQL = """
WITH owed AS (
  SELECT * FROM bill
  WHERE amount_due > 0 AND (upper(rtrim(status, ' ')) = 'OVERDUE' OR upper(rtrim(status, ' ')) = 'UNPAID'
                            AND bill_date < TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 30 DAY))
SELECT a.customer_id, any_value(a.customer_name) AS customer_name,
       any_value(CASE WHEN regexp_matches(a.billing_address, '\\S') THEN a.billing_address
                 ELSE a.service_address END) AS address,
       list(o.bill_id ORDER BY o.bill_date, o.bill_id) AS bill_ids, sum(o.amount_due) AS total_due
FROM account a JOIN owed o ON a.customer_id = o.customer_id GROUP BY a.customer_id
"""
