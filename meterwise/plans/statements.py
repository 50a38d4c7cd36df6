"""Customer account statements: bills and payments in order of time, with a running balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators.sequence import with_running_total
from meterwise.sources.store import Warehouse


def account_entries(bill: DataFrame, charge: DataFrame, payment: DataFrame) -> DataFrame:
    """One row per bill (what it was issued for) and per payment of a known bill (negative).

    Payments belong to the customer of their bill.  The amount of a bill whose charge is unknown is NULL.
    """
    bills = bill.select("bill_id", "customer_id", "bill_date")
    issued = bills.join(charge, "bill_id", "left").select(
        "customer_id", F.col("bill_date").alias("entry_at"), F.lit("Bill").alias("kind"),
        F.col("bill_id").alias("entry_id"), F.col("billed_amount").cast("decimal(12,2)").alias("amount"))
    paid = payment.join(bills.drop("bill_date"), "bill_id").select(
        "customer_id", F.col("payment_date").alias("entry_at"), F.lit("Payment").alias("kind"),
        F.col("payment_id").alias("entry_id"), (-F.col("payment_amount")).cast("decimal(12,2)").alias("amount"))
    return issued.unionByName(paid)


def account_statement(wh: Warehouse) -> DataFrame:
    """All entries by customer and time with the balance after each; negative balances are credit.

    At equal times bills come before payments.  A customer with very many entries is summed in slices of time.
    """
    entries = account_entries(wh.read("bill"), wh.read("bill_charge"), wh.read("payment"))
    entries = (entries.withColumn("_tie", F.concat_ws(" ", "kind", "entry_id"))
               .withColumn("_counted", F.coalesce("amount", F.lit(0))))
    running = with_running_total(entries, "customer_id", "entry_at", "_tie", "_counted", "balance")
    return running.select("customer_id", "entry_at", "kind", "entry_id", "amount",
                          F.col("balance").cast("decimal(22,2)").alias("balance")).orderBy(
        "customer_id", "entry_at", "kind", "entry_id")


def account_statement_job(spark: SparkSession, root: str) -> DataFrame:
    return account_statement(Warehouse(spark, root))


ACCOUNT_STATEMENT_SQL = """
WITH entries AS (
  SELECT b.customer_id, b.bill_date AS entry_at, 'Bill' AS kind, b.bill_id AS entry_id, c.billed_amount AS amount
  FROM bill b LEFT JOIN bill_charge c ON b.bill_id = c.bill_id
  UNION ALL
  SELECT b.customer_id, p.payment_date, 'Payment', p.payment_id, -p.payment_amount
  FROM payment p JOIN bill b ON p.bill_id = b.bill_id)
SELECT *, coalesce(sum(amount) OVER (PARTITION BY customer_id ORDER BY entry_at, kind, entry_id), 0) AS balance
FROM entries ORDER BY customer_id, entry_at, kind, entry_id
"""
