"""Spread payments over a customer's open bills, oldest bill first.

Lay a customer's open bills end to end on a line of money, oldest first, and the customer's payments
on the same line in the order they came.  Every stretch between two neighbouring ends then belongs to
one payment and one bill, and its length is the amount that this payment puts towards this bill.

The line is cut into stretches of ``SPAN`` money units, so a customer with a large share of all
payments is spread over many tasks; no payment meets more bills than it pays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.functions.columns import is_open
from meterwise.operators.sequence import with_running_total
from meterwise.sources.store import new_folder
from meterwise.sources.tables import Tables

#: Money units of a customer's line that one window task handles together.
SPAN = 100_000


def _open_bills(t: Tables) -> DataFrame:
    """Open bills with ``end``, where each ends on its customer's line."""
    bills = t.bill_canonical.where(is_open("status") & (F.col("amount_due") > 0))
    return with_running_total(bills, "customer_id", "bill_date", "bill_id", "amount_due", "end")


def _owned_payments(t: Tables) -> DataFrame:
    """Payments with the customer of the bill they name (NULL for an unknown bill)."""
    return t.payment.select("payment_id", "bill_id", "payment_date", "payment_amount").join(
        t.bill.select("bill_id", "customer_id"), "bill_id", "left").drop("bill_id")


def _usable(payments: DataFrame) -> DataFrame:
    return payments.where(F.col("customer_id").isNotNull() & (F.col("payment_amount") > 0))


def _stretches(bills: DataFrame, payments: DataFrame) -> DataFrame:
    """(customer_id, end, start, payment, bill) between neighbouring ends on each customer's line."""
    no_bill = F.lit(None).cast("struct<bill_id:string,end:decimal(28,2)>")
    ends = (payments.select("customer_id", "end", F.col("payment_id").alias("payment"),
                            no_bill.alias("bill"))
            .unionByName(bills.select("customer_id", "end", F.lit(None).cast("string").alias("payment"),
                                      F.struct("bill_id", "end").alias("bill")))
            .groupBy("customer_id", "end").agg(F.max("payment").alias("payment"),
                                               F.max("bill").alias("bill"))
            .withColumn("_span", F.floor(F.col("end") / SPAN)))
    in_span = Window.partitionBy("customer_id", "_span").orderBy("end")
    onward = in_span.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    spans = Window.partitionBy("customer_id").orderBy("_span")
    later = spans.rowsBetween(1, Window.unboundedFollowing)
    around = (ends.groupBy("customer_id", "_span")
              .agg(F.max("end").alias("_last"),
                   F.min_by("payment", F.when(F.col("payment").isNotNull(), F.col("end"))).alias("_p"),
                   F.min_by("bill", F.when(F.col("bill").isNotNull(), F.col("end"))).alias("_b"))
              .select("customer_id", "_span",
                      F.coalesce(F.lag("_last").over(spans), F.lit(0)).alias("_before"),
                      F.first("_p", ignorenulls=True).over(later).alias("_next_payment"),
                      F.first("_b", ignorenulls=True).over(later).alias("_next_bill")))
    near = ends.select("customer_id", "_span", "end", F.lag("end").over(in_span).alias("_start"),
                       F.first("payment", ignorenulls=True).over(onward).alias("_payment"),
                       F.first("bill", ignorenulls=True).over(onward).alias("_bill"))
    return near.join(around, ["customer_id", "_span"]).select(
        "customer_id", "end", F.coalesce("_start", "_before").alias("start"),
        F.coalesce("_payment", "_next_payment").alias("payment"),
        F.coalesce("_bill", "_next_bill").alias("bill"))


def payment_allocation(t: Tables) -> DataFrame:
    """One row per payment and bill that receives part of it.

    ``balance`` is what the bill still owes afterwards.  What no open bill can take has a NULL
    ``bill_id`` and ``balance``: the rest of a payment, a payment of zero or less, and a payment of
    an unknown bill.  A payment's amounts add up to the payment.
    """
    owned = _owned_payments(t)
    payments = with_running_total(_usable(owned), "customer_id", "payment_date", "payment_id",
                                  "payment_amount", "end")
    spread = _stretches(_open_bills(t), payments).where(F.col("payment").isNotNull()).select(
        F.col("payment").alias("payment_id"), "customer_id", "bill.bill_id",
        (F.col("end") - F.col("start")).cast("decimal(10,2)").alias("amount"),
        (F.col("bill.end") - F.col("end")).cast("decimal(10,2)").alias("balance"))
    unused = owned.where(F.col("customer_id").isNull() | (F.col("payment_amount") <= 0)).select(
        "payment_id", "customer_id", F.lit(None).cast("string").alias("bill_id"),
        F.col("payment_amount").alias("amount"), F.lit(None).cast("decimal(10,2)").alias("balance"))
    return spread.unionByName(unused)


def remaining_balances(t: Tables) -> DataFrame:
    """Every open bill with what it still owes once all payments are spread, for ageing."""
    totals = (_usable(_owned_payments(t)).groupBy("customer_id")
              .agg(F.sum("payment_amount").alias("_paid")))
    left = F.col("end") - F.coalesce("_paid", F.lit(0))
    return _open_bills(t).join(totals, "customer_id", "left").select(
        "bill_id", "customer_id", "bill_date", "amount_due",
        F.greatest(F.lit(0), F.least(left, "amount_due")).cast("decimal(10,2)").alias("balance"))


def payment_allocation_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the remaining balances to a new folder and return the allocation."""
    t = Tables(spark, root)
    remaining_balances(t).write.parquet(f"{new_folder(spark, 'open-bills')}/remaining.parquet")
    return payment_allocation(t)


# Reference SQL (DuckDB).
PAYMENT_ALLOCATION_SQL = """
WITH open_bill AS (
  SELECT bill_id, customer_id, amount_due,
         sum(amount_due) OVER (PARTITION BY customer_id ORDER BY bill_date, bill_id) AS hi
  FROM bill WHERE lower(rtrim(status)) IN ('unpaid', 'overdue') AND amount_due > 0),
paid AS (
  SELECT payment_id, b.customer_id, payment_amount,
         sum(greatest(payment_amount, 0)) OVER (PARTITION BY b.customer_id
                                                ORDER BY payment_date, payment_id) AS hi
  FROM payment p LEFT JOIN bill b ON p.bill_id = b.bill_id),
matched AS (
  SELECT payment_id, p.customer_id, bill_id,
         least(p.hi, b.hi) - greatest(p.hi - payment_amount, b.hi - amount_due) AS amount,
         b.hi - least(p.hi, b.hi) AS balance
  FROM paid p JOIN open_bill b ON p.customer_id = b.customer_id
  WHERE payment_amount > 0 AND p.hi - payment_amount < b.hi AND b.hi - amount_due < p.hi),
used AS (SELECT payment_id, sum(amount) AS amount FROM matched GROUP BY payment_id)
SELECT payment_id, customer_id, bill_id, CAST(amount AS DECIMAL(10,2)) AS amount,
       CAST(balance AS DECIMAL(10,2)) AS balance FROM matched
UNION ALL
SELECT p.payment_id, customer_id, NULL,
       CAST(payment_amount - coalesce(u.amount, 0) AS DECIMAL(10,2)), NULL
FROM paid p LEFT JOIN used u ON p.payment_id = u.payment_id
WHERE payment_amount <= 0 OR payment_amount > coalesce(u.amount, 0)
"""
