"""Settling bills with payments.

``amount_due`` is the remaining balance of a bill.  Settling subtracts the
sum of a bill's new payments, stops at zero and reports the excess as
``overpaid``; a bill paid down to 0.00 becomes 'Paid'.  Payments are summed
per bill before the join, so the bill table meets one row per paid bill.

Posting payments touches two tables, and Parquet has no transaction across
them.  :func:`post_payments` therefore saves the accepted batch first and
derives both the payment append and the new bill snapshot from that saved
batch; a retry after a stop at any point records the same payments and
subtracts them once, from the bills as other batches have left them by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.columns import PAID
from meterwise.plans import params
from meterwise.plans.ingest import RECORDED_PAYMENTS_SQL, record_payments_batch
from meterwise.sources.schemas import columns
from meterwise.sources.store import Warehouse, path_exists, read_text, write_text

SETTLED_COLUMNS = columns("bill") + ["overpaid"]


def settle_bills(bill: DataFrame, payments: DataFrame) -> DataFrame:
    """Apply ``payments`` (a batch of new payments) to the bill balances.

    A bill that refunds would lift beyond what the column can hold stays as it was.
    """
    paid = payments.groupBy("bill_id").agg(F.sum("payment_amount").alias("_paid"))
    joined = bill.join(paid, "bill_id", "left")
    due = F.col("amount_due")
    fits = F.coalesce((due - F.col("_paid")).try_cast("decimal(10,2)").isNotNull() | (due < F.col("_paid")),
                      F.lit(True))
    has_paid = F.col("_paid").isNotNull() & fits
    new_due = (F.when(has_paid & due.isNotNull(), F.greatest(F.lit(0), due - F.col("_paid")))
               .otherwise(due).cast("decimal(10,2)"))
    overpaid = (F.when(~has_paid, F.lit(0))
                .when(due.isNull(), F.lit(None))
                .otherwise(F.greatest(F.lit(0), F.col("_paid") - due))
                .cast("decimal(20,2)"))
    status = F.when(has_paid & due.isNotNull() & (new_due == 0), F.lit(PAID)) \
        .otherwise(F.col("status"))
    return joined.select("bill_id", "customer_id", "meter_id", "bill_date", "consumption",
                         new_due.alias("amount_due"), status.alias("status"),
                         overpaid.alias("overpaid"))


def post_payments(wh: Warehouse, batch: DataFrame, user_id: str, batch_id: str) -> DataFrame:
    """Record a batch of payment posts and settle the bills they pay; retry-safe.

    1. The accepted requests are saved once under the batch id, and the rejected ones are listed;
       a retry reuses the saved accepted set instead of re-deciding it.
    2. The accepted payments are appended as batch ``batch_id`` (a rewrite of
       the same batch replaces it).
    3. The bill snapshot ``batch_id`` is settled with exactly the saved payments, from the
       bills as earlier batches left them, and becomes the current bill table.
    Returns the new bill snapshot with ``overpaid``.
    """
    spark = wh.spark
    saved = f"{wh.target}/payment.batches/{batch_id}"
    if not path_exists(spark, f"{saved}/accepted/_SUCCESS"):
        accepted, rejected = record_payments_batch(
            wh.read("payment", exclude_batch=batch_id), batch, user_id)
        wh.quarantine("payment", rejected, batch_id)
        accepted.write.mode("overwrite").parquet(f"{saved}/accepted")
    accepted = spark.read.parquet(f"{saved}/accepted")
    wh.append("payment", accepted, batch_id)
    snapshot = wh.replace("bill", batch_id, lambda bills: settle_bills(bills, accepted))
    write_text(spark, f"{saved}/_COMMITTED", wh.snapshot_path("bill", batch_id))
    return snapshot


def committed_snapshot(wh: Warehouse, batch_id: str) -> str | None:
    """Location of the bill snapshot a finished batch wrote, or None."""
    return read_text(wh.spark, f"{wh.target}/payment.batches/{batch_id}/_COMMITTED")


def settle_bills_job(spark: SparkSession, root: str) -> DataFrame:
    """All stored payments applied as one batch; the snapshot goes to a new folder."""
    wh = Warehouse(spark, root)
    settled = settle_bills(wh.read("bill"), wh.read("payment"))
    return wh.write_snapshot("bill", settled, "settled")


def post_payments_job(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return post_payments(wh, wh.read("payment_request"), params.CASHIER, "payment-forms")


SETTLE_BILLS_SQL = """
WITH paid AS (SELECT bill_id, sum(payment_amount) AS paid FROM payment GROUP BY bill_id)
SELECT b.bill_id, b.customer_id, b.meter_id, b.bill_date, b.consumption,
  CASE WHEN p.paid IS NULL OR b.amount_due IS NULL THEN b.amount_due
       ELSE greatest(0, b.amount_due - p.paid) END AS amount_due,
  CASE WHEN p.paid IS NOT NULL AND b.amount_due IS NOT NULL
        AND greatest(0, b.amount_due - p.paid) = 0 THEN 'Paid' ELSE b.status END AS status,
  CASE WHEN p.paid IS NULL THEN 0
       WHEN b.amount_due IS NULL THEN NULL
       ELSE greatest(0, p.paid - b.amount_due) END AS overpaid
FROM bill b LEFT JOIN paid p ON b.bill_id = p.bill_id
"""

POST_PAYMENTS_SQL = ("WITH " + RECORDED_PAYMENTS_SQL + """,
paid AS (SELECT bill_id, sum(payment_amount) AS paid FROM recorded GROUP BY bill_id)
SELECT b.bill_id, b.customer_id, b.meter_id, b.bill_date, b.consumption,
  CASE WHEN p.paid IS NULL OR b.amount_due IS NULL THEN b.amount_due
       ELSE greatest(0, b.amount_due - p.paid) END AS amount_due,
  CASE WHEN p.paid IS NOT NULL AND b.amount_due IS NOT NULL
        AND greatest(0, b.amount_due - p.paid) = 0 THEN 'Paid' ELSE b.status END AS status,
  CASE WHEN p.paid IS NULL THEN 0
       WHEN b.amount_due IS NULL THEN NULL
       ELSE greatest(0, p.paid - b.amount_due) END AS overpaid
FROM bill b LEFT JOIN paid p ON b.bill_id = p.bill_id
""")
