"""Collections: payments per bill, cashier, method and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.columns import month_start
from meterwise.operators.broadcast import bounded_broadcast
from meterwise.sources.tables import Tables


def paid_per_bill(t: Tables) -> DataFrame:
    """``bill_id`` and ``paid``, the sum of all its payments."""
    return t.payment.groupBy("bill_id").agg(F.sum("payment_amount").alias("paid"))


def collection_rate(t: Tables) -> DataFrame:
    """Per utility and month of billing: how much was billed, and how much of it has been paid since.

    Bills of unknown meters or utilities, and those whose billed amount is unknown, are left out with their
    payments.  Bills are summed per meter and month before they meet the meters.
    """
    charged = t.table("bill_charge").where("billed_amount IS NOT NULL")
    bills = (t.bill.select("bill_id", "meter_id", "bill_date").join(charged, "bill_id")
             .join(paid_per_bill(t), "bill_id", "left"))
    sums = [F.count("*").alias("bills"), F.sum("billed_amount").alias("billed"), F.sum("paid").alias("collected")]
    utility = bounded_broadcast(t.utility.select("utility_id", F.col("utility_name").alias("utility")))
    total = (bills.groupBy("meter_id", month_start("bill_date").alias("month")).agg(*sums)
             .join(t.meter.select("meter_id", "utility_id"), "meter_id").join(utility, "utility_id")
             .groupBy("utility", "month").agg(*[F.sum(c).alias(c) for c in ("bills", "billed", "collected")]))
    collected = F.coalesce("collected", F.lit(0)).cast("decimal(20,2)")
    rate = F.when(F.col("billed") != 0, collected.cast("double") / F.col("billed").cast("double"))
    return total.select("utility", "month", "bills", F.col("billed").cast("decimal(22,2)").alias("billed"),
                        collected.alias("collected"), rate.alias("rate"))


def reconcile_balances(t: Tables) -> DataFrame:
    """Bills whose balance is not what was billed less what was paid, nor zero where more was paid.

    A positive ``difference`` asks the customer for too much.  Bills without a billed amount can't be checked.
    """
    charged = t.table("bill_charge").where("billed_amount IS NOT NULL")
    paid = F.coalesce("paid", F.lit(0)).cast("decimal(20,2)")
    checked = (t.bill.select("bill_id", "customer_id", "status", "amount_due").join(charged, "bill_id")
               .join(paid_per_bill(t), "bill_id", "left").withColumn("paid", paid)
               .withColumn("expected", F.greatest(F.lit(0), F.col("billed_amount") - F.col("paid")).cast("decimal(21,2)")))
    wrong = checked.where(~F.col("amount_due").eqNullSafe(F.col("expected")))
    return wrong.select("bill_id", "customer_id", "status", "amount_due", "billed_amount", "paid", "expected",
                        (F.col("amount_due") - F.col("expected")).cast("decimal(22,2)").alias("difference"))


def bill_payment_totals(t: Tables) -> DataFrame:
    """Per bill: amount due, payment count and sum, first and last payment.

    Payments are aggregated per bill_id (partial aggregation before the
    shuffle); the aggregate is already partitioned by bill_id, so only the bill
    table moves for the join.
    """
    per_bill = t.payment.groupBy("bill_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("payment_amount").alias("_paid"),
        F.min("payment_date").alias("first_payment"),
        F.max("payment_date").alias("last_payment"))
    return (t.bill.select("bill_id", "amount_due").join(per_bill, "bill_id", "left")
            .select("bill_id", "amount_due",
                    F.coalesce("_n", F.lit(0)).cast("bigint").alias("payments"),
                    F.coalesce("_paid", F.lit(0)).cast("decimal(20,2)").alias("paid"),
                    "first_payment", "last_payment"))


def unmatched_payments(t: Tables) -> DataFrame:
    """Payments that do not reach a utility, with the first link that fails."""
    bills = t.bill.select("bill_id", "meter_id").withColumn("_bill", F.lit(True))
    meters = t.meter.select("meter_id", "utility_id").withColumn("_meter", F.lit(True))
    utility = bounded_broadcast(
        t.utility.select("utility_id").distinct().withColumn("_utility", F.lit(True)))
    joined = (t.payment.select("payment_id", "bill_id", "payment_date", "payment_amount")
              .join(bills, "bill_id", "left")
              .join(meters, "meter_id", "left")
              .join(utility, "utility_id", "left"))
    reason = (F.when(F.col("_bill").isNull(), "unknown bill")
              .when(F.col("_meter").isNull(), "unknown meter")
              .when(F.col("_utility").isNull(), "unknown utility"))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("payment_id", "bill_id", "payment_date", "payment_amount", "reason"))


def revenue_by_method(t: Tables) -> DataFrame:
    """Monthly payment counts and amounts per payment method as recorded."""
    return (t.payment.groupBy(month_start("payment_date").alias("month_start"),
                              "payment_method")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("payment_amount").alias("amount")))


def cashier_collections(t: Tables) -> DataFrame:
    """Daily collections per cashier, with the first and last payment time.

    One cashier may take most payments; partial aggregation runs before the
    shuffle, so the hot cashier-day adds one row per map task.
    """
    return (t.payment.groupBy("user_id", F.to_date("payment_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("payment_amount").alias("amount"),
                 F.min("payment_date").alias("first_at"),
                 F.max("payment_date").alias("last_at")))


def approx_paying_customers(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct paying customers per month (HyperLogLog++ sketch)."""
    joined = (t.payment.select("bill_id", "payment_date")
              .join(t.bill.select("bill_id", "customer_id"), "bill_id"))
    return (joined.groupBy(month_start("payment_date").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.approx_count_distinct("customer_id", rsd).alias("customers")))


def collection_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return collection_rate(Tables(spark, root))


def reconcile_balances_job(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_balances(Tables(spark, root))


def bill_payment_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return bill_payment_totals(Tables(spark, root))


def unmatched_payments_job(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_payments(Tables(spark, root))


def revenue_by_method_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_method(Tables(spark, root))


def cashier_collections_job(spark: SparkSession, root: str) -> DataFrame:
    return cashier_collections(Tables(spark, root))


def approx_paying_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_paying_customers(Tables(spark, root))


BILL_PAYMENT_TOTALS_SQL = """
SELECT b.bill_id, b.amount_due, count(p.payment_id) AS payments,
       coalesce(sum(p.payment_amount), 0) AS paid,
       min(p.payment_date) AS first_payment, max(p.payment_date) AS last_payment
FROM bill b LEFT JOIN payment p ON p.bill_id = b.bill_id
GROUP BY b.bill_id, b.amount_due
"""

UNMATCHED_PAYMENTS_SQL = """
SELECT p.payment_id, p.bill_id, p.payment_date, p.payment_amount,
  CASE WHEN b.bill_id IS NULL THEN 'unknown bill'
       WHEN m.meter_id IS NULL THEN 'unknown meter'
       ELSE 'unknown utility' END AS reason
FROM payment p
LEFT JOIN bill b ON p.bill_id = b.bill_id
LEFT JOIN meter m ON b.meter_id = m.meter_id
LEFT JOIN utility_type u ON m.utility_id = u.utility_id
WHERE u.utility_id IS NULL
"""

REVENUE_BY_METHOD_SQL = """
SELECT date_trunc('month', payment_date)::DATE AS month_start, payment_method,
       count(*) AS payments, sum(payment_amount) AS amount
FROM payment GROUP BY 1, 2
"""

CASHIER_COLLECTIONS_SQL = """
SELECT user_id, CAST(payment_date AS DATE) AS day, count(*) AS payments,
       sum(payment_amount) AS amount, min(payment_date) AS first_at,
       max(payment_date) AS last_at
FROM payment GROUP BY 1, 2
"""

_PAID_SQL = "paid AS (SELECT bill_id, sum(payment_amount) AS paid FROM payment GROUP BY bill_id)"

COLLECTION_RATE_SQL = "WITH " + _PAID_SQL + """
SELECT u.utility_name AS utility, date_trunc('month', b.bill_date)::DATE AS month, count(*) AS bills,
       sum(c.billed_amount) AS billed, coalesce(sum(p.paid), 0) AS collected,
       CASE WHEN sum(c.billed_amount) <> 0 THEN coalesce(sum(p.paid), 0)::DOUBLE / sum(c.billed_amount)::DOUBLE END AS rate
FROM bill b JOIN bill_charge c ON b.bill_id = c.bill_id AND c.billed_amount IS NOT NULL
JOIN meter m ON b.meter_id = m.meter_id JOIN utility_type u ON m.utility_id = u.utility_id
LEFT JOIN paid p ON b.bill_id = p.bill_id GROUP BY 1, 2
"""

RECONCILE_BALANCES_SQL = "WITH " + _PAID_SQL + """,
checked AS (
  SELECT b.bill_id, b.customer_id, b.status, b.amount_due, c.billed_amount, coalesce(p.paid, 0) AS paid,
         greatest(0, c.billed_amount - coalesce(p.paid, 0)) AS expected
  FROM bill b JOIN bill_charge c ON b.bill_id = c.bill_id LEFT JOIN paid p ON b.bill_id = p.bill_id
  WHERE c.billed_amount IS NOT NULL)
SELECT *, amount_due - expected AS difference FROM checked WHERE amount_due IS DISTINCT FROM expected
"""
