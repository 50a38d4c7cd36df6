"""Receivables: who owes how much.

A bill is open when its canonical status is Unpaid or Overdue.  Debt is the
stored ``amount_due`` (the remaining balance); payments are not subtracted
here and bills never join meters.  Open bills are aggregated per customer ID
first and joined to the account afterwards, so the join carries one row per
customer instead of one per bill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.columns import canonical_status, is_open, parse_bound
from meterwise.operators.broadcast import bounded_broadcast
from meterwise.plans import params
from meterwise.sources.tables import Tables

DEFAULTER_COLUMNS = ["customer_id", "customer_name", "phone", "customer_type",
                     "unpaid_bills", "total_due"]


def _defaulters(t: Tables, bills: DataFrame) -> DataFrame:
    per_customer = (bills.where(is_open("status"))
                    .groupBy("customer_id")
                    .agg(F.count("bill_id").alias("unpaid_bills"),
                         F.sum("amount_due").alias("total_due")))
    names = t.account.select("customer_id", "customer_name", "phone", "customer_type")
    return (per_customer.join(names, "customer_id")
            .where(F.col("unpaid_bills") > 0)
            .select(*DEFAULTER_COLUMNS))


def defaulter_order():
    return [F.col("total_due").desc_nulls_last(), F.col("customer_id")]


def defaulters(t: Tables) -> DataFrame:
    """Per customer: open bills and their total due, largest debt first."""
    return _defaulters(t, t.bill_canonical).orderBy(*defaulter_order())


def defaulters_in_range(t: Tables, start, end) -> DataFrame:
    """Defaulters over open bills dated ``start <= bill_date <= end``.

    Uses today's stored status, not the status at ``end``.
    """
    bills = t.bills_between(parse_bound(start, "start"), parse_bound(end, "end"))
    return _defaulters(t, bills).orderBy(*defaulter_order())


def defaulters_total(t: Tables, start, end) -> DataFrame:
    """One row: the total due of the defaulters in the range; 0.00 when none."""
    rows = _defaulters(t, t.bills_between(parse_bound(start, "start"), parse_bound(end, "end")))
    return rows.agg(F.coalesce(F.sum("total_due"), F.lit(0)).cast("decimal(30,2)")
                    .alias("total"))


def outstanding_bills(t: Tables) -> DataFrame:
    """Every open bill with its customer, utility and remaining balance, for cashiers to take payments from.

    Columns that an unknown customer, meter or utility would fill are NULL.
    """
    utility = bounded_broadcast(t.utility.select("utility_id", F.col("utility_name").alias("utility")))
    meters = t.meter.select("meter_id", "utility_id").join(utility, "utility_id", "left")
    return (t.bill.where(is_open(canonical_status("status")))
            .join(t.account.select("customer_id", "customer_name", "phone"), "customer_id", "left")
            .join(meters, "meter_id", "left")
            .select("bill_id", "customer_id", "customer_name", "phone", "meter_id", "utility", "bill_date",
                    "amount_due", "status"))


def outstanding_bills_job(spark: SparkSession, root: str) -> DataFrame:
    return outstanding_bills(Tables(spark, root))


def customer_summary(t: Tables) -> DataFrame:
    """One line per customer: meters owned, open bills, amount due, last payment.

    Each measure is aggregated per customer ID on its own table and joined to
    the account once; the aggregates are already partitioned by customer ID.
    """
    meters = t.meter.groupBy("customer_id").agg(F.count(F.lit(1)).alias("meters"))
    open_bills = (t.bill_canonical.where(is_open("status"))
                  .groupBy("customer_id")
                  .agg(F.count(F.lit(1)).alias("open_bills"),
                       F.sum("amount_due").alias("total_due")))
    # Pre-aggregate payments per bill before the bill join (instalments collapse).
    last_per_bill = t.payment.groupBy("bill_id").agg(F.max("payment_date").alias("_last"))
    last_payment = (last_per_bill.join(t.bill.select("bill_id", "customer_id"), "bill_id")
                    .groupBy("customer_id").agg(F.max("_last").alias("last_payment")))
    return (t.account.select("customer_id", "customer_name")
            .join(meters, "customer_id", "left")
            .join(open_bills, "customer_id", "left")
            .join(last_payment, "customer_id", "left")
            .select("customer_id", "customer_name",
                    F.coalesce("meters", F.lit(0)).cast("bigint").alias("meters"),
                    F.coalesce("open_bills", F.lit(0)).cast("bigint").alias("open_bills"),
                    F.coalesce("total_due", F.lit(0)).cast("decimal(20,2)").alias("total_due"),
                    "last_payment"))


#: Age buckets of open debt in days since the bill date: (column, lowest age, highest age).
AGE_BUCKETS = [("due_0_30", 0, 30), ("due_31_60", 31, 60), ("due_61_90", 61, 90),
               ("due_over_90", 91, None)]


def receivables_ageing(t: Tables, as_of) -> DataFrame:
    """Open debt per customer split by the age of the bill at ``as_of``.

    Open bills dated at or before ``as_of`` (later bills are not yet issued)
    are aged in whole days from the bill's date to ``as_of``'s date and summed
    per customer into the buckets of ``AGE_BUCKETS``; NULL amounts add
    nothing.  Bills of unknown customers are left out.  Largest debt first.
    """
    as_of_text = parse_bound(as_of, "as_of")
    bills = t.bills_between(None, as_of_text).where(is_open("status"))
    age = F.datediff(F.to_date(F.lit(as_of_text)), F.to_date("bill_date"))
    zero = F.lit(0).cast("decimal(20,2)")
    sums = []
    for name, low, high in AGE_BUCKETS:
        inside = age >= low if high is None else age.between(low, high)
        sums.append(F.coalesce(F.sum(F.when(inside, F.col("amount_due"))), zero)
                    .cast("decimal(20,2)").alias(name))
    per_customer = bills.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("open_bills"), *sums,
        F.coalesce(F.sum("amount_due"), zero).cast("decimal(20,2)").alias("total_due"))
    names = t.account.select("customer_id", "customer_name", "customer_type")
    return (per_customer.join(names, "customer_id")
            .select("customer_id", "customer_name", "customer_type", "open_bills",
                    *[b[0] for b in AGE_BUCKETS], "total_due")
            .orderBy(F.col("total_due").desc(), "customer_id"))


def receivables_ageing_job(spark: SparkSession, root: str) -> DataFrame:
    return receivables_ageing(Tables(spark, root), params.AS_OF)


def defaulters_job(spark: SparkSession, root: str) -> DataFrame:
    return defaulters(Tables(spark, root))


def defaulters_in_range_job(spark: SparkSession, root: str) -> DataFrame:
    return defaulters_in_range(Tables(spark, root), params.RANGE_START, params.RANGE_END)


def defaulters_total_job(spark: SparkSession, root: str) -> DataFrame:
    return defaulters_total(Tables(spark, root), params.RANGE_START, params.RANGE_END)


def customer_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_summary(Tables(spark, root))


# Reference SQL (DuckDB) for the reports above; {start}/{end} are timestamps.
OPEN_BILLS_SQL = """
open_bill AS (
  SELECT * FROM bill
  WHERE upper(rtrim(status)) IN ('UNPAID', 'OVERDUE'))"""

DEFAULTERS_SQL = """
WITH {open_bills}
SELECT a.customer_id, a.customer_name, a.phone, a.customer_type,
       count(b.bill_id) AS unpaid_bills, sum(b.amount_due) AS total_due
FROM open_bill b JOIN account a ON a.customer_id = b.customer_id
GROUP BY a.customer_id, a.customer_name, a.phone, a.customer_type
ORDER BY total_due DESC NULLS LAST, a.customer_id
""".replace("{open_bills}", OPEN_BILLS_SQL)

DEFAULTERS_IN_RANGE_SQL = """
WITH {open_bills}
SELECT a.customer_id, a.customer_name, a.phone, a.customer_type,
       count(b.bill_id) AS unpaid_bills, sum(b.amount_due) AS total_due
FROM open_bill b JOIN account a ON a.customer_id = b.customer_id
WHERE b.bill_date BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'
GROUP BY a.customer_id, a.customer_name, a.phone, a.customer_type
ORDER BY total_due DESC NULLS LAST, a.customer_id
""".replace("{open_bills}", OPEN_BILLS_SQL)

DEFAULTERS_TOTAL_SQL = """
WITH {open_bills}
SELECT coalesce(sum(b.amount_due), 0) AS total
FROM open_bill b JOIN account a ON a.customer_id = b.customer_id
WHERE b.bill_date BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'
""".replace("{open_bills}", OPEN_BILLS_SQL)

CUSTOMER_SUMMARY_SQL = """
WITH {open_bills}
SELECT a.customer_id, a.customer_name,
  (SELECT count(*) FROM meter m WHERE m.customer_id = a.customer_id) AS meters,
  (SELECT count(*) FROM open_bill b WHERE b.customer_id = a.customer_id) AS open_bills,
  coalesce((SELECT sum(b.amount_due) FROM open_bill b WHERE b.customer_id = a.customer_id), 0)
    AS total_due,
  (SELECT max(p.payment_date) FROM payment p JOIN bill b ON p.bill_id = b.bill_id
   WHERE b.customer_id = a.customer_id) AS last_payment
FROM account a
""".replace("{open_bills}", OPEN_BILLS_SQL)

RECEIVABLES_AGEING_SQL = """
WITH aged AS (
  SELECT customer_id, amount_due,
         date_diff('day', CAST(bill_date AS DATE), CAST(TIMESTAMP '{as_of}' AS DATE)) AS age
  FROM bill
  WHERE upper(rtrim(status)) IN ('UNPAID', 'OVERDUE') AND bill_date <= TIMESTAMP '{as_of}')
SELECT a.customer_id, a.customer_name, a.customer_type, count(*) AS open_bills,
  coalesce(sum(amount_due) FILTER (WHERE age BETWEEN 0 AND 30), 0) AS due_0_30,
  coalesce(sum(amount_due) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS due_31_60,
  coalesce(sum(amount_due) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS due_61_90,
  coalesce(sum(amount_due) FILTER (WHERE age >= 91), 0) AS due_over_90,
  coalesce(sum(amount_due), 0) AS total_due
FROM aged g JOIN account a ON a.customer_id = g.customer_id
GROUP BY a.customer_id, a.customer_name, a.customer_type
ORDER BY total_due DESC, a.customer_id
"""

OUTSTANDING_BILLS_SQL = "WITH " + OPEN_BILLS_SQL + """
SELECT b.bill_id, b.customer_id, a.customer_name, a.phone, b.meter_id, u.utility_name AS utility, b.bill_date,
       b.amount_due, b.status
FROM open_bill b LEFT JOIN account a ON b.customer_id = a.customer_id
LEFT JOIN meter m ON b.meter_id = m.meter_id LEFT JOIN utility_type u ON m.utility_id = u.utility_id
"""
