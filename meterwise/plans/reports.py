"""Manager date-range reports: formatted detail rows plus a total row.

``report(t, kind, start, end)`` is the single entry point: ``kind`` is one of
'revenue', 'defaulters' or 'usage'.  Dates are validated before any plan is
built.  The total row appears only when there are detail rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.functions.columns import day_label, format_money, parse_bound
from meterwise.plans import params
from meterwise.plans.receivables import _defaulters
from meterwise.plans.revenue import bill_utility
from meterwise.plans.usage import usage_in_range
from meterwise.sources.tables import Tables

REPORT_KINDS = ("revenue", "defaulters", "usage")


def report_revenue(t: Tables, start, end) -> DataFrame:
    """Daily revenue by utility, then 'Total Revenue:' with the unjoined range total.

    Payments in range left-join the bill -> utility lookup and one ``rollup``
    over (day, utility) yields both the detail rows (payments that reach a
    utility) and the grand total of every payment in range, unmatched ones
    included, in a single pass.  The total row is kept only when there are
    detail rows; the rolled-up table has one row per day and utility, so the
    check runs over a calendar-sized table, not over payments.
    """
    payments = t.payments_between(parse_bound(start, "start"), parse_bound(end, "end")).select(
        "bill_id", "payment_date", "payment_amount")
    joined = payments.join(bill_utility(t), "bill_id", "left")
    rolled = (joined.rollup(F.to_date("payment_date").alias("day"), "utility_name")
              .agg(F.count(F.lit(1)).alias("payments_received"),
                   F.sum("payment_amount").alias("_sum"),
                   F.grouping_id().alias("_level")))
    is_detail = (F.col("_level") == 0) & F.col("utility_name").isNotNull()
    is_total = F.col("_level") == 3
    has_detail = F.max(is_detail.cast("int")).over(Window.partitionBy(F.lit(0)))
    kept = (rolled.where(is_detail | is_total)
            .withColumn("_has_detail", has_detail)
            .where(is_detail | (F.col("_has_detail") == 1)))
    return (kept.select(
                F.when(is_total, F.lit("Total Revenue:")).otherwise(day_label("day")).alias("date"),
                F.when(is_total, F.lit(None)).otherwise(F.col("utility_name")).alias("utility"),
                F.when(is_total, F.lit(None).cast("bigint"))
                .otherwise(F.col("payments_received")).alias("payments_received"),
                format_money("_sum").alias("total"), is_total.alias("_footer"))
            .orderBy("_footer", "date", "utility")
            .select("date", "utility", "payments_received", "total"))


def report_defaulters(t: Tables, start, end) -> DataFrame:
    """Defaulters in range without customer type, then 'Total Amount Due:'.

    One ``rollup`` over the per-customer defaulter rows gives the detail rows
    and the grand total together; a rollup of no rows is empty, so there is no
    total row without detail rows.
    """
    detail = _defaulters(t, t.bills_between(start, end))
    keys = ["customer_id", "customer_name", "phone", "customer_type"]
    rolled = detail.rollup(*keys).agg(F.sum("unpaid_bills").alias("unpaid_bills"),
                                      F.sum("total_due").alias("total_due"),
                                      F.grouping_id().alias("_level"))
    full = (1 << len(keys)) - 1
    kept = rolled.where((F.col("_level") == 0) | (F.col("_level") == full))
    is_total = F.col("_level") == full
    out = kept.select(
        F.when(is_total, F.lit("Total Amount Due:")).otherwise(F.col("customer_id"))
        .alias("customer_id"),
        F.when(is_total, F.lit(None)).otherwise(F.col("customer_name")).alias("customer_name"),
        F.when(is_total, F.lit(None)).otherwise(F.col("phone")).alias("phone"),
        F.when(is_total, F.lit(None).cast("bigint"))
        .otherwise(F.col("unpaid_bills")).cast("bigint").alias("unpaid_bills"),
        format_money("total_due").alias("total_due"),
        is_total.alias("_footer"), F.col("total_due").alias("_due"))
    return (out.orderBy("_footer", F.col("_due").desc_nulls_last(), "customer_id")
            .select("customer_id", "customer_name", "phone", "unpaid_bills", "total_due"))


def report_usage(t: Tables, start, end) -> DataFrame:
    """The usage ranking for the range, with no total row."""
    return usage_in_range(t, start, end)


def report(t: Tables, kind: str, start, end) -> DataFrame:
    """Dispatch a manager report; raises ``ValueError`` for bad input."""
    if kind not in REPORT_KINDS:
        raise ValueError(f"unknown report kind: {kind!r}")
    start_text = parse_bound(start, "start")
    end_text = parse_bound(end, "end")
    build = {"revenue": report_revenue, "defaulters": report_defaulters,
             "usage": report_usage}[kind]
    return build(t, start_text, end_text)


def report_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return report(Tables(spark, root), "revenue", params.RANGE_START, params.RANGE_END)


def report_defaulters_job(spark: SparkSession, root: str) -> DataFrame:
    return report(Tables(spark, root), "defaulters", params.RANGE_START, params.RANGE_END)


def report_usage_job(spark: SparkSession, root: str) -> DataFrame:
    return report(Tables(spark, root), "usage", params.RANGE_START, params.RANGE_END)


# Reference SQL (DuckDB).  format('{:,.2f}') rounds halves away from zero on decimals
# only after ROUND, so round first.
REPORT_REVENUE_SQL = """
WITH paid AS (
  SELECT p.*, u.utility_name FROM payment p
  JOIN bill b ON p.bill_id = b.bill_id
  JOIN meter m ON b.meter_id = m.meter_id
  JOIN utility_type u ON m.utility_id = u.utility_id
  WHERE p.payment_date BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'),
detail AS (
  SELECT strftime(payment_date, '%Y-%m-%d') AS date, utility_name AS utility,
         count(*) AS payments_received, sum(payment_amount) AS total
  FROM paid GROUP BY 1, 2),
footer AS (
  SELECT 'Total Revenue:' AS date, NULL AS utility, NULL::BIGINT AS payments_received,
         (SELECT sum(payment_amount) FROM payment
          WHERE payment_date BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}') AS total
  WHERE EXISTS (SELECT 1 FROM detail))
SELECT date, utility, payments_received,
       format('{:,.2f}', round(coalesce(total, 0), 2)) AS total
FROM (SELECT *, 0 AS f FROM detail UNION ALL SELECT *, 1 AS f FROM footer)
ORDER BY f, date, utility
"""

REPORT_DEFAULTERS_SQL = """
WITH detail AS (
  SELECT a.customer_id, a.customer_name, a.phone,
         count(b.bill_id) AS unpaid_bills, sum(b.amount_due) AS total_due
  FROM bill b JOIN account a ON a.customer_id = b.customer_id
  WHERE upper(rtrim(b.status)) IN ('UNPAID', 'OVERDUE')
    AND b.bill_date BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'
  GROUP BY a.customer_id, a.customer_name, a.phone),
footer AS (
  SELECT 'Total Amount Due:' AS customer_id, NULL AS customer_name, NULL AS phone,
         NULL::BIGINT AS unpaid_bills, coalesce(sum(total_due), 0) AS total_due
  FROM detail HAVING count(*) > 0)
SELECT customer_id, customer_name, phone, unpaid_bills,
       format('{:,.2f}', round(coalesce(total_due, 0), 2)) AS total_due
FROM (SELECT *, 0 AS f FROM detail UNION ALL SELECT *, 1 AS f FROM footer)
ORDER BY f, CASE WHEN f = 0 THEN total_due END DESC NULLS LAST, customer_id
"""
