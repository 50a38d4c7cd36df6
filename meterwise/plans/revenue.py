"""Revenue: payments collected by month or day and by utility.

A payment reaches a utility through bill_id -> bill, the bill's meter_id ->
meter and the meter's utility_id -> utility_type, all exact; payments that fail
a link are left out of these reports (see ``unmatched_payments``) but count in
``revenue_total``, which has no joins.

The bill -> utility lookup is built first (bill joins meter, the small utility
table is broadcast), and payments then join it once on bill_id: payments are
the largest table and are shuffled only once.  Date filters apply to payments
only (an old bill can be paid today) and reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.columns import (CURRENCY, PIVOT_UTILITIES, day_label, fold_key,
                                         format_whole, month_label, month_start, parse_bound)
from meterwise.operators.broadcast import bounded_broadcast
from meterwise.plans import params
from meterwise.sources.tables import Tables

MONTHLY_COLUMNS = ["month", "electricity", "water", "gas", "total_revenue"]


def with_utility(t: Tables, rows: DataFrame) -> DataFrame:
    """``rows`` whose meter and utility are known, with ``utility_name``."""
    utility = bounded_broadcast(t.utility.select("utility_id", "utility_name"))
    return rows.join(t.meter.select("meter_id", "utility_id"), "meter_id").join(utility, "utility_id")


def bill_utility(t: Tables) -> DataFrame:
    """bill_id -> utility_name for bills whose meter and utility are known."""
    return with_utility(t, t.bill.select("bill_id", "meter_id")).select("bill_id", "utility_name")


def payments_by_utility(t: Tables, payments: DataFrame) -> DataFrame:
    """Payments that reach a utility, with its name."""
    return payments.join(bill_utility(t), "bill_id")


def month_cutoff(as_of, months_back: int) -> dt.datetime:
    """First instant of the month ``months_back`` months before ``as_of``'s month."""
    moment = dt.datetime.fromisoformat(parse_bound(as_of, "as_of"))
    index = moment.year * 12 + (moment.month - 1) - months_back
    return dt.datetime(index // 12, index % 12 + 1, 1)


def _monthly(joined: DataFrame) -> DataFrame:
    """Group joined payments by calendar month; one column per pivot utility."""
    key = fold_key("utility_name")
    sums = [F.coalesce(F.sum(F.when(key == name.upper(), F.col("payment_amount"))),
                       F.lit(0)).cast("decimal(20,2)").alias(name.lower())
            for name in PIVOT_UTILITIES]
    out = joined.groupBy(month_start("payment_date").alias("month_start")).agg(*sums)
    total = F.col("electricity") + F.col("water") + F.col("gas")
    return out.select("month_start", month_label("month_start").alias("month"),
                      "electricity", "water", "gas",
                      total.cast("decimal(22,2)").alias("total_revenue"))


def revenue_monthly_keyed(t: Tables, as_of, months_back: int = 6) -> DataFrame:
    """Monthly pivot with its ``month_start`` sort key (unordered)."""
    cutoff = month_cutoff(as_of, months_back)
    payments = t.payments_between(cutoff, None).select(
        "bill_id", "payment_date", "payment_amount")
    return _monthly(payments_by_utility(t, payments))


def revenue_monthly(t: Tables, as_of, months_back: int = 6) -> DataFrame:
    """Payments per month since the month ``months_back`` before ``as_of``'s, by utility.

    Covers the whole months plus the current one, with no upper bound.  A month
    whose payments are all for other utilities is a row of zeros; a month
    without joined payments has no row.
    """
    return (revenue_monthly_keyed(t, as_of, months_back)
            .orderBy("month_start").select(*MONTHLY_COLUMNS))


def revenue_monthly_history(t: Tables) -> DataFrame:
    """The monthly pivot over the entire payment history, with ``month_start``.

    Payments meet their bills first and are summed per meter and month, so only those sums are shuffled
    when both tables are bucketed by bill (see ``plans.loading.publish_by_bill``).
    """
    payments = t.payment.select("bill_id", "payment_date", "payment_amount")
    paid = (payments.join(t.bill.select("bill_id", "meter_id"), "bill_id")
            .groupBy("meter_id", month_start("payment_date").alias("payment_date"))
            .agg(F.sum("payment_amount").alias("payment_amount")))
    return (_monthly(with_utility(t, paid)).orderBy("month_start")
            .select("month_start", *MONTHLY_COLUMNS))


def revenue_monthly_table(t: Tables, as_of, months_back: int = 6) -> DataFrame:
    """The monthly table as shown: whole-unit text values and a 'Total' row.

    One ``rollup`` over the months gives the month rows and the grand total in
    a single pass; the total sums unrounded values and rounds once.  With no
    rows there is no total either (a rollup of nothing is empty).
    """
    cutoff = month_cutoff(as_of, months_back)
    payments = t.payments_between(cutoff, None).select(
        "bill_id", "payment_date", "payment_amount")
    key = fold_key("utility_name")
    sums = [F.sum(F.when(key == name.upper(), F.col("payment_amount"))).alias(name.lower())
            for name in PIVOT_UTILITIES]
    rolled = (payments_by_utility(t, payments)
              .withColumn("month_start", month_start("payment_date"))
              .rollup("month_start")
              .agg(*sums, F.grouping("month_start").alias("_total")))
    values = {name.lower(): F.coalesce(F.col(name.lower()), F.lit(0))
              for name in PIVOT_UTILITIES}
    total = values["electricity"] + values["water"] + values["gas"]
    label = F.when(F.col("_total") == 1, F.lit("Total")).otherwise(month_label("month_start"))
    return (rolled.select("month_start", "_total", label.alias("month"),
                          *[format_whole(v).alias(n) for n, v in values.items()],
                          format_whole(total).alias("total_revenue"))
            .orderBy("_total", "month_start")
            .select(*MONTHLY_COLUMNS))


def revenue_series(t: Tables, as_of, months_back: int = 6) -> DataFrame:
    """Monthly revenue as four labelled chart series per month."""
    monthly = revenue_monthly_keyed(t, as_of, months_back)
    wide = monthly.select(
        F.last_day("month_start").alias("month_end"), "month",
        F.col("total_revenue").cast("decimal(22,2)").alias("Total Revenue"),
        *[F.col(n.lower()).cast("decimal(22,2)").alias(n) for n in PIVOT_UTILITIES])
    long = wide.unpivot(["month_end", "month"], ["Total Revenue", *PIVOT_UTILITIES],
                        "series", "value")
    label = F.concat(F.col("series"), F.lit(f" ({CURRENCY}): {CURRENCY} "),
                     format_whole("value"))
    return (long.select("month_end", "month", "series", "value", label.alias("label"))
            .orderBy("month_end", "series"))


def revenue_daily_keyed(t: Tables, start, end) -> DataFrame:
    payments = t.payments_between(parse_bound(start, "start"), parse_bound(end, "end")).select(
        "bill_id", "payment_date", "payment_amount")
    return _daily(payments_by_utility(t, payments))


def _daily(joined: DataFrame) -> DataFrame:
    return (joined.groupBy(F.to_date("payment_date").alias("day"),
                           F.col("utility_name").alias("utility"))
            .agg(F.count(F.lit(1)).alias("payments_received"),
                 F.sum("payment_amount").alias("total"))
            .select(day_label("day").alias("date"), "utility", "payments_received", "total"))


def revenue_daily(t: Tables, start, end) -> DataFrame:
    """Payments received per day and utility in ``start <= payment_date <= end``."""
    return revenue_daily_keyed(t, start, end).orderBy("date", "utility")


def payments_in_range(t: Tables, start, end) -> DataFrame:
    return t.payments_between(parse_bound(start, "start"), parse_bound(end, "end"))


def revenue_total(t: Tables, start, end) -> DataFrame:
    """One row: all payments in the range, with no joins; NULL when none."""
    return payments_in_range(t, start, end).agg(
        F.sum("payment_amount").cast("decimal(20,2)").alias("total"))


def revenue_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_monthly(Tables(spark, root), params.AS_OF, params.MONTHS_BACK)


def revenue_monthly_table_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_monthly_table(Tables(spark, root), params.AS_OF, params.MONTHS_BACK)


def revenue_series_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_series(Tables(spark, root), params.AS_OF, params.MONTHS_BACK)


def revenue_monthly_history_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_monthly_history(Tables(spark, root))


def revenue_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_daily(Tables(spark, root), params.RANGE_START, params.RANGE_END)


def revenue_total_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_total(Tables(spark, root), params.RANGE_START, params.RANGE_END)


# Reference SQL (DuckDB).  {as_of}, {months_back}, {start}, {end} are parameters.
PAYMENT_UTILITY_SQL = """
paid AS (
  SELECT p.*, u.utility_name FROM payment p
  JOIN bill b ON p.bill_id = b.bill_id
  JOIN meter m ON b.meter_id = m.meter_id
  JOIN utility_type u ON m.utility_id = u.utility_id)"""

_MONTHLY_SELECT = """
  SELECT date_trunc('month', payment_date)::DATE AS month_start,
    coalesce(sum(CASE WHEN upper(rtrim(utility_name)) = 'ELECTRICITY' THEN payment_amount END), 0)
      AS electricity,
    coalesce(sum(CASE WHEN upper(rtrim(utility_name)) = 'WATER' THEN payment_amount END), 0)
      AS water,
    coalesce(sum(CASE WHEN upper(rtrim(utility_name)) = 'GAS' THEN payment_amount END), 0) AS gas
  FROM paid"""

REVENUE_MONTHLY_SQL = ("WITH " + PAYMENT_UTILITY_SQL + """,
monthly AS (""" + _MONTHLY_SELECT + """
  WHERE payment_date >= date_trunc('month', TIMESTAMP '{as_of}') - INTERVAL {months_back} MONTH
  GROUP BY 1)
SELECT strftime(month_start, '%B %Y') AS month, electricity, water, gas,
       electricity + water + gas AS total_revenue
FROM monthly ORDER BY month_start
""")

REVENUE_MONTHLY_HISTORY_SQL = ("WITH " + PAYMENT_UTILITY_SQL + """,
monthly AS (""" + _MONTHLY_SELECT + """
  GROUP BY 1)
SELECT month_start, strftime(month_start, '%B %Y') AS month, electricity, water, gas,
       electricity + water + gas AS total_revenue
FROM monthly ORDER BY month_start
""")

REVENUE_DAILY_SQL = ("WITH " + PAYMENT_UTILITY_SQL + """
SELECT strftime(payment_date, '%Y-%m-%d') AS date, utility_name AS utility,
       count(*) AS payments_received, sum(payment_amount) AS total
FROM paid
WHERE payment_date BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'
GROUP BY 1, 2 ORDER BY 1, 2
""")

REVENUE_TOTAL_SQL = """
SELECT sum(payment_amount) AS total FROM payment
WHERE payment_date BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'
"""

_MONTHLY_WIDE_SQL = ("WITH " + PAYMENT_UTILITY_SQL + """,
monthly AS (""" + _MONTHLY_SELECT + """
  WHERE payment_date >= date_trunc('month', TIMESTAMP '{as_of}') - INTERVAL {months_back} MONTH
  GROUP BY 1),
wide AS (
  SELECT month_start, strftime(month_start, '%B %Y') AS month, electricity, water, gas,
         electricity + water + gas AS total_revenue FROM monthly)""")

_WHOLE = "format('{:,}', CAST(round({c}, 0) AS HUGEINT))"

REVENUE_MONTHLY_TABLE_SQL = (_MONTHLY_WIDE_SQL + """
SELECT month, {e} AS electricity, {w} AS water, {g} AS gas, {t} AS total_revenue
FROM (SELECT *, 0 AS f FROM wide
      UNION ALL
      SELECT NULL, 'Total', sum(electricity), sum(water), sum(gas), sum(total_revenue), 1
      FROM wide HAVING count(*) > 0)
ORDER BY f, month_start
""").replace("{e}", _WHOLE.replace("{c}", "electricity")).replace(
    "{w}", _WHOLE.replace("{c}", "water")).replace(
    "{g}", _WHOLE.replace("{c}", "gas")).replace(
    "{t}", _WHOLE.replace("{c}", "total_revenue"))

REVENUE_SERIES_SQL = (_MONTHLY_WIDE_SQL + """,
long AS (
  SELECT last_day(month_start) AS month_end, month, 'Total Revenue' AS series,
         total_revenue AS value FROM wide
  UNION ALL SELECT last_day(month_start), month, 'Electricity', electricity FROM wide
  UNION ALL SELECT last_day(month_start), month, 'Water', water FROM wide
  UNION ALL SELECT last_day(month_start), month, 'Gas', gas FROM wide)
SELECT month_end, month, series, value,
       series || ' (Rs.): Rs. ' || {v} AS label
FROM long ORDER BY month_end, series
""").replace("{v}", _WHOLE.replace("{c}", "value"))
