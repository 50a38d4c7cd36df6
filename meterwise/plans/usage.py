"""Usage: who consumed the most, and consumption rollups.

Usage belongs to the bill's own customer, not the meter owner's.  A bill joins
account on its customer_id, meter on meter_id and utility_type on the meter's
utility_id; bills failing a join are left out and meter status is never
filtered.  Bills are summed per (customer, meter) before the joins, so the
meter and account joins carry one row per pair instead of one per bill.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.functions.columns import format_whole, month_start, parse_bound, round_half_away
from meterwise.operators.broadcast import bounded_broadcast
from meterwise.operators.ranking import desc_rank
from meterwise.plans import params
from meterwise.sources.tables import Tables

RANKING_COLUMNS = ["rank", "customer_id", "customer_name", "utility", "consumption"]


def usage_totals(t: Tables, bills: DataFrame) -> DataFrame:
    """Total consumption per customer and utility over ``bills``.

    Columns: customer_id, customer_name, utility, unit, total (NULL when every
    bill's consumption is NULL).
    """
    per_meter = (bills
                 .groupBy("customer_id", "meter_id")
                 .agg(F.sum("consumption").alias("_part")))
    utility = bounded_broadcast(t.utility.select("utility_id", "utility_name", "unit"))
    per_utility = (per_meter.join(t.meter.select("meter_id", "utility_id"), "meter_id")
                   .join(utility, "utility_id")
                   .groupBy("customer_id", "utility_name", "unit")
                   .agg(F.sum("_part").cast("decimal(22,2)").alias("total")))
    names = t.account.select("customer_id", "customer_name")
    return (per_utility.join(names, "customer_id")
            .select("customer_id", "customer_name",
                    F.col("utility_name").alias("utility"), "unit", "total"))


def recent_bills(t: Tables, as_of, days: int) -> DataFrame:
    """Bills with ``as_of - days <= bill_date <= as_of``, time of day kept."""
    upper = dt.datetime.fromisoformat(parse_bound(as_of, "as_of"))
    return t.bills_between(upper - dt.timedelta(days=days), upper, canonical=False)


def ranked_usage(t: Tables, bills: DataFrame) -> DataFrame:
    """Positive totals ranked over all utilities together (ties share a rank)."""
    kept = usage_totals(t, bills).where(F.col("total") > 0)
    return desc_rank(kept, "total")


def _ranking_rows(t: Tables, bills: DataFrame) -> DataFrame:
    """Ranking rows with the consumption text, in no particular order."""
    ranked = ranked_usage(t, bills)
    text = F.concat(format_whole("total"), F.lit(" "), F.col("unit"))
    return ranked.select("rank", "customer_id", "customer_name", "utility",
                         text.alias("consumption"))


def _ranking(t: Tables, bills: DataFrame) -> DataFrame:
    return _ranking_rows(t, bills).orderBy("rank", "customer_id", "utility")


def usage_recent(t: Tables, as_of, days: int = 30) -> DataFrame:
    """Rank customer and utility pairs by consumption billed in the trailing ``days``.

    ``as_of - days <= bill_date <= as_of`` with the time of day kept.
    ``consumption`` is text: the total rounded half away from zero, with comma
    separators, a space and the unit ('1,234,567 kWh').
    """
    return _ranking(t, recent_bills(t, as_of, days))


def usage_in_range(t: Tables, start, end) -> DataFrame:
    """The usage ranking over bills dated ``start <= bill_date <= end``."""
    return _ranking(t, t.bills_between(parse_bound(start, "start"), parse_bound(end, "end"),
                                       canonical=False))


def top_consumers(t: Tables, as_of, n: int = 5, days: int = 30) -> DataFrame:
    """The first ``n`` rows of the recent ranking, as chart labels and numbers.

    A distributed top-k (``TakeOrderedAndProject``) keeps exactly ``n`` rows,
    cutting through a tie if needed.  Every row with a larger total is also in
    the top ``n``, so the rank is computed among those rows alone.
    """
    kept = usage_totals(t, recent_bills(t, as_of, days)).where(F.col("total") > 0)
    top = kept.orderBy(F.col("total").desc(), "customer_id", "utility").limit(n)
    rank = F.rank().over(Window.orderBy(F.col("total").desc()))
    return (top.select(rank.cast("bigint").alias("rank"),
                       F.concat("customer_name", F.lit(" ("), "utility", F.lit(")")).alias("label"),
                       round_half_away("total", 0).cast("bigint").alias("value"),
                       "unit", "total", "customer_id", "utility")
            .orderBy("rank", "customer_id", "utility")
            .select("rank", "label", "value", "unit"))


def parse_usage_text(ranking: DataFrame) -> DataFrame:
    """Recover number and unit from ranking text ('1,234,567 kWh' -> 1234567, 'kWh')."""
    text = F.col("consumption")
    number = F.regexp_replace(F.substring_index(text, " ", 1), ",", "")
    unit = F.substring(text, F.instr(text, " ") + 1, F.length(text))
    return ranking.select("customer_id", "utility", number.cast("bigint").alias("value"),
                          unit.alias("unit"))


def usage_text_parse(t: Tables, as_of, days: int = 30) -> DataFrame:
    """Number and unit recovered from the recent ranking's text (row order not needed)."""
    return parse_usage_text(_ranking_rows(t, recent_bills(t, as_of, days)))


def _bills_with_utility(t: Tables) -> DataFrame:
    utility = bounded_broadcast(t.utility.select("utility_id", "utility_name"))
    return (t.bill.select("bill_id", "customer_id", "meter_id", "bill_date", "consumption")
            .join(t.meter.select("meter_id", "utility_id"), "meter_id")
            .join(utility, "utility_id"))


def consumption_monthly(t: Tables) -> DataFrame:
    """Monthly consumption per customer and utility over the whole bill history.

    Aggregated before the account join, which then only checks that the
    customer exists (a semi join).
    """
    monthly = (_bills_with_utility(t)
               .groupBy("customer_id", F.col("utility_name").alias("utility"),
                        month_start("bill_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("bills"),
                    F.sum("consumption").cast("decimal(22,2)").alias("total")))
    return (monthly.join(t.account.select("customer_id"), "customer_id", "left_semi")
            .select("customer_id", "utility", "month", "bills", "total"))


def consumption_by_utility_monthly(t: Tables) -> DataFrame:
    """Monthly consumption, bill count and distinct customers per utility (no account join)."""
    return (_bills_with_utility(t)
            .groupBy(F.col("utility_name").alias("utility"),
                     month_start("bill_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("bills"),
                 F.countDistinct("customer_id").alias("customers"),
                 F.sum("consumption").cast("decimal(22,2)").alias("total")))


def consumption_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of bill consumption per utility.

    ``percentile_approx`` merges per-partition sketches, so a utility holding
    most bills does not concentrate in one task; its rank error is at most
    ``1 / accuracy`` of the group size.
    """
    bills = _bills_with_utility(t).where(F.col("consumption").isNotNull())
    q = F.percentile_approx("consumption", [0.5, 0.9, 0.99], accuracy)
    return (bills.groupBy(F.col("utility_name").alias("utility"))
            .agg(F.count(F.lit(1)).alias("bills"), q.alias("_q"))
            .select("utility", "bills",
                    F.col("_q")[0].cast("decimal(12,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(12,2)").alias("p90"),
                    F.col("_q")[2].cast("decimal(12,2)").alias("p99")))


def usage_recent_job(spark: SparkSession, root: str) -> DataFrame:
    return usage_recent(Tables(spark, root), params.AS_OF, params.RECENT_DAYS)


def usage_in_range_job(spark: SparkSession, root: str) -> DataFrame:
    return usage_in_range(Tables(spark, root), params.RANGE_START, params.RANGE_END)


def top_consumers_job(spark: SparkSession, root: str) -> DataFrame:
    return top_consumers(Tables(spark, root), params.AS_OF, params.TOP_N, params.RECENT_DAYS)


def usage_text_parse_job(spark: SparkSession, root: str) -> DataFrame:
    return usage_text_parse(Tables(spark, root), params.AS_OF, params.RECENT_DAYS)


def consumption_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return consumption_monthly(Tables(spark, root))


def consumption_by_utility_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return consumption_by_utility_monthly(Tables(spark, root))


def consumption_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return consumption_quantiles(Tables(spark, root))


# Reference SQL (DuckDB).  DuckDB's ROUND on decimals rounds halves away from zero.
_USAGE_TOTALS_SQL = """
totals AS (
  SELECT a.customer_id, a.customer_name, u.utility_name AS utility, u.unit,
         sum(b.consumption) AS total
  FROM bill b JOIN account a ON b.customer_id = a.customer_id
  JOIN meter m ON b.meter_id = m.meter_id
  JOIN utility_type u ON m.utility_id = u.utility_id
  WHERE {window}
  GROUP BY a.customer_id, a.customer_name, u.utility_name, u.unit),
ranked AS (
  SELECT rank() OVER (ORDER BY total DESC) AS rank, * FROM totals WHERE total > 0)"""

_RANKING_SELECT = """
SELECT rank, customer_id, customer_name, utility,
       format('{:,}', CAST(round(total, 0) AS HUGEINT)) || ' ' || unit AS consumption
FROM ranked ORDER BY rank, customer_id, utility
"""

_RECENT = ("b.bill_date BETWEEN TIMESTAMP '{as_of}' - INTERVAL {days} DAY "
           "AND TIMESTAMP '{as_of}'")
_RANGE = "b.bill_date BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'"

USAGE_RECENT_SQL = "WITH " + _USAGE_TOTALS_SQL.replace("{window}", _RECENT) + _RANKING_SELECT
USAGE_IN_RANGE_SQL = "WITH " + _USAGE_TOTALS_SQL.replace("{window}", _RANGE) + _RANKING_SELECT

TOP_CONSUMERS_SQL = ("WITH " + _USAGE_TOTALS_SQL.replace("{window}", _RECENT) + """
SELECT rank, customer_name || ' (' || utility || ')' AS label,
       CAST(round(total, 0) AS BIGINT) AS value, unit
FROM ranked ORDER BY rank, customer_id, utility LIMIT {top_n}
""")

USAGE_TEXT_PARSE_SQL = ("WITH " + _USAGE_TOTALS_SQL.replace("{window}", _RECENT) + """
SELECT customer_id, utility, CAST(round(total, 0) AS BIGINT) AS value, unit FROM ranked
""")

CONSUMPTION_MONTHLY_SQL = """
SELECT b.customer_id, u.utility_name AS utility,
       date_trunc('month', b.bill_date)::DATE AS month,
       count(*) AS bills, sum(b.consumption) AS total
FROM bill b JOIN meter m ON b.meter_id = m.meter_id
JOIN utility_type u ON m.utility_id = u.utility_id
WHERE b.customer_id IN (SELECT customer_id FROM account)
GROUP BY 1, 2, 3
"""

CONSUMPTION_BY_UTILITY_MONTHLY_SQL = """
SELECT u.utility_name AS utility, date_trunc('month', b.bill_date)::DATE AS month,
       count(*) AS bills, count(DISTINCT b.customer_id) AS customers,
       sum(b.consumption) AS total
FROM bill b JOIN meter m ON b.meter_id = m.meter_id
JOIN utility_type u ON m.utility_id = u.utility_id
GROUP BY 1, 2
"""
