"""Close a period: apply everything that waits, bill all meters, and list who owes what.

The close is a chain of steps, each a batch of its own that reads the tables the steps
before it published.  A step that was committed is not applied again, so a close that
stopped anywhere is finished by running it once more, and running a finished one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.columns import ts
from meterwise.plans import params
from meterwise.plans.billing import PRICING_SQL, STORED_READINGS_SQL, billing_run
from meterwise.plans.edits import (ACCOUNT_EDITABLE, METER_EDITABLE, update_customers,
                                   update_meters)
from meterwise.plans.ingest import RECORDED_PAYMENTS_SQL
from meterwise.plans.receivables import DEFAULTERS_SQL, defaulters
from meterwise.plans.settlement import post_payments
from meterwise.sources.schemas import columns
from meterwise.sources.store import Warehouse

#: What waits to be applied, and the time that says to which year a row belongs.
WAITING = {"account_change": "changed_at", "meter_change": "changed_at",
           "payment_request": "received_at"}


def waiting_years(wh: Warehouse) -> list[int]:
    """The calendar years of all waiting edits and payments, in order."""
    years = None
    for table, time in WAITING.items():
        found = wh.read(table).select(F.year(time).alias("year"))
        years = found if years is None else years.unionByName(found)
    return sorted(r["year"] for r in years.where("year IS NOT NULL").distinct().collect())


def period_close(wh: Warehouse, feed: DataFrame, start, end, user_id: str,
                 run_id: str) -> DataFrame:
    """Apply edits and payments year by year, store the readings of ``feed`` and bill the period
    from ``start`` to ``end``; returns the defaulters according to the updated tables.

    Rejected edits, requests and readings and unbilled meters are listed with a reason
    under the step's batch id, which starts with ``run_id``.
    """
    for year in waiting_years(wh):
        def waiting(table: str, year: int = year) -> DataFrame:
            time = F.col(WAITING[table])
            return wh.read(table).where((time >= ts(f"{year:04d}-01-01")) & (time < ts(f"{year + 1:04d}-01-01")))

        batch_id = f"{run_id}-{year}"
        update_customers(wh, waiting("account_change"), batch_id)
        update_meters(wh, waiting("meter_change"), batch_id)
        post_payments(wh, waiting("payment_request"), user_id, batch_id)
    billing_run(wh, feed, start, end, run_id)
    return defaulters(wh.tables())


def period_close_job(spark: SparkSession, root: str) -> DataFrame:
    """A close with the reading feed as input and an empty reading table."""
    feed = Warehouse(spark, root).read("meter_reading")
    wh = Warehouse(spark, root, fresh=("meter_reading",))
    return period_close(wh, feed, params.PERIOD_START, params.PERIOD_END, params.CASHIER, "close")


def _edited_sql(table: str, key: str, editable: list[str]) -> str:
    latest = ", ".join(f"arg_max({c}, (year(changed_at), change_seq)) FILTER (WHERE {c} IS NOT NULL) AS {c}"
                       for c in editable)
    shown = ", ".join(f"coalesce(l.{c}, t.{c}) AS {c}" if c in editable else f"t.{c}" for c in columns(table))
    return (f"edited_{table} AS (SELECT {shown} FROM {table} t LEFT JOIN "
            f"(SELECT {key}, {latest} FROM {table}_change GROUP BY {key}) l ON t.{key} = l.{key})")


def _posted_sql(year: int, bills: str, recorded: list[str]) -> str:
    """The payments recorded in a year, and the bills that they leave."""
    known = "SELECT payment_id FROM payment" + "".join(f" UNION ALL SELECT payment_id FROM {r}" for r in recorded)
    accepted = (RECORDED_PAYMENTS_SQL
                .replace("FROM payment_request)", f"FROM payment_request WHERE year(received_at) = {year})")
                .replace("(SELECT payment_id FROM payment)", f"({known})"))
    return f"""
recorded_{year} AS (WITH {accepted} SELECT * FROM recorded),
bill_{year} AS (
  SELECT b.* REPLACE (
    CASE WHEN p.paid IS NULL OR b.amount_due IS NULL OR b.amount_due - p.paid > 99999999.99 THEN b.amount_due
         ELSE greatest(0, b.amount_due - p.paid) END AS amount_due,
    CASE WHEN b.amount_due <= p.paid THEN 'Paid' ELSE b.status END AS status)
  FROM {bills} b LEFT JOIN (SELECT bill_id, sum(payment_amount) AS paid FROM recorded_{year} GROUP BY bill_id) p
    ON b.bill_id = p.bill_id)"""


#: Reference SQL (DuckDB) for edits and payments of 2024 to 2026.
PERIOD_CLOSE_SQL = ("WITH " + ",\n".join([
    _edited_sql("account", "customer_id", ACCOUNT_EDITABLE), _edited_sql("meter", "meter_id", METER_EDITABLE),
    _posted_sql(2024, "bill", []), _posted_sql(2025, "bill_2024", ["recorded_2024"]),
    _posted_sql(2026, "bill_2025", ["recorded_2024", "recorded_2025"]),
    STORED_READINGS_SQL + PRICING_SQL.replace("FROM meter m", "FROM edited_meter m"),
    "closed_bill AS (SELECT * FROM bill_2026 UNION ALL SELECT * FROM new_bills)"]) + """
SELECT * FROM (WITH account AS (SELECT * FROM edited_account), bill AS (SELECT * FROM closed_bill),
""" + DEFAULTERS_SQL.strip().removeprefix("WITH") + ")\n")
