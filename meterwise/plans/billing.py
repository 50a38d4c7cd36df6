"""Billing: price metered consumption by progressive tariff bands and issue bills.

For a period (start, end), a meter's consumption is its closing register
reading (the latest at or before ``end``) minus its opening reading (the
latest at or before ``start``).  Both come from one pass that keeps one
candidate per meter in each task before the shuffle.  The amount is the sum over the utility's bands of
rate x units in the band, rounded half up to cents once.

Meters are not billed, and are listed with a reason, when a reading is
missing, consumption is negative, the utility has no band, or the amount does
not fit decimal(10,2).  The bill ID is derived from the meter and period, so a
rerun finds it stored and adds nothing.  The per-meter usage table (one row
per meter) is checkpointed once, since bills, unbilled meters and their writes
all read it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.columns import PAID, UNPAID, parse_bound, ts
from meterwise.operators.bands import price_by_bands
from meterwise.operators.broadcast import bounded_broadcast
from meterwise.operators.keys import stored_matches
from meterwise.operators.latest import readings_as_of
from meterwise.plans import params
from meterwise.plans.ingest import submit_readings_batch
from meterwise.sources.schemas import columns
from meterwise.sources.store import Warehouse, shared_root


def period_bill_id(start, end) -> F.Column:
    """'BIL-<meter_id>-<start yyyymmdd>-<end yyyymmdd>': unique per meter and period.

    A bound that is not at midnight also shows its time of day.
    """
    def stamp(v):
        at = dt.datetime.fromisoformat(parse_bound(v))
        return at.strftime("%Y%m%d" if at.time() == dt.time() else "%Y%m%dT%H%M%S%f")
    return F.concat(F.lit("BIL-"), F.col("meter_id"), F.lit(f"-{stamp(start)}-{stamp(end)}"))


def price_period(readings: DataFrame, meter: DataFrame, tariff: DataFrame, start, end,
                 existing_bills: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(bills, unbilled): one bill per billable meter, and the others with a reason."""
    ends = readings_as_of(readings, {"opening": ts(start, "start"), "closing": ts(end, "end")})
    usage = (meter.select("meter_id", "customer_id", "utility_id")
             .join(ends, "meter_id", "left")
             .withColumn("consumption", F.expr(
                 "try_cast(closing_value - opening_value AS decimal(12,2))")))
    bands_of = tariff.select("utility_id").distinct().withColumn("_banded", F.lit(True))
    usage = usage.join(bounded_broadcast(bands_of), "utility_id", "left")
    reason = (F.when(F.col("opening_date").isNull() | F.col("closing_date").isNull(),
                     F.lit("missing reading"))
              .when(F.col("consumption").isNull(), F.lit("consumption out of range"))
              .when(F.col("consumption") < 0, F.lit("negative consumption"))
              .when(F.col("_banded").isNull(), F.lit("no tariff for utility")))
    # One row per meter, read by both outputs and by each write: materialise it once.
    shared_root(usage.sparkSession)
    usage = usage.withColumn("reason", reason).checkpoint(eager=True)
    billable = usage.where(F.col("reason").isNull()).select(
        "meter_id", "customer_id", "utility_id", "consumption")
    priced = price_by_bands(billable, tariff).withColumn(
        "amount_due", F.expr("try_cast(amount AS decimal(10,2))"))
    too_large = priced.where(F.col("amount_due").isNull()).select(
        "meter_id", F.lit("amount out of range").alias("reason"))
    bills = priced.where(F.col("amount_due").isNotNull()).select(
        period_bill_id(start, end).alias("bill_id"), "customer_id", "meter_id",
        ts(end, "end").alias("bill_date"), "consumption", "amount_due",
        F.when(F.col("amount_due") == 0, F.lit(PAID)).otherwise(F.lit(UNPAID)).alias("status"))
    unbilled = usage.where(F.col("reason").isNotNull()).select("meter_id", "reason") \
        .unionByName(too_large)
    if existing_bills is not None:
        ids = stored_matches(existing_bills, bills, ["bill_id"])
        unbilled = unbilled.unionByName(
            bills.join(ids, "bill_id", "left_semi").select(
                "meter_id", F.lit("bill exists").alias("reason")))
        bills = bills.join(ids, "bill_id", "left_anti")
    return bills.select(*columns("bill")), unbilled


def generate_bills(wh: Warehouse, start, end, readings: DataFrame | None = None,
                   batch_id: str | None = None) -> DataFrame:
    """Bill every billable meter for the period and append the bills; returns them."""
    batch_id = batch_id or uuid.uuid4().hex
    readings = readings if readings is not None else wh.read("meter_reading")
    bills, unbilled = price_period(readings, wh.read("meter"), wh.read("tariff_band"),
                                   start, end, wh.read("bill", exclude_batch=batch_id))
    wh.quarantine("bill", unbilled, batch_id)
    wh.append("bill", bills, batch_id)
    return wh.batch_rows("bill", batch_id)


def billing_run(wh: Warehouse, feed: DataFrame, start, end, run_id: str) -> DataFrame:
    """Store the submitted readings, then bill the period from stored readings only.

    Returns the bill table after the run (stored bills plus the new ones).
    Running again with the same ``run_id`` or for the same period adds nothing.
    """
    stored_before = wh.read("meter_reading", exclude_batch=run_id)
    accepted, rejected = submit_readings_batch(stored_before, feed)
    wh.quarantine("meter_reading", rejected, run_id)
    wh.append("meter_reading", accepted, run_id)
    generate_bills(wh, start, end, readings=wh.read("meter_reading"), batch_id=run_id)
    return wh.read("bill")


def generate_bills_job(spark: SparkSession, root: str) -> DataFrame:
    return generate_bills(Warehouse(spark, root), params.PERIOD_START, params.PERIOD_END)


def billing_run_job(spark: SparkSession, root: str) -> DataFrame:
    """The monthly run with the reading feed as input and an empty reading table."""
    feed = Warehouse(spark, root).read("meter_reading")
    wh = Warehouse(spark, root, fresh=("meter_reading",))
    return billing_run(wh, feed, params.PERIOD_START, params.PERIOD_END, "billing-run")


# Reference SQL (DuckDB).  The readings CTE differs between the two jobs: bills
# from the raw feed resolve re-sends by latest arrival; the billing run first
# stores readings, which drops conflicting keys and keeps the earliest arrival.
_LATEST_READINGS_SQL = """
resolved AS (
  SELECT meter_id, reading_date,
         arg_max(reading_value, (received_at, reading_value)) AS reading_value
  FROM meter_reading WHERE reading_value IS NOT NULL GROUP BY meter_id, reading_date)"""

STORED_READINGS_SQL = """
resolved AS (
  SELECT meter_id, reading_date, min(reading_value) AS reading_value
  FROM meter_reading WHERE reading_value IS NOT NULL GROUP BY meter_id, reading_date
  HAVING min(reading_value) = max(reading_value))"""

PRICING_SQL = """,
ends AS (
  SELECT meter_id,
    arg_max(reading_value, reading_date) FILTER (WHERE reading_date <= TIMESTAMP '{period_start}')
      AS opening_value,
    arg_max(reading_value, reading_date) FILTER (WHERE reading_date <= TIMESTAMP '{period_end}')
      AS closing_value
  FROM resolved GROUP BY meter_id),
usage AS (
  SELECT m.meter_id, m.customer_id, m.utility_id,
         e.closing_value - e.opening_value AS consumption
  FROM meter m JOIN ends e ON m.meter_id = e.meter_id
  WHERE e.opening_value IS NOT NULL AND e.closing_value IS NOT NULL
    AND e.closing_value - e.opening_value >= 0),
priced AS (
  SELECT u.meter_id, u.customer_id, u.consumption,
    round(sum(t.rate * greatest(0, CASE WHEN t.max_units IS NULL OR t.max_units = 0
          THEN u.consumption ELSE least(u.consumption, t.max_units) END - t.min_units)), 2)
      AS amount_due
  FROM usage u JOIN tariff_band t ON u.utility_id = t.utility_id
  GROUP BY u.meter_id, u.customer_id, u.consumption),
new_bills AS (
  SELECT 'BIL-' || meter_id || '-' || strftime(TIMESTAMP '{period_start}', '%Y%m%d') || '-'
         || strftime(TIMESTAMP '{period_end}', '%Y%m%d') AS bill_id,
         customer_id, meter_id, TIMESTAMP '{period_end}' AS bill_date, consumption, amount_due,
         CASE WHEN amount_due = 0 THEN 'Paid' ELSE 'Unpaid' END AS status
  FROM priced WHERE amount_due < 100000000)"""

GENERATE_BILLS_SQL = ("WITH " + _LATEST_READINGS_SQL + PRICING_SQL +
                      "\nSELECT * FROM new_bills\n")

BILLING_RUN_SQL = ("WITH " + STORED_READINGS_SQL + PRICING_SQL +
                   "\nSELECT * FROM bill UNION ALL SELECT * FROM new_bills\n")
