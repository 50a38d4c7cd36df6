"""Bulk intake of form posts and meter readings.

Each ``*_batch`` function is pure: it takes the current table and a batch and
returns ``(accepted, rejected)`` DataFrames, with a ``reason`` on every
rejected request.  Keys already stored are rejected, so replaying a batch adds
nothing.  The ``register_*``/``record_*``/``submit_*`` functions run a batch
against a :class:`~meterwise.sources.store.Warehouse`: they append the
accepted rows, quarantine the rejected ones and return the accepted rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.columns import blank, sha256_id
from meterwise.operators.keys import stored_matches
from meterwise.operators.requests import resolve_copies
from meterwise.plans import params
from meterwise.sources.schemas import columns
from meterwise.sources.store import Warehouse

ACCOUNT_FIELDS = ["customer_name", "customer_type", "email", "phone", "service_address",
                  "billing_address"]
METER_FIELDS = ["customer_id", "meter_id", "utility_type", "status", "location"]
METER_REQUIRED = ["customer_id", "meter_id", "utility_type", "status"]
PAYMENT_FIELDS = ["bill_id", "payment_amount", "payment_method"]
#: a plain decimal numeral: optional sign, digits with an optional point, no commas or exponent
PLAIN_DECIMAL = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"


def _reject(requests: DataFrame, reason: str) -> DataFrame:
    """(request_id, reason) rows for rejected requests."""
    return requests.select("request_id", F.lit(reason).alias("reason"))


def register_customers_batch(account: DataFrame, batch: DataFrame,
                             resolve=resolve_copies) -> tuple[DataFrame, DataFrame]:
    """Sign-up posts to new account rows.

    No field is validated, trimmed or normalised.  customer_id is 'CUST-' plus
    the SHA-256 of the request_id, so a replay maps to the same ID and is
    rejected as existing; registration_date is the earliest arrival.
    """
    requests, conflicts = resolve(batch, ACCOUNT_FIELDS)
    candidates = requests.withColumn("customer_id", sha256_id("CUST-", "request_id"))
    ids = stored_matches(account, candidates, ["customer_id"])
    accepted = (candidates.join(ids, "customer_id", "left_anti")
                .withColumnRenamed("received_at", "registration_date")
                .select(*columns("account")))
    rejected = conflicts.unionByName(
        _reject(candidates.join(ids, "customer_id", "left_semi"), "customer exists"))
    return accepted, rejected


def register_meters_batch(meter: DataFrame, batch: DataFrame,
                          resolve=resolve_copies) -> tuple[DataFrame, DataFrame]:
    """Meter posts to new meter rows.

    customer_id, meter_id, utility_type (the utility ID) and status must be
    neither NULL nor ''; a single space counts as present and nothing is
    trimmed.  A meter_id already stored, or carried by two or more distinct
    requests of the batch, is rejected in all of them.  A request without a required
    field does not count there, so its corrected new post is accepted; one with
    disagreeing copies does, with every meter_id in them.  References to
    customers and utilities are not checked.
    """
    requests, conflicts = resolve(batch, METER_FIELDS)
    missing = None
    for field in METER_REQUIRED:
        test = F.when(blank(field), F.lit(f"missing {field}"))
        missing = test if missing is None else F.coalesce(missing, test)
    checked = requests.withColumn("_missing", missing)
    incomplete = checked.where(F.col("_missing").isNotNull()).select(
        "request_id", F.col("_missing").alias("reason"))
    complete = checked.where(F.col("_missing").isNull()).drop("_missing")
    disputed = batch.where(~blank("meter_id")).join(conflicts, "request_id", "left_semi")
    shared = (complete.select("meter_id", "request_id")
              .unionByName(disputed.select("meter_id", "request_id").distinct())
              .groupBy("meter_id").agg(F.count(F.lit(1)).alias("_requests"))
              .where(F.col("_requests") > 1).select("meter_id"))
    stored = stored_matches(meter, complete, ["meter_id"])
    taken = complete.join(stored, "meter_id", "left_semi")
    repeated = complete.join(shared, "meter_id", "left_semi").join(
        stored, "meter_id", "left_anti")
    accepted = (complete.join(stored, "meter_id", "left_anti")
                .join(shared, "meter_id", "left_anti")
                .select("meter_id", "customer_id", F.col("utility_type").alias("utility_id"),
                        "status", "location", F.col("received_at").alias("install_date")))
    rejected = (conflicts.unionByName(incomplete)
                .unionByName(_reject(taken, "meter exists"))
                .unionByName(_reject(repeated, "meter_id in several requests")))
    return accepted, rejected


def typed_amount(text: str = "payment_amount") -> tuple:
    """(amount, problem): the amount as decimal(10,2) rounded half up, or why not."""
    trimmed = F.trim(F.col(text))
    plain = trimmed.rlike(PLAIN_DECIMAL)
    wide = F.expr(f"try_cast(trim({text}) AS decimal(38,2))")
    fitted = F.expr(f"try_cast(try_cast(trim({text}) AS decimal(38,2)) AS decimal(10,2))")
    problem = (F.when(F.col(text).isNull() | ~plain, F.lit("amount is not a number"))
               .when(wide.isNull() | fitted.isNull(), F.lit("amount out of range")))
    return fitted, problem


def record_payments_batch(payment: DataFrame, batch: DataFrame, user_id: str,
                          resolve=resolve_copies) -> tuple[DataFrame, DataFrame]:
    """Cashier payment posts to payment rows.

    Rejects a NULL or '' bill_id and an amount that is not a plain decimal
    numeral or does not fit decimal(10,2) after rounding half up to cents.
    Zero and negative amounts are accepted; bills are not checked.
    """
    requests, conflicts = resolve(batch, PAYMENT_FIELDS)
    amount, problem = typed_amount()
    checked = requests.withColumn("_problem", F.when(blank("bill_id"), F.lit("missing bill_id"))
                                  .otherwise(problem))
    invalid = checked.where(F.col("_problem").isNotNull()).select(
        "request_id", F.col("_problem").alias("reason"))
    valid = (checked.where(F.col("_problem").isNull())
             .select(sha256_id("PAY-", "request_id").alias("payment_id"), "request_id",
                     "bill_id", F.col("received_at").alias("payment_date"),
                     amount.alias("payment_amount"), "payment_method",
                     F.lit(user_id).alias("user_id")))
    ids = stored_matches(payment, valid, ["payment_id"])
    accepted = valid.join(ids, "payment_id", "left_anti").select(*columns("payment"))
    rejected = (conflicts.unionByName(invalid)
                .unionByName(_reject(valid.join(ids, "payment_id", "left_semi"),
                                     "payment exists")))
    return accepted, rejected


def submit_readings_batch(stored: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cumulative readings to stored readings.

    NULL values are rejected.  Rows equal in meter, time and value are one
    reading, received at the earliest arrival; a (meter, time) with two or
    more different values is rejected with all its rows, and so is a key that
    is already stored.  Meter references are not checked.
    """
    rows = batch.select(*columns("meter_reading"))
    nulls = rows.where(F.col("reading_value").isNull()).withColumn(
        "reason", F.lit("missing reading_value"))
    values = rows.where(F.col("reading_value").isNotNull())
    per_key = values.groupBy("meter_id", "reading_date").agg(
        F.min("reading_value").alias("_lo"), F.max("reading_value").alias("_hi"),
        F.min("received_at").alias("received_at"))
    clean = per_key.where(F.col("_lo") == F.col("_hi")).select(
        "meter_id", "reading_date", F.col("_lo").alias("reading_value"), "received_at")
    conflicting = per_key.where(F.col("_lo") != F.col("_hi")).select("meter_id", "reading_date")
    keys = stored_matches(stored, values, ["meter_id", "reading_date"])
    accepted = clean.join(keys, ["meter_id", "reading_date"], "left_anti")
    conflict_rows = values.join(conflicting, ["meter_id", "reading_date"], "left_semi") \
        .withColumn("reason", F.lit("conflicting values"))
    existing_rows = (values.join(conflicting, ["meter_id", "reading_date"], "left_anti")
                     .join(keys, ["meter_id", "reading_date"], "left_semi")
                     .withColumn("reason", F.lit("reading exists")))
    rejected = nulls.unionByName(conflict_rows).unionByName(existing_rows)
    return accepted.select(*columns("meter_reading")), rejected


def _run(wh: Warehouse, table: str, accepted: DataFrame, rejected: DataFrame,
         batch_id: str) -> DataFrame:
    """Persist the quarantine and the append, then return the appended rows."""
    wh.quarantine(table, rejected, batch_id)
    wh.append(table, accepted, batch_id)
    return wh.batch_rows(table, batch_id)


def register_customers(wh: Warehouse, batch: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Register a batch of sign-up posts; returns the account rows added."""
    batch_id = batch_id or uuid.uuid4().hex
    accepted, rejected = register_customers_batch(wh.read("account", batch_id), batch)
    return _run(wh, "account", accepted, rejected, batch_id)


def register_meters(wh: Warehouse, batch: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Register a batch of meter posts; returns the meter rows added."""
    batch_id = batch_id or uuid.uuid4().hex
    accepted, rejected = register_meters_batch(wh.read("meter", batch_id), batch)
    return _run(wh, "meter", accepted, rejected, batch_id)


def record_payments(wh: Warehouse, batch: DataFrame, user_id: str,
                    batch_id: str | None = None) -> DataFrame:
    """Record a batch of payment posts; returns the payment rows added."""
    batch_id = batch_id or uuid.uuid4().hex
    accepted, rejected = record_payments_batch(wh.read("payment", batch_id), batch, user_id)
    return _run(wh, "payment", accepted, rejected, batch_id)


def submit_readings(wh: Warehouse, batch: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Store a batch of readings; returns the readings added."""
    batch_id = batch_id or uuid.uuid4().hex
    accepted, rejected = submit_readings_batch(wh.read("meter_reading", batch_id), batch)
    return _run(wh, "meter_reading", accepted, rejected, batch_id)


def register_customers_job(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return register_customers(wh, wh.read("account_request"))


def register_meters_job(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return register_meters(wh, wh.read("meter_request"))


def record_payments_job(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return record_payments(wh, wh.read("payment_request"), params.CASHIER)


def submit_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole reading feed submitted to an empty reading table."""
    feed = Warehouse(spark, root).read("meter_reading")
    return submit_readings(Warehouse(spark, root, fresh=("meter_reading",)), feed)


# Reference SQL (DuckDB).  sha256() gives lower-case hex, as Spark's sha2(., 256).
REGISTER_CUSTOMERS_SQL = """
WITH g AS (
  SELECT request_id, min(received_at) AS received_at,
         count(DISTINCT (customer_name, customer_type, email, phone, service_address,
                         billing_address)) AS variants,
         any_value(customer_name) AS customer_name, any_value(customer_type) AS customer_type,
         any_value(email) AS email, any_value(phone) AS phone,
         any_value(service_address) AS service_address,
         any_value(billing_address) AS billing_address
  FROM (SELECT DISTINCT * FROM account_request) GROUP BY request_id)
SELECT 'CUST-' || sha256(CAST(request_id AS VARCHAR)) AS customer_id, customer_name,
       customer_type, email, phone, service_address, billing_address,
       received_at AS registration_date
FROM g WHERE variants = 1
  AND 'CUST-' || sha256(CAST(request_id AS VARCHAR)) NOT IN (SELECT customer_id FROM account)
"""

REGISTER_METERS_SQL = """
WITH g AS (
  SELECT request_id, min(received_at) AS received_at,
         count(DISTINCT (customer_id, meter_id, utility_type, status, location)) AS variants,
         any_value(customer_id) AS customer_id, any_value(meter_id) AS meter_id,
         any_value(utility_type) AS utility_type, any_value(status) AS status,
         any_value(location) AS location
  FROM (SELECT DISTINCT * FROM meter_request) GROUP BY request_id),
complete AS (
  SELECT * FROM g WHERE variants = 1
    AND coalesce(customer_id, '') <> '' AND coalesce(meter_id, '') <> ''
    AND coalesce(utility_type, '') <> '' AND coalesce(status, '') <> ''),
shared AS (
  SELECT meter_id FROM (SELECT meter_id, request_id FROM complete UNION
                        SELECT r.meter_id, r.request_id FROM meter_request r
                        JOIN g ON r.request_id = g.request_id AND g.variants > 1
                        WHERE coalesce(r.meter_id, '') <> '')
  GROUP BY meter_id HAVING count(*) > 1)
SELECT meter_id, customer_id, utility_type AS utility_id, status, location,
       received_at AS install_date
FROM complete
WHERE meter_id NOT IN (SELECT meter_id FROM meter)
  AND meter_id NOT IN (SELECT meter_id FROM shared)
"""

RECORDED_PAYMENTS_SQL = """
g AS (
  SELECT request_id, min(received_at) AS received_at,
         count(DISTINCT (bill_id, payment_amount, payment_method)) AS variants,
         any_value(bill_id) AS bill_id, any_value(payment_amount) AS payment_amount,
         any_value(payment_method) AS payment_method
  FROM (SELECT DISTINCT * FROM payment_request) GROUP BY request_id),
typed AS (
  SELECT *, TRY_CAST(trim(payment_amount) AS DECIMAL(38,2)) AS wide FROM g
  WHERE variants = 1 AND coalesce(bill_id, '') <> ''
    AND regexp_full_match(trim(payment_amount), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')),
recorded AS (
  SELECT 'PAY-' || sha256(CAST(request_id AS VARCHAR)) AS payment_id, bill_id,
         received_at AS payment_date, CAST(wide AS DECIMAL(10,2)) AS payment_amount,
         payment_method, '{cashier}' AS user_id
  FROM typed WHERE wide IS NOT NULL AND abs(wide) < 100000000
    AND 'PAY-' || sha256(CAST(request_id AS VARCHAR)) NOT IN (SELECT payment_id FROM payment))"""

RECORD_PAYMENTS_SQL = "WITH " + RECORDED_PAYMENTS_SQL + "\nSELECT * FROM recorded\n"

SUBMIT_READINGS_SQL = """
WITH k AS (
  SELECT meter_id, reading_date, min(reading_value) AS lo, max(reading_value) AS hi,
         min(received_at) AS received_at
  FROM meter_reading WHERE reading_value IS NOT NULL GROUP BY meter_id, reading_date)
SELECT meter_id, reading_date, lo AS reading_value, received_at FROM k WHERE lo = hi
"""
