"""Edits to customers, meters and tariffs, and new tariff bands.

Edit logs hold one row per edit with a ``change_seq`` that rises per key.
For each key and editable column the highest-sequence change that sets a
non-NULL value wins ('' is a value); untouched columns keep their stored
values.  Changes for unknown keys are rejected.  Each run publishes a full new
snapshot to a new folder and never overwrites the snapshot it reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators.changes import apply_changes
from meterwise.sources.schemas import columns
from meterwise.sources.store import Warehouse

ACCOUNT_EDITABLE = ["customer_name", "customer_type", "email", "phone", "service_address",
                    "billing_address"]
METER_EDITABLE = ["customer_id", "utility_id", "status", "location"]
TARIFF_EDITABLE = ["utility_id", "tariff_name", "rate", "min_units", "max_units"]


def update_customers_batch(account: DataFrame, changes: DataFrame):
    return apply_changes(account, changes, "customer_id", ACCOUNT_EDITABLE)


def update_meters_batch(meter: DataFrame, changes: DataFrame):
    return apply_changes(meter, changes, "meter_id", METER_EDITABLE)


def update_tariffs_batch(tariff: DataFrame, changes: DataFrame):
    editable = [c for c in TARIFF_EDITABLE if c in changes.columns]
    return apply_changes(tariff, changes, "tariff_id", editable)


def _publish(wh: Warehouse, table: str, changes: DataFrame, apply, batch_id: str | None) -> DataFrame:
    """Apply ``changes`` to the table as earlier batches left it, and make that the current one."""
    batch_id = batch_id or uuid.uuid4().hex

    def edited(rows: DataFrame) -> DataFrame:
        snapshot, rejected = apply(rows, changes)
        wh.quarantine(f"{table}_change", rejected, batch_id)
        return snapshot.select(*columns(table))

    return wh.replace(table, batch_id, edited)


def update_customers(wh: Warehouse, changes: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Apply customer edits; returns the new account snapshot."""
    return _publish(wh, "account", changes, update_customers_batch, batch_id)


def update_meters(wh: Warehouse, changes: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Apply meter edits; returns the new meter snapshot (owners and utilities unchecked)."""
    return _publish(wh, "meter", changes, update_meters_batch, batch_id)


def update_tariffs(wh: Warehouse, changes: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Apply tariff edits (tariff_id, change_seq and any editable columns)."""
    return _publish(wh, "tariff_band", changes, update_tariffs_batch, batch_id)


def add_tariffs_batch(tariff: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New tariff bands: reject a taken or repeated ID, a negative rate, an inverted band."""
    rows = batch.select(*columns("tariff_band"))
    repeated = (rows.groupBy("tariff_id").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("tariff_id"))
    stored = tariff.select("tariff_id")
    top = F.col("max_units")
    reason = (F.when(F.col("tariff_id").isNull(), F.lit("missing tariff_id"))
              .when(F.col("_stored"), F.lit("tariff exists"))
              .when(F.col("_repeated"), F.lit("tariff_id repeated in batch"))
              .when(F.col("rate") < 0, F.lit("negative rate"))
              .when(top.isNotNull() & (top != 0) & (top < F.col("min_units")),
                    F.lit("inverted band")))
    flagged = (rows.join(stored.withColumn("_stored", F.lit(True)), "tariff_id", "left")
               .join(repeated.withColumn("_repeated", F.lit(True)), "tariff_id", "left")
               .fillna(False, ["_stored", "_repeated"])
               .withColumn("reason", reason))
    accepted = flagged.where(F.col("reason").isNull()).select(*columns("tariff_band"))
    rejected = flagged.where(F.col("reason").isNotNull()).select(
        *columns("tariff_band"), "reason")
    return accepted, rejected


def add_tariffs(wh: Warehouse, batch: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Append new tariff bands; returns the rows added."""
    batch_id = batch_id or uuid.uuid4().hex
    accepted, rejected = add_tariffs_batch(wh.read("tariff_band", batch_id), batch)
    wh.quarantine("tariff_band", rejected, batch_id)
    wh.append("tariff_band", accepted, batch_id)
    return wh.batch_rows("tariff_band", batch_id)


def update_customers_job(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return update_customers(wh, wh.read("account_change"))


def update_meters_job(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return update_meters(wh, wh.read("meter_change"))


def _update_sql(table: str, key: str, editable: list[str], all_cols: list[str]) -> str:
    latest = ",\n    ".join(
        f"arg_max({c}, change_seq) FILTER (WHERE {c} IS NOT NULL) AS new_{c}" for c in editable)
    out = ", ".join(f"coalesce(l.new_{c}, t.{c}) AS {c}" if c in editable else f"t.{c}"
                    for c in all_cols)
    return (f"WITH l AS (SELECT {key},\n    {latest}\n  FROM {table}_change GROUP BY {key})\n"
            f"SELECT {out} FROM {table} t LEFT JOIN l ON t.{key} = l.{key}\n")


UPDATE_CUSTOMERS_SQL = _update_sql("account", "customer_id", ACCOUNT_EDITABLE,
                                   columns("account"))
UPDATE_METERS_SQL = _update_sql("meter", "meter_id", METER_EDITABLE, columns("meter"))
