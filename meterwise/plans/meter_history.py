"""How long each meter stayed in each status, from its stored status and the edit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.columns import fold_key
from meterwise.operators.sequence import with_previous
from meterwise.sources.tables import Tables


def meter_status_history(t: Tables) -> DataFrame:
    """One row per stay of a meter in a status; the current stay has no end.

    A meter has its stored status from its installation on, unless an edit is dated at or before that,
    and then the status of each edit.  Of edits at one instant the one with the highest
    ``change_seq`` counts.  Statuses that differ only in case or trailing spaces are one stay.
    """
    meters = t.meter.select("meter_id", "install_date", "status")
    edits = (t.table("meter_change").where(F.col("status").isNotNull())
             .groupBy("meter_id", F.col("changed_at").alias("started_at"))
             .agg(F.max(F.struct("change_seq", "status")).alias("_edit"))
             .select("meter_id", "started_at", F.col("_edit.status").alias("status"))
             .join(meters.select("meter_id"), "meter_id", "left_semi"))
    first_edit = edits.groupBy("meter_id").agg(F.min("started_at").alias("_first"))
    stored = (meters.join(first_edit, "meter_id", "left")
              .where(F.col("_first").isNull() | (F.col("_first") > F.col("install_date")))
              .select("meter_id", F.col("install_date").alias("started_at"), "status"))
    steps = with_previous(stored.unionByName(edits), "meter_id", "started_at", "status",
                          "_prev_at", "_prev_status")
    starts = (steps.where(F.col("_prev_at").isNull() | (fold_key("status") != fold_key("_prev_status")))
              .select("meter_id", "started_at", "status"))
    # Each start but a meter's first closes the stay before it.
    closed = (with_previous(starts, "meter_id", "started_at", "status", "_prev_at", "_prev_status")
              .where(F.col("_prev_at").isNotNull())
              .select("meter_id", F.col("_prev_status").alias("status"),
                      F.col("_prev_at").alias("started_at"), F.col("started_at").alias("ended_at")))
    current = (starts.groupBy("meter_id").agg(F.max(F.struct("started_at", "status")).alias("_now"))
               .select("meter_id", "_now.status", "_now.started_at",
                       F.lit(None).cast("timestamp_ntz").alias("ended_at")))
    return closed.unionByName(current).withColumn(
        "seconds", F.timestamp_diff("SECOND", F.col("started_at"), F.col("ended_at")))


def meter_status_history_job(spark: SparkSession, root: str) -> DataFrame:
    return meter_status_history(Tables(spark, root))


# Reference SQL (DuckDB).
METER_STATUS_HISTORY_SQL = """
WITH edit AS (
  SELECT meter_id, changed_at AS started_at, arg_max(status, change_seq) AS status
  FROM meter_change WHERE status IS NOT NULL AND meter_id IN (SELECT meter_id FROM meter)
  GROUP BY ALL),
step AS (
  SELECT * FROM edit UNION ALL
  SELECT meter_id, install_date, status FROM meter m WHERE NOT EXISTS (
    SELECT 1 FROM edit e WHERE e.meter_id = m.meter_id AND e.started_at <= m.install_date)),
marked AS (
  SELECT *, lag(lower(rtrim(status))) OVER (PARTITION BY meter_id ORDER BY started_at) AS before
  FROM step),
stay AS (
  SELECT meter_id, status, started_at,
         lead(started_at) OVER (PARTITION BY meter_id ORDER BY started_at) AS ended_at
  FROM marked WHERE before IS NULL OR before <> lower(rtrim(status)))
SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS seconds FROM stay
"""
