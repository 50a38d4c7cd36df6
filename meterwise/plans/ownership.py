"""What a meter measured under each of its successive owners, so that nobody pays for another's usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators.latest import dedupe_readings
from meterwise.operators.sequence import with_carried, with_previous, with_running_total
from meterwise.plans.readings import RESOLVED_READINGS_SQL
from meterwise.plans.reconciliation import register_ends
from meterwise.sources.tables import Tables


def owner_changes(meter: DataFrame, changes: DataFrame) -> DataFrame:
    """Each change of a meter's owner: when, from whom and to whom, numbered by time in ``stay``.

    Of edits at one instant the one with the highest ``change_seq`` counts; edits that name the same
    owner again are no change.  ``since`` is the change before, NULL for a meter's first.
    """
    edits = (changes.where("customer_id IS NOT NULL").groupBy("meter_id", "changed_at")
             .agg(F.max_by("customer_id", "change_seq").alias("new_owner"))
             .join(meter.select("meter_id", F.col("customer_id").alias("stored")), "meter_id"))
    chained = with_previous(edits, "meter_id", "changed_at", "new_owner", "_at", "_owner")
    owner = F.when(F.col("_at").isNull(), F.col("stored")).otherwise(F.col("_owner"))
    moves = (chained.withColumn("owner", owner).where(~F.col("owner").eqNullSafe(F.col("new_owner")))
             .select("meter_id", "changed_at", "owner", "new_owner", F.lit(1).alias("_one")))
    numbered = with_running_total(moves, "meter_id", "changed_at", "new_owner", "_one", "stay")
    return numbered.withColumn("stay", F.col("stay").cast("bigint")).drop("_one")


def usage_by_owner(t: Tables, changes: DataFrame) -> DataFrame:
    """One row per meter and stay of an owner, with the usage between its two ends.

    The register at a change is the latest reading up to then, else the earliest one.  The usages of a
    meter add up to its latest minus its earliest reading; they are NULL without readings.
    """
    moves = owner_changes(t.meter, changes)
    readings = (t.reading.join(moves.select("meter_id").distinct(), "meter_id", "left_semi"))
    events = (dedupe_readings(readings)
              .select("meter_id", F.col("reading_date").alias("changed_at"), F.lit(0).alias("kind"), "reading_value")
              .unionByName(moves.withColumn("kind", F.lit(1)), allowMissingColumns=True))
    ends = register_ends(t.reading).select("meter_id", (-F.col("first.value")).alias("earliest"),
                                           F.col("last.reading_value").alias("latest"))
    read = (with_carried(events, "meter_id", "changed_at", "kind", F.col("reading_value"), "register")
            .where("kind = 1").join(ends, "meter_id", "left")
            .withColumn("register", F.coalesce("register", "earliest"))
            .withColumn("mark", F.struct("changed_at", "register")))
    closed = with_previous(read, "meter_id", "changed_at", "mark", "_at", "_mark").select(
        "meter_id", "stay", F.col("owner").alias("customer_id"), F.col("_at").alias("started_at"),
        F.col("changed_at").alias("ended_at"),
        (F.col("register") - F.coalesce("_mark.register", "earliest")).alias("usage"))
    newest = read.groupBy("meter_id").agg(
        F.max(F.struct("stay", "changed_at", "new_owner", "register")).alias("newest"))
    moved = F.col("newest").isNotNull()
    current = t.meter.join(newest, "meter_id", "left").join(ends, "meter_id", "left").select(
        "meter_id", (F.coalesce("newest.stay", F.lit(0)) + 1).alias("stay"),
        F.when(moved, F.col("newest.new_owner")).otherwise(F.col("customer_id")).alias("customer_id"),
        F.col("newest.changed_at").alias("started_at"), F.lit(None).cast("timestamp_ntz").alias("ended_at"),
        (F.col("latest") - F.coalesce("newest.register", "earliest")).alias("usage"))
    return closed.unionByName(current).withColumn("usage", F.col("usage").cast("decimal(13,2)"))


def usage_by_owner_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return usage_by_owner(t, t.table("meter_change"))


USAGE_BY_OWNER_SQL = "WITH " + RESOLVED_READINGS_SQL + """,
owners AS (
  SELECT meter_id, NULL::TIMESTAMP AS moved, customer_id FROM meter
  UNION ALL
  SELECT c.meter_id, c.changed_at, arg_max(c.customer_id, c.change_seq)
  FROM meter_change c JOIN meter m ON c.meter_id = m.meter_id
  WHERE c.customer_id IS NOT NULL GROUP BY c.meter_id, c.changed_at),
marked AS (
  SELECT *, moved IS NULL OR customer_id IS DISTINCT FROM
            lag(customer_id) OVER (PARTITION BY meter_id ORDER BY moved NULLS FIRST) AS starts
  FROM owners),
stays AS (
  SELECT meter_id, row_number() OVER w AS stay, customer_id, moved AS started_at, lead(moved) OVER w AS ended_at
  FROM marked WHERE starts WINDOW w AS (PARTITION BY meter_id ORDER BY moved NULLS FIRST)),
ends AS (
  SELECT meter_id, arg_min(reading_value, reading_date) AS earliest, arg_max(reading_value, reading_date) AS latest
  FROM resolved GROUP BY meter_id),
registers AS (
  SELECT s.meter_id, s.stay,
         arg_max(reading_value, reading_date) FILTER (WHERE reading_date <= s.started_at) AS opening,
         arg_max(reading_value, reading_date) FILTER (WHERE reading_date <= s.ended_at) AS closing
  FROM stays s JOIN resolved r ON s.meter_id = r.meter_id GROUP BY s.meter_id, s.stay)
SELECT s.meter_id, s.stay, s.customer_id, s.started_at, s.ended_at,
       CASE WHEN s.ended_at IS NULL THEN latest ELSE coalesce(closing, earliest) END
       - coalesce(opening, earliest) AS usage
FROM stays s LEFT JOIN registers r ON s.meter_id = r.meter_id AND s.stay = r.stay
LEFT JOIN ends e ON s.meter_id = e.meter_id
"""
