"""Meter feed: register readings, their deltas and feed health.

Readings are cumulative register values.  The feed repeats rows, re-sends a
(meter, time) with a later arrival, carries NULL values and arrives late.
Resolution rule everywhere: NULL values are ignored, and for each
(meter_id, reading_date) the latest ``received_at`` gives the value (ties: the
largest value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.columns import ts
from meterwise.operators.latest import readings_as_of, sliced_readings
from meterwise.operators.sequence import with_carried
from meterwise.plans import params
from meterwise.sources.tables import Tables


def meter_reads_as_of(t: Tables, as_of) -> DataFrame:
    """The latest register reading of every meter at ``as_of`` (late arrivals count)."""
    latest = readings_as_of(t.reading, {"last": ts(as_of, "as_of")})
    return (latest.where(F.col("last_date").isNotNull())
            .select("meter_id", F.col("last_date").alias("reading_date"),
                    F.col("last_value").alias("reading_value")))


def sliced_deltas(t: Tables) -> DataFrame:
    """The rows of :func:`reading_deltas`, dealt by meter and ``slice`` of time.

    The previous-row lookup runs per meter and time slice, so a meter that sends
    a large share of the feed is spread over many tasks.  The previous reading is
    the largest earlier (time, value).
    """
    chained = with_carried(sliced_readings(t.reading), "meter_id", "reading_date", "reading_value",
                           F.struct("reading_date", "reading_value"), "_prev", how="max", up_to=-1,
                           chunk=F.col("slice"))
    delta = (F.col("reading_value") - F.col("_prev.reading_value")).cast("decimal(13,2)")
    return chained.select("meter_id", "slice", "reading_date", "reading_value",
                          F.col("_prev.reading_date").alias("prev_date"),
                          F.col("_prev.reading_value").alias("prev_value"), delta.alias("delta"))


def reading_deltas(t: Tables) -> DataFrame:
    """Each resolved reading with the meter's previous one and the difference."""
    return sliced_deltas(t).drop("slice")


def reading_regressions(t: Tables) -> DataFrame:
    """Readings whose value runs backwards against the meter's previous reading."""
    return reading_deltas(t).where(F.col("delta") < 0)


def meter_period_usage(t: Tables, start, end) -> DataFrame:
    """Per meter: opening reading at or before ``start``, closing at or before ``end``."""
    ends = readings_as_of(t.reading, {"opening": ts(start, "start"),
                                      "closing": ts(end, "end")})
    both = ends.where(F.col("opening_date").isNotNull() & F.col("closing_date").isNotNull())
    usage = (F.col("closing_value") - F.col("opening_value")).cast("decimal(13,2)")
    return both.select("meter_id", "opening_date", "opening_value", "closing_date",
                       "closing_value", usage.alias("usage"))


def late_readings(t: Tables) -> DataFrame:
    """Per reading day: rows, rows received over 24 hours late, and the largest delay."""
    delay_us = F.expr("timestampdiff(MICROSECOND, reading_date, received_at)")
    return (t.reading.select(F.to_date("reading_date").alias("day"), delay_us.alias("_us"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("_us") > 86_400_000_000, True)).alias("late"),
                 F.floor(F.max("_us") / 1_000_000).cast("bigint").alias("max_delay_seconds")))


def approx_meters_reporting(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Per reading day: exact row count and approximate distinct meters (HyperLogLog++)."""
    return (t.reading.groupBy(F.to_date("reading_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.approx_count_distinct("meter_id", rsd).alias("meters")))


def heavy_meters(t: Tables, share: float = 0.01) -> DataFrame:
    """Meters sending more than ``share`` of all reading rows, with their row counts.

    Counting per meter is partially aggregated before the shuffle, so the
    result is exact at the cost of one row per meter; the grand total is a
    scalar subquery over those counts.
    """
    counts = t.reading.groupBy("meter_id").agg(F.count(F.lit(1)).alias("readings"))
    total = counts.select(F.sum("readings")).scalar()
    return counts.where(F.col("readings") > total * F.lit(share))


def meter_reads_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    return meter_reads_as_of(Tables(spark, root), params.AS_OF)


def reading_deltas_job(spark: SparkSession, root: str) -> DataFrame:
    return reading_deltas(Tables(spark, root))


def reading_regressions_job(spark: SparkSession, root: str) -> DataFrame:
    return reading_regressions(Tables(spark, root))


def meter_period_usage_job(spark: SparkSession, root: str) -> DataFrame:
    return meter_period_usage(Tables(spark, root), params.PERIOD_START, params.PERIOD_END)


def late_readings_job(spark: SparkSession, root: str) -> DataFrame:
    return late_readings(Tables(spark, root))


def approx_meters_reporting_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_meters_reporting(Tables(spark, root))


def heavy_meters_job(spark: SparkSession, root: str) -> DataFrame:
    return heavy_meters(Tables(spark, root))


# Reference SQL (DuckDB).
RESOLVED_READINGS_SQL = """
resolved AS (
  SELECT meter_id, reading_date,
         arg_max(reading_value, (received_at, reading_value)) AS reading_value
  FROM meter_reading WHERE reading_value IS NOT NULL
  GROUP BY meter_id, reading_date)"""

METER_READS_AS_OF_SQL = ("WITH " + RESOLVED_READINGS_SQL + """
SELECT meter_id, max(reading_date) AS reading_date,
       arg_max(reading_value, reading_date) AS reading_value
FROM resolved WHERE reading_date <= TIMESTAMP '{as_of}'
GROUP BY meter_id
""")

READING_DELTAS_SQL = ("WITH " + RESOLVED_READINGS_SQL + """,
chained AS (
  SELECT meter_id, reading_date, reading_value,
    lag(reading_date) OVER (PARTITION BY meter_id ORDER BY reading_date) AS prev_date,
    lag(reading_value) OVER (PARTITION BY meter_id ORDER BY reading_date) AS prev_value
  FROM resolved)
SELECT *, reading_value - prev_value AS delta FROM chained
""")

READING_REGRESSIONS_SQL = READING_DELTAS_SQL.rstrip() + "\nWHERE reading_value - prev_value < 0\n"

METER_PERIOD_USAGE_SQL = ("WITH " + RESOLVED_READINGS_SQL + """,
ends AS (
  SELECT meter_id,
    max(reading_date) FILTER (WHERE reading_date <= TIMESTAMP '{period_start}') AS opening_date,
    arg_max(reading_value, reading_date) FILTER (WHERE reading_date <= TIMESTAMP '{period_start}')
      AS opening_value,
    max(reading_date) FILTER (WHERE reading_date <= TIMESTAMP '{period_end}') AS closing_date,
    arg_max(reading_value, reading_date) FILTER (WHERE reading_date <= TIMESTAMP '{period_end}')
      AS closing_value
  FROM resolved GROUP BY meter_id)
SELECT *, closing_value - opening_value AS usage FROM ends
WHERE opening_date IS NOT NULL AND closing_date IS NOT NULL
""")

LATE_READINGS_SQL = """
SELECT CAST(reading_date AS DATE) AS day, count(*) AS readings,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(reading_date) > 86400000000) AS late,
  CAST(floor(max(epoch_us(received_at) - epoch_us(reading_date)) / 1000000) AS BIGINT)
    AS max_delay_seconds
FROM meter_reading GROUP BY 1
"""
