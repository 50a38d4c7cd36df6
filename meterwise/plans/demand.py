"""Measured demand per utility and day, for planning supply and for seasonal and weekday patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators.broadcast import bounded_broadcast
from meterwise.operators.latest import sliced_readings
from meterwise.operators.sequence import with_carried
from meterwise.plans.readings import RESOLVED_READINGS_SQL
from meterwise.sources.tables import Tables


def rising_spans(readings: DataFrame) -> DataFrame:
    """The times between each meter's neighbouring readings, with the register's ``rise``.

    Readings below an earlier one of the same meter are faulty and left out.  So the remaining ones
    never fall, and the one before a reading is the highest earlier one, the latest of equals.
    """
    highest = with_carried(sliced_readings(readings), "meter_id", "reading_date", "reading_value",
                           F.struct("reading_value", "reading_date"), "_top", how="max", up_to=-1,
                           chunk=F.col("slice"))
    return (highest.where("reading_value >= _top.reading_value")
            .select("meter_id", F.col("_top.reading_date").alias("since"), F.col("reading_date").alias("until"),
                    (F.col("reading_value") - F.col("_top.reading_value")).alias("rise")))


def daily_demand(t: Tables) -> DataFrame:
    """Per utility and day: how many meters measured it, and their usage.

    A rise is spread evenly over the time between its two readings, and each day gets its part.  Days
    without a rise count too; a span that ends at midnight doesn't reach into the next day.

    Only spans are shuffled: their days are added up where they are made.  A meter's spans follow each
    other without a gap, so it is counted with the first span that reaches into a day: the meter's very
    first one, one that begins at midnight, or one that began on an earlier day.
    """
    utility = bounded_broadcast(t.utility.select("utility_id", F.col("utility_name").alias("utility")))
    first = (t.reading.where("reading_value IS NOT NULL").groupBy("meter_id")
             .agg(F.min("reading_date").alias("first")))
    places = (t.meter.select("meter_id", "utility_id").join(utility, "utility_id")
              .groupBy("meter_id", "utility").agg(F.count("*").alias("entries")).join(first, "meter_id"))
    last = F.to_date(F.col("until") - F.expr("INTERVAL '0.000001' SECOND"))
    days = (rising_spans(t.reading).join(places, "meter_id")
            .withColumn("day", F.explode(F.sequence(F.to_date("since"), last))))
    start = F.greatest("since", F.col("day").cast("timestamp_ntz")).alias("start")
    end = F.least("until", F.date_add("day", 1).cast("timestamp_ntz")).alias("end")
    part = F.expr("rise * (timestampdiff(MICROSECOND, start, end) / timestampdiff(MICROSECOND, since, until))")
    enters = (F.col("since") == F.col("first")) | (F.col("since") <= F.col("day").cast("timestamp_ntz"))
    return (days.select("*", start, end).groupBy("utility", "day")
            .agg(F.count_if(enters).alias("meters"),
                 F.sum(part.cast("double") * F.col("entries")).alias("usage")))


def daily_demand_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_demand(Tables(spark, root))


DAILY_DEMAND_SQL = "WITH " + RESOLVED_READINGS_SQL + """,
highest AS (
  SELECT *, max(reading_value) OVER (PARTITION BY meter_id ORDER BY reading_date
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top
  FROM resolved),
spans AS (
  SELECT meter_id, lag(reading_date) OVER w AS since, reading_date AS until,
         reading_value - lag(reading_value) OVER w AS rise
  FROM highest WHERE top IS NULL OR reading_value >= top
  WINDOW w AS (PARTITION BY meter_id ORDER BY reading_date)),
days AS (
  SELECT *, unnest(generate_series(date_trunc('day', since)::TIMESTAMP, until - INTERVAL 1 MICROSECOND,
                                   INTERVAL 1 DAY)) AS d
  FROM spans WHERE since IS NOT NULL)
SELECT u.utility_name AS utility, CAST(d AS DATE) AS day, count(DISTINCT m.meter_id) AS meters,
       sum(CAST(rise AS DOUBLE) * (epoch_us(least(until, d + INTERVAL 1 DAY)) - epoch_us(greatest(since, d)))
           / (epoch_us(until) - epoch_us(since))) AS usage
FROM days JOIN meter m ON days.meter_id = m.meter_id JOIN utility_type u ON m.utility_id = u.utility_id
GROUP BY 1, 2
"""
