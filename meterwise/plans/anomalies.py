"""Implausible register readings, judged against each meter's own history.

Each resolved reading is compared with the meter's previous one (see
``reading_deltas``); its growth rate per day is scored against the meter's
median rate with a robust z-score whose spread is the interquartile range
(divided by 1.349, the normal-distribution scale), all three quartiles from
one approximate-percentile pass per meter.  Flags:

* ``backwards``: the register runs backwards (a reset, a swap or tampering);
* ``spike``: the rate is far above the meter's typical rate;
* ``unknown meter``: the reading names a meter that is not registered (also a meter's first
  reading, which has no previous one to be compared with).

Medians are approximate percentiles merged from per-partition sketches, so a
meter that sends a large share of the feed is summarised without gathering its
rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.plans.readings import sliced_deltas
from meterwise.sources.tables import Tables

SPIKE_SCORE = 8.0
MIN_HISTORY = 5


def scored_readings(t: Tables) -> DataFrame:
    """Each reading with its rate, its meter's typical rate, its score and whether the meter is ``registered``.

    What is known of a meter is copied to each of its time slices, and looked up
    where the readings lie.  So they are never gathered or sorted by meter.
    """
    seconds = F.expr("timestampdiff(SECOND, prev_date, reading_date)")
    rated = sliced_deltas(t).withColumn("rate_per_day", F.col("delta").cast("double") /
                                        F.greatest(seconds, F.lit(1)) * 86400.0)
    quartiles = rated.groupBy("meter_id").agg(
        F.percentile_approx("rate_per_day", [0.25, 0.5, 0.75], 1000).alias("_q"),
        F.count("rate_per_day").alias("history"), F.collect_set("slice").alias("_slices"))
    registered = t.meter.select("meter_id", F.lit(True).alias("registered"))
    typical = quartiles.join(registered, "meter_id", "left").select(
        "meter_id", F.explode("_slices").alias("slice"), "history", "registered",
        F.col("_q")[1].alias("typical_rate"),
        ((F.col("_q")[2] - F.col("_q")[0]) / F.lit(1.349)).alias("_spread"))
    spread = (F.col("_spread") + F.lit(1e-9) + F.abs(F.col("typical_rate")) * 0.01)
    return (rated.join(typical.hint("shuffle_hash"), ["meter_id", "slice"])
            .withColumn("score", (F.col("rate_per_day") - F.col("typical_rate")) / spread))


def reading_anomalies(t: Tables, spike_score: float = SPIKE_SCORE,
                      min_history: int = MIN_HISTORY) -> DataFrame:
    judged = scored_readings(t)
    flag = (F.when(F.col("delta") < 0, F.lit("backwards"))
            .when((F.col("history") >= min_history) & (F.col("score") > spike_score),
                  F.lit("spike"))
            .when(F.col("registered").isNull(), F.lit("unknown meter")))
    return (judged.withColumn("flag", flag).where(F.col("flag").isNotNull())
            .select("meter_id", "reading_date", "reading_value", "prev_date", "prev_value",
                    "delta", F.round("rate_per_day", 4).alias("rate_per_day"),
                    F.round("typical_rate", 4).alias("typical_rate"),
                    F.round("score", 2).alias("score"), "flag"))


def reading_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    return reading_anomalies(Tables(spark, root))
