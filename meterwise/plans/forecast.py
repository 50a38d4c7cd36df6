"""Next month's consumption per meter, from its register and billing history.

Monthly usage comes from the register: the last resolved reading of each
month minus that of the month before (only for consecutive months).  The
forecast is a recency-weighted mean of the last ``window`` non-negative
monthly usages (weights window, ..., 2, 1 from the newest).  A meter without
two consecutive months of readings falls back to the mean monthly billed
consumption of its bills over the same months.

All steps are grouped aggregations or windows per meter over at most one row
per month, so no task ever holds one meter's raw feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.functions.columns import month_start, parse_bound, ts
from meterwise.operators.latest import dedupe_readings
from meterwise.plans import params
from meterwise.sources.tables import Tables

WINDOW = 3


def _month(value) -> dt.date:
    moment = dt.datetime.fromisoformat(parse_bound(value))
    return dt.date(moment.year, moment.month, 1)


def monthly_register_usage(readings: DataFrame) -> DataFrame:
    """(meter_id, month, usage): register growth over each calendar month."""
    resolved = dedupe_readings(readings)
    ends = (resolved.groupBy("meter_id", month_start("reading_date").alias("month"))
            .agg(F.max(F.struct("reading_date", "reading_value")).alias("_last")))
    w = Window.partitionBy("meter_id").orderBy("month")
    chained = (ends.withColumn("_prev", F.lag("_last").over(w))
               .withColumn("_prev_month", F.lag("month").over(w)))
    consecutive = F.col("_prev_month") == F.add_months("month", -1)
    return (chained.where(consecutive)
            .select("meter_id", "month",
                    (F.col("_last.reading_value") - F.col("_prev.reading_value"))
                    .cast("double").alias("usage")))


def weighted_recent(usage: DataFrame, first_month: dt.date, last_month: dt.date,
                    window: int = WINDOW) -> DataFrame:
    """(meter_id, forecast, months_used): weighted mean of the newest usable months."""
    usable = usage.where((F.col("month") >= F.lit(first_month)) &
                         (F.col("month") <= F.lit(last_month)) & (F.col("usage") >= 0))
    w = Window.partitionBy("meter_id").orderBy(F.col("month").desc())
    newest = usable.withColumn("_age", F.row_number().over(w)).where(F.col("_age") <= window)
    weight = F.lit(window + 1) - F.col("_age")
    return (newest.groupBy("meter_id")
            .agg((F.sum(weight * F.col("usage")) / F.sum(weight)).alias("forecast"),
                 F.count(F.lit(1)).alias("months_used")))


def forecast_consumption(t: Tables, as_of, window: int = WINDOW) -> DataFrame:
    """Forecast for the month after ``as_of``'s month, from complete months before it."""
    current = _month(as_of)
    target = (current.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    last_complete = (current - dt.timedelta(days=1)).replace(day=1)
    first = last_complete
    for _ in range(window - 1):
        first = (first - dt.timedelta(days=1)).replace(day=1)
    # The first month's usage starts from the last reading of the month before it.
    before = (first - dt.timedelta(days=1)).replace(day=1)
    recent = t.reading.where((F.col("reading_date") >= ts(before)) &
                             (F.col("reading_date") < ts(current)))
    from_register = weighted_recent(monthly_register_usage(recent), first, last_complete,
                                    window).withColumn("source", F.lit("readings"))
    billed = (t.bill.where((F.col("bill_date") >= F.lit(first)) &
                           (F.col("bill_date") < F.lit(current)) &
                           F.col("consumption").isNotNull())
              .groupBy("meter_id", month_start("bill_date").alias("month"))
              .agg(F.sum("consumption").cast("double").alias("usage")))
    from_bills = (weighted_recent(billed, first, last_complete, window)
                  .withColumn("source", F.lit("bills")))
    fallback = from_bills.join(from_register.select("meter_id"), "meter_id", "left_anti")
    both = from_register.unionByName(fallback)
    return (t.meter.select("meter_id", "utility_id").join(both, "meter_id")
            .select("meter_id", "utility_id", F.lit(target).alias("forecast_month"),
                    F.round("forecast", 2).cast("decimal(14,2)").alias("forecast"),
                    F.col("months_used").cast("int").alias("months_used"), "source"))


def backtest(t: Tables, month, window: int = WINDOW) -> DataFrame:
    """One row: mean absolute error of the forecast and of last-month-repeats for ``month``."""
    target = _month(month)
    last = (target - dt.timedelta(days=1)).replace(day=1)
    first = last
    for _ in range(window - 1):
        first = (first - dt.timedelta(days=1)).replace(day=1)
    usage = monthly_register_usage(t.reading).persist()
    predicted = weighted_recent(usage, first, last, window)
    naive = usage.where(F.col("month") == F.lit(last)).select(
        "meter_id", F.col("usage").alias("naive"))
    actual = usage.where(F.col("month") == F.lit(target)).select(
        "meter_id", F.col("usage").alias("actual"))
    joined = actual.join(predicted, "meter_id").join(naive, "meter_id")
    return joined.agg(F.count(F.lit(1)).alias("meters"),
                      F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_mae"),
                      F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_mae"))


def consumption_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return forecast_consumption(Tables(spark, root), params.AS_OF)
