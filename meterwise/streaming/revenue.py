"""Keep daily revenue per utility current as payments arrive.

A streaming aggregation over payments joined to the static bill -> utility
lookup.  The running totals live in the query's state store, checkpointed with
the query, so a restart resumes them.  There is no watermark: a payment of any
age still updates its day.  The state holds one row per (day, utility), which
grows with the calendar, not with the payments.  Each epoch writes the full
current table (complete mode) to its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterwise.functions.columns import day_label
from meterwise.plans.revenue import bill_utility
from meterwise.sources.store import path_exists
from meterwise.sources.tables import Tables


def daily_revenue_stream(payments: DataFrame, lookup: DataFrame) -> DataFrame:
    """Streaming (date, utility) totals of ``payments`` joined to ``lookup``.

    ``lookup`` maps bill_id to utility_name (see ``plans.revenue.bill_utility``).
    """
    joined = payments.select("bill_id", "payment_date", "payment_amount").join(lookup, "bill_id")
    return (joined.groupBy(F.to_date("payment_date").alias("day"),
                           F.col("utility_name").alias("utility"))
            .agg(F.count(F.lit(1)).alias("payments_received"),
                 F.sum("payment_amount").alias("total"))
            .select(day_label("day").alias("date"), "utility", "payments_received", "total"))


def stored_lookup(t: Tables, path: str) -> DataFrame:
    """The bill -> utility lookup, written once to ``path`` and read back.

    Each micro-batch then joins a stored two-column table instead of re-running
    the bill, meter and utility joins.
    """
    if not path_exists(t.spark, f"{path}/_SUCCESS"):
        bill_utility(t).write.mode("overwrite").parquet(path)
    return t.spark.read.parquet(path)


def start_revenue_stream(t: Tables, payments: DataFrame, output: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the running totals; each epoch's table goes to ``output/epoch=<n>``."""
    def publish(df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{output}/epoch={epoch:012d}")

    lookup = stored_lookup(t, f"{output}.lookup")
    writer = (daily_revenue_stream(payments, lookup).writeStream.outputMode("complete")
              .foreachBatch(publish).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_revenue(spark: SparkSession, output: str) -> DataFrame:
    """The table written by the most recent epoch."""
    epochs = spark.read.option("basePath", output).parquet(output)
    last = epochs.agg(F.max("epoch")).scalar()
    return epochs.where(F.col("epoch") == last).drop("epoch").orderBy("date", "utility")
