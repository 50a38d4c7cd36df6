"""Previous row in a per-key sequence, split into time slices.

A plain ``lag() OVER (PARTITION BY key ORDER BY t)`` puts every row of a key
into one task; one meter can send a large share of the feed.  Here the window
runs per (key, slice), and the first row of each slice takes its predecessor
from the last row of the key's previous non-empty slice, found on a table with
one row per (key, slice).

Slices are fixed stretches of the calendar, the same for every key and any amount of
data, so a hot key is always spread over as many tasks as its rows span slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Days in a slice.
SLICE_DAYS = 7


def time_slice(order: str, days: int = SLICE_DAYS) -> Column:
    """The number of the slice that holds the time ``order``."""
    return F.floor(F.datediff(F.col(order), F.lit("1970-01-05").cast("date")) / F.lit(days))


def with_previous(df: DataFrame, key: str, order: str, value: str, prev_order: str,
                  prev_value: str, slice_days: int = SLICE_DAYS, chunk: Column | None = None) -> DataFrame:
    """Add ``prev_order`` and ``prev_value``: the row before, in ``order``, within ``key``.

    ``(key, order)`` must be unique.  The first row of a key gets NULLs.  ``chunk`` numbers the slices
    where ``order`` is not a time; it must never fall as ``order`` rises.
    """
    chunked = df.withColumn("_chunk", time_slice(order, slice_days) if chunk is None else chunk)
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(order)
    lagged = (chunked
              .withColumn("_lag_order", F.lag(order).over(in_chunk))
              .withColumn("_lag_value", F.lag(value).over(in_chunk)))
    last = (chunked.groupBy(key, "_chunk")
            .agg(F.struct(F.max(order).alias(order),
                          F.max_by(value, order).alias(value)).alias("_last")))
    by_chunk = Window.partitionBy(key).orderBy("_chunk")
    carried = (last.withColumn("_carry", F.lag("_last").over(by_chunk))
               .select(key, "_chunk", "_carry"))
    joined = lagged.join(carried, [key, "_chunk"], "left")
    first = F.col("_lag_order").isNull()
    return (joined
            .withColumn(prev_order, F.when(first, F.col(f"_carry.{order}"))
                        .otherwise(F.col("_lag_order")))
            .withColumn(prev_value, F.when(first, F.col(f"_carry.{value}"))
                        .otherwise(F.col("_lag_value")))
            .drop("_chunk", "_lag_order", "_lag_value", "_carry"))


def with_running_total(df: DataFrame, key: str, time: str, tie: str, value: str,
                       total: str, slice_days: int = SLICE_DAYS) -> DataFrame:
    """Add ``total``: the sum of ``value`` over ``key``'s rows up to this one, by ``time``, then ``tie``.

    Each slice is summed by itself; the sum of a key's earlier slices comes from a table with one
    row per (key, slice).  ``(key, time, tie)`` must be unique and ``key`` not NULL.
    """
    money = F.col(value).cast("decimal(28,2)")
    sliced = df.withColumn("_chunk", time_slice(time, slice_days))
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(time, tie).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sliced.groupBy(key, "_chunk").agg(F.sum(money).alias("_sum"))
               .select(key, "_chunk", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    return (sliced.withColumn("_within", F.sum(money).over(in_chunk)).join(offsets, [key, "_chunk"])
            .withColumn(total, (F.col("_within") + F.col("_before")).cast("decimal(28,2)"))
            .drop("_chunk", "_within", "_before"))


def with_carried(df: DataFrame, key: str, time: str, tie: str, value: Column, carried: str, how: str = "last",
                 up_to: int = 0, slice_days: int = SLICE_DAYS, chunk: Column | None = None) -> DataFrame:
    """Add ``carried``: the ``"last"`` or ``"max"`` known ``value`` among ``key``'s rows so far.

    Rows go by ``time``, then ``tie``; ``up_to`` is 0 to include the row itself and -1 to leave it out.
    Each slice is scanned by itself and takes over what a table with one row per (key, slice) says of
    the earlier ones.  ``chunk`` gives the slices of rows that are already dealt by them.
    """
    def pick(column: Column | str) -> Column:
        return F.max(column) if how == "max" else F.last(column, ignorenulls=True)

    sliced = df.withColumn("_value", value).withColumn(
        "_chunk", time_slice(time, slice_days) if chunk is None else chunk)
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(time, tie).rowsBetween(Window.unboundedPreceding, up_to)
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col("_value").isNotNull(), F.struct(time, tie))
    per_chunk = sliced.groupBy(key, "_chunk").agg(
        (F.max("_value") if how == "max" else F.max_by("_value", known)).alias("_end"))
    earlier = per_chunk.select(key, "_chunk", pick("_end").over(before).alias("_before"))
    joined = sliced.withColumn("_within", pick("_value").over(in_chunk)).join(earlier, [key, "_chunk"])
    found = F.greatest("_within", "_before") if how == "max" else F.coalesce("_within", "_before")
    return joined.withColumn(carried, found).drop("_value", "_chunk", "_within", "_before")
