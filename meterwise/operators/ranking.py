"""Exact global ranking without funnelling rows into one task.

``RANK() OVER (ORDER BY v DESC)`` without a partition moves every row into a
single partition.  Instead:

1. collapse rows to distinct values with their multiplicity (a hot value
   becomes one row, and partial aggregation runs before the shuffle);
2. cut the distinct values into ordered buckets with approximate quantile
   bounds (a scalar subquery, evaluated once);
3. inside each bucket, count the rows with a larger value with a windowed
   running sum; buckets are disjoint value ranges, so add the rows of all
   higher buckets, from a table with one row per bucket;
4. join the rank back to the rows on the value.

Equal values always land in the same bucket, so ties share a rank and leave a
gap, exactly as ``RANK()``.  Bucketing uses a double image of the value only to
choose a bucket; order inside a bucket uses the exact value.

The input is read four times (bounds, buckets, bucket sizes, join back), so it
is first materialised once with a reliable checkpoint in the shared
``spark.checkpoint.dir``; callers pass already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.sources.store import shared_root

DEFAULT_BUCKETS = 64


def desc_rank(df: DataFrame, value: str, name: str = "rank",
              buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``name`` = 1 + number of rows of ``df`` with a larger ``value``.

    Rows whose ``value`` is NULL are dropped; filter or fill them first.
    """
    shared_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    v = F.col(value)
    distinct = (df.where(v.isNotNull())
                .groupBy(value).agg(F.count(F.lit(1)).alias("_rows")))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = distinct.select(
        F.percentile_approx(v.cast("double"), probs, 10_000).alias("_b")).scalar()
    image = v.cast("double")
    # The bounds are projected first: a subquery may not sit inside a lambda.
    bucketed = (distinct.withColumn("_bounds", bounds)
                .withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b >= image)))
                .drop("_bounds"))
    within = Window.partitionBy("_bucket").orderBy(v.desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    bucketed = bucketed.withColumn(
        "_above_in_bucket", F.coalesce(F.sum("_rows").over(within), F.lit(0)))
    # One row per bucket: a fixed, small table, so an unpartitioned window is cheap.
    per_bucket = bucketed.groupBy("_bucket").agg(F.sum("_rows").alias("_bucket_rows"))
    offsets = per_bucket.withColumn(
        "_above_buckets",
        F.coalesce(F.sum("_bucket_rows").over(
            Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_bucket", "_above_buckets")
    ranks = (bucketed.join(F.broadcast(offsets), "_bucket")
             .select(value, (F.lit(1) + F.col("_above_buckets") + F.col("_above_in_bucket"))
                     .cast("bigint").alias(name)))
    return df.join(ranks, value)
