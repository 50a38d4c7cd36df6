"""Progressive tariff pricing over contiguous bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.operators.broadcast import bounded_broadcast


def price_by_bands(usage: DataFrame, bands: DataFrame, quantity: str = "consumption",
                   utility: str = "utility_id") -> DataFrame:
    """Add ``amount`` = sum over the utility's bands of rate x units in the band.

    Units in a band are ``max(0, min(quantity, max_units) - min_units)``; a NULL
    or zero ``max_units`` is unbounded.  The sum is rounded half up to two
    decimals once.  Rows whose utility has no band are dropped (use an anti
    join on ``bands`` to list them).  The tariff table is small and broadcast
    after a size check; each usage row meets only its own utility's bands.
    """
    b = bounded_broadcast(bands.select(F.col("utility_id").alias(utility), "rate",
                                       "min_units", "max_units"))
    q = F.col(quantity)
    top = F.when(F.col("max_units").isNull() | (F.col("max_units") == 0), q) \
        .otherwise(F.least(q, F.col("max_units")))
    units = F.greatest(F.lit(0), top - F.col("min_units"))
    charged = usage.join(b, utility).withColumn("_charge", F.col("rate") * units)
    keys = [c for c in usage.columns]
    return (charged.groupBy(*keys).agg(F.sum("_charge").alias("_amount"))
            .withColumn("amount", F.round("_amount", 2)).drop("_amount"))
