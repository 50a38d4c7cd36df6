"""Number the rows of a table in a global order without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.sources.store import new_folder, shared_root

_ROW_BITS = 33


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    Cuts the lineage: later steps survive lost executors without redoing ``df``,
    and see the same rows every time.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: list[str], name: str = "row") -> DataFrame:
    """``df`` with a gapless number from 0 in the given order.

    Rows are range-partitioned and sorted, so each task numbers its own stretch;
    a small table with one row per partition then gives where each stretch starts.
    Rows that are equal in every ``order`` column are dealt over several partitions, so
    one very frequent key does not fill a single task.
    """
    shared_root(df.sparkSession)
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (df.withColumn("_tie", F.monotonically_increasing_id())
            .repartitionByRange(partitions, *order, "_tie")
            .sortWithinPartitions(*order, "_tie").drop("_tie")
            .withColumn("_place", F.monotonically_increasing_id())
            .withColumn("_part", F.shiftright("_place", _ROW_BITS)).checkpoint())
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("_part").count()
              .select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")))
    local = F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (rows.join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_first") + local).drop("_part", "_first", "_place"))
