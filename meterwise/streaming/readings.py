"""Store the meter feed continuously.

Rows arrive in received_at order.  For each (meter_id, reading_date) the
earliest-received non-NULL row decides the value: later rows with the same
value are dropped, later rows with another value are rejected as the key
already exists, and a key whose earliest rows disagree is rejected entirely,
also if they come in different micro-batches: the stored row is then withdrawn.
NULL values are rejected.  There is no watermark: a reading of any age is
stored when it first arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterwise.sources.schemas import SCHEMAS, columns
from meterwise.sources.store import EPOCH, Warehouse, path_exists

KEY = ["meter_id", "reading_date"]

#: Rows of a micro-batch whose keys are shipped to every task, and rows for one task.
SMALL_BATCH, TASK_ROWS = 50_000, 250_000


def stored_for_months(wh: Warehouse, months: list, exclude_batch: str) -> DataFrame:
    """Readings and rejected keys stored for ``months``, with their ``kind``.

    Appended readings are partitioned by month, so only those months are read.
    """
    month = F.trunc("reading_date", "MM")
    found = wh.spark.createDataFrame([], SCHEMAS["meter_reading"] + ", kind string")
    appended = wh.appended("meter_reading", exclude_batch, keep_partitions=True)
    if appended is not None:
        kind = F.when(F.col("batch").startswith(EPOCH), "streamed").otherwise("stored")
        found = found.unionByName(appended.where(F.col("reading_month").isin(months)).withColumn("kind", kind)
                                  .drop("reading_month", "batch"))
    base = wh.base_rows("meter_reading")
    if base is not None:
        found = found.unionByName(base.where(month.isin(months)).withColumn("kind", F.lit("stored")))
    conflicts = conflicts_path(wh)
    if path_exists(wh.spark, conflicts):
        gone = (wh.spark.read.schema("meter_id string, reading_date timestamp_ntz, batch string")
                .option("basePath", conflicts).parquet(conflicts))
        found = found.unionByName(gone.where((F.col("batch") != exclude_batch) & month.isin(months))
                                  .select(*KEY, F.lit("rejected").alias("kind")), allowMissingColumns=True)
    return found


def judged_readings(stored: DataFrame, batch: DataFrame, tasks: int) -> DataFrame:
    """The rows of a micro-batch that are ``accepted`` or have a ``reason`` to be rejected.

    ``stored`` is what :func:`stored_for_months` gives.  ``conflict`` marks newly rejected keys and
    ``tied`` those whose stored value is to be withdrawn.  One shuffle brings the rows of a key
    together; a key is one meter at one instant, so none is hot.
    """
    posts = batch.select(*columns("meter_reading"), F.lit("new").alias("kind"))
    rows = stored.unionByName(posts).repartition(tasks, *KEY)
    of_key = Window.partitionBy(*KEY)
    value, at, kind = F.col("reading_value"), F.col("received_at"), F.col("kind")
    new = (kind == "new") & value.isNotNull()
    old = kind.isin("stored", "streamed")
    # In order of arrival, new values first: the first row of a key is its earliest new value.
    turn = F.row_number().over(of_key.orderBy(F.when(new, 0).otherwise(1), "received_at"))
    seen = (rows.withColumn("_turn", turn)
            .withColumn("_first", F.min(F.when(new, at)).over(of_key))
            .withColumn("_old_lo", F.min(F.when(old, value)).over(of_key))
            .withColumn("_old_hi", F.max(F.when(old, value)).over(of_key))
            .withColumn("_streamed_at", F.max(F.when(kind == "streamed", at)).over(of_key))
            .withColumn("_gone", F.max(kind == "rejected").over(of_key)))
    # A value that the stream stored is withdrawn when another one was received at the same time.
    tie = new & (at == F.col("_streamed_at")) & (value != F.col("_old_lo"))
    earliest = F.when(new & (at == F.col("_first")), value)
    decided = F.col("_gone") | F.col("_old_lo").isNotNull()
    judged = (seen.withColumn("_lo", F.min(earliest).over(of_key))
              .withColumn("_hi", F.max(earliest).over(of_key))
              .withColumn("tied", F.coalesce(F.max(tie).over(of_key), F.lit(False)))
              .where(kind == "new")
              .withColumn("conflict", value.isNotNull() & (F.col("tied") | (~decided & (F.col("_lo") != F.col("_hi"))))))
    # Keys decided by earlier batches are judged against their stored value.
    differs = (value != F.coalesce("_old_lo", "_lo")) | (value != F.coalesce("_old_hi", "_lo"))
    reason = (F.when(value.isNull(), "missing reading_value")
              .when(F.col("conflict"), "conflicting values")
              .when(F.col("_gone"), "key rejected earlier")
              .when(differs, "reading exists"))
    accepted = new & (F.col("_turn") == 1) & ~decided & ~F.col("conflict")
    return (judged.withColumn("reason", reason).withColumn("accepted", accepted)
            .where(F.col("accepted") | F.col("reason").isNotNull())
            .select(*columns("meter_reading"), "accepted", "reason", "conflict", "tied"))


def conflicts_path(wh: Warehouse) -> str:
    return f"{wh.target}/meter_reading.conflicts"


def store_reading_batch(wh: Warehouse, batch: DataFrame, epoch: int) -> None:
    """Process one micro-batch against the warehouse (idempotent per epoch)."""
    batch_id = f"{EPOCH}{epoch:012d}"
    months = dict(batch.groupBy(F.trunc("reading_date", "MM")).count().collect())
    stored, size = stored_for_months(wh, list(months), batch_id), sum(months.values())
    if size <= SMALL_BATCH:  # its keys narrow the stored rows before anything is shuffled
        stored = stored.join(F.broadcast(batch.select(*KEY).distinct()), KEY, "left_semi")
    else:
        size += stored.count()
    judged = judged_readings(stored, batch, size // TASK_ROWS + 1).persist()
    conflicted = judged.where("conflict").select(*KEY).distinct()
    conflicted.write.mode("overwrite").parquet(f"{conflicts_path(wh)}/batch={batch_id}")
    wh.withdraw("meter_reading", judged.where("conflict AND tied"), batch_id)
    wh.quarantine("meter_reading", judged.where("reason IS NOT NULL").select(*columns("meter_reading"), "reason"),
                  batch_id)
    wh.append("meter_reading", judged.where("accepted"), batch_id)
    judged.unpersist()


def start_reading_stream(wh: Warehouse, feed: DataFrame, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start storing ``feed`` (a streaming DataFrame of meter_reading rows)."""
    writer = (feed.writeStream.foreachBatch(lambda df, epoch: store_reading_batch(wh, df, epoch))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
