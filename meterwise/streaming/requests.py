"""Decide re-sent form posts in the state of a stream.

Web forms can post a request more than once, and its copies can be spread over
micro-batches.  A streaming aggregation keeps, for each request, the smallest
and the largest copy of its earliest arrival time; they are equal exactly when
the copies that decide agree.  Each copy also carries the time of its
micro-batch, so a micro-batch knows which decisions it has made or changed and
writes only those.  A request that was accepted and turns out to be disputed is
withdrawn from the table.

Requests that other jobs have stored are rejected.  The keys of the stored rows
are listed once, when the stream starts; a micro-batch looks up its requests in
that list and reads no stored table.  The state has one row per posted request for
good, as a copy of any age must still be recognised; on a large stream use Spark's
RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterwise.functions.columns import sha256_id
from meterwise.operators.keys import stored_matches
from meterwise.sources.schemas import SCHEMAS
from meterwise.sources.store import EPOCH, TABLE_KEYS, Warehouse

#: A place in the order of arrival after every timed post, in microseconds.
UNTIMED = 2 ** 62

_MICROS = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', received_at)"


def decisions(posts: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """The state of every request: its deciding copies and the micro-batches they came with.

    ``posts`` has ``key``, ``request_id``, ``fields`` and ``received_at``.  A post without ``received_at``
    counts as the latest.
    """
    copies = (posts.withColumn("at", F.coalesce(F.expr(_MICROS), F.lit(UNTIMED)))
              .withColumn("batch", F.unix_micros(F.current_timestamp())))
    body = F.struct(*fields).alias("body")
    return copies.groupBy(key).agg(
        F.min("request_id").alias("request_id"),
        F.min(F.struct("at", "received_at", body, "batch")).alias("low"),
        F.max(F.struct((-F.col("at")).alias("at"), body, (-F.col("batch")).alias("batch"))).alias("high"),
        F.min("batch").alias("first_post"),
        F.max("batch").alias("now"))


def store_decisions(wh: Warehouse, table: str, stored: DataFrame, states: DataFrame, epoch: int,
                    fields: list[str], accept: Callable) -> None:
    """Write what a micro-batch has decided: accepted rows, rejected requests, withdrawn rows.

    ``stored`` has the keys of rows that other jobs have stored.  ``accept(stored, requests, resolve)``
    is the batch job's rule for ``table``.
    """
    batch_id = f"{EPOCH}{epoch:012d}"
    key, = TABLE_KEYS[table]
    # Written once and read back: each use of a stream's own rows would go through its state again.
    path = f"{wh.target}/{table}.decided/batch={batch_id}"
    states.write.mode("overwrite").parquet(path)
    posted = wh.spark.read.schema(states.schema).parquet(path)
    found = stored_matches(stored, posted, [key]).withColumn("exists", F.lit(True))
    decided = posted.join(found, key, "left").persist()
    exists = F.col("exists").isNotNull()
    changed = F.greatest("low.batch", -F.col("high.batch")) == F.col("now")
    agree = F.col("low.body").eqNullSafe(F.col("high.body"))

    def resolve(rows: DataFrame, _fields: list[str]) -> tuple[DataFrame, DataFrame]:
        return (rows.where(agree).select("request_id", *[F.col(f"low.body.{f}").alias(f) for f in fields],
                                         F.col("low.received_at").alias("received_at")),
                rows.where(~agree).select("request_id", F.lit("conflicting copies").alias("reason")))

    nothing = wh.spark.createDataFrame([], SCHEMAS[table])
    accepted, rejected = accept(nothing, decided.where(changed & ~exists), resolve)
    known = decided.where(exists & (F.col("first_post") == F.col("now"))).select(
        "request_id", F.lit(f"{table} exists").alias("reason"))
    wh.withdraw(table, decided.where(changed & ~exists & (F.col("first_post") < F.col("now"))), batch_id)
    wh.quarantine(table, rejected.unionByName(known), batch_id)
    wh.append(table, accepted, batch_id)
    decided.unpersist()


def start_intake(wh: Warehouse, table: str, id_prefix: str, posts: DataFrame, fields: list[str],
                 accept: Callable, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start adding ``posts`` to ``table``, whose key is ``id_prefix`` and the hashed request_id."""
    key, = TABLE_KEYS[table]
    stored = (wh.spark.read.schema(f"{key} string").option("recursiveFileLookup", True)
              .parquet(wh.list_keys(table)))
    decided = decisions(posts.withColumn(key, sha256_id(id_prefix, "request_id")), key, fields)
    writer = (decided.writeStream.outputMode("update")
              .foreachBatch(lambda df, epoch: store_decisions(wh, table, stored, df, epoch, fields, accept))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
