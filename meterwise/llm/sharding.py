"""Deal documents into equally large shards that keep linked documents together.

Links run through a shared key (by default, equal texts), so each document belongs to one group.  The largest
groups are placed first, each in the shard with the most room, and single documents last.  Only a group
that fits into no shard is split, over as few shards as have room for it.

Groups of one size are alike, so the plan needs only the number of groups of each size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.ordering import numbered, stored
from meterwise.llm.textbatch import read_table

SHARDS = 8


def plan_shards(sizes: dict[int, int], shards: int) -> list[tuple[int, int, int]]:
    """First row, shard and first slot of consecutive stretches of rows, ordered by falling size of group.

    ``sizes`` has the number of groups of each size.
    """
    every = sum(size * n for size, n in sizes.items())
    due = [every // shards + (s < every % shards) for s in range(shards)]
    room, plan, row = list(due), [], 0

    def put(shard: int, rows: int) -> None:
        nonlocal row
        if rows:
            plan.append((row, shard, due[shard] - room[shard]))
            room[shard] -= rows
            row += rows

    for size, n in sorted(sizes.items(), reverse=True):
        # The room that is left everywhere when these groups have gone where there was most.
        low, high = 0, max(room)
        while low < high:
            level = (low + high) // 2
            if sum(max(0, r - level) // size for r in room) <= n:
                high = level
            else:
                low = level + 1
        for shard in range(shards):
            groups = max(0, room[shard] - low) // size
            put(shard, groups * size)
            n -= groups
        for _ in range(n):
            rest = size
            while rest:
                shard = max(range(shards), key=room.__getitem__)
                rows = min(rest, room[shard])
                put(shard, rows)
                rest -= rows
    return plan


def _placed(plan: list[tuple[int, int, int]]):
    first, shard, slot = np.array(plan, dtype=np.int64).reshape(-1, 3).T

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column(batch.schema.names.index("row")).to_numpy()
            at = np.searchsorted(first, row, side="right") - 1
            kept = ["doc_id", "size", "text_crc32"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.names.index(c)) for c in kept),
                 pa.array(shard[at].astype(np.int32)), pa.array(slot[at] + row - first[at])],
                names=[*kept, "shard", "slot"])
    return place


def shard_documents(docs: DataFrame, shards: int = SHARDS, link: Column | None = None) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row of ``docs``.

    Shards differ by one row at most, and ``slot`` numbers the rows of a shard from 0.  Documents
    with an equal ``link`` (by default, equal texts) are kept together as far as the shards' size
    allows.  ``size`` is the number of UTF-8 bytes plus 1.  Missing texts have size 1 and count as empty;
    rows without an id and repeated rows are dealt out like any other.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text if link is None else link).alias("key")), "shard-rows")
    groups = rows.groupBy("key").agg(F.count("*").alias("members")).checkpoint()
    sizes = {r["members"]: r["count"] for r in groups.groupBy("members").count().collect()}
    shared = groups.where("members > 1").select("key", (-F.col("members")).alias("rank"))
    ranked = numbered(rows.join(shared, "key", "left").withColumn("rank", F.coalesce("rank", F.lit(-1))),
                      ["rank", "key"], "row")
    return ranked.select("doc_id", "size", "text_crc32", "row").mapInArrow(
        _placed(plan_shards(sizes, shards)),
        "doc_id bigint, size bigint, text_crc32 bigint, shard int, slot bigint")


def document_shards(spark, folder: str) -> DataFrame:
    """``documents`` in eight shards of equal row counts."""
    return (shard_documents(read_table(spark, folder, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
