"""Write the token ids of a corpus to compact files, and read them back.

Ids are written as their rank by frequency, so the most frequent 256 take one byte each and nearly
all others two.  The lengths stand apart from the values, in control bytes that each
describe four ids (two bits per id).  A reader therefore finds all lengths by one table lookup, all
positions by a running sum, and needs no loop over ids.

A folder holds Parquet files in ascending order of document.  Each row is a block of about
``BLOCK_IDS`` ids with its own ranking, so every block can be read alone, and written in one pass:

* ``part``, ``block``: place of the block in the order; ``before``: ids of earlier blocks of the part
* ``doc_ids``, ``sizes``: the block's documents and how many ids each has
* ``ranking``: ids from the most to the least frequent (little-endian, four bytes each)
* ``control``, ``data``: lengths and values of the ranks
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.textbatch import read_table, slices
from meterwise.llm.tokens import tokenizer_file, word_encoder
from meterwise.sources.store import new_folder

BLOCK_IDS = 2_000_000

SCHEMA = ("part int, block int, before bigint, doc_ids array<bigint>, sizes array<bigint>, "
          "ranking binary, control binary, data binary")

#: Lengths of the four values that a control byte describes.
_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1
#: Which bits of four bytes belong to a value of each length.
_BITS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], dtype=np.uint32)


def compress(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Ranking, control bytes and data bytes of ``ids``."""
    counts = np.bincount(ids) if len(ids) else np.zeros(0, dtype=np.int64)
    ranking = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank_of = np.zeros(len(counts), dtype="<u4")
    rank_of[ranking] = np.arange(len(ranking))
    ranks = rank_of[ids]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    fours = np.zeros((-(-len(ids) // 4), 4), dtype=np.uint8)
    fours.ravel()[:len(ids)] = extra
    control = fours[:, 0] | fours[:, 1] << 2 | fours[:, 2] << 4 | fours[:, 3] << 6
    used = np.arange(4, dtype=np.uint8) <= extra[:, None]
    return (ranking.astype("<u4").tobytes(), control.tobytes(),
            ranks.view(np.uint8).reshape(-1, 4)[used].tobytes())


def decompress(ranking: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ids that :func:`compress` was given."""
    lengths = _LENGTHS[np.frombuffer(control, dtype=np.uint8)].ravel()[:count]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    padded = np.frombuffer(data + bytes(3), dtype=np.uint8)
    # Four bytes from every position on, read as one number.
    words = np.ndarray(len(padded) - 3, dtype="<u4", buffer=padded, strides=(1,))
    return np.frombuffer(ranking, dtype="<u4")[words[starts] & _BITS[lengths]]


def write_ids(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0,
              block_ids: int = BLOCK_IDS) -> None:
    """Encode every whole text and write all ids to the new folder ``path``, by ascending ``doc_id``.

    ``end_id`` follows each document; a missing or empty text has nothing else.  Rows without an id
    come first; repeated rows are written as often as they occur.
    """
    file = tokenizer or tokenizer_file("byte_bpe_50k.json")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        number, before = 0, 0
        names: list[pa.Array] = []
        ids: list[np.ndarray] = []
        sizes: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            every = np.concatenate(ids)
            row = {"part": part, "block": number, "before": before,
                   "doc_ids": pa.concat_arrays(names).to_pylist(), "sizes": np.concatenate(sizes)}
            row |= dict(zip(("ranking", "control", "data"), compress(every), strict=True))
            return pa.RecordBatch.from_arrays(
                [pa.array([row[f.name]], type=f.type) for f in _ARROW_SCHEMA], schema=_ARROW_SCHEMA)

        for batch in batches:
            for some, texts in slices(batch):
                found, bounds = word_encoder(file).encode_ended(texts, end_id)
                names.append(some.column("doc_id"))
                ids.append(found)
                sizes.append(np.diff(bounds))
                if sum(map(len, ids)) >= block_ids:
                    yield block()
                    number, before = number + 1, before + sum(map(len, ids))
                    names, ids, sizes = [], [], []
        if ids:
            yield block()

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, SCHEMA).write.parquet(path))


_ARROW_SCHEMA = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
    ("ranking", pa.binary()), ("control", pa.binary()), ("data", pa.binary())])


def read_ids(spark, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of a folder written by :func:`write_ids`.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` (of the ids as
    little-endian four-byte numbers) and, if asked for, the ``ids``.
    """
    files = spark.read.schema(SCHEMA).parquet(path)
    last = files.groupBy("part").agg(F.max(F.col("before") + F.aggregate(
        "sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    # One row per written partition.
    first = last.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0)).alias("first"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i] for n in batch.schema.names}
                sizes = row["sizes"].values.to_numpy()
                ids = decompress(*(row[n].as_py() for n in ("ranking", "control", "data")), sizes.sum())
                ends = np.cumsum(sizes)
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends - sizes, ends, strict=True)]
                made = {"doc_id": row["doc_ids"].values, "start": pa.array(ends - sizes + row["at"].as_py()),
                        "n_tokens": pa.array(sizes), "ids_crc32": pa.array(crc, pa.int64())}
                if with_ids:
                    made["ids"] = pa.ListArray.from_arrays(
                        pa.array(np.append(0, ends), pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_pydict(made)

    return (files.join(F.broadcast(first), "part").withColumn("at", F.col("first") + F.col("before"))
            .select("doc_ids", "sizes", "ranking", "control", "data", "at")
            .mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
                        + ", ids array<int>" * with_ids))


def documents_as_ids(spark, folder: str) -> DataFrame:
    """``documents`` written as token ids to a new shared folder, then described from its files."""
    path = new_folder(spark, "token-ids")
    write_ids(read_table(spark, folder, "documents"), path)
    return read_ids(spark, path, with_ids=False)
