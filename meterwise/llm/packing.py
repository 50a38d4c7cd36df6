"""Pack tokenised documents into sequences of a fixed length, as few as possible.

Best-fit decreasing takes documents from the longest to the shortest and puts each into the
fullest sequence that still has room.  Done one by one that is serial work.  Here it goes
in supersteps: lengths are whole numbers up to the capacity, so all documents of one
length are placed at once.  A sweep looks for the successor of the length among the gaps (the
smallest gap that is large enough), the documents take the sequences with that gap in order
of rank, the gaps are updated, and what is left over goes on to the next larger gap or opens
new sequences.  This places every document exactly where the serial rule would.

Tasks do the work that grows with the corpus: they encode, range-sort and rank all pieces, and
look up each piece's place from its rank.  A sweep needs only the number of pieces of each length,
at most as many numbers as a sequence has tokens.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.ordering import numbered, stored
from meterwise.llm.textbatch import read_table, slices
from meterwise.llm.tokens import tokenizer_file, word_encoder

CAPACITY = 2048


class Placement(NamedTuple):
    """Consecutive pieces of one length that go into sequences with equal gaps."""

    row: int        # number of the first piece, counted from the longest
    sequence: int   # the first sequence
    each: int       # pieces that every sequence takes
    offset: int     # where the first of them begins in its sequence
    length: int     # tokens of each piece


def best_fit(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Place ``counts[length]`` pieces of every length, from the longest to the shortest."""
    gaps: list[int] = []
    waiting: dict[int, list[tuple[int, int]]] = {}  # gap: runs of sequences, as first and number
    out: list[Placement] = []
    row = opened = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            k = bisect_left(gaps, length)
            gap = gaps[k] if k < len(gaps) else capacity
            each = min(gap // length, left)
            if k < len(gaps):
                first, free = waiting[gap].pop()
                if not waiting[gap]:
                    del waiting[gap], gaps[k]
            else:
                first, free = opened, left // each
                opened += free
            used = min(free, left // each)
            out.append(Placement(row, first, each, capacity - gap, length))
            for rest, start, number in ((gap - each * length, first, used),
                                        (gap, first + used, free - used)):
                if rest and number:
                    if rest not in waiting:
                        insort(gaps, rest)
                    waiting.setdefault(rest, []).append((start, number))
            row += used * each
            left -= used * each
    return out


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0,
           with_ids: bool = False) -> DataFrame:
    """Token pieces of at most ``capacity`` ids: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    Every text is encoded whole, ``end_id`` follows it, and only longer results are cut.
    ``with_ids`` adds the ``ids`` themselves.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                ids, bounds = word_encoder(tokenizer).encode_ended(texts, end_id)
                size = np.diff(bounds)
                number = -(-size // capacity)
                owner = np.repeat(np.arange(texts.count), number)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
                start = piece * capacity
                length = np.minimum(size[owner] - start, capacity)
                first = bounds[owner] + start
                data = ids.astype("<u4")
                crc = [zlib.crc32(data[a:a + n]) for a, n in zip(first, length, strict=True)]
                made = [part.column("doc_id").take(pa.array(owner)), pa.array(piece, pa.int32()),
                        pa.array(start), pa.array(length), pa.array(crc, pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    made.append(pa.ListArray.from_arrays(
                        pa.array(np.append(first, len(ids)), pa.int32()), pa.array(ids, pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(made, names=names)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, schema + ", ids array<int>" * with_ids)


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end_id: int = 0,
         with_ids: bool = False) -> DataFrame:
    """The :func:`pieces` of all documents with ``sequence_id`` and ``offset``.

    The pieces of a sequence stand one behind the other from offset 0.  A missing or empty text
    is one piece with only the end id.  Rows without a ``doc_id`` and repeated rows are packed like
    any other.  ``tokenizer`` is a file of the tokenizers library, by default one from TOKENIZER_DIR.
    """
    path = tokenizer or tokenizer_file("word_bpe_49k.json")
    cut = stored(pieces(docs, path, capacity, end_id, with_ids), "pieces")
    # At most one row per possible length.
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    plan = best_fit(counts, capacity)
    rows, sequence, each, offset, length = (np.array(c, dtype=np.int64) for c in (
        zip(*plan, strict=True) if plan else [()] * 5))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("_row").to_numpy()
            at = np.searchsorted(rows, row, side="right") - 1
            turn, nth = np.divmod(row - rows[at], each[at])
            kept = [n for n in batch.schema.names if n not in ("_row", "_short")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.names.index(n)) for n in kept),
                 pa.array(sequence[at] + turn), pa.array(offset[at] + nth * length[at])],
                names=[*kept, "sequence_id", "offset"])

    ranked = numbered(cut.withColumn("_short", -F.col("length")), ["_short", "doc_id", "piece"], "_row")
    fields = ", ".join(f"{name} {kind}" for name, kind in cut.dtypes)
    return ranked.mapInArrow(place, f"{fields}, sequence_id bigint, offset bigint")


def packed_documents(spark, folder: str) -> DataFrame:
    """``documents`` packed into sequences of 2048 tokens."""
    return pack(read_table(spark, folder, "documents"))
