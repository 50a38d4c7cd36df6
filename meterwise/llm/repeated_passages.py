"""Remove passages that stand more than once in a corpus, byte for byte.

A passage is a string of ``WIDTH`` bytes.  To find those that start in two places, the suffixes of all texts are sorted, so
that equal beginnings become neighbours.  Sorting every suffix of a corpus would move each byte many times over, so most are
settled beforehand.  Every passage contains an anchor: of all strings of ``ANCHOR`` bytes in it, the one with the smallest
hash.  Equal passages have equal anchors, and the passages around one anchor form a piece of text.  A piece whose anchor
stands nowhere else repeats nothing; a piece that is the same wherever its anchor stands repeats as a whole.

Only pieces that share an anchor and differ are left.  Sampled splitters deal their suffixes out in ranges, and every range is
sorted by itself, a few leading bytes first and deeper ones only among ties.  A very frequent anchor is spread over several
ranges; what it has in each is then compared across their borders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.ordering import stored
from meterwise.llm.textbatch import Texts, column_texts, read_table, slices, sums_between

#: Bytes of a passage, and of the anchor inside it.
WIDTH, ANCHOR = 200, 64
#: Bytes of text whose suffixes one task sorts, about.
RANGE_BYTES = 8 << 20
#: An anchor with more different pieces than this may be spread over ranges.
SPREAD_PIECES = 8192
#: Lengths of the digits by which suffixes are sorted, leading bytes first.
DIGITS = (8, 64, WIDTH - 72)

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def short_lived_shuffles(spark):
    """Let Spark delete shuffle files as soon as the query that wrote them has ended."""
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:span - width], values[width - span:]) if span < width else values


def pieces(texts: Texts) -> tuple[np.ndarray, ...]:
    """For each stretch of passages around one anchor: anchor, content, first passage, number of passages, text.

    ``first`` is a place in ``texts.data``.  Every passage of every text belongs to one piece.
    """
    n = len(texts.data) - WIDTH + 1
    inside = np.zeros(max(n, 0) + 1, dtype=np.int64)
    begin, end = texts.bounds[:-1], texts.bounds[1:] - WIDTH + 1
    long = np.flatnonzero(end > begin)
    if not len(long):
        return tuple(np.zeros(0, dtype=t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    hashed = texts.window_hasher()
    anchors = hashed(np.arange(len(texts.data) - ANCHOR + 1), ANCHOR)
    bits = np.uint64(len(anchors).bit_length())
    place = np.arange(len(anchors), dtype=np.uint64)
    chosen = _smallest(anchors >> bits << bits | place, WIDTH - ANCHOR + 1) & ((np.uint64(1) << bits) - np.uint64(1))
    np.add.at(inside, begin[long], 1)
    np.add.at(inside, end[long], -1)
    inside = np.cumsum(inside)[:-1] > 0
    new = np.ones(n, dtype=bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, n))
    first, count = first[inside[first]], count[inside[first]]
    owner = np.searchsorted(texts.bounds, first, side="right") - 1
    return anchors[chosen[first].astype(np.int64)], hashed(first, count + WIDTH - 1), first, count, owner


_PIECES = "row bigint, anchor bigint, content bigint, start bigint, passages bigint, copies bigint"


def _text_pieces(part: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
    """Distinct pieces of each text.  Pieces that a text has twice are also listed without an anchor, joined where they touch."""
    anchor, content, first, count, owner = pieces(texts)
    key = (content ^ anchor) * np.uint64(0x9E3779B97F4A7C15) + owner.astype(np.uint64)
    code = pd.factorize(key)[0]
    copies = np.bincount(code)
    one = ~pd.Series(code).duplicated().to_numpy() if len(code) else np.zeros(0, dtype=bool)
    twice = np.flatnonzero(copies[code] > 1) if len(code) else np.zeros(0, dtype=np.int64)
    begins = np.ones(len(twice), dtype=bool)
    begins[1:] = (first[twice[1:]] != first[twice[:-1]] + count[twice[:-1]]) | (owner[twice[1:]] != owner[twice[:-1]])
    run = twice[begins]
    total = np.add.reduceat(count[twice], np.flatnonzero(begins)) if len(twice) else count[:0]
    which, n = np.concatenate((np.flatnonzero(one), run)), int(one.sum())
    known = np.arange(len(which)) >= n
    rows = part.column("row").to_numpy()
    return pa.record_batch([
        pa.array(rows[owner[which]]), pa.array(anchor[which].view(np.int64), mask=known),
        pa.array(content[which].view(np.int64), mask=known), pa.array(first[which] - texts.bounds[owner[which]]),
        pa.array(np.concatenate((count[one], total))), pa.array(np.concatenate((copies[code[one]], np.full(len(run), 2))).astype(np.int64)),
    ], names=[f.split()[0] for f in _PIECES.split(", ")])


def _by_text(rows: DataFrame, schema: str, compute: Callable[[pa.RecordBatch, Texts], pa.RecordBatch]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                yield compute(part, texts)
    return rows.mapInArrow(run, schema)


def _spans(part: pa.RecordBatch, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The document, start in ``texts.data`` and number of passages of all entries of the column ``spans``."""
    column = part.column("spans")
    size = column.value_lengths().fill_null(0).to_numpy()
    owner = np.repeat(np.arange(len(column)), size)
    start, passages = (column.flatten().field(k).to_numpy() for k in (0, 1))
    return owner, start + texts.bounds[owner], passages


_CUT = "anchor bigint, row bigint, start bigint, text binary, pieces bigint"


def _cut_out(part: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
    """The text of each listed piece."""
    owner, start, passages = _spans(part, texts)
    data = texts.data.tobytes()
    return pa.record_batch([
        part.column("spans").flatten().field(2), pa.array(part.column("row").to_numpy()[owner]),
        pa.array(start - texts.bounds[owner]),
        pa.array([data[a:b] for a, b in zip(start.tolist(), (start + passages + WIDTH - 1).tolist(), strict=True)], pa.binary()),
        part.column("spans").flatten().field(3),
    ], names=[f.split()[0] for f in _CUT.split(", ")])


def equal_suffixes(texts: Texts, starts: np.ndarray) -> np.ndarray:
    """For each passage at ``starts``, a number that it shares with equal passages only; -1 if it has no equal.

    A multikey sort: all passages are sorted by their leading bytes, and only those that tie go on to the next digit.
    """
    hashed, at = texts.window_hasher(), 0
    group, left = np.full(len(starts), -1), np.arange(len(starts))
    tied = np.zeros(len(starts), dtype=np.int64)
    for digit in DIGITS:
        key = hashed(starts[left] + at, digit)
        order = np.lexsort((key, tied))
        left, key, tied = left[order], key[order], tied[order]
        new = np.ones(len(left) + 1, dtype=bool)
        new[1:-1] = (key[1:] != key[:-1]) | (tied[1:] != tied[:-1])
        alone = new[1:] & new[:-1]
        tied = np.cumsum(new[:-1])[~alone]
        left = left[~alone]
        at += digit
    group[left] = tied
    return group


_FOUND = "row bigint, start bigint, passages bigint, head bigint, whole bigint"


def _sort_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated passages of one range, and all kinds of passages (with ``head`` and ``whole``) of anchors that other ranges share."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or not len(table):
        return
    table = table.combine_chunks()
    anchor, row, start = (table.column(c).to_numpy() for c in ("anchor", "row", "start"))
    texts = column_texts(table.column("text").combine_chunks())
    count = np.diff(texts.bounds) - WIDTH + 1
    owner = np.repeat(np.arange(len(count)), count)
    places = np.arange(len(owner)) + owner * (WIDTH - 1)
    group = equal_suffixes(texts, places)
    hit = np.flatnonzero(group >= 0)
    begins = np.ones(len(hit), dtype=bool)
    begins[1:] = (hit[1:] != hit[:-1] + 1) | (owner[hit[1:]] != owner[hit[:-1]])
    run = hit[begins]
    passages = np.diff(np.append(np.flatnonzero(begins), len(hit)))
    _, code, here = np.unique(anchor, return_inverse=True, return_counts=True)
    edge = np.flatnonzero((here[code] < table.column("pieces").to_numpy())[owner])
    shown = np.where(group[edge] >= 0, group[edge], -1 - edge)
    edge = edge[~pd.Series(shown).duplicated().to_numpy()]
    hashed = texts.window_hasher()
    both = np.concatenate((run, edge))
    keys = [pa.array(np.concatenate((np.zeros(len(run), np.int64), hashed(places[edge], n).view(np.int64))),
                     mask=np.arange(len(both)) < len(run)) for n in (DIGITS[0], WIDTH)]
    yield pa.record_batch([pa.array(row[owner[both]]), pa.array(start[owner[both]] + places[both] - texts.bounds[owner[both]]),
                           pa.array(np.concatenate((passages, np.ones(len(edge), np.int64)))), *keys],
                          names=[f.split()[0] for f in _FOUND.split(", ")])


_RESULT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def _without(texts: Texts, start: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Which bytes no passage at the given places covers."""
    size = len(texts.data) + 1
    change = np.bincount(start, minlength=size) - np.bincount(start + passages + WIDTH - 1, minlength=size)
    return np.cumsum(change)[:-1] == 0


def _measure(part: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
    _, start, passages = _spans(part, texts)
    kept = _without(texts, start, passages)
    begins = ~kept
    begins[1:] &= kept[:-1]
    filled = texts.bounds[:-1][np.diff(texts.bounds) > 0]
    begins[filled] = ~kept[filled]
    data, left = texts.data[kept].tobytes(), sums_between(kept, texts.bounds)
    end = np.cumsum(left).tolist()
    return pa.record_batch([
        part.column("doc_id"), pa.array(np.diff(texts.bounds)), pa.array(np.diff(texts.bounds) - left),
        pa.array(texts.totals(begins)),
        pa.array([hashlib.sha256(data[b - n:b]).hexdigest() for b, n in zip(end, left.tolist(), strict=True)]),
    ], names=[f.split()[0] for f in _RESULT.split(", ")])


def _cleaned(part: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
    _, start, passages = _spans(part, texts)
    kept = _without(texts, start, passages)
    data, left = texts.data[kept].tobytes(), sums_between(kept, texts.bounds)
    end = np.cumsum(left).tolist()
    return pa.record_batch([part.column("doc_id"), pa.array(
        [data[b - n:b].decode("utf-8", "ignore") for b, n in zip(end, left.tolist(), strict=True)])], names=["doc_id", "text"])


def _repeats(texts: DataFrame) -> DataFrame:
    """``row`` and ``spans`` (start and number of passages that stand elsewhere too) for texts that have any."""
    cut = stored(_by_text(texts.where(F.octet_length("text") >= WIDTH).select("row", "text"), _PIECES, _text_pieces), "pieces")
    anchors = (cut.where("anchor IS NOT NULL").groupBy("anchor")
               .agg(F.sum("copies").alias("n"), F.min("content").alias("low"), F.max("content").alias("high")).where("n > 1"))
    shared = stored(cut.join(anchors, "anchor").select(*cut.columns, (F.col("low") == F.col("high")).alias("alike")), "shared")
    mixed = shared.where("NOT alike")
    kinds = stored(mixed.groupBy("anchor", "content").agg(
        F.sum("copies").alias("n"), F.min(F.struct("row", "start", "passages")).alias("one")), "kinds")
    listed = kinds.join(kinds.groupBy("anchor").agg(F.count("*").alias("pieces")), "anchor").groupBy(F.col("one.row").alias("row")).agg(
        F.collect_list(F.struct("one.start", "one.passages", "anchor", "pieces")).alias("spans"))
    open_ = stored(_by_text(texts.select("row", "text").join(listed, "row"), _CUT, _cut_out), "open-pieces")
    size = open_.agg(F.sum(F.length("text"))).first()[0] or 0
    ranges = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // RANGE_BYTES))
    spread = [F.when(F.col("pieces") > SPREAD_PIECES, F.col(c)).alias(c) for c in ("row", "start")]
    found = stored(open_.repartitionByRange(ranges, "anchor", *spread).mapInArrow(_sort_range, _FOUND), "repeats")
    across = (found.where("head IS NOT NULL").groupBy("head", "whole").agg(F.collect_list(F.struct("row", "start")).alias("all"))
              .where(F.size("all") > 1).select(F.explode("all").alias("one")).select("one.*", F.lit(1).cast("long").alias("passages")))
    span = ["row", "start", "passages"]
    every = [cut.where("anchor IS NULL"), shared.where("alike"), found.where("head IS NULL"), across,
             mixed.join(kinds.where("n > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")]
    spans = every[0].select(*span)
    for more in every[1:]:
        spans = spans.unionByName(more.select(*span))
    return stored(spans.groupBy("row").agg(F.collect_list(F.struct("start", "passages")).alias("spans")), "spans")


def _with_repeats(docs: DataFrame, schema: str, compute) -> DataFrame:
    with short_lived_shuffles(docs.sparkSession):
        texts = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                       .withColumn("row", F.monotonically_increasing_id()), "texts")
        repeats = _repeats(texts)
    return _by_text(texts.join(repeats, "row", "left"), schema, compute)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """How much of each text is covered by passages of 200 bytes that also start elsewhere, in any text or the same one.

    Per row of ``docs``: ``doc_id``, ``n_bytes``, the bytes removed, the number of stretches they form, and the digest of the
    bytes that stay.  Texts are compared as they are, before anything is removed, so all copies of a passage go.  Missing texts
    count as empty.  Repeated rows are texts of their own, and so repeat each other.  Other columns are ignored.
    """
    return _with_repeats(docs, _RESULT, _measure)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` without repeated passages.  A character that loses some of its bytes goes as a whole."""
    return _with_repeats(docs, "doc_id bigint, text string", _cleaned)


def document_repeats(spark, folder: str) -> DataFrame:
    """Repeated passages of all ``documents``."""
    return repeated_passages(read_table(spark, folder, "documents"))
