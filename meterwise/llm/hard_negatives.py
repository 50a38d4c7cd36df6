"""Mine hard negatives: for an anchor and a similar row of its label, close rows of other labels.

Every anchor is scored against every row, block by block: a task gets a block of anchors and a
block of rows and multiplies their vectors.  Of each block only the pairs that can still matter leave the
task, so what is shuffled grows with anchors times blocks, not with pairs.  Those pairs are then
dealt out by anchor and sorted by falling score, and an iterator reads each anchor's pairs once:
a positive opens a window of scores, and the next rows of other labels that fall into it are its
negatives.  The iterator holds the open windows only, never an anchor's pairs.

Components are rounded down to 256ths, so scores are whole numbers and equal on every machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.ordering import stored

#: Anchors and rows that one task scores against each other, about.
BLOCK = 4096
#: Anchors scored at a time inside a task.
_AT_ONCE = 256
_LEAST = np.iinfo(np.int64).min
_PAIRS = "anchor_id bigint, score bigint, id bigint"


def whole_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (in whole 256ths) of the rows that can be compared.

    Rows without an id, a label or a vector, and those with a missing or non-finite component,
    are left out.  Of rows that repeat an id, the one of the smallest label, then vector, counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return (rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(
                F.col("label").cast("long").alias("label"),
                F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    vectors = column.combine_chunks()
    size = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), dtype=np.int64)
    out[np.arange(width) < size[:, None]] = vectors.flatten().to_numpy()
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` and ``b``; those beyond 64 bits become the nearest such number."""
    largest = a.shape[1] * float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0))
    if largest < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    if largest < 2**62:
        return a @ b.T
    return np.clip(a.astype(object) @ b.T.astype(object), -(2**63 - 1), 2**63 - 1).astype(np.int64)


def _first(anchor: np.ndarray, score: np.ndarray, row: np.ndarray, most: int) -> np.ndarray:
    """Places of the first ``most`` pairs of each anchor, by falling score, then ``row``."""
    order = np.lexsort((row, -score, anchor))
    anchor = anchor[order]
    rank = np.arange(len(order)) - np.searchsorted(anchor, anchor)
    return order[rank < most]


def _score_block(positives: int, negatives: int, low: int, high: int,
                 anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """Pairs of a block that can be among an anchor's positives or, where these are known, its negatives."""
    rows = rows.sort_by("id")
    width = max((len(v) for c in (anchors.column("vector"), rows.column("row_vector")) for v in c), default=0)
    theirs, ids = _matrix(rows.column("row_vector"), width), rows.column("id").to_numpy()
    labels = rows.column("row_label").to_numpy()
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for start in range(0, len(anchors) if len(rows) else 0, _AT_ONCE):
        part = anchors.slice(start, _AT_ONCE)
        own = part.column("vec_id").to_numpy()
        scores = inner_products(_matrix(part.column("vector"), width), theirs)
        same = part.column("label").to_numpy()[:, None] == labels
        if "wanted" in part.column_names:
            wanted = part.column("wanted").to_pylist()
            near = []
            for k in range(positives):
                least, most = _window(np.array([w[k] if len(w) > k else -1 for w in wanted])[:, None], low, high)
                anchor, row = np.nonzero(~same & (scores >= least) & (scores <= most))
                kept = _first(anchor, scores[anchor, row], row, negatives)
                near.append(anchor[kept] * len(ids) + row[kept])
            anchor, row = np.divmod(np.unique(np.concatenate(near)), len(ids))
        else:
            masked = np.where(same & (own[:, None] != ids), scores, _LEAST)
            enough = np.partition(masked, -positives, axis=1)[:, -positives] if len(ids) > positives else _LEAST
            anchor, row = np.nonzero((masked > _LEAST) & (masked >= np.reshape(enough, (-1, 1))))
            kept = _first(anchor, scores[anchor, row], row, positives)
            anchor, row = anchor[kept], row[kept]
        found.append((own[anchor], scores[anchor, row], ids[row]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(columns, names=["anchor_id", "score", "id"])


def _most(score, percent: int):
    """The largest whole number that is at most ``percent`` of ``score``."""
    return score // 100 * percent + score % 100 * percent // 100


def _window(score, low: int, high: int):
    """The smallest and largest score from ``low`` to ``high`` percent of ``score``; none lies between if it is negative."""
    return -_most(-score, low), _most(score, high)


def _in_order(pairs: DataFrame, read: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Let ``read`` go through pairs by anchor, falling score, positives first, then id.

    One shuffle deals pairs by anchor and sorts them by the whole key on the way.
    """
    order = ["anchor_id", F.desc("score"), F.desc("positive"), "id"]
    partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = [f.split()[0] for f in schema.split(", ")]
    types = [pa.int32() if f.endswith(" int") else pa.int64() for f in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = read(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        while rows := list(islice(made, 50_000)):
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return (pairs.select("anchor_id", "score", "positive", "id").repartition(partitions, "anchor_id")
            .sortWithinPartitions(*order).mapInArrow(run, schema))


def _first_positives(limit: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    for anchor, own in groupby(rows, key=itemgetter(0)):
        for _, score, _, row in islice(own, limit):
            yield anchor, score, row


def _negatives_in_windows(limit: int, low: int, high: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """The first ``limit`` negatives in the window that each positive opens."""
    for anchor, own in groupby(rows, key=itemgetter(0)):
        windows: list[list[int]] = []
        for _, score, positive, row in own:
            if positive:
                windows.append([row, score, *_window(score, low, high), 0])
                continue
            for window in windows:
                if window[2] <= score <= window[3] and window[4] < limit:
                    window[4] += 1
                    yield anchor, window[0], window[4], row, window[1], score


def hard_negatives(rows: DataFrame, anchors: str = "vec_id % 50 = 0", positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels
    that score ``low`` to ``high`` percent of what that positive does.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` is the condition that anchors meet.
    ``rank`` counts a positive's negatives from 1.  Equal scores are taken by ``vec_id``.  Which rows take
    part is told in :func:`whole_vectors`; other columns are ignored.  An anchor without positives, and a
    positive without negatives, has no row.
    """
    vectors = stored(whole_vectors(rows), "vectors")
    chosen = vectors.where(anchors)
    cells = [max(1, -(-t.count() // BLOCK)) for t in (chosen, vectors)]
    own, other = (F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(name) for n, name in zip(cells, ("a", "b"), strict=True))
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias(name)
             for n, name in zip(cells, ("a", "b"), strict=True)]
    dealt = vectors.select("*", other).select(
        F.col("vec_id").alias("id"), F.col("label").alias("row_label"), F.col("vector").alias("row_vector"),
        F.col("b").alias("row_b"), every[0].alias("row_a")).groupBy("row_a", "row_b")

    def scored(queries: DataFrame) -> DataFrame:
        block = partial(_score_block, positives, negatives, low, high)
        return queries.select("*", own).select("*", every[1]).groupBy("a", "b").cogroup(dealt).applyInArrow(block, _PAIRS)

    near = stored(_in_order(scored(chosen).withColumn("positive", F.lit(True)),
                            partial(_first_positives, positives), _PAIRS), "positives")
    wanted = near.groupBy("anchor_id").agg(F.collect_list("score").alias("wanted"))
    pairs = (scored(chosen.join(wanted.withColumnRenamed("anchor_id", "vec_id"), "vec_id"))
             .withColumn("positive", F.lit(False)).unionByName(near.withColumn("positive", F.lit(True))))
    return _in_order(pairs, partial(_negatives_in_windows, negatives, low, high),
                     "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                     "positive_score bigint, negative_score bigint")
