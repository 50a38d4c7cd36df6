"""Group documents that are nearly the same, with min-max hashing and exact confirmation.

A document is the set of its shingles, by default of four words.  Under each random permutation the sketch keeps
both the smallest and the largest shingle; two sets agree in either with a probability equal to
their Jaccard similarity, so half as many permutations give the same precision.  Documents
that agree in all values of a band share a bucket, and buckets that overlap form a family.
With the default bands, two documents of similarity 0.8 miss each other about once in
10,000 times, and more similar ones far less often.

Inside a family, similarities are computed exactly, on whole shingle sets.  Equal sets are
merged before any of this, so large groups of copies cost no more than one document.  A family
too large for one task is cut into blocks, and every pair of blocks is compared by a task of its own.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.ordering import stored
from meterwise.llm.textbatch import VISIBLE, Texts, add_columns, column_texts, mix, read_table, shingles
from meterwise.operators.components import connected_components

WIDTH = 4
BANDS, ROWS = 40, 7
#: Shingles that one task compares at a time.
BLOCK_SHINGLES = 3_000_000

_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_FACTORS = np.random.default_rng(5).integers(0, 1 << 31, BANDS * ROWS // 2, dtype=np.uint32) * 2 + 1


def shingle_sets(texts: Texts, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each document end to end, and the document of each, in order.

    The case of A-Z does not count.  A document of fewer than ``width`` words has one shingle, all
    its words; one without words has none.
    """
    words = texts.runs(VISIBLE)
    hashes = words.hashes(fold=True)
    found, first = shingles(hashes, words.bounds, width)
    owner = words.owner()[first]
    short = np.flatnonzero((words.per_text > 0) & (words.per_text < width))
    if len(short):
        whole = np.zeros(len(short), dtype=np.uint64)
        for k in range(width - 1):
            has = words.per_text[short] > k
            whole[has] = whole[has] * _STEP + hashes[words.bounds[short[has]] + k] + np.uint64(1)
        place = np.searchsorted(owner, short)
        found, owner = np.insert(found, place, mix(whole)), np.insert(owner, place, short)
    key = found ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    new = ~pd.Series(key).duplicated().to_numpy()
    return found[new], owner[new]


def _sketch(texts: Texts, width: int) -> dict[str, object]:
    found, owner = shingle_sets(texts, width)
    size = np.bincount(owner, minlength=texts.count)
    filled = np.flatnonzero(size)
    starts = (np.cumsum(size) - size)[filled]
    out = {name: np.zeros(texts.count, dtype=np.int64) for name in ("set_a", "set_b")}
    bands = np.zeros((texts.count, BANDS), dtype=np.int64)
    if len(filled):
        out["set_a"][filled] = np.add.reduceat(mix(found), starts).view(np.int64)
        out["set_b"][filled] = np.add.reduceat(mix(found ^ _STEP), starts).view(np.int64)
        short = (found >> np.uint64(32)).astype(np.uint32)
        values = np.empty((2 * len(_FACTORS), len(filled)), dtype=np.uint64)
        for k, factor in enumerate(_FACTORS):
            permuted = short * factor
            values[2 * k] = np.minimum.reduceat(permuted, starts)
            values[2 * k + 1] = np.maximum.reduceat(permuted, starts)
        # A band takes values of different permutations: rows of one band lie BANDS apart.
        for band in range(BANDS):
            key = np.full(len(filled), band + 1, dtype=np.uint64)
            for row in range(ROWS):
                key = key * _STEP + values[row * BANDS + band]
            bands[filled, band] = mix(key).view(np.int64)
    return out | {"n_shingles": size, "bands": [b if n else [] for b, n in zip(bands, size, strict=True)]}


def linked_groups(codes: np.ndarray, owner: np.ndarray, count: int, similarity: float) -> np.ndarray:
    """For each of ``count`` sets, the first set that it is linked with, directly or through others.

    ``codes`` has the members of all sets as whole numbers from 0, ``owner`` the set of each, in
    order.  Sets are linked if their Jaccard similarity is at least ``similarity``.
    """
    size = np.bincount(owner, minlength=count)
    bounds = np.concatenate(([0], np.cumsum(size)))
    group = np.full(count, -1)

    def postings() -> tuple[np.ndarray, np.ndarray]:
        """For every member, the sets without a group yet that have it."""
        open_ = group[owner] < 0
        order = np.argsort(codes[open_], kind="stable")
        return owner[open_][order], np.searchsorted(codes[open_][order], np.arange(codes.max() + 2))

    if not len(codes):
        return np.arange(count)
    holders, where = postings()
    indexed = count
    for seed in range(count):
        if group[seed] >= 0:
            continue
        group[seed] = seed
        waiting = [seed]
        while waiting:
            left = int((group < 0).sum())
            if not left:
                break
            if left < 0.7 * indexed:
                (holders, where), indexed = postings(), left
            x = waiting.pop()
            own = codes[bounds[x]:bounds[x + 1]]
            n = where[own + 1] - where[own]
            at = np.repeat(where[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
            both = np.bincount(holders[at], minlength=count)
            near = both >= similarity * (size + size[x] - both) - 1e-9
            fresh = np.flatnonzero(near & (both > 0) & (group < 0))
            group[fresh] = seed
            waiting.extend(fresh.tolist())
    return group


def _linker(similarity: float, width: int):
    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("rep").combine_chunks()
        reps = table.column("rep").combine_chunks()
        found, owner = shingle_sets(column_texts(table.column("text").combine_chunks()), width)
        group = linked_groups(pd.factorize(found)[0], owner, len(reps), similarity)
        return pa.table({"rep": reps, "root": reps.take(pa.array(group)), "blocks": table.column("blocks")})
    return link


def _comparisons(docs: DataFrame, families: DataFrame) -> DataFrame:
    """Texts of families, each with the ``cell`` (one block, or a pair of blocks) to compare it in."""
    blocks = (families.groupBy("family").agg(F.sum("n_shingles").alias("size"), F.count("*").alias("n"))
              .where("n > 1").select("family", F.ceil(F.col("size") / BLOCK_SHINGLES).alias("blocks")))
    own = F.pmod(F.xxhash64("rep"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: b != F.col("own"))
    placed = (families.join(blocks, "family").withColumn("own", own).withColumn("other", F.explode(
        F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(others)))
        .select("rep", "family", "blocks", F.least("own", "other").alias("low"),
                F.greatest("own", "other").alias("high")))
    return docs.select(F.col("doc_id").alias("rep"), "text").join(placed, "rep")


def near_duplicates(docs: DataFrame, similarity: float = 0.8, width: int = WIDTH) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that a document is linked with, directly or through
    others, itself included; ``kept`` marks that document.  Documents without words are linked with
    nothing.  Rows without an id take no part: their ``component_id`` is NULL and they are kept.
    Repeated rows all get the same answer.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(add_columns(docs, "n_shingles bigint, set_a bigint, set_b bigint, "
                                        "bands array<bigint>", partial(_sketch, width=width)).drop("text"), "sketches")
    same = ["set_a", "set_b", "n_shingles"]
    sets = stored(sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same)
                  .agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands")), "sets")
    rows = sets.select("rep", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    families = (connected_components(rows.join(shared, "band", "left_semi"), "rep", "band")
                .withColumnRenamed("component", "family")
                .join(sets.select("rep", "n_shingles"), "rep"))
    links = stored(_comparisons(docs, families).groupBy("family", "low", "high").applyInArrow(
        _linker(similarity, width), "rep bigint, root bigint, blocks bigint"), "links")
    found = links.where("blocks = 1").select("rep", F.col("root").alias("component_id"))
    split = links.where("blocks > 1")
    if not split.isEmpty():
        found = found.unionByName(connected_components(split, "rep", "root")
                                  .withColumnRenamed("component", "component_id"))
    groups = (sets.drop("bands").join(found.distinct(), "rep", "left")
              .select(*same, F.coalesce("component_id", "rep").alias("component_id")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (sketches.join(groups, same, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def one_of_each(docs: DataFrame, similarity: float = 0.8, width: int = WIDTH) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the smallest ``doc_id`` of each group stays.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    dropped = near_duplicates(docs, similarity, width).where(~F.col("kept")).select("doc_id").distinct()
    left = docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
    return (left.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
            .unionByName(left.where("doc_id IS NULL")))


def document_groups(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``."""
    return near_duplicates(read_table(spark, folder, "documents"))
