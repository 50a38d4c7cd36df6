"""Find toxic passages and score whole documents by them.

From labelled documents every word gets a log-odds score: how much likelier it is in toxic text
than in other text, with a Dirichlet prior that follows the word's overall frequency, so
rare words need evidence before they count.  Words without a significant score are pooled;
together they are slightly likelier in clean text, so a stretch of them costs a little.

A linear scan (Ruzzo and Tompa) then finds all maximal-scoring segments of a text.  Extreme-value
theory says how often a segment of score S turns up by chance in a clean text of n words:
about n * exp(-S) times.  A document's score is the probability that at least one of its
segments is no such accident.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.spans import SpanLists, joined
from meterwise.llm.textbatch import (ALNUM, SLICE_BYTES, Texts, add_columns, read_table,
                                     slices)

#: Words with the strongest evidence that a model keeps, at most; bounds what tasks receive.
MODEL_WORDS = 50_000
#: Labelled documents that the word scores are learned from, at most.
LABELLED_LIMIT = 40_000


def _words(texts: Texts):
    words = texts.runs(ALNUM)
    return words, words.hashes(fold=True).view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of each label a word stands, counted over a few documents at a time."""
    for batch in batches:
        for part, texts in slices(batch, size=8 * SLICE_BYTES):
            words, hashes = _words(texts)
            toxic = part.column(part.schema.names.index("toxic")).to_numpy(zero_copy_only=False)
            once = pd.DataFrame({"doc": words.owner(), "word": hashes}).drop_duplicates()
            code, found = pd.factorize(once["word"].to_numpy())
            label = toxic[once["doc"].to_numpy()]
            counts = [np.bincount(code[label == k], minlength=len(found)) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, counts)],
                                             names=["word", "clean", "toxic"])


def _count_contexts(known: np.ndarray):
    """For the words ``known``: each word with each word before it, once per task and label."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, size=8 * SLICE_BYTES):
                words, hashes = _words(texts)
                toxic = part.column(part.schema.names.index("toxic")).to_numpy(zero_copy_only=False)
                hit = np.flatnonzero(np.isin(hashes, known))
                before = np.where(np.isin(hit, words.bounds), 0, hashes[hit - 1])
                rows = pd.DataFrame({"word": hashes[hit], "before": before,
                                     "toxic": toxic[words.owner()[hit]]}).drop_duplicates()
                yield pa.RecordBatch.from_pandas(rows, preserve_index=False)
    return count


def _evidence(clean: Column, toxic: Column, share: float) -> Column:
    """Likelihood-ratio statistic for a toxic share above the overall one, else 0."""
    def term(count: Column, expected: Column) -> Column:
        return F.when(count > 0, 2 * count * F.log(count / expected)).otherwise(F.lit(0.0))

    every = clean + toxic
    return F.when(toxic > share * every, term(toxic, every * share)
                  + term(clean, every * (1 - share))).otherwise(F.lit(0.0))


def word_scores(docs: DataFrame, labels: DataFrame, limit: int = LABELLED_LIMIT,
                prior: float = 1000.0, least_evidence: float = 25.0,
                ) -> tuple[np.ndarray, np.ndarray, float]:
    """Significant words (their hashes, sorted), their log-odds, and the score of any other word.

    ``labels`` has ``doc_id`` and ``toxic``; at most ``limit`` of them, chosen by a hash of the
    id, are used, and equal texts count once.  ``prior`` is the weight of the overall word
    frequencies, in words.  A word needs ``least_evidence`` (a likelihood-ratio statistic) over
    documents and again over the different words that stand before it: what near copies
    of one toxic document have in common always stands in the same place.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max(F.col("toxic").cast("bigint")).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("text").agg(F.max("toxic").alias("toxic")))
    size = rows.groupBy("toxic").count().collect()
    share = sum(r["count"] for r in size if r["toxic"]) / max(1, sum(r["count"] for r in size))
    counts = (rows.mapInArrow(_count_words, "word bigint, clean bigint, toxic bigint")
              .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .checkpoint())
    clean, toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not clean or not toxic:
        return np.zeros(0, np.int64), np.zeros(0), 0.0
    strength = _evidence(F.col("clean"), F.col("toxic"), share)
    leads = (counts.withColumn("strength", strength).where(F.col("strength") >= least_evidence)
             .orderBy(F.desc("strength"), "word").limit(MODEL_WORDS).drop("strength").toPandas())
    contexts = (rows.mapInArrow(_count_contexts(leads["word"].to_numpy(np.int64)),
                                "word bigint, before bigint, toxic bigint").distinct()
                .groupBy("word").agg(F.sum(1 - F.col("toxic")).alias("clean"),
                                     F.sum("toxic").alias("toxic"))
                .where(_evidence(F.col("clean"), F.col("toxic"), share) >= least_evidence)
                .select("word").toPandas())
    found = leads[leads["word"].isin(contexts["word"])].sort_values("word")
    mass = prior * (found.clean + found.toxic) / (clean + toxic)
    in_toxic = (found.toxic + mass) / (toxic + prior)
    in_clean = (found.clean + mass) / (clean + prior)
    odds = np.log(in_toxic / (1 - in_toxic)) - np.log(in_clean / (1 - in_clean))
    other = np.log1p(-in_toxic.sum()) - np.log1p(-in_clean.sum())
    return found["word"].to_numpy(np.int64), odds.to_numpy(float), min(float(other), -1e-4)


def segments(places: list[int], scores: list[float], other: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments: first and last word, and score.

    ``places`` and ``scores`` are the words with a positive score, in order; every word between
    them scores ``other``, which is negative.
    """
    # Each entry: first and last word, total before the segment and total at its end.
    found: list[tuple[int, int, float, float]] = []
    total, last = 0.0, -1
    for place, score in zip(places, scores, strict=True):
        total += other * (place - last - 1)
        last = place
        entry = (place, place, total, total + score)
        total += score
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= entry[2]:
                k -= 1
            if k < 0 or found[k][3] >= entry[3]:
                found.append(entry)
                break
            entry = (found[k][0], entry[1], found[k][2], entry[3])
            del found[k:]
    return [(a, b, right - left) for a, b, left, right in found]


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float],
                   text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``predicted`` (1 from a score of 0.5) and ``passages``.

    ``passages`` lists the segments that are likelier toxic than accidental, as
    ``toxic:start:end`` in code points.  Missing and empty texts score 0.
    """
    known, odds, other = model

    def score(texts: Texts) -> dict[str, object]:
        words, found = _words(texts)
        at = np.searchsorted(known, found)
        hit = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == found) if len(known) else []
        spans = SpanLists(texts, ("toxic",))
        doubt = np.ones(texts.count)
        where = np.searchsorted(hit, words.bounds)
        for i in np.flatnonzero(np.diff(where)).tolist():
            own = hit[where[i]:where[i + 1]]
            first, begin = words.bounds[i], texts.bounds[i]
            for a, b, strength in segments((own - first).tolist(), odds[at[own]].tolist(), other):
                chance = float(words.per_text[i]) * np.exp(-strength)
                doubt[i] *= -np.expm1(-chance)
                if np.exp(-chance) >= 0.5:
                    spans.add(i, "toxic", int(words.starts[first + a] - begin),
                              int(words.ends[first + b] - begin))
        return {"score": 1 - doubt, "predicted": (1 - doubt >= 0.5).astype(np.int32),
                "passages": [joined(spans[i]) for i in range(texts.count)]}

    return add_columns(docs, "score double, predicted int, passages string", score, text)


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity of every row of ``documents``; a fifth of the labels is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = word_scores(docs, read_table(spark, folder, "labels").where(~held_out))
    return (score_toxicity(docs, model).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
            .select("doc_id", "held_out", "score", "predicted", "passages"))
