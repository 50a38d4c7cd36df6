"""Quality rules for documents: fixed limits first, then a decision list learned from labels.

Every document is measured (word counts, repetition, symbols, letter case and so on).
From documents with a quality label, sequential covering learns rules that recognise bad
ones: a rule grows by the threshold condition with the best information gain until it
covers no good document, is then pruned on labelled rows set aside, and the rows it covers
are removed before the next rule.  The ordered rules become one Spark ``CASE`` expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.textbatch import (CONTINUATION, VISIBLE, Texts, add_columns, byte_set, read_table,
                                     shingles, sums_between)

#: What the rules may look at, besides the counts themselves.
FEATURES = ("mean_word_chars", "symbol_share", "mark_share", "upper_share", "digit_share",
            "dup_line_share", "repeat_share", "distinct_share", "n_words")

#: Labelled documents that the rules are learned from, at most.
LABELLED_LIMIT = 20_000

_SYMBOL = byte_set(b"#*$%&|<>")
_MARK = byte_set(b"!?;:~^=_/\\\\@+{}[]()\"'")
_UPPER = byte_set(b"", ((0x41, 0x5A),))
_LOWER = byte_set(b"", ((0x61, 0x7A),))
_DIGIT = byte_set(b"", ((0x30, 0x39),))
_IN_LINE = ~byte_set(b"\n")

_SCHEMA = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
           "n_repeat_words bigint, mean_word_chars double, symbol_share double, "
           "mark_share double, upper_share double, digit_share double, dup_line_share double, "
           "repeat_share double, distinct_share double")


def _within(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that can only be equal inside one document."""
    return hashes ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _measure(texts: Texts) -> dict[str, object]:
    data = texts.data
    words = texts.runs(VISIBLE)
    n = words.per_text
    hashes = words.hashes()
    chars = texts.totals(VISIBLE[data] & ~CONTINUATION[data])
    symbols = texts.totals(_SYMBOL[data])

    lines = texts.runs(_IN_LINE)
    filled = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(VISIBLE[data], out=filled[1:])
    filled = filled[lines.ends] > filled[lines.starts]
    owner = lines.owner()[filled]
    again = pd.Series(_within(lines.hashes()[filled], owner)).duplicated().to_numpy()
    dup_lines = np.bincount(owner[again], minlength=texts.count)
    n_lines = np.bincount(owner, minlength=texts.count)

    owner = words.owner()
    windows, first = shingles(hashes, words.bounds, 3)
    twice = first[pd.Series(_within(windows, owner[first])).duplicated(keep=False).to_numpy()]
    repeated = np.zeros(len(hashes), dtype=bool)
    for k in range(3):
        repeated[twice + k] = True
    repeats = sums_between(repeated, words.bounds)
    new = ~pd.Series(_within(hashes, owner)).duplicated().to_numpy()

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return part / np.maximum(whole, 1)

    upper, lower = texts.totals(_UPPER[data]), texts.totals(_LOWER[data])
    return {"n_words": n, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": dup_lines,
            "n_repeat_words": repeats, "mean_word_chars": share(chars, n),
            "symbol_share": share(symbols, chars),
            "mark_share": share(texts.totals(_MARK[data]), chars),
            "upper_share": share(upper, upper + lower),
            "digit_share": share(texts.totals(_DIGIT[data]), chars),
            "dup_line_share": share(dup_lines, n_lines), "repeat_share": share(repeats, n),
            "distinct_share": share(sums_between(new, words.bounds), n)}


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures of each whole text; all are 0 for a missing or empty one."""
    return add_columns(docs, _SCHEMA, _measure, text)


def base_failed() -> Column:
    """Fewer than 50 words, or over half of the words inside repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """One threshold on one feature."""

    feature: str
    above: bool
    limit: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.feature].to_numpy()
        return values > self.limit if self.above else values <= self.limit

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > F.lit(self.limit) if self.above else value <= F.lit(self.limit)


Rule = tuple[Condition, ...]


def _covered(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    covered = np.ones(len(rows), dtype=bool)
    for condition in rule:
        covered &= condition.holds(rows)
    return covered


def _best_condition(rows: pd.DataFrame, bad: np.ndarray) -> tuple[float, Condition | None]:
    """The condition with the highest gain: bad rows kept times the rise in log-precision."""
    p, n = bad.sum(), len(bad)
    best: tuple[float, Condition | None] = (0.0, None)
    for feature in FEATURES:
        values = rows[feature].to_numpy()
        order = np.argsort(values, kind="stable")
        ranked, hits = values[order], np.cumsum(bad[order])
        cuts = np.flatnonzero(ranked[1:] > ranked[:-1])
        if not len(cuts):
            continue
        for above in (False, True):
            kept = p - hits[cuts] if above else hits[cuts]
            covered = n - cuts - 1 if above else cuts + 1
            gain = kept * (np.log2(np.maximum(kept, 1e-9) / covered) - np.log2(p / n))
            k = int(np.argmax(gain))
            if gain[k] > best[0] + 1e-9:
                limit = float((ranked[cuts[k]] + ranked[cuts[k] + 1]) / 2)
                best = (float(gain[k]), Condition(feature, above, limit))
    return best


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, most_rules: int = 12,
                most_conditions: int = 4, least_precision: float = 0.9,
                least_covered: int = 3) -> list[Rule]:
    """Learn an ordered list of rules that recognise ``bad`` rows, by sequential covering.

    Two thirds of the rows grow the rules; the others prune them and decide whether a rule
    is kept: of what it covers there, at least ``least_precision`` must be bad.
    """
    rules: list[Rule] = []
    grow = np.arange(len(rows)) % 3 != 0
    left = np.ones(len(rows), dtype=bool)
    while len(rules) < most_rules and (bad & left & grow).sum() >= least_covered:
        rule: Rule = ()
        covered = left & grow
        while len(rule) < most_conditions and not bad[covered].all():
            _, condition = _best_condition(rows[covered], bad[covered])
            if condition is None:
                break
            rule += (condition,)
            covered &= condition.holds(rows)
        held_out = left & ~grow

        def worth(candidate: Rule) -> float:
            hit = _covered(candidate, rows) & held_out
            good = (hit & ~bad).sum()
            return float((hit & bad).sum() - good) / max(1, hit.sum())

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        hit = _covered(rule, rows) & left
        tested = hit & held_out
        if not rule or hit.sum() < least_covered or bad[hit].mean() < least_precision or \
                (tested.any() and bad[tested].mean() < least_precision):
            break
        rules.append(rule)
        left &= ~hit
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The number (from 1) of the first rule that a document meets, else 0."""
    out = None
    for i, rule in enumerate(rules, 1):
        met = F.lit(True)
        for condition in rule:
            met = met & condition.column()
        out = F.when(met, i) if out is None else out.when(met, i)
    return F.lit(0) if out is None else out.otherwise(0)


def labelled_rows(docs: DataFrame, labels: DataFrame, limit: int = LABELLED_LIMIT) -> pd.DataFrame:
    """Measures and labels of at most ``limit`` labelled documents, chosen by a hash of their id.

    Rows without an id or label are passed over; a document labelled both ways counts as good.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return measure(texts).drop("text").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).toPandas()


def learned_rules(docs: DataFrame, labels: DataFrame, limit: int = LABELLED_LIMIT) -> list[Rule]:
    """Rules learned from labelled documents that the fixed limits let pass."""
    rows = labelled_rows(docs, labels, limit)
    rows = rows[(rows.n_words >= 50) & (100 * rows.n_repeat_words <= 50 * rows.n_words)]
    return learn_rules(rows.reset_index(drop=True), (rows["quality"] == 0).to_numpy())


def judge_quality(docs: DataFrame, labels: DataFrame, limit: int = LABELLED_LIMIT) -> DataFrame:
    """``docs`` with their measures, ``base_failed``, ``rule`` and ``kept``.

    ``rule`` is the number of the learned rule that rejects a document, else 0.  A document is
    kept if it neither fails the fixed limits nor meets a rule.  Missing and empty texts fail.
    Without usable labels only the fixed limits apply.
    """
    rules = learned_rules(docs, labels, limit)
    return (measure(docs).withColumn("base_failed", base_failed()).withColumn("rule", verdict(rules))
            .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0)))


def document_quality(spark, folder: str) -> DataFrame:
    """Measures and verdict for every row of ``documents``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    judged = judge_quality(docs, read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "rule")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns only."""
    # Other names keep columns of docs apart from measures of the same name.
    named = {c: f"_own_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    kept = judge_quality(docs.withColumnsRenamed(named), labels).where("kept")
    return kept.select(*[F.col(named.get(c, c)).alias(c) for c in docs.columns])
