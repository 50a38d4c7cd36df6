"""Find passages of benchmark items in documents, also when many characters were changed.

An edit spoils only the few character sequences that run over it, so a changed passage still has many
sequences of its item, close together.  How many stay when edits are scattered at random up to the
allowed distance is simulated for each length of item; the wanted recall gives the least number to ask for.
The sequences are as long as that number allows, so that other texts seldom share enough of them.

Every place of a text counts, whatever its words, and each stretch with enough sequences of an
item is verified by exact edit distance.  Very short items say too little for that: they are found only as they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.textbatch import ALNUM, CONTINUATION, Texts, add_columns, mix, read_table, shingles, slices

#: Text of benchmark items that tasks receive at a time; larger benchmarks take several passes.
BLOCK_BYTES = 16 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 0x20
_LONGEST = 8
#: A stretch must share at least this many sequences, or shorter ones are taken.
_LEAST_SHARED = 4
#: Items of fewer words and fewer characters than this are short: changed ones can't be told from other text.
SHORT_WORDS, SHORT_CHARACTERS = 5, 25
#: Shared sequences that a task holds at a time.
_HITS = 4_000_000
_FILTER_SHIFT = np.uint64(44)


@cache
def shared_sequences(size: int, edits: int, recall: float) -> tuple[int, int]:
    """Length of the sequences to compare, and how many of them a passage keeps with ``recall``.

    ``size`` is the number of characters of an item, of which ``edits`` at random places are changed.
    """
    trials = max(200, min(4000, 4_000_000 // size))
    rng = np.random.default_rng(size)
    # How many of the characters before each place were changed, in each trial.
    changed = np.zeros((trials, size + 1), dtype=np.int32)
    for row in changed:
        row[1 + rng.choice(size, edits, replace=False)] = 1
    np.cumsum(changed, axis=1, out=changed)
    for width in range(min(_LONGEST, size), 0, -1):
        whole = (changed[:, width:] == changed[:, :-width]).sum(axis=1)
        least = int(np.quantile(whole, 1 - recall, method="lower"))
        if least >= _LEAST_SHARED:
            return width, least
    return 1, max(1, least)


def nearest(pattern: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``pattern`` to any part of ``text``, and where that part ends.

    Myers' bit-parallel algorithm, with one bit per character of the pattern.
    """
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    more, less, distance = full, 0, size
    best, end = size, 0
    for j, c in enumerate(text, 1):
        equal = where.get(c, 0)
        vertical = equal | less
        across = (((equal & more) + more) ^ more) | equal
        up = less | (full & ~(across | more))
        down = more & across
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1, down << 1
        more = (down | ~(vertical | up)) & full
        less = up & vertical & full
        if distance < best:
            best, end = distance, j
    return best, end


@dataclass
class Items:
    """Benchmark items ready to be looked for."""

    names: list[str]
    texts: list[str]
    #: The largest edit distance of each item, and how many sequences a passage must share.
    most: np.ndarray
    least: np.ndarray
    #: For each length of sequences: their hashes in order, the item of each, and which
    #: leading bits they have, which rules out most of a text.
    tables: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def _characters(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of each character, its first byte, and the first character of each text."""
    data = texts.data
    first = np.flatnonzero(~CONTINUATION[data])
    values = data[first].astype(np.uint64)
    wide = np.flatnonzero(values >= 0xC0)
    for k in range(1, 4):
        wide = wide[first[wide] + k < len(data)]
        wide = wide[CONTINUATION[data[first[wide] + k]]]
        values[wide] = (values[wide] << np.uint64(8)) + data[first[wide] + k]
    return mix(values + np.uint64(1)), first, np.searchsorted(first, texts.bounds)


def prepare(names: list[str], texts: list[str], similarity: float = 0.8, recall: float = 0.99) -> Items:
    """List the character sequences of items.  No edits are allowed in short ones."""
    folded = [t.encode().translate(_FOLD.tobytes()) for t in texts]
    plain = [t.decode() for t in folded]
    words = [len(t.split()) for t in plain]
    most = np.array([0 if n < SHORT_WORDS and len(t) < SHORT_CHARACTERS else int((1 - similarity) * len(t) + 1e-9)
                     for n, t in zip(words, plain, strict=True)], dtype=np.int64)
    width, least = np.array([shared_sequences(len(t), int(k), recall) for t, k in
                             zip(plain, most, strict=True)], dtype=np.int64).T
    bounds = np.concatenate(([0], np.cumsum([len(t) for t in folded])))
    hashes, _, starts = _characters(Texts(np.frombuffer(b"".join(folded), dtype=np.uint8), bounds))
    tables = {}
    for w in np.unique(width).tolist():
        known, at = shingles(hashes, starts, w)
        item = np.searchsorted(starts, at, side="right") - 1
        own = width[item] == w
        known, item = known[own], item[own]
        order = np.lexsort((item, known))
        known, item = known[order], item[order]
        new = np.ones(len(known), dtype=bool)
        new[1:] = (known[1:] != known[:-1]) | (item[1:] != item[:-1])
        wanted = np.zeros(1 << 20, dtype=bool)
        wanted[known >> _FILTER_SHIFT] = True
        tables[w] = known[new], item[new], wanted
    return Items(names, plain, most, least, tables)


def _stretches(hashes: np.ndarray, starts: np.ndarray, items: Items) -> Iterator[tuple[np.ndarray, ...]]:
    """Item, first and last character of stretches that share enough sequences with the item.

    A stretch has room for every passage with those sequences, and may reach over the text's ends.
    """
    room = np.array([len(t) for t in items.texts]) + items.most
    for width, (known, owner, wanted) in items.tables.items():
        found, at = shingles(hashes, starts, width)
        likely = wanted[found >> _FILTER_SHIFT]
        found, at = found[likely], at[likely]
        first = np.searchsorted(known, found)
        many = np.searchsorted(known, found, side="right") - first
        first, at, many = first[many > 0], at[many > 0], many[many > 0]
        total = np.concatenate(([0], np.cumsum(many)))
        begin = 0
        while begin < len(at):
            # Parts overlap by the longest passage, so none is cut in all of them.
            reach = int(room.max())
            end = max(int(np.searchsorted(total, total[begin] + _HITS)),
                      int(np.searchsorted(at, at[begin] + 2 * reach, side="right")))
            end = min(end, len(at))
            n = many[begin:end]
            item = owner[np.repeat(first[begin:end] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            place = np.repeat(at[begin:end], n)
            order = np.argsort(item, kind="stable")
            item, place = item[order], place[order]
            last = np.arange(len(item)) + items.least[item] - 1
            inside = np.flatnonzero(last < len(item))
            last = last[inside]
            close = (item[last] == item[inside]) & (place[last] + width - place[inside] <= room[item[inside]])
            inside, last = inside[close], last[close]
            chosen = item[inside]
            yield chosen, place[last] + width - room[chosen], place[inside] + room[chosen], place[inside]
            if end == len(at):
                break
            begin = int(np.searchsorted(at, at[end] - reach))


def _joins(a: str, b: str) -> bool:
    """Whether two neighbouring characters belong to one word, in scripts that put spaces between words."""
    return all(c.isalnum() and c < "\u0e00" for c in (a, b))


def whole_words(pattern: str, text: str) -> int:
    """Where ``pattern`` stands in ``text`` without cutting a word, or -1."""
    at = text.find(pattern)
    while at >= 0:
        end = at + len(pattern)
        if not (at and _joins(text[at - 1], text[at]) or end < len(text) and _joins(text[end - 1], text[end])):
            return at
        at = text.find(pattern, at + 1)
    return -1


def _search(items: Items):
    def search(texts: Texts) -> dict[str, object]:
        leaks: list[list[str]] = [[] for _ in range(texts.count)]
        texts = Texts(_FOLD[texts.data], texts.bounds)
        hashes, first, starts = _characters(texts)
        byte = np.append(first, len(texts.data))
        merged: dict[tuple[int, int], list[list[int]]] = {}
        for item, low, high, place in _stretches(hashes, starts, items):
            doc = np.searchsorted(starts, place, side="right") - 1
            low, high = np.maximum(low, starts[doc]), np.minimum(high, starts[doc + 1])
            for d, i, a, b in zip(doc.tolist(), item.tolist(), low.tolist(), high.tolist(), strict=True):
                parts = merged.setdefault((d, i), [])
                if parts and parts[-1][0] <= a <= parts[-1][1]:
                    parts[-1][1] = max(parts[-1][1], b)
                else:
                    parts.append([a, b])
        for (d, i), parts in sorted(merged.items()):
            pattern, most = items.texts[i], int(items.most[i])
            best = most + 1, 0, 0
            for a, b in parts:
                if not most:
                    a, b = max(a - 1, int(starts[d])), min(b + 1, int(starts[d + 1]))
                around = texts.data[byte[a]:byte[b]].tobytes().decode("utf-8", "ignore")
                same = around.find(pattern) if most else whole_words(pattern, around)
                if same < 0 and not most:
                    continue
                distance, stop = (0, same + len(pattern)) if same >= 0 else nearest(pattern, around)
                if distance < best[0]:
                    before = around[max(0, stop - len(pattern) - most):stop]
                    back = nearest(pattern[::-1], before[::-1])[1] if distance else len(pattern)
                    best = distance, a - int(starts[d]) + stop - back, a - int(starts[d]) + stop
                if not best[0]:
                    break
            if best[0] <= most:
                leaks[d].append(f"{best[1]}:{best[2]}:{best[0]}:{items.names[i]}")
        return {"leaks": leaks}
    return search


def _blocks(benchmark: DataFrame):
    """Benchmark items with a letter or digit, in blocks of bounded size."""
    rows = benchmark.where(F.col("text").isNotNull()).select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES)
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        for batch in part.combine_chunks().to_batches():
            for some, texts in slices(batch, size=2 * BLOCK_BYTES):
                filled = texts.runs(ALNUM).per_text > 0
                pairs = [(r["item_id"], r["text"].strip()) for r, ok in
                         zip(some.to_pylist(), filled, strict=True) if ok]
                if pairs:
                    yield tuple(map(list, zip(*pairs, strict=True)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8,
               recall: float = 0.99) -> DataFrame:
    """``doc_id``, ``item_id``, ``start``, ``end`` and ``distance`` of each benchmark item in ``docs``.

    One row per document and item: the closest passage, in code points, if it is within an edit
    distance of ``1 - similarity`` of the item's length (the case of A-Z does not count).  Items of
    fewer than five words and 25 characters must stand there unchanged, as whole words.  Items without
    letters and digits, documents without text, and an empty benchmark give no rows.  Repeated rows of
    ``docs`` are each reported.
    """
    found = None
    for names, texts in _blocks(benchmark):
        leaks = add_columns(docs.select("doc_id", "text"), "leaks array<string>",
                            _search(prepare(names, texts, similarity, recall))).drop("text")
        found = leaks if found is None else found.unionByName(leaks)
    if found is None:
        found = docs.select("doc_id", F.array().cast("array<string>").alias("leaks")).where("false")
    part = F.split("leak", ":", 4)
    return (found.select("doc_id", F.explode("leaks").alias("leak"))
            .select("doc_id", part[3].alias("item_id"), part[0].cast("long").alias("start"),
                    part[1].cast("long").alias("end"), part[2].cast("long").alias("distance")))


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8,
                  recall: float = 0.99) -> DataFrame:
    """The rows of ``docs`` that hold no passage of the benchmark, with their own columns only."""
    named = {c: f"_own_{i}" for i, c in enumerate(docs.columns) if c != "text"}
    kept = docs.withColumnsRenamed(named)
    for names, texts in _blocks(benchmark):
        kept = (add_columns(kept, "leaks array<string>",
                            _search(prepare(names, texts, similarity, recall)))
                .where(F.size("leaks") == 0).drop("leaks"))
    return kept.select(*[F.col(named.get(c, c)).alias(c) for c in docs.columns])


def document_leaks(spark, folder: str) -> DataFrame:
    """Passages of ``benchmark`` in ``documents``."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
