"""Find personal data in whole texts, and the terms that would still give it away.

Removing an e-mail address is not enough if a rare name beside it appears in the corpus only
together with that address.  How strongly a term reveals a protected entity follows from how
often the two occur together: with ``p(e)`` the share of texts that hold the entity and
``p(e|t)`` its share among texts that hold the term, the term discloses
``log p(e|t) / p(e)`` of the ``log 1 / p(e)`` bits that identify the entity.  Terms that disclose
more than a set part of an entity are reported wherever they stand, also in texts without the
entity, and removed when texts are cleaned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.ordering import stored
from meterwise.llm.spans import SpanLists, matches
from meterwise.llm.textbatch import (ALNUM, CONTINUATION, SLICE_BYTES, Texts, add_columns, byte_set,
                                     read_table, slices)

KINDS = ("email", "ip", "card", "phone", "term")
#: What stands in a cleaned text for each kind.
STAND_INS = ("[EMAIL]", "[IP]", "[CARD]", "[PHONE]", "[TERM]")

_DIGITS = ((0x30, 0x39),)
_ALPHANUMERIC = (*_DIGITS, (0x41, 0x5A), (0x61, 0x7A))
_EMAIL_BYTE = byte_set(b"._%+-@", _ALPHANUMERIC)
_IP_BYTE = byte_set(b".", _DIGITS)
_CARD_BYTE = byte_set(b" -", _DIGITS)
_PHONE_BYTE = byte_set(b"+ ().-", _DIGITS)

_RUN = re.compile(rb".+", re.DOTALL)
_LOCAL = b"._%+-0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_DOMAIN = re.compile(rb"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A match can only begin where a number does, so long numbers are read once.
_IP = re.compile(rb"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(rb"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = bytes(b for b in range(256) if not 0x30 <= b <= 0x39)

#: Leading bits of a hash that choose its place in the small tables that tasks receive.
_FILTER_BITS = 20
_FILTER_SHIFT = np.uint64(64 - _FILTER_BITS)
#: Pairs of entity and term that a task holds at a time.
_PAIRS = 2_000_000
#: Revealing terms that tasks receive at a time; more of them take several passes.
_TERMS = 4_000_000


def luhn(digits: bytes) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = (digit - 0x30) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _addresses(run: bytes) -> Iterator[tuple[int, int]]:
    """Start and end of the e-mail addresses in ``run``, found from their @ signs outwards."""
    free, at = 0, run.find(b"@")
    while at >= 0:
        start = free + len(run[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(run, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = run.find(b"@", free)


def _entities(texts: Texts) -> Iterator[tuple[int, str, int, int, bytes]]:
    """Document, kind, first and last byte, and plain value of everything found."""
    for doc, at, m in matches(texts, _EMAIL_BYTE, _RUN, 5, b"@"):
        for start, end in _addresses(m[0]):
            yield doc, "email", at + start, at + end, m[0][start:end].lower()
    for doc, at, m in matches(texts, _IP_BYTE, _IP, 7, b"."):
        if all(int(part[-9:]) <= 255 and len(part.lstrip(b"0")) <= 3 for part in m[0].split(b".")):
            yield doc, "ip", at + m.start(), at + m.end(), m[0]
    for kind, allowed, pattern, needed, least, most in (
            ("card", _CARD_BYTE, _CARD, b"", 12, 19), ("phone", _PHONE_BYTE, _PHONE, b"+", 9, 15)):
        for doc, at, m in matches(texts, allowed, pattern, least, needed):
            digits = m[0].translate(None, _NO_DIGIT)
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                yield doc, kind, at + m.start(), at + m.end(), digits


def find_entities(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the e-mail addresses, IP addresses, card and phone numbers of each text.

    New columns: ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` (SHA-256 of their
    spans), ``spans`` (``kind:start:end`` in code points, by start, then kind) and ``entities``, the
    hashes of the different ones.
    """
    def find(texts: Texts) -> dict[str, object]:
        spans = SpanLists(texts, KINDS)
        held: list[set[int]] = [set() for _ in range(texts.count)]
        for doc, kind, start, end, value in _entities(texts):
            spans.add(doc, kind, start, end)
            held[doc].add(int.from_bytes(_digest(kind, value), "little", signed=True))
        return spans.columns(KINDS[:4]) | {"entities": [sorted(h) for h in held]}

    return add_columns(docs, "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
                             "base_sha256 string, spans string, entities array<bigint>", find, text)


def _digest(kind: str, value: bytes) -> bytes:
    from hashlib import blake2b

    return blake2b(kind.encode() + b":" + value, digest_size=8).digest()


def _place(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.uint64) >> _FILTER_SHIFT


def _different_words(texts: Texts) -> pd.DataFrame:
    """``doc`` and ``term`` for the different words of each text."""
    words = texts.runs(ALNUM)
    return pd.DataFrame({"doc": words.owner(), "term": words.hashes(fold=True).view(np.int64)}).drop_duplicates()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each word stands."""
    for batch in batches:
        for _, texts in slices(batch, size=4 * SLICE_BYTES):
            counts = _different_words(texts)["term"].value_counts()
            yield pa.RecordBatch.from_arrays([pa.array(counts.index.to_numpy(np.int64)),
                                              pa.array(counts.to_numpy(np.int64))], names=["term", "texts"])


def _pair_up(most: np.ndarray, common: pd.Series):
    """Entities with the words of their texts, without pairs that are sure to disclose too little.

    ``most`` has the number of texts that a term may stand in to give an entity away, by the entity's
    place; ``common`` has the number of texts of frequent terms.
    """
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, size=4 * SLICE_BYTES):
                column = part.column(part.schema.names.index("entities"))
                held = pd.DataFrame({"doc": pc.list_parent_indices(column).to_numpy(),
                                     "entity": pc.list_flatten(column).to_numpy(zero_copy_only=False)})
                held["most"] = most[_place(held["entity"].to_numpy(np.int64))]
                held = held[held["most"] > 0]
                if held.empty:
                    continue
                words = _different_words(texts)
                words = words[words["doc"].isin(held["doc"])]
                words["texts"] = common.reindex(words["term"]).fillna(0).to_numpy()
                size = np.bincount(words["doc"], minlength=texts.count)[held["doc"]]
                for _, some in held.groupby(np.cumsum(size) // _PAIRS):
                    pairs = some.merge(words, on="doc")
                    pairs = pairs[pairs["texts"] <= pairs["most"]]
                    yield pa.RecordBatch.from_arrays([pa.array(pairs["entity"].to_numpy(np.int64)),
                                                      pa.array(pairs["term"].to_numpy(np.int64))],
                                                     names=["entity", "term"])
    return pair


def disclosures(found: DataFrame, least_part: float = 0.9, least_texts: int = 3) -> DataFrame:
    """Pairs of entity and term where the term discloses at least ``least_part`` of the entity.

    ``found`` is the stored result of :func:`find_entities`, with texts.  Terms and entities count as
    together wherever they stand in a text; pairs that share fewer than ``least_texts`` texts are not judged.
    """
    every = max(2, found.count())
    holding = (found.select(F.explode("entities").alias("entity")).groupBy("entity")
               .agg(F.count("*").alias("holding")).where(F.col("holding") >= least_texts).checkpoint())
    terms = (found.select("text").mapInArrow(_count_terms, "term bigint, texts bigint")
             .groupBy("term").agg(F.sum("texts").alias("texts"))
             .where(F.col("texts") >= least_texts).checkpoint())
    # Entities that share a place count as one that is more frequent, which rules out fewer terms.
    places = (holding.groupBy(F.shiftrightunsigned("entity", 64 - _FILTER_BITS).alias("place"))
              .agg(F.sum("holding").alias("holding")).toPandas())
    most = np.zeros(1 << _FILTER_BITS)
    most[places["place"].to_numpy(np.int64)] = (
        places["holding"].to_numpy(float) ** least_part * every ** (1 - least_part) * (1 + 1e-9))
    # A text has a limited number of different words, so few words stand in a thousandth of all texts.
    common = terms.where(F.col("texts") > every / 1000).toPandas().set_index("term")["texts"]
    together = (found.where(F.size("entities") > 0).select("text", "entities")
                .mapInArrow(_pair_up(most, common), "entity bigint, term bigint")
                .groupBy("entity", "term").agg(F.count("*").alias("both"))
                .where(F.col("both") >= least_texts))
    rarity = F.log(F.lit(float(every)) / F.col("holding"))
    told = F.log(F.col("both") * F.lit(float(every)) / (F.col("texts") * F.col("holding")))
    return (together.join(terms, "term").join(holding, "entity")
            .where((rarity > 0) & (told >= least_part * rarity)).select("entity", "term"))


def _mark(revealing: np.ndarray):
    """Add every place of the terms ``revealing``, in order, to ``spans``, except inside other spans."""
    likely = np.zeros(1 << _FILTER_BITS, dtype=bool)
    likely[_place(revealing)] = True

    def places(texts: Texts, spans: list[str]) -> list[str]:
        words = texts.runs(ALNUM)
        hashes = words.hashes(fold=True).view(np.int64)
        hit = np.flatnonzero(likely[_place(hashes)])
        hit = hit[revealing[np.minimum(np.searchsorted(revealing, hashes[hit]), len(revealing) - 1)] == hashes[hit]]
        owner = words.owner()[hit]
        for doc in np.unique(owner).tolist():
            first, last = texts.bounds[doc], texts.bounds[doc + 1]
            extra = np.concatenate(([0], np.cumsum(CONTINUATION[texts.data[first:last]])))
            mine = hit[slice(*np.searchsorted(owner, (doc, doc + 1)))]
            start, end = words.starts[mine] - first, words.ends[mine] - first
            start, end = start - extra[start], end - extra[end]
            known = [(int(a), KINDS.index(kind), int(b)) for kind, a, b in
                     (span.split(":") for span in spans[doc].split(",") if span)]
            depth = np.zeros(last - first + 2, dtype=np.int64)
            for a, _, b in known:
                depth[a + 1] += 1
                depth[b + 1] -= 1
            taken = np.cumsum(np.cumsum(depth) > 0)
            free = taken[start] == taken[end]
            known += [(a, KINDS.index("term"), b) for a, b in zip(start[free].tolist(), end[free].tolist(),
                                                                 strict=True)]
            spans[doc] = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(known))
        return spans

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.names.index("spans")
            for part, texts in slices(batch):
                columns = part.columns
                columns[at] = pa.array(places(texts, columns[at].to_pylist()), type=pa.string())
                yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)
    return mark


def scan_personal_data(docs: DataFrame, least_part: float = 0.9, least_texts: int = 3,
                       with_text: bool = True, replaced: bool = False) -> DataFrame:
    """``docs`` with the columns of :func:`find_entities`, and revealing terms among the ``spans``.

    The result has ``text`` only if asked for, with stand-ins for the spans if ``replaced``.  Missing and empty texts have no spans;
    columns of ``docs`` with one of the new names are replaced.
    """
    found = stored(find_entities(docs), "entities")
    revealing = disclosures(found, least_part, least_texts).select("term").distinct().checkpoint()
    marked = found.drop("entities")
    passes = -(-revealing.count() // _TERMS)
    for k in range(passes):
        some = revealing.where(F.pmod(F.xxhash64("term"), F.lit(passes)) == k).toPandas()["term"]
        mark = _mark(np.sort(some.to_numpy(np.int64)))
        # The last pass also cleans the text: one Python process per task instead of two.
        last = replaced and k == passes - 1
        marked = marked.mapInArrow(partial(_mark_and_clean, mark) if last else mark, marked.schema)
    if replaced and not passes:
        marked = marked.mapInArrow(_clean, marked.schema)
    return marked if with_text else marked.drop("text")


def clean_text(text: str, spans: str) -> str:
    """``text`` with a stand-in for every span; overlapping spans give one, that of the first."""
    out, at = [], 0
    for span in spans.split(","):
        kind, start, end = span.split(":")
        if int(start) >= at:
            out += text[at:int(start)], STAND_INS[KINDS.index(kind)]
        at = max(at, int(end))
    return "".join([*out, text[at:]])


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.schema.names
        for part, _ in slices(batch):
            columns = part.columns
            spans = columns[names.index("spans")]
            hit = pc.greater(pc.binary_length(spans), 0)
            cleaned = [clean_text(t, s) for t, s in zip(*(c.filter(hit).to_pylist() for c in (
                columns[names.index("text")], spans)), strict=True)]
            columns[names.index("text")] = pc.replace_with_mask(
                columns[names.index("text")], hit, pa.array(cleaned, type=columns[names.index("text")].type))
            yield pa.RecordBatch.from_arrays(columns, names=names)


def _mark_and_clean(mark, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _clean(mark(batches))


def remove_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and revealing terms in ``text`` replaced; other columns as they are."""
    named = {c: f"_own_{i}" for i, c in enumerate(docs.columns) if c != "text"}
    return scan_personal_data(docs.withColumnsRenamed(named), replaced=True).select(
        *[F.col(named.get(c, c)).alias(c) for c in docs.columns])


def document_personal_data(spark, folder: str) -> DataFrame:
    """Personal data in every row of ``documents``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scan_personal_data(docs, with_text=False)
