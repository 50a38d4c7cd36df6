"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut the same bytes, each in its own way.  Tokens whose byte ranges overlap are linked, and
wherever both end a token the text is cut into groups that can be translated into each other.

The merge walks all texts of a batch in lockstep: one state vector holds, for every text, its place in the first and
in the second list of tokens.  Each step notes the links of all places at once, moves on where a token ends, and drops
the texts that are finished.  Long texts are walked from several places at the same time, so a batch takes about as many
steps as a short text has tokens.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.ordering import stored
from meterwise.llm.textbatch import Runs, Texts, add_columns, read_table, sums_between
from meterwise.llm.tokens import WordEncoder, tokenizer_file, word_encoder
from meterwise.operators.broadcast import bounded_broadcast

#: Tokens of the first tokenizer that one place of the state vector walks over.
STRETCH = 256
#: Largest size on disk of the table of pairs that is sent to every executor; larger ones are shuffled.
PAIRS_BYTES = 32 << 20

_COLUMNS = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
            "pairs array<bigint>, times array<bigint>")


class PieceEncoder(WordEncoder):
    """Ids from a ``sentencepiece`` file whose pieces never reach over a space, for texts with a space in front."""

    def __init__(self, path: str, max_words: int = 3_000_000):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.folds, self.max_words = False, max_words
        self._forget()

    @staticmethod
    def pieces(texts: Texts) -> Runs:
        """Cut texts in front of every run of spaces."""
        space = texts.data == 0x20
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        begin = texts.bounds[:-1]
        cut[begin[begin < texts.bounds[1:]]] = True
        starts = np.flatnonzero(cut)
        return Runs(texts, starts, np.append(starts[1:], len(space))[:len(starts)])

    def _encode_words(self, words: list[bytes]) -> list[list[int]]:
        """The library puts the first space in front itself, but not if nothing follows."""
        made = self.model.encode([w[1:].decode("utf-8", "replace") for w in words], num_threads=1)
        return [ids or [self.model.piece_to_id("▁")] for ids in made]


class TokenBytes:
    """The bytes that each token id stands for."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens], dtype=np.int64)
        self.first = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def joined(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of ``ids`` end to end, and where each id's bytes end."""
        size = self.size[ids]
        ends = np.cumsum(size)
        return self.data[np.repeat(self.first[ids] - ends + size, size) + np.arange(int(size.sum()))], ends


@cache
def _first_tokenizer(path: str) -> tuple[WordEncoder, TokenBytes]:
    encoder = word_encoder(path, literal=True)
    byte = {c: b for b, c in encoder.letters.items()}
    names = [encoder.tokenizer.id_to_token(i) for i in range(encoder.tokenizer.get_vocab_size())]
    return encoder, TokenBytes([bytes(byte[c] for c in name) for name in names])


@cache
def _second_tokenizer(path: str) -> tuple[WordEncoder, TokenBytes]:
    encoder = PieceEncoder(path)
    model = encoder.model
    return encoder, TokenBytes([
        bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else
        model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.vocab_size())])


def merge(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Links and cuts of two lists of tokens over the same bytes.

    ``ends_a`` and ``ends_b`` say where each token ends, and ``starts`` has the tokens of the first list from which to
    walk.  Returns the places in both lists of all linked tokens, and of the last tokens before each cut.
    """
    begin = np.where(starts > 0, ends_a[starts - 1], 0)
    a, b, stop = starts, np.searchsorted(ends_b, begin, side="right"), np.append(starts[1:], len(ends_a))
    links_a, links_b, cuts_a, cuts_b = [a[:0]], [b[:0]], [a[:0]], [b[:0]]
    while len(a):
        links_a.append(a)
        links_b.append(b)
        end_a, end_b = ends_a[a], ends_b[b]
        both = end_a == end_b
        cuts_a.append(a[both])
        cuts_b.append(b[both])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return (np.concatenate(links_a), np.concatenate(links_b),
            np.sort(np.concatenate(cuts_a)), np.sort(np.concatenate(cuts_b)))


@cache
def _decimals() -> tuple[np.ndarray, np.ndarray]:
    """Every id below 65,536 as five characters and room for a mark, and its number of digits."""
    ids = np.arange(1 << 16)
    digits = sum((ids >= 10**k).astype(np.int64) for k in range(1, 5)) + 1
    shown = [ids // 10**np.maximum(digits - 1 - k, 0) % 10 + ord("0") for k in range(5)]
    return np.stack([*shown, ids], axis=1).astype(np.uint8), digits


def _group(count: int, cuts: np.ndarray) -> np.ndarray:
    """The group of each of ``count`` tokens, from the last token of each group."""
    new = np.zeros(count + 1, dtype=np.int64)
    new[cuts + 1] = 1
    return np.cumsum(new)[:count]


def written_groups(ids_a: np.ndarray, ids_b: np.ndarray, cuts_a: np.ndarray,
                   cuts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All groups as the bytes of ``a1,a2|b1;a3|b2,b3;``, and where the text of each group ends."""
    values = np.empty(len(ids_a) + len(ids_b), dtype=np.int64)
    place_a = np.arange(len(ids_a)) + np.concatenate(([0], cuts_b + 1))[_group(len(ids_a), cuts_a)]
    place_b = np.arange(len(ids_b)) + cuts_a[_group(len(ids_b), cuts_b)] + 1
    values[place_a], values[place_b] = ids_a, ids_b
    marks = np.full(len(values), ord(","), dtype=np.uint8)
    marks[place_a[cuts_a]], marks[place_b[cuts_b]] = ord("|"), ord(";")
    characters, digits = (table[values] for table in _decimals())
    characters[np.arange(len(values)), digits] = marks
    return characters[np.arange(6) <= digits[:, None]], np.cumsum(digits + 1)[place_b[cuts_b]]


def _align(first: str, second: str):
    def compute(texts: Texts) -> dict[str, object]:
        filled = np.diff(texts.bounds) > 0
        spaced = Texts(np.insert(texts.data, texts.bounds[:-1][filled], 0x20),
                       np.concatenate(([0], np.cumsum(np.diff(texts.bounds) + filled))))
        good, sides = filled.copy(), []
        for encoder, token_bytes in (_first_tokenizer(first), _second_tokenizer(second)):
            ids, bounds = encoder.encode(spaced)
            data, ends = token_bytes.joined(ids)
            sides.append((ids, bounds))
            size = np.diff(np.concatenate(([0], ends))[bounds])
            fits = size == np.diff(spaced.bounds)
            same = data[np.repeat(fits, size)] == spaced.data[np.repeat(fits, np.diff(spaced.bounds))]
            fits[fits] = sums_between(~same, np.concatenate(([0], np.cumsum(size[fits])))) == 0
            good &= fits
        n = [np.where(good, np.diff(bounds), 0) for _, bounds in sides]
        ids_a, ids_b = (ids[np.repeat(good, np.diff(bounds))].astype(np.int64) for ids, bounds in sides)
        ends_a, ends_b = (t[1].joined(ids)[1] for t, ids in (
            (_first_tokenizer(first), ids_a), (_second_tokenizer(second), ids_b)))
        bounds_a = np.concatenate(([0], np.cumsum(n[0])))
        begin = np.unique(np.concatenate((bounds_a[:-1][n[0] > 0], np.arange(0, len(ids_a), STRETCH))))
        link_a, link_b, cuts_a, cuts_b = merge(ends_a, ends_b, begin)
        link_doc = np.repeat(np.arange(texts.count), n[0])[link_a]
        pair, times = np.unique(link_doc << 32 | ids_a[link_a] << 16 | ids_b[link_b], return_counts=True)
        cut = np.searchsorted(pair, np.arange(1, texts.count) << 32)
        groups = np.searchsorted(cuts_a, bounds_a)
        written, ends = written_groups(ids_a, ids_b, cuts_a, cuts_b)
        at = np.concatenate(([0], ends))[groups]
        return {"n_a": n[0], "n_b": n[1], "n_groups": np.diff(groups),
                "n_links": np.bincount(link_doc, minlength=texts.count),
                "groups_sha256": [hashlib.sha256(written[a:b - 1]).hexdigest() if b > a else ""
                                  for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)],
                "pairs": np.split(pair & 0xFFFFFFFF, cut), "times": np.split(times, cut)}
    return compute


def align_tokens(docs: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """Per row of ``docs``: its tokens of both tokenizers, groups and links, and how usual its links are.

    ``first`` is a byte-level ``tokenizers`` file, ``second`` a ``sentencepiece`` file, each of at most 65,536 tokens;
    by default the files of the TOKENIZER_DIR folder.  Both read the text behind one added space; special tokens in it
    are plain text.  ``count_sum`` adds up, over a text's links, how many texts link the same two ids; ``n_best`` counts the
    links that are the most usual one of their first id.  ``groups_sha256`` is the digest of all groups, written as
    ``a1,a2|b1;a3|b2,b3``.  Missing and empty texts, and those that a tokenizer does not give back byte by byte,
    have no tokens: zeros and an empty digest.  Repeated rows count as texts of their own.  Other columns are ignored.
    """
    compute = _align(first or tokenizer_file("byte_bpe_50k.json"), second or tokenizer_file("piece_bpe_32k.model"))
    rows = stored(add_columns(docs.select("doc_id", "text"), _COLUMNS, compute).drop("text")
                  .withColumn("row", F.monotonically_increasing_id()), "alignments")
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count"))
    counts = stored(counts.withColumn("a", F.shiftright("pair", 16)), "pairs")
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    usual = stored(counts.join(most, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best")),
                   "usual-pairs")
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = links.join(bounded_broadcast(usual, PAIRS_BYTES), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return rows.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def aligned_documents(spark, folder: str) -> DataFrame:
    """Both tokenizers' tokens of every text of ``documents``, aligned."""
    return align_tokens(read_table(spark, folder, "documents"))
