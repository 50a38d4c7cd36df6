"""Find credentials in whole texts: known forms, and random strings by token efficiency.

A byte-pair vocabulary spells ordinary words, names and code with few tokens, but a
random string with almost one token for every one or two characters.  Strings of letters and
digits with a low number of characters per token are therefore reported as
``random``, unless they have the form of something random that is no secret: a
content digest, a UUID or a numbered identifier.  Ordinary words joined to a random string
do not hide it: the parts between separators are judged too.
"""

from __future__ import annotations

import base64
import math
import re
from collections.abc import Iterator
from functools import cache

from pyspark.sql import DataFrame

from meterwise.llm.spans import SpanLists, matches
from meterwise.llm.textbatch import Texts, add_columns, byte_set, read_table
from meterwise.llm.tokens import tokenizer_file

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(rb"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     rb"""([A-Za-z0-9+/_.=-]+)""")
_ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]+")
_STRING = re.compile(rb"[A-Za-z0-9+/_=-]+")

_UPPER_DIGIT = byte_set(b"", ((0x30, 0x39), (0x41, 0x5A)))
_HEX_DIGIT = byte_set(b"", ((0x30, 0x39), (0x61, 0x66)))
_STRING_BYTE = byte_set(b"+/_=-", ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A)))

#: Forms of random-looking strings that are not secret: digests of 128 to 512 bits, UUIDs,
#: and words or abbreviations followed by a number.
_HARMLESS = re.compile(
    rb"[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|"
    rb"[0-9a-fA-F]{128}|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|"
    rb"[A-Za-z]+([-_/=][A-Za-z]+)*[-_/=]?[0-9]+|[0-9+/_=-]+")

_PART = re.compile(rb"[A-Za-z0-9]+")
_NUMBERED = re.compile(rb"[A-Za-z]*[0-9]*")
#: Digests and UUIDs between other parts of a string.
_IDENTIFIER = re.compile(
    rb"(?<![A-Za-z0-9])([0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|"
    rb"[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})(?![A-Za-z0-9])")

#: The split pattern that goes with the rank files.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                r"|\s+(?!\S)|\s+")


@cache
def _vocabulary(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


def characters_per_token(text: str, path: str) -> float:
    """How many characters a token of ``text`` stands for, on average."""
    return len(text) / max(1, len(_vocabulary(path).encode_ordinary(text)))


def random_stretches(run: bytes, path: str, least_length: int, most_characters: float) -> Iterator[tuple[int, int]]:
    """Start and end of the random strings in ``run``, without the words that are joined to them.

    Tokens never reach over a separator, so each part is worth ``most_characters`` for every token, less
    its length; a stretch goes on as long as its parts are worth something together.
    """
    known = [m.span() for m in _IDENTIFIER.finditer(run)]
    parts = []
    for m in _PART.finditer(run):
        while known and known[0][1] <= m.start():
            known.pop(0)
        worth = len(m[0]) * (most_characters / characters_per_token(m[0].decode(), path) - 1)
        parts.append((m.start(), m.end(), -math.inf if known and known[0][0] <= m.start() else worth))
    k = 0
    while k < len(parts):
        start, end, worth = parts[k]
        if worth < 0:
            k += 1
            continue
        total, best, last = worth, worth, k
        for j in range(k + 1, len(parts)):
            total += parts[j][2] + most_characters - (parts[j][0] - parts[j - 1][1])
            if total < 0:
                break
            if total >= best:
                best, last = total, j
        end = parts[last][1]
        if not run[end:].strip(b"="):
            end = len(run)
        found = run[start:end]
        if len(found) >= least_length and re.search(rb"[0-9]", found) and not _HARMLESS.fullmatch(found) and \
                not all(_NUMBERED.fullmatch(part) for part in _PART.findall(found)):
            yield start, end
        k = last + 1


def scan_secrets(docs: DataFrame, text: str = "text", ranks: str | None = None,
                 least_length: int = 20, most_characters: float = 2.0) -> DataFrame:
    """``docs`` with the credentials found in each whole text.

    Kinds: ``assign`` (a password, secret, token or API key set to 12 or more characters),
    ``access`` (cloud access key IDs), ``hex`` (16 or more lower-case hexadecimal digits)
    and ``random`` (strings of at least ``least_length`` characters, with letters and digits, that
    need a token for every ``most_characters`` characters or fewer).  New columns: a count for
    each of the first three kinds, ``base_sha256`` (SHA-256 of their spans) and ``spans`` (all
    spans as ``kind:start:end`` in code points, by start, then kind).  A missing or empty
    text has no spans; columns of ``docs`` with one of these names are replaced.
    ``ranks`` is a tiktoken rank file, by default one from the folder TOKENIZER_DIR.
    """
    path = ranks or tokenizer_file("byte_bpe_50k.tiktoken")

    def scan(texts: Texts) -> dict[str, object]:
        spans = SpanLists(texts, KINDS)
        for i in range(texts.count):
            whole = texts.text(i)
            folded = whole.lower()
            if any(word in folded for word in _ASSIGN_WORDS):
                for m in _ASSIGN.finditer(whole):
                    if len(m[2]) >= 12:
                        spans.add(i, "assign", m.start(), m.end())
        for i, at, m in matches(texts, _UPPER_DIGIT, _ACCESS, 18):
            if m.end() - m.start() >= 18:
                spans.add(i, "access", at + m.start(), at + m.end())
        for i, at, m in matches(texts, _HEX_DIGIT, _HEX, 16):
            spans.add(i, "hex", at + m.start(), at + m.end())
        for i, at, m in matches(texts, _STRING_BYTE, _STRING, least_length):
            if not re.search(rb"[0-9]", m[0]) or _HARMLESS.fullmatch(m[0]):
                continue
            if characters_per_token(m[0].decode(), path) <= most_characters:
                spans.add(i, "random", at, at + len(m[0]))
                continue
            for start, end in random_stretches(m[0], path, least_length, most_characters):
                spans.add(i, "random", at + start, at + end)
        return spans.columns(KINDS[:3])

    return add_columns(docs, "n_assign bigint, n_access bigint, n_hex bigint, "
                             "base_sha256 string, spans string", scan, text)


def document_secrets(spark, folder: str) -> DataFrame:
    """Credentials in every row of ``documents``."""
    return scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
