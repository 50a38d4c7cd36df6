"""Find licence notices and machine-readable licence tags in whole texts.

One Aho-Corasick automaton looks for all notice phrases and for the tag
``SPDX-License-Identifier`` at once, over the lower-case words of a text, so line
breaks, comment marks and punctuation between the words of a notice do not hide it.
What follows a tag is a licence expression such as ``(MIT OR Apache-2.0) AND
GPL-2.0-only WITH Classpath-exception-2.0``.  A shunting-yard parser brings it into
postfix order; evaluating that gives the licences it names and how much it asks
of a user: ``and`` takes the stricter side, ``or`` the milder one, ``with`` softens.
"""

from __future__ import annotations

import re
from functools import cache
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame

from meterwise.llm.textbatch import ALNUM, Texts, add_columns, read_table

#: Notice phrases that always count, and the label of each.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further phrases that give a label but do not count as one of the notices above.
FURTHER = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "boost software license": "bsl",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"

#: Obligations of licence families by the start of their identifier: 1 permissive,
#: 2 changes to the licensed files stay open, 3 the whole work stays open.
OBLIGATIONS = {"agpl": 3, "gpl": 3, "cc-by-sa": 3, "lgpl": 2, "mpl": 2, "epl": 2, "cddl": 2,
               "mit": 1, "apache": 1, "bsd": 1, "0bsd": 1, "isc": 1, "bsl": 1, "zlib": 1, "unlicense": 1, "cc0": 1,
               "cc-by-1": 1, "cc-by-2": 1, "cc-by-3": 1, "cc-by-4": 1}

_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b if ALNUM[b] else 0x20 for b in range(256))
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(rb"[ \t\r\f\v]*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")


def to_postfix(tokens: list[str]) -> list[str] | None:
    """Shunting-yard: infix licence tokens in postfix order, or None if they don't fit together."""
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in tokens:
        word = token.lower()
        if word in _PRECEDENCE:
            if operand_next:
                return None
            while waiting and waiting[-1] != "(" and \
                    _PRECEDENCE[waiting[-1]] >= _PRECEDENCE[word]:
                out.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif token == "(":
            if not operand_next:
                return None
            waiting.append(token)
        elif token == ")":
            if operand_next:
                return None
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
        else:
            if not operand_next:
                return None
            out.append(token)
            operand_next = False
    if operand_next or "(" in waiting:
        return None
    return out + waiting[::-1]


def evaluate(postfix: list[str]) -> tuple[set[str], int | None]:
    """The licences that an expression names, and its obligations (1 to 3, see above).

    The obligations are None if those of a licence are not known.
    """
    stack: list[tuple[set[str], int | None]] = []
    for token in postfix:
        if token in _PRECEDENCE:
            (right, hard), (left, soft) = stack.pop(), stack.pop()
            if token == "with":
                stack.append((left, soft and min(soft, 2)))
            else:
                left |= right
                stack.append((left, soft and hard and (max if token == "and" else min)(soft, hard)))
        else:
            name = token.lower().rstrip("+")
            stack.append(({name}, next((n for family, n in OBLIGATIONS.items() if name.startswith(family)), None)))
    return stack[-1]


def read_expression(text: bytes, start: int) -> list[str] | None:
    """The longest well-formed licence expression on the line at ``start``, in postfix order."""
    tokens: list[str] = []
    whole, depth, operand_next = 0, 0, True
    while found := _TOKEN.match(text, start):
        token, start = found[1].decode().rstrip(".:"), found.end()
        opens = token == "(" or not (token == ")" or token.lower() in _PRECEDENCE)
        if opens != operand_next:
            break  # such as two names in a row: prose goes on after the expression
        tokens.append(token)
        depth += (token == "(") - (token == ")")
        operand_next = token == "(" or token.lower() in _PRECEDENCE
        if depth < 0:
            break
        if not (operand_next or depth):
            whole = len(tokens)
    return to_postfix(tokens[:whole])


@cache
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in chain(NOTICES, FURTHER, [TAG]):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def _scan(texts: Texts) -> dict[str, object]:
    automaton = _automaton()
    n_words = texts.runs(ALNUM).per_text
    blank: list = [None] * texts.count
    out = {"n_words": n_words, "n_base": np.zeros(texts.count, np.int64), "first_word": blank[:],
           "last_word": blank[:], "base_labels": [""] * texts.count, "labels": [""] * texts.count,
           "score": np.zeros(texts.count), "obligations": blank[:], "expressions": [[]] * texts.count}
    for i in range(texts.count):
        text = texts.text(i)
        words = b" " + b" ".join(text.translate(_LOWER).split()) + b" "
        hits = [(end, phrase) for end, phrase in automaton.iter(words.decode("latin-1"))]
        if not hits:
            continue
        gaps = np.flatnonzero(np.frombuffer(words, dtype=np.uint8) == 0x20)
        starts = np.searchsorted(gaps, [end - len(p) - 1 for end, p in hits]).tolist()
        base = [(at, NOTICES[p]) for at, (_, p) in zip(starts, hits, strict=True) if p in NOTICES]
        labels = {NOTICES.get(p) or FURTHER[p] for _, p in hits if p != TAG}
        expressions, obligations = [], []
        if any(p == TAG for _, p in hits):
            for tag in re.finditer(rb"(?i)spdx[^a-z0-9]+license[^a-z0-9]+identifier[ \t]*:?", text):
                if postfix := read_expression(text, tag.end()):
                    names, duty = evaluate(postfix)
                    labels |= names
                    obligations.append(duty)
                    expressions.append(" ".join(postfix))
        out["n_base"][i] = len(base)
        if base:
            out["first_word"][i], out["last_word"][i] = min(base)[0], max(base)[0]
        out["base_labels"][i] = ",".join(sorted({label for _, label in base}))
        out["labels"][i] = ",".join(sorted(labels))
        out["obligations"][i] = None if None in obligations else max(obligations, default=None)
        out["expressions"][i] = expressions
        # A tag that parses settles it; every separate notice halves the remaining doubt.
        out["score"][i] = 1.0 if expressions else 1.0 - 0.5 ** len(hits)
    return out


def scan_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with what each whole text says about its licence.

    New columns: ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (how many places
    hold one of :data:`NOTICES`, and the smallest and largest word number, from 0, at which
    one begins, else NULL); ``base_labels`` and ``labels`` (distinct, sorted, joined by commas;
    the latter also from :data:`FURTHER` phrases and tags); ``score`` (0: no sign of a licence,
    1: a valid tag); ``expressions`` (of valid tags, in postfix order) and ``obligations``
    (the strictest of them; NULL without one, or if it names a licence whose obligations are not known).  A missing or empty text has no words and no
    labels; columns of ``docs`` with one of these names are replaced.
    """
    return add_columns(docs, "n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
                             "base_labels string, labels string, score double, "
                             "obligations bigint, expressions array<string>", _scan, text)


def document_licences(spark, folder: str) -> DataFrame:
    """Licence findings for every row of ``documents``."""
    found = scan_licences(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.drop("text")
