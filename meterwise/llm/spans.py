"""Patterns over whole texts, tried only where their characters occur.

A match of a pattern lies inside a run of characters that the pattern can consume.
Finding those runs with numpy and trying the pattern only on runs that are
long enough gives the same matches as a scan of the whole text, far sooner.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np

from meterwise.llm.textbatch import CONTINUATION, Texts


def matches(texts: Texts, allowed: np.ndarray, pattern: re.Pattern[bytes], least: int,
            needed: bytes = b"") -> Iterator[tuple[int, int, re.Match[bytes]]]:
    """Leftmost non-overlapping matches: document, byte offset of the run in it, and match.

    ``allowed`` holds every byte that ``pattern`` can consume; runs shorter than
    ``least`` bytes or without the byte ``needed`` are passed over.
    """
    runs = texts.runs(allowed)
    chosen = runs.ends - runs.starts >= least
    if needed:
        marks = np.flatnonzero(texts.data == needed[0])
        chosen &= np.searchsorted(marks, runs.ends) > np.searchsorted(marks, runs.starts)
    owner = runs.owner()
    for k in np.flatnonzero(chosen).tolist():
        start, end, doc = int(runs.starts[k]), int(runs.ends[k]), int(owner[k])
        for match in pattern.finditer(texts.data[start:end].tobytes()):
            yield doc, start - int(texts.bounds[doc]), match


class SpanLists:
    """Spans found in each of some documents, by kind, in code points."""

    def __init__(self, texts: Texts, kinds: tuple[str, ...]):
        self.texts, self.kinds = texts, kinds
        self.found: dict[int, list[tuple[int, int, int]]] = {}

    def add(self, doc: int, kind: str, start: int, end: int) -> None:
        """Record the bytes ``start`` to ``end`` of a document."""
        self.found.setdefault(doc, []).append((start, self.kinds.index(kind), end))

    def __getitem__(self, doc: int) -> list[tuple[str, int, int]]:
        """Spans by start, then kind, as (kind, start, end) in code points."""
        spans = sorted(self.found.get(doc, ()))
        if not spans:
            return []
        first = self.texts.bounds[doc]
        extra = np.cumsum(CONTINUATION[self.texts.data[first:self.texts.bounds[doc + 1]]])
        point = lambda at: int(at - (extra[at - 1] if at else 0))
        return [(self.kinds[k], point(a), point(b)) for a, k, b in spans]

    def columns(self, base: tuple[str, ...]) -> dict[str, object]:
        """One count per ``base`` kind, the digest of the base spans and all spans as text."""
        every = [self[i] for i in range(self.texts.count)]
        out: dict[str, object] = {
            f"n_{kind}": [sum(k == kind for k, _, _ in spans) for spans in every] for kind in base}
        out["base_sha256"] = [hashlib.sha256(joined(spans, base.__contains__).encode()).hexdigest()
                              for spans in every]
        out["spans"] = [joined(spans) for spans in every]
        return out


def joined(spans: list[tuple[str, int, int]],
           wanted: Callable[[str], bool] = lambda kind: True) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans if wanted(k))
