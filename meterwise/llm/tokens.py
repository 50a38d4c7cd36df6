"""Token ids of whole texts from a ``tokenizers`` file, encoding each distinct word once.

A byte-pair tokenizer first cuts a text into words and then encodes every word
by itself, so equal words always get equal ids.  :class:`WordEncoder` uses that:
it cuts texts where the tokenizer is certain to cut too (at white space), lets the
library encode only pieces that it has not met yet, and copies known ids for the
rest.  The result is exactly what the library gives for the whole text.
"""

from __future__ import annotations

import os
import re
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd

from meterwise.llm.textbatch import Runs, Texts, byte_set

#: Last bytes of non-ASCII white space characters, and the bytes that stand before them.
_SPACE_TAIL = np.zeros(256, dtype=bool)
_SPACE_TAIL[[0x85, 0xA0, *range(0x80, 0x8B), 0xA8, 0xA9, 0xAF, 0x9F]] = True
_SPACE_HEAD = np.zeros(256, dtype=bool)
_SPACE_HEAD[[0xC2, 0x9A, 0x80, 0x81]] = True


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: Words of these letters alone are one word to the tokenizer, whatever stands beside them.
_PLAIN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_LETTER = byte_set(b"", ((0x41, 0x5A), (0x61, 0x7A)))
_LATIN_TAIL = byte_set(b"", ((0x80, 0x96), (0x98, 0xB6), (0xB8, 0xBF)))
_MARK = byte_set(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")


def byte_characters() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte.

    Visible Latin-1 characters stand for themselves, all others for the characters
    from U+0100 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes many texts at once; keeps the ids of up to ``max_words`` words in memory.

    The strings of special tokens in a text get their own ids, as the library gives them by default, unless
    ``literal`` makes them plain text.
    """

    #: Strings that are looked for in whole texts before these are cut into words.
    special: tuple[bytes, ...] = ()

    def __init__(self, path: str, max_words: int = 3_000_000, literal: bool = False):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        if not literal:
            self.special = tuple(t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values())
        #: Whether case and a word's leading space make no difference to the tokenizer.
        self.folds = self.ids_of("Word") == self.ids_of("word")
        self.drops_space = self.ids_of(" word") == self.ids_of("word")
        self.letters = byte_characters()
        self.max_words = max_words
        self._forget()

    def encode_ended(self, texts: Texts, end_id: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`encode`, with ``end_id`` behind every document's ids."""
        ids, bounds = self.encode(texts)
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def ids_of(self, text: str) -> list[int]:
        """The library's ids of one text."""
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.first = np.zeros(0, dtype=np.int32)
        self.size = np.zeros(0, dtype=np.int32)
        self.ids = np.zeros(0, dtype=np.uint32)

    @staticmethod
    def pieces(texts: Texts) -> Runs:
        """Cut texts where every tokenizer's word pattern ends a word.

        That is in front of single white space, behind a single line feed, and between
        a Latin letter and an ASCII mark other than the apostrophe (which may belong
        to a contraction).
        """
        data = texts.data
        n = len(data)
        if not n:
            return Runs(texts, np.zeros(0, np.int64), np.zeros(0, np.int64))
        space = data <= 0x20
        wide = np.zeros(n, dtype=bool)
        wide[1:] = _SPACE_TAIL[data[1:]] & _SPACE_HEAD[data[:-1]]
        visible = ~(space | wide)
        letter = _LETTER[data]
        letter[1:] |= (data[:-1] == 0xC3) & _LATIN_TAIL[data[1:]]
        cut = np.zeros(n, dtype=bool)
        cut[1:] = (space[1:] & visible[:-1]) | (_MARK[data[1:]] & letter[:-1])
        cut[2:] |= (data[1:-1] == 0x0A) & visible[:-2] & (data[2:] > 0x20) & (data[2:] < 0x80)
        begin = texts.bounds[:-1]
        cut[begin[begin < texts.bounds[1:]]] = True
        starts = np.flatnonzero(cut)
        return Runs(texts, starts, np.append(starts[1:], n))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and where each document's ids begin and end."""
        ids, bounds = self._encode_by_word(texts)
        data = texts.data.tobytes() if self.special else b""
        if not any(s in data for s in self.special):
            return ids, bounds
        parts = np.split(ids, bounds[1:-1])
        for doc in range(texts.count):
            text = texts.text(doc)
            if any(s in text for s in self.special):
                self.tokenizer.encode_special_tokens = False
                parts[doc] = np.array(self.ids_of(text.decode()), dtype=np.uint32)
                self.tokenizer.encode_special_tokens = True
        return np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts])))

    def _encode_by_word(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        runs = self.pieces(texts)
        code, words = pd.factorize(runs.hashes(fold=self.folds))
        at = self._look_up(texts, runs, code, words)
        size = self.size[at][code]
        ends = np.cumsum(size, dtype=np.int64)
        shift = self.first[at][code] - (ends - size)
        ids = self.ids[np.repeat(shift, size) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.concatenate(([0], ends))[runs.bounds]

    def _look_up(self, texts: Texts, runs: Runs, code: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Where the ids of ``words`` stand, after encoding those not met before."""
        if len(self.keys) + len(words) > self.max_words:
            self._forget()
        at = np.searchsorted(self.keys, words)
        known = np.zeros(len(words), dtype=bool)
        if len(self.keys):
            known = self.keys[np.minimum(at, len(self.keys) - 1)] == words
        if known.all():
            return at
        new = np.flatnonzero(~known)
        seen = np.empty(len(words), dtype=np.int64)
        seen[code] = np.arange(len(code))
        data = texts.data.tobytes()
        made = self._encode_words([data[a:b] for a, b in zip(
            runs.starts[seen[new]].tolist(), runs.ends[seen[new]].tolist(), strict=True)])
        size = np.fromiter(map(len, made), dtype=np.int32, count=len(made))
        flat = np.fromiter(chain.from_iterable(made), dtype=np.uint32, count=int(size.sum()))
        first = (len(self.ids) + np.cumsum(size) - size).astype(np.int32)
        self.ids = np.concatenate((self.ids, flat))
        order = np.argsort(words[new])
        place = at[new][order]
        self.keys = np.insert(self.keys, place, words[new][order])
        self.first = np.insert(self.first, place, first[order])
        self.size = np.insert(self.size, place, size[order])
        return np.searchsorted(self.keys, words)

    def _encode_words(self, words: list[bytes]) -> list[list[int]]:
        """The library's ids of each word; plain words go straight to its model."""
        tokenize, letters = self.tokenizer.model.tokenize, self.letters
        made: list[list[int]] = []
        other, places = [], []
        for i, word in enumerate(words):
            text = word.decode("utf-8", "replace")
            if _PLAIN.fullmatch(text):
                if self.folds:
                    word = text.lower().encode()
                if self.drops_space:
                    word = word.lstrip()
                made.append([t.id for t in tokenize(word.decode("latin-1").translate(letters))])
            else:
                made.append([])
                other.append(text)
                places.append(i)
        for i, found in zip(places, self.tokenizer.encode_batch_fast(
                other, add_special_tokens=False), strict=True):
            made[i] = found.ids
        return made


@cache
def word_encoder(path: str, literal: bool = False) -> WordEncoder:
    """The encoder of a tokenizer file; a worker process keeps it, with its words, between tasks."""
    return WordEncoder(path, literal=literal)
