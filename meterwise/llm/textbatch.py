"""Vectorised text handling inside a Spark task, straight on Arrow string buffers.

A task receives its documents as Arrow record batches.  Rather than looping over
words in Python, the helpers here look at the UTF-8 bytes of many documents at
once with numpy: byte classes give word boundaries, a polynomial prefix hash
gives a 64-bit hash for every word, and prefix sums give totals per document.
Memory stays bounded because a batch is cut into slices of about
``SLICE_BYTES``; only a single document larger than that gets a slice of its own.

Missing texts count as empty texts everywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95


def byte_set(chars: bytes = b"", ranges: tuple[tuple[int, int], ...] = ()) -> np.ndarray:
    """A lookup table that is True for the given bytes and closed byte ranges."""
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACE = byte_set(b" ", ((0x09, 0x0D),))
VISIBLE = ~SPACE
#: Letters, digits and every byte of a non-ASCII character.
ALNUM = byte_set(b"", ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)))
#: Bytes that continue a character begun earlier.
CONTINUATION = byte_set(b"", ((0x80, 0xBF),))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _codes(fold: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    if fold:
        codes[0x41:0x5B] = codes[0x61:0x7B]
    return codes


_EXACT, _FOLDED = _codes(False), _codes(True)
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            made.append(np.multiply.accumulate(table))
        if size > 4 * SLICE_BYTES:
            return made[0], made[1]
        _powers = made[0], made[1]
    return _powers


class Texts:
    """The UTF-8 bytes of some documents, end to end; ``bounds`` has where each begins and ends."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds
        self.count = len(bounds) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i]:self.bounds[i + 1]].tobytes()

    def window_hasher(self) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
        """A function from places in ``data`` and lengths to the hashes of the bytes there."""
        power, inverse = _power_tables(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_EXACT[self.data] * power[:len(self.data)], out=sums[1:])
        return lambda starts, size: mix((sums[starts + size] - sums[starts]) * inverse[starts])

    def totals(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte flag or number in each document."""
        return sums_between(flags, self.bounds)

    def runs(self, allowed: np.ndarray) -> "Runs":
        """Maximal runs of bytes of the ``allowed`` set, none reaching over a document's end."""
        inside = allowed[self.data]
        before = np.empty_like(inside)
        before[1:] = inside[:-1]
        after = np.empty_like(inside)
        after[:-1] = inside[1:]
        if len(inside):
            filled = self.bounds[:-1][self.bounds[:-1] < self.bounds[1:]]
            before[filled] = False
            after[filled[1:] - 1] = False
            after[-1] = False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        return Runs(self, starts, ends)


class Runs:
    """Pieces (words, lines, digit groups) of :class:`Texts`, in order."""

    def __init__(self, texts: Texts, starts: np.ndarray, ends: np.ndarray):
        self.texts, self.starts, self.ends = texts, starts, ends
        #: first piece of each document, and the number of pieces at the end
        self.bounds = np.searchsorted(starts, texts.bounds)
        self.per_text = np.diff(self.bounds)

    def owner(self) -> np.ndarray:
        """The document of each piece."""
        return np.repeat(np.arange(self.texts.count), self.per_text)

    def hashes(self, fold: bool = False) -> np.ndarray:
        """A 64-bit hash of each piece's bytes; ``fold`` ignores the case of A-Z."""
        data = self.texts.data
        power, inverse = _power_tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((_FOLDED if fold else _EXACT)[data] * power[:len(data)], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``bounds``."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[bounds])


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` consecutive pieces inside one document.

    Returns the hashes and the index of each window's first piece.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    mixed = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        mixed = mixed * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[k:k + n]
    whole = np.ones(n, dtype=bool)
    for k in range(1, width):
        cut = bounds[1:-1] - k
        whole[cut[(cut >= 0) & (cut < n)]] = False
    first = np.flatnonzero(whole)
    return mix(mixed[first]), first


def column_texts(column: pa.Array) -> Texts:
    """The whole column as :class:`Texts`, without copying text bytes where possible."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    offsets = offsets[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def slices(batch: pa.RecordBatch, column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut a batch into consecutive parts of about ``size`` text bytes each."""
    texts = column_texts(batch.column(batch.schema.names.index(column)))
    start = 0
    while start < texts.count:
        end = int(np.searchsorted(texts.bounds, texts.bounds[start] + size, side="right")) - 1
        end = min(max(end, start + 1), texts.count)
        bounds = texts.bounds[start:end + 1]
        yield batch.slice(start, end - start), Texts(texts.data[bounds[0]:bounds[-1]],
                                                     bounds - bounds[0])
        start = end


def add_columns(docs: DataFrame, schema: str,
                compute: Callable[[Texts], dict[str, object]], text: str = "text") -> DataFrame:
    """``docs`` with columns computed from whole texts, many documents at a time.

    ``compute`` maps :class:`Texts` to one array (or list) per column of ``schema``.
    Columns of ``docs`` that bear the name of a new column are replaced.
    """
    added = T.StructType.fromDDL(schema)
    kept = [c for c in docs.columns if c not in added.names or c == text]
    names = [c for c in kept if c not in added.names]
    out = T.StructType([docs.schema[c] for c in names] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, text):
                made = compute(texts)
                arrays = [part.column(part.schema.names.index(c)) for c in names]
                arrays += [pa.array(made[f.name], type=_ARROW[f.dataType.simpleString()])
                           for f in added.fields]
                yield pa.RecordBatch.from_arrays(arrays, names=names + added.names)

    return docs.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(run, out)


_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
          "string": pa.string(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64()),
          "array<string>": pa.list_(pa.string())}


def read_table(spark, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder that holds one Parquet table per name."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
