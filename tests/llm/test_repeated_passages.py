"""Repeated passages against a table of every 200-byte string."""

import hashlib
import random
from collections import Counter

import pytest

from meterwise.llm import repeated_passages as repeats
from tests.llm.conftest import read


def plain(texts):
    """n_bytes, n_removed, n_spans and digest of each text, and the text that stays."""
    data = [(t or "").encode() for t in texts]
    count = Counter(t[i:i + 200] for t in data for i in range(len(t) - 199))
    for t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if count[t[i:i + 200]] > 1:
                gone[i:i + 200] = b"\x01" * 200
        kept = bytes(c for c, g in zip(t, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()


def compare(docs, df):
    got = sorted((r["doc_id"] is None, r["doc_id"] or 0, *tuple(r)[1:]) for r in df.collect())
    assert got == sorted((d is None, d or 0, *row) for (d, _), row in zip(docs, plain([t for _, t in docs]), strict=True))


@pytest.mark.parametrize(("range_bytes", "spread"), [(8 << 20, 8192), (2000, 8)])
def test_shared_passages_in_own_surroundings(spark, make_docs, monkeypatch, range_bytes, spread):
    monkeypatch.setattr(repeats, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(repeats, "SPREAD_PIECES", spread)
    rng = random.Random(8)
    own = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    common, rare = own(320), own(230)
    texts = [None, "", "short", "x" * 199, "x" * 200, "y" * 700, own(199), own(200), "日本" * 300]
    texts += [own(rng.randrange(300)) + common[:rng.randrange(150, 321)] + own(rng.randrange(300)) for _ in range(60)]
    texts += [own(50) + rare + own(50), rare, own(400) + common[100:] + common + common]
    texts += [texts[20]] * 3 + [texts[21][3:], texts[22] + "!"]
    docs = [*enumerate(texts), (None, rare), (5, common), (5, common)]
    compare(docs, repeats.repeated_passages(make_docs(docs)))


def test_all_documents(spark, odd):
    docs = [d for d in read(spark, odd)]
    compare(docs, repeats.document_repeats(spark, odd))


def test_empty_table_and_cut_characters(spark, make_docs):
    assert repeats.repeated_passages(make_docs([]).where("false")).count() == 0
    shared = "é" * 100
    left = {r["text"] for r in repeats.without_repeats(make_docs(["a" + shared, "b" + shared, "c"])).collect()}
    assert left == {"a", "b", "c"}
