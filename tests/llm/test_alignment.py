"""Aligned tokens against the libraries' own tokens, linked one by one."""

import hashlib
from collections import Counter, defaultdict

from meterwise.llm import alignment
from meterwise.llm.tokens import byte_characters
from tests.llm.conftest import read


def plain(tokenizers, texts):
    """Ids from the libraries, overlaps from byte ranges, counts from sets."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{tokenizers}/piece_bpe_32k.model")
    byte = {c: b for b, c in byte_characters().items()}

    def ends(tokens):
        total, out = 0, []
        for t in tokens:
            total += len(t)
            out.append(total)
        return out

    def piece(i):
        p = second.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()

    made = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(byte[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [piece(i) for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            made.append(None)
            continue
        ends_a, ends_b, links, i, j = ends(bytes_a), ends(bytes_b), [], 0, 0
        both = sorted(set(ends_a) & set(ends_b))
        groups = [(",".join(str(x) for x, e in zip(a, ends_a) if s < e <= t), ",".join(
            str(x) for x, e in zip(b, ends_b) if s < e <= t)) for s, t in zip([0, *both], both)] if len(a) < 400 else None
        while i < len(a):
            links.append((a[i], b[j]))
            i, j = i + (ends_a[i] <= ends_b[j]), j + (ends_b[j] <= ends_a[i])
        made.append((a, b, len(both), links, groups))
    count = Counter(pair for m in made if m for pair in set(m[3]))
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    for m in made:
        if m is None:
            yield (0,) * 6 + ("",)
            continue
        a, b, cuts, links, groups = m
        digest = groups and hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest()
        yield (len(a), len(b), cuts, len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links), digest)


def compare(docs, df, tokenizers):
    got = defaultdict(list)
    for r in df.collect():
        got[r["doc_id"]].append(tuple(r)[1:])
    for (doc, _), want in zip(docs, plain(tokenizers, [t or "" for _, t in docs]), strict=True):
        for row in got[doc]:
            assert row[:6] == want[:6] and want[6] in (None, row[6]), doc
    assert sum(map(len, got.values())) == len(docs)


def test_all_documents(spark, folder, tokenizers):
    compare(read(spark, folder), alignment.aligned_documents(spark, folder), tokenizers)


def test_odd_texts(spark, make_docs, tokenizers, monkeypatch):
    monkeypatch.setattr(alignment, "PAIRS_BYTES", 0)
    texts = [None, "", " ", "  ", "a", " a  b ", "a▁b", "x ▁ y", "<|endoftext|> <s> <0x41>", "\x00\t\r\n", "café café 日本語 \U0001f600",
             "　wide space ", "don't I'm", "=" * 300, "ab" * 4000, "same words", "same words"]
    docs = [*enumerate(texts), (None, "lost")]
    compare(docs, alignment.align_tokens(make_docs(docs)), tokenizers)
    assert alignment.align_tokens(make_docs([]).where("false")).count() == 0
