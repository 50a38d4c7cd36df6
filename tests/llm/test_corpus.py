"""Packing, sharding, leaks, near duplicates, toxicity and id files against plain versions."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from meterwise.llm import near_duplicates as near
from meterwise.llm.decontamination import document_leaks, find_leaks, nearest, without_leaks
from meterwise.llm.id_files import compress, decompress, documents_as_ids, read_ids, write_ids
from meterwise.llm.packing import best_fit, pack, packed_documents
from meterwise.llm.sharding import document_shards, shard_documents
from meterwise.llm.toxicity import document_toxicity, score_toxicity, segments
from tests.llm.conftest import read

ODD_ROWS = [(1, None), (2, ""), (3, " \n "), (4, "a"), (None, "lost"), (5, "same"), (5, "same"), (6, "é" * 5000),
            (7, "the end<|endoftext|> Next")]


def library_ids(tokenizers, name, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{tokenizers}/{name}")
    return [[*e.ids, 0] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def first_fit_by_rank(lengths, capacity):
    """Serial best-fit decreasing: the number of sequences."""
    gaps = []
    for n in sorted(lengths, reverse=True):
        room = [g for g in gaps if g >= n]
        if room:
            gaps.remove(min(room))
            gaps.append(min(room) - n)
        else:
            gaps.append(capacity - n)
    return len(gaps)


def test_supersteps_place_like_the_serial_rule():
    rng = random.Random(3)
    for _ in range(200):
        capacity = rng.randint(1, 60)
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 80))]
        plan = best_fit(Counter(lengths), capacity)
        used = {s.sequence + k for p, after in zip(plan, [*plan[1:], None]) for s in [p]
                for k in range(((after.row if after else len(lengths)) - p.row) // p.each)}
        assert len(used) == first_fit_by_rank(lengths, capacity)


def check_packing(rows, ids_of):
    pieces, places = defaultdict(dict), defaultdict(list)
    for r in rows:
        assert 0 < r["length"] <= 2048
        pieces[r["doc_id"]][r["piece"]] = r
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 2048
    for doc, ids in ids_of.items():
        assert sorted(pieces[doc]) == list(range(-(-len(ids) // 2048)))
        for k, r in pieces[doc].items():
            own = ids[2048 * k:2048 * (k + 1)]
            assert (r["start"], r["length"], r["ids_crc32"]) == (2048 * k, len(own), crc(own))
    return len(places)


def test_packed_documents(spark, folder, tokenizers, make_docs):
    docs = read(spark, folder)
    ids = library_ids(tokenizers, "word_bpe_49k.json", [t for _, t in docs])
    rows = packed_documents(spark, folder).collect()
    sequences = check_packing(rows, dict(zip((i for i, _ in docs), ids)))
    assert sequences <= 1.01 * -(-sum(map(len, ids)) // 2048) + 1
    odd = pack(make_docs(ODD_ROWS), with_ids=True).collect()
    assert sum(r["length"] for r in odd) == sum(len(r["ids"]) for r in odd)
    assert Counter(r["doc_id"] for r in odd)[5] == 2 and pack(make_docs([])).count() == 0


def test_ids_survive_the_files():
    rng = np.random.default_rng(1)
    for n, top in ((0, 1), (1, 5), (3, 300), (50_000, 70_000), (1003, 40)):
        ids = (rng.random(n) ** 3 * top).astype(np.uint32)
        assert np.array_equal(decompress(*compress(ids), n), ids)


@pytest.mark.parametrize("table", ["folder", "odd"])
def test_documents_as_ids(spark, request, tokenizers, table):
    path = request.getfixturevalue(table)
    docs = sorted(read(spark, path))
    start, want = 0, {}
    for (doc, _), ids in zip(docs, library_ids(tokenizers, "byte_bpe_50k.json", [t for _, t in docs])):
        want[doc] = (start, len(ids), crc(ids))
        start += len(ids)
    assert {r["doc_id"]: tuple(r)[1:] for r in documents_as_ids(spark, path).collect()} == want


def test_small_blocks_and_odd_rows(spark, tmp_path, make_docs):
    texts = [(i, f"text {i} <|endoftext|> don't   stop\n\n" * (i % 7)) for i in range(300)] + ODD_ROWS
    write_ids(make_docs(texts), f"{tmp_path}/ids", block_ids=500)
    rows = sorted(read_ids(spark, f"{tmp_path}/ids").collect(), key=lambda r: r["start"])
    ends = np.cumsum([r["n_tokens"] for r in rows])
    assert [r["start"] for r in rows] == [0, *ends[:-1]] and len(rows) == len(texts)
    assert all(crc(r["ids"]) == r["ids_crc32"] and r["ids"][-1] == 0 for r in rows)
    assert [r["doc_id"] for r in rows] == sorted((i for i, _ in texts), key=lambda i: -1 if i is None else i)


def test_shards_are_even_and_keep_equal_texts_together(spark, folder, make_docs):
    texts = dict(read(spark, folder))
    rows = document_shards(spark, folder).collect()
    copies = [t for i in range(40) for t in [f"copied {i}"] * 5] + ["hot"] * 400 + [f"one {i}" for i in range(603)]
    made = shard_documents(make_docs(copies + [None, ""])).collect()
    for got, text_of in ((rows, texts), (made, dict(enumerate([*copies, "", ""])))):
        assert sorted(r["doc_id"] for r in got) == sorted(text_of)
        slots = defaultdict(list)
        for r in got:
            data = text_of[r["doc_id"]].encode()
            assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
            slots[r["shard"]].append(r["slot"])
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert len(slots) == 8 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
        where = defaultdict(set)
        for r in got:
            where[text_of[r["doc_id"]]].add(r["shard"])
        split = [t for t, s in where.items() if len(s) > 1 and t != "hot"]
        assert len(split) <= 3
    assert shard_documents(make_docs([])).count() == 0
    assert shard_documents(make_docs(ODD_ROWS)).count() == len(ODD_ROWS)


def test_copies_stay_together_when_every_row_has_some(make_docs):
    rows = shard_documents(make_docs([f"copied {i % 200}" for i in range(4000)])).collect()
    where = defaultdict(set)
    for r in rows:
        where[r["text_crc32"]].add(r["shard"])
    assert len(where) == 200 and all(len(s) == 1 for s in where.values())
    assert set(Counter(r["shard"] for r in rows).values()) == {500}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_nearest_part_of_a_text():
    rng = random.Random(5)
    for _ in range(60):
        a = "".join(rng.choices("abé", k=rng.randint(1, 12)))
        b = "".join(rng.choices("abé", k=rng.randint(0, 15)))
        want = min(edits(a, b[i:j]) for i in range(len(b) + 1) for j in range(i, len(b) + 1))
        assert nearest(a, b)[0] == want


def test_leaks_found_whole_and_changed(spark, folder, make_docs):
    docs, items = read(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet").collect()
    want = {(d, str(r["item_id"])) for d, t in docs for r in items if r["text"] in t}
    got = {(r["doc_id"], r["item_id"]): r for r in document_leaks(spark, folder).collect()}
    assert want and want <= set(got)
    assert all(r["distance"] <= 0.2 * (r["end"] - r["start"]) + 50 for r in got.values())
    # Items with a few characters dropped, doubled or exchanged, made up for the test.
    rng, texts = random.Random(7), []
    for r in items:
        chars = list(r["text"])
        for _ in range(len(chars) // 25):
            chars[rng.randrange(len(chars))] = rng.choice(["", "x", "ee"])
        texts.append("É something before. " + "".join(chars) + " and after.")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(make_docs(texts), benchmark).collect()}
    assert sum((i, str(r["item_id"])) in found for i, r in enumerate(items)) >= 0.95 * len(items)
    left = without_leaks(make_docs(ODD_ROWS), benchmark)
    assert left.count() == len(ODD_ROWS) and left.columns == make_docs([]).columns
    assert find_leaks(make_docs(ODD_ROWS), benchmark.where("false")).count() == 0


def test_short_items_are_found_as_whole_words(spark, make_docs):
    items = [("zh", "今天天气很好"), ("two", "Boiling point"), ("one", "Quito"), ("dots", "..."), ("long", "这是一个用来测试的很长的句子我们在这里把它写得足够长")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    texts = ["他说今天天气很好,我们走吧", "the boiling point of water", "Which city? quito", "mosquitoes ... boiling pointers", "今天天气不好",
             "他说这是一个用来测验的很长的句子我们在这里把它写得足够长了", None, "Quitoquito, Quito."]
    found = {(r["doc_id"], r["item_id"], r["start"], r["end"]) for r in find_leaks(make_docs(texts), benchmark).collect()}
    assert found == {(0, "zh", 2, 8), (1, "two", 4, 17), (2, "one", 12, 17), (5, "long", 2, 28), (7, "one", 12, 17)}
    assert {r["doc_id"] for r in without_leaks(make_docs(texts), benchmark).collect()} == {3, 4, 6}


@pytest.mark.parametrize("share", [0.12, 0.19])
def test_leaks_with_many_small_changes(spark, folder, make_docs, share):
    # Items with characters dropped, doubled or exchanged all over, made up for the test.
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    rng, texts, want = random.Random(11), [], []
    for r in benchmark.collect() * 5:
        chars = list(r["text"].strip())
        for at in rng.sample(range(len(chars)), int(share * len(chars))):
            chars[at] = rng.choice(["", "x", chars[at] * 2])
        want.append((len(texts), str(r["item_id"])))
        texts.append("É something before. " + "".join(chars) + " and after.")
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(make_docs(texts), benchmark).collect()}
    assert len(found & set(want)) >= 0.98 * len(want)


def plain_groups(docs, least=0.8):
    sets = {}
    for doc, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[doc] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    holders = defaultdict(list)
    for doc in sorted(sets):
        both = Counter(other for s in sets[doc] for other in holders[s])
        for other, n in both.items():
            if n >= least * (len(sets[doc]) + len(sets[other]) - n) - 1e-9:
                a, b = sorted((find(doc), find(other)))
                root[b] = a
        for s in sets[doc]:
            holders[s].append(doc)
    return {d: (len(s), find(d), find(d) == d) for d, s in sets.items()}


@pytest.mark.parametrize("block", [near.BLOCK_SHINGLES, 2000])
def test_near_duplicates_match_all_pairs(spark, folder, odd, make_docs, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK_SHINGLES", block)
    for path in (folder, odd):
        got = {r["doc_id"]: tuple(r)[1:] for r in near.document_groups(spark, path).collect()}
        assert got == plain_groups(read(spark, path))


def test_chains_and_odd_rows(make_docs):
    words = [f"w{i}" for i in range(60)]
    chain = [" ".join(words[2 * k:2 * k + 50]) for k in range(6)]
    texts = [*chain, chain[0].upper(), "a b", "A  b", "b a", "a", None, "", " "]
    got = {r["doc_id"]: tuple(r)[1:] for r in near.near_duplicates(make_docs(texts)).collect()}
    assert got == plain_groups([(i, t or "") for i, t in enumerate(texts)])
    kept = near.one_of_each(make_docs([*ODD_ROWS, (9, "same"), (None, "same")]))
    assert kept.columns == make_docs([]).columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 0, 1, 2, 3, 4, 5, 6, 7]
    assert near.near_duplicates(make_docs([])).count() == 0


def test_maximal_segments():
    rng = random.Random(2)
    for _ in range(200):
        places = sorted(rng.sample(range(30), rng.randint(0, 8)))
        scores = [rng.uniform(0.1, 4) for _ in places]
        line = [-0.7] * 30
        for p, s in zip(places, scores):
            line[p] = s
        best = max((sum(line[i:j]) for i in range(30) for j in range(i + 1, 31)), default=0)
        found = segments(places, scores, -0.7)
        assert all(abs(sum(line[a:b + 1]) - s) < 1e-9 for a, b, s in found)
        assert not places or abs(max(s for _, _, s in found) - best) < 1e-9


def test_toxicity_on_held_out_labels(spark, folder, make_docs):
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = document_toxicity(spark, folder).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)
    held = [(labels[r["doc_id"]], r["predicted"]) for r in rows if r["held_out"] and r["doc_id"] in labels]
    assert sum(a == b for a, b in held) / len(held) >= 0.9
    empty = np.zeros(0, np.int64), np.zeros(0), 0.0
    assert {r["score"] for r in score_toxicity(make_docs(ODD_ROWS), empty).collect()} == {0.0}
