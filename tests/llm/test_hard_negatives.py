"""Hard negatives against all pairs compared one by one."""

import random

import numpy as np

from meterwise.llm import hard_negatives as hard

SCHEMA = "vec_id bigint, embedding array<double>, label int, score string"


def plain(rows, positives=5, negatives=3):
    table = [(i, [int(256 * x // 1) for x in v], label) for i, v, label in rows]
    out = []
    for i, v, label in table:
        near = sorted((-sum(a * b for a, b in zip(v, w)), j, other == label) for j, w, other in table if j != i)
        for s, j, _ in [x for x in near if x[2]][:positives] if i % 50 == 0 else []:
            inside = [(-n, k) for n, k, same in near if not same and -50 * s <= -100 * n <= -95 * s]
            out += [(i, j, rank + 1, k, -s, n) for rank, (n, k) in enumerate(inside[:negatives])]
    return sorted(out)


def mined(spark, rows):
    table = spark.createDataFrame([(i, v, label, "own") for i, v, label in rows], SCHEMA)
    return sorted(tuple(r) for r in hard.hard_negatives(table).collect())


def test_small_blocks_give_the_same_as_all_pairs(spark, monkeypatch):
    rng = random.Random(4)
    common = [rng.gauss(0.2, 0.3) for _ in range(8)]  # one vector that many rows share
    rows = [(i, common if rng.random() < 0.3 else [rng.gauss(0.1, 0.3) for _ in range(8)],
             0 if rng.random() < 0.4 else rng.randrange(5)) for i in range(400)]
    want = plain(rows)
    monkeypatch.setattr(hard, "BLOCK", 90)
    assert want and mined(spark, rows) == want


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    good = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.8, 0.5], 2), (3, [0.5], 3), (4, [], 1)]
    left_out = [(5, [nan, 1.0], 2), (6, [inf, 1.0], 2), (7, [None, 1.0], 2), (8, None, 2), (9, [0.8, 0.0], None),
                (None, [0.8, 0.0], 2)]
    want = [(0, 1, 1, 2, 65536, 204 * 256), (0, 1, 2, 3, 65536, 128 * 256)]
    assert mined(spark, good + left_out + good) == want
    assert mined(spark, []) == []


def test_scores_stay_exact():
    a = np.array([[2**40 + 1, 3]])
    assert hard.inner_products(a, np.array([[2**20 + 1, 5]]))[0, 0] == (2**40 + 1) * (2**20 + 1) + 15
    assert hard.inner_products(a, a)[0, 0] == 2**63 - 1
