"""Distributed operators against plain single-partition or Python versions."""

import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import Window
from pyspark.sql import functions as F

from meterwise.operators import components
from meterwise.operators.components import connected_components
from meterwise.operators.latest import dedupe_readings, readings_as_of
from meterwise.operators.ranking import desc_rank
from meterwise.operators.sequence import with_previous
from meterwise.sources.schemas import SCHEMAS


def test_desc_rank_equals_window_rank_with_ties_and_a_hot_value(spark):
    rng = random.Random(7)
    values = [D(rng.randint(-50, 400)) / 4 for _ in range(3000)] + [D("12.25")] * 1500
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v decimal(12,2)")
    got = {r["id"]: r["rank"] for r in desc_rank(df, "v", buckets=16).collect()}
    plain = df.withColumn("rank", F.rank().over(Window.orderBy(F.col("v").desc())))
    want = {r["id"]: r["rank"] for r in plain.collect()}
    assert got == want


def test_desc_rank_single_value(spark):
    df = spark.createDataFrame([(1, D("5.00")), (2, D("5.00"))], "id int, v decimal(12,2)")
    assert sorted(r["rank"] for r in desc_rank(df, "v").collect()) == [1, 1]


def test_with_previous_equals_plain_lag_with_any_chunking(spark):
    rng = random.Random(3)
    start = dt.datetime(2025, 1, 1)
    rows = []
    for meter in ("hot", "a", "b"):
        n = 600 if meter == "hot" else 40
        times = sorted(rng.sample(range(0, 300 * 24), n))
        rows += [(meter, start + dt.timedelta(hours=h), D(i)) for i, h in enumerate(times)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v decimal(12,2)")
    w = Window.partitionBy("k").orderBy("t")
    want = df.withColumn("pt", F.lag("t").over(w)).withColumn("pv", F.lag("v").over(w))
    cols = ["k", "t", "v", "pt", "pv"]
    for days in (1, 7, 1000):
        got = with_previous(df, "k", "t", "v", "pt", "pv", slice_days=days)
        assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_rows_of_a_hot_key_spread_over_window_tasks_without_broadcasts(spark):
    start = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([("hot", start + dt.timedelta(hours=i), D(i)) for i in range(3000)],
                               "k string, t timestamp_ntz, v decimal(12,2)")
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = [spark.conf.get(k) for k in keys]
    try:
        for k, v in zip(keys, ("-1", "false"), strict=True):
            spark.conf.set(k, v)
        got = with_previous(df, "k", "t", "v", "pt", "pv").withColumn("task", F.spark_partition_id())
        tasks = {r["task"]: r["count"] for r in got.groupBy("task").count().collect()}
    finally:
        for k, v in zip(keys, before, strict=True):
            spark.conf.set(k, v)
    assert len(tasks) >= 4 and max(tasks.values()) < 1500


def test_readings_resolution_prefers_latest_arrival_then_largest(spark):
    T = dt.datetime.fromisoformat
    rows = [("m", T("2025-01-01 00:00:00"), D("10"), T("2025-01-01 01:00:00")),
            ("m", T("2025-01-01 00:00:00"), D("12"), T("2025-01-02 00:00:00")),
            ("m", T("2025-01-02 00:00:00"), D("20"), T("2025-01-03 00:00:00")),
            ("m", T("2025-01-02 00:00:00"), D("21"), T("2025-01-03 00:00:00")),
            ("m", T("2025-01-03 00:00:00"), None, T("2025-01-04 00:00:00"))]
    df = spark.createDataFrame(rows, SCHEMAS["meter_reading"])
    resolved = {(r["reading_date"].day, r["reading_value"]) for r in dedupe_readings(df).collect()}
    assert resolved == {(1, D("12")), (2, D("21"))}
    ends = readings_as_of(df, {"a": F.lit("2025-01-01 12:00:00").cast("timestamp_ntz"),
                               "b": F.lit("2025-01-05 00:00:00").cast("timestamp_ntz")}).first()
    assert (ends["a_value"], ends["b_value"]) == (D("12"), D("21"))


def union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for node, key in edges:
        find(node)
        if key in first:
            a, b = find(first[key]), find(node)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[key] = node
    return {n: find(n) for n in parent}


def test_connected_components_with_a_hot_key_and_a_long_chain(spark):
    rng = random.Random(11)
    edges = [(f"n{i:04d}", f"k{rng.randint(0, 300)}") for i in range(800)]
    edges += [(f"h{i:04d}", "hot") for i in range(400)]
    edges += [(f"c{i:03d}", f"chain{i}") for i in range(30)]
    edges += [(f"c{i + 1:03d}", f"chain{i}") for i in range(30)]
    df = spark.createDataFrame(edges, "node string, key string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == union_find(edges)


def test_components_of_a_chain_take_few_rounds(spark, monkeypatch):
    rounds, step = [], components._small_star
    monkeypatch.setattr(components, "_small_star", lambda links: rounds.append(1) or step(links))
    names = [f"n{i:04d}" for i in range(1001)]
    random.Random(5).shuffle(names)
    edges = [(name, f"k{i + side}") for i, name in enumerate(names) for side in (0, 1)]
    df = spark.createDataFrame([*edges, (None, "k1"), ("alone", "own")], "node string, key string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == {"alone": "alone"} | dict.fromkeys(names, "n0000")
    assert len(rounds) <= 12
