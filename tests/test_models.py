"""Jobs without a SQL statement: brute force, held-out accuracy and built rows."""

import datetime as dt
import math
import re
from decimal import Decimal as D
from unittest import mock

from pyspark.sql import functions as F

from meterwise.operators import broadcast
from meterwise.plans import anomalies, forecast, identity, readings, risk
from meterwise.plans.params import AS_OF
from meterwise.sources.schemas import SCHEMAS
from meterwise.sources.tables import Tables, frame_tables

T = dt.datetime.fromisoformat


def account_rows():
    # Made-up customers: shared emails in other case and padding, phones in other layouts.
    base = [("C01", " Ann@Example.com ", "555-010-2000"), ("C02", "ann@example.com", None),
            ("C03", None, "(555) 010 2000"), ("C04", "", "5550102000"),
            ("C05", "bo@example.com", "123"), ("C06", " ", "12-34"),
            ("C07", "BO@example.com\t", None), ("C08", "cy@example.com", "777 8888"),
            ("C09", None, None), ("C10", "dee@example.com", "7778888")]
    return [(c, "Name", "Household", e, p, "Addr", None, T("2024-01-01 00:00:00"))
            for c, e, p in base]


def brute_force_groups(rows):
    keys = {}
    for cid, _, _, email, phone, *_ in rows:
        ks = []
        if email is not None and email.strip(" \t\n\r\f\v"):
            ks.append("e" + email.strip(" \t\n\r\f\v").lower())
        digits = re.sub("[^0-9]", "", phone or "")
        if len(digits) >= 7:
            ks.append("p" + digits)
        keys[cid] = ks
    group = {c: c for c in keys}
    changed = True
    while changed:
        changed = False
        for a in keys:
            for b in keys:
                if set(keys[a]) & set(keys[b]) and group[a] != group[b]:
                    low = min(group[a], group[b])
                    group[a] = group[b] = low
                    changed = True
    sizes = {}
    for g in group.values():
        sizes[g] = sizes.get(g, 0) + 1
    return {(c, g, sizes[g]) for c, g in group.items() if sizes[g] > 1}


def test_duplicate_customers_equals_brute_force(spark):
    rows = account_rows()
    t = frame_tables(spark, {"account": spark.createDataFrame(rows, SCHEMAS["account"])})
    got = {tuple(r) for r in identity.duplicate_customers(t).collect()}
    assert got == brute_force_groups(rows)
    assert ("C04", "C01", 4) in got and ("C10", "C08", 2) in got


def test_default_risk_scores_every_customer_with_open_bills(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    rows = risk.default_risk(t).collect()
    open_bills = t.bill_canonical.where("status IN ('Unpaid', 'Overdue')")
    assert len(rows) == open_bills.select("customer_id").distinct().count()
    assert all(0.0 <= r["risk"] <= 1.0 for r in rows)
    assert all(r["risk"] == 1.0 for r in rows if r["overdue_bills"] > 0)


def test_risk_features_ignore_what_happened_later(spark):
    def features(last_status, balance, payments):
        bills = [("B1", "C1", "M1", T("2025-01-05 00:00:00"), D(9), D("0.00"), "Overdue"),
                 ("B2", "C1", "M1", T("2025-03-05 00:00:00"), D(9), balance, last_status),
                 ("B3", "C1", "M1", T("2025-04-05 00:00:00"), D(9), D("0.00"), last_status)]
        paid = [(f"P{i}", "B2", T(when), D("10.00"), "Cash", "U-1") for i, when in enumerate(payments)]
        t = frame_tables(spark, {"bill": spark.createDataFrame(bills, SCHEMAS["bill"]),
                                 "payment": spark.createDataFrame(paid, SCHEMAS["payment"]),
                                 "account": spark.createDataFrame(account_rows(), SCHEMAS["account"])})
        row = risk.bill_features(t).where("bill_id = 'B2'").first()
        return [row[c] for c in risk.NUMERIC]

    early = "2025-03-19 00:00:00"
    seen = features("Unpaid", D("90.00"), [early])
    assert seen == features("Paid", D("0.00"), [early, "2025-03-19 00:00:01", "2025-06-01 00:00:00"])
    assert seen[1] == 1.0 and seen[3:] == [(1 + 1) / (1 + 4), 1.0]


def linear_feed(spark):
    rows, value = [], D("100.00")
    day = dt.datetime(2025, 5, 1)
    while day < dt.datetime(2025, 11, 10):
        rows.append(("MA", day, value, day + dt.timedelta(hours=1)))
        value += D("3.00")
        day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, SCHEMAS["meter_reading"])


def test_forecast_of_steady_usage_is_exact(spark):
    meter = spark.createDataFrame([("MA", "C1", "U01", "Active", None, T("2024-01-01 00:00:00"))],
                                  SCHEMAS["meter"])
    bill = spark.createDataFrame([], SCHEMAS["bill"])
    t = frame_tables(spark, {"meter_reading": linear_feed(spark), "meter": meter, "bill": bill})
    row = forecast.forecast_consumption(t, AS_OF).first()
    # Month-end to month-end growth: August 93, September 90, October 93 (3 per day).
    assert row["forecast"] == D("92.00")
    assert row["forecast_month"] == dt.date(2025, 12, 1) and row["source"] == "readings"


def test_forecast_backtest_beats_repeating_last_month(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    result = forecast.backtest(t, "2025-10-01").first()
    assert result["meters"] > 50
    assert result["forecast_mae"] <= result["naive_mae"]


def test_reading_anomalies_flags_spike_backwards_and_unknown(spark):
    rows, value = [], D("0.00")
    for i in range(20):
        value += D("500.00") if i == 12 else D("10.00")
        if i == 15:
            value -= D("700.00")
        rows.append(("MA", T("2025-01-01 00:00:00") + dt.timedelta(days=i), value,
                     T("2025-02-01 00:00:00")))
    rows += [("MX", T("2025-01-01 00:00:00"), D("1.00"), T("2025-02-01 00:00:00")),
             ("MX", T("2025-01-02 00:00:00"), D("2.00"), T("2025-02-01 00:00:00"))]
    meter = spark.createDataFrame([("MA", "C1", "U01", "Active", None, T("2024-01-01 00:00:00"))],
                                  SCHEMAS["meter"])
    t = frame_tables(spark, {"meter_reading": spark.createDataFrame(rows, SCHEMAS["meter_reading"]),
                             "meter": meter})
    flags = {(r["meter_id"], r["reading_date"].day, r["flag"])
             for r in anomalies.reading_anomalies(t).collect()}
    assert flags == {("MA", 13, "spike"), ("MA", 16, "backwards"), ("MX", 1, "unknown meter"), ("MX", 2, "unknown meter")}


def test_scoring_spreads_the_readings_of_a_hot_meter_over_tasks(spark):
    start = T("2024-01-01 00:00:00")
    rows = [("HOT", start + dt.timedelta(hours=6 * i), D(i), start + dt.timedelta(days=800)) for i in range(2900)]
    feed = spark.createDataFrame(rows, SCHEMAS["meter_reading"]).repartition(2)
    t = frame_tables(spark, {"meter_reading": feed, "meter": spark.createDataFrame([], SCHEMAS["meter"])})
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        with mock.patch.object(broadcast, "TASK_BYTES", 4096):
            scored = anomalies.scored_readings(t).withColumn("task", F.spark_partition_id())
        tasks = [r["count"] for r in scored.groupBy("task").count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(tasks) == 2900 and len(tasks) >= 4 and max(tasks) < 1500


def test_heavy_meters_and_distinct_sketches_within_bounds(spark):
    rows = []
    for i in range(3000):
        meter = "BULK" if i % 3 == 0 else f"M{i % 400}"
        rows.append((meter, T("2025-01-01 00:00:00") + dt.timedelta(minutes=i), D(i),
                     T("2025-01-03 00:00:00")))
    t = frame_tables(spark, {"meter_reading": spark.createDataFrame(rows, SCHEMAS["meter_reading"])})
    heavy = {r["meter_id"]: r["readings"] for r in readings.heavy_meters(t).collect()}
    assert heavy == {"BULK": 1000}
    per_day = {r["day"]: r["meters"] for r in readings.approx_meters_reporting(t).collect()}
    exact = {}
    for m, d, *_ in rows:
        exact.setdefault(d.date(), set()).add(m)
    for day, n in per_day.items():
        assert math.isclose(n, len(exact[day]), rel_tol=0.05)
