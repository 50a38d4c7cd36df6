"""Closing a period, merging customers, and the trails and comparisons around them."""

import datetime as dt
from decimal import Decimal as D

import pytest

from meterwise.operators.sequence import SLICE_DAYS
from meterwise.plans import closing, edit_history, edits, identity, statements
from meterwise.plans.collections import collection_rate, reconcile_balances
from meterwise.plans.reconciliation import billed_vs_metered
from meterwise.plans.tariff_preview import tariff_impact
from meterwise.sources.schemas import SCHEMAS
from meterwise.sources.store import Warehouse, new_folder
from meterwise.sources.tables import frame_tables

T = dt.datetime.fromisoformat
STEPS = ["update_customers", "update_meters", "post_payments", "billing_run"]


def rows(df):
    return [tuple(r) for r in df.collect()]


def close(spark, base, target):
    feed = Warehouse(spark, base).read("meter_reading")
    wh = Warehouse(spark, base, target, fresh=("meter_reading",))
    return rows(closing.period_close(wh, feed, "2025-09-30", "2025-10-31", "U-003", "close"))


@pytest.fixture(scope="module")
def whole_close(spark, data_dir):
    target = new_folder(spark, "close")
    return target, close(spark, f"{data_dir}/sf0.001", target)


def test_closing_again_changes_nothing(spark, data_dir, whole_close):
    target, first = whole_close
    wh = Warehouse(spark, f"{data_dir}/sf0.001", target, fresh=("meter_reading",))
    before = [sorted(rows(wh.read(t)), key=str) for t in ("account", "meter", "bill", "payment")]
    assert close(spark, f"{data_dir}/sf0.001", target) == first
    assert before == [sorted(rows(wh.read(t)), key=str) for t in ("account", "meter", "bill", "payment")]
    assert all(wh.rejected(t) is not None for t in ("account_change", "meter_change", "payment", "meter_reading", "bill"))


@pytest.mark.parametrize("step", STEPS)
def test_a_stopped_close_is_finished_by_the_next_run(spark, data_dir, whole_close, monkeypatch, step):
    def stop(*args):
        raise InterruptedError
    target, done = new_folder(spark, "close"), getattr(closing, step)
    monkeypatch.setattr(closing, step, stop)
    with pytest.raises(InterruptedError):
        close(spark, f"{data_dir}/sf0.001", target)
    monkeypatch.setattr(closing, step, done)
    assert close(spark, f"{data_dir}/sf0.001", target) == whole_close[1]


def test_last_audited_values_are_the_published_ones(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/sf0.01")
    last = {}
    for r in sorted(edit_history.edit_audit(wh).collect(), key=lambda r: r["change_seq"]):
        assert last.get((r["record_id"], r["field"]), r["old_value"]) == r["old_value"]
        last[r["record_id"], r["field"]] = r["new_value"]
    new = {r[0]: r for df in (edits.update_customers(wh, wh.read("account_change")),
                              edits.update_meters(wh, wh.read("meter_change"))) for r in df.collect()}
    assert last and all(new[record][field] == value for (record, field), value in last.items())


def test_merging_moves_everything_once(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/sf0.01")
    debt = wh.read("bill").groupBy().sum("amount_due").first()[0]
    merged = rows(identity.merge_customers(wh, "one"))
    tables = [sorted(rows(wh.read(t)), key=str) for t in ("account", "meter", "bill")]
    gone = wh.spark.read.parquet(f"{wh.target}/account.merged/batch=one").where("customer_id <> group_id")
    assert gone.count() == Warehouse(spark, wh.base).read("account").count() - len(merged) > 0
    for table in ("account", "meter", "bill"):
        assert wh.read(table).join(gone, "customer_id").count() == 0
    identity.merge_customers(wh, "two")
    assert tables == [sorted(rows(wh.read(t)), key=str) for t in ("account", "meter", "bill")]
    assert wh.read("bill").groupBy().sum("amount_due").first()[0] == debt


def test_bills_on_both_ends_of_the_measured_time(spark):
    day = [T(f"2025-01-0{i} 00:00:00") for i in range(1, 6)]
    frames = {"meter": [(m, "C", "U01", "Active", None, day[0]) for m in ("M1", "M2", "M3")],
              "meter_reading": [("M1", day[1], D(10), day[1]), ("M1", day[1], D(12), day[2]), ("M1", day[1], D(11), day[2]),
                                ("M1", day[3], D(40), day[3]), ("M1", day[3], D(42), day[4]), ("M1", day[4], None, day[4]),
                                ("M2", day[1], D(7), day[1])],
              "bill": [(f"B{i}", "C", "M1", day[i], D(2**i), D(1), "Paid") for i in range(5)]
              + [("B8", "C", "M2", day[0], D(5), D(1), "Void"), ("B9", "C", "M2", day[0], None, D(1), "Paid")]}
    t = frame_tables(spark, {k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in frames.items()})
    got = {r[0]: tuple(r)[1:] for r in billed_vs_metered(t).collect()}
    assert got == {"M1": (day[1], day[3], D(30), 2, D(12), D(18)), "M2": (None, None, None, 2, D(5), None),
                   "M3": (None, None, None, 0, D(0), None)}


def test_statement_balances_across_slices(spark):
    # Bills come before payments at the same time, also where a slice of time begins.
    border = T("1970-01-05 00:00:00") + dt.timedelta(days=SLICE_DAYS * 2900)
    before, later = border - dt.timedelta(seconds=1), border + dt.timedelta(days=40)
    bill = [(b, "C", "M", at, None, D(0), "Paid") for b, at in (("B1", before), ("B2", border), ("B3", later), ("B4", border))]
    charge = [("B1", D(100)), ("B2", D(50)), ("B3", None)]
    payment = [("A1", "B1", border, D(30), None, "U"), ("A2", "B1", before, D(80), None, "U"), ("A3", "BX", border, D(1), None, "U")]
    base = new_folder(spark, "statement")
    for name, data in (("bill", bill), ("bill_charge", charge), ("payment", payment)):
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    got = [(r["entry_id"], r["amount"], r["balance"]) for r in statements.account_statement(Warehouse(spark, base)).collect()]
    assert got == [("B1", D(100), D(100)), ("A2", D(-80), D(20)), ("B2", D(50), D(70)), ("B4", None, D(70)),
                   ("A1", D(-30), D(40)), ("B3", None, D(40))]


def test_bills_are_priced_one_by_one_under_both_tariffs(spark):
    band = [("T1", "U01", "a", D("8.50"), D(0), D(30)), ("T2", "U01", "b", D("10.00"), D(30), D(0)), ("T3", "U02", "c", D(1), D(0), None)]
    new = [(i, u, n, r + 1, lo, hi) for i, u, n, r, lo, hi in band]
    day = T("2025-01-01 00:00:00")
    bills = [("C", "M1", D(40)), ("C", "M1", D(0)), ("C", "M1", None), ("C", "M1", D(-1)), ("C", "M2", D("0.5")),
             ("C", "M2", D("0.25")), ("D", "M3", D(1)), ("D", "MX", D(1))]
    frames = {"meter": [(f"M{i}", "C", f"U0{i}", "Active", None, day) for i in (1, 2, 3)], "tariff_band": band,
              "bill": [(f"B{i}", c, m, day, q, D(0), "Paid") for i, (c, m, q) in enumerate(bills)]}
    t = frame_tables(spark, {k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in frames.items()})
    got = sorted(rows(tariff_impact(t, spark.createDataFrame(new, SCHEMAS["tariff_band"]))))
    assert got == [("C", "U01", 2, D(355), D(395), D(40)), ("C", "U02", 2, D("0.75"), D("1.50"), D("0.75"))]


def test_collected_share_and_wrong_balances(spark):
    day, later = T("2025-01-31 23:00:00"), T("2025-03-01 00:00:00")
    # Billed, stored balance, payments.
    cases = [(D(100), D(20), [30, 80]), (D(50), D(50), []), (D(0), D(0), []), (None, D(7), [7]), (D(10), None, [4])]
    frames = {"utility_type": [("U01", "Water", "m3")], "meter": [("M", "C", "U01", "Active", None, day)],
              "bill": [(f"B{i}", "C", "M", day, D(1), due, "Paid") for i, (_, due, _) in enumerate(cases)]
              + [("B9", "C", "M", later, D(1), D(0), "Paid"), ("BX", "C", "MX", day, D(1), D(5), "Paid")],
              "bill_charge": [(f"B{i}", billed) for i, (billed, _, _) in enumerate(cases)] + [("B9", D(0)), ("BX", D(5))],
              "payment": [(f"P{i}{k}", f"B{i}", later, D(a), None, "U") for i, c in enumerate(cases) for k, a in enumerate(c[2])]}
    t = frame_tables(spark, {k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in frames.items()})
    got = sorted(rows(collection_rate(t)))
    assert got == [("Water", dt.date(2025, 1, 1), 4, D(160), D(114), pytest.approx(114 / 160)),
                   ("Water", dt.date(2025, 3, 1), 1, D(0), D(0), None)]
    assert sorted((r["bill_id"], r["expected"], r["difference"]) for r in reconcile_balances(t).collect()) == [
        ("B0", D(0), D(20)), ("B4", D(6), None)]
