"""Intake, settlement and edit jobs: rules, replays and the accepted/rejected split."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from meterwise.plans import edits, ingest, settlement
from meterwise.sources.schemas import SCHEMAS
from meterwise.sources.store import Warehouse, new_folder

T = dt.datetime.fromisoformat


@pytest.fixture()
def wh(spark, data_dir):
    return Warehouse(spark, f"{data_dir}/sf0.001")


def test_register_customers_replay_adds_nothing(spark, wh):
    batch = wh.read("account_request")
    first = ingest.register_customers(wh, batch, "b1")
    assert first.count() > 0
    again = ingest.register_customers(wh, batch, "b2")
    assert again.count() == 0
    ids = {r["request_id"] for r in batch.select("request_id").distinct().collect()}
    rejected = {r["request_id"] for r in wh.rejected("account").where(F.col("batch") == "b1")
                .select("request_id").collect()}
    assert len(rejected) + first.count() == len(ids)


def test_register_customers_rejects_disagreeing_copies(spark):
    schema = SCHEMAS["account_request"]
    # Made-up sign-up posts: request 1 sent twice identically, request 2 twice with edits.
    rows = [(1, "Ann", "", None, "555", "A St", None, T("2025-01-01 10:00:00")),
            (1, "Ann", "", None, "555", "A St", None, T("2025-01-01 09:00:00")),
            (2, "Bo", "Household", "b@x", "556", "B St", None, T("2025-01-01 10:00:00")),
            (2, "Bob", "Household", "b@x", "556", "B St", None, T("2025-01-01 10:05:00"))]
    batch = spark.createDataFrame(rows, schema)
    account = spark.createDataFrame([], SCHEMAS["account"])
    accepted, rejected = ingest.register_customers_batch(account, batch)
    acc = accepted.collect()
    assert len(acc) == 1 and acc[0]["registration_date"] == T("2025-01-01 09:00:00")
    assert acc[0]["customer_type"] == "" and acc[0]["email"] is None
    assert acc[0]["customer_id"].startswith("CUST-") and len(acc[0]["customer_id"]) == 69
    assert [r["request_id"] for r in rejected.collect()] == [2]


def test_register_meters_required_fields(spark):
    # Made-up meter form posts.
    rows = [(1, "C1", "", "U01", "Active", None, T("2025-01-01 00:00:00")),
            (2, "C1", "N1", "U01", None, None, T("2025-01-01 00:00:00")),
            (3, "C1", "N2", "U01", "Active", None, T("2025-01-01 00:00:00")),
            (4, "C1", "N3", "U01", " ", "Roof", T("2025-01-01 00:00:00")),
            (5, "C2", "N4", "U02", "Active", None, T("2025-01-01 00:00:00")),
            (6, "C3", "N4", "U02", "Active", None, T("2025-01-01 00:00:00")),
            (7, "C3", "M-OLD", "U02", "Active", None, T("2025-01-01 00:00:00"))]
    batch = spark.createDataFrame(rows, SCHEMAS["meter_request"])
    meter = spark.createDataFrame([("M-OLD", "C0", "U01", "Active", None, T("2020-01-01 00:00:00"))],
                                  SCHEMAS["meter"])
    accepted, rejected = ingest.register_meters_batch(meter, batch)
    assert sorted(r["meter_id"] for r in accepted.collect()) == ["N2", "N3"]
    reasons = {r["request_id"]: r["reason"] for r in rejected.collect()}
    assert reasons == {1: "missing meter_id", 2: "missing status", 5: "meter_id in several requests",
                       6: "meter_id in several requests", 7: "meter exists"}


def test_register_meters_accepts_a_corrected_post(spark):
    # Made-up meter form posts: 1 lacks a status and 2 corrects it; 3 names two meters in its copies.
    t = T("2025-01-01 00:00:00")
    rows = [(1, "C1", "N1", "U01", "", None, t), (2, "C1", "N1", "U01", "Active", None, t),
            (3, "C1", "N2", "U01", "Active", None, t), (3, "C1", "N3", "U01", "Active", None, t),
            (4, "C1", "N2", "U01", "Active", None, t), (5, "C1", "N3", "U01", "Active", None, t)]
    accepted, rejected = ingest.register_meters_batch(
        spark.createDataFrame([], SCHEMAS["meter"]), spark.createDataFrame(rows, SCHEMAS["meter_request"]))
    assert [r["meter_id"] for r in accepted.collect()] == ["N1"]
    assert {r["request_id"]: r["reason"] for r in rejected.collect()} == {
        1: "missing status", 3: "conflicting copies", 4: "meter_id in several requests", 5: "meter_id in several requests"}


def test_record_payments_amounts(spark):
    amounts = ["abc", "100000000", "1.005", " 12.5 ", "1,250.00", "", None, "-3", "0", "+.5", "1e5"]
    rows = [(i, "B1", a, "Cash", T("2025-01-01 00:00:00")) for i, a in enumerate(amounts)]
    batch = spark.createDataFrame(rows, SCHEMAS["payment_request"])
    payment = spark.createDataFrame([], SCHEMAS["payment"])
    accepted, rejected = ingest.record_payments_batch(payment, batch, "U-9")
    got = sorted(r["payment_amount"] for r in accepted.collect())
    assert got == sorted([D("1.01"), D("12.50"), D("-3.00"), D("0.00"), D("0.50")])
    assert rejected.count() == 6
    assert {r["user_id"] for r in accepted.collect()} == {"U-9"}


def test_settle_bills_examples(spark):
    bills = spark.createDataFrame(
        [("B01", "C1", "M1", T("2025-11-01 00:00:00"), None, D("1000.00"), "Unpaid"),
         ("B02", "C1", "M1", T("2025-11-01 00:00:00"), None, D("250.50"), "Overdue"),
         ("B07", "C4", "M5", T("2025-11-01 00:00:00"), None, D("40.00"), "Overdue"),
         ("B08", "C4", "M5", T("2025-11-01 00:00:00"), None, None, "Unpaid"),
         ("B09", "C4", "M5", T("2025-11-01 00:00:00"), None, D("5.00"), "unpaid ")],
        SCHEMAS["bill"])
    pays = spark.createDataFrame(
        [("P1", "B01", T("2025-11-02 00:00:00"), D("400"), "Cash", "U"),
         ("P2", "B01", T("2025-11-02 00:00:00"), D("600"), "Cash", "U"),
         ("P3", "B02", T("2025-11-02 00:00:00"), D("100"), "Cash", "U"),
         ("P4", "B07", T("2025-11-02 00:00:00"), D("50"), "Cash", "U"),
         ("P5", "B08", T("2025-11-02 00:00:00"), D("50"), "Cash", "U"),
         ("P6", "B99", T("2025-11-02 00:00:00"), D("50"), "Cash", "U")],
        SCHEMAS["payment"])
    got = {r["bill_id"]: (r["amount_due"], r["status"], r["overpaid"])
           for r in settlement.settle_bills(bills, pays).collect()}
    assert got == {"B01": (D("0.00"), "Paid", D("0.00")), "B02": (D("150.50"), "Overdue", D("0.00")),
                   "B07": (D("0.00"), "Paid", D("10.00")), "B08": (None, "Unpaid", None),
                   "B09": (D("5.00"), "unpaid ", D("0.00"))}


def test_post_payments_retry_after_stop_gives_same_state(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    target = new_folder(spark, "post")
    wh = Warehouse(spark, base, target)
    batch = wh.read("payment_request")
    # A stop after the accepted batch was saved but before anything else.
    accepted, rejected = settlement.record_payments_batch(wh.read("payment"), batch, "U-003")
    accepted.write.mode("overwrite").parquet(f"{target}/payment.batches/run1/accepted")
    first = settlement.post_payments(wh, batch, "U-003", "run1").collect()
    second = settlement.post_payments(Warehouse(spark, base, target), batch, "U-003", "run1").collect()
    assert sorted(first) == sorted(second)
    appended = wh.appended("payment").count()
    assert appended == accepted.count()
    assert settlement.committed_snapshot(wh, "run1").endswith("bill.snapshot/run1")


def test_update_customers_latest_change_wins(spark):
    account = spark.createDataFrame(
        [("C1", "Ann", "Household", "a@x", "1", "A St", None, T("2024-01-01 00:00:00")),
         ("C2", "Bo", "Business", "b@x", "2", "B St", "Box", T("2024-01-01 00:00:00"))],
        SCHEMAS["account"])
    changes = spark.createDataFrame(
        [(1, "C1", 1, "Anne", None, None, None, None, None, T("2025-01-01 00:00:00")),
         (2, "C1", 2, "Annie", None, "", None, None, None, T("2025-01-02 00:00:00")),
         (3, "C1", 3, None, "Business", None, None, None, None, T("2025-01-03 00:00:00")),
         (4, "C9", 1, "Nobody", None, None, None, None, None, T("2025-01-01 00:00:00"))],
        SCHEMAS["account_change"])
    snapshot, rejected = edits.update_customers_batch(account, changes)
    got = {r["customer_id"]: (r["customer_name"], r["customer_type"], r["email"])
           for r in snapshot.collect()}
    assert got == {"C1": ("Annie", "Business", ""), "C2": ("Bo", "Business", "b@x")}
    assert [r["customer_id"] for r in rejected.collect()] == ["C9"]


def test_submit_readings_conflicts_and_replay(spark):
    rows = [("M1", T("2025-01-01 00:00:00"), D("5"), T("2025-01-01 01:00:00")),
            ("M1", T("2025-01-01 00:00:00"), D("5"), T("2025-01-01 00:30:00")),
            ("M1", T("2025-01-02 00:00:00"), D("6"), T("2025-01-02 01:00:00")),
            ("M1", T("2025-01-02 00:00:00"), D("7"), T("2025-01-02 02:00:00")),
            ("M2", T("2025-01-01 00:00:00"), None, T("2025-01-01 01:00:00"))]
    batch = spark.createDataFrame(rows, SCHEMAS["meter_reading"])
    empty = spark.createDataFrame([], SCHEMAS["meter_reading"])
    accepted, rejected = ingest.submit_readings_batch(empty, batch)
    assert [(r["reading_value"], r["received_at"]) for r in accepted.collect()] == [
        (D("5.00"), T("2025-01-01 00:30:00"))]
    assert rejected.count() == 3
    again, _ = ingest.submit_readings_batch(accepted, batch)
    assert again.count() == 0


def payment_posts(spark, *posts):
    """Made-up payment posts: (request_id, bill_id, amount text)."""
    return spark.createDataFrame([(i, b, a, "Cash", T("2025-11-01 00:00:00")) for i, b, a in posts],
                                 SCHEMAS["payment_request"])


def test_later_payment_batches_keep_earlier_ones(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/sf0.001")
    one, two = [r for r in wh.read("bill").where("amount_due > 10").orderBy("bill_id").limit(2).collect()]
    first = payment_posts(spark, (-1, one["bill_id"], str(one["amount_due"])))
    second = payment_posts(spark, (-2, two["bill_id"], "1.00"))
    settlement.post_payments(wh, first, "U-1", "a")
    settlement.post_payments(wh, second, "U-1", "b")
    for again, batch_id in ((first, "c"), (first, "a"), (second, "b")):
        settlement.post_payments(wh, again, "U-1", batch_id)
        now = {r["bill_id"]: r for r in wh.read("bill").collect()}
        assert now[one["bill_id"]]["status"] == "Paid" and now[one["bill_id"]]["amount_due"] == 0
        assert now[two["bill_id"]]["amount_due"] == two["amount_due"] - 1
    assert wh.appended("payment").count() == 2


class Stopped(Exception):
    pass


def stop_before_commit(monkeypatch, table):
    """Let the next snapshot of ``table`` stop after it was written and before it counts."""
    commit = Warehouse._commit

    def stopping(self, name, number, note):
        if name == table:
            monkeypatch.setattr(Warehouse, "_commit", commit)
            raise Stopped
        commit(self, name, number, note)
    monkeypatch.setattr(Warehouse, "_commit", stopping)


def test_a_retried_payment_batch_keeps_what_another_posted_meanwhile(spark, data_dir, monkeypatch):
    wh = Warehouse(spark, f"{data_dir}/sf0.001")
    bill = wh.read("bill").where("amount_due > 100").orderBy("bill_id").first()
    a, b = (payment_posts(spark, (-i, bill["bill_id"], amount)) for i, amount in ((1, "10.00"), (2, "20.00")))
    stop_before_commit(monkeypatch, "bill")
    with pytest.raises(Stopped):
        settlement.post_payments(wh, a, "U-1", "a")
    settlement.post_payments(wh, b, "U-1", "b")
    for _ in range(2):
        settlement.post_payments(wh, a, "U-1", "a")
        now = wh.read("bill").where(f"bill_id = '{bill['bill_id']}'").first()
        assert now["amount_due"] == bill["amount_due"] - 30
    assert wh.appended("payment").count() == 2


def test_a_retried_edit_keeps_what_another_changed_meanwhile(spark, data_dir, monkeypatch):
    wh = Warehouse(spark, f"{data_dir}/sf0.001")
    who = wh.read("account").first()["customer_id"]

    def edit(batch_id, name, phone):
        edits.update_customers(wh, spark.createDataFrame(
            [(1, who, 1, name, None, None, phone, None, None, T("2025-01-01 00:00:00"))],
            SCHEMAS["account_change"]), batch_id)
    stop_before_commit(monkeypatch, "account")
    with pytest.raises(Stopped):
        edit("a", "New name", None)
    edit("b", None, "555")
    edit("a", "New name", None)
    row = wh.read("account").where(f"customer_id = '{who}'").first()
    assert (row["customer_name"], row["phone"]) == ("New name", "555")


def test_second_edit_batch_keeps_the_first(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/sf0.001")
    who = wh.read("account").first()["customer_id"]
    for n, (name, phone) in enumerate((("New name", None), (None, "555"))):
        edits.update_customers(wh, spark.createDataFrame(
            [(n, who, n, name, None, None, phone, None, None, T("2025-01-01 00:00:00"))],
            SCHEMAS["account_change"]))
    row = wh.read("account").where(f"customer_id = '{who}'").first()
    assert (row["customer_name"], row["phone"]) == ("New name", "555")


def test_replayed_and_rejected_readings_add_no_rows(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/sf0.001")
    new = spark.createDataFrame([("MTR-made-up", T("2026-01-01 00:00:00"), D("5"), T("2026-01-02 00:00:00"))],
                                SCHEMAS["meter_reading"])
    assert ingest.submit_readings(wh, new, "one").count() == 1
    assert ingest.submit_readings(wh, new, "two").count() == 0
    assert wh.appended("meter_reading").count() == 1


def test_amounts_with_a_line_break_and_balances_that_overflow(spark):
    posts = payment_posts(spark, (1, "B1", "12.5\n"), (2, "B1", " 12.5 "))
    none = spark.createDataFrame([], SCHEMAS["payment"])
    accepted, rejected = settlement.record_payments_batch(none, posts, "U-1")
    assert [r["request_id"] for r in rejected.collect()] == [1] and accepted.count() == 1
    bills = spark.createDataFrame([("B1", "C", "M", T("2025-01-01 00:00:00"), D("1"), D("99999999.00"), "Unpaid"),
                                   ("B2", "C", "M", T("2025-01-01 00:00:00"), D("1"), D("5.00"), "Unpaid")],
                                  SCHEMAS["bill"])
    refund = spark.createDataFrame([("P1", "B1", T("2025-01-01 00:00:00"), D("-5.00"), "Cash", "U"),
                                    ("P2", "B2", T("2025-01-01 00:00:00"), D("5.00"), "Cash", "U")],
                                   SCHEMAS["payment"])
    got = {r["bill_id"]: (r["amount_due"], r["status"]) for r in settlement.settle_bills(bills, refund).collect()}
    assert got == {"B1": (D("99999999.00"), "Unpaid"), "B2": (D("0.00"), "Paid")}
