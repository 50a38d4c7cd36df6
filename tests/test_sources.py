"""Sources and sinks: form posts, JSON export, warehouse appends."""

import json
import os

import pytest

from meterwise.plans.ingest import register_customers_batch, record_payments_batch
from meterwise.plans.loading import export_json
from meterwise.sources.forms import read_form_posts
from meterwise.sources.schemas import SCHEMAS
from meterwise.sources.store import Warehouse, new_folder
from meterwise.sources.tables import snake_case


def write_lines(folder, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "posts.json"), "w") as out:
        for row in rows:
            out.write(json.dumps(row) + "\n")


def test_form_posts_read_as_intake_batches(spark, tmp_path):
    # Made-up form posts: hyphenated keys as the web forms send them.
    folder = str(tmp_path / "customers")
    write_lines(folder, [
        {"request_id": 7, "received_at": "2025-01-02T03:04:05", "customer-name": " Ann ",
         "customer-type": "", "email": None, "phone": "555", "service-address": "A St"},
        {"request_id": 8, "received_at": "2025-01-02T03:05:00", "customer-name": "Bo"}])
    batch = read_form_posts(spark, folder, "account_request")
    assert batch.columns == [f.split()[0] for f in SCHEMAS["account_request"].split(", ")]
    rows = {r["request_id"]: r for r in batch.collect()}
    assert rows[7]["customer_name"] == " Ann " and rows[7]["customer_type"] == ""
    assert rows[8]["billing_address"] is None
    accepted, _ = register_customers_batch(spark.createDataFrame([], SCHEMAS["account"]), batch)
    assert accepted.count() == 2

    pay_folder = str(tmp_path / "payments")
    write_lines(pay_folder, [{"request_id": 1, "received_at": "2025-01-02T00:00:00",
                              "bill-id": "B1", "payment-amount": "12.345", "payment-method": "Cash"}])
    payments = read_form_posts(spark, pay_folder, "payment_request")
    accepted, _ = record_payments_batch(spark.createDataFrame([], SCHEMAS["payment"]), payments, "U-1")
    assert [str(r["payment_amount"]) for r in accepted.collect()] == ["12.35"]


def test_export_json_keeps_nulls_and_refuses_existing_folder(spark, data_dir):
    rows = spark.createDataFrame([("C1", None, 2)], "customer_id string, phone string, n bigint")
    folder = new_folder(spark, "export")
    back = export_json(rows, folder, "customer_id string, phone string, n bigint")
    assert back.collect() == rows.collect()
    local = folder.removeprefix("file:")
    text = "".join(open(os.path.join(local, f)).read() for f in os.listdir(local)
                   if f.endswith(".json"))
    assert '"phone":null' in text
    with pytest.raises(FileExistsError):
        export_json(rows, folder, "customer_id string, phone string, n bigint")


def test_warehouse_batch_rewrite_replaces_instead_of_adding(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/sf0.001")
    before = wh.read("tariff_band").count()
    extra = wh.read("tariff_band").limit(2)
    wh.append("tariff_band", extra, "b1")
    wh.append("tariff_band", extra, "b1")
    assert wh.read("tariff_band").count() == before + 2
    assert wh.read("tariff_band", exclude_batch="b1").count() == before


def test_snake_case_column_names():
    assert [snake_case(c) for c in ["CustomerID", "UtilityName", "BillDate", "MeterID", "Unit"]] == [
        "customer_id", "utility_name", "bill_date", "meter_id", "unit"]


def test_load_billing_tables_quarantines_bad_keys_and_normalises_status(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal as D

    from meterwise.plans.loading import load_billing_tables
    from tests.golden import golden_frames

    frames = golden_frames(spark)
    when = dt.datetime(2025, 1, 1)
    extra = spark.createDataFrame(
        [("B01", "C1", "M1", when, D("1.00"), D("1.00"), "Paid"),
         (None, "C1", "M1", when, D("1.00"), D("1.00"), " unpaid"),
         ("B20", "C2", "M3", when, None, None, "OVERDUE  ")], SCHEMAS["bill"])
    frames["bill"] = frames["bill"].unionByName(extra)
    source = str(tmp_path / "source")
    for name, df in frames.items():
        df.write.parquet(f"{source}/{name}.parquet")
    target = new_folder(spark, "published")
    bills = {r["bill_id"]: r["status"] for r in load_billing_tables(spark, source, target).collect()}
    assert "B01" not in bills and None not in bills
    assert bills["B04"] == "Unpaid" and bills["B20"] == "Overdue" and len(bills) == 10
    quarantined = spark.read.parquet(f"{target}/bill.quarantine")
    assert sorted((r["bill_id"] or "", r["reason"]) for r in quarantined.collect()) == [
        ("", "missing key"), ("B01", "repeated key"), ("B01", "repeated key")]


def test_jdbc_options_apply_per_table(spark):
    from meterwise.sources.tables import JdbcTables

    # A made-up address; nothing connects to it.
    split = {"partitionColumn": "PaymentDate", "numPartitions": "64"}
    t = JdbcTables(spark, "jdbc:example:billing", {"payment": "dbo.Payment"}, {"fetchsize": "1000"},
                   {"payment": split})
    assert t.reader_options("payment") == {"url": "jdbc:example:billing", "dbtable": "dbo.Payment",
                                           "fetchsize": "1000", **split}
    assert "partitionColumn" not in t.reader_options("utility_type")
