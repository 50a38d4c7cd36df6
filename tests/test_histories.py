"""Payment allocation and meter status stays on small hand-computed rows (made up for the tests)."""

import datetime as dt
from decimal import Decimal as D

from meterwise.plans import allocation, meter_history
from meterwise.sources.schemas import SCHEMAS
from meterwise.sources.tables import frame_tables


def day(n, hour=0):
    return dt.datetime(2025, 1, n, hour)


def billing_tables(spark):
    bills = [("B1", "C1", "M1", day(1), D(1), D("100.00"), "Unpaid"),
             ("B2", "C1", "M1", day(2), D(1), D("50.00"), "overdue "),
             ("B3", "C1", "M1", day(3), D(1), D("70.00"), "Paid"),
             ("B4", "C2", "M2", day(1), D(1), D("250000.00"), "Unpaid"),
             ("B5", "C3", "M3", day(1), D(1), None, "Unpaid")]
    payments = [("P1", "B3", day(4), D("120.00")), ("P2", "B1", day(5), D("45.00")),
                ("P3", "B1", day(6), D("-5.00")), ("P4", "B9", day(6), D("9.00")),
                ("P5", "B4", day(1), D("1.00")), ("P6", "B4", day(20), D("240000.00")),
                ("P7", "B5", day(1), D("3.00"))]
    return frame_tables(spark, {
        "bill": spark.createDataFrame(bills, SCHEMAS["bill"]),
        "payment": spark.createDataFrame([(*p, "Cash", "U-1") for p in payments], SCHEMAS["payment"])})


def test_payments_fill_the_oldest_open_bills_first(spark):
    got = {tuple(r) for r in allocation.payment_allocation(billing_tables(spark)).collect()}
    assert got == {
        ("P1", "C1", "B1", D("100.00"), D("0.00")), ("P1", "C1", "B2", D("20.00"), D("30.00")),
        ("P2", "C1", "B2", D("30.00"), D("0.00")), ("P2", "C1", None, D("15.00"), None),
        ("P3", "C1", None, D("-5.00"), None), ("P4", None, None, D("9.00"), None),
        ("P5", "C2", "B4", D("1.00"), D("249999.00")),
        ("P6", "C2", "B4", D("240000.00"), D("9999.00")), ("P7", "C3", None, D("3.00"), None)}


def test_remaining_balances_cover_every_open_bill(spark):
    got = {r["bill_id"]: r["balance"]
           for r in allocation.remaining_balances(billing_tables(spark)).collect()}
    assert got == {"B1": D("0.00"), "B2": D("0.00"), "B4": D("9999.00")}


def test_status_stays(spark):
    meters = [("M1", "C1", "U1", "Active", None, day(1)), ("M2", "C1", "U1", "Active", None, day(5)),
              ("M3", "C1", "U1", "Faulty", None, day(1))]
    edits = [("M1", 1, day(3), "Faulty"), ("M1", 2, day(3), "FAULTY "), ("M1", 3, day(4), "faulty"),
             ("M1", 4, day(5), None), ("M1", 5, day(20), "Active"),
             ("M2", 1, day(5), "Inactive"), ("M9", 1, day(2), "Active")]
    schema = "meter_id string, change_seq bigint, changed_at timestamp_ntz, status string"
    t = frame_tables(spark, {"meter": spark.createDataFrame(meters, SCHEMAS["meter"]),
                             "meter_change": spark.createDataFrame(edits, schema)})
    got = {tuple(r) for r in meter_history.meter_status_history(t).collect()}
    assert got == {("M1", "Active", day(1), day(3), 2 * 86400),
                   ("M1", "FAULTY ", day(3), day(20), 17 * 86400),
                   ("M1", "Active", day(20), None, None),
                   ("M2", "Inactive", day(5), None, None), ("M3", "Faulty", day(1), None, None)}
