"""A small hand-built billing set aimed at the boundary rules of the reports.

Dates sit on range edges, statuses come in odd spellings, consumption ties
and rounds, and some references dangle.  All names and contacts are made up
for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from meterwise.sources.schemas import SCHEMAS
from meterwise.sources.tables import frame_tables


def T(text):
    return dt.datetime.fromisoformat(text)


UTILITY = [("U0", "Electricity", "kWh"), ("U1", "Water", "m3"), ("U2", "Gas", "m3"),
           ("U3", "Heat", "GJ")]
TARIFF = [("T1", "U0", "Band T1", D("8.00"), D("0"), D("60")),
          ("T2", "U0", "Band T2", D("12.50"), D("60"), D("120")),
          ("T3", "U0", "Band T3", D("20.00"), D("120"), None),
          ("T4", "U1", "Band T4", D("3.00"), D("0"), D("20")),
          ("T5", "U1", "Band T5", D("5.00"), D("20"), D("0")),
          ("T6", "U2", "Band T6", D("6.00"), D("0"), None)]
ACCOUNT = [
    ("C1", "Alder Mills", "Business", "alder@example.com", "555-1", "1 Alder St", None, T("2024-01-01 00:00:00")),
    ("C2", "Birch Cafe", "Business", "", "555-2", "2 Birch St", None, T("2024-01-01 00:00:00")),
    ("C3", "Cedar House", "Household", None, "555-3", "3 Cedar St", None, T("2024-01-01 00:00:00")),
    ("C4", "Dune School", "Government", "dune@example.com", None, "4 Dune St", None, T("2024-01-01 00:00:00")),
    ("C5", "Elm House", "Household", "elm@example.com", "555-5", "5 Elm St", None, T("2024-01-01 00:00:00")),
]
METER = [("M1", "C1", "U0", "Active", None, T("2024-01-01 00:00:00")),
         ("M2", "C1", "U1", "Active", None, T("2024-01-01 00:00:00")),
         ("M3", "C2", "U0", "Active", None, T("2024-01-01 00:00:00")),
         ("M4", "C3", "U2", "Active", None, T("2024-01-01 00:00:00")),
         ("M5", "C4", "U3", "Active", None, T("2024-01-01 00:00:00")),
         ("M6", "C1", "U0", "Inactive", None, T("2024-01-01 00:00:00")),
         ("M7", "C9", "U1", "Active", None, T("2024-01-01 00:00:00"))]
BILL = [
    ("B01", "C1", "M1", T("2025-11-01 00:00:00"), D("1234000.00"), D("1000.00"), "Unpaid"),
    ("B02", "C1", "M6", T("2025-11-10 00:00:00"), D("566.50"), D("250.50"), "Overdue"),
    ("B03", "C1", "M2", T("2025-11-05 00:00:00"), D("500.00"), D("0.00"), "Paid"),
    ("B04", "C2", "M3", T("2025-11-05 00:00:00"), D("500.00"), D("300.00"), "unpaid "),
    ("B05", "C3", "M4", T("2025-11-10 09:00:00"), D("0.40"), None, "Unpaid"),
    ("B06", "C4", "M5", T("2025-10-16 12:00:00"), D("2.50"), D("0.00"), "Paid"),
    ("B07", "C4", "M5", T("2025-10-16 11:59:59"), D("99.00"), D("40.00"), "Overdue"),
    ("B08", "C2", "M9", T("2025-11-03 00:00:00"), D("77.00"), D("20.00"), "Unpaid"),
    ("B09", "C3", "M7", T("2025-11-02 00:00:00"), D("-5.00"), D("0.00"), "Paid"),
    ("B10", "C9", "M7", T("2025-11-02 00:00:00"), D("10.00"), D("99.00"), "Unpaid"),
]
PAYMENT = [
    ("P1", "B03", T("2025-05-01 00:00:00"), D("100.00"), "Cash", "U-1"),
    ("P2", "B03", T("2025-04-30 23:59:59"), D("999.00"), "Cash", "U-1"),
    ("P3", "B06", T("2025-08-10 00:00:00"), D("60.00"), "Card", "U-1"),
    ("P4", "B01", T("2025-11-01 00:00:00"), D("1200.50"), "Card", "U-2"),
    ("P5", "B04", T("2025-11-01 15:00:00"), D("50.00"), "Cash", "U-2"),
    ("P6", "B05", T("2025-11-10 00:00:00"), D("30.00"), "Online", "U-2"),
    ("P7", "B05", T("2025-11-10 09:00:00"), D("5.00"), "Online", "U-2"),
    ("P8", "B08", T("2025-11-04 00:00:00"), D("7.00"), "Cash", "U-3"),
    ("P9", "B10", T("2025-12-02 00:00:00"), D("11.00"), "Cash", "U-3"),
]
READING = [
    ("M1", T("2025-09-30 00:00:00"), D("1000.00"), T("2025-09-30 01:00:00")),
    ("M1", T("2025-10-15 00:00:00"), D("1070.00"), T("2025-10-15 01:00:00")),
    ("M1", T("2025-10-31 00:00:00"), D("1150.00"), T("2025-10-31 01:00:00")),
    ("M2", T("2025-09-30 00:00:00"), D("40.00"), T("2025-09-30 01:00:00")),
    ("M2", T("2025-10-31 00:00:00"), D("65.00"), T("2025-10-31 01:00:00")),
    ("M3", T("2025-09-30 00:00:00"), D("900.00"), T("2025-09-30 01:00:00")),
    ("M3", T("2025-10-31 00:00:00"), D("10.00"), T("2025-10-31 01:00:00")),
    ("M4", T("2025-10-31 00:00:00"), D("7.00"), T("2025-10-31 01:00:00")),
    ("M5", T("2025-09-30 00:00:00"), D("5.00"), T("2025-09-30 01:00:00")),
    ("M5", T("2025-10-31 00:00:00"), D("9.00"), T("2025-10-31 01:00:00")),
]

AS_OF = "2025-11-15 12:00:00"
START, END = "2025-11-01", "2025-11-10"
PERIOD = ("2025-09-30", "2025-10-31")


def golden_frames(spark) -> dict:
    rows = {"utility_type": UTILITY, "tariff_band": TARIFF, "account": ACCOUNT,
            "meter": METER, "bill": BILL, "payment": PAYMENT, "meter_reading": READING}
    return {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}


def golden_tables(spark):
    return frame_tables(spark, golden_frames(spark))


def write_golden(spark, folder: str) -> str:
    """Write the golden tables as a warehouse folder and return it."""
    for name, df in golden_frames(spark).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
