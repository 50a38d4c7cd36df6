"""Declared schemas of the stored billing tables, intake batches and edit logs.

Times are local wall-clock ``timestamp_ntz`` so that the session time zone can
never shift a billing date.  Money is ``decimal(10,2)``; quantities are
``decimal(12,2)``.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

UTILITY_TYPE = "utility_id string, utility_name string, unit string"
TARIFF_BAND = ("tariff_id string, utility_id string, tariff_name string, rate decimal(10,2), "
               "min_units decimal(12,2), max_units decimal(12,2)")
ACCOUNT = ("customer_id string, customer_name string, customer_type string, email string, "
           "phone string, service_address string, billing_address string, "
           "registration_date timestamp_ntz")
METER = ("meter_id string, customer_id string, utility_id string, status string, "
         "location string, install_date timestamp_ntz")
BILL = ("bill_id string, customer_id string, meter_id string, bill_date timestamp_ntz, "
        "consumption decimal(12,2), amount_due decimal(10,2), status string")
PAYMENT = ("payment_id string, bill_id string, payment_date timestamp_ntz, "
           "payment_amount decimal(10,2), payment_method string, user_id string")
METER_READING = ("meter_id string, reading_date timestamp_ntz, reading_value decimal(12,2), "
                 "received_at timestamp_ntz")
ACCOUNT_REQUEST = ("request_id bigint, customer_name string, customer_type string, "
                   "email string, phone string, service_address string, "
                   "billing_address string, received_at timestamp_ntz")
METER_REQUEST = ("request_id bigint, customer_id string, meter_id string, utility_type string, "
                 "status string, location string, received_at timestamp_ntz")
PAYMENT_REQUEST = ("request_id bigint, bill_id string, payment_amount string, "
                   "payment_method string, received_at timestamp_ntz")
ACCOUNT_CHANGE = ("change_id bigint, customer_id string, change_seq bigint, "
                  "customer_name string, customer_type string, email string, phone string, "
                  "service_address string, billing_address string, changed_at timestamp_ntz")
METER_CHANGE = ("change_id bigint, meter_id string, change_seq bigint, customer_id string, "
                "utility_id string, status string, location string, changed_at timestamp_ntz")
BILL_CHARGE = "bill_id string, billed_amount decimal(12,2)"
CHANGE_AUTHOR = "record_id string, change_seq bigint, source string, user_id string"

#: table name -> declared schema (DDL)
SCHEMAS: dict[str, str] = {
    "utility_type": UTILITY_TYPE,
    "tariff_band": TARIFF_BAND,
    "account": ACCOUNT,
    "meter": METER,
    "bill": BILL,
    "payment": PAYMENT,
    "meter_reading": METER_READING,
    "account_request": ACCOUNT_REQUEST,
    "meter_request": METER_REQUEST,
    "payment_request": PAYMENT_REQUEST,
    "account_change": ACCOUNT_CHANGE,
    "meter_change": METER_CHANGE,
    "bill_charge": BILL_CHARGE,
    "change_author": CHANGE_AUTHOR,
}

#: key columns of the stored tables
KEYS: dict[str, tuple[str, ...]] = {
    "utility_type": ("utility_id",),
    "tariff_band": ("tariff_id",),
    "account": ("customer_id",),
    "meter": ("meter_id",),
    "bill": ("bill_id",),
    "payment": ("payment_id",),
    "meter_reading": ("meter_id", "reading_date"),
}

#: the six stored tables every report reads
STORED_TABLES = ("utility_type", "tariff_band", "account", "meter", "bill", "payment")


def struct_type(name: str) -> StructType:
    """The declared schema of ``name`` as a ``StructType``."""
    return StructType.fromDDL(SCHEMAS[name])


def columns(name: str) -> list[str]:
    """Column names of ``name`` in declared order (no session needed)."""
    names, depth, start = [], 0, 0
    ddl = SCHEMAS[name] + ","
    for i, ch in enumerate(ddl):
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].split()[0])
            start = i + 1
    return names
