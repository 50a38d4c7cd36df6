"""Web-form posts as intake batches.

Each post is one JSON object of form strings with hyphenated keys, plus the
``request_id`` and ``received_at`` stamped on arrival.  Posts are read with a
declared schema (no inference) and renamed to the intake batch columns that
the jobs in ``meterwise.plans.ingest`` take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterwise.sources.schemas import columns

# Field names as posted by each web form, mapped to the intake column they fill.
# The meter form's 'utility-type' field carries the utility ID.
CUSTOMER_FORM = {"customer-name": "customer_name", "customer-type": "customer_type",
                 "email": "email", "phone": "phone", "service-address": "service_address",
                 "billing-address": "billing_address"}
METER_FORM = {"customer-id": "customer_id", "meter-id": "meter_id",
              "utility-type": "utility_type", "status": "status", "location": "location"}
PAYMENT_FORM = {"bill-id": "bill_id", "payment-amount": "payment_amount",
                "payment-method": "payment_method"}

#: intake table -> form fields
FORMS = {"account_request": CUSTOMER_FORM, "meter_request": METER_FORM,
         "payment_request": PAYMENT_FORM}


def read_form_posts(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read JSON Lines form posts at ``path`` as the intake batch ``table``.

    Missing fields read as NULL; values stay text exactly as posted (no trim).
    """
    fields = FORMS[table]
    ddl = ", ".join(["request_id bigint", "received_at timestamp_ntz"] +
                    [f"`{name}` string" for name in fields])
    posts = (spark.read.schema(ddl).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
             .json(path))
    return posts.withColumnsRenamed(fields).select(*columns(table))
