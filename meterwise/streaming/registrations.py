"""Register customers continuously from sign-up posts.

Among copies of one request_id the earliest-received copy alone decides;
copies disagreeing at that time are rejected, and later copies are dropped,
whether the request was accepted or rejected and however the copies are
spread over micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterwise.plans.ingest import ACCOUNT_FIELDS, register_customers_batch
from meterwise.sources.store import Warehouse
from meterwise.streaming.requests import start_intake


def start_registration_stream(wh: Warehouse, posts: DataFrame, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    return start_intake(wh, "account", "CUST-", posts, ACCOUNT_FIELDS, register_customers_batch,
                        checkpoint, available_now)
