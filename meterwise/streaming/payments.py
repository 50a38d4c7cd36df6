"""Post payment form submissions continuously and keep bill balances settled.

Requests are decided as the batch job does, except that the earliest copy of a
request_id decides; payments stored by other jobs are rejected with a reason.
No micro-batch touches the bill table: current balances are the stored bills,
as batch jobs have left them, less what the stream has accepted for each bill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterwise.plans.ingest import PAYMENT_FIELDS, record_payments_batch
from meterwise.plans.settlement import SETTLED_COLUMNS, settle_bills
from meterwise.sources.store import EPOCH, Warehouse
from meterwise.streaming.requests import start_intake


def current_bills(wh: Warehouse) -> DataFrame:
    """Stored bills settled with every payment that the stream has accepted."""
    streamed = wh.appended("payment", prefix=EPOCH)
    if streamed is None:
        return wh.read("bill").withColumn("overpaid", F.lit(0).cast("decimal(20,2)"))
    return settle_bills(wh.read("bill"), streamed).select(*SETTLED_COLUMNS)


def start_payment_stream(wh: Warehouse, posts: DataFrame, checkpoint: str, user_id: str,
                         available_now: bool = True) -> StreamingQuery:
    def accept(stored: DataFrame, requests: DataFrame, resolve) -> tuple[DataFrame, DataFrame]:
        return record_payments_batch(stored, requests, user_id, resolve)

    return start_intake(wh, "payment", "PAY-", posts, PAYMENT_FIELDS, accept, checkpoint, available_now)
