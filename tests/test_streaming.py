"""Streaming jobs: a stop and restart between arrivals changes nothing."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from meterwise.plans.ingest import submit_readings_batch
from meterwise.sources.schemas import SCHEMAS
from meterwise.sources.store import Warehouse, new_folder
from meterwise.sources.tables import frame_tables
from meterwise.plans.revenue import revenue_daily
from meterwise.plans.settlement import post_payments
from meterwise.streaming.payments import current_bills, start_payment_stream
from meterwise.streaming.readings import judged_readings, start_reading_stream
from meterwise.streaming.revenue import latest_revenue, start_revenue_stream
from tests.golden import golden_frames

T = dt.datetime.fromisoformat


def run_in_two_parts(spark, table, parts, start):
    landing = new_folder(spark, "landing")
    checkpoint = new_folder(spark, "checkpoint")
    for group in (parts[: len(parts) // 2], parts[len(parts) // 2:]):
        for rows in group:
            spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append") \
                .parquet(landing)
        feed = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1) \
            .parquet(landing)
        start(feed, checkpoint).awaitTermination()


def test_reading_stream_keeps_earliest_and_rejects_conflicts(spark):
    d = T("2025-01-01 00:00:00")
    arrivals = [
        [("M1", d, D("5"), T("2025-01-01 01:00:00")), ("M2", d, D("1"), T("2025-01-01 01:00:00")),
         ("M2", d, D("2"), T("2025-01-01 01:00:00"))],
        [("M1", d, D("5"), T("2025-01-02 00:00:00")), ("M3", d, None, T("2025-01-02 00:00:00"))],
        [("M1", d, D("9"), T("2025-01-03 00:00:00")), ("M2", d, D("1"), T("2025-01-03 00:00:00")),
         ("M4", d - dt.timedelta(days=60), D("3"), T("2025-01-03 00:00:00"))],
        [("M3", d, D("4"), T("2025-01-04 00:00:00"))],
    ]
    wh = Warehouse(spark, new_folder(spark, "empty"))
    run_in_two_parts(spark, "meter_reading", arrivals,
                     lambda feed, ckpt: start_reading_stream(wh, feed, ckpt))
    got = sorted((r["meter_id"], r["reading_value"], r["received_at"])
                 for r in wh.read("meter_reading").collect())
    assert got == [("M1", D("5.00"), T("2025-01-01 01:00:00")),
                   ("M3", D("4.00"), T("2025-01-04 00:00:00")),
                   ("M4", D("3.00"), T("2025-01-03 00:00:00"))]
    reasons = sorted(r["reason"] for r in wh.rejected("meter_reading").collect())
    assert reasons == ["conflicting values", "conflicting values", "key rejected earlier",
                       "missing reading_value", "reading exists"]
    # Agrees with the batch rule when the arrivals carry no conflicts.
    batch = spark.createDataFrame([r for part in arrivals for r in part if r[0] in ("M1", "M4")],
                                  SCHEMAS["meter_reading"])
    first = submit_readings_batch(spark.createDataFrame([], SCHEMAS["meter_reading"]),
                                  batch.where(F.col("reading_value") != 9))[0]
    assert sorted((r["meter_id"], r["reading_value"]) for r in first.collect()) == [
        ("M1", D("5.00")), ("M4", D("3.00"))]


def test_streamed_payments_are_subtracted_once_and_stored_ones_get_a_reason(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/sf0.001")
    bill = wh.read("bill").where("amount_due > 100").orderBy("bill_id").first()

    def post(i, amount):  # made-up payment posts
        return (-i, bill["bill_id"], amount, "Cash", T("2025-11-01 00:00:00"))
    post_payments(wh, spark.createDataFrame([post(1, "40.00")], SCHEMAS["payment_request"]), "U-1", "desk")
    run_in_two_parts(spark, "payment_request", [[post(2, "10.00"), post(1, "40.00")], [post(2, "10.00")]],
                     lambda feed, ckpt: start_payment_stream(wh, feed, ckpt, "U-1"))
    now = current_bills(wh).where(f"bill_id = '{bill['bill_id']}'").first()
    assert now["amount_due"] == bill["amount_due"] - 50
    assert [(r["request_id"], r["reason"]) for r in wh.rejected("payment").collect()] == [(-1, "payment exists")]


def test_copies_spread_over_micro_batches_are_decided_as_in_one(spark):
    """Made-up posts: request 1 is disputed at its earliest time, 2 only later, 3 is sent again unchanged."""
    early, late = T("2025-03-01 08:00:00"), T("2025-03-02 08:00:00")

    def post(i, amount, at):
        return (i, "B1", amount, "Cash", at)
    posts = [post(1, "5", early), post(2, "7", early), post(3, "9", early), post(1, "6", early),
             post(2, "8", late), post(3, "9", late), post(4, "x", late), post(4, "x", late)]
    results = []
    for parts in ([posts], [posts[:3], posts[3:]]):
        wh = Warehouse(spark, new_folder(spark, "empty"))
        run_in_two_parts(spark, "payment_request", [*parts, [post(3, "9", late)]],
                         lambda feed, ckpt: start_payment_stream(wh, feed, ckpt, "U-1"))
        stored = sorted((r["payment_amount"], r["payment_date"]) for r in wh.read("payment").collect())
        results.append((stored, sorted(tuple(r)[:2] for r in wh.rejected("payment").collect())))
    assert results[0] == ([(D("7.00"), early), (D("9.00"), early)],
                          [(1, "conflicting copies"), (4, "amount is not a number")])
    assert results[1] == results[0]


def test_a_reading_disputed_in_a_later_micro_batch_is_withdrawn(spark):
    d, at = T("2025-01-01 00:00:00"), T("2025-01-01 01:00:00")
    wh = Warehouse(spark, new_folder(spark, "empty"))
    run_in_two_parts(spark, "meter_reading",
                     [[("M1", d, D("5"), at), ("M2", d, D("1"), at)], [("M1", d, D("6"), at)],
                      [("M1", d, D("5"), at + dt.timedelta(days=1))]],
                     lambda feed, ckpt: start_reading_stream(wh, feed, ckpt))
    assert [r["meter_id"] for r in wh.read("meter_reading").collect()] == ["M2"]


def test_revenue_stream_matches_batch_over_all_days(spark):
    frames = golden_frames(spark)
    t = frame_tables(spark, frames)
    payments = [tuple(r) for r in frames["payment"].collect()]
    parts = [payments[i::3] for i in range(3)]
    output = new_folder(spark, "revenue")
    run_in_two_parts(spark, "payment", parts,
                     lambda feed, ckpt: start_revenue_stream(t, feed, output, ckpt))
    got = [tuple(r) for r in latest_revenue(spark, output).collect()]
    want = [tuple(r) for r in revenue_daily(t, "1900-01-01", "2100-01-01").collect()]
    assert got == want


def test_a_micro_batch_of_readings_is_judged_in_one_shuffle(spark):
    rows = spark.createDataFrame([("M1", T("2025-01-01 00:00:00"), D("5"), T("2025-01-01 01:00:00"))],
                                 SCHEMAS["meter_reading"])
    judged = judged_readings(rows.withColumn("kind", F.lit("streamed")), rows, 4)
    assert judged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_the_state_of_requests_holds_posts_only(spark):
    """The stored payment and the post are made up."""
    wh = Warehouse(spark, new_folder(spark, "empty"))
    wh.append("payment", spark.createDataFrame([("PAY-1", "B1", T("2025-01-01 00:00:00"), D("5"), "Cash", "U-1")],
                                               SCHEMAS["payment"]), "desk")
    checkpoints = []

    def start(feed, checkpoint):
        checkpoints.append(checkpoint)
        return start_payment_stream(wh, feed, checkpoint, "U-1")
    post = (1, "B1", "7", "Cash", T("2025-01-02 00:00:00"))
    run_in_two_parts(spark, "payment_request", [[post], [post]], start)
    assert spark.read.format("statestore").load(checkpoints[-1]).count() == 1
