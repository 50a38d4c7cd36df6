"""Laws that tie reports together, and independence from partitioning."""

from pyspark.sql import functions as F

from meterwise.functions.columns import in_closed_range
from meterwise.plans import collections, readings, receivables, revenue, usage
from meterwise.plans.params import AS_OF, RANGE_END, RANGE_START
from meterwise.sources.tables import Tables


def test_total_minus_daily_equals_unmatched_in_range(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    total = revenue.revenue_total(t, RANGE_START, RANGE_END).first()["total"]
    daily = revenue.revenue_daily(t, RANGE_START, RANGE_END).agg(F.sum("total")).first()[0]
    unmatched = (collections.unmatched_payments(t)
                 .where(in_closed_range("payment_date", RANGE_START, RANGE_END))
                 .agg(F.sum("payment_amount")).first()[0])
    assert total - daily == unmatched


def test_monthly_history_agrees_with_recent_months(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    recent = {r["month"]: tuple(r) for r in revenue.revenue_monthly(t, AS_OF, 6).collect()}
    history = {r["month"]: tuple(r)[1:] for r in revenue.revenue_monthly_history(t).collect()}
    assert recent and all(history[m] == row for m, row in recent.items())


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    jobs = [lambda t: receivables.defaulters(t),
            lambda t: usage.usage_recent(t, AS_OF, 30),
            lambda t: revenue.revenue_monthly(t, AS_OF, 6),
            lambda t: readings.reading_deltas(t)]
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            t = Tables(spark, root)
            results.append([sorted(job(t).collect()) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]
