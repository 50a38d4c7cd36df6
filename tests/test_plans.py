"""Physical plans: built-in expressions only, no pair explosion, filters at the scan."""

import re
import uuid

import pytest

from meterwise.plans import (anomalies, audit, collections, demand, directory, forecast, loading,
                             readings, receivables, revenue, usage)
from meterwise.sources.store import new_folder
from meterwise.sources.tables import Tables

READ_JOBS = [directory.meter_directory_job, receivables.defaulters_in_range_job,
             receivables.customer_summary_job, revenue.revenue_monthly_job,
             revenue.revenue_daily_job, revenue.revenue_monthly_table_job,
             collections.unmatched_payments_job, audit.orphan_bills_job,
             usage.usage_recent_job, usage.top_consumers_job, usage.consumption_monthly_job,
             readings.reading_deltas_job, readings.meter_period_usage_job]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_or_cartesian(spark, data_dir, job):
    text = plan(job(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_date_filters_reach_the_scan(spark, data_dir):
    text = plan(revenue.revenue_daily_job(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(payment_date), GreaterThanOrEqual(payment_date" in text
    text = plan(receivables.defaulters_in_range_job(spark, f"{data_dir}/sf0.001"))
    assert "GreaterThanOrEqual(bill_date" in text


def test_scans_read_only_needed_columns(spark, data_dir):
    text = plan(revenue.revenue_total_job(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<payment_date:timestamp_ntz,payment_amount:decimal(10,2)>" in text


def test_latest_readings_filter_at_the_scan_and_shuffle_once_per_meter(spark, data_dir):
    for job in (readings.meter_reads_as_of_job, readings.meter_period_usage_job):
        text = plan(job(spark, f"{data_dir}/sf0.001"))
        assert "LessThanOrEqual(reading_date" in text
        # The only shuffle carries partial maxima by meter, never readings by time.
        assert text.count("Exchange") == 1 and "hashpartitioning(meter_id" in text
        assert "partial_max" in text[text.index("Exchange"):]


def test_forecast_reads_only_the_months_it_uses(spark, data_dir):
    df = forecast.consumption_forecast_job(spark, f"{data_dir}/sf0.001")
    # The physical plan text truncates long filter lists; the logical plan does not.
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"reading_date#\d+ >= 2025-07-01", text)
    assert re.search(r"reading_date#\d+ < 2025-11-01", text)


def test_usage_ranking_has_no_rank_window(spark, data_dir):
    text = plan(usage.usage_recent_job(spark, f"{data_dir}/sf0.001"))
    assert "rank(" not in text


def test_published_tables_give_the_same_reports_and_prune_months(spark, data_dir):
    from meterwise.plans.loading import load_billing_tables
    from meterwise.plans.params import AS_OF, RANGE_END, RANGE_START
    from meterwise.sources.store import new_folder
    from meterwise.sources.tables import Tables

    source = f"{data_dir}/sf0.01"
    target = new_folder(spark, "published")
    load_billing_tables(spark, source, target)
    raw, pub = Tables(spark, source), Tables(spark, target, published=True)
    reports = [lambda t: revenue.revenue_daily(t, RANGE_START, RANGE_END),
               lambda t: revenue.revenue_monthly(t, AS_OF, 6),
               lambda t: receivables.defaulters_in_range(t, RANGE_START, RANGE_END),
               lambda t: usage.usage_in_range(t, RANGE_START, RANGE_END),
               lambda t: usage.usage_recent(t, AS_OF, 30)]
    for report in reports:
        assert report(pub).collect() == report(raw).collect()
    text = plan(revenue.revenue_daily(pub, RANGE_START, RANGE_END))
    assert "PartitionFilters: [isnotnull(payment_month" in text
    text = plan(receivables.defaulters_in_range(pub, RANGE_START, RANGE_END))
    assert "PartitionFilters: [isnotnull(bill_month" in text


def test_bucketed_bills_and_payments_join_without_a_shuffle(spark, data_dir):
    stored = Tables(spark, f"{data_dir}/sf0.001")
    name = f"by_bill_{uuid.uuid4().hex}"
    published = loading.publish_by_bill(stored, new_folder(spark, name), name, 4)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        history = revenue.revenue_monthly_history(published)
        text = plan(history)
        rows = history.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    join = text.index("SortMergeJoin [bill_id")
    below = [line for line in text[join:].splitlines() if "bill_id" in line and "Exchange" in line]
    assert below == []
    assert rows == revenue.revenue_monthly_history(stored).collect()


@pytest.mark.parametrize("job", [readings.reading_deltas_job, readings.reading_regressions_job,
                                 anomalies.reading_anomalies_job], ids=lambda j: j.__name__)
def test_readings_are_dealt_into_parts_that_do_not_grow_with_the_feed(spark, data_dir, job):
    assert "REPARTITION_BY_NUM" in plan(job(spark, f"{data_dir}/sf0.001"))


def test_readings_are_scanned_and_dealt_once_for_their_regressions(spark, data_dir):
    df = readings.reading_regressions_job(spark, f"{data_dir}/sf0.001")
    df.collect()
    final = plan(df).split("== Initial Plan ==")[0]
    assert final.count("REPARTITION_BY_NUM") - final.count("ReusedExchange") == 1, final


def test_days_of_each_meter_are_added_up_before_they_are_shuffled(spark, data_dir):
    text = plan(demand.daily_demand_job(spark, f"{data_dir}/sf0.001"))
    assert "hashpartitioning(utility" in text and not re.search(r"hashpartitioning\([^)]*day#\d+[^)]*meter_id|"
                                                                r"hashpartitioning\(meter_id#\d+, day", text)
