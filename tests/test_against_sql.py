"""Each job against its reference SQL, over the sf0.01 tables and the odd tables."""

import pytest

from meterwise.plans import (allocation, audit, billing, closing, collections, demand, directory,
                             edit_history, edits, identity, ingest, loading, meter_history,
                             ownership, readings, rebilling, receivables, reconciliation,
                             reminders, reports, revenue, settlement, statements, usage)
from tests.oracle import compare, duck

# (job, reference SQL, whether row order is part of the result)
CASES = {
    "customer_list": (directory.customer_list_job, directory.CUSTOMER_LIST_SQL, False),
    "customer_directory": (directory.customer_directory_job, directory.CUSTOMER_DIRECTORY_SQL, False),
    "meter_directory": (directory.meter_directory_job, directory.METER_DIRECTORY_SQL, False),
    "tariff_list": (directory.tariff_list_job, directory.TARIFF_LIST_SQL, False),
    "customers_without_meters": (directory.customers_without_meters_job,
                                 directory.CUSTOMERS_WITHOUT_METERS_SQL, False),
    "meter_inventory": (directory.meter_inventory_job, directory.METER_INVENTORY_SQL, False),
    "defaulters": (receivables.defaulters_job, receivables.DEFAULTERS_SQL, True),
    "defaulters_in_range": (receivables.defaulters_in_range_job,
                            receivables.DEFAULTERS_IN_RANGE_SQL, True),
    "defaulters_total": (receivables.defaulters_total_job, receivables.DEFAULTERS_TOTAL_SQL, True),
    "customer_summary": (receivables.customer_summary_job, receivables.CUSTOMER_SUMMARY_SQL, False),
    "receivables_ageing": (receivables.receivables_ageing_job,
                           receivables.RECEIVABLES_AGEING_SQL, True),
    "report_defaulters": (reports.report_defaulters_job, reports.REPORT_DEFAULTERS_SQL, True),
    "report_revenue": (reports.report_revenue_job, reports.REPORT_REVENUE_SQL, True),
    "report_usage": (reports.report_usage_job, usage.USAGE_IN_RANGE_SQL, True),
    "revenue_monthly": (revenue.revenue_monthly_job, revenue.REVENUE_MONTHLY_SQL, True),
    "revenue_monthly_table": (revenue.revenue_monthly_table_job,
                              revenue.REVENUE_MONTHLY_TABLE_SQL, True),
    "revenue_series": (revenue.revenue_series_job, revenue.REVENUE_SERIES_SQL, True),
    "revenue_daily": (revenue.revenue_daily_job, revenue.REVENUE_DAILY_SQL, True),
    "revenue_total": (revenue.revenue_total_job, revenue.REVENUE_TOTAL_SQL, True),
    "revenue_monthly_history": (revenue.revenue_monthly_history_job,
                                revenue.REVENUE_MONTHLY_HISTORY_SQL, True),
    "revenue_by_method": (collections.revenue_by_method_job, collections.REVENUE_BY_METHOD_SQL, False),
    "cashier_collections": (collections.cashier_collections_job,
                            collections.CASHIER_COLLECTIONS_SQL, False),
    "unmatched_payments": (collections.unmatched_payments_job,
                           collections.UNMATCHED_PAYMENTS_SQL, False),
    "bill_payment_totals": (collections.bill_payment_totals_job,
                            collections.BILL_PAYMENT_TOTALS_SQL, False),
    "orphan_bills": (audit.orphan_bills_job, audit.ORPHAN_BILLS_SQL, False),
    "orphan_meters": (audit.orphan_meters_job, audit.ORPHAN_METERS_SQL, False),
    "bill_status_audit": (audit.bill_status_audit_job, audit.BILL_STATUS_AUDIT_SQL, False),
    "bill_owner_mismatch": (audit.bill_owner_mismatch_job, audit.BILL_OWNER_MISMATCH_SQL, False),
    "usage_recent": (usage.usage_recent_job, usage.USAGE_RECENT_SQL, True),
    "usage_in_range": (usage.usage_in_range_job, usage.USAGE_IN_RANGE_SQL, True),
    "top_consumers": (usage.top_consumers_job, usage.TOP_CONSUMERS_SQL, True),
    "usage_text_parse": (usage.usage_text_parse_job, usage.USAGE_TEXT_PARSE_SQL, False),
    "consumption_monthly": (usage.consumption_monthly_job, usage.CONSUMPTION_MONTHLY_SQL, False),
    "consumption_by_utility_monthly": (usage.consumption_by_utility_monthly_job,
                                       usage.CONSUMPTION_BY_UTILITY_MONTHLY_SQL, False),
    "meter_reads_as_of": (readings.meter_reads_as_of_job, readings.METER_READS_AS_OF_SQL, False),
    "reading_deltas": (readings.reading_deltas_job, readings.READING_DELTAS_SQL, False),
    "reading_regressions": (readings.reading_regressions_job,
                            readings.READING_REGRESSIONS_SQL, False),
    "meter_period_usage": (readings.meter_period_usage_job, readings.METER_PERIOD_USAGE_SQL, False),
    "late_readings": (readings.late_readings_job, readings.LATE_READINGS_SQL, False),
    "load_billing_tables": (loading.load_billing_tables_job, loading.LOAD_BILLING_TABLES_SQL, False),
    "export_report_json": (loading.export_report_json_job, receivables.DEFAULTERS_SQL, False),
    "register_customers": (ingest.register_customers_job, ingest.REGISTER_CUSTOMERS_SQL, False),
    "register_meters": (ingest.register_meters_job, ingest.REGISTER_METERS_SQL, False),
    "record_payments": (ingest.record_payments_job, ingest.RECORD_PAYMENTS_SQL, False),
    "submit_readings": (ingest.submit_readings_job, ingest.SUBMIT_READINGS_SQL, False),
    "settle_bills": (settlement.settle_bills_job, settlement.SETTLE_BILLS_SQL, False),
    "post_payments": (settlement.post_payments_job, settlement.POST_PAYMENTS_SQL, False),
    "payment_allocation": (allocation.payment_allocation_job, allocation.PAYMENT_ALLOCATION_SQL,
                           False),
    "meter_status_history": (meter_history.meter_status_history_job,
                             meter_history.METER_STATUS_HISTORY_SQL, False),
    "update_customers": (edits.update_customers_job, edits.UPDATE_CUSTOMERS_SQL, False),
    "update_meters": (edits.update_meters_job, edits.UPDATE_METERS_SQL, False),
    "generate_bills": (billing.generate_bills_job, billing.GENERATE_BILLS_SQL, False),
    "period_close": (closing.period_close_job, closing.PERIOD_CLOSE_SQL, True),
    "edit_audit": (edit_history.edit_audit_job, edit_history.EDIT_AUDIT_SQL, False),
    "billed_vs_metered": (reconciliation.billed_vs_metered_job,
                          reconciliation.BILLED_VS_METERED_SQL, False),
    "account_statement": (statements.account_statement_job, statements.ACCOUNT_STATEMENT_SQL, True),
    "duplicate_customers": (identity.duplicate_customers_job, identity.DUPLICATE_CUSTOMERS_SQL, False),
    "merge_customers": (identity.merge_customers_job, identity.MERGE_CUSTOMERS_SQL, False),
    "collection_rate": (collections.collection_rate_job, collections.COLLECTION_RATE_SQL, False),
    "reconcile_balances": (collections.reconcile_balances_job, collections.RECONCILE_BALANCES_SQL, False),
    "outstanding_bills": (receivables.outstanding_bills_job, receivables.OUTSTANDING_BILLS_SQL, False),
    "daily_demand": (demand.daily_demand_job, demand.DAILY_DEMAND_SQL, False),
    "usage_by_owner": (ownership.usage_by_owner_job, ownership.USAGE_BY_OWNER_SQL, False),
    "rebill_late_readings": (rebilling.rebill_late_readings_job,
                             rebilling.REBILL_LATE_READINGS_SQL, False),
    "overdue_reminders": (reminders.overdue_reminders_job, reminders.OVERDUE_REMINDERS_SQL, False),
    "billing_run": (billing.billing_run_job, billing.BILLING_RUN_SQL, False),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, con, name):
    job, sql, ordered = CASES[name]
    got, want = compare(job(spark, folder), con, sql, ordered)
    assert got == want
