"""Reports on the hand-built golden set, with hand-computed expected rows."""

from decimal import Decimal as D

import pytest

from meterwise.plans import billing, directory, receivables, reports, revenue, usage
from meterwise.sources.store import Warehouse, new_folder
from tests.golden import AS_OF, END, PERIOD, START, golden_tables, write_golden


@pytest.fixture(scope="module")
def t(spark):
    return golden_tables(spark)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_customer_directory(t):
    got = sorted(rows(directory.customer_directory(t), "customer_id", "email"))
    assert got == [("C1", "alder@example.com"), ("C2", "N/A"), ("C3", "N/A"),
                   ("C4", "dune@example.com"), ("C5", "elm@example.com")]


def test_meter_directory_drops_unknown_owner(t):
    got = sorted(rows(directory.meter_directory(t), "meter_id", "utility_name"))
    assert got == [("M1", "Electricity"), ("M2", "Water"), ("M3", "Electricity"),
                   ("M4", "Gas"), ("M5", "Heat"), ("M6", "Electricity")]


def test_defaulters(t):
    got = rows(receivables.defaulters(t), "customer_id", "unpaid_bills", "total_due")
    assert got == [("C1", 2, D("1250.50")), ("C2", 2, D("320.00")), ("C4", 1, D("40.00")),
                   ("C3", 1, None)]


def test_defaulters_in_range_excludes_later_on_end_day(t):
    got = rows(receivables.defaulters_in_range(t, START, END),
               "customer_id", "unpaid_bills", "total_due")
    assert got == [("C1", 2, D("1250.50")), ("C2", 2, D("320.00"))]
    assert receivables.defaulters_total(t, START, END).first()["total"] == D("1570.50")


def test_defaulters_total_empty_range_is_zero(t):
    assert receivables.defaulters_total(t, "2030-01-01", "2030-02-01").first()["total"] == 0


def test_defaulters_in_range_over_all_dates_equals_defaulters(t):
    assert (receivables.defaulters_in_range(t, "1900-01-01", "2100-01-01").collect()
            == receivables.defaulters(t).collect())


def test_usage_recent_ranks_ties_with_gaps(t):
    got = rows(usage.usage_recent(t, AS_OF, 30), "rank", "customer_id", "utility", "consumption")
    assert got == [(1, "C1", "Electricity", "1,234,567 kWh"), (2, "C1", "Water", "500 m3"),
                   (2, "C2", "Electricity", "500 kWh"), (4, "C4", "Heat", "3 GJ"),
                   (5, "C3", "Gas", "0 m3")]


def test_usage_in_range(t):
    got = rows(usage.usage_in_range(t, START, END), "rank", "customer_id", "utility")
    assert got == [(1, "C1", "Electricity"), (2, "C1", "Water"), (2, "C2", "Electricity")]


def test_top_consumers(t):
    got = rows(usage.top_consumers(t, AS_OF, 5), "rank", "label", "value", "unit")
    assert got == [(1, "Alder Mills (Electricity)", 1234567, "kWh"),
                   (2, "Alder Mills (Water)", 500, "m3"), (2, "Birch Cafe (Electricity)", 500, "kWh"),
                   (4, "Dune School (Heat)", 3, "GJ"), (5, "Cedar House (Gas)", 0, "m3")]


def test_top_consumers_cuts_through_a_tie(t):
    got = rows(usage.top_consumers(t, AS_OF, 2), "rank", "label")
    assert got == [(1, "Alder Mills (Electricity)"), (2, "Alder Mills (Water)")]


def test_top_consumers_is_a_prefix_of_the_ranking(t):
    ranking = rows(usage.usage_recent(t, AS_OF, 30), "rank", "customer_name", "utility")
    top = rows(usage.top_consumers(t, AS_OF, 3), "rank", "label")
    assert [(r, f"{n} ({u})") for r, n, u in ranking[:3]] == top


def test_usage_text_parse_round_trip(t):
    got = sorted(rows(usage.usage_text_parse(t, AS_OF, 30), "customer_id", "utility", "value", "unit"))
    assert ("C1", "Electricity", 1234567, "kWh") in got and len(got) == 5


def test_revenue_monthly(t):
    got = rows(revenue.revenue_monthly(t, AS_OF, 6), "month", "electricity", "water", "gas",
               "total_revenue")
    assert got == [("May 2025", 0, D("100.00"), 0, D("100.00")),
                   ("August 2025", 0, 0, 0, 0),
                   ("November 2025", D("1250.50"), 0, D("35.00"), D("1285.50")),
                   ("December 2025", 0, D("11.00"), 0, D("11.00"))]


def test_revenue_monthly_table_sums_before_rounding(t):
    got = rows(revenue.revenue_monthly_table(t, AS_OF, 6), "month", "electricity", "water", "gas",
               "total_revenue")
    assert got == [("May 2025", "0", "100", "0", "100"), ("August 2025", "0", "0", "0", "0"),
                   ("November 2025", "1,251", "0", "35", "1,286"),
                   ("December 2025", "0", "11", "0", "11"),
                   ("Total", "1,251", "111", "35", "1,397")]


def test_revenue_series_has_four_rows_per_month(t):
    got = revenue.revenue_series(t, AS_OF, 6).collect()
    assert len(got) == 16
    water_may = [r for r in got if r["series"] == "Water" and r["month"] == "May 2025"][0]
    assert water_may["label"] == "Water (Rs.): Rs. 100"


def test_revenue_daily_and_total_differ_by_unmatched(t):
    got = rows(revenue.revenue_daily(t, START, END), "date", "utility", "payments_received", "total")
    assert got == [("2025-11-01", "Electricity", 2, D("1250.50")), ("2025-11-10", "Gas", 1, D("30.00"))]
    assert revenue.revenue_total(t, START, END).first()["total"] == D("1287.50")
    assert revenue.revenue_total(t, "2030-01-01", "2030-01-02").first()["total"] is None


def test_report_revenue_footer(t):
    got = rows(reports.report(t, "revenue", START, END), "date", "utility", "total")
    assert got[-1] == ("Total Revenue:", None, "1,287.50")
    assert got[0] == ("2025-11-01", "Electricity", "1,250.50")


def test_report_defaulters_footer_and_null_due(t):
    got = rows(reports.report(t, "defaulters", START, END), "customer_id", "total_due")
    assert got == [("C1", "1,250.50"), ("C2", "320.00"), ("Total Amount Due:", "1,570.50")]


def test_report_empty_range_has_no_footer(t):
    for kind in ("revenue", "defaulters", "usage"):
        assert reports.report(t, kind, "2030-01-01", "2030-01-31").count() == 0


@pytest.mark.parametrize("kind,start,end", [("bogus", START, END), ("revenue", START, None),
                                            ("usage", "2025-13-40", END), ("defaulters", "", END)])
def test_report_refuses_bad_input(t, kind, start, end):
    with pytest.raises(ValueError):
        reports.report(t, kind, start, end)


def test_generate_bills_prices_bands(spark):
    wh = Warehouse(spark, write_golden(spark, new_folder(spark, "golden")))
    bills = rows(billing.generate_bills(wh, *PERIOD, batch_id="g1").orderBy("meter_id"),
                 "meter_id", "consumption", "amount_due", "status")
    assert bills == [("M1", D("150.00"), D("1830.00"), "Unpaid"),
                     ("M2", D("25.00"), D("85.00"), "Unpaid")]
    reasons = {r["meter_id"]: r["reason"] for r in wh.rejected("bill").collect()}
    assert reasons["M3"] == "negative consumption"
    assert reasons["M4"] == "missing reading"
    assert reasons["M5"] == "no tariff for utility"
    again = billing.generate_bills(wh, *PERIOD, batch_id="g2")
    assert again.count() == 0


def test_billing_run_stores_readings_then_bills_and_a_rerun_adds_nothing(spark):
    folder = write_golden(spark, new_folder(spark, "golden-run"))
    feed = Warehouse(spark, folder).read("meter_reading")
    wh = Warehouse(spark, folder, fresh=("meter_reading",))
    stored_bills = wh.read("bill").count()
    after = billing.billing_run(wh, feed, *PERIOD, "run1")
    assert after.count() == stored_bills + 2
    assert wh.read("meter_reading").count() == 10
    again = billing.billing_run(wh, feed, *PERIOD, "run2")
    assert again.count() == stored_bills + 2
    assert wh.read("meter_reading").count() == 10


def test_report_revenue_with_only_unmatched_payments_is_empty(t):
    # P8 (2025-11-04) pays a bill whose meter is unknown: a total but no detail rows.
    assert revenue.revenue_total(t, "2025-11-04", "2025-11-04").first()["total"] == D("7.00")
    assert reports.report(t, "revenue", "2025-11-04", "2025-11-04").count() == 0
