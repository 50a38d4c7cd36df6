"""Demand, owners and late corrections worked out by hand on a few made-up readings."""

import datetime as dt
from decimal import Decimal as D

from meterwise.plans.demand import daily_demand
from meterwise.plans.ownership import usage_by_owner
from meterwise.plans.rebilling import rebill_late_readings
from meterwise.sources.schemas import SCHEMAS, struct_type
from meterwise.sources.tables import frame_tables

T = dt.datetime.fromisoformat


def tables(spark, readings):
    """One meter with ``readings`` (time, value, arrival) at 2.00 a unit."""
    known = {"meter_id": "M1", "customer_id": "C1", "utility_id": "U1", "utility_name": "Water",
             "rate": D("2.00"), "min_units": D(0)}
    frames = {"meter_reading": spark.createDataFrame(
        [("M1", T(at), D(value), T(seen)) for at, value, seen in readings], SCHEMAS["meter_reading"])}
    for name in ("meter", "utility_type", "tariff_band"):
        fields = struct_type(name)
        frames[name] = spark.createDataFrame([tuple(known.get(f.name) for f in fields)], fields)
    return frame_tables(spark, frames)


def test_a_rise_is_spread_over_its_days_and_faulty_readings_are_left_out(spark):
    t = tables(spark, [("2025-06-02 12:00", "100", "2025-06-02 13:00"), ("2025-06-03 00:00", "90", "2025-06-03 01:00"),
                       ("2025-06-04 12:00", "148", "2025-06-04 13:00"), ("2025-06-05 00:00", "148", "2025-06-05 01:00")])
    got = {r["day"].day: (r["meters"], round(r["usage"], 6)) for r in daily_demand(t).collect()}
    assert got == {2: (1, 12.0), 3: (1, 24.0), 4: (1, 12.0)}


def test_usage_is_split_where_the_owner_changes(spark):
    t = tables(spark, [("2025-06-01", "10", "2025-06-01"), ("2025-06-20", "30", "2025-06-20"),
                       ("2025-07-10", "70", "2025-07-10")])
    edits = [(1, "M1", 1, "C1", "2025-05-01"), (2, "M1", 2, "C9", "2025-06-25"), (3, "M1", 3, "C2", "2025-06-25"),
             (4, "M1", 4, "C2", "2025-06-28"), (5, "M1", 5, None, "2025-06-29"), (6, "M1", 6, "C1", "2025-07-10")]
    changes = spark.createDataFrame([(i, m, n, c, None, None, None, T(at)) for i, m, n, c, at in edits],
                                    SCHEMAS["meter_change"])
    got = [(r["stay"], r["customer_id"], r["usage"]) for r in usage_by_owner(t, changes).orderBy("stay").collect()]
    assert got == [(1, "C1", D(20)), (2, "C2", D(40)), (3, "C1", D(0))]


def test_a_late_correction_changes_the_two_months_beside_it(spark):
    t = tables(spark, [("2024-02-01", "10", "2024-02-01"), ("2024-03-01", "30", "2024-03-01"),
                       ("2024-03-01", "25", "2024-05-09"), ("2024-04-01", "60", "2024-04-01")])
    got = [(r["month"].month, r["issued_amount"], r["new_amount"], r["adjustment"])
           for r in rebill_late_readings(t).orderBy("month").collect()]
    assert got == [(2, D(40), D(30), D(-10)), (3, D(60), D(70), D(10))]
