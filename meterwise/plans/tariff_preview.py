"""What past consumption would have cost under new tariff bands, before they are introduced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.operators.broadcast import bounded_broadcast
from meterwise.sources.tables import Tables


def banded_price(quantity: str, bands: str) -> Column:
    """The price of ``quantity`` by an array of bands, rounded half up to cents once.

    With the bands in an array, a bill is priced where it stands; nothing is joined or grouped per band.
    """
    q = F.col(quantity)

    def charge(band: Column) -> Column:
        top = F.when(F.coalesce(band["max_units"], F.lit(0)) == 0, q).otherwise(F.least(q, band["max_units"]))
        return (band["rate"] * F.greatest(F.lit(0), top - band["min_units"])).cast("decimal(34,4)")

    total = F.aggregate(F.transform(bands, charge), F.lit(0).cast("decimal(34,4)"),
                        lambda a, b: (a + b).cast("decimal(34,4)"))
    return F.round(total, 2).cast("decimal(20,2)")


def tariff_impact(t: Tables, new_tariff: DataFrame) -> DataFrame:
    """Per customer and utility: what all bills cost by the stored bands and would cost by ``new_tariff``.

    Every bill is priced by itself.  Bills of unknown meters, of utilities without a stored band, and without a
    consumption of at least zero are left out.
    """
    def by_utility(bands: DataFrame, name: str) -> DataFrame:
        return bands.groupBy("utility_id").agg(F.collect_list(F.struct("rate", "min_units", "max_units")).alias(name))

    both = by_utility(t.tariff, "current").join(by_utility(new_tariff, "new"), "utility_id", "left")
    meters = t.meter.select("meter_id", "utility_id")
    bills = t.bill.where("consumption >= 0").select("customer_id", "meter_id", "consumption")
    priced = (bills.join(meters, "meter_id").join(bounded_broadcast(both), "utility_id")
              .select("customer_id", "utility_id", banded_price("consumption", "current").alias("current"),
                      F.coalesce(banded_price("consumption", "new"), F.lit(0)).alias("new")))
    sums = [F.sum(c).cast("decimal(30,2)").alias(f"{c}_charge") for c in ("current", "new")]
    return priced.groupBy("customer_id", "utility_id").agg(F.count("*").alias("bills"), *sums).withColumn(
        "change", (F.col("new_charge") - F.col("current_charge")).cast("decimal(31,2)"))


def priced_sql(new_tariff: str) -> str:
    """Reference SQL (DuckDB) for the new bands that the query ``new_tariff`` gives."""
    def price(tariff: str, name: str) -> str:
        return f"""
{name} AS (
  SELECT b.bill_id, round(sum(t.rate * greatest(0, CASE WHEN t.max_units IS NULL OR t.max_units = 0 THEN b.consumption
         ELSE least(b.consumption, t.max_units) END - t.min_units)), 2) AS charge
  FROM bill b JOIN meter m ON b.meter_id = m.meter_id JOIN {tariff} t ON m.utility_id = t.utility_id
  WHERE b.consumption >= 0 GROUP BY b.bill_id)"""
    return (f"WITH new_tariff AS ({new_tariff})," + price("tariff_band", "old_price") + ","
            + price("new_tariff", "new_price") + """
SELECT b.customer_id, m.utility_id, count(*) AS bills, sum(o.charge) AS current_charge, sum(n.charge) AS new_charge,
       sum(n.charge) - sum(o.charge) AS change
FROM bill b JOIN meter m ON b.meter_id = m.meter_id JOIN old_price o ON b.bill_id = o.bill_id
JOIN new_price n ON b.bill_id = n.bill_id GROUP BY b.customer_id, m.utility_id
""")
