"""Customer, meter and tariff listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.columns import band_label
from meterwise.operators.broadcast import bounded_broadcast
from meterwise.sources.tables import Tables


def customer_list(t: Tables) -> DataFrame:
    """Every customer with all stored columns, exactly as stored."""
    return t.account


def customer_directory(t: Tables) -> DataFrame:
    """Contact list; a NULL or empty email reads 'N/A' (a single space is kept)."""
    email = F.coalesce(F.nullif(F.col("email"), F.lit("")), F.lit("N/A"))
    return t.account.select("customer_id", "customer_name", "customer_type",
                            email.alias("email"), "phone", "service_address")


def meter_directory(t: Tables) -> DataFrame:
    """Meters with their utility name and the owner's service address.

    Meters of unknown customers or utilities are left out; status is shown as
    stored.  The utility table is a small fixed dimension and is broadcast
    after a size check; meter and account both grow and join by shuffle.
    """
    utility = bounded_broadcast(t.utility.select("utility_id", "utility_name"))
    owners = t.account.select("customer_id", "service_address")
    return (t.meter.join(utility, "utility_id").join(owners, "customer_id")
            .select("meter_id", "customer_id", "utility_name", "status",
                    "service_address", "location"))


def tariff_list(t: Tables) -> DataFrame:
    """Tariff bands with a 'min - max' label; an open top band reads '∞'."""
    return t.tariff.select("tariff_id", "utility_id", "tariff_name", "rate",
                           band_label("min_units", "max_units").alias("band"))


def customers_without_meters(t: Tables) -> DataFrame:
    """Customers who own no meter and so can never be billed."""
    return (t.account.join(t.meter.select("customer_id"), "customer_id", "left_anti")
            .select("customer_id", "customer_name", "registration_date"))


def meter_inventory(t: Tables) -> DataFrame:
    """Meters per utility and stored status; utility_name is NULL when unknown.

    Counts are taken before the (broadcast) utility lookup, so the join sees
    one row per utility and status.
    """
    counts = t.meter.groupBy("utility_id", "status").agg(F.count(F.lit(1)).alias("meters"))
    utility = bounded_broadcast(t.utility.select("utility_id", "utility_name"))
    return (counts.join(utility, "utility_id", "left")
            .select("utility_id", "utility_name", "status", "meters"))


def customer_list_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_list(Tables(spark, root))


def customer_directory_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_directory(Tables(spark, root))


def meter_directory_job(spark: SparkSession, root: str) -> DataFrame:
    return meter_directory(Tables(spark, root))


def tariff_list_job(spark: SparkSession, root: str) -> DataFrame:
    return tariff_list(Tables(spark, root))


def customers_without_meters_job(spark: SparkSession, root: str) -> DataFrame:
    return customers_without_meters(Tables(spark, root))


def meter_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    return meter_inventory(Tables(spark, root))


CUSTOMER_LIST_SQL = "SELECT * FROM account"

CUSTOMER_DIRECTORY_SQL = """
SELECT customer_id, customer_name, customer_type,
       coalesce(nullif(email, ''), 'N/A') AS email, phone, service_address
FROM account
"""

METER_DIRECTORY_SQL = """
SELECT m.meter_id, m.customer_id, u.utility_name, m.status, a.service_address, m.location
FROM meter m JOIN utility_type u ON m.utility_id = u.utility_id
JOIN account a ON m.customer_id = a.customer_id
"""

CUSTOMERS_WITHOUT_METERS_SQL = """
SELECT customer_id, customer_name, registration_date FROM account a
WHERE NOT EXISTS (SELECT 1 FROM meter m WHERE m.customer_id = a.customer_id)
"""

METER_INVENTORY_SQL = """
SELECT m.utility_id, u.utility_name, m.status, count(*) AS meters
FROM meter m LEFT JOIN utility_type u ON m.utility_id = u.utility_id
GROUP BY m.utility_id, u.utility_name, m.status
"""

# Plain decimal text without trailing fractional zeros, as in the band label.
_PLAIN = "regexp_replace(regexp_replace(CAST({c} AS VARCHAR), '(\\.\\d*?)0+$', '\\1'), '\\.$', '')"

TARIFF_LIST_SQL = """
SELECT tariff_id, utility_id, tariff_name, rate,
       {min} || ' - ' || CASE WHEN max_units IS NULL OR max_units = 0 THEN '∞'
                              ELSE {max} END AS band
FROM tariff_band
""".replace("{min}", _PLAIN.replace("{c}", "min_units")).replace(
    "{max}", _PLAIN.replace("{c}", "max_units"))
