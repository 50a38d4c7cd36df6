"""Customer records that are probably the same party.

Accounts link when their email keys or phone keys are equal, transitively.
Email key: the email without surrounding white space, lower-cased, when not
empty.  Phone key: the ASCII digits of the phone in order, when there are at
least seven.  NULL gives no key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators.broadcast import bounded_broadcast
from meterwise.operators.components import connected_components
from meterwise.sources.schemas import columns
from meterwise.sources.store import Warehouse, path_exists
from meterwise.sources.tables import Tables

MIN_PHONE_DIGITS = 7


def contact_keys(account: DataFrame) -> DataFrame:
    """(customer_id, key) pairs; keys are namespaced so emails never meet phones."""
    email = F.lower(F.regexp_replace(F.col("email"), r"^\s+|\s+$", ""))
    digits = F.regexp_replace(F.col("phone"), "[^0-9]", "")
    emails = account.select("customer_id", F.concat(F.lit("e:"), email).alias("key")).where(
        F.length(email) > 0)
    phones = account.select("customer_id", F.concat(F.lit("p:"), digits).alias("key")).where(
        F.length(digits) >= MIN_PHONE_DIGITS)
    return emails.unionByName(phones)


def duplicate_customers(t: Tables) -> DataFrame:
    """Accounts in groups of two or more: customer_id, group_id, group_size."""
    return groups_of(t.account)


def groups_of(account: DataFrame) -> DataFrame:
    """As :func:`duplicate_customers`, for any account table."""
    groups = connected_components(contact_keys(account), "customer_id", "key")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (groups.join(sizes.where(F.col("group_size") > 1), "component")
            .select("customer_id", F.col("component").alias("group_id"), "group_size"))


def merged_accounts(account: DataFrame, groups: DataFrame) -> DataFrame:
    """One account per group, and all ungrouped accounts unchanged.

    A group's account has the group's ID and its earliest registration.  Every other field is taken by itself, from
    the latest registration (ties: the largest ID) that has more than white space there.
    """
    fields = [c for c in columns("account") if c not in ("customer_id", "registration_date")]
    newest = [F.max(F.when(F.col(c).rlike(r"\S"), F.struct("registration_date", "customer_id", F.col(c).alias("value"))))
              .alias(c) for c in fields]
    grouped = (account.join(groups.select("customer_id", "group_id"), "customer_id").groupBy("group_id")
               .agg(*newest, F.min("registration_date").alias("registration_date")))
    merged = grouped.select(F.col("group_id").alias("customer_id"), *[F.col(f"{c}.value").alias(c) for c in fields],
                            "registration_date")
    return account.join(groups, "customer_id", "left_anti").select(*columns("account")).unionByName(merged)


def merge_customers(wh: Warehouse, batch_id: str | None = None) -> DataFrame:
    """Merge the customer records of each party into one, and move their meters and bills to it.

    The list of merged customers, with the ID that each became, is saved first, and the new account, meter and bill
    tables all follow from it; so a merge that stopped half-way is finished by running it again.  Returns the new
    account table.  A merged customer has no duplicates left, so a second merge changes nothing.
    """
    batch_id = batch_id or uuid.uuid4().hex
    saved = f"{wh.target}/account.merged/batch={batch_id}"
    if not path_exists(wh.spark, f"{saved}/_SUCCESS"):
        groups_of(wh.read("account")).select("customer_id", "group_id").write.mode("overwrite").parquet(saved)
    groups = wh.spark.read.schema("customer_id string, group_id string").parquet(saved)
    became = groups.where("customer_id <> group_id")

    def moved(rows: DataFrame) -> DataFrame:
        return rows.join(bounded_broadcast(became), "customer_id", "left").withColumn(
            "customer_id", F.coalesce("group_id", "customer_id")).select(*rows.columns)

    wh.replace("meter", batch_id, moved)
    wh.replace("bill", batch_id, moved)
    return wh.replace("account", batch_id, lambda rows: merged_accounts(rows, groups))


def merge_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return merge_customers(Warehouse(spark, root))


def duplicate_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_customers(Tables(spark, root))


_GROUPS_SQL = r"""
keys AS (
  SELECT customer_id, 'e:' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS key FROM account
  WHERE length(regexp_replace(email, '^\s+|\s+$', '', 'g')) > 0
  UNION
  SELECT customer_id, 'p:' || regexp_replace(phone, '[^0-9]', '', 'g') FROM account
  WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM keys a JOIN keys b ON a.key = b.key),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
groups AS (SELECT a AS customer_id, min(b) AS group_id, count(*) AS group_size FROM reach GROUP BY a HAVING count(*) > 1)"""

DUPLICATE_CUSTOMERS_SQL = "WITH RECURSIVE " + _GROUPS_SQL + "\nSELECT * FROM groups\n"

_NEWEST_SQL = ", ".join(
    f"arg_max({c}, (registration_date, customer_id)) FILTER (WHERE regexp_matches({c}, '\\S')) AS {c}"
    for c in columns("account") if c not in ("customer_id", "registration_date"))

MERGE_CUSTOMERS_SQL = "WITH RECURSIVE " + _GROUPS_SQL + f"""
SELECT * FROM account WHERE customer_id NOT IN (SELECT customer_id FROM groups)
UNION ALL
SELECT group_id, {_NEWEST_SQL}, min(registration_date) FROM account JOIN groups USING (customer_id) GROUP BY group_id
"""
