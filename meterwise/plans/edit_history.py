"""Audit trail of edits: what each edit changed, from what to what, when and by whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators.sequence import with_previous
from meterwise.plans.edits import ACCOUNT_EDITABLE, METER_EDITABLE
from meterwise.sources.store import Warehouse

#: Edits of one record that are put in order together; records with more are spread over tasks.
EDITS_PER_SLICE = 10_000


def field_edits(stored: DataFrame, changes: DataFrame, key: str, editable: list[str]) -> DataFrame:
    """One row per edit and field that it sets, with the value before.

    NULL means that an edit leaves a field alone; the empty string is a value.  The value before is
    that of the record's latest earlier edit of the same field, else the stored one.  Edits of unknown
    records are left out.
    """
    before = stored.select(key, *[F.col(c).alias(f"_{c}") for c in editable])
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"_{c}").alias("stored"),
                                F.col(c).alias("new_value")) for c in editable])
    edits = (changes.join(before, key)
             .select(F.col(key).alias("record_id"), "change_seq", "changed_at", F.explode(fields).alias("edit"))
             .where("edit.new_value IS NOT NULL")
             .select("*", "edit.*", F.struct("record_id", "edit.field").alias("_key")).drop("edit"))
    chained = with_previous(edits, "_key", "change_seq", "new_value", "_seq", "_before",
                            chunk=F.floor(F.col("change_seq") / EDITS_PER_SLICE))
    old = F.when(F.col("_seq").isNull(), F.col("stored")).otherwise(F.col("_before"))
    return chained.select("record_id", "change_seq", "field", old.alias("old_value"), "new_value", "changed_at")


def edit_audit(wh: Warehouse) -> DataFrame:
    """All edits of customers and meters, field by field, with their authors where known."""
    edits = (field_edits(wh.read("account"), wh.read("account_change"), "customer_id", ACCOUNT_EDITABLE)
             .unionByName(field_edits(wh.read("meter"), wh.read("meter_change"), "meter_id", METER_EDITABLE)))
    return edits.join(wh.read("change_author"), ["record_id", "change_seq"], "left").select(
        "record_id", "change_seq", "field", "old_value", "new_value", "changed_at", "source", "user_id")


def edit_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return edit_audit(Warehouse(spark, root))


def _field_edits_sql(table: str, key: str, editable: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT c.{key} AS record_id, c.change_seq, '{f}' AS field, s.{f} AS stored, c.{f} AS new_value, c.changed_at "
        f"FROM {table}_change c JOIN {table} s ON c.{key} = s.{key} WHERE c.{f} IS NOT NULL" for f in editable)


EDIT_AUDIT_SQL = ("WITH edits AS (" + _field_edits_sql("account", "customer_id", ACCOUNT_EDITABLE) + "\nUNION ALL\n"
                  + _field_edits_sql("meter", "meter_id", METER_EDITABLE) + """)
SELECT e.record_id, e.change_seq, e.field,
       lag(new_value, 1, stored) OVER (PARTITION BY e.record_id, field ORDER BY e.change_seq) AS old_value,
       new_value, changed_at, a.source, a.user_id
FROM edits e LEFT JOIN change_author a ON e.record_id = a.record_id AND e.change_seq = a.change_seq
""")
