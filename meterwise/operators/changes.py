"""Apply edit logs to a table: per field, the latest change that sets it wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_values(changes: DataFrame, key: str, editable: list[str],
                  seq: str = "change_seq") -> DataFrame:
    """Per key and column, the value of the highest ``seq`` change that sets it.

    A NULL means "unchanged"; the empty string is a value.  One partially
    aggregated pass: the maximum of struct(seq, value) over non-NULL values.
    """
    aggs = [F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(seq), F.col(c).alias("v"))))
            .alias(f"_{c}") for c in editable]
    latest = changes.groupBy(key).agg(*aggs)
    return latest.select(key, *[F.col(f"_{c}.v").alias(f"_new_{c}") for c in editable])


def apply_changes(table: DataFrame, changes: DataFrame, key: str, editable: list[str],
                  seq: str = "change_seq") -> tuple[DataFrame, DataFrame]:
    """(snapshot, rejected): the table with edits applied, and edits for unknown keys.

    ``snapshot`` has one row per table row and the table's columns; ``rejected``
    holds the unknown-key change rows with a ``reason``.
    """
    keys = table.select(key)
    known = changes.join(keys, key, "left_semi")
    rejected = (changes.join(keys, key, "left_anti")
                .withColumn("reason", F.lit(f"unknown {key}")))
    latest = latest_values(known, key, editable, seq)
    merged = table.join(latest, key, "left")
    out = [F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in editable else F.col(c)
           for c in table.columns]
    return merged.select(*out), rejected
