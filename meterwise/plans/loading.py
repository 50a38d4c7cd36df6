"""Publishing typed tables, and delivering reports as JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.columns import canonical_status
from meterwise.plans.receivables import DEFAULTER_COLUMNS, defaulters
from meterwise.sources.schemas import STORED_TABLES, columns
from meterwise.sources.store import new_folder, path_exists
from meterwise.sources.tables import MONTH_PARTITIONS, Tables, frame_tables, read_table, table_path


def quarantine_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): rows whose key is NULL or repeated are set aside.

    Keys are counted first (partial aggregation collapses a hot key), and the
    repeated ones split the rows with semi and anti joins, which adaptive
    execution can split further when one key is very large.
    """
    repeated = (rows.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key))
    keyed = rows.where(F.col(key).isNotNull())
    clean = keyed.join(repeated, key, "left_anti")
    quarantined = (rows.where(F.col(key).isNull()).withColumn("reason", F.lit("missing key"))
                   .unionByName(keyed.join(repeated, key, "left_semi")
                                .withColumn("reason", F.lit("repeated key"))))
    return clean, quarantined


def load_billing_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read the six stored tables with their schemas and publish them under ``target``.

    The bill table gets canonical status spellings, and bill rows with a NULL
    or repeated bill_id go to ``target/bill.quarantine`` instead.  The other
    five tables are published unchanged.  Bills and payments are partitioned
    by calendar month of their date, so date-range reports over the published
    tables skip whole months.  Returns the published bill table.
    Reports can then read ``target`` with ``Tables(spark, target, published=True)``.
    """
    for name in STORED_TABLES:
        rows = read_table(spark, source, name)
        if name == "bill":
            rows = rows.withColumn("status", canonical_status("status"))
            rows, quarantined = quarantine_keys(rows, "bill_id")
            quarantined.write.mode("overwrite").parquet(f"{target}/bill.quarantine")
        writer_rows = rows.select(*columns(name))
        if name in MONTH_PARTITIONS:
            date_col, month_col = MONTH_PARTITIONS[name]
            (writer_rows.withColumn(month_col, F.trunc(date_col, "MM"))
             .write.mode("overwrite").partitionBy(month_col).parquet(table_path(target, name)))
        else:
            writer_rows.write.mode("overwrite").parquet(table_path(target, name))
    return Tables(spark, target, published=True).bill.select(*columns("bill"))


def publish_by_bill(t: Tables, target: str, prefix: str, buckets: int) -> Tables:
    """Publish bills and payments in equal buckets by ``bill_id``, so that joining them needs no shuffle.

    The files go to new folders under ``target`` and the tables ``<prefix>_bill`` and ``<prefix>_payment``
    to the session's catalog; neither may exist yet.  Choose ``buckets`` so that one holds about 128 MB of
    the larger table.  Returns all stored tables, these two in buckets.
    """
    frames = {name: t.table(name) for name in STORED_TABLES}
    for name in ("bill", "payment"):
        table = f"{prefix}_{name}"
        (frames[name].select(*columns(name)).repartition(buckets, "bill_id").write
         .bucketBy(buckets, "bill_id").sortBy("bill_id").option("path", f"{target}/{name}.buckets")
         .saveAsTable(table))
        frames[name] = t.spark.table(table)
    return frame_tables(t.spark, frames)


def export_json(df: DataFrame, path: str, schema: str) -> DataFrame:
    """Write ``df`` as JSON Lines to a new folder and read it back with ``schema``.

    Every record carries every column (NULL as JSON null).  Writing into an
    existing folder fails and leaves it unchanged.
    """
    if path_exists(df.sparkSession, path):
        raise FileExistsError(f"refusing to write into existing folder: {path}")
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return df.sparkSession.read.schema(schema).json(path)


def load_billing_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return load_billing_tables(spark, root, new_folder(spark, "published"))


def export_report_json_job(spark: SparkSession, root: str) -> DataFrame:
    rows = defaulters(Tables(spark, root)).select(*DEFAULTER_COLUMNS)
    schema = ("customer_id string, customer_name string, phone string, customer_type string, "
              "unpaid_bills bigint, total_due decimal(20,2)")
    return export_json(rows, new_folder(spark, "defaulters-json"), schema)


LOAD_BILLING_TABLES_SQL = """
SELECT bill_id, customer_id, meter_id, bill_date, consumption, amount_due,
  CASE upper(rtrim(status)) WHEN 'UNPAID' THEN 'Unpaid' WHEN 'OVERDUE' THEN 'Overdue'
    WHEN 'PAID' THEN 'Paid' ELSE status END AS status
FROM bill
WHERE bill_id IS NOT NULL
  AND bill_id NOT IN (SELECT bill_id FROM bill GROUP BY bill_id HAVING count(*) > 1)
"""
