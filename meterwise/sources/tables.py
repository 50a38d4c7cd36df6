"""Typed access to the billing tables.

A warehouse is a folder that holds one ``<name>.parquet`` (file or folder of
parts) per table.  :class:`Tables` reads each table lazily with its declared
schema, so a report only scans the tables and columns it uses and filters on
stored columns reach the Parquet reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.columns import canonical_status, parse_bound, ts
from meterwise.sources.schemas import SCHEMAS

#: Published fact tables are partitioned by calendar month of their date column.
MONTH_PARTITIONS = {"bill": ("bill_date", "bill_month"),
                    "payment": ("payment_date", "payment_month")}


def first_of_month(value) -> dt.date:
    moment = dt.datetime.fromisoformat(parse_bound(value))
    return dt.date(moment.year, moment.month, 1)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under warehouse ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``name`` from ``root`` with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """The billing tables of one warehouse, read on first use.

    ``bill`` is the table as stored.  ``bill_canonical`` carries the canonical
    status spelling ('Unpaid', 'Overdue', 'Paid' compared ignoring letter case
    and trailing spaces); reports that test whether a bill is open use it.
    When ``published`` is true the warehouse was written by
    :func:`meterwise.plans.loading.load_billing_tables`, statuses are already
    canonical, and the status filter is pushed to the Parquet scan as is.
    """

    def __init__(self, spark: SparkSession, root: str, published: bool = False):
        self.spark = spark
        self.root = root
        self.published = published
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.published and name in MONTH_PARTITIONS:
                month = MONTH_PARTITIONS[name][1]
                self._cache[name] = self.spark.read.schema(
                    f"{SCHEMAS[name]}, {month} date").parquet(table_path(self.root, name))
            else:
                self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def _dated(self, name: str, df: DataFrame, lower, upper) -> DataFrame:
        """``df`` restricted to ``lower <= date <= upper`` (either bound may be None).

        On a month-partitioned table the same bounds also filter the month
        column, so whole partitions are skipped before any file is opened.
        """
        date_col, month_col = MONTH_PARTITIONS[name]
        cond: Column = F.lit(True)
        if lower is not None:
            cond = cond & (F.col(date_col) >= (lower if isinstance(lower, Column)
                                               else ts(lower)))
        if upper is not None:
            cond = cond & (F.col(date_col) <= (upper if isinstance(upper, Column)
                                               else ts(upper)))
        if month_col in df.columns:
            if lower is not None and not isinstance(lower, Column):
                cond = cond & (F.col(month_col) >= F.lit(first_of_month(lower)))
            if upper is not None and not isinstance(upper, Column):
                cond = cond & (F.col(month_col) <= F.lit(first_of_month(upper)))
        return df.where(cond)

    def bills_between(self, lower, upper, canonical: bool = True) -> DataFrame:
        """Bills with ``lower <= bill_date <= upper``; a bare date means midnight."""
        return self._dated("bill", self.bill_canonical if canonical else self.bill,
                           lower, upper)

    def payments_between(self, lower, upper) -> DataFrame:
        """Payments with ``lower <= payment_date <= upper`` (None: unbounded)."""
        return self._dated("payment", self.payment, lower, upper)

    @property
    def utility(self) -> DataFrame:
        return self.table("utility_type")

    @property
    def tariff(self) -> DataFrame:
        return self.table("tariff_band")

    @property
    def account(self) -> DataFrame:
        return self.table("account")

    @property
    def meter(self) -> DataFrame:
        return self.table("meter")

    @property
    def bill(self) -> DataFrame:
        return self.table("bill")

    @property
    def bill_canonical(self) -> DataFrame:
        if self.published:
            return self.bill
        return self.bill.withColumn("status", canonical_status("status"))

    @property
    def payment(self) -> DataFrame:
        return self.table("payment")

    @property
    def reading(self) -> DataFrame:
        return self.table("meter_reading")


def snake_case(name: str) -> str:
    """'CustomerID' -> 'customer_id', 'UtilityName' -> 'utility_name'."""
    import re
    spaced = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", name)
    return spaced.lower()


class JdbcTables(Tables):
    """The billing tables read from a relational database over JDBC.

    ``names`` maps each table to its database name (for example
    ``{"account": "dbo.Customer"}``); column names are matched in snake case
    and cast to the declared schema.  ``options`` go to the JDBC reader for
    every table (driver, user, password, fetchsize); ``table_options`` add to
    them per table, such as the partitionColumn, bounds and numPartitions that
    let a large table be read in parallel.
    """

    def __init__(self, spark: SparkSession, url: str, names: dict[str, str] | None = None,
                 options: dict[str, str] | None = None,
                 table_options: dict[str, dict[str, str]] | None = None):
        super().__init__(spark, root=url)
        self.url = url
        self.names = names or {}
        self.options = options or {}
        self.table_options = table_options or {}

    def reader_options(self, name: str) -> dict[str, str]:
        """The JDBC reader's options for table ``name``."""
        return {"url": self.url, "dbtable": self.names.get(name, name), **self.options,
                **self.table_options.get(name, {})}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            raw = self.spark.read.format("jdbc").options(**self.reader_options(name)).load()
            renamed = raw.toDF(*[snake_case(c) for c in raw.columns])
            typed = self.spark.createDataFrame([], SCHEMAS[name])
            self._cache[name] = renamed.select(
                *[F.col(f.name).cast(f.dataType).alias(f.name) for f in typed.schema.fields])
        return self._cache[name]


def frame_tables(spark: SparkSession, frames: dict[str, DataFrame],
                 published: bool = False) -> Tables:
    """A :class:`Tables` over DataFrames already in hand (for example, test rows)."""
    tables = Tables(spark, root="", published=published)
    tables._cache.update(frames)
    return tables
