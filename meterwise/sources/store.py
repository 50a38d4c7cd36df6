"""Where jobs write: appends, quarantines and new snapshots of the billing tables.

A :class:`Warehouse` pairs a read-only ``base`` folder (the stored tables, one
``<name>.parquet`` each) with a writable ``target`` folder:

* appends to table ``t`` go to ``target/t.appended/batch=<id>``; a batch is
  written with overwrite of its own partition only, so retrying a batch after
  a stop replaces its partial output instead of adding it twice;
* rejected rows go to ``target/t.rejected/batch=<id>`` with a reason;
* rows that a stream takes back are listed by key in ``target/t.withdrawn/batch=<id>``;
  reads leave them out;
* a replaced table (a new snapshot) goes to a new folder
  ``target/t.snapshot/<id>``; a snapshot being read is never overwritten.

Reading ``t`` gives the base rows plus every appended batch or, once a batch has replaced the
table, the latest committed snapshot plus what was appended since.  Appended
readings are also partitioned by reading month inside each batch, so a lookup
that joins on the month scans only the months it needs.  Folders are created
on shared storage: the target defaults to a new folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterwise.sources.schemas import SCHEMAS, columns
from meterwise.sources.tables import Tables, table_path

#: appended tables partitioned by month: table -> (date column, month column)
MONTHLY_APPENDS = {"meter_reading": ("reading_date", "reading_month")}

#: Append and reject batches of streams are named after their epoch.
EPOCH = "epoch-"

#: the keys of the tables that streams append to
TABLE_KEYS = {"payment": ["payment_id"], "account": ["customer_id"],
              "meter_reading": ["meter_id", "reading_date"]}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is ``spark.checkpoint.dir`` (or the context's checkpoint directory).  On
    a cluster this must be set to shared storage, and a cluster session
    without it is refused.  A local session without it (a single-machine run
    or a test) gets a fresh local folder as its checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="meterwise-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (overwriting)."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


class Warehouse:
    """Stored tables at ``base`` plus this warehouse's writes at ``target``."""

    def __init__(self, spark: SparkSession, base: str, target: str | None = None,
                 fresh: tuple[str, ...] = ()):
        """``fresh`` names tables whose stored rows start empty in this warehouse."""
        self.spark = spark
        self.base = base.rstrip("/")
        self.target = (target or new_folder(spark, "warehouse")).rstrip("/")
        self.fresh = set(fresh)

    # -- reading -------------------------------------------------------------
    def appended_path(self, name: str) -> str:
        return f"{self.target}/{name}.appended"

    def rejected_path(self, name: str) -> str:
        return f"{self.target}/{name}.rejected"

    def snapshot_path(self, name: str, snapshot_id: str) -> str:
        return f"{self.target}/{name}.snapshot/{snapshot_id}"

    def base_rows(self, name: str) -> DataFrame | None:
        if name in self.fresh:
            return None
        path = table_path(self.base, name)
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def appended(self, name: str, exclude_batch: str | None = None,
                 keep_partitions: bool = False, held: list[str] | None = None,
                 prefix: str = "") -> DataFrame | None:
        """Appended rows (without one batch, and without those ``held`` by a snapshot), of
        batches whose ids start with ``prefix``; ``keep_partitions`` keeps ``batch`` and the month."""
        path = self.appended_path(name)
        if not path_exists(self.spark, path):
            return None
        fields = StructType.fromDDL(SCHEMAS[name]).add("batch", "string")
        if name in MONTHLY_APPENDS:
            fields = fields.add(MONTHLY_APPENDS[name][1], "date")
        # Declared, because a batch without rows may have no file to infer them from.
        rows = self.spark.read.schema(fields).option("basePath", path).parquet(path)
        if exclude_batch is not None:
            rows = rows.where(F.col("batch") != F.lit(exclude_batch))
        if held:
            rows = rows.where(~F.col("batch").isin(held))
        if prefix:
            rows = rows.where(F.col("batch").startswith(prefix))
        rows = self._without_withdrawn(name, rows, exclude_batch)
        extra = ["batch", MONTHLY_APPENDS[name][1]] if keep_partitions else []
        return rows.select(*columns(name), *extra)

    def batch_rows(self, name: str, batch_id: str) -> DataFrame:
        """The rows appended as batch ``batch_id``."""
        path = f"{self.appended_path(name)}/batch={batch_id}"
        return self.spark.read.schema(SCHEMAS[name]).parquet(path).select(*columns(name))

    def read(self, name: str, exclude_batch: str | None = None,
             latest: dict | None = None) -> DataFrame:
        """The current rows: the latest committed snapshot, or else the base rows, and what was
        appended since (optionally without one batch)."""
        latest = latest or self._latest(name)
        snapshot = latest["snapshot"]
        stored = (self.base_rows(name) if snapshot is None else
                  self.spark.read.schema(SCHEMAS[name]).parquet(self.snapshot_path(name, snapshot)))
        parts = [p for p in (stored, self.appended(
            name, exclude_batch, held=latest["holds"])) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], SCHEMAS[name])
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def tables(self) -> Tables:
        """The current tables (base plus appends) as a :class:`Tables`."""
        t = Tables(self.spark, self.base)
        for name in SCHEMAS:
            if path_exists(self.spark, table_path(self.base, name)) or \
                    path_exists(self.spark, self.appended_path(name)):
                t._cache[name] = self.read(name)
        return t

    # -- writing -------------------------------------------------------------
    def append(self, name: str, rows: DataFrame, batch_id: str) -> None:
        """Append ``rows`` as batch ``batch_id``; rewriting a batch replaces it."""
        out = rows.select(*columns(name))
        path = f"{self.appended_path(name)}/batch={batch_id}"
        if name in MONTHLY_APPENDS:
            date_col, month_col = MONTHLY_APPENDS[name]
            (out.withColumn(month_col, F.trunc(date_col, "MM")).write.mode("overwrite")
             .partitionBy(month_col).parquet(path))
        else:
            out.write.mode("overwrite").parquet(path)

    def quarantine(self, name: str, rows: DataFrame, batch_id: str) -> None:
        """Store rejected rows of ``name`` (with their ``reason``) for batch ``batch_id``."""
        rows.write.mode("overwrite").parquet(f"{self.rejected_path(name)}/batch={batch_id}")

    def withdraw(self, name: str, rows: DataFrame, batch_id: str) -> None:
        """Take back the rows with the keys of ``rows`` that earlier epochs of a stream appended."""
        keys = rows.select(*TABLE_KEYS[name]).distinct()
        if not keys.isEmpty():
            keys.write.mode("overwrite").parquet(f"{self.target}/{name}.withdrawn/batch={batch_id}")

    def _without_withdrawn(self, name: str, rows: DataFrame, exclude_batch: str | None) -> DataFrame:
        path = f"{self.target}/{name}.withdrawn"
        if not path_exists(self.spark, path):
            return rows
        keys = TABLE_KEYS[name]
        gone = (self.spark.read.option("basePath", path).parquet(path)
                .select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("batch").alias("_batch")))
        if exclude_batch is not None:
            gone = gone.where(F.col("_batch") != F.lit(exclude_batch))
        taken_back = F.col("batch").startswith(EPOCH) & (F.col("batch") < F.col("_batch"))
        for k in keys:
            taken_back = taken_back & (F.col(k) == F.col(f"_{k}"))
        return rows.join(gone, taken_back, "left_anti")

    def list_keys(self, name: str) -> str:
        """A folder with the keys of all rows of ``name`` that no stream has appended.

        Each stored table and batch is listed once; a later call adds only newer batches.
        """
        folder = f"{self.target}/{name}.keys"
        parts = {"stored": self.base_rows(name)}
        for batch in self._appended_batches(name):
            if not batch.startswith(EPOCH):
                parts[f"batch={batch}"] = self.batch_rows(name, batch)
        for part, rows in parts.items():
            if not path_exists(self.spark, f"{folder}/{part}/_SUCCESS"):
                rows = self.spark.createDataFrame([], SCHEMAS[name]) if rows is None else rows
                keys = rows.select(*TABLE_KEYS[name]).dropna()
                keys.write.mode("overwrite").parquet(f"{folder}/{part}")
        return folder

    def rejected(self, name: str) -> DataFrame | None:
        path = self.rejected_path(name)
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.option("basePath", path).parquet(path)

    # -- replacing a table ---------------------------------------------------
    def _commits(self, name: str) -> list[str]:
        """The commit notes of ``name``, oldest first."""
        fs, path = _fs(self.spark, f"{self.target}/{name}.snapshot")
        found = fs.listStatus(path) if fs.exists(path) else []
        return sorted(n for f in found if (n := f.getPath().getName()).startswith("_commit-"))

    def _latest(self, name: str) -> dict:
        """The newest commit of ``name``: its snapshot, the append batches that went into it, and
        all batches applied so far."""
        commits = self._commits(name)
        if not commits:
            return {"snapshot": None, "holds": [], "applied": []}
        return json.loads(read_text(self.spark, f"{self.target}/{name}.snapshot/{commits[-1]}"))

    def _commit(self, name: str, number: int, note: dict) -> None:
        """Make ``note`` commit ``number``: written aside, then renamed, so it is never seen half."""
        folder = f"{self.target}/{name}.snapshot"
        aside = f"{folder}/_new-{uuid.uuid4().hex}"
        write_text(self.spark, aside, json.dumps(note))
        fs, path = _fs(self.spark, f"{folder}/_commit-{number:09d}")
        if fs.exists(path) or not fs.rename(_fs(self.spark, aside)[1], path):
            raise RuntimeError(f"another batch has changed {name} meanwhile; run this one again")

    def _appended_batches(self, name: str) -> list[str]:
        fs, path = _fs(self.spark, self.appended_path(name))
        found = fs.listStatus(path) if fs.exists(path) else []
        return sorted(f.getPath().getName().removeprefix("batch=") for f in found)

    def replace(self, name: str, batch_id: str, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Commit ``change`` of the current rows as snapshot ``batch_id`` and read it back.

        Later reads and changes start from it.  A batch that stopped half-way starts over from the
        rows as they are by then, so it undoes no batch that was committed in between; once it is
        committed, running it again changes nothing.
        """
        path = self.snapshot_path(name, batch_id)
        latest, number = self._latest(name), len(self._commits(name))
        if batch_id not in latest["applied"]:
            holds = self._appended_batches(name)
            change(self.read(name, latest=latest)).write.mode("overwrite").parquet(path)
            self._commit(name, number, {"snapshot": batch_id, "holds": holds,
                                        "applied": [*latest["applied"], batch_id]})
        return self.spark.read.parquet(path)

    def write_snapshot(self, name: str, rows: DataFrame, snapshot_id: str) -> DataFrame:
        """Write a new snapshot of ``name`` to its own folder and read it back."""
        path = self.snapshot_path(name, snapshot_id)
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)
