"""Spark session settings suited to the billing jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "meterwise",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew handling on.

    Adaptive query execution re-plans joins at run time from real shuffle sizes,
    coalesces small shuffle partitions and splits skewed ones; the bill table is
    skewed over meters and the reading feed over one bulk meter, so skew-join
    splitting matters.  The web UI stays off: batch jobs do not need it.

    On a cluster, set ``spark.checkpoint.dir`` to shared storage and size
    ``shuffle_partitions`` to the largest shuffle divided by about 128 MB;
    adaptive execution then coalesces small partitions and splits skewed ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        # Remove reliable checkpoint files once their DataFrames are gone.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
