"""Spark session settings used by the jobs, and access to the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "maskloop",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume: UTC and adaptive execution."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep streaming state there, so it must be storage that every executor
    can reach.  Where the setting is missing, a folder in the session's warehouse serves, which
    all executors share as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return root.rstrip("/")


def run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job or stream."""
    return f"{checkpoint_root(spark)}/{kind}/{uuid.uuid4().hex}"


#: Parquet writers look at their memory after a hundred rows, and readers take whole row groups; rows of many megabytes
#: need a look after each row and small groups.
LARGE_ROWS = {"parquet.page.size.row.check.min": "1", "parquet.block.size": str(32 << 20)}


def stage(spark: SparkSession, df: DataFrame, kind: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` once under the checkpoint root and read it back.

    Used where one result feeds several consumers (a batch's verdicts feed its gate, its
    summary and its output): the work runs once, a lost executor re-reads the staged files
    instead of recomputing the lineage, and later plans start from a plain Parquet scan.
    ``options`` go to the Parquet writer, such as ``LARGE_ROWS``.
    """
    path = run_folder(spark, kind)
    df.write.options(**(options or {})).parquet(path)
    return spark.read.parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only after counting it: at most ``max_rows`` rows gives a broadcast
    hint; anything larger is returned as it is and Spark plans a shuffle join instead."""
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.count() <= max_rows else df


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Before CPU-heavy per-row work, deal the rows out evenly to several tasks per task slot.

    The number of splits of a scan doesn't tell how the rows are spread: a file with one row group has
    all its rows in one split, however many there are.
    """
    spark = df.sparkSession
    tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(tasks)
