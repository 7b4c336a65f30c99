"""Append-only audit tables and immutable snapshots on plain Parquet.

Audit tables are folders partitioned by ``run_id``.  A run writes only its own partition, in
overwrite mode, so a retried run replaces what it wrote before instead of appending twice.
Snapshots of a mutable table are written to a new folder per run; earlier ones stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_run_partition(df: DataFrame, table_path: str, run_id: str) -> str:
    """Write ``df`` as the ``run_id`` partition of an audit table (idempotent per run)."""
    path = f"{table_path.rstrip('/')}/run_id={run_id}"
    df.drop("run_id").write.mode("overwrite").parquet(path)
    return path


def write_snapshot(df: DataFrame, root: str, run_id: str) -> str:
    """Write a full snapshot to ``<root>/<run_id>`` and return its path."""
    path = f"{root.rstrip('/')}/{run_id}"
    df.write.mode("overwrite").parquet(path)
    return path
