"""Words and word hashes shared by the text operators.

A word is a run of characters other than ASCII white space.  Hashes are the same on every worker
and in every run.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

#: One word, as a regular expression for Spark SQL functions.
WORD = r"[^\x20\x09-\x0D]+"

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0x100000001B3)


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def bound_batches(spark: SparkSession, rows: int = 256) -> None:
    """Send texts to Python workers in small batches, since single texts can be very long.  The
    setting of the session is only ever lowered."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))


def split_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes (``bytes.split`` cuts at ASCII white space only)."""
    return text.encode("utf-8", "replace").split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    if not words:
        return np.zeros(0, np.uint64)
    column = np.empty(len(words), object)
    column[:] = words
    return pd.util.hash_array(column, categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * _ODD
    values = (values ^ (values >> np.uint64(29))) * _ODD
    return values ^ (values >> np.uint64(32))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Order-sensitive hash of every run of ``size`` consecutive elements.

    A shorter non-empty sequence gives one hash of all its elements; an empty one gives none.
    """
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    total = np.zeros(count, np.uint64)
    for shift in range(size):
        total = total * _BASE + hashes[shift:shift + count]
    return mix(total + np.uint64(size))
