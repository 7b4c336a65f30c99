"""Cheap tests whether a 64-bit key may be in a large set, before an exact join.

The set is folded into a bitmap of fixed size (2^25 bits, 4 MB), which every worker can hold however
large the set is.  Rows whose bit is not set need not be shuffled; the join decides on the rest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 25


def bitmap(keys: DataFrame) -> np.ndarray:
    """The folded set of the single long column of ``keys``; nulls are left out."""
    value = F.col(keys.columns[0])
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    words = (keys.where(value.isNotNull()).select(F.shiftrightunsigned(value, 64 - BITS).alias("place"))
             .groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas())
    folded = np.zeros(1 << (BITS - 6), np.int64)
    folded[words["word"].to_numpy(np.int64)] = words["bits"]
    return folded.view(np.uint64)


def may_hold(folded: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each 64-bit value: false only if it is surely not in the folded set."""
    places = values >> np.uint64(64 - BITS)
    return (folded[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)


def may_be_in(keys: DataFrame, key: str) -> Column:
    """Condition on the long column ``key``: false only if the value is surely not in the single
    column of ``keys``.  Null is in no set."""
    shared = keys.sparkSession.sparkContext.broadcast(bitmap(keys))

    def test(values: pd.Series) -> pd.Series:
        known = values.notna().to_numpy()
        return pd.Series(may_hold(shared.value, values.fillna(0).to_numpy(np.int64).view(np.uint64)) & known)

    return F.pandas_udf(test, "boolean")(F.col(key))
