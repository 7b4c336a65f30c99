"""Which labelled documents a classifier may learn from, and which are held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id: str | Column = "doc_id") -> Column:
    """True for the fifth of all documents that no classifier learns from, chosen by id.  A null
    id is never learnt from."""
    return F.coalesce(F.crc32(F.col(id).cast("string") if isinstance(id, str) else id.cast("string")) % 5 == 0, F.lit(True))


def known_labels(labels: DataFrame, name: str, id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of the documents to learn from, one row each.

    Repeated rows count once; a document with both labels counts as 1.
    """
    rows = labels.where(~held_out(id) & F.col(name).isin(0, 1))
    return rows.groupBy(F.col(id).alias("doc_id")).agg(F.max(name).cast("int").alias("label"))
