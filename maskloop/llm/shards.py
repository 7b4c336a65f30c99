"""Shards of near-equal bytes by Karmarkar-Karp differencing.

Documents with equal texts are one indivisible group.  Differencing starts with one partial
partition per group and repeatedly combines the two whose shards differ most, laying the fullest
shard of one on the emptiest of the other; the last partial partition is the result.  Blocks of
groups are differenced in parallel, and their partial partitions are then combined by the same
rule.  Positions inside a shard come from running counts over hash ranges, so no task ever holds
a whole shard.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maskloop.llm.words import read_table
from maskloop.session import stage

SHARDS = 24
#: Groups that one task differences.
BLOCK_GROUPS = 50_000
#: Bytes that a record takes besides its text.
RECORD_BYTES = 8
RANGE_BITS = 12


def combine_partitions(parts: np.ndarray) -> np.ndarray:
    """Combine partial partitions (rows of shard sums) until one is left.

    Returns for every row the final shard of each of its partial shards.
    """
    count, shards = parts.shape
    sums = list(parts)
    joined: list[tuple[int, int, int, np.ndarray, np.ndarray]] = []
    heap = [(-int(spread), at) for at, spread in enumerate(parts.max(axis=1) - parts.min(axis=1))]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heap[0]
        full_first, empty_first = np.argsort(-sums[a], kind="stable"), np.argsort(sums[b], kind="stable")
        both = sums[a][full_first] + sums[b][empty_first]
        sums[a] = sums[b] = None
        joined.append((a, b, len(sums), full_first, empty_first))
        heapq.heapreplace(heap, (-int(both.max() - both.min()), len(sums)))
        sums.append(both)
    placed = np.zeros((len(sums), shards), np.int32)
    placed[-1] = np.arange(shards)
    for a, b, whole, full_first, empty_first in reversed(joined):
        placed[a, full_first] = placed[whole]
        placed[b, empty_first] = placed[whole]
    return placed[:count]


def _difference_block(shards: int):
    def place(groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values("group")
        parts = np.zeros((len(groups), shards), np.int64)
        parts[:, 0] = groups["bytes"]
        return groups.assign(part=combine_partitions(parts)[:, 0])[["group", "block", "bytes", "part"]]

    return place


def _combine_blocks(shards: int):
    def place(sums: pd.DataFrame) -> pd.DataFrame:
        sums = sums.sort_values("block")
        placed = combine_partitions(np.stack(sums["sums"].to_numpy()).astype(np.int64))
        return pd.DataFrame({"block": sums["block"].to_numpy(), "places": list(placed)})

    return place


def balanced_groups(groups: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``group`` and ``shard`` for one row per group (``group`` long, ``bytes`` long).

    Block sums, one row of ``shards`` numbers for every ``BLOCK_GROUPS`` groups, meet in one task.
    """
    spark = groups.sparkSession
    groups = stage(spark, groups, "shard_groups")
    blocks = max(1, math.ceil(groups.count() / BLOCK_GROUPS))
    placed = (groups.withColumn("block", F.pmod(F.xxhash64("group"), F.lit(blocks)))
              .groupBy("block").applyInPandas(_difference_block(shards), "group long, block long, bytes long, part int"))
    placed = stage(spark, placed, "shard_blocks")
    sums = [F.coalesce(F.sum(F.when(F.col("part") == s, F.col("bytes"))), F.lit(0)) for s in range(shards)]
    combined = (placed.groupBy("block").agg(F.array(*sums).alias("sums"))
                .groupBy().applyInPandas(_combine_blocks(shards), "block long, places array<int>"))
    return (placed.join(combined, "block")
            .select("group", F.expr("places[part]").alias("shard")))


def with_slots(rows: DataFrame, group: str, key: str) -> DataFrame:
    """``rows`` with ``slot``: gapless positions from 0 inside each ``group``, in the order of the
    random 63-bit ``key``.  Rows before a key range come from running counts per range."""
    rows = rows.withColumn("_range", F.shiftright(key, 63 - RANGE_BITS))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    inside = F.row_number().over(Window.partitionBy(group, "_range").orderBy(key)) - 1
    return (rows.join(starts, [group, "_range"]).withColumn("slot", (F.col("_start") + inside).cast("long"))
            .drop("_range", "_start"))


def _measured(docs: DataFrame, id: str, text: str) -> DataFrame:
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_BYTES
    # A null is no text, so such rows are not copies of each other.
    group = F.when(F.col(text).isNotNull(), F.xxhash64(text)).otherwise(F.xxhash64(F.lit("no text"), F.col(id)))
    return (docs.withColumn("_size", size).withColumn("_group", group)
            .withColumn("_key", F.shiftrightunsigned(F.xxhash64(F.col(id), group), 1)))


def sharded_documents(docs: DataFrame, shards: int = SHARDS, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (gapless position in the shard), which replace
    columns of these names.

    Equal texts share a shard; rows without a text are dealt one by one, by their id.  A group larger than an even share
    makes its shard that much larger.  Equal rows may swap their slots between runs.
    """
    spark = docs.sparkSession
    rows = stage(spark, _measured(docs, id, text).select(F.col(id).alias("_id"), "_group", "_size", "_key"), "shard_sizes")
    placed = balanced_groups(rows.groupBy(F.col("_group").alias("group")).agg(F.sum("_size").alias("bytes")), shards)
    placed = placed.select(F.col("group").alias("_group"), "shard")
    keyed = _measured(docs.select(F.struct("*").alias("doc")), f"doc.{id}", f"doc.{text}").join(placed, "_group")
    return with_slots(keyed, "shard", "_key").select(
        *[F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")], "shard", "slot")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document, with its ``size``, the ``text_crc32`` that a reader can
    check, and the ``law`` of the assignment: ``bytes``, near-equal sizes (so ``grown_shard``, the
    shard after adding one more, is null: all documents would be dealt anew)."""
    docs = _measured(read_table(spark, tables, "documents"), "doc_id", "text")
    crc = F.crc32(F.coalesce("text", F.lit(""))).cast("long")
    rows = stage(spark, docs.select("doc_id", "_size", "_group", "_key", crc.alias("text_crc32")), "shard_sizes")
    placed = balanced_groups(rows.groupBy(F.col("_group").alias("group")).agg(F.sum("_size").alias("bytes")))
    placed = with_slots(rows.join(placed.withColumnRenamed("group", "_group"), "_group"), "shard", "_key")
    return placed.select("doc_id", F.col("_size").alias("size"), "text_crc32", F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
