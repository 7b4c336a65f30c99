"""Exact global ranks without a single-task window.

``row_number()`` over a window with no partition key sends every row to one task.  Here the rows
are range-partitioned on the ordering (so each task holds one contiguous slice), sorted inside
each slice and numbered locally; the per-slice counts form a table with one row per slice, whose
running sum gives every slice its offset.  The numbered rows are staged once so that the counts
and the rows come from the same materialisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maskloop.session import stage

_LOCAL_BITS = 33


def with_global_rank(df: DataFrame, order: list[Column | str], name: str = "rank",
                     slices: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (which must end in a unique key)."""
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id()))
    numbered = stage(spark, numbered, "global_rank")
    numbered = (numbered.withColumn("_slice", F.shiftright("_mid", _LOCAL_BITS))
                .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (numbered.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select("_slice", "_offset"))
    # One row per slice: small by construction, so broadcasting it is safe.
    return (numbered.join(F.broadcast(offsets), "_slice")
            .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long"))
            .drop("_mid", "_slice", "_local", "_offset"))


def with_group_rank(df: DataFrame, group: list[str], order: list[Column | str],
                    name: str = "position") -> DataFrame:
    """1-based position inside each group, exact even when one group holds most rows.

    The global rank over (group, order) minus the rank at which the group starts.
    """
    ranked = with_global_rank(df, [*group, *order], "_g")
    starts = ranked.groupBy(*group).agg(F.min("_g").alias("_start"), F.count(F.lit(1)).alias("_group_n"))
    return (ranked.join(starts, group)
            .withColumn(name, (F.col("_g") - F.col("_start") + 1).cast("long"))
            .drop("_g", "_start"))


def exact_percentiles(df: DataFrame, group: list[str], value: str,
                      quantiles: dict[str, float]) -> DataFrame:
    """Linear-interpolated exact percentiles of ``value`` per group, without holding a group
    in one task: rows are ranked inside their group (:func:`with_group_rank`) and only the two
    rows around each percentile position are kept.  One row per group with one column per
    entry of ``quantiles``; nulls are ignored.
    """
    rows = df.select(*group, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    ranked = with_group_rank(rows, group, ["_v"], "_pos")
    n = F.col("_group_n")
    picks = []
    for name, q in quantiles.items():
        pos = (n - 1).cast("double") * F.lit(q)
        picks.append((name, F.floor(pos), F.ceil(pos), pos))
    keep = F.lit(False)
    for _, lo, hi, _ in picks:
        keep = keep | (F.col("_pos") == lo + 1) | (F.col("_pos") == hi + 1)
    near = ranked.where(keep)
    aggs = []
    for name, lo, hi, pos in picks:
        aggs += [F.max(F.when(F.col("_pos") == lo + 1, F.col("_v"))).alias(f"_{name}_lo"),
                 F.max(F.when(F.col("_pos") == hi + 1, F.col("_v"))).alias(f"_{name}_hi"),
                 F.max(lo).alias(f"_{name}_l"), F.max(hi).alias(f"_{name}_h"), F.max(pos).alias(f"_{name}_p")]
    out = near.groupBy(*group).agg(*aggs)
    # The same interpolation as Spark's percentile: (h − p)·v_l + (p − l)·v_h.
    value = lambda k: F.when(F.col(f"_{k}_h") == F.col(f"_{k}_l"), F.col(f"_{k}_lo")).otherwise(
        (F.col(f"_{k}_h") - F.col(f"_{k}_p")) * F.col(f"_{k}_lo")
        + (F.col(f"_{k}_p") - F.col(f"_{k}_l")) * F.col(f"_{k}_hi"))
    return out.select(*group, *[value(k).alias(k) for k in quantiles])
