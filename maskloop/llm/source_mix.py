"""Mixing sources to target weights, cut at exact word budgets.

Every document gets a hash-random key.  Inside a source the documents are taken in key order
until the source's budget is used up, after as many whole passes as the budget allows.  Where the
cut falls comes from distributed prefix sums: words are summed per source and key range (the
leading bits of the key), running sums over the ranges show in which range the cut lies, and only
that range is sorted.  The result is one row per source with its cut key, so texts never move and
a source with most of the rows is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maskloop.llm.words import WORD, read_table
from maskloop.session import stage

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: Share of all words that the mix takes, and how often one document may be used at most.
VOLUME = 1.5
MOST_PASSES = 2
#: Leading key bits that make a range: a source has at most 4,096 ranges.
RANGE_BITS = 12


def measure(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with ``_size`` (words of the text), ``_key`` (random, 63 bits) and ``_source``."""
    return (docs.withColumn("_size", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"))
            .withColumn("_key", F.shiftrightunsigned(F.xxhash64(F.col(id), F.col(text)), 1))
            .withColumn("_source", F.col(source)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, volume: float = VOLUME,
                   most: float = MOST_PASSES) -> DataFrame:
    """``sizes`` (one row per source: ``_source``, ``source_size``) with ``target``.

    Sources share ``volume`` times all words by weight.  Targets stop at ``most`` times the size;
    what a source cannot take is shared among the others by weight.  The final share per unit of
    weight is found by going through the sources in the order in which they fill up.
    """
    place = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    filled = Window.orderBy("_full_at", "_place")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filled.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (sizes.withColumn("_place", place).withColumn("_weight", weight)
            .withColumn("_most", F.col("source_size") * F.lit(float(most)))
            .withColumn("_full_at", F.col("_most") / F.col("_weight"))
            .withColumn("_level", (F.sum("source_size").over(everything) * F.lit(float(volume))
                                   - F.coalesce(F.sum("_most").over(before), F.lit(0.0)))
                        / F.sum("_weight").over(onwards)))
    # Once a source is not full, the level only falls from source to source.
    level = F.max(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level"))).over(everything)
    return (rows.withColumn("target", F.least("_most", F.coalesce(level, F.col("_full_at")) * F.col("_weight")))
            .select("_source", "source_size", "target"))


def plan_mix(measured: DataFrame, weights: tuple[int, ...] = WEIGHTS, volume: float = VOLUME,
             most: float = MOST_PASSES) -> DataFrame:
    """One row per source: its size and target (both 0 for a source without words), the number of whole passes, and the cut of the
    last pass: documents with a key below ``cut_key`` are taken whole, those at the key share the
    remaining ``cut_words`` (``cut_size`` is their joint size)."""
    ranges = (measured.withColumn("_range", F.shiftright("_key", 63 - RANGE_BITS))
              .groupBy("_source", "_range").agg(F.sum("_size").alias("_words")))
    ranges = stage(measured.sparkSession, ranges, "mix_ranges")
    targets = source_targets(ranges.groupBy("_source").agg(F.sum("_words").alias("source_size")), weights, volume, most)
    budget = F.round("target").cast("long")
    targets = (targets.withColumn("passes", F.coalesce(F.floor(F.try_divide(budget, "source_size")), F.lit(0)))
               .withColumn("_rest", budget - F.col("passes") * F.col("source_size")))
    targets = stage(measured.sparkSession, targets, "mix_targets")
    so_far = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    running = ranges.withColumn("_end", F.sum("_words").over(so_far)).withColumn("_start", F.expr("_end - _words"))
    cut_range = (running.join(targets.withColumnRenamed("_source", "_s"), F.col("_source").eqNullSafe(F.col("_s")))
                 .where("_start <= _rest and _rest < _end")
                 .select(F.col("_s"), F.col("_range").alias("_r"), "_start", "_rest"))
    inside = (measured.select("_source", "_key", "_size")
              .withColumn("_range", F.shiftright("_key", 63 - RANGE_BITS))
              .join(cut_range, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
              .groupBy("_source", "_key", "_start", "_rest").agg(F.sum("_size").alias("cut_size")))
    by_key = Window.partitionBy("_source").orderBy("_key").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (inside.withColumn("_before", F.col("_start") + F.sum("cut_size").over(by_key) - F.col("cut_size"))
            .where("_before <= _rest and _rest < _before + cut_size")
            .select(F.col("_source").alias("_s"), F.col("_key").alias("cut_key"), "cut_size",
                    (F.col("_rest") - F.col("_before")).alias("cut_words")))
    # Written first, so that Spark knows its size and need not shuffle texts by source to join it.
    return stage(measured.sparkSession, targets.join(cuts, F.col("_source").eqNullSafe(F.col("_s")), "left")
            .select(F.col("_source").alias("_plan_source"), "source_size", "target", "passes",
                    F.coalesce("cut_key", F.lit(-1)).alias("cut_key"),
                    F.coalesce("cut_size", F.lit(1)).alias("cut_size"),
                    F.coalesce("cut_words", F.lit(0)).alias("cut_words")), "mix_plan")


def with_plan(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """``measured`` with the plan of its source and ``_last``: the words taken in the last pass."""
    last = (F.when(F.col("_key") < F.col("cut_key"), F.col("_size"))
            .when(F.col("_key") == F.col("cut_key"), F.floor(F.col("cut_words") * F.col("_size") / F.col("cut_size")))
            .otherwise(0))
    return measured.join(plan, F.col("_source").eqNullSafe(F.col("_plan_source"))).withColumn("_last", last.cast("long"))


def mixed_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", **shares) -> DataFrame:
    """The mix itself: every document as often as it is taken, in the columns of ``docs``.

    Reruns give the same mix.  The document at which a source's budget ends appears in its last
    pass with its leading words only, so budgets are met to the word; equal rows at the cut share
    what is left.  Rows with a null source form a source; texts without words are never taken.
    """
    small = stage(docs.sparkSession, measure(docs, id, text, source).select("_source", "_key", "_size"), "mix_sizes")
    rows = docs.select(F.struct("*").alias("doc"))
    planned = with_plan(measure(rows, f"doc.{id}", f"doc.{text}", f"doc.{source}"), plan_mix(small, **shares))
    copies = F.concat(F.array_repeat("_size", F.col("passes").cast("int")), F.array("_last"))
    pieces = F.split(f"doc.{text}", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    leading = F.when(F.col(f"doc.{text}").rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    start = F.array_join(F.slice(pieces, 1, (F.col("_taken") + leading).cast("int")), "")
    return (planned.withColumn("_taken", F.explode(copies)).where("_taken > 0")
            .withColumn("_text", F.when(F.col("_taken") < F.col("_size"), start).otherwise(F.col(f"doc.{text}")))
            .select(F.col("doc").withField(text, F.col("_text")).alias("doc")).select("doc.*"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document the mix takes: ``doc_id``, ``size`` (its words),
    ``source_size``, ``target`` (words wanted from its source) and ``taken`` (repeats counted)."""
    rows = measure(read_table(spark, tables, "documents")).select("doc_id", "_source", "_key", "_size")
    rows = stage(spark, rows, "mix_sizes")
    taken = F.col("passes") * F.col("_size") + F.col("_last")
    return with_plan(rows, plan_mix(rows)).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target", taken.cast("long").alias("taken"))
