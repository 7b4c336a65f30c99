"""Folding the live generate / edit / resolve events into feedback rows, and merging them into
the feedback table.

The fold is one set of aggregates, so the same code serves the batch form and the stream, where
Spark keeps the totals as state:

* the generate event: the smallest ``(ts, event_id, …)`` struct among generate events;
* the latest resolve: the largest ``(ts, event_id, saved, mask)`` struct among resolves;
* sums of edit count, edited pixels and edit time; the latest event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskloop.schemas import GENERATION_COLUMNS


def generation_totals(events: DataFrame) -> DataFrame:
    """The fold per generationId of (already de-duplicated) events."""
    kind = F.col("kind")
    gen = F.when(kind == "generate", F.struct("ts", "event_id", "userId", "assetId", "bbox",
                                              "pointCoords", "elapsedMs", "mask"))
    res = F.when(kind == "resolve", F.struct("ts", "event_id", "saved", "mask"))
    is_edit = kind == "edit"
    return events.groupBy("generationId").agg(
        F.min(gen).alias("_gen"), F.max(res).alias("_res"),
        F.count_if(is_edit).cast("long").alias("_edits"),
        F.sum(F.when(is_edit, F.coalesce(F.col("editedPixels"), F.lit(0)))).cast("long").alias("_pixels"),
        F.sum(F.when(is_edit, F.coalesce(F.col("elapsedMs"), F.lit(0)))).cast("long").alias("_time"),
        F.max("ts").alias("_last"))


def finish_state(totals: DataFrame) -> DataFrame:
    """Current feedback row per generation that has a generate event."""
    g, r = F.col("_gen"), F.col("_res")
    return totals.where(g.isNotNull()).select(
        "generationId", g.userId.alias("userId"), g.assetId.alias("assetId"), g.bbox.alias("bbox"),
        g.pointCoords.alias("pointCoords"), g.ts.alias("createdAt"),
        (F.lit(1) + F.coalesce("_edits", F.lit(0))).cast("int").alias("numTries"),
        F.coalesce("_pixels", F.lit(0)).cast("long").alias("editedPixels"),
        (F.coalesce(g.elapsedMs.cast("long"), F.lit(0)) + F.coalesce("_time", F.lit(0))).alias("processingTimeMs"),
        F.when(r.isNull(), F.lit(False)).otherwise(r.saved).alias("saved"),
        r.mask.alias("userSavedMask"), g.mask.alias("mlSuggestedMask"), F.col("_last").alias("lastEventAt"))


def generation_state(events: DataFrame) -> DataFrame:
    """Batch fold of the whole log: one current row per generated id.

    Copies of an event change only what is counted and summed, so only edits are de-duplicated, with the few
    columns they need; prompts and masks are shuffled once, by generation.
    """
    is_edit = F.col("kind").eqNullSafe("edit")
    edits = (events.where(is_edit).select("event_id", "generationId", "kind", "ts", "editedPixels", "elapsedMs")
             .dropDuplicates(["event_id"]))
    return finish_state(generation_totals(events.where(~is_edit).unionByName(edits, allowMissingColumns=True)))


def feedback_upsert(target: DataFrame, state: DataFrame) -> DataFrame:
    """Merge the live state into the feedback snapshot by id.

    Ids in both take the state's user, asset, prompt, tries, pixels, time, saved flag and mask,
    and updatedAt becomes the latest event time; new ids are inserted as pending real
    feedback; target rows without state are unchanged.  Rerunning with the same state gives
    the same snapshot.
    """
    s = state.select(*[F.col(c).alias(f"_s_{c}") for c in state.columns])
    joined = target.join(s, F.col("id") == F.col("_s_generationId"), "full")
    has_t, has_s = F.col("id").isNotNull(), F.col("_s_generationId").isNotNull()
    replaced = {"userId", "assetId", "bbox", "pointCoords", "numTries", "editedPixels",
                "processingTimeMs", "saved", "userSavedMask"}
    types = dict(target.dtypes)
    cols = []
    for name in GENERATION_COLUMNS:
        t = F.col(name)
        if name == "id":
            c = F.coalesce(t, F.col("_s_generationId"))
        elif name in replaced:
            c = F.when(has_s, F.col(f"_s_{name}").cast(types[name])).otherwise(t)
        elif name == "updatedAt":
            c = F.when(has_s, F.col("_s_lastEventAt")).otherwise(t)
        elif name == "createdAt":
            c = F.when(has_t, t).otherwise(F.col("_s_createdAt"))
        elif name == "mlSuggestedMask":
            c = F.when(has_t, t).otherwise(F.col("_s_mlSuggestedMask"))
        elif name == "source":
            c = F.when(has_t, t).otherwise(F.lit("real"))
        elif name == "qualityStatus":
            c = F.when(has_t, t).otherwise(F.lit("pending"))
        elif name == "qualityCheckVersion":
            c = F.when(has_t, t).otherwise(F.lit(1))
        elif name == "usedForTraining":
            c = F.when(has_t, t).otherwise(F.lit(False))
        else:
            c = t
        cols.append(c.cast(types[name]).alias(name))
    return joined.select(*cols)
