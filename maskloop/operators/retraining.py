"""Questions about the retraining data: when runs would start under another threshold, and which
validation rows are also trained on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskloop.functions.jsonfields import with_box_numbers
from maskloop.operators.feedback import opted_in_users
from maskloop.operators.ordering import with_global_rank
from maskloop.session import stage

#: The retraining trigger looks this often.
LOOK_US = 15 * 60 * 1_000_000
#: Rows of one slice of the replay, which one task walks through.
SLICE_ROWS = 500_000


def replay_rows(generations: DataFrame, users: DataFrame, assets: DataFrame) -> DataFrame:
    """All feedback that was ever fit for training: ``createdAt``, ``id``, ``userId`` and ``look``, the number of the
    first look of the trigger at which it is ready."""
    fit = (generations.where((F.col("saved") == F.lit(True)) & (F.col("qualityStatus") == "pass") & F.col("qualityCheckedAt").isNotNull())
           .join(opted_in_users(users), F.col("userId") == F.col("_uid"), "left_semi")
           .join(assets.select(F.col("id").alias("_aid")), F.col("assetId") == F.col("_aid"), "left_semi"))
    return fit.select("createdAt", "id", "userId", F.ceil(F.unix_micros("qualityCheckedAt") / LOOK_US).alias("look"))


def planned_runs(counts: pd.DataFrame, threshold: int) -> pd.DataFrame:
    """The runs of one threshold, and how many rows each slice gives to each run.

    ``counts`` has the rows ``n`` per ``slice`` (in order of age) and ``look``.  Only numbers decide when a run starts: one
    starts at every look with enough rows waiting.  An older row is always taken first, so a slice is served from what
    older slices leave: until run j it gives min over k <= j of (its rows ready at run k + places left after run k).
    """
    looks = np.arange(counts["look"].min(), counts["look"].max() + 1)
    ready = np.cumsum(np.bincount(counts["look"] - looks[0], counts["n"], len(looks))).astype(np.int64)
    starts, waiting = [], []
    for at, total in enumerate(ready.tolist()):
        if total - threshold * len(starts) >= threshold:
            waiting.append(total - threshold * len(starts))
            starts.append(at)
    if not starts:
        return pd.DataFrame({"slice": [], "threshold": [], "run_no": [], "look": [], "waiting": [], "places": []}, dtype=np.int64)
    left, found = np.full(len(starts), threshold), []
    for part, rows in counts.groupby("slice"):
        if not left.any():
            break
        first_run = np.searchsorted(starts, rows["look"] - looks[0])
        arrived = np.cumsum(np.bincount(first_run, rows["n"], len(starts) + 1)[:-1]).astype(np.int64)
        room = np.cumsum(left)
        served = np.diff(room + np.minimum(0, np.minimum.accumulate(arrived - room)), prepend=0)
        runs = np.flatnonzero(served)
        found.append(pd.DataFrame({"slice": part, "threshold": threshold, "run_no": runs + 1, "look": looks[np.array(starts)[runs]],
                                   "waiting": np.array(waiting)[runs], "places": left[runs]}))
        left = left - served
    return pd.concat(found)


def _take(rows: pd.DataFrame, plan: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Deal the rows of one slice, oldest first, to the earliest run with a place left."""
    rows = rows.sort_values("rank")
    for _, runs in plan.groupby("threshold"):
        runs = runs.sort_values("run_no").reset_index(drop=True)
        places, after = runs["places"].tolist(), list(range(len(runs) + 1))
        taken = np.full(len(rows), -1)
        for i, at in enumerate(np.searchsorted(runs["look"], rows["look"]).tolist()):
            path = []
            while after[at] != at:
                path.append(at)
                at = after[at]
            for passed in path:
                after[passed] = at
            if at < len(places):
                taken[i] = at
                places[at] -= 1
                if not places[at]:
                    after[at] = at + 1
        hit = taken >= 0
        yield pd.concat([runs.loc[taken[hit], ["threshold", "run_no", "look", "waiting"]].reset_index(drop=True),
                         rows.loc[hit, ["userId", "createdAt"]].reset_index(drop=True)], axis=1)


def replay_retraining(rows: DataFrame, thresholds: tuple[int, ...] = (100, 500, 5_000)) -> DataFrame:
    """The runs that each threshold would have started over the history ``rows`` (:func:`replay_rows`).

    At every look with at least the threshold of rows waiting, one run takes that many, oldest first.  The
    plan of all runs needs only counts per slice of the age order and look; then each slice deals its own rows.
    """
    spark = rows.sparkSession
    ranked = with_global_rank(rows, ["createdAt", "id"]).withColumn("slice", F.floor((F.col("rank") - 1) / SLICE_ROWS))
    ranked = stage(spark, ranked, "replay_rows")
    counts = ranked.groupBy("slice", "look").agg(F.count(F.lit(1)).alias("n"))
    each = counts.withColumn("threshold", F.explode(F.array(*map(F.lit, thresholds))))
    plan = stage(spark, each.groupBy("threshold").applyInPandas(
        lambda group: planned_runs(group, int(group["threshold"].iloc[0])),
        "slice long, threshold int, run_no int, look long, waiting long, places long"), "replay_plan")

    def take(part: pd.DataFrame, runs: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame(columns=["threshold", "run_no", "look", "waiting", "userId", "createdAt"])
        return pd.concat([*_take(part, runs)]) if len(runs) else empty

    taken = ranked.groupBy("slice").cogroup(plan.groupBy("slice")).applyInPandas(
        take, "threshold int, run_no int, look long, waiting long, userId string, createdAt timestamp")
    return (taken.groupBy("threshold", "run_no", F.timestamp_micros(F.col("look") * LOOK_US).alias("started_at"), "waiting")
            .agg(F.count_distinct("userId").alias("users"), F.min("createdAt").alias("first_created"), F.max("createdAt").alias("last_created")))


def _overlap(a: str, b: str) -> Column:
    """Intersection over union of two ``[x, y, w, h]`` columns."""
    side = lambda at: F.greatest(F.lit(0.0), F.least(F.get(a, at) + F.get(a, at + 2), F.get(b, at) + F.get(b, at + 2))
                                 - F.greatest(F.get(a, at), F.get(b, at)))
    both = side(0) * side(1)
    return both / (F.get(a, 2) * F.get(a, 3) + F.get(b, 2) * F.get(b, 3) - both)


def _cells(box: str, least: float, around: bool) -> Column:
    """Keys under which boxes meet whose overlap is at least ``least``.

    Such boxes differ in width and height by at most the factor 1 / ``least`` (so by one power of two, for
    a half or more), and their corners by at most 1 - ``least`` of the longer side.  Each box stands in its
    own cell of a grid of that step; ``around`` gives the neighbouring cells as well.
    """
    level = lambda side: F.floor(F.log2(F.get(box, side)))
    near = F.sequence(F.lit(-1), F.lit(1)) if around else F.array(F.lit(0))
    cell = lambda at, power: F.floor(F.get(box, at) / (F.pow(F.lit(2.0), power + 1) * (1 - least)))
    ups = F.array(F.lit(0), F.lit(1))
    return F.flatten(F.flatten(F.flatten(F.transform(ups, lambda u: F.transform(ups, lambda v: F.transform(near, lambda i: F.transform(
        near, lambda j: F.xxhash64(level(2) + u, level(3) + v, cell(0, level(2) + u) + i, cell(1, level(3) + v) + j))))))))


def best_overlaps(val: DataFrame, train: DataFrame, steps: tuple[float, ...] = (0.9, 0.5)) -> DataFrame:
    """For each distinct ``(photo, box)`` of ``val``, the highest overlap with a box of ``train`` on the same photo.

    Boxes that lie close are compared first.  Once a box has an overlap of the step's size, no other can beat it
    but those compared; only boxes without one go on, so a photo with very many boxes isn't compared in full.
    """
    spark, found = val.sparkSession, None
    best = lambda pairs: pairs.groupBy("photo", "box").agg(F.max(_overlap("box", "other")).alias("best"))
    train = train.select("photo", F.col("box").alias("other"))
    for least in steps:
        near = train.withColumn("cell", F.explode(_cells("other", least, False)))
        met = val.withColumn("cell", F.explode(_cells("box", least, True))).join(near, ["photo", "cell"])
        done = stage(spark, best(met).where(F.col("best") >= least), "near_boxes")
        found = done if found is None else found.union(done)
        val = val.join(done, ["photo", "box"], "left_anti")
    return found.union(best(val.join(train, "photo")))


def split_leakage(splits: DataFrame, generations: DataFrame, assets: DataFrame) -> DataFrame:
    """Validation rows whose photo is trained on: ``generationId``, ``train_rows`` (training rows of that photo) and
    ``best_box_iou``, the highest overlap of its box with one of theirs (null without a box on either side).

    ``splits`` has generationId and split.  A photo is what its bytes are: assets with equal checksums are one.
    """
    spark = splits.sparkSession
    photos = assets.select(F.col("id").alias("assetId"), F.hex("checksum").alias("_sum"))
    rows = splits.join(generations.select(F.col("id").alias("generationId"), "assetId", "bbox"), "generationId").join(photos, "assetId", "left")
    rows = with_box_numbers(rows.withColumn("photo", F.coalesce("_sum", F.concat(F.lit("asset "), "assetId"))), "bbox", "_box")
    whole = F.forall("_box", lambda v: F.abs(v) < float("inf")) & (F.get("_box", 2) > 0) & (F.get("_box", 3) > 0)
    rows = stage(spark, rows.select("generationId", "split", "photo", F.when(whole, F.col("_box")).alias("box")), "split_photos")
    trained = rows.where("split = 'train'").groupBy("photo").agg(F.count(F.lit(1)).alias("train_rows"))
    leaks = stage(spark, rows.where("split = 'val'").join(trained, "photo"), "leaked_rows")
    boxes = lambda part: part.where("box is not null").select("photo", "box").distinct()
    overlaps = best_overlaps(boxes(leaks), boxes(rows.where("split = 'train'").join(leaks, "photo", "left_semi")))
    return leaks.join(overlaps, ["photo", "box"], "left").select("generationId", "train_rows", F.col("best").alias("best_box_iou"))
