"""Quality check of user-corrected masks (the feedback table).

The flow is: pending candidates of opted-in users (oldest first, a global batch limit), each
user's oldest few, per-row validation, in-batch duplicate marks, and a batch gate.  Every
step is a DataFrame expression; only the one-row gate summary is ever small enough to look at
on the driver, and the jobs return it as data instead of collecting it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maskloop.config import FeedbackQuality
from maskloop.functions.jsonfields import (is_blank, with_bbox_check, with_box_numbers,
                                           with_json_list, with_points_check, with_rle_mask_check)
from maskloop.functions.numbers import python_fixed
from maskloop.functions.rle import fg_area
from maskloop.operators.ordering import exact_percentiles
from maskloop.session import stage

CANDIDATE_COLUMNS = ["generationId", "userId", "assetId", "createdAt", "bbox", "pointCoords",
                     "userSavedMask", "editedPixels", "numTries", "processingTimeMs"]


def as_feedback_rows(generations: DataFrame) -> DataFrame:
    """Feedback rows keyed by ``generationId`` (the table's ``id``)."""
    return generations.withColumnRenamed("id", "generationId")


def opted_in_users(users: DataFrame) -> DataFrame:
    """Ids of users who opted in to training use; a null opt-in means no."""
    return users.where(F.col("mlTrainingOptIn") == F.lit(True)).select(F.col("id").alias("_uid"))


def pending_candidates(generations: DataFrame, users: DataFrame,
                       limit: int | None = 20_000) -> DataFrame:
    """Saved, unused, pending feedback of opted-in users, oldest ``limit`` by (createdAt, id)."""
    rows = (generations
            .where((F.col("saved") == F.lit(True)) & (F.col("usedForTraining") == F.lit(False))
                   & (F.col("qualityStatus").isNull() | (F.col("qualityStatus") == "pending")))
            .join(opted_in_users(users), F.col("userId") == F.col("_uid"), "left_semi"))
    if limit is not None:
        rows = rows.orderBy("createdAt", "id").limit(limit)
    return as_feedback_rows(rows).select(*CANDIDATE_COLUMNS)


def cap_per_user(candidates: DataFrame, cap: int = 10) -> DataFrame:
    """Each user's ``cap`` oldest candidates by (createdAt, generationId, assetId), with rank.

    ``row_number() <= cap`` lets Spark run a partial per-user limit before the shuffle, so a
    user with a third of all rows still sends at most ``cap`` rows per map task.
    """
    w = Window.partitionBy("userId").orderBy("createdAt", "generationId", "assetId")
    return (candidates.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= cap))


def _reason(cond: Column, text: str | Column) -> Column:
    return F.when(cond, text if isinstance(text, Column) else F.lit(text))


def validate_feedback(rows: DataFrame, cfg: FeedbackQuality = FeedbackQuality()) -> DataFrame:
    """Per-row checks: required fields, box, points, saved mask, numeric ranges, soft limits.

    Adds ``status``, ``hard_reasons``, ``soft_reasons`` (sorted, distinct) and ``_box`` (the
    parsed box, kept for the duplicate key).  No Python runs: the JSON checks are variant
    expressions.
    """
    rows = with_bbox_check(rows, "bbox", "_box")
    rows = with_points_check(rows, "pointCoords", "_pts")
    rows = with_rle_mask_check(rows, "userSavedMask", "_mask")
    box, pts, mask = F.col("_box"), F.col("_pts"), F.col("_mask")
    ep, nt, pt = F.col("editedPixels"), F.col("numTries"), F.col("processingTimeMs")

    def missing(name: str) -> Column:
        c = F.col(name)
        blank = is_blank(c) if name != "createdAt" else F.lit(False)
        return _reason(c.isNull() | blank, f"missing_required_field:{name}")

    hard = F.array(
        missing("generationId"), missing("userId"), missing("assetId"), missing("createdAt"),
        missing("userSavedMask"),
        _reason(box.err.isNotNull(), F.concat(F.lit("invalid_bbox:"), box.err)),
        _reason(pts.err.isNotNull(), F.concat(F.lit("invalid_point_coords:"), pts.err)),
        _reason(mask.err.isNotNull(), F.concat(F.lit("invalid_user_saved_mask:"), mask.err)),
        _reason(ep < 0, "invalid_numeric_range:edited_pixels_negative"),
        _reason(nt < 1, "invalid_numeric_range:num_tries_lt_1"),
        _reason(pt < 0, "invalid_numeric_range:processing_time_negative"),
    )
    soft = F.array(
        _reason(ep > cfg.max_edited_pixels_warn, "high_edited_pixels"),
        _reason(nt > cfg.max_num_tries_warn, "high_num_tries"),
        _reason(pt > cfg.max_processing_time_ms_warn, "high_processing_time_ms"),
    )
    return (rows
            .withColumn("hard_reasons", F.array_sort(F.array_distinct(F.array_compact(hard))))
            .withColumn("soft_reasons", F.array_sort(F.array_distinct(F.array_compact(soft))))
            .withColumn("status", status_of("hard_reasons", "soft_reasons"))
            .drop("_pts", "_mask"))


def status_of(hard: str, soft: str) -> Column:
    return (F.when(F.size(hard) > 0, F.lit("hard_fail"))
            .when(F.size(soft) > 0, F.lit("soft_warn"))
            .otherwise(F.lit("pass")))


def with_training_key(rows: DataFrame) -> DataFrame:
    """Add ``_key``: (userId, assetId, box numbers printed to 2 decimals as Python prints them).

    Null when the box is invalid or an id is missing.  Each number is rounded from its exact
    binary value with ties to even, so 0.125 keys as 0.12 and 2.675 as 2.67.
    """
    box = F.col("_box")
    ok = box.getField("err").isNull() & F.col("userId").isNotNull() & F.col("assetId").isNotNull()
    key = F.concat_ws(":", F.col("userId"), F.col("assetId"),
                      *[python_fixed(box.getField(n), 2) for n in "xywh"])
    return rows.withColumn("_key", F.when(ok, key))


def mark_duplicates(rows: DataFrame) -> DataFrame:
    """Adds ``dup_reasons``: duplicate_generationId / duplicate_training_key within the batch.

    Order is (createdAt, generationId, assetId); the first row of each key keeps it, and a
    row that fails other checks still claims its keys.  Expects ``_box`` from
    :func:`validate_feedback`.  The training-key test compares each row with the minimum
    order of its key, computed by a partial aggregate, so a hot key never lands in one task.
    """
    order = F.struct("createdAt", "generationId", "assetId")
    by_id = Window.partitionBy("generationId").orderBy("createdAt", "assetId")
    # The keys come out of large JSON-check expressions; staging them keeps the join below
    # from re-planning those expressions inside every pushed-down filter.
    keyed = stage(rows.sparkSession, with_training_key(rows).withColumn("_order", order),
                  "feedback_keys")
    keyed = keyed.withColumn("_id_rank", F.row_number().over(by_id))
    firsts = (keyed.groupBy("_key")
              .agg(F.min("_order").alias("_first")))
    joined = keyed.join(firsts, "_key", "left")
    return (joined
            .withColumn("dup_reasons", F.array_compact(F.array(
                _reason(F.col("_id_rank") > 1, "duplicate_generationId"),
                _reason(F.col("_key").isNotNull() & (F.col("_order") > F.col("_first")),
                        "duplicate_training_key"))))
            .drop("_order", "_first", "_id_rank"))


def feedback_duplicates(rows: DataFrame) -> DataFrame:
    """generationId and the sorted list of duplicate codes that apply to it."""
    checked = mark_duplicates(with_bbox_check(rows, "bbox", "_box"))
    return checked.select("generationId", F.array_sort("dup_reasons").alias("reasons"))


def check_batch(rows: DataFrame, cfg: FeedbackQuality = FeedbackQuality()) -> DataFrame:
    """Row verdicts over one batch: row rules plus duplicate marks, final status and reasons."""
    checked = mark_duplicates(validate_feedback(rows, cfg))
    hard = F.array_sort(F.array_distinct(F.concat("hard_reasons", "dup_reasons")))
    return (checked.withColumn("hard_reasons", hard)
            .withColumn("status", status_of("hard_reasons", "soft_reasons"))
            .drop("dup_reasons", "_box", "_key"))


def qc_summary(verdicts: DataFrame, cfg: FeedbackQuality = FeedbackQuality()) -> DataFrame:
    """One row: counts, rates and the batch gate with its reasons, in order."""
    s = verdicts.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "pass").alias("pass_count"),
        F.count_if(F.col("status") == "soft_warn").alias("soft_warn_count"),
        F.count_if(F.col("status") == "hard_fail").alias("hard_fail_count"))
    rate = lambda c: F.when(F.col("total") > 0, F.col(c) / F.col("total")).otherwise(F.lit(0.0))
    s = (s.withColumn("accepted_count", F.col("pass_count") + F.col("soft_warn_count"))
         .withColumn("hard_fail_rate", rate("hard_fail_count"))
         .withColumn("soft_warn_rate", rate("soft_warn_count")))
    reasons = F.array_compact(F.array(
        _reason(F.col("accepted_count") < cfg.min_accepted_batch_size,
                F.concat(F.lit("accepted_count_below_min:"), F.col("accepted_count").cast("string"),
                         F.lit(f"<{cfg.min_accepted_batch_size}"))),
        _reason(F.col("hard_fail_rate") > cfg.max_hard_fail_rate,
                F.concat(F.lit("hard_fail_rate_exceeded:"), python_fixed(F.col("hard_fail_rate"), 3),
                         F.lit(">" + format(cfg.max_hard_fail_rate, ".3f")))),
        _reason(F.col("soft_warn_rate") > cfg.max_soft_warn_rate,
                F.concat(F.lit("soft_warn_rate_exceeded:"), python_fixed(F.col("soft_warn_rate"), 3),
                         F.lit(">" + format(cfg.max_soft_warn_rate, ".3f"))))))
    return (s.withColumn("block_reasons", reasons)
            .withColumn("blocked", F.size("block_reasons") > 0)
            .select("total", "pass_count", "soft_warn_count", "hard_fail_count", "accepted_count",
                    "hard_fail_rate", "soft_warn_rate", "blocked", "block_reasons"))


def top_reasons(verdicts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` commonest hard and soft reasons, ranked by count then name."""
    exploded = (verdicts.select(F.lit("hard").alias("kind"), F.explode("hard_reasons").alias("reason"))
                .unionByName(verdicts.select(F.lit("soft").alias("kind"),
                                             F.explode("soft_reasons").alias("reason"))))
    counts = exploded.groupBy("kind", "reason").count()
    w = Window.partitionBy("kind").orderBy(F.desc("count"), F.asc("reason"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("kind", F.col("rank").cast("int"), "reason", "count"))


def ready_rows(generations: DataFrame, users: DataFrame, assets: DataFrame) -> DataFrame:
    """Feedback ready for retraining: saved, unused, passed, opted-in user, existing asset.

    Merge joins keep the ids of all users and assets, which grow with the library, out of the driver.
    """
    asset_paths = assets.select(F.col("id").alias("_aid"), "originalPath")
    return (generations
            .where((F.col("saved") == F.lit(True)) & (F.col("usedForTraining") == F.lit(False))
                   & (F.col("qualityStatus") == "pass"))
            .join(opted_in_users(users).hint("merge"), F.col("userId") == F.col("_uid"), "left_semi")
            .join(asset_paths.hint("merge"), F.col("assetId") == F.col("_aid"), "inner")
            .drop("_aid"))


def retrain_readiness(generations: DataFrame, users: DataFrame, assets: DataFrame,
                      threshold: int = 5_000) -> DataFrame:
    """ready_count, used_count and whether ready_count reaches the threshold (inclusive)."""
    ready = ready_rows(generations, users, assets).agg(F.count(F.lit(1)).alias("ready_count"))
    used = generations.agg(F.count_if(F.col("usedForTraining") == F.lit(True)).alias("used_count"))
    return (ready.crossJoin(used)
            .withColumn("trigger", F.col("ready_count") >= F.lit(threshold)))


def select_training_batch(generations: DataFrame, users: DataFrame, assets: DataFrame,
                          n: int = 5_000) -> DataFrame:
    """The oldest ``n`` ready rows by (createdAt, id) with the asset's original path."""
    rows = ready_rows(generations, users, assets).orderBy("createdAt", "id").limit(n)
    return as_feedback_rows(rows).select(
        "generationId", "userId", "assetId", "createdAt", "bbox", "pointCoords", "userSavedMask",
        "originalPath")


def recent_edit_p75(generations: DataFrame, n: int = 200) -> DataFrame:
    """Linear-interpolated p75 of editedPixels over the ``n`` newest saved rows."""
    newest = (generations.where((F.col("saved") == F.lit(True)) & F.col("editedPixels").isNotNull())
              .orderBy(F.desc("createdAt"), F.desc("id")).limit(n))
    return newest.agg(F.percentile(F.col("editedPixels").cast("double"), 0.75).alias("p75"),
                      F.count(F.lit(1)).alias("rows_used"))


def apply_qc_status(generations: DataFrame, verdicts: DataFrame, checked_at: Column,
                    version: int) -> DataFrame:
    """New snapshot: statuses, check time, version and JSON reasons of unblocked verdicts by id.

    ``verdicts`` has generationId, status, hard_reasons and blocked.  Rows of a blocked batch
    and rows without a verdict keep every column as it was.
    """
    v = (verdicts.where(~F.col("blocked"))
         .select(F.col("generationId").alias("_vid"), F.col("status").alias("_vstatus"),
                 F.col("hard_reasons").alias("_vhard")))
    joined = generations.join(v, F.col("id") == F.col("_vid"), "left")
    hit = F.col("_vid").isNotNull()
    new_status = F.when(F.col("_vstatus") == "hard_fail", F.lit("fail")).otherwise(F.lit("pass"))
    reasons = F.when(F.col("_vstatus") == "hard_fail", F.to_json(F.col("_vhard")))
    cols = []
    for name in generations.columns:
        if name == "qualityStatus":
            c = F.when(hit, new_status).otherwise(F.col(name))
        elif name in ("qualityCheckedAt", "updatedAt"):
            c = F.when(hit, checked_at.cast("timestamp")).otherwise(F.col(name))
        elif name == "qualityCheckVersion":
            c = F.when(hit, F.lit(version)).otherwise(F.col(name))
        elif name == "qualityFailReasonsJson":
            c = F.when(hit, reasons).otherwise(F.col(name))
        else:
            c = F.col(name)
        cols.append(c.alias(name))
    return joined.select(*cols)


def feedback_snapshot(generations: DataFrame) -> DataFrame:
    """Typed snapshot: every source column plus parsed box numbers, point count and mask area."""
    cols = generations.columns
    g = with_box_numbers(generations, "bbox", "_nums")
    g = with_json_list(g, "pointCoords", "_p")
    g = with_rle_mask_check(g, "userSavedMask", "_m")
    return g.select(
        *cols,
        *[F.try_element_at(F.col("_nums"), F.lit(i + 1)).alias(n)
          for i, n in enumerate(["box_x", "box_y", "box_w", "box_h"])],
        F.when(F.col("_pitems").isNotNull(), F.size("_pitems")).alias("point_count"),
        fg_area(F.col("_m").getField("mask")).alias("saved_mask_area"))


def feedback_daily_funnel(generations: DataFrame) -> DataFrame:
    """Per UTC day: created, saved, unsaved, unknown, pending, passed, failed, used, hot-user share.

    The hot user is the one with most rows in the whole table; its id is a one-row aggregate
    joined back, so the plan never collects data to the driver.
    """
    per_user = generations.groupBy("userId").agg(F.count(F.lit(1)).alias("_n"))
    hot = per_user.agg(F.min_by("userId", F.struct(-F.col("_n"), F.col("userId"))).alias("_hot"))
    g = generations.crossJoin(F.broadcast(hot))
    return (g.groupBy(F.to_date("createdAt").alias("day"))
            .agg(F.count(F.lit(1)).alias("created"),
                 F.count_if(F.col("saved") == F.lit(True)).alias("saved"),
                 F.count_if(F.col("saved") == F.lit(False)).alias("unsaved"),
                 F.count_if(F.col("saved").isNull()).alias("saved_unknown"),
                 F.count_if(F.col("qualityStatus") == "pending").alias("pending"),
                 F.count_if(F.col("qualityStatus") == "pass").alias("passed"),
                 F.count_if(F.col("qualityStatus") == "fail").alias("failed"),
                 F.count_if(F.col("usedForTraining") == F.lit(True)).alias("used"),
                 (F.count_if(F.col("userId") == F.col("_hot")) / F.count(F.lit(1)))
                 .alias("hot_user_share")))


def user_edit_profile(generations: DataFrame, users: DataFrame) -> DataFrame:
    """Per user: generations, saves, mean edited pixels, p90 tries, heavy-edit share, opt-in.

    The p90 is exact and distributed (a user with a tenth of all rows is ranked across many
    tasks, not collected into one).
    """
    u = users.select(F.col("id").alias("_uid"), F.col("mlTrainingOptIn"))
    g = generations.join(u, F.col("userId") == F.col("_uid"), "inner")
    p90 = exact_percentiles(g, ["userId"], "numTries", {"p90_tries": 0.9})
    base = (g.groupBy("userId")
            .agg(F.count(F.lit(1)).alias("generations"),
                 F.count_if(F.col("saved") == F.lit(True)).alias("saved"),
                 F.avg(F.when(F.col("editedPixels") >= 0, F.col("editedPixels"))).alias("mean_edited_pixels"),
                 (F.count_if(F.col("editedPixels") > 1500) / F.count(F.lit(1))).alias("heavy_edit_share"),
                 F.coalesce(F.max(F.col("mlTrainingOptIn") == F.lit(True)), F.lit(False)).alias("opted_in")))
    return base.join(p90, "userId", "left").select(
        "userId", "generations", "saved", "mean_edited_pixels", "p90_tries", "heavy_edit_share", "opted_in")


def retrain_lineage_report(generations: DataFrame) -> DataFrame:
    """Per retraining run in the feedback table: rows, users and time span of selection."""
    return (generations.where(F.col("usedForTraining") == F.lit(True))
            .groupBy("retrainRunId")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("userId").alias("users"),
                 F.min("usedForTrainingAt").alias("first_used"),
                 F.max("usedForTrainingAt").alias("last_used"),
                 F.min("createdAt").alias("first_created"),
                 F.max("createdAt").alias("last_created")))


def withdrawn_feedback(generations: DataFrame, users: DataFrame) -> DataFrame:
    """Feedback used for training whose user is not opted in: ``generationId``, ``userId``,
    ``retrainRunId``, ``reason``, ``run_rows`` (all rows of that run) and ``run_withdrawn``."""
    opt_in = users.select(F.col("id").alias("_uid"), "mlTrainingOptIn")
    used = (generations.where(F.col("usedForTraining") == F.lit(True)).select("id", "userId", "retrainRunId")
            .join(opt_in, F.col("userId") == F.col("_uid"), "left"))
    reason = (F.when(F.col("_uid").isNull(), "unknown_user").when(F.col("mlTrainingOptIn").isNull(), "consent_unknown")
              .when(~F.col("mlTrainingOptIn"), "opted_out"))
    used = used.withColumn("reason", reason)
    runs = used.groupBy(F.col("retrainRunId").alias("_run")).agg(
        F.count(F.lit(1)).alias("run_rows"), F.count("reason").alias("run_withdrawn"))
    return (used.where(F.col("reason").isNotNull()).join(runs, F.col("retrainRunId").eqNullSafe(F.col("_run")))
            .select(F.col("id").alias("generationId"), "userId", "retrainRunId", "reason", "run_rows", "run_withdrawn"))


def recheck_feedback(checked: DataFrame) -> DataFrame:
    """Judged rows of a checked table (:func:`check_batch` over all feedback) with ``old_status``,
    ``new_status`` and ``trained_on_bad``: used for training, but failing now."""
    new = F.when(F.size("hard_reasons") > 0, "fail").otherwise("pass")
    rows = checked.where(F.col("qualityStatus").isin("pass", "fail"))
    return rows.select("generationId", F.col("qualityStatus").alias("old_status"), new.alias("new_status"), "hard_reasons",
                       (F.coalesce("usedForTraining", F.lit(False)) & (new == "fail")).alias("trained_on_bad"), "status")
