"""Feedback quality check and readiness queries over a folder of tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskloop.config import FeedbackQuality
from maskloop.operators import feedback as fb
from maskloop.session import stage
from maskloop.sinks.audit import append_run_partition, write_snapshot
from maskloop.sources.tables import Tables


def pending_candidates(spark: SparkSession, data_dir: str, limit: int | None = 20_000) -> DataFrame:
    t = Tables(spark, data_dir)
    return fb.pending_candidates(t.generations, t.app_users, limit)


def cap_per_user(spark: SparkSession, data_dir: str, cap: int = 10) -> DataFrame:
    return fb.cap_per_user(pending_candidates(spark, data_dir), cap).select(
        "generationId", "userId", "createdAt", "rank")


def validate_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = fb.as_feedback_rows(Tables(spark, data_dir).generations)
    return fb.validate_feedback(rows).select("generationId", "status", "hard_reasons", "soft_reasons")


def feedback_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.feedback_duplicates(fb.as_feedback_rows(Tables(spark, data_dir).generations))


def checked_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every generation checked as one batch: row rules plus duplicate marks."""
    checked = fb.check_batch(fb.as_feedback_rows(Tables(spark, data_dir).generations))
    return stage(spark, checked, "checked_generations")


def top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.top_reasons(checked_generations(spark, data_dir))


def qc_batch(spark: SparkSession, data_dir: str,
             cfg: FeedbackQuality = FeedbackQuality()) -> DataFrame:
    """Verdicts of the current QC batch: candidates, per-user cap, checks over the batch."""
    t = Tables(spark, data_dir)
    candidates = fb.cap_per_user(fb.pending_candidates(t.generations, t.app_users, cfg.batch_limit),
                                 cfg.per_user_cap).drop("rank")
    return stage(spark, fb.check_batch(candidates, cfg), "qc_batch")


def qc_summary(spark: SparkSession, data_dir: str,
               cfg: FeedbackQuality = FeedbackQuality()) -> DataFrame:
    return fb.qc_summary(qc_batch(spark, data_dir, cfg), cfg)


def with_gate(verdicts: DataFrame, cfg: FeedbackQuality) -> DataFrame:
    """Attach the batch gate (one row) and the status each row would be written with."""
    gate = fb.qc_summary(verdicts, cfg).select("blocked")
    return (verdicts.crossJoin(F.broadcast(gate))
            .withColumn("new_status",
                        F.when(F.col("blocked"), F.lit("pending"))
                        .when(F.col("status") == "hard_fail", F.lit("fail"))
                        .otherwise(F.lit("pass"))))


def feedback_qc_job(spark: SparkSession, data_dir: str,
                    cfg: FeedbackQuality = FeedbackQuality()) -> DataFrame:
    """Verdict per candidate with the batch gate and the new status (no writes)."""
    return with_gate(qc_batch(spark, data_dir, cfg), cfg).select(
        "generationId", "userId", "assetId", "status", "hard_reasons", "soft_reasons",
        "blocked", "new_status")


def retrain_readiness(spark: SparkSession, data_dir: str, threshold: int = 5_000) -> DataFrame:
    t = Tables(spark, data_dir)
    return fb.retrain_readiness(t.generations, t.app_users, t.assets, threshold)


def select_training_batch(spark: SparkSession, data_dir: str, n: int = 5_000) -> DataFrame:
    t = Tables(spark, data_dir)
    return fb.select_training_batch(t.generations, t.app_users, t.assets, n)


def recent_edit_p75(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    return fb.recent_edit_p75(Tables(spark, data_dir).generations, n)


def apply_qc_status(spark: SparkSession, data_dir: str, checked_at: datetime | None = None,
                    cfg: FeedbackQuality = FeedbackQuality()) -> DataFrame:
    """The feedback snapshot after applying the current QC batch (changed columns shown)."""
    when = checked_at or datetime(2024, 3, 1, tzinfo=timezone.utc)
    t = Tables(spark, data_dir)
    verdicts = with_gate(qc_batch(spark, data_dir, cfg), cfg)
    snap = fb.apply_qc_status(t.generations, verdicts, F.lit(when), cfg.check_version)
    return snap.select("id", "qualityStatus", "qualityCheckedAt", "qualityCheckVersion",
                       "qualityFailReasonsJson", "updatedAt")


def feedback_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.feedback_snapshot(Tables(spark, data_dir).generations).select(
        "id", "box_x", "box_y", "box_w", "box_h", "point_count", "saved_mask_area")


def run_feedback_snapshot_load(generations: DataFrame, out_root: str, run_id: str) -> dict:
    """Write the typed snapshot of a feedback table; rows without id or creation time go to
    quarantine.  Returns both paths."""
    typed = fb.feedback_snapshot(generations)
    broken = F.col("id").isNull() | F.col("createdAt").isNull()
    return {"snapshot": write_snapshot(typed.where(~broken), f"{out_root}/typed_snapshots", run_id),
            "quarantine": write_snapshot(generations.where(broken), f"{out_root}/quarantine", run_id)}


def feedback_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.feedback_daily_funnel(Tables(spark, data_dir).generations)


def user_edit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return fb.user_edit_profile(t.generations, t.app_users)


def retrain_lineage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.retrain_lineage_report(Tables(spark, data_dir).generations)


def run_feedback_qc(spark: SparkSession, data_dir: str, out_root: str, run_id: str,
                    run_time: datetime, cfg: FeedbackQuality = FeedbackQuality(),
                    dry_run: bool = False) -> dict:
    """The QC job with its writes.

    1. Check the batch once and keep the verdicts as a table of this run.  An empty batch ends
       here and writes nothing.
    2. Append the run row to ``qc_runs`` and hard-failed rows to ``rejected_rows``; a rerun of
       the same run id replaces its own partition.
    3. Unless blocked or a dry run, write a new feedback snapshot under ``snapshots/<run_id>``;
       the old snapshot stays readable.

    Returns the one-row gate summary as a dict (the only thing collected).
    """
    t = Tables(spark, data_dir)
    verdicts = stage(spark, with_gate(qc_batch(spark, data_dir, cfg), cfg), "qc_verdicts")
    summary_df = fb.qc_summary(verdicts, cfg)
    summary = summary_df.first().asDict()
    if summary["total"] == 0:
        return summary
    verdicts.write.mode("overwrite").parquet(f"{out_root}/qc_verdicts/run_id={run_id}")
    stamp = F.lit(run_time.strftime("%Y-%m-%dT%H:%M:%SZ"))
    top = fb.top_reasons(verdicts)
    top_json = lambda kind: (top.where(F.col("kind") == kind).orderBy("rank")
                             .agg(F.to_json(F.collect_list(F.array(F.col("reason"),
                                                                   F.col("count").cast("string"))))))
    run_row = (summary_df.select(
        F.lit(run_id).alias("run_id"), stamp.alias("created_at"),
        F.lit(cfg.check_version).alias("quality_check_version"),
        F.col("total").alias("total_candidates"), "accepted_count", "hard_fail_count",
        "soft_warn_count", "hard_fail_rate", "soft_warn_rate", "blocked",
        F.to_json("block_reasons").alias("block_reasons_json"))
        .crossJoin(top_json("hard").toDF("top_hard_fail_reasons_json"))
        .crossJoin(top_json("soft").toDF("top_soft_warn_reasons_json")))
    append_run_partition(run_row, f"{out_root}/qc_runs", run_id)
    rejected = verdicts.where(F.col("status") == "hard_fail").select(
        F.lit(run_id).alias("run_id"), stamp.alias("checked_at"),
        F.lit(cfg.check_version).alias("quality_check_version"),
        "generationId", "userId", "assetId",
        F.to_json("hard_reasons").alias("hard_fail_reasons_json"),
        F.to_json("soft_reasons").alias("soft_warn_reasons_json"),
        F.to_json(F.struct("editedPixels", "numTries", "processingTimeMs")).alias("metrics_json"))
    append_run_partition(rejected, f"{out_root}/rejected_rows", run_id)
    if not summary["blocked"] and not dry_run:
        snap = fb.apply_qc_status(t.generations, verdicts, F.lit(run_time), cfg.check_version)
        summary["snapshot"] = write_snapshot(snap, f"{out_root}/snapshots", run_id)
    return summary


def consent_withdrawal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback already used for training whose user does not, or no longer, consent."""
    t = Tables(spark, data_dir)
    return fb.withdrawn_feedback(t.generations, t.app_users)


def run_consent_withdrawal(spark: SparkSession, data_dir: str, out_root: str, run_id: str) -> DataFrame:
    """Write the training data without withdrawn feedback, and the training runs it touched."""
    gone = stage(spark, consent_withdrawal_job(spark, data_dir), "withdrawn_feedback")
    used = Tables(spark, data_dir).generations.where(F.col("usedForTraining") == F.lit(True))
    write_snapshot(used.join(gone, F.col("id") == F.col("generationId"), "left_anti"), f"{out_root}/training_data", run_id)
    write_snapshot(gone.select("retrainRunId", "run_rows", "run_withdrawn").distinct(), f"{out_root}/touched_runs", run_id)
    return gone


def feedback_recheck_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts that change when all judged feedback is checked again under the current rules."""
    rows = fb.recheck_feedback(checked_generations(spark, data_dir))
    return rows.where(F.col("new_status") != F.col("old_status")).drop("status")


def run_feedback_recheck(spark: SparkSession, data_dir: str, out_root: str, run_id: str, run_time: datetime,
                         version: int) -> DataFrame:
    """Write a feedback snapshot in which every judged row has its new verdict; pending rows stay."""
    rows = stage(spark, fb.recheck_feedback(checked_generations(spark, data_dir)), "rechecked_feedback")
    snapshot = fb.apply_qc_status(Tables(spark, data_dir).generations, rows.withColumn("blocked", F.lit(False)),
                                  F.lit(run_time), version)
    write_snapshot(snapshot, f"{out_root}/snapshots", run_id)
    return rows.where(F.col("new_status") != F.col("old_status")).drop("status")
