"""Monitoring queries and streams over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskloop.config import Retraining, Rollback
from maskloop.operators import feedback as fb
from maskloop.operators import generations as gs
from maskloop.operators import monitoring as mo
from maskloop.session import broadcast_if_small, run_folder, stage
from maskloop.sinks.audit import append_run_partition, write_snapshot
from maskloop.sources.tables import Tables, read_stream
from maskloop.streaming import jobs


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.error_rate(Tables(spark, data_dir).serving_requests)


def bucket_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.bucket_histogram(Tables(spark, data_dir).serving_requests)


def histogram_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = stage(spark, mo.bucket_histogram(Tables(spark, data_dir).serving_requests), "histograms")
    return mo.histogram_quantile(hist)


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.latency_summary(Tables(spark, data_dir).serving_requests)


def deploy_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return mo.deploy_baselines(t.deployments, t.serving_requests, t.generations)


def admit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return mo.admit_requests(t.interactions, t.assets)


def upload_dedupe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return mo.dedupe_uploads(t.uploads, t.assets, t.app_users).select("upload_id", "outcome", "asset_id")


def run_upload_dedupe(spark: SparkSession, data_dir: str, assets_out: str, run_id: str = "uploads") -> DataFrame:
    """Resolve uploads and append one new asset per new (owner, content) to ``assets_out``.

    New assets go to the run's own partition, so a retried run replaces what it wrote instead
    of adding the assets twice.
    """
    t = Tables(spark, data_dir)
    resolved = stage(spark, mo.dedupe_uploads(t.uploads, t.assets, t.app_users), "uploads_resolved")
    new = resolved.where(F.col("outcome") == "new_asset").select(
        F.concat(F.lit("upload-"), F.col("upload_id").cast("string")).alias("id"),
        F.col("userId").alias("ownerId"),
        F.concat(F.lit("library/"), F.col("userId"), F.lit("/"), F.col("fileName")).alias("originalPath"),
        F.col("fileName").alias("originalFileName"), F.unhex("_sha").alias("checksum"),
        F.col("ts").alias("fileCreatedAt"))
    append_run_partition(new.withColumn("run_id", F.lit(run_id)), assets_out, run_id)
    return resolved.select("upload_id", "outcome", "asset_id")


def feedback_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch fold of the interaction log into current feedback rows."""
    return gs.generation_state(Tables(spark, data_dir).interactions)


def generation_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fold as a stream (available data, then stop) and return the folded rows."""
    events = read_stream(spark, data_dir, "interactions")
    state = jobs.generation_state_stream(spark, events, run_folder(spark, "generation_state"))
    return state.select("generationId", "userId", "assetId", "bbox", "pointCoords", "createdAt",
                        "numTries", "editedPixels", "processingTimeMs", "saved", "userSavedMask")


def upserted_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return gs.feedback_upsert(t.generations, gs.generation_state(t.interactions))


def feedback_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return upserted_feedback(spark, data_dir).select(
        "id", "userId", "numTries", "editedPixels", "saved", "qualityStatus", "createdAt", "updatedAt")


def run_feedback_upsert(spark: SparkSession, data_dir: str, out_root: str, run_id: str) -> str:
    """Write the merged feedback snapshot to a folder of this run; a retry replaces it."""
    return write_snapshot(upserted_feedback(spark, data_dir), f"{out_root}/snapshots", run_id)


def rollback_monitor_job(spark: SparkSession, data_dir: str, cfg: Rollback = Rollback()) -> DataFrame:
    t = Tables(spark, data_dir)
    feedback = stage(spark, upserted_feedback(spark, data_dir), "upserted_feedback")
    return mo.rollback_decisions(t.serving_requests, t.deployments, feedback, cfg)


def event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_stream(spark, data_dir, "interactions")
    return jobs.event_rates_stream(spark, events, run_folder(spark, "event_rates"))


def sliding_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per kind in ten-minute windows that slide by one minute, run as a stream."""
    events = read_stream(spark, data_dir, "interactions")
    return jobs.sliding_event_rates_stream(spark, events, run_folder(spark, "sliding_event_rates"))


def behaviour_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly histograms of boxes, points, edits, tries and waiting time, run as a stream."""
    events = read_stream(spark, data_dir, "interactions")
    return jobs.behaviour_metrics_stream(spark, events, run_folder(spark, "behaviour_metrics"))


def deployment_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each deployed model did while it was in force, against its baseline."""
    t = Tables(spark, data_dir)
    feedback = stage(spark, upserted_feedback(spark, data_dir), "upserted_feedback")
    return mo.deployment_scorecard(t.deployments, t.serving_requests, feedback)


def serving_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_stream(spark, data_dir, "serving_requests")
    return jobs.serving_metrics_stream(spark, requests, run_folder(spark, "serving_metrics"))


def alert_incidents_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per incident of the serving alerts, run as a stream."""
    requests = read_stream(spark, data_dir, "serving_requests")
    return jobs.alert_incidents_stream(spark, requests, run_folder(spark, "alert_incidents"))


def qc_micro_batch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_stream(spark, data_dir, "interactions")
    return jobs.qc_micro_batch_stream(spark, events, Tables(spark, data_dir).app_users,
                                      run_folder(spark, "qc_stream"))


def alert_conditions(spark: SparkSession, data_dir: str, cfg: Rollback = Rollback(),
                     retraining: Retraining = Retraining()) -> DataFrame:
    """Per minute and rule, whether the rule's condition holds.

    Error rate, IoU median and latency p99 over the last ten minutes; ready feedback rows in
    the current snapshot; rollbacks recorded in the last hour; drift flags in the last 30
    minutes (from the drift scores of the generate requests).
    """
    from maskloop.plans import drift

    t = Tables(spark, data_dir)
    decisions = stage(spark, rollback_monitor_job(spark, data_dir, cfg), "alert_rollback")
    r = mo.dedupe_events(t.serving_requests)
    ok = r.where(F.col("status") == "ok")
    p99 = mo.sliding_percentile(ok, "inference_ms", 0.99).withColumnRenamed("percentile", "p99")
    ready = fb.ready_rows(t.generations, t.app_users, t.assets).agg(F.count(F.lit(1)).alias("ready"))
    rollbacks = (t.deployments.where(F.col("rollback_count") > 0)
                 .select(F.col("deployed_at").alias("_rb")))
    try:
        flags, no_drift = drift.drift_flag_minutes(spark, data_dir), F.lit(False)
    except ValueError:  # too few training annotations for a drift reference: drift is unknown
        no_drift = F.lit(None).cast("boolean")
        flags = spark.createDataFrame([], "minute timestamp")
    base = decisions.join(p99, "minute", "left").crossJoin(F.broadcast(ready))
    rb_recent = (base.select("minute").join(broadcast_if_small(rollbacks), (F.col("_rb") <= F.col("minute"))
                                            & (F.col("_rb") > F.col("minute") - F.expr("INTERVAL 60 MINUTES")))
                 .groupBy("minute").agg(F.lit(True).alias("_rb_any")))
    drift_recent = (flags.select(F.explode(F.sequence(F.lit(0), F.lit(29))).alias("_k"), "minute")
                    .select(F.timestamp_micros(F.unix_micros("minute") + F.col("_k") * mo.MINUTE_US).alias("minute"))
                    .distinct().withColumn("_drift_any", F.lit(True)))
    base = base.join(rb_recent, "minute", "left").join(drift_recent, "minute", "left")
    holds = lambda rule: F.coalesce(rule, F.lit(False)).alias("active")  # minutes without traffic are quiet
    rules = F.array(
        F.struct(F.lit("HighErrorRate").alias("alert"), holds(F.col("error_rate") > 0.05)),
        F.struct(F.lit("LowIouMedian").alias("alert"), holds(F.col("iou_median") < 0.70)),
        F.struct(F.lit("HighLatencyP99").alias("alert"), holds(F.col("p99") > 2000)),
        F.struct(F.lit("RetrainingReady").alias("alert"),
                 (F.col("ready") >= retraining.alert_ready_rows).alias("active")),
        F.struct(F.lit("DriftDetected").alias("alert"), F.coalesce("_drift_any", no_drift).alias("active")),
        F.struct(F.lit("RollbackTriggered").alias("alert"), F.coalesce("_rb_any", F.lit(False)).alias("active")))
    return base.select("minute", F.explode(rules).alias("_r")).select("minute", "_r.alert", "_r.active")


def alert_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.alert_states(alert_conditions(spark, data_dir))
