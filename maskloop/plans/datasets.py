"""Manifest, split and retraining-dataset queries over a folder of tables."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskloop.config import Retraining
from maskloop.operators import corpus
from maskloop.operators import datasets as ds
from maskloop.operators import feedback as fb
from maskloop.operators import retraining as rt
from maskloop.session import stage
from maskloop.sinks.audit import append_run_partition, write_snapshot
from maskloop.sinks.files import write_files
from maskloop.sources.tables import Tables

DEFAULT_RUN_ID = "retrain-run"
DEFAULT_RUN_TIME = datetime(2024, 3, 1, tzinfo=timezone.utc)


def scan_manifest(spark: SparkSession, data_dir: str, root: str = "/data") -> DataFrame:
    return ds.scan_manifest(Tables(spark, data_dir).manifests, root)


def audit_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ds.audit_manifest(t.manifests, t.objects, t.encoder_maps)


def merge_manifests(spark: SparkSession, data_dir: str, root: str = "/data") -> DataFrame:
    return ds.merge_manifests(Tables(spark, data_dir).manifests, root)


def take_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.05,
                  root: str = "/data") -> DataFrame:
    return ds.take_fraction(scan_manifest(spark, data_dir, root), fraction)


def split_seeded(spark: SparkSession, data_dir: str, seed: int = 42,
                 fractions: tuple[float, float, float] = (0.7, 0.1, 0.2)) -> DataFrame:
    stems = stage(spark, corpus.complete_pairs(Tables(spark, data_dir).objects), "pair_stems")
    return ds.split_seeded(stems, stems.count(), seed, fractions)


def split_two_stage(spark: SparkSession, data_dir: str, seed: int = 42,
                    fractions: tuple[float, float, float] = (0.7, 0.15, 0.15),
                    names: tuple[str, str, str] = ("train", "val", "prod")) -> DataFrame:
    """Every complete image/annotation pair with its part and its two files (the first path of
    each).  Without pairs there are no rows; a part that would be empty is an error."""
    objects = Tables(spark, data_dir).objects
    stems = stage(spark, corpus.complete_pairs(objects), "pair_stems")
    n = stems.count()
    counts = ds.two_stage_counts(n, fractions)
    if n and min(counts) <= 0:
        raise ValueError(f"split of {n} pairs leaves an empty part: {counts}")
    first = lambda ext, name: objects.where(F.col("ext") == ext).groupBy("stem").agg(F.min("path").alias(name))
    split = ds.split_by_counts(stems, counts, seed, names)
    return (split.join(first(".jpg", "image_path"), "stem").join(first(".json", "annotation_path"), "stem")
            .select("stem", "split", "image_path", "annotation_path"))


def write_split_manifests(spark: SparkSession, data_dir: str, out_path: str, seed: int = 42,
                          fractions: tuple[float, float, float] = (0.7, 0.15, 0.15),
                          names: tuple[str, str, str] = ("train", "val", "prod"),
                          bucket: str = "raw") -> dict:
    """Write one CSV manifest per part of :func:`split_two_stage` (``image_uri, annotation_uri``)
    and a JSON record of seed, fractions and counts.  Without pairs nothing is written."""
    rows = stage(spark, split_two_stage(spark, data_dir, seed, fractions, names), "split_two_stage")
    found = {row["split"]: row["count"] for row in rows.groupBy("split").count().collect()}
    record = {"seed": seed, "fractions": dict(zip(names, fractions)), "counts": {name: found.get(name, 0) for name in names}}
    if found:
        uri = lambda path: F.concat(F.lit(f"s3://{bucket}/"), path)
        (rows.select("split", uri("image_path").alias("image_uri"), uri("annotation_path").alias("annotation_uri"))
         .write.mode("overwrite").partitionBy("split").option("header", True).csv(f"{out_path}/manifests"))
        spark.createDataFrame([(json.dumps(record, sort_keys=True),)], "value string").write.mode(
            "overwrite").text(f"{out_path}/split_record")
    return record


def _passed(spark: SparkSession, data_dir: str) -> DataFrame:
    g = Tables(spark, data_dir).generations
    return g.where(F.col("qualityStatus") == "pass").select(F.col("id").alias("generationId"))


def split_ordered(spark: SparkSession, data_dir: str, val_fraction: float = 0.1,
                  fixed_validation: bool = False) -> DataFrame:
    rows = _passed(spark, data_dir)
    return ds.split_ordered(rows, rows.count(), val_fraction, fixed_validation)


def _training_batch(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    t = Tables(spark, data_dir)
    return fb.select_training_batch(t.generations, t.app_users, t.assets, n)


def compile_annotations(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID,
                        n: int = Retraining.threshold) -> DataFrame:
    compiled = ds.compile_annotations(_training_batch(spark, data_dir, n), run_id)
    return compiled.select("generationId", "skip_reason", "image_target", "annotation_target", "area")


def filter_existing_objects(spark: SparkSession, data_dir: str,
                            n: int = Retraining.threshold) -> DataFrame:
    checked = ds.filter_existing_objects(_training_batch(spark, data_dir, n),
                                         Tables(spark, data_dir).objects)
    return checked.select("generationId", "originalPath", "exists")


def retraining_selection(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID,
                         cfg: Retraining = Retraining(), photos: DataFrame | None = None,
                         fixed_validation: bool = False) -> DataFrame | None:
    """Compiled and split rows of one retraining run, or None when too few rows are ready.

    The ready count is the one number read on the driver; it decides whether the run starts.
    With ``photos``, rows whose photo is not among them are skipped; with a fixed validation
    manifest every accepted row trains.
    """
    t = Tables(spark, data_dir)
    ready = fb.ready_rows(t.generations, t.app_users, t.assets)
    if ready.count() < cfg.threshold:
        return None
    batch = fb.as_feedback_rows(ready.orderBy("createdAt", "id").limit(cfg.threshold))
    compiled = stage(spark, ds.compile_annotations(batch, run_id), "retrain_compiled")
    if photos is not None:
        compiled = stage(spark, ds.skip_missing_photos(compiled, photos), "retrain_stored")
    accepted = compiled.where(F.col("skip_reason").isNull())
    n_accepted = accepted.count()
    if n_accepted < 2 and not fixed_validation:
        return compiled.withColumn("split", F.lit(None).cast("string"))
    splits = ds.split_ordered(accepted, n_accepted, cfg.val_fraction, fixed_validation)
    return compiled.join(splits, "generationId", "left")


def retraining_dataset_job(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID,
                           cfg: Retraining = Retraining()) -> DataFrame:
    rows = retraining_selection(spark, data_dir, run_id, cfg)
    cols = ["generationId", "split", "skip_reason", "image_target", "annotation_target"]
    if rows is None:
        return spark.createDataFrame([], "generationId string, split string, skip_reason string, "
                                         "image_target string, annotation_target string")
    return rows.select(*cols)


def dataset_metadata(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID,
                     n: int = Retraining.threshold) -> DataFrame:
    """Counts and content hash of the dataset compiled from the current training batch."""
    compiled = stage(spark, ds.compile_annotations(_training_batch(spark, data_dir, n), run_id),
                     "metadata_compiled")
    accepted = compiled.where(F.col("skip_reason").isNull())
    n_acc = accepted.count()
    splits = (ds.split_ordered(accepted, n_acc) if n_acc >= 2
              else accepted.select("generationId", F.lit(None).cast("string").alias("split")))
    return ds.dataset_metadata(compiled, splits, run_id)


def mark_used(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID,
              at: datetime = DEFAULT_RUN_TIME, cfg: Retraining = Retraining()) -> DataFrame:
    """Lineage rows of marking the accepted rows of the current retraining run as used."""
    rows = retraining_selection(spark, data_dir, run_id, cfg)
    g = Tables(spark, data_dir).generations
    ids = (rows.where(F.col("skip_reason").isNull()).select("generationId") if rows is not None
           else spark.createDataFrame([], "generationId string"))
    _, lineage = ds.mark_used(g, ids, run_id, F.lit(at))
    return lineage


def write_samples(photos: DataFrame, accepted: DataFrame, out_root: str) -> None:
    """Copy the photo of each accepted row to its target and write its annotation document."""
    files = photos.select(F.col("path").alias("_path"), "content")
    copies = accepted.join(files, F.col("originalPath") == F.col("_path"))
    write_files(copies.select(F.col("image_target").alias("path"), "content"), out_root)
    write_files(accepted.select(F.col("annotation_target").alias("path"),
                                F.encode("annotation_json", "UTF-8").alias("content")), out_root)


def run_retraining_dataset(spark: SparkSession, data_dir: str, out_root: str, run_id: str,
                           run_time: datetime, training_result: dict | None = None,
                           cfg: Retraining = Retraining(), fixed_validation: bool = False) -> dict:
    """The retraining dataset job with its writes.

    Copies each accepted row's photo and writes its annotation document, then one CSV manifest
    per split (paths under ``out_root``), the dataset metadata and a run row, which also counts
    the rows dropped because their photo is not stored; when given an accepted training result it also writes the marked feedback
    snapshot and appends lineage rows.  Returns the run row as a dict.
    """
    from maskloop.operators.evaluation import accept_training_results

    run = {"run_id": run_id, "created_at": run_time.strftime("%Y-%m-%dT%H:%M:%SZ")}
    photos = Tables(spark, data_dir).library_photos
    rows = retraining_selection(spark, data_dir, run_id, cfg, photos, fixed_validation)
    if rows is None:
        run.update(status="below_threshold", requested=0, accepted=0)
    else:
        rows = stage(spark, rows, "retrain_rows")
        accepted = rows.where(F.col("skip_reason").isNull())
        base = f"{out_root}/retraining_runs/{run_id}"
        write_samples(photos, accepted, out_root)
        (accepted.select("split", F.col("image_target").alias("image_uri"),
                         F.col("annotation_target").alias("annotation_uri"))
         .write.mode("overwrite").partitionBy("split").option("header", True).csv(f"{base}/manifests"))
        meta = ds.dataset_metadata(rows, rows.select("generationId", "split"), run_id)
        meta.write.mode("overwrite").json(f"{base}/metadata")
        counts = meta.first().asDict()
        run.update(status="compiled", requested=counts["requested"], accepted=counts["accepted"],
                   content_sha1=counts["content_sha1"],
                   photos_missing=rows.where(F.col("skip_reason") == "photo_not_stored").count())
        if training_result is not None:
            payload = spark.createDataFrame([(run_id, json.dumps(training_result))],
                                            "run_id string, payload string")
            verdict = accept_training_results(payload).first()
            if verdict["accepted"]:
                t = Tables(spark, data_dir)
                snap, lineage = ds.mark_used(t.generations, accepted.select("generationId"),
                                             run_id, F.lit(run_time))
                run["snapshot"] = write_snapshot(snap, f"{out_root}/snapshots", run_id)
                append_run_partition(lineage.withColumn("run_id", F.lit(run_id)),
                                     f"{out_root}/training_data", run_id)
                run["status"] = "succeeded"
            else:
                run.update(status="failed", failure=verdict["reason"])
    append_run_partition(spark.createDataFrame([{k: str(v) for k, v in run.items()}]),
                         f"{out_root}/retraining_runs_log", run_id)
    return run


def retraining_replay_job(spark: SparkSession, data_dir: str, thresholds: tuple[int, ...] = (100, 500, 5_000)) -> DataFrame:
    """The retraining runs that each threshold would have started over the feedback history."""
    t = Tables(spark, data_dir)
    return rt.replay_retraining(rt.replay_rows(t.generations, t.app_users, t.assets), thresholds).drop("look")


def _splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered split; without two rows to split there is no validation part."""
    rows = _passed(spark, data_dir)
    n = rows.count()
    return stage(spark, ds.split_ordered(rows, n, fixed_validation=n < 2), "ordered_split")


def split_leakage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows of the retraining data whose photo is also trained on."""
    t = Tables(spark, data_dir)
    return rt.split_leakage(_splits(spark, data_dir), t.generations, t.assets)


def write_clean_validation(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the list of validation rows whose photo is not trained on, and return those left out."""
    t = Tables(spark, data_dir)
    splits = _splits(spark, data_dir)
    leaks = stage(spark, rt.split_leakage(splits, t.generations, t.assets), "split_leakage")
    (splits.where("split = 'val'").join(leaks, "generationId", "left_anti").select("generationId")
     .write.mode("overwrite").option("header", True).csv(out_path))
    return leaks
