"""Jobs with writes: retraining dataset, corpus ingest, uploads, instance index, evaluation."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from maskloop.config import Retraining
from maskloop.plans import datasets, evaluation, monitoring

NOW = datetime(2024, 3, 2, tzinfo=timezone.utc)
# A made-up accepted training report for the tests.
ACCEPTED = {"status": "passed", "metrics": {"dice": 0.9}, "qualityGate": {"passed": True},
            "mlflow": {"runId": "m1", "registered": True, "modelName": "seg", "modelVersion": "7"}}


def test_retraining_dataset_run_writes_and_marks(spark, sf001, out_dir):
    cfg = Retraining(threshold=100)
    run = datasets.run_retraining_dataset(spark, sf001, out_dir, "r1", NOW, ACCEPTED, cfg)
    assert run["status"] == "succeeded" and run["requested"] == 100
    base = f"{out_dir}/retraining_runs/r1"
    manifests = spark.read.option("header", True).csv(f"{base}/manifests")
    assert manifests.count() == run["accepted"]
    assert {r.split for r in manifests.select("split").distinct().collect()} == {"train", "val"}
    assert run["photos_missing"] + run["accepted"] <= 100
    for line in manifests.collect():
        with open(f"{out_dir}/{line.annotation_uri}") as document:
            assert json.load(document)["annotations"][0]["segmentation"]["size"]
        assert os.path.exists(f"{out_dir}/{line.image_uri}")
    lineage = spark.read.parquet(f"{out_dir}/training_data")
    assert lineage.count() == run["accepted"]
    snap = spark.read.parquet(run["snapshot"])
    assert snap.where((F.col("retrainRunId") == "r1") & F.col("usedForTraining")).count() == run["accepted"]
    log = spark.read.parquet(f"{out_dir}/retraining_runs_log").first()
    assert log.status == "succeeded"
    # A rejected training result leaves the feedback untouched.
    rejected = dict(ACCEPTED, status="failed")
    run2 = datasets.run_retraining_dataset(spark, sf001, out_dir, "r2", NOW, rejected, cfg)
    assert run2["status"] == "failed" and "snapshot" not in run2


def test_below_threshold_run_records_nothing_but_the_log(spark, sf001, out_dir):
    run = datasets.run_retraining_dataset(spark, sf001, out_dir, "r0", NOW)
    assert run["status"] == "below_threshold"
    assert not os.path.exists(f"{out_dir}/retraining_runs/r0")


def test_upload_dedupe_appends_new_assets(spark, sf001, out_dir):
    out = monitoring.run_upload_dedupe(spark, sf001, f"{out_dir}/assets", "u1")
    monitoring.run_upload_dedupe(spark, sf001, f"{out_dir}/assets", "u1")  # a retry
    new = spark.read.parquet(f"{out_dir}/assets")
    assert new.count() == out.where(F.col("outcome") == "new_asset").count()
    assert new.where(F.length("checksum") != 20).count() == 0


def test_stored_index_with_other_settings_is_refused(spark, sf001, out_dir):
    path = f"{out_dir}/index"
    evaluation.write_instance_index(spark, sf001, path, {"seed": 42, "fractions": [0.7, 0.1, 0.2]})
    evaluation.write_instance_index(spark, sf001, path, {"seed": 42, "fractions": [0.7, 0.1, 0.2]})
    with pytest.raises(ValueError, match="stored instance index"):
        evaluation.write_instance_index(spark, sf001, path, {"seed": 7, "fractions": [0.7, 0.1, 0.2]})
    assert spark.read.parquet(f"{path}/index").count() > 0


def test_evaluation_results_written_per_run(spark, sf001, out_dir):
    path = evaluation.run_model_evaluation(spark, sf001, out_dir)
    docs = spark.read.json(path)
    assert docs.select("run_id").distinct().count() == docs.count() > 0
