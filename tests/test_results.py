"""Training-result checks, model gates, splits and compile rules on rows built here."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from maskloop.operators import datasets as ds
from maskloop.operators import evaluation as ev

# A made-up training report for the tests (no real run or tracking server behind it).
GOOD = {"status": "passed",
        "metrics": {"dice": 0.9, "iou": 0.8, "boundaryF1": 0.8, "promptRobustIou": 0.6,
                    "promptIouDrop": 0.1, "smallObjectIou": 0.5, "lowLightIou": 0.5, "runtimeSeconds": 100},
        "qualityGate": {"passed": True},
        "mlflow": {"trackingUri": "http://tracking.example", "runId": "r1", "registered": True,
                   "modelName": "m", "modelVersion": "3"}}


def results(spark, payloads):
    rows = [(f"run{i}", p if isinstance(p, str) else json.dumps(p)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "run_id string, payload string")


def variant(**changes):
    doc = json.loads(json.dumps(GOOD))
    for path, value in changes.items():
        node = doc
        keys = path.split("__")
        for k in keys[:-1]:
            node = node[k]
        if value is ...:
            node.pop(keys[-1])
        else:
            node[keys[-1]] = value
    return doc


@pytest.mark.parametrize("doc, reason", [
    (GOOD, ""),
    (variant(status="failed"), "quality_gate_failed:failed"),
    (variant(status=...), "quality_gate_failed:None"),
    (variant(mlflow=...), "missing_mlflow_payload"),
    (variant(mlflow__runId=""), "missing_mlflow_run_id"),
    (variant(mlflow__registered="true"), "model_not_registered"),
    (variant(mlflow__modelVersion=None), "missing_model_version"),
    (variant(mlflow__modelName=""), "missing_model_name"),
    (variant(qualityGate=[]), "missing_quality_gate_block"),
    (variant(qualityGate={"passed": False, "reason": "dice_low"}), "quality_gate_not_passed:dice_low"),
    (variant(qualityGate={"passed": 0, "failReason": "x"}), "quality_gate_not_passed:x"),
    (variant(qualityGate={"passed": False, "reason": None}), "quality_gate_not_passed:unspecified"),
    (variant(metrics={}), "missing_metrics"),
])
def test_accept_training_results(spark, doc, reason):
    r = ev.accept_training_results(results(spark, [doc])).first()
    assert r.reason == reason and r.accepted == (reason == "")


def test_result_contract_lists_every_violation(spark):
    broken = variant(status=7, metrics={"dice": None, "iou": "high", "runtimeSeconds": 3}, mlflow={"registered": True, "runId": ""})
    found = ev.check_result_contract(results(spark, [broken, GOOD, "[1, 2]", "{"])).collect()
    assert {(r.run_id, r.field, r.problem) for r in found} == {
        ("run0", "status", "wrong_type"), ("run0", "metrics.dice", "missing"), ("run0", "metrics.iou", "wrong_type"),
        ("run0", "mlflow.runId", "empty"), ("run0", "mlflow.trackingUri", "missing"),
        ("run0", "mlflow.modelName", "missing"), ("run0", "mlflow.modelVersion", "missing"),
        ("run2", "payload", "unreadable"), ("run3", "payload", "unreadable")}


def test_quality_gates_are_inclusive_and_fail_on_missing(spark):
    edge = variant(metrics__dice=0.8, metrics__iou=0.7, metrics__runtimeSeconds=10800,
                   metrics__promptIouDrop=0.15, metrics__promptRobustIou=0.5)
    nan_text = json.dumps(GOOD).replace('"dice": 0.9', '"dice": NaN')
    rows = ev.model_quality_gates(results(spark, [edge, variant(metrics__iou=None), nan_text, "{"])).orderBy("run_id").collect()
    assert rows[0].passed
    assert not rows[1].pass_iou and not rows[1].passed and rows[1].pass_dice
    assert not rows[2].pass_dice
    assert not any([rows[3].pass_dice, rows[3].pass_iou, rows[3].passed])


def test_split_counts():
    assert ds.split_counts(10, (0.7, 0.1, 0.2)) == (7, 1, 2)
    assert ds.split_counts(90, (0.7, 0.1, 0.2)) == (63, 9, 18)
    with pytest.raises(ValueError):
        ds.split_counts(3, (0.7, 0.1, 0.2))
    assert [ds.ordered_val_count(n) for n in (2, 5, 15, 25, 100)] == [1, 1, 2, 2, 10]
    with pytest.raises(ValueError):
        ds.ordered_val_count(1)


def test_seeded_split_is_exact_and_repeatable(spark):
    stems = spark.createDataFrame([(f"img_{i}",) for i in range(101)], "stem string")
    a = {r.stem: r.split for r in ds.split_seeded(stems, 101, seed=5).collect()}
    b = {r.stem: r.split for r in ds.split_seeded(stems.repartition(7), 101, seed=5).collect()}
    assert a == b
    assert sorted(list(a.values()).count(s) for s in ("train", "val", "test")) == [10, 21, 70]


def test_compile_skip_reasons(spark):
    mask = json.dumps({"size": [2, 2], "counts": [1, 2, 1]})
    rows = [("ok", "[1, 1, 2, 2]", "[[1, 1]]", mask, "u/a/photo.PNG"),
            ("nopath", "[1, 1, 2, 2]", None, mask, "  "),
            ("box", "[1, 1, 0, 2]", None, mask, "u/a/p.jpg"),
            ("b64", "[1, 1, 2, 2]", None, "iVBORw0KGgoAAAANSUhEUg==", "u/a/p.jpg"),
            ("pts", "[1, 1, 2, 2]", "[[1, 2, 3]]", mask, "u/a/p.gif")]
    df = spark.createDataFrame(rows, "generationId string, bbox string, pointCoords string, "
                                     "userSavedMask string, originalPath string")
    got = {r.generationId: r for r in ds.compile_annotations(df, "R").collect()}
    assert got["ok"].skip_reason is None and got["ok"].image_target == "retraining_runs/R/images/ok.png"
    assert got["ok"].annotation_target == "retraining_runs/R/annotations/ok.json" and got["ok"].area == 2
    assert json.loads(got["ok"].annotation_json)["annotations"][0]["segmentation"]["counts"] == [1, 2, 1]
    assert got["nopath"].skip_reason == "missing_original_image"
    assert got["box"].skip_reason == "invalid_row:bbox"
    assert got["b64"].skip_reason == "invalid_row:mask"
    assert got["pts"].skip_reason == "invalid_row:points" and got["pts"].image_target is None


def test_mark_used_is_idempotent(spark):
    from datetime import datetime, timezone
    from maskloop.schemas import TABLES
    t0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
    row = {f.name: None for f in TABLES["generations"].fields}
    gens = [dict(row, id=i, userId="u", assetId="a", usedForTraining=False, createdAt=t0) for i in ("g1", "g2")]
    g = spark.createDataFrame([tuple(r[f.name] for f in TABLES["generations"].fields) for r in gens],
                              TABLES["generations"])
    ids = spark.createDataFrame([("g1",), ("missing",)], "generationId string")
    t1 = datetime(2024, 2, 1, tzinfo=timezone.utc)
    snap, lineage = ds.mark_used(g, ids, "R", F.lit(t1))
    snap = spark.createDataFrame(snap.collect(), g.schema)
    assert [r.generationId for r in lineage.collect()] == ["g1"]
    again, lineage2 = ds.mark_used(snap, ids, "R", F.lit(datetime(2024, 3, 1, tzinfo=timezone.utc)))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, snap.collect()))
    assert lineage2.first().selectedForRetrainingAt == lineage.first().selectedForRetrainingAt


def _compile_reason(row):
    """The compile rules walked in plain Python (first failing check wins)."""
    path = row.originalPath
    if path is None or not path.strip():
        return "missing_original_image"
    try:
        box = json.loads(row.bbox)
        ok = isinstance(box, list) and len(box) == 4
        vals = [float(v) for v in box] if ok else None
        if not ok or not (vals[2] > 0 and vals[3] > 0):
            return "invalid_row:bbox"
    except (TypeError, ValueError):
        return "invalid_row:bbox"
    text = row.userSavedMask
    try:
        mask = json.loads(text) if text is not None and text.lstrip().startswith("{") else None
        size, counts = mask.get("size"), mask.get("counts")
        h, w = int(size[0]), int(size[1])
        runs = [int(c) for c in counts]
        if len(size) != 2 or h <= 0 or w <= 0 or min(runs, default=0) < 0 or sum(runs) != h * w:
            return "invalid_row:mask"
        if any(isinstance(c, float) and c != int(c) for c in counts) or any(isinstance(c, str) for c in counts):
            return "invalid_row:mask"
    except (TypeError, ValueError, AttributeError, IndexError):
        return "invalid_row:mask"
    if row.pointCoords is not None:
        pts = json.loads(row.pointCoords) if row.pointCoords.strip() else None
        pairs_ok = isinstance(pts, list) and all(
            isinstance(p, list) and len(p) == 2 and all(isinstance(v, (int, float)) and not isinstance(v, bool)
                                                        for v in p) for p in pts)
        if pts is not None and not pairs_ok:
            return "invalid_row:points"
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compile_matches_rule_walk(spark, data_root, folder):
    import os
    from maskloop.operators import feedback as fb
    from maskloop.sources.tables import Tables
    d = os.path.join(data_root, folder)
    t = Tables(spark, d)
    batch = fb.select_training_batch(t.generations, t.app_users, t.assets, 5000)
    rows = {r.generationId: r for r in batch.collect()}
    got = {r.generationId: r.skip_reason for r in ds.compile_annotations(batch, "R").collect()}
    want = {gid: _compile_reason(r) for gid, r in rows.items()}
    assert got == want


def test_content_hash_is_the_digest_of_the_accepted_rows(spark, sf001):
    import hashlib
    from maskloop.operators import feedback as fb
    from maskloop.sources.tables import Tables
    t = Tables(spark, sf001)
    batch = fb.select_training_batch(t.generations, t.app_users, t.assets, 5000)
    compiled = ds.compile_annotations(batch, "R")
    rows = sorted((r.createdAt, r.generationId, r.image_target, r.annotation_target)
                  for r in compiled.where("skip_reason IS NULL").collect())
    accepted = [{"generationId": g, "image_uri": "s3://raw/" + i, "annotation_uri": "s3://raw/" + a}
                for _, g, i, a in rows]
    splits = compiled.select("generationId", F.lit("train").alias("split"))
    meta = ds.dataset_metadata(compiled, splits, "R", uri_prefix="s3://raw/").first()
    assert meta.content_sha1 == hashlib.sha1(json.dumps(accepted, sort_keys=True).encode()).hexdigest()
    # The same definition for a larger list.
    many = spark.range(9000).select(
        F.lit(None).cast("string").alias("skip_reason"), F.timestamp_seconds("id").alias("createdAt"),
        F.format_string("g%05d", "id").alias("generationId"), F.lit("i").alias("image_target"), F.lit("a").alias("annotation_target"))
    items = [{"generationId": f"g{i:05d}", "image_uri": "i", "annotation_uri": "a"} for i in range(9000)]
    meta = ds.dataset_metadata(many, splits, "R").first()
    assert meta.content_sha1 == hashlib.sha1(json.dumps(items, sort_keys=True).encode()).hexdigest()


def test_two_stage_split_and_written_manifests(spark, sf001, tmp_path):
    from maskloop.plans import datasets as plans_ds
    assert ds.two_stage_counts(100) == (70, 15, 15)
    assert ds.two_stage_counts(57) == (39, 9, 9)
    record = plans_ds.write_split_manifests(spark, sf001, str(tmp_path))
    manifests = spark.read.option("header", True).csv(str(tmp_path / "manifests"))
    got = {r.split: r["count"] for r in manifests.groupBy("split").count().collect()}
    assert got == record["counts"] and sum(got.values()) == 57
    assert manifests.where(~F.col("image_uri").startswith("s3://raw/")).count() == 0


def test_rows_without_a_stored_photo_are_skipped(spark, sf001):
    from maskloop.config import Retraining
    from maskloop.plans import datasets as plans_ds
    from maskloop.sources.tables import Tables
    photos = Tables(spark, sf001).library_photos
    rows = plans_ds.retraining_selection(spark, sf001, "R", Retraining(threshold=100), photos, fixed_validation=True)
    accepted = rows.where("skip_reason is null")
    stored = photos.select(F.col("path").alias("originalPath"))
    assert rows.where("skip_reason = 'photo_not_stored'").count() > 0
    assert accepted.join(stored, "originalPath", "left_anti").count() == 0
    # With a fixed validation manifest every accepted row trains.
    assert accepted.where("split = 'train'").count() == accepted.count() > 0


def test_reference_sql_agrees_on_edge_reports(spark):
    import duckdb
    from maskloop.plans.oracle import load
    docs = [GOOD, variant(status="failed"), variant(status=...), variant(mlflow=...),
            variant(mlflow__runId=""), variant(mlflow__registered="true"), variant(mlflow__modelVersion=None),
            variant(qualityGate=[]), variant(qualityGate={"passed": False, "reason": "dice_low"}),
            variant(qualityGate={"passed": 0, "failReason": "x"}), variant(metrics={}),
            variant(status=True), variant(metrics__iou="0.9"), variant(metrics__dice=None), "{"]
    df = results(spark, docs)
    con = duckdb.connect()
    con.execute("CREATE TABLE training_results AS SELECT * FROM (VALUES " + ", ".join(
        "(?, ?)" for _ in docs) + ") t(run_id, payload)", [x for r in df.collect() for x in r])
    for name, fn in (("accept_training_results", ev.accept_training_results),
                     ("model_quality_gates", ev.model_quality_gates)):
        want = sorted(tuple(list(x) if isinstance(x, list) else x for x in r) for r in con.execute(load(name)).fetchall())
        got = sorted(tuple(list(x) if isinstance(x, list) else x for x in r) for r in fn(df).collect())
        assert got == want, name
