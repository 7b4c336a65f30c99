"""Scorecards, consent, rechecks, serving prompts and split records against plain Python."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from maskloop.plans import datasets, evaluation, feedback, monitoring
from maskloop.schemas import TABLES
from maskloop.sources.files import read_split_record
from maskloop.sources.tables import Tables

NOW = datetime(2024, 3, 2, tzinfo=timezone.utc)


def test_scorecard_equals_plain_percentiles(spark, sf001):
    t = Tables(spark, sf001)
    requests = t.serving_requests.toPandas().drop_duplicates("event_id")
    made = monitoring.upserted_feedback(spark, sf001).select("createdAt", "saved", "editedPixels").toPandas()
    cards = sorted(monitoring.deployment_scorecard_job(spark, sf001).toPandas().to_dict("records"), key=lambda r: r["deployed_at"])
    ends = [r["deployed_at"] for r in cards[1:]] + [datetime(2100, 1, 1)]
    assert len(cards) == t.deployments.count()
    for card, end in zip(cards, ends):
        r = requests[(requests.ts >= card["deployed_at"]) & (requests.ts < end)]
        g = made[(made.createdAt >= card["deployed_at"]) & (made.createdAt < end)]
        ok, saved = r[r.status == "ok"], g[g.saved.eq(True)]
        assert (card["requests"], card["generations"]) == (len(r), len(g))
        wanted = [(r.status == "error").mean(), ok.inference_ms.quantile(0.95), ok.iou_score.median(), len(saved) / len(g),
                  saved.editedPixels.quantile(0.75)]
        got = [card[c] for c in ("error_rate", "latency_p95", "iou_median", "saved_share", "edit_p75")]
        assert np.allclose(np.array(got, float), np.array(wanted, float), equal_nan=True)


def test_withdrawn_feedback_is_gone_for_good(spark, sf001, out_dir):
    gone = feedback.run_consent_withdrawal(spark, sf001, out_dir, "w")
    left = spark.read.parquet(f"{out_dir}/training_data/w")
    used = Tables(spark, sf001).generations.where("usedForTraining").count()
    assert 0 < gone.count() == used - left.count()
    assert feedback.fb.withdrawn_feedback(left, Tables(spark, sf001).app_users).count() == 0
    assert spark.read.parquet(f"{out_dir}/touched_runs/w").count() == gone.select("retrainRunId").distinct().count()


def test_a_second_recheck_changes_nothing(spark, sf001, out_dir):
    changed = feedback.run_feedback_recheck(spark, sf001, out_dir, "c", NOW, 9)
    assert changed.count() > 0
    snapshot = spark.read.parquet(f"{out_dir}/snapshots/c")
    before = Tables(spark, sf001).generations
    assert snapshot.where("qualityStatus = 'pending'").count() == before.where("qualityStatus = 'pending'").count()
    again = feedback.fb.recheck_feedback(feedback.fb.check_batch(feedback.fb.as_feedback_rows(snapshot)))
    assert again.where("old_status != new_status").count() == 0


@pytest.mark.parametrize("box, points, wanted", [
    ("[10, 20, 30, 40]", "[[1, 2]]", (10, 20, 40, 60, [2, 3])), ('["10", 20, 30, 40]', None, (10, 20, 40, 60, [2, 3])),
    ("[10, 20, -30, 40]", "[[1, 2]]", (50, 100, None, None, [1])), (None, "[[1, 2], [3, 4]]", (1, 2, None, None, [1])),
    ("null", "[[1, 2]]", (1, 2, None, None, [1])), ("[]", "[]", (None,) * 5), ("[1, 2]", "[[1, 2]]", (None,) * 5)])
def test_logged_requests_as_the_model_gets_them(spark, tmp_path, box, points, wanted):
    # A made-up request on an image of 200 x 100 pixels.
    mask = json.dumps({"size": [200, 100], "counts": [20000]})
    row = (1, NOW, "generate", "g", "u", "a", box, points, None, None, None, mask)
    spark.createDataFrame([row, row], TABLES["interactions"]).write.parquet(f"{tmp_path}/interactions.parquet")
    got = evaluation.serving_prompts(spark, str(tmp_path)).collect()
    scale = 1024 / 200
    assert [tuple(r)[1:] for r in got] == [(*(None if v is None else v * scale for v in wanted[:4]), wanted[4])]


def test_two_stage_split_covers_every_pair_once(spark, sf001, sf0001):
    rows = datasets.split_two_stage(spark, sf001)
    stems = datasets.corpus.complete_pairs(Tables(spark, sf001).objects)
    n = stems.count()
    counts = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    train = n * 7 // 10
    assert counts == {"train": train, "val": (n - train) // 2, "prod": n - train - (n - train) // 2}
    assert rows.select("stem").exceptAll(stems).count() == 0
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, datasets.split_two_stage(spark, sf001).collect()))


def test_split_record_entries(spark, tmp_path):
    record = {"train": [{"jpg": "A b/x.y.jpg", "npy": "e/x.npy"}, "A b/x.y.jpg", "dir.d/plain"], "val": []}
    (tmp_path / "record.json").write_text(json.dumps(record, indent=1))
    got = read_split_record(spark, str(tmp_path / "record.json")).orderBy("position").collect()
    assert [tuple(r) for r in got] == [("train", 0, "A b/x.y.jpg", "e/x.npy"), ("train", 1, "A b/x.y.jpg", "A b/x.y.npy"),
                                       ("train", 2, "dir.d/plain", "dir.d/plain.npy")]


def test_snapshots_are_written_again_on_a_retry(spark, sf001, out_dir):
    rows = Tables(spark, sf001).generations
    broken = rows.limit(2).withColumn("id", F.lit(None).cast("string"))
    for _ in range(2):
        paths = feedback.run_feedback_snapshot_load(rows.unionByName(broken), out_dir, "s")
        merged = monitoring.run_feedback_upsert(spark, sf001, out_dir, "s")
    assert spark.read.parquet(paths["snapshot"]).count() == rows.count()
    assert spark.read.parquet(paths["quarantine"]).count() == 2
    ids = spark.read.parquet(merged).select("id")
    assert ids.count() == ids.distinct().count() > rows.count()
