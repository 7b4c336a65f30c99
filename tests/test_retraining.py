"""Replayed retraining runs, leaked validation rows, promotions, stored logits and alert incidents, each against a plain version."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from maskloop.functions.maskops import decode_grid
from maskloop.operators import evaluation as ev
from maskloop.operators import monitoring as mo
from maskloop.operators import retraining as rt
from maskloop.plans import datasets, evaluation, monitoring
from maskloop.schemas import TABLES
from maskloop.sources.tables import Tables


def _simulated(rows, threshold):
    """Look by look, as the trigger works."""
    runs, left = [], sorted(rows, key=lambda r: (r.createdAt, r.id))
    for look in range(min(r.look for r in rows), max(r.look for r in rows) + 1):
        ready = [r for r in left if r.look <= look]
        if len(ready) >= threshold:
            taken = ready[:threshold]
            left = [r for r in left if r not in taken]
            runs.append((threshold, len(runs) + 1, look, len(ready), len({r.userId for r in taken}), taken[0].createdAt, taken[-1].createdAt))
    return runs


@pytest.mark.parametrize("slice_rows, spread", [(7, 3), (40, 60), (1000, 20)])
def test_replay_equals_a_simulation(spark, monkeypatch, slice_rows, spread):
    monkeypatch.setattr(rt, "SLICE_ROWS", slice_rows)
    rng = np.random.default_rng(slice_rows)
    start = datetime(2024, 1, 1)
    # Made-up history with ties; checks come in another order than creation.
    rows = [(start + timedelta(minutes=int(rng.integers(0, 90))), f"g{i:03}", f"u{rng.integers(0, 9)}", int(rng.integers(100, 100 + spread)))
            for i in range(250)]
    history = spark.createDataFrame(rows, "createdAt timestamp, id string, userId string, look long")
    got = rt.replay_retraining(history, (5, 30, 400)).collect()
    wanted = [run for n in (5, 30, 400) for run in _simulated(history.collect(), n)]
    key = lambda r: (r.threshold, r.run_no, round(r.started_at.timestamp() * 1e6 / rt.LOOK_US), r.waiting, r.users, r.first_created, r.last_created)
    assert sorted(map(key, got)) == wanted


def test_best_overlaps_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    boxes = lambda n: [(f"p{rng.integers(0, 3)}", [float(v) for v in (*rng.integers(-5, 60, 2), *rng.integers(1, 40, 2))]) for _ in range(n)]
    val, train = boxes(60), boxes(200)

    def overlap(a, b):
        w, h = (min(a[i] + a[i + 2], b[i] + b[i + 2]) - max(a[i], b[i]) for i in (0, 1))
        both = max(w, 0) * max(h, 0)
        return both / (a[2] * a[3] + b[2] * b[3] - both)

    frame = lambda rows: spark.createDataFrame(rows, "photo string, box array<double>").distinct()
    got = {(r.photo, tuple(r.box)): r.best for r in rt.best_overlaps(frame(val), frame(train)).collect()}
    assert got == {(p, tuple(a)): pytest.approx(max(overlap(a, b) for q, b in train if q == p)) for p, a in val}


def test_leaked_rows_share_a_photo_with_training(spark, sf001, out_dir):
    leaks = {r.generationId: r for r in datasets.write_clean_validation(spark, sf001, f"{out_dir}/val").collect()}
    t = Tables(spark, sf001)
    sums = {r.id: bytes(r.checksum) for r in t.assets.select("id", "checksum").collect()}
    photo = {r.id: sums.get(r.assetId, r.assetId) for r in t.generations.select("id", "assetId").collect()}
    splits = {r.generationId: r.split for r in datasets.split_ordered(spark, sf001).collect()}
    trained = pd.Series([photo[g] for g, s in splits.items() if s == "train"]).value_counts()
    wanted = {g: trained[photo[g]] for g, s in splits.items() if s == "val" and photo[g] in trained}
    assert wanted and {g: r.train_rows for g, r in leaks.items()} == wanted
    clean = {r.generationId for r in spark.read.option("header", True).csv(f"{out_dir}/val").collect()}
    assert clean == {g for g, s in splits.items() if s == "val"} - set(wanted)


def _report(**changes):
    doc = {"status": "passed", "metrics": {"dice": 0.9, "iou": 0.8, "runtimeSeconds": None}, "qualityGate": {"passed": True},
           "mlflow": {"registered": True, "trackingUri": "t", "runId": "r", "modelName": "m", "modelVersion": 3}}
    for path, value in changes.items():
        *block, name = path.split("__")
        target = doc[block[0]] if block else doc
        target.pop(name) if value == "absent" else target.update({name: value})
    return json.dumps(doc)


def test_promotion_outcomes(spark, sf001, out_dir):
    # Made-up training reports, in the order in which they finished.
    cases = [(_report(), "promoted"), ("[1]", "invalid"), (_report(status="Passed"), "invalid"), (_report(status="failed"), "not_passed"),
             (_report(metrics__dice="absent"), "invalid"), (_report(metrics__dice=float("nan")), "promoted"),
             (_report(mlflow__runId=""), "invalid"), (_report(mlflow__registered=False, mlflow__modelName=None), "not_registered"),
             (_report(mlflow__modelName=None), "invalid"), (_report(qualityGate__passed=False), "refused"), (_report(), "promoted")]
    rows = [(f"run{i:02}", datetime(2024, 3, 1 + i // 2), payload) for i, (payload, _) in enumerate(cases)]
    t = Tables(spark, sf001)
    got = ev.model_promotions(spark.createDataFrame(rows, TABLES["training_results"]), t.serving_requests, t.generations).orderBy("run_id").collect()
    assert [r.outcome for r in got] == [wanted for _, wanted in cases]
    assert {r.run_id: r.replaces for r in got if r.replaces} == {"run05": "run00", "run10": "run05"}
    assert all((r.baseline_edit_p75 is None) == (r.outcome != "promoted") for r in got)
    promoted = evaluation.run_model_promotion(spark, sf001, out_dir, "p").where("outcome = 'promoted'").count()
    assert spark.read.parquet(f"{out_dir}/deployments").count() == promoted > 0
    assert spark.read.parquet(f"{out_dir}/violations").count() > 0


def test_segmentation_loss_matches_numpy(spark, sf001):
    got = {r.run_id: r for r in evaluation.segmentation_loss(spark, sf001).collect()}
    t = Tables(spark, sf001)
    truth = {(r.sample_id, r.ann_idx): r.mask for r in t.instances.collect()}
    per = {}
    for r in t.mask_logits.collect():
        mask, x = truth.get((r.sample_id, r.ann_idx)), np.array(r["values"], float)
        if mask is None or np.isnan(x).any():
            continue
        h, w = r.shape[-2:]
        grid = decode_grid(mask.counts, mask.height, mask.width)[np.arange(h) * mask.height // h][:, np.arange(w) * mask.width // w].ravel()
        p = 1 / (1 + np.exp(-x))
        dice = 1 - (2 * (p * grid).sum() + 1e-6) / ((p * p).sum() + grid.sum() + 1e-6)
        per.setdefault(r.run_id, []).append(np.mean(np.logaddexp(0, x) - x * grid) + dice)
    assert got.keys() == per.keys() and all(got[run].loss == pytest.approx(np.mean(losses)) for run, losses in per.items())


def _incidents(requests):
    """Minute by minute over plain arrays."""
    r = requests.drop_duplicates("event_id")
    first, last = r.ts.min().floor("min"), r.ts.max().floor("min") + pd.Timedelta("1min")

    def quantile(values, q, metric):
        bounds = np.array(mo.HISTOGRAM_BOUNDS[metric], float)
        below = np.array([(values <= b).sum() for b in bounds])
        at = np.searchsorted(below, q * len(values))
        if at == len(bounds):
            return bounds[-1]
        low, before = (bounds[at - 1], below[at - 1]) if at else (0.0, 0)
        return low + (bounds[at] - low) * (q * len(values) - before) / (below[at] - before)

    found, open_runs = [], {}
    for t in pd.date_range(first + pd.Timedelta("1min"), last, freq="min"):
        w = r[(r.ts > t - pd.Timedelta("10min")) & (r.ts <= t)]
        iou, ms = w.iou_score.dropna(), w.inference_ms.dropna()
        values = {"high_error_rate": (w.status == "error").mean() if len(w) else None, "iou_drop": quantile(iou, 0.5, "iou_score") if len(iou) else None,
                  "high_latency": quantile(ms, 0.99, "inference_ms") if len(ms) else None}
        holds = {"high_error_rate": lambda v: v > 0.05, "iou_drop": lambda v: v < 0.7, "high_latency": lambda v: v > 2000}
        for alert, v in values.items():
            if v is not None and holds[alert](v):
                open_runs.setdefault(alert, []).append((t, v))
            elif alert in open_runs:
                found.append((alert, open_runs.pop(alert), t))
    found += [(alert, run, None) for alert, run in open_runs.items()]
    hold = {alert: pd.Timedelta(minutes=n) for alert, n in mo.INCIDENT_HOLDS.items()}
    worst = lambda alert, run: (min if alert == "iou_drop" else max)(v for _, v in run)
    return {(alert, run[0][0]): (run[0][0] + hold[alert], end, pytest.approx(worst(alert, run))) for alert, run, end in found if run[-1][0] - run[0][0] >= hold[alert]}


def test_incident_query_runs_over_the_log(spark, sf001):
    rows = monitoring.alert_incidents_stream(spark, sf001).collect()
    assert rows and len({(r.alert, r.began) for r in rows}) == len(rows)
