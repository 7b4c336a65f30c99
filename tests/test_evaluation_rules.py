"""Run-level scores, subset lines, quantiles and mask normalisation against plain Python
evaluations over the tables."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import numpy as np
import pytest

from maskloop.functions.maskops import decode_grid
from maskloop.plans import evaluation, monitoring
from maskloop.operators import monitoring as mo
from maskloop.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run_scores(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    t = Tables(spark, d)
    truth = {}
    for r in t.instances.collect():
        truth[(r.sample_id, r.ann_idx)] = r
    ious = {}
    for r in evaluation.mask_overlap(spark, d).collect():
        ious[(r.run_id, r.sample_id, r.ann_idx, r.jitter_idx)] = r.iou
    runs = defaultdict(lambda: {"base": [], "jit": defaultdict(list)})
    for (run, sid, idx, j), iou in ious.items():
        if truth[(sid, idx)].split != "test":
            continue
        if j == 0:
            runs[run]["base"].append(iou)
        else:
            runs[run]["jit"][(sid, idx)].append(iou)
    got = {r.run_id: r for r in evaluation.prompt_robustness(spark, d).collect()}
    for run, v in runs.items():
        base = np.mean(v["base"]) if v["base"] else None
        robust = np.mean([np.mean(x) for x in v["jit"].values()]) if v["jit"] else None
        assert got[run].baseline_iou == pytest.approx(base)
        assert got[run].robust_iou == pytest.approx(robust)
    # Subset lines: file stem of the image URI, ann_idx defaulting to 0 and clamped.
    k = defaultdict(int)
    for sid, _ in truth:
        k[sid] += 1
    lines = []
    for r in t.manifests.collect():
        if r.manifest in ("eval_small_object", "eval_low_light") and r.image_uri is not None:
            sid = r.image_uri.strip().rsplit("/", 1)[-1].rsplit(".", 1)[0]
            if k[sid]:
                lines.append((r.manifest, sid, min(max(r.ann_idx or 0, 0), k[sid] - 1)))
    want = defaultdict(list)
    for (run, sid, idx, j), iou in ious.items():
        if j == 0:
            for subset, lsid, lidx in lines:
                if (lsid, lidx) == (sid, idx):
                    want[(run, subset)].append(iou)
    got_sub = {(r.run_id, r.subset): r for r in evaluation.subset_scores(spark, d).collect()}
    assert set(got_sub) == set(want)
    for key, vals in want.items():
        assert got_sub[key].mean_iou == pytest.approx(np.mean(vals)) and got_sub[key].lines == len(vals)


def test_histogram_quantiles(spark, sf001):
    hist = mo.bucket_histogram(Tables(spark, sf001).serving_requests)
    rows = hist.collect()
    got = {(r.hour, r.metric): r for r in mo.histogram_quantile(hist).collect()}
    for r in rows:
        bounds = mo.HISTOGRAM_BOUNDS[r.metric]
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            rank = q * r["count"]
            i = next(i for i, c in enumerate(r.le_counts) if c >= rank)
            if i == len(bounds):
                exp = bounds[-1]
            else:
                lo = bounds[i - 1] if i > 0 else 0.0
                prev = r.le_counts[i - 1] if i > 0 else 0
                exp = lo + (bounds[i] - lo) * (rank - prev) / (r.le_counts[i] - prev)
            assert getattr(got[(r.hour, r.metric)], name) == pytest.approx(exp)


def test_normalized_json_masks_decode_to_their_area(spark, sf001):
    got = evaluation.normalize_masks(spark, sf001).collect()
    src = {r.id: r.userSavedMask for r in Tables(spark, sf001).generations.collect()}
    for r in got:
        text = src[r.generationId]
        if r.mask is None:
            assert r.error is not None
            continue
        grid = decode_grid(r.mask.counts, r.mask.height, r.mask.width)
        assert r.area == int(grid.sum())
        if text.lstrip().startswith("{"):
            doc = json.loads(text)
            assert [int(c) for c in doc["counts"]] == list(r.mask.counts)
        ys, xs = np.nonzero(grid)
        assert r.box == (None if ys.size == 0 else [xs.min(), ys.min(), xs.max(), ys.max()])


def test_upsert_keeps_target_rows_and_inserts_new(spark, sf001):
    t = Tables(spark, sf001)
    merged = {r.id: r for r in monitoring.upserted_feedback(spark, sf001).collect()}
    state = {r.generationId: r for r in monitoring.feedback_state(spark, sf001).collect()}
    target = {r.id: r for r in t.generations.collect()}
    assert set(merged) == set(target) | set(state)
    for gid, row in merged.items():
        if gid in state:
            s = state[gid]
            assert (row.numTries, row.editedPixels, row.saved) == (s.numTries, s.editedPixels, s.saved)
            assert row.updatedAt == s.lastEventAt
            if gid not in target:
                assert (row.qualityStatus, row.source, row.usedForTraining) == ("pending", "real", False)
        else:
            assert row == target[gid]
