"""Prompt geometry, the instance index, the drift reference and run results against plain
Python evaluations over the tables."""

import json
import os

import numpy as np
import pytest

from maskloop.functions.maskops import decode_grid
from maskloop.plans import evaluation
from maskloop.sources.tables import Tables


def _instances(spark, d):
    rows = {}
    for r in Tables(spark, d).instances.collect():
        rows[(r.sample_id, r.ann_idx)] = r
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scale_and_perturb(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    inst = _instances(spark, d)
    for r in evaluation.scale_prompts(spark, d).collect():
        m = inst[(r.sample_id, r.ann_idx)]
        H, W = m.mask.height, m.mask.width
        s = 1024 / max(H, W)
        nh, nw = round(H * s), round(W * s)
        b = m.bbox
        if b is None:
            g = decode_grid(m.mask.counts, H, W)
            ys, xs = np.nonzero(g)
            if ys.size == 0:
                assert r.x0 is None
                continue
            b = [xs.min(), ys.min(), xs.max() - xs.min(), ys.max() - ys.min()]
        exp = [b[0] * nw / W, b[1] * nh / H, (b[0] + b[2]) * nw / W, (b[1] + b[3]) * nh / H]
        assert [r.x0, r.y0, r.x1, r.y1] == pytest.approx(exp)
    rows = evaluation.perturb_prompts(spark, d).collect()
    assert len(rows) == 3 * sum(1 for m in inst.values() if m.bbox is not None)
    for r in rows:
        m = inst[(r.sample_id, r.ann_idx)]
        H, W = m.mask.height, m.mask.width
        assert 0 <= r.x0 and r.x1 <= W and 0 <= r.y0 and r.y1 <= H
        assert r.x1 - r.x0 >= 1 - 1e-9 and r.y1 - r.y0 >= 1 - 1e-9
    again = {(r.sample_id, r.ann_idx, r.j): r for r in evaluation.perturb_prompts(spark, d).collect()}
    assert all(again[(r.sample_id, r.ann_idx, r.j)] == r for r in rows)


def test_evaluation_job_agrees_with_its_parts(spark, sf001):
    job = {r.run_id: r for r in evaluation.model_evaluation_job(spark, sf001).collect()}
    robust = {r.run_id: r for r in evaluation.prompt_robustness(spark, sf001).collect()}
    subsets = {(r.run_id, r.subset): r.mean_iou for r in evaluation.subset_scores(spark, sf001).collect()}
    for run, r in job.items():
        assert r.iou == pytest.approx(round(robust[run].baseline_iou, 6), abs=1e-6)
        small = subsets.get((run, "eval_small_object"))
        assert (r.small_object_iou is None) == (small is None)
        if small is not None:
            assert r.small_object_iou == pytest.approx(round(small, 6), abs=1e-6)
        gates = [r.dice >= 0.8, r.iou >= 0.7, r.boundary_f1 is not None and r.boundary_f1 >= 0.75,
                 r.iou_drop is not None and r.iou_drop <= 0.15 and r.robust_iou >= 0.5,
                 small is not None and r.small_object_iou >= 0.45,
                 r.low_light_iou is not None and r.low_light_iou >= 0.45]
        assert r.passed == all(gates)
