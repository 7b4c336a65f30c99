"""Rollback decisions and alert holds against a direct evaluation on the tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from maskloop.plans import monitoring
from maskloop.operators import monitoring as mo


def test_rollback_minutes_match_direct_evaluation(spark, sf001):
    got = monitoring.rollback_monitor_job(spark, sf001).toPandas().set_index("minute")
    req = monitoring.Tables(spark, sf001).serving_requests.toPandas().drop_duplicates("event_id")
    dep = monitoring.Tables(spark, sf001).deployments.toPandas().sort_values("deployed_at")
    fb = monitoring.upserted_feedback(spark, sf001).toPandas()
    fb = fb[fb["saved"].fillna(False).astype(bool) & fb["editedPixels"].notna()]
    first = dep["deployed_at"].min().ceil("min")
    last = req["ts"].max().floor("min")
    minutes = pd.date_range(first, last, freq="min")
    assert len(got) == len(minutes)
    rng = np.random.default_rng(0)
    for t in [*minutes[:120], *rng.choice(minutes, size=40, replace=False)]:
        t = pd.Timestamp(t)
        row = got.loc[t]
        d = dep[dep["deployed_at"] <= t].iloc[-1]
        win = req[(req["ts"] > t - dt.timedelta(minutes=10)) & (req["ts"] <= t)]
        err = (win["status"] == "error").mean() if len(win) else None
        ok = win[(win["status"] == "ok") & win["iou_score"].notna()]["iou_score"]
        iou = float(np.median(ok)) if len(ok) else None
        newest = fb[fb["createdAt"] <= t].sort_values(["createdAt", "id"], ascending=False).head(200)
        p75 = float(np.percentile(newest["editedPixels"].astype(float), 75)) if len(newest) else None
        for name, exp in (("error_rate", err), ("iou_median", iou), ("edit_p75", p75)):
            val = row[name]
            if exp is None:
                assert pd.isna(val), (t, name)
            else:
                assert val == pytest.approx(exp), (t, name)
        age = (t - d["deployed_at"]).total_seconds() / 60
        trig = ((err is not None and err > 0.05)
                or (iou is not None and d["baseline_iou_median"] - iou > 0.15)
                or (p75 is not None and pd.notna(d["baseline_edit_pixels_p75"])
                    and d["baseline_edit_pixels_p75"] > 0 and p75 > 2 * d["baseline_edit_pixels_p75"]))
        expected = ("warmup" if age < 30 else "ok" if not trig
                    else "rollback_skipped_no_previous" if d["previous_model_s3_key"] is None else "rollback")
        assert row["decision"] == expected, t


def _most_rows(df) -> int:
    """The most rows that any step of the query puts out."""
    run = df._jdf.queryExecution()
    run.toRdd().count()

    def steps(plan):
        metric = plan.metrics().get("numOutputRows")
        yield metric.get().value() if metric.isDefined() else 0
        name = plan.nodeName()
        inner = plan.executedPlan() if name == "AdaptiveSparkPlan" else plan.plan() if "QueryStage" in name else None
        children = plan.children()
        for child in [inner] if inner is not None else [children.apply(i) for i in range(children.size())]:
            yield from steps(child)

    return max(steps(run.executedPlan()))


def test_newest_edits_are_not_copied_for_every_window(spark):
    values = np.random.default_rng(5).integers(0, 9000, 700).astype(float).tolist()
    ranked = spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "_r long, _v double")
    anchors = spark.range(701).selectExpr("id AS _anchor", "id AS _top")
    found = mo.newest_p75(ranked, anchors, n=30)
    want = {top: float(np.percentile(values[max(0, top - 30):top], 75)) if top else None for top in range(701)}
    assert {r._anchor: r._p75 for r in found.collect()} == want
    assert _most_rows(found) <= 3 * len(values)


def test_alert_holds(spark):
    t0 = dt.datetime(2024, 1, 1)
    active = [False, True, True, True, False, True]
    rows = [(t0 + dt.timedelta(minutes=i), "HighErrorRate", a) for i, a in enumerate(active)]
    rows += [(t0 + dt.timedelta(minutes=i), "DriftDetected", a) for i, a in enumerate(active)]
    df = spark.createDataFrame(rows, "minute timestamp, alert string, active boolean")
    got = {(r.alert, r.minute): r.state for r in mo.alert_states(df).collect()}
    states = [got[("HighErrorRate", t0 + dt.timedelta(minutes=i))] for i in range(6)]
    assert states == ["inactive", "pending", "pending", "firing", "inactive", "pending"]
    drift = [got[("DriftDetected", t0 + dt.timedelta(minutes=i))] for i in range(6)]
    assert drift == ["inactive", "firing", "firing", "firing", "inactive", "firing"]
