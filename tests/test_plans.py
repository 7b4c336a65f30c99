"""Physical plans: the row checks stay in the JVM, and no query pairs rows by a cross product."""

from __future__ import annotations

import pytest

from maskloop.operators.feedback import ready_rows
from maskloop.plans import datasets, evaluation, feedback, monitoring
from maskloop.sources.tables import Tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feedback_checks_run_without_python(spark, sf001):
    text = plan_text(feedback.validate_feedback(spark, sf001))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


@pytest.mark.parametrize("query", [
     datasets.audit_manifest,
    evaluation.mask_overlap, evaluation.subset_scores, monitoring.upload_dedupe_job,
    monitoring.error_rate, monitoring.deploy_baselines, feedback.cap_per_user])
def test_no_cross_products(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_ready_feedback_sends_no_ids_through_the_driver(spark, sf001):
    t = Tables(spark, sf001)
    assert "Broadcast" not in plan_text(ready_rows(t.generations, t.app_users, t.assets))


def test_masks_of_the_live_log_are_shuffled_only_by_generation(spark, sf001):
    by_event = [line for line in plan_text(monitoring.upserted_feedback(spark, sf001)).splitlines() if "Aggregate(key=[event_id" in line]
    assert by_event and not any("mask" in line or "bbox" in line for line in by_event)
