"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import pytest

from maskloop.plans import datasets, monitoring


@pytest.mark.parametrize("query", [
    datasets.split_ordered, datasets.split_seeded, datasets.take_fraction, monitoring.latency_summary,
    monitoring.deploy_baselines])
def test_same_result_under_other_partitioning(spark, sf001, query):
    before = sorted(map(str, query(spark, sf001).collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = sorted(map(str, query(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after
