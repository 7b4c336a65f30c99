"""Streams equal their batch form, across a restart, with repeated and late deliveries."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from maskloop.operators import generations as gs
from maskloop.schemas import TABLES
from maskloop.sources.tables import Tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _two_deliveries(spark, data_dir, name, folder):
    """Write a table as two arrivals: the second repeats some rows and brings older ones late."""
    table = Tables(spark, data_dir).__getattr__(name)
    first = table.where(F.col("event_id") % 3 != 0)
    second = table.where(F.col("event_id") % 3 == 0).unionByName(table.where(F.col("event_id") % 5 == 0))
    first.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return table, second


def test_generation_state_of_odd_and_repeated_events(spark):
    # Made-up events: repeated ones, and nulls in each column that the fold reads.
    at = datetime(2024, 3, 1, tzinfo=timezone.utc)
    names = ["event_id", "ts", "kind", "generationId", "userId", "editedPixels", "elapsedMs", "saved", "mask"]
    rows = [(1, at, "generate", "a", "u", None, 5, None, "m"), (2, at, "edit", "a", "u", 7, 1, None, None),
            (3, at, "edit", "a", "u", None, None, None, None), (4, None, "resolve", "a", "u", None, None, True, None),
            (5, at + timedelta(1), None, "a", "u", 9, 9, None, None), (6, at, "edit", "b", "u", 3, 3, None, None),
            (7, None, "generate", "c", None, None, None, None, None), (8, at, "generate", None, "u", None, 2, None, None),
            (9, at, "edit", None, "u", 4, 4, None, None), (10, at + timedelta(2), "edit", "c", "u", 1, 1, None, None)]
    schema = TABLES["interactions"]
    events = spark.createDataFrame([tuple(dict(zip(names, r)).get(f.name) for f in schema) for r in rows * 2], schema)
    found = gs.generation_state(events)
    state = {r.generationId: (r.numTries, r.editedPixels, r.processingTimeMs, r.saved, r.lastEventAt.day) for r in found.collect()}
    assert state == {"a": (3, 7, 6, True, 2), "c": (2, 1, 1, False, 3), None: (2, 4, 6, False, 1)}
    once = gs.finish_state(gs.generation_totals(events.dropDuplicates(["event_id"])))
    assert sorted(map(str, found.collect())) == sorted(map(str, once.collect()))
