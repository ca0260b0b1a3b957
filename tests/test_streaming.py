"""Event stream: first valid event wins, restarts and replays add nothing, publish round-trips."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from wardwatch.plans import events as Ev
from wardwatch.sources.tables import SCHEMAS, Tables
from wardwatch.streaming import events as E

T0 = datetime(2025, 1, 1)


def _event(partition, offset, minutes, payload):
    return (partition, offset, T0 + timedelta(minutes=minutes), payload)


def _write(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMAS["complaint_events"]).coalesce(1).write.mode("append").parquet(folder)


def test_first_valid_event_restart_and_replay(spark):
    base = tempfile.mkdtemp(prefix="events-test-")
    topic, deploy = os.path.join(base, "topic"), os.path.join(base, "deploy")
    # Made-up topic records for the test, including a deliberately truncated payload.
    first = [
        _event(0, 0, 0, json.dumps({"complaint_id": 7, "category": "POTHOLE", "ward": "W17", "severity": "high"})),
        _event(1, 0, 1, json.dumps({"complaint_id": "7", "category": "POTHOLE", "ward": "W17", "severity": "LOW"})),
        _event(0, 1, 2, '{"complaint_id": 8, "category": "GARB'),
        _event(0, 2, 3, json.dumps({"complaint_id": None, "category": "POTHOLE", "ward": "W1", "severity": "LOW"})),
    ]
    _write(spark, topic, first)
    E.run_ingest(spark, E.event_stream(spark, topic, 1), deploy)
    second = [
        _event(2, 0, 4, json.dumps({"complaint_id": 7, "category": "POTHOLE", "ward": "W17", "severity": "HIGH"})),
        _event(2, 1, 5, json.dumps({"complaint_id": 9, "category": "GARBAGE", "ward": None, "severity": "LOW"})),
    ]
    _write(spark, topic, second)
    E.run_ingest(spark, E.event_stream(spark, topic, 1), deploy)
    sinks = E.EventSinks(deploy)
    staged = E.staged_events(spark, deploy).collect()
    assert [(r.complaint_id, r.severity, r.topic_partition) for r in staged] == [(7, "LOW", 1)]
    rejects = {(r.topic_partition, r.record_offset): r.reason for r in E.event_rejects(spark, deploy).collect()}
    assert rejects == {(0, 0): "severity", (0, 1): "malformed", (0, 2): "complaint_id", (2, 1): "ward"}
    replay = spark.createDataFrame(first + second, SCHEMAS["complaint_events"])
    sinks.write_batch(replay, 99)
    assert E.staged_events(spark, deploy).count() == 1
    assert E.event_rejects(spark, deploy).count() == 4
    E.run_counts(spark, deploy)
    assert [(r.ward, r.severity, r.complaints) for r in E.latest_counts(spark, deploy).collect()] == [
        ("W17", "LOW", 1)]


def test_published_payload_parses_to_the_complaint(spark, small):
    t = Tables(spark, small)
    wards = t.locations.join(t.wards, "ward_id").select("location_id", "ward_code")
    expected = {r.complaint_id: r for r in t.complaints.join(wards, "location_id", "left").join(
        t.categories.select("category_id", F.col("name").alias("category")), "category_id", "left")
        .withColumn("seconds", F.unix_micros("created_at") / 1e6).collect()}
    events = Ev.stream_publish(spark, small).collect()
    assert len(events) == len(expected)
    for e in events:
        c = expected[e.complaint_id]
        assert json.loads(e.payload) == {"complaint_id": c.complaint_id, "category": c.category, "ward": c.ward_code,
                                         "severity": c.severity, "timestamp": c.seconds}


@pytest.mark.parametrize("order", [[[0, 1]], [[0], [1]], [[1], [0]]])
def test_first_event_does_not_depend_on_batches(spark, order):
    # Made-up topic records for the test.
    events = [_event(0, i, i, json.dumps({"complaint_id": 7, "category": "POTHOLE", "ward": "W17", "severity": s}))
              for i, s in enumerate(["LOW", "HIGH"])]
    folder = tempfile.mkdtemp(prefix="batches-test-")
    for i, batch in enumerate(order):
        E.EventSinks(folder).write_batch(spark.createDataFrame([events[k] for k in batch], SCHEMAS["complaint_events"]), i)
    assert [r.severity for r in E.staged_events(spark, folder).collect()] == ["LOW"]
    E.run_counts(spark, folder)
    assert [tuple(r) for r in E.latest_counts(spark, folder).collect()] == [("W17", "LOW", 1)]
