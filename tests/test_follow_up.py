"""Recurring problems, reopenings, alerts, profiles and dispatch on small cases. All complaints and events are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from wardwatch.operators import changes as C
from wardwatch.operators.recurrence import recurring_problems
from wardwatch.operators.reports import complaint_profile
from wardwatch.operators.warehouse import build_facts, dim_location, new_facts
from wardwatch.plans.warehouse_reports import raise_alerts
from wardwatch.sources.tables import SCHEMAS, Tables
from wardwatch.streaming import dispatch as D
from wardwatch.streaming import events as E

T0 = datetime(2025, 1, 1)
DAY = timedelta(days=1)


def _complaint(i, at, status="OPEN", category=1, resolved=None, citizen=5):
    return (i, citizen, category, 1, 1, None, "LOW", status, False, at, resolved)


def _tables(spark):
    wards = spark.createDataFrame([(1, "W001", "North", 10)], SCHEMAS["wards"])
    locations = spark.createDataFrame([(1, 1, 12.9, 77.6, None)], SCHEMAS["locations"])
    categories = spark.createDataFrame([(1, "POTHOLE", 1), (2, "GARBAGE", None)], SCHEMAS["categories"])
    return dim_location(locations, wards), categories


def test_a_gap_of_exactly_thirty_days_continues_a_problem(spark):
    dim, categories = _tables(spark)
    moment = timedelta(microseconds=1)
    rows = [_complaint(9, T0), _complaint(3, T0, citizen=None), _complaint(4, T0 + 30 * DAY), _complaint(5, T0 + 60 * DAY + moment, "CLOSED"),
            _complaint(6, T0 + DAY, category=7)]
    complaints = spark.createDataFrame(rows, SCHEMAS["complaints"])
    got = {r.first_complaint_id: r for r in recurring_problems(complaints, dim, categories).collect()}
    assert {i: (r.complaints, r.citizens, r.unresolved, r.category_name) for i, r in got.items()} == {
        3: (3, 1, 3, "POTHOLE"), 5: (1, 1, 0, "POTHOLE"), 6: (1, 1, 1, None)}
    assert got[3].last_at == T0 + 30 * DAY


def test_problems_add_up_to_the_facts(spark, small):
    t = Tables(spark, small)
    dim = dim_location(t.locations, t.wards)
    facts = build_facts(t.complaints, dim)
    problems = recurring_problems(t.complaints, dim, t.categories).collect()
    starts = {(r.location_id, r.category_name, r.started_at) for r in problems}
    assert sum(r.complaints for r in problems) == facts.count()
    first = facts.where("NOT is_repeat_complaint").join(t.categories, "category_id").select("location_id", "name", "created_at")
    assert {tuple(r) for r in first.collect()} == starts


def test_new_facts_equal_a_full_build(spark, small):
    t = Tables(spark, small)
    dim = dim_location(t.locations, t.wards)
    full = build_facts(t.complaints, dim)
    known = full.where("complaint_id % 5 > 0 OR created_at < '2025-10-01'")
    added = new_facts(t.complaints, known, dim)
    pick = lambda df: sorted((r.complaint_id, r.is_repeat_complaint, r.date_key) for r in df.collect())
    assert pick(added) == pick(full.join(known.select("complaint_id"), "complaint_id", "left_anti")) != []
    assert new_facts(t.complaints, full, dim) is None


def test_every_reopening_counts_and_rejected_ones_do_not(spark):
    complaints = spark.createDataFrame([_complaint(1, T0, "RESOLVED", resolved=T0 + DAY), _complaint(2, T0, "CLOSED")], SCHEMAS["complaints"])
    steps = [(1, "OPEN", "ADMIN"), (1, "RESOLVED", "ADMIN"), (1, "OPEN", "CITIZEN"), (1, None, "ADMIN"), (1, "IN_PROGRESS", "ADMIN"), (1, "CLOSED", "ADMIN"),
             (1, "OPEN", "ADMIN"), (1, "IN_PROGRESS", "ANALYST"), (2, "OPEN", "ADMIN"), (2, "IN_PROGRESS", "ADMIN")]
    rows = [(i, c, i + 1, T0 + (i + 2) * DAY, role, 1, status, None, None) for i, (c, status, role) in enumerate(steps)]
    classified = C.classify_changes(complaints, spark.createDataFrame(rows, SCHEMAS["status_changes"]))
    got = sorted(tuple(r) for r in C.reopened_complaints(classified).select(
        "change_id", "reopening", "old_status", "new_status", "days_to_reopen").collect())
    assert got == [(0, 1, "RESOLVED", "OPEN", 1.0), (4, 2, "RESOLVED", "IN_PROGRESS", 3.0), (7, 3, "CLOSED", "IN_PROGRESS", 6.0),
                   (9, 1, "CLOSED", "IN_PROGRESS", None)]


def test_runs_raise_every_alert_once(spark, small, tmp_path):
    days = [datetime(2024, 3, 1), datetime(2024, 3, 1), datetime(2025, 6, 1), None]
    runs = [{r.complaint_id for r in raise_alerts(spark, small, f"{tmp_path}/daily", as_of=d).collect()} for d in days]
    whole = [r.complaint_id for r in raise_alerts(spark, small, f"{tmp_path}/once").collect()]
    assert not runs[1] and runs[0] and runs[2] and runs[3]
    assert sum(map(len, runs)) == len(whole) and set.union(*runs) == set(whole)


def test_profile_counts_facts_of_unknown_categories(spark):
    dim, categories = _tables(spark)
    complaints = spark.createDataFrame([_complaint(1, T0), _complaint(2, T0, category=7)], SCHEMAS["complaints"])
    rows = complaint_profile(build_facts(complaints, dim), dim, categories, complaints).collect()
    for dimension in ("month", "weekday", "hour", "status", "ward", "location", "category"):
        assert sum(r.share for r in rows if r.dimension == dimension) == pytest.approx(1), dimension
    assert {r.bucket: r.complaints for r in rows if r.dimension == "category"} == {"POTHOLE": 1, None: 1}


def test_dispatch_goes_on_after_a_restart(spark, tmp_path):
    topic, folder = f"{tmp_path}/topic", f"{tmp_path}/stream"
    wards = spark.createDataFrame([(1, "W017", "Old", 1), (2, "W17", "New", 1), (3, "W5", "Hill", 1)], SCHEMAS["wards"])
    categories = spark.createDataFrame([(1, "POTHOLE", 4), (2, "NOISE", None)], SCHEMAS["categories"])
    departments = spark.createDataFrame([(4, "ROADS", None)], SCHEMAS["departments"])
    events = [(7, "POTHOLE", "W0017"), (8, "pothole", "W17"), (9, "NOISE", "W005"), (7, "NOISE", "W5"), (10, "POTHOLE", "w5")]
    for i, (complaint, category, ward) in enumerate(events):
        payload = json.dumps({"complaint_id": complaint, "category": category, "ward": ward, "severity": "LOW"})
        spark.createDataFrame([(0, i, T0 + i * DAY, payload)], SCHEMAS["complaint_events"]).write.mode("append").parquet(topic)
        if i % 2 == 0:
            E.run_ingest(spark, E.event_stream(spark, topic, 1), folder)
            D.run_dispatch(spark, folder, categories, departments, wards)
    D.run_dispatch(spark, folder, categories, departments, wards)
    got = {r.complaint_id: (r.category, r.department_name, r.ward_code) for r in D.dispatched_complaints(spark, folder).collect()}
    assert got == {7: ("POTHOLE", "ROADS", "W017"), 8: ("pothole", None, "W17"), 9: ("NOISE", None, "W5"), 10: ("POTHOLE", "ROADS", None)}
