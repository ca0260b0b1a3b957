"""Hand-worked cases for boundaries, ties and NULLs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from wardwatch.operators import changes as C
from wardwatch.operators import features as Fe
from wardwatch.operators import metrics as M
from wardwatch.operators import priority as P
from wardwatch.operators import scoring as S
from wardwatch.operators import validation as V
from wardwatch.operators import warehouse as W
from wardwatch.sources.tables import SCHEMAS

T0 = datetime(2024, 3, 1, 8, 0, 0)


def _feed(spark, rows):
    # A made-up valid intake row that each case alters.
    base = {"source_file": "intake/2024-03-01/batch-00.csv", "created_at": "2024-03-01 08:00:00",
            "category": "POTHOLE", "latitude": "12.9", "longitude": "77.6", "ward": "W001", "description": "x",
            "severity": "LOW", "status": "OPEN", "department": "ROADS", "resolved_at": None, "is_synthetic": True}
    data = []
    for seq, (cid, diff) in enumerate(rows, start=1):
        r = {**base, **diff, "ingest_seq": seq, "complaint_id": cid}
        data.append(tuple(r[f.name] for f in SCHEMAS["complaint_feed"].fields))
    return spark.createDataFrame(data, SCHEMAS["complaint_feed"])


def test_validation_dispositions_and_report(spark):
    # Made-up intake rows, deliberately corrupted one rule at a time for the test.
    rows = [
        (1, {"category": " water-leak "}), (1, {}), (2, {"ward": None}), (2, {}),
        (3, {"category": "NOISE"}), (3, {}), (4, {"latitude": "abc"}),
        (5, {"latitude": "13.10", "longitude": "77.45"}),
        (6, {"status": "RESOLVED"}), (7, {"severity": None}),
        (8, {"status": "RESOLVED", "resolved_at": "2024-02-01 08:00:00"}),
    ]
    classified = V.classify_feed(_feed(spark, rows))
    got = {r.ingest_seq: (r.disposition, r.failed_rules) for r in classified.collect()}
    assert got[1] == ("valid", [])
    assert got[2][0] == "duplicate" and got[3][0] == "missing" and got[4][0] == "valid"
    assert got[5] == ("invalid", ["category"]) and got[6][0] == "duplicate"
    assert got[7] == ("invalid", ["coordinates"]) and got[8][0] == "valid"
    assert got[9] == ("invalid", ["status_consistency"]) and got[10] == ("invalid", ["severity"])
    assert got[11] == ("invalid", ["resolution_order"])
    report = V.validation_report(classified).first().asDict()
    assert report == {"received": 11, "valid": 3, "duplicates": 2, "invalid": 5, "missing": 1}
    staged = V.staging_rows(classified).where(F.col("complaint_id") == 1).first()
    assert staged.category == "WATER_LEAK"


def test_time_edges_for_repeat_flag_and_history_counts(spark):
    times = [T0, T0, T0 + timedelta(days=30), T0 + timedelta(days=60, microseconds=1)]
    complaints = spark.createDataFrame(
        [(i + 1, None, 1, None, 10, None, "LOW", "OPEN", True, t, None) for i, t in enumerate(times)],
        SCHEMAS["complaints"])
    flags = {r.complaint_id: r.is_repeat_complaint for r in W.repeat_flags(complaints).collect()}
    assert flags == {1: False, 2: False, 3: True, 4: False}
    ctx = complaints.select("*", F.lit("POTHOLE").alias("category"), F.lit("W001").alias("ward"),
                            F.lit("ROADS").alias("department"), F.lit(12.9).alias("latitude"),
                            F.lit(77.6).alias("longitude"))
    feats = {r.complaint_id: r for r in Fe.build_features(ctx).collect()}
    assert [feats[i].repeat_count for i in range(1, 5)] == [0, 1, 2, 3]
    assert [feats[i].category_30d_count for i in range(1, 5)] == [0, 1, 0, 0]
    assert [feats[i].ward_workload for i in range(1, 5)] == [0, 1, 2, 3]


def test_ward_priority_modes(spark):
    metrics = spark.createDataFrame(
        [("A", "Ward A", 40000, 10, 0.50, 4.0, 0.20), ("B", "Ward B", 80000, 20, 0.75, 6.0, 0.40),
         ("C", "Ward C", 120000, 30, 0.25, 8.0, 0.00)],
        "ward_code string, ward_name string, population int, complaint_count long, avg_severity_score double, "
        "avg_resolution_days double, repeat_rate double")
    growth = spark.createDataFrame([("A", 0.0), ("B", 50.0), ("C", -50.0)], "ward_code string, growth_pct double")
    default = {r.ward_code: r.priority_score for r in P.ward_priority(metrics, growth, True, None).collect()}
    continuous = {r.ward_code: r.priority_score for r in P.ward_priority(metrics, growth, False, None).collect()}
    assert default == {"A": 0.255, "B": 0.485, "C": 0.475}
    assert continuous == {"A": 0.255, "B": 0.635, "C": 0.475}


def test_weights_sum_to_one_and_null_factor_adds_zero(spark):
    assert abs(sum(P.WARD_WEIGHTS.values()) - 1.0) < 1e-12
    df = spark.createDataFrame([(1.0, 1.0, 1.0, 1.0, 1.0, 1.0), (0.0,) * 6, (1.0, None, None, None, None, None)],
                               ", ".join(f"{k} double" for k in P.WARD_WEIGHTS))
    scores = [r[0] for r in df.select(P.weighted_score({k: F.col(k) for k in P.WARD_WEIGHTS},
                                                       P.WARD_WEIGHTS, True)).collect()]
    assert [round(s, 9) for s in scores] == [1.0, 0.0, 0.3]


def test_growth_skips_empty_months(spark):
    monthly = spark.createDataFrame(
        [("W1", "One", datetime(2024, 1, 1).date(), 10), ("W1", "One", datetime(2024, 3, 1).date(), 15)],
        "ward_code string, ward_name string, month date, complaint_count long")
    ranking = {r.month.month: r.growth_pct for r in M.ward_monthly_ranking(monthly).collect()}
    assert ranking == {1: None, 3: 50.0}
    assert M.latest_ward_growth(monthly).first().growth_pct == 50.0


def test_priority_bands(spark):
    df = spark.createDataFrame([(0.650,), (0.649,), (0.600,), (0.550,), (0.549,), (None,)], "s double")
    got = [r[0] for r in df.select(P.priority_level(F.col("s"))).collect()]
    assert got == ["CRITICAL", "HIGH", "HIGH", "MEDIUM", "LOW", "LOW"]


def test_no_model_chained_prediction(spark):
    df = spark.createDataFrame([(1,), (2,), (5,)], "repeat_count int")
    sev = S.severity_rule(F.col("repeat_count"))
    got = [(r[0], r[1]) for r in df.select(sev, S.days_rule(sev)).collect()]
    assert got == [("MEDIUM", 6.0), ("HIGH", 10.0), ("CRITICAL", 15.0)]


def test_scoring_request_rules(spark):
    schema = SCHEMAS["scoring_requests"]
    reqs = spark.createDataFrame([
        (1, "severity", "POTHOLE", None, None, "W001", -1, 0, 0, 0, 50, 10, None, None),
        (2, "resolution", "POTHOLE", "ROADS", "URGENT", "W001", 0, None, None, 0, 0, 0, 0, None),
        (3, "resolution", "POTHOLE", "ROADS", "HIGH", "W001", None, None, None, None, None, None, None, None),
    ], schema)
    got = {r.request_id: (r.valid, r.failed) for r in S.validate_scoring_requests(reqs).collect()}
    assert got == {1: (False, ["repeat_count"]), 2: (False, ["severity"]), 3: (True, [])}


def test_closed_complaint_cannot_reopen(spark):
    complaints = spark.createDataFrame([(1, None, 1, None, 10, None, "LOW", "CLOSED", True, T0, T0)],
                                       SCHEMAS["complaints"])
    changes = spark.createDataFrame(
        [(1, 1, 1, T0, "ADMIN", 7, "OPEN", None, None), (2, 1, 2, T0, "ADMIN", 7, "IN_PROGRESS", None, None),
         (3, 1, 3, T0, "ADMIN", 7, "OPEN", None, None), (4, 1, 4, T0, "CITIZEN", 7, "RESOLVED", None, None),
         (5, 99, 1, T0, "ADMIN", 7, "OPEN", None, None)],
        SCHEMAS["status_changes"])
    classified = C.classify_changes(complaints, changes)
    reasons = {r.change_id: r.reason for r in classified.collect()}
    assert reasons == {1: "closed_to_open", 2: None, 3: None, 4: "role", 5: "unknown_complaint"}
    final = C.apply_status_changes(classified).first()
    assert (final.status, final.changes_applied) == ("OPEN", 2)


def test_change_buckets_do_not_change_results(spark, small, monkeypatch):
    from tests.helpers import rows_of
    from wardwatch.sources.tables import Tables

    t = Tables(spark, small)
    wide = rows_of(C.classify_changes(t.complaints, t.status_changes)
                   .select("change_id", "reason", "stamps_resolved"))
    monkeypatch.setattr(C, "SEQ_BUCKET", 2)
    narrow = C.classify_changes(t.complaints, t.status_changes)
    assert rows_of(narrow.select("change_id", "reason", "stamps_resolved")) == wide
