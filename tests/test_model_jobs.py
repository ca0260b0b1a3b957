"""The training, evaluation and scoring jobs over a table folder, with few trees."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wardwatch.operators import models as Ml
from wardwatch.operators import scoring as S
from wardwatch.plans import learning as Le
from wardwatch.sources.tables import Tables

TREES = 2


def test_training_saves_the_best_model_with_its_metrics(spark, small):
    for train, task, metric, best in ((Le.train_severity, "severity", "weighted_f1", max), (Le.train_resolution, "resolution", "mae", min)):
        rows = train(spark, small, TREES).collect()
        assert [r.model for r in rows] == (Ml.SEVERITY_MODELS if task == "severity" else Ml.RESOLUTION_MODELS)
        assert [r[metric] for r in rows if r.chosen] == [best(r[metric] for r in rows)]
        store = Le.model_store(spark, small)
        assert store.load(task) is not None
        assert sorted(store.log.read_latest_part(f"{task}_metrics").collect()) == sorted(rows)


def test_evaluation_diagnostics_and_residuals_agree(spark, small):
    trained = {r.model: r for r in [*Le.train_severity(spark, small, TREES).collect(), *Le.train_resolution(spark, small, TREES).collect()]}
    values = {(r.model, r.metric): r.value for r in Le.evaluate_models(spark, small, trees=TREES).collect()}
    assert len(values) == 24
    assert values["severity_forest", "accuracy"] == pytest.approx(trained["severity_forest"].accuracy, abs=1e-4)
    chosen = {name[:3]: r for name, r in trained.items() if r.chosen}
    counts = Le.model_diagnostics(spark, small, TREES).collect()
    assert len(counts) == 16 and sum(r["rows"] for r in counts) == chosen["sev"].test_rows
    right = sum(r["rows"] for r in counts if r.actual == r.predicted)
    assert right / chosen["sev"].test_rows == pytest.approx(chosen["sev"].accuracy)
    errors = Le.resolution_residuals(spark, small, TREES).collect()
    for dimension in Ml.RESOLUTION_CATEGORICAL:
        rows = [r for r in errors if r.dimension == dimension]
        assert sum(r.test_rows for r in rows) == chosen["res"].test_rows
        assert sum(r.mae * r.test_rows for r in rows) / chosen["res"].test_rows == pytest.approx(chosen["res"].mae)


def test_requests_are_scored_by_saved_models(spark, small):
    Le.train_severity(spark, small, TREES)
    Le.train_resolution(spark, small, TREES)
    checked = S.validate_scoring_requests(Tables(spark, small).scoring_requests)
    scores = Le.score_requests(spark, small, TREES)
    rows = {r.request_id: r for r in scores.collect()}
    assert set(rows) == {r.request_id for r in checked.where("valid").collect()}
    for r in rows.values():
        assert (r.predicted_severity in Ml.SEVERITY_LABELS) == (r.kind != "resolution")
        assert (r.predicted_resolution_days is None) == (r.kind == "severity")
        assert r.predicted_resolution_days is None or r.predicted_resolution_days >= 0
    # A chained request gets the days of a resolution request with its predicted severity.
    chained = checked.where("valid AND kind = 'chained'").drop("severity", "kind")
    same = chained.join(scores.select("request_id", F.col("predicted_severity").alias("severity")), "request_id").withColumn("kind", F.lit("resolution"))
    store = Le.model_store(spark, small)
    again = Ml.score_requests(same, store.load("severity"), store.load("resolution")).collect()
    assert again and all(r.predicted_resolution_days == rows[r.request_id].predicted_resolution_days for r in again)


def test_nightly_run_scores_every_complaint(spark, small):
    merged = Le.nightly_model_refresh(spark, small, trees=TREES)
    predicted = {r.complaint_id: r for r in Le.batch_predict(spark, small, TREES).collect()}
    facts = merged.collect()
    assert facts and all(r.predicted_severity == predicted[r.complaint_id].predicted_severity for r in facts)


def test_baselines_by_value(spark):
    # Made-up split rows: task, severity, days, and whether the row is a test row.
    rows = [(1, "severity", "LOW", None, False), (2, "severity", "HIGH", None, False), (3, "severity", "LOW", None, True),
            (4, "resolution", None, 2.0, False), (5, "resolution", None, 4.0, False), (6, "resolution", None, 9.0, True)]
    split = spark.createDataFrame(rows, "complaint_id long, task string, severity string, resolution_time_days double, is_test boolean")
    assert [tuple(r) for r in S.baseline_most_frequent(split).collect()] == [(3, "LOW", "HIGH")]
    assert [tuple(r) for r in S.baseline_mean(split).collect()] == [(6, 9.0, 3.0)]
