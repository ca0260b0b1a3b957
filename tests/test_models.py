"""Models beat their baselines on data with a planted signal, and reload to identical predictions."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from wardwatch.operators import features as Fe
from wardwatch.operators import models as Ml
from wardwatch.operators import scoring as S


def _planted(spark, n=1200):
    # Made-up feature rows: severity follows category and repeats, days follow severity.
    rng = random.Random(11)
    cats = ["POTHOLE", "GARBAGE", "WATER_LEAK", "DRAINAGE"]
    base = {"LOW": 7.0, "MEDIUM": 5.0, "HIGH": 3.0, "CRITICAL": 1.0}
    rows = []
    for i in range(1, n + 1):
        cat = cats[i % 4]
        rep = rng.randint(0, 8)
        sev = ["LOW", "MEDIUM", "HIGH", "CRITICAL"][min(3, (i % 4 + rep) // 3)]
        days = base[sev] + 0.5 * min(rep, 5) + rng.uniform(-1, 1)
        rows.append((i, cat, "ROADS", f"W{1 + i % 5:03d}", sev, rep, rng.randint(0, 20), rng.randint(0, 20),
                     rng.randint(0, 50), rng.randint(0, 300), rng.randint(0, 23), rng.randint(0, 6),
                     rng.randint(1, 12), days))
    return spark.createDataFrame(rows, "complaint_id long, category string, department string, ward string, "
                                       "severity string, repeat_count int, category_30d_count int, "
                                       "ward_30d_count int, ward_workload int, description_length int, "
                                       "hour_of_day int, day_of_week int, month int, resolution_time_days double")


def test_logistic_beats_baseline_and_reloads(spark):
    feats = _planted(spark)
    split = Fe.train_test_split(feats)
    train, test = Ml.severity_rows(feats, split)
    model = Ml.severity_pipeline("severity_logistic").fit(train)
    pairs = Ml.severity_predictions(model, test)
    base = Ml.severity_scores(S.baseline_most_frequent(split))
    assert Ml.severity_scores(pairs)["weighted_f1"] > base["weighted_f1"]
    path = os.path.join(tempfile.mkdtemp(prefix="model-test-"), "severity")
    model.write().overwrite().save(path)
    again = Ml.severity_predictions(PipelineModel.load(path), test)
    assert sorted(pairs.collect()) == sorted(again.collect())


def test_regressors_beat_mean(spark):
    feats = _planted(spark)
    split = Fe.train_test_split(feats)
    train, test = Ml.resolution_rows(feats, split)
    base = Ml.resolution_scores(S.baseline_mean(split))["mae"]
    for name in ["resolution_linear", "resolution_forest"]:
        model = Ml.resolution_pipeline(name).fit(train)
        assert Ml.resolution_scores(Ml.resolution_predictions(model, test))["mae"] < base, name


def test_batch_predict_is_row_independent(spark):
    feats = _planted(spark, 400)
    split = Fe.train_test_split(feats)
    sev = Ml.severity_pipeline("severity_logistic").fit(Ml.severity_rows(feats, split)[0])
    res = Ml.resolution_pipeline("resolution_linear").fit(Ml.resolution_rows(feats, split)[0])
    whole = {r.complaint_id: tuple(r)[1:] for r in Ml.batch_predict(feats, sev, res).collect()}
    part = {r.complaint_id: tuple(r)[1:] for r in Ml.batch_predict(feats.where(F.col("complaint_id") < 50),
                                                                     sev, res).collect()}
    assert all(whole[k] == v for k, v in part.items())
    assert all(v[1] >= 0 for v in whole.values())


def test_model_store_loads_newest_version(spark):
    feats = _planted(spark, 300)
    split = Fe.train_test_split(feats)
    train, test = Ml.resolution_rows(feats, split)
    store = Ml.ModelStore(spark, tempfile.mkdtemp(prefix="store-test-"))
    assert store.load("resolution") is None
    first = Ml.resolution_pipeline("resolution_linear").fit(train)
    second = Ml.resolution_pipeline("resolution_linear").fit(train.where(F.col("complaint_id") % 2 == 0))
    store.save("resolution", first)
    store.save("resolution", second)
    got = sorted(Ml.resolution_predictions(store.load("resolution"), test).collect())
    assert got == sorted(Ml.resolution_predictions(second, test).collect())
