"""Edges where a lenient parser or a rounding error would give a wrong answer. All inputs are made up for the tests."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from wardwatch.functions.time import parse_iso_timestamp
from wardwatch.operators import models as Ml
from wardwatch.operators.scoring import regression_metrics
from wardwatch.plans import modelling
from wardwatch.plans import warehouse_reports as R
from wardwatch.sources.tables import Tables
from wardwatch.streaming.events import parse_events


def test_r2_of_constant_actuals_is_null(spark):
    pairs = spark.createDataFrame([(0.1, 0.3)] * 10, "actual double, predicted double")
    row = regression_metrics(pairs).first()
    assert row.r2 is None and row.mae == pytest.approx(0.2)


def test_time_with_a_final_newline_is_no_time(spark):
    rows = spark.createDataFrame([("2024-01-02 03:04:05",), ("2024-01-02 03:04:05\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_iso_timestamp(F.col("t"))).collect()] == [False, True]


def test_only_one_json_object_is_a_payload(spark):
    good = '{"complaint_id": 7, "category": "NOISE", "ward": "W1", "severity": "LOW"}'
    texts = [good, good.replace('"', "'"), good + " x", good + "," + good, "[" + good + "]", good[:-5], "null", ""]
    events = spark.createDataFrame([(0, i, None, t) for i, t in enumerate(texts)],
                                   "topic_partition int, record_offset long, broker_time timestamp, payload string")
    reasons = [r.reason for r in parse_events(events).orderBy("record_offset").collect()]
    assert reasons == [None] + ["malformed"] * 7


def test_small_distinct_counts_are_exact(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    t = Tables(spark, root)
    exact = {r.ward_code: r.n for r in t.complaints.join(t.locations, "location_id").join(t.wards, "ward_id")
             .groupBy("ward_code").agg(F.count_distinct("citizen_id").alias("n")).collect()}
    got = {r.ward_code: r.approx_citizens for r in R.approx_distinct_citizens(spark, root).collect()}
    assert all(got[w] == n for w, n in exact.items() if n < 100)


def test_hotspots_follow_a_growing_table(spark, small, data_dir, tmp_path):
    root = f"{tmp_path}/tables"
    shutil.copytree(small, root, copy_function=shutil.copyfile)
    before = modelling.detect_hotspots(spark, root).count()
    shutil.copyfile(f"{data_dir}/sf0.01/complaints.parquet", f"{root}/complaints.parquet")
    assert modelling.detect_hotspots(spark, root).count() > before


def test_severity_names_hold_when_training_lacks_a_class(spark):
    level = {"LOW": 0, "MEDIUM": 50}
    rows = spark.createDataFrame([(i, s, level[s] + i % 5) for i in range(60) for s in [("LOW", "MEDIUM")[i % 2]]], "complaint_id long, severity string, repeat_count int")
    for name in {*Ml.SEVERITY_CATEGORICAL, *Ml.SEVERITY_NUMERIC} - {"repeat_count"}:
        rows = rows.withColumn(name, F.lit("x") if name in Ml.SEVERITY_CATEGORICAL else F.lit(1))
    rows = Ml.prepare_rows(rows, Ml.SEVERITY_CATEGORICAL, Ml.SEVERITY_NUMERIC)
    pairs = Ml.severity_predictions(Ml.severity_pipeline("severity_logistic").fit(rows), rows).collect()
    assert all(r.actual == r.predicted for r in pairs)
