"""Train/test split: exact shares, stratification and independence from partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from wardwatch.operators import features as Fe


def test_exact_shares_and_determinism(spark):
    rows = [(i, ["LOW", "MEDIUM", "HIGH", "CRITICAL"][i % 7 % 4], float(i % 13) if i % 5 else None)
            for i in range(1, 2001)]
    feats = spark.createDataFrame(rows, "complaint_id long, severity string, resolution_time_days double")
    split = Fe.train_test_split(feats)
    sev = split.where(F.col("task") == "severity")
    n = sev.count()
    assert sev.where("is_test").count() == math.ceil(0.2 * n)
    per_class = sev.groupBy("severity").agg(F.count("*").alias("n"), F.count_if("is_test").alias("t")).collect()
    for r in per_class:
        assert abs(r.t - 0.2 * r.n) < 1
    res = split.where(F.col("task") == "resolution")
    assert res.where("is_test").count() == math.ceil(0.2 * res.count())
    again = Fe.train_test_split(feats.repartition(5))
    a = {(r.task, r.complaint_id): r.is_test for r in split.collect()}
    b = {(r.task, r.complaint_id): r.is_test for r in again.collect()}
    assert a == b
    assert {(r.task, r.complaint_id): r.is_test for r in Fe.train_test_split(feats, seed=1).collect()} != a
