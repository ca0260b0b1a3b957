"""Bucketed running counts equal brute force, whatever the bucket size or partitioning."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from wardwatch.operators.sequence import events_before_points, rows_before

HOUR = 3_600_000_000


def _rows(n=400, seed=5):
    rng = random.Random(seed)
    groups = ["a", "b", None]
    # Times on a coarse grid so that equal instants occur often.
    return [(i, rng.choice(groups), rng.randint(0, 200) * HOUR // 4) for i in range(1, n + 1)]


def test_rows_before_and_points_match_brute_force(spark):
    data = _rows()
    df = spark.createDataFrame(data, "id long, g string, us long")
    window = 6 * HOUR
    for bucket in [HOUR, 7 * HOUR, 10_000 * HOUR]:
        before = {r.id: r.n for r in rows_before(df, ["g"], "us", "id", "n", bucket).collect()}
        points = {r.id: (r.incl, r.excl, r.self_n) for r in events_before_points(
            df, ["g"], "us", "id", {"incl": (F.col("us") - F.lit(window), True),
                                    "excl": (F.col("us") - F.lit(window), False)},
            self_col="self_n", bucket_micros=bucket).collect()}
        for i, g, us in data:
            same = [(u, j) for j, h, u in data if h == g]
            expect_before = sum(1 for u, j in same if (u, j) < (us, i))
            assert before[i] == expect_before
            assert points[i] == (sum(1 for u, _ in same if u <= us - window),
                                 sum(1 for u, _ in same if u < us - window), expect_before)


def test_reports_do_not_depend_on_partition_count(spark, small):
    from tests.helpers import rows_of
    from wardwatch.plans import modelling as Mo
    from wardwatch.plans import warehouse_reports as R

    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        few = (rows_of(R.ward_priority(spark, small, None)), rows_of(Mo.feature_table(spark, small)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    many = (rows_of(R.ward_priority(spark, small, None)), rows_of(Mo.feature_table(spark, small)))
    assert few == many
