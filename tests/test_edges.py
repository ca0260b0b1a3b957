"""Parameter checks, abort paths and text formats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wardwatch.operators import hotspots as H
from wardwatch.operators import loads as L
from wardwatch.operators import reports as Rp
from wardwatch.sources.tables import SCHEMAS


def test_list_complaints_rejects_bad_paging(spark):
    df = spark.createDataFrame([], SCHEMAS["complaints"])
    for kwargs in [{"limit": 0}, {"limit": 201}, {"offset": -1}]:
        with pytest.raises(ValueError):
            L.list_complaints(df, **kwargs)


def test_hotspot_parameters_are_checked():
    for eps, ms in [(0.0, 8), (-1.0, 8), (0.75, 1)]:
        with pytest.raises(ValueError):
            H.validate_parameters(eps, ms)


def test_unknown_ward_aborts_location_load(spark):
    # Made-up reference rows for the test.
    wards = spark.createDataFrame([(1, "W001", "One", 10)], SCHEMAS["wards"])
    locations = spark.createDataFrame([(5, 1, 12.9, 77.6, "a")], SCHEMAS["locations"])
    sites = spark.createDataFrame([(1, "W001", 12.9, 77.6, "x"), (2, "W999", 12.9, 77.6, "y")],
                                  SCHEMAS["site_list"])
    rows = L.load_locations(sites, wards, locations).collect()
    assert [(r.site_seq, r.location_id, r.ward_id) for r in rows] == [(2, None, None)]
    ok = L.load_locations(sites.where("site_seq = 1"), wards, locations).collect()
    assert [(r.site_seq, r.location_id, r.ward_id) for r in ok] == [(1, 6, 1)]


def test_ward_brief_wording(spark):
    summary = spark.createDataFrame([("W001", "One", 12, 3, 4, 5.25), ("W002", "Two", 1, 0, 1, None)],
                                    "ward_code string, ward_name string, complaints long, critical long, "
                                    "backlog long, avg_resolution_days double")
    got = {r.ward_code: r.brief for r in Rp.ward_briefs(summary).collect()}
    assert got["W001"] == "One (W001): 12 complaints, 3 critical, 4 open; mean resolution 5.3 days."
    assert got["W002"] == "Two (W002): 1 complaints, 0 critical, 1 open; mean resolution n/a days."


def test_upsert_keeps_ids_and_last_roster_row_wins(spark):
    wards = spark.createDataFrame([(3, "W001", "One", 10), (7, "W002", "Two", 20)], SCHEMAS["wards"])
    roster = spark.createDataFrame([(1, "W001", "Uno", 11), (2, "w002", "Dos", 21), (3, "W001", "Eins", None)],
                                   SCHEMAS["ward_roster"])
    got = {r.ward_code: (r.ward_id, r.name, r.population) for r in L.upsert_wards(wards, roster).collect()}
    assert got == {"W001": (3, "Eins", None), "W002": (7, "Two", 20), "w002": (8, "Dos", 21)}


def test_approximate_reports_within_bounds(spark, small):
    from wardwatch.plans import warehouse_reports as R

    wh = R.warehouse(spark, small)
    exact = (wh.fact_wards.drop("citizen_id").join(wh.tables.complaints.select("complaint_id", "citizen_id"), "complaint_id")
             .groupBy("ward_code").agg(F.count_distinct("citizen_id").alias("n")))
    approx = R.approx_distinct_citizens(spark, small).join(exact, "ward_code").collect()
    for r in approx:
        assert r.approx_citizens == r.n if r.n < 100 else abs(r.approx_citizens - r.n) <= 0.05 * r.n
    days = wh.facts.where(F.col("resolution_time_days").isNotNull()) \
        .join(wh.tables.departments.select("department_id", F.col("name").alias("department_name")),
              "department_id", "left")
    values = {}
    for r in days.select("department_name", F.col("resolution_time_days").cast("double").alias("d")).collect():
        values.setdefault(r.department_name, []).append(r.d)
    for r in R.approx_resolution_quantiles(spark, small).collect():
        v = sorted(values[r.department_name])
        n = len(v)
        assert r.n == n
        for q, got in [(0.5, r.p50), (0.9, r.p90)]:
            ranks = [i for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1
