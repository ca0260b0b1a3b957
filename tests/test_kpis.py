"""The KPI table answers the reports, and grows with its facts."""

from __future__ import annotations

from datetime import datetime, timedelta

from tests.helpers import rows_of
from wardwatch.operators import kpis as K
from wardwatch.operators.backlog import backlog_history
from wardwatch.operators.warehouse import dim_location
from wardwatch.plans import jobs
from wardwatch.plans import warehouse_reports as R
from wardwatch.sources.tables import SCHEMAS, Tables


def test_reports_from_the_kpi_table_equal_those_from_facts(spark, small):
    t = Tables(spark, small)
    kpis = jobs.refresh_kpi_tables(spark, small).persist()
    assert rows_of(K.kpi_city_summary(kpis)) == rows_of(R.city_summary(spark, small))
    assert rows_of(K.kpi_ward_summary(kpis, t.wards)) == rows_of(R.ward_summary(spark, small))
    assert rows_of(K.kpi_department_backlog(kpis)) == rows_of(R.department_backlog(spark, small))
    assert rows_of(K.kpi_metrics(kpis, ["ward_code", "category_name"]).where("category_name IS NOT NULL")) == rows_of(
        R.ward_category_metrics(spark, small).drop("ward_name", "population"))
    assert kpis.agg({"complaints": "sum"}).first()[0] == R.fact_table(spark, small).count()
    assert rows_of(K.kpi_city_summary(kpis.where("false"))) == rows_of(R.warehouse(spark, small).facts.where("false").transform(R.M.city_summary))


def test_backlog_counts_quiet_days_and_unknown_departments(spark):
    # Complaints made up for the test.
    day = lambda n: datetime(2025, 1, 1, 23) + timedelta(days=n)
    rows = [(1, 0, "CLOSED", 2), (1, 0, "OPEN", 1), (1, 1, "RESOLVED", None), (None, 3, "RESOLVED", 1), (9, 4, "IN_PROGRESS", None)]
    complaints = spark.createDataFrame([(i, None, 1, dep, 1, None, None, status, False, day(at), None if end is None else day(end))
                                        for i, (dep, at, status, end) in enumerate(rows)], SCHEMAS["complaints"])
    dim = dim_location(spark.createDataFrame([(1, 1, 12.9, 77.6, None)], SCHEMAS["locations"]),
                       spark.createDataFrame([(1, "W001", "North", 10)], SCHEMAS["wards"]))
    roads = spark.createDataFrame([(1, "ROADS", None)], SCHEMAS["departments"])
    got = {(r.department_name, r.day.day): (r.opened, r.closed, r.backlog) for r in backlog_history(complaints, dim, roads).collect()}
    assert got == {("ROADS", 1): (2, 0, 2), ("ROADS", 2): (0, 0, 2), ("ROADS", 3): (0, 1, 1), ("ROADS", 4): (0, 0, 1), ("ROADS", 5): (0, 0, 1),
                   (None, 4): (1, 1, 0), (None, 5): (1, 0, 1)}
    assert backlog_history(complaints.where("false"), dim, roads).count() == 0
