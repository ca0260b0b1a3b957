"""The whole daily close, in steps that each publish their result in one commit.

A step records the rows that it took in together with what it made of them. A run that was stopped therefore goes on where it
left off when it is started again, and a second run over the same inputs adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.numeric import exact_mean, round_half_up
from wardwatch.operators import metrics as M
from wardwatch.plans import jobs, maintenance
from wardwatch.plans.warehouse_reports import published_warehouse, rank_wards
from wardwatch.session import prepare_session, scratch_path
from wardwatch.sources.snapshots import SnapshotStore
from wardwatch.sources.tables import Tables

STEPS = ["references", "changes", "ingest", "load", "submissions", "warehouse", "checks", "reports"]
CRITICAL_SCORE = 0.75


def ward_closing_report(facts_with_wards: DataFrame) -> DataFrame:
    """One row per ward with facts: its complaints by status, the critical and repeated ones, and its mean resolution days."""
    status = F.col("status")
    return facts_with_wards.groupBy("ward_code", "ward_name", "population").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count_if(status == "OPEN").alias("open_complaints"),
        F.count_if(status == "IN_PROGRESS").alias("in_progress_complaints"),
        F.count_if(status.isin(M.DONE_STATUSES)).alias("resolved_complaints"),
        F.count_if(F.col("severity_score") >= CRITICAL_SCORE).alias("critical_complaints"),
        F.count_if(F.col("is_repeat_complaint")).alias("repeat_complaints"),
        round_half_up(exact_mean(F.col("resolution_time_days")), 2).alias("avg_resolution_days"))


def run_end_of_day(spark: SparkSession, root: str, store_folder: str, steps: list[str] | None = None) -> DataFrame | None:
    """Close the day into ``store_folder`` and return the ward report from its published facts.

    In this order: update wards and locations, apply change requests, validate and stage the intake feed, load what is new,
    append submissions, rebuild the warehouse, check the tables, and publish the reports. Rejected rows are published with
    their reasons. An unknown ward code in the site list leaves the locations as they are, and the run goes on.
    """
    prepare_session(spark)
    store = SnapshotStore(spark, store_folder)
    t = jobs.CurrentTables(store, Tables(spark, root))
    for step in steps or STEPS:
        if step == "references":
            maintenance.apply_reference_files(spark, root, store_folder)
        elif step == "changes":
            maintenance.apply_change_requests(spark, root, store_folder)
        elif step == "ingest":
            jobs.ingest(store, t.complaint_feed)
        elif step == "load":
            jobs.load(store, t)
        elif step == "submissions":
            maintenance.apply_submissions(spark, root, store_folder)
        elif step == "warehouse":
            jobs.refresh(store, t, rebuild=True)
        elif step == "checks":
            jobs.checks(store, t)
        elif step == "reports":
            wh = published_warehouse(store, t)
            store.commit(snapshots={"ward_closing": ward_closing_report(wh.fact_wards), "ward_priority": rank_wards(wh.fact_wards),
                                    "dashboard_overview": M.dashboard_overview(wh.facts)})
        else:
            raise ValueError(step)
    return store.read("ward_closing")


def end_of_day_run(spark: SparkSession, root: str) -> DataFrame:
    """One daily close into a fresh store."""
    return run_end_of_day(spark, root, scratch_path(spark, "end-of-day"))
