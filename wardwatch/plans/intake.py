"""Intake, load and change queries over a table folder.

Pure functions of the input tables: each returns the rows a load would write.
The writing jobs that use them live in ``wardwatch.plans.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardwatch.operators import changes as C
from wardwatch.operators import loads as L
from wardwatch.operators import reconciliation as Rn
from wardwatch.operators import validation as V
from wardwatch.operators.warehouse import dim_location
from wardwatch.sources.tables import Tables


def typed_feed_scan(spark: SparkSession, root: str) -> DataFrame:
    return V.typed_feed_scan(Tables(spark, root).complaint_feed)


def feed_dispositions(spark: SparkSession, root: str) -> DataFrame:
    return V.feed_dispositions(Tables(spark, root).complaint_feed)


def feed_validation_report(spark: SparkSession, root: str) -> DataFrame:
    return V.validation_report(V.classify_feed(Tables(spark, root).complaint_feed))


def ingest_feed(spark: SparkSession, root: str) -> DataFrame:
    """The typed, normalized rows one ingest run appends to staging."""
    return V.staging_rows(V.classify_feed(Tables(spark, root).complaint_feed))


def ward_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """The ward-by-day summary of the light-cleaning batch transform."""
    return V.ward_daily_summary(V.light_clean(Tables(spark, root).complaint_feed))


def upsert_wards(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.upsert_wards(t.wards, t.ward_roster)


def load_locations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.load_locations(t.site_list, L.upsert_wards(t.wards, t.ward_roster), t.locations)


def _resolved_staging(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    staging = V.staging_rows(V.classify_feed(t.complaint_feed))
    return L.resolve_staged(staging, t.complaints, t.categories, t.departments, t.wards, t.locations)


def load_staged_complaints(spark: SparkSession, root: str) -> DataFrame:
    return L.load_staged_complaints(_resolved_staging(spark, root))


def unmatched_staged_complaints(spark: SparkSession, root: str) -> DataFrame:
    return L.unmatched_staged(_resolved_staging(spark, root))


def reconcile_feed(spark: SparkSession, root: str) -> DataFrame:
    """What the feed last said about each complaint against the complaint table after the load."""
    t = Tables(spark, root)
    columns = ["complaint_id", "category_id", "department_id", "location_id", "severity", "status", "resolved_at"]
    held = t.complaints.select(*columns).unionByName(load_staged_complaints(spark, root).select(*columns))
    return Rn.reconcile_feed(t.complaint_feed, Rn.table_view(held, t.categories, t.departments, dim_location(t.locations, t.wards)))


def append_submissions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.append_submissions(t.submissions, t.categories, t.locations)


def rejected_submissions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.rejected_submissions(t.submissions, t.categories, t.locations)


def lookup_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Look up every complaint id named by a change request."""
    t = Tables(spark, root)
    return L.lookup_complaints(t.status_changes, t.complaints)


def list_complaints(spark: SparkSession, root: str, status: str | None = None, limit: int = 50,
                    offset: int = 0) -> DataFrame:
    return L.list_complaints(Tables(spark, root).complaints, status, limit, offset)


def open_complaints_page(spark: SparkSession, root: str) -> DataFrame:
    """The second 200-row page of OPEN complaints (rows 101-300 newest first)."""
    return list_complaints(spark, root, status="OPEN", limit=200, offset=100)


def _classified_changes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.classify_changes(t.complaints, t.status_changes)


def apply_status_changes(spark: SparkSession, root: str) -> DataFrame:
    return C.apply_status_changes(_classified_changes(spark, root))


def reopened_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Every time that a resolved complaint was taken up again."""
    return C.reopened_complaints(_classified_changes(spark, root))


def rejected_status_changes(spark: SparkSession, root: str) -> DataFrame:
    return C.rejected_status_changes(_classified_changes(spark, root))
