"""Batch jobs that write: intake, the light transform, and the daily refresh.

The daily refresh keeps its tables in a ``SnapshotStore`` folder, the complaint table among them. All jobs
read and write that one table. Staging is append-only; the complaint load and the fact load append only rows that are
not there yet; dimensions and reports are replaced. Because nothing becomes
visible before its commit, a run stopped at any point and started again, or
a second full run, ends with the same facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.operators import kpis as K
from wardwatch.operators import loads as L
from wardwatch.operators import reports as Rp
from wardwatch.operators import validation as V
from wardwatch.operators import warehouse as W
from wardwatch.session import prepare_session, scratch_path
from wardwatch.sources.snapshots import SnapshotStore
from wardwatch.sources.tables import Tables



class CurrentTables:
    """The operational tables as last published in a store, and those of the table folder where the store has none."""

    def __init__(self, store: SnapshotStore, given: Tables):
        self._store, self._given = store, given

    def __getattr__(self, name: str) -> DataFrame:
        published = self._store.read(name)
        return getattr(self._given, name) if published is None else published


def adopt_complaints(store: SnapshotStore, t: CurrentTables) -> None:
    """Give the store a complaint table of its own, so that jobs can add to it."""
    if "complaints" not in store.tables():
        store.publish("complaints", t.complaints)


DAILY_STEPS = ["ingest", "load", "refresh", "checks"]


def run_transform_job(feed: DataFrame, output: str) -> DataFrame:
    """Replace the cleaned rows and the ward-by-day summary published in the ``output`` store.

    Each run publishes new snapshots; readers of the store see only the
    latest, and earlier files are never deleted by the job.
    """
    store = SnapshotStore(feed.sparkSession, output)
    cleaned = V.light_clean(feed)
    store.publish("cleaned_complaints", cleaned.drop("resolution_micros"))
    store.publish("ward_daily_summary", V.ward_daily_summary(cleaned))
    return store.read("ward_daily_summary")


def ingest(store: SnapshotStore, feed: DataFrame) -> None:
    """Validate every feed row; append valid rows to staging, publish the report and quarantine."""
    classified = V.classify_feed(feed).persist()
    try:
        store.publish("validation_report", V.validation_report(classified))
        store.publish("quarantine", V.quarantine_rows(classified))
        store.append("staging", V.staging_rows(classified))
    finally:
        classified.unpersist()


def load(store: SnapshotStore, t: CurrentTables) -> None:
    """Append staged complaints that are not yet operational; report those that cannot load."""
    staging = store.read("staging")
    if staging is None:
        return
    adopt_complaints(store, t)
    resolved = L.resolve_staged(staging, t.complaints, t.categories, t.departments, t.wards, t.locations).persist()
    try:
        new = L.load_staged_complaints(resolved).select(
            "complaint_id", F.lit(None).cast("long").alias("citizen_id"), "category_id", "department_id", "location_id", "description",
            "severity", "status", "is_synthetic", "created_at", "resolved_at")
        store.commit(snapshots={"unmatched_staging": L.unmatched_staged(resolved)}, appends={"complaints": new})
    finally:
        resolved.unpersist()


def refresh(store: SnapshotStore, t: CurrentTables, rebuild: bool = False) -> None:
    """Publish the dimensions together with facts for complaints not yet in the warehouse, or with all facts anew.

    The KPI sums of the facts become visible in the same commit, so the two always agree.
    New facts are derived from the new complaints and those of the time just before them, not from the whole table.
    """
    complaints, existing = t.complaints, None if rebuild else store.read("fact_complaints")
    dim_loc = W.dim_location(t.locations, t.wards)
    dimensions = {
        "dim_date": W.dim_date(complaints),
        "dim_location": dim_loc,
        "dim_category": W.dim_category(t.categories, store.read("dim_category")),
        "dim_department": W.dim_department(t.departments, store.read("dim_department")),
    }
    if existing is None:
        facts = W.build_facts(complaints, dim_loc).select(*W.FACT_COLUMNS).persist()
        try:
            store.commit(snapshots=dimensions | {"fact_complaints": facts, "kpi_parts": K.kpi_part(facts, dim_loc)})
        finally:
            facts.unpersist()
        return
    if "kpi_parts" not in store.tables():  # facts that were published before there were KPI sums
        dimensions["kpi_parts"] = K.kpi_part(existing, dim_loc)
    new = W.new_facts(complaints, existing, dim_loc)
    if new is None:
        store.commit(snapshots=dimensions)
        return
    new = new.select(*W.FACT_COLUMNS).persist()
    try:
        store.commit(snapshots=dimensions, appends={"fact_complaints": new, "kpi_parts": K.kpi_part(new, dim_loc)})
    finally:
        new.unpersist()


def published_kpis(store: SnapshotStore, t: CurrentTables) -> DataFrame:
    """The KPI table of the facts as last published."""
    return K.kpi_table(store.read("kpi_parts"), t.categories, t.departments)


def refresh_kpi_tables(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse of a table folder in a fresh store; the KPI table published with it."""
    store, t = SnapshotStore(spark, scratch_path(spark, "kpis")), Tables(spark, root)
    refresh(store, CurrentTables(store, t))
    return published_kpis(store, CurrentTables(store, t))


def checks(store: SnapshotStore, t: CurrentTables) -> None:
    store.publish("post_load_checks",
                  Rp.post_load_checks(t.complaints, t.locations, t.wards, t.categories, t.departments))


def run_daily(spark: SparkSession, root: str, store_folder: str, steps: list[str] | None = None,
              feed: DataFrame | None = None) -> DataFrame:
    """Run the daily batch (or some of its steps) into ``store_folder``; returns the facts.

    Wards, locations and complaints that the maintenance jobs published in the same store are used in
    place of those in ``root``.
    """
    prepare_session(spark)
    store = SnapshotStore(spark, store_folder)
    t = CurrentTables(store, Tables(spark, root))
    for step in steps or DAILY_STEPS:
        if step == "ingest":
            ingest(store, feed if feed is not None else t.complaint_feed)
        elif step == "load":
            load(store, t)
        elif step == "refresh":
            refresh(store, t)
        elif step == "checks":
            checks(store, t)
        else:
            raise ValueError(step)
    facts = store.read("fact_complaints")
    return facts.select(*W.FACT_COLUMNS) if facts is not None else None


def daily_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    """One full daily run into a fresh store under the checkpoint root; the published facts."""
    return run_daily(spark, root, scratch_path(spark, "daily-refresh"))


def daily_refresh_sql() -> str:
    """Reference SQL (DuckDB): facts over the operational complaints plus the loaded feed rows."""
    from wardwatch.operators.validation import INGEST_FEED_SQL

    loaded = L.load_staged_complaints_sql(INGEST_FEED_SQL)
    source = f"""(SELECT complaint_id, citizen_id, category_id, department_id, location_id, description, severity,
                 status, is_synthetic, created_at, resolved_at FROM complaints
          UNION ALL
          SELECT complaint_id, CAST(NULL AS BIGINT), category_id, department_id, location_id, description, severity,
                 status, is_synthetic, created_at, resolved_at FROM ({loaded}))"""
    return W.facts_sql(source)
