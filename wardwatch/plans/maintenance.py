"""Writing jobs for the operational tables: reference files, submissions, change requests.

Each job publishes its results to a ``SnapshotStore`` folder in one commit, together with the
ids of the rows that it took in. A stopped job therefore leaves nothing half-written, and a
rerun takes in only what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.operators import changes as C
from wardwatch.operators import loads as L
from wardwatch.plans.jobs import CurrentTables, adopt_complaints
from wardwatch.session import prepare_session
from wardwatch.sources.snapshots import SnapshotStore
from wardwatch.sources.tables import Tables


def _pending(store: SnapshotStore, rows: DataFrame, key: str, taken: str) -> DataFrame:
    """Rows whose ``key`` no earlier run recorded in the table ``taken``."""
    done = store.read(taken)
    return rows if done is None else rows.join(done.select(key), key, "left_anti").select(*rows.columns)


def apply_reference_files(spark: SparkSession, root: str, store_folder: str) -> bool:
    """Upsert the ward roster, then append the site list to the locations.

    One unknown ward code aborts the location load: the unknown rows are
    published as ``location_rejects`` and the location table is unchanged.
    Returns whether the locations were appended.
    """
    prepare_session(spark)
    t, store = Tables(spark, root), SnapshotStore(spark, store_folder)
    wards = store.read("wards") or t.wards
    locations = store.read("locations") or t.locations
    updated = L.upsert_wards(wards, t.ward_roster)
    store.publish("wards", updated)
    sites = _pending(store, t.site_list, "site_seq", "applied_sites")
    rows = L.load_locations(sites, store.read("wards"), locations)
    rows = rows.persist()
    try:
        if rows.where(F.col("location_id").isNull()).limit(1).count() > 0:
            store.publish("location_rejects", rows.select("site_seq", "latitude", "longitude", "address"))
            return False
        store.commit(snapshots={"locations": locations.unionByName(rows.select(*locations.columns))},
                     appends={"applied_sites": sites.select("site_seq")})
        return True
    finally:
        rows.unpersist()


def apply_submissions(spark: SparkSession, root: str, store_folder: str) -> DataFrame:
    """Append accepted submissions to the store's complaint table and publish the rejected ones."""
    prepare_session(spark)
    store = SnapshotStore(spark, store_folder)
    t = CurrentTables(store, Tables(spark, root))
    adopt_complaints(store, t)
    submissions = _pending(store, t.submissions, "submission_id", "applied_submissions")
    new = L.append_submissions(submissions, t.categories, t.locations)
    store.commit(appends={"complaints": new.select(*L.COMPLAINT_COLUMNS),
                          "submission_rejects": L.rejected_submissions(submissions, t.categories, t.locations),
                          "applied_submissions": submissions.select("submission_id")})
    return store.read("complaints")


def apply_change_requests(spark: SparkSession, root: str, store_folder: str) -> DataFrame:
    """Apply the change requests to the complaint table; publish it and the rejected changes."""
    prepare_session(spark)
    store = SnapshotStore(spark, store_folder)
    t = CurrentTables(store, Tables(spark, root))
    complaints = t.complaints
    changes = _pending(store, t.status_changes, "change_id", "applied_changes")
    classified = C.classify_changes(complaints, changes).persist()
    try:
        store.commit(snapshots={"complaints": C.updated_complaints(complaints, C.apply_status_changes(classified))},
                     appends={"change_rejects": C.rejected_status_changes(classified),
                              "applied_changes": changes.select("change_id")})
    finally:
        classified.unpersist()
    return store.read("complaints")
