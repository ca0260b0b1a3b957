"""Feature, split, hotspot and model queries over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.time import elapsed_days
from wardwatch.operators import features as Fe
from wardwatch.operators import hotspot_priority as Hp
from wardwatch.operators import hotspots as H
from wardwatch.operators import scoring as S
from wardwatch.operators import warehouse as W
from wardwatch.session import Materializer, scratch_path
from wardwatch.sources.snapshots import SnapshotStore
from wardwatch.sources.tables import Tables, table_version

# What the feature table is made from.
FEATURE_TABLES = ["complaints", "categories", "departments", "locations", "wards"]


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    ctx = Fe.complaint_context(t.complaints, t.categories, t.departments, t.locations, t.wards)
    return Fe.build_features(ctx).select(*Fe.FEATURE_COLUMNS)


def train_test_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    days = elapsed_days(F.col("resolved_at"), F.col("created_at")).alias("resolution_time_days")
    return Fe.train_test_split(Tables(spark, root).complaints.select("complaint_id", "severity", days), seed)


def _hotspot_points(spark: SparkSession, root: str) -> DataFrame:
    """The feature table's geo columns (one row per complaint) with creation time for ordering.

    Taken from the complaint context directly: the positions do not depend on
    the history counts, so those are not computed.
    """
    t = Tables(spark, root)
    ctx = Fe.complaint_context(t.complaints, t.categories, t.departments, t.locations, t.wards)
    return ctx.select(*Fe.GEO_COLUMNS, "created_at")


_LABELLED: dict[tuple, DataFrame] = {}


def labelled_points(spark: SparkSession, root: str, eps_km: float = H.DEFAULT_EPS_KM,
                    min_samples: int = H.DEFAULT_MIN_SAMPLES) -> DataFrame:
    """Clustered points, computed once per session, state of the tables and parameters and saved as Parquet."""
    H.validate_parameters(eps_km, min_samples)
    key = (spark.sparkContext.applicationId, root, table_version(spark, root, FEATURE_TABLES), float(eps_km), int(min_samples))
    if key not in _LABELLED:
        labelled = H.detect_hotspots(_hotspot_points(spark, root), eps_km, min_samples)
        _LABELLED[key] = Materializer(spark, "hotspot-labels").save(labelled, "labelled")
    return _LABELLED[key]


def detect_hotspots(spark: SparkSession, root: str, eps_km: float = H.DEFAULT_EPS_KM,
                    min_samples: int = H.DEFAULT_MIN_SAMPLES) -> DataFrame:
    return labelled_points(spark, root, eps_km, min_samples).select(
        "complaint_id", "latitude", "longitude", "ward", "category", "severity", "cluster")


def hotspot_summary(spark: SparkSession, root: str) -> DataFrame:
    return H.hotspot_summary(labelled_points(spark, root))


def hotspot_report(spark: SparkSession, root: str, eps_km: float = H.DEFAULT_EPS_KM,
                   min_samples: int = H.DEFAULT_MIN_SAMPLES) -> DataFrame:
    return H.hotspot_report(labelled_points(spark, root, eps_km, min_samples), eps_km, min_samples)


def hotspot_priority(spark: SparkSession, root: str) -> DataFrame:
    """Hotspots by urgency, with the figures behind it."""
    return Hp.hotspot_priority(labelled_points(spark, root), Tables(spark, root).complaints)


def hotspot_job(spark: SparkSession, root: str, store_folder: str, eps_km: float = H.DEFAULT_EPS_KM,
                min_samples: int = H.DEFAULT_MIN_SAMPLES) -> DataFrame:
    """Validate the parameters, cluster, and publish the labelled geo table and the report."""
    labelled = labelled_points(spark, root, eps_km, min_samples)
    store = SnapshotStore(spark, store_folder)
    store.commit(snapshots={"hotspot_geo": labelled.select(*Fe.GEO_COLUMNS, "cluster"),
                            "hotspot_report": H.hotspot_report(labelled, eps_km, min_samples)})
    return store.read("hotspot_report")


def hotspot_geo_table(spark: SparkSession, root: str, eps_km: float = H.DEFAULT_EPS_KM,
                      min_samples: int = H.DEFAULT_MIN_SAMPLES) -> DataFrame:
    """The labelled geo table that the hotspot job publishes, one row per complaint position."""
    folder = scratch_path(spark, "hotspot-job")
    hotspot_job(spark, root, folder, eps_km, min_samples)
    return SnapshotStore(spark, folder).read("hotspot_geo").select(
        "complaint_id", "latitude", "longitude", "ward", "category", "severity", "cluster")


def emerging_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return H.emerging_hotspots(labelled_points(spark, root))


def hotspot_sweep(spark: SparkSession, root: str) -> DataFrame:
    return H.hotspot_sweep(_hotspot_points(spark, root))


def validate_scoring_requests(spark: SparkSession, root: str) -> DataFrame:
    return S.validate_scoring_requests(Tables(spark, root).scoring_requests).select(
        "request_id", "kind", "valid", "failed")


def _checked_requests(spark: SparkSession, root: str) -> DataFrame:
    return S.validate_scoring_requests(Tables(spark, root).scoring_requests)


def predict_severity(spark: SparkSession, root: str) -> DataFrame:
    return S.predict_severity(_checked_requests(spark, root))


def predict_resolution(spark: SparkSession, root: str) -> DataFrame:
    return S.predict_resolution(_checked_requests(spark, root))


def predict_chained(spark: SparkSession, root: str) -> DataFrame:
    return S.predict_chained(_checked_requests(spark, root))


def prediction_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.prediction_summary(predict_chained(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """The no-model severity rule scored against every labelled feature row."""
    f = feature_table(spark, root).where(F.col("severity").isNotNull())
    return S.classification_report(f.select(F.col("severity").alias("actual"),
                                            S.severity_rule(F.col("repeat_count")).alias("predicted")))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The no-model days lookup scored against every feature row with resolution days."""
    f = feature_table(spark, root).where(F.col("resolution_time_days").isNotNull())
    return S.regression_metrics(f.select(F.col("resolution_time_days").alias("actual"),
                                         S.days_rule(F.col("severity")).alias("predicted")))


def baseline_most_frequent(spark: SparkSession, root: str) -> DataFrame:
    return S.baseline_most_frequent(train_test_split(spark, root))


def baseline_mean(spark: SparkSession, root: str) -> DataFrame:
    return S.baseline_mean(train_test_split(spark, root))


def _stand_in_merge(spark: SparkSession, root: str) -> DataFrame:
    from wardwatch.plans.warehouse_reports import warehouse
    wh = warehouse(spark, root)
    preds = W.stand_in_predictions(wh.tables.status_changes)
    return wh, W.merge_predictions(wh.facts, preds, "change_id")


def merge_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Facts after merging the change requests' severities as a stand-in prediction batch."""
    _, merged = _stand_in_merge(spark, root)
    return merged.select("complaint_id", "predicted_severity", "predicted_resolution_days", "status",
                         "is_repeat_complaint")


def high_risk_complaints(spark: SparkSession, root: str) -> DataFrame:
    wh, merged = _stand_in_merge(spark, root)
    cats = wh.tables.categories.select("category_id", F.col("name").alias("category_name"))
    return (merged.where(F.col("status").isin("OPEN", "IN_PROGRESS")
                         & F.col("predicted_severity").isin("HIGH", "CRITICAL"))
            .join(wh.dim_location.select("location_id", "ward_code"), "location_id")
            .join(F.broadcast(cats), "category_id")
            .select("complaint_id", "ward_code", "category_name", "status", "predicted_severity",
                    "predicted_resolution_days"))
