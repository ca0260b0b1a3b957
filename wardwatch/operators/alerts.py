"""Alerts for complaints that were not resolved within their target time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.operators.metrics import DONE_STATUSES, OPEN_STATUSES
from wardwatch.operators.reports import DEFAULT_TARGET_DAYS


def sla_breach_alerts(complaints: DataFrame, dim_loc: DataFrame, categories: DataFrame, departments: DataFrame,
                      target_days: float = DEFAULT_TARGET_DAYS, as_of: datetime | None = None) -> DataFrame:
    """Complaints whose target time ended before ``as_of`` (default: the latest complaint) without a resolution in time.

    Whether a complaint is listed depends on its own times only, so the alerts up to one time contain those up to any earlier time.
    Resolved complaints without a resolution time give no alert.
    """
    c = complaints.join(dim_loc.select("location_id", "ward_code"), "location_id")
    now = F.lit(as_of).cast("timestamp") if as_of else F.col("_latest")
    if not as_of:
        c = c.crossJoin(F.broadcast(c.agg(F.max("created_at").alias("_latest"))))
    due = F.timestamp_micros(F.unix_micros("created_at") + F.lit(round(target_days * 86_400_000_000)).cast("long"))
    c = c.withColumn("due_at", due).withColumn("still_open", F.col("status").isin(OPEN_STATUSES))
    late = F.col("still_open") | (F.col("status").isin(DONE_STATUSES) & (F.col("resolved_at") > F.col("due_at")))
    cats = categories.select("category_id", F.col("name").alias("category_name"))
    deps = departments.select("department_id", F.col("name").alias("department_name"))
    return (c.where((F.col("due_at") < now) & late).join(F.broadcast(cats), "category_id", "left")
            .join(F.broadcast(deps), "department_id", "left")
            .select("complaint_id", "ward_code", "category_name", "department_name", "severity", "due_at", "still_open"))


# Reference SQL (DuckDB) with the default target and time.
SLA_BREACH_ALERTS_SQL = """
WITH f AS (SELECT c.*, w.ward_code, c.created_at + INTERVAL 168 HOUR AS due_at FROM complaints c
           JOIN locations l ON c.location_id = l.location_id JOIN wards w ON l.ward_id = w.ward_id)
SELECT complaint_id, ward_code, (SELECT name FROM categories k WHERE k.category_id = f.category_id) AS category_name,
       (SELECT name FROM departments d WHERE d.department_id = f.department_id) AS department_name, severity, due_at,
       status IN ('OPEN', 'IN_PROGRESS') AS still_open
FROM f WHERE due_at < (SELECT max(created_at) FROM f)
  AND (status IN ('OPEN', 'IN_PROGRESS') OR (status IN ('RESOLVED', 'CLOSED') AND resolved_at > due_at))"""
