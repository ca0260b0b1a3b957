"""Compares the latest word of the intake feed on each complaint with the complaint table.

The load only inserts. Later feed rows about a known complaint therefore leave no trace in the table, and rows that cannot be
loaded are missing from it. This finds both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.operators.loads import load_staged_complaints_sql
from wardwatch.operators.validation import CLASSIFIED_FEED_SQL, INGEST_FEED_SQL, sound_rows

COMPARED = ["category", "department", "resolved_at", "severity", "status", "ward"]


def table_view(complaints: DataFrame, categories: DataFrame, departments: DataFrame, dim_loc: DataFrame) -> DataFrame:
    """Complaints with the names that their keys point to, NULL where there are none."""
    names = lambda t, key, name, to: F.broadcast(t.select(key, F.col(name).alias(to)))  # fixed-size reference tables
    return (complaints.join(names(categories, "category_id", "name", "category"), "category_id", "left")
            .join(names(departments, "department_id", "name", "department"), "department_id", "left")
            .join(names(dim_loc, "location_id", "ward_code", "ward"), "location_id", "left")
            .select("complaint_id", *COMPARED))


def reconcile_feed(feed: DataFrame, held: DataFrame) -> DataFrame:
    """One row per complaint with a valid feed row: whether the table ``held`` lacks it, differs from it, or says the same.

    The valid row that came last speaks for the feed, also if its id came before.
    """
    latest = sound_rows(feed).groupBy("complaint_id").agg(F.max_by(F.struct("ingest_seq", *COMPARED), "ingest_seq").alias("said"))
    both = latest.join(held.select("complaint_id", F.struct(*COMPARED).alias("held")), "complaint_id", "left")
    missing = F.col("held").isNull()
    changed = F.array_compact(F.array(*[F.when(~F.col(f"said.{c}").eqNullSafe(F.col(f"held.{c}")), F.lit(c)) for c in COMPARED]))
    changed = F.when(missing, F.array().cast("array<string>")).otherwise(changed)
    return both.select(
        "complaint_id", "said.ingest_seq",
        F.when(missing, "missing").when(F.size(changed) > 0, "changed").otherwise("same").alias("outcome"),
        changed.alias("changed_fields"), F.col("said.status").alias("feed_status"), F.col("held.status").alias("table_status"))


# Reference SQL (DuckDB).
RECONCILE_FEED_SQL = f"""
WITH p AS (SELECT * FROM ({CLASSIFIED_FEED_SQL}) WHERE NOT is_missing AND len(rules) = 0),
s AS (SELECT * FROM p WHERE ingest_seq IN (SELECT max(ingest_seq) FROM p GROUP BY complaint_id)),
k AS (SELECT complaint_id, category_id, department_id, location_id, severity, status, resolved_at FROM complaints
      UNION ALL
      SELECT complaint_id, category_id, department_id, location_id, severity, status, resolved_at
      FROM ({load_staged_complaints_sql(INGEST_FEED_SQL)})),
h AS (SELECT k.complaint_id, c.name AS category, d.name AS department, k.resolved_at, k.severity, k.status, w.ward_code AS ward
      FROM k LEFT JOIN categories c ON c.category_id = k.category_id LEFT JOIN departments d ON d.department_id = k.department_id
      LEFT JOIN locations l ON l.location_id = k.location_id LEFT JOIN wards w ON w.ward_id = l.ward_id),
j AS (SELECT s.complaint_id, s.ingest_seq, s.n_status AS feed_status, h.status AS table_status, h.complaint_id IS NULL AS missing,
             list_filter([CASE WHEN s.n_category IS DISTINCT FROM h.category THEN 'category' END,
                          CASE WHEN s.department IS DISTINCT FROM h.department THEN 'department' END,
                          CASE WHEN epoch_us(s.n_resolved) IS DISTINCT FROM epoch_us(h.resolved_at) THEN 'resolved_at' END,
                          CASE WHEN s.n_severity IS DISTINCT FROM h.severity THEN 'severity' END,
                          CASE WHEN s.n_status IS DISTINCT FROM h.status THEN 'status' END,
                          CASE WHEN s.ward IS DISTINCT FROM h.ward THEN 'ward' END], lambda x: x IS NOT NULL) AS fields
      FROM s LEFT JOIN h ON h.complaint_id = s.complaint_id)
SELECT complaint_id, ingest_seq, CASE WHEN missing THEN 'missing' WHEN len(fields) > 0 THEN 'changed' ELSE 'same' END AS outcome,
       CASE WHEN missing THEN []::VARCHAR[] ELSE fields END AS changed_fields, feed_status, table_status
FROM j"""
