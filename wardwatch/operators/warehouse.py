"""Star-schema warehouse: dimensions, the complaint fact table and prediction merges.

Facts hold one row per complaint whose location belongs to a known ward, with
the measures the dashboards use: a severity score, resolution days rounded
to two places, and a repeat flag (another complaint of the same category at
the same place in the 30 days before). The load is insert-only: facts already
in the warehouse are never revised.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.time import MICROS_PER_DAY, date_key, elapsed_days_2dp
from wardwatch.operators.sequence import events_before_points

# Severity levels and the score each contributes to the severity measures.
SEVERITY_SCORES = {"LOW": "0.25", "MEDIUM": "0.50", "HIGH": "0.75", "CRITICAL": "1.00"}

REPEAT_WINDOW_DAYS = 30

FACT_COLUMNS = ["complaint_id", "date_key", "location_id", "category_id", "department_id",
                "severity_score", "resolution_time_days", "predicted_severity",
                "predicted_resolution_days", "status", "is_repeat_complaint"]


def severity_score(col):
    """Score of a severity label as decimal(3,2); NULL for NULL or unknown labels."""
    expr = F.lit(None).cast("decimal(3,2)")
    for label, score in SEVERITY_SCORES.items():
        expr = F.when(col == label, F.lit(score).cast("decimal(3,2)")).otherwise(expr)
    return expr


def dim_date(complaints: DataFrame) -> DataFrame:
    """One row per observed UTC creation date (gaps are not filled)."""
    d = complaints.select(F.col("created_at").cast("date").alias("full_date")).distinct()
    return d.select(
        date_key(F.col("full_date")).alias("date_key"), "full_date",
        F.dayofmonth("full_date").alias("day"), F.month("full_date").alias("month"),
        F.year("full_date").alias("year"), F.quarter("full_date").alias("quarter"),
        F.weekday("full_date").alias("day_of_week"),
        (F.weekday("full_date") >= 5).alias("is_weekend"))


def dim_location(locations: DataFrame, wards: DataFrame) -> DataFrame:
    """Locations with their ward's code, name and population; the location id is the key."""
    w = wards.select("ward_id", "ward_code", F.col("name").alias("ward_name"), "population")
    return locations.join(w, "ward_id").select(
        F.col("location_id").alias("location_key"), "location_id", "ward_id", "ward_code",
        "ward_name", "latitude", "longitude", "population")


def _surrogate_dim(table: DataFrame, id_col: str, name_alias: str, key_col: str,
                   existing: DataFrame | None) -> DataFrame:
    """Insert unseen ids with keys after the current maximum, in id order (dimensions are small)."""
    rows = table.select(id_col, F.col("name").alias(name_alias))
    start = F.lit(0)
    if existing is not None:
        rows = rows.join(existing.select(id_col), id_col, "left_anti")
        start = F.lit(existing.agg(F.max(key_col)).first()[0] or 0)
    new = rows.withColumn(key_col, (start + F.row_number().over(Window.orderBy(id_col))).cast("long"))
    new = new.select(key_col, id_col, name_alias)
    return new if existing is None else existing.unionByName(new)


def dim_category(categories: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    return _surrogate_dim(categories, "category_id", "category_name", "category_key", existing)


def dim_department(departments: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    return _surrogate_dim(departments, "department_id", "department_name", "department_key", existing)


def repeat_flags(complaints: DataFrame, window_days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """``complaint_id, is_repeat_complaint``: another complaint of the same category and
    location was created in ``[t - window, t)``; the same instant does not count."""
    h = window_days * MICROS_PER_DAY
    base = complaints.select("complaint_id", "category_id", "location_id",
                             F.unix_micros("created_at").alias("_us"))
    counts = events_before_points(
        base, ["category_id", "location_id"], "_us", "complaint_id",
        {"_before_t": (F.col("_us"), False), "_before_start": (F.col("_us") - F.lit(h), False)})
    return counts.select("complaint_id",
                         ((F.col("_before_t") - F.col("_before_start")) > 0).alias("is_repeat_complaint"))


def build_facts(complaints: DataFrame, dim_loc: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Fact rows for complaints whose location is in the location dimension.

    ``history`` holds the complaints among which repeats are looked for, by default ``complaints`` themselves.

    The fact columns are followed by ``created_at`` and ``citizen_id``, which some reports
    use; select ``FACT_COLUMNS`` for the stored fact table.
    """
    located = complaints.join(dim_loc.select("location_id"), "location_id", "left_semi")
    flags = repeat_flags(complaints if history is None else history)
    facts = located.join(flags, "complaint_id", "left")
    return facts.select(
        "complaint_id",
        date_key(F.col("created_at")).alias("date_key"),
        "location_id", "category_id", "department_id",
        severity_score(F.col("severity")).alias("severity_score"),
        F.when(F.col("resolved_at").isNotNull(), elapsed_days_2dp(F.col("resolved_at"), F.col("created_at")))
         .alias("resolution_time_days"),
        F.lit(None).cast("string").alias("predicted_severity"),
        F.lit(None).cast("decimal(6,2)").alias("predicted_resolution_days"),
        "status",
        F.coalesce("is_repeat_complaint", F.lit(False)).alias("is_repeat_complaint"),
        "created_at", "citizen_id")


def new_facts(complaints: DataFrame, existing: DataFrame, dim_loc: DataFrame) -> DataFrame | None:
    """Facts of the complaints that ``existing`` lacks, or None without any.

    Repeats are judged against complaints from the repeat window before the oldest new one on, so a day's run reads a few weeks
    of the table. Facts that are already there are never revised.
    """
    new = complaints.join(dim_loc.select("location_id"), "location_id", "left_semi").join(
        existing.select("complaint_id"), "complaint_id", "left_anti")
    oldest = new.agg(F.min("created_at").alias("t")).first()["t"]
    if oldest is None:
        return None
    recent = complaints.where(F.col("created_at") >= F.lit(oldest - timedelta(days=REPEAT_WINDOW_DAYS)))
    return build_facts(new, dim_loc, recent)


def merge_predictions(facts: DataFrame, predictions: DataFrame | None,
                      order_col: str | None = None) -> DataFrame:
    """Overwrite both predicted columns of facts that have a prediction, NULLs included.

    Only the first prediction per complaint counts (lowest ``order_col``);
    predictions for unknown complaints are ignored; no batch means no change.
    """
    if predictions is None:
        return facts
    required = {"complaint_id", "predicted_severity", "predicted_resolution_days"}
    missing = required - set(predictions.columns)
    if missing:
        raise ValueError(f"prediction batch lacks columns: {sorted(missing)}")
    order = F.col(order_col) if order_col else F.lit(0)
    first = (predictions.groupBy("complaint_id")
             .agg(F.min_by(F.struct(F.col("predicted_severity").alias("s"),
                                    F.col("predicted_resolution_days").alias("d")),
                           order).alias("_p")))
    merged = facts.join(first, "complaint_id", "left")
    matched = F.col("_p").isNotNull()
    return merged.select(
        *[c for c in facts.columns if c not in ("predicted_severity", "predicted_resolution_days")],
        F.when(matched, F.col("_p.s")).otherwise(F.col("predicted_severity")).alias("predicted_severity"),
        F.when(matched, F.col("_p.d").try_cast("decimal(6,2)"))
         .otherwise(F.col("predicted_resolution_days")).alias("predicted_resolution_days"),
    ).select(*facts.columns)


# Reference SQL (DuckDB) for the fact rows, written in the plain correlated form.
def facts_sql(source: str = "complaints", located: bool = True) -> str:
    """Facts of the complaints in ``source``; also of those without a known ward unless ``located``."""
    known = "c.location_id IN (SELECT l.location_id FROM locations l JOIN wards w ON l.ward_id = w.ward_id)"
    return f"""
SELECT c.complaint_id,
       CAST(strftime(make_timestamp(epoch_us(c.created_at)), '%Y%m%d') AS INTEGER) AS date_key,
       c.location_id, c.category_id, c.department_id,
       CAST(CASE c.severity WHEN 'LOW' THEN 0.25 WHEN 'MEDIUM' THEN 0.50
                            WHEN 'HIGH' THEN 0.75 WHEN 'CRITICAL' THEN 1.00 END AS DECIMAL(3,2)) AS severity_score,
       CASE WHEN c.resolved_at IS NOT NULL THEN
         CAST(CAST(sign(epoch_us(c.resolved_at) - epoch_us(c.created_at))
                   * ((abs(epoch_us(c.resolved_at) - epoch_us(c.created_at)) * 100 + 43200000000)
                      // 86400000000) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(6,2))
       END AS resolution_time_days,
       CAST(NULL AS VARCHAR) AS predicted_severity,
       CAST(NULL AS DECIMAL(6,2)) AS predicted_resolution_days,
       c.status,
       EXISTS (SELECT 1 FROM {source} o
               WHERE o.category_id = c.category_id AND o.location_id = c.location_id
                 AND epoch_us(o.created_at) >= epoch_us(c.created_at) - 2592000000000
                 AND epoch_us(o.created_at) < epoch_us(c.created_at)) AS is_repeat_complaint
FROM {source} c
WHERE {known if located else "true"}
"""


FACTS_SQL = facts_sql()

# Facts with the ward of their location, as the reporting SQL uses them.
FACT_WARDS_SQL = f"""
SELECT f.*, w.ward_code, w.name AS ward_name, w.population
FROM ({FACTS_SQL}) f
JOIN locations l ON f.location_id = l.location_id
JOIN wards w ON l.ward_id = w.ward_id
"""


def stand_in_predictions(changes: DataFrame) -> DataFrame:
    """A prediction batch from change requests that set a severity, in change order.

    Days follow the no-model lookup (LOW 3, MEDIUM 6, HIGH 10, CRITICAL 15);
    any other severity text gets NULL days.
    """
    days = F.lit(None).cast("decimal(6,2)")
    for label, d in {"LOW": 3, "MEDIUM": 6, "HIGH": 10, "CRITICAL": 15}.items():
        days = F.when(F.col("severity") == label, F.lit(d).cast("decimal(6,2)")).otherwise(days)
    return changes.where(F.col("severity").isNotNull()).select(
        "change_id", "complaint_id", F.col("severity").alias("predicted_severity"),
        days.alias("predicted_resolution_days"))


STAND_IN_MERGE_SQL = f"""
WITH p AS (SELECT complaint_id, severity AS predicted_severity,
                  CAST(CASE severity WHEN 'LOW' THEN 3 WHEN 'MEDIUM' THEN 6 WHEN 'HIGH' THEN 10
                                     WHEN 'CRITICAL' THEN 15 END AS DECIMAL(6,2)) AS predicted_resolution_days
           FROM status_changes
           WHERE severity IS NOT NULL AND change_id IN (SELECT min(change_id) FROM status_changes
                                                         WHERE severity IS NOT NULL GROUP BY complaint_id))
SELECT f.complaint_id, CASE WHEN p.complaint_id IS NOT NULL THEN p.predicted_severity ELSE f.predicted_severity END
         AS predicted_severity,
       CASE WHEN p.complaint_id IS NOT NULL THEN p.predicted_resolution_days ELSE f.predicted_resolution_days END
         AS predicted_resolution_days, f.status, f.is_repeat_complaint, f.location_id, f.category_id
FROM ({FACTS_SQL}) f LEFT JOIN p USING (complaint_id)"""

MERGE_PREDICTIONS_SQL = f"""SELECT complaint_id, predicted_severity, predicted_resolution_days, status,
       is_repeat_complaint FROM ({STAND_IN_MERGE_SQL})"""

HIGH_RISK_COMPLAINTS_SQL = f"""
SELECT m.complaint_id, w.ward_code, c.name AS category_name, m.status, m.predicted_severity,
       m.predicted_resolution_days
FROM ({STAND_IN_MERGE_SQL}) m JOIN locations l ON m.location_id = l.location_id JOIN wards w ON l.ward_id = w.ward_id
JOIN categories c ON m.category_id = c.category_id
WHERE m.status IN ('OPEN', 'IN_PROGRESS') AND m.predicted_severity IN ('HIGH', 'CRITICAL')"""
