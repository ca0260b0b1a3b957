"""Daily KPI sums from which dashboards and ward reports are answered without reading the facts.

All measures are counts and exact sums, so rows can be added up over any column, and the sums of new facts can be added to
those of earlier ones. Stored parts keep category and department ids; names are looked up when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.numeric import percent, ratio, round_half_even, round_half_up
from wardwatch.operators.warehouse import FACT_WARDS_SQL

PART_KEYS = ["date_key", "ward_code", "category_id", "department_id"]
KEYS = ["date_key", "ward_code", "category_name", "department_name"]
STATUS_COUNTS = {"open_complaints": "OPEN", "in_progress_complaints": "IN_PROGRESS",
                 "resolved_complaints": "RESOLVED", "closed_complaints": "CLOSED"}
MEASURES = ["complaints", *STATUS_COUNTS, "critical_complaints", "high_or_critical_complaints", "repeat_complaints",
            "severity_sum", "severity_count", "days_sum", "days_count"]


def kpi_part(facts: DataFrame, dim_loc: DataFrame) -> DataFrame:
    """Sums of some facts, to be stored beside them."""
    score, days = F.col("severity_score"), F.col("resolution_time_days")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,2)")
    located = facts.join(dim_loc.select("location_id", "ward_code"), "location_id")
    return located.groupBy(*PART_KEYS).agg(
        F.count(F.lit(1)).alias("complaints"),
        *[F.count_if(F.col("status") == status).alias(name) for name, status in STATUS_COUNTS.items()],
        F.count_if(score == 1).alias("critical_complaints"), F.count_if(score >= 0.75).alias("high_or_critical_complaints"),
        F.count_if("is_repeat_complaint").alias("repeat_complaints"),
        total(score).alias("severity_sum"), F.count(score).alias("severity_count"),
        total(days).alias("days_sum"), F.count(days).alias("days_count"))


def _add_up(rows: DataFrame, keys: list[str]) -> DataFrame:
    kind = dict(rows.dtypes)
    return rows.groupBy(*keys).agg(*[F.sum(m).cast(kind[m]).alias(m) for m in MEASURES])


def kpi_table(parts: DataFrame, categories: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per day, ward, category and department with facts. A category or department that isn't known is NULL."""
    names = lambda t, key, name: F.broadcast(t.select(key, F.col("name").alias(name)))  # fixed-size reference tables
    named = (parts.join(names(categories, "category_id", "category_name"), "category_id", "left")
             .join(names(departments, "department_id", "department_name"), "department_id", "left"))
    return _add_up(named, KEYS).select(*KEYS, *MEASURES)


def kpi_metrics(kpis: DataFrame, keys: list[str]) -> DataFrame:
    """Count, mean severity score, mean resolution days and repeat rate (0-1) per group."""
    return _add_up(kpis, keys).select(
        *keys, F.col("complaints").alias("complaint_count"),
        ratio(F.col("severity_sum"), F.col("severity_count")).alias("avg_severity_score"),
        ratio(F.col("days_sum"), F.col("days_count")).alias("avg_resolution_days"),
        ratio(F.col("repeat_complaints"), F.col("complaints")).alias("repeat_rate"))


def kpi_city_summary(kpis: DataFrame) -> DataFrame:
    """The city's summary card. All its figures but the counts are NULL without facts."""
    count = lambda m: F.coalesce(F.col(m), F.lit(0)).cast("long")
    return _add_up(kpis, []).select(
        count("complaints").alias("total_complaints"), count("resolved_complaints").alias("resolved"),
        (count("open_complaints") + count("in_progress_complaints")).alias("backlog"),
        round_half_up(ratio(F.col("days_sum"), F.col("days_count")), 2).alias("avg_resolution_days"),
        round_half_even(percent(F.col("resolved_complaints"), F.col("complaints")), 1).alias("resolution_rate_pct"))


def kpi_ward_summary(kpis: DataFrame, wards: DataFrame) -> DataFrame:
    """Per ward: complaints, critical ones (HIGH or above), open backlog and mean resolution days."""
    return _add_up(kpis, ["ward_code"]).join(wards.select("ward_code", F.col("name").alias("ward_name")), "ward_code").select(
        "ward_code", "ward_name", "complaints", F.col("high_or_critical_complaints").alias("critical"),
        F.col("open_complaints").alias("backlog"),
        round_half_up(ratio(F.col("days_sum"), F.col("days_count")), 1).alias("avg_resolution_days"))


def kpi_department_backlog(kpis: DataFrame) -> DataFrame:
    """OPEN complaints per known department, largest first."""
    return (_add_up(kpis, ["department_name"]).where("department_name IS NOT NULL AND open_complaints > 0")
            .select("department_name", F.col("open_complaints").alias("backlog")).orderBy(F.desc("backlog"), "department_name"))


# Reference SQL (DuckDB).
KPI_TABLE_SQL = f"""
SELECT date_key, ward_code, c.name AS category_name, d.name AS department_name, count(*) AS complaints,
       count(*) FILTER (WHERE status = 'OPEN') AS open_complaints,
       count(*) FILTER (WHERE status = 'IN_PROGRESS') AS in_progress_complaints,
       count(*) FILTER (WHERE status = 'RESOLVED') AS resolved_complaints,
       count(*) FILTER (WHERE status = 'CLOSED') AS closed_complaints,
       count(*) FILTER (WHERE severity_score = 1) AS critical_complaints,
       count(*) FILTER (WHERE severity_score >= 0.75) AS high_or_critical_complaints,
       count(*) FILTER (WHERE is_repeat_complaint) AS repeat_complaints,
       CAST(coalesce(sum(severity_score), 0) AS DECIMAL(18,2)) AS severity_sum, count(severity_score) AS severity_count,
       CAST(coalesce(sum(resolution_time_days), 0) AS DECIMAL(18,2)) AS days_sum, count(resolution_time_days) AS days_count
FROM ({FACT_WARDS_SQL}) f LEFT JOIN categories c ON c.category_id = f.category_id
LEFT JOIN departments d ON d.department_id = f.department_id
GROUP BY 1, 2, 3, 4"""
