"""Ranks hotspots by the factors of the ward priority score, to show which places to address first and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.numeric import exact_mean, ratio
from wardwatch.functions.time import elapsed_days_2dp
from wardwatch.operators.hotspots import hotspot_summary
from wardwatch.operators.metrics import latest_ward_growth
from wardwatch.operators.warehouse import repeat_flags, severity_score

#: What each factor adds to the score. People can't be counted for a place, so population has no part.
WEIGHTS = {"severity": 0.30, "complaint_count": 0.20, "growth_pct": 0.15, "repeat_rate": 0.15, "delay_days": 0.10}
SCALED = ["complaint_count", "growth_pct", "delay_days"]


def _scaled(c: str) -> Column:
    low, high = F.col(f"range.{c}_min").cast("double"), F.col(f"range.{c}_max").cast("double")
    return F.try_divide(F.col(c).cast("double") - low, high - low)


def hotspot_priority(labelled: DataFrame, complaints: DataFrame) -> DataFrame:
    """One row per cluster of ``labelled``, most urgent first.

    Count, growth and delay are scaled to 0..1 over all clusters. A factor that is unknown or the same everywhere adds nothing.
    """
    members = labelled.where("cluster >= 0").select("complaint_id", "cluster", "category")
    rows = members.join(complaints.select("complaint_id", "severity", "created_at", "resolved_at"), "complaint_id").join(
        repeat_flags(complaints), "complaint_id", "left")
    figures = rows.groupBy("cluster").agg(
        exact_mean(severity_score(F.col("severity"))).alias("severity"),
        exact_mean(elapsed_days_2dp(F.col("resolved_at"), F.col("created_at"))).alias("delay_days"),
        ratio(F.count_if("is_repeat_complaint"), F.count(F.lit(1))).alias("repeat_rate"))
    category = (members.where("category IS NOT NULL").groupBy("cluster", "category").count()
                .groupBy("cluster").agg(F.min_by("category", F.struct(-F.col("count"), "category")).alias("main_category")))
    monthly = rows.groupBy(F.col("cluster").alias("ward_code"), F.trunc("created_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("complaint_count"))
    growth = latest_ward_growth(monthly).select(F.col("ward_code").alias("cluster"), "growth_pct")
    clusters = hotspot_summary(labelled).join(figures, "cluster").join(growth, "cluster").join(category, "cluster", "left")
    ranges = clusters.agg(F.struct(*[f(c).alias(f"{c}_{end}") for c in SCALED for end, f in (("min", F.min), ("max", F.max))]).alias("range"))
    score = F.lit(0.0)
    for c, weight in WEIGHTS.items():
        score = score + F.coalesce(F.lit(weight) * (_scaled(c) if c in SCALED else F.col(c)), F.lit(0.0))
    return clusters.crossJoin(ranges).select(
        "cluster", "centroid_lat", "centroid_long", "main_category", "complaint_count", "severity", "growth_pct", "repeat_rate",
        "delay_days", score.alias("priority_score")).orderBy(F.desc("priority_score"), "cluster")


def hotspot_priority_sql(labels_sql: str, facts_sql: str) -> str:
    """Reference SQL (DuckDB) over labelled points. ``facts_sql`` gives every complaint's score, days and repeat flag."""
    scaled = lambda c: f"({c} - min({c}) OVER ())::DOUBLE / nullif(max({c}) OVER () - min({c}) OVER (), 0)::DOUBLE"
    return f"""
WITH p AS MATERIALIZED (SELECT * FROM ({labels_sql}) WHERE cluster >= 0),
m AS (SELECT p.cluster, p.category, p.latitude, p.longitude, date_trunc('month', c.created_at) AS month,
             f.severity_score, f.resolution_time_days, f.is_repeat_complaint
      FROM p JOIN complaints c USING (complaint_id) JOIN ({facts_sql}) f USING (complaint_id)),
n AS (SELECT cluster, month, count(*) AS n, lag(count(*)) OVER (PARTITION BY cluster ORDER BY month) AS before FROM m GROUP BY 1, 2),
g AS (SELECT cluster, coalesce(100.0::DOUBLE * (arg_max(n, month) - max_by(coalesce(before, -1), month))
                               / max_by(before, month), 0) AS growth_pct
      FROM n WHERE (cluster, month) IN (SELECT cluster, max(month) FROM n GROUP BY 1) GROUP BY 1),
k AS (SELECT cluster, category, row_number() OVER (PARTITION BY cluster ORDER BY count(*) DESC, category) AS at
      FROM m WHERE category IS NOT NULL GROUP BY 1, 2),
a AS (SELECT cluster, sum(latitude::DECIMAL(18,10))::DOUBLE / count(*) AS centroid_lat, sum(longitude::DECIMAL(18,10))::DOUBLE / count(*) AS centroid_long,
             count(*) AS complaint_count, sum(severity_score)::DOUBLE / count(severity_score) AS severity,
             count(*) FILTER (WHERE is_repeat_complaint)::DOUBLE / count(*) AS repeat_rate,
             sum(resolution_time_days)::DOUBLE / count(resolution_time_days) AS delay_days FROM m GROUP BY 1)
SELECT a.cluster, centroid_lat, centroid_long, k.category AS main_category, complaint_count, severity, growth_pct, repeat_rate, delay_days,
       0.3::DOUBLE * coalesce(severity, 0) + coalesce(0.2::DOUBLE * {scaled('complaint_count')}, 0) + coalesce(0.15::DOUBLE * {scaled('growth_pct')}, 0)
         + 0.15::DOUBLE * repeat_rate + coalesce(0.1::DOUBLE * {scaled('delay_days')}, 0) AS priority_score
FROM a JOIN g USING (cluster) LEFT JOIN k ON k.cluster = a.cluster AND k.at = 1
ORDER BY priority_score DESC, a.cluster"""
