"""KPIs over the fact table: group metrics, monthly counts, growth and summary cards.

All measures are exact sums divided once as doubles; published figures are
rounded half away from zero unless a card says otherwise. The aggregates
are partial (map-side) so only one row per group and partition is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.numeric import exact_mean, percent, ratio, round_half_even, round_half_up
from wardwatch.operators.warehouse import FACT_WARDS_SQL, FACTS_SQL

OPEN_STATUSES = ["OPEN", "IN_PROGRESS"]
DONE_STATUSES = ["RESOLVED", "CLOSED"]


def facts_with_wards(facts: DataFrame, dim_loc: DataFrame) -> DataFrame:
    """Facts with the ward code, name and population of their location."""
    return facts.join(dim_loc.select("location_id", "ward_code", "ward_name", "population"), "location_id")


def facts_with_categories(facts: DataFrame, categories: DataFrame) -> DataFrame:
    return facts.join(categories.select("category_id", F.col("name").alias("category_name")), "category_id")


def group_metrics(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Count, mean severity score, mean resolution days and repeat rate (0-1) per group."""
    return facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("complaint_count"),
        exact_mean(F.col("severity_score")).alias("avg_severity_score"),
        exact_mean(F.col("resolution_time_days")).alias("avg_resolution_days"),
        ratio(F.count_if(F.col("is_repeat_complaint")), F.count(F.lit(1))).alias("repeat_rate"))


def monthly_ward_counts(fw: DataFrame) -> DataFrame:
    """Facts per ward and UTC calendar month; months without complaints have no row."""
    key = F.col("date_key")
    month = F.make_date((key / 10000).cast("int"), (key / 100).cast("int") % 100, F.lit(1))
    return (fw.withColumn("month", month)
            .groupBy("ward_code", "ward_name", "month")
            .agg(F.count(F.lit(1)).alias("complaint_count")))


def _with_previous(monthly: DataFrame) -> DataFrame:
    w = Window.partitionBy("ward_code").orderBy("month")
    return monthly.withColumn("prev_month_count", F.lag("complaint_count").over(w))


def latest_ward_growth(monthly: DataFrame) -> DataFrame:
    """Growth of each ward's own latest month over its previous observed month (0 without one)."""
    prev = _with_previous(monthly)
    last = prev.groupBy("ward_code").agg(
        F.max_by(F.struct("month", "complaint_count", "prev_month_count"), "month").alias("m"))
    growth = F.coalesce(percent(F.col("m.complaint_count") - F.col("m.prev_month_count"),
                                F.col("m.prev_month_count")), F.lit(0.0))
    return last.select("ward_code", F.col("m.month").alias("month"),
                       F.col("m.complaint_count").alias("complaint_count"), growth.alias("growth_pct"))


def ward_monthly_ranking(monthly: DataFrame, limit: int = 20) -> DataFrame:
    """Ward-months newest first with previous observed count, growth and rank in the month."""
    ranked = _with_previous(monthly).withColumn(
        "rank_in_month", F.rank().over(Window.partitionBy("month").orderBy(F.desc("complaint_count"))))
    growth = round_half_up(percent(F.col("complaint_count") - F.col("prev_month_count"),
                                   F.col("prev_month_count")), 1)
    return (ranked.select("ward_code", "ward_name", "month", "complaint_count", "prev_month_count",
                          growth.alias("growth_pct"), F.col("rank_in_month").cast("int"))
            .orderBy(F.desc("month"), "rank_in_month", "ward_code").limit(limit))


def dashboard_overview(facts: DataFrame) -> DataFrame:
    """One row of city-wide KPIs over all facts."""
    total = F.count(F.lit(1))
    resolved = F.count_if(F.col("status").isin(DONE_STATUSES))
    return facts.agg(
        total.alias("total_complaints"),
        F.count_if(F.col("status") == "OPEN").alias("open_complaints"),
        F.count_if(F.col("status") == "IN_PROGRESS").alias("in_progress_complaints"),
        resolved.alias("resolved_complaints"),
        round_half_up(percent(resolved, total), 2).alias("resolution_rate_percent"),
        round_half_up(exact_mean(F.col("resolution_time_days")), 2).alias("avg_actual_resolution_days"),
        round_half_up(exact_mean(F.col("predicted_resolution_days")), 2).alias("avg_predicted_resolution_days"),
        F.count_if(F.col("severity_score") == F.lit(1).cast("decimal(3,2)")).alias("critical_actual_complaints"),
        F.count_if(F.col("predicted_severity") == "CRITICAL").alias("critical_predicted_complaints"),
        F.count_if(F.col("predicted_severity").isin("HIGH", "CRITICAL")).alias("high_risk_predicted_complaints"),
        round_half_up(percent(F.count_if(F.col("is_repeat_complaint")), total), 2)
        .alias("repeat_complaint_rate_percent"))


def city_summary(facts: DataFrame) -> DataFrame:
    """Summary card; the rate is rounded half to even to one place."""
    total = F.count(F.lit(1))
    resolved = F.count_if(F.col("status") == "RESOLVED")
    return facts.agg(
        total.alias("total_complaints"), resolved.alias("resolved"),
        F.count_if(F.col("status").isin(OPEN_STATUSES)).alias("backlog"),
        round_half_up(exact_mean(F.col("resolution_time_days")), 2).alias("avg_resolution_days"),
        round_half_even(percent(resolved, total), 1).alias("resolution_rate_pct"))


def ward_summary(fw: DataFrame, ward_code: str | None = None) -> DataFrame:
    """Per ward: complaints, critical (score at least 0.75), OPEN backlog, mean days (1 place)."""
    if ward_code is not None:
        fw = fw.where(F.col("ward_code") == ward_code)
    return fw.groupBy("ward_code", "ward_name").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count_if(F.col("severity_score") >= F.lit(0.75).cast("decimal(3,2)")).alias("critical"),
        F.count_if(F.col("status") == "OPEN").alias("backlog"),
        round_half_up(exact_mean(F.col("resolution_time_days")), 1).alias("avg_resolution_days"))


def department_backlog(facts: DataFrame, departments: DataFrame) -> DataFrame:
    """OPEN facts per known department name, largest first."""
    d = departments.select("department_id", F.col("name").alias("department_name"))
    return (facts.where(F.col("status") == "OPEN").join(d, "department_id")
            .groupBy("department_name").agg(F.count(F.lit(1)).alias("backlog"))
            .orderBy(F.desc("backlog"), "department_name"))


def top_wards(fw: DataFrame, limit: int = 10) -> DataFrame:
    return (fw.groupBy("ward_code", "ward_name").agg(F.count(F.lit(1)).alias("complaint_count"))
            .orderBy(F.desc("complaint_count"), "ward_code").limit(limit))


def top_ward_names(fw: DataFrame, n: int = 5) -> DataFrame:
    """As ``top_wards`` by name alone, so wards sharing a name count together."""
    return (fw.groupBy("ward_name").agg(F.count(F.lit(1)).alias("complaint_count"))
            .orderBy(F.desc("complaint_count"), "ward_name").limit(n))


# Reference SQL (DuckDB). Means are exact sums divided once as doubles and
# rounded through decimal(28,10), matching the Spark expressions above.
def _mean_sql(col: str) -> str:
    return f"(sum({col})::DOUBLE / nullif(count({col}), 0))"


def _round_sql(expr: str, places: int) -> str:
    return f"round(CAST({expr} AS DECIMAL(28,10)), {places})::DOUBLE"


def _group_metrics_sql(keys: str, source: str) -> str:
    return f"""
SELECT {keys}, count(*) AS complaint_count,
       {_mean_sql('severity_score')} AS avg_severity_score,
       {_mean_sql('resolution_time_days')} AS avg_resolution_days,
       count(*) FILTER (WHERE is_repeat_complaint)::DOUBLE / count(*) AS repeat_rate
FROM {source} GROUP BY {keys}"""


FACT_CATEGORY_SQL = f"""SELECT f.*, c.name AS category_name
FROM ({FACTS_SQL}) f JOIN categories c ON f.category_id = c.category_id"""

FACT_WARD_CATEGORY_SQL = f"""SELECT f.*, c.name AS category_name
FROM ({FACT_WARDS_SQL}) f JOIN categories c ON f.category_id = c.category_id"""

CATEGORY_METRICS_SQL = _group_metrics_sql("category_name", f"({FACT_CATEGORY_SQL})")
WARD_METRICS_SQL = _group_metrics_sql("ward_code, ward_name, population", f"({FACT_WARDS_SQL})")
WARD_CATEGORY_METRICS_SQL = _group_metrics_sql(
    "ward_code, ward_name, population, category_name", f"({FACT_WARD_CATEGORY_SQL})")

MONTHLY_WARD_COUNTS_SQL = f"""
SELECT ward_code, ward_name,
       CAST(date_trunc('month', strptime(CAST(date_key AS VARCHAR), '%Y%m%d')) AS DATE) AS month,
       count(*) AS complaint_count
FROM ({FACT_WARDS_SQL}) GROUP BY 1, 2, 3"""

LATEST_WARD_GROWTH_SQL = f"""
WITH m AS ({MONTHLY_WARD_COUNTS_SQL}),
p AS (SELECT m.*, lag(complaint_count) OVER (PARTITION BY ward_code ORDER BY month) AS prev FROM m)
SELECT ward_code, month, complaint_count,
       coalesce(100.0::DOUBLE * (complaint_count - prev) / prev, 0.0) AS growth_pct
FROM p WHERE (ward_code, month) IN (SELECT ward_code, max(month) FROM m GROUP BY ward_code)"""

WARD_MONTHLY_RANKING_SQL = f"""
WITH m AS ({MONTHLY_WARD_COUNTS_SQL}),
p AS (SELECT m.*, lag(complaint_count) OVER (PARTITION BY ward_code ORDER BY month) AS prev_month_count,
             CAST(rank() OVER (PARTITION BY month ORDER BY complaint_count DESC) AS INTEGER) AS rank_in_month
      FROM m)
SELECT ward_code, ward_name, month, complaint_count, prev_month_count,
       {_round_sql('100.0::DOUBLE * (complaint_count - prev_month_count) / prev_month_count', 1)} AS growth_pct,
       rank_in_month
FROM p ORDER BY month DESC, rank_in_month, ward_code LIMIT 20"""

DASHBOARD_OVERVIEW_SQL = f"""
SELECT count(*) AS total_complaints,
       count(*) FILTER (WHERE status = 'OPEN') AS open_complaints,
       count(*) FILTER (WHERE status = 'IN_PROGRESS') AS in_progress_complaints,
       count(*) FILTER (WHERE status IN ('RESOLVED', 'CLOSED')) AS resolved_complaints,
       {_round_sql("100.0::DOUBLE * count(*) FILTER (WHERE status IN ('RESOLVED', 'CLOSED')) / nullif(count(*), 0)", 2)}
         AS resolution_rate_percent,
       {_round_sql(_mean_sql('resolution_time_days'), 2)} AS avg_actual_resolution_days,
       {_round_sql(_mean_sql('predicted_resolution_days'), 2)} AS avg_predicted_resolution_days,
       count(*) FILTER (WHERE severity_score = 1.00) AS critical_actual_complaints,
       count(*) FILTER (WHERE predicted_severity = 'CRITICAL') AS critical_predicted_complaints,
       count(*) FILTER (WHERE predicted_severity IN ('HIGH', 'CRITICAL')) AS high_risk_predicted_complaints,
       {_round_sql("100.0::DOUBLE * count(*) FILTER (WHERE is_repeat_complaint) / nullif(count(*), 0)", 2)}
         AS repeat_complaint_rate_percent
FROM ({FACTS_SQL})"""

CITY_SUMMARY_SQL = f"""
SELECT count(*) AS total_complaints,
       count(*) FILTER (WHERE status = 'RESOLVED') AS resolved,
       count(*) FILTER (WHERE status IN ('OPEN', 'IN_PROGRESS')) AS backlog,
       {_round_sql(_mean_sql('resolution_time_days'), 2)} AS avg_resolution_days,
       round_even(CAST(100.0::DOUBLE * count(*) FILTER (WHERE status = 'RESOLVED') / nullif(count(*), 0)
                  AS DECIMAL(28,10)), 1)::DOUBLE AS resolution_rate_pct
FROM ({FACTS_SQL})"""

WARD_SUMMARY_SQL = f"""
SELECT ward_code, ward_name, count(*) AS complaints,
       count(*) FILTER (WHERE severity_score >= 0.75) AS critical,
       count(*) FILTER (WHERE status = 'OPEN') AS backlog,
       {_round_sql(_mean_sql('resolution_time_days'), 1)} AS avg_resolution_days
FROM ({FACT_WARDS_SQL}) GROUP BY ward_code, ward_name"""

DEPARTMENT_BACKLOG_SQL = f"""
SELECT d.name AS department_name, count(*) AS backlog
FROM ({FACTS_SQL}) f JOIN departments d ON f.department_id = d.department_id
WHERE f.status = 'OPEN' GROUP BY d.name ORDER BY backlog DESC, department_name"""

TOP_WARDS_SQL = f"""
SELECT ward_code, ward_name, count(*) AS complaint_count FROM ({FACT_WARDS_SQL})
GROUP BY ward_code, ward_name ORDER BY complaint_count DESC, ward_code LIMIT 10"""

TOP_WARD_NAMES_SQL = f"""
SELECT ward_name, count(*) AS complaint_count FROM ({FACT_WARDS_SQL})
GROUP BY ward_name ORDER BY complaint_count DESC, ward_name LIMIT 5"""
