"""Operational reports over facts: backlog aging, repeat places, SLA breaches,
trends, department performance, ward briefs and scorecards, data profiles.

Every report aggregates the facts first (partial aggregation, one shuffle by
its group key) and only then joins small per-group tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.numeric import exact_mean, percent, ratio, round_half_up
from wardwatch.functions.time import MICROS_PER_DAY
from wardwatch.operators.metrics import (
    FACT_WARD_CATEGORY_SQL, FACT_WARDS_SQL, LATEST_WARD_GROWTH_SQL, OPEN_STATUSES, DONE_STATUSES,
    WARD_SUMMARY_SQL, FACTS_SQL, _mean_sql, _round_sql)
from wardwatch.operators.priority import ward_priority_sql

# Age bands of open complaints, in whole days: (label, lowest age, highest age or None).
AGE_BANDS = [("0-7", 0, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91+", 91, None)]
DEFAULT_TARGET_DAYS = 7
TREND_PERIOD_DAYS = 30
REPORTER_PERIOD_DAYS = 90


def age_band(age_days: Column) -> Column:
    expr = F.lit(None).cast("string")
    for label, lo, hi in reversed(AGE_BANDS):
        cond = age_days >= lo if hi is None else age_days.between(lo, hi)
        expr = F.when(cond, F.lit(label)).otherwise(expr)
    return expr


def backlog_aging(facts_with_time: DataFrame, departments: DataFrame, as_of=None) -> DataFrame:
    """Open and in-progress facts per department name and age band at ``as_of``.

    ``facts_with_time`` carries ``created_at``; ``as_of`` defaults to the
    latest creation time of all facts (a one-row aggregate joined back).
    """
    d = departments.select("department_id", F.col("name").alias("department_name"))
    if as_of is None:
        ref = facts_with_time.agg(F.max("created_at").alias("_as_of"))
    else:
        ref = facts_with_time.sparkSession.range(1).select(F.lit(as_of).cast("timestamp").alias("_as_of"))
    open_facts = facts_with_time.where(F.col("status").isin(OPEN_STATUSES)).crossJoin(F.broadcast(ref))
    age = F.floor((F.unix_micros("_as_of") - F.unix_micros("created_at")) / F.lit(MICROS_PER_DAY))
    return (open_facts.join(F.broadcast(d), "department_id", "left")
            .groupBy("department_name", age_band(age).alias("age_band"))
            .agg(F.count(F.lit(1)).alias("open_count")))


def repeat_locations(fw: DataFrame, limit: int = 20) -> DataFrame:
    """Locations with the most repeat complaints, with their ward and repeat rate."""
    per_loc = fw.groupBy("location_id", "ward_code").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count_if(F.col("is_repeat_complaint")).alias("repeat_complaints"))
    top = per_loc.orderBy(F.desc("repeat_complaints"), "location_id").limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("repeat_complaints"), "location_id")).cast("int"))
    return ranked.select("rank", "location_id", "ward_code", "complaints", "repeat_complaints",
                         ratio(F.col("repeat_complaints"), F.col("complaints")).alias("repeat_rate"))


def sla_breaches_by_ward_category(fwc: DataFrame, target_days: float = DEFAULT_TARGET_DAYS) -> DataFrame:
    """Resolved facts per ward and category against a resolution-time target."""
    days = F.col("resolution_time_days")
    breach = days > F.lit(target_days).cast("decimal(10,2)")
    return (fwc.where(days.isNotNull()).groupBy("ward_code", "category_name").agg(
        F.count(F.lit(1)).alias("resolved"), F.count_if(breach).alias("breaches"),
        F.max(days).cast("double").alias("max_days"))
        .select("ward_code", "category_name", "resolved", "breaches",
                round_half_up(percent(F.col("breaches"), F.col("resolved")), 2).alias("breach_rate_pct"),
                "max_days"))


def approx_resolution_quantiles(facts: DataFrame, departments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of resolution days per department from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    1/accuracy), so a huge department never needs its values in one place.
    """
    d = departments.select("department_id", F.col("name").alias("department_name"))
    days = F.col("resolution_time_days").cast("double")
    return (facts.where(F.col("resolution_time_days").isNotNull())
            .join(F.broadcast(d), "department_id", "left").groupBy("department_name")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(days, [0.5, 0.9], accuracy).alias("_q"))
            .select("department_name", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_distinct_citizens(fw: DataFrame, log2_size: int = 14) -> DataFrame:
    """Estimated distinct citizens per ward with a HyperLogLog sketch, which is exact for small numbers."""
    return (fw.groupBy("ward_code")
            .agg(F.count(F.lit(1)).alias("complaints"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("citizen_id", F.lit(log2_size))), F.lit(0)).alias("approx_citizens")))


def citizen_repeat_reporters(fw: DataFrame, categories: DataFrame, as_of=None, period_days: int = REPORTER_PERIOD_DAYS) -> DataFrame:
    """Citizens' complaints per ward and category in the period up to ``as_of``, ranked within both.

    A rank is one more than the number of citizens with more complaints. It comes from how many citizens
    have each count, so the citizens of a busy ward are never sorted in one task.
    """
    if as_of is None:
        ref = fw.agg(F.unix_micros(F.max("created_at")).alias("_ref"))
    else:
        ref = fw.sparkSession.range(1).select(F.unix_micros(F.lit(as_of).cast("timestamp")).alias("_ref"))
    at, group = F.unix_micros("created_at"), ["ward_code", "category_name"]
    cats = categories.select("category_id", F.col("name").alias("category_name"))
    recent = (fw.where(F.col("citizen_id").isNotNull()).crossJoin(F.broadcast(ref))
              .where((at > F.col("_ref") - period_days * MICROS_PER_DAY) & (at <= F.col("_ref"))))
    counts = recent.join(F.broadcast(cats), "category_id", "left").groupBy(*group, "citizen_id").agg(
        F.count(F.lit(1)).alias("complaints"), F.max("created_at").alias("last_complaint_at"))
    more = Window.partitionBy("_ward", "_category").orderBy(F.desc("_complaints")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (counts.groupBy(F.col("ward_code").alias("_ward"), F.col("category_name").alias("_category"), F.col("complaints").alias("_complaints"))
             .agg(F.count(F.lit(1)).alias("_citizens"))
             .select("_ward", "_category", "_complaints", (F.coalesce(F.sum("_citizens").over(more), F.lit(0)) + 1).cast("int").alias("rank_in_group")))
    same = (F.col("ward_code").eqNullSafe(F.col("_ward")) & F.col("category_name").eqNullSafe(F.col("_category"))
            & (F.col("complaints") == F.col("_complaints")))
    return counts.join(ranks, same).select(*group, "citizen_id", "complaints", "last_complaint_at", "rank_in_group")


CITIZEN_REPEAT_REPORTERS_SQL = f"""
WITH f AS (SELECT c.citizen_id, c.created_at, w.ward_code, k.name AS category_name
           FROM ({FACTS_SQL}) JOIN complaints c USING (complaint_id) JOIN locations l ON l.location_id = c.location_id
           JOIN wards w USING (ward_id) LEFT JOIN categories k ON k.category_id = c.category_id),
g AS (SELECT ward_code, category_name, citizen_id, count(*) AS complaints, max(created_at) AS last_complaint_at FROM f
      WHERE citizen_id IS NOT NULL AND created_at > (SELECT max(created_at) FROM f) - INTERVAL 90 DAY GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY ward_code, category_name ORDER BY complaints DESC)::INTEGER AS rank_in_group FROM g"""


def category_trend(facts_with_time: DataFrame, categories: DataFrame, as_of=None,
                   period_days: int = TREND_PERIOD_DAYS) -> DataFrame:
    """Per category: facts in the latest period before ``as_of`` and the one before, with growth."""
    if as_of is None:
        ref = facts_with_time.agg(F.unix_micros(F.max("created_at")).alias("_ref"))
    else:
        ref = facts_with_time.sparkSession.range(1).select(
            F.unix_micros(F.lit(as_of).cast("timestamp")).alias("_ref"))
    p = period_days * MICROS_PER_DAY
    us, r = F.unix_micros("created_at"), F.col("_ref")
    t = facts_with_time.crossJoin(F.broadcast(ref))
    counts = t.groupBy("category_id").agg(
        F.count_if((us > r - p) & (us <= r)).alias("current_count"),
        F.count_if((us > r - 2 * p) & (us <= r - p)).alias("previous_count"))
    cats = categories.select("category_id", F.col("name").alias("category_name"))
    joined = cats.join(counts, "category_id", "left")
    cur, prev = F.coalesce("current_count", F.lit(0)), F.coalesce("previous_count", F.lit(0))
    return joined.select("category_name", cur.alias("current_count"), prev.alias("previous_count"),
                         round_half_up(percent(cur - prev, prev), 1).alias("growth_pct"))


def department_performance(facts: DataFrame, departments: DataFrame,
                           target_days: float = DEFAULT_TARGET_DAYS) -> DataFrame:
    d = departments.select("department_id", F.col("name").alias("department_name"))
    days = F.col("resolution_time_days")
    total = F.count(F.lit(1))
    resolved = F.count_if(F.col("status").isin(DONE_STATUSES))
    breaches = F.count_if(days > F.lit(target_days).cast("decimal(10,2)"))
    return facts.join(F.broadcast(d), "department_id").groupBy("department_name").agg(
        total.alias("complaints"),
        F.count_if(F.col("status").isin(OPEN_STATUSES)).alias("backlog"),
        resolved.alias("resolved"),
        round_half_up(percent(resolved, total), 2).alias("resolution_rate_pct"),
        round_half_up(exact_mean(days), 2).alias("avg_resolution_days"),
        breaches.alias("sla_breaches"),
        round_half_up(percent(breaches, F.count(days)), 2).alias("sla_breach_rate_pct"))


def department_sla_trend(facts_with_time: DataFrame, departments: DataFrame,
                         target_days: float = DEFAULT_TARGET_DAYS) -> DataFrame:
    """Weekly target breaches per department, with the change from its previous observed week.

    Resolved facts (non-NULL days) of known departments, by the Monday (UTC)
    of their creation week. The weekly table is small, so the lag runs over it.
    """
    d = departments.select("department_id", F.col("name").alias("department_name"))
    days = F.col("resolution_time_days")
    weekly = (facts_with_time.where(days.isNotNull()).join(F.broadcast(d), "department_id")
              .groupBy("department_name", F.date_trunc("week", "created_at").cast("date").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("resolved"),
                   F.count_if(days > F.lit(target_days).cast("decimal(10,2)")).alias("breaches")))
    rate = round_half_up(percent(F.col("breaches"), F.col("resolved")), 2)
    weekly = weekly.withColumn("breach_rate_pct", rate)
    prev = F.lag("breach_rate_pct").over(Window.partitionBy("department_name").orderBy("week_start"))
    return weekly.select("department_name", "week_start", "resolved", "breaches", "breach_rate_pct",
                         round_half_up(F.col("breach_rate_pct") - prev, 2).alias("rate_change"))


def ward_briefs(summary: DataFrame) -> DataFrame:
    """One plain-text sentence per ward from its summary card."""
    mean = F.col("avg_resolution_days")
    days = F.when(mean.isNotNull(), F.format_string("%.1f", mean)).otherwise(F.lit("n/a"))
    brief = F.format_string("%s (%s): %d complaints, %d critical, %d open; mean resolution %s days.",
                            "ward_name", "ward_code", "complaints", "critical", "backlog", days)
    return summary.select("ward_code", brief.alias("brief"))


def ward_scorecard(summary: DataFrame, growth: DataFrame, priority_all: DataFrame) -> DataFrame:
    """Summary counts, latest growth and full priority position per ward."""
    ranked = priority_all.select(
        "ward_code", "priority_score",
        F.row_number().over(Window.orderBy(F.desc("priority_score"), "ward_code")).cast("int")
        .alias("priority_rank"))
    g = growth.select("ward_code", round_half_up(F.col("growth_pct"), 1).alias("growth_pct"))
    return (summary.join(g, "ward_code", "left").join(ranked, "ward_code", "left")
            .select("ward_code", "ward_name", "complaints", "critical", "backlog", "avg_resolution_days",
                    "growth_pct", "priority_score", "priority_rank"))


def post_load_checks(complaints: DataFrame, locations: DataFrame, wards: DataFrame,
                     categories: DataFrame, departments: DataFrame) -> DataFrame:
    """Row counts, NULL counts and orphan foreign keys per operational table.

    Orphans are found with one left join per key against the small key
    tables, then every count of a table comes from a single aggregate.
    """
    cat_ids = categories.select(F.col("category_id"), F.lit(True).alias("_cat_ok"))
    dep_ids = departments.select(F.col("department_id"), F.lit(True).alias("_dep_ok"))
    loc_ids = locations.select(F.col("location_id"), F.lit(True).alias("_loc_ok")).distinct()
    ward_ids = wards.select(F.col("ward_id"), F.lit(True).alias("_ward_ok")).distinct()
    # Key tables are reference data of fixed size: broadcast, so NULL keys never meet in one task.
    c = (complaints.join(F.broadcast(cat_ids.distinct()), "category_id", "left")
         .join(F.broadcast(dep_ids.distinct()), "department_id", "left")
         .join(F.broadcast(loc_ids), "location_id", "left"))
    status = F.col("status")
    crows = c.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("department_id").isNull()).alias("null_department_id"),
        F.count_if(F.col("severity").isNull()).alias("null_severity"),
        F.count_if(F.col("resolved_at").isNull()).alias("null_resolved_at"),
        F.count_if(F.col("_cat_ok").isNull()).alias("orphan_category"),
        F.count_if(F.col("department_id").isNotNull() & F.col("_dep_ok").isNull()).alias("orphan_department"),
        F.count_if(F.col("_loc_ok").isNull()).alias("orphan_location"),
        F.count_if(status.isin(DONE_STATUSES) & F.col("resolved_at").isNull()).alias("resolved_without_time"),
        F.count_if(status.isin(OPEN_STATUSES) & F.col("resolved_at").isNotNull()).alias("open_with_time"))
    lrows = locations.join(F.broadcast(ward_ids), "ward_id", "left").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ward_id").isNull()).alias("null_ward_id"),
        F.count_if(F.col("ward_id").isNotNull() & F.col("_ward_ok").isNull()).alias("orphan_ward"))
    wrows = wards.agg(F.count(F.lit(1)).alias("rows"),
                      F.count_if(F.col("population").isNull()).alias("null_population"))
    parts = [("complaints", crows), ("locations", lrows), ("wards", wrows),
             ("categories", categories.agg(F.count(F.lit(1)).alias("rows"))),
             ("departments", departments.agg(F.count(F.lit(1)).alias("rows")))]
    out = None
    for name, df in parts:
        stack = F.explode(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("value"))
                                    for c in df.columns]))
        rows = df.select(F.lit(name).alias("table_name"), stack.alias("_c")).select(
            "table_name", "_c.check_name", "_c.value")
        out = rows if out is None else out.unionByName(rows)
    return out


def complaint_profile(facts: DataFrame, dim_loc: DataFrame, categories: DataFrame, complaints: DataFrame) -> DataFrame:
    """Long-format profile for dashboards: ``dimension, bucket, complaints, share``.

    Volume by month, weekday, hour, category, ward, location and status, plus the missing-value rate of every complaint
    column. Every fact counts once in every dimension, under a NULL bucket where it has no value, and all dimensions are counted in one pass.
    """
    names = categories.select("category_id", F.col("name").alias("category_name"))
    t = facts.join(F.broadcast(dim_loc.select("location_id", "ward_code")), "location_id").join(F.broadcast(names), "category_id", "left")
    dims = {
        "month": F.date_format("created_at", "yyyy-MM"),
        "weekday": F.weekday("created_at").cast("string"),
        "hour": F.hour("created_at").cast("string"),
        "status": F.col("status"),
        "ward": F.col("ward_code"),
        "location": F.col("location_id").cast("string"),
        "category": F.col("category_name"),
    }
    entries = F.explode(F.array(*(F.struct(F.lit(name).alias("dimension"), value.alias("bucket")) for name, value in dims.items())))
    counts = t.select(entries.alias("_e")).groupBy("_e.dimension", "_e.bucket").agg(F.count(F.lit(1)).alias("complaints"))
    total = F.sum("complaints").over(Window.partitionBy("dimension"))
    out = counts.select("dimension", "bucket", "complaints", ratio(F.col("complaints"), total).alias("share"))
    n = F.count(F.lit(1))
    miss = complaints.agg(n.alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in complaints.columns])
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("bucket"), F.col(c).alias("complaints"))
                                for c in complaints.columns]))
    missing = miss.select("_n", stack.alias("_m")).select(
        F.lit("missing").alias("dimension"), F.col("_m.bucket").alias("bucket"),
        F.col("_m.complaints").alias("complaints"), ratio(F.col("_m.complaints"), F.col("_n")).alias("share"))
    return out.unionByName(missing)


# Reference SQL (DuckDB).
FACTS_TIME_SQL = f"""SELECT f.*, c.created_at FROM ({FACTS_SQL}) f JOIN complaints c USING (complaint_id)"""

BACKLOG_AGING_SQL = f"""
WITH f AS ({FACTS_TIME_SQL}), r AS (SELECT max(created_at) AS as_of FROM f),
a AS (SELECT f.department_id, (epoch_us(r.as_of) - epoch_us(f.created_at)) // 86400000000 AS age
      FROM f, r WHERE f.status IN ('OPEN', 'IN_PROGRESS'))
SELECT d.name AS department_name,
       CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90' ELSE '91+' END
         AS age_band, count(*) AS open_count
FROM a LEFT JOIN departments d ON a.department_id = d.department_id GROUP BY 1, 2"""

REPEAT_LOCATIONS_SQL = f"""
WITH p AS (SELECT location_id, ward_code, count(*) AS complaints,
                  count(*) FILTER (WHERE is_repeat_complaint) AS repeat_complaints
           FROM ({FACT_WARDS_SQL}) GROUP BY location_id, ward_code)
SELECT CAST(row_number() OVER (ORDER BY repeat_complaints DESC, location_id) AS INTEGER) AS rank,
       location_id, ward_code, complaints, repeat_complaints,
       repeat_complaints::DOUBLE / complaints::DOUBLE AS repeat_rate
FROM p ORDER BY repeat_complaints DESC, location_id LIMIT 20"""

SLA_BREACHES_SQL = f"""
SELECT ward_code, category_name, count(*) AS resolved,
       count(*) FILTER (WHERE resolution_time_days > 7) AS breaches,
       {_round_sql("100.0::DOUBLE * count(*) FILTER (WHERE resolution_time_days > 7) / count(*)", 2)}
         AS breach_rate_pct,
       max(resolution_time_days)::DOUBLE AS max_days
FROM ({FACT_WARD_CATEGORY_SQL}) WHERE resolution_time_days IS NOT NULL GROUP BY ward_code, category_name"""

CATEGORY_TREND_SQL = f"""
WITH f AS ({FACTS_TIME_SQL}), r AS (SELECT epoch_us(max(created_at)) AS ref FROM f),
c AS (SELECT category_id,
             count(*) FILTER (WHERE epoch_us(created_at) > ref - 2592000000000 AND epoch_us(created_at) <= ref) AS cur,
             count(*) FILTER (WHERE epoch_us(created_at) > ref - 5184000000000
                              AND epoch_us(created_at) <= ref - 2592000000000) AS prev
      FROM f, r GROUP BY category_id)
SELECT k.name AS category_name, coalesce(cur, 0) AS current_count, coalesce(prev, 0) AS previous_count,
       {_round_sql("100.0::DOUBLE * (coalesce(cur, 0) - coalesce(prev, 0)) / nullif(coalesce(prev, 0), 0)", 1)}
         AS growth_pct
FROM categories k LEFT JOIN c USING (category_id)"""

DEPARTMENT_PERFORMANCE_SQL = f"""
SELECT d.name AS department_name, count(*) AS complaints,
       count(*) FILTER (WHERE status IN ('OPEN', 'IN_PROGRESS')) AS backlog,
       count(*) FILTER (WHERE status IN ('RESOLVED', 'CLOSED')) AS resolved,
       {_round_sql("100.0::DOUBLE * count(*) FILTER (WHERE status IN ('RESOLVED', 'CLOSED')) / count(*)", 2)}
         AS resolution_rate_pct,
       {_round_sql(_mean_sql('resolution_time_days'), 2)} AS avg_resolution_days,
       count(*) FILTER (WHERE resolution_time_days > 7) AS sla_breaches,
       {_round_sql("100.0::DOUBLE * count(*) FILTER (WHERE resolution_time_days > 7)"
                   " / nullif(count(resolution_time_days), 0)", 2)} AS sla_breach_rate_pct
FROM ({FACTS_SQL}) f JOIN departments d ON f.department_id = d.department_id GROUP BY d.name"""

WARD_BRIEFS_SQL = f"""
SELECT ward_code, format('{{}} ({{}}): {{}} complaints, {{}} critical, {{}} open; mean resolution {{}} days.',
       ward_name, ward_code, complaints, critical, backlog,
       coalesce(printf('%.1f', avg_resolution_days), 'n/a')) AS brief
FROM ({WARD_SUMMARY_SQL})"""

WARD_SCORECARD_SQL = f"""
WITH s AS ({WARD_SUMMARY_SQL}), g AS ({LATEST_WARD_GROWTH_SQL}), p AS ({ward_priority_sql(True, None)})
SELECT s.ward_code, s.ward_name, s.complaints, s.critical, s.backlog, s.avg_resolution_days,
       {_round_sql('g.growth_pct', 1)} AS growth_pct, p.priority_score,
       CAST(row_number() OVER (ORDER BY p.priority_score DESC, p.ward_code) AS INTEGER) AS priority_rank
FROM s LEFT JOIN g USING (ward_code) LEFT JOIN p USING (ward_code)"""

POST_LOAD_CHECKS_SQL = """
SELECT 'complaints' AS table_name, 'rows' AS check_name, count(*) AS value FROM complaints
UNION ALL SELECT 'complaints', 'null_department_id', count(*) FILTER (WHERE department_id IS NULL) FROM complaints
UNION ALL SELECT 'complaints', 'null_severity', count(*) FILTER (WHERE severity IS NULL) FROM complaints
UNION ALL SELECT 'complaints', 'null_resolved_at', count(*) FILTER (WHERE resolved_at IS NULL) FROM complaints
UNION ALL SELECT 'complaints', 'orphan_category', count(*) FROM complaints
  WHERE category_id NOT IN (SELECT category_id FROM categories)
UNION ALL SELECT 'complaints', 'orphan_department', count(*) FROM complaints
  WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments)
UNION ALL SELECT 'complaints', 'orphan_location', count(*) FROM complaints
  WHERE location_id NOT IN (SELECT location_id FROM locations)
UNION ALL SELECT 'complaints', 'resolved_without_time', count(*) FROM complaints
  WHERE status IN ('RESOLVED', 'CLOSED') AND resolved_at IS NULL
UNION ALL SELECT 'complaints', 'open_with_time', count(*) FROM complaints
  WHERE status IN ('OPEN', 'IN_PROGRESS') AND resolved_at IS NOT NULL
UNION ALL SELECT 'locations', 'rows', count(*) FROM locations
UNION ALL SELECT 'locations', 'null_ward_id', count(*) FILTER (WHERE ward_id IS NULL) FROM locations
UNION ALL SELECT 'locations', 'orphan_ward', count(*) FROM locations
  WHERE ward_id IS NOT NULL AND ward_id NOT IN (SELECT ward_id FROM wards)
UNION ALL SELECT 'wards', 'rows', count(*) FROM wards
UNION ALL SELECT 'wards', 'null_population', count(*) FILTER (WHERE population IS NULL) FROM wards
UNION ALL SELECT 'categories', 'rows', count(*) FROM categories
UNION ALL SELECT 'departments', 'rows', count(*) FROM departments"""

DEPARTMENT_SLA_TREND_SQL = f"""
WITH w AS (
  SELECT d.name AS department_name,
         CAST(date_trunc('week', make_timestamp(epoch_us(f.created_at))) AS DATE) AS week_start,
         count(*) AS resolved, count(*) FILTER (WHERE resolution_time_days > 7) AS breaches
  FROM ({FACTS_TIME_SQL}) f JOIN departments d ON f.department_id = d.department_id
  WHERE resolution_time_days IS NOT NULL GROUP BY 1, 2),
r AS (SELECT w.*, {_round_sql("100.0::DOUBLE * breaches / resolved", 2)} AS breach_rate_pct FROM w)
SELECT department_name, week_start, resolved, breaches, breach_rate_pct,
       {_round_sql("breach_rate_pct - lag(breach_rate_pct) OVER (PARTITION BY department_name ORDER BY week_start)", 2)}
         AS rate_change
FROM r"""
