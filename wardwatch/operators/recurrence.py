"""Complaints that keep coming back at one place, grouped into problems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.time import MICROS_PER_DAY
from wardwatch.operators.metrics import OPEN_STATUSES
from wardwatch.operators.sequence import running_max
from wardwatch.operators.warehouse import REPEAT_WINDOW_DAYS, repeat_flags

PLACE = ["category_id", "location_id"]


def recurring_problems(complaints: DataFrame, dim_loc: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per problem: complaints of one category at one place, each at most 30 days after the one before.

    A problem starts with the complaints that are no repeats, and every other complaint belongs to the latest start
    before it. That start is a running maximum over days, so a place with a very long history is
    spread over many tasks.
    """
    located = complaints.join(dim_loc.select("location_id", "ward_code"), "location_id").withColumn("_us", F.unix_micros("created_at"))
    flagged = located.join(repeat_flags(complaints, REPEAT_WINDOW_DAYS), "complaint_id", "left")
    start = F.when(~F.coalesce("is_repeat_complaint", F.lit(False)), F.col("_us"))
    day = F.floor(F.col("_us") / F.lit(MICROS_PER_DAY)).cast("long")
    problems = running_max(flagged, PLACE, ["_us", "complaint_id"], day, start, "_start").groupBy(*PLACE, "_start").agg(
        F.min(F.when(F.col("_us") == F.col("_start"), F.col("complaint_id"))).alias("first_complaint_id"),
        F.first("ward_code").alias("ward_code"), F.min("created_at").alias("started_at"), F.max("created_at").alias("last_at"),
        F.count(F.lit(1)).alias("complaints"), F.count_distinct("citizen_id").alias("citizens"),
        F.count_if(F.col("status").isin(OPEN_STATUSES)).alias("unresolved"))
    names = categories.select("category_id", F.col("name").alias("category_name"))
    return problems.join(F.broadcast(names), "category_id", "left").select(
        "first_complaint_id", "category_name", "location_id", "ward_code", "started_at", "last_at", "complaints", "citizens", "unresolved")


# Reference SQL (DuckDB): problems numbered by a running count of gaps.
RECURRING_PROBLEMS_SQL = """
WITH f AS (SELECT c.*, w.ward_code, epoch_us(c.created_at) AS us FROM complaints c
           JOIN locations l ON c.location_id = l.location_id JOIN wards w ON l.ward_id = w.ward_id),
g AS (SELECT *, CASE WHEN us - lag(us) OVER h <= 2592000000000 THEN 0 ELSE 1 END AS starts
      FROM f WINDOW h AS (PARTITION BY category_id, location_id ORDER BY us)),
p AS (SELECT *, sum(starts) OVER (PARTITION BY category_id, location_id ORDER BY us, complaint_id ROWS UNBOUNDED PRECEDING) AS problem FROM g)
SELECT arg_min(complaint_id, (us, complaint_id)) AS first_complaint_id, (SELECT name FROM categories k WHERE k.category_id = p.category_id) AS category_name,
       location_id, any_value(ward_code) AS ward_code, min(created_at) AS started_at, max(created_at) AS last_at, count(*) AS complaints,
       count(DISTINCT citizen_id) AS citizens, count(*) FILTER (WHERE status IN ('OPEN', 'IN_PROGRESS')) AS unresolved
FROM p GROUP BY category_id, location_id, problem"""
