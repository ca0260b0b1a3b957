"""Complaints opened, closed and unresolved per department, for every day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.operators.metrics import DONE_STATUSES, OPEN_STATUSES


def backlog_history(complaints: DataFrame, dim_loc: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per department and day, from its first complaint to the last event of any department.

    Complaints without a known department form a group of their own. Finished complaints without a time of resolution have no
    known end and are left out; one that was resolved before it was filed ends on the day it was filed.
    """
    day = lambda c: F.col(c).cast("date")
    status = F.col("status")
    closed_on = F.when(status.isin(DONE_STATUSES), F.greatest(day("resolved_at"), day("created_at")))
    one = lambda when, opened, closed: F.struct(when.alias("day"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"))
    events = (complaints.join(dim_loc.select("location_id"), "location_id", "left_semi")
              .where(status.isin(OPEN_STATUSES) | status.isin(DONE_STATUSES) & F.col("resolved_at").isNotNull())
              .select("department_id", F.explode(F.array(one(day("created_at"), 1, 0), one(closed_on, 0, 1))).alias("e"))
              .where("e.day IS NOT NULL").groupBy("department_id", "e.day").agg(F.sum("e.opened").alias("opened"), F.sum("e.closed").alias("closed")))
    names = departments.select("department_id", F.col("name").alias("department_name"))
    events = events.join(F.broadcast(names), "department_id", "left").select("department_name", "day", "opened", "closed")
    # Days without events come in as zeros. From here on there is one row per department and day at most.
    last = events.agg(F.max("day").alias("last"))
    quiet = (events.groupBy("department_name").agg(F.min("day").alias("first")).crossJoin(last)
             .select("department_name", F.explode(F.sequence("first", "last")).alias("day"), F.lit(0).alias("opened"), F.lit(0).alias("closed")))
    daily = events.unionByName(quiet).groupBy("department_name", "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    so_far = Window.partitionBy("department_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("backlog", F.sum(F.col("opened") - F.col("closed")).over(so_far))


# Reference SQL (DuckDB): every day counts its complaints anew.
BACKLOG_HISTORY_SQL = """
WITH f AS (SELECT d.name AS department_name, CAST(created_at AS DATE) AS opened_on,
                  CASE WHEN status IN ('RESOLVED', 'CLOSED') THEN greatest(CAST(resolved_at AS DATE), CAST(created_at AS DATE)) END AS closed_on
           FROM complaints c JOIN locations l ON l.location_id = c.location_id JOIN wards w ON w.ward_id = l.ward_id
           LEFT JOIN departments d ON d.department_id = c.department_id
           WHERE status IN ('OPEN', 'IN_PROGRESS') OR resolved_at IS NOT NULL),
t AS (SELECT department_name, min(opened_on) AS first_day,
             (SELECT greatest(max(opened_on), max(closed_on)) FROM f) AS last_day FROM f GROUP BY 1),
days AS (SELECT department_name, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM t)
SELECT days.department_name, day, count(*) FILTER (WHERE opened_on = day) AS opened, count(*) FILTER (WHERE closed_on = day) AS closed,
       count(*) FILTER (WHERE closed_on IS NULL OR closed_on > day) AS backlog
FROM days JOIN f ON f.department_name IS NOT DISTINCT FROM days.department_name AND f.opened_on <= day
GROUP BY 1, 2"""
