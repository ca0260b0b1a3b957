"""Routes staged realtime complaints to the responsible department and ward as they arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.streaming.events import _PARSED_EVENTS_SQL, EVENT_ORDER, STAGING_SCHEMA, EventSinks

DISPATCH_COLUMNS = ["complaint_id", "category", "severity", "department_name", "ward_code", "ward_name"]


def _ward_key(code):
    """The ward code without zeros directly after its W, so that W17 and W017 are one ward."""
    return F.regexp_replace(code, "^W0+", "W")


def route_events(events: DataFrame, categories: DataFrame, departments: DataFrame, wards: DataFrame) -> DataFrame:
    """Add the department in charge of each event's category and the event's ward, NULL where there is none.

    The reference tables have a fixed size and hold one row for each name after grouping, so no event is multiplied.
    """
    charge = categories.groupBy(F.col("name").alias("category")).agg(F.min_by("default_department_id", "category_id").alias("department_id"))
    charge = charge.join(departments.select("department_id", F.col("name").alias("department_name")), "department_id").drop("department_id")
    ward = F.struct("ward_id", "ward_code", "name")
    exact = wards.groupBy(F.col("ward_code").alias("ward")).agg(F.min(ward).alias("_exact"))
    alike = wards.groupBy(_ward_key(F.col("ward_code")).alias("_key")).agg(F.min(ward).alias("_alike"))
    found = F.coalesce("_exact", "_alike")
    return (events.join(F.broadcast(charge), "category", "left").join(F.broadcast(exact), "ward", "left")
            .withColumn("_key", _ward_key(F.col("ward"))).join(F.broadcast(alike), "_key", "left")
            .withColumn("ward_code", found["ward_code"]).withColumn("ward_name", found["name"]))


def _dispatch_folder(folder: str) -> str:
    return os.path.join(folder, "dispatch")


def run_dispatch(spark: SparkSession, folder: str, categories: DataFrame, departments: DataFrame, wards: DataFrame, available_now: bool = True):
    """Route the events that :func:`~wardwatch.streaming.events.run_ingest` stages in ``folder``; progress is checkpointed there.

    Batches only append. Readers take each complaint's first event, so neither a replayed batch nor the order of batches matters.
    """
    staged = spark.readStream.schema(STAGING_SCHEMA).parquet(EventSinks(folder).staging)
    routed = route_events(staged, categories, departments, wards).select(*EVENT_ORDER, *DISPATCH_COLUMNS)
    writer = (routed.writeStream.format("parquet").option("path", _dispatch_folder(folder))
              .option("checkpointLocation", os.path.join(folder, "_checkpoints", "dispatch")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def dispatched_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """The work list: every staged complaint once, routed by its first valid event."""
    rows = spark.read.parquet(_dispatch_folder(folder))
    fields = [c for c in DISPATCH_COLUMNS if c != "complaint_id"]
    return rows.groupBy("complaint_id").agg(F.min(F.struct(*EVENT_ORDER, *fields)).alias("_e")).select("complaint_id", "_e.*").select(*DISPATCH_COLUMNS)


# Reference SQL (DuckDB) for the final work list over the whole topic.
STREAM_DISPATCH_SQL = f"""
WITH v AS (SELECT * FROM ({_PARSED_EVENTS_SQL}) WHERE reason IS NULL
           QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY broker_time, topic_partition, record_offset) = 1),
m AS (SELECT v.complaint_id, w.ward_code, w.name AS ward_name
      FROM v JOIN wards w ON regexp_replace(v.ward, '^W0+', 'W') = regexp_replace(w.ward_code, '^W0+', 'W')
      QUALIFY row_number() OVER (PARTITION BY v.complaint_id ORDER BY w.ward_code <> v.ward, w.ward_id) = 1)
SELECT v.complaint_id, v.category, v.severity,
       (SELECT d.name FROM departments d WHERE d.department_id =
          (SELECT arg_min(k.default_department_id, k.category_id) FROM categories k WHERE k.name = v.category)) AS department_name,
       m.ward_code, m.ward_name
FROM v LEFT JOIN m ON m.complaint_id = v.complaint_id"""
