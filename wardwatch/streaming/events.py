"""The complaint event stream: validate, stage first valid events, reject, count, publish.

Events are read with Structured Streaming from a folder of stored topic records. Each micro-batch
is handled in ``foreachBatch``:

* invalid events go to the reject table with the first rule they break;
* valid events keep only the first per complaint id in
  ``(broker_time, topic_partition, record_offset)`` order, and are appended to realtime staging.

Batches only append, and never read what earlier ones wrote. Readers (``staged_events``,
``event_rejects``) take the first event of each id over all batches, so neither the batches'
boundaries nor a replayed batch change the result. The checkpoint makes a restart resume where it
stopped. A second streaming query keeps running counts per ward and severity over the staging
table, with the first event of each id as its checkpointed state.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.operators.validation import SEVERITIES
from wardwatch.sources.tables import SCHEMAS

REJECT_ORDER = ["malformed", "complaint_id", "severity", "category", "ward"]
STAGING_COLUMNS = ["complaint_id", "category", "ward", "severity", "topic_partition", "record_offset",
                   "received_at"]
STAGING_SCHEMA = ("complaint_id long, category string, ward string, severity string, topic_partition int, "
                  "record_offset long, broker_time timestamp, received_at timestamp")
EVENT_ORDER = ["broker_time", "topic_partition", "record_offset"]
REJECT_COLUMNS = ["topic_partition", "record_offset", "reason", "raw"]


def parse_events(events: DataFrame) -> DataFrame:
    """Events with their payload fields and the first broken rule (NULL when valid)."""
    # Read as the only element of an array, so that text after the object makes the payload malformed.
    one = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), "array<map<string,string>>", {"allowSingleQuotes": "false"})
    t = events.withColumn("_one", one).withColumn("_m", F.when(F.size("_one") == 1, F.col("_one")[0]))

    def present(key: str) -> Column:
        return F.coalesce(F.map_contains_key("_m", F.lit(key)), F.lit(False))

    raw_id = F.col("_m")["complaint_id"]
    as_number = F.from_json(F.col("payload"), "struct<complaint_id: bigint>")["complaint_id"]
    cid = F.coalesce(as_number, F.when(raw_id.rlike(r"^[0-9]+$"), raw_id.try_cast("long")))
    reason = (F.when(F.col("_m").isNull(), "malformed")
              .when(cid.isNull(), "complaint_id")
              .when(~F.coalesce(F.col("_m")["severity"].isin(SEVERITIES), F.lit(False)), "severity")
              .when(~present("category") | F.col("_m")["category"].isNull(), "category")
              .when(~present("ward") | F.col("_m")["ward"].isNull(), "ward"))
    return t.select("topic_partition", "record_offset", "broker_time", "payload", cid.alias("complaint_id"),
                    F.col("_m")["category"].alias("category"), F.col("_m")["ward"].alias("ward"),
                    F.col("_m")["severity"].alias("severity"), reason.alias("reason"))


def first_valid_events(parsed: DataFrame) -> DataFrame:
    """The earliest valid event per complaint id (map-side pre-aggregated)."""
    return _first_of_each(parsed.where(F.col("reason").isNull()), [*EVENT_ORDER, "category", "ward", "severity"])


def _first_of_each(events: DataFrame, columns: list[str]) -> DataFrame:
    """The event of each complaint id that is lowest by ``columns``."""
    return events.groupBy("complaint_id").agg(F.min(F.struct(*columns)).alias("_e")).select("complaint_id", "_e.*")


def rejected_events(parsed: DataFrame) -> DataFrame:
    """Invalid records, one per (partition, offset); stored copies of a record count once."""
    return (parsed.where(F.col("reason").isNotNull())
            .dropDuplicates(["topic_partition", "record_offset"])
            .select("topic_partition", "record_offset", "reason", F.col("payload").alias("raw")))


class EventSinks:
    """Realtime staging and reject tables of one stream deployment."""

    def __init__(self, folder: str):
        self.staging = os.path.join(folder, "realtime_staging")
        self.rejects = os.path.join(folder, "event_rejects")
        self.counts = os.path.join(folder, "ward_severity_counts")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_events(batch).persist()
        try:
            first_valid_events(parsed).withColumn("received_at", F.current_timestamp()).write.mode("append").parquet(self.staging)
            rejected_events(parsed).write.mode("append").parquet(self.rejects)
        finally:
            parsed.unpersist()


def staged_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per complaint id from its first valid event, whatever batches the events came in."""
    rows = spark.read.schema(STAGING_SCHEMA).parquet(EventSinks(folder).staging)
    return _first_of_each(rows, [*EVENT_ORDER, "received_at", "category", "ward", "severity"]).select(*STAGING_COLUMNS)


def event_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Each invalid record once, with the first rule that it breaks."""
    return spark.read.parquet(EventSinks(folder).rejects).dropDuplicates(["topic_partition", "record_offset"]).select(*REJECT_COLUMNS)


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored topic records (a folder, or one Parquet file) as a streaming DataFrame."""
    if os.path.isfile(path):
        path = path[:-1] + f"[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS["complaint_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_ingest(spark: SparkSession, source: DataFrame, folder: str, available_now: bool = True):
    """Start (and with ``available_now`` finish) the staging stream; checkpoints live in ``folder``."""
    sinks = EventSinks(folder)
    writer = (source.writeStream.foreachBatch(sinks.write_batch)
              .option("checkpointLocation", os.path.join(folder, "_checkpoints", "ingest")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_counts(spark: SparkSession, folder: str, available_now: bool = True):
    """Running complaints per (ward, severity) over realtime staging, state checkpointed."""
    sinks = EventSinks(folder)
    staged = spark.readStream.schema(STAGING_SCHEMA).parquet(sinks.staging)
    first = _first_of_each(staged, [*EVENT_ORDER, "ward", "severity"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Each micro-batch adds the complete counts under its batch id; readers take the newest.
        counts = batch.groupBy("ward", "severity").agg(F.count(F.lit(1)).alias("complaints"))
        counts.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(sinks.counts)

    writer = (first.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", os.path.join(folder, "_checkpoints", "counts")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def latest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete counts written by ``run_counts`` (a replayed batch counts once)."""
    counts = spark.read.parquet(EventSinks(folder).counts)
    newest = counts.agg(F.max("batch_id").alias("batch_id"))
    return counts.join(newest, "batch_id").select("ward", "severity", "complaints").distinct()


def publish_events(complaints: DataFrame, categories: DataFrame, locations: DataFrame,
                   wards: DataFrame) -> DataFrame:
    """One unkeyed JSON event per complaint in the topic's message format."""
    cats = categories.select("category_id", F.col("name").alias("_category"))
    loc = locations.join(wards.select("ward_id", "ward_code"), "ward_id").select("location_id", "ward_code")
    t = complaints.join(F.broadcast(cats), "category_id", "left").join(F.broadcast(loc), "location_id", "left")
    body = F.struct(F.col("complaint_id"), F.col("_category").alias("category"), F.col("ward_code").alias("ward"),
                    F.col("severity"), (F.unix_micros("created_at") / F.lit(1e6)).alias("timestamp"))
    return t.select("complaint_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("payload"))


def write_events(events: DataFrame, folder: str) -> None:
    """Write events to an event folder: a NULL key and the JSON payload as value."""
    events.select(F.lit(None).cast("string").alias("key"), F.col("payload").alias("value")) \
        .write.mode("append").json(folder)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """``complaint_id, payload`` of the events in an event folder."""
    events = spark.read.schema("key string, value string").json(folder)
    return events.select(F.get_json_object("value", "$.complaint_id").cast("long").alias("complaint_id"), F.col("value").alias("payload"))


# Reference SQL (DuckDB) for the stream's final state over the whole topic.
_PARSED_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT topic_partition, record_offset, broker_time, payload FROM complaint_events),
p AS (SELECT e.*, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j
      FROM e),
q AS (SELECT p.*,
        CASE WHEN json_type(j, '$.complaint_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'complaint_id' AS BIGINT)
             WHEN json_type(j, '$.complaint_id') = 'VARCHAR' AND regexp_full_match(j->>'complaint_id', '[0-9]+')
             THEN TRY_CAST(j->>'complaint_id' AS BIGINT) END AS complaint_id,
        j->>'category' AS category, j->>'ward' AS ward, j->>'severity' AS severity FROM p)
SELECT q.*, CASE WHEN j IS NULL THEN 'malformed' WHEN complaint_id IS NULL THEN 'complaint_id'
                 WHEN coalesce(severity IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL'), false) = false THEN 'severity'
                 WHEN category IS NULL THEN 'category' WHEN ward IS NULL THEN 'ward' END AS reason
FROM q"""

STREAM_EVENT_REJECTS_SQL = f"""
SELECT topic_partition, record_offset, reason, payload AS raw FROM ({_PARSED_EVENTS_SQL}) WHERE reason IS NOT NULL"""

STREAM_WARD_SEVERITY_COUNTS_SQL = f"""
WITH v AS (SELECT * FROM ({_PARSED_EVENTS_SQL}) WHERE reason IS NULL),
f AS (SELECT complaint_id, arg_min(ward, (broker_time, topic_partition, record_offset)) AS ward,
             arg_min(severity, (broker_time, topic_partition, record_offset)) AS severity
      FROM v GROUP BY complaint_id)
SELECT ward, severity, count(*) AS complaints FROM f GROUP BY ward, severity"""
