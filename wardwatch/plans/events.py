"""Event-stream queries: run the streams to completion over stored topic records.

Each call deploys the stream into a fresh folder under the checkpoint root,
processes everything available (``availableNow``) and returns the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardwatch.session import prepare_session, scratch_path
from wardwatch.sources.tables import Tables, table_path
from wardwatch.streaming import dispatch as D
from wardwatch.streaming import events as E


def _deploy(spark: SparkSession, root: str, counts: bool = False) -> str:
    prepare_session(spark)
    folder = scratch_path(spark, "event-stream")
    E.run_ingest(spark, E.event_stream(spark, table_path(root, "complaint_events")), folder)
    if counts:
        E.run_counts(spark, folder)
    return folder


def stream_ingest_events(spark: SparkSession, root: str) -> DataFrame:
    return E.staged_events(spark, _deploy(spark, root))


def stream_event_rejects(spark: SparkSession, root: str) -> DataFrame:
    return E.event_rejects(spark, _deploy(spark, root))


def stream_ward_severity_counts(spark: SparkSession, root: str) -> DataFrame:
    return E.latest_counts(spark, _deploy(spark, root, counts=True))


def stream_dispatch(spark: SparkSession, root: str) -> DataFrame:
    """The work list of all realtime complaints, each with its department and ward."""
    t, folder = Tables(spark, root), _deploy(spark, root)
    D.run_dispatch(spark, folder, t.categories, t.departments, t.wards)
    return D.dispatched_complaints(spark, folder)


def stream_publish(spark: SparkSession, root: str) -> DataFrame:
    """Write an event for every complaint to a new event folder, and read them back."""
    t, folder = Tables(spark, root), scratch_path(spark, "published-events")
    E.write_events(E.publish_events(t.complaints, t.categories, t.locations, t.wards), folder)
    return E.read_published(spark, folder)
