"""Typed access to the operational and raw tables stored as Parquet.

Each table lives at ``<root>/<name>.parquet``. Reads use an explicit schema so
that a drifting file fails loudly instead of changing types downstream, and so
that Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wardwatch.session import prepare_session

L, I, S, D, B, TS = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "departments": _schema(("department_id", L), ("name", S), ("description", S)),
    "categories": _schema(("category_id", L), ("name", S), ("default_department_id", L)),
    "wards": _schema(("ward_id", L), ("ward_code", S), ("name", S), ("population", I)),
    "ward_roster": _schema(("roster_seq", L), ("ward_code", S), ("name", S), ("population", I)),
    "locations": _schema(("location_id", L), ("ward_id", L), ("latitude", D), ("longitude", D), ("address", S)),
    "site_list": _schema(("site_seq", L), ("ward_code", S), ("latitude", D), ("longitude", D), ("address", S)),
    "complaints": _schema(
        ("complaint_id", L), ("citizen_id", L), ("category_id", L), ("department_id", L),
        ("location_id", L), ("description", S), ("severity", S), ("status", S),
        ("is_synthetic", B), ("created_at", TS), ("resolved_at", TS)),
    "complaint_feed": _schema(
        ("ingest_seq", L), ("source_file", S), ("complaint_id", L), ("created_at", S),
        ("category", S), ("latitude", S), ("longitude", S), ("ward", S), ("description", S),
        ("severity", S), ("status", S), ("department", S), ("resolved_at", S), ("is_synthetic", B)),
    "complaint_events": _schema(
        ("topic_partition", I), ("record_offset", L), ("broker_time", TS), ("payload", S)),
    "status_changes": _schema(
        ("change_id", L), ("complaint_id", L), ("seq", I), ("changed_at", TS), ("role", S),
        ("updated_by", L), ("status", S), ("severity", S), ("note", S)),
    "questions": _schema(("question_id", L), ("text", S)),
    "submissions": _schema(
        ("submission_id", L), ("citizen_id", L), ("category_id", L), ("location_id", L),
        ("description", S), ("is_synthetic", B), ("submitted_at", TS)),
    "scoring_requests": _schema(
        ("request_id", L), ("kind", S), ("category", S), ("department", S), ("severity", S),
        ("ward_code", S), ("repeat_count", I), ("category_30d_count", I), ("ward_30d_count", I),
        ("ward_workload", I), ("description_length", I), ("hour_of_day", I), ("day_of_week", I),
        ("month", I)),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a table folder with its declared schema."""
    prepare_session(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def table_version(spark: SparkSession, root: str, names: list[str]) -> tuple:
    """Paths, sizes and modification times of the files of some tables, which change when the tables do."""
    parts = []
    for name in names:
        files = read_table(spark, root, name).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        parts += sorted(tuple(r) for r in files.distinct().collect())
    return tuple(parts)


class Tables:
    """Lazy access to every table of one table folder: ``Tables(spark, root).complaints``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare_session(spark)
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
