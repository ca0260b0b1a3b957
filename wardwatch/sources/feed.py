"""Raw intake files: CSV with a header, read with an all-text schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardwatch.session import prepare_session
from wardwatch.sources.tables import SCHEMAS

# Intake CSV columns as the files name them; every field is read as text.
INTAKE_CSV_COLUMNS = ["complaint_id", "created_at", "category", "latitude", "longitude", "ward", "description",
                      "severity", "status", "department", "resolved_at", "is_synthetic"]
INTAKE_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in INTAKE_CSV_COLUMNS])


def _numbered(rows: DataFrame) -> DataFrame:
    """File rows with ``ingest_seq``: their number by file path and position in the file.

    Rows are counted for each block that one task reads, and the blocks before give each its first
    number. There is one row for each block, so a single running sum over them is small.
    """
    placed = rows.select("*", F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("_start"),
                         F.monotonically_increasing_id().alias("_at"))
    blocks = placed.groupBy("source_file", "_start").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("source_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    begins = blocks.select("source_file", "_start", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return placed.join(begins, ["source_file", "_start"]).withColumn("ingest_seq", F.col("_at") + F.col("_shift"))


def read_intake_csv(spark: SparkSession, path: str | list[str], multi_line: bool = False) -> DataFrame:
    """Intake CSV rows in the feed's shape, numbered by file path and position.

    ``multi_line`` reads fields that hold line breaks; each file is then read by one task, while files
    without them are split. Ids and flags are cast leniently; all other fields stay text for validation.
    """
    prepare_session(spark)
    raw = _numbered(spark.read.schema(INTAKE_TEXT_SCHEMA).option("header", True).option("multiLine", multi_line)
                    .option("escape", '"').csv(path))
    flag = F.lower(F.trim(F.col("is_synthetic")))
    return raw.select(
        "ingest_seq", "source_file",
        F.col("complaint_id").try_cast("long").alias("complaint_id"),
        *[F.col(c) for c in INTAKE_CSV_COLUMNS[1:-1]],
        F.when(flag.isin("true", "1"), True).when(flag.isin("false", "0"), False).alias("is_synthetic"),
    ).select(*[f.name for f in SCHEMAS["complaint_feed"].fields])


def write_intake_csv(feed: DataFrame, path: str) -> None:
    """Write feed rows out as intake CSV (with a header) to a new folder ``path``."""
    feed.orderBy("ingest_seq").select(*[F.col(c).cast("string") for c in INTAKE_CSV_COLUMNS]) \
        .write.option("header", True).option("escape", '"').csv(path)
