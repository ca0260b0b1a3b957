"""Running and trailing counts that stay parallel when one group is huge.

A window partitioned by a low-cardinality key (six categories, one hot ward)
sends each key to a single task. These helpers instead partition by key and
time bucket, count inside each bucket, and add the total of all earlier
buckets of the key, taken from a small per-bucket aggregate. The answer is
exact and no task holds more than one bucket of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.time import MICROS_PER_DAY
from wardwatch.operators.common import null_safe_join

DEFAULT_BUCKET_MICROS = MICROS_PER_DAY


def _bucket(ts: Column, bucket_micros: int) -> Column:
    return F.floor(ts / F.lit(bucket_micros)).cast("long")


def _bucket_offsets(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per (group, bucket): the total of ``_n`` over the group's earlier buckets."""
    w = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(*group_cols, "_bucket", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))


def rows_before(df: DataFrame, group_cols: list[str], ts_col: str, tiebreak_col: str,
                out_col: str, bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Add ``out_col``: rows of the same group sorting before the row by (ts, tiebreak).

    ``ts_col`` is epoch microseconds; NULL group values form one group.
    """
    t = df.withColumn("_bucket", _bucket(F.col(ts_col), bucket_micros))
    w = Window.partitionBy(*group_cols, "_bucket").orderBy(ts_col, tiebreak_col)
    t = t.withColumn("_local", F.row_number().over(w) - 1)
    counts = t.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    out = null_safe_join(t, _bucket_offsets(counts, group_cols), group_cols + ["_bucket"])
    return out.withColumn(out_col, (F.col("_local") + F.coalesce("_offset", F.lit(0))).cast("int")) \
              .drop("_bucket", "_local", "_offset")


def running_max(df: DataFrame, group_cols: list[str], order_cols: list[str], bucket: Column, value: Column, out_col: str) -> DataFrame:
    """Add ``out_col``: the largest non-NULL ``value`` of the group's rows up to and including this one.

    ``bucket`` must not fall along ``order_cols``; no task holds more than one bucket of one group.
    """
    t = df.withColumn("_bucket", bucket).withColumn("_value", value)
    w = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = t.withColumn("_local", F.max("_value").over(w))
    earlier = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = t.groupBy(*group_cols, "_bucket").agg(F.max("_value").alias("_most")).select(
        *group_cols, "_bucket", F.max("_most").over(earlier).alias("_carried"))
    out = null_safe_join(t, carried, group_cols + ["_bucket"])
    return out.withColumn(out_col, F.greatest("_local", "_carried")).drop("_bucket", "_value", "_local", "_carried", "_most")


def events_before_points(df: DataFrame, group_cols: list[str], ts_col: str, id_col: str,
                         points: dict[str, tuple[Column, bool]], self_col: str | None = None,
                         bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """For each row and each named point ``(time, inclusive)``: rows of its group at or before it.

    Returns ``id_col`` plus one int column per point, counting rows of the same
    group whose ``ts_col`` is ``<=`` the point (inclusive) or ``<`` it. With
    ``self_col``, also the number of rows before the row itself in
    ``(ts, id)`` order. Rows and query points are merged into one time-ordered
    sequence per group (one scan, exploded), so the cost is one bucketed
    running sum, never a self-join.
    """
    # One scan: each row becomes itself plus one entry per query point.
    entries = [F.struct(F.col(ts_col).cast("long").alias("_ts"), F.lit(1).alias("_w"),
                        F.lit(self_col).cast("string").alias("_tag"), F.lit(1).alias("_kind"))]
    for tag, (point, inclusive) in points.items():
        # At equal times an inclusive point sorts after the rows, an exclusive one before.
        entries.append(F.struct(point.cast("long").alias("_ts"), F.lit(0).alias("_w"), F.lit(tag).alias("_tag"),
                                F.lit(2 if inclusive else 0).alias("_kind")))
    merged = df.select(*group_cols, F.col(id_col).alias("_qid"), F.explode(F.array(*entries)).alias("_e")) \
        .select(*group_cols, "_qid", "_e.*")
    merged = merged.withColumn("_bucket", _bucket(F.col("_ts"), bucket_micros))
    w = (Window.partitionBy(*group_cols, "_bucket").orderBy("_ts", "_kind", "_qid")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = merged.withColumn("_local", F.sum("_w").over(w) - F.col("_w"))
    counts = merged.groupBy(*group_cols, "_bucket").agg(F.sum("_w").alias("_n"))
    answered = null_safe_join(merged.where(F.col("_tag").isNotNull()),
                              _bucket_offsets(counts, group_cols), group_cols + ["_bucket"])
    value = (F.col("_local") + F.coalesce("_offset", F.lit(0))).cast("int")
    tags = list(points) + ([self_col] if self_col else [])
    return (answered.groupBy(F.col("_qid").alias(id_col))
            .agg(*[F.max(F.when(F.col("_tag") == tag, value)).alias(tag) for tag in tags]))
