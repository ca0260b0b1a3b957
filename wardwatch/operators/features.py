"""Point-in-time model features and the reproducible train/test split.

Each complaint sees only complaints before it in ``(created_at, complaint_id)``
order, so adding later complaints never changes an earlier row. Running
counts come from ``wardwatch.operators.sequence`` (bucketed, exact), so the
six categories and a hot ward do not each end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.time import MICROS_PER_DAY, elapsed_days
from wardwatch.operators.sequence import events_before_points, rows_before

TRAILING_DAYS = 30

FEATURE_COLUMNS = ["complaint_id", "created_at", "category", "description", "ward", "department", "severity",
                   "status", "resolved_at", "repeat_count", "ward_category_count", "category_30d_count",
                   "ward_30d_count", "description_length", "hour_of_day", "day_of_week", "month",
                   "ward_workload", "resolution_time_days", "latitude", "longitude"]
GEO_COLUMNS = ["complaint_id", "latitude", "longitude", "ward", "category", "severity"]


def complaint_context(complaints: DataFrame, categories: DataFrame, departments: DataFrame,
                      locations: DataFrame, wards: DataFrame) -> DataFrame:
    """Complaints with category and department names, ward code and location coordinates."""
    cats = categories.select("category_id", F.col("name").alias("category"))
    deps = departments.select("department_id", F.col("name").alias("department"))
    locs = locations.join(wards.select("ward_id", F.col("ward_code").alias("ward")), "ward_id", "left") \
        .select("location_id", "ward", "latitude", "longitude")
    # Reference tables have a fixed size, so they are broadcast rather than shuffled.
    return (complaints.join(F.broadcast(cats), "category_id", "left")
            .join(F.broadcast(deps), "department_id", "left").join(F.broadcast(locs), "location_id", "left"))


def prior_counts(ctx: DataFrame, trailing_days: int = TRAILING_DAYS) -> DataFrame:
    """``complaint_id`` with the five history counts of each complaint."""
    h = trailing_days * MICROS_PER_DAY
    slim = ctx.select("complaint_id", "ward", "category", F.unix_micros("created_at").alias("_us"))
    repeat = rows_before(slim, ["ward", "category"], "_us", "complaint_id", "repeat_count") \
        .select("complaint_id", "repeat_count")
    old = F.col("_us") - F.lit(h)
    cat = events_before_points(slim, ["category"], "_us", "complaint_id", {"_cat_old": (old, True)},
                               self_col="_cat_before")
    ward = events_before_points(slim, ["ward"], "_us", "complaint_id", {"_ward_old": (old, True)},
                                self_col="ward_workload")
    t = repeat.join(cat, "complaint_id").join(ward, "complaint_id")
    return t.select(
        "complaint_id", "repeat_count", F.col("repeat_count").alias("ward_category_count"),
        (F.col("_cat_before") - F.col("_cat_old")).cast("int").alias("category_30d_count"),
        (F.col("ward_workload") - F.col("_ward_old")).cast("int").alias("ward_30d_count"),
        "ward_workload")


def build_features(ctx: DataFrame) -> DataFrame:
    """The feature table: one row per complaint of ``complaint_context``."""
    t = ctx.join(prior_counts(ctx), "complaint_id")
    return t.select(
        "complaint_id", "created_at", "category", "description", "ward", "department", "severity", "status",
        "resolved_at", "repeat_count", "ward_category_count", "category_30d_count", "ward_30d_count",
        F.coalesce(F.length("description"), F.lit(0)).alias("description_length"),
        F.hour("created_at").alias("hour_of_day"), F.weekday("created_at").alias("day_of_week"),
        F.month("created_at").alias("month"), "ward_workload",
        elapsed_days(F.col("resolved_at"), F.col("created_at")).alias("resolution_time_days"),
        "latitude", "longitude")


def geo_table(features: DataFrame) -> DataFrame:
    return features.select(*GEO_COLUMNS)


def _quotas(class_counts: DataFrame, test_fifths: int) -> DataFrame:
    """Test rows per class: the floor of the share, plus one for the largest remainders until
    the total is the ceiling of the share of all rows."""
    n = F.col("n")
    t = class_counts.select("_class", "n", (n * test_fifths / 5).cast("long").alias("_base"),
                            ((n * test_fifths) % 5).alias("_rem"))
    w_all = Window.partitionBy(F.lit(1))
    total = F.ceil(F.sum("n").over(w_all) * test_fifths / F.lit(5.0)).cast("long")
    extra = total - F.sum("_base").over(w_all)
    order = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.desc("_rem"), "_class"))
    return t.select("_class", (F.col("_base") + F.when(order <= extra, 1).otherwise(0)).alias("_quota"))


def hash_split(rows: DataFrame, class_col: str | None, id_col: str = "complaint_id", seed: int = 42,
               test_fifths: int = 1) -> DataFrame:
    """Add ``is_test``: the ``test_fifths``/5 share of rows with the smallest seeded id hash.

    Exact per class. Rows are counted per (class, hash bucket); whole buckets
    below a class's quota are test and above it train, and only the one bucket
    that straddles the quota is ranked. The choice depends only on the seed
    and the ids, never on partitioning or row order.
    """
    t = rows.withColumn("_class", F.col(class_col) if class_col else F.lit("all")) \
        .withColumn("_h", F.xxhash64(F.lit(seed), F.col(id_col))) \
        .withColumn("_bucket", F.shiftright("_h", 44))
    counts = t.groupBy("_class", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    quotas = _quotas(counts.groupBy("_class").agg(F.sum("_n").alias("n")), test_fifths)
    w = Window.partitionBy("_class").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    plan = (counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
            .join(F.broadcast(quotas), "_class")
            .select("_class", "_bucket", (F.col("_quota") - F.col("_before")).alias("_need"), "_n"))
    t = t.join(plan, ["_class", "_bucket"])
    full = t.where((F.col("_need") >= F.col("_n")) | (F.col("_need") <= 0)) \
        .withColumn("is_test", F.col("_need") >= F.col("_n"))
    partial = t.where((F.col("_need") < F.col("_n")) & (F.col("_need") > 0))
    rank = F.row_number().over(Window.partitionBy("_class", "_bucket").orderBy("_h", id_col))
    partial = partial.withColumn("is_test", rank <= F.col("_need"))
    return full.unionByName(partial).drop("_class", "_h", "_bucket", "_need", "_n")


def train_test_split(features: DataFrame, seed: int = 42) -> DataFrame:
    """Both tasks' splits: severity stratified by class, resolution plain; 20% test."""
    sev = features.where(F.col("severity").isNotNull()).select("complaint_id", "severity", "resolution_time_days")
    res = features.where(F.col("resolution_time_days").isNotNull()) \
        .select("complaint_id", "severity", "resolution_time_days")
    return (hash_split(sev, "severity", seed=seed).select(F.lit("severity").alias("task"), "*")
            .unionByName(hash_split(res, None, seed=seed).select(F.lit("resolution").alias("task"), "*"))
            .select("task", "complaint_id", "severity", "resolution_time_days", "is_test"))


# Reference SQL (DuckDB) in the plain correlated form.
FEATURE_CONTEXT_SQL = """
SELECT c.*, k.name AS category, d.name AS department, w.ward_code AS ward, l.latitude, l.longitude
FROM complaints c LEFT JOIN categories k ON c.category_id = k.category_id
LEFT JOIN departments d ON c.department_id = d.department_id
LEFT JOIN locations l ON c.location_id = l.location_id LEFT JOIN wards w ON l.ward_id = w.ward_id"""

BUILD_FEATURES_SQL = f"""
WITH b AS ({FEATURE_CONTEXT_SQL}),
r AS (SELECT b.*,
        CAST(row_number() OVER (PARTITION BY ward, category ORDER BY created_at, complaint_id) - 1 AS INTEGER)
          AS repeat_count,
        CAST(row_number() OVER (PARTITION BY ward ORDER BY created_at, complaint_id) - 1 AS INTEGER)
          AS ward_workload,
        CAST((SELECT count(*) FROM b b2 WHERE b2.category IS NOT DISTINCT FROM b.category
               AND (b2.created_at < b.created_at OR (b2.created_at = b.created_at AND b2.complaint_id < b.complaint_id))
               AND epoch_us(b2.created_at) > epoch_us(b.created_at) - 2592000000000) AS INTEGER) AS category_30d_count,
        CAST((SELECT count(*) FROM b b2 WHERE b2.ward IS NOT DISTINCT FROM b.ward
               AND (b2.created_at < b.created_at OR (b2.created_at = b.created_at AND b2.complaint_id < b.complaint_id))
               AND epoch_us(b2.created_at) > epoch_us(b.created_at) - 2592000000000) AS INTEGER) AS ward_30d_count
      FROM b)
SELECT complaint_id, created_at, category, description, ward, department, severity, status, resolved_at,
       repeat_count, repeat_count AS ward_category_count, category_30d_count, ward_30d_count,
       CAST(coalesce(length(description), 0) AS INTEGER) AS description_length,
       CAST(hour(make_timestamp(epoch_us(created_at))) AS INTEGER) AS hour_of_day,
       CAST(isodow(make_timestamp(epoch_us(created_at))) - 1 AS INTEGER) AS day_of_week,
       CAST(month(make_timestamp(epoch_us(created_at))) AS INTEGER) AS month, ward_workload,
       (epoch_us(resolved_at) - epoch_us(created_at)) / 86400000000.0::DOUBLE AS resolution_time_days,
       latitude, longitude
FROM r"""
