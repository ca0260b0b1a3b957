"""Loads into the operational tables: wards, locations, staged and submitted complaints.

New surrogate ids are derived from the source's own unique sequence number
(``current max + 1 + seq - min seq``), which is unique and stable without a
global sort; only small reference files use a ranking window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.operators.common import small_side

MAX_DESCRIPTION_CHARS = 2000
#: Complaints from the public form have ids from here on, far above those of the intake feed and exact in JSON numbers.
SUBMISSION_IDS = 1 << 52

COMPLAINT_COLUMNS = ["complaint_id", "citizen_id", "category_id", "department_id", "location_id", "description",
                     "severity", "status", "is_synthetic", "created_at", "resolved_at"]


def _new_ids(seq: Column, existing_max: Column, seq_min: Column) -> Column:
    return (F.coalesce(existing_max, F.lit(0)) + F.lit(1) + seq - seq_min).cast("long")


def upsert_wards(wards: DataFrame, roster: DataFrame) -> DataFrame:
    """Apply a ward reference file: the last roster row per exact code wins; new codes get new ids."""
    latest = roster.groupBy("ward_code").agg(
        F.max_by(F.struct("name", "population"), "roster_seq").alias("_r"))
    merged = wards.join(latest, "ward_code", "full")
    in_roster = F.col("_r").isNotNull()
    merged = merged.select(
        "ward_id", "ward_code",
        F.when(in_roster, F.col("_r.name")).otherwise(F.col("name")).alias("name"),
        F.when(in_roster, F.col("_r.population")).otherwise(F.col("population")).alias("population"))
    max_id = wards.agg(F.max("ward_id").alias("_max_id"))
    new_rank = F.row_number().over(Window.partitionBy(F.col("ward_id").isNull()).orderBy("ward_code"))
    return (merged.crossJoin(F.broadcast(max_id))
            .select(F.coalesce(F.col("ward_id"), F.coalesce("_max_id", F.lit(0)) + new_rank).cast("long")
                    .alias("ward_id"), "ward_code", "name", "population"))


def load_locations(site_list: DataFrame, wards: DataFrame, locations: DataFrame) -> DataFrame:
    """Rows to append to the location table, or, if any ward code is unknown, only those rows.

    In the abort case every returned row has a NULL ``ward_id`` and
    ``location_id``; a writer appends nothing then.
    """
    codes = wards.select("ward_code", "ward_id")
    joined = site_list.join(codes, "ward_code", "left")
    unknown = joined.agg(F.count_if(F.col("ward_id").isNull()).alias("_unknown"),
                         F.min("site_seq").alias("_seq_min"))
    max_loc = locations.agg(F.max("location_id").alias("_max_loc"))
    t = joined.crossJoin(F.broadcast(unknown)).crossJoin(F.broadcast(max_loc))
    aborted = F.col("_unknown") > 0
    return t.where(~aborted | F.col("ward_id").isNull()).select(
        "site_seq",
        F.when(~aborted, _new_ids(F.col("site_seq"), F.col("_max_loc"), F.col("_seq_min"))).alias("location_id"),
        F.when(~aborted, F.col("ward_id")).alias("ward_id"),
        "latitude", "longitude", "address")


def nearest_locations(staged: DataFrame, locations: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``location_id``: the location of the row's ``ward_id`` closest in squared degrees.

    Locations are grouped into one small array per ward and joined once, and
    the closest entry is picked with array functions inside the row, so no
    row is multiplied by its ward's locations. Ties go to the lower id. Rows
    of wards without locations are dropped, or kept with a NULL location when
    ``how="left"``.
    """
    per_ward = (locations.where(F.col("ward_id").isNotNull()).groupBy("ward_id")
                .agg(F.collect_list(F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                                             F.col("location_id").alias("id"))).alias("_locs")))
    t = staged.join(small_side(per_ward, 200_000), "ward_id", how)
    lat, lon = F.col("latitude"), F.col("longitude")
    best = F.array_min(F.transform("_locs", lambda l: F.struct(
        (F.pow(lat - l["lat"], 2) + F.pow(lon - l["lon"], 2)).alias("d2"), l["id"].alias("id"))))
    return t.withColumn("location_id", best["id"]).drop("_locs")


def first_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the lowest ``order`` per ``key`` (map-side pre-aggregated, skew-safe)."""
    cols = [c for c in df.columns if c != key]
    return (df.groupBy(key).agg(F.min_by(F.struct(*cols), order).alias("_row"))
            .select(key, "_row.*").select(*df.columns))


def resolve_staged(staging: DataFrame, complaints: DataFrame, categories: DataFrame, departments: DataFrame,
                   wards: DataFrame, locations: DataFrame) -> DataFrame:
    """Staging rows not yet loaded, with keys resolved where they can be (NULL where not)."""
    fresh = first_per_key(staging, "complaint_id", "ingest_seq").join(
        complaints.select("complaint_id"), "complaint_id", "left_anti")
    cats = categories.select(F.col("name").alias("category"), "category_id")
    deps = departments.select(F.col("name").alias("department"), "department_id")
    wds = wards.select(F.col("ward_code").alias("ward"), "ward_id")
    t = (fresh.join(F.broadcast(cats), "category", "left").join(F.broadcast(deps), "department", "left")
         .join(F.broadcast(wds), "ward", "left"))
    return nearest_locations(t, locations, "left")


def load_staged_complaints(resolved: DataFrame) -> DataFrame:
    """Complaint rows for staged complaints whose names all resolved to keys."""
    ok = (F.col("category_id").isNotNull() & F.col("department_id").isNotNull()
          & F.col("ward_id").isNotNull() & F.col("location_id").isNotNull())
    return resolved.where(ok).select(
        "complaint_id", "category_id", "department_id", "location_id", "description", "severity", "status",
        F.coalesce("is_synthetic", F.lit(False)).alias("is_synthetic"), "created_at", "resolved_at")


def unmatched_staged(resolved: DataFrame) -> DataFrame:
    """Staged complaints that cannot load, with the first missing reference."""
    reason = (F.when(F.col("category_id").isNull(), "unknown_category")
              .when(F.col("department_id").isNull(), "unknown_department")
              .when(F.col("ward_id").isNull(), "unknown_ward")
              .when(F.col("location_id").isNull(), "no_location"))
    return resolved.withColumn("reason", reason).where(F.col("reason").isNotNull()) \
        .select("ingest_seq", "complaint_id", "category", "department", "ward", "reason")


def _submission_checks(submissions: DataFrame, categories: DataFrame, locations: DataFrame) -> DataFrame:
    cats = categories.select("category_id", F.lit(True).alias("_cat_ok")).distinct()
    locs = locations.select("location_id", F.lit(True).alias("_loc_ok")).distinct()
    t = submissions.join(F.broadcast(cats), "category_id", "left").join(locs, "location_id", "left")
    reason = (F.when(F.col("_cat_ok").isNull(), "unknown_category")
              .when(F.col("_loc_ok").isNull(), "unknown_location")
              .when(F.length("description") > MAX_DESCRIPTION_CHARS, "description_too_long"))
    return t.withColumn("reason", reason)


def append_submissions(submissions: DataFrame, categories: DataFrame, locations: DataFrame) -> DataFrame:
    """Accepted submissions as new OPEN complaint rows.

    Their ids lie in a range of their own and follow from the submission's id, so they clash neither with complaints that the
    intake feed brings later nor with those of another run.
    """
    t = _submission_checks(submissions, categories, locations).where(F.col("reason").isNull())
    return t.select(
        "submission_id", (F.col("submission_id") + F.lit(SUBMISSION_IDS)).alias("complaint_id"),
        "citizen_id", "category_id", "location_id", "description",
        F.lit(None).cast("string").alias("severity"), F.lit(None).cast("long").alias("department_id"),
        F.lit("OPEN").alias("status"), F.coalesce("is_synthetic", F.lit(False)).alias("is_synthetic"),
        F.col("submitted_at").alias("created_at"), F.lit(None).cast("timestamp").alias("resolved_at"))


def rejected_submissions(submissions: DataFrame, categories: DataFrame, locations: DataFrame) -> DataFrame:
    return _submission_checks(submissions, categories, locations).where(F.col("reason").isNotNull()) \
        .select("submission_id", "category_id", "location_id", "reason")


def lookup_complaints(ids: DataFrame, complaints: DataFrame) -> DataFrame:
    """Each requested id with ``found`` and the complaint's state, NULLs when absent."""
    c = complaints.select("complaint_id", "status", "severity", "created_at", "resolved_at",
                          F.lit(True).alias("_found"))
    return ids.select("complaint_id").distinct().join(c, "complaint_id", "left").select(
        "complaint_id", F.coalesce("_found", F.lit(False)).alias("found"),
        "status", "severity", "created_at", "resolved_at")


def list_complaints(complaints: DataFrame, status: str | None = None, limit: int = 50,
                    offset: int = 0) -> DataFrame:
    """One page of complaints, newest first, with the 1-based rank in the full order.

    Sorting for a page is a top-k (offset + limit per partition, then merged),
    not a global sort of the table.
    """
    if not 1 <= limit <= 200:
        raise ValueError("limit must be between 1 and 200")
    if offset < 0:
        raise ValueError("offset must be at least 0")
    t = complaints if status is None else complaints.where(F.col("status") == status)
    order = [F.desc("created_at"), F.desc("complaint_id")]
    page = t.select("complaint_id", "status", "severity", "category_id", "location_id", "created_at") \
        .orderBy(*order).offset(offset).limit(limit)
    rank = (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("long")
    return page.select(rank.alias("rank"), "complaint_id", "status", "severity", "category_id",
                       "location_id", "created_at")


# Reference SQL (DuckDB).
UPSERT_WARDS_SQL = """
WITH r AS (SELECT ward_code, name, population FROM ward_roster
           QUALIFY row_number() OVER (PARTITION BY ward_code ORDER BY roster_seq DESC) = 1),
m AS (SELECT coalesce(w.ward_code, r.ward_code) AS ward_code, w.ward_id,
             CASE WHEN r.ward_code IS NOT NULL THEN r.name ELSE w.name END AS name,
             CASE WHEN r.ward_code IS NOT NULL THEN r.population ELSE w.population END AS population
      FROM wards w FULL JOIN r ON w.ward_code = r.ward_code)
SELECT CAST(coalesce(ward_id, (SELECT max(ward_id) FROM wards)
                     + row_number() OVER (PARTITION BY ward_id IS NULL ORDER BY ward_code)) AS BIGINT) AS ward_id,
       ward_code, name, population
FROM m"""

LOAD_LOCATIONS_SQL = f"""
WITH w AS ({UPSERT_WARDS_SQL}),
j AS (SELECT s.*, w.ward_id FROM site_list s LEFT JOIN w ON s.ward_code = w.ward_code),
u AS (SELECT count(*) FILTER (WHERE ward_id IS NULL) AS unknown, min(site_seq) AS seq_min FROM j)
SELECT site_seq,
       CASE WHEN u.unknown = 0 THEN CAST((SELECT max(location_id) FROM locations) + 1 + site_seq - u.seq_min AS BIGINT)
       END AS location_id,
       CASE WHEN u.unknown = 0 THEN ward_id END AS ward_id, latitude, longitude, address
FROM j, u WHERE u.unknown = 0 OR j.ward_id IS NULL"""

APPEND_SUBMISSIONS_SQL = """
SELECT submission_id,
       submission_id + 4503599627370496 AS complaint_id,
       citizen_id, category_id, location_id, description, CAST(NULL AS VARCHAR) AS severity,
       CAST(NULL AS BIGINT) AS department_id, 'OPEN' AS status, coalesce(is_synthetic, false) AS is_synthetic,
       submitted_at AS created_at, CAST(NULL AS TIMESTAMPTZ) AS resolved_at
FROM submissions
WHERE category_id IN (SELECT category_id FROM categories) AND location_id IN (SELECT location_id FROM locations)
  AND (description IS NULL OR length(description) <= 2000)"""

LOOKUP_COMPLAINTS_SQL = """
SELECT i.complaint_id, c.complaint_id IS NOT NULL AS found, c.status, c.severity, c.created_at, c.resolved_at
FROM (SELECT DISTINCT complaint_id FROM status_changes) i LEFT JOIN complaints c USING (complaint_id)"""

OPEN_COMPLAINTS_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY created_at DESC, complaint_id DESC) AS rank,
         complaint_id, status, severity, category_id, location_id, created_at
  FROM complaints WHERE status = 'OPEN')
WHERE rank > 100 AND rank <= 300"""


def load_staged_complaints_sql(staging_sql: str) -> str:
    """Reference SQL (DuckDB) loading the rows of ``staging_sql``, nearest location by ranking."""
    return f"""
WITH s AS ({staging_sql}),
f AS (SELECT * FROM s WHERE (complaint_id, ingest_seq) IN (SELECT complaint_id, min(ingest_seq) FROM s GROUP BY 1)
        AND complaint_id NOT IN (SELECT complaint_id FROM complaints)),
k AS (SELECT f.*, c.category_id, d.department_id, w.ward_id FROM f
      JOIN categories c ON c.name = f.category JOIN departments d ON d.name = f.department
      JOIN wards w ON w.ward_code = f.ward),
n AS (SELECT k.*, l.location_id,
             row_number() OVER (PARTITION BY k.complaint_id
                                ORDER BY pow(k.latitude - l.latitude, 2) + pow(k.longitude - l.longitude, 2),
                                         l.location_id) AS rn
      FROM k JOIN locations l ON l.ward_id = k.ward_id)
SELECT complaint_id, category_id, department_id, location_id, description, severity, status,
       coalesce(is_synthetic, false) AS is_synthetic, created_at, resolved_at
FROM n WHERE rn = 1"""
