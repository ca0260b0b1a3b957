"""Batch validation of raw intake rows.

Every feed row gets exactly one disposition, decided in three stages:

1. ``missing``: a required field (id, creation time, category, position,
   ward) is NULL after null tokens are read as NULL;
2. ``duplicate``: not the first row (lowest ``ingest_seq``) of its complaint
   id among the rows that passed stage 1; a bad first copy still hides a
   later good one;
3. ``invalid``: one or more value rules fail (listed by name), else ``valid``.

First rows per id come from a grouped minimum joined back, not from a
window, so a complaint id repeated millions of times is pre-aggregated on
the map side and a skewed join is split by AQE.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.text import NULL_TOKENS, normalize_category, normalize_label, null_if_token, strip_ws
from wardwatch.functions.time import ISO_DATETIME_PATTERN, MICROS_PER_DAY, date_key, parse_iso_timestamp

# Intake categories accepted by batch validation.
INTAKE_CATEGORIES = ["POTHOLE", "STREETLIGHT", "GARBAGE", "WATER_LEAK", "DRAINAGE", "ILLEGAL_PARKING"]
STATUSES = ["OPEN", "IN_PROGRESS", "RESOLVED", "CLOSED"]
SEVERITIES = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]
# City bounding box, inclusive: (lowest, highest) latitude and longitude.
CITY_LATITUDE = (12.85, 13.10)
CITY_LONGITUDE = (77.45, 77.75)
# A decimal number as text: optional sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

FEED_TEXT_COLUMNS = ["source_file", "created_at", "category", "latitude", "longitude", "ward",
                     "description", "severity", "status", "department", "resolved_at"]
REQUIRED_FIELDS = ["complaint_id", "created_at", "category", "latitude", "longitude", "ward"]
# Rule names in the order they are listed (alphabetical).
RULES = ["category", "coordinates", "created_at", "resolution_order", "severity", "status",
         "status_consistency"]

STAGING_COLUMNS = ["ingest_seq", "complaint_id", "created_at", "category", "latitude", "longitude", "ward",
                   "description", "severity", "status", "department", "resolved_at", "is_synthetic"]


def parse_number(col: Column) -> Column:
    """A double from text with surrounding white space allowed; NULL if not a plain number."""
    s = strip_ws(col)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def read_null_tokens(feed: DataFrame) -> DataFrame:
    """Replace null tokens with NULL in every text column of the feed."""
    return feed.select(*[null_if_token(F.col(c)).alias(c) if c in FEED_TEXT_COLUMNS else F.col(c)
                         for c in feed.columns])


def typed_feed_scan(feed: DataFrame) -> DataFrame:
    """Every feed row with typed position and times; no row is rejected or re-cased."""
    t = read_null_tokens(feed)
    return t.select(
        "ingest_seq", "source_file", "complaint_id",
        parse_iso_timestamp(F.col("created_at")).alias("created_at"), "category",
        parse_number(F.col("latitude")).alias("latitude"), parse_number(F.col("longitude")).alias("longitude"),
        "ward", "description", "severity", "status", "department",
        parse_iso_timestamp(F.col("resolved_at")).alias("resolved_at"), "is_synthetic")


def _missing_field() -> Column:
    missing = F.lit(False)
    for c in REQUIRED_FIELDS:
        missing = missing | F.col(c).isNull()
    return missing


def _check_fields(t: DataFrame) -> DataFrame:
    """Rows with normalized and parsed fields and ``_broken``, the rules that they break."""
    t = t.select(
        "*",
        normalize_category(F.col("category")).alias("_category"),
        normalize_label(F.col("status")).alias("_status"),
        normalize_label(F.col("severity")).alias("_severity"),
        parse_number(F.col("latitude")).alias("_lat"),
        parse_number(F.col("longitude")).alias("_lon"),
        parse_iso_timestamp(F.col("created_at")).alias("_created"),
        parse_iso_timestamp(F.col("resolved_at")).alias("_resolved"))
    bad = {
        "category": ~F.coalesce(F.col("_category").isin(INTAKE_CATEGORIES), F.lit(False)),
        "coordinates": ~F.coalesce(F.col("_lat").between(*CITY_LATITUDE)
                                   & F.col("_lon").between(*CITY_LONGITUDE), F.lit(False)),
        "created_at": F.col("_created").isNull(),
        "resolution_order": F.coalesce(F.col("_resolved") < F.col("_created"), F.lit(False)),
        "severity": ~F.coalesce(F.col("_severity").isin(SEVERITIES), F.lit(False)),
        "status": ~F.coalesce(F.col("_status").isin(STATUSES), F.lit(False)),
        "status_consistency": F.coalesce(
            (F.col("_status").isin("RESOLVED", "CLOSED") & F.col("_resolved").isNull())
            | (F.col("_status").isin("OPEN", "IN_PROGRESS") & F.col("_resolved").isNotNull()), F.lit(False)),
    }
    return t.withColumn("_broken", F.array_compact(F.array(*[F.when(bad[r], F.lit(r)) for r in RULES])))


def sound_rows(feed: DataFrame) -> DataFrame:
    """Complete feed rows that break no rule, read as for staging, repeated ids included."""
    t = _check_fields(read_null_tokens(feed).where(~_missing_field()))
    return _staged(t.where(F.size("_broken") == 0))


def classify_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with normalized and parsed fields, ``disposition`` and ``failed_rules``."""
    t = read_null_tokens(feed).withColumn("_missing", _missing_field())
    present = t.where(~F.col("_missing"))
    first = present.groupBy("complaint_id").agg(F.min("ingest_seq").alias("_first_seq"))
    # Missing rows (NULL ids among them) skip the join, so NULL keys never pile up in one task.
    t = present.join(first, "complaint_id").unionByName(
        t.where(F.col("_missing")).withColumn("_first_seq", F.lit(None).cast("long")))

    t = _check_fields(t)
    duplicate = F.col("ingest_seq") != F.col("_first_seq")
    disposition = (F.when(F.col("_missing"), "missing").when(duplicate, "duplicate")
                   .when(F.size("_broken") > 0, "invalid").otherwise("valid"))
    t = t.withColumn("disposition", disposition)
    return t.withColumn("failed_rules", F.when(F.col("disposition") == "invalid", F.col("_broken"))
                        .otherwise(F.array().cast("array<string>")))


def feed_dispositions(feed: DataFrame) -> DataFrame:
    return classify_feed(feed).select("ingest_seq", "complaint_id", "disposition", "failed_rules")


def validation_report(classified: DataFrame) -> DataFrame:
    """One row of counts; the four dispositions add up to ``received``."""
    d = F.col("disposition")
    return classified.agg(
        F.count(F.lit(1)).alias("received"), F.count_if(d == "valid").alias("valid"),
        F.count_if(d == "duplicate").alias("duplicates"), F.count_if(d == "invalid").alias("invalid"),
        F.count_if(d == "missing").alias("missing"))


def staging_rows(classified: DataFrame) -> DataFrame:
    """Valid rows, typed and normalized, as they are appended to staging."""
    return _staged(classified.where(F.col("disposition") == "valid"))


def _staged(checked: DataFrame) -> DataFrame:
    return checked.select(
        "ingest_seq", "complaint_id", F.col("_created").alias("created_at"),
        F.col("_category").alias("category"), F.col("_lat").alias("latitude"), F.col("_lon").alias("longitude"),
        "ward", "description", F.col("_severity").alias("severity"), F.col("_status").alias("status"),
        "department", F.col("_resolved").alias("resolved_at"), "is_synthetic")


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Non-valid rows as received, with their disposition and broken rules."""
    return classified.where(F.col("disposition") != "valid").select(
        "ingest_seq", "source_file", "complaint_id", *[c for c in FEED_TEXT_COLUMNS if c != "source_file"],
        "is_synthetic", "disposition", "failed_rules")


def light_clean(feed: DataFrame) -> DataFrame:
    """Lighter cleaning for the batch transform: world bounds, category shape, date key, days."""
    lat, lon = parse_number(F.col("latitude")), parse_number(F.col("longitude"))
    created = parse_iso_timestamp(F.col("created_at"))
    resolved = parse_iso_timestamp(F.col("resolved_at"))
    category = F.upper(F.regexp_replace(F.trim(F.col("category")), r"[\s\-]+", "_"))
    micros = F.unix_micros(resolved) - F.unix_micros(created)
    return (feed.withColumn("latitude", lat).withColumn("longitude", lon)
            .where(F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0))
            .withColumn("category", category)
            .withColumn("created_at", created).withColumn("resolved_at", resolved)
            .withColumn("date_key", date_key(F.col("created_at")))
            .withColumn("resolution_micros", micros)
            .withColumn("resolution_time_days", micros / F.lit(float(MICROS_PER_DAY))))


def ward_daily_summary(cleaned: DataFrame) -> DataFrame:
    """Complaints and mean resolution days per ward and day (exact sum, one division)."""
    m = F.col("resolution_micros")
    return cleaned.groupBy("ward", "date_key").agg(
        F.count(F.lit(1)).alias("complaint_count"),
        F.try_divide(F.sum(m).cast("double"), F.count(m).cast("double") * F.lit(float(MICROS_PER_DAY)))
        .alias("avg_resolution_days"))


# Reference SQL (DuckDB).
def _tok(c: str) -> str:
    toks = ", ".join(f"'{t}'" for t in NULL_TOKENS)
    return f"CASE WHEN {c} IN ({toks}) THEN NULL ELSE {c} END"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _num(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({_strip(c)}, '{NUMBER_PATTERN[1:-1]}') "
            f"THEN TRY_CAST({_strip(c)} AS DOUBLE) END")


def _ts(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '{ISO_DATETIME_PATTERN[1:-2]}') "
            f"THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) END")


_TOKENED_FEED_SQL = "SELECT ingest_seq, complaint_id, is_synthetic, " + ", ".join(
    f"{_tok(c)} AS {c}" for c in FEED_TEXT_COLUMNS) + " FROM complaint_feed"

TYPED_FEED_SCAN_SQL = f"""
SELECT ingest_seq, source_file, complaint_id, {_ts('created_at')} AS created_at, category,
       {_num('latitude')} AS latitude, {_num('longitude')} AS longitude, ward, description, severity, status,
       department, {_ts('resolved_at')} AS resolved_at, is_synthetic
FROM ({_TOKENED_FEED_SQL})"""

CLASSIFIED_FEED_SQL = f"""
WITH t AS ({_TOKENED_FEED_SQL}),
m AS (SELECT t.*, (complaint_id IS NULL OR created_at IS NULL OR category IS NULL OR latitude IS NULL
                   OR longitude IS NULL OR ward IS NULL) AS is_missing FROM t),
f AS (SELECT complaint_id, min(ingest_seq) AS first_seq FROM m WHERE NOT is_missing GROUP BY complaint_id),
p AS (SELECT m.*, f.first_seq,
             regexp_replace(upper({_strip('category')}), '[\\s\\-]+', '_', 'g') AS n_category,
             upper({_strip('status')}) AS n_status, upper({_strip('severity')}) AS n_severity,
             {_num('latitude')} AS n_lat, {_num('longitude')} AS n_lon,
             {_ts('created_at')} AS n_created, {_ts('resolved_at')} AS n_resolved
      FROM m LEFT JOIN f USING (complaint_id)),
r AS (SELECT p.*, list_filter([
        CASE WHEN coalesce(n_category IN ({', '.join(f"'{c}'" for c in INTAKE_CATEGORIES)}), false) = false
             THEN 'category' END,
        CASE WHEN coalesce(n_lat BETWEEN 12.85 AND 13.10 AND n_lon BETWEEN 77.45 AND 77.75, false) = false
             THEN 'coordinates' END,
        CASE WHEN n_created IS NULL THEN 'created_at' END,
        CASE WHEN coalesce(n_resolved < n_created, false) THEN 'resolution_order' END,
        CASE WHEN coalesce(n_severity IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL'), false) = false THEN 'severity' END,
        CASE WHEN coalesce(n_status IN ('OPEN', 'IN_PROGRESS', 'RESOLVED', 'CLOSED'), false) = false
             THEN 'status' END,
        CASE WHEN coalesce((n_status IN ('RESOLVED', 'CLOSED') AND n_resolved IS NULL)
                           OR (n_status IN ('OPEN', 'IN_PROGRESS') AND n_resolved IS NOT NULL), false)
             THEN 'status_consistency' END], lambda x: x IS NOT NULL) AS rules FROM p)
SELECT r.*, CASE WHEN is_missing THEN 'missing' WHEN ingest_seq <> first_seq THEN 'duplicate'
                 WHEN len(rules) > 0 THEN 'invalid' ELSE 'valid' END AS disposition
FROM r"""

FEED_DISPOSITIONS_SQL = f"""
SELECT ingest_seq, complaint_id, disposition,
       CASE WHEN disposition = 'invalid' THEN rules ELSE []::VARCHAR[] END AS failed_rules
FROM ({CLASSIFIED_FEED_SQL})"""

FEED_VALIDATION_REPORT_SQL = f"""
SELECT count(*) AS received, count(*) FILTER (WHERE disposition = 'valid') AS valid,
       count(*) FILTER (WHERE disposition = 'duplicate') AS duplicates,
       count(*) FILTER (WHERE disposition = 'invalid') AS invalid,
       count(*) FILTER (WHERE disposition = 'missing') AS missing
FROM ({CLASSIFIED_FEED_SQL})"""

INGEST_FEED_SQL = f"""
SELECT ingest_seq, complaint_id, n_created AS created_at, n_category AS category, n_lat AS latitude,
       n_lon AS longitude, ward, description, n_severity AS severity, n_status AS status, department,
       n_resolved AS resolved_at, is_synthetic
FROM ({CLASSIFIED_FEED_SQL}) WHERE disposition = 'valid'"""

TRANSFORM_COMPLAINTS_JOB_SQL = f"""
WITH c AS (SELECT ward, {_ts('created_at')} AS created, {_ts('resolved_at')} AS resolved
           FROM complaint_feed
           WHERE {_num('latitude')} BETWEEN -90 AND 90 AND {_num('longitude')} BETWEEN -180 AND 180)
SELECT ward, CAST(strftime(created, '%Y%m%d') AS INTEGER) AS date_key, count(*) AS complaint_count,
       sum(epoch_us(resolved) - epoch_us(created))::DOUBLE
         / nullif(count(epoch_us(resolved) - epoch_us(created))::DOUBLE * 86400000000.0::DOUBLE, 0) AS avg_resolution_days
FROM c GROUP BY 1, 2"""
