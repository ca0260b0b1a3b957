"""Ordered status and severity changes applied to complaints.

Per complaint, changes apply in ``(seq, change_id)`` order. A change is
rejected for an unknown complaint, a role without the right, a value outside
its domain, or reopening a CLOSED complaint; an accepted change sets its
non-NULL fields, and entering RESOLVED stamps ``resolved_at``.

The state a change sees depends only on earlier changes' statuses, so it is
computed with running window expressions instead of a sequential loop (per
complaint and sequence bucket, with the earlier buckets' last values carried
in, so one long history does not land in a single task):

* the state is CLOSED exactly when the last domain-valid, non-OPEN status
  before the change (or the starting status) is CLOSED, because every OPEN
  after a CLOSED is rejected and every OPEN after anything else is applied;
* the state is RESOLVED exactly when the last domain-valid status before the
  change (or the starting status) is RESOLVED.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.time import elapsed_days
from wardwatch.operators.sequence import rows_before, running_max
from wardwatch.operators.validation import SEVERITIES, STATUSES

# Roles allowed to change a complaint.
ALLOWED_ROLES = ["ANALYST", "ADMIN", "DEPARTMENT_OFFICER"]
REJECT_REASONS = ["unknown_complaint", "role", "bad_value", "closed_to_open"]
# Changes per window partition: a complaint's history is cut into buckets of this many sequence numbers.
SEQ_BUCKET = 1024


def classify_changes(complaints: DataFrame, changes: DataFrame) -> DataFrame:
    """Every change with ``accepted``, ``reason`` and whether it stamps ``resolved_at``."""
    start = complaints.select("complaint_id", F.col("status").alias("_start_status"),
                              F.col("severity").alias("_start_severity"),
                              F.col("resolved_at").alias("_start_resolved"), F.lit(True).alias("_known"))
    t = changes.join(start, "complaint_id", "left")
    status, severity = F.col("status"), F.col("severity")
    known = F.coalesce("_known", F.lit(False))
    role_ok = F.coalesce(F.col("role").isin(ALLOWED_ROLES), F.lit(False))
    value_ok = ((status.isNull() | F.coalesce(status.isin(STATUSES), F.lit(False)))
                & (severity.isNull() | F.coalesce(severity.isin(SEVERITIES), F.lit(False))))
    t = t.withColumn("_static_ok", known & role_ok & value_ok) \
        .withColumn("_bucket", (F.col("seq") / F.lit(SEQ_BUCKET)).cast("long"))
    valid_status = F.when(F.col("_static_ok") & status.isNotNull(), status)
    settled = F.when(valid_status != "OPEN", valid_status)
    # Last values before each change inside its (complaint, seq bucket) ...
    local = (Window.partitionBy("complaint_id", "_bucket").orderBy("seq", "change_id")
             .rowsBetween(Window.unboundedPreceding, -1))
    t = t.select("*", F.last(settled, ignorenulls=True).over(local).alias("_loc_settled"),
                 F.last(valid_status, ignorenulls=True).over(local).alias("_loc_status"))
    # ... and carried in from the complaint's earlier buckets, via a per-bucket summary.
    order = F.struct("seq", "change_id")
    summary = t.groupBy("complaint_id", "_bucket").agg(
        F.max_by(settled, F.when(settled.isNotNull(), order)).alias("_b_settled"),
        F.max_by(valid_status, F.when(valid_status.isNotNull(), order)).alias("_b_status"))
    earlier = Window.partitionBy("complaint_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("complaint_id", "_bucket",
                           F.last("_b_settled", ignorenulls=True).over(earlier).alias("_c_settled"),
                           F.last("_b_status", ignorenulls=True).over(earlier).alias("_c_status"))
    t = t.join(carry, ["complaint_id", "_bucket"], "left").select(
        "*",
        F.coalesce("_loc_settled", "_c_settled",
                   F.when(F.col("_start_status") != "OPEN", F.col("_start_status"))).alias("_last_settled"),
        F.coalesce("_loc_status", "_c_status", "_start_status").alias("_last_status"))
    closed_to_open = F.col("_static_ok") & (status == "OPEN") & (F.col("_last_settled") == "CLOSED")
    reason = (F.when(~known, "unknown_complaint").when(~role_ok, "role").when(~value_ok, "bad_value")
              .when(closed_to_open, "closed_to_open"))
    t = t.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    stamps = F.col("accepted") & (status == "RESOLVED") & ~F.coalesce(F.col("_last_status") == "RESOLVED", F.lit(False))
    return t.withColumn("stamps_resolved", stamps)


def apply_status_changes(classified: DataFrame) -> DataFrame:
    """The state of each known complaint with at least one change, after all its changes."""
    order = F.struct("seq", "change_id")
    acc = F.col("accepted")
    return (classified.where(F.col("_known")).groupBy("complaint_id").agg(
        F.first("_start_status").alias("_s0"), F.first("_start_severity").alias("_v0"),
        F.first("_start_resolved").alias("_r0"),
        F.max_by("status", F.when(acc & F.col("status").isNotNull(), order)).alias("_s"),
        F.max_by("severity", F.when(acc & F.col("severity").isNotNull(), order)).alias("_v"),
        F.max_by("changed_at", F.when(F.col("stamps_resolved"), order)).alias("_r"),
        F.count_if(acc).cast("int").alias("changes_applied"))
        .select("complaint_id", F.coalesce("_s", "_s0").alias("status"), F.coalesce("_v", "_v0").alias("severity"),
                F.coalesce("_r", "_r0").alias("resolved_at"), "changes_applied"))


def rejected_status_changes(classified: DataFrame) -> DataFrame:
    return classified.where(~F.col("accepted")).select("change_id", "complaint_id", "reason")


def reopened_complaints(classified: DataFrame) -> DataFrame:
    """Accepted changes that took a resolved or closed complaint back to work, numbered per complaint.

    The complaint's resolution time just before a change is that of its last change that set one, or the time it came with.
    """
    # An OPEN after a CLOSED is always rejected, so the complaint is still closed after it.
    before = F.when(F.col("_last_settled") == "CLOSED", F.lit("CLOSED")).otherwise(F.col("_last_status"))
    stamp = F.when(F.col("stamps_resolved"), F.struct("seq", "change_id", "changed_at"))
    t = running_max(classified.where(F.col("accepted")).withColumn("old_status", before), ["complaint_id"], ["seq", "change_id"],
                    (F.col("seq") / F.lit(SEQ_BUCKET)).cast("long"), stamp, "_stamp")
    t = t.where(F.col("status").isin("OPEN", "IN_PROGRESS") & F.col("old_status").isin("RESOLVED", "CLOSED"))
    t = rows_before(t, ["complaint_id"], "seq", "change_id", "_earlier", SEQ_BUCKET)
    resolved, reopened = F.coalesce("_stamp.changed_at", "_start_resolved"), F.col("changed_at")
    return t.select("change_id", "complaint_id", (F.col("_earlier") + 1).cast("int").alias("reopening"), "old_status",
                    F.col("status").alias("new_status"), resolved.alias("resolved_at"), reopened.alias("reopened_at"),
                    F.when(resolved <= reopened, elapsed_days(reopened, resolved)).alias("days_to_reopen"))


def updated_complaints(complaints: DataFrame, applied: DataFrame) -> DataFrame:
    """The complaint table with changed rows replaced by their new state."""
    a = applied.select("complaint_id", F.col("status").alias("_s"), F.col("severity").alias("_v"),
                       F.col("resolved_at").alias("_r"), F.lit(True).alias("_changed"))
    t = complaints.join(a, "complaint_id", "left")
    changed = F.coalesce("_changed", F.lit(False))
    return t.select(*[F.when(changed, F.col(src)).otherwise(F.col(c)).alias(c) if src else F.col(c)
                      for c, src in [(c, {"status": "_s", "severity": "_v", "resolved_at": "_r"}.get(c))
                                     for c in complaints.columns]])


# Reference SQL (DuckDB): a recursive walk over each complaint's ordered changes,
# independent of the window rewrite above.
_OK = """(ch.role IN ('ANALYST', 'ADMIN', 'DEPARTMENT_OFFICER')
          AND (ch.status IS NULL OR ch.status IN ('OPEN', 'IN_PROGRESS', 'RESOLVED', 'CLOSED'))
          AND (ch.severity IS NULL OR ch.severity IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL')))"""
_ACCEPT = f"(coalesce({_OK}, false) AND NOT coalesce(st.status = 'CLOSED' AND ch.status = 'OPEN', false))"

CHANGE_WALK_SQL = f"""
WITH RECURSIVE ch AS (
  SELECT s.*, row_number() OVER (PARTITION BY complaint_id ORDER BY seq, change_id) AS n
  FROM status_changes s WHERE complaint_id IN (SELECT complaint_id FROM complaints)),
st AS (
  SELECT c.complaint_id, CAST(0 AS BIGINT) AS n, c.status, c.severity, c.resolved_at, 0 AS applied,
         CAST(NULL AS BIGINT) AS change_id, CAST(NULL AS VARCHAR) AS reason
  FROM complaints c WHERE c.complaint_id IN (SELECT complaint_id FROM ch)
  UNION ALL
  SELECT st.complaint_id, ch.n,
         CASE WHEN {_ACCEPT} THEN coalesce(ch.status, st.status) ELSE st.status END,
         CASE WHEN {_ACCEPT} THEN coalesce(ch.severity, st.severity) ELSE st.severity END,
         CASE WHEN {_ACCEPT} AND ch.status = 'RESOLVED' AND st.status IS DISTINCT FROM 'RESOLVED'
              THEN ch.changed_at ELSE st.resolved_at END,
         st.applied + CASE WHEN {_ACCEPT} THEN 1 ELSE 0 END,
         ch.change_id,
         CASE WHEN NOT coalesce(ch.role IN ('ANALYST', 'ADMIN', 'DEPARTMENT_OFFICER'), false) THEN 'role'
              WHEN NOT coalesce({_OK}, false) THEN 'bad_value'
              WHEN st.status = 'CLOSED' AND ch.status = 'OPEN' THEN 'closed_to_open' END
  FROM st JOIN ch ON ch.complaint_id = st.complaint_id AND ch.n = st.n + 1)
SELECT * FROM st"""

APPLY_STATUS_CHANGES_SQL = f"""
WITH w AS ({CHANGE_WALK_SQL})
SELECT complaint_id, status, severity, resolved_at, CAST(applied AS INTEGER) AS changes_applied
FROM w WHERE (complaint_id, n) IN (SELECT complaint_id, max(n) FROM w GROUP BY complaint_id)"""

REJECTED_STATUS_CHANGES_SQL = f"""
WITH w AS ({CHANGE_WALK_SQL})
SELECT change_id, complaint_id, reason FROM w WHERE reason IS NOT NULL
UNION ALL
SELECT change_id, complaint_id, 'unknown_complaint' FROM status_changes
WHERE complaint_id NOT IN (SELECT complaint_id FROM complaints)"""

REOPENED_COMPLAINTS_SQL = f"""
WITH w AS ({CHANGE_WALK_SQL}),
r AS (SELECT c.change_id, c.complaint_id, c.n, b.status AS old_status, s.status AS new_status, b.resolved_at, s.changed_at AS reopened_at
      FROM w c JOIN w b ON b.complaint_id = c.complaint_id AND b.n = c.n - 1 JOIN status_changes s ON s.change_id = c.change_id
      WHERE c.reason IS NULL AND s.status IN ('OPEN', 'IN_PROGRESS') AND b.status IN ('RESOLVED', 'CLOSED'))
SELECT change_id, complaint_id, CAST(row_number() OVER (PARTITION BY complaint_id ORDER BY n) AS INTEGER) AS reopening, old_status, new_status,
       resolved_at, reopened_at,
       CASE WHEN resolved_at <= reopened_at THEN (epoch_us(reopened_at) - epoch_us(resolved_at)) / 86400000000.0::DOUBLE END AS days_to_reopen
FROM r"""
