"""Scoring requests, rule-based predictors, evaluation metrics and baselines.

Requests are validated as a table (every failing field listed) and scored with fixed rules, for
when no model is saved (``models.score_requests`` uses saved ones). Batches of predictions are summarized. Metrics come from a small confusion table or a
single aggregate, so only a handful of rows ever reach one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.operators.validation import SEVERITIES

# Number fields of scoring requests and the range each must fall in (None: no upper bound).
NUMBER_RULES = {
    "repeat_count": (0, None), "category_30d_count": (0, None), "ward_30d_count": (0, None),
    "ward_workload": (0, None), "description_length": (0, None), "hour_of_day": (0, 23),
    "day_of_week": (0, 6), "month": (1, 12),
}
NUMBER_DEFAULTS = {name: (1 if name == "month" else 0) for name in NUMBER_RULES}
# Per request kind: required text fields and checked number fields.
KIND_RULES = {
    "severity": (["category", "ward_code"],
                 ["repeat_count", "category_30d_count", "ward_30d_count", "ward_workload", "description_length",
                  "hour_of_day"]),
    "resolution": (["category", "department", "severity", "ward_code"],
                   ["repeat_count", "description_length", "hour_of_day", "day_of_week", "month", "ward_workload"]),
    "chained": (["category", "department", "ward_code"], list(NUMBER_RULES)),
}
# Days by severity when no resolution model is available; anything else gets the default.
FALLBACK_DAYS = {"LOW": 3.0, "MEDIUM": 6.0, "HIGH": 10.0, "CRITICAL": 15.0}
FALLBACK_DAYS_DEFAULT = 6.0
# Repeat counts at which the no-model rule raises severity.
CRITICAL_REPEATS, HIGH_REPEATS = 5, 2


def with_number_defaults(requests: DataFrame) -> DataFrame:
    """NULL numbers become their defaults (0, month 1)."""
    return requests.select(*[F.coalesce(F.col(c), F.lit(NUMBER_DEFAULTS[c])).alias(c) if c in NUMBER_RULES
                             else F.col(c) for c in requests.columns])


def _failed_fields(kind: str) -> Column:
    texts, numbers = KIND_RULES[kind]
    checks = [F.when(F.col(t).isNull(), F.lit(t)) for t in texts]
    if kind == "resolution":
        checks.append(F.when(F.col("severity").isNotNull() & ~F.col("severity").isin(SEVERITIES), F.lit("severity")))
    for n in numbers:
        lo, hi = NUMBER_RULES[n]
        bad = F.col(n) < lo if hi is None else ~F.col(n).between(lo, hi)
        checks.append(F.when(bad, F.lit(n)))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))


def validate_scoring_requests(requests: DataFrame) -> DataFrame:
    """Defaults applied, then ``valid`` and the sorted list of ``failed`` fields."""
    t = with_number_defaults(requests)
    failed = F.array(F.lit("kind"))
    for kind in reversed(list(KIND_RULES)):
        failed = F.when(F.col("kind") == kind, _failed_fields(kind)).otherwise(failed)
    return t.withColumn("failed", failed).withColumn("valid", F.size("failed") == 0)


def severity_rule(repeat_count: Column) -> Column:
    """No-model severity: CRITICAL from 5 repeats, HIGH from 2, else MEDIUM."""
    return (F.when(repeat_count >= CRITICAL_REPEATS, "CRITICAL").when(repeat_count >= HIGH_REPEATS, "HIGH")
            .otherwise("MEDIUM"))


def days_rule(severity: Column) -> Column:
    """No-model resolution days by severity."""
    expr = F.lit(FALLBACK_DAYS_DEFAULT)
    for label, days in FALLBACK_DAYS.items():
        expr = F.when(severity == label, F.lit(days)).otherwise(expr)
    return expr


def predict_severity(checked: DataFrame) -> DataFrame:
    rows = checked.where((F.col("kind") == "severity") & F.col("valid"))
    return rows.select("request_id", severity_rule(F.col("repeat_count")).alias("predicted_severity"))


def predict_resolution(checked: DataFrame) -> DataFrame:
    rows = checked.where((F.col("kind") == "resolution") & F.col("valid"))
    return rows.select("request_id", days_rule(F.col("severity")).alias("predicted_resolution_days"))


def predict_chained(checked: DataFrame) -> DataFrame:
    """Severity by the no-model rule, then days from that predicted severity."""
    rows = checked.where((F.col("kind") == "chained") & F.col("valid"))
    sev = severity_rule(F.col("repeat_count"))
    return rows.select("request_id", sev.alias("predicted_severity"),
                       days_rule(sev).alias("predicted_resolution_days"))


def prediction_summary(predictions: DataFrame) -> DataFrame:
    """Count per predicted class, with statistics of all predicted days on every row."""
    d = F.col("predicted_resolution_days")
    stats = predictions.agg(
        F.count(d).alias("days_count"), F.avg(d).alias("days_mean"), F.stddev_samp(d).alias("days_std"),
        F.min(d).alias("days_min"), F.percentile(d, [0.25, 0.5, 0.75]).alias("_q"), F.max(d).alias("days_max"))
    classes = predictions.groupBy("predicted_severity").agg(F.count(F.lit(1)).alias("class_count"))
    return classes.crossJoin(F.broadcast(stats)).select(
        "predicted_severity", "class_count", "days_count", "days_mean", "days_std", "days_min",
        F.col("_q")[0].alias("days_q1"), F.col("_q")[1].alias("days_median"), F.col("_q")[2].alias("days_q3"),
        "days_max")


def _safe_div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(pairs: DataFrame) -> DataFrame:
    """Per-label precision, recall, F1 and support, then accuracy, macro and weighted averages.

    ``pairs`` has ``actual`` and ``predicted``; it is reduced to a confusion
    table first, so the report's arithmetic runs on at most labels² rows.
    """
    conf = pairs.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    act = conf.groupBy(F.col("actual").alias("label")).agg(F.sum("n").alias("support"))
    pred = conf.groupBy(F.col("predicted").alias("label")).agg(F.sum("n").alias("_pred"))
    tp = conf.where(F.col("actual") == F.col("predicted")).select(F.col("actual").alias("label"),
                                                                 F.col("n").alias("_tp"))
    labels = act.select("label").unionByName(pred.select("label")).distinct()
    t = labels.join(act, "label", "left").join(pred, "label", "left").join(tp, "label", "left").na.fill(
        0, ["support", "_pred", "_tp"])
    p = _safe_div(F.col("_tp"), F.col("_pred"))
    r = _safe_div(F.col("_tp"), F.col("support"))
    per = t.select("label", p.alias("precision"), r.alias("recall"), "support", "_tp")
    per = per.withColumn("f1_score", _safe_div(F.lit(2.0) * F.col("precision") * F.col("recall"),
                                              F.col("precision") + F.col("recall")))
    totals = per.agg(F.sum("support").alias("_all"), F.sum("_tp").alias("_correct"),
                     F.avg("precision").alias("_mp"), F.avg("recall").alias("_mr"), F.avg("f1_score").alias("_mf"),
                     *[F.sum(F.col(m) * F.col("support")).alias(f"_w_{m}") for m in ("precision", "recall", "f1_score")])
    acc = _safe_div(F.col("_correct"), F.col("_all"))
    summary = totals.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1_score"), F.col("_all").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), F.col("_mp").alias("precision"), F.col("_mr").alias("recall"),
                 F.col("_mf").alias("f1_score"), F.col("_all").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), _safe_div(F.col("_w_precision"), F.col("_all")).alias("precision"),
                 _safe_div(F.col("_w_recall"), F.col("_all")).alias("recall"),
                 _safe_div(F.col("_w_f1_score"), F.col("_all")).alias("f1_score"), F.col("_all").alias("support")),
    )).alias("r")).select("r.*")
    return per.select("label", "precision", "recall", "f1_score", "support").unionByName(summary)


def regression_metrics(pairs: DataFrame) -> DataFrame:
    """``n, mae, rmse, r2`` of ``predicted`` against ``actual`` in one pass of sums."""
    a, p = F.col("actual"), F.col("predicted")
    s = pairs.agg(F.count(F.lit(1)).alias("n"), F.sum(F.abs(a - p)).alias("_abs"),
                  F.sum((a - p) * (a - p)).alias("_sq"), F.var_pop(a).alias("_variance"))
    n = F.col("n").cast("double")
    sst = F.col("_variance") * n
    return s.select("n", (F.col("_abs") / n).alias("mae"), F.sqrt(F.col("_sq") / n).alias("rmse"),
                    (F.lit(1.0) - F.try_divide(F.col("_sq"), F.when(sst != 0, sst))).alias("r2"))


def most_frequent_label(train: DataFrame, label_col: str = "severity") -> DataFrame:
    """One row: the commonest training label, ties to the alphabetically first."""
    counts = train.groupBy(label_col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.min_by(label_col, F.struct(-F.col("_n"), F.col(label_col))).alias("predicted"))


def baseline_most_frequent(split: DataFrame) -> DataFrame:
    sev = split.where(F.col("task") == "severity")
    top = most_frequent_label(sev.where(~F.col("is_test")))
    return sev.where(F.col("is_test")).crossJoin(F.broadcast(top)).select(
        "complaint_id", F.col("severity").alias("actual"), "predicted")


def baseline_mean(split: DataFrame) -> DataFrame:
    res = split.where(F.col("task") == "resolution")
    mean = res.where(~F.col("is_test")).agg(F.avg("resolution_time_days").alias("predicted"))
    return res.where(F.col("is_test")).crossJoin(F.broadcast(mean)).select(
        "complaint_id", F.col("resolution_time_days").alias("actual"), "predicted")


# Reference SQL (DuckDB).
def _num_sql(c: str) -> str:
    return f"coalesce({c}, {NUMBER_DEFAULTS[c]})"


def _failed_sql(kind: str) -> str:
    texts, numbers = KIND_RULES[kind]
    checks = [f"CASE WHEN {t} IS NULL THEN '{t}' END" for t in texts]
    if kind == "resolution":
        checks.append("CASE WHEN severity IS NOT NULL AND severity NOT IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL') "
                      "THEN 'severity' END")
    for n in numbers:
        lo, hi = NUMBER_RULES[n]
        cond = f"{_num_sql(n)} < {lo}" if hi is None else f"{_num_sql(n)} NOT BETWEEN {lo} AND {hi}"
        checks.append(f"CASE WHEN {cond} THEN '{n}' END")
    return f"list_sort(list_distinct(list_filter([{', '.join(checks)}], lambda x: x IS NOT NULL)))"


VALIDATE_SCORING_REQUESTS_SQL = f"""
SELECT request_id, kind, len(failed) = 0 AS valid, failed FROM (
  SELECT request_id, kind,
         CASE kind WHEN 'severity' THEN {_failed_sql('severity')} WHEN 'resolution' THEN {_failed_sql('resolution')}
                   WHEN 'chained' THEN {_failed_sql('chained')} ELSE ['kind'] END AS failed
  FROM scoring_requests)"""

_VALID_SQL = f"""SELECT r.*, v.valid FROM scoring_requests r JOIN ({VALIDATE_SCORING_REQUESTS_SQL}) v USING (request_id)"""
_SEV_RULE_SQL = "CASE WHEN coalesce(repeat_count, 0) >= 5 THEN 'CRITICAL' WHEN coalesce(repeat_count, 0) >= 2 THEN 'HIGH' ELSE 'MEDIUM' END"


def _days_sql(col: str) -> str:
    return (f"CASE {col} WHEN 'LOW' THEN 3.0 WHEN 'MEDIUM' THEN 6.0 WHEN 'HIGH' THEN 10.0 "
            f"WHEN 'CRITICAL' THEN 15.0 ELSE 6.0 END::DOUBLE")


PREDICT_SEVERITY_SQL = f"""SELECT request_id, {_SEV_RULE_SQL} AS predicted_severity
FROM ({_VALID_SQL}) WHERE kind = 'severity' AND valid"""
PREDICT_RESOLUTION_SQL = f"""SELECT request_id, {_days_sql('severity')} AS predicted_resolution_days
FROM ({_VALID_SQL}) WHERE kind = 'resolution' AND valid"""
PREDICT_CHAINED_SQL = f"""SELECT request_id, {_SEV_RULE_SQL} AS predicted_severity,
       {_days_sql(_SEV_RULE_SQL)} AS predicted_resolution_days
FROM ({_VALID_SQL}) WHERE kind = 'chained' AND valid"""
PREDICTION_SUMMARY_SQL = f"""
WITH p AS ({PREDICT_CHAINED_SQL}),
s AS (SELECT count(predicted_resolution_days) AS days_count, avg(predicted_resolution_days) AS days_mean,
             stddev_samp(predicted_resolution_days) AS days_std, min(predicted_resolution_days) AS days_min,
             quantile_cont(predicted_resolution_days, 0.25) AS days_q1,
             quantile_cont(predicted_resolution_days, 0.5) AS days_median,
             quantile_cont(predicted_resolution_days, 0.75) AS days_q3, max(predicted_resolution_days) AS days_max
      FROM p)
SELECT predicted_severity, count(*) AS class_count, any_value(days_count) AS days_count,
       any_value(days_mean) AS days_mean, any_value(days_std) AS days_std, any_value(days_min) AS days_min,
       any_value(days_q1) AS days_q1, any_value(days_median) AS days_median, any_value(days_q3) AS days_q3,
       any_value(days_max) AS days_max
FROM p, s GROUP BY predicted_severity"""


def classification_sql(features_sql: str) -> str:
    pairs = f"""SELECT severity AS actual, {_SEV_RULE_SQL} AS predicted FROM ({features_sql}) WHERE severity IS NOT NULL"""
    return f"""
WITH pr AS ({pairs}),
lab AS (SELECT actual AS label FROM pr UNION SELECT predicted FROM pr),
per AS (SELECT label,
               coalesce((SELECT count(*) FROM pr WHERE actual = label AND predicted = label)::DOUBLE
                        / nullif((SELECT count(*) FROM pr WHERE predicted = label), 0), 0.0) AS precision,
               coalesce((SELECT count(*) FROM pr WHERE actual = label AND predicted = label)::DOUBLE
                        / nullif((SELECT count(*) FROM pr WHERE actual = label), 0), 0.0) AS recall,
               (SELECT count(*) FROM pr WHERE actual = label) AS support FROM lab),
f AS (SELECT per.*, coalesce(2.0 * precision * recall / nullif(precision + recall, 0.0), 0.0) AS f1_score FROM per),
acc AS (SELECT count(*) FILTER (WHERE actual = predicted)::DOUBLE / count(*) AS a, count(*) AS n FROM pr)
SELECT label, precision, recall, f1_score, support FROM f
UNION ALL SELECT 'accuracy', a, a, a, n FROM acc
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1_score), (SELECT n FROM acc) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1_score * support) / sum(support), (SELECT n FROM acc) FROM f"""


def regression_sql(features_sql: str) -> str:
    return f"""
WITH pr AS (SELECT resolution_time_days AS actual, {_days_sql('severity')} AS predicted
            FROM ({features_sql}) WHERE resolution_time_days IS NOT NULL)
SELECT count(*) AS n, avg(abs(actual - predicted)) AS mae, sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse,
       1.0 - sum((actual - predicted) * (actual - predicted))
             / nullif(sum((actual - (SELECT avg(actual) FROM pr)) * (actual - (SELECT avg(actual) FROM pr))), 0.0) AS r2
FROM pr"""
