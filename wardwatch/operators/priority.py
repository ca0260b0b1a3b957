"""Explainable priority scores for wards, categories and ward-category pairs.

A score is a weighted sum of factors in 0..1. Factors are normalized across
the groups being ranked; the group tables have one row per ward or pair, so
their whole-table minima and maxima come from a one-row aggregate that is
joined back, never from a window over the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.numeric import ratio, round_half_up
from wardwatch.operators.metrics import (
    CATEGORY_METRICS_SQL, LATEST_WARD_GROWTH_SQL, WARD_CATEGORY_METRICS_SQL, WARD_METRICS_SQL,
    _round_sql)

# Ward priority weights: severity, frequency, growth, repeats, population, delay.
WARD_WEIGHTS = {"severity": 0.30, "frequency": 0.20, "growth": 0.15,
                "repeat": 0.15, "population": 0.10, "delay": 0.10}
# Category priority weights: mean severity, relative frequency, repeat rate, relative resolution time.
CATEGORY_WEIGHTS = {"severity": 0.40, "frequency": 0.30, "repeat": 0.20, "resolution": 0.10}
# Lower bounds of the priority bands, highest first; anything lower is LOW.
PRIORITY_BANDS = [("CRITICAL", 0.65), ("HIGH", 0.60), ("MEDIUM", 0.55)]


def weighted_score(factors: dict[str, Column], weights: dict[str, float], null_as_zero: bool) -> Column:
    """Sum of weight x factor in the weights' order; a NULL factor adds 0 or nulls the score."""
    total = None
    for name, weight in weights.items():
        f = factors[name]
        term = F.lit(weight) * (F.coalesce(f, F.lit(0.0)) if null_as_zero else f)
        total = term if total is None else total + term
    return total


def _extremes(df: DataFrame, cols: list[str]) -> DataFrame:
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}")]
    return df.agg(*aggs)


def minmax_normalize(col: str, integer_division: bool) -> Column:
    """``(x - min) / (max - min)`` over the table; NULL when max = min or x is NULL.

    With ``integer_division`` the quotient is truncated toward zero, which
    gives 1 for the maximum and 0 for every other value.
    """
    x, lo, hi = F.col(col), F.col(f"_min_{col}"), F.col(f"_max_{col}")
    q = F.try_divide((x - lo).cast("double"), (hi - lo).cast("double"))
    q = F.when(hi != lo, q)
    return F.floor(q).cast("double") if integer_division else q


def ward_priority(metrics: DataFrame, growth: DataFrame, integer_division: bool = True,
                  limit: int | None = 10) -> DataFrame:
    """Rank wards by the weighted priority score; ``limit=None`` keeps every ward."""
    g = growth.select("ward_code", F.col("growth_pct").alias("growth"))
    t = metrics.join(g, "ward_code", "left").withColumn("growth", F.coalesce("growth", F.lit(0.0)))
    norm_cols = ["complaint_count", "population", "growth", "avg_resolution_days"]
    t = t.crossJoin(F.broadcast(_extremes(t, norm_cols)))
    factors = {
        "severity": F.col("avg_severity_score"),
        "frequency": minmax_normalize("complaint_count", integer_division),
        "growth": minmax_normalize("growth", False),
        "repeat": F.col("repeat_rate"),
        "population": minmax_normalize("population", integer_division),
        "delay": minmax_normalize("avg_resolution_days", False),
    }
    t = t.select("ward_code", "ward_name", "growth", "avg_severity_score", "repeat_rate",
                 *[factors[k].alias(f"_f_{k}") for k in ("frequency", "population", "delay")],
                 round_half_up(weighted_score(factors, WARD_WEIGHTS, True), 3).alias("priority_score"))
    out = t.select(
        "ward_code", "ward_name", "priority_score",
        F.coalesce(round_half_up(F.col("avg_severity_score"), 3), F.lit(0.0)).alias("severity_score"),
        F.coalesce(round_half_up(F.col("_f_frequency"), 3), F.lit(0.0)).alias("frequency_score"),
        F.coalesce(round_half_up(F.col("growth"), 1), F.lit(0.0)).alias("growth_pct"),
        F.coalesce(round_half_up(F.lit(100.0) * F.col("repeat_rate"), 2), F.lit(0.0)).alias("repeat_rate_percent"),
        F.coalesce(round_half_up(F.col("_f_population"), 3), F.lit(0.0)).alias("population_score"),
        F.coalesce(round_half_up(F.col("_f_delay"), 3), F.lit(0.0)).alias("delay_score"),
    ).withColumn("priority_score", F.coalesce("priority_score", F.lit(0.0)))
    out = out.orderBy(F.desc("priority_score"), "ward_code")
    return out.limit(limit) if limit is not None else out


def _category_style_priority(metrics: DataFrame, keys: list[str]) -> DataFrame:
    t = metrics.crossJoin(F.broadcast(metrics.agg(F.max("complaint_count").alias("_max_count"),
                                                  F.max("avg_resolution_days").alias("_max_days"))))
    factors = {
        "severity": F.col("avg_severity_score"),
        "frequency": ratio(F.col("complaint_count"), F.col("_max_count")),
        "repeat": F.col("repeat_rate"),
        "resolution": ratio(F.col("avg_resolution_days"), F.col("_max_days")),
    }
    return t.select(
        *keys, "complaint_count",
        round_half_up(F.col("avg_severity_score"), 3).alias("severity_score"),
        round_half_up(F.lit(100.0) * F.col("repeat_rate"), 2).alias("repeat_rate_percent"),
        round_half_up(F.col("avg_resolution_days"), 2).alias("avg_resolution_days"),
        round_half_up(weighted_score(factors, CATEGORY_WEIGHTS, False), 3).alias("priority_score"))


def category_priority(category_metrics: DataFrame) -> DataFrame:
    """Priority per category; any NULL factor or zero maximum makes the score NULL."""
    return _category_style_priority(category_metrics, ["category_name"])


def ward_category_priority(ward_category_metrics: DataFrame) -> DataFrame:
    """Category priority per ward and category, maxima over all pairs, plus complaints per 10,000."""
    scored = _category_style_priority(
        ward_category_metrics, ["ward_code", "ward_name", "category_name", "population"])
    per10k = round_half_up(F.try_divide(F.col("complaint_count").cast("double") * F.lit(10000.0),
                                        F.col("population").cast("double")), 2)
    return scored.select("ward_code", "ward_name", "category_name", "population", "complaint_count",
                         per10k.alias("complaints_per_10000"), "severity_score", "repeat_rate_percent",
                         "avg_resolution_days", "priority_score")


def priority_level(score: Column) -> Column:
    expr = F.lit("LOW")
    for label, bound in reversed(PRIORITY_BANDS):
        expr = F.when(score >= F.lit(bound), F.lit(label)).otherwise(expr)
    return expr


def priority_queue(ward_category_prio: DataFrame) -> DataFrame:
    """Every ward-category pair banded CRITICAL/HIGH/MEDIUM/LOW; a NULL score is LOW."""
    return ward_category_prio.drop("population").withColumn(
        "priority_level", priority_level(F.col("priority_score")))


# Reference SQL (DuckDB).
def _minmax_sql(col: str, integer_division: bool) -> str:
    q = (f"CASE WHEN max({col}) OVER () <> min({col}) OVER () THEN "
         f"({col} - min({col}) OVER ())::DOUBLE / (max({col}) OVER () - min({col}) OVER ())::DOUBLE END")
    return f"floor({q})" if integer_division else q


def ward_priority_sql(integer_division: bool, limit: int | None = 10) -> str:
    return f"""
WITH m AS ({WARD_METRICS_SQL}), g AS ({LATEST_WARD_GROWTH_SQL}),
t AS (SELECT m.*, coalesce(g.growth_pct, 0.0) AS growth FROM m LEFT JOIN g USING (ward_code)),
n AS (SELECT t.*, {_minmax_sql('complaint_count', integer_division)} AS f_freq,
             {_minmax_sql('population', integer_division)} AS f_pop,
             {_minmax_sql('growth', False)} AS f_growth,
             {_minmax_sql('avg_resolution_days', False)} AS f_delay FROM t),
s AS (SELECT n.*, 0.30::DOUBLE * coalesce(avg_severity_score, 0.0) + 0.20::DOUBLE * coalesce(f_freq, 0.0)
                  + 0.15::DOUBLE * coalesce(f_growth, 0.0) + 0.15::DOUBLE * coalesce(repeat_rate, 0.0)
                  + 0.10::DOUBLE * coalesce(f_pop, 0.0) + 0.10::DOUBLE * coalesce(f_delay, 0.0) AS raw FROM n)
SELECT ward_code, ward_name, coalesce({_round_sql('raw', 3)}, 0.0) AS priority_score,
       coalesce({_round_sql('avg_severity_score', 3)}, 0.0) AS severity_score,
       coalesce({_round_sql('f_freq', 3)}, 0.0) AS frequency_score,
       coalesce({_round_sql('growth', 1)}, 0.0) AS growth_pct,
       coalesce({_round_sql('100.0::DOUBLE * repeat_rate', 2)}, 0.0) AS repeat_rate_percent,
       coalesce({_round_sql('f_pop', 3)}, 0.0) AS population_score,
       coalesce({_round_sql('f_delay', 3)}, 0.0) AS delay_score
FROM s ORDER BY priority_score DESC, ward_code {f'LIMIT {limit}' if limit is not None else ''}"""


WARD_PRIORITY_SQL = ward_priority_sql(True)
WARD_PRIORITY_CONTINUOUS_SQL = ward_priority_sql(False)


def _category_style_sql(keys: str, metrics_sql: str) -> str:
    return f"""
SELECT {keys}, complaint_count,
       {_round_sql('avg_severity_score', 3)} AS severity_score,
       {_round_sql('100.0::DOUBLE * repeat_rate', 2)} AS repeat_rate_percent,
       {_round_sql('avg_resolution_days', 2)} AS avg_resolution_days,
       {_round_sql('''0.40::DOUBLE * avg_severity_score
         + 0.30::DOUBLE * (complaint_count::DOUBLE / nullif(max(complaint_count) OVER (), 0)::DOUBLE)
         + 0.20::DOUBLE * repeat_rate
         + 0.10::DOUBLE * (avg_resolution_days / nullif(max(avg_resolution_days) OVER (), 0.0))''', 3)}
         AS priority_score
FROM ({metrics_sql})"""


CATEGORY_PRIORITY_SQL = _category_style_sql("category_name", CATEGORY_METRICS_SQL)

WARD_CATEGORY_PRIORITY_SQL = f"""
SELECT ward_code, ward_name, category_name, population, complaint_count,
       {_round_sql('complaint_count::DOUBLE * 10000.0::DOUBLE / nullif(population, 0)::DOUBLE', 2)}
         AS complaints_per_10000,
       severity_score, repeat_rate_percent, avg_resolution_days, priority_score
FROM ({_category_style_sql('ward_code, ward_name, category_name, population', WARD_CATEGORY_METRICS_SQL)})"""

PRIORITY_QUEUE_SQL = f"""
SELECT ward_code, ward_name, category_name, complaint_count, complaints_per_10000, severity_score,
       repeat_rate_percent, avg_resolution_days, priority_score,
       CASE WHEN priority_score >= 0.65 THEN 'CRITICAL' WHEN priority_score >= 0.60 THEN 'HIGH'
            WHEN priority_score >= 0.55 THEN 'MEDIUM' ELSE 'LOW' END AS priority_level
FROM ({WARD_CATEGORY_PRIORITY_SQL})"""
