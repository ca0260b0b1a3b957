"""Analysts' questions in free text: which report answers each, joined with that report's rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.operators.metrics import DEPARTMENT_BACKLOG_SQL, TOP_WARD_NAMES_SQL, WARD_SUMMARY_SQL
from wardwatch.operators.reports import CATEGORY_TREND_SQL

# 'ward', white space of any kind (the last four are ASCII separators), and a number.
WARD_NUMBER = r"ward[\p{IsWhite_Space}\x1C-\x1F]*([0-9]+)"
# After the ward number, the first report with one of its words in the question is taken.
REPORT_WORDS = {
    "top_hotspots": ["hotspot", "worst affected"],
    "department_backlog": ["backlog", "department"],
    "category_trend": ["trend", "increasing", "increased"],
}
ANSWER_COLUMNS = {"subject": "string", "complaints": "long", "critical": "long", "backlog": "long", "avg_resolution_days": "double",
                  "previous_count": "long", "growth_pct": "double"}


def _ward_code(number: Column) -> Column:
    digits = F.regexp_replace(number, "^0+", "")
    return F.concat(F.lit("W"), F.when(F.length(digits) < 3, F.lpad(digits, 3, "0")).otherwise(digits))


def classify_questions(questions: DataFrame) -> DataFrame:
    """``question_id, tool, ward_code``: the report that answers each question, NULL when none does."""
    text = F.lower("text")
    number = F.regexp_extract(text, WARD_NUMBER, 1)
    tool = F.when(number != "", "ward_summary")
    for name, words in REPORT_WORDS.items():
        tool = tool.when(reduce(Column.__or__, [text.contains(w) for w in words]), name)
    return questions.select("question_id", tool.alias("tool"), F.when(number != "", _ward_code(number)).alias("ward_code"))


def _answers(report: DataFrame, tool: str, names: dict[str, str]) -> DataFrame:
    """A report's rows in the columns of an answer; ``names`` gives the report's column for each that it has."""
    columns = [(F.col(names[c]) if c in names else F.lit(None)).cast(kind).alias(c) for c, kind in ANSWER_COLUMNS.items()]
    ward = F.col("ward_code") if tool == "ward_summary" else F.lit(None).cast("string")
    return report.select(F.lit(tool).alias("_tool"), ward.alias("_ward"), *columns)


def route_questions(questions: DataFrame, ward_summary: DataFrame, top_ward_names: DataFrame, department_backlog: DataFrame,
                    category_trend: DataFrame) -> DataFrame:
    """One row per question and row of the report that answers it; unanswered questions keep one row.

    The reports have a row per ward, department or category, which are reference tables of fixed size,
    so they are broadcast and the questions are not shuffled.
    """
    answers = (
        _answers(ward_summary, "ward_summary", {"subject": "ward_name", "complaints": "complaints", "critical": "critical",
                                                "backlog": "backlog", "avg_resolution_days": "avg_resolution_days"})
        .unionByName(_answers(top_ward_names, "top_hotspots", {"subject": "ward_name", "complaints": "complaint_count"}))
        .unionByName(_answers(department_backlog, "department_backlog", {"subject": "department_name", "backlog": "backlog"}))
        .unionByName(_answers(category_trend, "category_trend", {"subject": "category_name", "complaints": "current_count",
                                                                 "previous_count": "previous_count", "growth_pct": "growth_pct"})))
    answered = (F.col("tool") == F.col("_tool")) & F.col("ward_code").eqNullSafe(F.col("_ward"))
    return classify_questions(questions).join(F.broadcast(answers), answered, "left").drop("_tool", "_ward")


# Reference SQL (DuckDB).
ROUTE_QUESTIONS_SQL = rf"""
WITH n AS (SELECT question_id, lower(text) AS t,
                  regexp_extract(lower(text), 'ward[\s\p{{Z}}\x{{0B}}\x{{85}}\x{{1C}}-\x{{1F}}]*([0-9]+)', 1) AS num FROM questions),
q AS (SELECT question_id,
             CASE WHEN num <> '' THEN 'ward_summary'
                  WHEN t LIKE '%hotspot%' OR t LIKE '%worst affected%' THEN 'top_hotspots'
                  WHEN t LIKE '%backlog%' OR t LIKE '%department%' THEN 'department_backlog'
                  WHEN t LIKE '%trend%' OR t LIKE '%increasing%' OR t LIKE '%increased%' THEN 'category_trend' END AS tool,
             CASE WHEN num <> '' THEN 'W' || CASE WHEN length(ltrim(num, '0')) < 3 THEN lpad(ltrim(num, '0'), 3, '0')
                                                  ELSE ltrim(num, '0') END END AS ward_code FROM n),
a AS (SELECT 'ward_summary' AS tool, ward_code, ward_name AS subject, complaints, critical, backlog,
             avg_resolution_days::DOUBLE AS avg_resolution_days, NULL::BIGINT AS previous_count, NULL::DOUBLE AS growth_pct
      FROM ({WARD_SUMMARY_SQL})
      UNION ALL SELECT 'top_hotspots', NULL, ward_name, complaint_count, NULL, NULL, NULL, NULL, NULL FROM ({TOP_WARD_NAMES_SQL})
      UNION ALL SELECT 'department_backlog', NULL, department_name, NULL, NULL, backlog, NULL, NULL, NULL FROM ({DEPARTMENT_BACKLOG_SQL})
      UNION ALL SELECT 'category_trend', NULL, category_name, current_count, NULL, NULL, NULL, previous_count, growth_pct::DOUBLE
      FROM ({CATEGORY_TREND_SQL}))
SELECT q.question_id, q.tool, q.ward_code, a.subject, a.complaints, a.critical, a.backlog, a.avg_resolution_days, a.previous_count,
       a.growth_pct
FROM q LEFT JOIN a ON q.tool = a.tool AND q.ward_code IS NOT DISTINCT FROM a.ward_code"""
