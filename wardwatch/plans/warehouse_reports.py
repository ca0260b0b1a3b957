"""Warehouse reports over a table folder.

Each function takes ``(spark, root)`` where ``root`` holds the operational
tables as Parquet, builds the fact table lazily and returns the report as a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardwatch.operators import alerts as Al
from wardwatch.operators import backlog as B
from wardwatch.operators import metrics as M
from wardwatch.operators import priority as P
from wardwatch.operators import questions as Qu
from wardwatch.operators import recurrence as Rc
from wardwatch.operators import reports as Rp
from wardwatch.operators import warehouse as W
from wardwatch.plans.jobs import CurrentTables
from wardwatch.session import scratch_path
from wardwatch.sources.snapshots import SnapshotStore
from wardwatch.sources.tables import Tables


@dataclass
class Warehouse:
    tables: Tables
    dim_location: DataFrame
    facts: DataFrame

    @property
    def fact_wards(self) -> DataFrame:
        return M.facts_with_wards(self.facts, self.dim_location)

    @property
    def fact_categories(self) -> DataFrame:
        return M.facts_with_categories(self.facts, self.tables.categories)

    @property
    def fact_ward_categories(self) -> DataFrame:
        return M.facts_with_categories(self.fact_wards, self.tables.categories)


def warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The fact table and location dimension built from the operational tables."""
    t = Tables(spark, root)
    dim_loc = W.dim_location(t.locations, t.wards)
    return Warehouse(t, dim_loc, W.build_facts(t.complaints, dim_loc))


def published_warehouse(store: SnapshotStore, tables: Tables) -> Warehouse:
    """The facts and location dimension as last published, for reports that need not derive them again."""
    return Warehouse(tables, store.read("dim_location"), store.read("fact_complaints"))


def fact_table(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).facts.select(*W.FACT_COLUMNS)


def category_metrics(spark: SparkSession, root: str) -> DataFrame:
    return M.group_metrics(warehouse(spark, root).fact_categories, ["category_name"])


def ward_metrics(spark: SparkSession, root: str) -> DataFrame:
    return M.group_metrics(warehouse(spark, root).fact_wards, ["ward_code", "ward_name", "population"])


def ward_category_metrics(spark: SparkSession, root: str) -> DataFrame:
    return M.group_metrics(warehouse(spark, root).fact_ward_categories,
                           ["ward_code", "ward_name", "population", "category_name"])


def monthly_ward_counts(spark: SparkSession, root: str) -> DataFrame:
    return M.monthly_ward_counts(warehouse(spark, root).fact_wards)


def latest_ward_growth(spark: SparkSession, root: str) -> DataFrame:
    return M.latest_ward_growth(monthly_ward_counts(spark, root))


def ward_monthly_ranking(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    return M.ward_monthly_ranking(monthly_ward_counts(spark, root), limit)


def rank_wards(fw: DataFrame, integer_division: bool = True, limit: int | None = 10) -> DataFrame:
    """Wards by priority, from facts with their wards."""
    metrics = M.group_metrics(fw, ["ward_code", "ward_name", "population"])
    growth = M.latest_ward_growth(M.monthly_ward_counts(fw))
    return P.ward_priority(metrics, growth, integer_division, limit)


def ward_priority(spark: SparkSession, root: str, limit: int | None = 10) -> DataFrame:
    """Top wards by priority; frequency and population use truncating min-max scaling."""
    return rank_wards(warehouse(spark, root).fact_wards, True, limit)


def ward_priority_continuous(spark: SparkSession, root: str, limit: int | None = 10) -> DataFrame:
    """Top wards by priority with every factor scaled continuously."""
    return rank_wards(warehouse(spark, root).fact_wards, False, limit)


def category_priority(spark: SparkSession, root: str) -> DataFrame:
    return P.category_priority(category_metrics(spark, root))


def ward_category_priority(spark: SparkSession, root: str) -> DataFrame:
    return P.ward_category_priority(ward_category_metrics(spark, root))


def priority_queue(spark: SparkSession, root: str) -> DataFrame:
    return P.priority_queue(ward_category_priority(spark, root))


def dashboard_overview(spark: SparkSession, root: str) -> DataFrame:
    return M.dashboard_overview(warehouse(spark, root).facts)


def city_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.city_summary(warehouse(spark, root).facts)


def ward_summary(spark: SparkSession, root: str, ward_code: str | None = None) -> DataFrame:
    return M.ward_summary(warehouse(spark, root).fact_wards, ward_code)


def department_backlog(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse(spark, root)
    return M.department_backlog(wh.facts, wh.tables.departments)


def top_wards(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    return M.top_wards(warehouse(spark, root).fact_wards, limit)


def top_ward_names(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return M.top_ward_names(warehouse(spark, root).fact_wards, n)


def backlog_aging(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    wh = warehouse(spark, root)
    return Rp.backlog_aging(wh.facts, wh.tables.departments, as_of)


def repeat_locations(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    return Rp.repeat_locations(warehouse(spark, root).fact_wards, limit)


def sla_breaches_by_ward_category(spark: SparkSession, root: str,
                                  target_days: float = Rp.DEFAULT_TARGET_DAYS) -> DataFrame:
    return Rp.sla_breaches_by_ward_category(warehouse(spark, root).fact_ward_categories, target_days)


def approx_resolution_quantiles(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse(spark, root)
    return Rp.approx_resolution_quantiles(wh.facts, wh.tables.departments)


def approx_distinct_citizens(spark: SparkSession, root: str) -> DataFrame:
    return Rp.approx_distinct_citizens(warehouse(spark, root).fact_wards)


def citizen_repeat_reporters(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    wh = warehouse(spark, root)
    return Rp.citizen_repeat_reporters(wh.fact_wards, wh.tables.categories, as_of)


def route_questions(spark: SparkSession, root: str) -> DataFrame:
    """Analysts' questions with the rows of the report that answers each."""
    return Qu.route_questions(Tables(spark, root).questions, ward_summary(spark, root), top_ward_names(spark, root),
                              department_backlog(spark, root), category_trend(spark, root))


def category_trend(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    wh = warehouse(spark, root)
    return Rp.category_trend(wh.facts, wh.tables.categories, as_of)


def department_performance(spark: SparkSession, root: str,
                           target_days: float = Rp.DEFAULT_TARGET_DAYS) -> DataFrame:
    wh = warehouse(spark, root)
    return Rp.department_performance(wh.facts, wh.tables.departments, target_days)


def department_sla_trend(spark: SparkSession, root: str,
                         target_days: float = Rp.DEFAULT_TARGET_DAYS) -> DataFrame:
    wh = warehouse(spark, root)
    return Rp.department_sla_trend(wh.facts, wh.tables.departments, target_days)


def ward_briefs(spark: SparkSession, root: str) -> DataFrame:
    return Rp.ward_briefs(ward_summary(spark, root))


def ward_scorecard(spark: SparkSession, root: str) -> DataFrame:
    fw = warehouse(spark, root).fact_wards
    growth = M.latest_ward_growth(M.monthly_ward_counts(fw))
    metrics = M.group_metrics(fw, ["ward_code", "ward_name", "population"])
    return Rp.ward_scorecard(M.ward_summary(fw), growth, P.ward_priority(metrics, growth, True, None))


def post_load_checks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Rp.post_load_checks(t.complaints, t.locations, t.wards, t.categories, t.departments)


def complaint_profile(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse(spark, root)
    return Rp.complaint_profile(wh.facts, wh.dim_location, wh.tables.categories, wh.tables.complaints)


def backlog_history(spark: SparkSession, root: str) -> DataFrame:
    """Complaints opened, closed and still unresolved per department at the end of every day."""
    wh = warehouse(spark, root)
    return B.backlog_history(wh.tables.complaints, wh.dim_location, wh.tables.departments)


def recurring_problems(spark: SparkSession, root: str) -> DataFrame:
    """Complaints that keep coming back at one place, as one problem each."""
    wh = warehouse(spark, root)
    return Rc.recurring_problems(wh.tables.complaints, wh.dim_location, wh.tables.categories)


def sla_breach_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that a first run publishes."""
    return raise_alerts(spark, root, scratch_path(spark, "alerts"))


def raise_alerts(spark: SparkSession, root: str, store_folder: str, target_days: float = Rp.DEFAULT_TARGET_DAYS,
                 as_of: datetime | None = None) -> DataFrame:
    """Append alerts for complaints that no earlier run alerted to the store's ``sla_alerts``; returns the new ones."""
    store = SnapshotStore(spark, store_folder)
    t = CurrentTables(store, Tables(spark, root))
    alerts = Al.sla_breach_alerts(t.complaints, W.dim_location(t.locations, t.wards), t.categories, t.departments, target_days, as_of)
    raised = store.read("sla_alerts")
    store.append("sla_alerts", alerts if raised is None else alerts.join(raised.select("complaint_id"), "complaint_id", "left_anti"))
    return store.read_latest_part("sla_alerts")
