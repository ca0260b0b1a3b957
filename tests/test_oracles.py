"""Every query with reference SQL matches it on the small and the odd table folders."""

from __future__ import annotations

import pytest

from tests.conftest import duck_views
from tests.helpers import rows_of, sql_rows
from wardwatch.operators import alerts as Al
from wardwatch.operators import backlog as B
from wardwatch.operators import changes as C
from wardwatch.operators import features as Fe
from wardwatch.operators import hotspot_priority as Hp
from wardwatch.operators import hotspots as H
from wardwatch.operators import kpis as K
from wardwatch.operators import loads as L
from wardwatch.operators import metrics as M
from wardwatch.operators import priority as P
from wardwatch.operators import questions as Qu
from wardwatch.operators import recurrence as Rc
from wardwatch.operators import reconciliation as Rn
from wardwatch.operators import reports as Rp
from wardwatch.operators import scoring as S
from wardwatch.operators import validation as V
from wardwatch.operators import warehouse as W
from wardwatch.plans import events as Ev
from wardwatch.plans import intake as I
from wardwatch.plans import jobs as J
from wardwatch.plans import modelling as Mo
from wardwatch.plans import warehouse_reports as R
from wardwatch.streaming import dispatch as D
from wardwatch.streaming import events as E

CASES = {
    "facts": (R.fact_table, W.FACTS_SQL),
    "category_metrics": (R.category_metrics, M.CATEGORY_METRICS_SQL),
    "ward_metrics": (R.ward_metrics, M.WARD_METRICS_SQL),
    "ward_category_metrics": (R.ward_category_metrics, M.WARD_CATEGORY_METRICS_SQL),
    "monthly_ward_counts": (R.monthly_ward_counts, M.MONTHLY_WARD_COUNTS_SQL),
    "latest_ward_growth": (R.latest_ward_growth, M.LATEST_WARD_GROWTH_SQL),
    "ward_monthly_ranking": (R.ward_monthly_ranking, M.WARD_MONTHLY_RANKING_SQL),
    "ward_priority": (R.ward_priority, P.WARD_PRIORITY_SQL),
    "ward_priority_continuous": (R.ward_priority_continuous, P.WARD_PRIORITY_CONTINUOUS_SQL),
    "category_priority": (R.category_priority, P.CATEGORY_PRIORITY_SQL),
    "ward_category_priority": (R.ward_category_priority, P.WARD_CATEGORY_PRIORITY_SQL),
    "priority_queue": (R.priority_queue, P.PRIORITY_QUEUE_SQL),
    "dashboard_overview": (R.dashboard_overview, M.DASHBOARD_OVERVIEW_SQL),
    "city_summary": (R.city_summary, M.CITY_SUMMARY_SQL),
    "ward_summary": (R.ward_summary, M.WARD_SUMMARY_SQL),
    "department_backlog": (R.department_backlog, M.DEPARTMENT_BACKLOG_SQL),
    "top_wards": (R.top_wards, M.TOP_WARDS_SQL),
    "top_ward_names": (R.top_ward_names, M.TOP_WARD_NAMES_SQL),
    "backlog_aging": (R.backlog_aging, Rp.BACKLOG_AGING_SQL),
    "repeat_locations": (R.repeat_locations, Rp.REPEAT_LOCATIONS_SQL),
    "sla_breaches": (R.sla_breaches_by_ward_category, Rp.SLA_BREACHES_SQL),
    "citizen_repeat_reporters": (R.citizen_repeat_reporters, Rp.CITIZEN_REPEAT_REPORTERS_SQL),
    "route_questions": (R.route_questions, Qu.ROUTE_QUESTIONS_SQL),
    "category_trend": (R.category_trend, Rp.CATEGORY_TREND_SQL),
    "department_performance": (R.department_performance, Rp.DEPARTMENT_PERFORMANCE_SQL),
    "ward_briefs": (R.ward_briefs, Rp.WARD_BRIEFS_SQL),
    "department_sla_trend": (R.department_sla_trend, Rp.DEPARTMENT_SLA_TREND_SQL),
    "ward_scorecard": (R.ward_scorecard, Rp.WARD_SCORECARD_SQL),
    "post_load_checks": (R.post_load_checks, Rp.POST_LOAD_CHECKS_SQL),
    "typed_feed_scan": (I.typed_feed_scan, V.TYPED_FEED_SCAN_SQL),
    "feed_dispositions": (I.feed_dispositions, V.FEED_DISPOSITIONS_SQL),
    "feed_validation_report": (I.feed_validation_report, V.FEED_VALIDATION_REPORT_SQL),
    "ingest_feed": (I.ingest_feed, V.INGEST_FEED_SQL),
    "ward_daily_summary": (I.ward_daily_summary, V.TRANSFORM_COMPLAINTS_JOB_SQL),
    "upsert_wards": (I.upsert_wards, L.UPSERT_WARDS_SQL),
    "load_locations": (I.load_locations, L.LOAD_LOCATIONS_SQL),
    "load_staged_complaints": (I.load_staged_complaints, L.load_staged_complaints_sql(V.INGEST_FEED_SQL)),
    "append_submissions": (I.append_submissions, L.APPEND_SUBMISSIONS_SQL),
    "lookup_complaints": (I.lookup_complaints, L.LOOKUP_COMPLAINTS_SQL),
    "open_complaints_page": (I.open_complaints_page, L.OPEN_COMPLAINTS_PAGE_SQL),
    "apply_status_changes": (I.apply_status_changes, C.APPLY_STATUS_CHANGES_SQL),
    "rejected_status_changes": (I.rejected_status_changes, C.REJECTED_STATUS_CHANGES_SQL),
    "build_features": (Mo.feature_table, Fe.BUILD_FEATURES_SQL),
    "validate_scoring_requests": (Mo.validate_scoring_requests, S.VALIDATE_SCORING_REQUESTS_SQL),
    "predict_severity": (Mo.predict_severity, S.PREDICT_SEVERITY_SQL),
    "predict_resolution": (Mo.predict_resolution, S.PREDICT_RESOLUTION_SQL),
    "predict_chained": (Mo.predict_chained, S.PREDICT_CHAINED_SQL),
    "prediction_summary": (Mo.prediction_summary, S.PREDICTION_SUMMARY_SQL),
    "classification_report": (Mo.classification_report, S.classification_sql(Fe.BUILD_FEATURES_SQL)),
    "regression_metrics": (Mo.regression_metrics, S.regression_sql(Fe.BUILD_FEATURES_SQL)),
    "merge_predictions": (Mo.merge_predictions, W.MERGE_PREDICTIONS_SQL),
    "high_risk_complaints": (Mo.high_risk_complaints, W.HIGH_RISK_COMPLAINTS_SQL),
    "detect_hotspots": (Mo.detect_hotspots, H.hotspot_labels_sql(Fe.FEATURE_CONTEXT_SQL)),
    "hotspot_report": (Mo.hotspot_report, H.hotspot_report_sql(H.hotspot_labels_sql(Fe.FEATURE_CONTEXT_SQL))),
    "hotspot_geo_table": (Mo.hotspot_geo_table, H.hotspot_labels_sql(Fe.FEATURE_CONTEXT_SQL)),
    "emerging_hotspots": (Mo.emerging_hotspots, H.emerging_hotspots_sql(Fe.FEATURE_CONTEXT_SQL)),
    "hotspot_priority": (Mo.hotspot_priority, Hp.hotspot_priority_sql(H.hotspot_labels_sql(Fe.FEATURE_CONTEXT_SQL), W.facts_sql(located=False))),
    "daily_refresh_run": (J.daily_refresh_run, J.daily_refresh_sql()),
    "backlog_history": (R.backlog_history, B.BACKLOG_HISTORY_SQL),
    "reconcile_feed": (I.reconcile_feed, Rn.RECONCILE_FEED_SQL),
    "refresh_kpi_tables": (J.refresh_kpi_tables, K.KPI_TABLE_SQL),
    "recurring_problems": (R.recurring_problems, Rc.RECURRING_PROBLEMS_SQL),
    "sla_breach_alerts": (R.sla_breach_alerts, Al.SLA_BREACH_ALERTS_SQL),
    "reopened_complaints": (I.reopened_complaints, C.REOPENED_COMPLAINTS_SQL),
    "stream_dispatch": (Ev.stream_dispatch, D.STREAM_DISPATCH_SQL),
    "stream_event_rejects": (Ev.stream_event_rejects, E.STREAM_EVENT_REJECTS_SQL),
    "stream_ward_severity_counts": (Ev.stream_ward_severity_counts, E.STREAM_WARD_SEVERITY_COUNTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    query, sql = CASES[name]
    df = query(spark, root)
    cols, expected = sql_rows(duck_views(root), sql)
    assert df.columns == cols
    assert rows_of(df) == expected
