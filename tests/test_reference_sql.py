"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import duck, duck_rows, same_rows, spark_rows
from hourscope.plans import analytics, audits, ingest, refresh, reports, stages
from hourscope.plans import reference_sql as R
from hourscope.streaming import period_hours

CASES = {
    "reporting_periods": (stages.reporting_periods, R.REPORTING_PERIODS),
    "scoped_hours": (stages.scoped_hours, R.SCOPED_HOURS),
    "productive_hours": (stages.productive_hours, R.PRODUCTIVE_HOURS),
    "overtime_hours": (stages.overtime_hours, R.OVERTIME_HOURS),
    "sick_hours": (stages.sick_hours, R.SICK_HOURS),
    "casual_totals": (stages.casual_totals, R.CASUAL_TOTALS),
    "overtime_detail": (stages.overtime_detail, R.OVERTIME_DETAIL),
    "sick_detail": (stages.sick_detail, R.SICK_DETAIL),
    "assign_owners": (stages.assign_owners, R.ASSIGN_OWNERS),
    "owner_hierarchy": (stages.owner_hierarchy, R.OWNER_HIERARCHY),
    "unit_dimension": (stages.unit_dimension, R.UNIT_DIMENSION),
    "stage_snapshot": (stages.stage_snapshot, R.OVERTIME_DETAIL),
    "level_top": (reports.level_top, R.LEVEL_TOP),
    "level_middle": (reports.level_middle, R.LEVEL_MIDDLE),
    "level_bottom": (reports.level_bottom, R.LEVEL_BOTTOM),
    "overtime_rollup": (reports.overtime_rollup, R.OVERTIME_ROLLUP),
    "sick_rollup": (reports.sick_rollup, R.SICK_ROLLUP),
    "overtime_report": (reports.overtime_report, R.OVERTIME_REPORT),
    "sick_report": (reports.sick_report, R.SICK_REPORT),
    "overtime_report_strict": (reports.overtime_report_strict, R.OVERTIME_REPORT_STRICT),
    "sick_report_strict": (reports.sick_report_strict, R.SICK_REPORT_STRICT),
    "overtime_rate_net_of_casual": (reports.overtime_rate_net_of_casual, R.OVERTIME_RATE_NET_OF_CASUAL),
    "budget_variance": (analytics.budget_variance, R.BUDGET_VARIANCE),
    "rolling_overtime_rate": (analytics.rolling_overtime_rate, R.ROLLING_OVERTIME_RATE),
    "year_to_date_rates": (analytics.year_to_date_rates, R.YEAR_TO_DATE_RATES),
    "rate_change": (analytics.rate_change, R.RATE_CHANGE),
    "program_rates": (analytics.program_rates, R.PROGRAM_RATES),
    "site_rates": (analytics.site_rates, R.SITE_RATES),
    "casual_share": (analytics.casual_share, R.CASUAL_SHARE),
    "overtime_streaks": (analytics.overtime_streaks, R.OVERTIME_STREAKS),
    "top_cost_centers_by_director": (analytics.top_cost_centers_by_director, R.TOP_COST_CENTERS_BY_DIRECTOR),
    "overtime_outliers": (analytics.overtime_outliers, R.OVERTIME_OUTLIERS),
    "budget_rate_report": (analytics.budget_rate_report, R.BUDGET_RATE_REPORT),
    "budget_rate_rollup": (analytics.budget_rate_rollup, R.BUDGET_RATE_ROLLUP),
    "manager_span": (analytics.manager_span, R.MANAGER_SPAN),
    "pay_run_totals": (audits.pay_run_totals, R.PAY_RUN_TOTALS),
    "unresolved_hours_audit": (audits.unresolved_hours_audit, R.UNRESOLVED_HOURS_AUDIT),
    "grain_multiplication_audit": (audits.grain_multiplication_audit, R.GRAIN_MULTIPLICATION_AUDIT),
    "casual_orphan_audit": (audits.casual_orphan_audit, R.CASUAL_ORPHAN_AUDIT),
    "calendar_validation": (audits.calendar_validation, R.CALENDAR_VALIDATION),
    "posting_lag_profile": (audits.posting_lag_profile, R.POSTING_LAG_PROFILE),
    "code_text_audit": (audits.code_text_audit, R.CODE_TEXT_AUDIT),
    "reversal_summary": (audits.reversal_summary, R.REVERSAL_SUMMARY),
    "dedup_postings": (audits.dedup_postings, R.DEDUP_POSTINGS),
    "hot_cost_center_profile": (audits.hot_cost_center_profile, R.HOT_COST_CENTER_PROFILE),
    "approx_heavy_cost_centers": (audits.approx_heavy_cost_centers, R.APPROX_HEAVY_COST_CENTERS),
    "casual_employee_summary": (audits.casual_employee_summary, R.CASUAL_EMPLOYEE_SUMMARY),
    "casual_cross_program_staff": (audits.casual_cross_program_staff, R.CASUAL_CROSS_PROGRAM_STAFF),
    "hours_by_code_wide": (audits.hours_by_code_wide, R.HOURS_BY_CODE_WIDE),
    "budget_fit_by_cost_center": (audits.budget_fit_by_cost_center, R.BUDGET_FIT_BY_COST_CENTER),
    "period_coverage": (audits.period_coverage, R.PERIOD_COVERAGE),
    "load_dimensions": (audits.load_dimensions, R.LOAD_DIMENSIONS),
    "workforce_reports_refresh": (refresh.workforce_reports_refresh, R.WORKFORCE_REPORTS_REFRESH),
    "level_totals_check": (refresh.level_totals_check, R.LEVEL_TOTALS_CHECK),
    "point_in_time_overtime_report": (refresh.point_in_time_overtime_report, R.POINT_IN_TIME_OVERTIME_REPORT),
    "overtime_restatements": (refresh.overtime_restatements, R.OVERTIME_RESTATEMENTS),
    "ingest_pay_hours": (ingest.ingest_pay_hours, R.INGEST_PAY_HOURS),
    "ingest_casual_hours": (ingest.ingest_casual_hours, R.INGEST_CASUAL_HOURS),
    "upsert_pay_hours": (ingest.upsert_pay_hours, R.UPSERT_PAY_HOURS),
    "stream_period_hours": (period_hours.stream_period_hours, R.STREAM_PERIOD_HOURS),
    "stream_closed_period_hours": (period_hours.stream_closed_period_hours, R.STREAM_CLOSED_PERIOD_HOURS),
}

# The odd tables carry NULLs, repeated rows and repeated keys; the report chain is checked on them too.
ODD = ["scoped_hours", "overtime_detail", "sick_detail", "assign_owners", "overtime_rollup", "sick_rollup",
       "overtime_report", "sick_report", "overtime_report_strict", "sick_report_strict", "casual_share",
       "unresolved_hours_audit", "casual_orphan_audit", "code_text_audit", "dedup_postings", "load_dimensions",
       "manager_span"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {}


def _check(spark, data_dir, connections, name):
    fn, sql = CASES[name]
    con = connections.setdefault(data_dir, duck(data_dir))
    mismatch = same_rows(spark_rows(fn(spark, data_dir)), duck_rows(con, sql))
    assert mismatch is None, f"{name}: {mismatch}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, connections, name):
    _check(spark, f"{data_root}/sf0.001", connections, name)


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_sql_on_odd_rows(spark, data_root, connections, name):
    _check(spark, f"{data_root}/odd", connections, name)
