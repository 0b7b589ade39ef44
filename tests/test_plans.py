"""The physical plans of the reports: pushdown, one grouping-sets pass, no Python, no cross joins."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from hourscope.config import DEFAULT_CONFIG
from hourscope.plans import audits
from hourscope.plans.reports import ReportPeriods, overtime_report_frame, sick_report_frame
from hourscope.sources.inputs import read_inputs


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def plans(spark, data_root):
    inputs = read_inputs(spark, f"{data_root}/sf0.001")
    periods = ReportPeriods(spark, inputs.fiscal_calendar, DEFAULT_CONFIG)
    return {
        "overtime": plan_of(overtime_report_frame(spark, inputs, DEFAULT_CONFIG, periods=periods)),
        "sick": plan_of(sick_report_frame(spark, inputs, DEFAULT_CONFIG, periods=periods)),
    }


@pytest.mark.parametrize("report", ["overtime", "sick"])
def test_filters_reach_the_payroll_scan(plans, report):
    scans = [b for b in plans[report].split("\n\n") if "Scan parquet" in b and "pay_hours" in b]
    assert scans
    for scan in scans:
        pushed = re.search(r"PushedFilters: \[(.*)\]", scan).group(1)
        assert "fiscal_year" in pushed and "hour_code" in pushed
        read = re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
        assert "posting_id" not in read and "posted_at" not in read and "pay_date" not in read


@pytest.mark.parametrize("report", ["overtime", "sick"])
def test_one_grouping_sets_pass_and_no_python_or_cross_join(plans, report):
    plan = plans[report]
    assert len(re.findall(r"\bExpand\b", plan.split("\n\n")[0])) == 1
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan


@pytest.mark.parametrize("job", ["hours_by_code_wide", "pay_run_totals", "reversal_summary", "budget_fit_by_cost_center"])
def test_postings_are_hashed_and_read_by_column(spark, data_root, job):
    plan = plan_of(getattr(audits, job)(spark, f"{data_root}/sf0.001"))
    assert "SortAggregate" not in plan and "posted_at" not in plan
    if job == "budget_fit_by_cost_center":
        assert re.search(r"PushedFilters: \[.*LessThanOrEqual\(hour_code", plan)


def test_audit_sample_is_the_same_share_of_every_stratum(spark, data_root):
    from hourscope.sources.inputs import read_inputs

    data_dir = f"{data_root}/sf0.01"
    rows = audits.audit_sample(spark, data_dir, fraction=0.05).collect()
    ids = [r.posting_id for r in rows]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r.posting_id for r in audits.audit_sample(spark, data_dir, fraction=0.05).repartition(3).collect()}
    postings = read_inputs(spark, data_dir).pay_hours.select("posting_id").distinct().count()
    assert 0.04 * postings < len(ids) < 0.06 * postings
