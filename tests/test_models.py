"""Forecast, segmentation and anomaly scoring on inputs whose answer is known."""

from __future__ import annotations

import pytest

from builders import C, casual_row, hours_row, make_inputs, org_row
from hourscope.config import DEFAULT_CONFIG
from hourscope.plans.models import cost_center_features, overtime_anomaly_model, segment_cost_centers, trend_forecast
from hourscope.plans.reports import ReportPeriods
from hourscope.sources.inputs import read_table


def test_trend_forecast_is_exact_on_a_line(spark):
    rows = [("A", i, 0.05 + 0.002 * i) for i in range(20)] + [("B", i, 0.03) for i in range(5)]
    series = spark.createDataFrame(rows, "director string, _idx int, rate double")
    fc = {(r.director, r._idx): r.forecast for r in trend_forecast(series, "director", "rate", 13).collect()}
    assert fc[("A", 19)] == pytest.approx(0.05 + 0.002 * 20)
    assert fc[("B", 4)] == pytest.approx(0.03)
    assert fc[("A", 0)] == pytest.approx(0.05)


def test_segments_separate_distinct_profiles(spark):
    rows = []
    for i in range(30):
        rows.append((f"lo{i}", 0.01 + i * 1e-4, 0.02, 0.0))
        rows.append((f"ot{i}", 0.20 + i * 1e-4, 0.02, 0.0))
        rows.append((f"cs{i}", 0.01 + i * 1e-4, 0.02, 0.40))
    df = spark.createDataFrame(rows, "cost_center string, overtime_rate double, sick_rate double, casual_share double")
    seg = {r.cost_center: r.segment for r in segment_cost_centers(df, k=3).collect()}
    groups = [{seg[f"{p}{i}"] for i in range(30)} for p in ("lo", "ot", "cs")]
    assert all(len(g) == 1 for g in groups) and len(set.union(*groups)) == 3


def test_anomaly_scores_need_enough_history(spark, data_root):
    scored = overtime_anomaly_model(spark, f"{data_root}/sf0.001").collect()
    assert scored
    for r in scored:
        if r.history_periods < 8 or not r.baseline_sd:
            assert r.score is None and not r.is_anomaly
        else:
            assert r.is_anomaly == (abs(r.score) >= 3)


def test_features_count_each_line_once_and_in_one_scope(spark, data_root):
    calendar = read_table(spark, f"{data_root}/sf0.001", "fiscal_calendar")
    inputs = make_inputs(
        spark, calendar,
        hours=[hours_row(101, 80), hours_row(104, 20), hours_row(206, 5), hours_row(101, 999, site="900")],
        casual=[casual_row(productive=10), casual_row(productive=999, site="900")],
        org=[org_row(), org_row(sub_program="Ward B")],
    )
    periods = ReportPeriods(spark, calendar, DEFAULT_CONFIG)
    row = cost_center_features(inputs, DEFAULT_CONFIG, periods, year_periods=39).first()
    assert (row.cost_center, float(row.productive_hours)) == (C, 100.0)
    assert [row.overtime_rate, row.sick_rate, row.casual_share] == pytest.approx([0.2, 0.05, 0.1])
