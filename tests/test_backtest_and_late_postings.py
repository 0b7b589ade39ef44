"""Walk-forward backtest against a brute-force fit; late-posting impact against point-in-time runs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourscope.config import DEFAULT_CONFIG
from hourscope.plans.models import backtest_forecasts
from hourscope.plans.refresh import late_posting_impact, point_in_time_frame
from hourscope.plans.reports import overtime_report_frame
from hourscope.sources.inputs import read_inputs


def _brute_forecast(points: dict[int, float], t: int, history: int) -> float:
    xs = [i for i in sorted(points) if t - history < i <= t]
    ys = [points[i] for i in xs]
    if len(xs) >= 2 and len(set(xs)) >= 2:
        slope, intercept = np.polyfit(np.array(xs, float), np.array(ys, float), 1)
        value = slope * (t + 1) + intercept
    else:
        value = float(np.mean(ys))
    return max(value, 0.0)


def test_backtest_matches_brute_force(spark):
    # Made-up series: a clean line, a noisy series with gaps, a single point and a NULL key.
    rng = np.random.default_rng(3)
    series = {"line": {i: 0.02 + 0.001 * i for i in range(10, 40)},
              "noisy": {i: float(abs(0.05 + rng.normal(0, 0.02))) for i in range(5, 40) if i % 7 != 3},
              "single": {30: 0.04},
              None: {i: 0.1 - 0.003 * i for i in range(20, 40)}}
    rows = [(k, i, v) for k, pts in series.items() for i, v in pts.items()]
    df = spark.createDataFrame(rows, "director string, _idx int, rate double")
    first, last, history = 25, 39, 13
    got = {r.director: r for r in backtest_forecasts(df, "director", "rate", first, last, history).collect()}
    for key, pts in series.items():
        errs_t, errs_n = [], []
        for t in sorted(pts):
            if first <= t + 1 <= last and (t + 1) in pts:
                errs_t.append(abs(_brute_forecast(pts, t, history) - pts[t + 1]))
                errs_n.append(abs(pts[t] - pts[t + 1]))
        if not errs_t:
            assert key not in got
            continue
        r = got[key]
        assert r.forecasts == len(errs_t)
        assert r.trend_mae == pytest.approx(np.mean(errs_t), abs=1e-9)
        assert r.naive_mae == pytest.approx(np.mean(errs_n), abs=1e-9)
        assert r.trend_better == (np.mean(errs_t) < np.mean(errs_n))


def _top_totals(report, measure):
    rows = report.where(F.col("level") == "TOP").groupBy("fiscal_year", "fiscal_period").agg(
        F.sum(measure).alias("m"), F.sum("productive_hours").alias("p")).collect()
    return {(r.fiscal_year, r.fiscal_period): (r.m, r.p) for r in rows}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_posting_impact_equals_point_in_time_runs(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    impact = [r for r in late_posting_impact(spark, data_dir).collect() if r.report == "overtime"]
    assert impact
    assert any(r.first_rate is not None for r in impact)
    inputs = read_inputs(spark, data_dir)
    latest = _top_totals(overtime_report_frame(spark, inputs, DEFAULT_CONFIG), "overtime_hours")
    # The oldest, a middle and the newest reporting period, each against its own first-close run.
    impact.sort(key=lambda r: (r.fiscal_year, r.fiscal_period))
    for r in {id(x): x for x in (impact[0], impact[len(impact) // 2], impact[-1])}.values():
        key = (r.fiscal_year, r.fiscal_period)
        close = r.close_at
        assert close == dt.datetime.combine(close.date(), dt.time())
        first = _top_totals(point_in_time_frame(spark, inputs, DEFAULT_CONFIG, close), "overtime_hours")
        f_m, f_p = first.get(key, (None, None))
        assert r.first_measure_hours == pytest.approx(f_m) if f_m is not None else r.first_measure_hours is None
        assert r.first_productive_hours == pytest.approx(f_p) if f_p is not None else r.first_productive_hours is None
        l_m, l_p = latest.get(key, (None, None))
        assert r.latest_measure_hours == pytest.approx(l_m) if l_m is not None else r.latest_measure_hours is None
        assert r.latest_productive_hours == pytest.approx(l_p) if l_p is not None else r.latest_productive_hours is None
        late = (inputs.pay_hours.where((F.col("fiscal_year") == key[0]) & (F.col("fiscal_period") == key[1])
                                       & (F.col("posted_at") >= F.lit(close)))
                .select("posting_id").distinct().count())
        assert r.late_postings == late
