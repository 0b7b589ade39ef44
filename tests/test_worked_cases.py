"""Hand-computed cases for the report rules (hours, joins, owners, levels)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import C, PERIOD, YEAR, casual_row, hours_row, make_inputs, org_row
from hourscope.config import DEFAULT_CONFIG, OwnerOverride
from hourscope.operators import hours as H
from hourscope.operators.periods import reporting_periods
from hourscope.plans.reports import overtime_report_frame, overtime_rollup_frame, sick_rollup_frame


@pytest.fixture(scope="module")
def calendar(spark, data_root):
    from hourscope.sources.inputs import read_table

    return read_table(spark, f"{data_root}/sf0.001", "fiscal_calendar").cache()


def one(df, level="TOP"):
    rows = [r for r in df.collect() if r.level == level]
    assert len(rows) == 1, rows
    return rows[0]


def test_h1_basic(spark, calendar):
    i = make_inputs(spark, calendar,
                    [hours_row(101, 80, 90), hours_row(104, 20, 10), hours_row(206, 8, 5), hours_row(200, 50, 50)],
                    [casual_row(productive=30, sick=1, overtime=2)])
    ot = overtime_rollup_frame(i, DEFAULT_CONFIG)
    for lv in ("TOP", "MIDDLE", "BOTTOM"):
        r = one(ot, lv)
        assert (r.overtime_hours, r.productive_hours, r.overtime_rate) == (20.0, 100.0, 0.2)
        assert (r.budget_overtime_hours, r.casual_productive_hours, r.budget_productive_hours) == (10.0, 30.0, 100.0)
    st = one(sick_rollup_frame(i, DEFAULT_CONFIG))
    assert (st.sick_hours, st.productive_hours, st.sick_rate) == (7.0, 70.0, 0.1)
    assert (st.budget_sick_hours, st.casual_productive_hours, st.budget_productive_hours) == (5.0, 30.0, 100.0)


def test_h2_productive_only(spark, calendar):
    i = make_inputs(spark, calendar, [hours_row(199, 40)])
    assert one(overtime_rollup_frame(i, DEFAULT_CONFIG)).overtime_rate == 0.0
    assert one(sick_rollup_frame(i, DEFAULT_CONFIG)).sick_rate == 0.0
    detail = H.sick_detail(i, DEFAULT_CONFIG).collect()
    assert detail[0].casual_productive_hours == 0 and detail[0].casual_sick_hours is None


def test_h3_no_productive_row(spark, calendar):
    i = make_inputs(spark, calendar, [hours_row(206, 8)], [casual_row(productive=5)])
    assert overtime_rollup_frame(i, DEFAULT_CONFIG).count() == 0
    assert sick_rollup_frame(i, DEFAULT_CONFIG).count() == 0


def test_h4_zero_denominator(spark, calendar):
    i = make_inputs(spark, calendar, [hours_row(101, 10), hours_row(206, 2)], [casual_row(productive=10, sick=0)])
    r = one(sick_rollup_frame(i, DEFAULT_CONFIG))
    assert (r.sick_hours, r.productive_hours, r.sick_rate) == (2.0, 0.0, 0.0)


def test_h5_negative_net(spark, calendar):
    i = make_inputs(spark, calendar, [hours_row(101, 10)], [casual_row(productive=15, sick=1)])
    r = one(sick_rollup_frame(i, DEFAULT_CONFIG))
    assert (r.sick_hours, r.productive_hours) == (-1.0, -5.0)
    assert r.sick_rate == pytest.approx(0.2)


def test_h6_null_sub_program(spark, calendar):
    hours = [hours_row(101, 30), hours_row(104, 10), hours_row(206, 4)]
    i = make_inputs(spark, calendar, hours, org=[org_row(sub_program=None)])
    r = one(overtime_rollup_frame(i, DEFAULT_CONFIG))
    assert (r.overtime_hours, r.productive_hours, r.overtime_rate) == (0.0, 40.0, 0.0)
    s = one(sick_rollup_frame(i, DEFAULT_CONFIG))
    assert (s.sick_hours, s.productive_hours, s.sick_rate) == (4.0, 40.0, 0.1)
    strict = one(overtime_rollup_frame(i, DEFAULT_CONFIG.with_(strict_grain=True)))
    assert (strict.overtime_hours, strict.overtime_rate) == (10.0, 0.25)


def test_h7_partial_key_joins_repeat_rows(spark, calendar):
    hours = [hours_row(101, 90), hours_row(104, 10), hours_row(206, 5)]
    org = [org_row(sub_program="Ward A"), org_row(sub_program="Ward B")]
    i = make_inputs(spark, calendar, hours, [casual_row(productive=20, sick=1)], org=org)
    assert H.overtime_detail(i, DEFAULT_CONFIG).count() == 4
    r = one(overtime_rollup_frame(i, DEFAULT_CONFIG))
    assert (r.overtime_hours, r.productive_hours, r.casual_productive_hours) == (40.0, 400.0, 80.0)
    assert H.sick_detail(i, DEFAULT_CONFIG).count() == 8
    s = one(sick_rollup_frame(i, DEFAULT_CONFIG))
    assert (s.sick_hours, s.productive_hours, s.casual_productive_hours) == (32.0, 640.0, 160.0)
    strict = DEFAULT_CONFIG.with_(strict_grain=True)
    assert H.overtime_detail(i, strict).count() == 2 and H.sick_detail(i, strict).count() == 2
    r = one(overtime_rollup_frame(i, strict))
    assert (r.overtime_hours, r.productive_hours) == (20.0, 200.0)
    s = one(sick_rollup_frame(i, strict))
    assert (s.sick_hours, s.productive_hours) == (8.0, 160.0)


def test_h8_null_measure(spark, calendar):
    i = make_inputs(spark, calendar, [hours_row(101, None, 10)])
    r = one(overtime_rollup_frame(i, DEFAULT_CONFIG))
    assert r.overtime_hours == 0.0 and r.productive_hours is None and r.overtime_rate is None
    assert r.budget_productive_hours == 10.0


def test_h9_bottom_level_merges_sites(spark, calendar):
    hours = [hours_row(101, 90), hours_row(104, 10), hours_row(101, 300, site="200")]
    i = make_inputs(spark, calendar, hours, units=[(10, 1000, "100"), (11, 1000, "200")],
                    org=[org_row(), org_row(unit=11, site="200")],
                    owners=[(C, "100", "D1", "M"), (C, "200", "D2", "M")])
    rows = overtime_rollup_frame(i, DEFAULT_CONFIG).collect()
    by = {(r.level, r.senior, r.junior): r.overtime_rate for r in rows}
    assert by == {("TOP", "ORG", "D1"): 0.1, ("TOP", "ORG", "D2"): 0.0, ("MIDDLE", "D1", "M"): 0.1,
                  ("MIDDLE", "D2", "M"): 0.0, ("BOTTOM", "M", C): 0.025}


@pytest.mark.parametrize("owners,expected", [
    ([], {("TOP", "ORG", None), ("MIDDLE", None, None), ("BOTTOM", None, C)}),
    ([(C, "100", "D", None)], {("TOP", "ORG", "D"), ("MIDDLE", "D", "D"), ("BOTTOM", "D", C)}),
    ([(C, "100", "D", "")], {("TOP", "ORG", "D"), ("MIDDLE", "D", ""), ("BOTTOM", "", C)}),
])
def test_h10_missing_owners(spark, calendar, owners, expected):
    i = make_inputs(spark, calendar, [hours_row(101, 10)], owners=owners)
    got = {(r.level, r.senior, r.junior) for r in overtime_rollup_frame(i, DEFAULT_CONFIG).collect()}
    assert got == expected


@pytest.mark.parametrize("owners", [[], [(C, "100", "D", "M")]])
def test_h11_first_override_wins(spark, calendar, owners):
    cfg = DEFAULT_CONFIG.with_(owner_overrides=(OwnerOverride((C,), "100", "X"), OwnerOverride((C,), "100", "Y")))
    i = make_inputs(spark, calendar, [hours_row(101, 10)], owners=owners)
    got = {(r.level, r.senior, r.junior) for r in overtime_rollup_frame(i, cfg).collect()}
    assert got == {("TOP", "ORG", "X"), ("MIDDLE", "X", "X"), ("BOTTOM", "X", C)}


def test_h12_relabel_before_exclusion(spark, calendar):
    ccs = [(1000, "0000100", "a"), (1001, "0000101", "b"), (1002, "0000102", "c")]
    units = [(10, 1000, "100"), (11, 1001, "100"), (3, 1002, "100")]
    org = [org_row(unit=10, program="Volunteer Services"), org_row(unit=11, program=None),
           org_row(unit=3, program="Volunteer Services")]
    owners = [(cc, "100", "D", "M") for _, cc, _ in ccs]
    hours = [hours_row(101, 10, cc=cc) for _, cc, _ in ccs]
    i = make_inputs(spark, calendar, hours, cost_centers=ccs, units=units, org=org, owners=owners)
    assert H.overtime_detail(i, DEFAULT_CONFIG).count() == 3
    bottom = [r.junior for r in overtime_rollup_frame(i, DEFAULT_CONFIG).collect() if r.level == "BOTTOM"]
    assert bottom == ["0000102"]


def test_h13_bad_dimensions(spark, calendar):
    hours = [hours_row(101, 90), hours_row(104, 10)]
    assert overtime_rollup_frame(make_inputs(spark, calendar, hours, units=[]), DEFAULT_CONFIG).count() == 0
    twice = make_inputs(spark, calendar, hours, owners=[(C, "100", "D", "M"), (C, "100", "D", "M")])
    r = one(overtime_rollup_frame(twice, DEFAULT_CONFIG))
    assert (r.overtime_hours, r.productive_hours, r.overtime_rate) == (20.0, 200.0, 0.1)


def test_h14_reports_take_the_site_from_different_tables(spark, calendar):
    i = make_inputs(spark, calendar, [hours_row(101, 10)], [casual_row(productive=4)], org=[org_row(site="300")])
    r = one(overtime_rollup_frame(i, DEFAULT_CONFIG))
    assert (r.junior, r.productive_hours, r.casual_productive_hours) == (None, 10.0, 0.0)
    middle = one(sick_rollup_frame(i, DEFAULT_CONFIG), "MIDDLE")
    assert (middle.senior, middle.junior, middle.productive_hours, middle.casual_productive_hours) == (
        "D", "M", 6.0, 4.0)


def test_h15_casual_hours_have_no_scope_of_their_own(spark, calendar):
    org = [org_row(), org_row(unit=11, entity_program="Corporate Support")]
    casual = [casual_row(productive=10, unit=11), casual_row(productive=7, unit=99)]
    i = make_inputs(spark, calendar, [hours_row(101, 100)], casual, org=org)
    r = one(sick_rollup_frame(i, DEFAULT_CONFIG))
    assert (r.casual_productive_hours, r.productive_hours) == (10.0, 90.0)


@pytest.mark.parametrize("as_of,first,last", [
    (dt.date(2027, 1, 6), "2024-11", "2027-10"),
    (dt.date(2027, 1, 5), "2024-10", "2027-09"),
    (dt.date(2027, 1, 8), "2024-11", "2027-10"),
])
def test_h16_period_edge(spark, calendar, as_of, first, last):
    rows = reporting_periods(calendar, DEFAULT_CONFIG.with_(as_of=as_of)).collect()
    labels = sorted(r.period_label for r in rows)
    assert len(labels) == 39 and labels[0] == first and labels[-1] == last


def test_report_keeps_only_reporting_periods(spark, calendar):
    hours = [hours_row(101, 10), hours_row(101, 20, year=2020, period=3)]
    i = make_inputs(spark, calendar, hours)
    report = overtime_report_frame(spark, i, DEFAULT_CONFIG)
    assert {(r.fiscal_year, r.fiscal_period, r.period_label) for r in report.collect()} == {
        (YEAR, PERIOD, f"{YEAR}-{PERIOD:02d}")}
    assert report.columns[:2] == ["period_label", "period_end"]


def test_year_floor_and_scope(spark, calendar):
    hours = [hours_row(101, 10, year=2014, period=3), hours_row(101, 10)]
    org = [org_row(), org_row(unit=11, entity="MAIN HOSPITAL")]
    i = make_inputs(spark, calendar, hours + [hours_row(101, 5, site="200")],
                    units=[(10, 1000, "100"), (11, 1000, "200")], org=org)
    got = H.scoped_hours(i, DEFAULT_CONFIG).select("fiscal_year", "hours_site").collect()
    assert [(r.fiscal_year, r.hours_site) for r in got] == [(YEAR, "100")]


def test_levels_sum_to_the_same_period_totals(spark, calendar):
    hours = [hours_row(101, 90), hours_row(104, 10), hours_row(101, 300, site="200"), hours_row(104, 7, site="200")]
    i = make_inputs(spark, calendar, hours, [casual_row(productive=12)],
                    units=[(10, 1000, "100"), (11, 1000, "200")], org=[org_row(), org_row(unit=11, site="200")],
                    owners=[(C, "100", "D1", "M1"), (C, "200", "D2", None)])
    totals = (overtime_rollup_frame(i, DEFAULT_CONFIG).groupBy("level")
              .agg(F.sum("overtime_hours").alias("o"), F.sum("productive_hours").alias("p")).collect())
    assert len({(r.o, r.p) for r in totals}) == 1 and len(totals) == 3
