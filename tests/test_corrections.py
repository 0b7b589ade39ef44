"""Final hours, reversals, level shifts, reconciliation and conformed keys against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from builders import C, hours_row, make_inputs, org_row
from compare import duck, duck_rows, same_rows, spark_rows
from hourscope import schemas
from hourscope.config import DEFAULT_CONFIG
from hourscope.plans import reference_sql as R
from hourscope.plans import shifts
from hourscope.plans.conforming import conform_text_keys, conformed, spelling_changes
from hourscope.plans.corrections import final_hours_estimate, final_hours_frame, matched_reversals
from hourscope.plans.reconciliation import report_reconciliation
from hourscope.plans.shifts import best_cuts, level_shifts
from hourscope.sources.inputs import read_inputs
from hourscope.sources.inputs import read_table as read_input


@pytest.fixture(scope="module")
def calendar(spark, data_root):
    return read_input(spark, f"{data_root}/sf0.001", "fiscal_calendar").cache()


def test_final_hours_follow_the_settled_periods(spark, calendar):
    # Period 2025-05 ended 2024-08-18 and is settled; 2027-09 ended 2026-12-08, 31 days before the report.
    old, new = dt.datetime(2024, 8, 18), dt.datetime(2026, 12, 10)
    hours = [
        hours_row(101, 60, year=2025, posted=old + dt.timedelta(days=30)),
        hours_row(101, 20, year=2025, posted=old + dt.timedelta(days=31)),
        hours_row(104, 5, year=2025, posted=old + dt.timedelta(days=90)),
        hours_row(101, 30, year=2027, period=9, posted=new), hours_row(104, 4, year=2027, period=9, posted=new),
        hours_row(206, 7, year=2027, period=9, posted=new),
        hours_row(101, 99, year=2027, period=9, posted=dt.datetime(2027, 1, 8)),
        hours_row(101, 99, year=2027, period=9, cc="unknown", posted=new),
    ]
    rows = final_hours_frame(spark, make_inputs(spark, calendar, hours + hours[:1]), DEFAULT_CONFIG).collect()
    got = {(r.fiscal_year, r.fiscal_period, r.hour_class): tuple(r)[3:] for r in rows}
    assert len(got) == len(rows) == 39 * 3
    assert got[2025, 5, "productive"] == (85.0, 1.0, 85.0)
    assert got[2027, 9, "productive"] == (34.0, 60 / 85, 34 / (60 / 85))
    assert got[2027, 9, "overtime"] == (4.0, None, None)
    assert got[2027, 9, "sick"] == (7.0, None, None)
    assert got[2025, 6, "sick"] == (None, 1.0, None)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (final_hours_estimate, R.FINAL_HOURS_ESTIMATE), (report_reconciliation, R.REPORT_RECONCILIATION),
    (conform_text_keys, R.CONFORM_TEXT_KEYS),
])
def test_jobs_match_reference_sql(spark, data_root, tables, job, sql):
    data_dir = f"{data_root}/{tables}"
    assert same_rows(spark_rows(job(spark, data_dir)), duck_rows(duck(data_dir), sql)) is None


def plain_reversals(rows):
    series, found = defaultdict(list), []
    for r in sorted(set(rows), key=lambda r: (r[9], r[0])):
        left = series[r[1:6]]
        if r[6] is None or r[6] >= 0:
            if r[6]:
                left.append([r[0], r[6]])
            continue
        due = -r[6]
        while due and left:
            taken = min(due, left[-1][1])
            found.append((r[0], left[-1][0], r[1], r[3], r[4], taken))
            due, left[-1][1] = due - taken, left[-1][1] - taken
            if not left[-1][1]:
                left.pop()
        if due:
            found.append((r[0], None, r[1], r[3], r[4], due))
    return found


def test_reversals_equal_the_plain_version(spark):
    rnd = random.Random(3)
    rows = [
        hours_row(rnd.choice([101, 104]), rnd.choice([None, 0, 1, 2.25, 5, -1, -3.5, -6]), cc=rnd.choice([C, None, "x "]),
                  site=rnd.choice(["100", None]), posted=dt.datetime(2026, 9, rnd.randrange(1, 20)))
        for _ in range(600)
    ]
    got = [tuple(r) for r in matched_reversals(spark.createDataFrame(rows + rows[:50], schemas.PAY_HOURS)).collect()]
    assert sorted(got, key=str) == sorted(plain_reversals(rows), key=str)
    assert matched_reversals(spark.createDataFrame([], schemas.PAY_HOURS)).count() == 0


def test_reversals_of_the_tables_keep_their_laws(spark, data_root):
    hours = read_input(spark, f"{data_root}/sf0.01", "pay_hours")
    posted = {r.posting_id: r.actual_hours for r in hours.select("posting_id", "actual_hours").distinct().collect()}
    taken, given = defaultdict(Decimal), defaultdict(Decimal)
    for r in matched_reversals(hours).collect():
        taken[r.reversal_id] += r.hours
        given[r.posting_id] += r.hours
    assert taken == {i: -h for i, h in posted.items() if h is not None and h < 0}
    assert all(h <= posted[i] for i, h in given.items() if i is not None)


def plain_cuts(rates, shortest):
    n = len(rates)
    charge = 3 * np.mean(np.diff(rates) ** 2) / 2 * math.log(n)
    best = None
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), k):
            edges = [0, *cuts, n]
            if all(b - a >= shortest for a, b in zip(edges, edges[1:])):
                cost = sum(((rates[a:b] - rates[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + charge * k
                if best is None or cost < best[0] - 1e-12:
                    best = cost, list(cuts)
    return best[1]


def test_cuts_equal_the_exhaustive_search(monkeypatch):
    monkeypatch.setattr(shifts, "SHORTEST", 3)
    rnd = np.random.default_rng(1)
    for trial in range(60):
        levels = np.repeat(rnd.choice([0.1, 0.2, 0.5], 4), rnd.integers(1, 5, 4))
        rates = levels + rnd.normal(0, 0.02 * (trial % 3), len(levels))
        if len(rates) >= 6:
            assert best_cuts(rates) == plain_cuts(rates, 3)


def test_planted_shift_is_found_and_a_constant_rate_has_none(spark):
    rows = []
    for at in range(40):
        year, period = 2020 + at // 13, at % 13 + 1
        rows += [("steady", year, period, 10.0, 100.0), ("moved", year, period, (5.0 if at < 20 else 15.0) + at % 2, 100.0)]
    rows += [("moved", 2019, 1, 50.0, 0.0), ("moved", 2019, 2, 50.0, None), ("short", 2020, 1, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "cost_center string, fiscal_year int, fiscal_period int, overtime double, productive double")
    (row,) = level_shifts(df).collect()
    assert tuple(row)[:3] == ("moved", 2021, 8)
    assert row.rate_before == pytest.approx(0.055) and row.rate_after == pytest.approx(0.155)


def test_conforming_again_changes_nothing(spark, calendar):
    hours = [hours_row(101, 1), hours_row(101, 1, cc="ab "), hours_row(101, 1, cc="AB"), hours_row(101, 1, cc=None)]
    org = [org_row(), org_row(entity="MAIN HOSPITAL"), org_row(entity="Main Hospital ")]
    inputs = make_inputs(spark, calendar, hours, org=org, cost_centers=[(1, "AB", "n")])
    changes = spelling_changes(inputs)
    assert sorted(map(tuple, changes.collect())) == [
        ("cost_center", "ab ", "AB", 1), ("entity", "MAIN HOSPITAL", "Main Hospital", 1), ("entity", "Main Hospital ", "Main Hospital", 1)
    ]
    after = inputs.replace(**conformed(inputs, changes))
    assert after.pay_hours.columns == inputs.pay_hours.columns and after.pay_hours.count() == 4
    assert spelling_changes(after).count() == 0


def test_conformed_copies_are_written_beside_the_inputs(spark, data_root, scratch):
    conform_text_keys(spark, f"{data_root}/odd", output_dir=scratch)
    given = read_input(spark, f"{data_root}/odd", "pay_hours")
    written = spark.read.schema(schemas.PAY_HOURS).parquet(f"{scratch}/pay_hours.parquet")
    assert written.count() == given.count()
    assert read_inputs(spark, f"{data_root}/odd").units.count() == spark.read.parquet(f"{scratch}/units.parquet").count()
