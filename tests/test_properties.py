"""Random small tables: the rollups equal the plain join-and-union SQL and obey their laws.

All rows are made up by the generator: a few cost centers, sites and units,
with NULL keys and measures, repeated fact rows, repeated dimension rows and
owner-map rows without a manager.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import rows_of, same_rows
from hourscope import schemas
from hourscope.config import DEFAULT_CONFIG
from hourscope.plans import reference_sql as R
from hourscope.plans.reports import overtime_rollup_frame, sick_rollup_frame
from hourscope.sources.inputs import Inputs

CCS = ["0000420", "0000100", "0000101"]
SITES = ["100", "200"]
UNITS = [(1, 4200, "100"), (2, 4200, "200"), (3, 1000, "100"), (4, 1001, "200")]
PROGRAMS = ["Surgery", "Volunteer Services", None]
CODES = [101, 104, 199, 206, 201]

hours_st = st.lists(st.tuples(
    st.sampled_from(CCS + [None]), st.sampled_from(SITES + [None]), st.sampled_from([2014, 2015, 2016]),
    st.integers(1, 3), st.sampled_from(CODES), st.one_of(st.none(), st.integers(-20, 200)),
    st.one_of(st.none(), st.integers(0, 200)),
), min_size=1, max_size=30)
org_st = st.lists(st.tuples(
    st.sampled_from([1, 2, 3, 4]), st.sampled_from(["Main Hospital", "Foundation"]),
    st.sampled_from(["Acute Care", "Research"]), st.sampled_from(PROGRAMS),
    st.sampled_from(["Ward A", "Ward B", None]), st.sampled_from(SITES),
), min_size=1, max_size=8)
casual_st = st.lists(st.tuples(
    st.sampled_from([1, 2, 3, 4, 9]), st.sampled_from(CCS), st.sampled_from(SITES), st.sampled_from([2015, 2016]),
    st.integers(1, 3), st.one_of(st.none(), st.integers(0, 50)), st.one_of(st.none(), st.integers(0, 5)),
), max_size=10)
owner_st = st.lists(st.tuples(
    st.sampled_from(CCS), st.sampled_from(SITES), st.sampled_from(["D1", "D2"]),
    st.sampled_from(["M1", "", None]),
), max_size=6)


def _q(v):
    return None if v is None else Decimal(v) / 4


def _tables(hours, org, casual, owners):
    posted = dt.datetime(2016, 6, 1)
    ph = [(i, cc, site, y, p, code, _q(a), _q(b), posted.date(), posted)
          for i, (cc, site, y, p, code, a, b) in enumerate(hours)]
    ph = ph + ph[:3]  # re-sent copies
    cas = [(u, 7, cc, site, y, p, _q(a), _q(s), None) for u, cc, site, y, p, a, s in casual]
    return {
        "pay_hours": ph,
        "casual_hours": cas,
        "cost_centers": [(4200, "0000420", "pool"), (1000, "0000100", "a"), (1001, "0000101", "b"),
                         (1002, "0000101", "b again")],
        "units": UNITS,
        "org_programs": org,
        "owner_map": owners,
    }


def _arrow(name, rows):
    schema = schemas.INPUT_SCHEMAS[name]
    cols = list(zip(*rows)) if rows else [[] for _ in schema.fields]
    types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "date": pa.date32(),
             "timestamp": pa.timestamp("us"), "decimal(18,2)": pa.decimal128(18, 2)}
    arrays = [pa.array(list(c), type=types[f.dataType.simpleString()]) for c, f in zip(cols, schema.fields)]
    return pa.Table.from_arrays(arrays, names=[f.name for f in schema.fields])


def _inputs(spark, tables, calendar, partitions=None):
    frames = {}
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, schemas.INPUT_SCHEMAS[name])
        frames[name] = df.repartition(partitions) if partitions else df
    return Inputs(fiscal_calendar=calendar, **frames)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(hours=hours_st, org=org_st, casual=casual_st, owners=owner_st)
def test_rollups_match_sql_obey_level_law_and_ignore_partitioning(spark, data_root, hours, org, casual, owners):
    from hourscope.sources.inputs import read_table

    calendar = read_table(spark, f"{data_root}/sf0.001", "fiscal_calendar")
    tables = _tables(hours, org, casual, owners)
    con = duckdb.connect()
    for name, rows in tables.items():
        con.register(name, _arrow(name, rows))
    for frame, sql in ((overtime_rollup_frame, R.OVERTIME_ROLLUP), (sick_rollup_frame, R.SICK_ROLLUP)):
        one = frame(_inputs(spark, tables, calendar), DEFAULT_CONFIG)
        many = frame(_inputs(spark, tables, calendar, partitions=5), DEFAULT_CONFIG)
        got = rows_of(tuple(r) for r in one.collect())
        assert same_rows(got, rows_of(con.execute(sql).fetchall())) is None
        assert same_rows(got, rows_of(tuple(r) for r in many.collect())) is None
        measure = one.columns[6]
        totals = one.groupBy("fiscal_year", "fiscal_period", "level").agg(
            F.sum(measure).alias("m"), F.sum("productive_hours").alias("p")).collect()
        per_period = {}
        for r in totals:
            per_period.setdefault((r.fiscal_year, r.fiscal_period), set()).add((r.m, r.p))
        assert all(len(v) == 1 for v in per_period.values())
