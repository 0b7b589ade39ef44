"""Small hand-built inputs for the worked cases.

Every value here is made up for the tests: one in-scope unit (cost center
C = '0000100' at site '100', unit 10) in fiscal period 2026-05, owned by
director D and manager M, unless a test says otherwise.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hourscope import schemas
from hourscope.sources.inputs import Inputs

C = "0000100"
YEAR, PERIOD = 2026, 5
_posting = [0]


def dec(v):
    return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))


def hours_row(code, actual, budget=0, cc=C, site="100", year=YEAR, period=PERIOD, posted=None):
    _posting[0] += 1
    posted = posted or dt.datetime(2026, 9, 1)
    return (_posting[0], cc, site, year, period, code, dec(actual), dec(budget), dt.date(2026, 8, 30), posted)


def casual_row(productive=0, sick=0, overtime=0, unit=10, cc=C, site="100", year=YEAR, period=PERIOD, employee=1):
    return (unit, employee, cc, site, year, period, dec(productive), dec(sick), dec(overtime))


def org_row(unit=10, entity="Main Hospital", entity_program="Acute Care", program="Surgery", sub_program="Ward A",
            site="100"):
    return (unit, entity, entity_program, program, sub_program, site)


def make_inputs(spark, calendar, hours, casual=(), cost_centers=None, units=None, org=None, owners=None) -> Inputs:
    cost_centers = cost_centers if cost_centers is not None else [(1000, C, "Cost center C")]
    units = units if units is not None else [(10, 1000, "100")]
    org = org if org is not None else [org_row()]
    owners = owners if owners is not None else [(C, "100", "D", "M")]
    return Inputs(
        pay_hours=spark.createDataFrame(list(hours), schemas.PAY_HOURS),
        casual_hours=spark.createDataFrame(list(casual), schemas.CASUAL_HOURS),
        cost_centers=spark.createDataFrame(list(cost_centers), schemas.COST_CENTERS),
        units=spark.createDataFrame(list(units), schemas.UNITS),
        org_programs=spark.createDataFrame(list(org), schemas.ORG_PROGRAMS),
        owner_map=spark.createDataFrame(list(owners), schemas.OWNER_MAP),
        fiscal_calendar=calendar,
    )
