"""Declared schemas of the seven inputs.

Inputs are always read with these schemas, never with an inferred one, so a
malformed file fails loudly instead of silently changing a type.  Cost-center
codes and sites are text: codes carry leading zeros that an integer cast loses.
"""

from __future__ import annotations

from pyspark.sql import types as T

HOURS = T.DecimalType(18, 2)

PAY_HOURS = T.StructType(
    [
        T.StructField("posting_id", T.LongType()),
        T.StructField("cost_center", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("fiscal_period", T.IntegerType()),
        T.StructField("hour_code", T.IntegerType()),
        T.StructField("actual_hours", HOURS),
        T.StructField("budget_hours", HOURS),
        T.StructField("pay_date", T.DateType()),
        T.StructField("posted_at", T.TimestampType()),
    ]
)

CASUAL_HOURS = T.StructType(
    [
        T.StructField("unit_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("cost_center", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("fiscal_period", T.IntegerType()),
        T.StructField("productive_hours", HOURS),
        T.StructField("sick_hours", HOURS),
        T.StructField("overtime_hours", HOURS),
    ]
)

COST_CENTERS = T.StructType(
    [
        T.StructField("cost_center_id", T.LongType()),
        T.StructField("cost_center", T.StringType()),
        T.StructField("cost_center_name", T.StringType()),
    ]
)

UNITS = T.StructType(
    [
        T.StructField("unit_id", T.LongType()),
        T.StructField("cost_center_id", T.LongType()),
        T.StructField("site", T.StringType()),
    ]
)

ORG_PROGRAMS = T.StructType(
    [
        T.StructField("unit_id", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("entity_program", T.StringType()),
        T.StructField("program", T.StringType()),
        T.StructField("sub_program", T.StringType()),
        T.StructField("site", T.StringType()),
    ]
)

OWNER_MAP = T.StructType(
    [
        T.StructField("cost_center", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("director", T.StringType()),
        T.StructField("manager", T.StringType()),
    ]
)

FISCAL_CALENDAR = T.StructType(
    [
        T.StructField("calendar_date", T.DateType()),
        T.StructField("period_label", T.StringType()),
        T.StructField("period_start", T.DateType()),
        T.StructField("period_end", T.DateType()),
        T.StructField("period_end_id", T.IntegerType()),
        T.StructField("fiscal_period", T.IntegerType()),
        T.StructField("fiscal_year", T.IntegerType()),
    ]
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "pay_hours": PAY_HOURS,
    "casual_hours": CASUAL_HOURS,
    "cost_centers": COST_CENTERS,
    "units": UNITS,
    "org_programs": ORG_PROGRAMS,
    "owner_map": OWNER_MAP,
    "fiscal_calendar": FISCAL_CALENDAR,
}

# Finance grain of the detail tables (K7) and the same key without sub_program
# (K6), which is how sick and casual hours are attached in the reports.
K7 = ("entity", "program", "sub_program", "cost_center", "site", "fiscal_year", "fiscal_period")
K6 = ("entity", "program", "cost_center", "site", "fiscal_year", "fiscal_period")
PERIOD = ("fiscal_year", "fiscal_period")
