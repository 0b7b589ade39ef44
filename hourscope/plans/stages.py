"""Jobs that expose the intermediate stages of the reports.

Each returns one stage computed over the whole input folder, with hours as
doubles.  They are what an analyst inspects when a report number looks odd.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourscope.config import DEFAULT_CONFIG, ReportConfig
from hourscope.functions.expressions import as_double, cents_to_hours
from hourscope.operators import hours as H
from hourscope.operators.owners import assign_owners as _assign_owners
from hourscope.operators.owners import owner_hierarchy as _owner_hierarchy
from hourscope.operators.owners import unit_dimension as _unit_dimension
from hourscope.operators.periods import reporting_periods as _reporting_periods
from hourscope.schemas import K7
from hourscope.sources.inputs import read_inputs
from hourscope.sources.saved import save_table
from hourscope.sources.workspace import job_dir


def _doubles(df: DataFrame, cols) -> DataFrame:
    """Decimal hours as doubles."""
    cols = set(cols)
    return df.select(*[as_double(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def _hours(df: DataFrame, cols) -> DataFrame:
    """Hundredths of an hour (how stage sums are kept) as hours."""
    cols = set(cols)
    return df.select(*[cents_to_hours(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def reporting_periods(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Latest ``n_periods`` fiscal periods closed by ``as_of`` minus the lag."""
    return _reporting_periods(read_inputs(spark, data_dir).fiscal_calendar, cfg)


def scoped_hours(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Payroll lines resolved to the finance hierarchy and scoped."""
    return _doubles(H.scoped_hours(read_inputs(spark, data_dir), cfg), ["actual_hours", "budget_hours"])


def productive_hours(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                     site_from: str = "org") -> DataFrame:
    """Actual and budget productive hours per K7."""
    cells = H.scoped_cells(read_inputs(spark, data_dir), cfg)
    grain = H.productive_grain(cells, site_from)
    return grain.select(*K7, cents_to_hours("productive_hours").alias("actual_hours"),
                        cents_to_hours("budget_productive_hours").alias("budget_hours"))


def overtime_hours(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Actual and budget overtime hours per K7, site from org_programs."""
    cells = H.scoped_cells(read_inputs(spark, data_dir), cfg)
    return _hours(H.class_grain(cells, "overtime", "org"), ["overtime_hours", "budget_overtime_hours"])


def sick_hours(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Actual and budget sick hours per K7, site from the hours rows."""
    cells = H.scoped_cells(read_inputs(spark, data_dir), cfg)
    return _hours(H.class_grain(cells, "sick", "hours"), ["sick_hours", "budget_sick_hours"])


def casual_totals(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Casual-staff hours per K7, labelled without any scope filter."""
    return _hours(H.casual_totals(read_inputs(spark, data_dir), cfg), H.CASUAL_MEASURES)


DETAIL_MEASURES = ("productive_hours", "casual_productive_hours", "overtime_hours", "budget_productive_hours",
                   "budget_overtime_hours", "sick_hours", "casual_sick_hours", "budget_sick_hours")


def overtime_detail(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Productive hours per K7 with overtime and casual productive hours attached."""
    return _hours(H.overtime_detail(read_inputs(spark, data_dir), cfg), DETAIL_MEASURES)


def sick_detail(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Productive and sick hours net of casual staff per finance grain."""
    detail = H.sick_detail(read_inputs(spark, data_dir), cfg).drop("sub_program")
    return _hours(detail, DETAIL_MEASURES)


def assign_owners(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Overtime detail with excluded programs dropped and owners resolved."""
    inputs = read_inputs(spark, data_dir)
    return _hours(_assign_owners(H.overtime_detail(inputs, cfg), inputs.owner_map, cfg), DETAIL_MEASURES)


def owner_hierarchy(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Resolved director and manager of every cost center and site."""
    i = read_inputs(spark, data_dir)
    return _owner_hierarchy(i.cost_centers, i.units, i.owner_map, cfg)


def unit_dimension(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flat unit dimension: cost center, unit bridge, program hierarchy and owners."""
    i = read_inputs(spark, data_dir)
    return _unit_dimension(i.cost_centers, i.units, i.org_programs, i.owner_map, cfg)


STAGES = {
    "overtime_detail": lambda inputs, cfg: _hours(H.overtime_detail(inputs, cfg), DETAIL_MEASURES),
    "sick_detail": lambda inputs, cfg: _hours(H.sick_detail(inputs, cfg).drop("sub_program"), DETAIL_MEASURES),
    "casual_totals": lambda inputs, cfg: _hours(H.casual_totals(inputs, cfg), H.CASUAL_MEASURES),
}


def stage_snapshot(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                   stage: str = "overtime_detail", output_dir: str | None = None) -> DataFrame:
    """Save a named stage as a replaceable table and return it read back.

    Each save replaces the earlier snapshot; later steps read the fixed
    snapshot instead of recomputing it.
    """
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; known: {sorted(STAGES)}")
    df = STAGES[stage](read_inputs(spark, data_dir), cfg)
    return save_table(df, output_dir or f"{job_dir(spark, 'stages')}/{stage}")
