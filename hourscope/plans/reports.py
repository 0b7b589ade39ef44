"""The overtime and sick-time reports, end to end.

``*_frame`` functions compose the operators over already-read inputs; the
job functions named after the reports read the inputs from a folder of
Parquet tables, write the report table and return it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourscope.config import DEFAULT_CONFIG, ReportConfig, overtime_indicator, sick_indicator
from hourscope.operators.hours import overtime_detail, scoped_cells, sick_detail
from hourscope.operators.owners import assign_owners
from hourscope.operators.periods import (
    PERIOD_COLUMNS,
    label_periods,
    period_predicate,
    reporting_periods,
)
from hourscope.operators.rollup import LEVELS, ownership_rollup
from hourscope.sources.inputs import Inputs, read_inputs
from hourscope.sources.saved import save_table
from hourscope.sources.workspace import checkpoint_dir, job_dir


class ReportPeriods:
    """Reporting periods computed once from ``as_of`` and shared by both reports.

    The period table holds at most ``n_periods`` rows; it is brought to the
    driver once so that it can serve both as a pushed-down scan predicate and
    as a small broadcast table for the period labels.
    """

    def __init__(self, spark: SparkSession, calendar: DataFrame, cfg: ReportConfig):
        rows = reporting_periods(calendar, cfg).collect()
        self.rows = sorted(rows, key=lambda r: (r.fiscal_year, r.fiscal_period))
        self.keys = [(r.fiscal_year, r.fiscal_period) for r in self.rows]
        self.frame = spark.createDataFrame(
            self.rows, "period_label string, period_start date, period_end date, period_end_id int, "
            "fiscal_period int, fiscal_year int"
        ).select(*PERIOD_COLUMNS)

    @property
    def predicate(self) -> Column:
        return period_predicate(self.keys)


def overtime_owned(inputs: Inputs, cfg: ReportConfig, period_filter: Column | None = None,
                   net_of_casual: bool = False, cells: DataFrame | None = None) -> DataFrame:
    detail = overtime_detail(inputs, cfg, period_filter, net_of_casual=net_of_casual, cells=cells)
    return assign_owners(detail, inputs.owner_map, cfg)


def sick_owned(inputs: Inputs, cfg: ReportConfig, period_filter: Column | None = None,
               cells: DataFrame | None = None) -> DataFrame:
    detail = sick_detail(inputs, cfg, period_filter, cells=cells)
    return assign_owners(detail, inputs.owner_map, cfg)


def overtime_rollup_frame(inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG, period_filter: Column | None = None,
                          net_of_casual: bool = False, levels=LEVELS, cells: DataFrame | None = None) -> DataFrame:
    """Overtime rollup over all in-scope periods (or those ``period_filter`` keeps)."""
    owned = overtime_owned(inputs, cfg, period_filter, net_of_casual, cells)
    return ownership_rollup(owned, overtime_indicator(cfg, net_of_casual), cfg, levels)


def sick_rollup_frame(inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG, period_filter: Column | None = None,
                      levels=LEVELS, cells: DataFrame | None = None) -> DataFrame:
    """Sick-time rollup, net of casual staff, over all in-scope periods."""
    owned = sick_owned(inputs, cfg, period_filter, cells)
    return ownership_rollup(owned, sick_indicator(cfg), cfg, levels)


def overtime_report_frame(spark: SparkSession, inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG,
                          net_of_casual: bool = False, periods: ReportPeriods | None = None,
                          cells: DataFrame | None = None) -> DataFrame:
    """Overtime rollup of the reporting periods, period label and end in front.

    The facts are restricted to the reporting periods before anything is
    summed: every aggregate and join between aggregates is keyed by year and
    period, so this changes no row and lets the scan skip other periods.
    """
    periods = periods or ReportPeriods(spark, inputs.fiscal_calendar, cfg)
    rollup = overtime_rollup_frame(inputs, cfg, periods.predicate, net_of_casual, cells=cells)
    return label_periods(rollup, periods.frame, front=True)


def sick_report_frame(spark: SparkSession, inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG,
                      periods: ReportPeriods | None = None, cells: DataFrame | None = None) -> DataFrame:
    """Sick rollup of the reporting periods, period label and end at the end."""
    periods = periods or ReportPeriods(spark, inputs.fiscal_calendar, cfg)
    rollup = sick_rollup_frame(inputs, cfg, periods.predicate, cells=cells)
    return label_periods(rollup, periods.frame, front=False)


REFRESH_COLUMNS = (
    "report", "period_label", "period_end", "fiscal_year", "fiscal_period", "level", "indicator_name", "senior",
    "junior", "measure_hours", "budget_measure_hours", "productive_hours", "casual_productive_hours",
    "budget_productive_hours", "rate",
)


def to_refresh_shape(report: DataFrame, name: str) -> DataFrame:
    """One report in the common shape of both: measure, budget measure, rate."""
    measure, budget, rate = {
        "overtime": ("overtime_hours", "budget_overtime_hours", "overtime_rate"),
        "sick": ("sick_hours", "budget_sick_hours", "sick_rate"),
    }[name]
    return report.select(
        F.lit(name).alias("report"), "period_label", "period_end", "fiscal_year", "fiscal_period", "level",
        "indicator_name", "senior", "junior", F.col(measure).alias("measure_hours"),
        F.col(budget).alias("budget_measure_hours"), "productive_hours", "casual_productive_hours",
        "budget_productive_hours", F.col(rate).alias("rate"),
    )


def shared_cells(spark: SparkSession, inputs: Inputs, cfg: ReportConfig, period_filter: Column | None = None
                 ) -> DataFrame:
    """Hour cells written once to the shared checkpoint folder, for jobs that read them twice.

    Overtime and sick jobs need different hour classes of the same cells, so
    the optimizer prunes two uses into two different aggregates and would scan
    the payroll lines twice.  The cells hold one row per cost center, site and
    period, however many lines those carry, so writing them is cheap next to
    a second scan; the checkpoint also cuts the lineage back to the lines, so
    a lost executor does not send the job back to them.
    """
    checkpoint_dir(spark)
    return scoped_cells(inputs, cfg, period_filter).checkpoint(eager=True)


def both_reports_frame(spark: SparkSession, inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG,
                       periods: ReportPeriods | None = None, cells: DataFrame | None = None
                       ) -> tuple[DataFrame, DataFrame]:
    """Both reports from one as_of and one scan of the payroll hours.

    Both reports read the same cells, written once (see ``shared_cells``).
    """
    periods = periods or ReportPeriods(spark, inputs.fiscal_calendar, cfg)
    if cells is None:
        cells = shared_cells(spark, inputs, cfg, periods.predicate)
    ot = overtime_report_frame(spark, inputs, cfg, periods=periods, cells=cells)
    st = sick_report_frame(spark, inputs, cfg, periods=periods, cells=cells)
    return ot, st


# ---------------------------------------------------------------------------
# Jobs: read a folder of inputs, write the report table, return it.


def save_report(report: DataFrame, cfg: ReportConfig, path: str, partition_by: tuple[str, ...] = ("fiscal_year",),
                within: list[str] | None = None) -> DataFrame:
    """Save report rows together with the as_of they hold for, and return them read back without it."""
    return save_table(report.withColumn("as_of", F.lit(cfg.as_of)), path, partition_by, within).drop("as_of")


def overtime_report(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                    output_dir: str | None = None) -> DataFrame:
    """Overtime indicator (casual staff included) for the latest closed periods.

    Writes the report table partitioned by fiscal year, in place of any
    earlier run, and returns it.
    """
    inputs = read_inputs(spark, data_dir)
    report = overtime_report_frame(spark, inputs, cfg)
    return save_report(report, cfg, output_dir or job_dir(spark, "overtime_report"))


def sick_report(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                output_dir: str | None = None) -> DataFrame:
    """Sick-time indicator (casual staff excluded) for the latest closed periods."""
    inputs = read_inputs(spark, data_dir)
    report = sick_report_frame(spark, inputs, cfg)
    return save_report(report, cfg, output_dir or job_dir(spark, "sick_report"))


def overtime_report_strict(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Overtime report with the strict grain: NULL-safe full-key joins, site from the hours."""
    inputs = read_inputs(spark, data_dir)
    return overtime_report_frame(spark, inputs, cfg.with_(strict_grain=True))


def sick_report_strict(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sick report with sick and casual hours attached on the full key, NULL-safe."""
    inputs = read_inputs(spark, data_dir)
    return sick_report_frame(spark, inputs, cfg.with_(strict_grain=True))


def overtime_rate_net_of_casual(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG
                                ) -> DataFrame:
    """Overtime indicator with casual productive and overtime hours subtracted."""
    inputs = read_inputs(spark, data_dir)
    return overtime_report_frame(spark, inputs, cfg, net_of_casual=True)


def overtime_rollup(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """All three overtime levels for every in-scope period."""
    return overtime_rollup_frame(read_inputs(spark, data_dir), cfg)


def sick_rollup(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """All three sick-time levels for every in-scope period."""
    return sick_rollup_frame(read_inputs(spark, data_dir), cfg)


def level_top(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Organisation-to-director level of the overtime rollup."""
    return overtime_rollup_frame(read_inputs(spark, data_dir), cfg, levels=("TOP",))


def level_middle(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Director-to-manager level of the overtime rollup."""
    return overtime_rollup_frame(read_inputs(spark, data_dir), cfg, levels=("MIDDLE",))


def level_bottom(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Manager-to-cost-center level of the overtime rollup."""
    return overtime_rollup_frame(read_inputs(spark, data_dir), cfg, levels=("BOTTOM",))
