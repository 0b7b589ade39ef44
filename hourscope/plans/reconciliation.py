"""From payroll to published totals: what each step of the reports adds to or takes from the hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourscope.config import DEFAULT_CONFIG, ReportConfig
from hourscope.functions.expressions import kept_program, to_cents
from hourscope.operators.hours import hour_cells, overtime_detail, scope_dimension, sick_detail
from hourscope.operators.owners import assign_owners
from hourscope.sources.inputs import Inputs, read_inputs
from hourscope.sources.workspace import checkpoint_dir

STEPS = ("payroll", "delivered", "resolved", "scoped", "detail", "kept", "reported")
REPORTS = ("overtime", "sick")


def report_reconciliation(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Productive, overtime and sick hours of each fiscal year after every step from payroll to the reports."""
    return reconciliation_frame(read_inputs(spark, data_dir), cfg)


def _sums(rows: DataFrame, step: str, reports: dict[str, tuple[str, str]]) -> DataFrame:
    """Sums per year, in hundredths, of each report's productive and measure columns."""
    listed = F.array(*[
        F.struct(F.lit(name).alias("report"), F.sum(productive).alias("productive"), F.sum(measure).alias("measure"))
        for name, (productive, measure) in reports.items()
    ])
    return rows.groupBy("fiscal_year").agg(listed.alias("sums")).select(
        "fiscal_year", F.lit(STEPS.index(step) + 1).alias("step"), F.inline("sums")
    )


def reconciliation_frame(inputs: Inputs, cfg: ReportConfig) -> DataFrame:
    """One row per report, fiscal year and step, with the change since the step before.

    Payroll lines are read twice: once by posting, to count each one once, and
    once summed to cells, which all later steps start from.
    """
    checkpoint_dir(inputs.pay_hours.sparkSession)
    code, hours = F.col("hour_code"), to_cents("actual_hours")
    by_class = [
        F.when(cond, hours).alias(f"{name}_actual")
        for name, cond in (("productive", code <= cfg.productive_max_code), ("overtime", code == cfg.overtime_code), ("sick", code == cfg.sick_code))
    ]
    lines = inputs.pay_hours.where(F.col("fiscal_year") >= cfg.min_fiscal_year)
    postings = lines.select("posting_id", "fiscal_year", "hour_code", "actual_hours").distinct()
    cells = hour_cells(inputs.pay_hours, cfg).checkpoint()
    scoped = cells.join(scope_dimension(inputs, cfg), ["cost_center", "site"]).withColumnRenamed("site", "hours_site")
    places = (
        inputs.cost_centers.select("cost_center_id", "cost_center")
        .join(inputs.units.select("unit_id", "cost_center_id", "site"), "cost_center_id")
        .join(inputs.org_programs.select("unit_id"), "unit_id").select("cost_center", "site")
    )
    plain = {name: ("productive_actual", f"{name}_actual") for name in REPORTS}
    steps = [
        _sums(postings.select("fiscal_year", *by_class), "payroll", plain),
        _sums(lines.select("fiscal_year", *by_class), "delivered", plain),
        _sums(cells.join(places, ["cost_center", "site"]), "resolved", plain),
        _sums(scoped, "scoped", plain),
    ]
    for name, detail in (("overtime", overtime_detail(inputs, cfg, cells=scoped)), ("sick", sick_detail(inputs, cfg, cells=scoped))):
        detail = detail.checkpoint()
        wanted = {name: ("productive_hours", f"{name}_hours")}
        steps += [
            _sums(detail, "detail", wanted),
            _sums(detail.where(kept_program(cfg)), "kept", wanted),
            _sums(assign_owners(detail, inputs.owner_map, cfg), "reported", wanted),
        ]
    found = steps[0]
    for step in steps[1:]:
        found = found.unionByName(step)
    names = F.array(*map(F.lit, STEPS))
    frame = lines.select("fiscal_year").distinct().select(
        F.explode(F.array(*map(F.lit, REPORTS))).alias("report"), "fiscal_year"
    ).select("report", "fiscal_year", F.posexplode(names).alias("at", "step_name")).withColumn("step", F.col("at") + 1)
    rows = frame.join(found, ["report", "fiscal_year", "step"], "left").na.fill(0, ["productive", "measure"])
    order = Window.partitionBy("report", "fiscal_year").orderBy("step")
    columns = []
    for name in ("productive", "measure"):
        columns += [
            (F.col(name) / 100).alias(f"{name}_hours"),
            ((F.col(name) - F.lag(name).over(order)) / 100).alias(f"{name}_change"),
        ]
    return rows.select("report", "fiscal_year", "step", "step_name", *columns)
