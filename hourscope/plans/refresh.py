"""Scheduled and incremental report runs, point-in-time views and restatements.

The refresh writes both reports as one table partitioned by ``report`` and
``fiscal_year``.  Spark swaps the new files in when all are written, so a run
stopped midway leaves the earlier reports readable.  Every row is saved with
the as_of it holds for; the deliveries that the reports include are listed
beside them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourscope.config import DEFAULT_CONFIG, ReportConfig
from hourscope.functions.expressions import cents_to_hours, guarded_ratio, moment, to_cents
from hourscope.operators.periods import period_predicate
from hourscope.plans.reports import (
    REFRESH_COLUMNS,
    ReportPeriods,
    both_reports_frame,
    overtime_report_frame,
    save_report,
    shared_cells,
    to_refresh_shape,
)
from hourscope.sources.inputs import Inputs, read_inputs
from hourscope.sources.saved import partition_folder, read_saved
from hourscope.sources.workspace import job_dir

REPORT_PARTITIONS = ("report", "fiscal_year")

SAVED_REPORTS = (
    "report string, period_label string, period_end date, fiscal_year int, fiscal_period int, level string, "
    "indicator_name string, senior string, junior string, measure_hours double, budget_measure_hours double, "
    "productive_hours double, casual_productive_hours double, budget_productive_hours double, rate double, as_of date"
)
DELIVERIES = "delivery string"


def refresh_frame(spark: SparkSession, inputs: Inputs, cfg: ReportConfig, periods: ReportPeriods | None = None,
                  period_keys: list[tuple[int, int]] | None = None) -> DataFrame:
    """Both reports in one shape, from one as_of and one scan of the payroll hours.

    The hours are summed to cells once and checkpointed to the shared
    checkpoint folder; both reports read that snapshot, so the fact table is
    scanned once and a lost executor does not send the job back to it.
    ``period_keys`` narrows the run to some of the reporting periods.
    """
    periods = periods or ReportPeriods(spark, inputs.fiscal_calendar, cfg)
    keys = periods.keys if period_keys is None else sorted(set(period_keys) & set(periods.keys))
    cells = shared_cells(spark, inputs, cfg, period_predicate(keys))
    if period_keys is not None:
        periods = _restricted(spark, periods, keys)
    ot, st = both_reports_frame(spark, inputs, cfg, periods=periods, cells=cells)
    return to_refresh_shape(ot, "overtime").unionByName(to_refresh_shape(st, "sick")).select(*REFRESH_COLUMNS)


def _restricted(spark: SparkSession, periods: ReportPeriods, keys) -> ReportPeriods:
    keep = set(keys)
    out = ReportPeriods.__new__(ReportPeriods)
    out.rows = [r for r in periods.rows if (r.fiscal_year, r.fiscal_period) in keep]
    out.keys = [(r.fiscal_year, r.fiscal_period) for r in out.rows]
    out.frame = periods.frame.where(period_predicate(out.keys))
    return out


def refresh_reports(spark: SparkSession, inputs: Inputs, cfg: ReportConfig, output_dir: str,
                    deliveries: list[str] | None = None) -> DataFrame:
    """Compute both reports and save them in place of the earlier ones."""
    frame = refresh_frame(spark, inputs, cfg)
    # After a stop in between, deliveries are only applied once more.
    _list_deliveries(spark, output_dir, [], "overwrite")
    saved = save_report(frame, cfg, f"{output_dir}/rows", REPORT_PARTITIONS)
    _list_deliveries(spark, output_dir, deliveries or [])
    return saved


def _list_deliveries(spark: SparkSession, output_dir: str, deliveries: list[str], mode: str = "append") -> None:
    spark.createDataFrame([(d,) for d in deliveries], DELIVERIES).write.mode(mode).parquet(f"{output_dir}/deliveries")


def saved_reports(spark: SparkSession, output_dir: str) -> tuple[DataFrame, set[str]] | None:
    """The saved reports with their as_of, and the deliveries they include; None before the first run."""
    rows = read_saved(spark, f"{output_dir}/rows", SAVED_REPORTS)
    if rows is None:
        return None
    listed = read_saved(spark, f"{output_dir}/deliveries", DELIVERIES)
    return rows, {r.delivery for r in listed.collect()} if listed is not None else set()


def workforce_reports_refresh(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                              output_dir: str | None = None) -> DataFrame:
    """Scheduled end-to-end run of both indicator reports."""
    return refresh_reports(spark, read_inputs(spark, data_dir), cfg, output_dir or job_dir(spark, "reports"))


def refresh_touched_periods(spark: SparkSession, inputs: Inputs, cfg: ReportConfig, output_dir: str,
                            delivery: DataFrame, delivery_id: str) -> DataFrame:
    """Bring the report table up to date after one delivery of postings.

    ``inputs.pay_hours`` holds all postings including the delivery.  Only the
    reporting periods that the delivery has rows in are recomputed; within the
    fiscal-year partitions they fall in, the other periods' rows are carried
    over, and all other partitions are kept as they are.  The delivery id is
    listed beside the reports, so applying the same delivery again is a no-op,
    which makes a restart after a stop safe.
    """
    found = saved_reports(spark, output_dir)
    if found is None:
        return refresh_reports(spark, inputs, cfg, output_dir, [delivery_id])
    saved, applied = found
    other = saved.where(F.col("as_of") != F.lit(cfg.as_of)).select("as_of").first()
    if other:
        raise ValueError(f"the reports were built for as_of {other.as_of}; run a full refresh for {cfg.as_of}")
    current = saved.drop("as_of")
    if delivery_id in applied:
        return current
    periods = ReportPeriods(spark, inputs.fiscal_calendar, cfg)
    # Distinct periods of one delivery: at most the number of calendar periods.
    touched_rows = delivery.select("fiscal_year", "fiscal_period").distinct().collect()
    touched = sorted({(r.fiscal_year, r.fiscal_period) for r in touched_rows} & set(periods.keys))
    years = sorted({y for y, _ in touched})
    if touched:
        fresh = refresh_frame(spark, inputs, cfg, periods=periods, period_keys=touched)
        kept = current.where(F.col("fiscal_year").isin(years) & ~period_predicate(touched))
        parts = [partition_folder(report=r, fiscal_year=y) for r in ("overtime", "sick") for y in years]
        current = save_report(kept.unionByName(fresh), cfg, f"{output_dir}/rows", REPORT_PARTITIONS, parts)
    _list_deliveries(spark, output_dir, [delivery_id])
    return current


def level_totals_check(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per report, period and level, the summed hours and whether all levels agree."""
    rows = refresh_frame(spark, read_inputs(spark, data_dir), cfg)
    sums = rows.groupBy("report", "fiscal_year", "fiscal_period", "level").agg(
        F.sum("measure_hours").alias("measure_hours"), F.sum("productive_hours").alias("productive_hours"),
        F.sum("budget_productive_hours").alias("budget_productive_hours"))
    w = Window.partitionBy("report", "fiscal_year", "fiscal_period")
    ok = F.lit(True)
    for c in ("measure_hours", "productive_hours", "budget_productive_hours"):
        nulls = F.sum(F.col(c).isNull().cast("int")).over(w)
        levels = F.count(F.lit(1)).over(w)
        hi, lo = F.max(c).over(w), F.min(c).over(w)
        close = (hi - lo) <= F.lit(1e-9) * F.greatest(F.abs(hi), F.abs(lo), F.lit(1e-300))
        ok = ok & ((nulls == levels) | ((nulls == 0) & close))
    return sums.select("*", ok.alias("consistent"))


def point_in_time_frame(spark: SparkSession, inputs: Inputs, cfg: ReportConfig, known_at: dt.datetime
                        ) -> DataFrame:
    """The overtime report as the postings known at ``known_at`` gave it."""
    known = inputs.replace(pay_hours=inputs.pay_hours.where(F.col("posted_at") < moment(known_at)))
    return overtime_report_frame(spark, known, cfg.with_(as_of=known_at.date()))


def point_in_time_overtime_report(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                                  known_at: dt.datetime = dt.datetime(2026, 7, 1)) -> DataFrame:
    """Overtime report as it stood at ``known_at``: later postings are ignored."""
    return point_in_time_frame(spark, read_inputs(spark, data_dir), cfg, known_at)


def _differs(a, b):
    both_null = a.isNull() & b.isNull()
    one_null = a.isNull() != b.isNull()
    far = F.abs(a - b) > F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))
    return ~both_null & (one_null | F.coalesce(far, F.lit(False)))


def overtime_restatements(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                          before: dt.datetime = dt.datetime(2026, 10, 1),
                          after: dt.datetime = dt.datetime(2027, 1, 8),
                          as_of: dt.date = dt.date(2026, 10, 1)) -> DataFrame:
    """Rows of the overtime report that late postings added, removed or changed."""
    inputs = read_inputs(spark, data_dir)
    keys = ["fiscal_year", "fiscal_period", "level", "senior", "junior"]
    measures = ["overtime_hours", "productive_hours", "overtime_rate"]

    def view(known_at):
        known = inputs.replace(pay_hours=inputs.pay_hours.where(F.col("posted_at") < moment(known_at)))
        return overtime_report_frame(spark, known, cfg.with_(as_of=as_of)).select(*keys, *measures)

    old = view(before).withColumn("_old", F.lit(True)).alias("o")
    new = view(after).withColumn("_new", F.lit(True)).alias("n")
    cond = None
    for k in keys:
        c = F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}"))
        cond = c if cond is None else cond & c
    j = old.join(new, cond, "full")
    change = (F.when(F.col("o._old").isNull(), F.lit("added")).when(F.col("n._new").isNull(), F.lit("removed"))
              .otherwise(F.lit("changed")))
    any_diff = F.lit(False)
    for m in measures:
        any_diff = any_diff | _differs(F.col(f"o.{m}"), F.col(f"n.{m}"))
    out = j.select(
        *[F.coalesce(F.col(f"n.{k}"), F.col(f"o.{k}")).alias(k) for k in keys],
        change.alias("change"),
        F.col("o.overtime_hours").alias("old_overtime_hours"), F.col("n.overtime_hours").alias("new_overtime_hours"),
        F.col("o.productive_hours").alias("old_productive_hours"),
        F.col("n.productive_hours").alias("new_productive_hours"),
        F.col("o.overtime_rate").alias("old_overtime_rate"), F.col("n.overtime_rate").alias("new_overtime_rate"),
        any_diff.alias("_diff"),
    )
    return out.where(F.col("_diff")).drop("_diff")


def _organisation_totals(spark: SparkSession, inputs: Inputs, cfg: ReportConfig, periods: ReportPeriods
                         ) -> DataFrame:
    """Per report and reporting period, the sums of the TOP level (which every level sums to)."""
    ot, st = both_reports_frame(spark, inputs, cfg, periods=periods)
    rows = to_refresh_shape(ot, "overtime").unionByName(to_refresh_shape(st, "sick"))
    return rows.where(F.col("level") == "TOP").groupBy("report", "fiscal_year", "fiscal_period").agg(
        F.sum("measure_hours").alias("measure_hours"), F.sum("productive_hours").alias("productive_hours"))


def late_posting_impact(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG, close_days: int = 14) -> DataFrame:
    """How far late postings moved each report's organisation-wide rate, per reporting period.

    A period first closes ``close_days`` after its end, when nearly all of its
    hours are posted; postings made before that day begins count, as in
    ``point_in_time_overtime_report``.  The latest
    run counts every posting.  Per report and reporting period: the
    organisation totals and rate at first close and now, the change, and the
    distinct postings (and their hours) that arrived after the close.

    Each period keeps its own cut-off in one pass: the payroll lines of the
    reporting window meet a broadcast of the period close times (at most
    ``n_periods`` rows).  Both reports are then computed over the on-time
    lines and over all lines; casual hours and dimensions carry no posting
    time and are used whole in both.
    """
    inputs = read_inputs(spark, data_dir)
    periods = ReportPeriods(spark, inputs.fiscal_calendar, cfg)
    closes = periods.frame.select(
        "fiscal_year", "fiscal_period", "period_label",
        F.date_add("period_end", close_days).cast("timestamp").alias("close_at"))
    window_lines = inputs.pay_hours.where(periods.predicate).join(
        F.broadcast(closes.select("fiscal_year", "fiscal_period", "close_at")), ["fiscal_year", "fiscal_period"])
    on_time = window_lines.where(F.col("posted_at") < F.col("close_at")).select(*inputs.pay_hours.columns)
    first = _organisation_totals(spark, inputs.replace(pay_hours=on_time), cfg, periods).alias("f")
    latest = _organisation_totals(spark, inputs, cfg, periods).alias("l")
    keys = ["report", "fiscal_year", "fiscal_period"]
    both = first.join(latest, [F.col(f"f.{k}") == F.col(f"l.{k}") for k in keys], "full").select(
        *[F.coalesce(F.col(f"l.{k}"), F.col(f"f.{k}")).alias(k) for k in keys],
        F.col("f.measure_hours").alias("first_measure_hours"),
        F.col("l.measure_hours").alias("latest_measure_hours"),
        F.col("f.productive_hours").alias("first_productive_hours"),
        F.col("l.productive_hours").alias("latest_productive_hours"),
    )
    late = (window_lines.where(F.col("posted_at") >= F.col("close_at")).dropDuplicates(["posting_id"])
            .groupBy("fiscal_year", "fiscal_period")
            .agg(F.count(F.lit(1)).alias("late_postings"),
                 cents_to_hours(F.sum(to_cents("actual_hours"))).alias("late_actual_hours")))
    first_rate = guarded_ratio("first_measure_hours", "first_productive_hours")
    latest_rate = guarded_ratio("latest_measure_hours", "latest_productive_hours")
    out = both.join(F.broadcast(closes), ["fiscal_year", "fiscal_period"], "inner").join(
        late, ["fiscal_year", "fiscal_period"], "left")
    return out.select(
        "report", "period_label", "fiscal_year", "fiscal_period", "close_at",
        "first_measure_hours", "latest_measure_hours", "first_productive_hours", "latest_productive_hours",
        first_rate.alias("first_rate"), latest_rate.alias("latest_rate"),
        (latest_rate - first_rate).alias("rate_change"),
        F.coalesce("late_postings", F.lit(0)).alias("late_postings"),
        F.coalesce("late_actual_hours", F.lit(0.0)).alias("late_actual_hours"),
    )
