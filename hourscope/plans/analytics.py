"""Analytic views built on the report stages.

Trends (rolling, year-to-date, change), finance-hierarchy and site views,
rankings, outliers and streaks.  Everything is a window or an aggregate over
already-summed report rows, partitioned by director or cost center, so no
window ever runs over one unpartitioned stream of fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourscope.config import DEFAULT_CONFIG, ReportConfig
from hourscope.functions.expressions import (
    as_double,
    cents_to_hours,
    guarded_ratio,
    kept_program,
    period_index,
    zero_if_null,
)
from hourscope.operators import hours as H
from hourscope.operators.owners import assign_owners
from hourscope.plans.reports import (
    ReportPeriods,
    both_reports_frame,
    overtime_rollup_frame,
    shared_cells,
    sick_rollup_frame,
    to_refresh_shape,
)
from hourscope.sources.inputs import Inputs, read_inputs


def _top(rollup: DataFrame, measure: str, rate: str) -> DataFrame:
    return rollup.where(F.col("level") == "TOP").select(
        "fiscal_year", "fiscal_period", F.col("junior").alias("director"), measure, "productive_hours", rate
    )


def budget_variance(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Actual versus budget hours per cost center, period and hour class.

    hour_class 'productive' (codes up to 199), 'overtime' (104, also in
    productive) or 'sick' (206); a class appears where it has rows.
    """
    return budget_variance_frame(read_inputs(spark, data_dir), cfg)


def budget_variance_frame(inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    cells = H.scoped_cells(inputs, cfg)
    per_cc = cells.groupBy("cost_center", "fiscal_year", "fiscal_period").agg(
        *[F.sum(f"n_{c}").alias(f"n_{c}") for c in ("productive", "overtime", "sick")],
        *[F.sum(f"{c}_{m}").alias(f"{c}_{m}") for c in ("productive", "overtime", "sick") for m in ("actual", "budget")],
    )
    classes = F.explode(F.array(*[
        F.struct(F.lit(c).alias("hour_class"), F.col(f"n_{c}").alias("n"), F.col(f"{c}_actual").alias("a"),
                 F.col(f"{c}_budget").alias("b"))
        for c in ("productive", "overtime", "sick")
    ])).alias("x")
    long = per_cc.select("cost_center", "fiscal_year", "fiscal_period", classes).where(F.col("x.n") > 0)
    actual, budget = cents_to_hours("x.a"), cents_to_hours("x.b")
    variance = actual - budget
    ratio = F.when(budget.isNull() | (budget == 0), F.lit(None).cast("double")).otherwise(variance / budget)
    return long.select(
        "cost_center", "fiscal_year", "fiscal_period", F.col("x.hour_class").alias("hour_class"),
        actual.alias("actual_hours"), budget.alias("budget_hours"), variance.alias("variance"),
        ratio.alias("variance_ratio"),
    )


def rolling_overtime_rate(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                          window_periods: int = 13) -> DataFrame:
    """Trailing ``window_periods`` overtime rate per director (TOP level).

    The window spans calendar periods (13 per year), so a missing period adds
    nothing rather than stretching the window.
    """
    top = _top(overtime_rollup_frame(read_inputs(spark, data_dir), cfg), "overtime_hours", "overtime_rate")
    top = top.withColumn("_idx", period_index())
    w = Window.partitionBy("director").orderBy("_idx").rangeBetween(-(window_periods - 1), 0)
    return top.select(
        "fiscal_year", "fiscal_period", "director",
        F.sum("overtime_hours").over(w).alias("window_overtime_hours"),
        F.sum("productive_hours").over(w).alias("window_productive_hours"),
        F.count(F.lit(1)).over(w).cast("int").alias("periods_present"),
    ).select(
        "fiscal_year", "fiscal_period", "director", "window_overtime_hours", "window_productive_hours",
        guarded_ratio("window_overtime_hours", "window_productive_hours").alias("rolling_rate"),
        "periods_present",
    )


def year_to_date_rates(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fiscal year-to-date overtime and sick rates per director."""
    inputs = read_inputs(spark, data_dir)
    cells = shared_cells(spark, inputs, cfg)
    ot = _top(overtime_rollup_frame(inputs, cfg, cells=cells), "overtime_hours", "overtime_rate")
    st = _top(sick_rollup_frame(inputs, cfg, cells=cells), "sick_hours", "sick_rate")
    null = F.lit(None).cast("double")
    stacked = ot.select("fiscal_year", "fiscal_period", "director", "overtime_hours",
                        F.col("productive_hours").alias("ot_productive"), null.alias("sick_hours"),
                        null.alias("net_productive")).unionByName(
        st.select("fiscal_year", "fiscal_period", "director", null.alias("overtime_hours"),
                  null.alias("ot_productive"), "sick_hours", F.col("productive_hours").alias("net_productive")))
    per = stacked.groupBy("fiscal_year", "fiscal_period", "director").agg(
        *[F.sum(c).alias(c) for c in ("overtime_hours", "ot_productive", "sick_hours", "net_productive")]
    )
    w = Window.partitionBy("director", "fiscal_year").orderBy("fiscal_period").rangeBetween(
        Window.unboundedPreceding, 0)
    ytd = per.select(
        "fiscal_year", "fiscal_period", "director",
        *[zero_if_null(F.sum(c).over(w)).alias(n) for c, n in (
            ("overtime_hours", "ytd_overtime_hours"), ("ot_productive", "ytd_productive_hours"),
            ("sick_hours", "ytd_sick_hours"), ("net_productive", "ytd_net_productive_hours"))],
    )
    return ytd.select(
        "fiscal_year", "fiscal_period", "director", "ytd_overtime_hours", "ytd_productive_hours",
        guarded_ratio("ytd_overtime_hours", "ytd_productive_hours").alias("ytd_overtime_rate"),
        "ytd_sick_hours", "ytd_net_productive_hours",
        guarded_ratio("ytd_sick_hours", "ytd_net_productive_hours").alias("ytd_sick_rate"),
    )


def rate_change(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Change of each director's rate against the previous period and a year earlier.

    Rows are the TOP rows of the reporting periods; the comparison rates come
    from the full rollup, so they exist even for periods outside the window.
    """
    inputs = read_inputs(spark, data_dir)
    periods = ReportPeriods(spark, inputs.fiscal_calendar, cfg)
    cells = shared_cells(spark, inputs, cfg)
    tops = [
        _top(overtime_rollup_frame(inputs, cfg, cells=cells), "overtime_hours", "overtime_rate")
        .select(F.lit("overtime").alias("report"), "fiscal_year", "fiscal_period", "director",
                F.col("overtime_rate").alias("rate")),
        _top(sick_rollup_frame(inputs, cfg, cells=cells), "sick_hours", "sick_rate")
        .select(F.lit("sick").alias("report"), "fiscal_year", "fiscal_period", "director",
                F.col("sick_rate").alias("rate")),
    ]
    top = tops[0].unionByName(tops[1]).withColumn("_idx", period_index())
    w = Window.partitionBy("report", "director").orderBy("_idx")
    with_prev = top.select(
        "report", "fiscal_year", "fiscal_period", "director", "rate",
        F.max("rate").over(w.rangeBetween(-1, -1)).alias("prev_rate"),
        F.max("rate").over(w.rangeBetween(-13, -13)).alias("year_ago_rate"),
    )
    in_window = with_prev.join(F.broadcast(periods.frame.select("fiscal_year", "fiscal_period")),
                               ["fiscal_year", "fiscal_period"], "left_semi")
    return in_window.select(
        "report", "fiscal_year", "fiscal_period", "director", "rate", "prev_rate", "year_ago_rate",
        (F.col("rate") - F.col("prev_rate")).alias("change_prev"),
        (F.col("rate") - F.col("year_ago_rate")).alias("change_year"),
    )


def program_rates(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Overtime and sick rates per program and period (finance-hierarchy view)."""
    inputs = read_inputs(spark, data_dir)
    cells = shared_cells(spark, inputs, cfg)
    ot = H.overtime_detail(inputs, cfg, cells=cells).where(kept_program(cfg)).groupBy(
        "program", "fiscal_year", "fiscal_period").agg(
        F.sum("overtime_hours").alias("overtime_hours"), F.sum("productive_hours").alias("productive_hours"))
    st = H.sick_detail(inputs, cfg, cells=cells).where(kept_program(cfg)).groupBy(
        "program", "fiscal_year", "fiscal_period").agg(
        F.sum("sick_hours").alias("sick_hours"), F.sum("productive_hours").alias("net_productive_hours"))
    j = ot.join(st, ["program", "fiscal_year", "fiscal_period"], "full")
    return j.select(
        "program", "fiscal_year", "fiscal_period",
        cents_to_hours("overtime_hours").alias("overtime_hours"),
        cents_to_hours("productive_hours").alias("productive_hours"),
        guarded_ratio("overtime_hours", "productive_hours").alias("overtime_rate"),
        cents_to_hours("sick_hours").alias("sick_hours"),
        cents_to_hours("net_productive_hours").alias("net_productive_hours"),
        guarded_ratio("sick_hours", "net_productive_hours").alias("sick_rate"),
    )


def site_rates(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Overtime and sick rates per site and period over all in-scope hours."""
    cells = H.scoped_cells(read_inputs(spark, data_dir), cfg, all_codes=True)
    g = cells.groupBy(F.col("hours_site").alias("site"), "fiscal_year", "fiscal_period").agg(
        zero_if_null(F.sum("productive_actual")).alias("productive_hours"),
        zero_if_null(F.sum("overtime_actual")).alias("overtime_hours"),
        zero_if_null(F.sum("sick_actual")).alias("sick_hours"),
    )
    return g.select(
        "site", "fiscal_year", "fiscal_period",
        cents_to_hours("productive_hours").alias("productive_hours"),
        cents_to_hours("overtime_hours").alias("overtime_hours"),
        cents_to_hours("sick_hours").alias("sick_hours"),
        guarded_ratio("overtime_hours", "productive_hours").alias("overtime_rate"),
        guarded_ratio("sick_hours", "productive_hours").alias("sick_rate"),
    )


def casual_share(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of productive hours worked by casual staff per program and period.

    Both sides are summed to (program, period) before they meet, so each
    source row counts once; a NULL program is a group of its own.
    """
    inputs = read_inputs(spark, data_dir)
    prod = H.productive_grain(H.scoped_cells(inputs, cfg), "org").groupBy(
        "program", "fiscal_year", "fiscal_period").agg(F.sum("productive_hours").alias("productive_hours"))
    casual = H.casual_totals(inputs, cfg, F.col("fiscal_year") >= cfg.min_fiscal_year).groupBy(
        "program", "fiscal_year", "fiscal_period").agg(F.sum("casual_productive_hours").alias("casual"))
    p, c = prod.alias("p"), casual.alias("c")
    cond = (p.program.eqNullSafe(c.program) & (p.fiscal_year == c.fiscal_year)
            & (p.fiscal_period == c.fiscal_period))
    j = p.join(c, cond, "left").select("p.program", "p.fiscal_year", "p.fiscal_period", "p.productive_hours",
                                       zero_if_null("c.casual").alias("casual_productive_hours"))
    return j.select(
        "program", "fiscal_year", "fiscal_period", cents_to_hours("productive_hours").alias("productive_hours"),
        cents_to_hours("casual_productive_hours").alias("casual_productive_hours"),
        guarded_ratio("casual_productive_hours", "productive_hours").alias("casual_share"),
    )


def _bottom_by_cost_center(inputs, cfg) -> DataFrame:
    rollup = overtime_rollup_frame(inputs, cfg, levels=("BOTTOM",))
    return rollup.groupBy(F.col("junior").alias("cost_center"), "fiscal_year", "fiscal_period").agg(
        F.sum("overtime_hours").alias("overtime_hours"), F.sum("productive_hours").alias("productive_hours"))


def overtime_streaks(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                     threshold: float = 0.10, min_length: int = 3) -> DataFrame:
    """Runs of consecutive periods with a cost center's overtime rate above ``threshold``."""
    per = _bottom_by_cost_center(read_inputs(spark, data_dir), cfg)
    high = per.where(guarded_ratio("overtime_hours", "productive_hours") > threshold)
    return period_runs(high, min_length, ["overtime_hours", "productive_hours"])


def period_runs(rows: DataFrame, min_length: int, sums: list[str]) -> DataFrame:
    """Runs of at least ``min_length`` consecutive periods among a cost center's rows, with ``sums`` added up.

    Classic gaps-and-islands: consecutive period numbers minus their row number
    are constant within a run.  ``rows`` has one row per cost center and period.
    """
    w = Window.partitionBy("cost_center").orderBy("_idx")
    numbered = rows.withColumn("_idx", period_index())
    runs = numbered.withColumn("_run", F.col("_idx") - F.row_number().over(w)).groupBy("cost_center", "_run").agg(
        F.min("_idx").alias("_start"), F.max("_idx").alias("_end"), F.count(F.lit(1)).alias("periods"),
        *[F.sum(c).alias(c) for c in sums])
    return runs.where(F.col("periods") >= min_length).select(
        "cost_center",
        F.floor(F.col("_start") / 13).cast("int").alias("start_year"),
        (F.col("_start") % 13 + 1).cast("int").alias("start_period"),
        F.floor(F.col("_end") / 13).cast("int").alias("end_year"),
        (F.col("_end") % 13 + 1).cast("int").alias("end_period"),
        F.col("periods").cast("int").alias("periods"),
        *sums,
    )


def top_cost_centers_by_director(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                                 k: int = 5, min_productive_hours: float = 100.0) -> DataFrame:
    """Per director and reporting period, the ``k`` cost centers with the highest overtime rate."""
    inputs = read_inputs(spark, data_dir)
    periods = ReportPeriods(spark, inputs.fiscal_calendar, cfg)
    owned = assign_owners(H.overtime_detail(inputs, cfg, periods.predicate), inputs.owner_map, cfg)
    per = owned.groupBy("fiscal_year", "fiscal_period", "director", "cost_center").agg(
        F.sum("overtime_hours").alias("overtime_hours"), F.sum("productive_hours").alias("productive_hours"))
    # Detail hours are hundredths of an hour.
    per = per.where(F.col("director").isNotNull() & (F.col("productive_hours") >= min_productive_hours * 100))
    per = per.withColumn("overtime_rate", guarded_ratio("overtime_hours", "productive_hours"))
    w = Window.partitionBy("fiscal_year", "fiscal_period", "director").orderBy(
        F.col("overtime_rate").desc(), F.col("cost_center").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "fiscal_year", "fiscal_period", "director", F.col("rank").cast("int").alias("rank"), "cost_center",
        cents_to_hours("overtime_hours").alias("overtime_hours"),
        cents_to_hours("productive_hours").alias("productive_hours"),
        "overtime_rate",
    )


def overtime_outliers(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                      baseline_periods: int = 13, min_baseline: int = 8, z_limit: float = 3.0) -> DataFrame:
    """Cost-center periods whose overtime rate is ``z_limit`` deviations off its own past year."""
    cells = H.scoped_cells(read_inputs(spark, data_dir), cfg, all_codes=True)
    per = cells.groupBy("cost_center", "fiscal_year", "fiscal_period").agg(
        F.sum("productive_actual").alias("productive"), F.sum("overtime_actual").alias("overtime"))
    rate = F.when(F.col("productive").isNull() | (F.col("productive") <= 0), F.lit(None).cast("double")).otherwise(
        as_double(zero_if_null("overtime")) / as_double("productive"))
    per = per.select("cost_center", "fiscal_year", "fiscal_period", rate.alias("overtime_rate"),
                     period_index().alias("_idx"))
    w = Window.partitionBy("cost_center").orderBy("_idx").rangeBetween(-baseline_periods, -1)
    base = per.select(
        "*",
        F.count("overtime_rate").over(w).alias("_n"),
        F.avg("overtime_rate").over(w).alias("baseline_mean"),
        F.stddev_pop("overtime_rate").over(w).alias("baseline_sd"),
    ).where((F.col("_n") >= min_baseline) & F.col("overtime_rate").isNotNull())
    z = F.when(F.col("baseline_sd") == 0, F.lit(None).cast("double")).otherwise(
        (F.col("overtime_rate") - F.col("baseline_mean")) / F.col("baseline_sd"))
    return base.select("cost_center", "fiscal_year", "fiscal_period", "overtime_rate", "baseline_mean",
                       "baseline_sd", z.alias("z_score")).where(F.abs(F.col("z_score")) >= z_limit)


def budget_rate_report(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Budgeted versus actual rates per director over the reporting periods."""
    inputs = read_inputs(spark, data_dir)
    ot, st = both_reports_frame(spark, inputs, cfg)
    rows = to_refresh_shape(ot, "overtime").unionByName(to_refresh_shape(st, "sick")).where(
        F.col("level") == "TOP")
    budget_rate = guarded_ratio("budget_measure_hours", "budget_productive_hours")
    return rows.select(
        "report", "fiscal_year", "fiscal_period", F.col("junior").alias("director"),
        F.col("rate").alias("actual_rate"), budget_rate.alias("budget_rate"),
        (F.col("rate") - budget_rate).alias("gap"),
    )


def approx_rate_quantiles(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of cost-center overtime rates per period.

    ``percentile_approx`` keeps a bounded sketch per group; with accuracy
    10000 the returned value's rank is within n/10000 of the exact rank.
    """
    inputs = read_inputs(spark, data_dir)
    ot, _ = both_reports_frame(spark, inputs, cfg)
    rows = ot.where((F.col("level") == "BOTTOM") & F.col("overtime_rate").isNotNull())
    g = rows.groupBy("fiscal_year", "fiscal_period").agg(
        F.count(F.lit(1)).alias("cost_centers"),
        F.percentile_approx("overtime_rate", [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select("fiscal_year", "fiscal_period", "cost_centers", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"))


def budget_rate_rollup(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Budgeted beside actual overtime and sick rates at all three ownership levels.

    Over the reporting periods of both reports.  Each rollup row already
    carries the budget sums of its group, so the budget rate is their ratio
    (budget measure / budget productive hours; 0 on a zero denominator, NULL on
    a NULL one) and rolls up by the same grouping sets as the actual rate.
    ``gap`` = actual rate - budget rate.  Both reports share one scan.
    """
    inputs = read_inputs(spark, data_dir)
    ot, st = both_reports_frame(spark, inputs, cfg)
    rows = to_refresh_shape(ot, "overtime").unionByName(to_refresh_shape(st, "sick"))
    budget_rate = guarded_ratio("budget_measure_hours", "budget_productive_hours")
    return rows.select(
        "report", "period_label", "period_end", "fiscal_year", "fiscal_period", "level", "senior", "junior",
        F.col("rate").alias("actual_rate"), budget_rate.alias("budget_rate"),
        (F.col("rate") - budget_rate).alias("gap"),
    )


def manager_span(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Span of control per manager and reporting period, to spot overloaded managers.

    Over the owned overtime detail (programs excluded, owners resolved by
    override, map and fallback) of the reporting periods: how many directors
    a manager reports to and how many cost centers and sites they answer for,
    with the productive and overtime hours the reports give them and the
    overtime rate.  Rows without a manager (unmapped) form one NULL group.
    The detail is already summed to the finance grain, so the distinct counts
    run over at most one row per cost center, site and sub-program.
    """
    inputs = read_inputs(spark, data_dir)
    periods = ReportPeriods(spark, inputs.fiscal_calendar, cfg)
    owned = assign_owners(H.overtime_detail(inputs, cfg, periods.predicate), inputs.owner_map, cfg)
    per = owned.groupBy("fiscal_year", "fiscal_period", "manager").agg(
        F.count_distinct("director").cast("int").alias("directors"),
        F.count_distinct("cost_center").cast("int").alias("cost_centers"),
        F.count_distinct("site").cast("int").alias("sites"),
        F.sum("productive_hours").alias("productive_hours"),
        F.sum("overtime_hours").alias("overtime_hours"),
    )
    p = F.broadcast(periods.frame.select("fiscal_year", "fiscal_period", "period_label", "period_end"))
    return per.join(p, ["fiscal_year", "fiscal_period"], "inner").select(
        "period_label", "period_end", "fiscal_year", "fiscal_period", "manager", "directors", "cost_centers",
        "sites", cents_to_hours("productive_hours").alias("productive_hours"),
        cents_to_hours("overtime_hours").alias("overtime_hours"),
        guarded_ratio("overtime_hours", "productive_hours").alias("overtime_rate"),
    )
