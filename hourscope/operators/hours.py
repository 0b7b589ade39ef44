"""Payroll and casual hours resolved to the finance hierarchy.

The reports compare productive, overtime and sick hours per finance grain
K7 = (entity, program, sub_program, cost_center, site, fiscal_year,
fiscal_period).  Payroll lines are first summed to *cells* of (cost_center,
site, fiscal_year, fiscal_period) with one conditional sum per hour class.
That partial aggregate is combined map-side, so a cost center that carries a
large share of all lines (a float pool) collapses to a handful of rows before
any shuffle or join; only then are the cells joined to the dimensions.

Summing before joining gives the same totals as joining every line: a cell
that meets ``m`` dimension rows is repeated ``m`` times, exactly as each of
its lines would be, and a group exists when it has at least one line, which
the per-class line counts record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourscope.config import ReportConfig
from hourscope.functions.expressions import join_condition, relabelled_program, to_cents, zero_if_null
from hourscope.schemas import K6, K7
from hourscope.sources.inputs import Inputs

CELL_KEYS = ("cost_center", "site", "fiscal_year", "fiscal_period")
CASUAL_MEASURES = ("casual_productive_hours", "casual_sick_hours", "casual_overtime_hours")


def scoped_programs(inputs: Inputs, cfg: ReportConfig) -> DataFrame:
    """Program rows of the in-scope entities and entity programs, with the program relabelled."""
    return inputs.org_programs.where(
        F.col("entity").isin(list(cfg.entities)) & F.col("entity_program").isin(list(cfg.entity_programs))
    ).select(
        "unit_id",
        "entity",
        "entity_program",
        relabelled_program(cfg).alias("program"),
        "sub_program",
        F.col("site").alias("org_site"),
    )


def scope_dimension(inputs: Inputs, cfg: ReportConfig) -> DataFrame:
    """In-scope units keyed by (cost center code, site).

    cost_centers -> units -> org_programs, inner joins on exact equality, with
    the entity and entity-program scope applied to org_programs and the
    program relabelled.  Repeated dimension rows stay repeated: the reports
    trust their dimensions, so duplicates multiply hours.
    """
    cc = inputs.cost_centers.select("cost_center_id", "cost_center")
    units = inputs.units.select("unit_id", "cost_center_id", "site")
    org = scoped_programs(inputs, cfg)
    return (
        cc.join(units, "cost_center_id", "inner")
        .join(org, "unit_id", "inner")
        .select("cost_center", "site", "unit_id", "entity", "entity_program", "program", "sub_program", "org_site")
    )


def scoped_hours(inputs: Inputs, cfg: ReportConfig) -> DataFrame:
    """Payroll lines resolved to the finance hierarchy and scoped.

    Every matching dimension combination yields a row; unmatched lines vanish.
    All hour codes are kept; hours stay as read (decimal, NULLs kept).
    """
    facts = inputs.pay_hours.where(F.col("fiscal_year") >= cfg.min_fiscal_year).select(
        "cost_center", "site", "fiscal_year", "fiscal_period", "hour_code", "actual_hours", "budget_hours"
    )
    dim = scope_dimension(inputs, cfg)
    return facts.join(dim, ["cost_center", "site"], "inner").select(
        "entity",
        "entity_program",
        "program",
        "sub_program",
        "cost_center",
        F.col("site").alias("hours_site"),
        "org_site",
        "unit_id",
        "fiscal_year",
        "fiscal_period",
        "hour_code",
        "actual_hours",
        "budget_hours",
    )


def _sum_if(cond: Column, value: str) -> Column:
    return F.sum(F.when(cond, to_cents(value)))


def hour_cells(pay_hours: DataFrame, cfg: ReportConfig, period_filter: Column | None = None,
               all_codes: bool = False) -> DataFrame:
    """Payroll lines summed to (cost_center, site, fiscal_year, fiscal_period).

    Per hour class (productive, overtime, sick) the cell holds the number of
    lines and the sums of actual and budget hours, in hundredths of an hour
    (see ``to_cents``; everything derived from cells stays in that unit until
    a job turns it back into hours for its output).  Sums ignore NULLs and are
    NULL when every value is NULL, as a sum over the lines would be.  Only the
    codes the reports use and the in-scope years are read, and lines without
    a cost center or site are dropped since no dimension can match them.
    With ``all_codes`` every hour code is kept and ``n_rows`` counts all lines.
    """
    code = F.col("hour_code")
    prod = code <= cfg.productive_max_code
    ot = code == cfg.overtime_code
    sick = code == cfg.sick_code
    cond = (F.col("fiscal_year") >= cfg.min_fiscal_year) & F.col("cost_center").isNotNull() & F.col("site").isNotNull()
    if not all_codes:
        cond = cond & (prod | ot | sick)
    if period_filter is not None:
        cond = cond & period_filter
    extra = [F.count(F.lit(1)).alias("n_rows")] if all_codes else []
    return (
        pay_hours.where(cond)
        .groupBy(*CELL_KEYS)
        .agg(
            *extra,
            F.count_if(prod).alias("n_productive"),
            _sum_if(prod, "actual_hours").alias("productive_actual"),
            _sum_if(prod, "budget_hours").alias("productive_budget"),
            F.count_if(ot).alias("n_overtime"),
            _sum_if(ot, "actual_hours").alias("overtime_actual"),
            _sum_if(ot, "budget_hours").alias("overtime_budget"),
            F.count_if(sick).alias("n_sick"),
            _sum_if(sick, "actual_hours").alias("sick_actual"),
            _sum_if(sick, "budget_hours").alias("sick_budget"),
        )
    )


def scoped_cells(inputs: Inputs, cfg: ReportConfig, period_filter: Column | None = None,
                 all_codes: bool = False) -> DataFrame:
    """Hour cells joined to the in-scope hierarchy (hours_site and org_site kept)."""
    cells = hour_cells(inputs.pay_hours, cfg, period_filter, all_codes)
    return cells.join(scope_dimension(inputs, cfg), ["cost_center", "site"], "inner").withColumnRenamed(
        "site", "hours_site"
    )


def _site(site_from: str) -> Column:
    if site_from == "org":
        return F.col("org_site").alias("site")
    if site_from == "hours":
        return F.col("hours_site").alias("site")
    raise ValueError(f"site_from must be 'org' or 'hours', not {site_from!r}")


def productive_grain(cells: DataFrame, site_from: str) -> DataFrame:
    """Productive hours per K7, with the overtime sums of the same K7 group.

    A group exists when it has at least one productive line, even if its sums
    are 0 or NULL.  Overtime lines are productive lines, so the overtime sums
    of a group equal what a join of the overtime aggregate on the full K7
    (NULL-safe) would attach.
    """
    keyed = cells.select(
        "entity", "program", "sub_program", "cost_center", _site(site_from), "fiscal_year", "fiscal_period",
        "n_productive", "productive_actual", "productive_budget", "overtime_actual", "overtime_budget",
    )
    return (
        keyed.where((F.col("n_productive") > 0))
        .groupBy(*K7)
        .agg(
            F.sum("productive_actual").alias("productive_hours"),
            F.sum("productive_budget").alias("budget_productive_hours"),
            F.sum("overtime_actual").alias("overtime_sum"),
            F.sum("overtime_budget").alias("budget_overtime_sum"),
        )
    )


def class_grain(cells: DataFrame, hour_class: str, site_from: str) -> DataFrame:
    """Actual and budget hours of one class ('overtime' or 'sick') per K7."""
    n, actual, budget = f"n_{hour_class}", f"{hour_class}_actual", f"{hour_class}_budget"
    return (
        cells.where(F.col(n) > 0)
        .select("entity", "program", "sub_program", "cost_center", _site(site_from), "fiscal_year",
                "fiscal_period", actual, budget)
        .groupBy(*K7)
        .agg(F.sum(actual).alias(f"{hour_class}_hours"), F.sum(budget).alias(f"budget_{hour_class}_hours"))
    )


def casual_totals(inputs: Inputs, cfg: ReportConfig, period_filter: Column | None = None) -> DataFrame:
    """Casual-staff hours per K7, labelled through org_programs without scope.

    Each casual row meets every org row of its unit (left join, so orphans keep
    NULL hierarchy columns and can never match a report row).  The cost center
    and site come from the casual rows.  Rows are summed per unit first, which
    gives the same sums as labelling each row.
    """
    casual = inputs.casual_hours
    if period_filter is not None:
        casual = casual.where(period_filter)
    per_unit = casual.groupBy("unit_id", "cost_center", "site", "fiscal_year", "fiscal_period").agg(
        F.sum(to_cents("productive_hours")).alias("casual_productive_hours"),
        F.sum(to_cents("sick_hours")).alias("casual_sick_hours"),
        F.sum(to_cents("overtime_hours")).alias("casual_overtime_hours"),
    )
    org = inputs.org_programs.select(
        "unit_id", "entity", relabelled_program(cfg).alias("program"), "sub_program"
    )
    # The relabel is decided on the org row, so an orphan keeps a NULL program.
    labelled = per_unit.join(org, "unit_id", "left")
    return labelled.groupBy(*K7).agg(*[F.sum(c).alias(c) for c in CASUAL_MEASURES])


def _attach(left: DataFrame, right: DataFrame, keys, null_safe: bool) -> DataFrame:
    """Left join ``right``'s non-key columns onto ``left`` on ``keys``.

    Plain equality (a NULL key never matches) unless ``null_safe``.  Every
    matching right row yields a row, so a right side at a finer grain than
    ``keys`` repeats the left row.
    """
    keys = list(keys)
    extra = [c for c in right.columns if c not in keys and c not in K7]
    if not null_safe:
        return left.join(right.select(*keys, *extra), keys, "left")
    l, r = left.alias("l"), right.select(*keys, *extra).alias("r")
    joined = l.join(r, join_condition(l, r, keys, null_safe=True), "left")
    return joined.select(*[F.col(f"l.{c}") for c in left.columns], *[F.col(f"r.{c}") for c in extra])


def _casual_subset(casual: DataFrame, keys, measures) -> DataFrame:
    return casual.select(*keys, *measures)


def overtime_detail(
    inputs: Inputs,
    cfg: ReportConfig,
    period_filter: Column | None = None,
    net_of_casual: bool = False,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Productive hours per K7 with overtime and casual hours attached.

    Default grain: the site comes from org_programs; overtime attaches on the
    full K7 by plain equality (a NULL key loses its overtime) and casual hours
    on K6 by plain equality, so several casual sub-programs repeat the row.
    With ``cfg.strict_grain`` the site comes from the hours, and overtime and
    casual hours attach on the full K7 with NULL equal to NULL.

    With ``net_of_casual`` casual productive and overtime hours are subtracted
    from productive and overtime hours (no floor at zero).

    ``cells`` may be passed in when several details share one scan; they must
    come from :func:`scoped_cells` with the same ``period_filter``.
    """
    strict = cfg.strict_grain
    if cells is None:
        cells = scoped_cells(inputs, cfg, period_filter)
    prod = productive_grain(cells, "hours" if strict else "org")
    if strict:
        overtime = zero_if_null("overtime_sum")
        budget_overtime = zero_if_null("budget_overtime_sum")
    else:
        any_null = F.lit(False)
        for k in K7:
            any_null = any_null | F.col(k).isNull()
        overtime = F.when(any_null, F.lit(0)).otherwise(zero_if_null("overtime_sum"))
        budget_overtime = F.when(any_null, F.lit(0)).otherwise(zero_if_null("budget_overtime_sum"))
    prod = prod.select(*K7, "productive_hours", "budget_productive_hours",
                       overtime.alias("overtime_hours"), budget_overtime.alias("budget_overtime_hours"))

    casual_period = period_filter if period_filter is not None else (F.col("fiscal_year") >= cfg.min_fiscal_year)
    casual = casual_totals(inputs, cfg, casual_period)
    keys = K7 if strict else K6
    casual = _casual_subset(casual, K7, ["casual_productive_hours", "casual_overtime_hours"])
    joined = _attach(prod, casual, keys, null_safe=strict)
    casual_prod = zero_if_null("casual_productive_hours")
    if net_of_casual:
        productive = F.col("productive_hours") - casual_prod
        overtime_hours = F.col("overtime_hours") - zero_if_null("casual_overtime_hours")
    else:
        productive = F.col("productive_hours")
        overtime_hours = F.col("overtime_hours")
    return joined.select(
        *K7,
        productive.alias("productive_hours"),
        casual_prod.alias("casual_productive_hours"),
        overtime_hours.alias("overtime_hours"),
        F.col("budget_productive_hours"),
        F.col("budget_overtime_hours"),
    )


def _attach_sick_on_k6(cells: DataFrame) -> DataFrame:
    """Productive rows per K7 (site from the hours), each repeated per sick row of its K6.

    This is the left join of the sick aggregate onto the productive aggregate
    on K6 by plain equality, computed from one aggregate of the cells instead
    of two: each K7 group carries both classes, a window over K6 collects the
    group's sick rows, and every productive row is exploded over that list
    (one row with NULL sick hours when it is empty).  A row with a NULL K6
    value matches nothing, as under plain equality.  The list holds at most
    one entry per sub-program of the K6 group, so its size is bounded by the
    dimensions, not by the number of payroll lines.  Reading the cells once
    means the payroll lines are scanned once even though two aggregates of
    them meet in the join.
    """
    grain = (
        cells.select(*[c for c in cells.columns if c != "org_site"])
        .withColumnRenamed("hours_site", "site")
        .groupBy(*K7)
        .agg(
            F.sum("n_productive").alias("n_productive"),
            F.sum("productive_actual").alias("productive_hours"),
            F.sum("productive_budget").alias("budget_productive_hours"),
            F.sum("n_sick").alias("n_sick"),
            F.sum("sick_actual").alias("sick_hours"),
            F.sum("sick_budget").alias("budget_sick_hours"),
        )
    )
    sick_row = F.when(F.col("n_sick") > 0, F.struct(F.col("sick_hours").alias("a"),
                                                    F.col("budget_sick_hours").alias("b")))
    any_null = F.lit(False)
    for k in K6:
        any_null = any_null | F.col(k).isNull()
    matches = F.when(any_null, F.array()).otherwise(F.collect_list(sick_row).over(Window.partitionBy(*K6)))
    listed = grain.select(*K7, "n_productive", "productive_hours", "budget_productive_hours",
                          matches.alias("_sick"))
    return listed.where(F.col("n_productive") > 0).select(
        *K7, "productive_hours", "budget_productive_hours", F.explode_outer("_sick").alias("_s")
    ).select(*K7, "productive_hours", "budget_productive_hours",
             F.col("_s.a").alias("sick_hours"), F.col("_s.b").alias("budget_sick_hours"))


def sick_detail(inputs: Inputs, cfg: ReportConfig, period_filter: Column | None = None,
                cells: DataFrame | None = None) -> DataFrame:
    """Productive and sick hours per finance grain, net of casual staff.

    The site comes from the hours.  Sick hours, then casual hours, attach on K6
    by plain equality (strict grain: full K7, NULL-safe); each match yields a
    row.  Casual productive and sick hours are subtracted; budgets are not.
    sub_program is carried for the rollup but is not part of the result grain.
    """
    strict = cfg.strict_grain
    if cells is None:
        cells = scoped_cells(inputs, cfg, period_filter)
    keys = K7 if strict else K6
    if strict:
        # On the full K7 (NULL-safe) the sick sums are those of the same group.
        grouped = (
            cells.select(*[c for c in cells.columns if c != "org_site"])
            .withColumnRenamed("hours_site", "site")
            .groupBy(*K7)
            .agg(
                F.sum("n_productive").alias("n_productive"),
                F.sum("productive_actual").alias("productive_hours"),
                F.sum("productive_budget").alias("budget_productive_hours"),
                F.sum("n_sick").alias("n_sick"),
                F.sum("sick_actual").alias("sick_hours"),
                F.sum("sick_budget").alias("budget_sick_hours"),
            )
            .where(F.col("n_productive") > 0)
        )
        with_sick = grouped.select(
            *K7, "productive_hours", "budget_productive_hours",
            F.when(F.col("n_sick") > 0, F.col("sick_hours")).alias("sick_hours"),
            F.when(F.col("n_sick") > 0, F.col("budget_sick_hours")).alias("budget_sick_hours"),
        )
    else:
        with_sick = _attach_sick_on_k6(cells)

    casual_period = period_filter if period_filter is not None else (F.col("fiscal_year") >= cfg.min_fiscal_year)
    casual = _casual_subset(
        casual_totals(inputs, cfg, casual_period), K7, ["casual_productive_hours", "casual_sick_hours"]
    )
    joined = _attach(with_sick, casual, keys, null_safe=strict)
    return joined.select(
        "entity",
        "program",
        "sub_program",
        "cost_center",
        "site",
        "fiscal_year",
        "fiscal_period",
        (F.col("productive_hours") - zero_if_null("casual_productive_hours")).alias("productive_hours"),
        zero_if_null("casual_productive_hours").alias("casual_productive_hours"),
        (zero_if_null("sick_hours") - zero_if_null("casual_sick_hours")).alias("sick_hours"),
        F.col("casual_sick_hours"),
        F.col("budget_productive_hours"),
        zero_if_null("budget_sick_hours").alias("budget_sick_hours"),
    )
