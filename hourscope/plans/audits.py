"""Data-quality audits and payroll profiles.

They explain why hours do or do not reach the reports (missing dimension
rows, untrimmed codes, repeated keys, orphans), and profile the payroll feed
(pay runs, posting lag, reversals, copies, concentration).  Fact tables are
always summed per key first, so a heavy key collapses map-side before any
shuffle, and dimension lookups are joined to those sums.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourscope.config import DEFAULT_CONFIG, ReportConfig
from hourscope.functions.expressions import cents_to_hours, hour_class_productive, relabelled_program, to_cents
from hourscope.operators import hours as H
from hourscope.plans.reports import ReportPeriods
from hourscope.sources.inputs import read_inputs
from hourscope.sources.saved import save_table
from hourscope.sources.workspace import job_dir

log = logging.getLogger(__name__)


def distinct_postings(pay_hours: DataFrame, *columns: str) -> DataFrame:
    """One row per posting_id with some of its columns.

    Re-sent copies are identical, so distinct rows are distinct postings.
    Only the named columns are read and shuffled, and they are hashed rather
    than sorted.
    """
    return pay_hours.select("posting_id", *columns).distinct()


def pay_run_totals(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hours carried by each pay run per site and hour class."""
    ph = distinct_postings(read_inputs(spark, data_dir).pay_hours, "pay_date", "site", "hour_code", "cost_center", "actual_hours")
    return ph.groupBy("pay_date", "site", hour_class_productive(cfg).alias("hour_class")).agg(
        F.count(F.lit(1)).alias("postings"),
        cents_to_hours(F.sum(to_cents("actual_hours"))).alias("actual_hours"),
        F.count_distinct("cost_center").alias("cost_centers"),
    )


def _key_flags(inputs) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    cc = inputs.cost_centers.select("cost_center_id", "cost_center")
    codes = cc.select("cost_center").distinct().withColumn("has_cc", F.lit(True))
    unit_pairs = cc.join(inputs.units.select("unit_id", "cost_center_id", "site"), "cost_center_id")
    units = unit_pairs.select("cost_center", "site").distinct().withColumn("has_unit", F.lit(True))
    programs = (
        unit_pairs.join(inputs.org_programs.select("unit_id").distinct(), "unit_id", "left_semi")
        .select("cost_center", "site").distinct().withColumn("has_program", F.lit(True))
    )
    owners = inputs.owner_map.select("cost_center", "site").distinct().withColumn("has_owner", F.lit(True))
    return codes, units, programs, owners


def unresolved_hours_audit(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hours that cannot reach the reports, by first failing reason and fiscal year."""
    inputs = read_inputs(spark, data_dir)
    facts = inputs.pay_hours.groupBy("cost_center", "site", "fiscal_year").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(to_cents("actual_hours")).alias("actual_hours"))
    codes, units, programs, owners = _key_flags(inputs)
    j = (facts.join(codes, "cost_center", "left").join(units, ["cost_center", "site"], "left")
         .join(programs, ["cost_center", "site"], "left").join(owners, ["cost_center", "site"], "left"))
    reason = (
        F.when(F.col("has_cc").isNull(), F.lit("no_cost_center"))
        .when(F.col("has_unit").isNull(), F.lit("no_unit"))
        .when(F.col("has_program").isNull(), F.lit("no_program"))
        .when(F.col("has_owner").isNull(), F.lit("no_owner"))
    )
    return j.select(reason.alias("reason"), "fiscal_year", "rows", "actual_hours").where(
        F.col("reason").isNotNull()).groupBy("reason", "fiscal_year").agg(
        F.sum("rows").alias("rows"), cents_to_hours(F.sum("actual_hours")).alias("actual_hours"))


def grain_multiplication_audit(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG
                               ) -> DataFrame:
    """K6 keys whose several sub-programs repeat detail rows, with the casual hours added."""
    inputs = read_inputs(spark, data_dir)
    detail = H.overtime_detail(inputs, cfg)
    k6 = ["entity", "program", "cost_center", "site", "fiscal_year", "fiscal_period"]
    per = detail.groupBy(*k6).agg(
        F.count(F.lit(1)).alias("detail_rows"), F.count_distinct("sub_program").alias("sub_programs"),
        F.sum("casual_productive_hours").alias("detail_casual"),
    ).where(F.col("detail_rows") > 1)
    casual = H.casual_totals(inputs, cfg, F.col("fiscal_year") >= cfg.min_fiscal_year).groupBy(*k6).agg(
        F.sum("casual_productive_hours").alias("casual"))
    j = per.join(casual, k6, "left")
    return j.select(*k6, "detail_rows", "sub_programs",
                    cents_to_hours(F.col("detail_casual") - F.coalesce(F.col("casual"), F.lit(0))).alias(
                        "inflated_casual_hours"))


def casual_orphan_audit(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Casual rows that cannot be tied to the hierarchy, by issue and fiscal year."""
    inputs = read_inputs(spark, data_dir)
    keys = ["unit_id", "cost_center", "site", "fiscal_year"]
    casual = inputs.casual_hours.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(to_cents("productive_hours")).alias("productive_hours"))
    unit_attrs = inputs.units.select("unit_id", "cost_center_id", F.col("site").alias("u_site")).join(
        inputs.cost_centers.select("cost_center_id", F.col("cost_center").alias("u_code")), "cost_center_id", "left")
    j = casual.join(unit_attrs, "unit_id", "left")
    flags = j.groupBy(*keys, "rows", "productive_hours").agg(
        F.max(F.col("cost_center_id").isNotNull() | F.col("u_site").isNotNull()).alias("known"),
        F.max(F.coalesce(F.col("site") == F.col("u_site"), F.lit(False))).alias("site_ok"),
        F.max(F.coalesce(F.col("cost_center") == F.col("u_code"), F.lit(False))).alias("code_ok"),
    )
    issue = (F.when(~F.coalesce(F.col("known"), F.lit(False)), F.lit("unknown_unit"))
             .when(~F.col("site_ok"), F.lit("site_mismatch"))
             .when(~F.col("code_ok"), F.lit("cost_center_mismatch")))
    return flags.select(issue.alias("issue"), "fiscal_year", "rows", "productive_hours").where(
        F.col("issue").isNotNull()).groupBy("issue", "fiscal_year").agg(
        F.sum("rows").alias("rows"), cents_to_hours(F.sum("productive_hours")).alias("productive_hours"))


def calendar_validation(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every period of the fiscal calendar that breaks a structural rule.

    The calendar is a fixed-size table (one row per day), so its per-period
    summary is a few hundred rows; ordering those periods for the contiguity
    rule is cheap.
    """
    cal = read_inputs(spark, data_dir).fiscal_calendar
    per = cal.groupBy("fiscal_year", "fiscal_period").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("calendar_date").alias("n_dates"),
        F.count_distinct(F.struct("period_label", "period_start", "period_end", "period_end_id")).alias("n_labels"),
        F.min("calendar_date").alias("first_date"), F.max("calendar_date").alias("last_date"),
        F.min("period_start").alias("start"), F.max("period_end").alias("end"),
        F.max(F.coalesce(F.col("period_end_id") != F.date_format("period_end", "yyyyMMdd").cast("int"),
                         F.lit(True))).alias("bad_end_id"),
    )
    span = F.datediff("end", "start") + 1
    days_ok = ((F.col("n") == F.col("n_dates")) & (F.col("n") == span) & (F.col("first_date") == F.col("start"))
               & (F.col("last_date") == F.col("end")))
    prev_end = F.lag("end").over(Window.orderBy("fiscal_year", "fiscal_period"))
    per = per.withColumn("_prev_end", prev_end)
    contiguous_ok = F.col("_prev_end").isNull() | (F.col("start") == F.date_add("_prev_end", 1))
    rules = F.array(
        F.when(F.col("n_labels") > 1, F.lit("one_label")),
        F.when(~F.coalesce(days_ok, F.lit(False)), F.lit("days")),
        F.when(F.col("bad_end_id"), F.lit("end_id")),
        F.when(~F.coalesce(contiguous_ok, F.lit(False)), F.lit("contiguous")),
    )
    broken = per.select("fiscal_year", "fiscal_period", F.explode(rules).alias("rule")).where(
        F.col("rule").isNotNull())
    counts = per.groupBy("fiscal_year").agg(F.count(F.lit(1)).alias("periods")).where(F.col("periods") != 13).select(
        "fiscal_year", F.lit(None).cast("int").alias("fiscal_period"), F.lit("count").alias("rule"))
    return broken.unionByName(counts)


LAG_BANDS = (("before_end", None, -1), ("0-7", 0, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91+", 91, None))


def _band(lag: Column) -> Column:
    out = None
    for name, lo, hi in LAG_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (lag >= lo)
        if hi is not None:
            cond = cond & (lag <= hi)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def _period_ends(calendar: DataFrame) -> DataFrame:
    # One row per fiscal period; the calendar has a fixed size, so this is small.
    return calendar.select("fiscal_year", "fiscal_period", "period_end").distinct()


def posting_lag_profile(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Postings and hours per period by how many days after period end they were posted."""
    inputs = read_inputs(spark, data_dir)
    ph = distinct_postings(inputs.pay_hours, "fiscal_year", "fiscal_period", "posted_at", "actual_hours")
    j = ph.join(F.broadcast(_period_ends(inputs.fiscal_calendar)), ["fiscal_year", "fiscal_period"], "inner")
    lag = F.datediff(F.to_date("posted_at"), F.col("period_end"))
    return j.groupBy("fiscal_year", "fiscal_period", _band(lag).alias("band")).agg(
        F.count(F.lit(1)).alias("rows"), cents_to_hours(F.sum(to_cents("actual_hours"))).alias("actual_hours"))


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def code_text_audit(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cost-center codes of the hours that no cost center matches exactly."""
    inputs = read_inputs(spark, data_dir)
    per = inputs.pay_hours.groupBy("cost_center").agg(
        F.count(F.lit(1)).alias("rows"), cents_to_hours(F.sum(to_cents("actual_hours"))).alias("actual_hours"))
    codes = inputs.cost_centers.select("cost_center").distinct()
    unmatched = per.join(codes, "cost_center", "left_anti")
    trimmed = codes.select(_trimmed(F.col("cost_center")).alias("_t")).distinct().withColumn("_hit", F.lit(True))
    j = unmatched.join(trimmed, _trimmed(unmatched.cost_center) == trimmed._t, "left")
    status = F.when(F.col("_hit").isNotNull(), F.lit("trim_match")).otherwise(F.lit("unknown"))
    return j.select("cost_center", status.alias("status"), "rows", "actual_hours")


def reversal_summary(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reversal postings (negative actual hours) per cost center and fiscal year."""
    ph = distinct_postings(read_inputs(spark, data_dir).pay_hours, "cost_center", "fiscal_year", "actual_hours")
    a = F.col("actual_hours")
    g = ph.groupBy("cost_center", "fiscal_year").agg(
        F.count_if(a < 0).alias("reversals"),
        cents_to_hours(F.sum(F.when(a < 0, to_cents(a)))).alias("reversed_hours"),
        cents_to_hours(F.sum(F.when(a > 0, to_cents(a)))).alias("gross_hours"),
        cents_to_hours(F.sum(to_cents(a))).alias("net_hours"),
    )
    return g.where(F.col("reversals") > 0)


def dedup_postings(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Re-sent copies per fiscal year and the hours they would add."""
    ph = read_inputs(spark, data_dir).pay_hours
    per_posting = ph.groupBy("fiscal_year", "posting_id").agg(
        F.count(F.lit(1)).alias("n"), F.first(to_cents("actual_hours"), ignorenulls=True).alias("actual_hours"))
    g = per_posting.groupBy("fiscal_year").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_postings"),
        F.sum((F.col("n") - 1) * F.col("actual_hours")).alias("_extra"),
    )
    return g.select("fiscal_year", "rows", "distinct_postings",
                    (F.col("rows") - F.col("distinct_postings")).alias("duplicate_rows"),
                    cents_to_hours(F.coalesce(F.col("_extra"), F.lit(0))).alias("duplicate_actual_hours"))


def hot_cost_center_profile(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                            k: int = 20) -> DataFrame:
    """The ``k`` cost centers with the most payroll rows and their share of all rows."""
    ph = read_inputs(spark, data_dir).pay_hours
    per = ph.groupBy("cost_center").agg(
        F.count(F.lit(1)).alias("rows"), cents_to_hours(F.sum(to_cents("actual_hours"))).alias("actual_hours"),
        F.count_distinct("site").alias("sites"))
    # All rows = the sum of the per-key counts (NULL cost center included), a
    # scalar subquery whose aggregate reuses the per-key shuffle: one scan.
    total = per.select(F.sum("rows")).scalar()
    top = per.orderBy(F.col("rows").desc(), F.col("cost_center").asc_nulls_last()).limit(k)
    # ``top`` is at most k rows, so numbering them in one partition is free.
    w = Window.orderBy(F.col("rows").desc(), F.col("cost_center").asc_nulls_last())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "cost_center", "rows",
        (F.col("rows") / total.cast("double")).alias("row_share"), "actual_hours", "sites",
    )


def approx_heavy_cost_centers(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                              share: float = 0.01) -> DataFrame:
    """Cost centers holding at least ``share`` of all payroll rows.

    One scan: per-key counts are combined map-side (each task keeps one
    counter per cost center it sees and spills past memory), so a key holding
    a third of all rows costs no more than any other; the total is the sum of
    those counts.  The counts are exact,
    which is within any error bound.
    """
    ph = read_inputs(spark, data_dir).pay_hours
    per = ph.groupBy("cost_center").agg(F.count(F.lit(1)).alias("est_rows"))
    # The row total is summed from the per-key counts in a scalar subquery that
    # reuses their shuffle, so the payroll lines are read once.
    total = per.select(F.sum("est_rows")).scalar()
    return per.where(F.col("est_rows") >= F.lit(share) * total).select("cost_center", "est_rows")


def casual_employee_summary(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per casual employee and fiscal year: hours, and how many units and cost centers."""
    casual = read_inputs(spark, data_dir).casual_hours.distinct()
    return casual.groupBy("employee_id", "fiscal_year").agg(
        cents_to_hours(F.sum(to_cents("productive_hours"))).alias("productive_hours"),
        cents_to_hours(F.sum(to_cents("sick_hours"))).alias("sick_hours"),
        cents_to_hours(F.sum(to_cents("overtime_hours"))).alias("overtime_hours"),
        F.count_distinct("unit_id").alias("units"),
        F.count_distinct("cost_center").alias("cost_centers"),
        F.count_distinct("fiscal_period").alias("periods"),
    )


def _casual_programs(inputs, cfg: ReportConfig, how: str) -> DataFrame:
    org = inputs.org_programs.select("unit_id", relabelled_program(cfg).alias("program"))
    return inputs.casual_hours.join(org, "unit_id", how)


def casual_cross_program_staff(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG
                               ) -> DataFrame:
    """Casual employees working in two or more programs in one fiscal period."""
    labelled = _casual_programs(read_inputs(spark, data_dir), cfg, "inner").where(F.col("program").isNotNull())
    pairs = labelled.select("employee_id", "fiscal_year", "fiscal_period", "program").distinct()
    g = pairs.groupBy("employee_id", "fiscal_year", "fiscal_period").agg(
        F.count(F.lit(1)).alias("programs"), F.array_sort(F.collect_list("program")).alias("program_list"))
    return g.where(F.col("programs") >= 2)


def approx_casual_headcount(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                            rsd: float = 0.01) -> DataFrame:
    """Approximate distinct casual employees per program and fiscal year (HyperLogLog++)."""
    labelled = _casual_programs(read_inputs(spark, data_dir), cfg, "left")
    return labelled.groupBy("program", "fiscal_year").agg(
        F.approx_count_distinct("employee_id", rsd).alias("employees"))


HOUR_COLUMNS = ("regular", "overtime", "other_productive", "sick", "vacation", "other_non_productive")


def hours_by_code_wide(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per cost center, site and period with hours spread by hour class."""
    ph = distinct_postings(read_inputs(spark, data_dir).pay_hours, *H.CELL_KEYS, "hour_code", "actual_hours")
    code = F.col("hour_code")
    classes = {
        "regular": code == 101,
        "overtime": code == cfg.overtime_code,
        "other_productive": (code <= cfg.productive_max_code) & (code != 101) & (code != cfg.overtime_code),
        "sick": code == cfg.sick_code,
        "vacation": code == 201,
        "other_non_productive": (code > cfg.productive_max_code) & (code != cfg.sick_code) & (code != 201),
    }
    g = ph.groupBy("cost_center", "site", "fiscal_year", "fiscal_period").agg(
        *[F.coalesce(F.sum(F.when(cond, to_cents("actual_hours"))), F.lit(0)).alias(name)
          for name, cond in classes.items()])
    total = F.lit(0)
    for name in HOUR_COLUMNS:
        total = total + F.col(name)
    return g.select("cost_center", "site", "fiscal_year", "fiscal_period",
                    *[cents_to_hours(n).alias(n) for n in HOUR_COLUMNS], cents_to_hours(total).alias("total_hours"))


def budget_fit_by_cost_center(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                              min_pairs: int = 3) -> DataFrame:
    """Least-squares line of actual on budget productive hours per cost center."""
    productive = read_inputs(spark, data_dir).pay_hours.where(F.col("hour_code") <= cfg.productive_max_code)
    ph = distinct_postings(productive, "cost_center", "fiscal_year", "fiscal_period", "actual_hours", "budget_hours")
    per = ph.groupBy("cost_center", "fiscal_year", "fiscal_period").agg(
        cents_to_hours(F.sum(to_cents("actual_hours"))).alias("y"), cents_to_hours(F.sum(to_cents("budget_hours"))).alias("x"))
    per = per.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    fit = per.groupBy("cost_center").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"),
        F.covar_pop("x", "y").alias("_cxy"), F.avg("x").alias("_mx"), F.avg("y").alias("_my"))
    # Moments first, ratios after, each behind its own zero test: ANSI mode
    # raises on a division by zero inside corr() when one side never varies.
    fit = fit.where((F.col("n") >= min_pairs) & (F.col("_vx") > 0))
    slope = F.col("_cxy") / F.col("_vx")
    r2 = F.when(F.col("_vy") > 0, F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return fit.select("cost_center", "n", slope.alias("slope"),
                      (F.col("_my") - slope * F.col("_mx")).alias("intercept"), r2.alias("r2"))


def audit_sample(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                 fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Reproducible sample of distinct postings, each kept with probability ``fraction``.

    The draw is a hash of (seed, posting_id) rather than a random stream, so
    the same seed gives the same sample however the data is partitioned, and
    every stratum (site, hour class) is sampled independently at the same rate.
    """
    modulus = 2_147_483_647
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("posting_id")), F.lit(modulus)) / F.lit(float(modulus))
    chosen = read_inputs(spark, data_dir).pay_hours.where(u < fraction)
    return distinct_postings(chosen, "site", "hour_code", "cost_center", "fiscal_year", "fiscal_period", "actual_hours").select(
        "posting_id", "site", hour_class_productive(cfg).alias("hour_class"), "cost_center", "fiscal_year",
        "fiscal_period", "hour_code", "actual_hours")


def period_coverage(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each reporting period, how many postings and cost centers have hours."""
    inputs = read_inputs(spark, data_dir)
    periods = ReportPeriods(spark, inputs.fiscal_calendar, cfg)
    ph = inputs.pay_hours.where(periods.predicate & F.col("actual_hours").isNotNull())
    g = ph.groupBy("fiscal_year", "fiscal_period").agg(
        F.count_distinct("posting_id").alias("postings"), F.count_distinct("cost_center").alias("cost_centers"))
    p = F.broadcast(periods.frame.select("period_label", "fiscal_year", "fiscal_period", "period_end"))
    j = p.join(g, ["fiscal_year", "fiscal_period"], "left")
    return j.select("period_label", "fiscal_year", "fiscal_period", "period_end",
                    F.coalesce("postings", F.lit(0)).alias("postings"),
                    F.coalesce("cost_centers", F.lit(0)).alias("cost_centers"))


DIMENSION_KEYS = {
    "cost_centers": ["cost_center"],
    "units": ["cost_center_id", "site"],
    "org_programs": ["unit_id"],
    "owner_map": ["cost_center", "site"],
}


def repeated_keys(frames: dict[str, DataFrame]) -> DataFrame:
    """(dimension, key) pairs whose key occurs in more than one row."""
    out = None
    for name, keys in DIMENSION_KEYS.items():
        df = frames[name]
        key = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
        not_null = F.lit(True)
        for k in keys:
            not_null = not_null & F.col(k).isNotNull()
        per_row = df.where(not_null).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = per_row.groupBy(key.alias("key")).agg(
            F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).where(F.col("rows") > 1)
        part = per_key.select(F.lit(name).alias("dimension"), "key", "rows", "distinct_rows")
        out = part if out is None else out.unionByName(part)
    return out


def load_dimensions(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                    output_dir: str | None = None, on_repeated_key: str = "warn") -> DataFrame:
    """Load the four dimensions, write each as a table and report repeated keys.

    ``on_repeated_key`` is 'warn' (log and continue), 'fail' (raise before
    writing anything) or 'ignore'.
    """
    if on_repeated_key not in ("warn", "fail", "ignore"):
        raise ValueError("on_repeated_key must be 'warn', 'fail' or 'ignore'")
    inputs = read_inputs(spark, data_dir)
    frames = {n: getattr(inputs, n) for n in DIMENSION_KEYS}
    report = repeated_keys(frames)
    if on_repeated_key != "ignore":
        found = report.select("dimension").distinct().collect()
        if found:
            names = sorted(r.dimension for r in found)
            if on_repeated_key == "fail":
                raise ValueError(f"repeated keys in dimensions: {names}")
            log.warning("repeated keys in dimensions: %s", names)
    root = output_dir or job_dir(spark, "dimensions")
    for name, df in frames.items():
        save_table(df, f"{root}/{name}")
    return report
