"""Forecasting, anomaly scoring and segmentation of the workforce indicators.

All three run as distributed Spark jobs: features come from the report
stages, models are fitted with per-key aggregates (least squares, means and
deviations) or Spark ML's k-means, and scoring is a join or window, so no
group's history is ever gathered into one task or onto the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourscope.config import DEFAULT_CONFIG, ReportConfig
from hourscope.functions.expressions import as_double, cents_to_hours, guarded_ratio, period_index, to_cents, zero_if_null
from hourscope.operators import hours as H
from hourscope.operators.periods import period_predicate
from hourscope.plans.reports import ReportPeriods, sick_rollup_frame
from hourscope.sources.inputs import read_inputs
from hourscope.sources.workspace import checkpoint_dir


def _year_period(idx):
    return F.floor(idx / 13).cast("int"), (idx % 13 + 1).cast("int")


def trend_forecast(series: DataFrame, key: str, value: str, history: int = 13) -> DataFrame:
    """One-step-ahead forecast of ``value`` per ``key`` from a least-squares trend.

    ``series`` has ``key``, ``_idx`` (consecutive period number) and ``value``.
    For every row the line is fitted to the key's values in the trailing
    ``history`` calendar periods (sums over a range window) and evaluated at
    the next period; with fewer than two points, or no spread in time, the
    forecast is the trailing mean.  Forecast rates are floored at 0.
    """
    w = Window.partitionBy(key).orderBy("_idx").rangeBetween(-(history - 1), 0)
    x, y = F.col("_idx").cast("double"), F.col(value)
    n = F.count(y).over(w)
    sx, sy = F.sum(F.when(y.isNotNull(), x)).over(w), F.sum(y).over(w)
    sxx, sxy = F.sum(F.when(y.isNotNull(), x * x)).over(w), F.sum(x * y).over(w)
    fitted = series.select("*", n.alias("_n"), sx.alias("_sx"), sy.alias("_sy"), sxx.alias("_sxx"),
                           sxy.alias("_sxy"))
    den = F.col("_n") * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    slope = F.when((F.col("_n") >= 2) & (den != 0),
                   (F.col("_n") * F.col("_sxy") - F.col("_sx") * F.col("_sy")) / den).otherwise(F.lit(0.0))
    mean = F.col("_sy") / F.col("_n")
    mean_x = F.col("_sx") / F.col("_n")
    nxt = F.col("_idx").cast("double") + 1
    forecast = F.greatest(mean + slope * (nxt - mean_x), F.lit(0.0))
    return fitted.select("*", slope.alias("trend_per_period"), mean.alias("trailing_mean"),
                         forecast.alias("forecast")).drop("_sx", "_sy", "_sxx", "_sxy")


def sick_rate_forecast(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                       history: int = 13) -> DataFrame:
    """Each director's sick rate forecast for the period after their latest reported one.

    The series is the TOP level of the sick rollup (net of casual staff) up to
    the end of the reporting window.  Also returned: the director's last
    observed rate (the naive forecast) and the trailing mean, so planners can
    see how much the trend moves the number.
    """
    inputs = read_inputs(spark, data_dir)
    periods = ReportPeriods(spark, inputs.fiscal_calendar, cfg)
    last_idx = max(y * 13 + p - 1 for y, p in periods.keys)
    top = sick_rollup_frame(inputs, cfg, levels=("TOP",)).select(
        F.col("junior").alias("director"), period_index().alias("_idx"), F.col("sick_rate").alias("rate"))
    # Periods without actual hours yet (budget only) have no rate to learn from.
    top = top.where((F.col("_idx") <= last_idx) & F.col("rate").isNotNull())
    fc = trend_forecast(top, "director", "rate", history)
    latest = Window.partitionBy("director").orderBy(F.col("_idx").desc())
    last = fc.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") == 1)
    base_y, base_p = _year_period(F.col("_idx"))
    next_y, next_p = _year_period(F.col("_idx") + 1)
    return last.select(
        "director", base_y.alias("base_year"), base_p.alias("base_period"), next_y.alias("forecast_year"),
        next_p.alias("forecast_period"), F.col("forecast").alias("forecast_sick_rate"),
        F.col("rate").alias("last_sick_rate"), "trailing_mean", "trend_per_period",
        F.col("_n").cast("int").alias("periods_used"),
    )


def overtime_anomaly_model(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                           z_limit: float = 3.0, min_history: int = 8) -> DataFrame:
    """Score each cost center's overtime rate in the reporting periods against its own history.

    Training: for every cost center, the mean and standard deviation of its
    period overtime rates before the reporting window, and the mean for the
    same fiscal period (seasonality) when it has at least two years of it.
    Scoring: expected rate = seasonal mean if known, else the overall mean;
    score = (rate - expected) / sd.  A period is anomalous when |score| >=
    ``z_limit``; cost centers with fewer than ``min_history`` training periods
    are scored as unknown (NULL score).
    """
    inputs = read_inputs(spark, data_dir)
    periods = ReportPeriods(spark, inputs.fiscal_calendar, cfg)
    first_idx = min(y * 13 + p - 1 for y, p in periods.keys)
    cells = H.scoped_cells(inputs, cfg, all_codes=True)
    per = cells.groupBy("cost_center", "fiscal_year", "fiscal_period").agg(
        F.sum("productive_actual").alias("productive"), F.sum("overtime_actual").alias("overtime"))
    rate = F.when(F.col("productive") > 0, as_double(zero_if_null("overtime")) / as_double("productive"))
    per = per.select("cost_center", "fiscal_year", "fiscal_period", rate.alias("overtime_rate"),
                     period_index().alias("_idx")).where(F.col("overtime_rate").isNotNull())
    # Training statistics are windows over the same rows that are scored, so the
    # hours are read once; a cost center's window holds one row per period.
    train_rate = F.when(F.col("_idx") < first_idx, F.col("overtime_rate"))
    by_cc = Window.partitionBy("cost_center")
    by_season = Window.partitionBy("cost_center", "fiscal_period")
    stats = per.select(
        "*",
        F.count(train_rate).over(by_cc).alias("history_periods"),
        F.avg(train_rate).over(by_cc).alias("mean_rate"),
        F.stddev_pop(train_rate).over(by_cc).alias("sd_rate"),
        F.count(train_rate).over(by_season).alias("_sn"),
        F.avg(train_rate).over(by_season).alias("_smean_all"),
    ).withColumn("_smean", F.when(F.col("_sn") >= 2, F.col("_smean_all")))
    scored = stats.where(F.col("_idx") >= first_idx).where(periods.predicate)
    expected = F.coalesce(F.col("_smean"), F.col("mean_rate"))
    usable = (F.col("history_periods") >= min_history) & (F.col("sd_rate") > 0)
    score = F.when(usable, (F.col("overtime_rate") - expected) / F.col("sd_rate"))
    return scored.select(
        "cost_center", "fiscal_year", "fiscal_period", "overtime_rate", expected.alias("expected_rate"),
        F.col("sd_rate").alias("baseline_sd"), F.coalesce("history_periods", F.lit(0)).alias("history_periods"),
        score.alias("score"), F.coalesce(F.abs(score) >= z_limit, F.lit(False)).alias("is_anomaly"),
    )


SEGMENT_FEATURES = ("overtime_rate", "sick_rate", "casual_share")


def segment_cost_centers(features: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """k-means segments of cost centers over standardised features (Spark ML)."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="segment"),
    ])
    model = pipeline.fit(features)
    return model.transform(features).drop("_raw", "_features")


def cost_center_features(inputs, cfg: ReportConfig, periods: ReportPeriods, year_periods: int = 13) -> DataFrame:
    """Overtime rate, sick rate and casual share per cost center over the latest year of reporting periods.

    Payroll and casual hours both count when their cost center and site are in
    scope, and once each: a unit with several sub-programs doesn't repeat them.
    """
    keys = sorted(periods.keys)[-year_periods:]
    pred = period_predicate(keys)
    scope = H.scope_dimension(inputs, cfg).select("cost_center", "site").distinct()
    hours = H.hour_cells(inputs.pay_hours, cfg, pred).join(scope, ["cost_center", "site"], "left_semi").groupBy("cost_center").agg(
        F.sum("productive_actual").alias("productive"), F.sum("overtime_actual").alias("overtime"),
        F.sum("sick_actual").alias("sick"))
    casual = inputs.casual_hours.where(pred).groupBy("cost_center", "site").agg(F.sum(to_cents("productive_hours")).alias("casual"))
    casual = casual.join(scope, ["cost_center", "site"], "left_semi").groupBy("cost_center").agg(F.sum("casual").alias("casual"))
    j = hours.join(casual, "cost_center", "left")
    return j.where(F.col("productive") > 0).select(
        "cost_center",
        guarded_ratio(zero_if_null("overtime"), "productive").alias("overtime_rate"),
        guarded_ratio(zero_if_null("sick"), "productive").alias("sick_rate"),
        guarded_ratio(zero_if_null("casual"), "productive").alias("casual_share"),
        cents_to_hours("productive").alias("productive_hours"),
    )


def cost_center_segments(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                         k: int = 4, seed: int = 7) -> DataFrame:
    """Group cost centers with similar overtime, sick and casual-share profiles."""
    inputs = read_inputs(spark, data_dir)
    periods = ReportPeriods(spark, inputs.fiscal_calendar, cfg)
    checkpoint_dir(spark)
    # Fitting passes over the features many times.
    features = cost_center_features(inputs, cfg, periods).checkpoint()
    return segment_cost_centers(features, k=k, seed=seed).select(
        "cost_center", "segment", *SEGMENT_FEATURES, "productive_hours")


def backtest_forecasts(series: DataFrame, key: str, value: str, first_idx: int, last_idx: int,
                       history: int = 13) -> DataFrame:
    """Walk-forward scores of the one-step trend forecast against the naive last value.

    For every row at period ``t`` the trend is fitted only on the key's values
    in the ``history`` periods up to ``t`` (a range window, nothing later) and
    scored against the key's value at ``t + 1``, which the fit never saw.  The
    naive forecast is the value at ``t``.  Only targets in ``first_idx`` ..
    ``last_idx`` count; a ``t`` whose next period has no value is not scored.
    The NULL key is a key of its own.  The series is read once: the target
    is the key's following row in the same window, not a self-join.  Per key: scored forecasts, mean
    absolute error of both forecasts, the mean actual value, and whether the
    trend beats the naive forecast.
    """
    fc = trend_forecast(series, key, value, history)
    # The key's next row, kept only when it is the very next calendar period.
    following = Window.partitionBy(key).orderBy("_idx")
    ahead = fc.select(
        F.col(key).alias("_k"), "_idx", F.col(value).alias("_now"), "forecast",
        F.lead("_idx").over(following).alias("_next_idx"), F.lead(value).over(following).alias("_next"))
    target = F.col("_idx") + 1
    scored = ahead.where((target >= first_idx) & (target <= last_idx) & (F.col("_next_idx") == target))
    per = scored.groupBy("_k").agg(
        F.count(F.lit(1)).cast("int").alias("forecasts"),
        F.avg(F.abs(F.col("forecast") - F.col("_next"))).alias("trend_mae"),
        F.avg(F.abs(F.col("_now") - F.col("_next"))).alias("naive_mae"),
        F.avg("_next").alias("mean_actual"),
    )
    return per.select(F.col("_k").alias(key), "forecasts", "trend_mae", "naive_mae", "mean_actual",
                      (F.col("trend_mae") < F.col("naive_mae")).alias("trend_better"))


def forecast_backtest(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                      history: int = 13) -> DataFrame:
    """Held-out accuracy of each director's next-period sick-rate forecast over the reporting periods.

    The series is the TOP level of the sick rollup (net of casual staff), as
    ``sick_rate_forecast`` uses it.  Every reporting period is a held-out
    target: the forecast for it is fitted on earlier periods only, and is
    compared with the naive forecast (the previous period's rate).  Only the
    periods a forecast can reach are read: the reporting window and the
    ``history`` periods before it.
    """
    inputs = read_inputs(spark, data_dir)
    periods = ReportPeriods(spark, inputs.fiscal_calendar, cfg)
    first_idx = min(y * 13 + p - 1 for y, p in periods.keys)
    last_idx = max(y * 13 + p - 1 for y, p in periods.keys)
    reach = [(i // 13, i % 13 + 1) for i in range(first_idx - history, last_idx + 1)]
    top = sick_rollup_frame(inputs, cfg, period_filter=period_predicate(reach), levels=("TOP",)).select(
        F.col("junior").alias("director"), period_index().alias("_idx"), F.col("sick_rate").alias("rate"))
    top = top.where(F.col("rate").isNotNull())
    return backtest_forecasts(top, "director", "rate", first_idx, last_idx, history)
