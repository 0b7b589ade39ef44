"""Late and corrected postings: final hours still to be expected, and where reversed hours came from."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourscope.config import DEFAULT_CONFIG, ReportConfig
from hourscope.functions.expressions import as_double, cents_to_hours, moment, to_cents
from hourscope.operators.hours import scope_dimension
from hourscope.plans.reports import ReportPeriods
from hourscope.session import ship_library
from hourscope.sources.inputs import Inputs, read_inputs

CLASSES = ("productive", "overtime", "sick")


def final_hours_estimate(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                         settled_days: int = 420) -> DataFrame:
    """Hours that recent periods will have once their late postings are in."""
    return final_hours_frame(spark, read_inputs(spark, data_dir), cfg, settled_days)


def final_hours_frame(spark: SparkSession, inputs: Inputs, cfg: ReportConfig, settled_days: int = 420) -> DataFrame:
    """Posted hours of each reporting period, divided by how complete settled periods were at the same age.

    A period is settled ``settled_days`` after its end.  Postings are first
    summed by period, class and age in days; all else works on those few rows.
    A class that the settled periods lack has no completeness and no estimate.
    """
    periods = ReportPeriods(spark, inputs.fiscal_calendar, cfg)
    code = F.col("hour_code")
    of_class = {"productive": code <= cfg.productive_max_code, "overtime": code == cfg.overtime_code, "sick": code == cfg.sick_code}
    lines = inputs.pay_hours.where(
        periods.predicate & (F.col("fiscal_year") >= cfg.min_fiscal_year)
        & ((code <= cfg.productive_max_code) | code.isin(cfg.overtime_code, cfg.sick_code))
        & (F.col("posted_at") < moment(dt.datetime.combine(cfg.as_of, dt.time())))
    )
    postings = lines.select(
        "posting_id", "cost_center", "site", "fiscal_year", "fiscal_period", "hour_code", "actual_hours",
        F.to_date("posted_at").alias("posted_on"),
    ).distinct()
    known = scope_dimension(inputs, cfg).select("cost_center", "site")
    frame = periods.frame.select("fiscal_year", "fiscal_period", "period_end")
    by_age = (
        postings.join(known, ["cost_center", "site"], "left_semi")
        .join(F.broadcast(frame), ["fiscal_year", "fiscal_period"])
        .groupBy("fiscal_year", "fiscal_period", "period_end", F.date_diff("posted_on", "period_end").alias("age"))
        .agg(*[F.sum(F.when(cond, to_cents("actual_hours"))).alias(name) for name, cond in of_class.items()])
        .unpivot(["fiscal_year", "fiscal_period", "period_end", "age"], list(CLASSES), "hour_class", "cents")
        .checkpoint()
    )
    age = F.date_diff(F.lit(cfg.as_of), F.col("period_end"))
    posted = by_age.groupBy("fiscal_year", "fiscal_period", "hour_class").agg(F.sum("cents").alias("posted"))
    settled = by_age.where(age >= settled_days).groupBy("hour_class", "age").agg(F.sum("cents").alias("cents"))
    rows = frame.select("fiscal_year", "fiscal_period", age.alias("days"), F.explode(F.array(*map(F.lit, CLASSES))).alias("hour_class"))
    complete = rows.where(F.col("days") < settled_days).join(settled, "hour_class").groupBy(
        "fiscal_year", "fiscal_period", "hour_class"
    ).agg(F.sum(F.when(F.col("age") < F.col("days"), F.col("cents"))).alias("early"), F.sum("cents").alias("all"))
    keys = ["fiscal_year", "fiscal_period", "hour_class"]
    share = F.when(F.col("days") >= settled_days, F.lit(1.0)).otherwise(as_double("early") / F.nullif(as_double("all"), F.lit(0.0)))
    return rows.join(posted, keys, "left").join(complete, keys, "left").select(
        *keys, cents_to_hours("posted").alias("posted_hours"), share.alias("completeness")
    ).withColumn("estimated_hours", F.col("posted_hours") / F.nullif("completeness", F.lit(0.0)))


SERIES = ("cost_center", "site", "fiscal_year", "fiscal_period", "hour_code")


def reversal_matching(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every reversal with the postings whose hours it takes back."""
    return matched_reversals(read_inputs(spark, data_dir).pay_hours)


def matched_reversals(pay_hours: DataFrame) -> DataFrame:
    """Take each reversal's hours from the latest earlier postings of its series that have hours left.

    A series is a cost center, site, period and hour code; null equals null.
    Its balance never falls below zero, and a posting gives hours only if the
    balance later falls below what it was after that posting.  Running sums
    find those few postings, so Python sees hardly more rows than there are
    reversals, however long a series is.
    """
    ship_library(pay_hours.sparkSession)
    postings = pay_hours.select("posting_id", *SERIES, "posted_at", to_cents("actual_hours").alias("cents")).distinct()
    order = Window.partitionBy(*SERIES).orderBy("posted_at", "posting_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy(*SERIES).orderBy(F.desc("posted_at"), F.desc("posting_id")).rowsBetween(Window.unboundedPreceding, -1)
    touched = (
        postings.where("cents <> 0")
        .withColumn("total", F.sum("cents").over(so_far))
        .withColumn("balance", F.col("total") - F.least(F.lit(0), F.min("total").over(so_far)))
        .withColumn("lowest_later", F.min("balance").over(later))
        .where("cents < 0 OR lowest_later < balance")
    )
    # The windows have brought every series together in one partition.
    rows = touched.select(
        F.to_json(F.struct(*SERIES)).alias("series"), "posted_at", "posting_id", "cents", "cost_center", "fiscal_year", "fiscal_period"
    ).sortWithinPartitions("series", "posted_at", "posting_id")
    return rows.drop("posted_at").mapInPandas(
        take_back, "reversal_id long, posting_id long, cost_center string, fiscal_year int, fiscal_period int, hours decimal(18,2)"
    )


def take_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Match reversals in rows ordered by series and time; keeps the postings of one series that have hours left."""
    current, left = None, []
    for batch in batches:
        found = []
        for series, posting, cents, *labels in batch.itertuples(index=False):
            if series != current:
                current, left = series, []
            if cents > 0:
                left.append([posting, cents])
                continue
            due = -cents
            while due and left:
                taken = min(due, left[-1][1])
                found.append((posting, left[-1][0], *labels, taken))
                due -= taken
                left[-1][1] -= taken
                if not left[-1][1]:
                    left.pop()
            if due:
                found.append((posting, None, *labels, due))
        out = pd.DataFrame(found, columns=["reversal_id", "posting_id", "cost_center", "fiscal_year", "fiscal_period", "hours"])
        out["posting_id"] = out["posting_id"].astype("Int64")
        out["hours"] = [Decimal(int(c)).scaleb(-2) for c in out["hours"]]
        yield out
