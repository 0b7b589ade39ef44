"""Lasting changes of level in a cost center's overtime rate."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourscope.config import DEFAULT_CONFIG, ReportConfig
from hourscope.plans.reports import overtime_rollup_frame
from hourscope.session import ship_library
from hourscope.sources.inputs import read_inputs

#: Periods that a level lasts at least: a fiscal year.
SHORTEST = 13

#: Costs closer than this part of the squared rates are equal; it only absorbs rounding.
ROUNDING = 1e-12


def overtime_level_shifts(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Periods in which a cost center's overtime rate moved to another level, with the rates before and after."""
    rows = overtime_rollup_frame(read_inputs(spark, data_dir), cfg, levels=("BOTTOM",))
    hours = rows.groupBy(F.col("junior").alias("cost_center"), "fiscal_year", "fiscal_period").agg(
        F.coalesce(F.sum("overtime_hours"), F.lit(0.0)).alias("overtime"), F.sum("productive_hours").alias("productive")
    )
    return level_shifts(hours)


def level_shifts(hours: DataFrame) -> DataFrame:
    """Shifts in ``overtime / productive`` by cost_center over fiscal_year and fiscal_period.

    Periods without positive productive hours are skipped.  A cost center has
    at most one row a period, so its whole history fits one task easily.
    """
    ship_library(hours.sparkSession)
    return hours.where("productive > 0").groupBy("cost_center").applyInPandas(
        shifts_of_one, "cost_center string, fiscal_year int, fiscal_period int, rate_before double, rate_after double"
    )


def shifts_of_one(hours: pd.DataFrame) -> pd.DataFrame:
    hours = hours.sort_values(["fiscal_year", "fiscal_period"], ignore_index=True)
    cuts = best_cuts((hours["overtime"] / hours["productive"]).to_numpy(float))
    edges = [0, *cuts, len(hours)]
    sums = [hours.iloc[a:b][["overtime", "productive"]].sum() for a, b in zip(edges, edges[1:])]
    rates = [s["overtime"] / s["productive"] for s in sums]
    found = hours.loc[cuts, ["cost_center", "fiscal_year", "fiscal_period"]]
    return found.assign(rate_before=np.array(rates[:-1], float), rate_after=np.array(rates[1:], float))


def best_cuts(rates: np.ndarray) -> list[int]:
    """Where to cut ``rates`` so that squared deviations from each stretch's mean, and a charge per cut, are least.

    Each cut is charged three times the noise variance, taken from neighbouring
    rates, times the logarithm of their number.  The best cuts up to a place
    follow from the best ones up to every earlier place.  At equal cost fewer
    cuts win, then earlier ones.
    """
    n = len(rates)
    if n < 2 * SHORTEST:
        return []
    charge = 3 * np.mean(np.diff(rates) ** 2) / 2 * math.log(n)
    slack = ROUNDING * float(np.sum(rates**2))
    centred = rates - rates.mean()
    sums, squares = (np.append(0, np.cumsum(x)) for x in (centred, centred**2))
    costs, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    costs[0] = -charge
    for end in range(SHORTEST, n + 1):
        starts = np.arange(end - SHORTEST + 1)
        total = costs[starts] + charge + squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        near = np.flatnonzero(total <= total.min() + slack)
        options = [(len(c), c, start) for start in near.tolist() for c in [cuts[start] + ((start,) if start else ())]]
        _, cuts[end], start = min(options)
        costs[end] = total[start]
    return list(cuts[n])
