"""Reporting periods: which fiscal periods a report covers."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourscope.config import ReportConfig

PERIOD_COLUMNS = ("period_label", "period_start", "period_end", "period_end_id", "fiscal_period", "fiscal_year")


def reporting_periods(calendar: DataFrame, cfg: ReportConfig) -> DataFrame:
    """The ``n_periods`` latest fiscal periods closed by ``as_of`` minus the lag.

    One row per distinct period of the day-level calendar.  The cutoff is
    inclusive, periods come from the calendar (a period without hours still
    uses a slot) and ties at the cut are broken by the other five columns,
    descending.  The result holds at most ``n_periods`` rows, which is what
    makes it safe to broadcast.
    """
    cutoff = F.lit(cfg.cutoff).cast("date")
    closed = calendar.where(F.col("period_end") <= cutoff).select(*PERIOD_COLUMNS).distinct()
    order = [F.col("period_end").desc()] + [F.col(c).desc() for c in PERIOD_COLUMNS if c != "period_end"]
    return closed.orderBy(*order).limit(cfg.n_periods)


def period_predicate(keys: list[tuple[int, int]], year: str = "fiscal_year", period: str = "fiscal_period") -> Column:
    """Predicate true for rows of the given periods, grouped by year for pushdown."""
    if not keys:
        return F.lit(False)
    by_year: dict[int, list[int]] = {}
    for y, p in keys:
        by_year.setdefault(y, []).append(p)
    out: Column | None = None
    for y, ps in sorted(by_year.items()):
        cond = (F.col(year) == F.lit(y)) & F.col(period).isin(sorted(ps))
        out = cond if out is None else (out | cond)
    return out


def label_periods(rollup: DataFrame, periods: DataFrame, front: bool) -> DataFrame:
    """Restrict a rollup to the reporting periods and add label and end date.

    ``periods`` is at most ``n_periods`` rows, so it is broadcast.  With
    ``front`` the two period columns come first, else last.
    """
    p = F.broadcast(periods.select("fiscal_year", "fiscal_period", "period_label", "period_end"))
    joined = rollup.join(p, ["fiscal_year", "fiscal_period"], "inner")
    rest = [c for c in rollup.columns]
    cols = ["period_label", "period_end"] + rest if front else rest + ["period_label", "period_end"]
    return joined.select(*cols)
