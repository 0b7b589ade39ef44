"""Three-level ownership rollup of a detail table.

The levels are organisation -> director (TOP), director -> manager (MIDDLE)
and manager -> cost center (BOTTOM).  They are not a ROLLUP: BOTTOM groups by
manager and cost center only, so one cost center under one manager merges
across sites and directors, and there is no grand-total row.  All three are
one grouping-sets aggregate (a single Expand and a single partial + final
aggregation) instead of three scans stacked by a union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourscope.config import Indicator, ReportConfig
from hourscope.functions.expressions import cents_to_hours, guarded_ratio

LEVELS = ("TOP", "MIDDLE", "BOTTOM")

# grouping_id() over (fiscal_year, fiscal_period, director, manager, cost_center):
# a set bit marks a column the grouping set leaves out.
_GROUPING_ID = {"TOP": 3, "MIDDLE": 1, "BOTTOM": 4}


def rollup_columns(ind: Indicator) -> list[str]:
    return [
        "fiscal_year", "fiscal_period", "level", "indicator_name", "senior", "junior",
        ind.measure, ind.budget_measure, "productive_hours", "casual_productive_hours",
        "budget_productive_hours", ind.rate,
    ]


def ownership_rollup(owned: DataFrame, ind: Indicator, cfg: ReportConfig, levels=LEVELS) -> DataFrame:
    """Sum an owned detail table at the requested ownership levels.

    Detail hours are in hundredths (see ``to_cents``); the sums are returned
    in hours.  The rate is a ratio of the summed hours, never a mean of rates: 0 when the
    summed productive hours are 0, NULL when they are NULL.  Sums ignore NULLs.
    """
    y, p, d, m, c = (F.col(n) for n in ("fiscal_year", "fiscal_period", "director", "manager", "cost_center"))
    sets = {"TOP": [y, p, d], "MIDDLE": [y, p, d, m], "BOTTOM": [y, p, m, c]}
    measures = [ind.measure, ind.budget_measure, "productive_hours", "casual_productive_hours",
                "budget_productive_hours"]
    grouped = owned.groupingSets([sets[lv] for lv in levels], y, p, d, m, c).agg(
        F.grouping_id().alias("_gid"), *[F.sum(x).alias(x) for x in measures]
    )
    gid = F.col("_gid")

    def by_level(values: dict[str, object]):
        out = None
        for lv in levels:
            v = values[lv]
            v = v if not isinstance(v, str) else F.lit(v)
            out = F.when(gid == _GROUPING_ID[lv], v) if out is None else out.when(gid == _GROUPING_ID[lv], v)
        return out

    level = by_level({lv: lv for lv in LEVELS})
    senior = by_level({"TOP": F.lit(cfg.root_label), "MIDDLE": d, "BOTTOM": m})
    junior = by_level({"TOP": d, "MIDDLE": m, "BOTTOM": c})
    return grouped.select(
        "fiscal_year",
        "fiscal_period",
        level.alias("level"),
        F.lit(ind.caption).alias("indicator_name"),
        senior.alias("senior"),
        junior.alias("junior"),
        *[cents_to_hours(x).alias(x) for x in measures],
        guarded_ratio(ind.measure, "productive_hours").alias(ind.rate),
    )
