"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourscope.config import ReportConfig


def as_double(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast(T.DoubleType())


def to_cents(c: Column | str) -> Column:
    """Hours as an exact whole number of hundredths (a long).

    Hours are decimal(18,2).  Summing them as decimals makes Spark carry a
    28-digit buffer through slow arbitrary-precision arithmetic; summing the
    hundredths as longs is exact as well and runs about twice as fast.  ANSI
    mode turns an overflow into an error, never a wrong total.
    """
    col = F.col(c) if isinstance(c, str) else c
    return (col * F.lit(100)).cast(T.LongType())


def cents_to_hours(c: Column | str) -> Column:
    """Hundredths of an hour back to hours, as a double."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(T.DoubleType()) / F.lit(100.0)


def guarded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as an unrounded double.

    A zero denominator gives 0 whatever the numerator, a NULL denominator gives
    NULL.  The zero test comes first so that the division never sees a zero
    (Spark's ANSI mode would raise on it).
    """
    num = as_double(numerator)
    den = as_double(denominator)
    return F.when(den.isNull(), F.lit(None).cast(T.DoubleType())).when(den == 0, F.lit(0.0)).otherwise(num / den)


def zero_if_null(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(0))


def relabelled_program(cfg: ReportConfig, unit_id: str = "unit_id", program: str = "program") -> Column:
    """Program after the configured per-unit relabelling."""
    out: Column | None = None
    for unit, label in cfg.program_overrides:
        cond = F.col(unit_id) == F.lit(unit)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.col(program) if out is None else out.otherwise(F.col(program))


def kept_program(cfg: ReportConfig, program: str = "program") -> Column:
    """True for rows whose program reaches the rollups (NULL programs never do)."""
    col = F.col(program)
    if not cfg.excluded_programs:
        return col.isNotNull()
    return col.isNotNull() & ~col.isin(list(cfg.excluded_programs))


def _override_conditions(cfg: ReportConfig, cost_center: str, site: str) -> list[tuple[Column, str]]:
    return [
        (F.col(cost_center).isin(list(rule.cost_centers)) & (F.col(site) == F.lit(rule.site)), rule.owner)
        for rule in cfg.owner_overrides
    ]


def _first_match(rules: Sequence[tuple[Column, str]], default: Column) -> Column:
    out: Column | None = None
    for cond, value in rules:
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return default if out is None else out.otherwise(default)


def resolved_director(cfg: ReportConfig, cost_center: str = "cost_center", site: str = "site",
                      map_director: str = "map_director") -> Column:
    """Director after override rules, else the ownership map's director."""
    return _first_match(_override_conditions(cfg, cost_center, site), F.col(map_director))


def resolved_manager(cfg: ReportConfig, cost_center: str = "cost_center", site: str = "site",
                     map_director: str = "map_director", map_manager: str = "map_manager") -> Column:
    """Manager after override rules, else the map's manager, else its director.

    Only a NULL manager falls back to the director; an empty string stays.
    """
    default = F.coalesce(F.col(map_manager), F.col(map_director))
    return _first_match(_override_conditions(cfg, cost_center, site), default)


def is_overridden(cfg: ReportConfig, cost_center: str = "cost_center", site: str = "site") -> Column:
    conds = [c for c, _ in _override_conditions(cfg, cost_center, site)]
    if not conds:
        return F.lit(False)
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def join_condition(left, right, keys: Iterable[str], null_safe: bool = False) -> Column:
    """Equality of ``keys`` between two aliased frames, optionally NULL-safe."""
    conds = [
        (left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]) for k in keys
    ]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def hour_class_productive(cfg: ReportConfig, code: str = "hour_code") -> Column:
    """'productive' for codes up to the productive maximum, else 'non_productive'."""
    return F.when(F.col(code) <= cfg.productive_max_code, F.lit("productive")).otherwise(F.lit("non_productive"))


def period_index(year: Column | str = "fiscal_year", period: Column | str = "fiscal_period",
                 periods_per_year: int = 13) -> Column:
    """Consecutive number of a fiscal period (period 13 is followed by period 1)."""
    y = F.col(year) if isinstance(year, str) else year
    p = F.col(period) if isinstance(period, str) else period
    return y * F.lit(periods_per_year) + (p - F.lit(1))


def moment(value: dt.datetime) -> Column:
    """A timestamp literal read in the session's time zone, whatever the zone of the calling process."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp")
