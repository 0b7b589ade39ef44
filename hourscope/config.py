"""Report settings.

Every value the overtime and sick-time reports depend on is a field here, so a
deployment changes configuration rather than code.  The defaults are the
settings of the hospital organisation the reports were built for.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class OwnerOverride:
    """Ownership rule: hours of these cost centers at this site belong to ``owner``.

    The owner becomes both director and manager.  Rules are tried in order and
    the first one that matches wins; an override beats the ownership map.
    """

    cost_centers: tuple[str, ...]
    site: str
    owner: str


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of the reporting pipeline."""

    # Reporting window: the latest ``n_periods`` fiscal periods that ended on or
    # before ``as_of`` minus ``lag_days``.
    as_of: dt.date = dt.date(2027, 1, 8)
    lag_days: int = 1
    n_periods: int = 39

    # Hour codes: productive codes run up to and including 199 (no lower
    # bound); overtime is a productive code, sick time is not.
    productive_max_code: int = 199
    overtime_code: int = 104
    sick_code: int = 206

    # Scope of the payroll hours.
    min_fiscal_year: int = 2015
    entities: tuple[str, ...] = ("Main Hospital",)
    entity_programs: tuple[str, ...] = ("Acute Care", "Community Care")

    # Program relabelling by unit id, applied before the exclusion below.
    program_overrides: tuple[tuple[int, str], ...] = ((3, "Volunteer Resources"),)
    # Programs left out of the rollups (NULL programs are always left out).
    excluded_programs: tuple[str, ...] = (
        "Volunteer Services",
        "Research Operations",
        "Retail Food Services",
    )

    # Ownership overrides, first match wins.
    owner_overrides: tuple[OwnerOverride, ...] = (
        OwnerOverride(("0000420",), "100", "Unallocated"),
    )

    # Labels of the report rows.
    root_label: str = "ORG"
    overtime_indicator: str = "Overtime rate"
    sick_indicator: str = "Sick rate"
    overtime_net_indicator: str = "Overtime rate excluding casual"

    # Opt-in strict grain: null-safe joins on the full finance key and the site
    # of every fact taken from the hours rows.  Off by default, which keeps the
    # established report semantics (partial-key joins that can repeat hours).
    strict_grain: bool = False

    def with_(self, **changes) -> "ReportConfig":
        return replace(self, **changes)

    def as_of_today(self, spark: SparkSession) -> "ReportConfig":
        """The same settings for a run that reports as of today in the session's time zone, whatever the machine's own."""
        return self.with_(as_of=spark.range(1).select(F.current_date()).first()[0])

    @property
    def cutoff(self) -> dt.date:
        """Last period-end date that counts as closed."""
        return self.as_of - dt.timedelta(days=self.lag_days)


DEFAULT_CONFIG = ReportConfig()


@dataclass(frozen=True)
class Indicator:
    """What one report measures: a numerator code set and its labels."""

    name: str  # short name: 'overtime' or 'sick'
    caption: str  # indicator_name written on every row
    measure: str  # column holding the numerator hours
    budget_measure: str  # column holding the numerator's budget hours
    rate: str  # column holding the rate
    extra: tuple[str, ...] = field(default_factory=tuple)


def overtime_indicator(cfg: ReportConfig, net_of_casual: bool = False) -> Indicator:
    return Indicator(
        name="overtime",
        caption=cfg.overtime_net_indicator if net_of_casual else cfg.overtime_indicator,
        measure="overtime_hours",
        budget_measure="budget_overtime_hours",
        rate="overtime_rate",
    )


def sick_indicator(cfg: ReportConfig) -> Indicator:
    return Indicator(
        name="sick",
        caption=cfg.sick_indicator,
        measure="sick_hours",
        budget_measure="budget_sick_hours",
        rate="sick_rate",
    )
