"""Workforce-hours analytics on Spark.

From payroll hours, casual-staff hours, the finance hierarchy, an ownership
map and a fiscal calendar, compute overtime and sick-time rates and roll them
up by director, manager and cost center over the latest closed fiscal periods,
plus the audits, analytics, ingestion and streaming jobs around those reports.
"""

from hourscope.config import DEFAULT_CONFIG, OwnerOverride, ReportConfig

__all__ = ["DEFAULT_CONFIG", "OwnerOverride", "ReportConfig"]
