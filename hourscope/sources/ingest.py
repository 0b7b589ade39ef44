"""Ingesting raw payroll and casual-staff files into conformed tables.

Raw files are read with the declared schema (never an inferred one), copies
are removed, each row is checked, and the result is written as one table with
accepted rows apart from the quarantine, where each row has the first rule it
broke.  Text is kept exactly as read, so a
padded code is accepted here and reported by the audits instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from hourscope import schemas
from hourscope.sources.saved import read_saved, save_table


def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    out = None
    for reason, broken in rules:
        cond = F.coalesce(broken, F.lit(True))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def _calendar_periods(calendar: DataFrame) -> DataFrame:
    # One row per fiscal period; the calendar is a fixed-size table.
    return calendar.select("fiscal_year", "fiscal_period").distinct().withColumn("_in_calendar", F.lit(True))


def validate_pay_hours(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct raw rows with a ``reject_reason`` (NULL for accepted rows)."""
    rows = raw.dropDuplicates()
    j = rows.join(F.broadcast(_calendar_periods(calendar)), ["fiscal_year", "fiscal_period"], "left")
    reason = _first_failure([
        ("missing_period", F.col("fiscal_year").isNull() | F.col("fiscal_period").isNull()),
        ("unknown_period", F.col("_in_calendar").isNull()),
        ("bad_hour_code", ~F.col("hour_code").between(100, 299)),
        ("missing_cost_center", F.col("cost_center").isNull()),
        ("missing_site", F.col("site").isNull()),
    ])
    cols = [f.name for f in schemas.PAY_HOURS.fields]
    return j.select(*cols, F.when(reason.isNotNull(), reason).alias("reject_reason"))


def validate_casual_hours(raw: DataFrame, units: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct raw casual rows with a ``reject_reason`` (NULL for accepted rows)."""
    rows = raw.dropDuplicates()
    known = units.select("unit_id").distinct().withColumn("_known_unit", F.lit(True))
    j = (rows.join(known, "unit_id", "left")
         .join(F.broadcast(_calendar_periods(calendar)), ["fiscal_year", "fiscal_period"], "left"))
    reason = _first_failure([
        ("unknown_unit", F.col("_known_unit").isNull()),
        ("unknown_period", F.col("_in_calendar").isNull()),
        ("no_measures", F.col("productive_hours").isNull() & F.col("sick_hours").isNull()
         & F.col("overtime_hours").isNull()),
    ])
    cols = [f.name for f in schemas.CASUAL_HOURS.fields]
    return j.select(*cols, F.when(reason.isNotNull(), reason).alias("reject_reason"))


def write_validated(checked: DataFrame, output_dir: str) -> DataFrame:
    """Write accepted rows and the quarantine, both by fiscal year; return the accepted rows.

    Both are partitions of one table, so the checked rows are written once and
    neither half is ever newer than the other.
    """
    rejected = F.col("reject_reason").isNotNull()
    saved = save_table(checked.withColumn("rejected", rejected), output_dir, ["rejected", "fiscal_year"])
    return saved.where(~F.col("rejected")).drop("rejected", "reject_reason")


def read_quarantine(spark: SparkSession, output_dir: str, schema: StructType) -> DataFrame:
    """Rejected rows of ``schema`` with the first rule they broke."""
    columns = StructType([*schema.fields, StructField("reject_reason", StringType()), StructField("rejected", BooleanType())])
    return read_saved(spark, output_dir, columns).where("rejected").drop("rejected")


def read_raw(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)
