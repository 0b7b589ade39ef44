"""Ingestion jobs: raw files in, conformed tables out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourscope import schemas
from hourscope.config import DEFAULT_CONFIG, ReportConfig
from hourscope.sources.ingest import read_raw, validate_casual_hours, validate_pay_hours, write_validated
from hourscope.sources.inputs import read_table as read_input
from hourscope.sources.inputs import data_files, table_path
from hourscope.sources.merge import merge_deliveries
from hourscope.sources.saved import read_saved
from hourscope.sources.workspace import checkpoint_dir, job_dir, source_key

MERGED_FILES = "file string"


def ingest_pay_hours(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                     output_dir: str | None = None) -> DataFrame:
    """Validate raw payroll postings, drop copies, quarantine bad rows, write the hours table."""
    checkpoint_dir(spark)
    raw = read_raw(spark, table_path(data_dir, "pay_hours"), schemas.PAY_HOURS)
    checked = validate_pay_hours(raw, read_input(spark, data_dir, "fiscal_calendar"))
    out = output_dir or job_dir(spark, "pay_hours")
    return write_validated(checked, out)


def ingest_casual_hours(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                        output_dir: str | None = None) -> DataFrame:
    """Validate raw casual-staff hours, quarantine orphans, write the casual table."""
    checkpoint_dir(spark)
    raw = read_raw(spark, table_path(data_dir, "casual_hours"), schemas.CASUAL_HOURS)
    checked = validate_casual_hours(raw, read_input(spark, data_dir, "units"),
                                    read_input(spark, data_dir, "fiscal_calendar"))
    out = output_dir or job_dir(spark, "casual_hours")
    return write_validated(checked, out)


def upsert_pay_hours(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                     output_dir: str | None = None) -> DataFrame:
    """Merge the posting feed, delivery by posting day, into the hours table by posting id.

    Files that an earlier run merged are not read again.  After a stop the next
    run merges the same files once more, which changes only what is missing.
    """
    checkpoint_dir(spark)
    source = table_path(data_dir, "pay_hours")
    # One merge target per source folder, so feeds from different folders never mix.
    target = output_dir or f"{job_dir(spark, 'pay_hours_merged')}/{source_key(spark, source)}"
    files = data_files(spark, source)
    merged = read_saved(spark, f"{target}/files", MERGED_FILES)
    known = {r.file for r in merged.collect()} if merged is not None else set()
    new = sorted(files.keys() - known)
    if not new:
        return read_saved(spark, f"{target}/rows", schemas.PAY_HOURS)
    feed = spark.read.schema(schemas.PAY_HOURS).parquet(*(files[name] for name in new))
    rows = merge_deliveries(spark, f"{target}/rows", feed, F.to_date("posted_at"))
    spark.createDataFrame([(name,) for name in new], MERGED_FILES).write.mode("append").parquet(f"{target}/files")
    return rows
