"""The scheduled production run over catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourscope.config import DEFAULT_CONFIG, ReportConfig
from hourscope.plans.refresh import refresh_frame
from hourscope.sources.catalog import CatalogNames, publish_table, read_catalog_inputs


def publish_reports(spark: SparkSession, names: CatalogNames = CatalogNames(), cfg: ReportConfig = DEFAULT_CONFIG,
                    output_dir: str | None = None) -> DataFrame:
    """Report both indicators as of today from the catalog's tables, and publish them as one catalog table.

    Today is read once, in the session's time zone.  A missing table or column
    and a wrong type stop the run before it computes anything; whenever it
    stops, the published table stays as it was.
    """
    inputs = read_catalog_inputs(spark, names)
    today = cfg.as_of_today(spark)
    reports = refresh_frame(spark, inputs, today)
    return publish_table(reports.select(F.lit(today.as_of).alias("as_of"), *reports.columns), names.published, output_dir)
