"""Parquet tables that jobs replace, whole or by partition, with Spark's own writer.

Rows are written with dynamic partition overwrite: Spark prepares the new
files aside and swaps them in when all are complete, so a job stopped midway
leaves the earlier rows readable.  A table without partitions of its own is
written as a single one.  Partitions that the new rows no longer have are
emptied afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The only partition of a table that has none of its own.
WHOLE = "whole"


def read_saved(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The table at ``path``, or None when nothing was ever saved there; other read errors are raised."""
    try:
        found = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    names = schema.names if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema).names
    return found.select(*names)


def partition_folder(**values: object) -> str:
    """Folder of one partition, e.g. ``fiscal_year=2024``."""
    return "/".join(f"{k}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for k, v in values.items())


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), within: Iterable[str] | None = None) -> DataFrame:
    """Replace the rows at ``path`` by ``df`` and return the table read back.

    With ``within``, folders as from :func:`partition_folder`, only those
    partitions are replaced, and ``df`` must have no rows outside them.
    """
    spark, schema = df.sparkSession, df.schema
    before = read_saved(spark, path, schema)
    earlier = set(before.inputFiles()) if before is not None else set()
    parts = list(partition_by) or [WHOLE]
    rows = df if partition_by else df.withColumn(WHOLE, F.lit(0))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)
    # Files that are still there belong to partitions without new rows.
    untouched = earlier & set(read_saved(spark, path, schema).inputFiles())
    folders = {unquote(file).rpartition("/")[0] for file in untouched}
    replaced = None if within is None else tuple(f"/{folder}" for folder in within)
    nothing = df.drop(*parts).limit(0)
    for folder in folders:
        if replaced is None or folder.endswith(replaced):
            spark.createDataFrame([], nothing.schema).write.mode("overwrite").parquet(folder)
    return read_saved(spark, path, schema)
