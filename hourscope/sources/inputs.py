"""Reading the seven inputs with their declared schemas."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from hourscope import schemas


@dataclass(frozen=True)
class Inputs:
    """The seven input relations of the workforce reports."""

    pay_hours: DataFrame
    casual_hours: DataFrame
    cost_centers: DataFrame
    units: DataFrame
    org_programs: DataFrame
    owner_map: DataFrame
    fiscal_calendar: DataFrame

    def replace(self, **frames: DataFrame) -> "Inputs":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(frames)
        return Inputs(**values)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def data_files(spark: SparkSession, source: str) -> dict[str, str]:
    """Paths of the files at ``source`` by a name that changes with their content."""
    files = spark.read.format("binaryFile").load(source).select("path", "modificationTime", "length").collect()
    return {hashlib.sha1(f"{f.path}|{f.modificationTime}|{f.length}".encode()).hexdigest()[:16]: f.path for f in files}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input as Parquet with its declared schema (no inference)."""
    return spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Read all seven inputs from ``data_dir`` (one ``<name>.parquet`` each)."""
    return Inputs(**{name: read_table(spark, data_dir, name) for name in schemas.INPUT_SCHEMAS})
