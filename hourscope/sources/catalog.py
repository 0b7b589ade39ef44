"""Inputs and published results as catalog tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hourscope import schemas
from hourscope.sources.inputs import Inputs
from hourscope.sources.workspace import job_dir, new_run_id


@dataclass(frozen=True)
class CatalogNames:
    """Databases of the inputs, and the table that the reports are published as."""

    finance: str = "finance"
    ownership: str = "ownership"
    calendar: str = "calendar"
    published: str = "reports.workforce_rates"

    def input_table(self, name: str) -> str:
        database = {"owner_map": self.ownership, "fiscal_calendar": self.calendar}.get(name, self.finance)
        return f"{database}.{name}"


def _faults(spark: SparkSession, table: str, declared) -> list[str]:
    if not spark.catalog.tableExists(table):
        return [f"{table} is missing"]
    found = {f.name: f.dataType for f in spark.table(table).schema.fields}
    return [
        f"{table}.{f.name} is {found[f.name].simpleString() if f.name in found else 'missing'}, not {f.dataType.simpleString()}"
        for f in declared.fields if found.get(f.name) != f.dataType
    ]


def read_catalog_inputs(spark: SparkSession, names: CatalogNames) -> Inputs:
    """All seven inputs by their catalog names, without columns that aren't declared.

    Raises ValueError, which lists every missing table, missing column and
    wrong column type, before any row is read.
    """
    faults = [f for name, schema in schemas.INPUT_SCHEMAS.items() for f in _faults(spark, names.input_table(name), schema)]
    if faults:
        raise ValueError("; ".join(faults))
    return Inputs(**{
        name: spark.table(names.input_table(name)).select(*schema.names) for name, schema in schemas.INPUT_SCHEMAS.items()
    })


def publish_table(df: DataFrame, table: str, output_dir: str | None = None) -> DataFrame:
    """Publish ``df`` as the catalog table ``table`` in place of an earlier run, and return it read back.

    The rows are written to a folder of their own first.  Only then does the
    table move there, in one step of the catalog, so readers see the earlier
    run or the new one as a whole.  Folders of earlier runs stay until an
    operator removes them.
    """
    spark = df.sparkSession
    folder = f"{output_dir or job_dir(spark, f'published/{table}')}/{new_run_id()}"
    if spark.catalog.tableExists(table):
        earlier = spark.table(table).schema
        if [(f.name, f.dataType) for f in earlier] != [(f.name, f.dataType) for f in df.schema]:
            raise ValueError(f"{table} has other columns than the new rows: {earlier.simpleString()}")
        df.write.parquet(folder)
        location = folder.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        database = table.rpartition(".")[0]
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        df.write.format("parquet").option("path", folder).saveAsTable(table)
    return spark.table(table)
