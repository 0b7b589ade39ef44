"""One spelling for codes and labels that differ only in case or trailing blanks."""

from __future__ import annotations

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourscope.config import DEFAULT_CONFIG, ReportConfig
from hourscope.sources.inputs import Inputs, read_inputs
from hourscope.sources.saved import save_table
from hourscope.sources.workspace import checkpoint_dir, job_dir

TEXT_KEYS = ("cost_center", "site", "entity", "entity_program", "program", "sub_program", "director", "manager")


def conform_text_keys(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG,
                      output_dir: str | None = None) -> DataFrame:
    """Write conformed copies of all tables with text keys; return the values that were changed."""
    checkpoint_dir(spark)
    inputs = read_inputs(spark, data_dir)
    changes = spelling_changes(inputs).checkpoint()
    root = output_dir or job_dir(spark, "conformed")
    for name, table in conformed(inputs, changes).items():
        save_table(table, f"{root}/{name}.parquet")
    return changes


def _keyed_tables(inputs: Inputs) -> dict[str, tuple[DataFrame, list[str]]]:
    tables = {f.name: getattr(inputs, f.name) for f in fields(inputs)}
    keys = {name: [c for c in TEXT_KEYS if c in table.columns] for name, table in tables.items()}
    return {name: (table, keys[name]) for name, table in tables.items() if keys[name]}


def spelling_changes(inputs: Inputs) -> DataFrame:
    """Values to replace, as (field, value, new_value, rows).

    A field spans all tables that have it.  Its values belong together when
    they are equal in lower case and without trailing blanks.  Of these
    spellings, without trailing blanks, the one in most rows stands for all;
    at a tie the last in code-point order.
    """
    counts = None
    for table, keys in _keyed_tables(inputs).values():
        # One pass over a table counts its combinations of keys, which are few beside its rows.
        combined = table.groupBy(*keys).count()
        found = combined.unpivot(["count"], keys, "field", "value").where("value IS NOT NULL")
        counts = found if counts is None else counts.unionByName(found)
    values = counts.groupBy("field", "value").agg(F.sum("count").alias("rows"))
    spelt = values.withColumn("spelling", F.rtrim("value")).withColumn("same", F.lower("spelling"))
    spelt = spelt.withColumn("uses", F.sum("rows").over(Window.partitionBy("field", "same", "spelling")))
    best = F.max(F.struct("uses", "spelling")).over(Window.partitionBy("field", "same"))
    return spelt.withColumn("new_value", best["spelling"]).where("value <> new_value").select("field", "value", "new_value", "rows")


def conformed(inputs: Inputs, changes: DataFrame) -> dict[str, DataFrame]:
    """All tables with text keys, each value replaced by its new spelling; no row is added or removed."""
    done = {}
    for name, (table, keys) in _keyed_tables(inputs).items():
        columns = table.columns
        for key in keys:
            new = changes.where(F.col("field") == key).select(F.col("value").alias(key), F.col("new_value").alias("_new"))
            table = table.join(new, key, "left").withColumn(key, F.coalesce("_new", key)).drop("_new")
        done[name] = table.select(*columns)
    return done
