"""Merging deliveries of payroll postings into the conformed hours table.

A merge keeps one row per posting_id, the one with the newest version: the row
of the latest delivery and, within a delivery, the one posted last.  Each incoming
row is compared with the one the table holds, so the result doesn't depend on
the order in which deliveries arrive or on how many runs it took, and merging
the same rows again changes nothing.  The table is partitioned by fiscal year; a
merge rewrites only the years that changed postings land in or already live in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourscope.sources.saved import partition_folder, read_saved, save_table
from hourscope.sources.workspace import checkpoint_dir


def merge_deliveries(spark: SparkSession, target: str, rows: DataFrame, delivery: Column, posted: str = "posted_at",
                     key: str = "posting_id", partition: str = "fiscal_year") -> DataFrame:
    """Merge ``rows`` into ``target`` and return the merged table.

    ``delivery`` names each row's delivery by an orderable value worked out from
    its columns, for example the posting day.  Rows equal in delivery and
    ``posted`` are told apart by their other columns, so a rerun picks the same.
    """
    checkpoint_dir(spark)
    columns = rows.columns
    version = F.struct(delivery.alias("delivery"), F.col(posted).alias("posted"), F.struct(*columns).alias("row"))
    newest = rows.groupBy(key).agg(F.max(version).alias("version"))
    current = read_saved(spark, target, rows.schema)
    if current is not None:
        held = current.select(key, version.alias("held"))
        newest = newest.join(held, key, "left").where(F.col("held").isNull() | (F.col("version") > F.col("held")))
    # Only postings that change anything; used for the partitions, the rows to drop and the rows to add.
    changed = newest.select("version.row.*").checkpoint()
    touched = {r[partition] for r in changed.select(partition).distinct().collect()}
    if current is None:
        return save_table(changed, target, [partition])
    if not touched:
        return current
    moved = current.join(changed.select(key), key, "left_semi")
    touched |= {r[partition] for r in moved.select(partition).distinct().collect()}
    within = F.col(partition).isin([p for p in touched if p is not None])
    kept = current.where(within | F.col(partition).isNull() if None in touched else within)
    merged = kept.join(changed.select(key), key, "left_anti").unionByName(changed)
    return save_table(merged, target, [partition], within=[partition_folder(**{partition: p}) for p in touched])
